"""Tests for scratch storage, journals and recovery from task failures."""

import os
from types import SimpleNamespace

import pytest

from tallydock.operators.enrichment import Tagger
from tallydock.plans.tagging import tag_catalog
from tallydock.schema import PRODUCTS
from tallydock.session import materialize, run_concurrently, new_scratch_path
from tallydock.sources.journal import Journal
from tallydock.sources.paths import SharedPath
from tests.support import build_product_rows


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        applicationId="on-a-cluster", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_concurrent_jobs_preserve_result_order_and_inherit_job_group(spark):
    context = spark.sparkContext
    job_group_key = "spark.jobGroup.id"
    context.setLocalProperty(job_group_key, "nightly")
    try:
        results = run_concurrently(
            spark, lambda n: (n, context.getLocalProperty(job_group_key)), range(20)
        )
    finally:
        context.setLocalProperty(job_group_key, None)
    assert results == [(n, "nightly") for n in range(20)]


def test_journal_returns_latest_entry_after_each_append(spark, tmp_path):
    folder = SharedPath(spark, tmp_path)
    writer, reader = Journal(folder), Journal(folder)
    for number in range(1, 20):
        writer.append(lambda last_entry: {"after": last_entry and last_entry["number"]})
        assert (
            reader.latest()
            == Journal(folder).latest()
            == {"after": number - 1 or None, "number": number}
        )


def test_worker_crash_does_not_drop_or_duplicate_rows(warehouse, table, tmp_path):
    crash_marker = tmp_path / "died"

    def model(request):
        if request.prompt == "c" and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        if request.prompt in "ae":
            raise ValueError("refused")
        return request.prompt

    tagger = Tagger(model, template="{description}", workers=2)
    stored_df, failed_rows = tag_catalog(
        warehouse, table(PRODUCTS, build_product_rows(*"abcde")), tagger
    )
    assert crash_marker.exists() and failed_rows == 2
    assert [row.llm_tags for row in stored_df.orderBy("sku").collect()] == [
        "Error: refused",
        *"bcd",
        "Error: refused",
    ]
