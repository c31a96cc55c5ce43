"""Tests for user-defined steps and idempotent merges."""

from datetime import datetime
from graphlib import CycleError

import pytest

from tallydock.plans.archive import archive_files, summarize_archive
from tallydock.plans.daily_revenue import (
    Batch,
    OverlappingBatchError,
    merge_batch,
    restate,
    build_restatement_report,
)
from tallydock.plans.insights import build_tables
from tallydock.plans.merges import upsert_line_items
from tallydock.plans.steps import StepFailed, sql_step, step
from tallydock.queries.landing import LINE_HISTORY_SQL, csv_import_quarantine
from tallydock.queries.marts import sales_detail_export
from tallydock.schema import ACCOUNTS, LINE_ITEMS
from tallydock.sources.landing_capture import LandingCapture
from tallydock.sources.paths import SharedPath
from tests.support import assert_tables_equal, collect_sorted_rows, run_sql

filter_large_ids = sql_step(
    "large", "SELECT id FROM numbers WHERE id >= :least", ["numbers"], ["least"]
)


@step
def scaled(large, *, factor=1):
    return large.select((large.id * factor).alias("id"))


def test_steps_run_in_dependency_order_with_their_own_parameters(spark, warehouse):
    warehouse.replace("numbers", spark.range(4))
    build_tables(
        warehouse,
        [scaled, filter_large_ids],
        parameters={"least": 2, "factor": 10, "unused": object()},
    )
    assert collect_sorted_rows(warehouse.table("scaled")) == [(20,), (30,)]
    build_tables(warehouse, [scaled, filter_large_ids], parameters={"least": 3})
    assert (
        collect_sorted_rows(warehouse.table("scaled"))
        == collect_sorted_rows(warehouse.table("large"))
        == [(3,)]
    )


def test_step_can_only_read_declared_inputs(spark, warehouse):
    warehouse.replace("numbers", spark.range(4))
    with pytest.raises(StepFailed):
        build_tables(warehouse, [sql_step("copy", "SELECT * FROM numbers", inputs=[])])


def test_circular_step_dependencies_are_rejected(warehouse):
    with pytest.raises(CycleError):
        build_tables(
            warehouse,
            [sql_step("a", "TABLE b", ["b"]), sql_step("b", "TABLE a", ["a"])],
        )


def test_rebuild_in_same_run_only_reruns_steps_with_changed_inputs_or_parameters(
    spark, warehouse
):
    run = warehouse.begin()
    run.store("numbers", spark.range(2))

    def build(**parameters) -> list[str]:
        built_tables = []
        build_tables(
            warehouse,
            [filter_large_ids, scaled],
            parameters=parameters,
            run_id=run.id,
            progress=built_tables.append,
        )
        return built_tables

    assert build(least=0) == ["large", "scaled"]
    assert build(least=0) == []
    assert build(least=0, factor=2) == ["scaled"]
    run.store("numbers", spark.range(3))
    assert build(least=0, factor=2) == ["large", "scaled"]
    assert collect_sorted_rows(warehouse.table("scaled")) == [(0,), (2,), (4,)]


def test_upsert_is_idempotent_and_independent_of_file_order(spark, warehouse, odd_dir):
    landing = LandingCapture.read(spark, odd_dir)
    files = landing.drop_files(LINE_ITEMS)
    for file in [*reversed(files), files[1]]:
        history_df = upsert_line_items(warehouse.reopen(), landing, file)
    assert_tables_equal(history_df, run_sql(odd_dir, LINE_HISTORY_SQL))


def test_bucketed_table_is_not_shuffled_for_join(spark, warehouse):
    history_df = warehouse.begin().store_bucketed(
        "history", spark.range(100).repartition(3, "id"), "id", 3
    )
    merged_df = spark.range(50, 150).repartition(3, "id").join(history_df, "id", "full")
    assert (
        spark.sql("EXPLAIN TABLE {merged}", merged=merged_df)
        .first()
        .plan.count("Exchange")
        == 1
    )
    assert merged_df.count() == 150 and not spark.catalog.listTables(
        pattern="tallydock*"
    )


def build_line_item_rows(*timestamps: tuple[str, str]) -> list[tuple]:
    return [
        ("L", "P-1", 1, "5.00", None, None, ordered_at, received_at)
        for ordered_at, received_at in timestamps
    ]


def test_merge_batch_is_idempotent_and_rewrites_only_affected_months(warehouse, table):
    early_batch = Batch.between(until=datetime(2024, 3, 1))
    late_batch = Batch.between(since=datetime(2024, 3, 1))
    lines = build_line_item_rows(
        *(
            (day, day)
            for day in ("2024-01-01", "2024-02-01", "2024-02-02", "2024-03-01")
        )
    )
    lines += build_line_item_rows(("2024-02-02", None))

    def apply_batch(batch: Batch, rows: list[tuple] = lines):
        merge_batch(warehouse.reopen(), table(LINE_ITEMS, rows), batch)
        return warehouse.published()

    first = apply_batch(early_batch)
    second = apply_batch(late_batch)
    assert [
        row[2:]
        for row in collect_sorted_rows(build_restatement_report(second, late_batch))
    ] == [
        (1, 5, 5, "unchanged"),
        (1, 5, 5, "unchanged"),
        (2, 10, 5, "updated"),
        (1, 5, None, "inserted"),
    ]
    assert (
        second.tables["daily_product_revenue_202401"]
        == first.tables["daily_product_revenue_202401"]
    )
    assert (
        apply_batch(late_batch).tables
        == apply_batch(early_batch).tables
        == second.tables
    )
    with pytest.raises(OverlappingBatchError):
        apply_batch(
            late_batch, lines + build_line_item_rows(("2024-04-01", "2024-04-01"))
        )
    with pytest.raises(OverlappingBatchError):
        apply_batch(Batch.between(since=datetime(2024, 2, 2)))


@pytest.mark.parametrize(
    ("cut", "previous"), [(datetime(2024, 3, 1), 5), (datetime(2024, 5, 1), 10)]
)
def test_repeated_restatement_with_new_lines_matches_full_rebuild(
    warehouse, table, cut, previous
):
    lines = build_line_item_rows(
        ("2024-01-01", "2024-01-01"),
        ("2024-01-01", "2024-04-01"),
        ("2024-01-01", "2024-06-01"),
    )
    restate(warehouse, table(LINE_ITEMS, lines[:2]), datetime(2024, 3, 1))
    (row,) = collect_sorted_rows(restate(warehouse, table(LINE_ITEMS, lines), cut))
    assert row[2:] == (3, 15, previous, "updated")


def test_rearchiving_a_drop_leaves_summary_and_other_drops_unchanged(
    spark, warehouse, odd_dir
):
    landing = LandingCapture.read(spark, odd_dir)
    first = archive_files(warehouse, landing, landing.drop_files(ACCOUNTS))
    second = archive_files(
        warehouse, landing, landing.drop_files(ACCOUNTS, "2025-01-22")
    )
    assert {
        name for name in first.tables if first.tables[name] != second.tables[name]
    } == {"raw_account_2025_01_22"}
    assert collect_sorted_rows(summarize_archive(first)) == collect_sorted_rows(
        summarize_archive(second)
    )


def test_each_record_is_either_staged_or_quarantined(spark, warehouse, odd_dir):
    csv_import_quarantine(spark, odd_dir, warehouse)
    run = warehouse.run(*warehouse.run_ids())
    landing = LandingCapture.read(spark, odd_dir)
    assert (
        sum(run.table(name).count() for name in run.stored)
        == landing.records(landing.drop_files()).count()
    )


def test_export_is_partitioned_by_month_and_replaces_previous_export(
    spark, warehouse, odd_dir
):
    first_rows = collect_sorted_rows(sales_detail_export(spark, odd_dir, warehouse))
    assert (
        collect_sorted_rows(sales_detail_export(spark, odd_dir, warehouse))
        == first_rows
    )
    dir_entries = SharedPath(
        spark, warehouse.published().tables["sales_detail"].path
    ).names()
    assert set(dir_entries) - {"_SUCCESS"} == {
        f"order_month={row[0]}" for row in first_rows
    }
