"""Tests that LLM tagging on Spark avoids redundant model calls."""

from pyspark.sql import functions as F

from tallydock.chat.calls import ChatRequest, RateLimited
from tallydock.chat.prompts import SYSTEM_MESSAGE
from tallydock.functions.text import build_prompt
from tallydock.operators.enrichment import (
    Tagger,
    get_configured_model,
    extract_product_tags,
)
from tallydock.plans.tagging import (
    build_vocabulary,
    retry_failed_rows,
    read_cached_replies,
    tag_catalog,
    tag_new_descriptions,
)
from tallydock.queries.tagging import llm_enrich_hosted
from tallydock.schema import ENRICHED_PRODUCTS, IMPORTED_TABLES, PRODUCTS
from tests.support import (
    RecordingModel,
    build_product_rows,
    collect_sorted_rows,
    sample_dir,
)


def limited_once(request: ChatRequest) -> str:
    if request.attempt == 1:
        raise RateLimited
    return "tags"


def test_prompt_contains_description_verbatim(table):
    text = '100%s {description} ${env:HOME} \\1 "q"\n'
    prompts_df = table(PRODUCTS, build_product_rows(text, "", None)).select(
        build_prompt("description", "%d {x} <{description}>")
    )
    assert [row[0] for row in prompts_df.collect()] == [
        f"%d {{x}} <{text}>",
        "%d {x} <>",
        None,
    ]


def test_model_receives_system_message(table):
    tagged_df = Tagger(lambda request: request.system).tag(
        table(PRODUCTS, build_product_rows("lamp"))
    )
    assert tagged_df.first().llm_tags == SYSTEM_MESSAGE


def test_model_is_called_once_per_row_and_not_when_reading_stored_table(
    warehouse, table, tmp_path
):
    model = RecordingModel(tmp_path, refuses={"b"})
    products_df = table(PRODUCTS, build_product_rows("a", "b", "a", None))
    stored_df, failed_rows = tag_catalog(
        warehouse, products_df, model.tagger(share_replies=False)
    )

    assert stored_df.columns == [
        *IMPORTED_TABLES[PRODUCTS],
        "llm_tags",
        "failed",
        "tagged_by",
        "passes",
    ]
    assert [row.llm_tags for row in stored_df.orderBy("sku").collect()] == [
        "A",
        "Error: refused",
        "A",
        None,
    ]
    assert stored_df.filter("llm_tags = 'A'").count() == 2
    assert (failed_rows, model.prompts()) == (1, ["a", "a", "b"])


def test_duplicate_descriptions_share_one_call_per_task(table, tmp_path):
    model = RecordingModel(tmp_path)
    tagged_df = model.tagger().tag(
        table(PRODUCTS, build_product_rows(*["a"] * 500, "b", None))
    )
    assert collect_sorted_rows(tagged_df.groupBy("llm_tags").count()) == [
        ("A", 500),
        ("B", 1),
        (None, 1),
    ]
    assert model.prompts() == ["a", "a", "b"]


def test_retry_calls_model_only_for_failed_rows(warehouse, table, tmp_path):
    initial_model = RecordingModel(tmp_path / "1", refuses={"b", "c"})
    retry_model = RecordingModel(tmp_path / "2", refuses={"c"})
    tag_catalog(
        warehouse,
        table(PRODUCTS, build_product_rows("a", "b", "c", None)),
        initial_model.tagger(),
    )
    retry_result = retry_failed_rows(warehouse, retry_model.tagger())

    assert (retry_model.prompts(), retry_result.failed_rows) == (["b", "c"], 1)
    assert collect_sorted_rows(
        retry_result.rows.select("sku", "llm_tags", "passes")
    ) == [
        (0, "A", 1),
        (1, "B", 2),
        (2, "Error: refused", 2),
        (3, None, 0),
    ]


def test_model_is_called_only_for_new_and_failed_descriptions(
    warehouse, table, tmp_path
):
    def run_tagging(model: RecordingModel, *descriptions):
        tagged_df = tag_new_descriptions(
            warehouse,
            table(PRODUCTS, build_product_rows(*descriptions)),
            model.tagger(),
        )
        return model.prompts(), [
            (row.llm_tags, row.tag_source) for row in tagged_df.orderBy("sku").collect()
        ]

    assert run_tagging(
        RecordingModel(tmp_path / "1", refuses={"b"}), "a", "a", "b", "gone"
    )[0] == ["a", "b", "gone"]
    assert run_tagging(RecordingModel(tmp_path / "2"), "a", "b", "c", "c", None) == (
        ["b", "c"],
        [("A", "reused"), ("B", "model"), ("C", "model"), ("C", "model"), (None, None)],
    )
    assert run_tagging(RecordingModel(tmp_path / "3"), "gone") == (
        [],
        [("GONE", "reused")],
    )
    assert read_cached_replies(warehouse.published()).count() == 4


def test_worker_count_limits_tasks_that_call_model(table):
    tagged_df = Tagger(lambda request: "tags", workers=2).tag(
        table(PRODUCTS, build_product_rows(*"abcdefgh"))
    )
    assert tagged_df.select(F.spark_partition_id()).distinct().count() <= 2


def test_rows_per_task_is_capped_to_limit_repeated_calls_on_task_retry(spark):
    products_df = spark.range(2000, numPartitions=1).selectExpr(
        "string(id) AS description"
    )
    tagged_df = Tagger(lambda request: "tags", rows_per_task=100).tag(products_df)
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                tagged_df.groupBy(F.spark_partition_id()).count()
            )
        )
        <= 100
    )


def test_rate_limit_from_client_installed_on_executors_is_retried(table):
    tagged_df = Tagger.offline(limited_once).tag(
        table(PRODUCTS, build_product_rows("lamp")), "attempts"
    )
    assert collect_sorted_rows(tagged_df.select("llm_tags", "attempts")) == [
        ("tags", 2)
    ]


def test_error_messages_are_not_extracted_as_tags(spark):
    enriched_df = spark.sql(
        "SELECT * FROM VALUES ('1', ' Desk Lamp.,É, desk lamp,,', false), ('2', 'Error: boom', true) "
        "AS (customer_product_id, llm_tags, failed)"
    )
    assert collect_sorted_rows(extract_product_tags(enriched_df)) == [
        ("1", "desk lamp"),
        ("1", "É"),
    ]


def test_tags_mapped_to_same_term_by_model_are_merged(spark, warehouse):
    terms = {
        "rustproof": "Corrosion resistant",
        "stainless": "corrosion-resistant.",
        "quiet": "",
        "blue": " ",
    }
    enriched_df = spark.sql(
        "SELECT * FROM VALUES ('1', 'Rustproof, Quiet, Oak'), ('2', 'Stainless, Blue, Elm'), ('3', 'Rustproof') "
        "AS (description, llm_tags)"
    )

    def model(request: ChatRequest) -> str:
        if request.prompt not in terms:
            raise ValueError("no idea")
        return terms[request.prompt]

    vocabulary_df = build_vocabulary(
        warehouse, enriched_df, Tagger(model, template="{description}")
    )
    assert vocabulary_df.count() == 6
    assert collect_sorted_rows(vocabulary_df.filter("tag != canonical_tag")) == [
        ("stainless", "rustproof", 1, 2)
    ]


def test_hosted_enrichment_records_model_name(spark, spark_settings, warehouse):
    assert get_configured_model(spark) is None
    llm_enrich_hosted(spark, sample_dir("sf0.001"), warehouse)
    assert warehouse.published().tables == {}
    dry_run_df = (
        warehouse.run(*warehouse.run_ids())
        .table(ENRICHED_PRODUCTS)
        .filter("description IS NOT NULL")
    )
    assert collect_sorted_rows(dry_run_df.select("tagged_by", "failed").distinct()) == [
        ("offline stand-in", False)
    ]

    # The API key environment variable is unset, so each call fails on the executor before making a network request.
    chat_conf = {
        "url": "https://chat.example/v1",
        "model": "some-model",
        "keyVariable": "UNSET_TEST_KEY",
    }
    with spark_settings(
        {f"spark.tallydock.chat.{name}": value for name, value in chat_conf.items()}
    ):
        hosted_df = llm_enrich_hosted(spark, sample_dir("sf0.001")).filter(
            "description IS NOT NULL"
        )
    assert collect_sorted_rows(
        hosted_df.select("tagged_by", "llm_tags").distinct()
    ) == [("some-model", "Error: UNSET_TEST_KEY is not set on the executor")]
