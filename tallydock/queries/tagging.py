"""Tagging the catalog with a chat model. Unless given a `tagger`, these jobs use an offline stand-in."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.chat.calls import ChatModel
from tallydock.chat.offline import OverloadedTagger, StrictTagger, ThrottledTagger
from tallydock.chat.prompts import SYNONYM_TEMPLATE, TAG_TEMPLATE
from tallydock.functions.text import build_prompt
from tallydock.operators.csv_records import parse_csv_records, select_well_formed
from tallydock.operators.enrichment import (
    OFFLINE_MODEL_NAME,
    Tagger,
    get_configured_model,
)
from tallydock.operators.revenue_reports import tag_revenue
from tallydock.plans import tagging
from tallydock.queries.common import CURRENT_DROP, FIRST_DROP
from tallydock.queries.shared_sql import LANDING_SQL, OFFLINE_REPLY_SQL, typed_rows_sql
from tallydock.schema import (
    ENRICHED_PRODUCTS,
    IMPORTED_TABLES,
    LINE_ITEMS,
    PRODUCT_ID,
    PRODUCTS,
    TAG_REPLIES,
    TAG_REVIEWS,
)
from tallydock.session import materialize
from tallydock.sources.landing_capture import LandingCapture
from tallydock.sources.tables import read_table
from tallydock.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ENRICHED_COLUMNS = (*IMPORTED_TABLES[PRODUCTS], "llm_tags")


def render_prompt(
    spark: SparkSession, data_dir: str, template: str = TAG_TEMPLATE
) -> DataFrame:
    """Render each product's tagging prompt for review or batch submission, without incurring model costs."""
    return read_table(spark, data_dir, PRODUCTS).select(
        PRODUCT_ID, build_prompt("description", template).alias("prompt")
    )


RENDER_PROMPT_SQL = """
SELECT customer_product_id, 'Product description: ' || description || chr(10)
       || 'List concise category tags for its themes, attributes and uses, as one string.' AS prompt
FROM product_data"""


def product_data_enriched(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    tagger: Tagger | None = None,
) -> DataFrame:
    """Write the enriched catalog, with the model's reply for each product in `llm_tags`."""
    return _tag_catalog(spark, data_dir, warehouse, tagger or Tagger.offline()).select(
        *_ENRICHED_COLUMNS
    )


PRODUCT_DATA_ENRICHED_SQL = (
    f"SELECT *, {OFFLINE_REPLY_SQL} AS llm_tags FROM product_data"
)


def llm_enrich(
    spark: SparkSession, data_dir: str, tagger: Tagger | None = None
) -> DataFrame:
    """Return each product's description and model reply without storing them, for testing a model or template."""
    return (tagger or Tagger.offline()).tag(
        read_table(spark, data_dir, PRODUCTS).select(PRODUCT_ID, "description")
    )


TAGGED_DESCRIPTIONS_SQL = f"SELECT customer_product_id, description, {OFFLINE_REPLY_SQL} AS llm_tags FROM product_data"


def llm_enrich_hosted(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Tag the catalog with the hosted model that the session's `spark.tallydock.chat.*` settings name.

    Where no model is set up this is a dry run with the offline stand-in. `tagged_by` says so in the stored table, which
    stays unpublished so that it cannot replace tags that were paid for.
    """
    model = get_configured_model(spark)
    if model is None:
        log.warning(
            "spark.tallydock.chat.url is not set, so the catalog is tagged by the offline stand-in"
        )
    tagger = Tagger(model) if model else Tagger.offline()
    return _tag_catalog(
        spark, data_dir, warehouse, tagger, publish=model is not None
    ).drop("passes")


def llm_enrich_retry(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    tagger: Tagger | None = None,
) -> DataFrame:
    """Tag the catalog with a rate-limited model, reporting the attempt count and backoff seconds per product."""
    retry_columns = ("attempts", "wait_seconds")
    tagger = tagger or Tagger.offline(ThrottledTagger(), share_replies=False)
    tagged_df = _tag_catalog(spark, data_dir, warehouse, tagger, *retry_columns)
    return tagged_df.select(PRODUCT_ID, "llm_tags", *retry_columns)


RETRIED_TAGS_SQL = f"""
SELECT customer_product_id, if(limits >= 5, 'Error: Rate limit exceeded', {OFFLINE_REPLY_SQL}) AS llm_tags,
       if(description IS NULL, 0, least(limits + 1, 5))::INT AS attempts,
       [0, 0, 5, 15, 35, 75][attempts + 1] AS wait_seconds
FROM (SELECT *, length(description) % 7 AS limits FROM product_data)"""


def llm_enrich_errors(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    tagger: Tagger | None = None,
) -> DataFrame:
    """Tag the catalog with a model that rejects some descriptions. Failures are isolated per row and counted."""
    tagger = tagger or Tagger.offline(StrictTagger(), share_replies=False)
    tagged_df = _tag_catalog(spark, data_dir, warehouse, tagger)
    return tagged_df.select(PRODUCT_ID, "llm_tags", "failed")


TAGS_WITH_ERRORS_SQL = f"""
SELECT customer_product_id, coalesce('Error: ' || error, {OFFLINE_REPLY_SQL}) AS llm_tags, error IS NOT NULL AS failed
FROM (
    SELECT *, CASE WHEN length(description) > 2000 THEN 'description too long'
                   WHEN replace(description, ' ', '') = '' THEN 'empty description' END AS error
    FROM product_data
)"""


def enrich_repair_failed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Tag the catalog with an overloaded model, then retry only the failed rows once it has mostly recovered."""
    warehouse = warehouse or Warehouse.scratch(spark)
    tagging.tag_catalog(
        warehouse,
        read_table(spark, data_dir, PRODUCTS),
        Tagger.offline(OverloadedTagger(one_in=3)),
    )
    retry_result = tagging.retry_failed_rows(
        warehouse, Tagger.offline(OverloadedTagger(one_in=15))
    )
    return retry_result.rows.select(PRODUCT_ID, "llm_tags", "passes")


REPAIRED_TAGS_SQL = f"""
SELECT customer_product_id,
       if(length(description) % 15 = 0, 'Error: Rate limit exceeded', {OFFLINE_REPLY_SQL}) AS llm_tags,
       CASE WHEN description IS NULL THEN 0 WHEN length(description) % 3 = 0 THEN 2 ELSE 1 END AS passes
FROM product_data"""


def enrich_changed_only(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    tagger: Tagger | None = None,
    earlier: str = FIRST_DROP,
    later: str = CURRENT_DROP,
) -> DataFrame:
    """Tag two catalog drops incrementally. The later drop calls the model only for new descriptions."""
    warehouse, tagger = (
        warehouse or Warehouse.scratch(spark),
        tagger or Tagger.offline(),
    )
    landing = LandingCapture.read(spark, data_dir)

    def tag_drop(drop_date: str) -> DataFrame:
        parsed_df = parse_csv_records(
            landing,
            landing.drop_files(PRODUCTS, drop_date),
            list(IMPORTED_TABLES[PRODUCTS]),
        )
        return tagging.tag_new_descriptions(
            warehouse, materialize(select_well_formed(parsed_df)), tagger
        )

    tag_drop(earlier)
    return tag_drop(later).select(PRODUCT_ID, "llm_tags", "tag_source")


REUSED_TAGS_SQL = f"""
WITH {LANDING_SQL}
SELECT customer_product_id, {OFFLINE_REPLY_SQL} AS llm_tags,
       CASE WHEN description IN (SELECT description FROM {typed_rows_sql(PRODUCTS, FIRST_DROP)}) THEN 'reused'
            WHEN description IS NOT NULL THEN 'model' END AS tag_source
FROM {typed_rows_sql(PRODUCTS, CURRENT_DROP)}"""


def filter_category(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    category: str = "Retail",
) -> DataFrame:
    """Filter the stored enriched catalog to one category. Reading stored rows does not call the model."""
    enriched_df = _get_or_create_enriched_catalog(
        spark, data_dir, warehouse or Warehouse.scratch(spark)
    )
    return enriched_df.filter(F.col("category_name") == category).select(
        *_ENRICHED_COLUMNS
    )


RETAIL_PRODUCTS_SQL = f"{PRODUCT_DATA_ENRICHED_SQL} WHERE category_name = 'Retail'"


def revenue_by_tag(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split the stored replies into tags and aggregate product count and revenue by tag."""
    enriched_df = _get_or_create_enriched_catalog(
        spark, data_dir, warehouse or Warehouse.scratch(spark)
    )
    return tag_revenue(read_table(spark, data_dir, LINE_ITEMS), enriched_df)


REVENUE_BY_TAG_SQL = f"""
WITH tags AS (
    SELECT DISTINCT customer_product_id,
           translate(trim(piece, ' .'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tag
    FROM (SELECT customer_product_id, unnest(string_split({OFFLINE_REPLY_SQL}, ',')) AS piece FROM product_data)
    WHERE customer_product_id IS NOT NULL AND tag != ''
)
SELECT tag, count(DISTINCT customer_product_id) AS product_count, coalesce(sum(line_total), 0) AS revenue
FROM tags LEFT JOIN transaction_line_item USING (customer_product_id) GROUP BY tag"""


def tag_vocabulary_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model: ChatModel | None = None,
) -> DataFrame:
    """Write a mapping from the model's free-form tags to canonical tags, for dashboards to group by.

    Tags come from the logged replies and from published catalog rows tagged by a real model. `model`, which defaults to
    the configured one, is also queried for synonyms if available. The result is evaluated against the reviewed pairs.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    model = model or get_configured_model(spark)
    logged_df = read_table(spark, data_dir, TAG_REPLIES).filter(
        "NOT startswith(llm_tags, 'Error: ')"
    )
    replies_df = logged_df.select("description", "llm_tags")
    if ENRICHED_PRODUCTS in warehouse.published().tables:
        model_tagged_df = warehouse.table(ENRICHED_PRODUCTS).filter(
            ~F.col("failed") & (F.col("tagged_by") != OFFLINE_MODEL_NAME)
        )
        replies_df = replies_df.union(model_tagged_df.select(*replies_df.columns))
    synonym_tagger = Tagger(model, template=SYNONYM_TEMPLATE) if model else None
    return tagging.build_vocabulary(
        warehouse, replies_df, synonym_tagger, read_table(spark, data_dir, TAG_REVIEWS)
    )


def _get_or_create_enriched_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Return the published enriched catalog, tagging the products first if it does not exist."""
    if ENRICHED_PRODUCTS in warehouse.published().tables:
        return warehouse.table(ENRICHED_PRODUCTS)
    return _tag_catalog(spark, data_dir, warehouse, Tagger.offline())


def _tag_catalog(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    tagger: Tagger,
    *extra_columns: str,
    publish: bool = True,
) -> DataFrame:
    products_df = read_table(spark, data_dir, PRODUCTS)
    return tagging.tag_catalog(
        warehouse or Warehouse.scratch(spark),
        products_df,
        tagger,
        *extra_columns,
        publish=publish,
    ).rows
