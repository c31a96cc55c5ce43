"""The write-audit-publish flow, with preview, restart, failure and rollback scenarios.

If no `tagger` is given, flows use the hosted model configured in the session, or the offline stub if none is set.
"""

from __future__ import annotations

import logging
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.chat.offline import LengthTagger
from tallydock.functions.file_names import format_drop_file_name
from tallydock.functions.money import GRAND_TOTAL_TYPE, TOTAL_TYPE
from tallydock.functions.sql_text import literal
from tallydock.operators.audits import LINE_TOTAL_NOT_NULL, LINE_ID_UNIQUE
from tallydock.operators.enrichment import Tagger, get_configured_model
from tallydock.operators.marts import get_top_suppliers, compare_marts
from tallydock.operators.skew import join_lookup
from tallydock.plans.flow import run_flow
from tallydock.plans.ingest import (
    DropOutcome,
    import_files,
    ingest,
    ingest_drops,
    reload_table,
)
from tallydock.plans.insights import build_tables, build_insight_steps
from tallydock.plans.inventory import describe_tables
from tallydock.plans.outcomes import ProgressCallback
from tallydock.plans.steps import StepFailed, step
from tallydock.plans.tagging import retry_failed_rows
from tallydock.queries.common import (
    CURRENT_DROP,
    FIRST_DROP,
    NEXT_DROP,
    empty_if_rejected,
    stage_tables,
)
from tallydock.queries.shared_sql import (
    BOTH_MARTS_SQL,
    LANDING_SQL,
    OFFLINE_REPLY_SQL,
    PRODUCT_MART_SQL,
    drop_tables_sql,
    can_import_sql,
    can_publish_sql,
    typed_rows_sql,
)
from tallydock.schema import (
    ENRICHED_PRODUCTS,
    IMPORTED_TABLES,
    LINE_ID,
    LINE_ITEMS,
    PRODUCT_ID,
    PRODUCT_KEY,
    PRODUCT_MART,
    PRODUCT_MART_SCHEMA,
    PRODUCTS,
    SUPPLIER_LOOKUP,
    SUPPLIER_MART,
    SUPPLIER_MART_SCHEMA,
    build_schema_ddl,
)
from tallydock.session import create_report_df, run_concurrently
from tallydock.sources.landing_capture import LandingCapture
from tallydock.sources.warehouse import Run, TableSet, Warehouse, new_run_id

log = logging.getLogger(__name__)

_LINES_WITH_CHANNEL = (
    LINE_ID,
    PRODUCT_ID,
    "order_quantity",
    "line_total",
    "transaction_id",
    "account_id",
    "sales_channel",
    "ordered_at",
    "received_at",
)
LINES_PER_PRODUCT = """
SELECT customer_product_id, count(*) AS total_count, count(DISTINCT transaction_line_item_id) AS unique_count,
       sum(line_total) AS revenue
FROM transaction_line_item
GROUP BY customer_product_id"""
REVENUE_PER_UNIT = """
SELECT 'annual' AS namespace, p.category_name, count(*) AS line_count, sum(l.line_total) AS revenue
FROM annual.transaction_line_item l JOIN annual.product_data p USING (customer_product_id)
GROUP BY p.category_name
UNION ALL
SELECT 'weekly', p.category_name, count(*), sum(l.line_total)
FROM weekly.transaction_line_item l JOIN weekly.product_data p USING (customer_product_id)
GROUP BY p.category_name"""


class InjectedFailure(Exception):
    """Raised deliberately to simulate an interruption or failure."""


@empty_if_rejected(SUPPLIER_MART_SCHEMA)
def end_to_end(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    drop_date: str = CURRENT_DROP,
    tagger: Tagger | None = None,
) -> DataFrame:
    """Process one drop of five CSV files into eight published tables and return the published supplier ranking."""
    warehouse = warehouse or Warehouse.scratch(spark, catalog=True)
    landing = LandingCapture.read(spark, data_dir).lay_out_drops(drop_date)
    steps = build_insight_steps(tagger or _default_tagger(spark))
    flow_result = run_flow(
        warehouse, landing.folder.uri, landing.drop_names(drop_date), steps
    )
    return get_top_suppliers(flow_result.table(SUPPLIER_MART))


DROP_SUPPLIER_MART_SQL = f"""
WITH {LANDING_SQL}, {drop_tables_sql(CURRENT_DROP, CURRENT_DROP)}, {BOTH_MARTS_SQL}
SELECT * FROM supplier_mart WHERE {can_publish_sql(CURRENT_DROP)}"""


@empty_if_rejected(
    f"{build_schema_ddl(PRODUCT_ID, 'first_tags', 'llm_tags', 'tagged_by')}, failed_rows bigint"
)
def end_to_end_own_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    drop_date: str = CURRENT_DROP,
    primary: Tagger | None = None,
    backup: Tagger | None = None,
) -> DataFrame:
    """Run the flow with the `primary` tagger, retry failed rows with `backup`, and compare each row's responses.

    Both default to offline stubs. The primary stub fails when the description length is a multiple of four.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    primary = primary or Tagger.offline(
        LengthTagger("primary", fails_one_in=4), name="primary"
    )
    landing = LandingCapture.read(spark, data_dir).lay_out_drops(drop_date)
    flow_result = run_flow(
        warehouse,
        landing.folder.uri,
        landing.drop_names(drop_date),
        build_insight_steps(primary),
    )
    repaired_df = retry_failed_rows(
        warehouse, backup or Tagger.offline(LengthTagger("backup"), name="backup")
    ).rows
    errors_df = (
        flow_result.table(ENRICHED_PRODUCTS)
        .filter("failed")
        .groupBy("description")
        .agg(F.max("llm_tags").alias("error"))
    )
    responses_df = repaired_df.select(
        PRODUCT_ID, "description", "llm_tags", "tagged_by", "passes"
    )
    return join_lookup(responses_df, errors_df, "description", "left").selectExpr(
        PRODUCT_ID,
        "if(passes > 1, error, llm_tags) AS first_tags",
        "llm_tags",
        "tagged_by",
        f"{flow_result.failed_rows}L AS failed_rows",
    )


REPAIRED_FLOW_TAGS_SQL = f"""
WITH {LANDING_SQL}
SELECT customer_product_id, if(n % 4 = 0, 'Error: unavailable', 'primary ' || n) AS first_tags,
       client || ' ' || n AS llm_tags, client AS tagged_by, count(*) FILTER (n % 4 = 0) OVER () AS failed_rows
FROM (
    SELECT *, length(description) AS n, CASE WHEN n % 4 = 0 THEN 'backup' WHEN n > 0 THEN 'primary' END AS client
    FROM {typed_rows_sql(PRODUCTS, CURRENT_DROP)}
)
WHERE {can_publish_sql(CURRENT_DROP)}"""


@empty_if_rejected(PRODUCT_MART_SCHEMA)
def end_to_end_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    drop_date: str = CURRENT_DROP,
    tagger: Tagger | None = None,
) -> DataFrame:
    """Interrupt the flow after two imports and after enrichment, resume it, and return the published product mart.

    Each attempt resumes from persisted state only.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    landing = LandingCapture.read(spark, data_dir).lay_out_drops(drop_date)
    flow_id = new_run_id("flow")
    file_names = landing.drop_names(drop_date)

    def run_attempt(**options) -> None:
        steps = build_insight_steps(tagger or _default_tagger(spark))
        run_flow(
            warehouse.reopen(),
            landing.folder.uri,
            file_names,
            steps,
            flow_id=flow_id,
            **options,
        )

    with suppress(InjectedFailure):
        run_attempt(progress=_stop_after(list(IMPORTED_TABLES)[1]), at_once=1)
    with suppress(InjectedFailure):
        run_attempt(progress=_stop_after(ENRICHED_PRODUCTS))
    run_attempt()
    return warehouse.table(PRODUCT_MART)


DROP_PRODUCT_MART_SQL = f"""
WITH {LANDING_SQL}, {drop_tables_sql(CURRENT_DROP, CURRENT_DROP)}, {PRODUCT_MART_SQL}
SELECT * FROM product_mart WHERE {can_publish_sql(CURRENT_DROP)}"""


def ingest_audit_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Import and audit every drop, publish those that pass, and report the published state after each."""
    capture = LandingCapture.read(spark, data_dir)
    landing = capture.lay_out_drops(*capture.drop_dates())
    outcomes = ingest_drops(
        warehouse or Warehouse.scratch(spark, catalog=True), landing
    )
    report_df = create_report_df(
        spark,
        map(_outcome_row, outcomes),
        "drop_date string, outcome string, line_rows bigint, null_totals bigint, surplus_ids bigint, "
        "published_drop string, release int",
    )
    releases = {
        outcome.release.number: outcome.release
        for outcome in outcomes
        if LINE_ITEMS in outcome.release.tables
    }
    revenue_df = reduce(
        DataFrame.union,
        (
            release.table_with_defaults(LINE_ITEMS).selectExpr(
                str(n), "sum(line_total)"
            )
            for n, release in releases.items()
        ),
        create_report_df(spark, [], f"release int, published_revenue {TOTAL_TYPE}"),
    )
    return report_df.join(revenue_df, "release", "left").drop("release")


DROP_OUTCOMES_SQL = f"""
WITH {LANDING_SQL}, audited AS (
    SELECT drop_date, count(l.drop_date) AS line_rows, line_rows - count(line_total) AS null_totals,
           line_rows - count(DISTINCT transaction_line_item_id) AS surplus_ids, sum(line_total) AS revenue
    FROM (SELECT drop_date FROM sound_files WHERE table_name IS NOT NULL GROUP BY 1 HAVING count(*) = 5)
    LEFT JOIN {typed_rows_sql(LINE_ITEMS)} l USING (drop_date) GROUP BY drop_date
), outcomes AS (
    SELECT drop_date,
           CASE WHEN line_rows IS NULL THEN 'import_failed' WHEN null_totals + surplus_ids > 0 THEN 'audit_failed'
                ELSE 'published' END AS outcome,
           line_rows, null_totals, surplus_ids,
           max(if(outcome = 'published', drop_date, NULL)) OVER (ORDER BY drop_date) AS published_drop
    FROM (SELECT DISTINCT drop_date FROM files WHERE table_name IS NOT NULL) LEFT JOIN audited USING (drop_date)
)
SELECT outcomes.*, revenue::DECIMAL(28,2) AS published_revenue
FROM outcomes LEFT JOIN audited ON audited.drop_date = published_drop"""


def build_insights(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    tagger: Tagger | None = None,
) -> DataFrame:
    """Build the enriched catalog and both marts in isolation, publish them together, and return their combined rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.publish(
        stage_tables(warehouse, data_dir, LINE_ITEMS, PRODUCTS, SUPPLIER_LOOKUP)
    )
    build_tables(warehouse, build_insight_steps(tagger or _default_tagger(spark)))
    release = warehouse.published()

    def select_report_columns(
        table: str, label: str, tags: str = "NULL", revenue: str = "NULL"
    ) -> DataFrame:
        return release.table(table).selectExpr(
            f"{literal(table)} AS table_name",
            f"{label} AS label",
            f"string({tags}) AS llm_tags",
            f"cast({revenue} AS {GRAND_TOTAL_TYPE}) AS revenue",
        )

    return (
        select_report_columns(ENRICHED_PRODUCTS, PRODUCT_ID, tags="llm_tags")
        .union(select_report_columns(PRODUCT_MART, PRODUCT_ID, revenue="total_revenue"))
        .union(
            select_report_columns(
                SUPPLIER_MART, "supplier_name", revenue="total_supplier_revenue"
            )
        )
    )


INSIGHT_ROWS_SQL = f"""
WITH {BOTH_MARTS_SQL}
SELECT 'product_data_enriched' AS table_name, customer_product_id AS label, {OFFLINE_REPLY_SQL} AS llm_tags,
       NULL::DECIMAL(38,2) AS revenue
FROM product_data
UNION ALL SELECT 'top_selling_products', customer_product_id, NULL, total_revenue FROM product_mart
UNION ALL SELECT 'top_selling_suppliers', supplier_name, NULL, total_supplier_revenue FROM supplier_mart"""


@empty_if_rejected(
    f"{build_schema_ddl(*PRODUCT_KEY)}, published_revenue {TOTAL_TYPE}, preview_revenue {TOTAL_TYPE}"
)
def insights_preview(
    spark: SparkSession,
    data_dir: str,
    published: str = CURRENT_DROP,
    previewed: str = NEXT_DROP,
) -> DataFrame:
    """Publish one drop, build another drop's marts without publishing them, and compare revenue per product."""
    warehouse = Warehouse.scratch(spark)
    landing = LandingCapture.read(spark, data_dir).lay_out_drops(published, previewed)
    run_flow(
        warehouse,
        landing.folder.uri,
        landing.drop_names(published),
        build_insight_steps(tagger=None),
        checks=(),
    )
    staged_run = warehouse.begin("preview")
    import_files(staged_run, landing, landing.drop_names(previewed))
    preview = build_tables(
        warehouse, build_insight_steps(tagger=None), run_id=staged_run.id, publish=False
    )
    return compare_marts(
        published_revenue=warehouse.table(PRODUCT_MART),
        preview_revenue=preview.table(PRODUCT_MART),
    )


PREVIEW_COMPARISON_SQL = f"""
WITH {LANDING_SQL},
a AS (WITH {drop_tables_sql(CURRENT_DROP, CURRENT_DROP)}, {PRODUCT_MART_SQL} FROM product_mart),
b AS (WITH {drop_tables_sql(NEXT_DROP, NEXT_DROP)}, {PRODUCT_MART_SQL} FROM product_mart)
SELECT {", ".join(f"coalesce(a.{name}, b.{name}) AS {name}" for name in PRODUCT_KEY)},
       a.total_revenue AS published_revenue, b.total_revenue AS preview_revenue
FROM a FULL JOIN b ON {" AND ".join(f"a.{name} IS NOT DISTINCT FROM b.{name}" for name in PRODUCT_KEY)}
WHERE {can_import_sql(CURRENT_DROP)} AND {can_import_sql(NEXT_DROP)}"""


@empty_if_rejected("table_name string, source_drop string, row_count bigint")
def insights_failure_isolation(
    spark: SparkSession,
    data_dir: str,
    earlier: str = FIRST_DROP,
    later: str = CURRENT_DROP,
) -> DataFrame:
    """Run the flow on two drops, fail the second run's last step, and report each published table's source drop."""
    warehouse = Warehouse.scratch(spark)
    landing = LandingCapture.read(spark, data_dir).lay_out_drops(earlier, later)
    steps = build_insight_steps(Tagger.offline())
    run_flow(warehouse, landing.folder.uri, landing.drop_names(earlier), steps)
    try:
        failing_step = step(_fail, SUPPLIER_MART, steps[-1].inputs)
        run_flow(
            warehouse,
            landing.folder.uri,
            landing.drop_names(later),
            [*steps[:-1], failing_step],
        )
    except StepFailed as exc:
        if not isinstance(exc.__cause__, InjectedFailure):
            raise
        log.warning(
            "%s; it keeps %s for inspection",
            exc,
            sorted(warehouse.run(exc.run_id).stored),
        )
    return describe_tables(warehouse.published()).select(
        "table_name", "source_drop", "row_count"
    )


SURVIVING_TABLES_SQL = f"""
WITH {LANDING_SQL}, {drop_tables_sql(FIRST_DROP, FIRST_DROP)}, {BOTH_MARTS_SQL}
SELECT * FROM (
    SELECT f.table_name, f.drop_date AS source_drop, count(record_id) AS row_count
    FROM files f LEFT JOIN records USING (file_name) WHERE f.drop_date = '{CURRENT_DROP}' GROUP BY ALL
    UNION ALL SELECT 'product_data_enriched', '{FIRST_DROP}', count(*) FROM product_data
    UNION ALL SELECT 'top_selling_products', '{FIRST_DROP}', count(*) FROM product_mart
    UNION ALL SELECT 'top_selling_suppliers', '{FIRST_DROP}', count(*) FROM supplier_mart
)
WHERE {can_publish_sql(FIRST_DROP)} AND {can_publish_sql(CURRENT_DROP)}"""


@empty_if_rejected(
    f"stage int, table_name string, row_count bigint, column_names string, revenue {TOTAL_TYPE}"
)
def publish_rollback(
    spark: SparkSession,
    data_dir: str,
    earlier: str = FIRST_DROP,
    later: str = CURRENT_DROP,
) -> DataFrame:
    """Publish two drops, roll back to the first, and describe the tables visible to a new session after each stage."""
    warehouse = Warehouse.scratch(spark)
    landing = LandingCapture.read(spark, data_dir).lay_out_drops(earlier, later)

    def describe_published_tables(stage: int) -> DataFrame:
        release = warehouse.reopen(spark.newSession()).published()
        summary_df = describe_tables(TableSet(spark, release.tables))
        return summary_df.selectExpr(
            f"{stage} AS stage", "table_name", "row_count", "column_names", "revenue"
        )

    first_run = ingest(warehouse, landing, landing.drop_names(earlier))
    first_summary_df = describe_published_tables(1)
    ingest(warehouse, landing, landing.drop_names(later))
    second_summary_df = describe_published_tables(2)
    warehouse.roll_back(first_run.id)
    return first_summary_df.union(second_summary_df).union(describe_published_tables(3))


ROLLBACK_STAGES_SQL = f"""
WITH {LANDING_SQL}
SELECT stage, f.table_name, count(record_id) AS row_count, array_to_string(header, ',') AS column_names,
       (sum(try_cast(cell['line_total'] AS DECIMAL(18,2)))
            FILTER (f.table_name = 'transaction_line_item'))::DECIMAL(28,2) AS revenue
FROM (VALUES (1, '{FIRST_DROP}'), (2, '{CURRENT_DROP}'), (3, '{FIRST_DROP}')) stages (stage, drop_date)
JOIN files f USING (drop_date) LEFT JOIN records USING (file_name)
WHERE {can_publish_sql(FIRST_DROP)} AND {can_publish_sql(CURRENT_DROP)} GROUP BY stage, f.table_name, header"""


@empty_if_rejected(PRODUCT_MART_SCHEMA)
def partial_reload_merge(
    spark: SparkSession,
    data_dir: str,
    complete: str = FIRST_DROP,
    catalog_only: str = NEXT_DROP,
) -> DataFrame:
    """Publish one drop, merge in only the catalog files from another, and return the rebuilt product mart."""
    warehouse = Warehouse.scratch(spark)
    capture = LandingCapture.read(spark, data_dir)
    all_files = capture.drop_names(complete)
    catalog_files = capture.drop_names(catalog_only, [PRODUCTS, SUPPLIER_LOOKUP])
    landing = capture.lay_out([*all_files, *catalog_files])
    ingest(warehouse, landing, all_files)
    return run_flow(
        warehouse, landing.folder.uri, catalog_files, build_insight_steps(tagger=None)
    ).table(PRODUCT_MART)


MIXED_PRODUCT_MART_SQL = f"""
WITH {LANDING_SQL}, {drop_tables_sql(FIRST_DROP, NEXT_DROP)}, {PRODUCT_MART_SQL}
SELECT * FROM product_mart WHERE {can_publish_sql(FIRST_DROP)} AND {can_import_sql(NEXT_DROP, PRODUCTS, SUPPLIER_LOOKUP)}"""


@empty_if_rejected(build_schema_ddl(*_LINES_WITH_CHANNEL))
def materialize_replace(
    spark: SparkSession,
    data_dir: str,
    drop_dates: tuple[str, ...] = (FIRST_DROP, CURRENT_DROP, CURRENT_DROP),
) -> DataFrame:
    """Load line item files sequentially into one table, overwriting both its data and schema on each load."""
    warehouse = Warehouse.scratch(spark)
    file_names = [
        format_drop_file_name(drop_date, LINE_ITEMS) for drop_date in drop_dates
    ]
    landing = LandingCapture.read(spark, data_dir).lay_out(file_names)
    for file_name in file_names:
        reload_table(warehouse, landing, file_name, LINE_ITEMS)
    return (
        warehouse.published()
        .table_with_defaults(LINE_ITEMS, "sales_channel")
        .select(*_LINES_WITH_CHANNEL)
    )


RELOADED_LINES_SQL = f"""
WITH {LANDING_SQL}
SELECT {", ".join(_LINES_WITH_CHANNEL)} FROM {typed_rows_sql(LINE_ITEMS, CURRENT_DROP, "sales_channel")}
WHERE {can_import_sql(FIRST_DROP, LINE_ITEMS)} AND {can_import_sql(CURRENT_DROP, LINE_ITEMS)}"""


@empty_if_rejected(
    f"ref string, {PRODUCT_ID} string, total_count bigint, unique_count bigint, revenue {TOTAL_TYPE}"
)
def sql_query(
    spark: SparkSession,
    data_dir: str,
    published: str = CURRENT_DROP,
    staged: str = NEXT_DROP,
) -> DataFrame:
    """Run the same SQL query against the published and staged line items."""
    warehouse = Warehouse.scratch(spark)
    published_file, staged_file = (
        format_drop_file_name(drop_date, LINE_ITEMS)
        for drop_date in (published, staged)
    )
    landing = LandingCapture.read(spark, data_dir).lay_out(
        [published_file, staged_file]
    )
    published_run, staged_run = (warehouse.begin("import") for _ in range(2))
    import_args = [
        (published_run, landing, [published_file]),
        (staged_run, landing, [staged_file]),
    ]
    run_concurrently(spark, lambda args: import_files(*args), import_args)
    warehouse.publish(published_run)
    return _query_published_and_staged(warehouse, LINES_PER_PRODUCT, staged_run)


LINES_PER_PRODUCT_AND_RUN_SQL = f"""
WITH {LANDING_SQL}
SELECT if(drop_date = '{CURRENT_DROP}', 'published', 'staged') AS ref, customer_product_id, count(*) AS total_count,
       count(DISTINCT transaction_line_item_id) AS unique_count, sum(line_total)::DECIMAL(28,2) AS revenue
FROM {typed_rows_sql(LINE_ITEMS)}
WHERE drop_date IN ('{CURRENT_DROP}', '{NEXT_DROP}')
  AND {can_import_sql(CURRENT_DROP, LINE_ITEMS)} AND {can_import_sql(NEXT_DROP, LINE_ITEMS)}
GROUP BY ALL"""


@empty_if_rejected(
    f"ref string, namespace string, category_name string, line_count bigint, revenue {TOTAL_TYPE}"
)
def sql_across_namespaces(
    spark: SparkSession,
    data_dir: str,
    published: str = CURRENT_DROP,
    staged: str = NEXT_DROP,
) -> DataFrame:
    """Query two business units in one SQL statement, first as published and then with one unit's staged line items."""
    annual, weekly = map(Warehouse.scratch(spark).beside, ("annual", "weekly"))
    capture = LandingCapture.read(spark, data_dir)
    published_files = capture.drop_names(published, [LINE_ITEMS, PRODUCTS])
    staged_files = capture.drop_names(staged, [LINE_ITEMS])
    landing = capture.lay_out([*published_files, *staged_files])
    annual.publish(stage_tables(annual, data_dir, LINE_ITEMS, PRODUCTS))
    ingest(weekly, landing, published_files, checks=())
    staged_run = weekly.begin("import")
    import_files(staged_run, landing, staged_files)
    for run_id in (None, staged_run.id):
        columns = weekly.sql(f"DESCRIBE weekly.{LINE_ITEMS}", run_id).collect()
        log.info(
            "line items of %s: %s",
            run_id or "the release",
            ", ".join(column.col_name for column in columns),
        )
    return _query_published_and_staged(weekly, REVENUE_PER_UNIT, staged_run)


UNIT_REVENUE_PER_RUN_SQL = f"""
WITH {LANDING_SQL}, pairs AS (
    SELECT unnest(['published', 'staged']) AS ref, 'annual' AS namespace, category_name, line_total
    FROM transaction_line_item JOIN product_data USING (customer_product_id)
    UNION ALL
    SELECT if(l.drop_date = '{CURRENT_DROP}', 'published', 'staged'), 'weekly', category_name, line_total
    FROM {typed_rows_sql(LINE_ITEMS)} l JOIN {typed_rows_sql(PRODUCTS, CURRENT_DROP)} p USING (customer_product_id)
    WHERE l.drop_date IN ('{CURRENT_DROP}', '{NEXT_DROP}')
)
SELECT ref, namespace, category_name, count(*) AS line_count, sum(line_total)::DECIMAL(28,2) AS revenue FROM pairs
WHERE {can_import_sql(CURRENT_DROP, LINE_ITEMS, PRODUCTS)} AND {can_import_sql(NEXT_DROP, LINE_ITEMS)} GROUP BY ALL"""


def publish_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the five Parquet tables, publish them in one step, and summarize the resulting release."""
    warehouse = warehouse or Warehouse.scratch(spark, catalog=True)
    release = warehouse.publish(stage_tables(warehouse, data_dir, *IMPORTED_TABLES))
    return describe_tables(release).select("table_name", "row_count", "revenue")


PUBLISHED_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
               {"sum(line_total)" if table == LINE_ITEMS else "NULL"}::DECIMAL(28,2) AS revenue FROM {table}"""
    for table in IMPORTED_TABLES
)


def _default_tagger(spark: SparkSession) -> Tagger:
    model = get_configured_model(spark)
    return Tagger(model) if model else Tagger.offline()


def _query_published_and_staged(
    warehouse: Warehouse, statement: str, staged_run: Run
) -> DataFrame:
    published_df = warehouse.sql(statement).selectExpr("'published' AS ref", "*")
    return published_df.union(
        warehouse.sql(statement, staged_run.id).selectExpr("'staged'", "*")
    )


def _outcome_row(outcome: DropOutcome) -> tuple:
    report, release = outcome.report, outcome.release
    metrics = (None, None, None)
    if report:
        metrics = (
            report.row_counts[LINE_ITEMS],
            report.violations[LINE_TOTAL_NOT_NULL],
            report.violations[LINE_ID_UNIQUE],
        )
    return (
        outcome.drop_date,
        outcome.status,
        *metrics,
        release.source_drop(LINE_ITEMS),
        release.number,
    )


def _stop_after(last_table: str) -> ProgressCallback:
    def on_progress(table: str) -> None:
        if table == last_table:
            raise InjectedFailure(f"stopped after {table}")

    return on_progress


def _fail(*tables: DataFrame) -> DataFrame:
    raise InjectedFailure("made to fail")
