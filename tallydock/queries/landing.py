"""Inspect, import and archive landing zone files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.file_names import (
    format_drop_file_name,
    parse_file_name,
    parse_file_name_columns,
)
from tallydock.operators import landing_checks
from tallydock.operators.costing import (
    COST_COLUMNS,
    SALE_COLUMNS,
    compute_point_in_time_margins,
)
from tallydock.operators.csv_records import parse_csv_records, select_well_formed
from tallydock.operators.versions import LINE_CONTENT_COLUMNS, diff_lines
from tallydock.plans import archive, feeds, ingest, merges, repair
from tallydock.plans.inventory import describe_columns
from tallydock.queries.common import (
    CURRENT_DROP,
    NEXT_DROP,
    PREVIOUS_DROP,
    empty_if_rejected,
)
from tallydock.queries.shared_sql import LANDING_SQL, can_import_sql, typed_rows_sql
from tallydock.schema import (
    FEED_FILES,
    FEED_RECORDS,
    IMPORTED_TABLES,
    LINE_ID,
    LINE_ITEMS,
    PRODUCTS,
    build_schema_ddl,
)
from tallydock.session import materialize, create_report_df
from tallydock.sources.landing_capture import LandingCapture
from tallydock.sources.tables import read_table, read_tables
from tallydock.sources.warehouse import Warehouse

_STAGED_COLUMNS_SCHEMA = "table_name string, column_name string, file_name string, position int, row_count bigint, null_count bigint"


def route_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the drop date and table name, if present, from each landing file name."""
    return read_table(spark, data_dir, "landing_file").select(
        "file_name", *parse_file_name_columns("file_name")
    )


ROUTED_FILES_SQL = r"""
SELECT file_name, if(found.name = '', NULL, found.date) AS drop_date, nullif(found.name, '') AS table_name
FROM (
    SELECT file_name, regexp_extract(file_name, '(?s)sales-(\d{4}-\d\d-\d\d)-(.*?)\.csv', ['date', 'name']) AS found
    FROM landing_file
)"""


def landing_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landing file can be imported, with the reason for any failure."""
    return landing_checks.validate_files(LandingCapture.read(spark, data_dir))


_REQUIRED_COLUMNS_SQL = " ".join(
    f"WHEN '{table}' THEN {list(columns)}" for table, columns in IMPORTED_TABLES.items()
)
FILE_VALIDATION_SQL = f"""
WITH {LANDING_SQL}
SELECT file_name,
       CASE WHEN f.table_name IS NULL THEN 'stray'
            WHEN header IS NULL THEN 'zero_bytes'
            WHEN NOT list_has_all(header, CASE f.table_name {_REQUIRED_COLUMNS_SQL} END) THEN 'missing_columns'
            WHEN count(reason) > 0 THEN 'malformed'
            ELSE 'ok' END AS status,
       count(record_id) AS record_count,
       if(f.table_name IS NULL OR header IS NULL, NULL, count(reason)) AS malformed_count
FROM files f LEFT JOIN records USING (file_name) GROUP BY file_name, f.table_name, header"""


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each drop file's schema from its header and all of its values."""
    landing = LandingCapture.read(spark, data_dir)
    return landing_checks.infer_schemas(landing, landing.drop_files())


_INFERRED_SQL = f"""{LANDING_SQL}, inferred AS (
    SELECT file_name, table_name, drop_date, position::INT AS position, h.column_name,
           CASE WHEN bool_and(is_bigint) THEN 'bigint' WHEN bool_and(is_number) THEN 'double'
                WHEN bool_and(is_timestamp) THEN 'timestamp' ELSE 'string' END AS inferred_type
    FROM (SELECT *, generate_subscripts(header, 1) AS position, unnest(header) AS column_name FROM files) h
    LEFT JOIN (SELECT * FROM cells WHERE value IS NOT NULL) USING (file_name, position)
    WHERE table_name IS NOT NULL GROUP BY ALL
)"""
INFERRED_SCHEMAS_SQL = f"WITH {_INFERRED_SQL} SELECT file_name, position, column_name, inferred_type FROM inferred"


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in each table's inferred schema between drops."""
    return landing_checks.detect_schema_drift(LandingCapture.read(spark, data_dir))


SCHEMA_DRIFT_SQL = f"""
WITH {_INFERRED_SQL}, steps AS (
    SELECT table_name, drop_date AS later, lag(drop_date) OVER (PARTITION BY table_name ORDER BY drop_date) AS earlier
    FROM files WHERE file_name IN (SELECT file_name FROM records) QUALIFY earlier IS NOT NULL
)
SELECT table_name, later AS drop_date, column_name,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       old_type, new_type
FROM (
    SELECT table_name, later, column_name, min(inferred_type) FILTER (drop_date = earlier) AS old_type,
           min(inferred_type) FILTER (drop_date = later) AS new_type
    FROM steps JOIN inferred USING (table_name) GROUP BY ALL
)
WHERE old_type IS DISTINCT FROM new_type"""


@empty_if_rejected(build_schema_ddl(*IMPORTED_TABLES[PRODUCTS]))
def csv_import(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    drop_date: str = PREVIOUS_DROP,
) -> DataFrame:
    """Import one product catalog CSV into a typed staging table, preserving special characters."""
    file_name = format_drop_file_name(drop_date, PRODUCTS)
    run = (warehouse or Warehouse.scratch(spark)).begin("import")
    ingest.import_file(
        run,
        LandingCapture.read(spark, data_dir).lay_out([file_name]),
        file_name,
        PRODUCTS,
    )
    return run.table_with_defaults(PRODUCTS).select(*IMPORTED_TABLES[PRODUCTS])


IMPORTED_CATALOG_SQL = f"""
WITH {LANDING_SQL}
SELECT * EXCLUDE (drop_date) FROM {typed_rows_sql(PRODUCTS, PREVIOUS_DROP)}
WHERE {can_import_sql(PREVIOUS_DROP, PRODUCTS)}"""


@empty_if_rejected(
    "column_name string, stored_type string, row_count bigint, null_count bigint"
)
def csv_import_inferred(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    drop_date: str = CURRENT_DROP,
) -> DataFrame:
    """Stage a line-item file with an inferred schema and profile each stored column."""
    file_name = format_drop_file_name(drop_date, LINE_ITEMS)
    run = (warehouse or Warehouse.scratch(spark)).begin("import")
    landing = LandingCapture.read(spark, data_dir).lay_out([file_name])
    inferred_types = (
        landing_checks.infer_types(landing, file)
        if (file := landing.file(file_name))
        else {}
    )
    ingest.import_file(run, landing, file_name, LINE_ITEMS, inferred_types)
    return describe_columns(run, [LINE_ITEMS]).select(
        "column_name", "stored_type", "row_count", "null_count"
    )


INFERRED_IMPORT_SQL = f"""
WITH {_INFERRED_SQL}
SELECT inferred.column_name, inferred_type AS stored_type, count(record_id) AS row_count,
       count(record_id) - count(value) AS null_count
FROM inferred LEFT JOIN cells USING (file_name, position)
WHERE table_name = '{LINE_ITEMS}' AND drop_date = '{CURRENT_DROP}'
  AND file_name NOT IN (SELECT file_name FROM records WHERE reason = 'bad_shape')
GROUP BY ALL"""


@empty_if_rejected(_STAGED_COLUMNS_SCHEMA)
def multi_table_import(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    drop_date: str = CURRENT_DROP,
) -> DataFrame:
    """Stage all files for a drop date in one run, including unknown tables, and return row and null counts."""
    landing = LandingCapture.read(spark, data_dir)
    files = landing.listed(F.col("file_name").contains(drop_date))
    table_by_file = {
        file.name: parsed[1]
        for file in files
        if (parsed := parse_file_name(file.name, landing.prefix, drop_date))
    }
    run = (warehouse or Warehouse.scratch(spark)).begin("import")
    ingest.import_tables(run, landing.lay_out(table_by_file), table_by_file)
    return describe_columns(run, list(run.stored)).drop("stored_name", "stored_type")


STAGED_COLUMNS_SQL = rf"""
WITH {LANDING_SQL}, listed AS (
    SELECT file_name, header, regexp_extract(file_name, '(?s)sales-{CURRENT_DROP}-(.*?)\.csv', 1) AS target
    FROM files WHERE target != ''
), staged AS (
    SELECT *, generate_subscripts(header, 1) AS position, unnest(header) AS column_name
    FROM listed WHERE file_name IN (SELECT max(file_name) FROM listed GROUP BY target)
)
SELECT target AS table_name, staged.column_name, file_name, position::INT AS position,
       count(record_id) AS row_count, count(record_id) - count(value) AS null_count
FROM staged LEFT JOIN cells USING (file_name, position)
WHERE NOT EXISTS (FROM listed ANTI JOIN sound_files USING (file_name)) GROUP BY ALL"""


def feed_import(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage a new partner feed, inferring lossless types for codes and monetary values, and profile each column."""
    run = (warehouse or Warehouse.scratch(spark)).begin("feed")
    landing = LandingCapture(*read_tables(spark, data_dir, FEED_FILES, FEED_RECORDS))
    return describe_columns(run, feeds.import_feed(run, landing))


def csv_import_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage all drop files without failing on malformed records, and return the quarantined records with reasons."""
    landing = LandingCapture.read(spark, data_dir)
    run = (warehouse or Warehouse.scratch(spark)).begin("import")
    return archive.import_with_quarantine(run, landing, landing.drop_files())


QUARANTINED_RECORDS_SQL = f"""
WITH {LANDING_SQL}
SELECT file_name, record_text, reason, bad_column AS column_name
FROM records WHERE table_name IS NOT NULL AND reason IS NOT NULL"""


def raw_zone_archive(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Archive every drop as Parquet for debugging and return a summary of the archive."""
    landing = LandingCapture.read(spark, data_dir)
    archived = archive.archive_files(
        warehouse or Warehouse.scratch(spark), landing, landing.drop_files()
    )
    return archive.summarize_archive(archived)


ARCHIVE_SUMMARY_SQL = f"""
WITH {LANDING_SQL}
SELECT r.table_name, r.drop_date, count(*) AS row_count, len(header)::INT AS column_count,
       sum(null_cells)::BIGINT AS null_cells
FROM records r JOIN files USING (file_name) WHERE r.table_name IS NOT NULL AND reason IS NULL GROUP BY ALL"""


def rejected_drop_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage each drop's line items and return those that fail an audit."""
    warehouse = warehouse or Warehouse.scratch(spark)
    runs = repair.stage_line_items(warehouse, LandingCapture.read(spark, data_dir))
    return repair.find_audit_violations(warehouse, [run.id for run in runs])


INVALID_LINES_SQL = f"""
WITH {LANDING_SQL}
SELECT drop_date, transaction_line_item_id, customer_product_id, line_total,
       nullif(count(transaction_line_item_id) OVER (PARTITION BY drop_date, transaction_line_item_id), 0) AS id_rows
FROM {typed_rows_sql(LINE_ITEMS)}
WHERE drop_date IN (SELECT drop_date FROM sound_files WHERE table_name = 'transaction_line_item')
QUALIFY line_total IS NULL OR id_rows IS DISTINCT FROM 1"""


def staged_vs_published_diff(
    spark: SparkSession,
    data_dir: str,
    published: str = CURRENT_DROP,
    staged: str = NEXT_DROP,
) -> DataFrame:
    """Return the line items added, removed or changed in the `staged` drop relative to the `published` drop."""
    landing = LandingCapture.read(spark, data_dir)

    def read_line_items(drop_date: str) -> DataFrame:
        return select_well_formed(
            parse_csv_records(
                landing,
                landing.drop_files(LINE_ITEMS, drop_date),
                [LINE_ID, *LINE_CONTENT_COLUMNS],
            )
        )

    return diff_lines(read_line_items(published), read_line_items(staged))


_LINE_VERSIONS_SQL = """
    SELECT transaction_line_item_id, count(*) AS size, sum(line_total) AS revenue,
           list_sort(list((customer_product_id, order_quantity, line_total))) AS versions
    FROM {} WHERE transaction_line_item_id IS NOT NULL GROUP BY 1"""
LINE_DIFF_SQL = f"""
WITH {LANDING_SQL}, a AS ({_LINE_VERSIONS_SQL.format(typed_rows_sql(LINE_ITEMS, CURRENT_DROP))}),
b AS ({_LINE_VERSIONS_SQL.format(typed_rows_sql(LINE_ITEMS, NEXT_DROP))})
SELECT transaction_line_item_id,
       CASE WHEN a.size IS NULL THEN 'added' WHEN b.size IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(a.size, 0) AS old_rows, coalesce(b.size, 0) AS new_rows,
       coalesce(b.revenue, 0) - coalesce(a.revenue, 0) AS revenue_delta
FROM a FULL JOIN b USING (transaction_line_item_id) WHERE a.versions IS DISTINCT FROM b.versions"""


def line_item_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert line items from all drops into one table by ID, processing files in arrival order."""
    warehouse = warehouse or Warehouse.scratch(spark)
    landing = LandingCapture.read(spark, data_dir)
    history = create_report_df(spark, [], merges.LINE_HISTORY_SCHEMA)
    for file in sorted(
        landing.drop_files(LINE_ITEMS), key=lambda file: file.landed_micros
    ):
        if file.header:
            history = merges.upsert_line_items(warehouse, landing, file)
    return history


LINE_HISTORY_SQL = f"""
WITH {LANDING_SQL}
SELECT DISTINCT ON (transaction_line_item_id)
       transaction_line_item_id, customer_product_id, order_quantity, line_total, received_at, drop_date,
       min(drop_date) OVER (PARTITION BY transaction_line_item_id) AS first_drop
FROM {typed_rows_sql(LINE_ITEMS)} WHERE transaction_line_item_id IS NOT NULL AND line_total IS NOT NULL
ORDER BY drop_date DESC, received_at DESC NULLS LAST, line_total DESC, order_quantity DESC NULLS LAST,
         customer_product_id DESC NULLS LAST"""


def product_version_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and store an SCD Type 2 history of product name, category and cost from the catalog snapshots."""
    return merges.store_product_history(
        warehouse or Warehouse.scratch(spark), LandingCapture.read(spark, data_dir)
    )


PRODUCT_HISTORY_SQL = f"""
WITH {LANDING_SQL}, snapshots AS (
    SELECT drop_date, row_number() OVER w AS nth, lead(drop_date) OVER w AS next_date
    FROM sound_files WHERE table_name = 'product_data' WINDOW w AS (ORDER BY drop_date)
), sightings AS (
    SELECT customer_product_id, product_name, category_name, unit_cost, drop_date, next_date,
           nth - dense_rank() OVER (
               PARTITION BY customer_product_id, product_name, category_name, unit_cost ORDER BY nth) AS stretch
    FROM {typed_rows_sql(PRODUCTS)} JOIN snapshots USING (drop_date) WHERE customer_product_id IS NOT NULL
)
SELECT customer_product_id, product_name, category_name, unit_cost, min(drop_date) AS valid_from,
       last(next_date ORDER BY drop_date) AS valid_to
FROM sightings GROUP BY customer_product_id, product_name, category_name, unit_cost, stretch"""


def margin_at_order_time(
    spark: SparkSession, data_dir: str, drop_date: str = CURRENT_DROP
) -> DataFrame:
    """Compute the margin of each line item in a drop using the catalog cost as of its order date."""
    landing = LandingCapture.read(spark, data_dir)
    lines = select_well_formed(
        parse_csv_records(
            landing, landing.drop_files(LINE_ITEMS, drop_date), SALE_COLUMNS
        )
    )
    costs = select_well_formed(
        parse_csv_records(landing, landing.drop_files(PRODUCTS), COST_COLUMNS),
        "drop_date",
    )
    return compute_point_in_time_margins(materialize(lines), costs)


MARGINS_AS_ORDERED_SQL = f"""
WITH {LANDING_SQL}, costs AS (
    SELECT customer_product_id, drop_date AS cost_date, max(unit_cost) AS unit_cost
    FROM {typed_rows_sql(PRODUCTS)} WHERE unit_cost IS NOT NULL GROUP BY ALL
)
SELECT transaction_line_item_id, l.customer_product_id, ordered_at, cost_date, unit_cost,
       line_total - order_quantity * unit_cost::DECIMAL(38,4) AS margin
FROM {typed_rows_sql(LINE_ITEMS, CURRENT_DROP)} l ASOF LEFT JOIN costs c
  ON l.customer_product_id = c.customer_product_id AND strftime(timezone('UTC', ordered_at), '%Y-%m-%d') >= cost_date"""
