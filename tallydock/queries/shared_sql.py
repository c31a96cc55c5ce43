"""DuckDB SQL fragments shared by the `*_SQL` statements."""

from tallydock.schema import COLUMN_TYPES, IMPORTED_TABLES

OFFLINE_REPLY_SQL = """
if(description IS NULL, NULL, coalesce(array_to_string(
    list_sort(list_distinct([word FOR word IN string_split(description, ' ') IF word != ''])), ', '), ''))"""

LINE_PRODUCT_JOIN_SQL = """
pairs AS (
    SELECT l.*, p.product_name, p.sku, p.category_name, p.unit_cost
    FROM transaction_line_item l JOIN product_data p USING (customer_product_id)
)"""

PRODUCT_MART_SQL = f"""{LINE_PRODUCT_JOIN_SQL},
product_mart AS (
    SELECT customer_product_id, product_name, sku, category_name,
           sum(order_quantity)::BIGINT AS total_units_sold, sum(line_total)::DECIMAL(28,2) AS total_revenue
    FROM pairs GROUP BY ALL
)"""

BOTH_MARTS_SQL = f"""{PRODUCT_MART_SQL},
supplier_mart AS (
    SELECT supplier_name, sum(total_revenue) AS total_supplier_revenue
    FROM product_mart JOIN supplier_sku_lookup USING (sku)
    GROUP BY ALL ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 10
)"""

_DROP_FILE_PATTERN = rf"sales-(\d{{4}}-\d\d-\d\d)-({'|'.join(IMPORTED_TABLES)})\.csv"
_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\n]*)'
_TYPE_CASES_SQL = " ".join(
    f"WHEN '{name}' THEN '{data_type}'" for name, data_type in COLUMN_TYPES.items()
)

# CTEs: `files` is the file listing, `cells` has one row per field of each structurally valid record, `records` has
# one row per record, and `sound_files` lists the files that can be imported.
LANDING_SQL = rf"""
files AS MATERIALIZED (
    SELECT file_name, string_split(header_line, ',') AS header,
           nullif(regexp_extract(file_name, '^{_DROP_FILE_PATTERN}$', 1), '') AS drop_date,
           nullif(regexp_extract(file_name, '^{_DROP_FILE_PATTERN}$', 2), '') AS table_name
    FROM landing_file
), split AS MATERIALIZED (
    SELECT *, regexp_extract_all(record_text || ',', '{_CSV_FIELD_PATTERN},', 1) AS fields,
           regexp_full_match(record_text || ',', '({_CSV_FIELD_PATTERN},)*') AND len(fields) = len(header) AS shaped
    FROM landing_record JOIN files USING (file_name) WHERE header IS NOT NULL
), cells AS MATERIALIZED (
    SELECT record_id, file_name, position::INT AS position, column_name,
           nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') AS value,
           regexp_full_match(value, '-?\d+') AND try_cast(value AS BIGINT) IS NOT NULL AS is_bigint,
           regexp_full_match(value, '-?\d+(\.\d+)?') AS is_number,
           regexp_full_match(value, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ') AND value NOT LIKE '0000%'
               AND try_cast(value[:10] AS DATE) IS NOT NULL AS is_timestamp,
           value IS NULL OR CASE (CASE column_name {_TYPE_CASES_SQL} END)
               WHEN 'bigint' THEN is_bigint
               WHEN 'timestamp' THEN is_timestamp
               WHEN 'decimal(18,2)' THEN regexp_full_match(value, '-?0*\d{{1,16}}(\.\d{{1,2}}0*)?')
               WHEN 'decimal(18,4)' THEN regexp_full_match(value, '-?0*\d{{1,14}}(\.\d{{1,4}}0*)?')
               ELSE true
           END AS fits
    FROM (
        SELECT record_id, file_name, generate_subscripts(fields, 1) AS position, unnest(header) AS column_name,
               unnest(fields) AS field
        FROM split WHERE shaped
    )
), records AS MATERIALIZED (
    SELECT record_id, file_name, drop_date, table_name, record_text, cell, null_cells, bad_column,
           CASE WHEN NOT shaped THEN 'bad_shape' WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason
    FROM split LEFT JOIN (
        SELECT record_id, map_from_entries(list((column_name, value))) AS cell, count(*) - count(value) AS null_cells,
               arg_min(column_name, position) FILTER (NOT fits) AS bad_column
        FROM cells GROUP BY record_id
    ) USING (record_id)
), sound_files AS (
    SELECT * FROM files
    WHERE header IS NOT NULL AND file_name NOT IN (SELECT file_name FROM records WHERE reason IS NOT NULL)
)"""


def typed_rows_sql(
    table: str, drop_date: str | None = None, *extra_columns: str
) -> str:
    """Build a subquery returning a table's well-formed records as typed rows, optionally filtered by drop date."""
    columns = ", ".join(
        f"try_cast(cell['{name}'] AS {COLUMN_TYPES.get(name, 'string').replace('timestamp', 'timestamptz')}) AS {name}"
        for name in [*IMPORTED_TABLES[table], *extra_columns]
    )
    date_filter = f"AND drop_date = '{drop_date}'" if drop_date else ""
    return f"(SELECT drop_date, {columns} FROM records WHERE reason IS NULL AND table_name = '{table}' {date_filter})"


def drop_tables_sql(lines_date: str, catalog_date: str) -> str:
    """Build CTEs that shadow the marts' Parquet source tables with data from the given drop dates."""
    drop_dates = {
        "transaction_line_item": lines_date,
        "product_data": catalog_date,
        "supplier_sku_lookup": catalog_date,
    }
    return ", ".join(
        f"{table} AS {typed_rows_sql(table, drop_date)}"
        for table, drop_date in drop_dates.items()
    )


def can_import_sql(drop_date: str, *tables: str) -> str:
    """Build a predicate checking that a drop's files for `tables` (all five by default) can be imported."""
    required = list(tables or IMPORTED_TABLES)
    return f"""(
        SELECT count(*) = {len(required)} FROM sound_files WHERE drop_date = '{drop_date}' AND table_name IN {required})"""


def can_publish_sql(drop_date: str) -> str:
    """Build a predicate checking that a drop can be imported and passes the not-null and uniqueness audits."""
    return f"""{can_import_sql(drop_date)} AND (
        SELECT count(*) = count(line_total) AND count(*) = count(DISTINCT transaction_line_item_id)
        FROM {typed_rows_sql("transaction_line_item", drop_date)})"""
