"""Names and column types of the sales tables."""

from collections.abc import Iterable, Sequence

LINE_ITEMS = "transaction_line_item"
PRODUCTS = "product_data"
SUPPLIER_LOOKUP = "supplier_sku_lookup"
ACCOUNTS = "account"
CATEGORIES = "product_category"

LANDING_FILES = "landing_file"
LANDING_RECORDS = "landing_record"
FEED_FILES = "feed_file"
FEED_RECORDS = "feed_record"
TAG_LABELS = "tag_label"
TAG_REPLIES = "tag_reply"
TAG_REVIEWS = "tag_review"

ENRICHED_PRODUCTS = "product_data_enriched"
PRODUCT_MART = "top_selling_products"
SUPPLIER_MART = "top_selling_suppliers"

LINE_ID = "transaction_line_item_id"
PRODUCT_ID = "customer_product_id"
# Identifies each row's target table when several imported tables are written in one job.
SPLIT_COLUMN = "_file"

# The five tables of a complete drop. No column is guaranteed to be non-null or unique; the audits check that.
IMPORTED_TABLES: dict[str, dict[str, str]] = {
    LINE_ITEMS: {
        "transaction_line_item_id": "string",
        "customer_product_id": "string",
        "order_quantity": "bigint",
        "line_total": "decimal(18,2)",
        "transaction_id": "string",
        "account_id": "bigint",
        "ordered_at": "timestamp",
        "received_at": "timestamp",
    },
    PRODUCTS: {
        "customer_product_id": "string",
        "product_name": "string",
        "category_name": "string",
        "sku": "bigint",
        "description": "string",
        "supplier_id": "string",
        "unit_cost": "decimal(18,4)",
    },
    SUPPLIER_LOOKUP: {
        "sku": "bigint",
        "supplier_name": "string",
        "supplier_id": "string",
    },
    ACCOUNTS: {
        "account_id": "bigint",
        "account_name": "string",
        "segment": "string",
        "region": "string",
        "parent_account_id": "bigint",
    },
    CATEGORIES: {"category_name": "string", "parent_category_name": "string"},
}

_LISTING_COLUMNS = {
    "file_name": "string",
    "landed_at": "timestamp",
    "header_line": "string",
}
_RECORD_COLUMNS = {
    "record_id": "bigint",
    "file_name": "string",
    "record_text": "string",
}

# All job inputs: the imported tables, two captured landing zones, logged replies, and manually reviewed tags.
INPUT_TABLES: dict[str, dict[str, str]] = IMPORTED_TABLES | {
    LANDING_FILES: _LISTING_COLUMNS,
    LANDING_RECORDS: _RECORD_COLUMNS,
    FEED_FILES: _LISTING_COLUMNS,
    FEED_RECORDS: _RECORD_COLUMNS,
    TAG_LABELS: {
        "label_id": "bigint",
        "description": "string",
        "reviewed_tags": "array<string>",
    },
    TAG_REPLIES: {"reply_id": "bigint", "description": "string", "llm_tags": "string"},
    TAG_REVIEWS: {
        "review_id": "bigint",
        "tag_a": "string",
        "tag_b": "string",
        "same_meaning": "boolean",
    },
}

# A column name has the same type in every table. Unlisted columns default to string.
COLUMN_TYPES: dict[str, str] = {
    name: dtype
    for columns in IMPORTED_TABLES.values()
    for name, dtype in columns.items()
}


def disambiguate_column_names(
    header: Sequence[str],
    known_columns: Iterable[str] = COLUMN_TYPES,
    reserved: Iterable[str] = (),
) -> list[str]:
    """Return column names for `header` that are unambiguous under Spark's case-insensitive resolution.

    A name is suffixed with its position if it is empty, is `reserved`, duplicates an earlier name, or differs from one
    of `known_columns` only by case. For example, `Line_Total` in the fourth column becomes `Line_Total#4`.
    """
    canonical_names = {name.lower(): name for name in known_columns}
    used_names = {"", "_metadata", SPLIT_COLUMN, *reserved}
    names = []
    for position, name in enumerate(header, 1):
        while (
            name.lower() in used_names
            or canonical_names.get(name.lower(), name) != name
        ):
            name = f"{name}#{position}"
        used_names.add(name.lower())
        names.append(name)
    return names


def build_schema_ddl(*columns: str) -> str:
    """Build a DDL schema string for `columns` using their known types, defaulting to string."""
    return ", ".join(f"{name} {COLUMN_TYPES.get(name, 'string')}" for name in columns)


PRODUCT_KEY = (PRODUCT_ID, "product_name", "sku", "category_name")
PRODUCT_MART_SCHEMA = f"{build_schema_ddl(*PRODUCT_KEY)}, total_units_sold bigint, total_revenue decimal(28,2)"
SUPPLIER_MART_SCHEMA = "supplier_name string, total_supplier_revenue decimal(38,2)"
