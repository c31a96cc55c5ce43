"""Test audits and reports against hand-calculated results on a small dataset with nulls, duplicates and ties."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tallydock.operators.costing import revenue_bridge
from tallydock.plans.margins import costed_sales
from tallydock.queries import audits, basics, landing, marts, opportunities, streams
from tallydock.schema import (
    ACCOUNTS,
    CATEGORIES,
    LINE_ID,
    LINE_ITEMS,
    PRODUCT_ID,
    PRODUCTS,
    SUPPLIER_LOOKUP,
)
from tests.support import (
    build_landing_rows,
    sort_rows,
    collect_sorted_rows,
    write_tables,
)

LINES = [
    ("L1", "A", 2, "10.00", "T1", 1, "2024-08-31T23:30:00", "2024-09-01T23:30:00"),
    ("L1", "A", 2, "10.00", "T1", 1, "2024-08-31T23:30:00", "2024-09-01T23:30:01"),
    ("L2", "A", -1, "-5.00", "T2", 1, "2024-10-03"),
    ("L3", "B", 3, "30.00", "T3", 2, "2024-09-10"),
    (None, "C", None, None, None, 2),
    ("L4", "a", 1, "15.00", "T4", 2, "2024-12-31T23:59:59"),
    ("L5", None, 1, "7.00", "T5", 9, "2025-01-01"),
]
CATALOG = [
    ("A", "Lamp", "Home", 1, "", None, Decimal("3.75")),
    ("A", "Lamp", "Home", 1, "", None, Decimal("3.75")),
    ("B", "Bolt", "Home", 2, "bolt", None, Decimal("7.5001")),
    ("C", None, None, None, None, None, 1),
    (None, "Ghost", "Gone", 3, None, None, None),
]
LINE_HEADER = f"{LINE_ID},{PRODUCT_ID},order_quantity,line_total,ordered_at"
FILES = {
    "sales-2025-02-19-transaction_line_item.csv": [
        f"line_total,{LINE_ID},{PRODUCT_ID},order_quantity",
        "9,same,A,2",
        "5,copied,B,1",
        "5,copied,B,1",
        ",new,A,1",
        "x,broken,A,1",
    ],
    "sales-2025-02-12-transaction_line_item.csv": [
        LINE_HEADER,
        "same,A,2,9.00,2025-01-07T23:59:59Z",
        "copied,B,1,5.00,2025-01-20T00:00:00Z",
        "gone,A,1,4.00,2025-01-08T00:00:00Z",
        "gone,A,1,3.00,2024-12-31T00:00:00Z",
        ",A,1,1.00,",
    ],
    "sales-2025-01-01-product_data.csv": [
        f"{PRODUCT_ID},unit_cost",
        "A,1",
        "A,1",
        "B,4",
        ",9",
    ],
    "sales-2025-01-08-product_data.csv": [f"unit_cost,{PRODUCT_ID}", "2,A", "3,A"],
    "sales-2025-01-15-product_data.csv": [
        f"{PRODUCT_ID},unit_cost",
        "too,many,fields",
        "C,1",
    ],
    "sales-2025-01-22-product_data.csv": [f"{PRODUCT_ID},unit_cost", "A,1", "A,2"],
}
LAMP = ("A", "Lamp", 1, "Home")
BOLT = ("B", "Bolt", 2, "Home")
NAMELESS = ("C", None, None, None)
PRODUCT_TOTALS = [(*LAMP, 6, 30), (*BOLT, 3, 30), (*NAMELESS, None, None)]


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


EXPECTED = {
    audits.audit_references: [
        (LINE_ITEMS, PRODUCTS, PRODUCT_ID, 7, 1, 1, 1),
        (LINE_ITEMS, ACCOUNTS, "account_id", 7, 0, 1, 1),
        (PRODUCTS, SUPPLIER_LOOKUP, "sku", 5, 1, 1, 1),
        (SUPPLIER_LOOKUP, PRODUCTS, "sku", 7, 1, 1, 1),
        (PRODUCTS, CATEGORIES, "category_name", 5, 1, 1, 1),
    ],
    audits.product_key_conflicts: [("A", 2, 1, 15, 15)],
    audits.revenue_reconciliation: [(67, 22, 15, 60, 0, 90, 150)],
    marts.top_products_per_category: [
        ("Home", 1, "A", "Lamp", 1, 6, 30),
        ("Home", 2, "B", "Bolt", 2, 3, 30),
        (None, 1, "C", None, None, None, None),
    ],
    marts.category_month_revenue: [
        ("category_month", "Home", "2024-08", 4, 8, 40),
        ("category_month", "Home", "2024-09", 1, 3, 30),
        ("category_month", "Home", "2024-10", 2, -2, -10),
        ("category_month", None, None, 1, None, None),
        ("category", "Home", None, 7, 9, 60),
        ("category", None, None, 1, None, None),
        ("month", None, "2024-08", 4, 8, 40),
        ("month", None, "2024-09", 1, 3, 30),
        ("month", None, "2024-10", 2, -2, -10),
        ("month", None, None, 1, None, None),
        ("total", None, None, 8, 9, 60),
    ],
    marts.monthly_top_suppliers: [
        ("2024-08", 1, "Alder", 80, None),
        ("2024-08", 2, "Birch", 40, None),
        ("2024-09", 1, "Birch", 30, 2),
        ("2024-09", 2, None, 30, None),
        ("2024-10", 1, "Birch", -10, 1),
        ("2024-10", 2, "Alder", -20, None),
    ],
    marts.top_supplier_drilldown: [
        ("Alder", "A", 1, 60, 60),
        ("Birch", "A", 1, 30, 60),
        ("Birch", "B", 2, 30, 60),
        (None, "B", 2, 30, 30),
    ],
    marts.supplier_revenue_split: [("Alder", 1, 15.0, 0), ("Birch", 2, 45.0, 30)],
    marts.table_function: [
        ("A", 30, Decimal("22.5"), Decimal("7.5"), False),
        ("B", 30, Decimal("22.5003"), Decimal("7.4997"), True),
    ],
    marts.revenue_change_bridge: [
        ("2024-Q4", "A", 20, 0, 0, 0, -20),
        ("2024-Q4", "B", 30, 0, 0, 0, -30),
        ("2024-Q4", "a", 0, 15, 0, 0, 15),
    ],
    opportunities.account_revenue_mart: [
        (1, "Bar", "Retail", 2, 1, 15, at("2024-10-03")),
        (2, None, None, 2, 3, 45, at("2024-12-31T23:59:59")),
        (3, "Idle", "Trade", 0, 0, 0, None),
    ],
    opportunities.declining_accounts: [(1, 20, -5, 25)],
    streams.stream_hourly_revenue: [
        (at("2024-08-31T23:00"), 1, 10, 1, 10),
        (at("2024-09-10"), 1, 30, 0, 0),
        (at("2024-10-03"), 1, -5, 0, 0),
        (at("2024-12-31T23:00"), 1, 15, 0, 0),
        (at("2025-01-01"), 1, 7, 0, 0),
    ],
    landing.schema_drift_report: [
        (LINE_ITEMS, "2025-02-19", "line_total", "retyped", "double", "string"),
        (LINE_ITEMS, "2025-02-19", "ordered_at", "removed", "timestamp", None),
    ],
    landing.staged_vs_published_diff: [
        ("copied", "changed", 1, 2, 5),
        ("gone", "removed", 2, 0, -7),
        ("new", "added", 0, 1, 0),
    ],
    landing.line_item_upsert: [
        ("same", "A", 2, 9, None, "2025-02-19", "2025-02-12"),
        ("copied", "B", 1, 5, None, "2025-02-19", "2025-02-12"),
        ("gone", "A", 1, 4, None, "2025-02-12", "2025-02-12"),
    ],
    landing.product_version_history: [
        ("A", None, None, 1, "2025-01-01", "2025-01-08"),
        ("A", None, None, 1, "2025-01-22", None),
        ("A", None, None, 2, "2025-01-08", None),
        ("A", None, None, 3, "2025-01-08", "2025-01-22"),
        ("B", None, None, 4, "2025-01-01", "2025-01-08"),
    ],
    landing.margin_at_order_time: [
        ("same", "A", at("2025-01-07T23:59:59"), "2025-01-01", 1, 7),
        ("copied", "B", at("2025-01-20"), "2025-01-01", 4, 1),
        ("gone", "A", at("2025-01-08"), "2025-01-08", 3, 1),
        ("gone", "A", at("2024-12-31"), None, None, None),
        (None, "A", None, None, None, None),
    ],
    basics.table_scan: CATALOG,
    basics.column_scan: [
        ("L1", 10),
        ("L1", 10),
        ("L2", -5),
        ("L3", 30),
        (None, None),
        ("L4", 15),
        ("L5", 7),
    ],
    basics.project_alias: [
        (line[1], line[2], line[3] and Decimal(line[3])) for line in LINES
    ],
    basics.append_column: [
        (*row, length)
        for row, length in zip(CATALOG, [100, 100, 104, None, None], strict=True)
    ],
    basics.join_sales_products: [
        *[("L1", *LAMP, 2, 10)] * 4,
        *[("L2", *LAMP, -1, -5)] * 2,
        ("L3", *BOLT, 3, 30),
        (None, *NAMELESS, None, None),
    ],
    basics.join_sales_suppliers: [
        *[("A", 1, "Alder", 30)] * 2,
        ("A", 1, "Birch", 30),
        ("B", 2, "Birch", 30),
        ("B", 2, None, 30),
    ],
    basics.group_sum: PRODUCT_TOTALS,
    basics.regroup_sum: [("Alder", 60), ("Birch", 60), (None, 30)],
    basics.count_rows: [(7,)],
    basics.count_distinct: [(LINE_ITEMS, LINE_ID, 5), (LINE_ITEMS, PRODUCT_ID, 4)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tables = {
        LINE_ITEMS: LINES,
        PRODUCTS: CATALOG,
        SUPPLIER_LOOKUP: [
            (1, "Alder"),
            (1, "Alder"),
            (1, "Birch"),
            (2, "Birch"),
            (2, None),
            (4, "Elm"),
            (None, "Fir"),
        ],
        ACCOUNTS: [
            (1, "Shop"),
            (1, "Bar", "Retail"),
            (2,),
            (3, "Idle", "Trade"),
            (None, "Nobody"),
        ],
        CATEGORIES: [("Home",), (None,)],
    }
    return write_tables(
        tmp_path_factory.mktemp("worked"), tables | build_landing_rows(FILES)
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, data_dir, query):
    assert collect_sorted_rows(query(spark, data_dir)) == sort_rows(EXPECTED[query])


def test_null_counts_exclude_empty_strings(spark, data_dir):
    report = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(audits.audit_nulls(spark, data_dir))
    }
    assert len(report) == 25
    assert (report[PRODUCTS, "description"], report[LINE_ITEMS, "account_id"]) == (
        (5, 2, True),
        (7, 0, False),
    )
    assert (LINE_ITEMS, "received_at", 5) in collect_sorted_rows(
        basics.count_nulls(spark, data_dir)
    )


def test_revenue_sort_breaks_ties_by_key_with_nulls_last(spark, data_dir):
    assert basics.sort_desc(spark, data_dir).collect() == PRODUCT_TOTALS
    assert basics.top_k(spark, data_dir, k=1).collect() == PRODUCT_TOTALS[:1]


def test_margin_steps_materialize_join_sum_as_decimal_and_publish_only_own_tables(
    spark, warehouse, tmp_path
):
    line_items = [("L", "A", 5 * 10**18, "1.00")] * 2
    data_dir = write_tables(
        tmp_path / "data", {LINE_ITEMS: line_items, PRODUCTS: CATALOG}
    )
    assert marts.table_function(spark, data_dir, warehouse).first().cost == 75 * 10**18
    assert warehouse.table(costed_sales.name).count() == 4
    assert len(warehouse.published().tables) == 2


def test_volume_effect_rounds_half_cent_away_from_zero(table):
    sales = [("up", 2, "0.05", "03-31"), ("up", 3, "1.00", "04-01")]
    sales += [("down", 2, "0.05", "01-01"), ("down", 1, "0", "06-30")]
    line_items_df = table(
        LINE_ITEMS, [(None, *sale[:3], None, None, f"2024-{sale[3]}") for sale in sales]
    )
    assert [
        (row[1], *map(str, row[4:]))
        for row in collect_sorted_rows(revenue_bridge(line_items_df))
    ] == [
        ("down", "-0.03", "-0.02", "0.00"),
        ("up", "0.03", "0.92", "0.00"),
    ]
