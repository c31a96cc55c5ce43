"""Tests that header matching is case-sensitive, even though Spark column names are case-insensitive."""

from decimal import Decimal

import pytest

from tallydock.queries import flows, landing, streams
from tallydock.queries.common import CURRENT_DROP, FIRST_DROP, NEXT_DROP, PREVIOUS_DROP
from tests.small_drop import build_small_drop
from tests.support import build_landing_rows, collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def miscased(tmp_path_factory) -> str:
    lines = [
        "transaction_line_item_id,customer_product_id,Line_Total,Sales_Channel",
        "T-1,P-1,40.00,web",
    ]
    files = build_small_drop(transaction_line_item=lines)
    files |= {
        f"sales-{date}-transaction_line_item.csv": lines
        for date in (FIRST_DROP, NEXT_DROP)
    }
    files[f"sales-{PREVIOUS_DROP}-product_data.csv"] = [
        "customer_product_id,SKU",
        "P-1,abc",
    ]
    return write_tables(tmp_path_factory.mktemp("miscased"), build_landing_rows(files))


@pytest.fixture(scope="module")
def clashing(tmp_path_factory) -> str:
    lines = [
        "transaction_line_item_id,line_total,drop_date,_file,note,NOTE",
        "T-1,40.00,never,x,a,b",
    ]
    accounts = [
        "Region,region,,account_id,account_id",
        "East,,x,1,2",
        "East,West,x,1,two",
    ]
    files = build_small_drop(transaction_line_item=lines, account=accounts[:2])
    files[f"sales-{NEXT_DROP}-account.csv"] = accounts
    return write_tables(tmp_path_factory.mktemp("clashing"), build_landing_rows(files))


def test_miscased_line_total_is_treated_as_missing_and_fails_audit(spark, miscased):
    outcomes = collect_sorted_rows(flows.ingest_audit_publish(spark, miscased))
    assert (CURRENT_DROP, "audit_failed", 1, 1, 0, None, None) in outcomes
    assert collect_sorted_rows(flows.end_to_end(spark, miscased)) == []
    assert (CURRENT_DROP, "T-1", "P-1", None, 1) in collect_sorted_rows(
        landing.rejected_drop_rows(spark, miscased)
    )


def test_miscased_column_reads_as_typed_null(spark, miscased):
    reloaded_df = flows.materialize_replace(spark, miscased)
    assert (
        dict(reloaded_df.dtypes)["line_total"],
        collect_sorted_rows(reloaded_df),
    ) == ("decimal(18,2)", [("T-1", "P-1", *[None] * 7)])
    revenue_df = flows.sql_query(spark, miscased).select("revenue")
    assert (revenue_df.dtypes, collect_sorted_rows(revenue_df)) == (
        [("revenue", "decimal(28,2)")],
        [(None,)] * 2,
    )
    imported_df = landing.csv_import(spark, miscased).select("sku")
    assert (imported_df.dtypes, collect_sorted_rows(imported_df)) == (
        [("sku", "bigint")],
        [(None,)],
    )


def test_column_name_collisions_do_not_abort_imports(spark, clashing):
    assert collect_sorted_rows(flows.ingest_audit_publish(spark, clashing))[0][:2] == (
        CURRENT_DROP,
        "published",
    )
    columns_df = landing.multi_table_import(spark, clashing).filter(
        "table_name = 'account'"
    )
    assert collect_sorted_rows(
        columns_df.select("position", "column_name", "null_count")
    ) == [
        (1, "Region", 0),
        (2, "region", 1),
        (3, "", 0),
        (4, "account_id", 0),
        (5, "account_id", 0),
    ]
    (quarantined_row,) = collect_sorted_rows(
        landing.csv_import_quarantine(spark, clashing)
    )
    assert quarantined_row[1:] == ("East,West,x,1,two", "bad_value", "account_id")
    assert ("account", CURRENT_DROP, 1, 5, 1) in collect_sorted_rows(
        landing.raw_zone_archive(spark, clashing)
    )
    streamed_rows = collect_sorted_rows(streams.stream_landing_import(spark, clashing))
    assert streamed_rows == [(CURRENT_DROP, "T-1", None, None, Decimal("40.00"), None)]
