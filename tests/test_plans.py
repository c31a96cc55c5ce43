"""Tests that physical plans scale to large data: scans, shuffles, broadcasts and skew handling."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock import session
from tallydock.learning.phrase_rules import predict_class
from tallydock.learning.recommendations import train_recommender
from tallydock.operators import baskets, skew
from tallydock.operators.accounts import find_underpriced_sales
from tallydock.operators.csv_records import parse_csv_records, select_well_formed
from tallydock.operators.landing_checks import infer_schemas
from tallydock.operators.marts import compute_product_totals
from tallydock.operators.skew import join_lookup
from tallydock.queries import basics, estimates, landing, marts, opportunities, tagging
from tallydock.schema import LINE_ITEMS
from tallydock.sources.landing_capture import LandingCapture
from tallydock.sources.landing_folder import LandingFolder
from tests.small_drop import build_small_drop
from tests.support import collect_sorted_rows, sample_dir, write_files

# Makes Spark treat a few megabytes the way it treats terabytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def data_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture
def hot_rows(spark) -> DataFrame:
    """Return a skewed DataFrame, usable as line items or a catalog, where a third of the rows share a product id."""
    return spark.range(150_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS customer_product_id",
        "md5(string(id)) AS product_name",
        "id AS sku",
        "'Home' AS category_name",
        "1 AS order_quantity",
        "cast(id AS decimal(18,2)) AS line_total",
    )


def get_max_partition_rows(df: DataFrame) -> int:
    return max(
        size
        for _, size in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    )


def test_hot_key_is_salted_when_joined_to_aggregation_on_same_key(
    spark_settings, hot_rows
):
    key = "customer_product_id"
    with spark_settings(LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_max_partition_rows(
                join_lookup(hot_rows, hot_rows.groupBy(key).count(), key)
            )
            < 15_000
        )


def test_hot_catalog_product_is_split_across_partitions(spark_settings, hot_rows):
    with spark_settings(LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_max_partition_rows(compute_product_totals(hot_rows, hot_rows)) < 15_000
        )


def test_line_totals_are_shuffled_once_without_hot_products(spark_settings, hot_rows):
    with spark_settings(LARGE_TABLE_CONF):
        plan = get_final_plan(
            compute_product_totals(hot_rows, hot_rows.filter("sku % 3 != 0"))
        )
    # One shuffle by product id aggregates the line items; the other co-partitions the catalog for the join.
    assert (
        len(re.findall(r"Exchange hashpartitioning\(customer_product_id#\d+, 32", plan))
        == 2
    )


def test_base_rate_and_common_phrases_are_salted(spark, spark_settings):
    descriptions_df = spark.range(3000).selectExpr(
        "'thing that ' || translate(string(id), '0123456789', 'abcdefghij')"
    )
    rules_df = spark.sql(
        "SELECT * FROM VALUES ('', 'Usual', 0.6), ('that', 'Rare', 0.1) AS (phrase, label, confidence)"
    )
    with spark_settings(LARGE_TABLE_CONF):
        predictions_df = predict_class(descriptions_df.toDF("description"), rules_df)
        assert (
            "_salt"
            in spark.sql("EXPLAIN TABLE {rows}", rows=predictions_df).first().plan
        )
        assert collect_sorted_rows(predictions_df.groupBy("prediction").count()) == [
            ("Usual", 3000)
        ]


def test_top_ranked_products_are_salted_when_looked_up_by_every_account(
    spark, spark_settings
):
    purchases_df = spark.range(3000).selectExpr(
        "id AS account_id", "string(id % 20) AS customer_product_id"
    )
    recommender = train_recommender(
        purchases_df, purchases_df.withColumn("category_name", F.lit("Home"))
    )
    with spark_settings(LARGE_TABLE_CONF):
        plan = get_final_plan(recommender.recommend())
    assert len(re.findall(r"Join\S* \[shelf#\d+, position#\d+L, _salt", plan)) == 2


def test_frequent_products_scan_once_without_shuffling_by_product_id(spark, data_dir):
    plan = get_final_plan(estimates.approx_frequent_products(spark, data_dir))
    assert (
        plan.count("FileScan") == 1
        and "hashpartitioning(customer_product_id" not in plan
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_duplicate_hot_rows_are_split_across_partitions_without_aqe(
    spark, spark_settings, hot_key
):
    df = spark.range(150_000, numPartitions=50).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(0, 150_000, 2).selectExpr("id AS key", "id + 1 AS value")
    with spark_settings(LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(df, lookup_df, "key", "left")
        assert "Broadcast" not in get_final_plan(joined_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup_df, "key", "left")
        )
        assert (
            max(
                size
                for _, size in collect_sorted_rows(
                    joined_df.groupBy(F.spark_partition_id()).count()
                )
            )
            < 15_000
        )


def test_small_catalog_is_broadcast_to_avoid_shuffling_line_items(spark, data_dir):
    plan = get_final_plan(basics.join_sales_products(spark, data_dir))
    assert "BroadcastHashJoin" in plan and "ShuffleQueryStage" not in plan


def test_mart_prunes_line_item_columns_and_aggregates_before_join(spark, data_dir):
    plan = get_final_plan(basics.group_sum(spark, data_dir))
    assert (
        "struct<customer_product_id:string,order_quantity:bigint,line_total:decimal(18,2)>"
        in plan
    )
    assert "HashAggregate" not in plan.partition("Join")[0]


def test_filters_are_pushed_down_to_scan(spark, data_dir):
    retail_plan = get_final_plan(tagging.filter_category(spark, data_dir))
    assert (
        "EqualTo(category_name,Retail)" in retail_plan and "Python" not in retail_plan
    )
    assert "GreaterThanOrEqual(ordered_at" in get_final_plan(
        opportunities.declining_accounts(spark, data_dir)
    )
    assert "EqualTo(file_name" in get_final_plan(
        landing.staged_vs_published_diff(spark, data_dir)
    )


def test_top_k_limits_are_applied_before_shuffle(spark, data_dir):
    assert "TakeOrderedAndProject" in get_final_plan(basics.top_k(spark, data_dir))
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_final_plan(marts.top_products_per_category(spark, data_dir)),
    )


def test_prices_and_peer_prices_share_one_scan(spark, data_dir):
    assert (
        get_final_plan(opportunities.price_opportunities(spark, data_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_prices_and_peer_prices_share_one_shuffle(spark_settings, hot_rows):
    lines_df = hot_rows.filter("sku % 3 != 0").withColumn(
        "account_id", F.xxhash64("sku")
    )
    with spark_settings(LARGE_TABLE_CONF):
        plan = get_final_plan(find_underpriced_sales(lines_df))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_repeat_purchases_are_partially_aggregated_before_shuffle(
    spark_settings, hot_rows
):
    lines_df = hot_rows.withColumns(
        {
            "account_id": F.expr("sku % 7"),
            "customer_product_id": F.expr("string(sku % 3000)"),
        }
    )
    with spark_settings(LARGE_TABLE_CONF):
        assert (
            "partial_sum"
            in get_final_plan(find_underpriced_sales(lines_df)).rpartition("Exchange")[
                2
            ]
        )


def test_buyers_of_hot_product_are_split_across_partitions(spark_settings, hot_rows):
    lines_df = hot_rows.withColumn("account_id", F.xxhash64("sku"))
    with spark_settings(LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        assert get_max_partition_rows(find_underpriced_sales(lines_df)) < 2000


@pytest.mark.parametrize(("partitions", "hot_keys"), [("32", []), ("2000", [(0,)])])
def test_key_large_enough_to_fill_a_partition_is_hot(
    spark, spark_settings, partitions, hot_keys
):
    df = spark.range(1_000_000, numPartitions=4).selectExpr(
        "if(id % 500 = 0, 0, id) AS key"
    )
    with spark_settings(
        LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": partitions}
    ):
        is_hot, _ = skew.find_hot_keys(df, "key")
    assert collect_sorted_rows(df.filter(is_hot).distinct()) == hot_keys


def test_hot_key_sampling_is_skipped_below_broadcast_threshold(spark, monkeypatch):
    monkeypatch.delattr(skew, "_hot_values")
    assert (
        get_final_plan(
            opportunities.price_opportunities(spark, sample_dir("sf0.01"))
        ).count("FileScan")
        == 1
    )


def test_caller_supplied_hot_keys_are_salted_without_sampling(
    spark_settings, hot_rows, monkeypatch
):
    key = "customer_product_id"
    hot_hashes = list(hot_rows.selectExpr("xxhash64('0')").first())
    monkeypatch.delattr(skew, "_hot_values")
    with spark_settings(LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_max_partition_rows(
                join_lookup(
                    hot_rows, hot_rows.groupBy(key).count(), key, hot_hashes=hot_hashes
                )
            )
            < 15_000
        )


def test_frequent_pairs_scan_items_once_each_for_sizing_counting_and_pairing(
    spark, spark_settings, monkeypatch
):
    lines_df = spark.range(30_000).selectExpr(
        "string(if(id < 600, id div 200, id div 4)) AS transaction_id",
        "md5(string(if(id % 4 = 0, 0, id % 5000))) AS customer_product_id",
        "1 AS order_quantity",
    )
    materialize, plans = session.materialize, []

    def materialize_spy(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(session, "materialize", materialize_spy)
    monkeypatch.setattr(baskets, "materialize", materialize_spy)
    monkeypatch.setattr(
        skew, "_hot_values", lambda *_: pytest.fail("the items were read for a sample")
    )
    # The large orders fit under this broadcast threshold, but the products do not.
    with spark_settings(
        LARGE_TABLE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "16k"}
    ):
        plans.append(get_final_plan(baskets.find_frequent_pairs(lines_df)))
    assert (
        len(
            re.findall(
                r"ReadSchema: struct<(basket:string,?|product:string)+>", "".join(plans)
            )
        )
        == 3
    )
    assert all(
        re.search(rf"Join\S* \[{key}#\d+, _salt", plans[-1])
        for key in ("product", "product_a", "product_b")
    )


def test_pair_generation_uses_all_shuffle_partitions_regardless_of_core_count(
    spark, spark_settings
):
    items_df = spark.range(100).selectExpr(
        "id div 4 AS basket", "id AS product", "0 AS unseen", "id % 2 = 0 AS rare"
    )
    num_partitions = 5 * spark.sparkContext.defaultParallelism
    with spark_settings({"spark.sql.shuffle.partitions": str(num_partitions)}):
        assert (
            baskets._generate_pairs(items_df).rdd.getNumPartitions() == num_partitions
        )


def test_schema_inference_avoids_cross_joins(spark, tmp_path):
    folder = LandingFolder(spark, write_files(tmp_path, build_small_drop()))
    for files in (folder.drop_files(), folder.drop_files(LINE_ITEMS)):
        assert not re.search(
            "NestedLoop|Cartesian", get_final_plan(infer_schemas(folder, files))
        )


def test_csv_record_is_split_once_regardless_of_downstream_filters(spark, data_dir):
    capture = LandingCapture.read(spark, data_dir)
    parsed_df = parse_csv_records(
        capture, capture.drop_files(LINE_ITEMS), ["line_total"]
    )
    plan = get_final_plan(select_well_formed(parsed_df).filter("line_total > 0"))
    assert (plan.count("split(record_text"), plan.count("FileScan")) == (1, 1)
    assert "ShuffleQueryStage" not in plan and "Python" not in plan
