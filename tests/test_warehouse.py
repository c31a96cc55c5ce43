"""Tests for warehouse runs, releases and SQL queries against them."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException

from tallydock.sources.paths import SharedPath
from tallydock.sources.warehouse import NotFoundError, StaleRunError, Warehouse
from tests.support import collect_sorted_rows


def test_run_becomes_visible_atomically_on_publish(spark, warehouse):
    run = warehouse.begin()
    run.store("a", spark.range(1))
    run.store("b", spark.range(2))
    with pytest.raises(NotFoundError):
        warehouse.table("a")

    warehouse.publish(run)
    assert [set(release.tables) for release in warehouse.releases()] == [{"a", "b"}]


def test_run_reads_tables_with_snapshot_isolation(spark, warehouse):
    warehouse.replace("a", spark.range(1))
    run = warehouse.begin()
    warehouse.replace("a", spark.range(5))
    run.store("b", run.table("a"))
    warehouse.publish(run)
    assert (warehouse.table("a").count(), warehouse.table("b").count()) == (5, 1)


def test_replace_overwrites_data_and_schema_atomically(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    warehouse.replace("t", spark.sql("SELECT 'x' AS name"))
    with pytest.raises(Exception, match="broken"):
        warehouse.replace(
            "t",
            spark.range(3).selectExpr("if(id < 2, id, raise_error('broken')) AS id"),
        )
    assert (
        warehouse.table("t").columns,
        collect_sorted_rows(warehouse.table("t")),
    ) == (["name"], [("x",)])


def test_partitioned_tables_preserve_column_order_and_types(spark, warehouse):
    df = spark.sql("SELECT '007' AS code, 1 AS n")
    assert collect_sorted_rows(warehouse.replace("t", df, partition_by=["code"])) == [
        ("007", 1)
    ]
    assert collect_sorted_rows(warehouse.sql("SELECT * FROM t")) == [("007", 1)]
    assert (
        warehouse.replace("t", df.limit(0), partition_by=["code"]).dtypes == df.dtypes
    )
    assert warehouse.sql("SELECT * FROM t").dtypes == df.dtypes


def test_rollback_restores_tables_and_views_and_persists_across_sessions(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "it's [odd]", "rollback_test")
    warehouse.replace("t", spark.range(1))
    first_run_id = warehouse.published().run_id
    second_run = warehouse.begin()
    second_run.store("t", spark.sql("SELECT 'x' AS name"))
    second_run.store("extra", spark.range(1))
    warehouse.publish(second_run)
    assert collect_sorted_rows(spark.table("rollback_test.t")) == [("x",)]

    warehouse.roll_back(first_run_id)
    assert collect_sorted_rows(spark.table("rollback_test.t")) == [(0,)]
    assert not spark.catalog.tableExists("rollback_test.extra")

    spark.sql("DROP VIEW rollback_test.t")
    reopened = Warehouse(spark.newSession(), warehouse.root, "rollback_test")
    reopened.refresh_catalog()
    assert reopened.published().run_id == first_run_id
    assert collect_sorted_rows(reopened.spark.table("rollback_test.t")) == [(0,)]
    assert collect_sorted_rows(reopened.run(second_run.id).table("t")) == [("x",)]


def test_rollback_to_unpublished_run_is_rejected(warehouse):
    with pytest.raises(NotFoundError):
        warehouse.roll_back(warehouse.begin().id)


def test_concurrent_publishes_preserve_all_tables(spark, warehouse):
    runs = [warehouse.begin() for _ in range(6)]
    for i, run in enumerate(runs):
        run.store(f"t{i}", spark.range(1, numPartitions=1))
    with ThreadPoolExecutor(len(runs)) as pool:
        list(pool.map(lambda run: warehouse.reopen().publish(run), runs))
    assert (
        len(warehouse.published().tables) == warehouse.published().number == len(runs)
    )


def test_sql_resolves_unqualified_names_to_one_run_without_leaking_views(
    spark, warehouse
):
    warehouse.replace("numbers", spark.range(3))
    run = warehouse.begin()
    run.store("numbers", spark.range(10, 13))
    query = "WITH big AS (SELECT id, '{x}' FROM Numbers WHERE id > :least) SELECT * FROM big ORDER BY id DESC;"

    assert warehouse.sql(query, parameters={"least": 0}).collect() == [
        (2, "{x}"),
        (1, "{x}"),
    ]
    assert warehouse.sql(query, run.id, {"least": 11}).collect() == [(12, "{x}")]
    assert warehouse.sql(
        "SELECT count(*) FROM numbers WHERE id == 1 -- a comment"
    ).collect() == [(1,)]
    with pytest.raises(AnalysisException):
        spark.table("numbers")


def test_qualified_names_resolve_to_selected_run_and_support_describe_and_explain(
    spark, tmp_path
):
    north = Warehouse(spark, tmp_path, "north")
    north.replace("numbers", spark.range(8))
    north.beside("south").replace("numbers", spark.range(3))
    run = north.begin()
    run.store("numbers", spark.sql("SELECT 'x' AS name"))
    north.replace("later", spark.range(1))
    query = """
        SELECT (SELECT count(*) FROM `North` . numbers), (SELECT count(*) FROM spark_catalog.south.numbers), -- it's so
               (SELECT count(*) FROM numbers AS north WHERE north.name = 'x'), 'north.numbers'"""

    assert north.sql(query, run.id).collect() == [(1, 3, 1, "north.numbers")]
    assert north.sql("DESCRIBE north.numbers").first().col_name == "id"
    assert north.sql("DESCRIBE numbers", run.id).first().col_name == "name"
    assert (
        "ReadSchema: struct<name:string>"
        in north.sql("EXPLAIN TABLE north.numbers", run.id).first().plan
    )
    with pytest.raises(AnalysisException):
        north.sql("TABLE north.later", run.id)


def test_stale_run_cannot_overwrite_newer_published_table(spark, warehouse):
    stale_run = warehouse.begin()
    stale_run.store("t", spark.range(1))
    warehouse.replace("t", spark.range(2))
    with pytest.raises(StaleRunError):
        warehouse.publish(stale_run)
    assert warehouse.table("t").count() == 2


def test_files_added_after_attach_are_not_visible_to_readers(spark, tmp_path):
    folder = tmp_path / "in, [odd]"
    warehouse = Warehouse(spark, tmp_path / "warehouse", "attach_test")
    spark.range(4, numPartitions=2).write.parquet(str(folder))
    run = warehouse.begin()
    run.attach("t", SharedPath(spark, folder))
    warehouse.publish(run)
    spark.range(1).write.parquet(str(folder), mode="append")
    assert warehouse.table("t").count() == spark.table("attach_test.t").count() == 4


@pytest.mark.parametrize("name", ["../up", "a/b", ".hidden"])
def test_names_do_not_allow_path_traversal(spark, warehouse, name):
    with pytest.raises(ValueError, match="run id"):
        warehouse.begin(run_id=name)
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, warehouse.root, name)
    run = warehouse.begin()
    run.store(name, spark.range(1))
    assert (
        run.stored[name].path.rpartition("/")[0]
        == (warehouse.folder / "runs" / run.id).uri
    )
