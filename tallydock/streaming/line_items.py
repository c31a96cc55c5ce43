"""Stateful jobs keyed by line id. State never expires, so read the input in a `create_stateful_session` session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.calendar import utc_date
from tallydock.operators.versions import LINE_VERSION_COLUMNS, get_latest_records
from tallydock.schema import LINE_ID, PRODUCT_ID, build_schema_ddl
from tallydock.sources.paths import SharedPath
from tallydock.streaming.jobs import ResultTable, StreamJob, hash_bucket

_LATEST_COLUMNS = (LINE_ID, PRODUCT_ID, "order_quantity", "line_total", "received_at")
# Sentinel epoch day for lines with a null `received_at`. It sorts after all real days.
_UNKNOWN_DAY = 2**31 - 1
# In a streaming query this is the batch timestamp, which is checkpointed and reused on replay.
_BATCH_TIME = "current_timestamp()"


def live_latest_lines(lines_df: DataFrame, job_dir: SharedPath) -> StreamJob:
    """Build a job that upserts the latest version of each line item, regardless of arrival order.

    Rows with a null id or total are dropped. The table is partitioned by the date the stream first saw each id, so
    new lines do not rewrite earlier days' partitions.
    """
    table = ResultTable(
        job_dir / "latest_line_items", build_schema_ddl(*_LATEST_COLUMNS)
    )
    valid_df = lines_df.dropna(subset=[LINE_ID, "line_total"]).withColumn(
        "seen_on", utc_date(_BATCH_TIME)
    )
    latest_df = get_latest_records(
        valid_df, LINE_ID, LINE_VERSION_COLUMNS, F.min("seen_on").alias("seen_on")
    )
    updates_df = latest_df.select(
        *_LATEST_COLUMNS,
        F.concat_ws("-", "seen_on", hash_bucket(LINE_ID)).alias("part"),
    )
    writer = updates_df.writeStream.outputMode("update")
    return StreamJob(
        job_dir,
        writer.foreachBatch(lambda df, batch_id: table.upsert(batch_id, df, LINE_ID)),
        table.read,
    )


def live_audit(lines_df: DataFrame, job_dir: SharedPath) -> StreamJob:
    """Build a job that maintains the null and uniqueness audits per UTC received date.

    Each id is counted once, on its earliest received date, and all other lines count as surplus. If late data gives
    an id an earlier date, its count moves to that date. Each batch looks up only its own ids in the state store.
    """
    table = ResultTable(
        job_dir / "daily_audit",
        "day int, line_rows bigint, null_totals bigint, first_ids bigint",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Daily row and null counts arrive as running totals, while `first_ids` arrives as +1/-1 deltas.
        metrics_df = batch_df.selectExpr(
            "stack(3, day, line_rows, null_totals, 0L, first_day, 0L, 0L, 1L, known_day, 0L, 0L, -1L)"
        )
        by_day = table.read().union(metrics_df.dropna()).groupBy("day")
        totals_df = by_day.agg(
            F.max("line_rows"), F.max("null_totals"), F.sum("first_ids")
        )
        table.replace(
            batch_id, totals_df.toDF("day", "line_rows", "null_totals", "first_ids")
        )

    def build_report() -> DataFrame:
        return table.read().selectExpr(
            f"date_from_unix_date(nullif(day, {_UNKNOWN_DAY})) AS received_date",
            "line_rows",
            "null_totals",
            "line_rows - first_ids AS surplus_ids",
            "null_totals = 0 AND line_rows = first_ids AS passed",
        )

    return StreamJob(
        job_dir,
        _build_audit_state(lines_df)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch),
        build_report,
    )


def _build_audit_state(lines_df: DataFrame) -> DataFrame:
    """Compute counts per `day`, and `first_day` and `known_day` per id, in a single aggregation.

    `known_day` is the id's `first_day` before this batch. To derive it, the state holds each id's (day, batch) pairs.
    """
    received_day = F.coalesce(
        F.unix_date(utc_date("received_at")), F.lit(_UNKNOWN_DAY)
    ).alias("received")
    return (
        lines_df.select(
            LINE_ID, received_day, "line_total", F.expr(f"{_BATCH_TIME} AS batch")
        )
        .selectExpr("*", f"stack(2, {LINE_ID}, NULL, NULL, received) AS (id, day)")
        .dropna(how="all", subset=["id", "day"])
        .groupBy("id", "day")
        .agg(
            F.expr("count(*) AS line_rows"),
            F.expr("count(*) - count(line_total) AS null_totals"),
            F.expr(
                "collect_set(if(id IS NULL, NULL, struct(received, batch))) AS seen"
            ),
        )
        .selectExpr(
            "day",
            "line_rows",
            "null_totals",
            "array_min(seen.received) AS first_day",
            f"array_min(filter(seen, sighting -> sighting.batch != {_BATCH_TIME}).received) AS known_day",
        )
    )
