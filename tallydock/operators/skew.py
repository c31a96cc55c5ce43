"""Skew-aware joins and explodes for data in which one key may account for a large share of the rows."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.sql_text import identifier
from tallydock.session import materialize

# A key is hot if it accounts for at least HOT_KEY_THRESHOLD of the rows in a SAMPLE_FRACTION sample.
HOT_KEY_THRESHOLD = 0.005
SAMPLE_FRACTION = 0.01

_MIN_SAMPLE_OCCURRENCES = 5
_TASK_WAVES = 4
_SALTS_PER_TASK = 8
_NUMBERS_PER_ROW = 1000
# Spark's bitmaps have a fixed size of 4 KiB, so the total is capped at 16 MiB.
_BITMAP_BITS = 1 << 15
_MAX_BITMAPS = 1 << 12
_KEYS_PER_BITMAP = 1 << 10


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Inner- or left-join potentially skewed `rows` to a `lookup` that has no hot keys.

    Spark broadcasts a side that is within the session's threshold. Otherwise, hot keys are salted: their rows are
    spread across all tasks, and their lookup rows are replicated for each salt. Hot keys are detected by sampling
    `rows`, or their source table `like` if `rows` is expensive to compute. Sampling only detects keys; every row is
    joined. Callers that already have key counts can skip it by passing the hot keys' `xxhash64` as `hot_hashes`.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    plain_join_df = rows.join(lookup, join_keys, how)
    key_hash = f"xxhash64({', '.join(join_keys)})"
    if _is_broadcast(plain_join_df):
        return plain_join_df
    if hot_hashes is None:
        hot_hashes = _hot_values(rows if like is None else like, key_hash)
    if not hot_hashes:
        return plain_join_df
    is_hot = f"{key_hash} IN ({', '.join(map(str, hot_hashes))})"
    num_salts = _SALTS_PER_TASK * get_target_parallelism(rows.sparkSession)
    # Hashing the partition id spreads exact duplicates. Unlike a random salt, this is stable across task retries.
    hashable_cols = [
        identifier(name) for name, dtype in rows.dtypes if "map<" not in dtype
    ]
    salt = f"pmod(hash(spark_partition_id(), {', '.join(hashable_cols)}), {num_salts})"
    salted_df = rows.selectExpr("*", f"if({is_hot}, {salt}, 0) AS _salt")
    replicated_df = lookup.selectExpr(
        "*", f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0))) AS _salt"
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def join_sparse(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join wide `rows` to a narrow, materialized `lookup` when many rows have no match.

    If Spark does not broadcast the lookup, bitmaps of its hashed keys are broadcast as a pre-filter. Rows whose bit is
    unset cannot match and skip the shuffle. The rest go through a shuffle hash join, avoiding a sort. False positives
    from saturated bitmaps add rows to that join but never change the result. `rows` is scanned twice.
    """
    plain_join_df = rows.join(lookup, key, "left")
    if _is_broadcast(plain_join_df):
        return plain_join_df
    key_hash = f"xxhash64({identifier(key)})"
    bitmap_id = F.expr(
        f"({key_hash} >>> 32) % {min(lookup.count() // _KEYS_PER_BITMAP + 1, _MAX_BITMAPS)}"
    )
    bit_pos = f"int(pmod({key_hash}, {_BITMAP_BITS}))"
    bitmaps_df = lookup.groupBy(bitmap_id.alias("_bitmap")).agg(
        F.expr(f"bitmap_construct_agg({bit_pos}) AS _bits")
    )
    probe_df = rows.withColumn("_bitmap", bitmap_id).join(
        F.broadcast(materialize(bitmaps_df)), "_bitmap", "left"
    )
    is_set = F.expr(
        f"getbit(int(conv(hex(substring(_bits, {bit_pos} div 8 + 1, 1)), 16, 10)), {bit_pos} % 8) <=> 1"
    )
    joined_df = (
        probe_df.filter(is_set)
        .drop("_bitmap", "_bits")
        .join(lookup.hint("shuffle_hash"), key, "left")
    )
    return joined_df.unionByName(
        probe_df.filter(~is_set).drop("_bitmap", "_bits"), allowMissingColumns=True
    )


def find_hot_keys(rows: DataFrame, key: str, **figures: Column) -> tuple[Column, dict]:
    """Return a predicate matching rows with a hot `key`, detected by sampling, and the observed metrics.

    A key that would fill a shuffle partition by itself also counts as hot, so regardless of table size there are at
    most `max(1 / HOT_KEY_THRESHOLD, shuffle partitions)` hot keys. The same scan computes the `figures` aggregates
    over all rows. If the input is broadcastable or the sample is empty, it is too small to overload a task, so no key
    is hot and no metrics are returned.
    """
    if _is_broadcast(rows.select(identifier(key)).join(rows, key, "left")):
        return F.lit(False), {}
    threshold = min(
        HOT_KEY_THRESHOLD,
        1 / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    key_hash = f"xxhash64({identifier(key)})"
    observation = Observation()
    observed_df = rows.observe(
        observation,
        F.count("*").alias("rows"),
        *(metric.alias(name) for name, metric in figures.items()),
    )
    if (hot_hashes := _hot_values(observed_df, key_hash, threshold)) is None:
        return F.lit(False), {}
    return F.expr(key_hash).isin(hot_hashes), observation.get


def repartition_for_fanout(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition before a fan-out. Spark sizes tasks by their input and would otherwise create too few."""
    return rows.repartition(get_target_parallelism(rows.sparkSession), *key)


def explode_sequence(rows: DataFrame, limit: str, name: str) -> DataFrame:
    """Repeat each row with column `name` from 1 to its positive `limit`, splitting long sequences across tasks."""
    chunks_df = rows.selectExpr(
        "*", f"explode(sequence(bigint(1), {limit}, {_NUMBERS_PER_ROW})) AS _first"
    )
    explode_expr = f"explode(sequence(_first, least(_first + {_NUMBERS_PER_ROW - 1}, {limit}))) AS {name}"
    return repartition_for_fanout(chunks_df, *chunks_df.columns).selectExpr(
        *rows.columns, explode_expr
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # With dynamic allocation, the cluster may not have scaled up yet.
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return shuffle_partitions
    return min(shuffle_partitions, _TASK_WAVES * spark.sparkContext.defaultParallelism)


def _is_broadcast(joined: DataFrame) -> bool:
    """Return whether Spark plans the last join of `joined` as a broadcast join, which is unaffected by key skew."""
    plan = joined.sparkSession.sql(
        "EXPLAIN SELECT * FROM {joined}", joined=joined
    ).first()[0]
    last_join = re.search(r"\w+Join\b", plan)
    return not last_join or last_join[0].startswith("Broadcast")


def _hot_values(
    rows: DataFrame, expression: str, threshold: float = HOT_KEY_THRESHOLD
) -> list[int] | None:
    """Return the values that make up at least `threshold` of a sample, or None if the sample is empty."""
    observation = Observation()
    sample_df = rows.selectExpr(f"{expression} AS value").sample(
        SAMPLE_FRACTION, seed=0
    )
    counts_df = (
        sample_df.observe(observation, F.count("*").alias("rows"))
        .groupBy("value")
        .count()
    )
    most_common = counts_df.orderBy(F.desc("count"), "value").take(round(1 / threshold))
    if not most_common:
        return None
    return [
        value
        for value, count in most_common
        if count >= max(_MIN_SAMPLE_OCCURRENCES, threshold * observation.get["rows"])
    ]
