"""Remove boilerplate lines that are duplicated across many sites, using only built-in functions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.frames import (
    PassthroughColumns,
    with_columns_computed_once,
    let,
    saving_disk,
)
from tallydock.operators.skew import join_lookup, join_sparse
from tallydock.session import materialize, materialized

# An estimate is trusted if it differs from the threshold by this many standard errors plus one site.
_SKETCH_ERROR_MARGIN = 8
# The hashes of the most common lines are broadcast to every task and take at most about 16 MiB.
_MAX_COMMON_LINES = 1 << 18
_BYTES_PER_COMMON_LINE = 64
_LINES_PER_BUCKET = 2


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    site_col: str = "source",
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove from `text` every line that occurs on at least `min_sites` distinct values of `site_col`.

    Returns all rows and columns, with the cleaned `text`, `n_lines` and `removed_lines` (the zero-based positions of
    the removed lines). These overwrite columns of the same name. With `keep_first`, each line is retained in the
    document with the smallest `doc_id` that contains it, so one copy of a widely duplicated article is preserved.

    Lines are split on line feeds and trimmed for comparison. Blank lines are kept. Duplicates within a site count once,
    as do duplicate rows. A null site is not counted, but its documents are still cleaned. A null `doc_id` never counts
    as the first occurrence. Null or empty text has no lines and is returned unchanged. Texts are processed in full
    regardless of length, and empty input returns an empty DataFrame.

    Removals are heavily skewed toward a few lines. The most common lines, up to the session's broadcast threshold, are
    therefore broadcast and removed map-side. The rest use a join that shuffles little more than the affected texts.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", site_col)
    keyed_df = passthrough.rows.withColumn(
        "_row", F.struct("doc_id", F.xxhash64("text").alias("version"))
    )
    with saving_disk(docs.sparkSession), materialized(
        _hash_lines(keyed_df, site_col)
    ) as lines:
        boilerplate = find_boilerplate_lines(lines, min_sites, sketch_bits)
        common_lines = materialize(
            boilerplate.orderBy(F.desc("uses"), "line_hash").limit(
                _max_broadcast_lines(docs.sparkSession)
            )
        )
        rare_lines = materialize(
            boilerplate.join(common_lines, "line_hash", "left_anti").drop("uses")
        )
        matches = join_lookup(lines.drop("site"), rare_lines, "line_hash")
        matches = matches.filter(
            _should_remove_line(F.col("_row.doc_id"), F.col("first_doc_id"), keep_first)
        )
        removals = materialize(
            matches.groupBy("_row").agg(F.collect_set("position").alias("_rare"))
        )
    marked_df = _with_common_positions(
        join_sparse(keyed_df, removals, "_row"), common_lines, keep_first
    )
    positions = F.concat(
        F.coalesce("_common", F.array()), F.coalesce("_rare", F.array())
    )
    text, removed = F.col("text"), F.col("_removed")
    return passthrough.restore(
        with_columns_computed_once(marked_df, _removed=F.sort_array(positions)),
        text=F.when(F.size(removed) == 0, text).otherwise(_remove_lines(text, removed)),
        n_lines=F.when(text != "", F.size(F.split(text, "\n")))
        .otherwise(0)
        .cast("bigint"),
        removed_lines=removed,
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each `line_hash` found on at least `min_sites` sites, with its `first_doc_id` and number of `uses`.

    Each task builds a HyperLogLog sketch of each line's sites, with at most `2 ** sketch_bits` registers, and the
    aggregation merges the sketches. Exact distinct counts are computed only for lines whose estimate is near the
    threshold. These have few sites, so even a line that appears on every site costs only one sketch per task.
    """
    margin = 1 + min_sites * _SKETCH_ERROR_MARGIN * 1.04 / 2 ** (sketch_bits / 2)
    estimates = materialize(
        lines.groupBy("line_hash")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"),
            F.min("_row.doc_id").alias("first_doc_id"),
            F.count("*").alias("uses"),
        )
        .filter(F.col("sites") >= min_sites - margin)
    )
    is_near_threshold = F.col("sites") <= min_sites + margin
    exact_counts = (
        join_lookup(
            lines.select("line_hash", "site"),
            estimates.filter(is_near_threshold),
            "line_hash",
        )
        .groupBy("line_hash", "first_doc_id", "uses")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return materialize(
        estimates.filter(~is_near_threshold).unionByName(exact_counts).drop("sites")
    )


def _hash_lines(df: DataFrame, site_col: str) -> DataFrame:
    """Return one compact row per non-blank line. The 128-bit hash makes collisions negligible at a trillion lines."""
    site_hash = F.when(df[site_col].isNotNull(), F.xxhash64(df[site_col])).alias("site")
    line = F.col("line")
    return (
        df.select("_row", site_hash, "text")
        .select(
            "_row",
            "site",
            F.posexplode(F.split("text", "\n")).alias("position", "line"),
        )
        .filter(_trim_line(line) != "")
        .select("_row", "site", "position", _line_hash(line).alias("line_hash"))
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\v\f\r"))


def _line_hash(line: Column) -> Column:
    return F.unhex(F.md5(_trim_line(line)))


def _should_remove_line(
    doc_id: Column, first_doc_id: Column, keep_first: bool
) -> Column:
    return (
        F.coalesce(doc_id != first_doc_id, F.lit(True)) if keep_first else F.lit(True)
    )


def _max_broadcast_lines(spark: SparkSession) -> int:
    """Return the number of common lines that fit within the session's broadcast threshold."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()
    number, unit = re.search(r"(-?\d+)([kmgtp]?)", threshold).groups()
    threshold_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return min(max(threshold_bytes, 0) // _BYTES_PER_COMMON_LINE, _MAX_COMMON_LINES)


def _with_common_positions(
    df: DataFrame, common_lines: DataFrame, keep_first: bool
) -> DataFrame:
    """Add `_common`, the positions of the `common_lines` to remove from each text.

    A join would require exploding the lines and shuffling to reassemble the texts. Instead, a scalar subquery provides
    the common lines as a hash table (an array of small buckets) that is probed for each line.
    """
    bucket_count = common_lines.count() // _LINES_PER_BUCKET + 1

    def get_bucket_id(line_hash: Column) -> Column:
        return F.pmod(F.hash(line_hash), F.lit(bucket_count))

    def should_remove(line_hash: Column) -> Column:
        return F.exists(
            F.col("_buckets")[get_bucket_id(line_hash)],
            lambda entry: (entry.line_hash == line_hash)
            & _should_remove_line(F.col("doc_id"), entry.first_doc_id, keep_first),
        )

    members = F.collect_list(F.struct("line_hash", "first_doc_id")).alias("members")
    nonempty_buckets = common_lines.groupBy(
        get_bucket_id(F.col("line_hash")).alias("id")
    ).agg(members)
    all_buckets = df.sparkSession.range(bucket_count).join(
        nonempty_buckets, "id", "left"
    )
    hash_table = materialize(
        all_buckets.agg(
            F.sort_array(F.collect_list(F.struct("id", "members"))).members.alias("all")
        )
    )
    positions = F.transform(
        F.split("text", "\n"),
        lambda line, i: F.when(let(_line_hash(line), should_remove), i),
    )
    # A lambda cannot reference a subquery. Spark inlines a column that is read only once, so it is not copied per row.
    return df.withColumn("_buckets", hash_table.scalar()).select(
        df["*"], F.array_compact(positions).alias("_common")
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions),
            lambda i: lines[i],
        )

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")
