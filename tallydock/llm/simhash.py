"""SimHash near-duplicate detection, using deletion-variant signatures to generate candidate pairs.

When split into `k // 2 + 1` segments, two fingerprints within Hamming distance `k` have a segment that differs by at
most one bit. They therefore share a *variant*: that segment with one bit replaced by a wildcard. Joining on variants
finds every such pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.frames import compute_group_count, saving_disk, select_texts
from tallydock.operators.graphs import find_connected_components
from tallydock.operators.skew import join_lookup
from tallydock.session import materialize, materialize_with_metrics

_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_FINGERPRINTS_PER_TASK = 50_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 256,
) -> DataFrame:
    """Cluster near-duplicates and return each document's `doc_id`, signed `fingerprint` and `component_id`.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest `doc_id` in
    the connected component. Documents with the same fingerprint form a single node, regardless of how many there are.
    `bucket_limit` affects only how pairs are found, not the result; see `find_close_pairs`.

    Shingles are word n-grams with ASCII letters lowercased; a text shorter than `shingle_words` is a single shingle.
    Text that is null or has no words gets fingerprint zero, which is matched like any other. Tied bits are set to zero.
    Duplicate rows are preserved. A null `doc_id` is ignored when choosing `component_id`, which is null only if every
    `doc_id` in the component is null. Other columns are ignored. Texts are read in full regardless of length, and empty
    input returns an empty DataFrame.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                _compute_fingerprint(text.as_py(), shingle_words)
                for text in batch["text"].cast(pa.large_binary())
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": pa.array(values, pa.int64())}
            )

    with saving_disk(docs.sparkSession):
        doc_fingerprints = materialize(
            select_texts(docs).mapInArrow(
                compute_fingerprints, "doc_id bigint, fingerprint bigint"
            )
        )
        nodes = materialize(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id")
            )
        )
        roots = find_connected_components(
            find_close_pairs(nodes, max_distance, bucket_limit)
        ).toDF("fingerprint", "root")
        nodes_with_root = nodes.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        nodes_with_root = materialize(nodes_with_root)
        component_ids = materialize(
            nodes_with_root.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        components = materialize(
            join_lookup(nodes_with_root, component_ids, "root").select(
                "fingerprint", "component_id"
            )
        )
    return join_lookup(doc_fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def find_close_pairs(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_limit: int = 256
) -> DataFrame:
    """Return all `fingerprint` pairs (`a`, `b`) within Hamming distance `max_distance`, possibly with duplicates.

    Within a variant's bucket, fingerprints with a 0 at the wildcard bit are joined to those with a 1. Identical
    segments share all their variants, so they are paired only on the first. A bucket with more than `bucket_limit`
    fingerprints on both sides is not joined directly. Its members already match on that segment, so it is split
    further using variants of their remaining bits.
    """
    num_segments = max_distance // 2 + 1
    width = _BITS
    pair_dfs = []
    pending = distinct_fingerprints.selectExpr(
        "fingerprint", "bigint(0) AS bucket", "fingerprint AS rest"
    )
    pending_count = pending.count()
    while pending_count or not pair_dfs:
        num_partitions = compute_group_count(
            distinct_fingerprints.sparkSession, pending_count, _FINGERPRINTS_PER_TASK
        )
        variants = _explode_variants(
            pending.repartition(num_partitions, "fingerprint", "bucket"),
            width,
            num_segments,
        )
        width -= width // num_segments
        buckets = (
            variants.groupBy("bucket")
            .agg(
                F.expr("least(count_if(on_left), count_if(on_right)) AS partners"),
                F.expr("count(*) AS size"),
            )
            .filter("partners > 0 AND size > 1")
            .selectExpr(
                "bucket",
                f"partners > {bucket_limit} AND {width >= num_segments} AS crowded",
            )
        )
        candidates, metrics = materialize_with_metrics(
            variants.join(materialize(buckets), "bucket"),
            crowded=F.expr("count(if(crowded, 1, NULL))"),
        )
        left = candidates.filter("on_left AND NOT crowded").selectExpr(
            "bucket", "fingerprint AS a", "on_right AS a_twice"
        )
        right = candidates.filter("on_right AND NOT crowded").selectExpr(
            "bucket", "fingerprint AS b", "on_left AS b_twice"
        )
        match_condition = f"bit_count(a ^ b) <= {max_distance} AND (a < b OR NOT (a_twice AND b_twice))"
        pair_dfs.append(
            left.join(right, "bucket").filter(match_condition).select("a", "b")
        )
        pending = candidates.filter("crowded").select(pending.columns)
        pending_count = metrics["crowded"]
    return reduce(DataFrame.union, pair_dfs)


def _explode_variants(df: DataFrame, width: int, num_segments: int) -> DataFrame:
    """Emit one row per wildcard position in the low `width` bits of `rest`, dropping that segment from `rest`."""
    variant_specs = [
        f"({bit}, {low}, {high}, {_to_signed((1 << high) - (1 << low) - (1 << bit))}L)"
        for low, high in pairwise(
            width * segment // num_segments for segment in range(num_segments + 1)
        )
        for bit in range(low, high)
    ]
    return df.selectExpr(
        "*", f"inline(array({', '.join(variant_specs)})) AS (wildcard, low, high, mask)"
    ).selectExpr(
        "fingerprint",
        "xxhash64(bucket, wildcard, rest & mask) AS bucket",
        "(rest >>> (high - 1) >>> 1 << low) | (rest & ~(-1L << low)) AS rest",
        "wildcard = low OR getbit(rest, wildcard) = 0 AS on_left",
        "wildcard = low OR getbit(rest, wildcard) = 1 AS on_right",
    )


def _to_signed(bits: int) -> int:
    return bits - (bits >> (_BITS - 1) << _BITS)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of `text`, setting each bit that is set in more than half of its XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
