"""Exact top-k inner product search over a pivot-distance index, based on iDistance (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to it. Vectors at similar distances form an *annulus*. By the
triangle inequality, the gap between a query's pivot distance and the annulus is a lower bound on the query's distance
to those vectors. Since `2 q.x = |q|^2 + |x|^2 - |q - x|^2`, this gives an upper bound on their scores, which is used to
prune the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.frames import compute_group_count, select_exact
from tallydock.operators.ranking import build_descending_order, top_k_per_group
from tallydock.session import materialize, materialize_with_metrics, create_report_df

MAX_PIVOTS = 1024

_SAMPLE_PER_PIVOT = 16
_REFINEMENT_ITERATIONS = 5
_ANNULI_PER_CELL = 8
_QUERIES_PER_BLOCK = 512
_EXPANSION_FACTOR = 8
_QUERY_TYPE = "struct<query_id: bigint, vector: array<bigint>, floor: bigint>"
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_SCORE_LIMITS = np.iinfo(np.int64)


class Pivots(NamedTuple):
    """Per-pivot statistics: centroid, cell count, and the min distance, max distance and max `|x|^2` of its vectors."""

    centres: np.ndarray
    lanes: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    largest: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """Pivot statistics and the indexed vectors.

    `cells` is a materialized table of `pivot`, `lane` and `members` (sorted by distance). `lane` is a salt that splits
    a large pivot across multiple cells.
    """

    pivots: Pivots
    cells: DataFrame


def build_index(
    vectors: DataFrame, pivot_rows: int = 1024, cell_rows: int = 4096
) -> PivotIndex:
    """Build an index over `vec_id` and integer `vector` columns, with at most roughly `cell_rows` vectors per cell.

    Uses one pivot per `pivot_rows` vectors, up to `MAX_PIVOTS`. Pivots are k-means centroids fitted on a sample of 16
    vectors per pivot, and only affect performance. Rows with a null id, vector or component are dropped. Shorter
    vectors are zero-padded, duplicate rows are kept, and other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors)
    n_rows, dimensions = valid_df.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()
    n_pivots = min(MAX_PIVOTS, n_rows // pivot_rows + 1)
    fraction = min(1.0, 2 * n_pivots * _SAMPLE_PER_PIVOT / max(n_rows, 1))
    sample = (
        valid_df.sample(fraction, seed=0)
        .orderBy(F.xxhash64("vec_id"))
        .limit(n_pivots * _SAMPLE_PER_PIVOT)
        .toArrow()
    )
    centres = _fit_centroids(
        _to_matrix(sample["vector"].combine_chunks(), dimensions).astype(float),
        n_pivots,
    )

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_matrix(batch["vector"], dimensions).astype(float)
            nearest = _pairwise_distances(points, centres).argmin(axis=1)
            keys = [
                nearest,
                np.linalg.norm(points - centres[nearest], axis=1),
                (points**2).sum(axis=1),
            ]
            yield pa.record_batch(
                [*batch.columns, *keys],
                [*batch.schema.names, "pivot", "distance", "square"],
            )

    keyed_df = valid_df.mapInArrow(
        assign_pivots,
        "vec_id bigint, vector array<bigint>, pivot bigint, distance double, square double",
    )
    keyed_df = materialize(
        keyed_df.withColumn("draw", F.xxhash64(F.monotonically_increasing_id()))
    )
    pivot_stats = np.zeros((len(centres), 4))
    agg_exprs = (
        f"ceil(count(*) / {cell_rows})",
        "min(distance)",
        "max(distance)",
        "max(square)",
    )
    for pivot, *values in (
        keyed_df.groupBy("pivot").agg(*map(F.expr, agg_exprs)).collect()
    ):
        pivot_stats[pivot] = values
    pivots = Pivots(centres, pivot_stats[:, 0].astype(np.int64), *pivot_stats[:, 1:].T)
    lane = F.pmod("draw", F.lit(pivots.lanes)[F.col("pivot").cast("int")]).alias("lane")
    members = F.expr(
        "sort_array(collect_list(struct(distance, square, vec_id, vector))) AS members"
    )
    return PivotIndex(pivots, materialize(keyed_df.groupBy("pivot", lane).agg(members)))


def search(index: PivotIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return each query's top `k` matches by inner product as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Queries have the same schema and validation as indexed rows, and never match a row with their own id. Duplicate
    query ids resolve to the minimum vector. Ties are broken by smallest id, and scores are clamped to 64 bits. Query
    blocks probe their nearest pivot first and more pivots in each later round, pruning with the k-th best score so far.
    An empty index returns no rows.
    """
    spark, pivots = queries.sparkSession, index.pivots
    query_df = (
        _filter_valid_vectors(queries)
        .groupBy(F.col("vec_id").alias("query_id"))
        .agg(F.min("vector").alias("vector"))
    )
    query_df, metrics = materialize_with_metrics(query_df, queries=F.count("*"))
    n_partitions = compute_group_count(spark, int(pivots.lanes.sum()), 4)
    top_k_df = create_report_df(spark, [], f"{_HIT_SCHEMA}, position int")
    n_visited = 0
    while n_visited < len(pivots.centres):
        visiting = slice(n_visited, n_visited * _EXPANSION_FACTOR + 1)
        thresholds = top_k_df.filter(f"position = {k}").selectExpr(
            "query_id", "score AS floor"
        )
        blocks = (
            query_df.join(thresholds, "query_id", "left")
            .repartition(
                metrics["queries"] // (16 * _QUERIES_PER_BLOCK) + 1, "query_id"
            )
            .mapInArrow(
                partial(_route_queries, pivots, visiting),
                f"pivot bigint, lane bigint, block array<{_QUERY_TYPE}>",
            )
        )
        probes = blocks.repartition(n_partitions, "pivot", "lane").join(
            index.cells.hint("shuffle_hash"), ["pivot", "lane"]
        )
        hits = probes.mapInArrow(
            partial(_search_cells, pivots.centres, k), _HIT_SCHEMA
        ).union(top_k_df.drop("position"))
        top_k_df = materialize(
            top_k_per_group(
                hits, k, ["query_id"], build_descending_order("score", "vec_id")
            )
        )
        n_visited = visiting.stop
    return top_k_df.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = select_exact(vectors, "vec_id", "vector").selectExpr(
        "bigint(vec_id)", "CAST(vector AS array<bigint>)"
    )
    return df.filter("vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")


def _route_queries(
    pivots: Pivots, visiting: slice, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route queries to the cells of their next nearest pivots, pruning pivots that cannot reach the score threshold."""
    for batch in batches:
        points = _to_matrix(batch["vector"], pivots.centres.shape[1]).astype(float)
        distances = _pairwise_distances(points, pivots.centres)
        probe_mask = np.zeros(distances.shape, bool)
        np.put_along_axis(
            probe_mask,
            np.argsort(distances, axis=1, kind="stable")[:, visiting],
            True,
            axis=1,
        )
        sq_norms = (points**2).sum(axis=1)
        thresholds = batch["floor"].fill_null(_SCORE_LIMITS.min).to_numpy()
        for pivot in np.flatnonzero(probe_mask.any(axis=0)):
            bounds = _score_upper_bounds(
                sq_norms,
                distances[:, pivot],
                pivots.inner[pivot],
                pivots.outer[pivot],
                pivots.largest[pivot],
            )
            routed = batch.filter(
                probe_mask[:, pivot] & (bounds >= thresholds)
            ).to_struct_array()
            if len(routed):
                blocks = pa.ListArray.from_arrays(
                    [*range(0, len(routed), _QUERIES_PER_BLOCK), len(routed)], routed
                )
                for lane in range(pivots.lanes[pivot]):
                    cell = {
                        "pivot": [pivot] * len(blocks),
                        "lane": [lane] * len(blocks),
                    }
                    yield pa.record_batch({**cell, "block": blocks})


def _search_cells(
    centres: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pivot, block, members in zip(
            batch["pivot"], batch["block"], batch["members"], strict=True
        ):
            yield _search_cell(centres[pivot.as_py()], block.values, members.values, k)


def _search_cell(
    centre: np.ndarray, block: pa.StructArray, members: pa.StructArray, k: int
) -> pa.RecordBatch:
    """Scan annuli for each query by descending score bound, stopping once none can reach its k-th best score."""
    queries = _to_matrix(block.field("vector"), len(centre))
    query_ids = block.field("query_id").to_numpy()
    vectors = _to_matrix(members.field("vector"), len(centre))
    ids = members.field("vec_id").to_numpy()
    radii = members.field("distance").to_numpy()
    edges = np.unique(np.linspace(0, len(ids), _ANNULI_PER_CELL + 1).astype(np.int64))
    max_sq_norms = np.maximum.reduceat(members.field("square").to_numpy(), edges[:-1])
    sq_norms = (queries.astype(float) ** 2).sum(axis=1)
    distances = np.linalg.norm(queries - centre, axis=1)
    bounds = _score_upper_bounds(
        sq_norms[:, None],
        distances[:, None],
        radii[edges[:-1]],
        radii[edges[1:] - 1],
        max_sq_norms,
    )
    # Top-k scores per query, with the minimum first. Initialised to the threshold from earlier rounds.
    top_scores = np.repeat(
        block.field("floor").fill_null(_SCORE_LIMITS.min).to_numpy()[:, None], k, axis=1
    )
    hits = [np.empty((3, 0), np.int64)]
    for annuli in np.argsort(-bounds, axis=1).T:
        active = bounds[np.arange(len(bounds)), annuli] >= top_scores[:, 0]
        if not active.any():
            break
        for annulus in np.unique(annuli[active]):
            rows = np.flatnonzero(active & (annuli == annulus))
            span = slice(edges[annulus], edges[annulus + 1])
            not_self = query_ids[rows, None] != ids[span]
            scores = np.where(
                not_self, _products(queries[rows], vectors[span]), _SCORE_LIMITS.min
            )
            top_scores[rows] = np.partition(
                np.hstack((top_scores[rows], scores)), -k, axis=1
            )[:, -k:]
            row, column = np.nonzero(not_self & (scores >= top_scores[rows, :1]))
            hits.append(
                np.stack((query_ids[rows[row]], ids[span][column], scores[row, column]))
            )
    hits = np.hstack(hits)
    hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
    ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
    return pa.record_batch(
        [column[ranks < k] for column in hits], ["query_id", "vec_id", "score"]
    )


def _score_upper_bounds(
    sq_norms: np.ndarray,
    distances: np.ndarray,
    inner: np.ndarray,
    outer: np.ndarray,
    max_sq_norms: np.ndarray,
) -> np.ndarray:
    """Return score upper bounds between radii `inner` and `outer`, with a margin well above any rounding error."""
    gaps = np.maximum(np.maximum(inner - distances, distances - outer), 0)
    return (sq_norms + max_sq_norms - gaps**2) / 2 + 1e-6 * (
        sq_norms + max_sq_norms + distances**2 + outer**2
    )


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products. The floating-point fast path is exact while all partial sums stay below 2 ** 53."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ vectors.astype(object).T,
        _SCORE_LIMITS.min,
        _SCORE_LIMITS.max,
    ).astype(np.int64)


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _pairwise_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances, summing per point so that its pivot ranking does not depend on the batch."""
    products = np.einsum("pd,cd->pc", points, centres)
    return np.sqrt(
        np.maximum(
            (points**2).sum(axis=1)[:, None] - 2 * products + (centres**2).sum(axis=1),
            0,
        )
    )


def _fit_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    if not sample.size:
        return np.zeros((1, sample.shape[1]))
    centres = sample[:n_clusters]
    for _ in range(_REFINEMENT_ITERATIONS):
        nearest = _pairwise_distances(sample, centres).argmin(axis=1)
        centres = np.stack(
            [
                sample[nearest == pivot].mean(axis=0).round()
                for pivot in np.unique(nearest)
            ]
        )
    return centres
