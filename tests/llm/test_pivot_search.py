import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tallydock.llm import pivot_search
from tallydock.llm.pivot_search import build_index, search
from tallydock.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tallydock.session import create_report_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_tables_equal,
    sort_rows,
    collect_sorted_rows,
    sample_dir,
)


def create_vectors_df(spark, rows):
    return create_report_df(
        spark, rows, "vec_id bigint, vector array<bigint>"
    ).repartition(3)


def brute_force_top_k(rows, queries, k):
    def filter_valid(candidates):
        return [
            (n, vector)
            for n, vector in candidates
            if n is not None and vector is not None and None not in vector
        ]

    for query_id, query in filter_valid(queries):
        scored = [
            (-sum(a * b for a, b in zip(query, v, strict=False)), n)
            for n, v in filter_valid(rows)
            if n != query_id
        ]
        yield from (
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scored)[:k], 1)
        )


def clustered(rng):
    center_rng = random.Random(rng.randrange(12))
    return [center_rng.randrange(-300, 300) + rng.randrange(-20, 20) for _ in range(4)]


VECTOR_GENERATORS = {
    "clustered": clustered,
    "ties": lambda rng: [rng.randrange(-1, 2) for _ in range(3)],
    "hot copies": lambda rng: (
        [5, 5, 5] if rng.random() < 0.4 else [rng.randrange(-9, 9) for _ in range(3)]
    ),
    "beyond doubles": lambda rng: [2**30 + rng.randrange(3) for _ in range(3)],
}


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_matches_brute_force(spark, shape):
    rng = random.Random(8)
    rows = [
        (n, VECTOR_GENERATORS[shape](rng)) for n in rng.sample(range(-500, 5000), 900)
    ]
    edge_cases = [
        (6000, None),
        (6001, [1, None, 2]),
        (6002, []),
        (6003, [7]),
        (6004, [1] * 6),
        (None, [9, 9, 9]),
    ]
    queries = [*rows[::20], *edge_cases, (7000, [1] * 9)]
    rows += [*edge_cases, rows[0]]
    index = build_index(
        with_conflicting_columns(create_vectors_df(spark, rows)),
        pivot_rows=60,
        cell_rows=50,
    )
    assert max(len(cell.members) for cell in index.cells.collect()) < 100
    result_df = search(
        index,
        with_conflicting_columns(create_vectors_df(spark, [*queries, queries[0]])),
        k=5,
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force_top_k(rows, queries, 5)
    )


def test_prunes_annuli_that_cannot_contain_top_k_results(monkeypatch):
    angles = np.linspace(0, np.pi, 800)
    points = np.stack((np.cos(angles), np.sin(angles)), 1).dot(10_000).astype(np.int64)
    center = points[0].astype(float)
    members = [
        {
            "distance": np.linalg.norm(point - center),
            "square": float(point @ point),
            "vec_id": n,
            "vector": point,
        }
        for n, point in enumerate(points)
    ]
    scored_counts = []
    monkeypatch.setattr(
        pivot_search,
        "_products",
        lambda queries, vectors: scored_counts.append(len(vectors))
        or queries @ vectors.T,
    )
    query_batch = pa.array([{"query_id": 250, "vector": points[250], "floor": 0}])
    assert (
        len(pivot_search._search_cell(center, query_batch, pa.array(members), 5)) == 5
    )
    assert sum(scored_counts) == 100


def test_empty_index(spark):
    assert (
        collect_sorted_rows(
            search(
                build_index(create_vectors_df(spark, [])),
                create_vectors_df(spark, [(1, [1, 2])]),
            )
        )
        == []
    )


def test_query_skips_non_finite_vectors_and_returns_all_neighbors_when_fewer_than_k(
    spark, tmp_path
):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (2, [float("nan"), 1.0]),
        (50, [float("-inf"), 0.0]),
        (100, None),
    ]
    embeddings_df = create_report_df(
        spark, [*rows, (3, [-0.25, 0.0])], "vec_id bigint, embedding array<float>"
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert collect_sorted_rows(nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 1, 128 * 256 - 256),
        (0, 2, 3, -128 * 64),
    ]


def test_query_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir('sf0.1')}/embeddings.parquet'"
        )
        assert_tables_equal(
            nearest_embeddings(spark, sample_dir("sf0.1")),
            pa.table(connection.sql(NEAREST_EMBEDDINGS_SQL)),
        )
