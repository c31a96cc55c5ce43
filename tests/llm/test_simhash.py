import random
from itertools import combinations

import pytest
import xxhash

from tallydock.llm.queries import simhash_components
from tallydock.llm.simhash import find_close_pairs, find_near_duplicates
from tallydock.session import create_report_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows


def compute_simhash(text):
    words = split_lowercase_words(text)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(unsigned_value):
    return unsigned_value - (unsigned_value >> 63 << 64)


def brute_force_simhash_clusters(rows):
    fingerprints = [compute_simhash(text) for _, text in rows]
    for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True):
        visited = {fingerprint}
        while (
            frontier := {
                p
                for p in fingerprints
                if any((p ^ q).bit_count() <= 2 for q in visited)
            }
            - visited
        ):
            visited |= frontier
        member_ids = [
            other_id
            for (other_id, _), p in zip(rows, fingerprints, strict=True)
            if p in visited and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_components_include_transitive_near_duplicates(spark, tmp_path):
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, "TWO words", generate_text(rng, 70_000)]
    for _ in range(3):
        words = generate_text(rng, 600).split()
        for _ in range(25):
            words[rng.randrange(600)] = generate_text(rng, 1)
            texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts, strict=True))
    rows += [rows[-1], (None, texts[-1]), (None, "a text without an id")]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in brute_force_simhash_clusters(rows)
    ]
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 20
    assert collect_sorted_rows(simhash_components(spark, str(tmp_path))) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, 1), (1, 1), (2, 256), (2, 3), (3, 8), (5, 40)]
)
def test_close_pairs_match_brute_force_with_oversized_buckets(
    spark, distance, bucket_limit
):
    rng = random.Random(distance)
    fingerprints = set()
    for bit_positions in (
        range(64),
        range(20),
        range(44, 64),
        (0, 15, 16, 31, 32, 47, 48, 63),
    ):
        base_fingerprint = rng.getrandbits(64)
        fingerprints |= {
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(5)))
            for _ in range(70)
        }
    fingerprints_df = create_report_df(
        spark,
        [(signed(fingerprint),) for fingerprint in fingerprints],
        "fingerprint bigint",
    )
    pairs = combinations(fingerprints, 2)
    expected = {
        frozenset((signed(a), signed(b)))
        for a, b in pairs
        if (a ^ b).bit_count() <= distance
    }
    assert (
        set(
            map(
                frozenset,
                collect_sorted_rows(
                    find_close_pairs(fingerprints_df, distance, bucket_limit)
                ),
            )
        )
        == expected
    )


def test_handles_skewed_duplicates_with_auto_broadcast_disabled(spark, spark_settings):
    rows = [
        (n, "the same three words" if n % 2 else f"text {n} of its own")
        for n in range(2000)
    ]
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_rows(
            find_near_duplicates(
                with_conflicting_columns(create_documents_df(spark, rows))
            )
        )
    assert [row[2] for row in actual] == [1 if n % 2 else n for n in range(2000)]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(find_near_duplicates(create_documents_df(spark, []))) == []
    )
