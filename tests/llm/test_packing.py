import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallydock.llm.byte_bpe import ByteBpe
from tallydock.llm.cutting_stock import plan_patterns, solve_relaxation
from tallydock.llm.packing import pack_documents, build_padded_sequences, plan_slots
from tallydock.llm.queries import BYTE_BPE_FILE, packed_pieces, tokenizer_path
from tallydock.session import clone_session
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    sort_rows,
    collect_sorted_rows,
    sample_dir,
    get_shuffle_bytes_written,
)

TOKENIZER_PATH = tokenizer_path(BYTE_BPE_FILE)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
BY_WORD = ByteBpe(TOKENIZER_PATH)
FRAGMENTS = [*"  \n\n\t\r\xa0\x1c\x85\u3000\0astB\xe9'1.,!<😀", "re", "<|endoftext|>"]
HISTOGRAMS = st.dictionaries(
    st.integers(2, 20), st.integers(1, 10**11), min_size=1, max_size=5
)


def ids_of(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def validate_and_get_sequence_lengths(pieces, capacity):
    """Yield each sequence's token count, asserting consecutive IDs and contiguous pieces within capacity."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert (
            offsets == (0, *accumulate(lengths[:-1]))
            and min(lengths) > 0
            and sum(lengths) <= capacity
        )
        yield sum(lengths)


def test_per_word_tokenization_matches_reference_tokenizer():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(30_000)
    ]
    ids, offsets = BY_WORD.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(tokenizer_path("word_bpe_49k.json"))


def test_solves_textbook_cutting_stock_problem_optimally():
    lengths = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    assert solve_relaxation(lengths, demand, 100)[1].sum() == pytest.approx(452.25)
    assert sum(count for _, count in plan_patterns(lengths, demand, 100)) == 453


@settings(deadline=None)
@given(HISTOGRAMS)
def test_lp_relaxation_is_optimal_and_rounded_plan_meets_demand(histogram):
    lengths, demand = np.array(sorted(histogram.items())).T
    patterns, amounts = solve_relaxation(lengths, demand, 20, gap=-1)
    assert amounts @ patterns == pytest.approx(demand, abs=0.01)
    dual_prices = np.linalg.solve(patterns, np.ones(len(lengths)))
    all_patterns = np.array(
        list(product(*(range(20 // length + 1) for length in lengths)))
    )
    assert (all_patterns[all_patterns @ lengths <= 20] @ dual_prices).max() <= 1 + 1e-6
    plan = plan_patterns(lengths, demand, 20)
    assert sum(pattern * count for pattern, count in plan).tolist() == demand.tolist()
    assert all(pattern @ lengths <= 20 for pattern, _ in plan)
    assert sum(count for _, count in plan) <= 1.001 * amounts.sum() + len(lengths)


def test_column_generation_improves_on_greedy_patterns_and_meets_demand():
    lengths = np.arange(40, 140)
    demand = np.random.default_rng(0).integers(1, 10**6, len(lengths))
    greedy_total = solve_relaxation(lengths, demand, 256, max_pivots=0)[1].sum()
    patterns, amounts = solve_relaxation(lengths, demand, 256)
    assert amounts @ patterns == pytest.approx(demand)
    assert amounts.sum() < 1.001 * lengths @ demand / 256 < 0.98 * greedy_total


def test_pieces_reconstruct_edge_case_long_and_duplicate_documents(spark):
    rng = random.Random(6)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(rng, 30_000),
                *(generate_text(rng, rng.randrange(60)) for _ in range(200)),
            ]
        )
    )
    rows += [rows[-1], (None, "no id")]
    pieces = (
        pack_documents(
            with_conflicting_columns(create_documents_df(spark, rows)),
            TOKENIZER_PATH,
            capacity=64,
        )
        .toArrow()
        .to_pylist()
    )
    sequence_lengths = list(validate_and_get_sequence_lengths(pieces, 64))
    assert 64 * len(sequence_lengths) <= 1.005 * sum(sequence_lengths) + 64
    actual = [
        (str(piece["doc_id"]), piece["doc_tokens"], i, token)
        for piece in pieces
        for i, token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    ]
    tokenized_docs = [(str(doc_id), [*ids_of(text), 0]) for doc_id, text in rows]
    assert sorted(actual) == sorted(
        (n, len(ids), i, token)
        for n, ids in tokenized_docs
        for i, token in enumerate(ids)
    )


@pytest.mark.parametrize(("max_padding", "sequences"), [(1.0, 100), (0.0, 60)])
def test_splits_poorly_fitting_documents_only_to_reduce_padding(
    spark, max_padding, sequences
):
    docs_df = create_documents_df(spark, [(n, "a b c d e") for n in range(100)])
    pieces = (
        pack_documents(
            docs_df, TOKENIZER_PATH, capacity=10, end_id=70_000, max_padding=max_padding
        )
        .toArrow()
        .to_pylist()
    )
    assert len(list(validate_and_get_sequence_lengths(pieces, 10))) == sequences
    assert (
        sum(piece["ids"].endswith((70_000).to_bytes(4, "little")) for piece in pieces)
        == 100
    )


def test_token_ids_are_not_shuffled(spark):
    rng = random.Random(7)
    pieces_df = pack_documents(
        create_documents_df(
            spark, [(n, generate_text(rng, 2000, 10**6)) for n in range(40)]
        ),
        TOKENIZER_PATH,
    )
    num_tokens = sum(piece.length for piece in pieces_df.collect())
    assert (
        0
        < get_shuffle_bytes_written(pieces_df._jdf.queryExecution().executedPlan())
        < num_tokens / 20
    )


@pytest.mark.parametrize(("tasks", "buckets"), [(1, "true"), (3, "true"), (3, "false")])
def test_assigns_slots_by_rank_regardless_of_partitioning_and_bucketing(
    spark, spark_settings, tasks, buckets
):
    rows = [
        (n * 7919 % 13_001, " a" * (n % 7) if n % 11 else None) for n in range(13_000)
    ]
    rows += [*rows[:50], (None, ""), (None, " a a")]
    doc_lengths = [(len(ids_of(text)) + 1, doc_id) for doc_id, text in rows]
    doc_ids_by_length = defaultdict(list)
    for length, doc_id in sorted(
        doc_lengths, key=lambda piece: (piece[1] is not None, piece[1] or 0)
    ):
        doc_ids_by_length[length].append(doc_id)
    expected = [
        (
            doc_id,
            length,
            *divmod(
                base_offset
                + rank // per_sequence * stride
                + rank % per_sequence * length,
                16,
            ),
        )
        for length, start, end, per_sequence, base_offset, stride in plan_slots(
            Counter(n for n, _ in doc_lengths), 16, 1.0
        )
        for rank, doc_id in enumerate(doc_ids_by_length[length][start:end])
    ]
    with spark_settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.sources.bucketing.enabled": buckets,
        }
    ):
        pieces_df = pack_documents(
            create_documents_df(spark, rows, tasks),
            TOKENIZER_PATH,
            capacity=16,
            max_padding=1.0,
        )
        assert collect_sorted_rows(
            pieces_df.select("doc_id", "length", "sequence_id", "offset")
        ) == sort_rows(expected)


def test_accepts_special_characters_in_checkpoint_dir_and_preserves_session_state(
    spark, tmp_path
):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    session = clone_session(
        spark,
        {
            max_writers_key: "7",
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        },
    )
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "a b[1]{c}*"))
    tables_before = collect_sorted_rows(session.sql("SHOW TABLES"))
    assert (
        pack_documents(
            create_documents_df(session, [(1, "one")]), TOKENIZER_PATH
        ).count()
        == 1
    )
    assert (
        collect_sorted_rows(session.sql("SHOW TABLES")),
        session.conf.get(max_writers_key),
    ) == (tables_before, "7")


def test_empty_input(spark):
    assert (
        collect_sorted_rows(
            pack_documents(create_documents_df(spark, []), TOKENIZER_PATH)
        )
        == []
    )


def test_query_packs_sample_with_little_padding_and_few_splits(spark):
    docs = pq.read_table(f"{sample_dir('sf0.01')}/documents.parquet").to_pylist()
    tokens_by_doc = {
        doc["doc_id"]: np.array([*ids_of(doc["text"]), 0], "<u4") for doc in docs
    }
    pieces = packed_pieces(spark, sample_dir("sf0.01")).toArrow().to_pylist()
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            tokens_by_doc[piece["doc_id"]][piece["start"] :][
                : piece["length"]
            ].tobytes()
        )
    sequence_lengths = list(validate_and_get_sequence_lengths(pieces, 1024))
    assert (
        sum(sequence_lengths)
        == sum(map(len, tokens_by_doc.values()))
        > 0.99 * 1024 * len(sequence_lengths)
    )
    assert len(pieces) < 1.05 * sum(
        -(-len(tokens) // 1024) for tokens in tokens_by_doc.values()
    )


def test_padded_sequences_contain_each_piece_at_its_offset(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(14), 100)]),
        (3, "one"),
        (None, "no id"),
    ]
    pieces_df = pack_documents(
        create_documents_df(spark, rows), TOKENIZER_PATH, capacity=16
    )
    pieces_by_sequence = defaultdict(list)
    for sequence_id, *piece in collect_sorted_rows(
        pieces_df.select("sequence_id", "offset", "doc_id", "ids")
    ):
        pieces_by_sequence[sequence_id].append(piece)
    expected = []
    for sequence_id, sequence_pieces in pieces_by_sequence.items():
        offsets, doc_ids, token_buffers = map(list, zip(*sequence_pieces, strict=True))
        tokens = np.frombuffer(b"".join(token_buffers), "<u4")
        padded = np.pad(tokens, (0, 16 - len(tokens)), constant_values=50256)
        expected.append((sequence_id, padded.tobytes(), len(tokens), doc_ids, offsets))
    assert (
        collect_sorted_rows(
            build_padded_sequences(
                pieces_df.selectExpr("*", "1 AS parts", "2 AS IDS"), 16, pad_id=50256
            )
        )
        == expected
    )
    assert collect_sorted_rows(build_padded_sequences(pieces_df.limit(0))) == []
    with pytest.raises(Exception, match="larger capacity"):
        build_padded_sequences(pieces_df, 8).collect()
