import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydock.llm.arrays import mix64
from tallydock.llm.piece_lattice import PieceVocabulary, sample_pieces
from tallydock.llm.queries import (
    PIECE_MODEL_FILE,
    sampled_segmentations,
    tokenizer_path,
)
from tallydock.llm.sampled_pieces import decode_pieces, encode_sampled
from tallydock.session import create_report_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows, sample_dir

TOKENIZER_PATH = tokenizer_path(PIECE_MODEL_FILE)
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=TOKENIZER_PATH)
VOCABULARY = PieceVocabulary(TOKENIZER_PATH)


def enumerate_segmentations(text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if piece_id := LIBRARY.piece_to_id(text[:end].replace(" ", "▁")):
            yield from (
                (piece_id, *rest) for rest in enumerate_segmentations(text[end:])
            )


@pytest.mark.parametrize(
    ("text", "alpha"),
    [(" there", 0.0), (" there", 0.2), (" an  at", 0.1), (" été", 1.0)],
)
def test_samples_match_exact_segmentation_distribution(text, alpha):
    num_samples = 40_000
    seeds = mix64(np.arange(num_samples, dtype=np.uint64)).view(np.int64)
    counts = Counter(
        map(
            tuple,
            sample_pieces(
                VOCABULARY, pa.array([text] * num_samples), seeds, alpha
            ).to_pylist(),
        )
    )
    weights = {
        ids: np.exp(alpha * VOCABULARY.log_weights[list(ids)].sum())
        for ids in enumerate_segmentations(text)
    }
    assert set(counts) <= set(weights)
    for ids, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(counts[ids] - expected) < 5 * expected**0.5 + 3


def build_unigram_model(scores):
    """Serialize a synthetic unigram model with byte fallback in the SentencePiece protobuf format."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    normal_type = 1
    unknown_type = 2
    byte_type = 6
    byte_fallback = b"\x98\x02\x01"
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
    ]
    pieces += [encode_piece(text, score, normal_type) for text, score in scores.items()]
    return b"".join(pieces) + encode_field(2, byte_fallback)


def test_unigram_samples_match_model_probabilities(tmp_path):
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        build_unigram_model(
            {
                "▁": -2.1,
                "a": -1.7,
                "b": -2.3,
                "▁a": -2.9,
                "ab": -3.4,
                "ba": -2.6,
                "bab": -5.5,
            }
        )
    )
    processor = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    vocabulary = PieceVocabulary(str(model_path))
    num_samples = 20_000
    seeds = mix64(np.arange(num_samples, dtype=np.uint64)).view(np.int64)

    def sample_and_count(text, alpha):
        return Counter(
            map(
                tuple,
                sample_pieces(
                    vocabulary, pa.array([f" {text}"] * num_samples), seeds, alpha
                ).to_pylist(),
            )
        )

    assert set(sample_and_count("abab é ba", 100.0)) == {
        tuple(processor.encode("abab é ba"))
    }
    counts = sample_and_count("abab", 1.0)
    weights = {
        tuple(ids): np.exp(sum(map(processor.get_score, ids)))
        for ids in processor.nbest_encode_as_ids("abab", 100)
    }
    assert set(counts) == set(weights)
    for ids, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(counts[ids] - expected) < 5 * expected**0.5 + 3


@settings(deadline=None)
@given(
    st.lists(
        st.text(min_size=1) | st.text(" ab▁\n", min_size=1), min_size=1, max_size=4
    )
)
def test_samples_decode_with_sentencepiece_and_are_independent_of_batching(texts):
    def sample_batch(batch):
        return sample_pieces(
            VOCABULARY,
            pa.array([f" {text}" for text in batch]),
            np.full(len(batch), 7),
            0.2,
        )

    batched_ids = sample_batch(texts).to_pylist()
    assert LIBRARY.decode(batched_ids) == texts
    assert batched_ids == [sample_batch([text])[0].as_py() for text in texts]


def test_edge_case_long_and_repetitive_texts_round_trip(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(random.Random(7), 250_000), "a" * 5000]
        ),
        (3, "one"),
        (None, "no key"),
    ]
    decoded_df = decode_pieces(
        encode_sampled(
            with_conflicting_columns(create_documents_df(spark, rows)), TOKENIZER_PATH
        ),
        TOKENIZER_PATH,
    )
    assert sort_rows(
        (row[0], row[-1]) for row in collect_sorted_rows(decoded_df)
    ) == sort_rows(rows)


def test_sampling_is_deterministic_per_key_and_seed(spark):
    rows = [
        (n % 20, "the same sentence, segmented anew for every key; " * 5)
        for n in range(40)
    ]
    baseline = collect_sorted_rows(
        encode_sampled(create_documents_df(spark, rows, 1), TOKENIZER_PATH)
    )
    assert baseline == collect_sorted_rows(
        encode_sampled(create_documents_df(spark, rows, 7), TOKENIZER_PATH)
    )
    assert baseline != collect_sorted_rows(
        encode_sampled(create_documents_df(spark, rows), TOKENIZER_PATH, seed=1)
    )
    assert len({tuple(ids) for _, _, ids in baseline}) == 20


def test_decode_handles_null_empty_special_and_invalid_ids(spark):
    word_id = LIBRARY.piece_to_id("▁the")
    partial_utf8_id = LIBRARY.piece_to_id("<0xC3>")
    ids_df = create_report_df(
        spark,
        enumerate([None, [], [1, word_id, None, -5, 10**6, 2], [partial_utf8_id]]),
        "n int, ids array<int>",
    )
    assert [
        row.text for row in decode_pieces(ids_df, TOKENIZER_PATH).orderBy("n").collect()
    ] == [None, "", "the", "�"]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            decode_pieces(
                encode_sampled(create_documents_df(spark, []), TOKENIZER_PATH),
                TOKENIZER_PATH,
            )
        )
        == []
    )


def test_query_is_lossless_on_sample_data(spark):
    checks_df = sampled_segmentations(spark, sample_dir("sf0.001")).selectExpr(
        "lossless", "n_pieces = size(ids)"
    )
    assert set(collect_sorted_rows(checks_df)) == {(True, True)}
