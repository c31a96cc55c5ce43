import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallydock.llm.arrays import TokenizedBatch, split_batches
from tallydock.llm.messages import (
    from_varints,
    read,
    read_replies,
    reply,
    send,
    to_varints,
)
from tests.llm.corpus import split_words

NUMBERS = st.lists(st.integers(0, 64).flatmap(lambda bits: st.integers(0, 2**bits - 1)))
TEXTS = st.lists(st.none() | st.text("ab é\t\n\x08\x0e\x1c ", max_size=12), max_size=8)


@given(NUMBERS)
def test_varints_round_trip(numbers):
    data, offsets = to_varints(np.array(numbers, np.uint64))
    assert from_varints(data).tolist() == numbers
    assert np.diff(offsets).tolist() == [
        max(1, -(-number.bit_length() // 7)) for number in numbers
    ]


@given(NUMBERS, st.integers(1, 1000))
def test_replies_align_with_requests_regardless_of_arrival_order(numbers, num_shards):
    hashes = np.array(sorted(numbers), np.uint64)
    messages = pa.table(send(7, hashes, [hashes], num_shards)).sort_by(
        [("shard", "descending")]
    )
    assert all(0 <= shard < num_shards for shard in messages["shard"].to_pylist())
    (requests,) = read(messages, 1)
    assert read_replies(reply(messages, [requests % 10, requests]), 2).tolist() == [
        (hashes % 10).tolist(),
        hashes.tolist(),
    ]


@given(TEXTS)
def test_tokenized_batch_splits_and_dictionary_encodes_words(texts):
    batch = TokenizedBatch(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert np.diff(batch.offsets).tolist() == [len(split_words(text)) for text in texts]
    assert batch.kinds.tolist() == [
        list(dict.fromkeys(expected)).index(word) for word in expected
    ]


@given(TEXTS, st.integers(1, 40))
def test_split_batches_preserves_all_rows(texts, batch_size):
    batches = list(
        split_batches(
            [pa.record_batch({"text": pa.array(texts, pa.string())})],
            "text",
            batch_size,
        )
    )
    assert (
        all(batches)
        and [text for batch in batches for text in batch["text"].to_pylist()] == texts
    )
