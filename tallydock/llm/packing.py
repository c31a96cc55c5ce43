"""Pack tokenized documents into training sequences with few splits and little padding.

Each document is split into full-length pieces and a shorter remainder. Only the histogram of piece lengths is collected
to the driver. Its cutting-stock patterns are broadcast as *slots*, which map each piece's length and rank to an output
position. These positions are then joined to the bucketed pieces, so token IDs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import (
    split_batches,
    to_binary_array,
    flatten_strings,
    lengths_to_offsets,
)
from tallydock.llm.byte_bpe import ByteBpe
from tallydock.llm.cutting_stock import plan_patterns
from tallydock.llm.frames import select_exact, saving_disk, select_texts
from tallydock.operators.ranking import add_row_numbers
from tallydock.session import materialize, create_report_df
from tallydock.sources.buckets import get_bucket_count, materialize_bucketed

# Capped because the linear program uses a square matrix with one row per piece length.
MAX_CAPACITY = 8192

_BATCH_BYTES = 16 << 20
# `monotonically_increasing_id` stores the zero-based row number in this many low bits and the partition ID above them.
_ROW_BITS = 33
_POSITIONS_PER_LIST = 1 << 12
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, origin bigint, stride bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.005,
) -> DataFrame:
    """Return one row per packed piece: `doc_id`, `start`, `length`, `ids`, `doc_tokens`, `sequence_id` and `offset`.

    `ids` holds little-endian uint32 token IDs, and each document ends with `end_id`. Sequences are numbered from 0 and
    filled contiguously from offset 0. If the lengths cannot be packed tightly, the least-filled patterns are
    concatenated and their pieces split at sequence boundaries, so padding is at most a `max_padding` fraction of the
    tokens plus one sequence.

    Null or empty text produces only `end_id`. Duplicate rows and null IDs are packed like any other row. Pieces of equal
    length are ranked by `doc_id` and `start`. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 0 < capacity <= MAX_CAPACITY:
        raise ValueError(f"capacity must be from 1 to {MAX_CAPACITY}")
    spark = docs.sparkSession
    tokenizer = ByteBpe(tokenizer_file)
    # Store and shuffle token IDs as two bytes when they fit.
    id_type = np.dtype("<u2" if max(len(tokenizer) - 1, end_id) < 1 << 16 else "<u4")
    with saving_disk(spark):
        pieces = _tokenize_into_pieces(
            select_texts(docs), tokenizer, capacity, end_id, id_type
        )
        pieces = pieces.withColumn("piece", F.monotonically_increasing_id())
        pieces = materialize_bucketed(
            pieces.withColumn("task", F.shiftright("piece", _ROW_BITS)), "task"
        )
        histogram = dict(pieces.groupBy("length").count().collect())
        # Safe to broadcast: with at most three patterns per length, the capacity bounds the number of slots.
        slots = F.broadcast(
            create_report_df(
                spark, plan_slots(histogram, capacity, max_padding), _SLOT_SCHEMA
            )
        )
        order_cols = ["doc_id", "start", "piece"]
        positions = materialize(
            add_row_numbers(
                pieces.select("length", *order_cols),
                [F.col(name) for name in order_cols],
                ["length"],
            )
            .join(slots, "length")
            .filter("position > first_rank AND position <= end_rank")
            .withColumn("rank", F.expr("position - 1 - first_rank"))
            .selectExpr(
                "piece",
                "origin + rank div per_sequence * stride + rank % per_sequence * length AS place",
            )
        )
    head_length = f"least(length, {capacity} - place % {capacity})"
    parts = (
        _assign_positions(pieces, positions)
        .selectExpr(
            "*",
            f"stack(2, 0L, {head_length}, {head_length}, length - {head_length}) AS (skipped, taken)",
        )
        .filter("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            f"substring(ids, skipped * {id_type.itemsize} + 1, taken * {id_type.itemsize}) AS ids",
            "doc_tokens",
            f"(place + skipped) div {capacity} AS sequence_id",
            f"(place + skipped) % {capacity} AS offset",
        )
    )

    def cast_ids_to_uint32(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", _BATCH_BYTES):
            data, offsets = flatten_strings(batch["ids"])
            ids = to_binary_array(
                data.view(id_type).astype("<u4"), offsets // id_type.itemsize
            )
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", ids)

    return parts.mapInArrow(cast_ids_to_uint32, parts.schema.toNullable())


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble `pack_documents` output into sequences: `sequence_id`, `ids` padded to `capacity`, and `n_tokens`.

    `doc_ids` and `offsets` give each piece's document and start offset, for building attention masks. Each group holds
    only one sequence's tokens. A sequence longer than `capacity` raises an error. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated = "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more))"
    padded = (
        f"rpad({concatenated}, {4 * capacity}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    )
    return (
        select_exact(pieces, "sequence_id", "offset", "doc_id", "length", "ids")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
        .selectExpr(
            "sequence_id",
            f"if(n_tokens <= {capacity}, {padded}, raise_error('the pieces were packed to a larger capacity')) AS ids",
            "n_tokens",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def plan_slots(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> list[tuple[int, ...]]:
    """Return one slot per length in each pattern, mapping a range of piece ranks to global token offsets.

    A pattern repeats every `stride` tokens. The stride is `capacity`, or the pattern's unpadded length once the padding
    budget is exceeded.
    """
    if not histogram:
        return []
    lengths, demand = np.array(sorted(histogram.items())).T
    plan = sorted(
        plan_patterns(lengths, demand, capacity),
        key=lambda entry: -(entry[0] @ lengths),
    )
    padding_budget = max_padding * (lengths @ demand)
    global_offset = 0
    ranks = np.zeros_like(demand)
    slots = []
    for pattern, repeats in plan:
        pattern_tokens = pattern @ lengths
        padding_budget -= (capacity - pattern_tokens) * repeats
        origin = global_offset
        stride = capacity if padding_budget >= 0 else pattern_tokens
        for i in np.flatnonzero(pattern)[::-1]:
            num_pieces = pattern[i] * repeats
            slots.append(
                (
                    lengths[i],
                    ranks[i],
                    ranks[i] + num_pieces,
                    pattern[i],
                    origin,
                    stride,
                )
            )
            ranks[i] += num_pieces
            origin += pattern[i] * lengths[i]
        global_offset += stride * repeats
    return slots


def _assign_positions(pieces: DataFrame, positions: DataFrame) -> DataFrame:
    """Join each `piece` to its output position (`place`) without shuffling the pieces, which are bucketed by `task`.

    Spark only uses bucketing when the join key is exactly the bucket key. Positions are therefore grouped into arrays
    for consecutive pieces and joined on `task`, and each piece indexes into its array.
    """
    position_lists = (
        positions.withColumn("task", F.shiftright("piece", _ROW_BITS))
        .repartition(get_bucket_count(positions.sparkSession), "task")
        .groupBy(
            "task", F.expr(f"piece - piece % {_POSITIONS_PER_LIST} AS first_piece")
        )
        .agg(F.expr("sort_array(collect_list(struct(piece, place))).place AS places"))
    )
    return (
        pieces.join(position_lists.hint("shuffle_hash"), "task")
        .filter(f"piece >= first_piece AND piece < first_piece + {_POSITIONS_PER_LIST}")
        .selectExpr(*pieces.columns, "places[int(piece - first_piece)] AS place")
    )


def _tokenize_into_pieces(
    texts: DataFrame, tokenizer: ByteBpe, capacity: int, end_id: int, id_type: np.dtype
) -> DataFrame:
    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            ids, offsets = tokenizer.encode(batch["text"])
            ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            starts = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(piece_counts)[doc_indices]
            ) * capacity
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                doc_lengths[doc_indices],
            ]
            names = ["doc_id", "start", "length", "doc_tokens", "ids"]
            yield pa.record_batch(
                [*columns, to_binary_array(ids, lengths_to_offsets(lengths))], names
            )

    return texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
