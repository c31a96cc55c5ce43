"""Subword regularisation: reproducible sampling of SentencePiece segmentations, with lossless decoding."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from tallydock.llm.arrays import (
    split_batches,
    to_binary_array,
    flatten_strings,
    lengths_to_offsets,
)
from tallydock.llm.frames import PassthroughColumns
from tallydock.llm.piece_lattice import PieceVocabulary, sample_pieces

_BATCH_SIZE = 1 << 20


def encode_sampled(
    docs: DataFrame,
    model_file: str,
    key_col: str = "doc_id",
    alpha: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Replace `text` with the token `ids` of a sampled segmentation. Other columns are kept, except an existing `ids`.

    An `alpha` of 0 samples uniformly, and a large value picks the best segmentation. Sampling depends only on the text,
    the row's `key_col` and `seed`, so ids are stable across task retries and repartitioning. Use a new seed per epoch.

    Null text yields null ids and empty text yields an empty array. Duplicate rows get identical ids, and null keys are
    allowed. Texts are never truncated. Empty input produces empty output. No shuffle is required.
    """
    vocabulary = PieceVocabulary(model_file)
    passthrough = PassthroughColumns(docs, "text", key_col)
    df = passthrough.rows.withColumn(
        "_seed", F.xxhash64(passthrough.rows[key_col].cast("string"), F.lit(seed))
    )
    prefix = " " * vocabulary.adds_space
    df = df.withColumn(
        "text", F.expr(f"if(text = '', '', '{prefix}' || make_valid_utf8(text))")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_SIZE):
            ids = sample_pieces(
                vocabulary, batch["text"], batch["_seed"].to_numpy(), alpha
            )
            yield batch.drop_columns(["text"]).append_column("_ids", ids)

    encoded_df = df.mapInArrow(
        encode,
        df.drop("text").schema.toNullable().add("_ids", ArrayType(IntegerType())),
    )
    return passthrough.restore(encoded_df, text=F.lit(None), ids=F.col("_ids")).drop(
        "text"
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode `ids` into `text`, keeping all rows and columns. Any segmentation round-trips to the original text.

    Null ids yield null text. Control ids, out-of-vocabulary ids and null elements are skipped, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    vocabulary = PieceVocabulary(model_file)
    piece_bytes = vocabulary.spellings
    passthrough = PassthroughColumns(df, "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", _BATCH_SIZE):
            ids = batch["ids"].flatten()
            counts = pc.list_value_length(batch["ids"]).fill_null(0)
            in_vocabulary = pc.and_(
                pc.greater_equal(ids, 0), pc.less(ids, len(piece_bytes))
            )
            data, offsets = flatten_strings(
                piece_bytes.take(pc.if_else(in_vocabulary, ids, None))
            )
            yield batch.append_column(
                "_bytes",
                to_binary_array(data, offsets[lengths_to_offsets(counts.to_numpy())]),
            )

    decoded_df = passthrough.rows.mapInArrow(
        decode, passthrough.rows.schema.toNullable().add("_bytes", BinaryType())
    )
    prefix_length = f"int({vocabulary.adds_space} AND startswith(_bytes, X'20'))"
    text = F.expr(
        f"if(ids IS NULL, NULL, make_valid_utf8(string(substring(_bytes, 1 + {prefix_length}))))"
    )
    return passthrough.restore(decoded_df, text=text)
