"""Convert raw documents to packed training sequences in five stages, each reading the previous stage's output.

Every stage reads full texts, handles nulls and duplicate rows as its operator does, and returns empty output for
empty input. All but the last preserve the input columns exactly, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.frames import PassthroughColumns
from tallydock.llm.line_dedup import remove_boilerplate
from tallydock.llm.packing import pack_documents
from tallydock.llm.quality import apply_quality_rules
from tallydock.llm.queries import BYTE_BPE_FILE, read_corpus_table, tokenizer_path
from tallydock.llm.secret_scan import redact_secrets, train_secret_model
from tallydock.llm.secret_starter import generate_starter_findings
from tallydock.llm.simhash import find_near_duplicates
from tallydock.operators.skew import join_lookup
from tallydock.session import delete_materialized, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(apply_quality_rules(passthrough.rows).filter("kept"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all but the first occurrence of lines shared by many sources, and drop documents this leaves blank."""
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    cleaned = remove_boilerplate(passthrough.rows, keep_first=True)
    return _with_updated_text(
        docs,
        passthrough,
        cleaned.filter((F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")),
    )


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each group of near-duplicates.

    If several rows share that id, one is kept. Rows with a null id cannot represent their group and are dropped.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    components = find_near_duplicates(docs, shingle_words=3, max_distance=2)
    id_stats = components.groupBy("doc_id").agg(
        F.expr("any(doc_id = component_id) AS first"), F.expr("count(*) AS rows")
    )
    # Far fewer documents are dropped than kept, so their ids can often be broadcast to avoid shuffling the texts.
    duplicate_ids = materialize(id_stats.filter("NOT first OR rows > 1"))
    deduplicated = passthrough.rows.filter("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    if not (repeated_first_ids := duplicate_ids.filter("first")).isEmpty():
        repeated_rows = join_lookup(
            passthrough.rows, repeated_first_ids.select("doc_id"), "doc_id"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(["doc_id"])
        )
    return passthrough.restore(deduplicated)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a mask. No documents are dropped."""
    passthrough = PassthroughColumns(docs, "text", "source")
    return _with_updated_text(
        docs,
        passthrough,
        redact_secrets(
            passthrough.rows, train_secret_model(generate_starter_findings(spark))
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1024-token sequence."""
    return pack_documents(docs, tokenizer_path(BYTE_BPE_FILE))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_first_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the `documents` table in `sf_dir`, materializing each result in shared scratch space."""
    docs = source_docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if previous_docs is not source_docs:
            delete_materialized(previous_docs)
    return docs


def _with_updated_text(
    docs: DataFrame, passthrough: PassthroughColumns, updated_docs: DataFrame
) -> DataFrame:
    """Restore the columns of `docs` on `updated_docs`, recomputing `n_chars` from the new text if present."""
    length_columns = {
        name: F.length("text").cast(data_type)
        for name, data_type in docs.dtypes
        if name == "n_chars"
    }
    return passthrough.restore(updated_docs, **length_columns)
