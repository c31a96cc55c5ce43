"""Queries that run each corpus operator with standard parameters on a full table from a Parquet data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.frames import select_exact, split_words
from tallydock.llm.katz import train_and_score
from tallydock.llm.licenses import scan_licenses
from tallydock.llm.line_dedup import remove_boilerplate
from tallydock.llm.packing import pack_documents
from tallydock.llm.pivot_search import build_index, search
from tallydock.llm.quality import apply_quality_rules
from tallydock.llm.sampled_pieces import decode_pieces, encode_sampled
from tallydock.llm.secret_scan import redact_secrets, train_secret_model
from tallydock.llm.secret_starter import generate_starter_findings
from tallydock.llm.simhash import find_near_duplicates
from tallydock.llm.substring_dedup import remove_duplicate_substrings
from tallydock.sources.tables import table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    df = spark.read.parquet(table_path(spark, data_dir, name).literal)
    return select_exact(df, *columns) if columns else df


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    return remove_boilerplate(
        read_corpus_table(spark, data_dir, "documents", "doc_id", "source", "text")
    )


BOILERPLATE_FREE_DOCUMENTS_SQL = r"""
WITH docs AS (
    SELECT *, string_split(nullif(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, source, unnest(lines) AS line, (generate_subscripts(lines, 1) - 1)::INT AS place FROM docs
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines
), judged AS (
    SELECT doc_id, line, place, content != '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS removed
    FROM trimmed
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS kept,
        count(*) AS n_lines, list(place ORDER BY place) FILTER (removed) AS places
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, coalesce(kept, text) AS text, coalesce(n_lines, 0) AS n_lines,
    coalesce(places, []) AS removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz backoff model trained on about 80% of them. The rest are flagged `held_out`."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    held_out = "crc32(string(doc_id)) % 5 <=> 1"
    model, scores = train_and_score(docs, F.expr(held_out))
    return scores.selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each segment's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    return pack_documents(
        docs, tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the matching sentences."""
    return scan_licenses(
        read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    ).drop("text")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate component id."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    ).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact secrets in every document and report their locations, using a forest trained on the starter findings."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "source", "text")
    return redact_secrets(docs, train_secret_model(generate_starter_findings(spark)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basic quality measures and `kept` per document. `base_failed` flags those too short or too repetitive."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents", "doc_id", "text"),
        report=measures,
    )
    return evaluated_df.selectExpr(
        "doc_id",
        *measures,
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        "kept",
    )


QUALITY_VERDICTS_SQL = r"""
WITH docs AS (
    SELECT doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT * FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeats) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, len(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len([word FOR word IN words IF NOT regexp_matches(word, '\p{L}')]) AS n_letterless, len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(places, 0) AS n_repeat_words
    FROM docs LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND word_chars BETWEEN 3 * n_words AND 12 * n_words AND 10 * n_symbols <= n_words
        AND 2 * n_capitals <= word_chars AND 10 * n_letterless <= 3 * n_words AND 2 * n_dup_lines <= n_lines AS kept
FROM measured
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th id, return the top five other embeddings by inner product, after quantising to steps of 1/256."""
    quantise_expr = "if(abs(x) < double('inf'), floor(256 * double(x)), NULL)"
    embeddings = read_corpus_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    vectors = embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> {quantise_expr}) AS vector"
    )
    return search(build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id != v.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a segmentation of each document and check that it round-trips to the original text."""
    model_file = tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text").withColumn(
        "digest", F.md5("text")
    )
    return decode_pieces(encode_sampled(docs, model_file), model_file).selectExpr(
        "doc_id",
        "ids",
        "bigint(coalesce(array_size(ids), 0)) AS n_pieces",
        "md5(text) <=> digest AS lossless",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word passages duplicated from earlier documents, and hash the remainder."""
    deduped_df = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    )
    digest = F.sha2(F.array_join(split_words("text"), " "), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


DEDUPLICATED_PASSAGES_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size FROM docs
), windows AS (
    SELECT *, string_agg(word, ' ') OVER onward AS passage FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), repeats AS (
    SELECT *, place + 12 <= size AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
