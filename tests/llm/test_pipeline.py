import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from tallydock.llm.queries import BYTE_BPE_FILE, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import collect_sorted_rows

# Fake credential for testing secret redaction.
TOKEN = "5be0c7d94a1f83620cd7e5b9a4f1308c6d2e79ab"


def with_all_columns(docs_df):
    extra_columns = {
        name: F.lit("extra")
        for name in ("kept", "secrets", "count", "component_id", "removed_lines", "ids")
    }
    return docs_df.withColumns(
        {"n_chars": F.length("text").cast("bigint"), **extra_columns}
    )


def test_packed_sequences_reflect_all_pipeline_stages(spark, tmp_path):
    rng = random.Random(12)
    bodies = [generate_text(rng, 2000, 10**6) for _ in range(9)]
    rows = [(n, f"{bodies[n]}\nAccept our cookies", f"site {n}") for n in range(6)]
    rows += [(10 + n, bodies[6], f"site {n}") for n in range(6)]
    rows += [
        (20, bodies[7], "a"),
        (21, bodies[7].capitalize(), "a"),
        (20, bodies[7], "a"),
        (None, bodies[7], "a"),
    ]
    rows += [
        (30, f'{bodies[8]} token = "{TOKEN}"', None),
        (31, "spam and eggs " * 100, "a"),
    ]
    rows += [(40 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    with_all_columns(create_documents_df(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    tokens_by_doc = {}
    for doc_id, _, token_buffer in collect_sorted_rows(
        run(spark, str(tmp_path)).select("doc_id", "start", "ids")
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(token_buffer, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == {
        0: f"{bodies[0]}\nAccept our cookies",
        **{n: bodies[n] for n in range(1, 6)},
        10: bodies[6],
        20: bodies[7],
        30: f'{bodies[8]} token = "[SECRET]"',
    }


def test_each_stage_handles_edge_cases_and_preserves_schema(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(13), 50_000, 10**6)]),
        (3, "one"),
        (None, "no id"),
    ]
    docs_df = with_all_columns(create_documents_df(spark, rows))
    doc_ids_by_stage = {}
    for name, stage in STAGES[:-1]:
        result_df = stage(spark, docs_df, "unused")
        assert result_df.dtypes == docs_df.dtypes
        actual = collect_sorted_rows(result_df)
        assert set(actual) <= set(collect_sorted_rows(docs_df))
        doc_ids_by_stage[name] = [row[0] for row in actual]
    all_doc_ids = [row[0] for row in collect_sorted_rows(docs_df)]
    assert list(doc_ids_by_stage.values()) == [
        [9],
        all_doc_ids,
        [0, 3, 4, 5, 6, 7, 8, 9],
        all_doc_ids,
    ]


def test_empty_input(spark, tmp_path):
    with_all_columns(create_documents_df(spark, [])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(run(spark, str(tmp_path))) == []
