import random
from collections import defaultdict

import pytest

from tallydock.llm.line_dedup import remove_boilerplate
from tallydock.session import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_documents_df,
    get_query_plan,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows, get_shuffle_bytes_written


def brute_force_line_dedup(rows, min_sites):
    def split_lines(text):
        return (
            [(line, line.strip(" \t\v\f\r")) for line in text.split("\n")]
            if text
            else []
        )

    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for _, content in split_lines(text):
            if content and site is not None:
                sites_by_line[content].add(site)
    for doc_id, text, site in rows:
        removed_indices = [
            i
            for i, (_, content) in enumerate(split_lines(text))
            if len(sites_by_line[content]) >= min_sites
        ]
        cleaned_text = text and "\n".join(
            line
            for line, content in split_lines(text)
            if len(sites_by_line[content]) < min_sites
        )
        yield doc_id, cleaned_text, site, len(split_lines(text)), removed_indices


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        (1, "menu\nfirst\n\nlocal", "a"),
        (2, " menu\r\nsecond\n\nlocal\nlocal", "a"),
        (3, "menu\n\nlocal", "b"),
        (3, "menu\n\nlocal", "b"),
        (4, "menu", "c"),
        (5, "local\n\nmenu", None),
        (None, "menu\nlast", "a"),
    ]
    assert [
        row[:2]
        for row in collect_sorted_rows(
            remove_boilerplate(create_documents_df(spark, rows), min_sites=3)
        )
    ] == [
        (1, "first\n\nlocal"),
        (2, "second\n\nlocal\nlocal"),
        (3, "\nlocal"),
        (3, "\nlocal"),
        (4, ""),
        (5, "local\n"),
        (None, "last"),
    ]
    keep_first_rows = collect_sorted_rows(
        remove_boilerplate(
            create_documents_df(spark, rows), min_sites=3, keep_first=True
        )
    )
    assert [row[-1] for row in keep_first_rows] == [[], [0], [0], [0], [0], [2], [0]]


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_results_near_threshold_are_exact_with_low_precision_sketches(
    spark, spark_settings, broadcast
):
    rng = random.Random(1)
    pages = defaultdict(list)
    for line_id, num_sites in enumerate([*range(190, 211), 5, 30, 600]):
        for site in rng.sample(range(600), num_sites):
            pages[site].append(f"line {line_id}")
    rows = [(site, "\n".join(lines), f"site {site}") for site, lines in pages.items()]
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        actual = collect_sorted_rows(
            remove_boilerplate(
                create_documents_df(spark, rows), min_sites=200, sketch_bits=7
            )
        )
    assert actual == sort_rows(brute_force_line_dedup(rows, 200))


def test_handles_edge_case_and_long_texts_with_conflicting_columns(spark):
    long_text = "\n".join(f"line {n}\none" for n in range(40_000))
    rows = [
        (n, text, site) for n, text in enumerate(EDGE_CASE_TEXTS) for site in "ab"
    ] + [(99, long_text, "a")]
    cleaned_df = remove_boilerplate(
        with_conflicting_columns(create_documents_df(spark, rows)), min_sites=2
    )
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMN_NAMES[1:],
        "n_lines",
        "removed_lines",
    ]
    assert sort_rows(
        row[:3] + row[-2:] for row in collect_sorted_rows(cleaned_df)
    ) == sort_rows(brute_force_line_dedup(rows, 2))
    assert_no_python_udfs(cleaned_df)


def test_texts_without_boilerplate_are_not_shuffled(spark, spark_settings):
    # Synthetic data: random hex digits, so that shuffle compression cannot shrink the text.
    rng = random.Random(2)
    rows = [
        (n, rng.randbytes(2000).hex() + "\nmenu" * (n % 10 == 0), f"site {n}")
        for n in range(300)
    ]
    rows += [
        rows[0],
        rows[1],
        (1, "menu\nsame id", "a"),
        (None, "no id\nmenu", None),
        (None, None, None),
    ]
    docs_df = materialize(create_documents_df(spark, rows))
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cleaned_df = remove_boilerplate(docs_df)
        assert sort_rows(cleaned_df.collect()) == sort_rows(
            brute_force_line_dedup(rows, 5)
        )
    text_bytes = sum(len(text or "") for _, text, _ in rows)
    assert (
        0
        < get_shuffle_bytes_written(cleaned_df._jdf.queryExecution().executedPlan())
        < text_bytes / 5
    )


def test_bitmap_false_positives_leave_text_unchanged(spark, spark_settings):
    rows = [(n, f"page {n}" + "\nmenu" * (n % 2), f"site {n % 7}") for n in range(6000)]
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_rows(
            remove_boilerplate(create_documents_df(spark, rows))
        ) == sort_rows(brute_force_line_dedup(rows, 5))


def test_texts_are_not_shuffled_when_boilerplate_fits_in_broadcast(
    spark, spark_settings
):
    # Synthetic data: random hex digits, so that shuffle compression cannot shrink the text.
    rng = random.Random(3)
    rows = [
        (n, f"menu {n % 3}\n{rng.randbytes(100).hex()}\n footer\r", f"site {n % 7}")
        for n in range(6000)
    ]
    docs_df = materialize(create_documents_df(spark, rows))
    # The four boilerplate lines fit under this broadcast threshold, but the list of affected documents does not.
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        cleaned_df = remove_boilerplate(docs_df)
        assert sort_rows(cleaned_df.collect()) == sort_rows(
            brute_force_line_dedup(rows, 5)
        )
    assert (
        get_shuffle_bytes_written(cleaned_df._jdf.queryExecution().executedPlan()) == 0
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_removes_boilerplate_exceeding_broadcast_threshold(
    spark, spark_settings, keep_first
):
    rng = random.Random(4)
    pages = [
        [f"line {int(400 ** rng.random())}" for _ in range(12)] for _ in range(400)
    ]
    rows = [
        (n // 2 if n % 9 else None, "\n".join(page), f"site {n % 11}")
        for n, page in enumerate(pages)
    ]
    first_doc_by_line = {
        line: doc_id
        for doc_id, text, _ in reversed(rows)
        if doc_id is not None
        for line in text.split("\n")
    }
    expected = []
    for page, (doc_id, _, site, n_lines, boilerplate_indices) in zip(
        pages, brute_force_line_dedup(rows, 5), strict=True
    ):
        removed_indices = [
            i
            for i in boilerplate_indices
            if not (keep_first and first_doc_by_line[page[i]] == doc_id)
        ]
        cleaned_text = "\n".join(
            line for i, line in enumerate(page) if i not in removed_indices
        )
        expected.append((doc_id, cleaned_text, site, n_lines, removed_indices))
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert collect_sorted_rows(
            remove_boilerplate(create_documents_df(spark, rows), keep_first=keep_first)
        ) == sort_rows(expected)


@pytest.mark.parametrize("broadcast", ["10m", "128"])
def test_common_lines_are_looked_up_once_and_not_copied_into_rows(
    spark, spark_settings, broadcast
):
    docs_df = create_documents_df(
        spark, [(n, f"page {n}\nmenu", f"site {n}") for n in range(5)]
    )
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        plan = get_query_plan(
            remove_boilerplate(docs_df, keep_first=True).filter(
                "size(removed_lines) = 0 OR text != ''"
            )
        )
    assert plan.count("md5(") == plan.count("AS _common#") > 0
    assert "_buckets#" not in plan


def test_empty_input(spark):
    assert collect_sorted_rows(remove_boilerplate(create_documents_df(spark, []))) == []
