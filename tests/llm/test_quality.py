import random
from collections import Counter

from pyspark.sql import functions as F

from tallydock.llm.quality import estimate_rules, apply_quality_rules
from tallydock.llm.queries import quality_verdicts, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_documents_df,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows, sample_dir

BASIC_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(2)
    # The long text has enough trigrams to produce hash collisions.
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 250_000, 10**6),
        "a a a",
        "a a a a",
        "x\nx\nx \n \n \nx\r",
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "😀", "\n", "#> ", "\t"], k=rng.randrange(40)))
        for _ in range(150)
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, "a b")]
    result_df = apply_quality_rules(
        with_conflicting_columns(create_documents_df(spark, rows)),
        report=BASIC_METRIC_COLUMNS,
    )
    actual = collect_sorted_rows(result_df)
    assert sort_rows((row[0], *row[-6:-1]) for row in actual) == sort_rows(
        (n, *brute_force_quality_metrics(text)) for n, text in rows
    )
    assert_no_python_udfs(result_df)


def test_each_rule_rejects_violations_and_thresholds_are_inclusive(spark):
    words = [f"word{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(100)]
    invalid_texts = {
        "too_short": " ".join(words[:49]),
        "odd_word_length": " ".join(word * 3 for word in words),
        "many_symbols": " ".join(words) + "#" * 11,
        "mostly_capitals": " ".join(words).upper(),
        "few_letters": " ".join([*words[:69], *map(str, range(1000, 1031))]),
        "repeated_lines": "\n".join([" ".join(words), *["again"] * 5]),
        "repeated_phrases": " ".join(words[:74] + words[:26]),
    }
    valid_texts = [
        " ".join(words[:50]),
        " ".join(words) + "#" * 10,
        " ".join(words[:75] + words[:25]),
    ]
    result_df = apply_quality_rules(
        create_documents_df(
            spark, enumerate([*invalid_texts.values(), None, *valid_texts])
        )
    )
    actual = [row[-2:] for row in collect_sorted_rows(result_df)]
    assert actual == [
        *((name, False) for name in (*invalid_texts, "too_short")),
        *[(None, True)] * 3,
    ]


def test_rules_are_ordered_by_rejection_rate_per_unit_cost(spark):
    rng = random.Random(3)
    docs_df = create_documents_df(
        spark, [(n, generate_text(rng, 3000 + n)) for n in range(100)]
    )
    rules = {
        "never": lambda m: m["n_words"] < 0,
        "costly": lambda m: (m["n_repeat_words"] >= 0) & (m["n_words"] % 4 > 0),
        "cheap": lambda m: m["n_words"] % 2 == 0,
    }
    estimates = [
        (estimate.name, estimate.rejected_share)
        for estimate in estimate_rules(docs_df, rules)
    ]
    assert estimates == [("cheap", 0.5), ("costly", 0.75), ("never", 0.0)]


def test_rule_evaluation_short_circuits_on_rejection(spark):
    docs_df = spark.range(1000, numPartitions=2).selectExpr(
        "if(id = 500, 'trap', 'plain') AS text"
    )
    rules = {
        "trap": lambda m: F.when(
            m["text"] == "trap", F.raise_error("ran too far")
        ).otherwise(False),
        "short": lambda m: m["n_words"] < 2,
    }
    assert set(
        collect_sorted_rows(
            apply_quality_rules(docs_df, rules, sample_docs=20).select("rejected_by")
        )
    ) == {("short",)}


def test_empty_input_and_empty_rules(spark):
    assert (
        collect_sorted_rows(apply_quality_rules(create_documents_df(spark, []))) == []
    )
    assert collect_sorted_rows(
        apply_quality_rules(create_documents_df(spark, [(1, None)]), {}).select("kept")
    ) == [(True,)]


def test_quality_verdicts_match_labels(spark):
    verdicts_df = quality_verdicts(spark, sample_dir("sf0.01"))
    labeled_df = verdicts_df.join(
        read_corpus_table(spark, sample_dir("sf0.01"), "labels"), "doc_id"
    )
    for base_failed, quality, is_kept in collect_sorted_rows(
        labeled_df.select("base_failed", "quality", "kept")
    ):
        assert is_kept == (quality == 1 and not base_failed)
