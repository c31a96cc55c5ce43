"""Quality rules, applied as a cascade that stops at a document's first rejection. Built-in functions only."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.frames import (
    PassthroughColumns,
    with_columns_computed_once,
    let,
    select_exact,
    split_words,
)

# A rule gets `text`, `words` and every measure by name, and says when to reject. Only what it uses is computed.
Rule = Callable[[Mapping[str, Column]], Column]


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda bound: F.size(bound) - F.size(F.array_distinct(bound)))


def _count_repeated_trigram_words(words: Column) -> Column:
    """How many of the column `words` lie in a three-word window that occurs twice or more.

    Sorting keeps long texts affordable. Windows are first sorted as numbers, with a hash above their position, and only
    the few with equal hashes are then sorted by their words.
    """

    def hashed(third: Column, at: Column) -> Column:
        return (
            F.shiftleft(F.hash(words[at], words[at + 1], third).cast("bigint"), 32) + at
        )

    def spelt_out(number: Column) -> Column:
        at = number.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", words[at], words[at + 1], words[at + 2]).alias("words"),
            at.alias("at"),
        )

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts,
            lambda start, rank: F.least(F.get(starts, rank + 1) - start, F.lit(3)),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    suspects = _find_duplicates(
        F.transform(F.slice(words, 3, F.size(words)), hashed),
        lambda both: F.shiftright(both, 32),
    )
    repeated = _find_duplicates(
        F.transform(suspects, spelt_out), lambda window: window["words"]
    )
    return let(F.sort_array(repeated["at"]), covered)


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values that share their `key`, which must be what they sort by first, with another."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, at: key(value).isin(
                *(key(F.get(ordered, at + n)) for n in (-1, 1))
            ),
        )

    return let(F.sort_array(values), beside_an_equal)


MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")),
    "n_symbols": lambda text, words: F.regexp_count(text, F.lit("[#*$%&|<>]")),
    "n_capitals": lambda text, words: F.regexp_count(text, F.lit(r"\p{Lu}")),
    "n_letterless_words": lambda text, words: F.regexp_count(
        text, F.lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")
    ),
    "n_lines": lambda text, words: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_non_blank_lines(text)),
    "n_repeat_words": lambda text, words: _count_repeated_trigram_words(words),
}

RULES: dict[str, Rule] = {
    "too_short": lambda m: m["n_words"] < 50,
    "odd_word_length": lambda m: ~F.try_divide(m["word_chars"], m["n_words"]).between(
        3, 12
    ),
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "mostly_capitals": lambda m: 2 * m["n_capitals"] > m["word_chars"],
    "few_letters": lambda m: 10 * m["n_letterless_words"] > 3 * m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "repeated_phrases": lambda m: 2 * m["n_repeat_words"] > m["n_words"],
}


@dataclass(frozen=True)
class RuleEstimate:
    name: str
    rejected_share: float
    nanos_per_doc: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejected_share / max(self.nanos_per_doc, 1)


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_docs: int = 1000,
) -> DataFrame:
    """All rows and columns, with the measures named in `report`, `rejected_by` and `kept`. Nothing is shuffled.

    Rules run in order of rejection per cost, and those after a document's first rejection are not evaluated. The order
    rests on timings, so it may change which of several failed rules is named in `rejected_by`, but never `kept`.

    Each row is judged alone and whole. A null text is judged as empty, and a rule that yields null does not reject.
    The results replace any columns of the same names, and an empty table gives an empty one.
    """
    carried = PassthroughColumns(docs, "text")
    rows, measures = _with_measures(carried.rows, report)
    cascade = [
        estimate.name for estimate in estimate_rules(docs, rules, report, sample_docs)
    ]
    first_rejection = F.coalesce(
        *(F.when(rules[name](measures), name) for name in cascade),
        F.lit(None).cast("string"),
    )
    return carried.restore(
        with_columns_computed_once(rows, rejected_by=first_rejection),
        **{name: F.col(name) for name in (*report, "rejected_by")},
        kept=F.isnull("rejected_by"),
    )


def estimate_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_docs: int = 1000,
) -> list[RuleEstimate]:
    """Time every rule on about `sample_docs` documents, and list them by falling rejection per cost, then by cost.

    The executor's clock is read around each evaluation, so scanning and scheduling don't count. Measures in `report`
    are computed for all documents anyway, and are free to the rules.
    """
    if not rules:
        return []
    texts = select_exact(docs, "text")
    sample, measures = _with_measures(
        texts.sample(min(1.0, sample_docs / max(texts.count(), 1)), seed=0), report
    )
    clock = F.expr("bigint(reflect('java.lang.System', 'nanoTime'))")
    rejects = F.coalesce(
        *(
            F.when(F.col("rule") == name, rule(measures))
            for name, rule in rules.items()
        ),
        F.lit(False),
    )
    each_rule = sample.withColumn("rule", F.explode(F.lit(list(rules))))
    trials = with_columns_computed_once(
        each_rule, began=clock, rejects=rejects, ended=clock
    )
    figures = (
        trials.groupBy("rule")
        .agg(F.expr("avg(int(rejects))"), F.expr("avg(ended - began)"))
        .collect()
    )
    estimates = [RuleEstimate(*row) for row in figures] or [
        RuleEstimate(name, 0.0, 0.0) for name in rules
    ]
    return sorted(
        estimates,
        key=lambda estimate: (-estimate.rejection_per_cost, estimate.nanos_per_doc),
    )


def _with_measures(
    rows: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """`rows` with their words and reported measures, and an expression for everything that a rule may use."""
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    measures = {
        name: measure(text, words).cast("bigint") for name, measure in MEASURES.items()
    }
    rows = with_columns_computed_once(rows, words=split_words(text))
    if report:
        rows = with_columns_computed_once(
            rows, **{name: measures[name] for name in report}
        )
    return rows, {
        "text": text,
        "words": words,
        **measures,
        **{name: F.col(name) for name in report},
    }
