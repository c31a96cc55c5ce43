"""Normalize free-form LLM tags into a canonical vocabulary.

String similarity alone cannot distinguish `painter` from a misspelling of `printer`, or match `brolly` to `umbrella`.
Product descriptions provide that context: a tag's *signature* is the set of description words that are significantly
more frequent with that tag than in the corpus overall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.sql_text import literal
from tallydock.functions.text import fold_text, parse_reply_tags, normalize_words
from tallydock.operators.graphs import find_connected_components
from tallydock.operators.ranking import build_descending_order, top_k_per_group
from tallydock.operators.skew import join_lookup, repartition_for_fanout
from tallydock.session import materialize, materialize_with_metrics

# A typo must be at least this many times rarer than the correct form, and reach this agreement with its signature.
TYPO_RATIO = 3
TYPO_AGREEMENT = 0.4
# Synonyms need a minimum usage count and mutual signature agreement, and must rarely co-occur in the same reply.
SYNONYM_MIN_USES = 4
SYNONYM_AGREEMENT = 0.7
SYNONYM_OVERLAP = 0.15

_SIGNATURE_WORDS = 40
_SIGNIFICANCE = 4
# Approximate number of forms per salt bucket of a join key. Affects parallelism only, not results.
_BLOCK_FORMS = 256
_ROUNDING_TOLERANCE = 1e-9

_AMPERSAND = " ?& ?"
_PUNCTUATION = r"(?!(?<=\p{N})[.,/](?=\p{N}))[\p{P}\p{Z}\s&&[^#%]]+"
# English plural suffixes and their singular replacements, applied in order.
_SINGULARIZATION_RULES = (
    (r"(?<=\p{L}{2})ies\b", "y"),
    (r"(?<=\p{L}(?:ss|x|ch|sh))es\b", ""),
    (r"(?<=\p{L}{2}[\p{L}&&[^siu]])s\b", ""),
)
_MALFORMED_TAG = r"^\p{P}|\p{P}$|\p{Cc}"
_SPACE_NOT_BETWEEN_DIGITS = r"(?<!\p{N}) | (?!\p{N})"


def merge_tags(
    replies: DataFrame, synonyms: DataFrame | None = None, min_typo_length: int = 3
) -> DataFrame:
    """Map each distinct `tag` in `llm_tags` to its cluster's `canonical_tag`, with its usage count in `uses`.

    Tags are clustered when they differ only in case, accents, punctuation, spacing or English pluralization, or when
    `synonyms` pairs them as `tag` and `synonym`. Tags with similar `description` text are also clustered if they are
    used interchangeably in replies, or are one edit apart and at least `min_typo_length` characters long. The
    canonical tag is the most frequent in the cluster, preferring tags without leading or trailing punctuation.
    """
    parsed_replies, metrics = materialize_with_metrics(
        repartition_for_fanout(replies.dropna(subset="llm_tags"))
        .selectExpr(
            f"{parse_reply_tags('llm_tags')} AS tags",
            f"split({normalize_words('description')}, ' ') AS words",
        )
        .selectExpr(
            "tags",
            f"transform(tags, tag -> {_normalize_tag('tag')}) AS forms",
            "array_distinct(words) AS words",
        ),
        described=F.count("words"),
    )
    tag_forms = parsed_replies.selectExpr(
        "inline(arrays_zip(tags, forms)) AS (tag, form)"
    )
    tag_counts = materialize(
        tag_forms.groupBy("tag", "form").agg(F.expr("count(*) AS uses"))
    )
    described = parsed_replies.filter("words IS NOT NULL").selectExpr(
        "array_distinct(forms) AS forms", "words"
    )
    edges = _link_by_context(described, metrics["described"], min_typo_length)
    if synonyms is not None:
        edges = edges.union(
            synonyms.selectExpr(_normalize_tag("tag"), _normalize_tag("synonym"))
        )
    members = tag_counts.join(
        find_connected_components(edges).toDF("form", "least"), "form", "left"
    ).selectExpr("tag", "uses", "coalesce(least, form) AS family")
    sort_key = f"struct(tag RLIKE {literal(_MALFORMED_TAG)}, -uses, length(tag), tag)"
    clusters = members.groupBy("family").agg(
        F.expr(f"min({sort_key}).tag AS canonical_tag"), F.expr("count(*) AS variants")
    )
    return join_lookup(members, clusters, "family").select(
        "tag", "canonical_tag", "uses", "variants"
    )


def score_merges(vocabulary: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute precision and recall over reviewed pairs whose `tag_a` and `tag_b` are both in the vocabulary."""
    for side in "ab":
        reviews = reviews.join(
            vocabulary.select("tag", "canonical_tag").toDF(f"tag_{side}", side),
            f"tag_{side}",
        )
    return reviews.dropna(subset="same_meaning").selectExpr(
        "count(*) AS reviewed_pairs",
        "avg(if(a = b, int(same_meaning), NULL)) AS precision",
        "avg(if(same_meaning, int(a = b), NULL)) AS recall",
    )


def _normalize_tag(tag: str) -> str:
    """Build SQL for a tag's normalized form: `Heavy-Duty Boxes` and `heavyduty box` both become `heavydutybox`."""
    form = fold_text(tag)
    rewrites = [
        (_AMPERSAND, " and "),
        (_PUNCTUATION, " "),
        *_SINGULARIZATION_RULES,
        (_SPACE_NOT_BETWEEN_DIGITS, ""),
    ]
    for pattern, replacement in rewrites:
        form = f"regexp_replace({form}, {literal(pattern)}, {literal(replacement)})"
    return f"coalesce(nullif({form}, ''), {tag})"


def _link_by_context(
    described: DataFrame, num_descriptions: int, min_typo_length: int
) -> DataFrame:
    """Return edges from each form `a` to its best synonym or typo match `b` among the more frequent forms."""
    occurrences = described.selectExpr("explode(forms) AS form", "forms", "words")
    form_counts = materialize(
        occurrences.groupBy("form").agg(F.expr("count(*) AS uses"))
    )
    hits = (
        occurrences.selectExpr("form", "explode(words) AS word")
        .groupBy("form", "word")
        .agg(F.expr("count(*) AS hits"))
    )
    shares = materialize(
        join_lookup(hits, form_counts, "form", like=occurrences).selectExpr(
            "*", "hits / uses AS share"
        )
    )
    signatures = materialize(_build_signatures(described, num_descriptions, shares))

    candidates = _find_synonym_candidates(signatures, shares).union(
        _find_misspellings(form_counts, min_typo_length)
    )
    candidates = materialize(
        candidates.groupBy("a", "b", "uses").agg(F.expr("any(is_typo) AS is_typo"))
    )
    bidirectional_pairs = candidates.selectExpr(
        "*", "stack(2, a, b, b, a) AS (judged, form)"
    )
    observed = "sum(if(judged = {0}, weight * (coalesce(seen, 0) - base), 0))"
    expected = "sum(if(judged = {0}, weight * (share - base), 0))"
    agreement_scores = (
        join_lookup(bidirectional_pairs, signatures.drop("uses"), "form")
        .join(
            shares.selectExpr("form AS judged", "word", "share AS seen"),
            ["judged", "word"],
            "left",
        )
        .groupBy(*candidates.columns)
        .agg(
            *(
                F.expr(
                    f"try_divide({observed.format(side)}, {expected.format(side)}) AS {side}_fits"
                )
                for side in "ab"
            )
        )
    )
    candidates_by_form = candidates.groupBy("a").agg(
        F.expr("collect_list(b) AS partners")
    )
    cooccurrences = (
        join_lookup(
            occurrences.selectExpr("form AS a", "forms"), candidates_by_form, "a"
        )
        .selectExpr("a", "explode(array_intersect(partners, forms)) AS b")
        .groupBy("a", "b")
        .agg(F.expr("count(*) AS together"))
    )
    is_synonym = (
        f"uses >= {SYNONYM_MIN_USES} AND a_fits >= {SYNONYM_AGREEMENT} AND b_fits >= {SYNONYM_AGREEMENT}"
        f" AND coalesce(together, 0) <= {SYNONYM_OVERLAP} * uses"
    )
    return (
        agreement_scores.join(cooccurrences, ["a", "b"], "left")
        .filter(f"is_typo AND a_fits >= {TYPO_AGREEMENT} OR {is_synonym}")
        .groupBy("a")
        .agg(F.expr("max(struct(is_typo, round(least(a_fits, b_fits), 9), b)).b AS b"))
    )


def _build_signatures(described: DataFrame, total: int, shares: DataFrame) -> DataFrame:
    """Return each form's most distinctive words, with their `share` of its descriptions, `base` rate and `weight`."""
    base_rates = (
        described.selectExpr("explode(words) AS word")
        .groupBy("word")
        .agg(F.expr(f"count(*) / {total} AS base"))
    )
    significant_words = (
        join_lookup(shares, base_rates, "word")
        .filter(
            f"hits >= 3 AND share - base > {_SIGNIFICANCE} * sqrt(base * (1 - base) / uses)"
        )
        .selectExpr("*", "(share - base) * -ln(base) AS weight")
    )
    return top_k_per_group(
        significant_words,
        _SIGNATURE_WORDS,
        ["form"],
        build_descending_order("weight", "word"),
    )


def _skew_join_on_key(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join `left` and `right` on `key`, salting skewed keys to spread them across tasks."""

    def count_blocks(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("key").agg(
            F.expr(f"ceil(count(*) / {_BLOCK_FORMS}) AS {side}_blocks")
        )

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = f"pmod(xxhash64({', '.join(df.columns)}), {side}_blocks) AS {side}_block"
        other_salts = (
            f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block"
        )
        return repartition_for_fanout(
            join_lookup(df, block_counts, "key").selectExpr(
                *df.columns, salt, other_salts
            ),
            *join_keys,
        )

    join_keys = ["key", "left_block", "right_block"]
    block_counts = materialize(
        count_blocks(left, "left").join(count_blocks(right, "right"), "key")
    )
    return add_salt(left, "left", "right").join(
        add_salt(right, "right", "left"), join_keys
    )


def _find_synonym_candidates(signatures: DataFrame, shares: DataFrame) -> DataFrame:
    """Pair forms `a` with more frequent forms `b`, including every pair that meets `SYNONYM_AGREEMENT` both ways.

    Uses prefix filtering: a signature's most common words are skipped while their maximum possible contribution is at
    most half the threshold. The remaining words must then contribute the other half. Since agreement is a weighted
    mean, at least one of them must reach half the threshold on its own, so forms with no such word can be pruned.
    """
    half_threshold = SYNONYM_AGREEMENT / 2
    required_shares = (
        signatures.filter(f"uses >= {SYNONYM_MIN_USES}")
        .selectExpr(
            "*",
            "sum(weight * (1 - base)) OVER (PARTITION BY form ORDER BY base DESC, word) AS reach",
            "sum(weight * (share - base)) OVER (PARTITION BY form) AS whole",
        )
        .filter(f"reach > {half_threshold} * whole")
        .selectExpr(
            "word AS key",
            "form",
            "uses",
            f"base + {half_threshold} * (share - base) - {_ROUNDING_TOLERANCE} AS needed",
        )
    )
    observed_shares = shares.filter(f"uses >= {SYNONYM_MIN_USES}").selectExpr(
        "word AS key", "form AS judged", "uses AS judged_uses", "share AS seen"
    )
    return (
        _skew_join_on_key(observed_shares, required_shares)
        .filter("seen >= needed AND judged != form")
        .selectExpr(
            "*",
            "judged_uses < uses OR judged_uses = uses AND judged > form AS is_rarer",
        )
        .groupBy(
            F.expr("if(is_rarer, judged, form) AS a"),
            F.expr("if(is_rarer, form, judged) AS b"),
            F.expr("least(uses, judged_uses) AS uses"),
        )
        .agg(F.expr("any(is_rarer) AND any(NOT is_rarer) AS is_mutual"))
        .filter("is_mutual")
        .selectExpr("a", "b", "uses", "false AS is_typo")
    )


def _find_misspellings(form_counts: DataFrame, min_length: int) -> DataFrame:
    """Find rare forms one edit away from a common form, counting an adjacent transposition as one edit.

    Such forms match after deleting at most one character from each. Forms containing digits are excluded.
    """
    deletion_keys = (
        form_counts.filter(f"length(form) >= {min_length} AND form NOT RLIKE '[0-9]'")
        .selectExpr("*", "explode(sequence(1, length(form) + 1)) AS deleted")
        .selectExpr("form", "uses", "xxhash64(overlay(form, '', deleted, 1)) AS key")
    )
    rare_forms = deletion_keys.withColumnRenamed("form", "a")
    common_forms = deletion_keys.filter(f"uses >= {TYPO_RATIO}").selectExpr(
        "form AS b", "uses AS common_uses", "key"
    )
    is_transposition = "levenshtein(a, b, 2) = 2 AND sort_array(split(a, '')) = sort_array(split(b, ''))"
    return (
        _skew_join_on_key(rare_forms, common_forms)
        .filter(
            f"common_uses >= {TYPO_RATIO} * uses AND (levenshtein(a, b, 1) = 1 OR {is_transposition})"
        )
        .selectExpr("a", "b", "uses", "true")
    )
