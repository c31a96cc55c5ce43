"""Label descriptions with a decision list (Yarowsky, 1994): phrase-to-label rules ranked by confidence.

Training is a single count aggregation over all labels, not an iterative fit per label. The model is a table that can
be inspected and edited by hand. It is applied with a join, so its size is not limited by any one machine's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.text import extract_phrases, normalize_words
from tallydock.operators.skew import join_lookup, repartition_for_fanout
from tallydock.session import materialize

# Confidence is the lower bound of the Wilson score interval for a rule's precision, using this z-score.
CONFIDENCE_SMOOTHING = 2
MIN_TAG_PRECISION = 0.75
MIN_TAG_CONFIDENCE = 0.5


def learn_tag_rules(examples: DataFrame) -> DataFrame:
    """Learn rules from `description` and a `labels` array, keeping those reliable enough to assign a label alone."""
    return _build_candidate_rules(examples).filter(
        f"precision >= {MIN_TAG_PRECISION} AND confidence > {MIN_TAG_CONFIDENCE}"
    )


def learn_class_rules(examples: DataFrame) -> DataFrame:
    """Learn the highest-confidence rule for each phrase from `description` and a single `label`."""
    rules = _build_candidate_rules(
        examples.selectExpr("description", "array(label) AS labels")
    )
    rank = F.expr(
        "row_number() OVER (PARTITION BY phrase ORDER BY confidence DESC, label DESC)"
    )
    return rules.withColumn("rank", rank).filter("rank = 1").drop("rank")


def predict_tags(descriptions: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct description with the sorted `predicted_tags` of all matching rules."""
    tags_expr = "sort_array(array_union(coalesce(matched, array()), otherwise)) AS predicted_tags"
    return _predict(descriptions, rules, "collect_set(label)").selectExpr(
        "description", tags_expr
    )


def predict_class(descriptions: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct description with its highest-confidence `prediction`; null only if there are no rules."""
    best_rules = _predict(descriptions, rules, "max(struct(confidence, label))")
    return best_rules.selectExpr(
        "description", "greatest(matched, otherwise).label AS prediction"
    )


def _explode_phrases(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per phrase of each description, plus the empty phrase, whose rules give the label base rates."""
    words = df.selectExpr(*keep_columns, f"{normalize_words('description')} AS words")
    return words.selectExpr(
        *keep_columns,
        f"explode(array_union({extract_phrases('words')}, array(''))) AS phrase",
    )


def _build_candidate_rules(examples: DataFrame) -> DataFrame:
    # Add a null label to every example so the same aggregation also computes each phrase's support.
    labelled = repartition_for_fanout(
        examples.select("description", "labels")
    ).withColumn("labels", F.expr("array_union(labels, array(string(NULL)))"))
    counts = (
        _explode_phrases(labelled, "labels")
        .selectExpr("phrase", "explode(labels) AS label")
        .groupBy("phrase", "label")
        .agg(F.expr("count(*) AS hits"))
        .selectExpr("*", "max(hits) OVER (PARTITION BY phrase) AS support")
        .filter("label IS NOT NULL")
    )
    margin = f"{CONFIDENCE_SMOOTHING} * sqrt(hits * (1 - hits / support) + {CONFIDENCE_SMOOTHING**2 / 4}D)"
    confidence = f"(hits + {CONFIDENCE_SMOOTHING**2 / 2}D - {margin}) / (support + {CONFIDENCE_SMOOTHING**2})"
    return counts.selectExpr(
        "phrase",
        "label",
        "support",
        "hits / support AS precision",
        f"{confidence} AS confidence",
    )


def _predict(descriptions: DataFrame, rules: DataFrame, agg_expr: str) -> DataFrame:
    """Apply `agg_expr` to each description's matching rules (`matched`) and to the base-rate rules (`otherwise`).

    The base-rate result is the same for all rows, so it is computed outside the join. The join salts common phrases.
    """
    # Key by digest to avoid shuffling the full text with each of its phrases.
    texts = repartition_for_fanout(
        descriptions.select("description").dropna().distinct()
    )
    texts = materialize(
        texts.selectExpr("description", "unhex(sha2(description, 256)) AS digest")
    )
    matches = join_lookup(
        _explode_phrases(texts, "digest").filter("phrase != ''"), rules, "phrase"
    )
    predictions = matches.groupBy("digest").agg(F.expr(f"{agg_expr} AS matched"))
    default_prediction = rules.filter("phrase = ''").selectExpr(agg_expr).scalar()
    return texts.join(predictions, "digest", "left").withColumn(
        "otherwise", default_prediction
    )
