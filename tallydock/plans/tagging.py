"""Jobs that store a tagged catalog and reuse model replies to avoid paying for duplicate calls."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.sql_text import identifier
from tallydock.functions.text import parse_reply_tags
from tallydock.learning.vocabulary import merge_tags, score_merges
from tallydock.operators.enrichment import FAILED_COUNT_EXPR, Tagger
from tallydock.operators.skew import join_lookup
from tallydock.schema import ENRICHED_PRODUCTS
from tallydock.session import materialize
from tallydock.sources.warehouse import Run, TableSet, Warehouse

log = logging.getLogger(__name__)

REPLIES = "model_replies"
TAG_TERMS = "tag_terms"
TAG_VOCABULARY = "tag_vocabulary"

_REPLY_SCHEMA = "description string, llm_tags string, failed boolean"


class TaggedCatalog(NamedTuple):
    """The stored enriched table and the number of rows that contain an error instead of tags."""

    rows: DataFrame
    failed_rows: int


def tag_catalog(
    warehouse: Warehouse,
    products_df: DataFrame,
    tagger: Tagger,
    *detail_columns: str,
    publish: bool = True,
) -> TaggedCatalog:
    """Tag every product and replace the enriched table, or only stage it. See `Tagger.tag` for `detail_columns`."""
    return _store_tagged_catalog(
        warehouse,
        warehouse.begin("tagging"),
        tagger.enrich(products_df, *detail_columns),
        publish,
    )


def retry_failed_rows(warehouse: Warehouse, tagger: Tagger) -> TaggedCatalog:
    """Retry tagging for only the published rows that failed. All other tables are left unchanged.

    Rows are selected by the `failed` flag rather than their text, since a valid reply can also start with `Error: `.
    """
    run = warehouse.begin("repair")
    stored_df = run.table(ENRICHED_PRODUCTS)
    detail_columns = [
        name
        for name in ("attempts", "wait_seconds")
        if (name, "int") in stored_df.dtypes
    ]
    retried_df = tagger.enrich(
        stored_df.filter("failed").withColumnRenamed("passes", "_earlier"),
        *detail_columns,
    )
    retried_df = retried_df.withColumn("passes", F.expr("passes + _earlier")).drop(
        "_earlier"
    )
    repaired_df = stored_df.filter("NOT failed").unionByName(retried_df)
    return _store_tagged_catalog(
        warehouse, run, repaired_df, drop_date=run.source_drop(ENRICHED_PRODUCTS)
    )


def read_cached_replies(tables: TableSet) -> DataFrame:
    """Return all successful replies cached by `tag_new_descriptions`. The cache is append-only, one table per run."""
    table_names = [name for name in tables.tables if name.startswith(REPLIES)]
    return tables.stacked(table_names, _REPLY_SCHEMA).filter("NOT failed")


def tag_new_descriptions(
    warehouse: Warehouse, products_df: DataFrame, tagger: Tagger
) -> DataFrame:
    """Tag a catalog with one model call per distinct uncached description, and cache the new replies.

    `tag_source` is `reused` for cached tags and `model` for new ones. Failed calls are retried on the next run.
    The cache is keyed by description only, so use a separate namespace for each model or template.
    """
    run = warehouse.begin("tagging")
    cached_df = read_cached_replies(run)
    uncached_df = materialize(
        products_df.select("description")
        .dropna()
        .distinct()
        .join(cached_df, "description", "left_anti")
    )
    new_replies_df = run.store(
        f"{REPLIES}_{run.base_release + 1}", tagger.tag(uncached_df, "failed")
    )
    replies_df = cached_df.selectExpr("*", "'reused' AS tag_source").union(
        new_replies_df.selectExpr("*", "'model'")
    )
    tagged_df = join_lookup(products_df, replies_df, "description", "left").select(
        *map(identifier, products_df.columns),
        "llm_tags",
        F.expr("failed <=> true AS failed"),
        "tag_source",
    )
    return _store_tagged_catalog(warehouse, run, tagger.signed(tagged_df)).rows


def build_vocabulary(
    warehouse: Warehouse,
    replies_df: DataFrame,
    synonym_tagger: Tagger | None = None,
    reviews_df: DataFrame | None = None,
) -> DataFrame:
    """Store a mapping from each tag in `replies_df` (columns `description` and `llm_tags`) to its canonical tag.

    Tags are merged by spelling and by the products they are applied to. If given, `synonym_tagger` is called once per
    distinct tag to get its standard term, and the replies are stored so that unexpected merges can be traced.
    The reviewed tag pairs in `reviews_df` are used only for evaluation.
    """
    run = warehouse.begin("vocabulary")
    synonyms_df = None
    if synonym_tagger:
        tags_df = replies_df.selectExpr(
            f"explode({parse_reply_tags('llm_tags')}) AS description"
        ).distinct()
        synonym_replies_df = synonym_tagger.tag(materialize(tags_df), "failed")
        terms_df = run.store(
            TAG_TERMS,
            synonym_replies_df.selectExpr(
                "description AS tag", "if(failed, NULL, llm_tags) AS synonym"
            ),
        )
        synonyms_df = terms_df.filter("trim(synonym) != ''")
    vocabulary_df = run.store(TAG_VOCABULARY, merge_tags(replies_df, synonyms_df))
    if reviews_df is not None:
        evaluation_df = run.store(
            f"{TAG_VOCABULARY}_evaluation", score_merges(vocabulary_df, reviews_df)
        )
        log.info(
            "%s on reviewed pairs: %s", TAG_VOCABULARY, evaluation_df.first().asDict()
        )
    warehouse.publish(run)
    return vocabulary_df


def _store_tagged_catalog(
    warehouse: Warehouse, run: Run, tagged_df: DataFrame, publish: bool = True, **labels
) -> TaggedCatalog:
    stored_df = run.store(
        ENRICHED_PRODUCTS,
        tagged_df,
        labels=labels,
        figures={"failed_rows": F.expr(FAILED_COUNT_EXPR)},
    )
    if publish:
        warehouse.publish(run)
    if run.failed_rows:
        log.warning("tagging failed for %d products", run.failed_rows)
    return TaggedCatalog(stored_df, run.failed_rows)
