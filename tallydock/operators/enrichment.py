"""Tag products with a chat model.

Every evaluation of a tagged DataFrame repeats its model calls. Filter before tagging, write the result immediately, and
have downstream steps read the stored table. Spark task retries also repeat their calls.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock import chat
from tallydock.chat.calls import RetryPolicy, ChatModel, ask_all, ask_distinct
from tallydock.chat.hosted import DEFAULT_KEY_VARIABLE, HostedModel
from tallydock.chat.offline import WordTagger, skip_wait
from tallydock.chat.prompts import SYSTEM_MESSAGE, TAG_TEMPLATE
from tallydock.functions.text import clean_tag, build_prompt
from tallydock.schema import PRODUCT_ID

# Serialize the small chat client with each task, so that this package need not be installed on executors.
cloudpickle.register_pickle_by_value(chat)

OFFLINE_MODEL_NAME = "offline stand-in"
FAILED_COUNT_EXPR = "count(if(failed, 1, NULL))"

_RESPONSE_SCHEMA = "llm_tags string, failed boolean, attempts int, wait_seconds int"
_RESPONSE_TYPE = pa.struct(
    {
        "llm_tags": pa.string(),
        "failed": pa.bool_(),
        "attempts": pa.int32(),
        "wait_seconds": pa.int32(),
    }
)


@dataclass(frozen=True)
class Tagger:
    """A chat model client and its tagging configuration.

    Rows are repartitioned evenly across `workers` tasks, because a model call takes far longer than shuffling a row.
    The default is one task per `rows_per_task` rows, so that a task retry repeats few paid calls, and at least one per
    core and per input file. Each task makes at most `policy.in_flight` concurrent requests, which bounds model load.

    With `share_replies`, identical descriptions within a task's batch are deduplicated and share the result of one
    call, so heavily duplicated descriptions add almost no cost.
    """

    model: ChatModel
    policy: RetryPolicy = field(default_factory=RetryPolicy)
    template: str = TAG_TEMPLATE
    system: str = SYSTEM_MESSAGE
    workers: int | None = None
    share_replies: bool = True
    rows_per_task: int | None = 2000
    name: str | None = None

    @classmethod
    def offline(cls, model: ChatModel | None = None, **options) -> Tagger:
        """Create a tagger for dry runs that uses a stub model and records retry delays without sleeping."""
        options = {"name": OFFLINE_MODEL_NAME, "rows_per_task": None, **options}
        return cls(model or WordTagger(), RetryPolicy(sleep=skip_wait), **options)

    def enrich(self, products: DataFrame, *detail_columns: str) -> DataFrame:
        """Tag products and add the columns that every job stores: `failed` and the provenance columns from `signed`."""
        return self.signed(self.tag(products, "failed", *detail_columns))

    def signed(self, tagged: DataFrame) -> DataFrame:
        """Add provenance for rows with a description: the client name (`tagged_by`) and number of tagging `passes`."""
        client_name = (
            self.name
            or getattr(self.model, "model", None)
            or getattr(self.model, "__name__", "unnamed")
        )
        has_text = F.col("description").isNotNull()
        return tagged.withColumns(
            {
                "tagged_by": F.when(has_text, str(client_name)),
                "passes": has_text.cast("int"),
            }
        )

    def tag(self, df: DataFrame, *detail_columns: str) -> DataFrame:
        """Append `llm_tags`: the model's response to each row's `description`, or `Error: ` and the error message.

        `detail_columns` adds any of `failed`, `attempts` and `wait_seconds`. No call is made for a null description.
        """
        model = self.model
        system = self.system
        policy = self.policy
        send_prompts = ask_distinct if self.share_replies else ask_all

        def tag_batch(prompts: pa.Array) -> pa.Array:
            return pa.array(
                send_prompts(model, system, prompts.to_pylist(), policy), _RESPONSE_TYPE
            )

        # Mark the UDF nondeterministic so that the optimizer does not duplicate it in filters and projections.
        tag_udf = F.arrow_udf(tag_batch, _RESPONSE_SCHEMA).asNondeterministic()
        repartitioned = df.repartition(
            self.workers or _default_workers(df, self.rows_per_task)
        )
        with_responses = repartitioned.withColumn(
            "_answer", tag_udf(build_prompt("description", self.template))
        )
        response_columns = {
            name: F.expr(f"_answer.{name}") for name in ("llm_tags", *detail_columns)
        }
        return with_responses.withColumns(response_columns).drop("_answer")


def _default_workers(df: DataFrame, rows_per_task: int | None) -> int:
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        return cores
    return max(
        cores,
        len(df.inputFiles()),
        -(-df.count() // rows_per_task) if rows_per_task else 0,
    )


def get_configured_model(spark: SparkSession) -> HostedModel | None:
    """Return the hosted model from the Spark session config, or None if none is configured."""
    url = spark.conf.get("spark.tallydock.chat.url", None)
    if not url:
        return None
    key_variable = spark.conf.get(
        "spark.tallydock.chat.keyVariable", DEFAULT_KEY_VARIABLE
    )
    return HostedModel(url, spark.conf.get("spark.tallydock.chat.model"), key_variable)


def extract_product_tags(enriched: DataFrame) -> DataFrame:
    """Return the distinct pairs of product id and `tag` in an enriched catalog, skipping rows marked `failed`."""
    if "failed" in enriched.columns:
        enriched = enriched.filter("NOT failed")
    return (
        enriched.filter(f"{PRODUCT_ID} IS NOT NULL")
        .selectExpr(PRODUCT_ID, "explode(split(llm_tags, ',')) AS piece")
        .selectExpr(PRODUCT_ID, f"{clean_tag('piece')} AS tag")
        .filter("tag != ''")
        .distinct()
    )
