"""An incremental mart of revenue per UTC order date and product, loaded in batches.

The mart is stored as one table per month. A batch rewrites only the affected months by merging its lines with the
existing rows. Those months are published atomically, so an interrupted merge changes nothing. Each month keeps a
ledger of its batches with a fingerprint of their lines, so no line is merged twice or silently skipped.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.calendar import utc_date
from tallydock.functions.money import GRAND_TOTAL_TYPE, sum_or_zero
from tallydock.functions.sql_text import literal
from tallydock.schema import PRODUCT_ID
from tallydock.sources.warehouse import Run, TableSet, Warehouse

TABLE_PREFIX = "daily_product_revenue_"

_KEY = ("order_date", PRODUCT_ID)
# Clamp dates outside this century to one table at each end, so invalid timestamps cannot inflate the table count.
_MONTH_EXPR = (
    "least(greatest(year(order_date) * 100 + month(order_date), 199912), 210001)"
)
_SCHEMA = (
    f"order_date date, {PRODUCT_ID} string, line_count bigint, revenue {GRAND_TOTAL_TYPE}, "
    f"previous_revenue {GRAND_TOTAL_TYPE}, changed_by string"
)


class OverlappingBatchError(ValueError):
    """Raised when a batch's `received_at` range overlaps a merged batch and is not an exact replay of it."""


class Batch(NamedTuple):
    """Lines with `received_at` in `[since, until)`. A batch with no upper bound also includes null `received_at`."""

    since: str | None
    until: str | None

    @classmethod
    def between(
        cls, since: datetime | None = None, until: datetime | None = None
    ) -> Batch:
        """Create a batch from datetime bounds, treating naive datetimes as UTC."""
        utc_bounds = (
            bound and bound.replace(tzinfo=bound.tzinfo or UTC).astimezone(UTC)
            for bound in (since, until)
        )
        return cls(
            *(
                bound and bound.isoformat(timespec="microseconds")
                for bound in utc_bounds
            )
        )

    @property
    def name(self) -> str:
        return f"{self.since or ''}/{self.until or ''}"

    def overlaps(self, other: Batch) -> bool:
        return not any(
            a.until and b.since and a.until <= b.since
            for a, b in ((self, other), (other, self))
        )

    def take(self, lines: DataFrame) -> DataFrame:
        """Filter to this batch's lines with a non-null `ordered_at`, and add `order_date` and `month`."""
        if self.since:
            lines = lines.filter(
                f"received_at >= TIMESTAMP '{self.since}' OR received_at IS NULL"
            )
        if self.until:
            lines = lines.filter(f"received_at < TIMESTAMP '{self.until}'")
        dated_df = lines.filter("ordered_at IS NOT NULL").withColumn(
            "order_date", utc_date("ordered_at")
        )
        return dated_df.withColumn("month", F.expr(_MONTH_EXPR))


def merge_batch(warehouse: Warehouse, lines: DataFrame, batch: Batch) -> None:
    """Merge the `lines` that belong to `batch` into the mart, restating the affected days.

    Replaying the same batch with the same lines is a no-op. Any other overlap raises `OverlappingBatchError`.
    """
    run = warehouse.begin("merge")
    entries = _build_ledger_entries(lines, batch)
    merged_entries = [
        (month, entry)
        for month, ledger in _read_ledgers(run).items()
        for entry in ledger
    ]
    overlapping = {
        month: entry
        for month, entry in merged_entries
        if batch.overlaps(Batch(*entry[:2]))
    }
    if overlapping and overlapping != entries:
        raise OverlappingBatchError(
            f"part of {batch.name} has been merged already, with other lines"
        )
    _merge(warehouse, run, lines, batch, entries)


def restate(warehouse: Warehouse, lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Merge `lines` in two batches, those received before `cutoff` and the rest, and report the late batch's changes.

    Months that already contain exactly these batches are skipped. Months built from different lines are rebuilt.
    """
    early_batch = Batch.between(until=cutoff)
    late_batch = Batch.between(since=cutoff)
    run = warehouse.begin("merge")
    early_entries = _build_ledger_entries(lines, early_batch)
    late_entries = _build_ledger_entries(lines, late_batch)
    stale_months = [
        month
        for month, ledger in _read_ledgers(run).items()
        if ledger
        != [
            entries[month]
            for entries in (early_entries, late_entries)
            if month in entries
        ][: len(ledger)]
    ]
    _merge(warehouse, run, lines, early_batch, early_entries, stale_months)
    _merge(warehouse, warehouse.begin("merge"), lines, late_batch, late_entries)
    return build_restatement_report(warehouse.published(), late_batch)


def build_restatement_report(tables: TableSet, last_batch: Batch) -> DataFrame:
    """Return the full mart with each row's merge `action` in the last batch and its revenue before that batch."""
    is_changed = f"changed_by <=> {literal(last_batch.name)}"
    return tables.stacked(
        [f"{TABLE_PREFIX}{month}" for month in _read_ledgers(tables)], _SCHEMA
    ).selectExpr(
        *_KEY,
        "line_count",
        "revenue",
        f"if({is_changed}, previous_revenue, revenue) AS previous_revenue",
        f"if({is_changed}, if(previous_revenue IS NULL, 'inserted', 'updated'), 'unchanged') AS action",
    )


def _merge(
    warehouse: Warehouse,
    run: Run,
    lines: DataFrame,
    batch: Batch,
    entries: Mapping[int, list],
    stale_months: Collection[int] = (),
) -> None:
    ledgers = {
        month: ledger
        for month, ledger in _read_ledgers(run).items()
        if month not in stale_months
    }
    months = sorted(
        {
            *stale_months,
            *(
                month
                for month, entry in entries.items()
                if entry not in ledgers.get(month, [])
            ),
        }
    )
    if not months:
        return
    existing_df = run.stacked(
        [f"{TABLE_PREFIX}{month}" for month in months if month in ledgers], _SCHEMA
    )
    merged_df = (
        batch.take(lines)
        .filter(F.col("month").isin(months))
        .selectExpr(
            *_KEY, "bigint(1) AS line_count", "line_total AS revenue", "true AS is_new"
        )
        .union(existing_df.selectExpr(*_KEY, "line_count", "revenue", "false"))
        .groupBy(*_KEY)
        .agg(
            F.expr("sum(line_count) AS line_count"),
            sum_or_zero("revenue").alias("revenue"),
            F.expr("sum(if(is_new, NULL, revenue)) AS previous_revenue"),
            F.expr(f"if(some(is_new), {literal(batch.name)}, NULL) AS changed_by"),
        )
        .selectExpr(
            "*",
            f"array_position(array({', '.join(map(str, months))}), {_MONTH_EXPR}) - 1 AS _month",
        )
    )
    labels = {
        f"{TABLE_PREFIX}{month}": {
            "ledger": list(filter(None, [*ledgers.get(month, []), entries.get(month)]))
        }
        for month in months
    }
    run.store_split(labels, merged_df, by="_month")
    warehouse.publish(run)


def _build_ledger_entries(lines: DataFrame, batch: Batch) -> dict[int, list]:
    """Return the batch's ledger entry for each month: its bounds, line count and fingerprint."""
    fingerprint = F.expr(
        f"string(sum(decimal(0) + xxhash64({', '.join(_KEY)}, line_total)))"
    )
    monthly_stats_df = batch.take(lines).groupBy("month").agg(F.count("*"), fingerprint)
    return {month: [*batch, *stats] for month, *stats in monthly_stats_df.collect()}


def _read_ledgers(tables: TableSet) -> dict[int, list[list]]:
    monthly_tables = {
        name: table
        for name, table in tables.tables.items()
        if name.startswith(TABLE_PREFIX)
    }
    # A month without a ledger may contain lines received at any time, so treat its range as unbounded.
    unbounded = [[None, None]]
    return {
        int(name.removeprefix(TABLE_PREFIX)): t.labels.get("ledger", unbounded)
        for name, t in monthly_tables.items()
    }
