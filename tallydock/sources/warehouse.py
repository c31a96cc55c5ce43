"""Staged runs and published tables, stored as plain Parquet.

    <root>/<namespace>/runs/<run id>/<table>-<random>/   immutable data files, written once by Spark
    <root>/<namespace>/runs/<run id>/journal/            log of which directories are committed tables
    <root>/<namespace>/releases/                         manifests mapping published table names to directories

Publish and rollback are metadata-only. Each appends one small release manifest, which switches all tables atomically.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from itertools import takewhile
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tallydock.functions.sql_text import identifier, literal
from tallydock.schema import COLUMN_TYPES, IMPORTED_TABLES, disambiguate_column_names
from tallydock.session import create_report_df, run_concurrently, new_scratch_path
from tallydock.sources.bound_sql import run_sql_with_views
from tallydock.sources.buckets import read_bucketed, write_bucketed
from tallydock.sources.journal import Journal
from tallydock.sources.paths import OwnedFolder, SharedPath, escape_wildcards

_CATALOG_NAME = re.compile(r"[A-Za-z0-9_]+")
_RUN_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


class NotFoundError(LookupError):
    """The requested table, run or release does not exist."""


class StaleRunError(RuntimeError):
    """Write conflict: a run would overwrite a table that another run has published since it started."""


@dataclass(frozen=True)
class StoredTable:
    """Metadata for a committed Parquet directory, or only the listed `files` in it. `labels` record its lineage."""

    path: str
    schema: dict
    labels: dict = field(default_factory=dict)
    partitioned: bool = False
    run_id: str | None = None
    files: list[str] | None = None
    buckets: dict | None = None

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.struct.names

    @property
    def header(self) -> list[str]:
        """The original column names from the source file."""
        return self.labels.get("header", self.columns)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.buckets:
            return read_bucketed(spark, self.path, self.struct, **self.buckets)
        paths = (
            [f"{self.path}/{name}" for name in self.files]
            if self.files
            else [self.path]
        )
        df = spark.read.schema(self.struct).parquet(*map(escape_wildcards, paths))
        # Restore the column order, since Spark puts partition columns last.
        return df.select(*map(identifier, self.columns)) if self.partitioned else df

    def select_statement(self) -> str:
        """Build a SELECT statement that reads this table, for use in a view definition."""
        pattern = escape_wildcards(self.path)
        if self.files:
            pattern += f"/{{{','.join(map(escape_wildcards, self.files))}}}"
        # Cast explicitly, since Spark infers partition column types from directory names.
        template = "cast({0} AS {1}) AS {0}" if self.partitioned else "{0}"
        select_exprs = (
            template.format(identifier(col.name), col.dataType.simpleString())
            for col in self.struct
        )
        return f"SELECT {', '.join(select_exprs)} FROM parquet.{identifier(pattern)}"


class TableSet:
    """The tables visible in one release or run of a `namespace`, keyed by name."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, StoredTable],
        namespace: str | None = None,
    ):
        self.spark = spark
        self.tables = dict(tables)
        self.namespace = namespace

    @property
    def failed_rows(self) -> int:
        """The number of rows across these tables that contain an error instead of a model response."""
        return sum(table.labels.get("failed_rows", 0) for table in self.tables.values())

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally selecting only `columns`."""
        if name not in self.tables:
            raise NotFoundError(f"no table {name!r} among {sorted(self.tables)}")
        df = self.tables[name].read(self.spark)
        return df if columns is None else df.select(*map(identifier, columns))

    def stacked(self, names: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read the union of zero or more unpartitioned tables that share `schema` in a single scan."""
        paths = [escape_wildcards(self.tables[name].path) for name in names]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_report_df(self.spark, [], schema)
        )

    def source_drop(self, name: str) -> str | None:
        """Return the date of the drop a table was imported or built from, or None if there is no such table or drop."""
        return (
            self.tables[name].labels.get("drop_date") if name in self.tables else None
        )

    def table_with_defaults(self, name: str, *extra_columns: str) -> DataFrame:
        """Read a table, adding any missing expected columns as nulls. This is how audits, steps and SQL read it."""
        df = self.table(name)
        expected_columns = [*IMPORTED_TABLES.get(name, ()), *extra_columns]
        actual_columns = disambiguate_column_names(
            self.tables[name].columns, expected_columns
        )
        if actual_columns != self.tables[name].columns:
            df = df.toDF(*actual_columns)
        null_exprs = [
            f"cast(NULL AS {COLUMN_TYPES.get(column, 'string')}) AS {identifier(column)}"
            for column in expected_columns
            if column not in actual_columns
        ]
        return df.selectExpr("*", *null_exprs) if null_exprs else df

    def sql(
        self,
        query: str,
        parameters: Mapping[str, object] | None = None,
        other_sets: Iterable[TableSet] = (),
    ) -> DataFrame:
        """Run SQL, resolving `table` and `namespace.table` to these tables and `:name` to a named parameter.

        `other_sets` provides the tables of other namespaces. Name bindings are scoped to this statement, so
        queries against different runs can execute concurrently.
        """
        namespaces = {
            table_set.namespace: table_set.tables for table_set in (*other_sets, self)
        } | {None: self.tables}

        def resolve_table(
            session: SparkSession, namespace: str | None, name: str
        ) -> DataFrame:
            return TableSet(session, namespaces[namespace]).table_with_defaults(name)

        return run_sql_with_views(
            self.spark, query, dict(parameters or {}), namespaces, resolve_table
        )


class Release(TableSet):
    """A snapshot of the published tables. Release 0 is the empty state before the first publish.

    `withdrawn` lists the tables that exist only in earlier releases. `newest_drops` maps each table to the latest
    drop date ever published for it, even if that drop has been rolled back.
    """

    def __init__(self, spark: SparkSession, entry: dict | None, namespace: str):
        entry = entry or {"number": 0, "run_id": None, "tables": {}}
        super().__init__(spark, _deserialize_tables(entry["tables"]), namespace)
        self.number: int = entry["number"]
        self.run_id: str | None = entry["run_id"]
        self.withdrawn: list[str] = entry.get("withdrawn", [])
        self.newest_drops: dict[str, str] = dict(entry.get("earlier_drops", {}))
        for name in filter(self.source_drop, self.tables):
            self.newest_drops[name] = max(
                self.source_drop(name), self.newest_drops.get(name, "")
            )


class Run(TableSet):
    """An isolated staging area. It reads the snapshot published when it started, overlaid with its own writes."""

    def __init__(
        self, run_id: str, run_dir: SharedPath, journal: Journal, namespace: str
    ):
        entry = journal.latest()
        if entry is None:
            raise NotFoundError(f"there is no run at {run_dir.uri}")
        self.id = run_id
        self.base_release: int = entry["base_release"]
        self.inherited = _deserialize_tables(entry["inherited"])
        self.stored = _deserialize_tables(entry["stored"])
        super().__init__(run_dir.spark, self.inherited | self.stored, namespace)
        self._folder = run_dir
        self._journal = journal
        self._lock = threading.Lock()

    def store(
        self,
        name: str,
        rows: DataFrame,
        *,
        labels: Mapping[str, object] | None = None,
        figures: Mapping[str, Column] | None = None,
        partition_by: Sequence[str] = (),
        check: Callable[[], None] | None = None,
    ) -> DataFrame:
        """Write `rows` as this run's table `name`, overwriting its data and schema, and return the stored table.

        `figures` are aggregate metrics observed during the write and added to the labels. `check` is a validation
        callback that runs after the write. If either the write or the check fails, the run is left unchanged.
        """
        if figures:
            observation = Observation()
            rows = rows.observe(
                observation, *(metric.alias(label) for label, metric in figures.items())
            )
        table_dir = self._write(name, rows, partition_by, check)
        labels = {**(labels or {}), **(observation.get if figures else {})}
        if partition_by and not table_dir.any_data_file():
            # An empty partitioned write produces no data files, so other readers could not infer the schema.
            return self.store(name, rows.limit(0), labels=labels)
        self._register(
            {
                name: _describe(
                    table_dir, rows.schema, labels, partitioned=bool(partition_by)
                )
            }
        )
        return self.table(name)

    def store_split(
        self,
        labels_by_name: Mapping[str, Mapping[str, object]],
        rows: DataFrame,
        by: str,
        without: Mapping[str, str] | None = None,
    ) -> None:
        """Write several tables in one job, partitioning on column `by`, which holds each row's table index.

        The tables share a schema, except that `without` may map a table name to one column to exclude from it.
        """
        output_dir = self._write(next(iter(labels_by_name)), rows, [by])
        tables = {}
        for index, (name, labels) in enumerate(labels_by_name.items()):
            path = output_dir / f"{by}={index}"
            empty_df = rows.drop(by, (without or {}).get(name, by)).limit(0)
            tables[name] = _describe(
                path if path.exists() else self._write(name, empty_df),
                empty_df.schema,
                labels,
            )
        self._register(tables)

    def store_bucketed(
        self, name: str, rows: DataFrame, bucket_key: str, num_buckets: int
    ) -> DataFrame:
        """Like `store`, but bucket by `bucket_key` so that later joins on that key avoid shuffling the table."""
        table_dir = self._folder.fresh(name)
        write_bucketed(rows, table_dir.uri, bucket_key, num_buckets)
        self._register(
            {
                name: _describe(
                    table_dir,
                    rows.schema,
                    buckets={"key": bucket_key, "count": num_buckets},
                )
            }
        )
        return self.table(name)

    def attach(self, name: str, path: SharedPath) -> DataFrame:
        """Register existing Parquet files as this run's table `name`. Files added later are not included.

        Files in partition directories are copied. Otherwise they are referenced in place and must not change.
        """
        df = self.spark.read.parquet(path.literal)
        files = (
            sorted(unquote(uri.rpartition("/")[2]) for uri in df.inputFiles())
            if path.is_folder()
            else None
        )
        if files and not set(files) <= set(path.names()):
            return self.store(name, df)
        self._register({name: _describe(path.qualified(), df.schema, files=files)})
        return self.table(name)

    def _write(
        self,
        prefix: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[], None] | None = None,
    ) -> SharedPath:
        output_dir = OwnedFolder(self._folder, prefix)
        try:
            rows.write.parquet(output_dir.path.uri, partitionBy=list(partition_by))
            if check:
                check()
        except Exception:
            output_dir.remove()
            raise
        return output_dir.path

    def _register(self, tables: Mapping[str, StoredTable]) -> None:
        tables = {
            name: replace(table, run_id=self.id) for name, table in tables.items()
        }
        with self._lock:
            self._journal.append(
                lambda entry: {
                    **entry,
                    "stored": entry["stored"] | _serialize_tables(tables),
                }
            )
            self.stored = self.stored | tables
            self.tables = self.tables | tables


class Warehouse:
    """A namespace of tables under a root directory.

    With `catalog` enabled, each published table is also exposed to SQL clients as a `<namespace>.<table>` view in
    Spark's catalog. Views are updated individually; `published()` always returns a consistent snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "sales",
        *,
        catalog: bool = True,
    ):
        if not _CATALOG_NAME.fullmatch(namespace):
            raise ValueError(
                f"a namespace is made of letters, digits and underscores, unlike {namespace!r}"
            )
        self.spark = spark
        self.root = str(root)
        self.namespace = namespace
        self.catalog = catalog
        self.folder = SharedPath(spark, self.root).qualified() / namespace
        self._releases = Journal(self.folder / "releases")

    @classmethod
    def scratch(cls, spark: SparkSession, *, catalog: bool = False) -> Warehouse:
        """Create an empty, application-scoped warehouse that never registers views in a persistent catalog."""
        catalog = (
            catalog and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        return cls(
            spark,
            new_scratch_path(spark, "warehouse").uri,
            f"scratch_{uuid.uuid4().hex[:12]}",
            catalog=catalog,
        )

    def reopen(self, spark: SparkSession | None = None) -> Warehouse:
        """Reopen this warehouse from its persisted state only, as a new process would."""
        return Warehouse(
            spark or self.spark, self.root, self.namespace, catalog=self.catalog
        )

    def beside(self, namespace: str) -> Warehouse:
        """Open another namespace under the same root."""
        return Warehouse(self.spark, self.root, namespace, catalog=self.catalog)

    def begin(self, prefix: str = "run", run_id: str | None = None) -> Run:
        """Start a run from the current release, or resume the run with `run_id` if it already exists."""
        run_id = run_id or new_run_id(prefix)
        run_dir = self._run_folder(run_id)
        journal = Journal(run_dir / "journal")
        if journal.latest() is None:
            base = self.published()
            initial_entry = {
                "base_release": base.number,
                "inherited": _serialize_tables(base.tables),
                "stored": {},
            }
            journal.append(lambda existing_entry: existing_entry or initial_entry)
        return Run(run_id, run_dir, journal, self.namespace)

    def run(self, run_id: str) -> Run:
        """Load an existing run, whether it was published, rejected or left unfinished."""
        run_dir = self._run_folder(run_id)
        return Run(run_id, run_dir, Journal(run_dir / "journal"), self.namespace)

    def run_ids(self) -> list[str]:
        return (self.folder / "runs").names()

    def published(self) -> Release:
        return self._as_release(self._releases.latest())

    def at(self, run_id: str | None) -> TableSet:
        """Return the tables visible to a run, or the published tables if no `run_id` is given."""
        return self.run(run_id) if run_id else self.published()

    def releases(self) -> list[Release]:
        """Return all releases, newest first."""
        return [self._as_release(entry) for entry in self._releases.newest_first()]

    def release_of(self, run_id: str) -> Release | None:
        """Return the latest release produced by a run, or None if the run was never published."""
        try:
            base_release = self.run(run_id).base_release
        except NotFoundError:
            return None
        newer_entries = takewhile(
            lambda entry: entry["number"] > base_release, self._releases.newest_first()
        )
        return next(
            (
                self._as_release(entry)
                for entry in newer_entries
                if entry["run_id"] == run_id
            ),
            None,
        )

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a published table."""
        return self.published().table(name, columns)

    def sql(
        self,
        query: str,
        run_id: str | None = None,
        parameters: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Run SQL against the published tables, or against a run's tables if `run_id` is given.

        The query may also reference other namespaces under the same root, which resolve to their current release.
        """
        names = SharedPath(self.spark, self.root).names()
        namespaces = [
            name
            for name in names
            if _CATALOG_NAME.fullmatch(name) and name.lower() in query.lower()
        ]
        return self.at(run_id).sql(
            query, parameters, [self.beside(name).published() for name in namespaces]
        )

    def publish(
        self,
        run: Run,
        names: Iterable[str] | None = None,
        *,
        over: Release | None = None,
    ) -> Release:
        """Publish the tables staged by `run`, or only those in `names`. Other tables are left unchanged.

        Raises `StaleRunError` if another run has changed any of them since this run started, or since release `over`.
        """
        staged_tables = (
            run.stored if names is None else {name: run.stored[name] for name in names}
        )
        base_tables = over.tables if over else run.inherited

        def merge_tables(current: dict[str, StoredTable]) -> dict[str, StoredTable]:
            modified_by = {
                name: table.run_id
                for name, table in current.items()
                if table != base_tables.get(name)
            }
            if conflicts := [
                name
                for name in staged_tables
                if modified_by.get(name, run.id) != run.id
            ]:
                raise StaleRunError(
                    f"run {run.id}: {', '.join(conflicts)} changed after it began, in run {modified_by[conflicts[0]]}"
                )
            return current | staged_tables

        return self._release(run.id, merge_tables)

    def roll_back(self, run_id: str) -> Release:
        """Restore the exact snapshot that was current right after the given run was published."""
        target_release = self.release_of(run_id)
        if target_release is None:
            raise NotFoundError(f"run {run_id!r} was never published")
        return self._release(run_id, lambda current: target_release.tables)

    def replace(self, name: str, rows: DataFrame, **store_options) -> DataFrame:
        """Write, publish and return a single table. If the write fails, the published version is unchanged."""
        run = self.begin("replace")
        stored_df = run.store(name, rows, **store_options)
        self.publish(run)
        return stored_df

    def refresh_catalog(self) -> None:
        """Sync the catalog views with the published tables. Call this at session start with an in-memory catalog."""
        release = self.published()
        self._update_views(release.tables, set(release.withdrawn))

    def _as_release(self, entry: dict | None) -> Release:
        return Release(self.spark, entry, self.namespace)

    def _release(
        self,
        run_id: str,
        update_fn: Callable[[dict[str, StoredTable]], dict[str, StoredTable]],
    ) -> Release:
        def build_next_entry(entry: dict | None) -> dict:
            parent_release = self._as_release(entry)
            tables = update_fn(parent_release.tables)
            return {
                "run_id": run_id,
                "tables": _serialize_tables(tables),
                "withdrawn": sorted(
                    {*parent_release.withdrawn, *parent_release.tables} - set(tables)
                ),
                "earlier_drops": parent_release.newest_drops,
            }

        previous = self.published()
        release = self._as_release(self._releases.append(build_next_entry))
        if self.catalog:
            changed = {
                name: table
                for name, table in release.tables.items()
                if previous.tables.get(name) != table
            }
            self._update_views(changed, set(previous.tables) - set(release.tables))
        return release

    def _update_views(
        self, tables: Mapping[str, StoredTable], removed_names: set[str]
    ) -> None:
        location = literal((self.folder / "catalog").uri)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {identifier(self.namespace)} LOCATION {location}"
        )

        def sync_view(name: str) -> None:
            view = f"{identifier(self.namespace)}.{identifier(name)}"
            if name in tables:
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {view} AS {tables[name].select_statement()}"
                )
            else:
                self.spark.sql(f"DROP VIEW IF EXISTS {view}")

        run_concurrently(
            self.spark,
            sync_view,
            filter(_CATALOG_NAME.fullmatch, [*tables, *removed_names]),
        )

    def _run_folder(self, run_id: str) -> SharedPath:
        if not _RUN_ID.fullmatch(run_id):
            raise ValueError(
                f"a run id is made of letters, digits, '_', '.' and '-', unlike {run_id!r}"
            )
        return self.folder / "runs" / run_id


def new_run_id(prefix: str) -> str:
    """Generate a time-sortable run id that is unique even among runs started in the same second."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _describe(
    path: SharedPath, schema: StructType, labels: Mapping | None = None, **layout
) -> StoredTable:
    return StoredTable(
        path.uri, schema.toNullable().jsonValue(), dict(labels or {}), **layout
    )


def _serialize_tables(tables: Mapping[str, StoredTable]) -> dict[str, dict]:
    return {name: asdict(table) for name, table in tables.items()}


def _deserialize_tables(tables: Mapping[str, dict]) -> dict[str, StoredTable]:
    return {name: StoredTable(**table) for name, table in tables.items()}
