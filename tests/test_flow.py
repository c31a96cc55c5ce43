"""End-to-end tests for the write-audit-publish flow, using CSV files on disk."""

from decimal import Decimal
from pathlib import Path

import pytest

from tallydock.operators.audits import LINE_TOTAL_NOT_NULL, LINE_ID_UNIQUE, unique
from tallydock.operators.enrichment import Tagger, extract_product_tags
from tallydock.operators.marts import get_top_suppliers, sort_by_revenue
from tallydock.operators.versions import classify_lines
from tallydock.plans.flow import run_flow
from tallydock.plans.ingest import (
    AuditFailedError,
    ImportFailedError,
    import_files,
    ingest,
    ingest_drops,
    reload_table,
)
from tallydock.plans.insights import build_tables, build_insight_steps
from tallydock.plans.repair import (
    LINE_QUARANTINE,
    find_audit_violations,
    repair_and_publish,
)
from tallydock.plans.steps import StepFailed, step
from tallydock.plans.tagging import retry_failed_rows
from tallydock.schema import (
    ACCOUNTS,
    ENRICHED_PRODUCTS,
    LINE_ITEMS,
    PRODUCT_MART,
    PRODUCTS,
    SUPPLIER_MART,
)
from tallydock.sources.landing_folder import LandingFolder
from tests.small_drop import LINES, PRODUCT_RANKING, SUPPLIER_RANKING, build_small_drop
from tests.support import collect_sorted_rows, write_files

MART_ONLY_STEPS = build_insight_steps(tagger=None)


class Stop(Exception):
    pass


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that writes files to the landing folder and returns the folder and file names."""
    return lambda files: (
        LandingFolder(spark, write_files(tmp_path / "landing", files)),
        list(files),
    )


def test_flow_publishes_eight_tables_from_one_drop(warehouse, land):
    landing, file_names = land(build_small_drop())
    release = run_flow(
        warehouse, landing.folder.uri, file_names, build_insight_steps(Tagger.offline())
    )

    assert len(release.tables) == 8
    assert sort_by_revenue(release.table(PRODUCT_MART)).collect() == PRODUCT_RANKING
    assert get_top_suppliers(release.table(SUPPLIER_MART)).collect() == SUPPLIER_RANKING
    tags = dict(
        collect_sorted_rows(
            release.table(ENRICHED_PRODUCTS, ["customer_product_id", "llm_tags"])
        )
    )
    assert (tags["P-1"], tags["P-3"]) == ('"warm", bright,, lamp', None)


def test_marts_are_stored_sorted_and_rerun_is_idempotent(warehouse, land):
    landing, file_names = land(build_small_drop())
    for _ in range(2):
        release = run_flow(warehouse, landing.folder.uri, file_names, MART_ONLY_STEPS)
        assert release.table(LINE_ITEMS).count() == 8
        assert release.table(PRODUCT_MART).collect() == PRODUCT_RANKING
        assert release.table(SUPPLIER_MART).collect() == SUPPLIER_RANKING


@pytest.mark.parametrize(
    ("added", "null_totals", "surplus_ids"),
    [
        ("T-9,P-1,1,", 1, 0),
        ("T-1,P-1,1,1.00", 0, 1),
        (",P-1,1,1.00", 0, 1),
        ("T-1,P-1,1,", 1, 1),
    ],
)
def test_failed_audit_publishes_nothing_and_retains_run(
    warehouse, land, added, null_totals, surplus_ids
):
    with pytest.raises(AuditFailedError) as exc_info:
        ingest(
            warehouse, *land(build_small_drop(transaction_line_item=[*LINES, added]))
        )

    assert exc_info.value.report.violations == {
        LINE_TOTAL_NOT_NULL: null_totals,
        LINE_ID_UNIQUE: surplus_ids,
    }
    assert warehouse.published().tables == {}
    assert warehouse.reopen().run(exc_info.value.run_id).table(LINE_ITEMS).count() == 9


def test_custom_checks_can_audit_other_tables(warehouse, land):
    with pytest.raises(AuditFailedError, match="unique on supplier_sku_lookup.sku"):
        ingest(
            warehouse,
            *land(build_small_drop()),
            checks=[LINE_TOTAL_NOT_NULL, unique("supplier_sku_lookup", "sku")],
        )


@pytest.mark.parametrize(
    ("accounts", "problem"),
    [
        ([], "zero bytes"),
        (["account_id", "one"], "bad_value in account_id"),
        (["account_id,account_name", '1,"never closed', "2,swallowed"], "bad_shape"),
        (["", "1"], "no column names"),
    ],
)
def test_failed_import_leaves_no_partial_table_and_preserves_published_tables(
    warehouse, land, accounts, problem
):
    ingest(warehouse, *land(build_small_drop("2025-01-15")))
    tables_before = warehouse.published().tables
    with pytest.raises(ImportFailedError, match=problem) as exc_info:
        ingest(warehouse, *land(build_small_drop(account=accounts)))

    assert warehouse.published().tables == tables_before
    assert ACCOUNTS not in warehouse.run(exc_info.value.run_id).stored
    assert not list(
        Path(warehouse.root).glob(f"*/runs/{exc_info.value.run_id}/account-*")
    )


@pytest.mark.parametrize(
    ("name", "problem"),
    [("sales-2025-03-01-account.csv", "missing"), ("notes.txt", "no table name")],
)
def test_missing_or_misnamed_file_fails_before_loading(warehouse, land, name, problem):
    landing, file_names = land(build_small_drop())
    with pytest.raises(ImportFailedError, match=problem) as exc_info:
        ingest(warehouse, landing, [*file_names, name])
    assert warehouse.run(exc_info.value.run_id).stored == {}


def test_import_stores_last_file_per_table_but_validates_all(warehouse, land):
    files = {
        f"sales-2025-01-0{day}-account.csv": ["account_id", value]
        for day, value in enumerate(["1", "2", "x"], 1)
    }
    landing, (first_file, second_file, malformed_file) = land(files)
    run = warehouse.begin()
    import_files(run, landing, [second_file, first_file])
    assert collect_sorted_rows(run.table(ACCOUNTS)) == [(1,)]
    with pytest.raises(ImportFailedError):
        import_files(warehouse.begin(), landing, [malformed_file, first_file])


def test_failed_step_keeps_previous_marts_and_new_imports(warehouse, land):
    landing, file_names = land(build_small_drop("2025-01-15"))
    previous_release = run_flow(
        warehouse, landing.folder.uri, file_names, MART_ONLY_STEPS
    )
    landing, file_names = land(build_small_drop(transaction_line_item=LINES[:2]))
    failing_step = step(
        lambda mart_df: mart_df.selectExpr("string(raise_error(sku)) AS x"),
        SUPPLIER_MART,
        [PRODUCT_MART],
    )
    with pytest.raises(StepFailed) as exc_info:
        run_flow(
            warehouse,
            landing.folder.uri,
            file_names,
            [MART_ONLY_STEPS[0], failing_step],
        )

    current_release = warehouse.published()
    assert current_release.table(LINE_ITEMS).count() == 1
    assert all(
        current_release.tables[name] == previous_release.tables[name]
        for name in (PRODUCT_MART, SUPPLIER_MART)
    )
    assert warehouse.run(exc_info.value.run_id).table(PRODUCT_MART).count() == 1


def test_interrupted_flow_builds_each_table_once_and_publishes_stages_atomically(
    warehouse, land
):
    landing, file_names = land(build_small_drop())
    stored_tables, published_table_counts = [], []

    def interrupt_flow(table_name: str) -> None:
        stored_tables.append(table_name)
        raise Stop

    def run_nightly_flow(**options):
        steps = build_insight_steps(Tagger.offline())
        return run_flow(
            warehouse.reopen(),
            landing.folder.uri,
            file_names,
            steps,
            flow_id="nightly",
            **options,
        )

    for _ in range(8):
        with pytest.raises(Stop):
            run_nightly_flow(progress=interrupt_flow, at_once=1)
        published_table_counts.append(len(warehouse.published().tables))

    assert len(set(stored_tables)) == 8
    assert published_table_counts == [0] * 5 + [5] * 3
    assert (
        run_nightly_flow(progress=interrupt_flow).table(SUPPLIER_MART).collect()
        == SUPPLIER_RANKING
    )
    assert run_nightly_flow(progress=interrupt_flow).number == 2


def test_resumed_flow_reimports_only_corrected_file(warehouse, land):
    landing, file_names = land(
        build_small_drop(transaction_line_item=[*LINES, LINES[1]])
    )
    with pytest.raises(AuditFailedError):
        run_flow(
            warehouse,
            landing.folder.uri,
            file_names,
            MART_ONLY_STEPS,
            flow_id="nightly",
        )
    land({file_names[0]: LINES})
    stored_tables = []
    run_flow(
        warehouse,
        landing.folder.uri,
        file_names,
        MART_ONLY_STEPS,
        flow_id="nightly",
        progress=stored_tables.append,
    )
    assert stored_tables == [LINE_ITEMS, PRODUCT_MART, SUPPLIER_MART]


def test_partially_written_table_is_not_treated_as_complete(spark, warehouse, land):
    landing, file_names = land(build_small_drop())
    warehouse.begin(run_id="nightly-import")
    spark.range(1).write.parquet(
        (warehouse.folder / f"runs/nightly-import/{LINE_ITEMS}-0123456789abcdef").uri
    )
    release = run_flow(
        warehouse, landing.folder.uri, file_names, MART_ONLY_STEPS, flow_id="nightly"
    )
    assert release.table(PRODUCT_MART).collect() == PRODUCT_RANKING


def test_partial_reload_audits_inherited_lines_and_preserves_other_tables(
    warehouse, land
):
    ingest(warehouse, *land(build_small_drop("2025-01-15")))
    tables_before = warehouse.published().tables
    landing, (lines_file, products_file, *_) = land(
        build_small_drop(transaction_line_item=[*LINES, LINES[1]])
    )
    ingest(warehouse, landing, [products_file])
    assert {
        name
        for name, table in warehouse.published().tables.items()
        if table != tables_before[name]
    } == {PRODUCTS}

    reload_table(warehouse, landing, lines_file, LINE_ITEMS)
    with pytest.raises(AuditFailedError):
        ingest(warehouse, landing, [products_file])


def test_preview_stores_marts_without_publishing(warehouse, land):
    ingest(warehouse, *land(build_small_drop()))
    preview = build_tables(warehouse, MART_ONLY_STEPS, publish=False)
    assert set(warehouse.run(preview.id).stored) == {PRODUCT_MART, SUPPLIER_MART}
    assert warehouse.published().number == 1


def test_rejected_drop_does_not_block_later_drops(warehouse, land):
    landing, _ = land(
        build_small_drop("2025-01-01", account=[])
        | build_small_drop("2025-01-08")
        | build_small_drop("2025-01-15", transaction_line_item=[*LINES, LINES[1]])
        | build_small_drop("2025-01-22", transaction_line_item=LINES[:1])
    )
    outcomes = [
        (outcome.status, outcome.release.number)
        for outcome in ingest_drops(warehouse, landing)
    ]
    assert outcomes == [
        ("import_failed", 0),
        ("published", 1),
        ("audit_failed", 1),
        ("published", 2),
    ]
    assert ingest_drops(warehouse, landing) == []


def test_rolled_back_drop_is_reingested_only_when_requested(warehouse, land):
    landing, _ = land(build_small_drop("2025-01-01") | build_small_drop("2025-01-08"))
    warehouse.roll_back(ingest_drops(warehouse, landing)[0].run_id)
    assert ingest_drops(warehouse.reopen(), landing) == []
    assert warehouse.published().source_drop(LINE_ITEMS) == "2025-01-01"
    ingest_drops(warehouse, landing, drop_dates=["2025-01-08"])
    assert warehouse.published().source_drop(LINE_ITEMS) == "2025-01-08"


def test_building_on_rejected_run_does_not_publish_its_imports(warehouse, land):
    with pytest.raises(AuditFailedError) as exc_info:
        ingest(
            warehouse, *land(build_small_drop(transaction_line_item=[*LINES, LINES[1]]))
        )
    with pytest.raises(AuditFailedError):
        build_tables(warehouse, MART_ONLY_STEPS, run_id=exc_info.value.run_id)
    assert warehouse.published().tables == {}
    build_tables(warehouse, MART_ONLY_STEPS, run_id=exc_info.value.run_id, checks=())
    assert set(warehouse.published().tables) == {PRODUCT_MART, SUPPLIER_MART}


def test_flow_reports_tagging_failures_and_retry_repairs_catalog(warehouse, land):
    def raise_unauthorized(request):
        raise RuntimeError("HTTP status 401")

    landing, file_names = land(build_small_drop())
    first_release = run_flow(
        warehouse,
        landing.folder.uri,
        file_names,
        build_insight_steps(Tagger(raise_unauthorized)),
    )
    assert (
        first_release.failed_rows,
        collect_sorted_rows(
            extract_product_tags(first_release.table(ENRICHED_PRODUCTS))
        ),
    ) == (4, [])

    retry_result = retry_failed_rows(
        warehouse, Tagger(lambda request: "tags", name="backup")
    )
    outcomes = collect_sorted_rows(
        retry_result.rows.select("llm_tags", "failed", "tagged_by", "passes").distinct()
    )
    assert outcomes == [("tags", False, "backup", 2), (None, False, None, 0)]
    current_release = warehouse.published()
    assert [
        name
        for name in current_release.tables
        if current_release.tables[name] != first_release.tables[name]
    ] == [ENRICHED_PRODUCTS]
    assert (
        current_release.failed_rows,
        current_release.source_drop(ENRICHED_PRODUCTS),
    ) == (0, "2025-02-12")


def test_rejected_run_can_be_inspected_repaired_and_published(warehouse, land):
    with pytest.raises(AuditFailedError) as exc_info:
        ingest(
            warehouse,
            *land(
                build_small_drop(
                    transaction_line_item=[*LINES, "T-1,P-1,2,45.00", "T-9,P-2,1,"]
                )
            ),
        )
    run_id = exc_info.value.run_id
    assert [
        row[1:]
        for row in collect_sorted_rows(find_audit_violations(warehouse, [run_id]))
    ] == [
        ("T-1", "P-1", Decimal("40.00"), 2),
        ("T-1", "P-1", Decimal("45.00"), 2),
        ("T-9", "P-2", None, 1),
    ]

    for _ in range(2):
        repair_and_publish(warehouse, warehouse.run(run_id))
        assert warehouse.table(LINE_ITEMS).count() == 8
        assert collect_sorted_rows(
            warehouse.table(LINE_QUARANTINE, ["line_total", "verdict"])
        ) == [
            (Decimal("40.00"), "superseded"),
            (None, "null_total"),
        ]
    assert (
        collect_sorted_rows(
            classify_lines(warehouse.table(LINE_ITEMS)).select("verdict")
        )
        == [("kept",)] * 8
    )


def test_flow_supports_custom_prefix_and_inferred_types(warehouse, land):
    landing, file_names = land(
        {
            name.replace("sales", "north.region"): lines
            for name, lines in build_small_drop().items()
        }
    )
    schema_options = {
        "types": None,
        "overrides": {LINE_ITEMS: {"order_quantity": "double"}},
    }
    release = run_flow(
        warehouse,
        landing.folder.uri,
        file_names,
        MART_ONLY_STEPS,
        prefix="north.region",
        **schema_options,
    )
    assert release.table(LINE_ITEMS).dtypes[2:] == [
        ("order_quantity", "double"),
        ("line_total", "decimal(18,2)"),
    ]
    assert release.table(SUPPLIER_MART).collect() == SUPPLIER_RANKING
