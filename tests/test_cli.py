"""End-to-end CLI tests, from the initial load through rollback."""

import pytest

from tallydock.cli import main
from tests.small_drop import LINES, build_small_drop
from tests.support import write_files


def test_run_query_preview_reject_and_roll_back(spark, tmp_path, capsys):
    drop_files = (
        build_small_drop("2025-01-15")
        | build_small_drop("2025-01-22", transaction_line_item=LINES[:2])
        | build_small_drop("2025-01-29", transaction_line_item=[*LINES, LINES[1]])
    )
    landing_dir = write_files(tmp_path / "landing", drop_files)

    def run_cli(*args: str, status: int = 0) -> str:
        assert (
            main(
                [
                    "--root",
                    str(tmp_path / "warehouse"),
                    "--namespace",
                    "cli_test",
                    *args,
                ]
            )
            == status
        )
        return "".join(capsys.readouterr())

    max_revenue_sql = (
        "SELECT max(total_supplier_revenue) FROM cli_test.top_selling_suppliers"
    )
    assert "8 tables" in run_cli(
        "run",
        landing_dir,
        "--drop",
        "2025-01-15",
        "--tags",
        "offline",
        "--flow-id",
        "a",
    )
    assert "unit_cost: decimal(18,4)" in run_cli("schema", "product_data")
    assert "Desk Lamp" in run_cli(
        "query", "SELECT * FROM product_data_enriched WHERE category_name == 'Retail'"
    )

    run_cli("run", landing_dir, "--drop", "2025-01-22", "--tags", "none")
    assert "40.00" in run_cli("query", max_revenue_sql)
    assert "unique" in run_cli(
        "run",
        landing_dir,
        "--drop",
        "2025-01-29",
        "--tags",
        "none",
        "--flow-id",
        "c",
        status=1,
    )
    run_cli("build", "--run", "c-import", "--tags", "none", "--preview")
    assert "140.00" in run_cli(
        "query", "TABLE top_selling_suppliers", "--run", "c-import"
    )
    assert "unique" in run_cli("build", "--run", "c-import", "--tags", "none", status=1)
    assert "unpublished\tc-import" in run_cli("history")
    assert "2025-01-29" in run_cli("tables", "--run", "c-import")

    run_cli("rollback", "a-insights")
    assert "130.00" in run_cli("query", max_revenue_sql)
    assert "never published" in run_cli("rollback", "c-import", status=1)


def test_missing_chat_url_does_not_fall_back_to_offline_tagging(spark, tmp_path):
    with pytest.raises(SystemExit, match="spark.tallydock.chat.url"):
        main(["--root", str(tmp_path), "build"])
