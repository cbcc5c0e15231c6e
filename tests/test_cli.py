"""Tests for the CLI, run in the shared test SparkSession."""

import csv
from pathlib import Path

import pytest

from tillbook.catalog import discover_all_jobs
from tillbook.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    for name in discover_all_jobs():
        assert name in help_text and f"`{name}`" in readme


def test_exports_sorted_result_as_csv(tiny_data, tmp_path):
    export_dir = tmp_path / "years"
    options = [
        "--sort",
        "fiscal_year",
        "--descending",
        "--export",
        str(export_dir),
        "--format",
        "csv",
    ]
    assert main(["yearly_executive_trend", tiny_data, *options]) == 0
    files = sorted(export_dir.glob("*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [row["fiscal_year"] for row in rows][:3] == ["2025", "2024", "2023"]


def test_accepts_job_parameters_as_options(small_data, refresh_dir, capsys):
    options = [
        "--refresh-dir",
        refresh_dir,
        "--fiscal-year",
        "2025",
        "--band",
        "Critical",
    ]
    assert main(["risk_worklist", small_data, *options]) == 0
    stdout = capsys.readouterr().out
    assert "| Critical |" in stdout and "|2024" not in stdout


def test_sql_command_can_query_every_refresh_layer(refresh_dir, capsys):
    views = ["fact_sales", "stg_sales", "sales_enriched", "mart_executive_kpis"]
    views += ["risk_predictions", "report_mart_tests"]
    non_empty_condition = " AND ".join(
        f"(SELECT count(*) FROM {view}) > 0" for view in views
    )
    assert (
        main(["sql", refresh_dir, f"SELECT {non_empty_condition} AS all_filled"]) == 0
    )
    assert "true" in capsys.readouterr().out


def test_reports_missing_input_without_traceback(tmp_path, capsys):
    assert main(["fiscal_calendar", str(tmp_path)]) == 1
    assert "raw table dim_calendar is missing" in capsys.readouterr().err
