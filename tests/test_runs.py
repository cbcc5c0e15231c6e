"""Test the warehouse build and full refresh, including failure handling and recovery."""

import inspect
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
    index_by_key,
    read_raw,
    collect_records,
    run_jobs_concurrently,
    write_raw,
)
from tillbook.catalog import discover_all_jobs
from tillbook.definitions import list_definition_names
from tillbook.errors import BuildError, MissingInputError
from tillbook.plans.build import build_warehouse
from tillbook.plans.jobs import warehouse_build
from tillbook.plans.run_log import RunLog
from tillbook.quality.jobs import mart_row_count_checks
from tillbook.sources.schemas import RAW_TABLES
from tillbook.sources.stored import Store
from tillbook.warehouse.models import ENRICHED_TABLES, MARTS, Warehouse
from tillbook.warehouse.storage import get_model_table


@pytest.fixture(scope="module")
def built(spark, messy_data):
    store = Store(spark)
    warehouse_build(spark, messy_data, store.path)
    return store


@pytest.mark.parametrize("model", ENRICHED_TABLES + MARTS)
def test_built_tables_match_sql_definitions(built, messy_data, model):
    assert_matches_definition(get_model_table(built, model).read(), model, messy_data)


def test_jobs_run_from_stored_models_without_raw_tables(spark, built, messy_data):
    jobs = {
        name: partial(job, refresh_dir=built.path)
        for name, job in discover_all_jobs().items()
        if name in list_definition_names()
        and "refresh_dir" in inspect.signature(job).parameters
    }
    for name, future in run_jobs_concurrently(
        spark, jobs, built.join("nowhere")
    ).items():
        assert_matches_definition(future.result(), name, messy_data)
    assert len(jobs) > 10 and not built.tables("risk/features")


def test_mart_keys_are_validated_against_fact_tables(spark, built, messy_data):
    corrupt_store = Store(spark)
    mart = "mart_store_category_profitability"
    marts = {name: get_model_table(built, name).read() for name in MARTS}
    rows = marts[mart].toArrow()
    corrupt_df = spark.createDataFrame(
        rows.take([1, *range(1, len(rows))]), marts[mart].schema
    )
    extra_df = (
        marts["mart_executive_kpis"].limit(1).withColumn("fiscal_year", lit(1999))
    )
    marts |= {
        mart: corrupt_df,
        "mart_executive_kpis": marts["mart_executive_kpis"].union(extra_df),
    }
    corrupt_store.replace_all("marts", **marts)

    checks = index_by_key(
        mart_row_count_checks(spark, messy_data, corrupt_store.path), "mart"
    )

    expected_failures = {
        mart: (1, 0, 1, False),
        "mart_executive_kpis": (0, 1, 0, False),
    }
    assert checks.keys() == set(MARTS)
    for name, check in checks.items():
        row_count = len(run_sql_definition(name, messy_data))
        expected = expected_failures.get(name, (0, 0, 0, True))
        assert tuple(check.values()) == (
            name,
            row_count + expected[1],
            row_count,
            *expected,
        )


def test_staging_models_are_registered_as_views(spark, built, messy_data):
    views = [
        table.name
        for table in spark.catalog.listTables()
        if table.name.startswith("stg_")
    ]
    assert len(views) == 11
    for view in views:
        name = (
            "fiscal_calendar"
            if view == "stg_calendar"
            else view.replace("stg_", "staged_")
        )
        assert_matches_definition(spark.table(view), name, messy_data)


def test_model_failure_preserves_table_and_skips_downstream_models(
    spark, built, messy_data
):
    def list_model_files() -> dict:
        return {
            m: sorted(get_model_table(built, m).read().inputFiles())
            for m in ENRICHED_TABLES + MARTS
        }

    before = list_model_files()
    warehouse = Warehouse(spark, messy_data)
    warehouse.inventory_enriched = warehouse.inventory_enriched.filter(
        "raise_error('lost disk') IS NULL"
    )

    with pytest.raises(
        BuildError, match="failed: inventory_enriched; skipped: mart_executive_kpis"
    ):
        build_warehouse(warehouse, built)

    unchanged = {
        model for model, files in list_model_files().items() if files == before[model]
    }
    assert unchanged == {
        "inventory_enriched",
        "mart_executive_kpis",
        "mart_inventory_health",
    }


def test_build_raises_on_missing_table_or_column(spark, messy_data, tmp_path):
    with pytest.raises(MissingInputError, match="raw table dim_calendar is missing"):
        warehouse_build(spark, str(tmp_path))
    stores = read_raw(messy_data, "dim_store").drop_columns("region")
    with pytest.raises(
        MissingInputError, match="dim_store lacks required columns: region"
    ):
        warehouse_build(spark, write_raw(tmp_path, dim_store=stores))


def test_refresh_logs_six_stages_with_their_row_counts(spark, refresh_dir, small_data):
    stages = collect_records(RunLog(Store(spark, refresh_dir)).read())
    raw_row_count = sum(read_raw(small_data, table).num_rows for table in RAW_TABLES)
    mart_row_count = sum(len(run_sql_definition(mart, small_data)) for mart in MARTS)
    case_count = len(run_sql_definition("risk_features", small_data))

    assert [(s["stage_number"], s["process_name"], s["row_count"]) for s in stages] == [
        (1, "load", raw_row_count),
        (2, "warehouse", mart_row_count),
        (3, "features", case_count),
        (4, "train", case_count),
        (5, "explain", case_count),
        (6, "publish", case_count),
    ]
    assert {stage["status"] for stage in stages} == {"completed"}
    timestamps = [
        stage[column] for stage in stages for column in ("started_at", "completed_at")
    ]
    assert timestamps == sorted(timestamps)


def test_resumed_refresh_reruns_only_the_interrupted_stage(refresh_dir):
    def count_writes(table: str) -> int:
        return len(list((Path(refresh_dir) / table).glob("write=*")))

    assert (
        count_writes("raw/fact_sales") == count_writes("risk/features/scoring_set") == 1
    )
    assert count_writes("risk/outputs/predictions") == 2


def test_refresh_stores_quality_reports_and_continues_on_failures(
    spark, refresh_dir, small_data
):
    store = Store(spark, refresh_dir)
    test_counts = {
        "source": 31,
        "staging": 102,
        "relationship": 20,
        "enriched": 46,
        "mart": 79,
    }
    for layer, expected_count in test_counts.items():
        results = collect_records(store.table(f"reports/{layer}_tests").read())
        assert len(results) == expected_count
        assert not all(result["passed"] for result in results)
    for report in ("mart_validation", "mart_rate_checks"):
        assert_matches_definition(
            store.table(f"reports/{report}").read(), report, small_data
        )

    labelled = [
        c
        for c in run_sql_definition("risk_features", small_data)
        if c["high_margin_risk_next_year"] is not None
    ]
    assert_same_rows(
        collect_records(store.table("risk/features/training_set").read()), labelled
    )
    shares = index_by_key(
        store.table("reports/risk_label_shares").read(), "high_margin_risk_next_year"
    )
    assert shares[0]["cases"] + shares[1]["cases"] == len(labelled)
    assert len(store.document("risk/model/columns").read()["numeric_columns"]) == 33


def test_run_resumes_only_if_previous_run_is_incomplete(spark):
    log, calls = RunLog(Store(spark)), []

    def run_stages(should_fail: bool, **options) -> list[str]:
        calls.clear()
        stages = {
            "first": lambda: calls.append("first") or 1,
            "second": lambda: 1 // (not should_fail),
        }
        log.run(stages, **options)
        return list(calls)

    with pytest.raises(ZeroDivisionError):
        run_stages(should_fail=True)
    assert [stage["status"] for stage in collect_records(log.read())] == [
        "completed",
        "failed",
    ]
    assert run_stages(should_fail=False) == []
    assert run_stages(should_fail=False) == ["first"]
    with pytest.raises(ZeroDivisionError):
        run_stages(should_fail=True)
    assert run_stages(should_fail=False, resume=False) == ["first"]
