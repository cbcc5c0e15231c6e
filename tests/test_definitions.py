"""Test that every job with a SQL definition returns the same result as that definition."""

import pytest

from tests.support import assert_matches_definition, run_jobs_concurrently, write_raw
from tillbook.catalog import discover_all_jobs
from tillbook.definitions import list_definition_names

JOBS_WITH_SQL_DEFINITIONS = {
    name: job
    for name, job in discover_all_jobs().items()
    if name in list_definition_names()
}


@pytest.fixture(scope="module")
def on_shared_tables(spark, small_data):
    return run_jobs_concurrently(spark, JOBS_WITH_SQL_DEFINITIONS, small_data)


@pytest.fixture(scope="module")
def on_messy_tables(spark, messy_data):
    return run_jobs_concurrently(spark, JOBS_WITH_SQL_DEFINITIONS, messy_data)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITIONS)
def test_job_matches_sql_definition(name, on_shared_tables, small_data):
    assert_matches_definition(on_shared_tables[name].result(), name, small_data)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITIONS)
def test_job_matches_sql_definition_on_messy_data(name, on_messy_tables, messy_data):
    assert_matches_definition(on_messy_tables[name].result(), name, messy_data)


def test_aggregates_and_checks_match_sql_definitions_on_empty_tables(spark, tmp_path):
    job_names = """
        source_tests relationship_tests mart_rate_checks cross_fact_reconciliation calendar_build
        overall_return_rates shipment_distributions risk_baseline_evaluation scenario_lever_ranges
        sales_upsert incremental_profitability_refresh stream_landing_sales demand_index
    """.split()
    empty_data_dir = write_raw(tmp_path)
    futures = run_jobs_concurrently(
        spark,
        {name: JOBS_WITH_SQL_DEFINITIONS[name] for name in job_names},
        empty_data_dir,
    )
    for name, future in futures.items():
        assert_matches_definition(future.result(), name, empty_data_dir)
