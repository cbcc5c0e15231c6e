"""Tests for physical plan properties that determine whether a job scales to large tables."""

import re

import pytest

from tests.support import get_physical_plan
from tillbook.catalog import discover_all_jobs
from tillbook.reports.jobs import yearly_executive_trend
from tillbook.rules.jobs import promotion_eligibility
from tillbook.scenarios.jobs import scenario_scoring
from tillbook.warehouse import enriched
from tillbook.warehouse.jobs import sales_enriched
from tillbook.warehouse.models import ENRICHED_TABLES, MARTS, Warehouse

FORBIDDEN_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")


@pytest.mark.parametrize(
    "name",
    [
        "cross_fact_reconciliation",
        "demand_index",
        "promotion_eligibility",
        "promotion_performance",
        "stockout_episodes",
        "supplier_margin_exposure",
    ],
)
def test_grid_range_and_wildcard_joins_avoid_cartesian_products(spark, tiny_data, name):
    assert not FORBIDDEN_OPERATORS.search(
        get_physical_plan(discover_all_jobs()[name](spark, tiny_data))
    )


def test_no_model_forces_a_broadcast(spark, tiny_data, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for df in Warehouse(spark, tiny_data).models(ENRICHED_TABLES + MARTS).values():
        plan = get_physical_plan(df)
        assert "Broadcast" not in plan and not FORBIDDEN_OPERATORS.search(plan)


def test_profitability_scans_sales_once(spark, tiny_data, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        Warehouse(spark, tiny_data).mart_store_category_profitability
    )
    assert plan.count("fact_sales.parquet") == 1


def test_top_products_apply_window_group_limit_before_shuffle(spark, tiny_data):
    plan = get_physical_plan(
        discover_all_jobs()["top_margin_risk_products"](spark, tiny_data, top=3)
    )
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


def test_row_level_transforms_avoid_shuffle_with_small_dimensions(
    spark, small_data, refresh_dir
):
    sources = (
        "fact_sales",
        "dim_calendar",
        "dim_store",
        "dim_product",
        "dim_promotion",
    )
    for df in (
        enriched.sales(*map(Warehouse(spark, small_data).staged, sources)),
        promotion_eligibility(spark, small_data),
        scenario_scoring(spark, small_data, refresh_dir),
    ):
        assert not re.search(r"\bExchange\b", get_physical_plan(df))


def test_rollup_scans_only_required_facts_and_columns(spark, tiny_data):
    scans = " ".join(
        re.findall(
            r"FileScan parquet \[.*?\]",
            get_physical_plan(yearly_executive_trend(spark, tiny_data)),
        )
    )
    assert "refund_amount" in scans
    assert not re.search("stockout_flag|delivered_date|product_id|sales_id", scans)


def test_fiscal_year_filter_prunes_enriched_sales_partitions(spark, tiny_data):
    filtered_df = sales_enriched(spark, tiny_data).filter("fiscal_year = 2024")
    assert re.search(
        r"PartitionFilters: \[[^\]]*fiscal_year#\d+ = 2024",
        get_physical_plan(filtered_df),
    )
