"""Test supply jobs and business rules against hand-calculated results."""

from collections import Counter
from decimal import Decimal

import pytest

from tests.support import (
    assert_matches_definition,
    create_df,
    index_by_key,
    collect_records,
    write_raw,
)
from tillbook.catalog import discover_all_jobs
from tillbook.functions.expressions import literal
from tillbook.functions.text import currency, percent
from tillbook.rules import jobs as rules
from tillbook.rules.store_risk import reassign_profiles
from tillbook.sources.raw import RawLayer
from tillbook.sources.stored import Store
from tillbook.supply import jobs as supply
from tillbook.supply.replenishment import aggregate_weekly_demand


@pytest.mark.parametrize(
    "name",
    [
        "purchase_order_book",
        "refund_audit",
        "return_threshold_curve",
        "margin_risk_flags",
        "priority_ranking",
    ],
)
def test_ordered_jobs_match_definition_when_skewed_groups_are_split(
    spark, messy_data, slice_hot_groups, name
):
    assert_matches_definition(
        discover_all_jobs()[name](spark, messy_data), name, messy_data
    )


def test_deliveries_are_allocated_in_line_order_and_excess_is_ignored(spark, tmp_path):
    order, other_order = (
        {"purchase_order_id": o, "product_id": "P1"} for o in ("O1", "O2")
    )
    order_lines = {
        "A": (order, 5),
        "B": (order, -1),
        "C": (order, 4),
        "D": (order, 2),
        "E": (other_order, 1),
    }
    raw_path = write_raw(
        tmp_path,
        fact_purchase_order=[
            {**ids, "po_line_id": line_id, "ordered_units": units}
            for line_id, (ids, units) in order_lines.items()
        ],
        fact_shipment=[
            {**ids, "delivered_units": units}
            for ids, units in ((order, 4), (order, 3), (order, -9), (other_order, 50))
        ],
    )
    order_book = collect_records(
        supply.purchase_order_book(spark, raw_path).sort("po_line_id")
    )
    assert [line["received_units"] for line in order_book] == [5, 0, 2, 0, 1]
    assert [line["outstanding_units"] for line in order_book] == [0, 0, 2, 2, 0]


def test_iso_years_assign_late_december_demand_to_next_year(spark, tmp_path):
    sales = [
        {
            "store_id": "S1",
            "product_id": "P1",
            "date_id": date_id,
            "quantity_sold": units,
        }
        for date_id, units in ((20240102, 1), (20241231, 10), (20250102, 100))
    ]
    raw = RawLayer(spark, write_raw(tmp_path, fact_sales=sales))
    for iso_years, expected in (
        (False, {2024: 11, 2025: 100}),
        (True, {2024: 1, 2025: 110}),
    ):
        demand_df = aggregate_weekly_demand(
            raw["fact_sales"], raw["dim_calendar"], raw["dim_product"], iso_years
        )
        assert {
            row.year: row.weekly_units_sold for row in demand_df.collect()
        } == expected


def test_promotion_eligibility_handles_wildcards_and_open_ended_date_ranges(
    spark, tmp_path
):
    wildcards = {"category": "All Categories", "channel": "All Channels"}
    open_ended_dates = {"start_date": "1600-01-01", "end_date": "9999-12-31"}
    raw_path = write_raw(
        tmp_path,
        dim_promotion=[
            {"promotion_id": "A", **wildcards, **open_ended_dates},
            {"promotion_id": "C", **wildcards, **open_ended_dates, "discount_pct": 0.2},
            {"promotion_id": "B", **wildcards, **open_ended_dates, "discount_pct": 0.2},
            {
                "promotion_id": "D",
                **wildcards,
                "start_date": "2024-02-01",
                "end_date": "2024-01-01",
            },
        ],
        fact_sales=[
            {"sales_id": "plain", "date_id": 20240115},
            {
                "sales_id": "wild",
                "date_id": 20240115,
                "channel": "All Channels",
                "promotion_id": "A",
            },
            {"sales_id": "undated", "date_id": 20300101, "promotion_id": "A"},
        ],
    )
    actual = {
        row[0]: row[1:]
        for row in rules.promotion_eligibility(spark, raw_path).collect()
    }
    assert actual == {
        "plain": (3, "B", Decimal("0.2"), "missed"),
        "wild": (3, "B", Decimal("0.2"), "applied"),
        "undated": (0, None, None, "not_eligible"),
    }


@pytest.mark.parametrize(
    ("count", "high", "medium"),
    [(1, 1, 0), (5, 1, 2), (15, 2, 4), (25, 2, 8), (35, 4, 10)],
)
def test_risk_quotas_round_half_to_even(spark, count, high, medium):
    stores_df = spark.range(count).selectExpr(
        "string(id) AS store_id", "'Low' AS risk_profile"
    )
    profile_counts = Counter(
        row.risk_profile for row in reassign_profiles(stores_df).collect()
    )
    assert profile_counts == Counter(
        High=high, Medium=medium, Low=count - high - medium
    )


def test_risk_assignment_is_independent_of_row_and_id_order(spark, request):
    stores_df = spark.range(2000).selectExpr(
        "format_string('S%05d', id) AS store_id", "'' AS risk_profile"
    )
    baseline = index_by_key(reassign_profiles(stores_df), "store_id")
    request.getfixturevalue("slice_hot_groups")
    assert (
        index_by_key(reassign_profiles(stores_df.repartition(7)), "store_id")
        == baseline
    )
    high_in_first_half = sum(
        store_id < "S01000" and row["risk_profile"] == "High"
        for store_id, row in baseline.items()
    )
    assert 70 < high_in_first_half < 130


def test_risk_assignment_preserves_other_store_columns(spark, messy_data, tmp_path):
    rules.store_risk_quota(spark, messy_data, str(tmp_path))
    updated_by_id = index_by_key(
        Store(spark, tmp_path).table("planning/dim_store").read(), "store_id"
    )
    for store in collect_records(RawLayer(spark, messy_data)["dim_store"]):
        updated_store = updated_by_id[store["store_id"]]
        previous_profile = updated_store.pop("previous_risk_profile")
        assert updated_store | {"risk_profile": previous_profile} == store


def test_currency_and_percent_formatting(spark):
    df = create_df(
        spark, "x double", [(1_250_000.0,), (-3400.0,), (950.4,), (0.4129,), (None,)]
    )
    assert [
        tuple(row) for row in df.select(currency("x"), percent("x / 1")).collect()
    ] == [
        ("$1.3M", "125000000.0%"),
        ("$-3.4K", "-340000.0%"),
        ("$950", "95040.0%"),
        ("$0", "41.3%"),
        ("N/A", "N/A"),
    ]


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "a\\b",
        "${env:HOME}",
        "x\n--",
        "😀",
        "",
        0.1 + 0.2,
        -1e-300,
        Decimal("1.10"),
    ]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )
