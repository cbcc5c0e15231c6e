"""Tests for stock levels and balances against exact arithmetic and a Python reference loop."""

import math
import random
from datetime import date, timedelta
from fractions import Fraction

from tests.support import make_calendar_rows, index_by_key, collect_records, write_raw
from tillbook.inventory import jobs
from tillbook.inventory.policy import DEFAULT_POLICY, POLICIES

FIRST_SUNDAY = date(2023, 1, 29)
STORE_PRODUCT = {"store_id": "S1", "product_id": "P1"}


def make_date_id(week: int, weekday: int = 0) -> int:
    return int((FIRST_SUNDAY + timedelta(7 * week + weekday)).strftime("%Y%m%d"))


def test_stock_levels_round_up_from_exact_values(spark, tmp_path):
    histories = [[10], [50], [20, 0, 0], [1, 0, 0, 0, 0], [-9, None], [7, 8, 5]]
    products = {
        f"{category}-{n}": (category, history)
        for category in ("Beauty", "Food & Beverage", None)
        for n, history in enumerate(histories)
    }
    data_dir = write_raw(
        tmp_path,
        dim_store=[{"store_id": "S1"}],
        dim_product=[
            {"product_id": p, "category": category}
            for p, (category, _) in products.items()
        ],
        fact_sales=[
            {
                "store_id": "S1",
                "product_id": product,
                "date_id": make_date_id(week),
                "quantity_sold": units,
            }
            for product, (_, history) in products.items()
            for week, units in enumerate(history)
        ],
    )

    levels = index_by_key(jobs.stock_policy_levels(spark, data_dir), "product_id")

    assert levels["Beauty-1"]["safety_stock_units"] == 55
    for product, (category, history) in products.items():
        policy = [
            Fraction(str(value)) for value in POLICIES.get(category, DEFAULT_POLICY)
        ]
        weekly_demand = Fraction(sum(units or 0 for units in history), len(history))
        planned_demand = max(weekly_demand, Fraction(1, 4))
        safety_stock = max(math.ceil(planned_demand * policy[0]), 1)
        row = levels[product]
        assert row["safety_stock_units"] == safety_stock
        assert row["overstock_threshold"] == max(
            math.ceil(planned_demand * policy[1]), policy[2]
        )
        assert row["opening_units"] == max(
            math.ceil(weekly_demand * policy[3] + 7), safety_stock + 2
        )


def test_roll_forward_matches_reference_for_every_week(spark, tmp_path):
    rng, weeks = random.Random(4), 12
    products = [f"P{n}" for n in range(40)]

    def generate_units() -> dict:
        return {
            (p, w): rng.randint(-5, 40)
            for p in products
            for w in rng.sample(range(weeks), 3)
        }

    def make_fact_rows(units: dict, column: str) -> list[dict]:
        return [
            {
                "store_id": "S1",
                "product_id": product,
                "date_id": make_date_id(week, 4),
                column: n,
            }
            for (product, week), n in units.items()
        ]

    sales = generate_units()
    returns = generate_units()
    shrink = generate_units()
    data_dir = write_raw(
        tmp_path,
        dim_calendar=make_calendar_rows(
            FIRST_SUNDAY + timedelta(2), FIRST_SUNDAY + timedelta(7 * weeks - 1)
        ),
        dim_store=[{"store_id": "S1"}],
        dim_product=[{"product_id": product, "unit_cost": 2} for product in products],
        fact_sales=make_fact_rows(sales, "quantity_sold"),
        fact_return=make_fact_rows(returns, "returned_units"),
        fact_shrink_event=make_fact_rows(shrink, "shrink_units"),
    )

    levels = index_by_key(jobs.stock_policy_levels(spark, data_dir), "product_id")
    snapshots = index_by_key(
        jobs.inventory_snapshot_build(spark, data_dir), "product_id", "date_id"
    )

    assert len(snapshots) == len(products) * weeks
    shortfall_count = 0
    for product in products:
        stock = levels[product]["opening_units"]
        for week in range(weeks):
            snapshot = snapshots[product, make_date_id(week, 0 if week else 2)]
            assert snapshot["beginning_inventory_units"] == stock
            key = (product, week)
            stock += returns.get(key, 0) - sales.get(key, 0) - shrink.get(key, 0)
            shortfall_count += stock < 0
            stock = max(stock, 0)
            assert snapshot["ending_inventory_units"] == stock
            assert snapshot["inventory_value"] == 2 * stock
    assert shortfall_count > 10


def test_stockout_episodes_split_at_gaps_and_count_overlapping_late_shipments(
    spark, tmp_path
):
    stockout_by_week = {0: True, 1: True, 3: True, 4: None, 5: True}
    recount = {
        **STORE_PRODUCT,
        "date_id": make_date_id(5, 1),
        "stockout_flag": False,
        "created_at": "2025-01-01",
    }
    deliveries = [
        ("2023-02-11", "2023-02-19"),
        ("2023-02-12", "2023-02-18"),
        ("2023-02-01", "2023-02-01"),
    ]
    data_dir = write_raw(
        tmp_path,
        fact_inventory_snapshot=[
            recount,
            *(
                {**STORE_PRODUCT, "date_id": make_date_id(w), "stockout_flag": flag}
                for w, flag in stockout_by_week.items()
            ),
        ],
        fact_shipment=[
            {
                **STORE_PRODUCT,
                "expected_delivery_date": due_date,
                "delivered_date": delivered_date,
            }
            for due_date, delivered_date in deliveries
        ],
    )
    episodes = collect_records(
        jobs.stockout_episodes(spark, data_dir).sort("start_date")
    )
    assert [
        (row["start_date"], row["weeks"], row["late_shipments"]) for row in episodes
    ] == [
        (date(2023, 1, 29), 2, 1),
        (date(2023, 2, 19), 1, 1),
    ]
