"""Test jobs on a small synthetic retail chain against hand-calculated results.

3 March 2024 is the Sunday of fiscal week 5, and 5 May starts the second quarter.
"""

from datetime import date
from decimal import Decimal

import pytest

from tests.messy import to_csv_line
from tests.support import run_jobs_concurrently, write_raw
from tillbook.catalog import discover_all_jobs

MARCH_3, MARCH_10, MARCH_24 = (date(2024, 3, day) for day in (3, 10, 24))


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


ORDER_LINES = rows(
    "po_line_id purchase_order_id supplier_id product_id order_date ordered_units unit_cost "
    "order_status store_id",
    ("N1", "O1", "V1", "P1", "2024-02-20", 6, 2, "Delivered", "S1"),
    ("N2", "O1", "V2", "P1", "2024-02-24", 6, 2, "Delivered", "S1"),
    ("N3", "O2", "V2", "P2", "2024-11-05", 0, 10, "Delivered", "S1"),
    ("N4", "O3", "V1", "P2", "2024-12-01", 10, 10, "Cancelled", None),
)

INPUT_TABLES = {
    "dim_store": rows(
        "store_id store_name region store_format risk_profile",
        ("S1", "One", "West", "Standard", "High"),
    ),
    "dim_product": rows(
        "product_id category unit_price shrink_risk_level",
        ("P1", "Beauty", 25, "High"),
        ("P2", "Hardlines", None, "high"),
    ),
    "dim_supplier": rows(
        "supplier_id supplier_name supplier_region average_lead_time_days reliability_score "
        "delay_risk_level",
        ("V1", "Far", "Asia-Pacific", 10, "77.99", "High"),
        ("V2", "Near", "Domestic", 3, 92, "Medium"),
    ),
    "fact_sales": rows(
        "sales_id transaction_id date_id store_id product_id quantity_sold unit_price discount_pct "
        "final_sale_price gross_revenue net_sales_revenue unit_cost gross_margin",
        ("L1", "T1", 20240304, "S1", "P1", 6, 10, "0.1", 9, 60, 54, 5, 24),
        ("L2", "T1", 20240304, "S1", "P1", 2, "0.05", "0.5", "0.02", "0.1", 6, None, 6),
        ("L3", "T1", 20240520, "S1", "P1", 3, 10, 0, 10, 30, 40, 10, None),
        ("L4", None, 20240304, "S1", "P2", 0, 10, 0, 10, 0, 0, 5, 0),
        ("L5", "T2", 20240304, "S1", None, 1, None, None, None, None, 7, None, None),
    ),
    "fact_return": rows(
        "return_id sales_id date_id store_id product_id returned_units refund_amount "
        "return_condition",
        ("R1", "L1", 20240305, "S1", "P1", 1, 9, "Damaged"),
        ("R2", "L4", 20240305, "S1", "P2", 1, 0, "damaged"),
        ("R3", None, 20240305, "S1", None, 1, 5, None),
    ),
    "fact_shrink_event": rows(
        "shrink_event_id date_id store_id product_id shrink_reason shrink_units "
        "estimated_shrink_value investigation_flag",
        ("E1", 20240304, "S1", "P1", "Theft", 2, 100, True),
        ("E2", 20300101, "S9", "P1", "THEFT", 0, None, None),
    ),
    "fact_purchase_order": ORDER_LINES,
    "fact_shipment": rows(
        "shipment_id purchase_order_id supplier_id product_id store_id shipped_date "
        "expected_delivery_date delivered_date shipped_units delivered_units delayed_flag "
        "delay_days",
        (
            "H1",
            "O1",
            "V1",
            "P1",
            "S1",
            "2024-02-22",
            "2024-03-01",
            "2024-03-04",
            10,
            9,
            True,
            2,
        ),
        (
            "H2",
            "O9",
            "V1",
            "P1",
            "S1",
            "2024-03-01",
            "2024-03-09",
            "2024-03-06",
            1,
            1,
            False,
            None,
        ),
        ("H3", "O3", "V2", "P2", "S1", None, None, None, 4, 5, True, 0),
    ),
    "fact_inventory_snapshot": rows(
        "inventory_snapshot_id date_id store_id product_id beginning_inventory_units "
        "received_units returned_units sold_units shrink_units ending_inventory_units "
        "stockout_flag overstock_flag inventory_value",
        ("I1", 20240303, "S1", "P1", 10, 0, 0, 0, 0, 10, True, False, -1),
        ("I2", 20240304, "S1", "P1", 10, 10, 1, 8, 0, 12, False, True, 21),
        ("I3", 20240310, "S1", "P1", 10, 0, 0, 4, 1, 5, True, False, 20),
        ("I4", 20240324, "S1", "P1", 0, 0, 0, 0, 0, 6, False, False, 30),
    ),
    "landing_csv": rows(
        "record_id table_name line",
        *(
            (
                record_id,
                "fact_purchase_order",
                to_csv_line("fact_purchase_order", order_line),
            )
            for record_id, order_line in {
                2: {"po_line_id": "N1", "order_status": "Open"},
                1: {"po_line_id": "N1", "order_status": "Cancelled"},
                3: ORDER_LINES[1],
                4: {"po_line_id": "N5"},
            }.items()
        ),
    ),
}

# Job name -> all expected rows for the selected columns. Data quality jobs list failed checks only.
EXPECTED = {
    "mart_store_category_profitability": rows(
        "category region transactions units_sold net_sales_revenue gross_margin_rate markdown_loss "
        "refund_amount shrink_value return_adjusted_revenue shrink_adjusted_margin margin_at_risk",
        ("Beauty", "West", 1, 11, 100, 0.3, 6.06, 9, 100, 91, -70, 115.06),
        ("Hardlines", "West", 0, 0, 0, None, 0, 0, 0, 0, 0, 0),
        (None, "West", 1, 1, 7, None, None, 0, 0, 7, None, 0),
    ),
    "mart_return_shrink_leakage": rows(
        "fiscal_quarter category return_lines damaged_unsellable_refund_amount unit_return_rate "
        "theft_related_shrink_value investigation_events return_shrink_leakage_value",
        (1, "Beauty", 1, 9, 1 / 8, 100, 1, 109),
        (2, "Beauty", 0, 0, 0, 0, 0, 0),
        (1, "Hardlines", 1, 0, None, 0, 0, 0),
        (1, None, 0, 0, 0, 0, 0, 0),
    ),
    "mart_fulfillment_reliability": rows(
        "fiscal_week supplier_reliability_band shipment_count ordered_units delivered_units "
        "short_shipments on_time_delivery_rate avg_delay_days avg_actual_lead_time_days "
        "avg_actual_transit_days",
        (5, "Unstable", 3, 12, 19, 2, 1 / 3, 2, (13 + 9) / 2, (11 + 11 + 5) / 3),
    ),
    "returns_enriched": rows(
        "return_id transaction_id price_band return_loss_flag original_quantity_sold "
        "refund_to_sale_ratio",
        ("R1", "T1", "Mid Price", True, 6, 1 / 6),
        ("R2", None, "Low Price", False, 0, None),
        ("R3", None, None, False, None, None),
    ),
    "shrink_enriched": rows(
        "shrink_event_id fiscal_week store_risk_profile theft_related_flag shrink_value_band",
        ("E1", 5, "High", True, "Medium Value Event"),
        ("E2", None, None, False, "Low Value Event"),
    ),
    "purchase_order_upsert": rows(
        "po_line_id ordered_units order_status previous_status source_record_id change",
        ("N1", None, "Open", "Delivered", 2, "updated"),
        ("N2", 6, "Delivered", "Delivered", 3, "unchanged"),
        ("N3", 0, "Delivered", "Delivered", None, "unchanged"),
        ("N4", 10, "Cancelled", "Cancelled", None, "unchanged"),
        ("N5", None, None, None, 4, "inserted"),
    ),
    "enriched_tests": rows(
        "model column_name test failures",
        ("sales_enriched", "product_id", "not_null", 1),
        ("sales_enriched", "category", "not_null", 1),
        ("sales_enriched", "gross_margin", "not_null", 2),
        ("returns_enriched", "product_id", "not_null", 1),
        ("returns_enriched", "sales_id", "not_null", 1),
        ("shrink_enriched", "fiscal_year", "not_null", 1),
        ("shrink_enriched", "estimated_shrink_value", "not_null", 1),
        ("fulfillment_enriched", "shipment_id", "unique", 1),
        ("fulfillment_enriched", "delay_days", "not_null", 1),
    ),
    "mart_tests": rows(
        "mart column_name failures",
        ("mart_executive_kpis", "gross_margin", 1),
        ("mart_executive_kpis", "gross_margin_rate", 1),
        ("mart_executive_kpis", "shrink_adjusted_margin", 1),
        ("mart_return_shrink_leakage", "category", 1),
        ("mart_return_shrink_leakage", "gross_margin", 2),
        ("mart_store_category_profitability", "category", 1),
        ("mart_store_category_profitability", "gross_margin", 1),
        ("mart_store_category_profitability", "gross_margin_rate", 2),
    ),
    "store_integrity_violations": rows(
        "record_id rule",
        *(("R2", rule) for rule in ("exceeds_sold_units", "non_positive_refund")),
        ("R3", "no_sale"),
        *(
            ("E2", r)
            for r in ("non_positive_units", "no_sales_activity", "no_date", "no_store")
        ),
        ("I1", "negative_inventory_value"),
    ),
    "supply_integrity_violations": rows(
        "record_id rule",
        ("N3", "non_positive_ordered_units"),
        ("N4", "no_store"),
        ("H1", "shipped_before_order_date"),
        ("H2", "no_order"),
        ("H3", "order_not_delivered"),
        ("H3", "delivered_units_exceed_shipped_units"),
        ("H3", "delayed_flag_without_delay_days"),
    ),
    "sales_pricing_audit": rows(
        "sales_id column_name expected_value difference",
        ("L2", "final_sale_price", 0.03, -0.01),
        ("L2", "net_sales_revenue", 0.06, 5.94),
        ("L3", "net_sales_revenue", 30, 10),
        ("L3", "gross_margin", 0, None),
    ),
    "supplier_delay_audit": rows(
        "supplier_id level_from_score level_agrees shipments late_shipments avg_derived_delay_days "
        "wrong_delay_days wrong_flags",
        ("V1", "High", True, 2, 1, 1.5, 2, 0),
        ("V2", "Low", False, 0, 0, None, 0, 0),
    ),
    "inventory_continuity_audit": rows(
        "inventory_snapshot_id finding week_start difference",
        ("I1", "superseded", MARCH_3, None),
        ("I2", "balance_break", MARCH_3, -1),
        ("I3", "opening_break", MARCH_10, -2),
        ("I4", "missing_weeks", MARCH_24, 1),
        ("I4", "balance_break", MARCH_24, 6),
    ),
    "inventory_movement_mismatches": rows(
        "product_id week_start movement difference has_snapshot",
        ("P1", MARCH_3, "shrink", 2, True),
        ("P1", MARCH_10, "sold", -4, True),
        ("P1", MARCH_10, "shrink", -1, True),
        ("P1", date(2024, 5, 19), "sold", 3, False),
        ("P2", MARCH_3, "returned", 1, False),
    ),
    "inventory_cover_metrics": rows(
        "weeks available_units closing_units shrink_rate_units sell_through_rate weeks_of_supply",
        (3, 41, 6, 1 / 41, 12 / 18, 1.5),
    ),
    "supplier_fill_rate": rows(
        "supplier_id category positions short_positions delivered_units supplier_fill_rate",
        ("V1", "Beauty", 1, 1, 9, 0.75),
        ("V2", "Hardlines", 1, 0, 0, None),
    ),
    "primary_supplier": rows(
        "product_id supplier_id ordered_units unit_share supplier_count",
        ("P1", "V1", 6, 0.5, 2),
        ("P2", None, None, None, 0),
    ),
    "replenishment_orders": rows(
        "week_of_year supplier_id order_date expected_delivery_date ordered_units is_open",
        (21, "V1", date(2024, 5, 17), date(2024, 5, 27), 12, False),
    ),
    "expected_shrink": rows(
        "date_id product_id sold_units shrink_probability shrink_events",
        (20240304, "P1", 8, 0.03 * 2 * 1.45 * 1.3, 1),
        (20240304, "P2", 0, 0.01 * 2 * 1.4, 0),
        (20240520, "P1", 3, 0.03 * 2 * 1.45, 0),
    ),
    "expected_delays": rows(
        "po_line_id delay_probability exposed_cost",
        ("N1", 0.28 + 0.07 + 0.05, 4.8),
        ("N2", 0.16 - 0.04, 1.44),
        ("N3", 0.16 + 0.03 + 0.06 - 0.04, 0),
        ("N4", 0.45, 45),
    ),
    "yearly_executive_trend": rows(
        "fiscal_year sum_of_quarterly_transactions gross_margin_rate refund_amount margin_at_risk",
        (2024, 3, 30 / 107, 14, 120.06),
    ),
    "category_leakage_ranking": rows(
        "category leakage_rate leakage_rank",
        ("Beauty", 1.09, 1),
        (None, 0, 2),
        ("Hardlines", None, None),
    ),
    "delay_risk_validation": rows(
        "delay_risk_level shipment_count weighted_delay_rate order_holds",
        ("High", 3, 2 / 3, False),
    ),
    "inventory_risk_by_category": rows(
        "category snapshot_count stockout_rate overstock_rate", ("Beauty", 4, 0.5, 0.25)
    ),
    "inventory_features": rows(
        "inventory_stockout_rate inventory_overstock_rate inventory_sell_through_rate "
        "avg_weeks_of_supply avg_inventory_value",
        (0.5, 0.25, (0 + 0.8 + 0.4) / 3, (1.5 + 1.25) / 2, 17.5),
    ),
    "supply_features": rows(
        "fulfillment_shipment_count fulfillment_avg_lead_time_days supplier_count "
        "supplier_short_shipment_rate supplier_reliability_score",
        (3, 11, 1, 2 / 3, 77.99),
    ),
    "cost_and_discount_report": rows(
        "category incomplete_lines gross_sales_amount discount_amount discount_rate "
        "cost_of_goods_sold gross_margin_amount margin_difference",
        ("Beauty", 2, 90.1, 6.05, 6.05 / 90.1, 60, 24.05, 5.95),
        ("Hardlines", 0, 0, 0, None, 0, 0, 0),
        (None, 1, 0, 0, None, 0, 0, 0),
    ),
    "top_margin_risk_products": rows(
        "product_id risk_rank margin_at_risk category_share",
        ("P1", 1, 115.06, 1),
        ("P2", 1, 0, None),
    ),
    "supplier_margin_exposure": rows(
        "supplier_id category delayed sales_lines margin_at_risk margin_risk_rate",
        ("V1", "Beauty", True, 2, 115.06, 115.06 / 60),
        ("V1", "Beauty", False, 1, 0, 0),
        (None, "Hardlines", None, 1, 0, None),
        (None, None, None, 1, 5, 5 / 7),
    ),
}


def normalise_rows(records: list[dict], columns: list[str]) -> list[list]:
    def normalise_value(value):
        return round(float(value), 9) if type(value) in (int, float, Decimal) else value

    return sorted(
        ([normalise_value(row[name]) for name in columns] for row in records), key=str
    )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    raw_path = write_raw(tmp_path_factory.mktemp("chain"), **INPUT_TABLES)
    return run_jobs_concurrently(
        spark, {name: discover_all_jobs()[name] for name in EXPECTED}, raw_path
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_calculated_results(results, name):
    actual = [
        row for row in results[name].result().to_pylist() if not row.get("passed")
    ]
    columns = list(EXPECTED[name][0])
    assert normalise_rows(actual, columns) == normalise_rows(EXPECTED[name], columns)
