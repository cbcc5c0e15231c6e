"""Test warehouse models against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import (
    Stopped,
    append_parquet_file,
    make_arrow_table,
    assert_matches_definition,
    assert_same_rows,
    make_calendar_rows,
    run_sql_definition,
    index_by_key,
    collect_records,
    stop_after_commit,
    write_raw,
)
from tillbook.ingest.loading import load_tables
from tillbook.sources.stored import Store
from tillbook.warehouse import jobs
from tillbook.warehouse.incremental import IncrementalProfitability
from tillbook.warehouse.models import Warehouse

BEAUTY_PRODUCTS = [{"product_id": "P1", "category": "Beauty"}]
STORE_PRODUCT = {"store_id": "S1", "product_id": "P1"}


def test_fiscal_periods_at_year_boundaries(spark, tmp_path):
    raw_path = write_raw(
        tmp_path, dim_calendar=make_calendar_rows(date(2023, 1, 1), date(2026, 3, 1))
    )
    days = index_by_key(jobs.fiscal_calendar(spark, raw_path), "date_id")
    expected = {
        20230128: (None, None, None),
        20230129: (2023, 1, 1),
        20230429: (2023, 13, 1),
        20230430: (2023, 14, 2),
        20240203: (2023, 53, 4),
        20240204: (2024, 1, 1),
        20260131: (2025, 52, 4),
        20260201: (None, None, None),
    }
    period_cols = ("fiscal_year", "fiscal_week", "fiscal_quarter")
    assert {
        day: tuple(days[day][name] for name in period_cols) for day in expected
    } == expected


def test_generated_calendar_has_only_complete_52_or_53_week_years(spark, tmp_path):
    order = {"order_date": "1995-01-29", "expected_delivery_date": "2041-02-02"}
    raw_path = write_raw(tmp_path, fact_purchase_order=[order])
    calendar_df = jobs.calendar_build(spark, raw_path)
    days_per_year = {
        year: days
        for year, days in calendar_df.groupBy("fiscal_year").count().collect()
    }
    assert sorted(days_per_year) == list(range(1995, 2041))
    assert set(days_per_year.values()) == {364, 371}
    assert [year for year in range(1995, 2025) if days_per_year[year] == 371] == [
        *(1995, 2000, 2006, 2012, 2017, 2023)
    ]


BAND_BOUNDARY_CASES = {
    ("dim_store", "store_size_sqft", "store_size_band"): {
        170000: "Large",
        169999: "Standard",
        90000: "Standard",
        89999: "Small",
        None: "Small",
    },
    ("dim_product", "unit_price", "price_band"): {
        100: "High Price",
        99.99: "Mid Price",
        25: "Mid Price",
        24.99: "Low Price",
        None: "Low Price",
    },
    ("dim_supplier", "reliability_score", "supplier_reliability_band"): {
        90: "Reliable",
        80: "Moderate",
        79.99: "Unstable",
        None: "Unstable",
    },
    ("dim_promotion", "discount_pct", "discount_band"): {
        0.3: "Deep Discount",
        0.15: "Moderate Discount",
        0.0001: "Light Discount",
        0: "No Discount",
        None: "No Discount",
    },
}


@pytest.mark.parametrize(("table", "measure", "band"), BAND_BOUNDARY_CASES)
def test_band_assignment_at_boundaries(spark, tmp_path, table, measure, band):
    expected = BAND_BOUNDARY_CASES[table, measure, band]
    raw_path = write_raw(tmp_path, **{table: [{measure: value} for value in expected]})
    staged_df = Warehouse(spark, raw_path).staged(table)
    assert [row[band] for row in staged_df.sort(staged_df.columns[0]).collect()] == [
        *expected.values()
    ]


def test_marts_keep_only_sales_keys_and_fill_missing_facts(spark, tmp_path):
    sale = {
        "quantity_sold": 2,
        "unit_price": 10,
        "final_sale_price": 8,
        "net_sales_revenue": 16,
    }
    raw_path = write_raw(
        tmp_path,
        dim_product=BEAUTY_PRODUCTS,
        fact_sales=[
            {**STORE_PRODUCT, **sale, "date_id": 20230301},
            {**STORE_PRODUCT, "date_id": 19990101},
        ],
        fact_return=[
            {**STORE_PRODUCT, "date_id": 20230302, "refund_amount": 8},
            {**STORE_PRODUCT, "date_id": 19990101, "refund_amount": 100},
        ],
        fact_shrink_event=[
            {**STORE_PRODUCT, "date_id": 20240301, "estimated_shrink_value": 50}
        ],
    )

    kpis_by_year = index_by_key(
        jobs.mart_executive_kpis(spark, raw_path), "fiscal_year"
    )

    assert set(kpis_by_year) == {2023, None}
    dated = kpis_by_year[2023]
    undated = kpis_by_year[None]
    assert (dated["margin_at_risk"], dated["return_adjusted_revenue"]) == (12, 8)
    assert (dated["inventory_snapshots"], dated["stockout_snapshot_rate"]) == (0, None)
    assert (undated["net_sales_revenue"], undated["refund_amount"]) == (None, 0)


def test_shipment_is_counted_once_per_order_line(spark, tmp_path):
    shipment = {"purchase_order_id": "O1", "supplier_id": "V1", "delivered_units": 5}
    raw_path = write_raw(
        tmp_path,
        fact_purchase_order=[
            {"purchase_order_id": "O1", "order_date": "2023-03-01", "ordered_units": 3},
            {"purchase_order_id": "O1", "order_date": "2023-03-05", "ordered_units": 4},
            {"purchase_order_id": "O1"},
        ],
        fact_shipment=[
            {**shipment, "delivered_date": "2023-03-11"},
            {**shipment, "delivered_date": "2026-02-01"},
            {
                **shipment,
                "delivered_date": "2023-03-11",
                "purchase_order_id": None,
                "delayed_flag": True,
            },
        ],
    )

    (scorecard,) = collect_records(jobs.mart_supplier_performance(spark, raw_path))

    assert jobs.fulfillment_enriched(spark, raw_path).count() == 7
    assert (scorecard["shipment_count"], scorecard["delivered_units"]) == (4, 20)
    assert (scorecard["ordered_units"], scorecard["avg_actual_lead_time_days"]) == (
        7,
        8.0,
    )
    assert scorecard["supplier_performance_status"] == "High Delay Concern"


def test_incremental_mart_matches_full_refresh_after_each_load_and_restart(
    spark, tmp_path
):
    sale = {
        **STORE_PRODUCT,
        "date_id": 20231230,
        "transaction_id": "T1",
        "net_sales_revenue": 10,
    }
    early_return = {
        **STORE_PRODUCT,
        "date_id": 20231230,
        "refund_amount": 3,
        "created_at": "2023-12-31",
    }
    raw_path = write_raw(
        tmp_path / "raw", dim_product=BEAUTY_PRODUCTS, fact_return=[early_return]
    )
    store = Store(spark, tmp_path / "out")

    def refresh_and_verify() -> list[dict]:
        mart_df = jobs.incremental_profitability_refresh(spark, raw_path, store.path)
        assert_matches_definition(
            mart_df, "incremental_profitability_refresh", raw_path
        )
        return collect_records(mart_df)

    assert refresh_and_verify() == []
    append_parquet_file(
        raw_path, "fact_sales", [{**sale, "sales_id": "L1", "created_at": "2024-01-02"}]
    )
    with stop_after_commit("profitability_receipts"), pytest.raises(Stopped):
        refresh_and_verify()
    assert refresh_and_verify()[0]["transactions"] == 1
    append_parquet_file(
        raw_path, "fact_sales", [{**sale, "sales_id": "L2", "created_at": "2024-06-01"}]
    )
    (row,) = refresh_and_verify()
    assert row["transactions"] == 1
    assert (row["net_sales_revenue"], row["refund_amount"]) == (Decimal(20), Decimal(3))

    mart = IncrementalProfitability(store, Warehouse(spark, raw_path))
    mart.catch_up()
    assert mart.progress().loads == 3
    assert collect_records(mart.read()) == [row]


def test_refresh_includes_late_files_regardless_of_timestamp_and_replaces_reloaded_facts(
    spark, tmp_path
):
    def make_sale(date_id: int, transaction_id: str) -> dict:
        return {
            **STORE_PRODUCT,
            "date_id": date_id,
            "transaction_id": transaction_id,
            "net_sales_revenue": 10,
        }

    def refresh_mart() -> dict:
        rows_by_year = index_by_key(
            jobs.incremental_profitability_refresh(spark, raw_path, store.path),
            "fiscal_year",
        )
        measures = ("transactions", "net_sales_revenue", "refund_amount")
        return {
            year: tuple(row[name] for name in measures)
            for year, row in rows_by_year.items()
        }

    initial_sales = [make_sale(20230301, "T1"), make_sale(20240301, "T2")]
    raw_path = write_raw(
        tmp_path / "raw files", dim_product=BEAUTY_PRODUCTS, fact_sales=initial_sales
    )
    store = Store(spark, tmp_path / "out")
    totals_table = store.table("incremental/profitability_totals")
    assert refresh_mart() == {2023: (1, 10, 0), 2024: (1, 10, 0)}
    initial_2023_files = totals_table.read([2023]).inputFiles()

    append_parquet_file(
        raw_path, "fact_sales", [make_sale(20240301, "T2"), make_sale(20240301, "T3")]
    )
    append_parquet_file(
        raw_path,
        "fact_return",
        [{**STORE_PRODUCT, "date_id": 20240302, "refund_amount": 4}],
    )
    assert refresh_mart() == {2023: (1, 10, 0), 2024: (2, 30, 4)}
    assert totals_table.read([2023]).inputFiles() == initial_2023_files

    reloaded_sales = make_arrow_table(
        "fact_sales", [{**make_sale(20240301, "T2"), "created_at": "2025-06-01"}]
    )
    pq.write_table(reloaded_sales, f"{raw_path}/fact_sales.parquet/part-0000.parquet")
    assert refresh_mart() == {2024: (2, 30, 4)}


def test_reloading_same_files_is_idempotent(spark, messy_csv, messy_data):
    store = Store(spark)
    other_tables = ("dim_calendar", "dim_product", "fact_return", "fact_shrink_event")
    for tables in (("fact_sales", *other_tables), ("fact_sales",)):
        load_tables(store, messy_csv, *tables)
        mart_df = jobs.incremental_profitability_refresh(
            spark, store.join("raw"), store.path
        )
    expected = run_sql_definition("incremental_profitability_refresh", messy_data)
    for row in expected:
        del row["last_loaded_at"]
    assert_same_rows(collect_records(mart_df), expected)
