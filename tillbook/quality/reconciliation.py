"""Reconciliation of totals across layers and fact tables. Differences are reported unadjusted."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from tillbook.functions.expressions import (
    literal,
    cast_money,
    alias_expressions,
    struct_sql,
)
from tillbook.operators.joins import union_all
from tillbook.quality.expectations import aggregate_to_rows

Tables = Mapping[str, DataFrame]

# The last date covered by the inventory snapshots.
LAST_SNAPSHOT_DAY = date(2026, 1, 31)

# Fact table -> (mart to reconcile with, mapping of mart measure to fact column).
MART_TOTALS = {
    "fact_sales": (
        "mart_executive_kpis",
        {
            "units_sold": "quantity_sold",
            "net_sales_revenue": "net_sales_revenue",
            "gross_margin": "gross_margin",
        },
    ),
    "fact_return": (
        "mart_return_shrink_leakage",
        {"returned_units": "returned_units", "refund_amount": "refund_amount"},
    ),
    "fact_shrink_event": (
        "mart_return_shrink_leakage",
        {"shrink_units": "shrink_units", "shrink_value": "estimated_shrink_value"},
    ),
}

MART_RATES = {
    "mart_executive_kpis": (
        "gross_margin_rate",
        "unit_return_rate",
        "stockout_snapshot_rate",
        "overstock_snapshot_rate",
        "fulfillment_delay_rate",
    ),
    "mart_inventory_health": ("stockout_rate", "overstock_rate", "sell_through_rate"),
    "mart_fulfillment_reliability": (
        "delay_rate",
        "on_time_delivery_rate",
        "short_shipment_rate",
    ),
    "mart_supplier_performance": ("delay_rate", "short_shipment_rate"),
}

# Weekly sales can exceed opening inventory because stock is received during the week.
_UNCAPPED_RATES = ("sell_through_rate",)


def count_table_rows(tables: Tables, name_column: str) -> DataFrame:
    """Return each table's row count, with the table name in `name_column`."""
    return union_all(
        df.select(
            *alias_expressions(**{name_column: literal(name)}, row_count="count(*)")
        )
        for name, df in tables.items()
    )


def reconcile_marts_with_facts(marts: Tables, facts: Tables) -> DataFrame:
    """Compare each measure's total in the mart with its total in the source fact table."""
    total_dfs = []
    for fact, (mart, measures) in MART_TOTALS.items():
        labels = {
            name: {"measure": literal(name), "mart": literal(mart)} for name in measures
        }
        mart_aggs = [
            struct_sql(**labels[name], mart_total=f"sum({name})") for name in measures
        ]
        fact_aggs = [
            struct_sql(**labels[name], fact_total=f"sum({measures[name]})")
            for name in measures
        ]
        total_dfs += [
            aggregate_to_rows(marts[mart], mart_aggs),
            aggregate_to_rows(facts[fact], fact_aggs),
        ]
    total_exprs = {
        column: cast_money(f"coalesce(sum({column}), 0)")
        for column in ("mart_total", "fact_total")
    }
    diff_expr = "mart_total - fact_total"
    result_columns = alias_expressions(
        difference=cast_money(diff_expr), reconciled=f"{diff_expr} = 0"
    )
    return (
        union_all(total_dfs)
        .groupBy("measure", "mart")
        .agg(*alias_expressions(**total_exprs))
        .select("*", *result_columns)
    )


def check_rate_ranges(marts: Tables) -> DataFrame:
    """Return the min, max and out-of-range row count for each mart's rate columns."""
    results = []
    for mart, rates in MART_RATES.items():
        struct_exprs = [
            struct_sql(
                mart=literal(mart),
                rate_column=literal(rate),
                row_count="count(*)",
                invalid_rows=f"count_if({_out_of_range_sql(rate)})",
                min_rate=f"min({rate})",
                max_rate=f"max({rate})",
            )
            for rate in rates
        ]
        results.append(aggregate_to_rows(marts[mart], struct_exprs))
    return union_all(results)


def reconcile_facts_with_snapshots(
    tables: Tables, cutoff_date: date = LAST_SNAPSHOT_DAY
) -> DataFrame:
    """Compare fact table and snapshot unit totals for each inventory movement type."""
    deliveries_df = tables["fact_shipment"].filter(
        f"delivered_date <= DATE '{cutoff_date}'"
    )
    movements = {
        "sold": (tables["fact_sales"], "quantity_sold"),
        "returned": (tables["fact_return"], "returned_units"),
        "shrink": (tables["fact_shrink_event"], "shrink_units"),
        "received": (deliveries_df, "delivered_units"),
    }
    total_dfs = [
        df.select(
            *alias_expressions(movement=literal(movement), fact_units=f"sum({units})")
        )
        for movement, (df, units) in movements.items()
    ]
    snapshot_aggs = [
        struct_sql(movement=literal(m), inventory_units=f"sum({m}_units)")
        for m in movements
    ]
    total_dfs.append(
        aggregate_to_rows(tables["fact_inventory_snapshot"], snapshot_aggs)
    )
    total_exprs = {
        column: f"coalesce(sum({column}), 0)"
        for column in ("fact_units", "inventory_units")
    }
    difference = alias_expressions(difference="fact_units - inventory_units")
    return (
        union_all(total_dfs)
        .groupBy("movement")
        .agg(*alias_expressions(**total_exprs))
        .select("*", *difference)
    )


def _out_of_range_sql(rate: str) -> str:
    return f"{rate} < 0" if rate in _UNCAPPED_RATES else f"{rate} < 0 OR {rate} > 1"
