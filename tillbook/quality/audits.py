"""Audits that recompute stored values from their inputs to detect errors in the source data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, when

from tillbook.functions.expressions import (
    band,
    literal,
    cast_money,
    alias_expressions,
    explode_structs,
    struct_sql,
)
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import with_running_sums

# Supplier delay risk level -> minimum reliability score for that level.
DELAY_RISK_FLOORS = {"Low": 90, "Medium": 80}


def find_amount_mismatches(sales: DataFrame) -> DataFrame:
    """Return one row per sales line and amount that is null or off by at least a cent."""
    priced_df = sales.withColumn(
        "due_price", expr("round(unit_price * (1 - discount_pct), 2)")
    )
    expected_exprs = {
        "final_sale_price": "due_price",
        "gross_revenue": "quantity_sold * unit_price",
        "net_sales_revenue": "quantity_sold * due_price",
        "gross_margin": "quantity_sold * (due_price - unit_cost)",
    }
    unpivoted_amounts = explode_structs(
        struct_sql(
            column_name=literal(column),
            stored_value=f"cast({column} AS decimal(12, 2))",
            expected_value=f"cast({expected_expr} AS decimal(22, 2))",
        )
        for column, expected_expr in expected_exprs.items()
    )
    return (
        priced_df.select("sales_id", unpivoted_amounts)
        .filter("expected_value IS NOT NULL AND NOT stored_value <=> expected_value")
        .withColumn("difference", cast_money("stored_value - expected_value"))
    )


def reconcile_refunds(
    returns: DataFrame, sales: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute the expected refund and cumulative units for each return with a matching sale."""
    returns_df = returns.filter("sales_id IS NOT NULL").select(
        "return_id",
        "sales_id",
        "date_id",
        "store_id",
        "returned_units",
        "refund_amount",
    )
    cumulative_df = with_running_sums(
        lookup(returns_df, calendar, "date_id", return_date="calendar_date").drop(
            "date_id"
        ),
        ["sales_id"],
        [asc_nulls_last("return_date"), "return_id"],
        cumulative_returned_units="returned_units",
    )
    sales_df = sales.selectExpr(
        "sales_id",
        "date_id",
        "store_id AS sale_store_id",
        "quantity_sold",
        "final_sale_price",
    )
    matched_df = lookup(
        cumulative_df.join(sales_df, "sales_id"),
        calendar,
        "date_id",
        sale_date="calendar_date",
    )
    return matched_df.select(
        "return_id",
        "sales_id",
        *alias_expressions(
            expected_refund=cast_money("returned_units * final_sale_price"),
            refund_difference=cast_money(
                "refund_amount - returned_units * final_sale_price"
            ),
            lag_days="datediff(return_date, sale_date)",
        ),
        "cumulative_returned_units",
        *alias_expressions(
            over_returned="(cumulative_returned_units > quantity_sold) IS TRUE",
            other_store="(store_id <> sale_store_id) IS TRUE",
        ),
    )


def reconcile_supplier_delays(suppliers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Check each supplier's delays against delivery dates and its risk level against its score."""
    delays_df = shipments.dropna(
        subset=["expected_delivery_date", "delivered_date"]
    ).withColumn(
        "days_late",
        expr("greatest(datediff(delivered_date, expected_delivery_date), 0)"),
    )
    delay_stats_df = delays_df.groupBy("supplier_id").agg(
        *alias_expressions(
            shipments="count(*)",
            late_shipments="count_if(days_late > 0)",
            avg_derived_delay_days="avg(days_late)",
            wrong_delay_days="count_if(NOT delay_days <=> days_late)",
            wrong_flags="count_if(NOT delayed_flag <=> (days_late > 0))",
        )
    )
    has_score = col("reliability_score").isNotNull()
    expected_level = when(
        has_score, band("reliability_score", DELAY_RISK_FLOORS, "High")
    )
    risk_levels_df = suppliers.select(
        "supplier_id",
        "delay_risk_level",
        *alias_expressions(level_from_score=expected_level),
    ).withColumn("level_agrees", expr("(delay_risk_level = level_from_score) IS TRUE"))
    count_columns = ["shipments", "late_shipments", "wrong_delay_days", "wrong_flags"]
    return risk_levels_df.join(delay_stats_df, "supplier_id", "left").fillna(
        0, count_columns
    )
