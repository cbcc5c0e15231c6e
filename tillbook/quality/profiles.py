"""Data profiling and summary statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tillbook.functions.expressions import (
    literal,
    cast_money,
    alias_expressions,
    explode_structs,
    safe_divide,
    struct_sql,
)
from tillbook.functions.sketches import distinct_sketch
from tillbook.operators.joins import lookup, cross_join_aggregates
from tillbook.operators.quantiles import exact_quantiles
from tillbook.quality.expectations import aggregate_to_rows

# Fact table -> (units column, amount expression, attributes to group by).
BREAKDOWNS = {
    "fact_sales": ("quantity_sold", "net_sales_revenue", ["channel"]),
    "fact_return": (
        "returned_units",
        "refund_amount",
        ["channel", "return_reason", "category"],
    ),
    "fact_shrink_event": (
        "shrink_units",
        "estimated_shrink_value",
        ["shrink_reason", "category", "risk_profile", "shrink_risk_level"],
    ),
    "fact_purchase_order": (
        "ordered_units",
        "ordered_units * unit_cost",
        ["order_status"],
    ),
}

_SKETCH_MERGE_TASKS = 512


def count_nulls_and_negatives(df: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Count the nulls in every column and the negative values in each of `measures`."""
    struct_exprs = [
        struct_sql(
            column_name=literal(name),
            null_count=f"count(*) - count({name})",
            negative_count=(
                f"count_if({name} < 0)" if name in measures else "bigint(NULL)"
            ),
        )
        for name in df.columns
    ]
    return aggregate_to_rows(df, struct_exprs)


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Compute the exact null rate and approximate distinct count of each column.

    Sketches are merged in two stages so that no single task receives one from every input partition.
    """
    partial_aggs_df = df.groupBy(spark_partition_id() % _SKETCH_MERGE_TASKS).agg(
        *alias_expressions(row_count="count(*)"),
        *alias_expressions(
            **{f"nulls_{name}": f"count(*) - count({name})" for name in df.columns}
        ),
        *alias_expressions(
            **{f"sketch_{name}": distinct_sketch(name) for name in df.columns}
        ),
    )
    struct_exprs = [
        struct_sql(
            table_name=literal(table),
            column_name=literal(name),
            row_count="coalesce(sum(row_count), 0)",
            null_count=f"coalesce(sum(nulls_{name}), 0)",
            null_rate=f"sum(nulls_{name}) / sum(row_count)",
            distinct_values=f"hll_sketch_estimate(hll_union_agg(sketch_{name}))",
        )
        for name in df.columns
    ]
    return aggregate_to_rows(partial_aggs_df, struct_exprs)


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    struct_exprs = [
        struct_sql(
            column_name=literal(name),
            value_count=f"count({name})",
            mean=f"avg(double({name}))",
            stddev=f"stddev_samp({name})",
            minimum=f"min(double({name}))",
            p25=f"double({literal(p25)})",
            p50=f"double({literal(p50)})",
            p75=f"double({literal(p75)})",
            maximum=f"max(double({name}))",
        )
        for name, (p25, p50, p75) in quartiles.items()
    ]
    return aggregate_to_rows(df, struct_exprs)


def compute_return_totals(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute a single row of sales and return totals, with line and unit return rates."""
    sales_aggs = alias_expressions(
        sales_lines="count(*)", units_sold="sum(quantity_sold)"
    )
    return_aggs = alias_expressions(
        return_lines="count(*)",
        returned_units="sum(returned_units)",
        refund_amount="sum(refund_amount)",
    )
    rates = alias_expressions(
        line_return_rate=safe_divide("return_lines", "sales_lines"),
        unit_return_rate=safe_divide("returned_units", "units_sold"),
    )
    return cross_join_aggregates(
        sales.select(*sales_aggs), returns.select(*return_aggs)
    ).select("*", *rates)


def summarize_by_attribute(tables: Mapping[str, DataFrame], fact: str) -> DataFrame:
    """Aggregate a fact's row count, units and amount by attribute value, including null."""
    units, amount, attributes = BREAKDOWNS[fact]
    df = tables[fact]
    if "category" in attributes:
        df = lookup(
            df, tables["dim_product"], "product_id", "category", "shrink_risk_level"
        )
    if "risk_profile" in attributes:
        df = lookup(df, tables["dim_store"], "store_id", "risk_profile")
    unpivoted_attributes = explode_structs(
        struct_sql(attribute=literal(attr), attribute_value=attr) for attr in attributes
    )
    return (
        df.select(
            *alias_expressions(table_name=literal(fact), units=units, amount=amount),
            unpivoted_attributes,
        )
        .groupBy("table_name", "attribute", "attribute_value")
        .agg(
            *alias_expressions(
                row_count="count(*)",
                units="sum(units)",
                amount=cast_money("sum(amount)"),
            )
        )
    )


def compute_value_frequencies(
    df: DataFrame, column: str, count_alias: str, share_alias: str
) -> DataFrame:
    """Return the row count and share of total rows for each value of `column`."""
    counts_df = df.groupBy(column).agg(*alias_expressions(**{count_alias: "count(*)"}))
    total_rows = df.selectExpr("count(*)").scalar()
    return counts_df.withColumn(share_alias, counts_df[count_alias] / total_rows)


def delays_by_supplier_risk(shipments: DataFrame, suppliers: DataFrame) -> DataFrame:
    enriched_df = lookup(shipments, suppliers, "supplier_id", "delay_risk_level")
    return enriched_df.groupBy("delay_risk_level").agg(
        *alias_expressions(
            shipments="count(*)",
            delayed_shipments="count_if(delayed_flag)",
            delay_rate=safe_divide("count_if(delayed_flag)", "count(*)"),
            avg_delay_days="avg(delay_days)",
        )
    )
