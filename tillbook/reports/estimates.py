"""Approximate sales metrics, computed with sketches in one pass without shuffling sales lines."""

from pyspark.sql import DataFrame

from tillbook.functions.expressions import map_column_values, alias_expressions
from tillbook.functions.sketches import approximate_percentiles, distinct_sketch

_HIERARCHY = ["fiscal_year", "region", "category"]

# `grouping_id` sets a bit for each hierarchy column that is rolled up at that level.
_LEVELS = {0b000: "category", 0b001: "region", 0b011: "year", 0b111: "total"}


def estimate_transactions_by_level(sales: DataFrame) -> DataFrame:
    """Estimate distinct transactions at four rollup levels by merging finest-grain HLL sketches."""
    sketches_df = sales.groupBy(*_HIERARCHY).agg(
        *alias_expressions(lines="count(*)", receipts=distinct_sketch("transaction_id"))
    )
    rollup_df = sketches_df.rollup(*_HIERARCHY).agg(
        *alias_expressions(
            level=map_column_values("grouping_id()", _LEVELS),
            sales_lines="sum(lines)",
            transactions="hll_sketch_estimate(hll_union_agg(receipts))",
        )
    )
    return rollup_df.select("level", *_HIERARCHY, "sales_lines", "transactions")


def estimate_margin_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate percentiles of the line-level margin rate by fiscal year, category and channel."""
    non_null_df = sales.filter("gross_margin_rate IS NOT NULL")
    return non_null_df.groupBy("fiscal_year", "category", "channel").agg(
        *alias_expressions(
            sales_lines="count(*)",
            loss_lines="count_if(gross_margin < 0)",
            **approximate_percentiles("gross_margin_rate", 5, 50, 75, 90, 95),
        )
    )
