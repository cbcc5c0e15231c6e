"""Margin reports: discounts and costs, and breakdowns by product, stock status and supplier.

Input facts must include `calendar_date`, `fiscal_year` and, where needed, `category`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, date_add, desc, last, row_number, when

from tillbook.functions.dates import week_number
from tillbook.functions.expressions import (
    cast_money,
    sum_money_columns,
    alias_expressions,
    safe_divide,
    sum_columns,
)
from tillbook.inventory.movements import (
    STORE_PRODUCT_KEYS,
    STORE_PRODUCT_WEEK_KEYS,
    get_latest_snapshots,
)
from tillbook.operators.joins import join_null_safe, lookup, union_all
from tillbook.operators.ordered import latest
from tillbook.sources.scratch import materialize
from tillbook.warehouse.enriched import inventory_health_status
from tillbook.warehouse.marts import STORE_CATEGORY_YEAR_KEYS

NO_SNAPSHOT = "No Snapshot"

_SALES_AMOUNTS = ["net_sales_revenue", "markdown_loss"]
_AMOUNTS = [*_SALES_AMOUNTS, "refund_amount", "shrink_value"]
_SHRINK_VALUE_SQL = "estimated_shrink_value AS shrink_value"
_MARGIN_AT_RISK_SQL = "markdown_loss + refund_amount + shrink_value"


def summarize_costs_and_discounts(sales: DataFrame) -> DataFrame:
    """Recompute gross margin from line-level figures and reconcile it with the recorded margin."""

    def cast_decimal_sql(amount: str) -> str:
        return f"cast({amount} AS decimal(28, 6))"

    discount = "quantity_sold * unit_price * discount_pct"
    cost = "quantity_sold * unit_cost"
    totals = sales.groupBy(*STORE_CATEGORY_YEAR_KEYS).agg(
        *alias_expressions(
            sales_lines="count(*)",
            incomplete_lines=f"count_if(({discount} + {cost} + gross_margin) IS NULL)",
            gross=cast_money("coalesce(sum(quantity_sold * unit_price), 0)"),
            discount=cast_decimal_sql(f"coalesce(sum({discount}), 0)"),
            cost=cast_money(f"coalesce(sum({cost}), 0)"),
            recorded=cast_money("coalesce(sum(gross_margin), 0)"),
        )
    )
    return totals.select(
        *STORE_CATEGORY_YEAR_KEYS,
        "sales_lines",
        "incomplete_lines",
        *alias_expressions(
            gross_sales_amount="gross",
            discount_amount="discount",
            discount_rate=safe_divide("discount", "gross"),
            net_sales_amount=cast_decimal_sql("gross - discount"),
            cost_of_goods_sold="cost",
            gross_margin_amount=cast_decimal_sql("gross - discount - cost"),
            recorded_gross_margin="recorded",
            margin_difference=cast_decimal_sql("recorded - (gross - discount - cost)"),
        ),
    )


def get_top_products(
    sales: DataFrame,
    returns: DataFrame,
    shrink: DataFrame,
    products: DataFrame,
    top: int,
) -> DataFrame:
    """Return the `top` products by margin at risk per year and category, with their share of it.

    Spark applies the rank limit per task before the window, so a skewed category is no bottleneck.
    """
    product_year_keys = ["fiscal_year", "product_id"]
    group_keys = ["fiscal_year", "category"]
    events = union_all(
        [
            sales.select(*product_year_keys, *_SALES_AMOUNTS),
            returns.select(*product_year_keys, "refund_amount"),
            shrink.selectExpr(*product_year_keys, _SHRINK_VALUE_SQL),
        ]
    )
    totals = (
        events.dropna(subset=product_year_keys)
        .groupBy(*product_year_keys)
        .agg(*_sum_amounts_or_zero(*_AMOUNTS))
    )
    enriched = totals.join(
        products.select("product_id", "product_name", "category"), "product_id"
    )
    candidates = materialize(
        enriched.withColumn("margin_at_risk", cast_money(_MARGIN_AT_RISK_SQL)),
        "products",
    )

    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("margin_at_risk"), "product_id"
    )
    ranked = candidates.withColumn("risk_rank", row_number().over(rank_window))
    category_totals = candidates.groupBy(*group_keys).agg(
        *alias_expressions(of_category="sum(margin_at_risk)")
    )
    return join_null_safe(
        ranked.filter(col("risk_rank") <= top), category_totals, group_keys, "inner"
    ).select(
        *group_keys,
        "risk_rank",
        "product_id",
        "product_name",
        *_AMOUNTS,
        "margin_at_risk",
        *alias_expressions(category_share=_share("margin_at_risk", "of_category")),
    )


def summarize_markdowns_by_stock_status(
    sales: DataFrame, snapshots: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales and markdowns by the product's stock status in the previous week.

    Both sides are reduced to one row per store, product and week before the join.
    """
    count_cols = ["sales_lines", "discounted_lines", "units_sold"]
    amount_cols = ["net_sales_revenue", "gross_margin", "markdown_loss"]
    weekly_sales = (
        sales.filter("fiscal_year IS NOT NULL")
        .withColumn("week", week_number("calendar_date"))
        .groupBy(*STORE_PRODUCT_WEEK_KEYS)
        .agg(
            *alias_expressions(
                fiscal_year="max(fiscal_year)",
                sales_lines="count(*)",
                discounted_lines="count_if(discount_pct > 0)",
                units_sold="coalesce(sum(quantity_sold), 0)",
            ),
            *sum_money_columns(*amount_cols),
        )
    )
    shifted_calendar = calendar.withColumn(
        "calendar_date", date_add("calendar_date", 7)
    )
    prior_snapshots = get_latest_snapshots(
        snapshots, shifted_calendar, "stockout_flag", "overstock_flag"
    )
    prior_status = prior_snapshots.select(
        *STORE_PRODUCT_WEEK_KEYS,
        *alias_expressions(stock_status=inventory_health_status()),
    )
    sales_with_status = weekly_sales.join(
        prior_status, STORE_PRODUCT_WEEK_KEYS, "left"
    ).fillna(NO_SNAPSHOT, ["stock_status"])
    totals = (
        lookup(sales_with_status, products, "product_id", "category")
        .groupBy(*STORE_CATEGORY_YEAR_KEYS, "stock_status")
        .agg(*sum_columns(*count_cols), *_sum_amounts_or_zero(*amount_cols))
    )
    return totals.withColumn(
        "markdown_loss_rate", _share("markdown_loss", "net_sales_revenue")
    )


def compute_supplier_exposure(
    sales: DataFrame, returns: DataFrame, shrink: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Attribute margin at risk to the most recent delivery of the product to the store.

    Each return must carry the store, product and `calendar_date` of its original sale. Events are
    aggregated per day and unioned with the deliveries, so the as-of join is a single window pass
    whose partition size depends on the number of days, not on the rows per store and product.
    """
    daily_keys = [*STORE_PRODUCT_KEYS, "calendar_date"]
    report_keys = ["fiscal_year", "category"]
    events = union_all(
        [
            sales.selectExpr(
                *daily_keys, *report_keys, "1 AS sales_lines", *_SALES_AMOUNTS
            ),
            returns.select(*daily_keys, *report_keys, "refund_amount"),
            shrink.selectExpr(*daily_keys, *report_keys, _SHRINK_VALUE_SQL),
        ]
    )
    events_by_day = events.filter("fiscal_year IS NOT NULL").groupBy(
        *daily_keys, *report_keys
    )
    deliveries = shipments.filter("delivered_units > 0").selectExpr(
        *STORE_PRODUCT_KEYS,
        "delivered_date AS calendar_date",
        "shipment_id",
        "struct(supplier_id, delayed_flag IS TRUE AS delayed) AS source",
    )
    timeline = union_all(
        [
            events_by_day.agg(
                *sum_columns("sales_lines"), *sum_money_columns(*_AMOUNTS)
            ),
            latest(deliveries.dropna(subset=daily_keys), daily_keys, ["shipment_id"]),
        ]
    )
    date_window = Window.partitionBy(*STORE_PRODUCT_KEYS).orderBy(
        "calendar_date", col("source").isNull()
    )
    as_of_window = date_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (
        timeline.withColumn(
            "source", last("source", ignorenulls=True).over(as_of_window)
        )
        .filter("fiscal_year IS NOT NULL")
        .groupBy("fiscal_year", "source.supplier_id", "category", "source.delayed")
        .agg(
            *alias_expressions(sales_lines="coalesce(sum(sales_lines), 0)"),
            *_sum_amounts_or_zero(*_AMOUNTS),
        )
    )
    rate = _share(_MARGIN_AT_RISK_SQL, "net_sales_revenue")
    return totals.select(
        "*",
        *alias_expressions(
            margin_at_risk=cast_money(_MARGIN_AT_RISK_SQL), margin_risk_rate=rate
        ),
    )


def _sum_amounts_or_zero(*amount_cols: str) -> list[Column]:
    return alias_expressions(
        **{name: cast_money(f"coalesce(sum({name}), 0)") for name in amount_cols}
    )


def _share(numerator: str, denominator: str) -> Column:
    return when(col(denominator) > 0, safe_divide(numerator, denominator))
