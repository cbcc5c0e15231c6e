"""Inventory snapshot audits: fact reconciliation, continuity checks, stockouts and stock cover."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lag, lit

from tillbook.functions.dates import week_start_date, week_number
from tillbook.functions.expressions import (
    literal,
    alias_expressions,
    explode_structs,
    safe_divide,
    struct_sql,
    sum_columns,
)
from tillbook.inventory.movements import (
    MOVEMENT_UNIT_COLUMNS,
    MOVEMENT_TYPES,
    STORE_PRODUCT_KEYS,
    STORE_PRODUCT_WEEK_KEYS,
    SNAPSHOT_VERSION_COLUMNS,
    join_calendar_weeks,
    get_latest_snapshots,
)
from tillbook.operators.joins import union_all
from tillbook.operators.ordered import latest
from tillbook.sources.scratch import materialize


def find_movement_mismatches(
    weekly_movements: DataFrame, snapshots: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row per store, product, week and movement type where facts and snapshot differ.

    Missing quantities are treated as 0.
    """
    snapshot_movements = get_latest_snapshots(
        snapshots, calendar, *MOVEMENT_UNIT_COLUMNS
    ).select(
        *STORE_PRODUCT_WEEK_KEYS,
        "counts",
        *alias_expressions(
            **{f"booked_{column}": column for column in MOVEMENT_UNIT_COLUMNS}
        ),
    )
    unpivot_expr = explode_structs(
        struct_sql(
            movement=literal(movement),
            fact_units=f"coalesce({movement}_units, 0L)",
            snapshot_units=f"coalesce(booked_{movement}_units, 0L)",
        )
        for movement in MOVEMENT_TYPES
    )
    comparison = weekly_movements.join(
        snapshot_movements, STORE_PRODUCT_WEEK_KEYS, "full"
    ).select(*STORE_PRODUCT_WEEK_KEYS, "counts", unpivot_expr)
    return comparison.filter("fact_units <> snapshot_units").select(
        *STORE_PRODUCT_KEYS,
        *alias_expressions(week_start=week_start_date("week")),
        "movement",
        "fact_units",
        "snapshot_units",
        *alias_expressions(
            difference="fact_units - snapshot_units", has_snapshot="counts IS NOT NULL"
        ),
    )


def find_continuity_issues(snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per snapshot and continuity issue.

    Issues are superseded snapshots, missing weeks, opening balances that differ from the previous
    week's closing balance, and closing balances that do not reconcile with the week's movements.
    """
    opening_units = "bigint(beginning_inventory_units)"
    expected_closing = (
        f"{opening_units} + received_units + returned_units - sold_units - shrink_units"
    )
    balances = join_calendar_weeks(snapshots, calendar).select(
        *STORE_PRODUCT_WEEK_KEYS,
        *SNAPSHOT_VERSION_COLUMNS,
        *alias_expressions(
            opening=opening_units,
            closing="ending_inventory_units",
            imbalance=f"ending_inventory_units - if({expected_closing} < 0, 0, {expected_closing})",
        ),
    )
    latest_balances = materialize(
        latest(
            balances,
            STORE_PRODUCT_WEEK_KEYS,
            SNAPSHOT_VERSION_COLUMNS,
            counts="count(*)",
        ),
        "counts",
    )
    recounts = latest_balances.filter("counts > 1").selectExpr(
        *STORE_PRODUCT_WEEK_KEYS, "inventory_snapshot_id AS last"
    )
    superseded = balances.join(recounts, STORE_PRODUCT_WEEK_KEYS).filter(
        "inventory_snapshot_id <> last"
    )

    window = Window.partitionBy(*STORE_PRODUCT_KEYS).orderBy("week")
    lagged_balances = latest_balances.withColumns(
        {
            "weeks_between": F.expr("week - 1L") - lag("week").over(window),
            "carried": lag("closing").over(window),
        }
    )
    difference_exprs = {
        "missing_weeks": "weeks_between",
        "opening_break": "if(weeks_between = 0, opening - carried, NULL)",
        "balance_break": "imbalance",
    }
    checks = explode_structs(
        struct_sql(finding=literal(finding), difference=expr)
        for finding, expr in difference_exprs.items()
    )
    violations = lagged_balances.select("*", checks).filter("difference <> 0")
    findings = union_all(
        [violations, superseded.withColumn("finding", lit("superseded"))]
    )
    week_start = alias_expressions(week_start=week_start_date("week"))
    return findings.select(
        "inventory_snapshot_id",
        "finding",
        *STORE_PRODUCT_KEYS,
        *week_start,
        "difference",
    )


def find_stockout_runs(
    snapshots: DataFrame, shipments: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each run of consecutive stockout weeks with its count of overlapping late shipments.

    To avoid a range join between shipments and runs, the overlap is computed from cumulative
    weekly counts per store and product: shipments due by the end of the run, minus shipments
    delivered before it started.
    """
    stockouts = (
        get_latest_snapshots(snapshots, calendar, "stockout_flag", "sold_units")
        .filter("stockout_flag")
        .selectExpr(*STORE_PRODUCT_WEEK_KEYS, "1 AS stockout", "sold_units")
    )
    late_shipments = shipments.dropna(subset=STORE_PRODUCT_KEYS).filter(
        "delivered_date > expected_delivery_date"
    )
    events_expr = explode_structs(
        [
            struct_sql(day="expected_delivery_date", due="1", arrived="0"),
            struct_sql(day="delivered_date", due="0", arrived="1"),
        ]
    )
    shipment_events = late_shipments.select(
        *STORE_PRODUCT_KEYS, events_expr
    ).withColumn("week", week_number("day"))
    timeline = (
        union_all([stockouts, shipment_events])
        .groupBy(*STORE_PRODUCT_WEEK_KEYS)
        .agg(*sum_columns("stockout", "sold_units", "due", "arrived"))
        .fillna(0)
    )
    cumulative_window = Window.partitionBy(*STORE_PRODUCT_KEYS).orderBy("week")
    running_totals = timeline.withColumns(
        {
            "run": col("week") - F.sum("stockout").over(cumulative_window),
            "due_by_now": F.sum("due").over(cumulative_window),
            "arrived_earlier": F.sum("arrived").over(cumulative_window)
            - col("arrived"),
        }
    )
    runs = running_totals.filter("stockout = 1").groupBy(*STORE_PRODUCT_KEYS, "run")
    return runs.agg(
        *alias_expressions(
            start_date=week_start_date("min(week)"),
            end_date=date_add(week_start_date("max(week)"), 6),
            weeks="int(count(*))",
            sold_units="sum(sold_units)",
            late_shipments="max(due_by_now) - min(arrived_earlier)",
        )
    ).drop("run")


def compute_stock_cover_metrics(inventory: DataFrame) -> DataFrame:
    """Compute shrink rate, sell-through and weeks of supply by fiscal year, store and category.

    Unlike in the weekly mart, sell-through and weeks of supply use period-end inventory.
    """
    grain = ["fiscal_year", "store_id", "category"]
    unit_sums = sum_columns(
        "sold_units",
        "shrink_units",
        "available_inventory_units",
        "ending_inventory_units",
    )
    weekly_totals = (
        inventory.filter("fiscal_year IS NOT NULL")
        .groupBy(*grain, "fiscal_week")
        .agg(*unit_sums)
    )
    yearly_totals = weekly_totals.groupBy(*grain).agg(
        *alias_expressions(
            weeks="count(*)",
            sold_units="coalesce(sum(sold_units), 0)",
            shrink_units="coalesce(sum(shrink_units), 0)",
            available_units="coalesce(sum(available_inventory_units), 0)",
            closing_units="coalesce(max_by(ending_inventory_units, fiscal_week), 0)",
        )
    )
    return yearly_totals.select(
        "*",
        *alias_expressions(
            shrink_rate_units=safe_divide("shrink_units", "available_units"),
            sell_through_rate=safe_divide("sold_units", "sold_units + closing_units"),
            weeks_of_supply=safe_divide("closing_units * weeks", "sold_units"),
        ),
    )
