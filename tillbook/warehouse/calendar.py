"""Build daily and weekly calendars."""

from pyspark.sql import DataFrame

from tillbook.functions.dates import calendar_attributes, fiscal_periods, week_number
from tillbook.functions.expressions import alias_expressions


def build_date_spine(dates: DataFrame) -> DataFrame:
    """Build a daily calendar with fiscal periods, from the earliest to the latest `day`."""
    date_bounds = dates.selectExpr("min(day) AS first_day", "max(day) AS last_day")
    date_spine = date_bounds.selectExpr(
        "explode(sequence(unix_date(first_day), unix_date(last_day))) AS day_number"
    ).selectExpr("date_from_unix_date(day_number) AS day")
    return date_spine.select(
        *alias_expressions(**calendar_attributes("day"), **fiscal_periods("day"))
    )


def extract_supply_dates(order_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return all order, expected delivery and actual delivery dates in a single `day` column."""
    planned_dates = order_lines.selectExpr(
        "explode(array(order_date, expected_delivery_date)) AS day"
    )
    return planned_dates.union(shipments.selectExpr("delivered_date AS day"))


def weeks(calendar: DataFrame) -> DataFrame:
    """Return one row per Sunday-to-Saturday week, keyed by its minimum `date_id`."""
    group_keys = alias_expressions(week=week_number("calendar_date"))
    return calendar.groupBy(*group_keys).agg(*alias_expressions(date_id="min(date_id)"))
