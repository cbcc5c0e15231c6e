"""Retail calendar expressions: Sunday-to-Saturday weeks in fiscal years of 52 or 53 weeks."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

HOLIDAY_MONTHS = (11, 12)
WEEKS_PER_QUARTER = 13

_EPOCH_SUNDAY = "DATE '1970-01-04'"


def week_start(date_col: str) -> Column:
    """Return the Sunday on or before the given date."""
    return expr(f"date_sub({date_col}, dayofweek({date_col}) - 1)")


def week_number(date_col: str) -> Column:
    """Return a week index that increments every Sunday and does not reset at year boundaries."""
    return expr(f"int(floor(datediff({date_col}, {_EPOCH_SUNDAY}) / 7))")


def week_start_date(week_col: str) -> Column:
    """Return the start date of the week with the given `week_number`."""
    return expr(f"date_add({_EPOCH_SUNDAY}, 7 * ({week_col}))")


def month_key(date_col: str) -> Column:
    """Return the date's month as a YYYYMM integer."""
    return expr(f"year({date_col}) * 100 + month({date_col})")


def utc_date(timestamp_col: str) -> str:
    """Return SQL for a timestamp's UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"


def calendar_attributes(date_col: str) -> dict[str, str]:
    """Return SQL expressions for the calendar dimension, keyed by column name."""
    return {
        "date_id": f"year({date_col}) * 10000L + month({date_col}) * 100 + day({date_col})",
        "calendar_date": date_col,
        "year": f"year({date_col})",
        "quarter": f"quarter({date_col})",
        "month": f"month({date_col})",
        "month_name": f"date_format({date_col}, 'MMMM')",
        "week_of_year": f"weekofyear({date_col})",
        "day_of_week": f"weekday({date_col}) + 1",
        "day_name": f"date_format({date_col}, 'EEEE')",
        "is_weekend": f"weekday({date_col}) >= 5",
        "is_holiday_season": f"month({date_col}) IN {HOLIDAY_MONTHS}",
    }


def fiscal_periods(date_col: str) -> dict[str, str]:
    """Return SQL for a date's fiscal year, week and quarter. Week 53 belongs to Q4."""
    fiscal_year = f"(year({date_col}) - int({date_col} < {_fiscal_year_start(f'year({date_col})')}))"
    elapsed_weeks = f"(datediff({date_col}, {_fiscal_year_start(fiscal_year)}) div 7)"
    return {
        "fiscal_year": fiscal_year,
        "fiscal_week": f"int({elapsed_weeks} + 1)",
        "fiscal_quarter": f"int(least({elapsed_weeks} div {WEEKS_PER_QUARTER} + 1, 4))",
    }


def _fiscal_year_start(year: str) -> str:
    """Return SQL for the first Sunday after 28 January.

    This is the day after the Saturday nearest 31 January, which ends the previous fiscal year.
    """
    return f"next_day(make_date({year}, 1, 28), 'Sunday')"
