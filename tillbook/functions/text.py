"""Text formatting for human-readable reports."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, lit

NOT_AVAILABLE = "N/A"


def percent(fraction: str) -> Column:
    """Format a fraction as a percentage, e.g. 0.4129 as `41.3%`."""
    return _format_nullable(
        fraction, f"format_string('%.1f%%', double({fraction}) * 100)"
    )


def one_decimal(number: str) -> Column:
    """Format a number to one decimal place, e.g. 12.34 as `12.3`."""
    return _format_nullable(number, f"format_string('%.1f', double({number}))")


def currency(amount: str) -> Column:
    """Format an amount as abbreviated currency, e.g. `$1.2M`, `$3.4K` or `$950`."""
    value = f"double({amount})"
    return _format_nullable(
        amount,
        f"""CASE
            WHEN abs({value}) >= 1e6 THEN format_string('$%.1fM', {value} / 1e6)
            WHEN abs({value}) >= 1e3 THEN format_string('$%.1fK', {value} / 1e3)
            ELSE concat('$', format_number({value}, 0))
        END""",
    )


def format_template(template: str) -> Column:
    """Render a template, replacing each `{column}` placeholder with the row's value."""
    parts = re.split(r"\{(\w+)\}", template)
    return concat_ws(
        "", *(col(part) if i % 2 else lit(part) for i, part in enumerate(parts))
    )


def _format_nullable(value: str, format_expr: str) -> Column:
    return expr(f"if(({value}) IS NULL, '{NOT_AVAILABLE}', {format_expr})")
