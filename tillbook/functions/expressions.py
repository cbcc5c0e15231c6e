"""Expression helpers for warehouse arithmetic conventions and rule-based mappings."""

import re
from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Value = str | bool | int | float | Decimal | None

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9 _&/=,.:|>-]*")


def literal(value: Value) -> str:
    """Render a value as a Spark SQL literal, hex-encoding unsafe strings to prevent injection."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        is_safe = _SAFE_LITERAL_PATTERN.fullmatch(value)
        return f"'{value}'" if is_safe else f"string(X'{value.encode().hex()}')"
    if isinstance(value, float):
        return f"double('{value!r}')"
    return f"{value}BD" if isinstance(value, Decimal) else str(value)


def literals(values: Iterable[Value]) -> str:
    return ", ".join(map(literal, values))


def alias_expressions(**expressions: Column | str) -> list[Column]:
    """Alias each expression with its keyword name, for use in `select` or `agg`."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in expressions.items()
    ]


def safe_divide(
    numerator: str, denominator: str, undefined: float | None = None
) -> Column:
    """Divide without rounding, returning `undefined` for a zero denominator or a null operand."""
    quotient = f"try_divide(double({numerator}), double({denominator}))"
    return F.expr(
        quotient if undefined is None else f"coalesce({quotient}, {undefined})"
    )


def cast_money(amount: str) -> Column:
    """Cast an amount to the decimal type used for all reported monetary values."""
    return F.expr(f"cast({amount} AS decimal(22, 2))")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each count or unit column, preserving its name."""
    return alias_expressions(**{name: f"sum({name})" for name in columns})


def sum_money_columns(*columns: str) -> list[Column]:
    """Sum each monetary column and cast it to the money type, preserving its name."""
    return alias_expressions(**{name: cast_money(f"sum({name})") for name in columns})


def ceil_divide(numerator: str, denominator: str) -> Column:
    """Perform ceiling division without floating-point error. The denominator must be positive."""
    rounded_up = f"({numerator}) + pmod(-({numerator}), {denominator})"
    return F.expr(f"({rounded_up}) div ({denominator})")


def case_when(conditions: Mapping[Value, str], otherwise: Value = None) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return F.expr(f"CASE {branches} ELSE {literal(otherwise)} END")


def band(measure: str, lower_bounds: Mapping[Value, Value], otherwise: Value) -> Column:
    """Return the first label whose lower bound is met. A null measure maps to `otherwise`."""
    conditions = {
        label: f"{measure} >= {literal(bound)}" for label, bound in lower_bounds.items()
    }
    return case_when(conditions, otherwise)


def map_column_values(
    column: str, mapping: Mapping[Value, Value], otherwise: Value = None
) -> Column:
    """Apply a small mapping to a column, using `otherwise` for nulls and unmapped values."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return F.expr(f"CASE {column} {branches} ELSE {literal(otherwise)} END")


def struct_sql(**fields: str) -> str:
    """Build the SQL for a struct with the given fields."""
    return "named_struct({})".format(
        ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
    )


def explode_structs(structs: Iterable[str]) -> Column:
    """Explode each input row into one row per `struct_sql` expression, without a shuffle."""
    return F.expr(f"inline(array({', '.join(structs)}))")
