"""SQL expressions for strict parsing of CSV lines and fields.

Spark's CSV parser is permissive: it rounds decimals, drops thousands separators and repairs stray
quotes. Values that cannot be parsed losslessly must be rejected instead.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    VarcharType,
)

# RFC 4180. Possessive quantifiers keep matching linear on very long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


def has_valid_quoting(line: str) -> str:
    return _matches(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")


def split_fields(line: str) -> str:
    """Return SQL that splits a correctly quoted CSV line into fields, preserving their quotes."""
    quoted_fields = (
        f"regexp_extract_all(concat({line}, ','), r'({_FIELD_PATTERN}),', 1)"
    )
    return f"""if(contains({line}, '"'), {quoted_fields}, split({line}, ','))"""


def unquote_field(field: str) -> str:
    """Return SQL that unquotes a `split_fields` field. Empty fields, quoted or not, become null."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"') THEN {unquoted} ELSE {field} END"""


def cast_field(text: str, kind: DataType) -> str:
    """Return SQL that casts a valid field to the data type `kind`."""
    return (
        text
        if isinstance(kind, VarcharType)
        else f"try_cast({text} AS {kind.simpleString()})"
    )


def is_valid(text: str, kind: DataType) -> str:
    """Return a SQL predicate checking that a field is null or parses losslessly as `kind`."""
    is_castable = f"{cast_field(text, kind)} IS NOT NULL"
    match kind:
        case VarcharType(length=length):
            predicate = f"length({text}) <= {length}"
        case IntegerType() | LongType():
            predicate = f"{_matches(text, '-?[0-9]++')} AND {is_castable}"
        case DecimalType(precision=precision, scale=scale):
            integer_pattern = f"0*[0-9]{{1,{precision - scale}}}"
            predicate = _matches(
                text, rf"-?{integer_pattern}(?:\.[0-9]{{1,{scale}}}+0*+)?"
            )
        case DateType():
            predicate = f"{_matches(text, '(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}')} AND {is_castable}"
        case BooleanType():
            predicate = _matches(text, "(?i:true|false)")
        case _:
            raise TypeError(f"CSV fields cannot hold {kind.simpleString()}")
    return f"({text} IS NULL OR {predicate})"


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"
