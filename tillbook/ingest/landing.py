"""Parsing and validation of landing records: raw CSV lines containing inserts and corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

from tillbook.functions import csv_fields
from tillbook.functions.expressions import (
    case_when,
    literal,
    literals,
    alias_expressions,
)
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.stored import Store

LANDED_TABLES = ("fact_sales", "fact_purchase_order", "dim_store")

# When records share a key, the one that sorts highest on these columns is the current version.
VERSION_COLUMNS = ["received_at", "record_id"]

ACCEPTED_FILTER = "status = 'accepted'"


def classify_records(
    records: DataFrame, tables: Sequence[str] = LANDED_TABLES
) -> DataFrame:
    """Parse each record into string columns `field_0`, `field_1`, etc. and add a `status`.

    The status is the first failed check, or `accepted`. Only rejected records keep the raw `line`.
    """
    schemas = [SCHEMAS[table] for table in tables]
    fields = [
        f"field_{i}" for i in range(max(len(schema.columns) for schema in schemas))
    ]

    def build_case_by_table(build_expr) -> str:
        branches = (f"WHEN {literal(s.name)} THEN {build_expr(s)}" for s in schemas)
        return f"CASE table_name {' '.join(branches)} END"

    def build_validity_condition(schema) -> str:
        return " AND ".join(map(csv_fields.is_valid, fields, schema.columns.values()))

    split_expr = f"if({csv_fields.has_valid_quoting('line')}, {csv_fields.split_fields('line')}, array())"
    field_exprs = {
        name: csv_fields.unquote_field(f"get(pieces, {i})")
        for i, name in enumerate(fields)
    }
    rejection_rules = {
        "unknown_table": f"table_name NOT IN ({literals(tables)})",
        "blank": "coalesce(trim(line), '') = ''",
        "bad_shape": f"size(pieces) <> {build_case_by_table(lambda schema: len(schema.columns))}",
        "header": f"field_0 = {build_case_by_table(lambda schema: literal(schema.key))}",
        "missing_key": "field_0 IS NULL",
        "bad_value": f"NOT {build_case_by_table(build_validity_condition)}",
    }
    # Use a generator to block predicate pushdown on `status`, which would repeat parsing per field.
    status = explode(array(case_when(rejection_rules, "accepted")))
    return (
        records.select("*", *alias_expressions(pieces=split_expr))
        .select("*", *alias_expressions(**field_exprs))
        .withColumn("status", status)
        .withColumn("line", expr(f"if({ACCEPTED_FILTER}, NULL, line)"))
        .select(*VERSION_COLUMNS, "table_name", "file_name", "line", "status", *fields)
    )


def filter_records_for_table(records: DataFrame, table: str) -> DataFrame:
    """Filter landing records to one target table and classify them."""
    return classify_records(records.filter(f"table_name = {literal(table)}"), [table])


def accepted(classified: DataFrame, table: str) -> DataFrame:
    """Return a table's accepted records, cast to its schema, with their `VERSION_COLUMNS`."""
    columns = SCHEMAS[table].columns.items()
    cast_exprs = {
        name: csv_fields.cast_field(f"field_{i}", dtype)
        for i, (name, dtype) in enumerate(columns)
    }
    accepted_records = classified.filter(
        f"{ACCEPTED_FILTER} AND table_name = {literal(table)}"
    )
    return accepted_records.select(*alias_expressions(**cast_exprs), *VERSION_COLUMNS)


def quarantine(store: Store, name: str, classified: DataFrame) -> None:
    """Append rejected records to `quarantine/<name>`, deduplicating redelivered records."""
    rejected = (
        classified.filter(f"NOT {ACCEPTED_FILTER}")
        .selectExpr(
            *VERSION_COLUMNS, "table_name", "file_name", "line", "status AS reason"
        )
        .distinct()
    )
    table = store.table(f"quarantine/{name}")
    if table.exists():
        rejected = rejected.join(table.read(), "record_id", "left_anti").select(
            *rejected.columns
        )
    table.append(rejected)
