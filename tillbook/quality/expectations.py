"""Data quality test runner. Failures are returned as result rows rather than raised."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillbook.functions.expressions import (
    Value,
    literal,
    literals,
    alias_expressions,
    explode_structs,
    struct_sql,
)
from tillbook.operators.joins import union_all


@dataclass(frozen=True)
class Expectations:
    """Column constraints for one table. Nulls fail only the `not_null` test."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[Value]] = field(default_factory=dict)


def run_tests(
    tables: Mapping[str, DataFrame], expectations_by_table: Mapping[str, Expectations]
) -> DataFrame:
    """Evaluate the expectations and return one row per table, column and test.

    `failures` counts rows for `not_null`, and distinct failing values for the other tests. All
    `not_null` and `accepted_values` tests for a table run in a single scan.
    """
    results = []
    for table, expectations in expectations_by_table.items():
        if expectations.not_null or expectations.accepted_values:
            results.append(_run_column_tests(tables[table], table, expectations))
        results += [
            _run_unique_test(tables[table], table, column)
            for column in expectations.unique
        ]
    return union_all(results).select("*", *alias_expressions(passed="failures = 0"))


def find_orphans(
    parent_df: DataFrame, column: str, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each child table's rows and distinct `column` values with no match in the parent.

    The parent and child tables are unioned and grouped by key. This handles skew: partial
    aggregation collapses a hot key before the shuffle, even if it covers a third of all rows.
    """
    sources = enumerate([parent_df, *child_tables.values()])
    tagged_dfs = [df.selectExpr(column, f"{i} AS source") for i, df in sources]
    count_exprs = {
        child: f"count_if(source = {i})" for i, child in enumerate(child_tables, 1)
    }
    orphans_df = (
        union_all(tagged_dfs)
        .filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(*alias_expressions(in_parent="min(source) = 0", **count_exprs))
        .filter("NOT in_parent")
    )
    return aggregate_to_rows(
        orphans_df,
        [
            struct_sql(
                table_name=literal(child),
                orphan_rows=f"coalesce(sum({child}), 0)",
                orphan_values=f"count_if({child} > 0)",
            )
            for child in child_tables
        ],
    )


def aggregate_to_rows(df: DataFrame, struct_exprs: Sequence[str]) -> DataFrame:
    """Evaluate structs of aggregates in a single pass over `df`, returning one row per struct."""
    return df.select(explode_structs(struct_exprs))


def _run_column_tests(
    df: DataFrame, table: str, expectations: Expectations
) -> DataFrame:
    struct_exprs = []
    for column in expectations.not_null:
        null_count = f"count(*) - count({column})"
        struct_exprs.append(
            _test_result_sql(
                table, column, "not_null", "count(*)", null_count, null_count
            )
        )
    for column, accepted_values in expectations.accepted_values.items():
        invalid_value = f"if({column} IN ({literals(accepted_values)}), NULL, {column})"
        count_exprs = (
            "count(*)",
            f"count({invalid_value})",
            f"count(DISTINCT {invalid_value})",
        )
        struct_exprs.append(
            _test_result_sql(table, column, "accepted_values", *count_exprs)
        )
    return aggregate_to_rows(df, struct_exprs)


def _run_unique_test(df: DataFrame, table: str, column: str) -> DataFrame:
    counts_df = df.groupBy(column).agg(*alias_expressions(copies="count(*)"))
    is_duplicate = f"copies > 1 AND {column} IS NOT NULL"
    count_exprs = (
        "coalesce(sum(copies), 0)",
        f"coalesce(sum(if({is_duplicate}, copies, 0)), 0)",
        f"count_if({is_duplicate})",
    )
    return aggregate_to_rows(
        counts_df, [_test_result_sql(table, column, "unique", *count_exprs)]
    )


def _test_result_sql(
    table: str,
    column: str,
    test_type: str,
    row_count: str,
    failing_rows: str,
    failures: str,
) -> str:
    return struct_sql(
        table_name=literal(table),
        column_name=literal(column),
        test=literal(test_type),
        row_count=row_count,
        failing_rows=failing_rows,
        failures=failures,
    )
