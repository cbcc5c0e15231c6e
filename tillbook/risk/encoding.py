"""Encode columns as model features, using statistics from the training data only.

An encoding stores a few statistics per column and is applied as plain SQL. MLlib's imputer and
scaler are avoided because they use an approximate median and the sample standard deviation
rather than the population standard deviation.
"""

import zlib
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillbook.functions.expressions import (
    literal,
    literals,
    alias_expressions,
    explode_structs,
    struct_sql,
)
from tillbook.operators.quantiles import exact_quantiles
from tillbook.session import run_concurrently

_VALUES_PER_BUCKET = 8


@dataclass(frozen=True)
class NumericColumn:
    """A numeric column encoded as a single imputed, centred and scaled feature."""

    name: str
    fill: float
    mean: float = 0.0
    scale: float = 1.0

    def inputs(self, expr: str) -> dict[str, str]:
        return {self.name: f"({self._centred(expr)} * {literal(1 / self.scale)})"}

    def weighted(self, expr: str, weights: Mapping[str, float]) -> str:
        return f"({self._centred(expr)} * {literal(weights[self.name] / self.scale)})"

    def _centred(self, expr: str) -> str:
        return (
            f"(coalesce(double({expr}), {literal(self.fill)}) - {literal(self.mean)})"
        )


@dataclass(frozen=True)
class CategoricalColumn:
    """A one-hot encoded column with features named like `region=West`. Unseen values give zeros."""

    name: str
    fill: str | None
    values: list[str] | list[int]

    def inputs(self, expr: str) -> dict[str, str]:
        imputed = self._filled(expr)
        return {
            f"{self.name}={v}": f"double({imputed} <=> {literal(v)})"
            for v in self.values
        }

    def one_hot(self, expr: str) -> str:
        """Return SQL for the one-hot array. Its generated code does not grow with cardinality."""
        indicator_sql = f"known -> double(known <=> {self._filled(expr)})"
        return f"transform(array({literals(self.values)}), {indicator_sql})"

    def weighted(self, expr: str, weights: Mapping[str, float]) -> str:
        weights_sql = literals(
            float(weights[f"{self.name}={value}"]) for value in self.values
        )
        return f"array({weights_sql}, 0D)[{self.position(expr)}]"

    def position(self, expr: str) -> str:
        """Return SQL for a value's category index; unseen values map to `len(self.values)`.

        Spark map lookups are linear scans, so the values are hash-bucketed into many small maps.
        """
        buckets = [[] for _ in range(len(self.values) // _VALUES_PER_BUCKET + 1)]
        for index, value in enumerate(map(str, self.values)):
            buckets[zlib.crc32(value.encode()) % len(buckets)] += [value, index]
        maps_sql = ", ".join(f"map({literals(entries)})" for entries in buckets)
        key_sql = f"string({self._filled(expr)})"
        bucket_sql = f"int(coalesce(crc32({key_sql}), 0) % {len(buckets)})"
        return (
            f"coalesce(array({maps_sql})[{bucket_sql}][{key_sql}], {len(self.values)})"
        )

    def _filled(self, expr: str) -> str:
        return f"coalesce({expr}, {literal(self.fill)})"


@dataclass(frozen=True)
class Encoding:
    numeric: list[NumericColumn]
    categorical: list[CategoricalColumn]

    @classmethod
    def fit(cls, train_df: DataFrame, excluded: Iterable[str] = ()) -> "Encoding":
        """Fit an encoding that imputes the median or mode. All-null columns are skipped."""
        numeric_cols, categorical_cols = split_columns_by_type(train_df, excluded)
        return cls(
            *run_concurrently(
                train_df.sparkSession,
                lambda: _fit_numeric(train_df, numeric_cols),
                lambda: _fit_categorical(train_df, categorical_cols),
            )
        )

    @classmethod
    def from_json(cls, document: dict) -> "Encoding":
        return cls(
            [NumericColumn(**column) for column in document["numeric"]],
            [CategoricalColumn(**column) for column in document["categorical"]],
        )

    def to_json(self) -> dict:
        return asdict(self)

    @property
    def columns(self) -> list[str]:
        return [column.name for column in (*self.numeric, *self.categorical)]

    def inputs(self, overrides: Mapping[str, str] | None = None) -> dict[str, str]:
        """Return each feature's SQL by name. `overrides` maps columns to substitute expressions."""
        overrides = overrides or {}
        return {
            name: sql
            for column in (*self.numeric, *self.categorical)
            for name, sql in column.inputs(
                overrides.get(column.name, column.name)
            ).items()
        }

    def weighted(
        self, weights: Mapping[str, float], overrides: Mapping[str, str] | None = None
    ) -> dict[str, str]:
        """Return SQL for the weighted sum of each column's features.

        This generates far less code than weighting each feature separately.
        """
        overrides = overrides or {}
        return {
            column.name: column.weighted(
                overrides.get(column.name, column.name), weights
            )
            for column in (*self.numeric, *self.categorical)
        }

    def unscaled(self) -> "Encoding":
        """Return a copy without numeric standardization, for tree models."""
        return Encoding(
            [NumericColumn(c.name, c.fill) for c in self.numeric], self.categorical
        )

    def with_vector(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Add a `features` vector of all features and `extra_exprs`, sparse if that is smaller."""

        def to_named_columns(prefix: str, exprs: Iterable[str]) -> dict[str, Column]:
            return {f"{prefix}{index}": F.expr(sql) for index, sql in enumerate(exprs)}

        numeric_cols = to_named_columns(
            "_number_", Encoding(self.numeric, []).inputs().values()
        )
        extra_cols = to_named_columns("_extra_", extra_exprs)
        encoded = df.withColumns(numeric_cols | extra_cols)
        one_hot_cols = []
        for column in self.categorical:
            # OneHotEncoder drops the last category index, so unseen values become all zeros.
            metadata = {
                "ml_attr": {"type": "nominal", "num_vals": len(column.values) + 1}
            }
            index_col = f"_place_{column.name}"
            one_hot_col = f"_one_hot_{column.name}"
            index_expr = F.expr(column.position(column.name)).alias(
                index_col, metadata=metadata
            )
            encoded = encoded.select("*", index_expr)
            encoder = OneHotEncoder(inputCol=index_col, outputCol=one_hot_col)
            encoded = encoder.fit(encoded).transform(encoded)
            one_hot_cols.append(one_hot_col)
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *one_hot_cols, *extra_cols], outputCol="features"
        )
        assembled = assembler.transform(encoded).withMetadata("features", {})
        return assembled.select(*df.columns, "features")

    def one_row_per_input(self) -> Column:
        """Return a generator expression that unpivots the features into `feature` and `value`."""
        numeric_sql = (
            f"array({', '.join(Encoding(self.numeric, []).inputs().values())})"
        )
        values_sql = ", ".join(
            [numeric_sql, *(column.one_hot(column.name) for column in self.categorical)]
        )
        names_sql = f"cast(array({literals(self.inputs())}) AS array<string>)"
        pairs_sql = (
            f"arrays_zip({names_sql}, cast(concat({values_sql}) AS array<double>))"
        )
        return F.expr(f"inline({pairs_sql}) AS (feature, value)")


def feature_arrays_sql(exprs: Mapping[str, str]) -> str:
    """Return SQL for two array arguments: feature names and values. Both may be empty."""
    names_sql = f"cast(array({literals(exprs)}) AS array<string>)"
    return f"{names_sql}, cast(array({', '.join(exprs.values())}) AS array<double>)"


def split_columns_by_type(
    df: DataFrame, excluded: Iterable[str]
) -> tuple[list[str], list[str]]:
    """Return the numeric and categorical column names, omitting `excluded`."""
    fields = df.drop(*excluded).schema.fields
    numeric_cols = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    return numeric_cols, [
        field.name for field in fields if field.name not in numeric_cols
    ]


def compute_mean_and_stddev(df: DataFrame, exprs: Mapping[str, str]) -> dict[str, Row]:
    """Return each expression's `mean` and population standard `deviation`, exact for constants."""
    unpivoted = df.selectExpr(
        f"posexplode(array({', '.join(exprs.values())})) AS (source, value)"
    )
    is_constant = "min(value) = max(value)"
    stats = unpivoted.groupBy("source").agg(
        *alias_expressions(
            mean=f"if({is_constant}, min(value), avg(value))",
            deviation=f"if({is_constant}, 0, stddev_pop(value))",
        )
    )
    names = list(exprs)
    return {names[row.source]: row for row in stats.collect()}


def _fit_numeric(train_df: DataFrame, col_names: list[str]) -> list[NumericColumn]:
    medians = exact_quantiles(train_df, col_names, [0.5]) if col_names else {}
    imputed = [
        NumericColumn(name, median)
        for name, (median,) in medians.items()
        if median is not None
    ]
    stats = (
        compute_mean_and_stddev(train_df, Encoding(imputed, []).inputs())
        if imputed
        else {}
    )
    return [
        replace(
            column,
            mean=stats[column.name].mean,
            scale=stats[column.name].deviation or 1.0,
        )
        for column in imputed
    ]


def _fit_categorical(
    train_df: DataFrame, col_names: list[str]
) -> list[CategoricalColumn]:
    if not col_names:
        return []
    unpivot_expr = explode_structs(
        struct_sql(name=literal(name), value=f"string({name})") for name in col_names
    )
    # Safe to collect: one row per feature, so the result is no larger than the model itself.
    value_counts = (
        train_df.select(unpivot_expr)
        .dropna()
        .groupBy("name", "value")
        .count()
        .collect()
    )
    columns = []
    for name in col_names:
        counts = {
            value: count
            for source_col, value, count in value_counts
            if source_col == name
        }
        if counts:
            values = sorted(counts)
            columns.append(CategoricalColumn(name, max(values, key=counts.get), values))
    return columns
