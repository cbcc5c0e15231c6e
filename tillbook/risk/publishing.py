"""Publish the explained predictions for dashboards."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tillbook.functions.expressions import alias_expressions
from tillbook.operators.distribution import cluster_for_write
from tillbook.operators.joins import cross_join_aggregates
from tillbook.risk.features import CASE, NEXT_YEAR_RATE
from tillbook.risk.workspace import RiskWorkspace
from tillbook.session import run_concurrently


def publish(workspace: RiskWorkspace, source: RiskWorkspace | None = None) -> DataFrame:
    """Overwrite the three published tables with the outputs of `source` (default: `workspace`).

    Returns a summary of the published data per fiscal year.
    """
    store = workspace.store
    loaded_at = lit(datetime.now(UTC))
    predictions_df, drivers_df, importance_df = (
        _nullify_non_finite((source or workspace).read(f"outputs/{name}")).withColumn(
            "loaded_at", loaded_at
        )
        for name in ("explained_predictions", "top_drivers", "feature_importance")
    )
    predictions_table = store.table("published/predictions", "fiscal_year")
    predictions_df, drivers_df, importance_df = run_concurrently(
        store.spark,
        partial(predictions_table.replace, cluster_for_write(predictions_df, *CASE)),
        partial(store.table("published/top_drivers").replace, drivers_df),
        partial(store.table("published/feature_importance").replace, importance_df),
    )

    driver_aggs = alias_expressions(driver_rows="count(*)")
    importance_aggs = alias_expressions(
        features="count(*)", max_importance="max(mean_abs_shap_value)"
    )
    totals = cross_join_aggregates(
        predictions_df.select(*_summary_aggregates()),
        drivers_df.select(*driver_aggs),
        importance_df.select(*importance_aggs),
    )
    workspace.output.report(published_risk_totals=totals)

    yearly_stats = predictions_df.groupBy("fiscal_year").agg(*_summary_aggregates())
    driver_counts = drivers_df.groupBy("fiscal_year").agg(*driver_aggs)
    leading_columns = ["fiscal_year", "row_count", "driver_rows"]
    summary = yearly_stats.join(driver_counts, "fiscal_year", "left").fillna(
        0, ["driver_rows"]
    )
    return summary.select(
        *leading_columns, *yearly_stats.drop(*leading_columns).columns
    )


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace infinite and NaN values with null, since dashboards cannot display them."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns(
        {
            name: expr(f"if(abs({name}) < double('inf'), {name}, NULL)")
            for name in float_columns
        }
    )


def _summary_aggregates() -> list[Column]:
    return alias_expressions(
        row_count="count(*)",
        distinct_stores="count(DISTINCT store_id)",
        distinct_categories="count(DISTINCT category)",
        rows_with_outcome=f"count({NEXT_YEAR_RATE})",
        rows_without_outcome=f"count_if({NEXT_YEAR_RATE} IS NULL)",
        avg_risk_probability="avg(risk_probability)",
        predicted_high_risk_count="count_if(predicted_high_margin_risk = 1)",
    )
