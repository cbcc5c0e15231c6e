"""Entry points for multi-step pipeline jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.expressions import map_column_values, alias_expressions
from tillbook.plans.build import build_warehouse
from tillbook.plans.corrections import apply_corrections
from tillbook.plans.refresh import build_refresh_stages
from tillbook.plans.run_log import RunLog
from tillbook.quality.reconciliation import count_table_rows
from tillbook.sources.stored import Store
from tillbook.warehouse.models import Warehouse
from tillbook.warehouse.storage import get_model_layer


def warehouse_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all staging views, enriched tables and marts, and return their row counts."""
    models = build_warehouse(Warehouse(spark, data_dir), Store(spark, output_dir))
    layer = map_column_values(
        "model", {model: get_model_layer(model) for model in models}
    )
    return count_table_rows(models, "model").select(
        *alias_expressions(layer=layer), "*"
    )


def warehouse_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply landed corrections to the stored warehouse and report the resulting restatements."""
    return apply_corrections(Store(spark, output_dir), data_dir)


def full_refresh(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Run the full pipeline from CSV files to published predictions, and return the run log.

    After an interruption or failure, the next call with the same `output_dir` resumes at the first
    incomplete stage. Disable `resume` if the input files have changed since then.
    """
    store = Store(spark, output_dir)
    log = RunLog(store)
    log.run(build_refresh_stages(store, csv_dir), resume)
    return log.read()
