"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import MissingInputError
from tillbook.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise MissingInputError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory that is cleaned up on application exit."""
    return f"{_application_folder(spark)}/{label}-{uuid4().hex}"


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back, so it is computed only once.

    Unlike a cache, the copy survives executor loss, and its file size tells Spark whether it is
    small enough to broadcast.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def materialized(
    spark: SparkSession, batch: DataFrame, label: str
) -> Iterator[DataFrame]:
    """Materialize a micro-batch and delete the copy when the context exits.

    It is read back through `spark` because the stream's own session has adaptive query execution
    disabled.
    """
    with Folder(spark, _application_folder(spark)).temporary_child(label) as path:
        batch.write.parquet(path)
        yield spark.read.schema(batch.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set a checkpoint directory if unset, so iterative MLlib estimators can truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))


def _application_folder(spark: SparkSession) -> str:
    root = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Folder(spark, root).child_until_exit(
            "tillbook"
        )
    return _application_folders[cache_key]
