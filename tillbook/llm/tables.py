"""Helpers to read corpus tables, stage intermediate results and join with minimal text shuffling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillbook.session import apply_runtime_defaults
from tillbook.sources.scratch import materialize

# Number of hash slots in a key filter, which caps its broadcast at about a million integers.
KEY_FILTER_SLOTS = 1 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, setting the session's Arrow batch size for long texts if unset."""
    apply_runtime_defaults(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage and read it back, cleaning up its upstream shuffle files.

    This truncates the lineage, so only the current step is recomputed if an executor is lost.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize(df, label)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def row_key() -> Column:
    """Return an (id, text checksum) key that distinguishes rows even with null or duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("checksum"),
    )


def seeded_uniform(key: Column | str, seed: int | str) -> Column:
    """Return a uniform value in the open interval (0, 1), determined only by `key` and `seed`."""
    return (shiftrightunsigned(xxhash64(lit(seed), key), 12) + 0.5) / float(1 << 52)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Keep rows whose key is in `keys_df` without shuffling `df`. May return false positives."""
    return _filter_by_slot(df, keys_df, join_key, "left_semi")


def only(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Semi join `df` with `keys_df`, shuffling only the rows that may match."""
    return prefilter_by_keys(df, keys_df, join_key).join(
        keys_df.select(join_key), join_key, "left_semi"
    )


def prefiltered_anti_join(
    df: DataFrame, keys_df: DataFrame, join_key: str
) -> DataFrame:
    """Anti join `df` with `keys_df`, shuffling only the rows that may match."""
    false_positives = prefilter_by_keys(df, keys_df, join_key).join(
        keys_df.select(join_key), join_key, "left_anti"
    )
    return _filter_by_slot(df, keys_df, join_key, "left_anti").unionByName(
        false_positives
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` rows of `labels` by id hash and join them to their texts."""
    sorted_labels = (
        labels.dropna().distinct().orderBy(xxhash64("doc_id"), *labels.columns)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    return texts.join(broadcast(sorted_labels.limit(max_rows)), "doc_id")


def _filter_by_slot(
    df: DataFrame, keys_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    def hash_slot(table: DataFrame) -> Column:
        return pmod(xxhash64(table[join_key].cast("string")), lit(KEY_FILTER_SLOTS))

    occupied_slots = broadcast(
        keys_df.select(hash_slot(keys_df).alias("taken_slot")).distinct()
    )
    return df.join(occupied_slots, hash_slot(df) == occupied_slots["taken_slot"], how)
