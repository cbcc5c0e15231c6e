"""Build a training mix from raw documents in five stages, materializing the output of each.

Each stage takes the Spark session, the previous stage's output and the corpus directory, which also
contains the `labels` and `benchmark` tables. Every stage but the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tillbook.llm.decontamination import decontaminate
from tillbook.llm.jobs import DEFAULT_MIX_CONFIG
from tillbook.llm.mixing import mix_sources
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.personal_data import sanitise
from tillbook.llm.quality import resample_by_labels
from tillbook.llm.tables import read_table, staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling towards documents labelled good. Drop null and blank text."""
    scored_df = resample_by_labels(
        _with_row_struct(docs), read_table(spark, sf_dir, "labels")
    )
    return scored_df.filter("selected").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping only the first row per group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Null text is kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and recompute `n_chars` for the masked rows. No rows are dropped."""
    text = col("sanitised_text")
    n_chars = when(size("spans") > 0, length(text)).otherwise(col("row.n_chars"))
    row = col("row").withField("text", text).withField("n_chars", n_chars)
    return sanitise(_with_row_struct(docs)).select(row.alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample to the default source mix, adding a zero-based `copy` index."""
    return mix_sources(docs, **DEFAULT_MIX_CONFIG)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, staging each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with columns an operator adds."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
