"""Report jobs that each apply one operator to a corpus directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars) and, for jobs that need them,
`labels` (doc_id, quality, toxic), `benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    transform,
)

from tillbook.llm.decontamination import find_contamination
from tillbook.llm.mixing import build_mix_plan
from tillbook.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from tillbook.llm.page_templates import extract_main_text
from tillbook.llm.personal_data import ENTITY_RULES, sanitise
from tillbook.llm.quality import resample_by_labels
from tillbook.llm.repeated_spans import remove_repeated_spans
from tillbook.llm.tables import read_table
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.toxicity import fit_toxicity

# Weights cycle through 3, 1, 2 over the sources in name order. The budget is 150% of the total word
# count, and no source is used more than twice.
DEFAULT_MIX_CONFIG = {
    "weights": (3, 1, 2),
    "budget": 1.5,
    "max_repeats": 2,
    "draws": 32,
}


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII counts and spans per document, including spans of terms that could reveal PII."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s.kind, s.start, s.end)
        )
        return array_join(span_strings, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_RULES
        ),
        sha2(format_spans(filter_spans(*ENTITY_RULES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the default source mix."""
    return build_mix_plan(
        read_table(spark, data_dir, "documents"), **DEFAULT_MIX_CONFIG
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by similarity to those labelled high quality and flag the selected ones."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_by_labels(documents, labels).selectExpr(
        "doc_id", "log_weight", "gumbel_key", "selected AS kept"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85% of their three-word shingles and flag one per group to keep."""
    documents = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        documents, SimilarityConfig(words=3, percent=85)
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed as 50-byte duplicates of earlier documents."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of about 20% of ids for testing."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scored_df = fit_toxicity(documents, labels.filter(~is_held_out)).score(documents)
    predicted = expr("int(score >= 0.5) AS predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and hash of the matched item ids."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = array_sort(col("item_ids").cast("array<string>"))
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def token_count_report(
    spark: SparkSession,
    data_dir: str,
    model_file: str | None = None,
    max_tokens: int = 4096,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the `max_tokens` context limit."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), model_file)
    return counts.withColumn("over_limit", col("n_tokens") > max_tokens)
