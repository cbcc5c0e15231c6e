"""Quality selection by importance resampling (Xie et al., 2023).

Two generative models of hashed unigrams and bigrams are fitted, one on target text and one on all
raw text. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel
noise to the log weights and taking the top k gives a weighted sample without replacement.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
)

from tillbook.llm.chunks import (
    GOLDEN_RATIO_64,
    Chunk,
    to_utf8_bytes,
    build_byte_class_table,
    iter_chunks,
    mix,
    segment_sums,
)
from tillbook.llm.tables import (
    sample_labelled_documents,
    seeded_uniform,
    staged,
    text_or_empty,
)
from tillbook.operators.quantiles import exact_quantiles

# Short texts carry little signal, so require strong evidence before counting one as low quality.
DECISIVE_ODDS = 10_000

# A token is an alphanumeric run or a punctuation run. Case is preserved as a quality signal.
_TOKEN_KINDS = build_byte_class_table(
    lambda byte: (
        0 if byte.isspace() else 1 if byte.isalnum() or not byte.isascii() else 2
    )
)
# Target pseudocount per bucket, which smooths its ratio towards the prior ratio.
_PRIOR_COUNT = 20
_CALIBRATION_STEPS = 50


def importance_resample(
    documents: DataFrame,
    target: DataFrame,
    keep: int | None = None,
    min_share: float = 0.0,
    bucket_bits: int = 14,
    seed: int = 0,
) -> DataFrame:
    """Score and sample documents, adding `log_weight`, `gumbel_key` and `selected` columns.

    `target` holds examples of the desired `text`, and `keep` is the sample size. By default, the
    number rejected equals the number of documents that are at least `DECISIVE_ODDS` times likelier
    under the raw model than the target model, but at least a `min_share` fraction is selected. Rows
    tied at the threshold, such as duplicates, are all selected.

    Null texts and texts without tokens have a null weight and are never selected. If there is no
    target text, all other documents have equal weight. The noise is a hash of `doc_id`, so results
    are deterministic. Existing columns with the same names as the added ones are overwritten. The
    result is a projection, so no text is shuffled.
    """
    log_ratios = compute_log_ratios(
        count_ngrams(target, bucket_bits), count_ngrams(documents, bucket_bits)
    )
    noise = -log(-log(seeded_uniform("doc_id", f"resample {seed}")))
    scored = documents.withColumn("log_weight", _log_weight(log_ratios, bucket_bits))
    scored = scored.withColumn("gumbel_key", col("log_weight") + noise)

    gumbel_keys = staged(scored.select("log_weight", "gumbel_key"), "gumbel-keys")
    is_plausible = col("log_weight") > -math.log(DECISIVE_ODDS)
    n_keys, n_plausible = gumbel_keys.agg(
        count("gumbel_key"), count_if(is_plausible)
    ).first()
    sample_size = (
        max(n_plausible, math.ceil(min_share * n_keys)) if keep is None else keep
    )
    meets_threshold = col("gumbel_key") >= _find_top_k_threshold(
        gumbel_keys, n_keys, sample_size
    )
    return scored.withColumn("selected", coalesce(meets_threshold, lit(False)))


def resample_by_labels(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DataFrame:
    """Run `importance_resample` with the documents labelled `quality` 1 as the target.

    The target model is fitted on at most `max_examples` of them, and their fraction of `labels` is
    used as `min_share`. The raw model and the selection threshold use all documents.
    """
    is_positive = col("quality") == 1
    target = sample_labelled_documents(
        documents, labels.filter(is_positive).select("doc_id"), max_examples
    )
    positive_rate = labels.agg(avg(is_positive.cast("int"))).first()[0]
    return importance_resample(documents, target, min_share=positive_rate or 0.0)


def count_ngrams(documents: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count n-grams per hash bucket, pre-aggregating each partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bucket_bits, np.int64)
        for batch in batches:
            for chunk in iter_chunks(to_utf8_bytes(batch["text"])):
                buckets, _ = _ngram_buckets(chunk, bucket_bits)
                counts += np.bincount(buckets.ravel(), minlength=len(counts))
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    partial_counts = documents.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = np.zeros(1 << bucket_bits)
    for bucket, total in partial_counts.groupBy("bucket").sum("count").collect():
        totals[bucket] = total
    return totals


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target to raw probability for each bucket.

    Ratios are smoothed towards a prior ratio, more strongly for low counts. Otherwise a small
    target sample would penalise a document for every rare n-gram the sample happens to lack. The
    prior ratio is calibrated so that the target probabilities sum to 1.
    """
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    prior_ratio = 1.0
    for _ in range(_CALIBRATION_STEPS):
        ratios = (target_counts + _PRIOR_COUNT) / (
            raw_probs * target_counts.sum() + _PRIOR_COUNT / prior_ratio
        )
        prior_ratio /= raw_probs @ ratios
    return np.log(ratios / (raw_probs @ ratios))


def _ngram_buckets(chunk: Chunk, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of each token and the bigram ending at it, plus per-text token bounds."""
    starts, ends = chunk.tokens(_TOKEN_KINDS)
    tokens = chunk.hashes(starts, ends)
    bounds = chunk.bounds(starts)
    prev_tokens = np.roll(tokens, 1)
    prev_tokens[bounds[bounds < len(tokens)]] = 0
    # All bigrams of two equal tokens share one hash, so repetition is detected for any word.
    bigrams = np.where(
        prev_tokens == tokens,
        GOLDEN_RATIO_64,
        mix(prev_tokens * GOLDEN_RATIO_64 + tokens),
    )
    return (np.stack([tokens, bigrams]) >> (64 - bucket_bits)).view(np.int64), bounds


def _log_weight(log_ratios: np.ndarray, bucket_bits: int) -> Column:
    @arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        weights = np.full(len(texts), np.nan)
        for chunk in iter_chunks(to_utf8_bytes(texts)):
            buckets, bounds = _ngram_buckets(chunk, bucket_bits)
            sums = segment_sums(log_ratios[buckets].sum(axis=0), bounds)
            weights[chunk.rows] = np.where(np.diff(bounds) > 0, sums, np.nan)
        return pa.array(weights, mask=np.isnan(weights))

    return log_weight(text_or_empty())


def _find_top_k_threshold(gumbel_keys: DataFrame, n_keys: int, k: int) -> float:
    """Return a threshold that separates the top `k` of `n_keys` Gumbel keys from the rest."""
    if k >= n_keys:
        return -math.inf
    if k <= 0:
        return math.inf
    quantile = (n_keys - k - 0.5) / (n_keys - 1)
    return exact_quantiles(gumbel_keys, ["gumbel_key"], [quantile])["gumbel_key"][0]
