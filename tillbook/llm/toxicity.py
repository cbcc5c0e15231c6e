"""A fastText-style toxicity classifier (Joulin et al., 2017).

Each text is represented as a bag of words and character n-grams, hashed into buckets. The bucket
embeddings are averaged and fed to a linear softmax layer, and both layers are trained jointly. An
unseen misspelling still shares most n-grams, and so most embeddings, with the correct word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, coalesce, col, lit, log, try_divide

from tillbook.llm.chunks import (
    GOLDEN_RATIO_64,
    NON_SPACE,
    Chunk,
    to_utf8_bytes,
    iter_chunks,
    expand_group_indices,
    find_runs,
)
from tillbook.llm.tables import sample_labelled_documents, staged, text_or_empty

_BUCKET_BITS = 21
# Sizes are in bytes. Eight bytes fit six characters with two accented, or four characters in most
# other alphabets.
_NGRAM_SIZES = range(3, 9)
# A document counts fully towards a subword's document frequency if the subword occurs at least once
# per this many words, and proportionally less otherwise.
_PASSAGE_WORDS = 150
# Fractional counts are stored as integer thousandths so that sums do not depend on partitioning.
_FREQUENCY_SCALE = 1000
# Critical value of the G statistic at p = 0.01.
_G_TEST_CRITICAL_VALUE = 6.63
# Other symbols are preserved because they substitute for letters in obfuscated words.
_SEPARATORS = b'\t\n\v\f\r.,;:!?"()[]{}<>|/'
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    Training uses at most `max_examples` labelled rows, sampled by a hash of their ids. Only the top
    `vocabulary` buckets by association with the label get an embedding; the rest are treated as
    zero vectors. This caps the feature matrix at max_examples * vocabulary values regardless of
    text length, and avoids overfitting when there are only a few hundred labels. The L2 `penalty`
    is relative to the summed loss, so its effect decreases as the training set grows.
    """

    max_examples: int = 12_000
    vocabulary: int = 512
    dimensions: int = 8
    steps: int = 200
    learning_rate: float = 0.05
    penalty: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier.

    `buckets` is sorted ascending. `embeddings` has one row per bucket, and `output` has one column
    per class.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        mean_embeddings = [
            features @ self.embeddings
            for _, features in _vectorise_texts(texts, self.buckets)
        ]
        return _softmax(np.concatenate(mean_embeddings) @ self.output + self.bias)[:, 1]

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the `score` column, computed solely from each row's full `text`.

        Null and empty texts get the same score as a text with no in-vocabulary subwords.
        """

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts), pa.float64())

        return documents.withColumn("score", toxicity(text_or_empty()))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 or 0 in `labels` (doc_id, toxic).

    Null labels and ids are skipped, and duplicate labels count once. With no examples, every score
    is 0.5. Spark counts and ranks the subwords; only the small feature matrix is fitted in NumPy.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    sample = sample_labelled_documents(documents, valid_labels, config.max_examples)
    examples = staged(
        sample.withColumn("doc_id", col("doc_id").cast("long")), "examples"
    )
    buckets = _select_significant_buckets(examples, config.vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, vectors in _vectorise_texts(batch["text"], buckets):
                packed = pa.array([vector.tobytes() for vector in vectors], pa.binary())
                yield batch.select(["doc_id", "toxic"])[row_slice].append_column(
                    "bag", packed
                )

    encoded = examples.mapInArrow(
        encode, "doc_id long, toxic int, bag binary"
    ).toArrow()
    encoded = encoded.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    features = np.frombuffer(b"".join(encoded["bag"].to_pylist()), np.float32)
    params = train(
        features.reshape(len(encoded), len(buckets)),
        encoded["toxic"].to_numpy(),
        config,
    )
    return ToxicityModel(buckets, *params)


def train(
    features: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> list[np.ndarray]:
    """Minimise mean cross-entropy with Adam and return the embeddings, output weights and bias.

    To offset class imbalance, each class's total weight is proportional to the square root of its
    size.
    """
    # Toxic subwords make up a tiny fraction of a text, so scale each feature by its mean nonzero
    # frequency in the toxic examples.
    toxic_features = features[labels == 1]
    scale = np.maximum((toxic_features > 0).sum(axis=0), 1) / np.maximum(
        toxic_features.sum(axis=0), 1e-9
    )
    inputs = features * scale.astype(np.float32)
    targets = np.eye(2, dtype=np.float32)[labels]
    sample_weights = 1 / np.sqrt(targets.sum(axis=0)[labels, None])
    sample_weights /= sample_weights.sum()
    weight_decay = config.penalty / max(len(labels), 1)
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((features.shape[1], config.dimensions), np.float32)
    output = rng.normal(0, 0.1, (config.dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)

    params = [embeddings, output, bias]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        mean_embeddings = inputs @ embeddings
        error = (_softmax(mean_embeddings @ output + bias) - targets) * sample_weights
        gradients = [
            inputs.T @ (error @ output.T) + weight_decay * embeddings,
            mean_embeddings.T @ error + weight_decay * output,
            error.sum(axis=0),
        ]
        for param, gradient, first_moment, second_moment in zip(
            params, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            gradient_rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
            param -= learning_rate * first_moment / (1 - 0.9**step) / gradient_rms
    return [embeddings * scale[:, None], output, bias]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _normalise_texts(texts: pa.Array) -> Iterator[Chunk]:
    """Return chunks of lower-cased texts in which every word has a space on both sides."""
    lowercased = (
        text.decode(errors="replace").lower().encode() for text in to_utf8_bytes(texts)
    )
    return iter_chunks([b" %s " % text.translate(_TO_SPACES) for text in lowercased])


def _hash_subwords(chunk: Chunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (positions, bucket ids) for whole words, then for each n-gram size."""
    starts, ends = chunk.tokens(NON_SPACE)
    yield starts, (chunk.hashes(starts, ends) >> (64 - _BUCKET_BITS)).view(np.int64)

    byte_windows = chunk.eight_bytes().copy()
    in_word = np.frombuffer(chunk.content.translate(NON_SPACE), bool)
    is_valid_ngram = np.ones(len(byte_windows), bool)
    for size in _NGRAM_SIZES:
        is_valid_ngram &= in_word[size - 2 : size - 2 + len(byte_windows)]
        positions = np.flatnonzero(is_valid_ngram)
        hashes = (byte_windows[positions] & ((1 << 8 * size) - 1)) * GOLDEN_RATIO_64
        yield positions, (hashes >> (64 - _BUCKET_BITS)).view(np.int64)


def _vectorise_texts(
    texts: pa.Array, buckets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk's row slice and its texts' relative subword frequencies over `buckets`."""
    in_vocabulary = np.zeros(1 << _BUCKET_BITS, bool)
    in_vocabulary[buckets] = True
    for chunk in _normalise_texts(texts):
        counts = np.zeros((chunk.count, len(buckets)))
        totals = np.zeros(chunk.count)
        for positions, bucket_ids in _hash_subwords(chunk):
            bounds = chunk.bounds(positions)
            hits = np.flatnonzero(in_vocabulary[bucket_ids])
            row_indices = np.searchsorted(bounds, hits, "right") - 1
            np.add.at(
                counts, (row_indices, np.searchsorted(buckets, bucket_ids[hits])), 1
            )
            totals += np.diff(bounds)
        yield chunk.rows, (counts / np.maximum(totals, 1)[:, None]).astype(np.float32)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute document frequencies per bucket and class, scaled by `_FREQUENCY_SCALE`.

    Counts are length-normalised. A long text contains almost every subword, so binary presence
    would mostly measure length.
    """
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int64)
    for batch in batches:
        for chunk in _normalise_texts(batch["text"]):
            word_counts = np.diff(chunk.bounds(chunk.tokens(NON_SPACE)[0]))
            keys = [
                expand_group_indices(np.diff(chunk.bounds(positions)))[0]
                << _BUCKET_BITS
                | bucket_ids
                for positions, bucket_ids in _hash_subwords(chunk)
            ]
            keys = np.sort(np.concatenate(keys))
            run_starts, occurrences = find_runs(keys)
            row_indices, bucket_ids = np.divmod(keys[run_starts], 1 << _BUCKET_BITS)
            weights = np.minimum(
                _FREQUENCY_SCALE
                * _PASSAGE_WORDS
                * occurrences
                // word_counts[row_indices],
                _FREQUENCY_SCALE,
            )
            labels = batch["toxic"][chunk.rows].to_numpy().astype(np.int64)
            np.add.at(
                counts.ravel(),
                labels[row_indices] << _BUCKET_BITS | bucket_ids,
                weights,
            )
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _select_significant_buckets(examples: DataFrame, limit: int) -> np.ndarray:
    """Select up to `limit` buckets most significantly over-represented in toxic texts (G-test)."""
    toxic_rate = examples.agg(avg("toxic")).first()[0] or 0.0
    frequencies = examples.mapInArrow(
        _count_document_frequencies, "bucket long, clean long, toxic long"
    )
    counts = frequencies.groupBy("bucket").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )
    toxic = col("toxic") / _FREQUENCY_SCALE
    clean = col("clean") / _FREQUENCY_SCALE
    g_statistic = 2 * sum(
        coalesce(count * log(try_divide(count, (toxic + clean) * prior)), lit(0.0))
        for count, prior in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    significant = counts.filter(
        (toxic > (toxic + clean) * toxic_rate) & (g_statistic >= _G_TEST_CRITICAL_VALUE)
    )
    top_rows = significant.orderBy(g_statistic.desc(), "bucket").limit(limit).collect()
    return np.array(sorted(row.bucket for row in top_rows), np.int64)
