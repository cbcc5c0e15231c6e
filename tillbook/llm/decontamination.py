"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each sliding window is fingerprinted by its word k-gram with the minimum hash. Texts that share a
full window select the same k-gram, so a join on these sparse fingerprints finds every shared
window. Each hit is then extended to the surrounding windows and verified word for word.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    size,
    split,
    struct,
)

from tillbook.llm.chunks import (
    Chunk,
    to_utf8_bytes,
    build_byte_class_table,
    iter_chunks,
    expand_group_indices,
    hash_ngrams,
    window_minima,
)
from tillbook.llm.tables import row_key, staged, text_or_empty, prefiltered_anti_join
from tillbook.operators.joins import join_aggregate

WINDOW_WORDS = 13

_WORD_BYTE_TABLE = build_byte_class_table(
    lambda byte: byte.isalnum() or not byte.isascii()
)
_HIT_TYPE = pa.struct(
    {"fingerprint": pa.int64(), "position": pa.int64(), "context": pa.string()}
)


class _ChunkWords:
    """The words in a chunk, indexed consecutively across all of its texts."""

    def __init__(self, chunk: Chunk):
        self._content = chunk.content
        self._starts, self._ends = chunk.tokens(_WORD_BYTE_TABLE)
        self._hashes = chunk.hashes(self._starts, self._ends)
        self.bounds = chunk.bounds(self._starts)
        self.text_of, _ = expand_group_indices(np.diff(self.bounds))

    def winnow(self, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, selected k-gram start and hash of each `span`-word window in a text."""
        ngram_size = (span + 1) // 2
        ngram_hashes = hash_ngrams(self._hashes, ngram_size)
        min_positions = window_minima(ngram_hashes, span - ngram_size + 1)
        starts = np.flatnonzero(
            self.text_of[: len(min_positions)] == self.text_of[span - 1 :]
        )
        return (
            starts,
            min_positions[starts],
            ngram_hashes[min_positions[starts]].view(np.int64),
        )

    def phrase(self, start: int, end: int) -> bytes:
        offsets = zip(self._starts[start:end].tolist(), self._ends[start:end].tolist())
        return b" ".join(
            self._content[word_start:word_end] for word_start, word_end in offsets
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = 5,
    filter_bits: int = 26,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `hit_words`, `item_ids` and `contaminated` per row.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. A window is
    `window` consecutive words of a `benchmark` item (item_id, text), or the whole item if shorter.
    A word is a hit if it is part of a matched window; `hit_words` lists the zero-based positions.
    A document is contaminated if it has hits that cover at least `min_percent` percent of its words.

    Fingerprints are prefiltered with a bitmap of 2 ** `filter_bits` bits before the join, so clean
    documents shuffle almost no data. A fuller bitmap has more false positives but the same result.

    Null and empty texts have no words in either input. Duplicate rows and rows with a null id each
    get their own result. Items with a null id produce hits but are omitted from `item_ids`.
    """
    return _score_contamination(
        documents, benchmark, window, min_percent, filter_bits
    ).select("key.doc_id", "n_words", "n_hit", "hit_words", "item_ids", "contaminated")


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = 5,
    filter_bits: int = 26,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    scores = _score_contamination(
        documents, benchmark, window, min_percent, filter_bits
    )
    contaminated_keys = staged(
        scores.filter("contaminated").select("key"), "contaminated"
    )
    keyed_df = documents.select(row_key().alias("key"), struct("*").alias("row"))
    return prefiltered_anti_join(keyed_df, contaminated_keys, "key").select("row.*")


def _score_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: int,
    filter_bits: int,
) -> DataFrame:
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    windows = staged(
        benchmark.select("item_id", text_or_empty().alias("text")).mapInArrow(
            partial(_extract_benchmark_windows, window),
            f"item_id {id_type}, span long, fingerprint long, lead long, phrase string",
        ),
        "benchmark-windows",
    )
    spans = sorted(row.span for row in windows.select("span").distinct().collect())
    bitmap_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(windows, filter_bits)
    )
    scanned_df = staged(
        documents.select(
            row_key().alias("key"), text_or_empty().alias("text")
        ).mapInArrow(
            partial(_scan, window, spans, bitmap_filter),
            "key struct<doc_id: long, checksum: int>, n_words long, "
            "hits array<struct<fingerprint: long, position: long, context: string>>",
        ),
        "fingerprint-hits",
    )

    hit_positions = "flatten(transform(collect_set(struct(start, last)), s -> sequence(s.start, s.last)))"
    matches = _extend_fingerprint_hits(scanned_df, windows, window).groupBy("key")
    matches = matches.agg(
        expr(f"array_sort(array_distinct({hit_positions})) AS hit_words"),
        expr("array_sort(collect_set(item_id)) AS item_ids"),
    )
    return (
        scanned_df.select("key", "n_words")
        .join(matches, "key", "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("hit_words", "item_ids")}
        )
        .withColumn("n_hit", size("hit_words").cast("long"))
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"),
        )
    )


def _extend_fingerprint_hits(
    scanned_df: DataFrame, windows: DataFrame, window: int
) -> DataFrame:
    """Return the document `key`, `start`, `last` and `item_id` of every matched window.

    Hits are first joined to the distinct window extents of their fingerprint, and the extended
    phrases are then joined to the items. This avoids a many-to-many join explosion on k-grams that
    are common to many items and documents.
    """
    length = size(split("phrase", " ")).alias("length")
    extents = windows.select("fingerprint", "lead", length).distinct()
    hits = scanned_df.select("key", inline("hits")).join(extents, "fingerprint")
    slice_start = (least("position", lit(window)) - col("lead") + 1).cast("int")
    extended_hits = hits.filter("position >= lead").select(
        "key",
        expr("position - lead AS start"),
        expr("position - lead + length - 1 AS last"),
        array_join(
            F.slice(
                split("context", " "), greatest(slice_start, lit(1)), col("length")
            ),
            " ",
        ).alias("phrase"),
    )
    items = windows.select("phrase", "item_id").distinct()
    return join_aggregate(extended_hits, items, ["phrase"], "inner")


def _guaranteed_span(length: int, window: int) -> int:
    """Return `window`, or round a shorter length down to a power of two to limit winnowing passes."""
    return window if length >= window else 1 << (length.bit_length() - 1)


def _extract_benchmark_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each window's `phrase`, `fingerprint` and `lead` (the selected k-gram's word offset)."""
    for batch in batches:
        for row, text in enumerate(to_utf8_bytes(batch["text"])):
            words = _ChunkWords(Chunk([text.lower()]))
            length = min(int(words.bounds[-1]), window)
            if not length:
                continue
            count, span = int(words.bounds[-1]) - length + 1, _guaranteed_span(
                length, window
            )
            starts, positions, fingerprints = (
                values[:count] for values in words.winnow(span)
            )
            phrases = [words.phrase(start, start + length) for start in starts]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take([row] * count),
                    "span": np.full(count, span),
                    "fingerprint": fingerprints,
                    "lead": positions - starts,
                    "phrase": pa.array(phrases, pa.binary()).view(pa.string()),
                }
            )


def _build_bitmap_filter(windows: DataFrame, filter_bits: int) -> np.ndarray:
    """Build a bitmap of 64-bit words, setting the bit indexed by each fingerprint's low bits."""
    bitmap = np.zeros(max((1 << filter_bits) // 64, 1), np.int64)
    nonzero_cells = (
        windows.groupBy(
            expr(f"shiftright(fingerprint, 6) & {len(bitmap) - 1}").alias("cell")
        )
        .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap


def _scan(
    window: int,
    spans: Sequence[int],
    known: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's word count and the fingerprints that pass the filter, with context."""
    bitmap = known.value
    for batch in batches:
        for chunk in iter_chunks(
            [text.lower() for text in to_utf8_bytes(batch["text"])]
        ):
            words = _ChunkWords(chunk)
            candidates = set()
            for span in spans:
                _, positions, fingerprints = words.winnow(span)
                is_candidate = (
                    bitmap[(fingerprints >> 6) & (len(bitmap) - 1)]
                    >> (fingerprints & 63)
                ) & 1 == 1
                candidates.update(
                    zip(
                        positions[is_candidate].tolist(),
                        fingerprints[is_candidate].tolist(),
                    )
                )

            hits = [[] for _ in range(chunk.count)]
            for position, fingerprint in sorted(candidates):
                text_index = words.text_of[position]
                start, end = words.bounds[text_index : text_index + 2].tolist()
                context = words.phrase(
                    max(position - window, start), min(position + window, end)
                )
                hits[text_index].append(
                    (fingerprint, position - start, context.decode(errors="replace"))
                )
            yield pa.record_batch(
                {
                    "key": batch["key"][chunk.rows],
                    "n_words": np.diff(words.bounds),
                    "hits": pa.array(hits, pa.list_(_HIT_TYPE)),
                }
            )
