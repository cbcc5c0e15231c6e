"""Exact substring deduplication using a suffix array built by bucket-pointer refinement.

Follows Schürmann and Stoye (2007), stopping at the minimum repeat length. Spark partitions the
suffixes into q-gram buckets, and each task refines its buckets until each contains only suffixes
with the same `length`-byte prefix.

A suffix is keyed by its minimiser: the q-gram with the smallest hash in its first `length` bytes.
Equal strings share a minimiser, as do about a dozen adjacent suffixes, which are shuffled together
as one segment. A first pass shuffles only bucket hashes, so text is shuffled only for buckets
shared by multiple documents.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillbook.llm.chunks import (
    GOLDEN_RATIO_64,
    Chunk,
    to_utf8_bytes,
    iter_chunks,
    expand_group_indices,
    find_runs,
    sliding_minimum,
)
from tillbook.llm.tables import staged, text_or_empty, prefiltered_anti_join
from tillbook.operators.joins import join_aggregate

# Refinement resolves hash collisions, so 48-bit bucket hashes are enough.
_BUCKET_MASK = (1 << 48) - 1
_INITIAL_PREFIX_BYTES = 8
_SUFFIXES_PER_BATCH = 100_000

_SEGMENT_SCHEMA = "bucket long, doc_id long, start long, end long, content binary"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})


def remove_repeated_spans(
    documents: DataFrame, length: int = 50, max_bucket_segments: int = 10_000
) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs in a document with a smaller id.

    For each row, return `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` (start, end)
    and the `kept` bytes, which may contain partial characters at span boundaries. Substrings are
    compared bytewise on the original input, so the earliest document always keeps its copy.

    To limit skew, a bucket with more than `max_bucket_segments` segments is split by rekeying each
    suffix on its full `length`-byte prefix. This does not affect the result.

    Null text is treated as empty. Rows with a null id are excluded from matching. Each id must
    identify a single text; duplicate rows each get that document's result. Other columns are
    ignored.
    """
    if length < 2 * _INITIAL_PREFIX_BYTES:
        raise ValueError(f"length must be at least {2 * _INITIAL_PREFIX_BYTES}")
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    exact_duplicates = staged(
        _find_exact_duplicate_spans(texts.dropna(), length), "copies"
    )

    shared_entries = staged(
        prefiltered_anti_join(texts.dropna(), exact_duplicates, "doc_id")
        .mapInArrow(partial(_emit_bucket_entries, length), "bucket long, doc_id long")
        .repartitionByRange("bucket", "doc_id")
        .sortWithinPartitions("bucket")
        .mapInArrow(_filter_shared_entries, "bucket long, doc_id long"),
        "shared-buckets",
    )
    bucket_sizes = shared_entries.groupBy("bucket").count()
    hot_buckets = staged(
        bucket_sizes.filter(col("count") > max_bucket_segments), "hot-buckets"
    )
    doc_buckets = (
        shared_entries.join(hot_buckets, "bucket", "left")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            expr("collect_list(bucket) AS buckets"),
            expr("collect_set(bucket) FILTER (WHERE count IS NOT NULL) AS hot_buckets"),
        )
    )
    repeats = staged(
        texts.join(doc_buckets.hint("shuffle_hash"), "doc_id")
        .mapInArrow(partial(_extract_shared_segments, length), _SEGMENT_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_refine_buckets, length), "doc_id long, start long, end long"
        ),
        "repeats",
    )
    by_document = (
        repeats.union(exact_duplicates).repartition("doc_id").groupBy("doc_id")
    )
    by_document = by_document.agg(
        expr("collect_list(shiftleft(start, 32) | end) AS repeats")
    )
    return texts.join(by_document.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, n_removed long, "
        "spans array<struct<start: long, end: long>>, kept binary",
    )


def bucket_suffixes_by_prefix(
    chunk: Chunk, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes that share a `length`-byte prefix, grouped by bucket, and bucket sizes.

    Suffixes are first bucketed by their leading 8-gram, and each points to its bucket. Sorting a
    bucket by the pointers at a later offset splits it and increases its depth by that offset. The
    pointers are then updated for the next iteration. Singleton buckets are not refined further.
    """
    pointers = np.arange(chunk.starts[-1])
    suffix_lengths = np.repeat(chunk.starts[1:] - 1, np.diff(chunk.starts)) - pointers
    depth = _INITIAL_PREFIX_BYTES
    suffixes = np.flatnonzero(suffix_lengths >= _INITIAL_PREFIX_BYTES)
    keys = chunk.eight_bytes()[suffixes]
    while True:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        run_starts, sizes = find_runs(keys[order])
        pointers[suffixes] = np.repeat(suffixes[run_starts], sizes)
        suffixes = suffixes[np.repeat(sizes > 1, sizes)]
        if depth == length:
            return suffixes, sizes[sizes > 1]
        offset = min(depth, length - depth)
        depth += offset
        suffixes = suffixes[suffix_lengths[suffixes] >= depth]
        keys = pointers[suffixes] << 32 | pointers[suffixes + offset]


def _find_exact_duplicate_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return a full-text span for each duplicate of an earlier text, as it adds no new suffixes."""
    digests = texts.selectExpr(
        "doc_id", "unhex(sha2(text, 256)) AS digest", "octet_length(text) AS end"
    )
    digests = staged(digests.filter(col("end") >= length), "digests")
    first_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    duplicates = join_aggregate(digests, first_ids, ["digest"], "inner").filter(
        "doc_id > first"
    )
    return duplicates.selectExpr("doc_id", "0L AS start", "bigint(end) AS end")


def _find_segments(
    chunk: Chunk, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the bucket, text index, start and end of each run of suffixes sharing a minimiser."""
    qgram_size = length // 16 * 8
    eight_grams = chunk.eight_bytes().copy()
    hashes = np.zeros(max(len(eight_grams) - qgram_size + 8, 0), np.uint64)
    for offset in range(0, qgram_size, 8):
        hashes ^= eight_grams[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> 29
    minimisers = sliding_minimum(hashes, length - qgram_size + 1)

    is_start = np.ones(len(minimisers), bool)
    is_start[1:] = minimisers[1:] != minimisers[:-1]
    is_start[chunk.starts[chunk.starts < len(minimisers)]] = True
    starts = np.flatnonzero(is_start)
    text_idx, _ = expand_group_indices(np.diff(chunk.bounds(starts)))
    ends = np.minimum(
        np.append(starts, len(minimisers))[1:] + length - 1,
        chunk.starts[text_idx + 1] - 1,
    )
    is_long_enough = ends - starts >= length
    buckets = minimisers[starts[is_long_enough]].view(np.int64) & _BUCKET_MASK
    return (
        buckets,
        text_idx[is_long_enough],
        starts[is_long_enough],
        ends[is_long_enough],
    )


def _emit_bucket_entries(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        for chunk in iter_chunks(to_utf8_bytes(batch["text"])):
            buckets, text_idx, _, _ = _find_segments(chunk, length)
            yield pa.record_batch(
                {"bucket": buckets, "doc_id": doc_ids[chunk.rows][text_idx]}
            )


def _filter_shared_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep entries whose bucket has multiple documents or may cross a batch boundary."""
    for batch in batches:
        run_starts, sizes = find_runs(batch["bucket"].to_numpy())
        doc_ids = batch["doc_id"].to_numpy()
        is_shared = np.minimum.reduceat(doc_ids, run_starts) < np.maximum.reduceat(
            doc_ids, run_starts
        )
        is_shared[[0, -1]] = True
        yield batch.filter(np.repeat(is_shared, sizes))


def _extract_shared_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the segments in shared buckets, with null content for duplicates within a batch."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        segment_batches = []
        for chunk in iter_chunks(to_utf8_bytes(batch["text"])):
            segment_arrays = _find_segments(chunk, length)
            is_shared = _is_in(segment_arrays[0], batch["buckets"][chunk.rows])
            buckets, text_idx, starts, ends = (
                values[is_shared] for values in segment_arrays
            )
            segment_doc_ids = doc_ids[chunk.rows][text_idx]
            doc_offsets = starts - chunk.starts[text_idx]
            segment_batches.append(
                _build_segment_batch(
                    chunk, starts, ends, buckets, segment_doc_ids, doc_offsets
                )
            )
        duplicates, segments = _split_duplicate_segments(
            pa.concat_batches(segment_batches)
        )
        null_content = pa.nulls(len(duplicates), pa.binary())
        yield pa.record_batch(
            [duplicates["doc_id"], *duplicates.columns, null_content], segments.schema
        )

        is_hot = _is_in(segments["bucket"].to_numpy(), batch["hot_buckets"])
        yield segments.filter(~is_hot)
        yield from _explode_suffixes(segments.filter(is_hot), length)


def _explode_suffixes(
    segments: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    chunk = Chunk(to_utf8_bytes(segments["content"]))
    segment_idx, offsets = expand_group_indices(np.diff(chunk.starts) - length)
    for batch_start in range(0, len(segment_idx), _SUFFIXES_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _SUFFIXES_PER_BATCH)
        batch_segment_idx, batch_offsets = (
            segment_idx[batch_slice],
            offsets[batch_slice],
        )
        starts = chunk.starts[batch_segment_idx] + batch_offsets
        buckets = chunk.hashes(starts, starts + length).view(np.int64)
        doc_ids, doc_offsets = (
            segments[name].to_numpy()[batch_segment_idx] for name in ("doc_id", "start")
        )
        yield _build_segment_batch(
            chunk,
            starts,
            starts + length,
            buckets,
            doc_ids,
            doc_offsets + batch_offsets,
        )


def _build_segment_batch(
    chunk: Chunk,
    starts: np.ndarray,
    ends: np.ndarray,
    buckets: np.ndarray,
    doc_ids: np.ndarray,
    doc_offsets: np.ndarray,
) -> pa.RecordBatch:
    """Build segment rows from chunk spans, which start at `doc_offsets` in their documents."""
    contents = [
        chunk.content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return pa.record_batch(
        {
            "bucket": buckets,
            "doc_id": doc_ids,
            "start": doc_offsets,
            "end": doc_offsets + ends - starts,
            "content": pa.array(contents, pa.binary()),
        }
    )


def _is_in(buckets: np.ndarray, bucket_lists: pa.ListArray) -> np.ndarray:
    return pc.is_in(buckets, bucket_lists.flatten()).to_numpy(zero_copy_only=False)


def _split_duplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the spans of segments identical to one in an earlier document, and all other segments."""
    codes = segments["content"].dictionary_encode().indices.to_numpy()
    doc_ids = segments["doc_id"].to_numpy()
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[codes]
    return segments.select(["doc_id", "start", "end"]).filter(
        is_duplicate
    ), segments.filter(~is_duplicate)


def _refine_buckets(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in segments sorted by bucket.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """
    pending = []
    for batch in batches:
        yield batch.select(["doc_id", "start", "end"]).filter(
            batch["content"].is_null()
        )
        duplicates, segments = _split_duplicate_segments(
            pa.concat_batches([*pending, batch.drop_null()])
        )
        yield duplicates
        in_last_bucket = segments["bucket"].to_numpy() == batch["bucket"][-1].as_py()
        yield _find_repeats_in_segments(segments.filter(~in_last_bucket), length)
        pending = [segments.filter(in_last_bucket)]
    for segments in pending:
        yield _find_repeats_in_segments(segments, length)


def _find_repeats_in_segments(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    _, bucket_sizes = find_runs(segments["bucket"].to_numpy())
    segments = segments.filter(np.repeat(bucket_sizes > 1, bucket_sizes))
    doc_ids = segments["doc_id"].to_numpy()
    doc_offsets = segments["start"].to_numpy()
    chunk = Chunk(to_utf8_bytes(segments["content"]))
    segment_idx, offsets = expand_group_indices(np.diff(chunk.starts))

    suffixes, sizes = bucket_suffixes_by_prefix(chunk, length)
    suffix_doc_ids = doc_ids[segment_idx[suffixes]]
    min_doc_ids = np.minimum.reduceat(suffix_doc_ids, np.cumsum(sizes) - sizes)
    repeated = np.sort(suffixes[suffix_doc_ids > np.repeat(min_doc_ids, sizes)])

    run_starts, run_lengths = find_runs(repeated - np.arange(len(repeated)))
    run_segment_idx = segment_idx[repeated[run_starts]]
    starts = doc_offsets[run_segment_idx] + offsets[repeated[run_starts]]
    ends = starts + run_lengths - 1 + length
    return pa.record_batch(
        {"doc_id": doc_ids[run_segment_idx], "start": starts, "end": ends}
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans, deduplicated = to_utf8_bytes(batch["text"]), [], []
        for text, repeats in zip(texts, batch["repeats"]):
            starts, ends = (
                _merge_spans(repeats.values.to_numpy())
                if repeats.is_valid
                else ([], [])
            )
            spans.append(list(zip(starts, ends)))
            deduplicated.append(
                b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
            )
        n_bytes = np.array([len(text) for text in texts])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "n_removed": n_bytes - [len(content) for content in deduplicated],
                "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                "kept": pa.array(deduplicated, pa.binary()),
            }
        )


def _merge_spans(packed_spans: np.ndarray) -> tuple[list[int], list[int]]:
    """Merge overlapping or adjacent spans and return their starts and ends."""
    sorted_spans = np.sort(packed_spans)
    starts = sorted_spans >> 32
    max_ends = np.maximum.accumulate(sorted_spans & 0xFFFFFFFF)
    is_gap = starts[1:] > max_ends[:-1]
    return [starts[0], *starts[1:][is_gap].tolist()], [
        *max_ends[:-1][is_gap].tolist(),
        max_ends[-1],
    ]
