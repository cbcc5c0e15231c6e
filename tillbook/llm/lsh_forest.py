"""MinHash signatures and candidate generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a document with its own sequence of MinHash values. Sorting by label puts the
tree's leaves in order, so the documents with the longest common prefix are adjacent.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline

from tillbook.llm.chunks import (
    GOLDEN_RATIO_64,
    NON_SPACE,
    to_utf8_bytes,
    iter_chunks,
    hash_ngrams,
    mix,
    sliding_minimum,
)

# Number of tree levels below the root. Each level takes one byte of the label.
_BRANCH_LEVELS = 8


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters.

    Buckets start at `min_depth` levels and are split while they have more than `leaf_size` members.

    Two documents with similarity s share no root with probability (1 - s ** min_depth) ** trees.
    With the defaults, that is one in a million at 0.85 and one in 14,000 at 0.8.
    """

    trees: int = 24
    min_depth: int = 5
    leaf_size: int = 8


def iter_shingle_sets(
    texts: pa.Array, words: int
) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Yield each chunk's row slice and the sorted, distinct word-shingle hashes of each row."""
    for chunk in iter_chunks([text.lower() for text in to_utf8_bytes(texts)]):
        starts, ends = chunk.tokens(NON_SPACE)
        hashes = chunk.hashes(starts, ends)
        bounds = chunk.bounds(starts).tolist()
        shingles = hash_ngrams(hashes, words)
        shingle_sets = []
        for start, end in zip(bounds, bounds[1:]):
            if end - start < words:
                shingle_sets.append(hash_ngrams(hashes[start:end], max(end - start, 1)))
            else:
                ordered = np.sort(shingles[start : end - words + 1])
                shingle_sets.append(
                    np.append(ordered[:-1][ordered[:-1] != ordered[1:]], ordered[-1])
                )
        yield chunk.rows, shingle_sets


def signatures(texts: DataFrame, words: int, forest: LSHForest) -> DataFrame:
    """Return each row's `doc_id`, shingle set `size` and `digest`, and label in each tree.

    A label consists of a `root`, which hashes the first `min_depth` levels, and a `branch`, which
    encodes the remaining levels.
    """
    return texts.mapInArrow(
        partial(_compute_signatures, words, forest),
        "doc_id long, size long, digest binary, root array<long>, branch array<long>",
    )


def neighbours(nodes: DataFrame, forest: LSHForest) -> DataFrame:
    """Find candidate pairs and hot bucket members from signature rows (node, root, branch).

    A row with `low`, `high` and their common prefix `depth` is a candidate pair. A row with `high`
    and `crowd` marks a node in a hot bucket: a root with members the node was not paired with.

    Leaves are range-partitioned by full label, so a skewed root is spread across tasks.
    """
    leaves = nodes.select("node", inline(arrays_zip("root", "branch")))
    sort_keys = ["root", "branch", "node"]
    return (
        leaves.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_generate_candidates, forest),
            "low long, high long, depth long, crowd long",
        )
    )


def _compute_signatures(
    words: int, forest: LSHForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_levels = forest.min_depth + _BRANCH_LEVELS
    multipliers = (
        mix(np.arange(1, num_levels * forest.trees + 1, dtype=np.uint64)).astype("u4")
        | 1
    )
    for batch in batches:
        for rows, shingle_sets in iter_shingle_sets(batch["text"], words):
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            hashes = np.concatenate(shingle_sets).astype(np.uint32) | 1
            offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
            minhashes = np.zeros((len(multipliers), len(shingle_sets)), np.uint64)
            minhashes[:, sizes > 0] = [
                np.minimum.reduceat(hashes * m, offsets) for m in multipliers
            ]
            by_level = mix(minhashes).reshape(
                num_levels, forest.trees, len(shingle_sets)
            )

            roots = np.arange(forest.trees, dtype=np.uint64)[:, None]
            branches = 0
            for level in by_level[: forest.min_depth]:
                roots = roots * GOLDEN_RATIO_64 + level
            for level in by_level[forest.min_depth :]:
                branches = branches << 8 | level & 0xFF
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "size": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "root": _to_document_lists(roots),
                    "branch": _to_document_lists(branches),
                }
            )


def _to_document_lists(by_tree: np.ndarray) -> pa.Array:
    offsets = np.arange(0, by_tree.size + 1, len(by_tree), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, by_tree.T.ravel().view(np.int64))


def _generate_candidates(
    forest: LSHForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate pairs and hot bucket members of one sorted partition.

    Batches overlap by `leaf_size` rows, so batch boundaries never split a small bucket. A root at
    either end of the partition may continue in the adjacent one, so it is treated as a hot bucket.
    """
    overlap = None
    for batch in batches:
        leaves = batch if overlap is None else pa.concat_batches([overlap, batch])
        nodes, roots, branches = (
            leaves[name].to_numpy() for name in ("node", "root", "branch")
        )
        prefix_lengths = _common_prefix_lengths(roots, branches, forest.min_depth)
        overfull_depth = _deepest_overfull_prefixes(prefix_lengths, forest.leaf_size)
        bucket_depth = np.maximum(overfull_depth + 1, forest.min_depth)
        for distance in range(1, forest.leaf_size):
            depth = sliding_minimum(prefix_lengths, distance)
            # Pair adjacent leaves even across sub-buckets, so a split hot bucket stays connected.
            required_depth = (
                forest.min_depth if distance == 1 else bucket_depth[: len(depth)]
            )
            indices = np.flatnonzero(depth >= required_depth)
            low, high = np.sort([nodes[indices], nodes[indices + distance]], axis=0)
            yield _build_candidate_batch(low=low, high=high, depth=depth[indices])
        in_hot_bucket = (overfull_depth > 0) | ((roots == roots[0]) & (overlap is None))
        yield _build_candidate_batch(
            high=nodes[in_hot_bucket], crowd=roots[in_hot_bucket]
        )
        overlap = leaves[-forest.leaf_size :]
    if overlap is not None:
        yield _build_candidate_batch(
            high=nodes[roots == roots[-1]], crowd=roots[roots == roots[-1]]
        )


def _common_prefix_lengths(
    roots: np.ndarray, branches: np.ndarray, min_depth: int
) -> np.ndarray:
    """Return the prefix length each label shares with the next, or 0 if their roots differ."""
    diff_bits = (branches[1:] ^ branches[:-1]).view(np.uint64)
    branch_depth = sum(diff_bits >> (8 * level) == 0 for level in range(_BRANCH_LEVELS))
    return np.where(roots[1:] == roots[:-1], min_depth + branch_depth, 0)


def _deepest_overfull_prefixes(
    prefix_lengths: np.ndarray, leaf_size: int
) -> np.ndarray:
    """Return the length of each label's longest prefix shared by more than `leaf_size` labels."""
    window_prefix_lengths = sliding_minimum(
        np.pad(prefix_lengths, leaf_size), leaf_size
    )
    return -sliding_minimum(-window_prefix_lengths, leaf_size + 1)


def _build_candidate_batch(**columns: np.ndarray) -> pa.RecordBatch:
    nulls = pa.nulls(len(columns["high"]), pa.int64())
    return pa.record_batch(
        {n: columns.get(n, nulls) for n in ("low", "high", "depth", "crowd")}
    )
