"""Exact similarity search for the remaining edges between members of hot LSH buckets.

Two filters prune candidate pairs, and neither produces false negatives:

- Prefix filter (Xiao et al., 2008): with shingles ordered from rare to common, the overlap of two
  sets is bounded by either set's suffix from their first shared shingle. Only sets that share a
  prefix shingle are compared, so common boilerplate generates no candidates.
- Bitmap filter (Sandes et al., 2020): the Hamming distance between two parity bitmaps is a lower
  bound on the size of the sets' symmetric difference.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, desc, expr, row_number

from tillbook.functions.expressions import alias_expressions
from tillbook.llm.chunks import expand_group_indices
from tillbook.llm.components import Components
from tillbook.llm.lsh_forest import iter_shingle_sets
from tillbook.llm.tables import staged
from tillbook.operators.joins import join_aggregate

# Sets that share a shingle are compared in tiles of about this many sets per side.
TILE_SIDE = 1000

_BITMAP_WORDS = 16
_PROBE_BATCH_SIZE = 64
_CANDIDATE_PAIR_TYPE = pa.struct(
    {"low": pa.int64(), "high": pa.int64(), "has_more": pa.bool_()}
)


class HotBucketSearch:
    """Search materialized (node, text) rows for pairs that share `percent` of their shingles."""

    def __init__(self, members: DataFrame, words: int, percent: int):
        @arrow_udf("binary")
        def compute_bitmaps(texts: pa.Array) -> pa.Array:
            shingle_sets = (
                shingles
                for _, chunk_sets in iter_shingle_sets(texts, words)
                for shingles in chunk_sets
            )
            return pa.array(map(_parity_bitmap, shingle_sets), pa.binary())

        self._percent = percent
        self._bitmaps = members.select("node", compute_bitmaps("text").alias("bitmap"))
        self._prefixes = staged(_prefixes(members, words, percent), "prefixes")

    def proposals(self, components: Components, limit: int) -> DataFrame:
        """Materialize the cross-component candidate pairs (low, high) that pass both filters.

        Each set emits its `limit` closest candidates per tile; `has_more` flags truncated results.
        """
        entries = components.label(self._prefixes, "node", "component")
        candidates = _build_comparison_blocks(entries, self._bitmaps).mapInArrow(
            partial(_screen_candidates, self._percent, limit),
            "low long, high long, has_more boolean",
        )
        pairs = candidates.groupBy("low", "high").agg(
            *alias_expressions(has_more="max(has_more)")
        )
        return staged(pairs, "proposals")


def _prefixes(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Return each set's prefix shingles that also occur in other sets.

    `max_partner` is the maximum size of a matching set whose first shared shingle is this one.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, shingle_sets in iter_shingle_sets(batch["text"], words):
                sizes = np.array([len(shingles) for shingles in shingle_sets])
                nodes = pa.record_batch({"node": batch["node"][rows], "size": sizes})
                hashes = np.concatenate(shingle_sets).view(np.int64)
                yield nodes.take(expand_group_indices(sizes)[0]).append_column(
                    "shingle", hashes
                )

    shingles = members.mapInArrow(
        explode_shingles, "node long, size long, shingle long"
    )
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    return (
        join_aggregate(shingles, shared_shingles, ["shingle"], "inner")
        .withColumn("remaining", row_number().over(frequency_window).cast("long"))
        .withColumn(
            "max_partner", expr(f"remaining * {100 + percent} div {percent} - size")
        )
        .filter(f"100 * max_partner >= {percent} * size")
        .select("shingle", "node", "size", "max_partner")
    )


def _build_comparison_blocks(entries: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Group each shingle's sets into tiles of `probes` and `targets`.

    All sets are targets, but only those outside the shingle's largest component are probes. That
    component is never compared with itself, and shingles found in only one component are skipped.
    """
    component_sizes = entries.groupBy("shingle", "component").count().groupBy("shingle")
    buckets = component_sizes.agg(
        *alias_expressions(
            largest="max(struct(count, component)).component",
            rows=f"ceil((sum(count) - max(count)) / {TILE_SIDE})",
            columns=f"ceil(sum(count) / {TILE_SIDE})",
        )
    )
    bucketed_df = join_aggregate(
        entries, buckets.filter("rows > 0"), ["shingle"], "inner"
    )
    target_tiles = (
        "transform(sequence(0, rows - 1), r -> (r, pmod(hash(node), columns), false))"
    )
    probe_tiles = (
        "transform(sequence(0, columns - 1), c -> (pmod(hash(node), rows), c, true))"
    )
    tiles_type = "array<struct<row: long, column: long, is_probe: boolean>>"
    tiled_df = bucketed_df.join(bitmaps, "node").selectExpr(
        "shingle",
        "struct(node, component, size, max_partner, bitmap) AS entry",
        f"""inline(concat(
            cast({target_tiles} AS {tiles_type}),
            if(component = largest, array(), cast({probe_tiles} AS {tiles_type}))
        ))""",
    )
    return tiled_df.groupBy("shingle", "row", "column").agg(
        *alias_expressions(
            probes="collect_list(entry) FILTER (WHERE is_probe)",
            targets="collect_list(entry) FILTER (WHERE NOT is_probe)",
        )
    )


def _parity_bitmap(shingles: np.ndarray) -> bytes:
    num_bits = 64 * _BITMAP_WORDS
    return np.packbits(
        np.bincount((shingles % num_bits).view(np.int64), minlength=num_bits) % 2
    ).tobytes()


def _to_entry_matrices(entries: pa.ListArray) -> list[np.ndarray]:
    """Convert each list to a matrix of (node, component, size, max_partner, *bitmap words) rows."""
    *numeric_columns, bitmaps = entries.flatten().flatten()
    bitmap_words = np.frombuffer(b"".join(bitmaps.to_pylist()), np.int64).reshape(
        -1, _BITMAP_WORDS
    )
    matrix = np.column_stack(
        [*(column.to_numpy() for column in numeric_columns), bitmap_words]
    )
    return np.split(matrix, np.cumsum(entries.value_lengths().to_numpy())[:-1])


def _screen_candidates(
    percent: int, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = set()
        for probes, targets in zip(
            _to_entry_matrices(batch["probes"]), _to_entry_matrices(batch["targets"])
        ):
            for start in range(0, len(probes), _PROBE_BATCH_SIZE):
                candidates.update(
                    _find_closest_candidates(
                        probes[start:][:_PROBE_BATCH_SIZE], targets, percent, limit
                    )
                )
        yield pa.RecordBatch.from_struct_array(
            pa.array(candidates, _CANDIDATE_PAIR_TYPE)
        )


def _find_closest_candidates(
    probes: np.ndarray, targets: np.ndarray, percent: int, limit: int
) -> Iterator[tuple[int, int, bool]]:
    _, probe_component, probe_size, probe_max_partner = probes.T[:4, :, None]
    target_nodes, target_component, target_size, target_max_partner = targets.T[:4]
    differing_bits = np.bitwise_count(
        (probes[:, None, 4:] ^ targets[:, 4:]).view(np.uint64)
    )
    slack = (100 - percent) * (probe_size + target_size) - (
        100 + percent
    ) * differing_bits.sum(2, np.int64)
    within_size_bounds = (probe_size <= target_max_partner) & (
        target_size <= probe_max_partner
    )
    is_candidate = (
        within_size_bounds & (slack >= 0) & (probe_component != target_component)
    )
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        probe_node = int(probes[row, 0])
        candidates = np.flatnonzero(is_candidate[row])
        closest = candidates[np.argsort(-slack[row, candidates])[:limit]]
        for target_node in target_nodes[closest].tolist():
            yield min(probe_node, target_node), max(probe_node, target_node), len(
                candidates
            ) > limit
