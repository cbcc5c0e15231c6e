"""Near-duplicate detection using LSH forest candidates verified against full shingle sets.

Only pairs from different groups are verified, so a group of n near-duplicates takes a few
comparisons per document instead of n:

1. Collapse documents with identical shingle sets into one node.
2. Verify each node's best LSH candidate.
3. Verify all remaining candidates that span two groups. In hot buckets, which the forest split
   without generating every pair, an exact search finds the missing candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillbook.functions.expressions import alias_expressions
from tillbook.llm.chunks import to_utf8_bytes
from tillbook.llm.components import Components
from tillbook.llm.crowds import HotBucketSearch
from tillbook.llm.lsh_forest import LSHForest, neighbours, signatures
from tillbook.llm.tables import (
    only,
    prefilter_by_keys,
    staged,
    text_or_empty,
    prefiltered_anti_join,
)
from tillbook.operators.joins import join_aggregate

# Factor by which the per-node candidate limit grows on each pass of the hot bucket search.
_CANDIDATE_LIMIT_GROWTH = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their `words`-word shingles is at least `percent`."""

    words: int = 5
    percent: int = 80

    def holds(self, left_text: bytes, right_text: bytes) -> bool:
        left = self._shingles(left_text)
        right = self._shingles(right_text)
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its group.

    Text is split on ASCII whitespace, with A to Z lower-cased. A text shorter than the shingle size
    forms a single shingle. Null or blank texts have no shingles and never match, and rows with a
    null id never match either. Duplicate rows each get their document's result, and an id with
    multiple texts is compared using the one that sorts first. Other columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    doc_signatures = staged(signatures(texts, similarity.words, forest), "signatures")
    can_match = expr("size > 0 AND doc_id IS NOT NULL")
    by_digest = doc_signatures.filter(can_match).groupBy("digest")
    nodes = by_digest.agg(
        *alias_expressions(
            node="min(doc_id)", root="first(root)", branch="first(branch)"
        )
    )

    lsh_results = staged(neighbours(nodes, forest), "neighbours")
    candidate_nodes = lsh_results.selectExpr("explode(array(low, high)) AS node")
    node_texts = prefilter_by_keys(
        texts.toDF("node", "text"), candidate_nodes, "node"
    ).groupBy("node")
    node_texts = staged(node_texts.agg(F.min("text").alias("text")), "candidate-texts")
    candidates = lsh_results.filter("low < high").groupBy("low", "high")
    candidates = staged(candidates.agg(F.sum("depth").alias("strength")), "candidates")
    hot_buckets = lsh_results.filter("crowd IS NOT NULL").selectExpr(
        "high AS node", "crowd"
    )

    initial_edges = _verify_candidate_pairs(
        _select_best_candidates(candidates), node_texts, similarity
    )
    components = Components.unlinked(documents.sparkSession).hooked(initial_edges)
    hot_bucket_nodes = staged(
        _find_nodes_in_unresolved_buckets(components, hot_buckets).join(
            node_texts, "node"
        ),
        "crowds",
    )
    components = _complete_components(
        components, candidates, hot_bucket_nodes, node_texts, similarity
    )

    members = join_aggregate(
        doc_signatures.filter(can_match), nodes.select("digest", "node"), ["digest"]
    )
    labelled = components.label(members, "node", "component_id")
    return labelled.selectExpr("doc_id", "size AS n_shingles", "component_id").union(
        doc_signatures.filter(~can_match).selectExpr(
            "doc_id", "size", "doc_id AS component_id"
        )
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Rows that share an id are deduplicated. Rows with a null id are all kept.
    """
    decisions = (
        find_near_duplicate_groups(documents, similarity, forest)
        .dropna()
        .groupBy("doc_id")
    )
    decisions = decisions.agg(
        *alias_expressions(kept="bool_and(doc_id = component_id)", copies="count(*)")
    )
    duplicate_ids = staged(decisions.filter("NOT kept OR copies > 1"), "surplus")
    deduplicated = only(
        documents, duplicate_ids.filter("kept"), "doc_id"
    ).dropDuplicates(["doc_id"])
    return prefiltered_anti_join(documents, duplicate_ids, "doc_id").unionByName(
        deduplicated
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select each node's lower-id candidate with the longest common prefix summed over all trees."""
    best = candidates.groupBy("high").agg(
        *alias_expressions(low="max(struct(strength, low)).low")
    )
    return best.selectExpr("low", "high", "low AS smaller", "high AS larger")


def _find_nodes_in_unresolved_buckets(
    components: Components, hot_buckets: DataFrame
) -> DataFrame:
    by_bucket = components.label(hot_buckets, "node", "component").groupBy("crowd")
    unresolved = by_bucket.agg(
        expr("min(component) < max(component) AS divided")
    ).filter("divided")
    return (
        join_aggregate(hot_buckets, unresolved, ["crowd"], "left_semi")
        .select("node")
        .distinct()
    )


def _complete_components(
    components: Components,
    candidates: DataFrame,
    hot_bucket_nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> Components:
    """Add all remaining edges between nodes that share an LSH root.

    The hot bucket search repeats with a growing candidate limit until no results are truncated.
    One edge per node usually connects a group, so its other pairs never need to be compared.
    """
    pairs = components.across(candidates.select("low", "high"))
    for side in ("high", "low"):
        flags = hot_bucket_nodes.selectExpr(
            f"node AS {side}", f"true AS {side}_in_crowd"
        )
        pairs = pairs.join(flags, side, "left")
    pairs = pairs.filter("low_in_crowd IS NULL OR high_in_crowd IS NULL").select(
        "low", "high"
    )
    if hot_bucket_nodes.isEmpty():
        return components.linked(_verify_candidate_pairs(pairs, texts, similarity))

    search = HotBucketSearch(hot_bucket_nodes, similarity.words, similarity.percent)
    limit = 1
    while True:
        bucket_pairs = search.proposals(components, limit)
        edges = _verify_candidate_pairs(
            pairs.union(bucket_pairs.select("low", "high")), texts, similarity
        )
        components = components.linked(edges)
        if bucket_pairs.filter("has_more").isEmpty():
            return components
        pairs = pairs.limit(0)
        limit = limit * _CANDIDATE_LIMIT_GROWTH


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Stage and return the (low, high) pairs whose exact Jaccard similarity meets the threshold."""
    text_columns = ["low_text", "high_text"]

    def filter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = map(
                similarity.holds, *(to_utf8_bytes(batch[name]) for name in text_columns)
            )
            yield batch.drop_columns(text_columns).filter(list(is_match))

    for side in ("low", "high"):
        pairs = pairs.join(texts.toDF(side, f"{side}_text"), side)
    return staged(
        pairs.mapInArrow(filter_matches, pairs.drop(*text_columns).schema), "links"
    )
