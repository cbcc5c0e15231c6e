"""Mix sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    least,
    lit,
    octet_length,
    regexp_count,
    struct,
    try_divide,
    when,
)

from tillbook.llm.tables import seeded_uniform, staged, text_or_empty
from tillbook.operators.joins import join_null_safe
from tillbook.operators.ordered import with_row_numbers

Weights = Mapping[str | None, float] | Sequence[float]

# Broadcast the targets if their measured size is within this limit. Above it, adaptive query
# execution splits the skewed partition of a hot source.
MAX_BROADCAST_BYTES = 32 << 20

_TARGET_ROW_BYTES = 64
_SOURCE_COLUMNS = ("source_size", "target", "rate")


def build_mix_plan(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
    draws: int = 1,
) -> DataFrame:
    """Add `size` (word count), `source_size`, `target`, `rate`, `draw` and `copies` to each row.

    A total of `budget` times the corpus word count is allocated to the sources by weight. Each
    target is capped at `max_repeats` times its source's size, and the excess is redistributed to
    the other sources. A document gets floor(rate) copies, plus one if a hash of its id is below
    the fractional part of the rate, so sampling is deterministic.

    Sampling variance can leave a source with few or very unevenly sized documents far from its
    target. With multiple `draws`, each source tries that many hash seeds and keeps the `draw`
    closest to its target. This biases a document's sampling probability only to the extent that
    it makes up a large share of its source.

    `weights` is either a mapping from source to weight, with 0 for unlisted sources, or a sequence
    assigned round-robin to the sources in code point order. Null is a separate source and sorts
    last. A null text has no words, and a source without words has rate 0. Duplicate rows are each
    counted and share the same random value, as do rows with a null id. Existing columns with the
    same name as an added column are replaced.
    """
    source = col("source").cast("string")
    sizes = staged(
        documents.select("doc_id", source, _word_count().alias("size")), "sizes"
    )
    targets = compute_source_targets(sizes, weights, budget, max_repeats)
    row_bytes = coalesce(octet_length("source"), lit(0)) + _TARGET_ROW_BYTES
    can_broadcast = (
        targets.agg(F.sum(row_bytes)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES

    def join_on_source(df: DataFrame, sources: DataFrame) -> DataFrame:
        sources = broadcast(sources) if can_broadcast else sources
        return join_null_safe(df, sources, ["source"], "left")

    best_draws = staged(
        _select_best_draws(join_on_source(sizes, targets), draws, seed), "source-draws"
    )
    df = documents.drop("size", *_SOURCE_COLUMNS, "draw", "copies")
    plan = join_on_source(df.withColumn("size", _word_count()), best_draws)
    return plan.withColumn("copies", _sample_copy_count(col("draw"), seed))


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
    draws: int = 1,
) -> DataFrame:
    """Resample rows according to `build_mix_plan`, numbering each row's copies from 0 in `copy`."""
    df = documents.drop("copy").select(
        "doc_id", "text", "source", struct("*").alias("row")
    )
    plan = build_mix_plan(df, weights, budget, max_repeats, seed, draws).filter(
        "copies > 0"
    )
    copies = plan.selectExpr("row", "explode(sequence(0, copies - 1)) AS copy")
    return copies.select("row.*", "copy")


def compute_source_targets(
    sizes: DataFrame, weights: Weights, budget: float, max_repeats: float
) -> DataFrame:
    """Compute each source's `source_size`, `target` and sampling `rate` from (source, size) rows."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = staged(
        _with_source_weights(staged(totals, "source-sizes"), weights), "source-weights"
    )
    cap = col("source_size") * float(max_repeats)
    target = least(cap, col("weight") * _solve_words_per_weight(sources, cap, budget))
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _sample_copy_count(draw: Column, seed: int) -> Column:
    base_copies = floor("rate")
    random_value = seeded_uniform(struct("doc_id", draw.cast("long")), f"mix {seed}")
    return base_copies + (random_value < col("rate") - base_copies).cast("long")


def _select_best_draws(df: DataFrame, draws: int, seed: int) -> DataFrame:
    """For each source, select the first `draw` whose word count is closest to the target."""
    if draws < 1:
        raise ValueError("there must be at least one draw")
    sample_sizes = (
        F.sum(col("size") * _sample_copy_count(lit(draw), seed))
        for draw in range(draws)
    )
    abs_errors = array(*(F.abs(size - col("target")) for size in sample_sizes))
    source_errors = df.groupBy("source", *_SOURCE_COLUMNS).agg(
        abs_errors.alias("misses")
    )
    best_draw = expr("array_position(misses, array_min(misses)) - 1 AS draw")
    return source_errors.select("source", *_SOURCE_COLUMNS, best_draw)


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(r"\S+")).cast("long")


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    ranked = with_row_numbers(sources, [], [col("source").asc_nulls_last()], "place")
    weight_array = lit([float(value) for value in values])
    return ranked.withColumn(
        "weight", weight_array[((col("place") - 1) % len(values)).cast("int")]
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for the number of words per unit of weight by water-filling.

    The value is increased until the sources below their caps absorb all the excess.
    """
    words_per_weight, prev_uncapped_count = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        total_words, capped_words, uncapped_weight, uncapped_count = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(~is_capped),
        ).first()
        if not uncapped_weight or uncapped_count == prev_uncapped_count:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_uncapped_count = uncapped_count
