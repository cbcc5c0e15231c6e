"""Bounded-size approximate aggregates that can be merged across tasks and groups."""

# 2^14 buckets give a standard error of 0.8% and use at most 8 KB per sketch.
_LOG2_BUCKETS = 14

# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def distinct_sketch(column: str) -> str:
    """Build the SQL for a HyperLogLog sketch of the non-null values in a column of any type."""
    return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_LOG2_BUCKETS})"


def approximate_percentiles(column: str, *percentiles: int) -> dict[str, str]:
    """Build approximate percentile aggregates named `p05`, `p50`, etc.

    The aggregates share one sketch, and each returns an observed value without interpolation.
    """
    fractions = ", ".join(str(percentile / 100) for percentile in percentiles)
    sketch = f"percentile_approx({column}, array({fractions}), {_RANK_ACCURACY})"
    return {
        f"p{percentile:02d}": f"{sketch}[{i}]"
        for i, percentile in enumerate(percentiles)
    }
