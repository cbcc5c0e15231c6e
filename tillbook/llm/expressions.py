"""Column expressions that process long texts without rescanning them for each match."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

Slicer = Callable[[Column, Column], Column]

_BLOCK_CHARS = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation in lambdas."""
    return transform(array(value), body)[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers with a Hillis-Steele prefix scan."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(lit(2), step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), ceil(log2(size(values))).cast("int"))
        return aggregate(steps, values, scan_step)

    return let(numbers, scan)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as (value, start, end) structs.

    Offsets are zero-based and measured in code points.
    """

    def add_offsets(values: Column) -> Column:
        gaps = split(text, pattern)
        strides = zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return let(
            running(strides, lambda a, b: a + b),
            lambda ends: transform(
                values,
                lambda value, i: struct(
                    value.alias("value"),
                    (ends[i] - F.length(value)).alias("start"),
                    ends[i].alias("end"),
                ),
            ),
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: when(size(values) > 0, add_offsets(values)).otherwise(array()),
    )


def with_slicer(text: Column, body: Callable[[Slicer], Column]) -> Column:
    """Call `body` with a function that slices `text` between two code point offsets.

    `substring` scans from the start of the string on every call, so the text is first split into
    blocks and each slice reads only the blocks it needs.
    """

    def bind_slicer(blocks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = greatest(end - start, lit(0))
            first_block, num_blocks = (
                (chars / _BLOCK_CHARS).cast("int") for chars in (start, length)
            )
            block_text = array_join(
                F.slice(blocks, first_block + 1, num_blocks + 2), ""
            )
            return block_text.substr(start % _BLOCK_CHARS + 1, length)

        return body(slice_text)

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0), bind_slicer
    )
