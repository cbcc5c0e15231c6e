"""A Bloom filter in Spark SQL for dropping unmatched rows before a join's shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, pmod, size, xxhash64

from tillbook.functions.expressions import alias_expressions

# These settings give a false positive rate of about 1 in 60.
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4

# Caps the filter at 16 MB. Beyond this size, extra keys raise the false positive rate.
_MAX_WORDS = 1 << 21


def build_bloom_filter_condition(rows: DataFrame, key: str) -> Column:
    """Build a Bloom filter predicate to apply to another table's `key` column.

    That column must have the same type as in `rows`. The predicate is true for every key in `rows`
    and is never null. False positives are possible, so an exact join must follow. `rows` is
    evaluated more than once, so materialize it if it is expensive to compute.
    """
    filter_size = rows.agg(
        *alias_expressions(
            words=f"least(count(*) div {_KEYS_PER_WORD} + 1, {_MAX_WORDS})"
        )
    )
    positions = (f"xxhash64({key}, {seed}) & 63" for seed in range(_BITS_PER_KEY))
    bitmask = expr(
        " | ".join(f"shiftleft(1L, int({position}))" for position in positions)
    )

    key_masks = rows.select(
        *alias_expressions(word=pmod(xxhash64(key), filter_size.scalar()), bits=bitmask)
    )
    zero_words = filter_size.select(
        *alias_expressions(word="explode(sequence(0L, words - 1))", bits="0L")
    )
    words = (
        key_masks.union(zero_words)
        .groupBy("word")
        .agg(*alias_expressions(bits="bit_or(bits)"))
    )
    bitset = words.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    word = get(bitset, pmod(xxhash64(key), size(bitset)).cast("int"))
    return word.bitwiseAND(bitmask).eqNullSafe(bitmask)
