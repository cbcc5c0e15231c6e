"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), in Spark SQL.

A document is a bag of lower-cased words, weighted by term frequency. Each fingerprint sample
selects a word and a level below that word's weight. Two documents produce the same sample with a
probability equal to their generalised Jaccard similarity, sum(min(a, b)) / sum(max(a, b)).
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    expr,
    format_string,
    get,
    inline_outer,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillbook.functions.expressions import alias_expressions
from tillbook.llm.expressions import let
from tillbook.llm.tables import text_or_empty

# Hex digits kept per sample, giving a collision probability of 1 in 65,536.
SAMPLE_DIGITS = 4

# Bit offsets that split one hash into four uniform variates. The first dominates the rank in long
# texts, so it gets the most bits.
_UNIFORM_BITS = (0, 28, 40, 52, 64)
# The minimum rank times the word count is standard exponential, so it exceeds this value with a
# probability of about 1e-9.
_RANK_CEILING = 21


def fingerprints(
    documents: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = 32,
    seed: int = 0,
) -> DataFrame:
    """Return one row per distinct value of `keys`, with the hex `fingerprint` of its text.

    Words are counted within each row and samples are min aggregates, so only one row per document
    is shuffled. Null texts and texts without words share one fingerprint. Rows with equal keys,
    including null keys, are merged using each word's maximum weight, so duplicates have no effect.
    """
    terms = documents.select(
        *(col(key).alias(f"key_{i}") for i, key in enumerate(keys)),
        inline_outer(_weighted_terms(text_or_empty(), seed)),
    )
    group_columns = terms.columns[: len(keys)]
    min_ranks = [F.min(_rank(sample_index)) for sample_index in range(samples)]
    # A rank depends only on the word and the level, so the minimum rank identifies the sample.
    hex_samples = transform(
        array(*min_ranks),
        lambda rank: format_string(
            f"%0{SAMPLE_DIGITS}x", pmod(xxhash64(rank), lit(16**SAMPLE_DIGITS))
        ),
    )
    return (
        terms.groupBy(*group_columns)
        .agg(array_join(hex_samples, ""))
        .toDF(*keys, "fingerprint")
    )


def estimate_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate similarity as the fraction of matching samples in two fingerprints."""
    sample_pattern = lit("." * SAMPLE_DIGITS)
    samples = (
        regexp_extract_all(fingerprint, sample_pattern, 0)
        for fingerprint in (first, second)
    )
    return let(
        zip_with(*samples, lambda a, b: a == b),
        lambda match_flags: size(array_remove(match_flags, False)) / size(match_flags),
    )


def _weighted_terms(text: Column, seed: int) -> Column:
    """Return (term, weight, words) per distinct word by run-length encoding sorted word hashes."""

    def run_length_encode(hashes: Column) -> Column:
        word_count = size(hashes)
        run_boundaries = F.filter(
            sequence(lit(0), word_count),
            lambda i: ~get(hashes, i).eqNullSafe(get(hashes, i - 1)),
        )

        def build_term(start: Column, end: Column) -> Column:
            return struct(
                *alias_expressions(
                    term=hashes[start], weight=end - start, words=word_count
                )
            )

        def build_terms(boundaries: Column) -> Column:
            num_terms = size(boundaries) - 1
            return zip_with(
                F.slice(boundaries, 1, num_terms),
                F.slice(boundaries, 2, num_terms),
                build_term,
            )

        return when(word_count > 0, let(run_boundaries, build_terms))

    words = regexp_extract_all(lower(text), lit(r"\S+"), 0)
    return let(
        sort_array(transform(words, lambda word: xxhash64(lit(seed), word))),
        run_length_encode,
    )


def _rank(sample_index: int) -> Column:
    """Compute a term's rank c / exp(r * (t - beta + 1)) at level t = floor(ln(w) / r + beta).

    Here r = -ln(u1 * u2) and c = -ln(u3 * u4) follow Gamma(2, 1), and beta = -ln(u2) / r is uniform
    and independent of r. The rank simplifies to c * u1 * (u1 * u2) ** t. Logarithms are expensive,
    so the result is null when a log-free lower bound rules it out as the document's minimum.
    """
    term_hash = f"xxhash64(term ^ {sample_index})"
    u1, u2, u3, u4 = (
        f"(((shiftright({term_hash}, {low}) & {2 ** (high - low) - 1}) + 0.5D) * {2.0 ** (low - high)}D)"
        for low, high in pairwise(_UNIFORM_BITS)
    )
    is_level_zero = f"weight * {u1} < 1"
    level = f"floor(ln({u2} / weight) / ln({u1} * {u2}))"
    rank = (
        f"-ln({u3} * {u4}) * {u1} * if({is_level_zero}, 1, pow({u1} * {u2}, {level}))"
    )
    lower_bound = f"(1 - {u3} * {u4}) * {u1} * if({is_level_zero}, 1, {u2} / weight)"
    return expr(f"if({lower_bound} * words < {_RANK_CEILING}, {rank}, NULL)")
