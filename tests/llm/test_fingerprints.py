import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    BLANK_TEXTS,
    TextGenerator,
    documents,
    collect_sorted_tuples,
)
from tests.support import create_df, get_physical_plan
from tillbook.llm.fingerprints import fingerprints, estimate_similarity


def generalised_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def test_collision_rate_matches_generalised_jaccard(spark):
    """Most of these pairs share the same terms and differ only in term frequency."""
    weight_pairs = [
        ([1], [4]),
        ([30, 1, 1], [10, 1, 1]),
        ([9, 1], [1, 9]),
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([200] + [1] * 100, [50] + [1] * 100),
        ([2] * 60, [3] * 60),
        ([1, 0], [0, 1]),
    ]
    trials = 150
    bags = [
        Counter(
            {f"w{case}-{trial}-{index}": count for index, count in enumerate(counts)}
        )
        for case, pair in enumerate(weight_pairs)
        for trial in range(trials)
        for counts in pair
    ]
    rows = [(doc_id, " ".join(bag.elements())) for doc_id, bag in enumerate(bags)]
    signatures = dict(collect_sorted_tuples(fingerprints(documents(spark, rows))))
    pairs = [(i, signatures[i], signatures[i + 1]) for i in range(0, len(bags), 2)]
    similarity_df = create_df(spark, "id long, a string, b string", pairs).select(
        "id", estimate_similarity("a", "b")
    )
    rates = np.reshape(
        [rate for _, rate in sorted(collect_sorted_tuples(similarity_df))], (-1, trials)
    ).mean(axis=1)

    case_offsets = range(0, len(bags), 2 * trials)
    expected = [
        generalised_jaccard(bags[offset], bags[offset + 1]) for offset in case_offsets
    ]
    assert rates == pytest.approx(expected, abs=0.025)


def test_equal_bags_of_words_share_a_fingerprint_including_edge_cases(spark):
    long_text = TextGenerator(1).text(100_000)
    texts = [*BLANK_TEXTS, "b A a", "a\nb  a", "a b b", long_text, long_text]
    rows = [*enumerate(texts), (3, texts[3]), (None, "a a b")]
    result_df = fingerprints(documents(spark, rows, "term", "weight", "fingerprint"))
    actual = collect_sorted_tuples(result_df)
    signatures = dict(actual)
    assert len(actual) == len(texts) + 1
    assert signatures[0] == signatures[1] == signatures[2]
    assert signatures[3] == signatures[4] == signatures[None] != signatures[5]
    assert signatures[6] == signatures[7] != signatures[0]
    assert all(
        re.fullmatch("[0-9a-f]{128}", fingerprint)
        for fingerprint in signatures.values()
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
