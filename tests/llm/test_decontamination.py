import re

import pytest

from tests.llm.corpus import (
    BLANK_TEXTS,
    TextGenerator,
    documents,
    sha256,
    read_stored_rows,
    collect_sorted_tuples,
    sort_rows,
)
from tests.support import create_df
from tillbook.llm.decontamination import decontaminate, find_contamination
from tillbook.llm.jobs import contamination_report


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        hits = set()
        item_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hits.update(range(start, start + length))
                    item_ids |= ngram_index[words[start : start + length]] - {None}
        contaminated = bool(hits) and 20 * len(hits) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(hits),
                sorted(hits),
                sorted(item_ids),
                contaminated,
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("filter_bits", [26, 6])
def test_hits_and_edge_cases_match_brute_force_at_any_filter_saturation(
    spark, filter_bits
):
    gen = TextGenerator(1)
    passages = [gen.text(length) for length in (*range(1, 16), 40, 40)] + [
        "no " * 20,
        "Éa B-7",
    ]
    passages += [" ".join(gen.choices("xy", k=length)) for length in (9, 12, 16, 30)]
    items = [*enumerate([*passages, passages[-1], *BLANK_TEXTS])]
    items += [(None, "only words"), (3, passages[3])]
    texts = [
        "no " * 12,
        "NO, " * 30,
        "Éa b_7 éa b 7",
        "only words",
        *passages,
        *BLANK_TEXTS,
    ]
    texts += [" ".join(gen.choices("xy", k=400)), f"{gen.text(5000)}\n{passages[16]}"]
    for _ in range(80):
        words = gen.choice(passages).split()
        excerpt = words[gen.randint(0, 1) : len(words) - gen.randint(0, 1)]
        texts.append(
            "; ".join([*gen.words(gen.randint(0, 20)), *excerpt, *gen.words(2)])
        )
    rows = [*enumerate(texts), (None, passages[15]), (None, "other"), (1, texts[1])]

    input_df = documents(spark, rows, "key", "hits", "n_words", "item_id")
    benchmark_df = create_df(spark, "item_id long, text string", items).coalesce(1)
    result_df = find_contamination(input_df, benchmark_df, filter_bits=filter_bits)
    assert collect_sorted_tuples(result_df) == brute_force_contamination(rows, items)


def test_drops_documents_at_or_above_five_percent_overlap(spark):
    passage = TextGenerator(2).text(13)
    rows = [
        (1, passage + " z" * 247),
        (2, passage + " z" * 248),
        (3, None),
        (None, passage),
    ]
    rows.append((4, "z " * 200_000 + passage))
    benchmark_df = create_df(spark, "item_id string, text string", [("quiz", passage)])
    clean_df = decontaminate(documents(spark, rows, "key", "row"), benchmark_df)
    assert collect_sorted_tuples(clean_df.drop("text")) == [
        (doc_id, "extra", "extra") for doc_id in (2, 3, 4)
    ]


def test_report_matches_brute_force(spark, small_data):
    expected = brute_force_contamination(
        read_stored_rows(small_data, "documents", "doc_id", "text"),
        read_stored_rows(small_data, "benchmark", "item_id", "text"),
    )
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(contamination_report(spark, small_data)) == sort_rows(
        (
            *counts,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            contaminated,
        )
        for *counts, _, item_ids, contaminated in expected
    )
