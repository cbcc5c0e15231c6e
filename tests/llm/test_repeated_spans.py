import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    BLANK_TEXTS,
    SMALL_BATCH_CONF,
    TextGenerator,
    documents,
    sha256,
    read_stored_rows,
    collect_sorted_tuples,
    sort_rows,
)
from tillbook.llm.chunks import Chunk
from tillbook.llm.jobs import repeated_span_report
from tillbook.llm.repeated_spans import bucket_suffixes_by_prefix, remove_repeated_spans


def brute_force_repeated_spans(rows: list[tuple], length: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_span = {}
    for doc_id, content in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(content) - length + 1):
            first_doc_by_span.setdefault(content[start : start + length], doc_id)
    results = []
    for doc_id, content in encoded_docs:
        mask = bytearray(b"." * len(content))
        for start in range(len(content) - length + 1 if doc_id is not None else 0):
            if first_doc_by_span[content[start : start + length]] < doc_id:
                mask[start : start + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]
        deduped = b"".join(
            content[slice(*run.span())] for run in re.finditer(rb"\.+", mask)
        )
        results.append(
            (doc_id, len(content), len(content) - len(deduped), spans, deduped)
        )
    return sort_rows(results)


@pytest.mark.parametrize(
    ("length", "max_bucket_segments"), [(50, 10_000), (50, 3), (17, 10_000)]
)
def test_spans_and_edge_cases_match_brute_force(
    spark, configure, length, max_bucket_segments
):
    configure(SMALL_BATCH_CONF)
    gen = TextGenerator(1)
    passage = gen.text(60)
    letters = "".join(gen.choices("abcdefgh", k=100))
    texts = [
        *(f"{gen.text(9)} {passage[:end]}{gen.text(9)}" for end in range(20, 300, 7)),
        *(f"1{letters[:49]}1", f"2{letters[:49]}2", f"3{letters[50:]}3", letters[50:]),
        *("a" * 400, "a" * 60 + "b", "ab" * 90, "ba" * 70, "é" * 25 + "è", "é" * 26),
        *[gen.text(30) * 3] * 4,
        *BLANK_TEXTS,
    ]
    gen.shuffle(texts)
    rows = [*enumerate(texts, -3), (None, passage), (40, texts[43])]
    input_df = documents(spark, rows, "bucket", "repeats", "kept", "count")
    result_df = remove_repeated_spans(input_df, length, max_bucket_segments)
    assert collect_sorted_tuples(result_df) == brute_force_repeated_spans(rows, length)


def test_very_long_texts_are_compared_without_truncation(spark):
    gen = TextGenerator(2)
    text = gen.text(60_000)
    rows = [(1, text), (2, gen.edited(text, 50)), (3, text[-50:]), (4, "no " * 100_000)]
    rows.append((5, "oh " + "no " * 90_000))
    assert collect_sorted_tuples(
        remove_repeated_spans(documents(spark, rows))
    ) == brute_force_repeated_spans(rows, 50)


@settings(deadline=None, database=None, max_examples=50)
@given(
    st.lists(st.lists(st.sampled_from([b"aaaaa", b"ab", b"\n"]), max_size=30)),
    st.integers(8, 40),
)
def test_buckets_group_suffixes_by_shared_prefix(fragments, length):
    texts = [b"".join(text) for text in fragments] + [b""]
    chunk, groups = Chunk(texts), defaultdict(list)
    for offset, text in zip(chunk.starts.tolist(), texts):
        for start in range(len(text) - length + 1):
            groups[text[start : start + length]].append(offset + start)
    suffixes, sizes = bucket_suffixes_by_prefix(chunk, length)
    buckets = [
        sorted(bucket.tolist()) for bucket in np.split(suffixes, np.cumsum(sizes))[:-1]
    ]
    assert sorted(buckets) == sorted(
        group for group in groups.values() if len(group) > 1
    )


def test_report_matches_brute_force(spark, tiny_data):
    expected = brute_force_repeated_spans(
        read_stored_rows(tiny_data, "documents", "doc_id", "text"), 50
    )
    assert collect_sorted_tuples(repeated_span_report(spark, tiny_data)) == sort_rows(
        (*counts, len(spans), sha256(deduped)) for *counts, spans, deduped in expected
    )
