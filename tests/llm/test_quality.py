import math

import numpy as np
import pytest

from tests.llm.corpus import BLANK_TEXTS, TextGenerator, documents, read_stored_rows
from tests.support import index_by_key, collect_records
from tillbook.llm.quality import (
    importance_resample,
    compute_log_ratios,
    count_ngrams,
    resample_by_labels,
)
from tillbook.llm.tables import read_table


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(
    spark, medium_data
):
    docs_df, labels_df = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    scored_df = resample_by_labels(docs_df, labels_df.filter("doc_id % 2 = 0"))
    rows_by_id = index_by_key(scored_df.select("doc_id", "selected"), "doc_id")
    label_rows = read_stored_rows(medium_data, "labels", "doc_id", "quality")
    held_out = [(doc_id, label) for doc_id, label in label_rows if doc_id % 2]
    false_positive_rate, recall = (
        np.mean(
            [
                rows_by_id[doc_id]["selected"]
                for doc_id, label in held_out
                if label == quality
            ]
        )
        for quality in (0, 1)
    )
    assert recall > 0.995 and false_positive_rate < 0.03


def test_selects_top_k_by_gumbel_perturbed_log_weight(spark):
    gen = TextGenerator(1)
    # Synthetic text, deliberately corrupted for the test.
    corrupted = [" ### ".join(gen.words(30)) for _ in range(50)] + [
        f"{gen.word()} " * 200_000
    ]
    texts = [*BLANK_TEXTS, *corrupted, *(gen.text(30) for _ in range(1000))]
    rows = [*enumerate(texts), (3, texts[3]), (None, gen.text(30))]
    input_df = documents(spark, rows, "log_weight", "selected", "bucket")
    target_df = documents(spark, [(n, gen.text(30)) for n in range(1000)])
    result = collect_records(importance_resample(input_df, target_df, keep=600))

    assert len(result) == len(rows) and {row["bucket"] for row in result} == {"extra"}
    scored_rows = [row for row in result if row["log_weight"] is not None]
    scored_rows.sort(key=lambda row: -row["gumbel_key"])
    assert len(scored_rows) == len(rows) - len(BLANK_TEXTS)
    assert sum(row["selected"] for row in result) == 600
    assert all(
        row["selected"] and row["text"] not in corrupted for row in scored_rows[:600]
    )

    noise = [row["gumbel_key"] - row["log_weight"] for row in scored_rows]
    assert np.mean(noise) == pytest.approx(np.euler_gamma, abs=0.15)
    assert np.std(noise) == pytest.approx(math.pi / math.sqrt(6), abs=0.15)

    log_ratios = compute_log_ratios(
        count_ngrams(target_df, 14), count_ngrams(input_df, 14)
    )
    counts = count_ngrams(documents(spark, [(0, scored_rows[0]["text"])]), 14)
    assert counts.sum() == 60 and scored_rows[0]["log_weight"] == pytest.approx(
        counts @ log_ratios
    )


def test_log_ratios_converge_to_empirical_values_and_are_zero_for_empty_target():
    raw_counts = np.array([5e8, 5e8])
    assert compute_log_ratios(np.array([9e8, 1e8]), raw_counts) == pytest.approx(
        np.log([1.8, 0.2])
    )
    assert not compute_log_ratios(np.zeros(2), raw_counts).any()
