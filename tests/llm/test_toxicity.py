import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    BLANK_TEXTS,
    TextGenerator,
    documents,
    read_stored_rows,
    write_corpus,
)
from tests.support import create_df, index_by_key, collect_records
from tillbook.llm.jobs import toxicity_report
from tillbook.llm.tables import read_table
from tillbook.llm.toxicity import TrainingConfig, fit_toxicity

# An insult and its misspellings, made up for the tests.
INSULT = "snorkwaffler"
MISSPELLINGS = ["snorkwafler", "SN0RKWAFFLER!", "snoorkwafflers"]


def make_labelled_texts(count: int) -> list[tuple[int, str, int]]:
    generator = TextGenerator(1)
    return [
        (
            doc_id,
            f"{generator.text(20)} {INSULT if doc_id % 4 == 0 else ''}",
            int(doc_id % 4 == 0),
        )
        for doc_id in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    examples = make_labelled_texts(200)
    rows = [(doc_id, text) for doc_id, text, _ in examples] + [
        (500, None),
        (None, INSULT),
    ]
    labels = [(doc_id, toxic) for doc_id, _, toxic in examples] + [
        (0, 1),
        (1, None),
        (500, 0),
    ]
    return fit_toxicity(
        documents(spark, rows, "toxic", "bag"),
        create_df(spark, "doc_id long, toxic int", labels),
    )


def test_unseen_misspellings_are_scored_as_toxic(model):
    filler = TextGenerator(2).text(15)
    clean_score, *misspelled_scores = model.probabilities(
        pa.array(f"{filler} {w}" for w in ["", *MISSPELLINGS])
    )
    assert clean_score < 0.1 and min(misspelled_scores) > 0.5


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    filler = TextGenerator(3).text(60_000)
    rows = [
        *enumerate([filler, filler + f" {INSULT}" * 5000, *BLANK_TEXTS]),
        (None, INSULT),
    ]
    scored = collect_records(model.score(documents(spark, [*rows, rows[-1]], "score")))
    scores = {row["doc_id"]: row["score"] for row in scored}
    assert len(scored) == len(rows) + 1
    assert scores[0] < 0.5 < min(scores[1], scores[None])
    assert 0 < scores[2] == scores[3] == scores[4] < 0.5


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    examples = make_labelled_texts(100)
    held_out_ids = {
        doc_id for doc_id, _, _ in examples if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }

    def run_report(flipped_ids: set[int]) -> dict:
        labels = [
            (doc_id, 1, toxic ^ (doc_id in flipped_ids))
            for doc_id, _, toxic in examples
        ]
        rows = [example[:2] for example in examples]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
        )
        return index_by_key(toxicity_report(spark, corpus_dir), "doc_id")

    baseline = run_report(set())
    assert baseline == run_report(held_out_ids)
    assert {
        doc_id for doc_id, row in baseline.items() if row["held_out"]
    } == held_out_ids


def test_held_out_accuracy(spark, medium_data):
    report = index_by_key(toxicity_report(spark, medium_data), "doc_id")
    labels = read_stored_rows(medium_data, "labels", "doc_id", "toxic")
    held_out = [
        (report[doc_id]["score"], label)
        for doc_id, label in labels
        if report[doc_id]["held_out"]
    ]
    clean_scores, toxic_scores = (
        np.array([score for score, label in held_out if label == c]) for c in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.97
    assert (toxic_scores >= 0.5).mean() > 0.9 and (clean_scores >= 0.5).mean() < 0.01
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in report.values())


def test_small_training_set_detects_most_toxic_texts(spark, medium_data):
    corpus_df, labels_df = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    fitted_model = fit_toxicity(
        corpus_df, labels_df.filter("doc_id % 2 = 0"), TrainingConfig(max_examples=400)
    )
    test_df = corpus_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    scored = collect_records(fitted_model.score(test_df).select("toxic", "score"))
    clean_scores, toxic_scores = (
        np.array([row["score"] for row in scored if row["toxic"] == c]) for c in (0, 1)
    )
    assert (toxic_scores >= 0.5).mean() > 0.75 and (clean_scores >= 0.5).mean() < 0.01


def test_detects_insult_that_also_occurs_in_long_clean_training_texts(spark):
    generator = TextGenerator(4)
    rows = [(n, f"{generator.text(5000 if n % 4 else 20)} {INSULT}") for n in range(80)]
    labels_df = create_df(
        spark, "doc_id long, toxic int", [(n, int(n % 4 == 0)) for n in range(80)]
    )
    fitted_model = fit_toxicity(documents(spark, rows), labels_df)
    filler = generator.text(20)
    clean_score, toxic_score = fitted_model.probabilities(
        pa.array([filler, f"{filler} {INSULT}"])
    )
    assert clean_score < 0.1 and toxic_score > 0.9
