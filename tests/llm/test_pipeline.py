"""Tests for the corpus pipeline. The low-quality text and personal data are synthetic."""

import inspect

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import BLANK_TEXTS, TextGenerator, write_corpus
from tests.support import index_by_key, collect_records, run_jobs_concurrently
from tillbook.llm import jobs
from tillbook.llm.fingerprints import fingerprints
from tillbook.llm.tables import read_table, staged

CLEAN_DOC_IDS = set(range(100))
NEAR_COPY, LEAKED, PRIVATE, LONG = range(200, 204)
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "selected",
    "spans",
    "size",
    "kept",
    "copies",
    "taken_slot",
)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list[dict]]:
    gen = TextGenerator(1)
    benchmark_text = gen.text(20)
    texts = {doc_id: gen.text(150) for doc_id in sorted(CLEAN_DOC_IDS)}
    texts |= {doc_id: "$$$ ".join(gen.words(150)).upper() for doc_id in range(100, 160)}
    texts |= dict(enumerate(BLANK_TEXTS, 160))
    texts[NEAR_COPY] = gen.edited(texts[7], 2)
    texts[LEAKED] = f"{gen.text(100)} {benchmark_text}"
    texts[PRIVATE] = f"{gen.text(150)} someone@example.org"
    texts[LONG], texts[None] = gen.text(20_000), gen.text(150)
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id not in range(100, 160)))
        for doc_id in (*range(10, 160), LONG)
    ]
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[*rows, rows[5], (6, f"{texts[6]} ba", *rows[6][2:])],
        labels=[*labels, (None, 1), (3, None)],
        benchmark=[(1, benchmark_text)],
    )

    docs = read_table(spark, corpus_dir, "documents")
    docs = docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    results = {"input": collect_records(docs)}
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, corpus_dir), name)
        results[name] = collect_records(docs)
    return results


def test_each_filter_drops_only_the_expected_documents(stages):
    retained_ids = {*CLEAN_DOC_IDS, PRIVATE, LONG, None}
    assert {row["doc_id"] for row in stages["quality"]} == {
        *retained_ids,
        NEAR_COPY,
        LEAKED,
    }
    assert index_by_key(stages["near_duplicates"], "doc_id").keys() == {
        *retained_ids,
        LEAKED,
    }
    assert index_by_key(stages["decontamination"], "doc_id").keys() == retained_ids


def test_masks_only_documents_with_personal_data(stages):
    before, after = (
        index_by_key(stages[name], "doc_id")
        for name in ("decontamination", "personal_data")
    )
    masked = before[PRIVATE]["text"].replace("someone@example.org", "[EMAIL]")
    assert after == {
        **before,
        PRIVATE: {**before[PRIVATE], "text": masked, "n_chars": len(masked)},
    }


def test_mixing_upsamples_sanitised_rows(stages):
    before = index_by_key(stages["personal_data"], "doc_id")
    mixed = index_by_key(stages["mixing"], "doc_id", "copy")
    assert all(
        row == {**before[doc_id], "copy": copy} for (doc_id, copy), row in mixed.items()
    )
    assert len(mixed) == pytest.approx(1.5 * len(before), abs=20)


def test_stages_before_mixing_preserve_input_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(stages[name][0]) == list(stages["input"][0])
        assert {
            row[column] for row in stages[name] for column in CONFLICTING_COLUMNS
        } == {"extra"}


def test_reports_and_pipeline_handle_empty_tables(spark, tmp_path):
    job_fns = {
        name: job for name, job in inspect.getmembers(jobs) if name.endswith("_report")
    }
    job_fns["pipeline"] = corpus_pipeline.run
    job_fns["fingerprints"] = lambda _, sf_dir: fingerprints(
        read_table(spark, sf_dir, "documents")
    )
    for name, future in run_jobs_concurrently(
        spark, job_fns, write_corpus(tmp_path)
    ).items():
        assert len(future.result()) == 0, name
