"""Tests for PII detection and masking. All addresses, numbers and names are synthetic."""

import re

import pytest

from tests.llm.corpus import (
    BLANK_TEXTS,
    TextGenerator,
    documents,
    sha256,
    read_stored_rows,
    write_corpus,
)
from tests.support import create_df, index_by_key, get_physical_plan, collect_records
from tillbook.llm.jobs import personal_data_report
from tillbook.llm.personal_data import sanitise


def passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def brute_force_entities(text: str | None) -> list[str]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_report_matches_reference_regexes(spark, tiny_data, tmp_path):
    gen = TextGenerator(1)
    fragments = [
        *"..@@-+ _(é😀\n7",
        "a",
        "b.c",
        "25",
        "256",
        "0001",
        "1.2.3",
        "+1 (555) 010-0199",
    ]
    fragments += ["4111 1111 1111 1111", "x@y.z"]
    texts = [
        *("".join(gen.choices(fragments, k=25)) for _ in range(400)),
        *(text for (text,) in read_stored_rows(tiny_data, "documents", "text")),
        "a@b.c_d@e.f 999.1.1.1.1 1.2.3.4.5.6.7.8",
        "1 " * 20_000 + "and " + "é 10.0.0.1 " * 3000,
        *BLANK_TEXTS,
    ]
    report_df = personal_data_report(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    rows_by_id = index_by_key(report_df, "doc_id")
    assert len(rows_by_id) == len(texts)
    for doc_id, text in enumerate(texts):
        spans, row = brute_force_entities(text), rows_by_id[doc_id]
        assert row["spans"].startswith(",".join(spans)), text
        assert row["base_sha256"] == sha256(",".join(spans))
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report_df))


@pytest.fixture(scope="module")
def sanitised(spark):
    """Return sanitised rows keyed by `doc_id`.

    Quorbin always co-occurs with the email address. Vexford and Ploom each occur once without it,
    and `write` often does.
    """
    gen = TextGenerator(2)
    contact_text = "write to Quorbin of Vexford Ploom at q7@example.org"
    duplicate_text = "Zandrix has the card 4111-1111-1111-1111"
    rows = [
        (0, f"QUORBIN said{' so' * 100}: {contact_text}"),
        *((doc_id, f"{gen.text(5)} {contact_text}") for doc_id in range(1, 5)),
        *((doc_id, duplicate_text) for doc_id in range(10, 16)),
        (10, duplicate_text),
        (20, "A day in Vexford Ploom, room 12"),
        (21, "call +1 555 010 0199@example.org or 10.0.0.1@example.org now"),
        (22, "x" * 300_000 + " @ 10.0.0.2"),
        (None, "from 10.0.0.3"),
        *enumerate(BLANK_TEXTS, 30),
        *((n, f"write to an example org of {gen.text(8)} at") for n in range(100, 300)),
    ]
    taxonomy_rows = [("Vexford", "town"), ("ploom", "Quorbin")]
    taxonomy_df = create_df(spark, "term string, broader string", taxonomy_rows)
    input_df = documents(spark, rows, "spans", "key", "row", "entities")
    result = collect_records(sanitise(input_df, taxonomy=taxonomy_df))
    assert len(result) == len(rows)
    return {row["doc_id"]: row for row in result}


def test_identifying_terms_are_removed_or_generalised_at_any_position(sanitised):
    assert sanitised[0]["sanitised_text"] == (
        f" said{' so' * 100}: write to  of town [TERM] at [EMAIL]"
    )
    assert [span["kind"] for span in sanitised[0]["spans"]] == ["email"] + ["term"] * 4
    assert sanitised[0]["spans"][1] == {
        "kind": "term",
        "start": 0,
        "end": 7,
        "replacement": "",
    }


def test_duplicate_texts_do_not_inflate_cooccurrence(sanitised):
    assert sanitised[10]["sanitised_text"] == "Zandrix has the card [CARD]"


def test_documents_without_entities_are_unchanged(sanitised):
    for doc_id in (20, 30, 31, 32, 100):
        assert sanitised[doc_id]["spans"] == []
        assert sanitised[doc_id]["sanitised_text"] == sanitised[doc_id]["text"]


def test_handles_overlapping_spans_long_tokens_and_null_ids(sanitised):
    assert sanitised[21]["sanitised_text"] == "call [PHONE][EMAIL] or [EMAIL] now"
    assert sanitised[22]["sanitised_text"] == "x" * 300_000 + " @ [IP]"
    assert sanitised[None]["sanitised_text"] == "from [IP]"


def test_other_columns_pass_through(sanitised):
    for row in sanitised.values():
        assert row["key"] == row["row"] == row["entities"] == "extra"
