import os

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    BLANK_TEXTS,
    TextGenerator,
    documents,
    read_stored_rows,
    collect_sorted_tuples,
    sort_rows,
)
from tillbook.errors import MissingInputError
from tillbook.llm.jobs import token_count_report
from tillbook.llm.token_counts import DEFAULT_MODEL, count_tokens, load_model


def reference_token_counts(rows: list[tuple]) -> list[tuple]:
    tokenizer = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    texts = ((doc_id, text or "") for doc_id, text in rows)
    return sort_rows(
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    )


@pytest.mark.parametrize("max_common", [0, 20, 250_000])
def test_token_counts_match_full_text_encoding_for_any_max_common(spark, max_common):
    generator = TextGenerator(1)
    pieces = [*'   \n\r\t\0▁\xa0.,;)"é語😀7', "the", "ing", " " * 19]
    pieces += ["<s>", "</s>", "<unk>", "<0x41>"]
    texts = [
        "".join(generator.choices(pieces, k=generator.randint(1, 40)))
        for _ in range(500)
    ]
    texts += [generator.text(50_000), "ab" * 20_000, *BLANK_TEXTS]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (1, "same id"),
        (None, "no id"),
        (None, "none"),
    ]
    input_df = documents(spark, rows, "key", "checksum", "n_tokens", "pre_token")
    assert collect_sorted_tuples(
        count_tokens(input_df, max_common=max_common)
    ) == reference_token_counts(rows)


def test_report_flags_documents_over_token_limit(spark, small_data):
    expected = reference_token_counts(
        read_stored_rows(small_data, "documents", "doc_id", "text")
    )
    assert collect_sorted_tuples(token_count_report(spark, small_data)) == sort_rows(
        (*row, row[2] > 4096) for row in expected
    )


def test_load_model_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(MissingInputError):
        load_model()
