"""Count SentencePiece tokens without encoding whole documents.

If a byte pair never occurs within a vocabulary piece, no piece can span it. Splitting a text at
such pairs yields pre-tokens whose token counts sum to that of the text. Each distinct pre-token is
therefore encoded once, and the counts are joined to each document's pre-token frequencies.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, when
from sentencepiece import SentencePieceProcessor

from tillbook.errors import InvalidDataError, MissingInputError
from tillbook.llm.chunks import to_utf8_bytes, segment_sums
from tillbook.llm.tables import row_key, staged, text_or_empty

DEFAULT_MODEL = "piece_bpe_32k.model"

# Maximum length of a broadcast pre-token. Together with the row limit, this bounds the table size.
MAX_COMMON_BYTES = 64

_SPACE_MARK = "▁".encode()
# Prepended to each pre-token to absorb the model's dummy prefix space. It never merges with it.
_SEPARATOR = b"\n"
# Detects normalisation using whitespace runs, a ligature, a full-width letter and a combining accent.
_NORMALISATION_PROBE = " A  \t\n\ufb01\uff21e\u0301  ".encode()


class PieceModel:
    """A SentencePiece model with byte fallback and no normalisation other than a prefix space."""

    def __init__(self, proto: bytes):
        self._model = SentencePieceProcessor(model_proto=proto)
        self._joins = np.zeros((256, 256), bool)
        self._joins[:, 0x80:0xC0] = True
        for piece in self._model.id_to_piece(list(range(len(self._model)))):
            piece_bytes = np.frombuffer(
                piece.encode().replace(_SPACE_MARK, b" "), np.uint8
            )
            self._joins[piece_bytes[:-1], piece_bytes[1:]] = True

    def is_supported(self) -> bool:
        return (
            self._model.normalize(_NORMALISATION_PROBE.decode()).encode()
            == (b" " + _NORMALISATION_PROBE).replace(b" ", _SPACE_MARK)
            and self._model.is_byte(self._model.piece_to_id("<0x00>"))
            and not self._joins[_SEPARATOR[0], np.r_[:0x80, 0xC0:0x100]].any()
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all pre-tokens in order, and the offsets delimiting each text's pre-tokens."""
        prefixed = [
            text and b" " + text.replace(_SPACE_MARK, b" ")
            for text in to_utf8_bytes(texts)
        ]
        starts = np.cumsum([0, *map(len, prefixed)])
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joins[data[:-1], data[1:]]
        is_boundary[starts] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        tokens = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return tokens.cast(pa.binary()).dictionary_encode(), np.searchsorted(
            offsets, starts
        )

    def piece_counts(self, pre_tokens: pa.Array) -> np.ndarray:
        inputs = [_SEPARATOR + token for token in [b"", *pre_tokens.to_pylist()]]
        counts = np.array(
            [len(pieces) for pieces in self._model.encode(inputs, num_threads=1)]
        )
        return counts[1:] - counts[0]


def count_tokens(
    documents: DataFrame, model_file: str | None = None, max_common: int = 250_000
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, matching a full encoding of its text.

    `model_file` defaults to `DEFAULT_MODEL` in the TOKENIZER_DIR directory. Piece counts for the
    `max_common` most frequent pre-tokens are broadcast for a map-side join. Only rare pre-tokens
    are shuffled, which avoids hot keys. `max_common` does not affect the result.

    Null and empty texts have zero tokens. Duplicate rows and rows with a null id each get their own
    count. Other columns are ignored.
    """
    sc = documents.sparkSession.sparkContext
    model = load_model(model_file)
    texts = documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    texts = texts.select("key.*", "text")
    common = sc.broadcast(_count_common_pieces(texts, model, max_common))

    entries = texts.mapInArrow(
        partial(_count_pre_tokens, model, common),
        "doc_id long, checksum int, pre_token binary, amount long, n_bytes long",
    )
    # Document-level entries have a null pre-token. Salt them by row key to avoid null-key skew.
    salt = when(col("pre_token").isNull(), F.hash("doc_id", "checksum"))
    partial_counts = (
        entries.repartition("pre_token", salt)
        .sortWithinPartitions("pre_token")
        .mapInArrow(
            partial(_merge_piece_counts, model),
            "doc_id long, checksum int, n_tokens long, n_bytes long",
        )
    )
    totals = partial_counts.groupBy("doc_id", "checksum").agg(
        expr("int(count(n_bytes)) AS copies"),
        expr("max(n_bytes) AS n_bytes"),
        expr("sum(n_tokens) div count(n_bytes) AS n_tokens"),
    )
    return totals.selectExpr(
        "inline(array_repeat(struct(doc_id, n_bytes, n_tokens), copies))"
    )


def load_model(model_file: str | None = None) -> PieceModel:
    if model_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise MissingInputError("name a model file or set TOKENIZER_DIR")
        model_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = PieceModel(Path(model_file).read_bytes())
    if not model.is_supported():
        raise InvalidDataError(
            f"{model_file} rewrites text, joins lines or has no byte fallback, "
            "so its pieces cannot be counted by pre-token"
        )
    return model


def _count_common_pieces(
    texts: DataFrame, model: PieceModel, max_common: int
) -> pa.Table:
    """Build a lookup table of the number of `pieces` in each of the most frequent pre-tokens."""

    def count_repeated_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, _ = model.pre_tokens(batch["text"])
            counts = np.bincount(tokens.indices.to_numpy())
            is_short = (
                pc.binary_length(tokens.dictionary).to_numpy() <= MAX_COMMON_BYTES
            )
            batch_counts = pa.record_batch(
                {"pre_token": tokens.dictionary, "count": counts}
            )
            yield batch_counts.filter(is_short & (counts > 1))

    @arrow_udf("long")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(model.piece_counts(pre_tokens))

    repeated = texts.select("text").mapInArrow(
        count_repeated_pre_tokens, "pre_token binary, count long"
    )
    counts = staged(
        repeated.groupBy("pre_token").agg(F.sum("count").alias("count")), "pre-tokens"
    )
    # At most 32 * max_common rows can reach this count, bounding the top-k for any number of tasks.
    min_count = (counts.agg(F.sum("count")).first()[0] or 0) / (32 * max_common + 1)
    candidates = counts.filter(col("count") >= min_count).withColumn(
        "pieces", count_pieces("pre_token")
    )
    return (
        candidates.orderBy(desc("count"), "pre_token")
        .limit(max_common)
        .drop("count")
        .toArrow()
    )


def _count_pre_tokens(
    model: PieceModel, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's piece total for common pre-tokens and its frequency of each rare one."""
    common_piece_counts = np.append(common.value["pieces"].to_numpy(), 0).astype(
        np.int64
    )
    for batch in batches:
        tokens, bounds = model.pre_tokens(batch["text"])
        codes = tokens.indices.to_numpy()
        distinct_tokens = tokens.dictionary
        lookup_idx = (
            pc.index_in(distinct_tokens, common.value["pre_token"])
            .fill_null(-1)
            .to_numpy()
        )
        piece_counts = common_piece_counts[lookup_idx][codes]
        keys = batch.select(["doc_id", "checksum"])
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        null_tokens = pa.nulls(len(batch), pa.binary())
        yield _build_entry_batch(
            keys, null_tokens, segment_sums(piece_counts, bounds), n_bytes
        )

        rare_idx = np.flatnonzero(piece_counts == 0)
        row_idx = np.searchsorted(bounds, rare_idx, "right") - 1
        pairs, frequencies = np.unique(
            row_idx << 32 | codes[rare_idx], return_counts=True
        )
        rare_tokens = distinct_tokens.take(pairs & 0xFFFFFFFF)
        null_n_bytes = pa.nulls(len(pairs), pa.int64())
        yield _build_entry_batch(
            keys.take(pairs >> 32), rare_tokens, frequencies, null_n_bytes
        )


def _build_entry_batch(
    keys: pa.RecordBatch, pre_tokens: pa.Array, amounts: np.ndarray, n_bytes: pa.Array
) -> pa.RecordBatch:
    names = [*keys.schema.names, "pre_token", "amount", "n_bytes"]
    return pa.record_batch(
        [*keys.columns, pre_tokens, pa.array(amounts), n_bytes], names
    )


def _merge_piece_counts(
    model: PieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count pieces once per distinct pre-token in a batch and multiply by per-document frequency."""
    for batch in batches:
        tokens = batch["pre_token"].dictionary_encode()
        piece_counts = pa.array(model.piece_counts(tokens.dictionary)).take(
            tokens.indices
        )
        n_tokens = pc.multiply(batch["amount"], piece_counts.fill_null(1))
        yield batch.drop_columns("pre_token").set_column(2, "n_tokens", n_tokens)
