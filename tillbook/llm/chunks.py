"""Byte-level text processing in NumPy: Arrow batch chunking, tokenization and span hashing."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def build_byte_class_table(classify: Callable[[bytes], int]) -> bytes:
    """Build a 256-entry byte class lookup table for `Chunk.tokens`; class 0 marks delimiters."""
    return bytes(classify(bytes([value])) for value in range(256))


NON_SPACE = build_byte_class_table(lambda byte: not byte.isspace())


class Chunk:
    """A buffer of concatenated texts, each newline-terminated so that no token spans two texts."""

    def __init__(self, texts: Sequence[bytes], first_row: int = 0):
        self.count = len(texts)
        self.rows = slice(first_row, first_row + len(texts))
        self.content = b"\n".join([*texts, b"\n" * 7])
        self.starts = np.cumsum([0, *(len(text) + 1 for text in texts)])

    def eight_bytes(self) -> np.ndarray:
        """Return a view of the eight bytes at each offset as a little-endian uint64."""
        return np.ndarray(len(self.content) - 7, "<u8", self.content, strides=(1,))

    def tokens(self, class_table: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run of bytes with the same non-zero class."""
        classes = np.frombuffer(b"\0" + self.content.translate(class_table), np.uint8)
        boundaries = np.flatnonzero(classes[1:] != classes[:-1])
        start_indices = np.flatnonzero(classes[1:][boundaries])
        return boundaries[start_indices], boundaries[start_indices + 1]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        blocks = self.eight_bytes()
        lengths = ends - starts
        values = (
            blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view("u8") * GOLDEN_RATIO_64
        long_spans = np.flatnonzero(lengths > 8)
        span_indices, block_indices = expand_group_indices(
            (lengths[long_spans] - 1) // 8
        )
        offsets = starts[long_spans][span_indices] + 8 * (block_indices + 1)
        tail_blocks = (
            blocks[offsets]
            & _LOW_BYTE_MASKS[np.minimum(ends[long_spans][span_indices] - offsets, 8)]
        )
        tail_blocks = mix(
            tail_blocks + (block_indices + 1).view("u8") * GOLDEN_RATIO_64
        )
        values[long_spans] += np.add.reduceat(
            tail_blocks, np.flatnonzero(block_indices == 0)
        )
        return mix(values)

    def bounds(self, positions: np.ndarray) -> np.ndarray:
        """Return the offsets that split ascending `positions` into one segment per text."""
        return np.searchsorted(positions, self.starts)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_chunks(texts: Sequence[bytes]) -> Iterator[Chunk]:
    """Yield the texts in order, in chunks of about `CHUNK_BYTES`. A text is never split."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text) + 1
        if size >= CHUNK_BYTES or end == len(texts):
            yield Chunk(texts[start:end], start)
            start, size = end, 0


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within the group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`; `bounds` must run from 0 to `len(values)`."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty])
    return sums


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` consecutive values."""
    count = max(len(hashes) - size + 1, 0)
    ngram_hashes = hashes[:count]
    for offset in range(1, size):
        ngram_hashes = ngram_hashes * GOLDEN_RATIO_64 + hashes[offset : offset + count]
    return mix(ngram_hashes)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(values))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every `width` consecutive values, doubling the window on each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of `width` hashes, by their high 32 bits.

    Ties go to the leftmost hash. The result depends only on a window's contents, so identical
    windows select the same element.
    """
    keys = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    return (sliding_minimum(keys, width) & _LOW_32_BITS_MASK).view(np.int64)
