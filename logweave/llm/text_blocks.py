"""Whole texts as blocks of bytes, for array arithmetic over many documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 32
#: The white space that separates words: U+0020 and U+0009 to U+000D.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[SPACE, *range(9, 14)]] = True
#: A to Z in lower case and every kind of white space as a blank.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[IS_SPACE] = SPACE

CHAR_MULTIPLIER = np.uint32(2654435761)
WORD_MULTIPLIER = np.uint32(2246822519)


class TextBlock:
    """Consecutive texts of a batch as one byte array, a newline after each."""

    def __init__(self, texts: pa.Array):
        nothing, newline = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
        joined = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), nothing, newline)
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
        self.data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        self.starts = (offsets - offsets[0])[:-1]
        self.ends = (offsets - offsets[0])[1:]

    def word_starts(self) -> np.ndarray:
        """Positions at which a word begins."""
        space = IS_SPACE[self.data]
        begins = ~space
        begins[1:] &= space[:-1]
        return np.flatnonzero(begins)


def text_blocks(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[TextBlock]:
    """Cut a column of texts into blocks of about ``max_bytes``; a longer text is a block of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    first, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > max_bytes:
            yield TextBlock(texts.slice(first, row - first))
            first, held = row, 0
        held += size + 1
    if first < len(texts):
        yield TextBlock(texts.slice(first))


def segment_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values[start:end]`` for each segment, 0 for empty ones."""
    running = np.zeros((len(values) + 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=running[1:])
    return running[ends] - running[starts]


def _buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Hash values spread over 1 .. 2**bits - 1; bucket 0 is for positions without an n-gram."""
    mixed = (hashes ^ (hashes >> np.uint32(15))) * CHAR_MULTIPLIER
    return np.maximum(mixed >> np.uint32(32 - bits), 1)


def char_ngrams(block: TextBlock, size: int, bits: int) -> np.ndarray:
    """The bucket of the ``size``-byte n-gram at every position, 0 where it would leave its text."""
    folded = FOLDED[block.data].astype(np.uint32)
    count = len(folded) - size + 1
    if count <= 0:
        return np.zeros(len(folded), np.uint32)
    hashes = np.full(count, size, np.uint32)
    for k in range(size):
        hashes = hashes * CHAR_MULTIPLIER + folded[k:k + count]
    found = np.zeros(len(folded), np.uint32)
    found[:count] = _buckets(hashes, bits)
    for k in range(1, size):
        found[np.maximum(block.ends - k, block.starts)] = 0
    return found


def word_ngrams(block: TextBlock, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of single words, then of word pairs, each with its texts' starts and ends."""
    words = block.word_starts()
    first = np.searchsorted(words, block.starts)
    last = np.searchsorted(words, block.ends)
    if not len(words):
        return
    folded = FOLDED[block.data].astype(np.uint32)
    letters = np.where(IS_SPACE[block.data], np.uint32(0), folded * WORD_MULTIPLIER)
    inside = letters[1:] != 0
    letters[:-1] += np.where(inside & (letters[:-1] != 0), (folded[:-1] * CHAR_MULTIPLIER + folded[1:]) * WORD_MULTIPLIER, 0)
    hashes = np.add.reduceat(letters, words, dtype=np.uint32)
    yield _buckets(hashes, bits), first, last
    pairs = np.zeros(len(hashes), np.uint32)
    pairs[:-1] = _buckets(hashes[:-1] * CHAR_MULTIPLIER + hashes[1:], bits)
    pairs[last[last > first] - 1] = 0
    yield pairs, first, last
