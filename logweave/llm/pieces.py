"""Texts cut into pieces that tokenizers treat alone, so that repeated pieces are tokenized once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: How byte-level vocabularies split a text before they merge bytes.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space beside other white space belongs to a run, which must stay whole.
SPACE_IN_RUN = re.compile(r" \s|[^\S ] ")
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: The same runs in Arrow's syntax, whose own white space is ASCII alone.
ARROW_SPACE_IN_RUN = r" [\t-\r\x1c-\x20\x{85}\p{Z}]|[\t-\r\x1c-\x20\x{85}\p{Z}] "
#: Characters of text whose new pieces are worked on together, and about how many bytes of pieces a worker remembers for good.
GROUP_CHARS, REMEMBERED_BYTES = 8_000_000, 200_000_000
#: What a piece takes beside its characters.
PIECE_BYTES = 200


def cut(text: str) -> list[str]:
    """Cut at single spaces. Each piece but the first stands for itself with a space before it."""
    return SINGLE_SPACE.split(text) if SPACE_IN_RUN.search(text) else text.split(" ")


def cut_all(texts: pa.Array) -> pa.Array:
    """A list of pieces for each text, as ``cut`` gives them; null texts are empty."""
    texts = pc.fill_null(texts, "")
    found, runs = pc.split_pattern(texts, " "), pc.match_substring_regex(texts, ARROW_SPACE_IN_RUN).to_numpy(zero_copy_only=False)
    if not runs.any():
        return found
    whole = pa.array([SINGLE_SPACE.split(t) for t in texts.filter(pa.array(runs)).to_pylist()], found.type)
    return pa.concat_arrays([found, whole]).take(pa.array(np.where(runs, len(found) + np.cumsum(runs) - 1, np.arange(len(found)))))


class PieceTable:
    """What ``evaluate`` gives for each piece, worked out for many new pieces at once.

    Values can be added: a piece that ends in a letter and a full stop or comma
    has the sum of both values, as these are always tokens apart.
    """

    def __init__(self, evaluate: Callable[[list[str]], Iterable[Any]]):
        self.evaluate = evaluate
        self.first: dict[str, Any] = {}
        self.later: dict[str, Any] = {}
        self.passing: list[tuple[dict[str, Any], str]] = []
        self.held = 0
        self.marks = dict(zip(".,", evaluate([".", ","]), strict=True))

    def learn(self, texts: list[list[str]]) -> None:
        """Work out the pieces of cut ``texts``. Common pieces come early and stay; once the table is full, others stay until the next call."""
        first: set[str] = set()
        later: set[str] = set()
        for pieces in texts:
            first.add(pieces[0])
            later.update(pieces)
        self.add(first, later)

    def add(self, first: set[str], later: set[str]) -> None:
        """Work out pieces from the start of texts and later ones."""
        for table, piece in self.passing:
            del table[piece]
        self.passing = []
        full = self.held > REMEMBERED_BYTES
        for table, found, space in ((self.first, first, ""), (self.later, later, " ")):
            new = found.difference(table)
            marked = [p for p in new if p[-1:] in self.marks and p[-2:-1].isalpha()]
            plain = list((new.difference(marked) | {p[:-1] for p in marked}).difference(table))
            table.update(zip(plain, self.evaluate([space + p for p in plain]), strict=True))
            table.update((p, table[p[:-1]] + self.marks[p[-1]]) for p in marked)
            if full:
                self.passing += [(table, p) for p in {*plain, *marked}]
            else:
                self.held += sum(len(p) + PIECE_BYTES for found in (plain, marked) for p in found)

    def values(self, pieces: list[str]) -> list[Any]:
        """The values of a learned text's pieces, in order."""
        found = list(map(self.later.__getitem__, pieces))
        found[0] = self.first[pieces[0]]
        return found


def text_groups(batch: pa.RecordBatch, max_chars: int = GROUP_CHARS) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``max_chars`` bytes of text each."""
    first, held = 0, 0
    for row, size in enumerate(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()):
        if held and held + size > max_chars:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += size
    if first < batch.num_rows:
        yield batch.slice(first)


@lru_cache(maxsize=1)
def shared_table(make: Callable[[str], Callable[[list[str]], Iterable[Any]]], description: str) -> PieceTable:
    """The table of a Python worker, which its later tasks go on with."""
    return PieceTable(make(description))


def forget_pieces() -> None:
    """Free what an earlier encoding left in this Python worker, for tasks that need the memory."""
    shared_table.cache_clear()
    pa.default_memory_pool().release_unused()


def with_values(batches: Iterable[pa.RecordBatch], table: PieceTable, max_rows: int = 1_000) -> Iterator[tuple[pa.RecordBatch, list[list[Any]]]]:
    """Rows of ``batches`` (with a text column) and the values of each text's pieces; null texts are empty."""
    for batch in batches:
        for group in text_groups(batch):
            texts = [cut(t or "") for t in group.column("text").to_pylist()]
            pa.default_memory_pool().release_unused()
            table.learn(texts)
            for start in range(0, len(texts), max_rows):
                yield group.slice(start, max_rows), [table.values(t) for t in texts[start:start + max_rows]]


def with_joined_values(batches: Iterable[pa.RecordBatch], table: PieceTable, max_rows: int = 1_000) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows of ``batches`` (with a text column) and the joined values of each text's pieces, for tables of bytes.

    Each distinct piece of a group of texts is looked up once.
    """
    for batch in batches:
        for group in text_groups(batch):
            cuts = cut_all(group.column("text"))
            begins = np.append(0, np.cumsum(pc.list_value_length(cuts).to_numpy()))
            coded = cuts.flatten().dictionary_encode()
            place, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
            del cuts, coded
            first, at = np.unique(place[begins[:-1]], return_inverse=True)
            opening = [words[i] for i in first]
            table.add(set(opening), set(words))
            values = pa.array([*map(table.later.__getitem__, words), *map(table.first.__getitem__, opening)], pa.large_binary())
            place[begins[:-1]] = len(words) + at
            _, offsets, data = values.take(pa.array(place)).buffers()
            del place, words, values
            ends, data = np.frombuffer(offsets, np.int64)[begins].tolist(), memoryview(data or b"")
            pa.default_memory_pool().release_unused()
            for start in range(0, group.num_rows, max_rows):
                rows = group.slice(start, max_rows)
                yield rows, [data[a:b].tobytes() for a, b in zip(ends[start:], ends[start + 1:start + 1 + rows.num_rows], strict=False)]
