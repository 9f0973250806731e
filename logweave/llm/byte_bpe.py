"""Byte-pair encoding of whole documents with an index of where each pair occurs, and decoding."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logweave.llm.pieces import PRE_TOKEN, shared_table, with_joined_values

END, GONE = -1, -2


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and ranked merges of a tokenizer file (JSON of a byte-level BPE model)."""

    def __init__(self, description: str):
        loaded = json.loads(description)
        model, to_byte = loaded["model"], byte_characters()
        ids = model["vocab"]
        spelled = {i: bytes(to_byte[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        spelled |= {i: token.encode() for token, i in self.special.items()}
        self.spelling = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.size = len(self.spelling)
        self.of_byte = np.zeros(256, np.int32)
        for character, byte in to_byte.items():
            self.of_byte[byte] = ids[character]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.left = np.array([ids[a] for a, _ in merges], np.int32)
        self.right = np.array([ids[b] for _, b in merges], np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        keys = self.left.astype(np.int64) * self.size + self.right
        self.rank_order = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, -1 where the pair never merges."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (right >= 0), self.rank_order[at], -1)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word.

        All words are merged together. An index maps the rank of each pair that
        occurs to its positions; the lowest rank is merged everywhere at once,
        and only the pairs beside merged positions are looked up again.
        """
        lengths = np.array([len(w) for w in words], np.int64)
        token = np.append(self.of_byte[np.frombuffer(b"".join(words), np.uint8)], np.int32(END))
        last = len(token) - 1
        after, before = np.arange(1, last + 2, dtype=np.int32), np.arange(-1, last, dtype=np.int32)
        ends = np.cumsum(lengths)[lengths > 0]
        after[ends - 1] = last
        before[np.append(0, ends[:-1])] = last
        where: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(positions: np.ndarray) -> None:
            ranks = self.ranks(token[positions], token[after[positions]])
            known = ranks >= 0
            positions, ranks = positions[known], ranks[known]
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ranks)], strict=True):
                if end > start:
                    rank = int(ranks[start])
                    if rank not in where:
                        where[rank] = []
                        heapq.heappush(active, rank)
                    where[rank].append(positions[start:end])

        index(np.arange(last, dtype=np.int32))
        while active:
            rank = heapq.heappop(active)
            found = where.pop(rank)
            at = np.concatenate(found) if len(found) > 1 else found[0]
            left, right = self.left[rank], self.right[rank]
            at = at[(token[at] == left) & (token[after[at]] == right)]
            if len(found) > 1 or left == right:
                at = np.unique(at)
            if left == right and len(at) > 1:  # in a run, the first two merge, then the next two
                place = np.arange(len(at))
                new_run = np.append(True, after[at[:-1]] != at[1:])
                at = at[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
            if not len(at):
                continue
            second = after[at]
            token[at], token[second] = self.merged[rank], GONE
            after[at] = after[second]
            before[after[at]] = at
            neighbours = before[at]
            index(np.unique(np.concatenate([at, neighbours[neighbours != last]])))
        counts = np.add.reduceat(token[:-1] >= 0, np.append(0, ends[:-1]), dtype=np.int64) if len(ends) else np.zeros(0, np.int64)
        found = iter(np.split(token[:-1][token[:-1] >= 0].astype("<u4"), np.cumsum(counts)[:-1]))
        return [next(found) if n else np.zeros(0, "<u4") for n in lengths]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian 32-bit numbers; the text of a special token is that token."""
        split = [self.parts(piece) for piece in pieces]
        words = list({word for parts in split for word in parts if isinstance(word, str)})
        ids = dict(zip(words, (x.tobytes() for x in self.merge([w.encode() for w in words])), strict=True)) if words else {}
        return [b"".join([ids[p] if isinstance(p, str) else p.to_bytes(4, "little") for p in parts]) for parts in split]

    def parts(self, piece: str) -> list[str | int]:
        """The pre-tokens and special tokens of a piece."""
        if not any(text in piece for text in self.special):
            return PRE_TOKEN.findall(piece)
        texts = self.split_special.split(piece)
        return [part for i, text in enumerate(texts) for part in ([self.special[text]] if i % 2 else PRE_TOKEN.findall(text))]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.spelling.__getitem__, memoryview(ids).cast("I"))).decode(errors="replace")


def read_description(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file on storage that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


@lru_cache(maxsize=1)
def read_vocabulary(description: str) -> Vocabulary:
    return Vocabulary(description)


def piece_encoder(description: str) -> Callable[[list[str]], list[bytes]]:
    return read_vocabulary(description).encode_pieces


def encode_documents(docs: DataFrame, tokenizer_file: str, decode: bool = False) -> DataFrame:
    """Encode every whole text (doc_id, text) with a byte-level BPE tokenizer file.

    Returns doc_id, n_tokens and ``ids`` (little-endian 32-bit numbers); with
    ``decode``, also ``decoded``, the text that the ids give back. Null and
    empty texts have no tokens. Other columns of ``docs`` are ignored.
    """
    description = docs.sparkSession.sparkContext.broadcast(read_description(docs.sparkSession, tokenizer_file))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = read_vocabulary(description.value)
        for rows, ids in with_joined_values(batches, shared_table(piece_encoder, description.value)):
            columns = {"doc_id": rows.column("doc_id"), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()), "ids": pa.array(ids, pa.binary())}
            if decode:
                columns["decoded"] = pa.array(map(vocabulary.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_tokens long, ids binary" + (", decoded string" if decode else ""))
