"""Hashed n-gram features: sparse rows to learn from, and averages of learned weights to score with."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.pieces import forget_pieces
from logweave.llm.text_blocks import TextBlock, char_ngrams, segment_sums, text_blocks, word_ngrams

Model = TypeVar("Model")


@dataclass(frozen=True)
class NgramFeatures:
    """Which n-grams of a text are hashed, and into how many buckets (2 ** bits)."""

    char_sizes: tuple[int, ...]
    words: bool
    bits: int

    def groups(self, block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for size in self.char_sizes:
            yield char_ngrams(block, size, self.bits), block.starts, block.ends
        if self.words:
            yield from word_ngrams(block, self.bits)

    def sparse_rows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per text, the buckets it hits and each one's share of all its n-grams."""
        for block in text_blocks(texts):
            groups = list(self.groups(block))
            for row in range(len(block.starts)):
                hits = np.concatenate([buckets[starts[row]:ends[row]] for buckets, starts, ends in groups])
                found, counts = np.unique(hits[hits > 0], return_counts=True)
                yield found.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)

    def averages(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Per text, the mean of its n-grams' weights: one row of ``weights`` for each bucket."""
        parts = [np.zeros((0, weights.shape[1]))]
        for block in text_blocks(texts):
            total, count = np.zeros((len(block.starts), weights.shape[1])), np.zeros(len(block.starts))
            for buckets, starts, ends in self.groups(block):
                total += segment_sums(weights[buckets], starts, ends)
                count += segment_sums(buckets > 0, starts, ends)
            parts.append(total / np.maximum(count, 1)[:, None])
        return np.concatenate(parts)


@dataclass
class Example:
    label: object
    buckets: np.ndarray
    shares: np.ndarray


def fit_on_sample(labelled: DataFrame, features: NgramFeatures, max_rows: int, fit: Callable[[list[Example]], Model]) -> Model:
    """What ``fit`` makes of labelled texts (columns doc_id, text, label), at most ``max_rows``, in a fixed order.

    Give it a sample of about that size (``hash_sample``). All executors turn
    texts into sparse rows, and one task learns from these; the driver gets
    only the model.
    """
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_pieces()
        for batch in batches:
            found = list(features.sparse_rows(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"),
                 pa.array([x.tobytes() for x, _ in found], pa.binary()),
                 pa.array([x.tobytes() for _, x in found], pa.binary())],
                ["doc_id", "label", "buckets", "shares"])

    kind = labelled.schema["label"].dataType.simpleString()
    id_kind = labelled.schema["doc_id"].dataType.simpleString()
    sparse = labelled.select("doc_id", "text", "label").mapInArrow(rows, f"doc_id {id_kind}, label {kind}, buckets binary, shares binary")

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_pieces()
        # The arrays stay where Arrow has them, as the worker's memory is shared with later tasks.
        found = [(doc_id.as_py(), label.as_py(), buckets.as_buffer(), shares.as_buffer()) for batch in batches for doc_id, label, buckets, shares in zip(*batch.columns, strict=True)]
        found.sort(key=lambda r: (r[0] is None, r[0] or 0, str(r[1]), crc32(r[2])))
        model = fit([Example(label, np.frombuffer(buckets, np.int32), np.frombuffer(shares, np.float32)) for _, label, buckets, shares in found])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    models = sparse.limit(max_rows).repartition(1).mapInArrow(learn, "model binary").collect()
    return pickle.loads(models[0].model) if models else fit([])


def hash_sample(df: DataFrame, max_rows: int, seed: int = 17) -> DataFrame:
    """About nine tenths of ``max_rows`` rows, or all if there are fewer, picked by a hash of doc_id and, if there, text."""
    share = 0.9 * max_rows / max(1, df.count())
    if share >= 1 or df.isEmpty():
        return df
    return df.filter(F.pmod(F.xxhash64(F.lit(seed), "doc_id", *(c for c in ("text",) if c in df.columns)), F.lit(1_000_000)) < int(share * 1_000_000))
