"""Quality rules: plain counts of each text, and a learned verdict on its n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.hashed_features import Example, NgramFeatures, fit_on_sample, hash_sample
from logweave.llm.pieces import forget_pieces

FEATURES = NgramFeatures(char_sizes=(3, 5), words=True, bits=18)
SYMBOLS = b"#*$%&|<>"
#: A text fails the base rules below this many words, or above this percentage of repeated ones.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Texts whose calibrated probability of being good is lower are rejected.
KEEP_FROM = 0.25
MAX_TRAINING_ROWS = 4_000


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression over hashed n-grams; ``scale`` and ``shift`` turn its margin into a probability."""

    weights: np.ndarray
    scale: float
    shift: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        margins = FEATURES.averages(texts, self.weights[:, None])[:, 0]
        return 1 / (1 + np.exp(-np.clip(self.scale * margins + self.shift, -30, 30)))


def fit_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make margins well-calibrated probabilities (Platt scaling by Newton steps).

    Labels are pulled in from 0 and 1 by their counts, so that a perfect
    separation still has finite parameters.
    """
    good = labels.sum()
    targets = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    spread = margins.std() or 1.0
    x = np.stack([margins / spread, np.ones_like(margins)], axis=1)
    found = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ found))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (targets - p) - 1e-6 * found)
        found += np.clip(step, -2, 2)
    return float(found[0] / spread), float(found[1])


def fit_quality(examples: list[Example], epochs: int = 6, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Learn from labels 1 (good) and 0 by stochastic gradient descent with a step size per weight.

    Every fifth example is left out of the fit and used to calibrate. With a
    single kind of label, or none, every text gets that label's probability.
    """
    labels = np.array([e.label for e in examples], np.int64)
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(1 << FEATURES.bits, np.float32), 0.0, -5.0 if len(labels) and not labels[0] else 5.0)
    weights, bias = np.zeros(1 << FEATURES.bits, np.float32), 0.0
    squares, bias_square = np.full_like(weights, 1e-8), 1e-8
    random = np.random.default_rng(seed)
    fitted = [i for i in range(len(examples)) if i % 5] if len(examples) >= 50 else list(range(len(examples)))
    for _ in range(epochs):
        for i in random.permutation(fitted):
            e = examples[i]
            error = 1 / (1 + np.exp(-np.clip(weights[e.buckets] @ e.shares + bias, -30, 30))) - labels[i]
            slope = error * e.shares
            squares[e.buckets] += slope * slope
            weights[e.buckets] -= rate * slope / np.sqrt(squares[e.buckets])
            bias_square += error * error
            bias -= 0.1 * rate * error / np.sqrt(bias_square)
    weights[0] = 0
    held = [i for i in range(len(examples)) if not i % 5]
    if len(examples) < 50 or len(set(labels[held].tolist())) < 2:
        held = list(range(len(examples)))
    margins = np.array([weights[examples[i].buckets] @ examples[i].shares for i in held], np.float64)
    return QualityModel(weights, *fit_scaling(margins, labels[held]))


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on a sample of at most ``max_rows`` documents that ``labels`` (doc_id, quality) marks 0 or 1."""
    marked = labels.filter("quality IN (0, 1)").select("doc_id", F.col("quality").alias("label")).dropDuplicates(["doc_id"])
    sample = F.broadcast(hash_sample(marked, max_rows))  # at most max_rows pairs of numbers
    return fit_on_sample(docs.select("doc_id", "text").join(sample, "doc_id"), FEATURES, max_rows, fit_quality)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(seen := set(windows)) == len(windows):
        return 0
    once, more = set(), set()
    for window in windows:
        (more if window in once else once).add(window)
    del seen
    total, covered = 0, 0
    for i, window in enumerate(windows):
        if window in more:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def repeated_lines(text: str) -> int:
    """How many lines that hold a word equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and repeated words."""
    text = text or ""
    data = text.encode()
    words = data.split()
    blanks = sum(map(data.count, (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r")))
    return (len(words), len(text) - blanks, len(data) - len(data.translate(None, SYMBOLS)), repeated_lines(text),
            repeated_words(words))


def judge(rows: pa.RecordBatch, model: QualityModel, keep_from: float) -> dict[str, np.ndarray]:
    """Counts and verdicts for a batch with a text column."""
    counts = np.array([text_counts(t.as_py()) for t in rows.column("text")], np.int64).reshape(-1, 5)
    found = dict(zip(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), counts.T, strict=True))
    found["base_failed"] = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
    found["good"] = model.probabilities(rows.column("text"))
    found["kept"] = ~found["base_failed"] & (found["good"] >= keep_from)
    return found


def quality_rules(docs: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """Judge every document (doc_id, text) by counts and by ``model``.

    Returns doc_id, the counts, ``base_failed`` (too short or too repetitive),
    ``good`` (the model's probability) and ``kept``. A null or empty text has
    no words and fails. Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of a fixed size

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_pieces()
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **judge(batch, shared.value, keep_from)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
               " base_failed boolean, good double, kept boolean")


def keep_good(docs: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` (with a text column) that the rules keep, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of a fixed size

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_pieces()
        for batch in batches:
            yield batch.filter(pa.array(judge(batch, shared.value, keep_from)["kept"]))

    return docs.mapInArrow(keep, docs.schema)
