"""Language identification by averaged embeddings of hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.hashed_features import Example, NgramFeatures, fit_on_sample, hash_sample

FEATURES = NgramFeatures(char_sizes=(2, 3, 4), words=False, bits=16)
MAX_TRAINING_ROWS = 3_000
#: Answer for texts without a letter.
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Per bucket, what it adds to each language's score; ``sharpness`` calibrates the probabilities.

    The classifier is linear, so embeddings and output layer are multiplied
    out once instead of for every n-gram. Probabilities under ``reject_below``
    are as low as those of wrong answers in the calibration rows.
    """

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float
    reject_below: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return softmax(self.sharpness * (FEATURES.averages(texts, self.weights) + self.bias))


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def calibrate(scores: np.ndarray, answers: np.ndarray) -> tuple[float, float]:
    """The sharpness with the least log loss, and the probability below which half of the answers are wrong."""
    rows = np.arange(len(answers))
    losses = {s: -np.log(softmax(s * scores)[rows, answers] + 1e-12).mean() for s in np.geomspace(0.1, 10, 41)}
    sharpness = float(min(losses, key=losses.get))
    p = softmax(sharpness * scores)
    best, right = p.max(axis=1), p.argmax(axis=1) == answers
    order = np.argsort(best, kind="stable")
    wrong = np.cumsum(~right[order]) / np.arange(1, len(order) + 1)
    doubtful = np.flatnonzero(wrong >= 0.5)
    return sharpness, float(best[order[doubtful[-1]]]) if len(doubtful) else 0.0


def fit_languages(examples: list[Example], dimensions: int = 16, epochs: int = 5, rate: float = 0.3,
                  seed: int = 5) -> LanguageModel:
    """Learn embeddings and a linear softmax by stochastic gradient descent.

    Every fifth example is left out of the fit and calibrates the result.
    Without examples there are no languages, and every text is undetermined.
    """
    languages = sorted({e.label for e in examples})
    answers = np.array([languages.index(e.label) for e in examples], np.int64)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.3, (1 << FEATURES.bits, dimensions)).astype(np.float32)
    output, bias = np.zeros((len(languages), dimensions), np.float32), np.zeros(len(languages), np.float32)
    vector_squares, output_squares = np.full(len(vectors), 1e-6, np.float32), np.full_like(output, 1e-6)
    calibration = range(0, len(examples), 5) if len(examples) >= 50 else range(len(examples))
    fitted = sorted(set(range(len(examples))) - set(calibration)) or list(range(len(examples)))
    for _ in range(epochs):
        for i in random.permutation(fitted) if examples else ():
            e = examples[i]
            mean = e.shares @ vectors[e.buckets]
            error = softmax(output @ mean + bias)
            error[answers[i]] -= 1
            back = error @ output
            slope = np.outer(error, mean)
            output_squares += slope * slope
            output -= rate * slope / np.sqrt(output_squares)
            bias -= 0.01 * rate * error
            vector_squares[e.buckets] += e.shares * e.shares * (back @ back)
            vectors[e.buckets] -= (rate * e.shares / np.sqrt(vector_squares[e.buckets]))[:, None] * back
    weights = vectors @ output.T
    weights[0] = 0
    if not examples:
        return LanguageModel(languages, weights, bias, 1.0, 0.0)
    scores = np.stack([examples[i].shares @ weights[examples[i].buckets] + bias for i in calibration])
    return LanguageModel(languages, weights, bias, *calibrate(scores, answers[list(calibration)]))


def train_language_model(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Fit on a sample of at most ``max_rows`` documents (doc_id, text, lang) with text and language."""
    known = docs.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", F.col("lang").alias("label"))
    return fit_on_sample(hash_sample(known, max_rows), FEATURES, max_rows, fit_languages)


def identify_languages(docs: DataFrame, model: LanguageModel, reject: bool = False) -> DataFrame:
    """Predict the language of every whole text (doc_id, text).

    Returns doc_id, ``lang_pred``, ``score`` (its probability) and
    ``confident`` (the score is not in the range where the model mostly
    errs). A null text, or one without a letter, is ``und`` with score 0; with
    ``reject``, doubtful texts are ``und`` too. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of a fixed size

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column("text")
            readable = np.array([bool(model.languages and LETTER.search(t.as_py() or "")) for t in texts], bool)
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            if model.languages and len(texts):
                p = model.probabilities(texts)
                best, score = p.argmax(axis=1), np.where(readable, p.max(axis=1), 0.0)
            confident = readable & (score >= model.reject_below)
            told = confident if reject else readable
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([model.languages[b] if t else UNDETERMINED for b, t in zip(best, told, strict=True)], pa.string()),
                 pa.array(score), pa.array(confident)],
                ["doc_id", "lang_pred", "score", "confident"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, confident boolean")
