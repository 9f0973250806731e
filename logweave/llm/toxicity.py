"""Toxicity scores: boosted trees over a few dense features of each text, then isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.hashed_features import hash_sample
from logweave.llm.text_blocks import FOLDED, IS_SPACE, TextBlock, segment_sums, text_blocks

#: Common insults; more are learned from the labelled texts.
INSULTS = ("clown", "creep", "disgusting", "filthy", "garbage", "idiot", "imbecile", "loser", "moron", "pathetic",
           "scum", "stupid", "trash", "vermin", "worthless")
#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "du", "dich", "dir", "dein", "deine", "tu", "toi", "ton", "vous", "votre",
                 "tú", "ti", "usted", "vos")
STEM_SIZES = (4, 5, 6, 7)
#: Words this near to a second-person pronoun count as addressed to someone.
NEAR_WORDS = 5
MAX_TRAINING_ROWS = 12_000
LETTER, UPPER, MARK, DISGUISE = 1, 2, 4, 8
CLASSES = np.zeros(256, np.uint8)
CLASSES[[*range(65, 91), *range(97, 123), *range(128, 256)]] |= LETTER
CLASSES[65:91] |= UPPER
CLASSES[list(b"!?.,;:'\"()-")] |= MARK
CLASSES[[*range(48, 58), *b"*@$#!_."]] |= DISGUISE


def word_codes(block: TextBlock, words: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` bytes (at most 7) of every word as one number, 0 for shorter words."""
    codes, whole = np.full(len(words), size, np.uint64), np.ones(len(words), bool)
    for k in range(size):
        at = np.minimum(words + k, len(block.data) - 1)
        codes = (codes << np.uint64(8)) | FOLDED[block.data[at]]
        whole &= ~IS_SPACE[block.data[at]]
    return np.where(whole, codes, np.uint64(0))


def code_of(word: str) -> int:
    data = word.encode()
    return int.from_bytes(bytes([len(data)]) + data)


def is_pronoun(block: TextBlock, words: np.ndarray) -> np.ndarray:
    found = np.zeros(len(words), bool)
    for size in {len(w.encode()) for w in SECOND_PERSON}:
        after = FOLDED[block.data[np.minimum(words + size, len(block.data) - 1)]]
        ends = (CLASSES[after] & LETTER) == 0
        found |= ends & np.isin(word_codes(block, words, size),
                                np.array([code_of(w) for w in SECOND_PERSON if len(w.encode()) == size], np.uint64))
    return found


def near(flags: np.ndarray, distance: int) -> np.ndarray:
    """Positions with a flag at most ``distance`` positions away."""
    running = np.concatenate([[0], np.cumsum(flags)])
    at = np.arange(len(flags))
    return running[np.minimum(at + distance + 1, len(flags))] > running[np.maximum(at - distance, 0)]


@dataclass(frozen=True)
class Lexicon:
    """Sorted codes of word stems, and how typical of toxic texts each is."""

    codes: np.ndarray
    weights: np.ndarray

    def weigh(self, codes: np.ndarray) -> np.ndarray:
        """The weights of ``codes``, 0 for unknown ones."""
        if not len(self.codes):
            return np.zeros(len(codes))
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.weights[at], 0.0)


NO_LEXICON = Lexicon(np.zeros(0, np.uint64), np.zeros(0))
FEATURE_NAMES = ("insult_share", "learned_share", "learned_weight", "hits", "densest_hits", "pronoun_share", "addressed_share",
                 "capital_share", "mark_share", "shout_share", "disguise_share", "words")


def dense_features(texts: pa.Array, learned: Lexicon) -> np.ndarray:
    """One row of FEATURE_NAMES for each text; all 0 for null and empty texts."""
    insults = np.array([code_of(w[:max(STEM_SIZES)]) for w in INSULTS], np.uint64)
    parts = [np.zeros((0, len(FEATURE_NAMES)))]
    for block in text_blocks(texts):
        words = block.word_starts()
        first, last = np.searchsorted(words, block.starts), np.searchsorted(words, block.ends)
        insult, weight = np.zeros(len(words), bool), np.zeros(len(words))
        for size in STEM_SIZES:
            codes = word_codes(block, words, size)
            insult |= np.isin(codes, insults)
            weight = np.maximum(weight, learned.weigh(codes))
        hit = insult | (weight > 0)
        pronoun = is_pronoun(block, words)
        kinds = CLASSES[block.data]
        letter = (kinds & LETTER) > 0
        disguised = np.zeros(len(kinds), bool)
        disguised[1:-1] = ((kinds[1:-1] & DISGUISE) > 0) & letter[:-2] & letter[2:]
        word = lambda flags: segment_sums(flags, first, last)
        char = lambda flags: segment_sums(flags, block.starts, block.ends)
        n_words, n_chars, hits = np.maximum(1, last - first), np.maximum(1, block.ends - block.starts - 1), word(hit)
        running = np.concatenate([[0], np.cumsum(hit)])
        window = running[np.minimum(np.arange(len(words)) + 50, np.repeat(last, last - first))] - running[:-1]
        densest = np.array([window[a:b].max(initial=0) for a, b in zip(first, last, strict=True)])
        parts.append(np.stack([
            word(insult) / n_words, word(weight) / n_words, word(weight), hits, densest, word(pronoun) / n_words,
            word(hit & near(pronoun, NEAR_WORDS)) / n_words, char((kinds & UPPER) > 0) / np.maximum(1, char(letter)),
            char((kinds & MARK) > 0) / n_chars, char(block.data == ord("!")) / n_chars, char(disguised) / n_words,
            last - first], axis=1))
    return np.concatenate(parts)


def learn_lexicon(labelled: DataFrame, least_texts: int = 8, times_likelier: float = 4.0) -> Lexicon:
    """Word stems typical of toxic texts (columns text, label).

    A stem counts once a text; it is taken if at least ``least_texts`` toxic
    texts have it and their share is ``times_likelier`` times that of others.
    Its weight is the logarithm of that ratio.
    """
    def stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, row, found = batch.column("label").to_numpy(zero_copy_only=False), 0, {0: [], 1: []}
            for block in text_blocks(batch.column("text")):
                words = block.word_starts()
                codes = np.stack([word_codes(block, words, size) for size in STEM_SIZES])
                for start, end in zip(np.searchsorted(words, block.starts), np.searchsorted(words, block.ends), strict=True):
                    found[int(labels[row])].append(np.unique(codes[:, start:end]))
                    row += 1
            for label, each in found.items():
                stem, texts = np.unique(np.concatenate([np.zeros(0, np.uint64), *each]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(stem.astype(np.int64)), pa.array(texts * label), pa.array(texts * (1 - label))],
                    ["stem", "toxic", "other"])

    totals = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    likelier = F.col("toxic") / (F.col("other") + 1) * (max(1, totals.get(0, 0)) / max(1, totals.get(1, 0)))
    typical = (labelled.select("text", "label").mapInArrow(stems, "stem long, toxic long, other long")
               .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
               .filter((F.col("stem") > 0) & (F.col("toxic") >= least_texts) & (likelier >= times_likelier))
               .select("stem", F.log(likelier).alias("weight")))
    found = sorted((r.stem, r.weight) for r in typical.collect())
    return Lexicon(np.array([stem for stem, _ in found], np.uint64), np.array([weight for _, weight in found]))


@dataclass
class ToxicityModel:
    """Without trees, as when labels are of one kind, every text scores ``constant``."""

    constant: float
    lexicon: Lexicon = NO_LEXICON
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def with_features(docs: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and ``features`` of every row."""
    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = dense_features(batch.column("text"), lexicon)
            offsets = pa.array(np.arange(len(values) + 1) * len(FEATURE_NAMES), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))],
                [*keep, "raw"])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep)
    rows = docs.select(*keep, "text").mapInArrow(features, f"{kinds}, raw array<double>")
    return rows.select(*keep, array_to_vector("raw").alias("features"))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on a sample of at most ``max_rows`` documents that ``labels`` (doc_id, toxic) marks 0 or 1.

    A quarter of the sample is kept from the trees and calibrates their scores.
    """
    marked = labels.filter("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("label")).dropDuplicates(["doc_id"])
    sample = F.broadcast(hash_sample(marked, max_rows))  # at most max_rows pairs of numbers
    labelled = docs.select("doc_id", "text").join(sample, "doc_id").persist()
    try:
        counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
        if min(counts.get(0, 0), counts.get(1, 0)) < 2:
            return ToxicityModel(1.0 if counts.get(1, 0) > counts.get(0, 0) else 0.0)
        lexicon = learn_lexicon(labelled)
        rows = with_features(labelled, lexicon, ["doc_id", "label"]).persist()
        try:
            held = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(4)) == 0
            fitted = rows.filter(~held) if sum(counts.values()) >= 200 else rows
            trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=3, cacheNodeIds=False).fit(fitted)
            scored = trees.transform(rows.filter(held) if sum(counts.values()) >= 200 else rows)
            margins = scored.select(vector_to_array("probability")[1].alias("margin"), F.col("label").cast("double"))
            calibration = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(margins)
            return ToxicityModel(0.0, lexicon, trees, calibration)
        finally:
            rows.unpersist()
    finally:
        labelled.unpersist()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text (doc_id, text): doc_id, ``score`` from 0 to 1 and ``predicted`` (1 from 0.5 on).

    Null and empty texts are scored like texts without any word. Other columns are ignored.
    """
    if model.trees is None:
        scored = docs.select("doc_id", F.lit(model.constant).alias("score"))
    else:
        rows = model.trees.transform(with_features(docs, model.lexicon, ["doc_id"]))
        scored = model.calibration.transform(rows.select("doc_id", vector_to_array("probability")[1].alias("margin")))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
