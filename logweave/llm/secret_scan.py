"""Secrets in texts: known forms of credentials, and strings that pass tests of randomness."""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.storage import stored, unused_name

#: Kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings worth testing: 20 or more characters of the usual encodings.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets from small to large: hexadecimal, base 32, base 36, letters, alphanumeric, base 64 and its URL form.
ALPHABETS = tuple({c: i for i, c in enumerate(a)} for a in (
    DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER, UPPER + LOWER,
    UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_"))
#: Strings of similar length are judged together: one band for every 8 characters up to 256.
BANDS, BAND_WIDTH = 32, 8
#: Evidence against randomness in steps of a tenth of a decimal logarithm.
STEPS = 200
FALSE_SHARE = 0.1
#: Per alphabet, evidence that prose hardly ever stays below, in strings of under 40 characters and in longer ones.
RARE_IN_PROSE, RARE_IN_LONG_PROSE = (10, 10, 3, 5, 5, 10, 10, 10, 10), 10


def normal_tail(z: float) -> float:
    """Two-sided probability of a standard normal value beyond ``z``."""
    return math.erfc(abs(z) / math.sqrt(2))


def chi_squared_tail(value: float, freedom: int) -> float:
    """Upper tail by the cube-root normal approximation."""
    spread = 2 / (9 * freedom)
    return 0.5 * math.erfc(((value / freedom) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))


def evidence_against_randomness(indices: list[int], letters: int) -> int:
    """0 for a string that looks uniformly random over its alphabet, up to STEPS - 1 for one that can't be.

    Three tests: even use of the alphabet (chi-squared, in bins with five
    expected characters), runs above and below its middle, and correlation of
    neighbours. The least of their probabilities counts, corrected for three tries.
    """
    n = len(indices)
    bins = max(2, min(letters, n // 5))
    counts, widths = [0] * bins, [0] * bins
    for i in range(letters):
        widths[i * bins // letters] += 1
    for i in indices:
        counts[i * bins // letters] += 1
    uneven = sum((c - n * w / letters) ** 2 / (n * w / letters) for c, w in zip(counts, widths, strict=True))
    high = [2 * i >= letters for i in indices]
    above = sum(high)
    below = n - above
    if not above or not below:
        return STEPS - 1
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    expected = 1 + 2 * above * below / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    mean = sum(indices) / n
    off = [i - mean for i in indices]
    correlation = sum(a * b for a, b in zip(off, off[1:], strict=False)) / max(sum(a * a for a in off), 1e-9)
    least = min(chi_squared_tail(uneven, bins - 1), normal_tail((runs - expected) / spread), normal_tail(correlation * math.sqrt(n)))
    return min(STEPS - 1, int(-10 * math.log10(max(1 - (1 - least) ** 3, 1e-30))))


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of credentials in known forms, by start and kind."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def tested_strings(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, int, bool]]:
    """Per candidate: start, end, stratum, its evidence, that of prose in its place (-1: none near), whether it is new.

    The stratum joins the inferred alphabet with the band of lengths. The prose
    is text before or after the candidate, as far as the same alphabet has it.
    """
    starts = [start for start, _, _ in known]
    furthest = [0, *accumulate((end for _, end, _ in known), max)]  # end of the known spans that begin before each one
    for m in CANDIDATE.finditer(text):
        string = m[0]
        used = set(string)
        encoding = next((k for k, a in enumerate(ALPHABETS) if used <= a.keys()), None)
        if encoding is None:
            continue
        places, n = ALPHABETS[encoding], len(string)
        around = [places[c] for c in text[max(0, m.start() - 40 * n):m.start()] if c in places][-n:]
        if len(around) < n:
            around = [places[c] for c in text[m.end():m.end() + 40 * n] if c in places][:n]
        yield (m.start(), m.end(), encoding * BANDS + min(n // BAND_WIDTH, BANDS - 1),
               evidence_against_randomness([places[c] for c in string], len(places)),
               evidence_against_randomness(around, len(places)) if len(around) == n else -1,
               furthest[bisect_left(starts, m.end())] <= m.start())


SPAN = "struct<`start`:bigint,`end`:bigint,kind:int>"
TESTED = "struct<`start`:bigint,`end`:bigint,stratum:int,evidence:int,prose:int,fresh:boolean>"
SPAN_FIELDS = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32())])
TESTED_FIELDS = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("stratum", pa.int32()), ("evidence", pa.int32()),
                           ("prose", pa.int32()), ("fresh", pa.bool_())])


def scan_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known = [known_secrets(t.as_py() or "") for t in batch.column("text")]
        tested = [list(tested_strings(t.as_py() or "", k)) for t, k in zip(batch.column("text"), known, strict=True)]
        spans = [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in k] for k in known]
        strings = [[dict(zip(("start", "end", "stratum", "evidence", "prose", "fresh"), s, strict=True)) for s in t] for t in tested]
        listed = [",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in k) for k in known]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, pa.list_(SPAN_FIELDS)), pa.array(strings, pa.list_(TESTED_FIELDS)),
             pa.array([hashlib.sha256(x.encode()).hexdigest() for x in listed], pa.string())],
            ["doc_id", "known", "tested", "base_sha256"])


def accepted_evidence(tested: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, int]:
    """Per stratum, the most evidence against randomness that a string may show and still count as a secret.

    What prose reaches by chance in the same alphabet and length tells how many
    of the strings up to a level are false finds; the level is the highest one
    that keeps their share at ``false_share``. Short strings, which prose
    imitates easily, so need much purer randomness than long ones. One more
    false find is assumed than was seen, but not at levels that are rare in
    prose anyway, so that a single random string is found too. There are at
    most len(ALPHABETS) * BANDS strata of STEPS levels, whatever the input.
    """
    counts = (tested.select(F.explode("tested").alias("t")).select("t.*")
              .select("stratum", F.explode(F.array(F.struct(F.col("evidence").alias("level"), F.lit(1).alias("strings"), F.lit(0).alias("prose")),
                                                   F.struct(F.col("prose").alias("level"), F.lit(0).alias("strings"), F.lit(1).alias("prose")))).alias("c"))
              .filter("c.level >= 0").groupBy("stratum", "c.level").agg(F.sum("c.strings").alias("strings"), F.sum("c.prose").alias("prose")))
    levels = np.zeros((len(ALPHABETS) * BANDS, STEPS, 2), np.int64)
    for row in counts.collect():
        levels[row.stratum, row.level] = row.strings, row.prose
    accepted = {}
    for stratum, (strings, prose) in enumerate(levels.cumsum(axis=1).transpose(0, 2, 1)):
        encoding, band = divmod(stratum, BANDS)
        unseen = np.arange(STEPS) > (RARE_IN_PROSE[encoding] if band * BAND_WIDTH < 40 else RARE_IN_LONG_PROSE)
        good = np.flatnonzero((strings > 0) & (prose + unseen <= false_share * strings))
        if len(good):
            accepted[stratum] = int(good[-1])
    return accepted


def scan_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Find the secrets of every whole text (doc_id, text).

    Returns doc_id, ``spans`` (start, end in code points, kind as an index of
    KINDS; by start, then kind) and ``base_sha256``, a digest of the spans in
    known forms. Random strings are added where they overlap none of those.
    Null and empty texts have no spans. Other columns of ``docs`` are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(docs.select("doc_id", "text").mapInArrow(
        scan_texts, f"doc_id {kind}, known array<{SPAN}>, tested array<{TESTED}>, base_sha256 string"), "secrets")
    accepted = accepted_evidence(found, false_share)
    limits = F.array(*(F.lit(accepted.get(s, -1)) for s in range(len(ALPHABETS) * BANDS)))
    fresh = F.filter("tested", lambda t: t["fresh"] & (t["evidence"] <= F.get(limits, t["stratum"])))
    added = F.transform(fresh, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.lit(KINDS.index("random")).alias("kind")))
    return found.select("doc_id", F.array_sort(F.concat("known", added), lambda a, b: F.when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
                                               .otherwise(a["kind"] - b["kind"])).alias("spans"), "base_sha256")


def redact(docs: DataFrame, spans: DataFrame, mark: str = "[secret]", key: str = "doc_id") -> DataFrame:
    """Replace the spans of each document's text by ``mark``; ``n_chars``, if there, follows.

    ``spans`` has one row for each document that needs it; its doc_id is the
    value of ``key`` in ``docs``, which must differ between different texts.
    Overlapping spans become one mark.
    """
    def replaced(text, found):
        step = lambda state, s: F.struct(
            F.when(s["start"] >= state["at"], F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark)))
            .otherwise(state["out"]).alias("out"),
            F.greatest(state["at"], s["end"]).alias("at"))
        return F.aggregate(found, F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at")), step,
                           lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))

    owner, listed = unused_name(docs, "span_owner"), unused_name(docs, "span_list")
    found = spans.filter(F.size("spans") > 0).select(F.col("doc_id").alias(owner), F.col("spans").alias(listed))
    joined = docs.join(found.dropDuplicates([owner]), F.col(key).eqNullSafe(F.col(owner)), "left")
    text = F.when(F.col(listed).isNull() | F.col("text").isNull(), F.col("text")).otherwise(replaced(F.col("text"), F.col(listed)))
    changed = joined.withColumn("text", text).drop(owner, listed)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed
