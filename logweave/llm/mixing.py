"""Mixing sources to target weights: how many copies of each document go into the mix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: No document is taken more often, and no source's target is above this many times its size.
MOST_COPIES = 3
NEWTON_STEPS = 8
#: Documents of one source and size are numbered in this many parts.
PARTS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Share the total size out to the sources (columns source, source_size; one row each) by weight.

    Weights go to sources by code point, null last. A target stops at ``most``
    times its source's size and the excess goes to the others by weight. So
    targets are ``level * weight`` below their limits; sources reach those in
    order of limit per weight, which gives the level in one pass.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    picked = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    limited = sizes.withColumn("weight", picked).withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left_size = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(by_limit), F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0.0))
    levels = limited.withColumn("level", left_size / left_weight)
    # The first source that stays below its limit sets the level for all after it.
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), F.col("level")))
    level = F.min(free).over(everything)["level"]
    return levels.select("source", "source_size", F.coalesce(F.least(F.col("limit"), level * F.col("weight")), F.col("limit")).alias("target"))


def tilted_rates(cells: DataFrame, most: float = MOST_COPIES, steps: int = NEWTON_STEPS) -> DataFrame:
    """Document rates that meet each cell's token constraint with the least change to the corpus.

    ``cells`` has source, band, size, docs (how many documents are alike in
    these) and ratio (wanted tokens over present ones). Among all rates with
    sum(rate * size) = ratio * sum(size), those of least relative entropy to one
    copy each are exp(tilt * size), here held at ``most``. The tilt minimises a
    convex dual; Newton's steps find it for all cells at once, as sums over one
    partitioning by cell, and halve the bracket where a step would leave it.
    """
    cell = Window.partitionBy("source", "band").orderBy("size").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("docs") * F.col("size")
    x, rate = F.col("x"), F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("x")))
    log_ratio = F.log("ratio")
    rows = cells.withColumn("x", F.col("size") * F.sum("docs").over(cell) / F.sum(tokens).over(cell))
    # A band's sizes are within a factor of 2, so x lies between 1/2 and 2.
    rows = rows.withColumns({"tilt": log_ratio, "low": F.least(log_ratio / 2, log_ratio * 2), "high": F.greatest(log_ratio / 2, log_ratio * 2)})
    for _ in range(steps):
        rows = rows.withColumns({
            "excess": F.sum(tokens * (rate - F.col("ratio"))).over(cell),
            "slope": F.sum(F.when(rate < most, tokens * rate * x).otherwise(0.0)).over(cell)})
        rows = rows.withColumns({"low": F.when(F.col("excess") <= 0, F.col("tilt")).otherwise(F.col("low")),
                                 "high": F.when(F.col("excess") >= 0, F.col("tilt")).otherwise(F.col("high"))})
        newton = F.col("tilt") - F.try_divide("excess", "slope")
        inside = (F.col("slope") > 0) & newton.between(F.col("low"), F.col("high"))
        rows = rows.withColumn("tilt", F.when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2))
    return rows.select("source", "size", "docs", rate.alias("rate"))


def with_best_offset(rates: DataFrame, tries: int = 32) -> DataFrame:
    """Start each source's running sums at the fraction with which whole copies come nearest to its wanted words."""
    starts = [(i + 0.5) / tries for i in range(tries)]
    end = F.col("sum_before") + F.col("rate") * F.col("docs")
    wanted = F.sum(F.col("rate") * F.col("docs") * F.col("size"))
    taken = [F.sum((F.floor(end + s) - F.floor(F.col("sum_before") + s)) * F.col("size")) for s in starts]
    best = F.array_min(F.array(*(F.struct(F.abs(t - wanted).alias("off"), F.lit(s).alias("start")) for t, s in zip(taken, starts, strict=True))))
    offsets = rates.groupBy(F.col("source").alias("_name")).agg(best["start"].alias("start"))
    return (rates.join(offsets, F.col("source").eqNullSafe(F.col("_name")))
            .withColumn("sum_before", F.col("sum_before") + F.col("start")).drop("_name", "start"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES, seed: int = 11, key: str | None = None) -> DataFrame:
    """Decide how often each document (doc_id, text, source) is taken, so that sources meet their targets in words.

    Returns doc_id, source, size, source_size, target (of its source), rate
    and copies. Every band of lengths within a source keeps its share of the
    words. Rates become whole copies by systematic rounding: documents stand in
    a row by size, then by a hash, and one is taken whenever the running sum of
    rates passes a whole number. Reruns agree. Texts without words,
    and null ones, have size 0 and are taken once. Where ids are null or repeat,
    ``key`` names a column that tells the rows apart; it is returned too. Other
    columns are ignored.
    """
    ids = ["doc_id", key] if key else ["doc_id"]
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    place = F.xxhash64(F.lit(seed), "doc_id", *(["text"] if key else []))
    sized = stored(docs.select(*ids, "source", words.alias("size"), F.pmod(place, F.lit(PARTS)).cast("int").alias("part"), place.alias("place")), "sizes")
    parts = stored(sized.groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("docs")), "size-parts")
    alike = parts.groupBy("source", "size").agg(F.sum("docs").alias("docs"))
    sources = alike.groupBy("source").agg(F.sum(F.col("docs") * F.col("size")).alias("source_size"))
    targets = stored(source_targets(sources, weights, most), "targets")

    known = targets.withColumnRenamed("source", "_source")
    cells = (alike.filter("size > 0").join(known, F.col("source").eqNullSafe(F.col("_source")))
             .select("source", F.floor(F.log2("size")).alias("band"), "size", "docs", (F.col("target") / F.col("source_size")).alias("ratio")))
    # Running sums of rates: over the sizes of a source, then over the parts of a size.
    by_size = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    rates = tilted_rates(cells, most).withColumn("sum_before", F.coalesce(F.sum(F.col("rate") * F.col("docs")).over(by_size), F.lit(0.0)))
    rates = stored(with_best_offset(rates).select(F.col("source").alias("_source"), F.col("size").alias("_size"), "rate", "sum_before"), "rates")
    by_part = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.withColumn("docs_before", F.coalesce(F.sum("docs").over(by_part), F.lit(0)))
              .join(rates, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")), "left")
              .select(F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("part").alias("_part"), "rate", "sum_before", "docs_before"))

    in_part = Window.partitionBy("source", "size", "part").orderBy("place", *ids)
    numbered = sized.withColumn("number", F.row_number().over(in_part))
    joined = numbered.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("part") == F.col("_part")))
    upto = lambda n: F.floor(F.col("sum_before") + F.col("rate") * (F.col("docs_before") + n))
    copies = F.coalesce(upto(F.col("number")) - upto(F.col("number") - 1), F.lit(1)).cast("bigint")
    taken = joined.select(*ids, "source", "size", "rate", F.least(copies, F.lit(most)).alias("copies"))
    return (taken.join(known, F.col("source").eqNullSafe(F.col("_source")))
            .select(*ids, "source", "size", "source_size", "target", "rate", "copies"))
