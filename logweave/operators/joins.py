"""Joins of totals and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_totals(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Inner equi-join of two per-key totals; keys on one side only drop out.

    Both sides are expected to be aggregated already (unique keys), so the
    join never multiplies rows; aggregate *before* joining, as raw rows
    would both cost a larger shuffle and inflate the sums.
    """
    if right_key and right_key != key:
        right = right.withColumnRenamed(right_key, key)
    return left.join(right, key, "inner")


def current_records(df: DataFrame, key: str, order: Sequence[Column | str],
                    columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple.

    Implemented as a grouped max_by over a struct, so it is an ordinary
    partial aggregate (no window sort) and nulls in the chosen row are kept
    as they are, never filled from older rows.
    """
    columns = [c for c in (columns or df.columns) if c != key]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*order_cols))
    return df.groupBy(key).agg(best.alias("__best")).select(
        key, *[F.col(f"__best.{c}").alias(c) for c in columns]
    )


def enrich(df: DataFrame, lookup: DataFrame, keys: Sequence[str] | dict,
           values: Sequence[str]) -> DataFrame:
    """Copy ``values`` from a lookup table by composite key (left join).

    ``keys`` lists shared column names, or maps row columns to lookup
    columns. Lookup keys must be unique, as in a map, so every row appears
    exactly once. On a hit the lookup's values (nulls included) replace the
    row's; on a miss the row keeps what it had (null for new columns).
    The planner (and AQE, from measured sizes) chooses the join.
    """
    pairs = dict(keys) if isinstance(keys, dict) else {k: k for k in keys}
    renamed = lookup.select(
        *[F.col(lk).alias(f"__lk_{i}") for i, lk in enumerate(pairs.values())],
        *[F.col(v).alias(f"__lv_{v}") for v in values],
        F.lit(True).alias("__hit"),
    )
    cond = None
    for i, rk in enumerate(pairs.keys()):
        c = F.col(rk) == F.col(f"__lk_{i}")
        cond = c if cond is None else cond & c
    joined = df.join(renamed, cond, "left")
    out = []
    for c in df.columns:
        if c in values:
            out.append(F.when(F.col("__hit"), F.col(f"__lv_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    for v in values:
        if v not in df.columns:
            out.append(F.col(f"__lv_{v}").alias(v))
    return joined.select(*out)
