"""Totals: measures summed over the dimensions a table keeps.

Roles follow types: bigint columns are measures, everything else is a
dimension, unless the caller names the measures. Grouping is on real
columns (never a concatenated key), with partial aggregation before the
exchange so hot keys are absorbed map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

KEY_SEPARATOR = "||"


def measure_columns(df: DataFrame, measures: Sequence[str] | None = None) -> list[str]:
    if measures is not None:
        return list(measures)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, LongType)]


def _sum0(col: str) -> Column:
    # All-absent sums are 0, not null; overflow raises (ANSI arithmetic).
    return F.coalesce(F.sum(col), F.lit(0).cast("long")).alias(col)


def sum_by_dimensions(df: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Group by every dimension and sum every measure.

    With no dimensions the result is one grand-total row (no row for empty
    input); with no measures it is the distinct dimension combinations.
    """
    meas = measure_columns(df, measures)
    dims = [c for c in df.columns if c not in meas]
    if not meas:
        return df.distinct()
    if not dims:
        # A constant key keeps group-by semantics: empty input gives no row.
        grouped = df.groupBy(F.lit(0).alias("__all")).agg(*[_sum0(m) for m in meas])
        return grouped.drop("__all")
    return df.groupBy(*dims).agg(*[_sum0(m) for m in meas])


def sum_by_key(df: DataFrame, key: str, measure: str, out: str | None = None) -> DataFrame:
    """Sum one measure by one named field, ignoring all other columns."""
    return df.groupBy(key).agg(
        F.coalesce(F.sum(measure), F.lit(0).cast("long")).alias(out or measure)
    )


def dimension_key(df: DataFrame, dims: Sequence[str], out: str = "dim_key",
                  sep: str = KEY_SEPARATOR) -> DataFrame:
    """Add a display key: each dimension's text followed by ``sep``.

    Values are not escaped, so different rows can share a key; use it for
    display, never for grouping. A null dimension contributes just ``sep``.
    """
    parts: list[Column] = []
    for d in dims:
        parts += [F.coalesce(F.col(d).cast("string"), F.lit("")), F.lit(sep)]
    return df.withColumn(out, F.concat(*parts))


def fold_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              measures: Sequence[str], dims: Sequence[str]) -> DataFrame:
    """Combine rows per key: measures summed, ``dims`` taken from the first row.

    The first row is the one with the smallest ``order`` tuple (binary string
    order); give a unique order so the choice is deterministic. min_by is an
    ordinary partial aggregate, so a hot key does not gather in one task.
    """
    first = F.min_by(F.struct(*[F.col(d) for d in dims]), F.struct(*[F.col(o) for o in order]))
    out = df.groupBy(*keys).agg(*[_sum0(m) for m in measures], first.alias("__first"))
    return out.select(*keys, *measures, *[F.col(f"__first.{d}").alias(d) for d in dims])
