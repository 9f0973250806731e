"""Row-wise projections and derived measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType


def select_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Keep only the named fields, which sets the grain of later totals.

    Nothing is aggregated; an unknown name is an analysis error.
    """
    return df.select(*fields)


def _require_measure(df: DataFrame, name: str) -> None:
    field = df.schema[name]
    if not isinstance(field.dataType, IntegralType):
        raise TypeError(f"{name} is a dimension ({field.dataType.simpleString()}), not a measure")


def add_measures(df: DataFrame, a: str, b: str, out: str | None = None) -> DataFrame:
    """Derive ``out = a + b``; if one operand is null, copy the other.

    If both are null the column keeps its previous value (null when new).
    Overflow raises rather than wrapping. Without ``out`` the sum goes into
    ``a`` (``b`` is left unchanged).
    """
    _require_measure(df, a)
    _require_measure(df, b)
    out = out or a
    previous = F.col(out) if out in df.columns else F.lit(None).cast("long")
    total = F.coalesce(F.col(a) + F.col(b), F.col(a), F.col(b), previous)
    return df.withColumn(out, total)


def accumulate_measure(df: DataFrame, a: str, b: str) -> DataFrame:
    """Add ``b`` into ``a`` in place, keeping ``b`` unchanged."""
    return add_measures(df, a, b, out=a)


def key_measure(df: DataFrame, key: str, measure: str, key_out: str = "key",
                measure_out: str = "measure", keep: Sequence[str] = ()) -> DataFrame:
    """Narrow to (key, measure); a text field named as the measure gives 0."""
    if isinstance(df.schema[measure].dataType, NumericType):
        value = F.col(measure).cast("long")
    else:
        value = F.lit(0).cast("long")
    return df.select(*keep, F.col(key).cast("string").alias(key_out), value.alias(measure_out))
