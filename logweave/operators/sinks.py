"""Output formats: log lines and report lines, as one-column DataFrames.

Write them in parallel with ``df.write.text(path)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from logweave.functions.template import Template
from logweave.operators.aggregates import KEY_SEPARATOR


def render_template(df: DataFrame, template: str | Template, names: dict[str, str] | None = None,
                    measures: Sequence[str] = (), out: str = "text",
                    keep: Sequence[str] = ()) -> DataFrame:
    """Write each row as a log line of ``template`` (the inverse of parsing).

    ``names`` maps field tokens to columns. A null text value is written '-',
    a null measure '0'.
    """
    tpl = template if isinstance(template, Template) else Template.parse(template)
    names = names or {}
    values = {tok: F.col(names.get(tok, tok)) for tok in tpl.columns}
    return df.select(*keep, tpl.render(values, measures).alias(out))


def _value_text(df: DataFrame, col: str) -> Column:
    is_measure = isinstance(df.schema[col].dataType, IntegralType)
    return F.coalesce(F.col(col).cast("string"), F.lit("0" if is_measure else "-"))


def render_report(df: DataFrame, keys: Sequence[str], out: str = "line") -> DataFrame:
    """Report lines ``<key>=> <values>``.

    The key is each of ``keys`` followed by '||'; the values are every
    column in schema order, each followed by one space.
    """
    parts: list[Column] = []
    for k in keys:
        parts += [_value_text(df, k), F.lit(KEY_SEPARATOR)]
    parts.append(F.lit("=> "))
    for c in df.columns:
        parts += [_value_text(df, c), F.lit(" ")]
    return df.select(F.concat(*parts).alias(out))


def render_join_report(df: DataFrame, key: str, left: str, right: str, out: str = "line") -> DataFrame:
    """Join report lines ``<key> (<left>,<right>) <right>``."""
    return df.select(
        F.concat(
            _value_text(df, key), F.lit(" ("), _value_text(df, left), F.lit(","),
            _value_text(df, right), F.lit(") "), _value_text(df, right),
        ).alias(out)
    )
