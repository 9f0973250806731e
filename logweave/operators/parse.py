"""Log-to-table operators: template and delimited parsing, fitting checks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.measures import parse_long
from logweave.functions.template import Template, drop_hidden
from logweave.functions.text import java_trim

_ON_ERROR = ("fail", "drop", "keep")


def _as_template(template: str | Template) -> Template:
    return template if isinstance(template, Template) else Template.parse(template)


def _column_name(token: str, names: Mapping[str, str] | None) -> str:
    return names.get(token, token) if names else token


def match_template(df: DataFrame, template: str | Template, line: str = "line",
                   out: str = "fits") -> DataFrame:
    """Add a boolean ``fits``: does the trimmed line fit the template?

    Every literal must be found in order (first occurrence after the previous
    field); a blank line fits no template that has a literal.
    """
    tpl = _as_template(template)
    text = java_trim(F.col(line))
    df, fits, _ = tpl.bind(df, text, "match")
    return drop_hidden(df.withColumn(out, fits), "match")


def parse_template(df: DataFrame, template: str | Template, measures: Iterable[str] = (),
                   names: Mapping[str, str] | None = None, line: str = "line",
                   on_error: str = "fail", keep: Sequence[str] | None = None,
                   flag: str = "fits", all_fields: bool = False) -> DataFrame:
    """Typed table from lines that follow a template.

    The line is trimmed of U+0000..U+0020 at both ends and matched field by
    field. Declared ``measures`` become bigint (0 for unreadable text); all
    other fields stay untrimmed strings. ``names`` renames field tokens
    (``{'%>a': 'client'}``). Output: the ``keep`` columns (default: every
    input column except ``line``), then one column per distinct field.

    ``on_error``: 'fail' raises on the first line that does not fit,
    'drop' leaves such lines out, 'keep' keeps them with null fields and a
    false ``flag`` column. ``all_fields`` reads the line in one pass, which
    is faster for callers that use most fields.
    """
    if on_error not in _ON_ERROR:
        raise ValueError(f"on_error must be one of {_ON_ERROR}")
    tpl = _as_template(template)
    measures = set(measures)
    if keep is None:
        keep = [c for c in df.columns if c != line]
    text = java_trim(F.col(line))
    bound, fits, values = tpl.bind(df, text, "parse",
                                   materialize_fits=(on_error == "keep"), all_fields=all_fields)
    by_field = tpl.field_values(values, measures)
    cols: list[Column] = [F.col(c) for c in keep]
    for token, value in by_field.items():
        typed = parse_long(value) if token in measures else value
        cols.append(typed.alias(_column_name(token, names)))
    if on_error == "fail":
        bound = bound.filter(
            F.when(fits, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("line does not fit template: "), F.col(line)))
            )
        )
    elif on_error == "drop":
        bound = bound.filter(fits)
    else:
        cols.append(fits.alias(flag))
    return drop_hidden(bound.select(*cols), "parse")


def cast_measures(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Type the named text columns as bigint measures (0 for unreadable text)."""
    measures = list(measures)
    return df.select(
        *[parse_long(F.col(c)).alias(c) if c in measures else F.col(c) for c in df.columns]
    )


def _drop_trailing_separators(text: Column, sep: str) -> Column:
    # Trailing empty tokens are dropped: "a,1," has two tokens, not three.
    return F.regexp_replace(text, f"(?:{sep})+\\z", "")


def parse_delimited(df: DataFrame, fields: Sequence[str] | str, measures: Iterable[str] = (),
                    sep: str = " ", names: Mapping[str, str] | None = None,
                    line: str = "line", keep: Sequence[str] | None = None) -> DataFrame:
    """Typed table from separator-delimited lines, fields by position.

    ``sep`` is a regular expression; when ``fields`` is a string it is split
    with the same separator. The trimmed line is split at every match, so
    doubled separators make empty tokens; trailing empty tokens are dropped,
    extra tokens ignored and missing ones null. Measures become bigint.
    """
    if isinstance(fields, str):
        import re

        fields = [f for f in re.split(sep, fields) if f]
    measures = set(measures)
    if keep is None:
        keep = [c for c in df.columns if c != line]
    text = _drop_trailing_separators(java_trim(F.col(line)), sep)
    tokens = F.split(text, sep, -1)
    cols: list[Column] = [F.col(c) for c in keep]
    for i, token in enumerate(fields):
        value = F.get(tokens, i)
        typed = parse_long(value) if token in measures else value
        cols.append(typed.alias(_column_name(token, names)))
    return df.select(*cols)
