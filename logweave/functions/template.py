"""Layout templates: literal text with '%' or '$' fields between.

A template such as ``%>a %ui [%tl] "%rm %ru"`` alternates literals and
fields. A line fits when every literal is found in order; each field ends at
the *first* later occurrence of the literal after it, and the last field
takes the rest of the line. Quotes and backslashes carry no meaning.

Matching compiles to Spark's built-in regular-expression functions with
atomic lazy groups ``(?>.*?LITERAL)``: each group stops at the first
occurrence of its literal and never retries a later one, which is exactly
the first-occurrence rule, in one linear pass per expression, evaluated in
the JVM with no Python per row.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SIGILS = "%$"
_SEPARATOR = "\x1f"  # between the fields of a line that was read in one pass
_NAME_CHARS = frozenset(string.ascii_letters + string.digits + "_<>")


@dataclass(frozen=True)
class Template:
    """A parsed template: a prefix, then (field, literal after it) pairs.

    ``literals[i]`` follows ``fields[i]``. The last literal is usually empty
    (the last field takes the rest of the line); when it is not, the line
    must end with it and it is not part of the last field.
    """

    text: str
    prefix: str
    fields: tuple[str, ...]
    literals: tuple[str, ...]

    @classmethod
    def parse(cls, text: str) -> "Template":
        """Split template text into literals and fields.

        A field is a sigil ('%' or '$'), an optional '{...}' right after it,
        then a run of letters, digits, '_', '<' and '>'. Raises ValueError for
        a bare sigil, an unclosed '{' or a template without fields.
        """
        if text is None:
            raise ValueError("template is null")
        pieces: list[str] = []
        fields: list[str] = []
        buf: list[str] = []
        i, n = 0, len(text)
        while i < n:
            ch = text[i]
            if ch not in _SIGILS:
                buf.append(ch)
                i += 1
                continue
            start = i
            i += 1
            if i < n and text[i] == "{":
                close = text.find("}", i + 1)
                if close < 0:
                    raise ValueError(f"unclosed '{{' at {start} in template {text!r}")
                i = close + 1
                braced = True
            else:
                braced = False
            while i < n and text[i] in _NAME_CHARS:
                i += 1
            if i == start + 1 and not braced:
                raise ValueError(f"bare '{ch}' at {start} in template {text!r}")
            pieces.append("".join(buf))
            buf = []
            fields.append(text[start:i])
        if not fields:
            raise ValueError(f"template {text!r} has no fields")
        pieces.append("".join(buf))
        return cls(text, pieces[0], tuple(fields), tuple(pieces[1:]))

    @property
    def columns(self) -> list[str]:
        """Distinct field tokens in order of first appearance."""
        return list(dict.fromkeys(self.fields))

    @property
    def closing(self) -> str:
        return self.literals[-1]

    # ------------------------------------------------------------------
    # matching
    # ------------------------------------------------------------------
    def regex(self) -> str:
        """A Java regular expression that a line matches exactly when it fits.

        Each inner field is an atomic lazy group ``(?>.*?LIT)``: it stops at
        the first occurrence of the next literal and never retries a later
        one, which is the first-occurrence rule, in one linear pass.
        """
        parts = ["(?s)\\A", _java_quote(self.prefix)]
        for lit in self.literals[:-1]:
            if lit:
                parts.append("(?>.*?" + _java_quote(lit) + ")")
        if self.closing:
            parts.append(".*" + _java_quote(self.closing) + "\\z")
        return "".join(parts)

    def before_regex(self, i: int) -> str:
        """A regular expression for what stands before the i-th field occurrence of a fitting line."""
        return "(?s)\\A" + _java_quote(self.prefix) + "".join("(?>.*?" + _java_quote(lit) + ")" for lit in self.literals[:i] if lit)

    def field_regex(self, i: int) -> str:
        """A regular expression whose group 1 is the i-th field occurrence.

        It spells the template up to that field only, so extracting an early
        field never scans the rest of the line.
        """
        head = ["(?s)\\A", _java_quote(self.prefix)]
        for lit in self.literals[:i]:
            if lit:
                head.append("(?>.*?" + _java_quote(lit) + ")")
        last = len(self.fields) - 1
        if i < last:
            head.append("(?>(.*?)" + _java_quote(self.literals[i]) + ")")
        elif self.closing:
            head.append("(.*)" + _java_quote(self.closing) + "\\z")
        else:
            head.append("(.*)")
        return "".join(head)

    def fit_regex(self) -> str:
        """Like :meth:`regex`, with the line's first character as group 1."""
        return "(?s)(?=\\A(.))" + self.regex()

    def occurrences(self) -> dict[str, list[str]]:
        """For each distinct field, the patterns of its occurrences, last one first."""
        last_first = range(len(self.fields) - 1, -1, -1)
        return {token: [self.field_regex(i) for i in last_first if self.fields[i] == token] for token in self.columns}

    def all_fields_regex(self) -> str:
        """A regular expression over the whole line with one group per field occurrence."""
        inner = "".join("(?>(.*?)" + _java_quote(lit) + ")" for lit in self.literals[:-1])
        return "(?s)\\A" + _java_quote(self.prefix) + inner + "(.*)" + _java_quote(self.closing) + "\\z"

    def bind(self, df: DataFrame, text: Column, tag: str, materialize_fits: bool = False,
             all_fields: bool = False):
        """Matching columns for ``text`` against the template.

        Returns (df, fits, values): ``fits`` is a non-null boolean Column and
        ``values[i]`` the text of the i-th field occurrence, meaningful only
        where ``fits`` holds. With ``materialize_fits`` the fit flag becomes a
        hidden column and values are null elsewhere. The trimmed text is a
        hidden column ``__{tag}_t``; remove hidden columns with
        :func:`drop_hidden`.

        Each value is an independent ``regexp_extract`` of the template
        prefix up to its field, so Catalyst drops the work for every field a
        query does not use. With ``all_fields``, for reads that use most
        fields, one pass over the line finds them all.
        """
        df = df.withColumn(f"__{tag}_t", text)
        t = F.col(f"__{tag}_t")
        fits = F.coalesce(t.rlike(self.regex()), F.lit(False))
        if materialize_fits:
            df = df.withColumn(f"__{tag}_fit", fits)
            fits = F.col(f"__{tag}_fit")
        values = [F.regexp_extract(t, self.field_regex(i), 1) for i in range(len(self.fields))]
        if all_fields:
            joined = F.regexp_replace(t, self.all_fields_regex(), _SEPARATOR.join(f"${i + 1}" for i in range(len(self.fields))))
            df = df.withColumn(f"__{tag}_all", F.split(joined, _SEPARATOR))
            # A line that holds the separator itself is read field by field.
            values = [F.when(F.contains(t, F.lit(_SEPARATOR)), v).otherwise(F.get(F.col(f"__{tag}_all"), i)) for i, v in enumerate(values)]
        if materialize_fits:
            values = [F.when(fits, v) for v in values]
        return df, fits, values

    def field_values(self, values: list[Column], measures=()) -> dict[str, Column]:
        """Map each distinct field to its value; a repeated field keeps the last.

        A repeated measure keeps its last occurrence that reads as an integer.
        """
        from logweave.functions.measures import integer_or_null

        out: dict[str, Column] = {}
        for token in self.columns:
            idx = [i for i, f in enumerate(self.fields) if f == token]
            if token in measures and len(idx) > 1:
                parsed = [integer_or_null(values[i]) for i in reversed(idx)]
                present = values[idx[-1]].isNotNull()
                out[token] = F.when(present, F.coalesce(*parsed, F.lit(0).cast("long")))
            else:
                out[token] = values[idx[-1]]
        return out

    # ------------------------------------------------------------------
    # rendering
    # ------------------------------------------------------------------
    def render(self, values: dict[str, Column], measures=()) -> Column:
        """Write one line: literals and values concatenated in template order.

        A null text value is written '-', a null measure '0'.
        """
        parts: list[Column] = [F.lit(self.prefix)]
        for token, lit in zip(self.fields, self.literals):
            value = values[token]
            if token in measures:
                parts.append(F.coalesce(value.cast("string"), F.lit("0")))
            else:
                parts.append(F.coalesce(value.cast("string"), F.lit("-")))
            parts.append(F.lit(lit))
        return F.concat(*parts)


def _java_quote(text: str) -> str:
    """Escape literal text for a Java regular expression."""
    out = []
    for ch in text:
        if ch.isascii() and not ch.isalnum():
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def drop_hidden(df: DataFrame, tag: str) -> DataFrame:
    """Drop the hidden position columns that :meth:`Template.bind` added."""
    hidden = [c for c in df.columns if c.startswith(f"__{tag}_")]
    return df.drop(*hidden)
