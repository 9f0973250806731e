"""Self-describing logs: '#Fields: <template>' lines switch the layout.

Each file starts with a default layout; a header line sets the layout of
the file's later lines, until the next header. The layout in force depends
only on line order within the file, never on delivery order or on other
files.

Plan: two small tables are written before data lines are read, so that the
planner knows their size and broadcasts them where that allows. One has the
line range that each header governs (ranges of the default layout are left
out); data lines join it on file_path with a line_no range. The other has one
row for each distinct template, with the regular expressions that find its
fields. Each line is then parsed by the expressions of its template, so there
may be any number of templates.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.measures import integer_or_null
from logweave.functions.template import Template
from logweave.functions.text import header_template, is_comment, is_header, java_trim
from logweave.session import written


def header_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """(file_path, line_no, template) for every '#Fields: ' line, copies once."""
    return (
        lines.filter(is_header(F.col(line)))
        .select("file_path", "line_no", header_template(F.col(line)).alias("template"))
        .distinct()
    )


def layout_intervals(headers: DataFrame) -> DataFrame:
    """Per header, the line range it governs: (__h_file, __h_start, __h_end, __h_template).

    ``__h_end`` is the next header's line_no (null for the last header).
    """
    w = Window.partitionBy("file_path").orderBy("line_no")
    return headers.select(
        F.col("file_path").alias("__h_file"),
        F.col("line_no").alias("__h_start"),
        F.lead("line_no").over(w).alias("__h_end"),
        F.col("template").alias("__h_template"),
    )


def _compiled(text):
    """A template's fitting pattern and its fields' patterns; null for a malformed one, which no line fits."""
    try:
        template = Template.parse(text)
    except ValueError:
        return None
    return template.fit_regex(), template.occurrences()


def _group(text: Column, pattern: Column) -> Column:
    """Group 1 of a pattern that may differ by row; null without a pattern."""
    return F.call_function("regexp_extract", text, pattern, F.lit(1))


def parse_with_headers(lines: DataFrame, default: str, measures: Iterable[str] = (),
                       names: Mapping[str, str] | None = None, line: str = "line",
                       keep: Sequence[str] = ("file_path", "line_no"),
                       on_error: str = "drop", flag: str = "fits",
                       template_col: str | None = None, all_fields: bool = False) -> DataFrame:
    """Parse data lines by the layout in force in their file.

    ``lines`` holds file_path, line_no and the raw line. Comment and blank
    lines are skipped. Output: ``keep`` columns, the union of all layouts'
    fields (null where the layout in force lacks one), optionally the
    template text in force as ``template_col``, and ``flag`` when
    ``on_error='keep'``. Measures are bigint (0 for unreadable text, null
    when absent). ``on_error`` and ``all_fields`` are as in
    :func:`parse_template`; the one pass is for lines of the default layout.
    """
    if on_error not in ("fail", "drop", "keep"):
        raise ValueError("on_error must be 'fail', 'drop' or 'keep'")
    measures, own = set(measures), Template.parse(default)
    intervals = written(layout_intervals(header_lines(lines, line)).filter(F.col("__h_template") != default), "layout-ranges")
    compiled = F.udf(_compiled, "fit string, fields map<string, array<string>>")
    templates = intervals.select("__h_template").distinct().select(F.col("__h_template").alias("__t_template"), compiled("__h_template").alias("c"))
    layouts = written(templates.select("__t_template", "c.fit", "c.fields"), "layouts")
    # One row for each output column: how often the field occurs in a template at most.
    most = {r.field: r.most for r in layouts.select(F.explode("fields").alias("field", "found"))
            .groupBy("field").agg(F.max(F.size("found")).alias("most")).collect()}

    defaults = own.occurrences()
    fields = [*own.columns, *sorted(most.keys() - defaults.keys())]
    slots = {(field, j): f"__t_{k}_{j}" for k, field in enumerate(fields) for j in range(most.get(field, 0))}
    patterns = layouts.select("__t_template", F.col("fit").alias("__t_fit"), *(
        F.get(F.try_element_at("fields", F.lit(field)), j).alias(slot) for (field, j), slot in slots.items()))

    carried = list(dict.fromkeys(["file_path", "line_no", *keep]))
    data = (
        lines.filter(~is_comment(F.col(line)) & (java_trim(F.col(line)) != "")).select(*carried, line)
        .join(intervals, (F.col("file_path") == F.col("__h_file")) & (F.col("line_no") > F.col("__h_start"))
              & (F.col("__h_end").isNull() | (F.col("line_no") < F.col("__h_end"))), "left")
        .join(patterns, F.col("__h_template") == F.col("__t_template"), "left")
        .withColumn("__text", java_trim(F.col(line)))
    )
    data, _, values = own.bind(data, F.col("__text"), "own", all_fields=all_fields)
    text, switched, none = F.col("__text"), F.col("__h_template").isNotNull(), F.lit(None).cast("string")
    # A line has a first character, so the fitting pattern gives text exactly where the line fits.
    first = _group(text, F.when(switched, F.col("__t_fit")).otherwise(F.lit(own.fit_regex())))
    data = data.withColumn("__fits", F.coalesce(first != "", F.lit(False)))
    fits = F.col("__fits")

    cols: list[Column] = [F.col(c) for c in keep]
    if template_col:
        cols.append(F.coalesce("__h_template", F.lit(default)).alias(template_col))
    for field in fields:
        known = [values[i] for i in reversed(range(len(own.fields))) if own.fields[i] == field]
        found = [
            F.when(switched, _group(text, F.col(slots[field, j])) if (field, j) in slots else none)
            .otherwise(known[j] if j < len(known) else none)
            for j in range(max(len(known), most.get(field, 0)) if field in measures else 1)
        ]
        value = found[0]
        if field in measures:  # a repeated measure keeps its last readable value
            value = F.when(value.isNotNull(), F.coalesce(*map(integer_or_null, found), F.lit(0).cast("long")))
        if on_error == "keep":
            value = F.when(fits, value)
        cols.append(value.alias(names.get(field, field) if names else field))
    if on_error == "fail":
        data = data.filter(F.when(fits, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("line does not fit its layout: "), F.col(line)))))
    elif on_error == "drop":
        data = data.filter(fits)
    else:
        cols += [fits.alias(flag), F.col(line)]
    return data.select(*cols)
