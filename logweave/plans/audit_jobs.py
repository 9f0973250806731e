"""Delivery checks: redelivered lines, bad lines and layout changes per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import is_comment, is_header, java_trim
from logweave.operators.headers import header_lines, layout_intervals, parse_with_headers
from logweave.plans.formats import unfit_lines, unfit_lines_with_headers
from logweave.plans.layouts import Layout
from logweave.session import written
from logweave.sources.raw_lines import unique_lines

LINE_KEY = ["file_path", "line_no"]


def redelivered_lines(sources: dict[str, DataFrame]) -> DataFrame:
    """Lines delivered more than once: (source, file_path, line_no, copies).

    ``sources`` maps a source tag to its delivery table. One aggregate per
    source over the line key only (no line text crosses the shuffle).
    """
    parts = [
        df.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(F.lit(tag).alias("source"), *LINE_KEY, "copies")
        for tag, df in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bad_line_report(lines: DataFrame, layout: Layout) -> DataFrame:
    """Per proxy file: lines, comments, headers, blank, fitting, not_fitting, first_bad_line_no.

    Fitting follows the layout in force ('#Fields: ' headers honoured). Each
    line is classified once; copies collapse before counting.
    """
    line = F.col("line")
    kinds = lines.select(
        *LINE_KEY,
        F.when(is_header(line), "header")
        .when(is_comment(line), "comment")
        .when(java_trim(line) == "", "blank")
        .alias("kind"),
    ).filter(F.col("kind").isNotNull())
    parsed = parse_with_headers(lines, layout.template, layout.measures, on_error="keep")
    parsed = parsed.select(*LINE_KEY, F.when(F.col("fits"), "fit").otherwise("bad").alias("kind"))
    classified = unique_lines(kinds.unionByName(parsed))
    kind = F.col("kind")
    return classified.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(kind.isin("comment", "header"), 1)).alias("comments"),
        F.count(F.when(kind == "header", 1)).alias("headers"),
        F.count(F.when(kind == "blank", 1)).alias("blank"),
        F.count(F.when(kind == "fit", 1)).alias("fitting"),
        F.count(F.when(kind == "bad", 1)).alias("not_fitting"),
        F.min(F.when(kind == "bad", F.col("line_no"))).alias("first_bad_line_no"),
    )


def layout_changes_by_file(lines: DataFrame) -> DataFrame:
    """Every '#Fields: ' header with its template and the data lines it governs.

    data_lines counts the file's later lines before the next header that are
    neither comments nor blank. Header intervals come from a window over
    header lines only, written so that the planner knows their size; data lines
    meet them in a range join on file_path.
    """
    headers = header_lines(lines)
    intervals = written(layout_intervals(headers).drop("__h_template"), "layout-ranges")
    data = unique_lines(
        lines.filter(~is_comment(F.col("line")) & (java_trim(F.col("line")) != ""))
        .select(*LINE_KEY)
    )
    cond = (
        (F.col("file_path") == F.col("__h_file"))
        & (F.col("line_no") > F.col("__h_start"))
        & (F.col("__h_end").isNull() | (F.col("line_no") < F.col("__h_end")))
    )
    counts = data.join(intervals, cond, "inner").groupBy("__h_file", "__h_start").agg(
        F.count(F.lit(1)).alias("data_lines"))
    return headers.join(
        counts,
        (headers.file_path == counts.__h_file) & (headers.line_no == counts.__h_start),
        "left",
    ).select(*LINE_KEY, "template",
             F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"))



def unknown_line_layouts(proxy_lines: DataFrame, proxy: Layout, web_lines: DataFrame, web: Layout) -> DataFrame:
    """Templates that would fit the lines which fit no layout: (log, template, lines, files, example).

    Tokens between single spaces that hold a digit, '%' or '$' become fields
    ($f1, $f2, ...); the others stay as they are. The example is the smallest
    line of a template.
    """
    unfit = unfit_lines_with_headers(proxy_lines, proxy).select(F.lit("proxy").alias("log"), "*").unionByName(
        unfit_lines(web_lines, web).select(F.lit("web").alias("log"), "*"))
    text = java_trim(F.col("line"))
    between = F.split(text, r"(?<![^ ])[^ 0-9%$]*+[0-9%$][^ ]*+", -1)  # what lies around the fields
    template = F.array_join(F.transform(between, lambda part, i: F.when(i == 0, part).otherwise(F.concat(F.lit("$f"), i.cast("string"), part))), "")
    return unfit.select("log", template.alias("template"), "file_path", text.alias("text")).groupBy("log", "template").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_path").alias("files"), F.min("text").alias("example"))
