"""Readers for the three log kinds: proxy, web-server and traffic counters.

Each takes the raw delivery table (one row per delivered line or file
version) and returns one row per distinct line with named, typed columns.
Parsing happens before de-duplication, so the shuffle on (file_path,
line_no) carries only the parsed columns a job keeps; Catalyst prunes the
rest (and the field searches they would need).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.headers import parse_with_headers
from logweave.operators.parse import match_template, parse_delimited, parse_template
from logweave.plans.layouts import FLOW_NAMES, PROXY_NAMES, WEB_NAMES, Layout
from logweave.sources.raw_lines import (
    data_lines,
    explode_lines,
    latest_versions,
    unique_lines,
)

LINE_KEY = ["file_path", "line_no"]


def _read_template_log(lines: DataFrame, layout: Layout, names, keep: Sequence[str],
                       columns: Sequence[str] | None) -> DataFrame:
    data = data_lines(lines).select(*keep, "line")
    parsed = parse_template(data, layout.compiled(), layout.measures, names,
                            on_error="drop", keep=keep,
                            all_fields=columns is None or len(columns) > len(names) // 2)
    if columns is not None:
        parsed = parsed.select(*keep, *columns)
    return unique_lines(parsed)


def read_proxy_log(lines: DataFrame, layout: Layout, columns: Sequence[str] | None = None,
                   keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """Proxy access lines parsed with one fixed layout; '#' lines skipped.

    One row per distinct (file_path, line_no) with the ``keep`` columns and
    the named ``columns`` (all fields by default). Name only the columns a
    job needs: they set what the de-duplication shuffle carries. Headers
    are not honoured here (see :func:`read_proxy_log_with_headers`). Lines
    that do not fit are left out; :func:`unfit_lines` lists them.
    """
    return _read_template_log(lines, layout, PROXY_NAMES, keep, columns)


def read_web_log(lines: DataFrame, layout: Layout, columns: Sequence[str] | None = None,
                 keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """Web-server access lines parsed with the web layout; bad lines left out."""
    return _read_template_log(lines, layout, WEB_NAMES, keep, columns)


def read_proxy_log_with_headers(lines: DataFrame, layout: Layout,
                                columns: Sequence[str] | None = None,
                                keep: Sequence[str] = LINE_KEY,
                                template_col: str | None = None,
                                on_error: str = "drop",
                                unique_input: bool = False) -> DataFrame:
    """Proxy lines parsed by the layout in force ('#Fields: ' headers honoured).

    Every file starts with ``layout``. Fields the layout in force lacks are
    null. With ``on_error='keep'`` non-fitting lines stay, flagged, with
    their text. Data lines that are known to come once each (``unique_input``)
    need no de-duplication.
    """
    parsed = parse_with_headers(lines, layout.template, layout.measures, PROXY_NAMES,
                                keep=keep, template_col=template_col, on_error=on_error,
                                all_fields=columns is None or len(columns) > len(PROXY_NAMES) // 2)
    if columns is not None:
        extra = [template_col] if template_col else []
        if on_error == "keep":
            extra += ["fits", "line"]
        measures = {PROXY_NAMES.get(m, m) for m in layout.measures}
        present = set(parsed.columns)
        cols = [F.col(c) if c in present
                else F.lit(None).cast("long" if c in measures else "string").alias(c)
                for c in columns]
        parsed = parsed.select(*keep, *extra, *cols)
    return parsed if unique_input else unique_lines(parsed)


def unfit_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Quarantine: data lines that do not fit ``layout`` (file_path, line_no, line)."""
    data = data_lines(lines).select("file_path", "line_no", "line")
    flagged = match_template(data, layout.compiled())
    return unique_lines(flagged.filter(~F.col("fits")).drop("fits"))


def unfit_lines_with_headers(lines: DataFrame, layout: Layout) -> DataFrame:
    """Quarantine for header-aware reading: lines that do not fit the layout in force."""
    flagged = parse_with_headers(lines, layout.template, layout.measures, PROXY_NAMES,
                                 keep=["file_path", "line_no"], on_error="keep")
    return unique_lines(flagged.filter(~F.col("fits")).select("file_path", "line_no", "line"))


def current_flow_files(files: DataFrame) -> DataFrame:
    """Latest version of each counter file: (file_path, modified_at, content)."""
    return latest_versions(files)


def flow_lines(files: DataFrame) -> DataFrame:
    """Numbered lines of each counter file's latest version (file_path, modified_at, line_no, line)."""
    current = current_flow_files(files)
    return explode_lines(current, keep=["modified_at"], value="line")


def read_flow_log(files: DataFrame, layout: Layout,
                  keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """Counter lines of the latest file versions, split into named fields.

    '#' lines and blank lines are skipped; fields by position at each
    separator; missing tokens null; measures bigint.
    """
    lines = data_lines(flow_lines(files))
    fields = layout.template
    return parse_delimited(lines, fields, layout.measures, sep=layout.separator or " ",
                           names=FLOW_NAMES, keep=keep)
