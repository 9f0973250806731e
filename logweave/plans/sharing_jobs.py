"""Copies of access logs that can be shared: who made a request is replaced by a pseudonym."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.template import Template
from logweave.functions.text import is_header, java_trim
from logweave.operators.headers import header_lines
from logweave.operators.parse import match_template
from logweave.plans.formats import LINE_KEY, read_proxy_log_with_headers
from logweave.plans.layouts import Layout
from logweave.session import written
from logweave.sources.raw_lines import data_lines, unique_lines

#: Fields that name a client or a user.
PERSONAL_FIELDS = frozenset({"%>a", "%ui", "%un", "$remote_addr", "$remote_user"})


def pseudonym(value: Column, secret: str) -> Column:
    """16 hexadecimal digits that stand for ``value``, the same ones wherever it occurs; '' and '-' stay."""
    return F.when(value.isin("", "-"), value).otherwise(F.substring(F.sha2(F.concat(F.lit(secret), value), 256), 1, 16))


def _personal_patterns(text: str) -> list[tuple[str, str]] | None:
    """For each personal field of a template, the patterns of what stands before it and of its value."""
    try:
        template = Template.parse(text)
    except ValueError:
        return None
    return [(template.before_regex(i), template.field_regex(i)) for i, field in enumerate(template.fields) if field in PERSONAL_FIELDS]


def mask_lines(lines: DataFrame, templates: DataFrame, secret: str) -> DataFrame:
    """``lines`` (trimmed, each fitting its ``template``) with pseudonyms in personal fields and all else as written.

    ``templates`` lists the templates that occur, each once.
    """
    patterns = F.udf(_personal_patterns, "array<struct<before string, value string>>")
    known = written(templates.select("template", patterns("template").alias("personal")), "personal-fields")
    most = known.agg(F.max(F.size("personal"))).first()[0] or 0
    extract = lambda pattern, group: F.call_function("regexp_extract", F.col("line"), pattern, F.lit(group))
    found = lines.join(known, "template").select(*lines.columns, *(
        column for i in range(most) for column in (
            F.length(extract(F.get("personal", F.lit(i))["before"], 0)).alias(f"__start_{i}"),
            extract(F.get("personal", F.lit(i))["value"], 1).alias(f"__value_{i}"))))
    parts, end = [], F.lit(0)
    for i in range(most):  # a template with fewer such fields has nulls here, which add nothing
        start, value = F.col(f"__start_{i}"), F.col(f"__value_{i}")
        parts += [F.substr("line", end + 1, start - end), pseudonym(value, secret)]
        end = F.coalesce(start + F.length(value), end)
    masked = F.concat_ws("", *parts, F.substr("line", end + 1))
    return found.select(*(masked.alias(c) if c == "line" else c for c in lines.columns))


def anonymised_logs(proxy_lines: DataFrame, proxy: Layout, web_lines: DataFrame, web: Layout, secret: str) -> DataFrame:
    """Both logs with pseudonyms for client addresses and user names: log, file_path, line_no and line.

    Equal texts get equal pseudonyms in both logs, so these can still be joined
    by client. Only fitting lines and '#Fields: ' headers are copied, as any
    other line may name a client where no field says so.
    """
    text = java_trim(F.col("line")).alias("line")
    requests = read_proxy_log_with_headers(proxy_lines, proxy, columns=[], template_col="template", on_error="keep").filter("fits") \
        .select(F.lit("proxy").alias("log"), *LINE_KEY, "template", text)
    visits = unique_lines(match_template(data_lines(web_lines).select(*LINE_KEY, "line"), web.compiled()).filter("fits")) \
        .select(F.lit("web").alias("log"), *LINE_KEY, F.lit(web.template).alias("template"), text)
    own = proxy_lines.sparkSession.createDataFrame([(proxy.template,), (web.template,)], "template string")
    templates = header_lines(proxy_lines).select("template").unionByName(own).distinct()
    masked = mask_lines(requests.unionByName(visits), templates, secret).drop("template")
    headers = proxy_lines.filter(is_header(F.col("line"))).select(F.lit("proxy").alias("log"), *LINE_KEY, text).distinct()
    return masked.unionByName(headers)
