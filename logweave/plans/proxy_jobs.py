"""Jobs over proxy access logs.

All of them start from :func:`read_proxy_log` (one fixed layout, '#' lines
skipped) or :func:`read_proxy_log_with_headers` (the layout in force per
file), name only the fields they use, and let Catalyst prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.times import parse_log_time
from logweave.functions.urls import url_host
from logweave.operators.aggregates import dimension_key as label_dimensions
from logweave.operators.aggregates import fold_rows as fold_rows_by
from logweave.operators.aggregates import sum_by_dimensions, sum_by_key
from logweave.operators.parse import cast_measures as cast_measure_columns
from logweave.operators.parse import match_template, parse_template
from logweave.operators.sinks import render_report, render_template
from logweave.plans.formats import read_proxy_log, read_proxy_log_with_headers
from logweave.plans.layouts import PROXY_NAMES, Layout
from logweave.sources.raw_lines import data_lines, drop_comments, unique_lines

LINE_KEY = ["file_path", "line_no"]


def _saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder (used twice later)."""
    from logweave.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def bytes_by_url(lines: DataFrame, layout: Layout) -> DataFrame:
    """Total reply bytes per requested URL: (url, bytes).

    Comment lines ('#Fields:' included) are skipped, non-fitting lines left
    out, redelivered lines counted once. One exchange for de-duplication
    (narrow rows), then a partial and final sum by url, so a hot URL is
    absorbed map-side.
    """
    requests = read_proxy_log(lines, layout, ["url", "bytes"]).select("url", "bytes")
    return sum_by_dimensions(requests)


def bytes_by_url_with_headers(lines: DataFrame, layout: Layout) -> DataFrame:
    """Total reply bytes per URL, each line parsed by the layout in force.

    url is null for lines whose layout has no URL field; absent bytes count 0.
    """
    requests = read_proxy_log_with_headers(lines, layout, ["url", "bytes"]).select("url", "bytes")
    return requests.groupBy("url").agg(
        F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("bytes")
    )


def client_bytes_proxy(lines: DataFrame, layout: Layout) -> DataFrame:
    """Per client address, the sum of proxy reply bytes (headers honoured)."""
    requests = read_proxy_log_with_headers(lines, layout, ["client", "bytes"]).select("client", "bytes")
    return sum_by_key(requests, "client", "bytes", out="proxy_bytes")


def top_urls_by_bytes(lines: DataFrame, layout: Layout, n: int = 20) -> DataFrame:
    """The ``n`` URLs with the most reply bytes: (rank, url, bytes).

    Ties go to the smaller url (binary order). orderBy + limit plans as a
    per-partition top-n and a merge of ``n`` rows per partition.
    """
    top = bytes_by_url(lines, layout).orderBy(F.desc("bytes"), F.asc("url")).limit(n)
    w = Window.orderBy(F.desc("bytes"), F.asc("url"))  # over at most n rows
    return top.select(F.row_number().over(w).alias("rank"), "url", "bytes")


def bytes_by_url_report(lines: DataFrame, layout: Layout) -> DataFrame:
    """Report lines 'url||=> url bytes ' for the per-URL totals."""
    return render_report(bytes_by_url(lines, layout), keys=["url"])


def grand_total_bytes(lines: DataFrame, layout: Layout) -> DataFrame:
    """(bytes, lines) over all fitting lines; no row when none fits."""
    requests = read_proxy_log(lines, layout, ["bytes"])
    return requests.groupBy(F.lit(0).alias("__all")).agg(
        F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("bytes"),
        F.count(F.lit(1)).alias("lines"),
    ).drop("__all")


def distinct_cache_outcomes(lines: DataFrame, layout: Layout) -> DataFrame:
    """Distinct (cache_status, hierarchy_status) pairs: a sum with no measures."""
    data = data_lines(lines).select("line")
    parsed = parse_template(data, layout.compiled(), layout.measures, PROXY_NAMES,
                            on_error="drop", keep=[])
    return sum_by_dimensions(parsed.select("cache_status", "hierarchy_status"), measures=[])


def select_fields(lines: DataFrame, layout: Layout,
                  fields=("url", "cache_status", "bytes")) -> DataFrame:
    """Parsed requests reduced to the chosen fields (plus the line key)."""
    return read_proxy_log(lines, layout, list(fields))


def sum_by_dimensions_job(lines: DataFrame, layout: Layout,
                          fields=("method", "status", "cache_status", "bytes")) -> DataFrame:
    """Requests projected to ``fields``; strings grouped, bigints summed."""
    requests = read_proxy_log(lines, layout, list(fields)).select(*fields)
    return sum_by_dimensions(requests)


def dimension_key(lines: DataFrame, layout: Layout, dims=("method", "cache_status")) -> DataFrame:
    """Each request labelled with its display key, e.g. 'GET||TCP_HIT||'."""
    requests = read_proxy_log(lines, layout, list(dims))
    return label_dimensions(requests, list(dims)).select(*LINE_KEY, "dim_key")


def fold_rows(lines: DataFrame, layout: Layout) -> DataFrame:
    """Per url: bytes summed, referer and user_agent of its first line."""
    requests = read_proxy_log(lines, layout, ["url", "bytes", "referer", "user_agent"])
    return fold_rows_by(requests, keys=["url"], order=LINE_KEY, measures=["bytes"],
                        dims=["referer", "user_agent"])


def cast_measures(lines: DataFrame, layout: Layout) -> DataFrame:
    """(file_path, line_no, bytes_text, bytes): the reply-bytes text and its value."""
    data = data_lines(lines).select(*LINE_KEY, "line")
    parsed = parse_template(data, layout.compiled(), (), PROXY_NAMES, on_error="drop",
                            keep=LINE_KEY)
    texts = parsed.select(*LINE_KEY, F.col("bytes").alias("bytes_text"), "bytes")
    return unique_lines(cast_measure_columns(texts, ["bytes"]))


def drop_comments_job(lines: DataFrame) -> DataFrame:
    """Every line that is not a comment, blank ones included: (file_path, line_no, line)."""
    return unique_lines(drop_comments(lines).select(*LINE_KEY, "line"))


def match_template_job(lines: DataFrame, layout: Layout) -> DataFrame:
    """(file_path, line_no, fits) for every non-comment line."""
    rows = drop_comments(lines).select(*LINE_KEY, "line")
    return unique_lines(match_template(rows, layout.compiled()).select(*LINE_KEY, "fits"))


def heavy_clients(lines: DataFrame, layout: Layout, min_share: float = 0.01) -> DataFrame:
    """Clients making at least ``min_share`` of all fitting requests, with their share.

    Per-client counts are computed once and checkpointed; the total is a
    scalar subquery over them, so the log is parsed in a single pass.
    """
    requests = read_proxy_log(lines, layout, ["client"])
    per_client = _saved(requests.groupBy("client").agg(F.count(F.lit(1)).alias("lines")))
    total = per_client.agg(F.sum("lines")).scalar()
    share = F.col("lines") / total
    return per_client.select("client", "lines", share.alias("share")).filter(
        F.col("share") >= F.lit(min_share))


def cache_hit_bytes_by_host(lines: DataFrame, layout: Layout) -> DataFrame:
    """Per URL host: requests and bytes, in total and served from cache ('HIT')."""
    requests = read_proxy_log(lines, layout, ["url", "cache_status", "bytes"])
    hit = F.col("cache_status").contains("HIT")
    return requests.groupBy(url_host(F.col("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(hit, 1)).alias("hit_requests"),
        F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("bytes"),
        F.coalesce(F.sum(F.when(hit, F.col("bytes"))), F.lit(0).cast("long")).alias("hit_bytes"),
    )


def late_proxy_lines(lines: DataFrame, layout: Layout, max_delay_seconds: int = 3600) -> DataFrame:
    """Requests received more than ``max_delay_seconds`` after they happened."""
    requests = read_proxy_log(lines, layout, ["time_local"], keep=LINE_KEY + ["received_at"])
    timed = requests.select(*LINE_KEY, parse_log_time(F.col("time_local")).alias("event_time"),
                            "received_at")
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    return timed.filter(delay_us > F.lit(max_delay_seconds * 1_000_000)).select(
        *LINE_KEY, "event_time", "received_at",
        F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


def approx_distinct_clients_by_url(lines: DataFrame, layout: Layout, lg_config_k: int = 12) -> DataFrame:
    """Per url: exact line count and a HyperLogLog estimate of distinct clients.

    Uses the DataSketches HLL aggregate: small groups keep exact coupon
    lists (so a url with a handful of clients is counted exactly), large
    ones switch to 2**lg_config_k registers (relative error about 1.6% at
    12). Sketches are bounded in size and merge across partitions, so a hot
    url never gathers its clients in one place.
    """
    requests = read_proxy_log(lines, layout, ["url", "client"])
    return requests.groupBy("url").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("client", lg_config_k)).cast("double")
        .alias("clients_estimate"),
    )


def approx_heavy_urls(lines: DataFrame, layout: Layout, threshold: float = 0.005) -> DataFrame:
    """URLs with at least ``threshold`` of all fitting requests: (url, lines_estimate).

    Counts are exact partial aggregates (map-side combined, one exchange of
    distinct urls), which is within any error the approximate contract
    allows; the total is a scalar subquery.
    """
    requests = read_proxy_log(lines, layout, ["url"])
    per_url = _saved(requests.groupBy("url").agg(F.count(F.lit(1)).alias("lines_estimate")))
    total = per_url.agg(F.sum("lines_estimate")).scalar()
    return per_url.filter(F.col("lines_estimate") >= total * F.lit(threshold))


def render_proxy_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parsed requests written back as proxy log lines: (file_path, line_no, text)."""
    requests = read_proxy_log(lines, layout)
    return render_template(requests, layout.compiled(), PROXY_NAMES, layout.measures,
                           keep=LINE_KEY)


def convert_proxy_to_web_log(lines: DataFrame, proxy: Layout, web: Layout) -> DataFrame:
    """Proxy requests rendered as web-server access lines: (file_path, line_no, text).

    The request line is rebuilt from method, url and version; scheme and host
    are split off the url ('-' when it has no '://'); fields the proxy log
    does not know are '-'.
    """
    from logweave.functions.urls import url_scheme

    requests = read_proxy_log(lines, proxy)
    url = F.col("url")
    has_scheme = F.instr(url, "://") > 0
    values = {
        "$remote_addr": F.col("client"),
        "$remote_user": F.col("user_name"),
        "$time_local": F.col("time_local"),
        "$request": F.concat(F.col("method"), F.lit(" "), url, F.lit(" HTTP/"), F.col("http_version")),
        "$scheme": F.when(has_scheme, url_scheme(url)).otherwise(F.lit("-")),
        "$http_host": F.when(has_scheme, url_host(url)).otherwise(F.lit("-")),
        "$status": F.col("status"),
        "$body_bytes_sent": F.col("bytes"),
        "$http_referer": F.col("referer"),
        "$http_user_agent": F.col("user_agent"),
        "$request_id": F.col("x_request_id"),
    }
    tpl = web.compiled()
    full = {tok: values.get(tok, F.lit("-")) for tok in tpl.columns}
    return requests.select(*LINE_KEY, tpl.render(full, web.measures).alias("text"))
