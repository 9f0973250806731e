"""Jobs over web-server access logs, alone or next to the proxy logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.times import parse_log_time, utc_floor
from logweave.operators.aggregates import sum_by_key as sum_measure_by_key
from logweave.operators.joins import enrich as enrich_rows
from logweave.operators.joins import join_totals
from logweave.operators.sinks import render_join_report
from logweave.operators.transforms import key_measure as narrow_to_key_measure
from logweave.plans.formats import read_web_log
from logweave.plans.layouts import Layout
from logweave.plans.lookups import current_client_directory
from logweave.plans.proxy_jobs import client_bytes_proxy

LINE_KEY = ["file_path", "line_no"]


def key_measure(lines: DataFrame, layout: Layout, key: str = "client",
                measure: str = "bytes") -> DataFrame:
    """(file_path, line_no, key, measure) per request; nothing aggregated."""
    requests = read_web_log(lines, layout, [key, measure])
    return narrow_to_key_measure(requests, key, measure, keep=LINE_KEY)


def bytes_by_host(lines: DataFrame, layout: Layout) -> DataFrame:
    """Body bytes per requested host (exact text, port included): (host, bytes)."""
    requests = read_web_log(lines, layout, ["host", "bytes"]).select("host", "bytes")
    return sum_measure_by_key(requests, "host", "bytes")


def client_bytes_web(lines: DataFrame, layout: Layout) -> DataFrame:
    """Per client address, the sum of web body bytes."""
    requests = read_web_log(lines, layout, ["client", "bytes"]).select("client", "bytes")
    return sum_measure_by_key(requests, "client", "bytes", out="web_bytes")


def client_bytes_join(proxy_lines: DataFrame, proxy: Layout, web_lines: DataFrame,
                      web: Layout) -> DataFrame:
    """Per client seen in both logs: (client, proxy_bytes, web_bytes).

    Each side is totalled before the join, so the join sees one row per
    client and side, and hot clients never meet in one task unaggregated.
    """
    left = client_bytes_proxy(proxy_lines, proxy)
    right = client_bytes_web(web_lines, web)
    return join_totals(left, right, "client")


def client_bytes_report(proxy_lines: DataFrame, proxy: Layout, web_lines: DataFrame,
                        web: Layout) -> DataFrame:
    """Report lines '<client> (<proxy_bytes>,<web_bytes>) <web_bytes>'."""
    joined = client_bytes_join(proxy_lines, proxy, web_lines, web)
    return render_join_report(joined, "client", "proxy_bytes", "web_bytes")


def enrich_requests(lines: DataFrame, layout: Layout, client_hosts: DataFrame) -> DataFrame:
    """Web requests with the inventory's site and segment for their client."""
    requests = read_web_log(lines, layout, ["client", "bytes"])
    directory = current_client_directory(client_hosts).select("address", "site", "segment")
    out = enrich_rows(requests, directory, {"client": "address"}, ["site", "segment"])
    return out.select(*LINE_KEY, "client", "bytes", "site", "segment")


def hourly_web_bytes_by_host(lines: DataFrame, layout: Layout) -> DataFrame:
    """Requests and body bytes per (host, UTC hour); unreadable times form a null hour."""
    requests = read_web_log(lines, layout, ["host", "time_local", "bytes"])
    hour = utc_floor(parse_log_time(F.col("time_local")), 3600)
    return requests.groupBy("host", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("bytes"),
    )


def approx_web_bytes_quantiles_by_host(lines: DataFrame, layout: Layout,
                                       accuracy: int = 10_000) -> DataFrame:
    """Per host: request count and approximate p50, p95 and p99 of body bytes.

    percentile_approx keeps a bounded summary per host (rank error about
    1/accuracy), merged across partitions.
    """
    requests = read_web_log(lines, layout, ["host", "bytes"])
    q = F.percentile_approx("bytes", [0.5, 0.95, 0.99], accuracy)
    return requests.groupBy("host").agg(F.count(F.lit(1)).alias("requests"), q.alias("__q")).select(
        "host", "requests",
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"), F.col("__q")[2].alias("p99"),
    )


def client_sessions(lines: DataFrame, layout: Layout, gap_seconds: int = 1800,
                    bucket_seconds: int = 3600) -> DataFrame:
    """Per client, requests split into sessions at gaps over ``gap_seconds``.

    Output per session: client, session_start and session_end (first and
    last request time), requests and bytes. Lines whose time does not read
    are left out.

    Two levels, so a client with a large share of all requests never lands
    in one task: requests are summed per client and second, sessions are cut
    inside each (client, hour) bucket with a window over its seconds; then the much smaller table
    of bucket sessions is ordered per client and neighbours closer than the
    gap are merged, which joins sessions that cross bucket boundaries.
    """
    requests = read_web_log(lines, layout, ["client", "time_local", "bytes"])
    timed = requests.select("client", parse_log_time(F.col("time_local")).alias("event_time"), "bytes") \
        .filter(F.col("event_time").isNotNull())
    timed = timed.groupBy("client", "event_time").agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))
    micros = F.unix_micros("event_time")
    gap = F.lit(gap_seconds * 1_000_000)
    timed = timed.withColumn("__bucket", F.floor(F.unix_seconds("event_time") / bucket_seconds))
    w = Window.partitionBy("client", "__bucket").orderBy("event_time")
    starts = F.when(F.lag(micros).over(w).isNull() | (micros - F.lag(micros).over(w) > gap), 1).otherwise(0)
    local = timed.withColumn("__new", starts).withColumn("__sid", F.sum("__new").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = local.groupBy("client", "__bucket", "__sid").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("bytes"))
    w2 = Window.partitionBy("client").orderBy("session_start")
    prev_end = F.lag(F.unix_micros("session_end")).over(w2)
    joins = F.when(prev_end.isNull() | (F.unix_micros("session_start") - prev_end > gap), 1).otherwise(0)
    merged = pieces.withColumn("__new", joins).withColumn("__gid", F.sum("__new").over(
        w2.rowsBetween(Window.unboundedPreceding, 0)))
    return merged.groupBy("client", "__gid").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"),
    ).drop("__gid")
