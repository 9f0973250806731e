"""Service figures per web host: response times and errors, load the proxies took off, simultaneous sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.times import parse_log_time, utc_date
from logweave.functions.urls import plain_host, url_host
from logweave.plans.billing_jobs import interval_flow
from logweave.plans.formats import read_proxy_log, read_web_log
from logweave.plans.layouts import Layout


def web_service_quality(lines: DataFrame, layout: Layout, percent: int = 95) -> DataFrame:
    """Per host and UTC day: requests, server_errors and p95_request_time.

    The response time is exact: the smallest one that at least ``percent`` of
    the readable ones don't exceed. Requests are counted per distinct time
    first, so the running sums hold a host's distinct times, not its requests.
    """
    requests = read_web_log(lines, layout, ["host", "time_local", "status", "request_time"])
    seconds = F.when(F.col("request_time").rlike(r"\A[0-9]+(\.[0-9]+)?\z"), F.col("request_time").cast("double"))
    counted = requests.groupBy("host", utc_date(parse_log_time(F.col("time_local"))).alias("day"), seconds.alias("seconds")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").rlike(r"\A5[0-9]{2}\z")).alias("errors"))
    group = Window.partitionBy("host", "day")
    timed = F.when(F.col("seconds").isNotNull(), F.col("requests"))
    reached = 100 * F.sum(timed).over(group.orderBy(F.asc_nulls_first("seconds"))) >= percent * F.sum(timed).over(group)
    return counted.withColumn("reached", reached).groupBy("host", "day").agg(
        F.sum("requests").alias("requests"), F.sum("errors").alias("server_errors"),
        F.min(F.when(F.col("reached"), F.col("seconds"))).alias("p95_request_time"))


def _daily(requests: DataFrame, host: Column, side: str) -> DataFrame:
    day = utc_date(parse_log_time(F.col("time_local")))
    return requests.select(host.alias("host"), day.alias("day"), "bytes").filter(F.col("day").isNotNull()).groupBy("host", "day").agg(
        F.count(F.lit(1)).alias(f"{side}_requests"), F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias(f"{side}_bytes"))


def origin_offload_by_host(proxy_lines: DataFrame, proxy: Layout, web_lines: DataFrame, web: Layout) -> DataFrame:
    """Per host and UTC day: requests and bytes of the proxies and of the web servers behind them, and ``offload``.

    Offload is the share of delivered bytes that the web servers didn't send.
    Port and letter case of hosts don't matter. Both logs are totalled before
    they are joined.
    """
    left = _daily(read_proxy_log(proxy_lines, proxy, ["url", "time_local", "bytes"]), plain_host(url_host(F.col("url"))), "proxy")
    right = _daily(read_web_log(web_lines, web, ["host", "time_local", "bytes"]), plain_host(F.col("host")), "origin")
    columns = ["proxy_requests", "proxy_bytes", "origin_requests", "origin_bytes"]
    both = left.join(right, ["host", "day"], "full").select("host", "day", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in columns))
    return both.withColumn("offload", F.when(F.col("proxy_bytes") > 0, 1 - F.col("origin_bytes") / F.col("proxy_bytes")))


def peak_sessions_by_host(lines: DataFrame, layout: Layout, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Per host: sessions, the most that are open at one instant (peak_sessions), and the first such instant (peak_time).

    A client's session on a host ends ``gap_seconds`` after its last request. So
    it is the time that its requests keep open, and a host's open sessions change
    only where such times begin or end. Changes are summed per second; running
    sums over a bucket's seconds start from the sum of all earlier buckets, so
    that no task holds all changes of a busy host.
    """
    requests = read_web_log(lines, layout, ["host", "client", "time_local"])
    timed = requests.select(plain_host(F.col("host")).alias("host"), "client", F.unix_seconds(parse_log_time(F.col("time_local"))).alias("at")) \
        .filter(F.col("at").isNotNull()).distinct()
    # One client on one host: its seconds are the finest grain.
    client = Window.partitionBy("host", "client").orderBy("at")
    begins = F.coalesce(F.col("at") - F.lag("at").over(client) > gap_seconds, F.lit(True))
    ends = F.coalesce(F.lead("at").over(client) - F.col("at") > gap_seconds, F.lit(True))
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("by"))
    changes = timed.select("host", F.array_compact(F.array(
        F.when(begins, change(F.col("at"), 1)), F.when(ends, change(F.col("at") + gap_seconds + 1, -1)))).alias("changes"))
    seconds = changes.select("host", F.explode("changes").alias("c")).groupBy("host", F.col("c.at").alias("at")).agg(
        F.sum("c.by").alias("net"), F.count_if(F.col("c.by") == 1).alias("begun"))
    seconds = seconds.withColumn("bucket", F.floor(F.col("at") / bucket_seconds))
    earlier = Window.partitionBy("host").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = seconds.groupBy("host", "bucket").agg(F.sum("net").alias("total")).select(
        "host", "bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("host", "bucket").orderBy("at")
    running = seconds.withColumn("within", F.sum("net").over(within)).join(buckets, ["host", "bucket"])
    opened = F.col("before") + F.col("within")
    return running.groupBy("host").agg(
        F.sum("begun").alias("sessions"), F.max(opened).alias("peak_sessions"),
        F.timestamp_seconds(F.max_by("at", F.struct(opened, -F.col("at")))).alias("peak_time"))


def error_rate_by_load(lines: DataFrame, web: Layout, files: DataFrame, counters: Layout) -> DataFrame:
    """Per host and quarter of load: requests, server_errors and error_rate.

    A request's load is the flow of its host's channel in the latest counter
    interval that began by then; load_quarter tells in which quarter of the
    channel's interval flows that lies (null before the first). Requests are
    counted per host and second before each looks back for its interval, so a
    host's window grows with time and not with its requests.
    """
    flows = interval_flow(files, counters, channel=F.lower("channel"))
    channel = Window.partitionBy("channel")
    quarter = F.ceil(4 * F.count(F.lit(1)).over(channel.orderBy("flow")) / F.count(F.lit(1)).over(channel)).cast("int")
    loads = flows.select(F.col("channel").alias("host"), F.unix_seconds("interval").alias("at"), quarter.alias("quarter"))
    requests = read_web_log(lines, web, ["host", "time_local", "status"])
    seconds = requests.select(plain_host(F.col("host")).alias("host"), F.unix_seconds(parse_log_time(F.col("time_local"))).alias("at"), "status") \
        .filter(F.col("at").isNotNull()).groupBy("host", "at").agg(
            F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").rlike(r"\A5[0-9]{2}\z")).alias("errors"))
    so_far = Window.partitionBy("host").orderBy("at")  # all rows of the same second included
    known = seconds.unionByName(loads, allowMissingColumns=True).withColumn("load_quarter", F.last("quarter", ignorenulls=True).over(so_far))
    return known.filter(F.col("requests").isNotNull()).groupBy("host", "load_quarter").agg(
        F.sum("requests").alias("requests"), F.sum("errors").alias("server_errors"), (F.sum("errors") / F.sum("requests")).alias("error_rate"))
