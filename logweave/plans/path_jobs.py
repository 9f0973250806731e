"""Which hosts clients visit one after another, from their sessions in the proxy log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.times import parse_log_time
from logweave.functions.urls import plain_host, url_host
from logweave.plans.formats import read_proxy_log
from logweave.plans.layouts import Layout
from logweave.session import written

ORDER = ["at", "file_path", "line_no"]


def host_visits(lines: DataFrame, layout: Layout, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """(client, session, n, host) of every visit; a client's sessions and visits are numbered in order.

    A session ends where nothing follows within ``gap_seconds``. Neighbouring
    requests for one host are one visit. Windows run inside buckets of a client's
    time, and what a bucket needs from earlier ones comes from a row for each
    bucket, so that a busy client is spread over many tasks.
    """
    requests = read_proxy_log(lines, layout, ["client", "url", "time_local"])
    timed = requests.select("client", plain_host(url_host(F.col("url"))).alias("host"), F.unix_seconds(parse_log_time(F.col("time_local"))).alias("at"),
                            "file_path", "line_no").filter(F.col("at").isNotNull())
    timed = written(timed.withColumn("bucket", F.floor(F.col("at") / bucket_seconds)), "requests")
    by_bucket, within = Window.partitionBy("client").orderBy("bucket"), Window.partitionBy("client", "bucket").orderBy(*ORDER)

    last = timed.groupBy("client", "bucket").agg(F.max_by(F.struct("at", "host"), F.struct(*ORDER)).alias("last"))
    carried = last.select("client", "bucket", F.lag("last").over(by_bucket).alias("earlier"))
    known = timed.join(carried, ["client", "bucket"]).withColumn("before", F.coalesce(F.lag(F.struct("at", "host")).over(within), "earlier"))
    begins = F.coalesce(F.col("at") - F.col("before.at") > gap_seconds, F.lit(True))
    visits = written(known.withColumn("begins", begins).filter(F.col("begins") | (F.col("host") != F.col("before.host")))
                     .select("client", "bucket", *ORDER, "host", F.col("begins").cast("long").alias("begins")), "visits")

    totals = visits.groupBy("client", "bucket").agg(F.count(F.lit(1)).alias("visits"), F.sum("begins").alias("sessions"))
    so_far = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("client", "bucket", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("visits", "sessions")))
    return visits.join(offsets, ["client", "bucket"]).select(
        "client", (F.col("sessions") + F.sum("begins").over(within)).alias("session"), (F.col("visits") + F.row_number().over(within)).alias("n"), "host")


def frequent_click_paths(lines: DataFrame, layout: Layout, least_sessions: int = 2, one_in: int = 5000) -> DataFrame:
    """Paths of two or more hosts that sessions often visit in direct succession: path, sessions and share.

    A path is listed if at least ``least_sessions`` sessions and one in ``one_in``
    of all hold it. Paths grow by a host a step. Both ends of a longer path must
    be frequent themselves, so each step looks only at places where the last one
    found a frequent path; it joins a place with the next one, which spreads even
    an endless session evenly. There are as many steps as the longest path has hosts.
    """
    visits = written(host_visits(lines, layout), "visits")
    total = visits.select("client", "session").distinct().count()
    places, found = visits.select("client", "session", "n", F.array("host").alias("path")), []
    while not found or not found[-1].isEmpty():
        following = places.select("client", "session", (F.col("n") - 1).alias("n"), F.element_at("path", -1).alias("host"))
        longer = written(places.join(following, ["client", "session", "n"])
                         .select("client", "session", "n", F.concat("path", F.array("host")).alias("path")), "longer-paths")
        counted = longer.select("path", "client", "session").distinct().groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
        found.append(written(counted.filter((F.col("sessions") >= least_sessions) & (F.col("sessions") * one_in >= total)), "frequent-paths"))
        places = longer.join(found[-1].select("path"), "path", "left_semi")
    return reduce(DataFrame.unionByName, found).withColumn("share", F.col("sessions") / F.lit(total))
