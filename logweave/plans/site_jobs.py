"""Proxy traffic rolled up by the sites of the client inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.times import parse_log_time, utc_date
from logweave.functions.urls import plain_host, url_host
from logweave.operators.joins import enrich
from logweave.plans.formats import read_proxy_log_with_headers
from logweave.plans.layouts import Layout
from logweave.plans.lookups import current_client_directory
from logweave.plans.proxy_jobs import client_bytes_proxy


def client_bytes_by_site(lines: DataFrame, layout: Layout, client_hosts: DataFrame) -> DataFrame:
    """Per site: clients and their proxy bytes (misses and null sites share the null site).

    Client totals come first (one row per client), so the inventory join
    sees aggregated rows only.
    """
    totals = client_bytes_proxy(lines, layout).filter(F.col("client").isNotNull())
    directory = current_client_directory(client_hosts).select("address", "site")
    sited = enrich(totals, directory, {"client": "address"}, ["site"])
    return sited.groupBy("site").agg(
        F.count(F.lit(1)).alias("clients"),
        F.coalesce(F.sum("proxy_bytes"), F.lit(0).cast("long")).alias("bytes"),
    )


def traffic_cube(lines: DataFrame, layout: Layout, client_hosts: DataFrame) -> DataFrame:
    """Requests, bytes and clients by site, segment, host and day, with subtotals for every combination of these.

    ``totalled`` adds 8 for site, 4 for segment, 2 for host and 1 for day where
    they are totalled; their columns are then null, as they also are where a
    value is unknown. Requests are summed per client, host and day before the
    sixteen groupings multiply them.
    """
    requests = read_proxy_log_with_headers(lines, layout, ["client", "url", "time_local", "bytes"])
    totals = requests.groupBy("client", plain_host(url_host(F.col("url"))).alias("host"), utc_date(parse_log_time(F.col("time_local"))).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("bytes"))
    directory = current_client_directory(client_hosts).select("address", "site", "segment")
    placed = enrich(totals, directory, {"client": "address"}, ["site", "segment"])
    return placed.cube("site", "segment", "host", "day").agg(
        F.grouping_id().cast("int").alias("totalled"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"),
        F.count_distinct("client").alias("clients"))
