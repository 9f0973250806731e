"""Jobs over traffic counter files (per-channel flow, post_flow, visit)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import is_comment, java_trim
from logweave.operators.joins import enrich, join_totals
from logweave.operators.sinks import render_report
from logweave.operators.transforms import accumulate_measure as accumulate
from logweave.operators.transforms import add_measures as add
from logweave.plans.formats import flow_lines, read_flow_log
from logweave.plans.layouts import Layout
from logweave.sources.raw_lines import latest_versions


def _sum0(col: str):
    return F.coalesce(F.sum(col), F.lit(0).cast("long")).alias(col)


def _with_new_flow(files: DataFrame, layout: Layout, keep=("file_path",)) -> DataFrame:
    counters = read_flow_log(files, layout, keep=list(keep))
    return add(counters, "flow", "visit", out="new_flow")


def channel_traffic(files: DataFrame, layout: Layout) -> DataFrame:
    """Per (file_path, channel): sums of flow, visit and new_flow = flow + visit."""
    counters = _with_new_flow(files, layout)
    return counters.groupBy("file_path", "channel").agg(
        _sum0("flow"), _sum0("visit"), _sum0("new_flow"))


def channel_flow(files: DataFrame, layout: Layout) -> DataFrame:
    """The second output of channel_traffic: (file_path, channel, flow)."""
    return channel_traffic(files, layout).select("file_path", "channel", "flow")


def channel_traffic_dir(files: DataFrame, layout: Layout) -> DataFrame:
    """Per channel over every current file: sums of flow, visit and new_flow."""
    counters = _with_new_flow(files, layout)
    return counters.groupBy("channel").agg(_sum0("flow"), _sum0("visit"), _sum0("new_flow"))


def channel_flow_dir(files: DataFrame, layout: Layout) -> DataFrame:
    """The second output of channel_traffic_dir: (channel, flow)."""
    return channel_traffic_dir(files, layout).select("channel", "flow")


def channel_report(files: DataFrame, layout: Layout) -> DataFrame:
    """Report lines 'channel||=> channel flow visit new_flow '."""
    return render_report(channel_traffic_dir(files, layout), keys=["channel"])


def add_measures(files: DataFrame, layout: Layout) -> DataFrame:
    """Per counter line: flow, post_flow and total_flow = flow + post_flow."""
    counters = read_flow_log(files, layout)
    return add(counters, "flow", "post_flow", out="total_flow").select(
        "file_path", "line_no", "flow", "post_flow", "total_flow")


def accumulate_measure(files: DataFrame, layout: Layout) -> DataFrame:
    """Per counter line: visit added into flow in place; visit unchanged."""
    counters = read_flow_log(files, layout)
    return accumulate(counters, "flow", "visit").select("file_path", "line_no", "flow", "visit")


def explode_counter_lines(files: DataFrame) -> DataFrame:
    """Every line of each file's latest version: (file_path, line_no, value)."""
    return flow_lines(files).select("file_path", "line_no", F.col("line").alias("value"))


def latest_flow_files(files: DataFrame) -> DataFrame:
    """Per file: latest modified_at, number of versions and data lines of the latest."""
    current = latest_versions(files, count_versions=True)
    pieces = F.split(F.col("content"), "\n", -1)
    data = F.filter(pieces, lambda x: ~is_comment(x) & (java_trim(x) != F.lit("")))
    return current.select("file_path", "modified_at", F.col("versions").cast("long"),
                          F.size(data).cast("long").alias("lines"))


def channel_traffic_enriched(files: DataFrame, layout: Layout, channels: DataFrame) -> DataFrame:
    """Per-channel totals with owner_team, tier and rate_per_gb from the channel list.

    The planner picks the join from the measured size of the list.
    """
    totals = channel_traffic_dir(files, layout)
    lookup = channels.select("channel", "owner_team", "tier", "rate_per_gb")
    return enrich(totals, lookup, ["channel"], ["owner_team", "tier", "rate_per_gb"])


def channel_flow_vs_web_bytes(files: DataFrame, layout: Layout, host_bytes: DataFrame) -> DataFrame:
    """Channel flow next to web bytes served for the same host: (channel, flow, web_bytes)."""
    left = channel_flow_dir(files, layout)
    right = host_bytes.select(F.col("host").alias("channel"), F.col("bytes").alias("web_bytes"))
    return join_totals(left, right, "channel")


def flow_visit_regression(files: DataFrame, layout: Layout) -> DataFrame:
    """Per channel: least-squares fit flow = intercept + slope * visit.

    Uses the built-in regression aggregates (partial sums, one exchange).
    slope and intercept are null with fewer than two points or constant visit.
    """
    counters = read_flow_log(files, layout).filter(
        F.col("flow").isNotNull() & F.col("visit").isNotNull())
    y, x = F.col("flow").cast("double"), F.col("visit").cast("double")
    return counters.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
    ).select("channel", "n",
             F.when(F.col("n") >= 2, F.col("slope")).alias("slope"),
             F.when(F.col("n") >= 2, F.col("intercept")).alias("intercept"))


def flow_spikes(files: DataFrame, layout: Layout, sigmas: float = 3.0) -> DataFrame:
    """Files where a channel's flow exceeds its mean per-file flow by ``sigmas`` std devs.

    Per-channel statistics are a grouped aggregate joined back on channel
    (one row per channel, so the join side is small), rather than a window
    that would put every file of a hot channel in one task.
    """
    per_file = channel_flow(files, layout)
    stats = per_file.groupBy("channel").agg(
        F.avg(F.col("flow").cast("double")).alias("mean_flow"),
        F.stddev_pop(F.col("flow").cast("double")).alias("stddev_flow"),
    )
    joined = per_file.join(stats, "channel")
    return joined.filter(
        F.col("flow") > F.col("mean_flow") + F.lit(sigmas) * F.col("stddev_flow")
    ).select("channel", "file_path", "flow", "mean_flow", "stddev_flow")
