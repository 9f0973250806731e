"""Figures that bandwidth is billed by, from traffic counter files of fixed intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.times import parse_log_time
from logweave.plans.formats import current_flow_files, read_flow_log
from logweave.plans.layouts import Layout

# ddMonyyyyHHmmss.ngFlow, in UTC
_INTERVAL_NAME = r"\A([0-9]{2})([A-Za-z]{3})([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})\.ngFlow\z"


def file_interval(path: Column) -> Column:
    """The interval that a counter file is named after; null if its name doesn't read."""
    name = F.substring_index(path, "/", -1)
    return F.when(name.rlike(_INTERVAL_NAME), parse_log_time(F.regexp_replace(name, _INTERVAL_NAME, "$1/$2/$3:$4:$5:$6 +0000")))


def interval_flow(files: DataFrame, layout: Layout, channel: Column | None = None) -> DataFrame:
    """(channel, interval, flow): flow summed over all nodes' files of an interval."""
    counters = read_flow_log(files, layout, keep=["file_path"])
    named = counters.select((F.col("channel") if channel is None else channel).alias("channel"),
                            file_interval(F.col("file_path")).alias("interval"), "flow")
    return named.filter(F.col("interval").isNotNull()).groupBy("channel", "interval").agg(
        F.coalesce(F.sum("flow"), F.lit(0).cast("long")).alias("flow"))


def channel_billing_flow(files: DataFrame, layout: Layout, dropped_share: int = 20) -> DataFrame:
    """Per channel: intervals, billed_flow, peak_flow and peak_interval.

    ``billed_flow`` is the highest interval flow left after dropping the
    highest 1 / ``dropped_share`` of all intervals, rounded down; with 20, the
    95th percentile. A channel has flow 0 in intervals without a line of it.
    Those are counted, not built: the flows above 0 come first, then all
    zeros, then negative ones. The windows hold one row for each interval of a
    channel, or for each interval; both grow with time, not with traffic.
    """
    slots = current_flow_files(files).select(file_interval(F.col("file_path")).alias("interval")).filter(
        F.col("interval").isNotNull()).distinct().select("interval", F.row_number().over(Window.orderBy("interval")).alias("slot"))
    flows = interval_flow(files, layout).join(slots, "interval")
    high, early = Window.partitionBy("channel").orderBy(F.desc("flow")), Window.partitionBy("channel").orderBy("slot")
    placed = flows.select(
        "*", slots.agg(F.count(F.lit(1))).scalar().alias("intervals"), F.row_number().over(high).alias("place"), (F.col("slot") == F.row_number().over(early)).alias("no_gap"),
        F.count(F.lit(1)).over(Window.partitionBy("channel")).alias("present"))
    absent = F.col("intervals") - F.col("present")
    after = F.when(F.col("flow") > 0, 0).when(F.col("flow") < 0, absent)  # absent intervals that come before this one
    wanted = F.floor(F.col("intervals") / dropped_share) + 1
    found = placed.groupBy("channel", "intervals", "present").agg(
        F.coalesce(F.max(F.when(F.col("place") + after == wanted, F.col("flow"))), F.lit(0).cast("long")).alias("billed_flow"),
        F.max("flow").alias("highest"), F.max_by("interval", F.struct("flow", -F.col("slot"))).alias("highest_interval"),
        (F.count_if("no_gap") + 1).alias("slot"))
    # A channel that is absent at times never peaks below 0; its first gap may be its first 0.
    first_gap = found.join(slots.withColumnRenamed("interval", "gap_interval"), "slot", "left")
    gap = (F.col("present") < F.col("intervals")) & (F.col("highest") <= 0)
    return first_gap.select(
        "channel", F.col("intervals").cast("long").alias("intervals"), "billed_flow",
        F.when(gap, F.lit(0).cast("long")).otherwise(F.col("highest")).alias("peak_flow"),
        F.when(gap & (F.col("highest") < 0), F.col("gap_interval")).when(gap, F.least("gap_interval", "highest_interval"))
        .otherwise(F.col("highest_interval")).alias("peak_interval"))
