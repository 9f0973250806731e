"""Jobs that need nothing but log files: a file, a folder or a glob for each kind of log, plain or gzip.

Paths in results are relative to the folder, or to a glob's part before its
first wildcard. Files follow the default layouts; '#Fields: ' lines in proxy
logs count where the job of the same name honours them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.plans import flow_jobs, proxy_jobs, web_jobs
from logweave.plans.layouts import DEFAULT_LAYOUTS, FLOW_COUNTERS, PROXY_ACCESS, WEB_ACCESS
from logweave.sources.text_files import folder_and_glob, scan_files, scan_lines


def log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Numbered lines of the access logs at ``path``."""
    return scan_lines(spark, *folder_and_glob(path)).withColumnRenamed("value", "line")


def counter_files(spark: SparkSession, path: str) -> DataFrame:
    """The traffic counter files at ``path``, each whole."""
    return scan_files(spark, *folder_and_glob(path), with_times=True)


def bytes_by_url(spark: SparkSession, proxy_logs: str) -> DataFrame:
    """Total reply bytes per requested URL: (url, bytes)."""
    return proxy_jobs.bytes_by_url(log_lines(spark, proxy_logs), DEFAULT_LAYOUTS[PROXY_ACCESS])


def client_bytes_join(spark: SparkSession, proxy_logs: str, web_logs: str) -> DataFrame:
    """Per client in both logs: (client, proxy_bytes, web_bytes)."""
    return web_jobs.client_bytes_join(log_lines(spark, proxy_logs), DEFAULT_LAYOUTS[PROXY_ACCESS],
                                      log_lines(spark, web_logs), DEFAULT_LAYOUTS[WEB_ACCESS])


def channel_traffic(spark: SparkSession, flow_logs: str) -> DataFrame:
    """Per file and channel: sums of flow, visit and both."""
    return flow_jobs.channel_traffic(counter_files(spark, flow_logs), DEFAULT_LAYOUTS[FLOW_COUNTERS])


def channel_traffic_dir(spark: SparkSession, flow_logs: str) -> DataFrame:
    """Per channel over all files: sums of flow, visit and both."""
    return flow_jobs.channel_traffic_dir(counter_files(spark, flow_logs), DEFAULT_LAYOUTS[FLOW_COUNTERS])
