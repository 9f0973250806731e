"""Runnable jobs: each reads the collector's tables and writes its outputs.

The jobs of LOG_JOBS also read log files, plain or gzip: ``logs`` then names
a file, folder or glob for each kind of log (proxy, web, flow), and no tables
folder is needed.

A run writes under ``out_dir`` (new folders only; it refuses to replace
existing output): ``result/`` (Parquet), and where the job has
them, ``quarantine/`` (lines that do not fit, with file_path, line_no and
line), ``report/`` (text report lines), a second output, or ``logs/``
(text log lines, one folder per source file, in line order).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.sinks import render_join_report, render_report
from logweave.plans import flow_jobs, formats, proxy_jobs, queries, web_jobs
from logweave.plans.file_jobs import counter_files, log_lines
from logweave.plans.layouts import DEFAULT_LAYOUTS, FLOW_COUNTERS, PROXY_ACCESS, WEB_ACCESS, Layout
from logweave.sources.tables import read_table

#: For each kind of log that comes from files: a file, folder or glob.
Logs = Mapping[str, str] | None


def write_result(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def write_report(lines: DataFrame, path: str) -> None:
    lines.write.mode("errorifexists").text(path)


def write_log_files(df: DataFrame, path: str, text: str = "text") -> None:
    """Write log lines as text: a folder per source file with one file of its lines, in line_no order.

    One task writes each file, as a text file has one writer; it sorts the
    lines on disk where they exceed its memory.
    """
    ordered = df.repartition("file_path").sortWithinPartitions("file_path", "line_no")
    ordered.select(F.col("file_path").alias("source"), text).write.mode("errorifexists") \
        .partitionBy("source").text(path)


def _source(spark: SparkSession, tables_dir: str | None, logs: Logs, kind: str, table: str, layout: str) -> tuple[DataFrame, Layout]:
    """Lines (or counter files) of one kind and their layout: from log files if ``logs`` names any, else from the tables."""
    path = (logs or {}).get(kind)
    if path is None:
        if tables_dir is None:
            raise ValueError(f"name a tables folder, or {kind} log files")
        return read_table(spark, tables_dir, table), queries.layout(spark, tables_dir, layout)
    return (counter_files if kind == "flow" else log_lines)(spark, path), DEFAULT_LAYOUTS[layout]


def _proxy(spark: SparkSession, tables_dir: str | None, logs: Logs = None) -> tuple[DataFrame, Layout]:
    return _source(spark, tables_dir, logs, "proxy", "proxy_lines", PROXY_ACCESS)


def _web(spark: SparkSession, tables_dir: str | None, logs: Logs = None) -> tuple[DataFrame, Layout]:
    return _source(spark, tables_dir, logs, "web", "web_lines", WEB_ACCESS)


def _flow(spark: SparkSession, tables_dir: str | None, logs: Logs = None) -> tuple[DataFrame, Layout]:
    return _source(spark, tables_dir, logs, "flow", "flow_files", FLOW_COUNTERS)


def run_bytes_by_url(spark: SparkSession, tables_dir: str | None, out_dir: str, logs: Logs = None) -> None:
    lines, layout = _proxy(spark, tables_dir, logs)
    write_result(proxy_jobs.bytes_by_url(lines, layout), f"{out_dir}/result")
    write_result(formats.unfit_lines(lines, layout), f"{out_dir}/quarantine")
    write_report(render_report(spark.read.parquet(f"{out_dir}/result"), ["url"]), f"{out_dir}/report")


def run_bytes_by_url_with_headers(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    lines, layout = _proxy(spark, tables_dir)
    write_result(queries.bytes_by_url_with_headers(spark, tables_dir), f"{out_dir}/result")
    write_result(formats.unfit_lines_with_headers(lines, layout), f"{out_dir}/quarantine")


def run_channel_traffic(spark: SparkSession, tables_dir: str | None, out_dir: str, logs: Logs = None) -> None:
    write_result(flow_jobs.channel_traffic(*_flow(spark, tables_dir, logs)), f"{out_dir}/result")
    write_result(spark.read.parquet(f"{out_dir}/result").select("file_path", "channel", "flow"), f"{out_dir}/flow")
    write_report(render_report(spark.read.parquet(f"{out_dir}/result"), ["file_path", "channel"]), f"{out_dir}/report")


def run_channel_traffic_dir(spark: SparkSession, tables_dir: str | None, out_dir: str, logs: Logs = None) -> None:
    write_result(flow_jobs.channel_traffic_dir(*_flow(spark, tables_dir, logs)), f"{out_dir}/result")
    write_result(spark.read.parquet(f"{out_dir}/result").select("channel", "flow"), f"{out_dir}/flow")
    write_report(render_report(spark.read.parquet(f"{out_dir}/result"), ["channel"]), f"{out_dir}/report")


def run_client_bytes_join(spark: SparkSession, tables_dir: str | None, out_dir: str, logs: Logs = None) -> None:
    proxy_lines, proxy = _proxy(spark, tables_dir, logs)
    web_lines, web = _web(spark, tables_dir, logs)
    write_result(web_jobs.client_bytes_join(proxy_lines, proxy, web_lines, web), f"{out_dir}/result")
    write_result(formats.unfit_lines_with_headers(proxy_lines, proxy), f"{out_dir}/quarantine/proxy")
    write_result(formats.unfit_lines(web_lines, web), f"{out_dir}/quarantine/web")
    joined = spark.read.parquet(f"{out_dir}/result")
    write_report(render_join_report(joined, "client", "proxy_bytes", "web_bytes"), f"{out_dir}/report")


def run_match_template(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    lines, layout = _proxy(spark, tables_dir)
    write_result(queries.match_template(spark, tables_dir), f"{out_dir}/result")
    write_result(formats.unfit_lines(lines, layout), f"{out_dir}/quarantine")


def run_read_proxy_log(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    lines, layout = _proxy(spark, tables_dir)
    write_result(formats.read_proxy_log(lines, layout), f"{out_dir}/result")
    write_result(formats.unfit_lines(lines, layout), f"{out_dir}/quarantine")


def run_read_web_log(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    lines, layout = _web(spark, tables_dir)
    write_result(formats.read_web_log(lines, layout), f"{out_dir}/result")
    write_result(formats.unfit_lines(lines, layout), f"{out_dir}/quarantine")


def run_render_template(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_log_files(queries.render_template(spark, tables_dir), f"{out_dir}/logs")


def run_convert_proxy_to_web_log(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_log_files(queries.convert_proxy_to_web_log(spark, tables_dir), f"{out_dir}/logs")


def run_anonymised_logs(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Copies of both logs, masked with the secret in the environment variable PSEUDONYM_SECRET; other lines stay in quarantine."""
    write_result(queries.anonymised_logs(spark, tables_dir, os.environ["PSEUDONYM_SECRET"]), f"{out_dir}/result")
    copies = spark.read.parquet(f"{out_dir}/result")
    for log in ("proxy", "web"):
        write_log_files(copies.filter(F.col("log") == log), f"{out_dir}/logs/{log}", text="line")
    write_result(formats.unfit_lines_with_headers(*_proxy(spark, tables_dir)), f"{out_dir}/quarantine/proxy")
    write_result(formats.unfit_lines(*_web(spark, tables_dir)), f"{out_dir}/quarantine/web")


def run_report(query: Callable[[SparkSession, str], DataFrame]):
    def run(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
        write_report(query(spark, tables_dir), f"{out_dir}/report")
    return run


def run_ingest_proxy_log(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    from logweave.streaming.log_loads import load_proxy_lines

    load_proxy_lines(*_proxy(spark, tables_dir), f"{out_dir}/load")


def run_ingest_web_log(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    from logweave.plans import ingest_jobs

    ingest_jobs.ingest_web_log(*_web(spark, tables_dir), f"{out_dir}/table", f"{out_dir}/quarantine")


def run_ingest_flow_counters(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    from logweave.plans import ingest_jobs
    from logweave.sources.versioned import VersionedTable

    table = VersionedTable(spark, f"{out_dir}/table")
    ingest_jobs.ingest_flow_counters(*_flow(spark, tables_dir), table, (table.latest() or 0) + 1)


RUNS: dict[str, Callable[[SparkSession, str, str], None]] = {
    "bytes_by_url": run_bytes_by_url,
    "bytes_by_url_with_headers": run_bytes_by_url_with_headers,
    "channel_traffic": run_channel_traffic,
    "channel_traffic_dir": run_channel_traffic_dir,
    "client_bytes_join": run_client_bytes_join,
    "match_template": run_match_template,
    "read_proxy_log": run_read_proxy_log,
    "read_web_log": run_read_web_log,
    "render_template": run_render_template,
    "convert_proxy_to_web_log": run_convert_proxy_to_web_log,
    "anonymised_logs": run_anonymised_logs,
    "bytes_by_url_report": run_report(queries.bytes_by_url_report),
    "render_report": run_report(queries.render_report),
    "render_join_report": run_report(queries.render_join_report),
    "ingest_proxy_log": run_ingest_proxy_log,
    "ingest_web_log": run_ingest_web_log,
    "ingest_flow_counters": run_ingest_flow_counters,
}


#: Jobs that read log files too.
LOG_JOBS = ("bytes_by_url", "channel_traffic", "channel_traffic_dir", "client_bytes_join")


def run(spark: SparkSession, job: str, tables_dir: str | None, out_dir: str, logs: Logs = None) -> None:
    """Run ``job``: a name of RUNS, or any query of logweave.plans.queries (result only)."""
    if logs:
        if job not in LOG_JOBS:
            raise KeyError(f"{job!r} does not read log files; {', '.join(LOG_JOBS)} do")
        RUNS[job](spark, tables_dir, out_dir, logs)
        return
    if tables_dir is None:
        raise ValueError("name a tables folder or log files")
    if job in RUNS:
        RUNS[job](spark, tables_dir, out_dir)
        return
    query = getattr(queries, job, None)
    if query is None or job.startswith("_") or job in ("layout",):
        raise KeyError(f"unknown job {job!r}")
    write_result(query(spark, tables_dir), os.path.join(out_dir, "result"))
