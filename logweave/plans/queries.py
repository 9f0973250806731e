"""Every job as a function of (spark, tables_dir).

``tables_dir`` holds one Parquet dataset per table (proxy_lines, web_lines,
flow_files, client_hosts, channels, layouts). Each function reads what it
needs and returns the result DataFrame; nothing runs until an action,
except the small planning reads noted in the jobs (the layouts list,
distinct header templates, graph-search levels).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.plans import audit_jobs, billing_jobs, cluster_jobs, flow_jobs, graph_jobs, path_jobs, proxy_jobs, service_jobs, sharing_jobs, site_jobs, web_jobs
from logweave.plans.formats import read_flow_log as _read_flow_log
from logweave.plans.formats import read_proxy_log as _read_proxy_log
from logweave.plans.formats import read_web_log as _read_web_log
from logweave.plans.layouts import FLOW_COUNTERS, PROXY_ACCESS, WEB_ACCESS, Layout, load_layout
from logweave.plans.lookups import current_client_directory as _current_directory
from logweave.sources.tables import read_table


_LAYOUTS: dict[tuple[str, str], dict[str, Layout]] = {}


def layout(spark: SparkSession, tables_dir: str, name: str) -> Layout:
    """A layout from the tables' ``layouts`` list (read once per session and folder)."""
    key = (spark.sparkContext.applicationId, tables_dir, name)
    if key not in _LAYOUTS:
        _LAYOUTS[key] = load_layout(read_table(spark, tables_dir, "layouts"), name)
    return _LAYOUTS[key]


def _proxy(spark, d):
    return read_table(spark, d, "proxy_lines"), layout(spark, d, PROXY_ACCESS)


def _web(spark, d):
    return read_table(spark, d, "web_lines"), layout(spark, d, WEB_ACCESS)


def _flow(spark, d):
    return read_table(spark, d, "flow_files"), layout(spark, d, FLOW_COUNTERS)


# -- readers and line-level operators ----------------------------------------

def read_proxy_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_proxy_log(*_proxy(spark, tables_dir))


def read_web_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_web_log(*_web(spark, tables_dir))


def read_flow_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_flow_log(*_flow(spark, tables_dir))


def cast_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_jobs.cast_measures(*_proxy(spark, tables_dir))


def drop_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_jobs.drop_comments_job(read_table(spark, tables_dir, "proxy_lines"))


def match_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_jobs.match_template_job(*_proxy(spark, tables_dir))


def explode_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_jobs.explode_counter_lines(read_table(spark, tables_dir, "flow_files"))


def select_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_jobs.select_fields(*_proxy(spark, tables_dir))


def add_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_jobs.add_measures(*_flow(spark, tables_dir))


def accumulate_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_jobs.accumulate_measure(*_flow(spark, tables_dir))


def key_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_jobs.key_measure(*_web(spark, tables_dir))


def dimension_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_jobs.dimension_key(*_proxy(spark, tables_dir))


# -- aggregates ----------------------------------------------------------------

def bytes_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_jobs.bytes_by_url(*_proxy(spark, tables_dir))


def bytes_by_url_with_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_jobs.bytes_by_url_with_headers(*_proxy(spark, tables_dir))


def sum_by_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_jobs.sum_by_dimensions_job(*_proxy(spark, tables_dir))


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_jobs.bytes_by_host(*_web(spark, tables_dir))


def fold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_jobs.fold_rows(*_proxy(spark, tables_dir))


def grand_total_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_jobs.grand_total_bytes(*_proxy(spark, tables_dir))


def distinct_cache_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_jobs.distinct_cache_outcomes(*_proxy(spark, tables_dir))


def top_urls_by_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_jobs.top_urls_by_bytes(*_proxy(spark, tables_dir))


def heavy_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_jobs.heavy_clients(*_proxy(spark, tables_dir))


def cache_hit_bytes_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_jobs.cache_hit_bytes_by_host(*_proxy(spark, tables_dir))


def late_proxy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_jobs.late_proxy_lines(*_proxy(spark, tables_dir))


def approx_distinct_clients_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_jobs.approx_distinct_clients_by_url(*_proxy(spark, tables_dir))


def approx_heavy_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_jobs.approx_heavy_urls(*_proxy(spark, tables_dir))


def hourly_web_bytes_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_jobs.hourly_web_bytes_by_host(*_web(spark, tables_dir))


def approx_web_bytes_quantiles_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_jobs.approx_web_bytes_quantiles_by_host(*_web(spark, tables_dir))


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_jobs.client_sessions(*_web(spark, tables_dir))


def channel_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_jobs.channel_traffic(*_flow(spark, tables_dir))


def channel_traffic_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_jobs.channel_traffic_dir(*_flow(spark, tables_dir))


def latest_flow_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_jobs.latest_flow_files(read_table(spark, tables_dir, "flow_files"))


def flow_visit_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_jobs.flow_visit_regression(*_flow(spark, tables_dir))


def flow_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_jobs.flow_spikes(*_flow(spark, tables_dir))


# -- joins and lookups --------------------------------------------------------------

def client_bytes_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_jobs.client_bytes_join(*_proxy(spark, tables_dir), *_web(spark, tables_dir))


def join_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    host_bytes = web_jobs.bytes_by_host(*_web(spark, tables_dir))
    return flow_jobs.channel_flow_vs_web_bytes(*_flow(spark, tables_dir), host_bytes)


def enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_jobs.enrich_requests(*_web(spark, tables_dir),
                                    read_table(spark, tables_dir, "client_hosts"))


def current_client_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _current_directory(read_table(spark, tables_dir, "client_hosts"))


def channel_traffic_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_jobs.channel_traffic_enriched(*_flow(spark, tables_dir),
                                              read_table(spark, tables_dir, "channels"))


def client_bytes_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    from logweave.plans.site_jobs import client_bytes_by_site as job

    return job(*_proxy(spark, tables_dir), read_table(spark, tables_dir, "client_hosts"))


# -- output formats -----------------------------------------------------------------

def bytes_by_url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_jobs.bytes_by_url_report(*_proxy(spark, tables_dir))


def render_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proxy_jobs.render_proxy_lines(*_proxy(spark, tables_dir))


def render_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_jobs.channel_report(*_flow(spark, tables_dir))


def render_join_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_jobs.client_bytes_report(*_proxy(spark, tables_dir), *_web(spark, tables_dir))


def convert_proxy_to_web_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, proxy = _proxy(spark, tables_dir)
    return proxy_jobs.convert_proxy_to_web_log(lines, proxy, layout(spark, tables_dir, WEB_ACCESS))


# -- delivery audits ------------------------------------------------------------------

def redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_jobs.redelivered_lines({
        "proxy": read_table(spark, tables_dir, "proxy_lines"),
        "web": read_table(spark, tables_dir, "web_lines"),
    })


def bad_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_jobs.bad_line_report(*_proxy(spark, tables_dir))


def layout_changes_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_jobs.layout_changes_by_file(read_table(spark, tables_dir, "proxy_lines"))


# -- graphs and clusters --------------------------------------------------------------

def url_click_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_jobs.url_click_depth(*_proxy(spark, tables_dir))


def referer_entry_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_jobs.referer_entry_pages(*_proxy(spark, tables_dir))


def client_traffic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster_jobs.client_traffic_clusters(*_proxy(spark, tables_dir), *_web(spark, tables_dir))


def nearest_entry_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_jobs.nearest_entry_pages(*_proxy(spark, tables_dir))


def url_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_jobs.url_importance(*_proxy(spark, tables_dir))


def client_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster_jobs.client_clusters(*_proxy(spark, tables_dir), *_web(spark, tables_dir))


# -- service and billing -----------------------------------------------------------------

def channel_billing_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing_jobs.channel_billing_flow(*_flow(spark, tables_dir))


def web_service_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service_jobs.web_service_quality(*_web(spark, tables_dir))


def origin_offload_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service_jobs.origin_offload_by_host(*_proxy(spark, tables_dir), *_web(spark, tables_dir))


def peak_sessions_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service_jobs.peak_sessions_by_host(*_web(spark, tables_dir))


def error_rate_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service_jobs.error_rate_by_load(*_web(spark, tables_dir), *_flow(spark, tables_dir))


def traffic_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site_jobs.traffic_cube(*_proxy(spark, tables_dir), read_table(spark, tables_dir, "client_hosts"))


def unknown_line_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_jobs.unknown_line_layouts(*_proxy(spark, tables_dir), *_web(spark, tables_dir))


def frequent_click_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return path_jobs.frequent_click_paths(*_proxy(spark, tables_dir))


def anonymised_logs(spark: SparkSession, tables_dir: str, secret: str = "kestrel-7") -> DataFrame:
    """Name a ``secret`` of your own for logs that leave the house; the default one is public."""
    return sharing_jobs.anonymised_logs(*_proxy(spark, tables_dir), *_web(spark, tables_dir), secret)


# -- loads into typed tables ---------------------------------------------------------------
# Each call loads into a new folder under the session's checkpoint folder
# and returns the loaded table.
