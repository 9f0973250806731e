"""Approximate and model-based jobs, checked against exact brute force."""

import os

import pytest
from pyspark.sql import functions as F

from logweave.plans import formats, queries
from logweave.plans.layouts import PROXY_ACCESS, WEB_ACCESS


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_clients_within_ten_percent(spark, tables):
    est = queries.approx_distinct_clients_by_url(spark, tables)
    lines = spark.read.parquet(f"{tables}/proxy_lines.parquet")
    exact = formats.read_proxy_log(lines, queries.layout(spark, tables, PROXY_ACCESS), ["url", "client"]) \
        .groupBy("url").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("client").alias("exact"))
    rows = est.join(exact, "url").collect()
    assert len(rows) == exact.count() == est.count()
    for r in rows:
        assert r["lines"] == r["n"]
        assert abs(r["clients_estimate"] - r["exact"]) <= 0.1 * r["exact"]


def test_heavy_urls_thresholds(spark, tables):
    got = {r["url"]: r["lines_estimate"] for r in queries.approx_heavy_urls(spark, tables).collect()}
    lines = spark.read.parquet(f"{tables}/proxy_lines.parquet")
    counts = formats.read_proxy_log(lines, queries.layout(spark, tables, PROXY_ACCESS), ["url"]) \
        .groupBy("url").count().collect()
    total = sum(r["count"] for r in counts)
    for r in counts:
        if r["count"] >= 0.006 * total:
            assert r["url"] in got
        if r["count"] < 0.004 * total:
            assert r["url"] not in got
        if r["url"] in got:
            assert abs(got[r["url"]] - r["count"]) <= 0.001 * total


def test_quantiles_rank_error(spark, tables):
    got = queries.approx_web_bytes_quantiles_by_host(spark, tables).collect()
    lines = spark.read.parquet(f"{tables}/web_lines.parquet")
    values = formats.read_web_log(lines, queries.layout(spark, tables, WEB_ACCESS), ["host", "bytes"]) \
        .groupBy("host").agg(F.sort_array(F.collect_list("bytes")).alias("v")).collect()
    by_host = {r["host"]: r["v"] for r in values}
    for r in got:
        v = by_host[r["host"]]
        n = len(v)
        assert r["requests"] == n
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_regression_matches_normal_equations(spark, tables):
    got = {r["channel"]: r for r in queries.flow_visit_regression(spark, tables).collect()}
    rows = queries.read_flow_log(spark, tables).filter("flow IS NOT NULL AND visit IS NOT NULL").collect()
    pts = {}
    for r in rows:
        pts.setdefault(r["channel"], []).append((r["visit"], r["flow"]))
    assert set(got) == set(pts)
    for ch, p in pts.items():
        n = len(p)
        sx = sum(x for x, _ in p); sy = sum(y for _, y in p)
        sxx = sum(x * x for x, _ in p); sxy = sum(x * y for x, y in p)
        den = n * sxx - sx * sx
        assert got[ch]["n"] == n
        if n < 2 or den == 0:
            assert got[ch]["slope"] is None
        else:
            slope = (n * sxy - sx * sy) / den
            assert got[ch]["slope"] == pytest.approx(slope, rel=1e-6)
            assert got[ch]["intercept"] == pytest.approx((sy - slope * sx) / n, rel=1e-6, abs=1e-6)


def test_flow_spikes_brute_force(spark, tables):
    got = {(r["channel"], r["file_path"]) for r in queries.flow_spikes(spark, tables).collect()}
    per_file = queries.channel_traffic(spark, tables).collect()
    flows = {}
    for r in per_file:
        flows.setdefault(r["channel"], []).append((r["file_path"], r["flow"]))
    expected = set()
    for ch, fs in flows.items():
        vals = [f for _, f in fs]
        mean = sum(vals) / len(vals)
        std = (sum((v - mean) ** 2 for v in vals) / len(vals)) ** 0.5
        expected |= {(ch, p) for p, f in fs if f > mean + 3 * std}
    assert got == expected


def test_click_depth_brute_force(spark, tables):
    got = {r["url"]: r["depth"] for r in queries.url_click_depth(spark, tables).collect()}
    lines = spark.read.parquet(f"{tables}/proxy_lines.parquet")
    reqs = formats.read_proxy_log(lines, queries.layout(spark, tables, PROXY_ACCESS), ["url", "referer"]).collect()
    links, depth = {}, {}
    for r in reqs:
        if r["referer"] == "-":
            depth[r["url"]] = 0
        else:
            links.setdefault(r["referer"], set()).add(r["url"])
    frontier, d = list(depth), 0
    while frontier:
        d += 1
        nxt = []
        for u in frontier:
            for v in links.get(u, ()):
                if v not in depth:
                    depth[v] = d
                    nxt.append(v)
        frontier = nxt
    assert got == depth


def test_clusters_cover_every_client_once(spark, tables):
    out = queries.client_traffic_clusters(spark, tables)
    profiles = out.select("client").distinct().count()
    assert out.count() == profiles
    assert out.filter(F.col("cluster").isNull()).count() == 0
