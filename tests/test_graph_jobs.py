"""Referer graphs and client clusters against plain Python."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from logweave import session
from logweave.plans import graph_jobs, queries
from logweave.plans.cluster_jobs import PROFILE
from logweave.plans.layouts import DEFAULT_LAYOUTS

PROXY = DEFAULT_LAYOUTS["proxy_access"]


def request(url, referer):
    """A made-up request that fits the proxy layout."""
    return f'10.0.0.1 - - [02/Mar/2026:00:00:00 +0000] "GET {url} HTTP/1.1" 200 5 "{referer}" "agent" 1 1 "-" "-" HIT - 1 - - 80 - Via:"-" - r x'


def log(spark, links):
    return spark.createDataFrame([("f", i, request(url, referer)) for i, (referer, url) in enumerate(links)], "file_path string, line_no long, line string")


def random_links(seed, pages=25):
    pick = random.Random(seed)
    links = [("-", f"p{i}") for i in pick.sample(range(pages), 4)]
    return links + [(f"p{pick.randrange(pages)}", f"p{pick.randrange(pages)}") for _ in range(40)] + links[:2] + [("x", "y"), ("y", "x"), ("z", "z")]


@pytest.mark.parametrize("seed", [1, 2])
def test_nearest_entry_pages(spark, seed):
    links = random_links(seed)
    found = {u: (u, 0) for r, u in links if r == "-"}
    for depth in range(1, 40):
        new = defaultdict(set)
        for referer, url in links:
            if referer in found and found[referer][1] == depth - 1 and url not in found:
                new[url].add(found[referer][0])
        found |= {url: (min(entries), depth) for url, entries in new.items()}
    expected = {(u, *found.get(u, (None, None))) for _, u in links}
    assert {tuple(r) for r in graph_jobs.nearest_entry_pages(log(spark, links), PROXY).collect()} == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_url_importance(spark, seed):
    """The defining equations, solved at once."""
    links = random_links(seed)
    edges = {(r, u) for r, u in links if r != "-"}
    pages = sorted({u for _, u in links} | {r for r, _ in edges})
    at, n = {p: i for i, p in enumerate(pages)}, len(pages)
    move = np.zeros((n, n))
    for page in pages:
        targets = [u for r, u in edges if r == page]
        for target in targets or pages:
            move[at[target], at[page]] += 1 / len(targets or pages)
    expected = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
    found = {r.url: r.importance for r in graph_jobs.url_importance(log(spark, links), PROXY).collect()}
    assert found.keys() == set(pages)
    assert all(math.isclose(found[p], expected[at[p]], rel_tol=1e-3) for p in pages)


def test_client_clusters_are_near_the_best_grouping(spark, small_tables):
    found = queries.client_clusters(spark, small_tables).collect()
    points = np.log1p(np.maximum([[r[c] for c in PROFILE] for r in found], 0).astype(float))
    groups = np.array([r.cluster for r in found])
    cost = sum(np.square(points[groups == k] - points[groups == k].mean(axis=0)).sum() for k in range(4))
    assert set(groups) == {0, 1, 2, 3}
    best = math.inf
    for seed in range(60):
        centres = points[np.random.default_rng(seed).choice(len(points), 4, replace=False)]
        for _ in range(60):
            near = np.square(points[:, None] - centres).sum(axis=2).argmin(axis=1)
            centres = np.array([points[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(4)])
        best = min(best, np.square(points - centres[near]).sum())
    assert cost <= 1.05 * best
    for a, b in itertools.pairwise(sorted(found, key=lambda r: [r[c] for c in PROFILE])):
        assert a.cluster == b.cluster or [a[c] for c in PROFILE] != [b[c] for c in PROFILE]


def test_links_from_pages_that_no_visitor_reaches_any_more_are_left_out(spark, monkeypatch):
    """A made-up chain of pages beside a cycle of two: most steps need the cycle alone."""
    sizes = []

    def written(df, name):
        found = session.written(df, name)
        if name == "followed-links":
            sizes.append(found.count())
        return found

    monkeypatch.setattr(graph_jobs, "written", written)
    graph_jobs.url_importance(log(spark, [*((f"p{i}", f"p{i + 1}") for i in range(12)), ("x", "y"), ("y", "x")]), PROXY)
    assert sizes[0] == 14 and sizes[-1] == 2


def test_traffic_clusters_parse_the_logs_once(spark, small_tables):
    found = queries.client_traffic_clusters(spark, small_tables)
    assert found.inputFiles() and all("client-profiles" in path for path in found.inputFiles())
