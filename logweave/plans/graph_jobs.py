"""Referer graphs: click depth and entry-page attribution.

Each fitting request with a referer other than '-' is a link from the
referer text to the url; requests without a referer mark entry pages. A
breadth-first search runs as iterated joins of the frontier with the link
table: one Spark job per level, lineage cut with a reliable checkpoint in
the session's checkpoint folder, so long searches neither grow the plan
nor lose work when an executor goes away.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.plans.formats import read_proxy_log
from logweave.plans.layouts import Layout
from logweave.session import checkpoint_root, written


def referer_links(lines: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """(links(src, dst), entries(url)) from the proxy log, both distinct."""
    requests = read_proxy_log(lines, layout, ["url", "referer"]).select("url", "referer")
    links = requests.filter(F.col("referer") != "-").select(
        F.col("referer").alias("src"), F.col("url").alias("dst")).distinct()
    entries = requests.filter(F.col("referer") == "-").select("url").distinct()
    return links, entries


def _walk(links: DataFrame, entries: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Breadth-first levels from the entries: (url, depth, entry_page).

    entry_page is the smallest entry text among those reaching the url at
    its depth. Each level is checkpointed once on its own; the set reached
    so far is the union of the levels, so every node is written once.
    """
    spark = entries.sparkSession
    checkpoint_root(spark)
    links = links.checkpoint()
    frontier = entries.select("url", F.col("url").alias("entry_page")).checkpoint()
    levels = [frontier.select("url", F.lit(0).alias("depth"), "entry_page")]
    depth = 0
    while max_depth is None or depth < max_depth:
        reached = levels[0]
        for level in levels[1:]:
            reached = reached.unionByName(level)
        step = frontier.join(links, frontier.url == links.src).select(
            F.col("dst").alias("url"), "entry_page")
        step = step.groupBy("url").agg(F.min("entry_page").alias("entry_page"))
        step = step.join(reached.select("url"), "url", "left_anti").checkpoint()
        if step.isEmpty():
            break
        depth += 1
        levels.append(step.select("url", F.lit(depth).alias("depth"), "entry_page"))
        frontier = step
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def url_click_depth(lines: DataFrame, layout: Layout) -> DataFrame:
    """Per reachable url, the fewest referer links from any entry page: (url, depth)."""
    links, entries = referer_links(lines, layout)
    return _walk(links, entries).select("url", F.col("depth").cast("int"))


def referer_entry_pages(lines: DataFrame, layout: Layout) -> DataFrame:
    """Per reachable url, the entry page its visitors came through.

    The nearest entry page wins (fewest links); among equally near ones the
    smallest text. Output: (url, entry_page, depth); entry pages map to
    themselves at depth 0.
    """
    links, entries = referer_links(lines, layout)
    return _walk(links, entries).select("url", "entry_page", F.col("depth").cast("int"))


def nearest_entry_pages(lines: DataFrame, layout: Layout) -> DataFrame:
    """Every requested url with its nearest entry page: (url, entry_url, depth).

    Rules as in :func:`referer_entry_pages`; urls that no entry page leads to
    have neither.
    """
    urls = read_proxy_log(lines, layout, ["url"]).select("url").distinct()
    found = referer_entry_pages(lines, layout).withColumnRenamed("entry_page", "entry_url")
    return urls.join(found, "url", "left").select("url", "entry_url", "depth")


def url_importance(lines: DataFrame, layout: Layout, follow: float = 0.85, error: float = 5e-4) -> DataFrame:
    """Share of time that a visitor spends on each page: (url, importance).

    The visitor follows one of a page's links with probability ``follow``, else,
    or without links, goes to any page. Importance is then in proportion to y,
    where y = 1 + ``follow`` times the y that each linking page shares among its
    links; so pages without links need no step of their own. Each step adds what
    arrives over one more link. All later steps together add at most
    follow / (1 - follow) times the last one, and end once that is below
    ``error``, while no page's y is below 1.

    A page that one step doesn't reach is reached by no later one. Links from
    such pages are left out as soon as they are about half of the rest.
    """
    links, entries = referer_links(lines, layout)
    links = written(links, "links")
    pages = links.select(F.col("src").alias("url")).union(links.select("dst")).union(entries).distinct()
    steps = [written(pages.select("url", F.lit(1.0).alias("y")), "importance")]
    shares = written(links.join(links.groupBy("src").agg((follow / F.count(F.lit(1))).alias("share")), "src"), "followed-links")
    linking = steps[0].count()
    while True:
        last = steps[-1].withColumnRenamed("url", "src")
        steps.append(written(shares.join(last, "src").groupBy(F.col("dst").alias("url")).agg(F.sum(F.col("share") * F.col("y")).alias("y")), "importance"))
        reached, added = steps[-1].agg(F.count(F.lit(1)), F.sum("y")).first()
        if not added or added * follow / (1 - follow) < error:
            break
        if 2 * reached <= linking:
            shares = written(shares.join(steps[-1].select(F.col("url").alias("src")), "src", "left_semi"), "followed-links")
            linking = reached
    total = written(reduce(DataFrame.unionByName, steps).groupBy("url").agg(F.sum("y").alias("y")), "importance")
    return total.select("url", (F.col("y") / total.agg(F.sum("y")).scalar()).alias("importance"))
