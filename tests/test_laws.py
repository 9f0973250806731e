"""Laws that tie the jobs together, on the small and the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from logweave.plans import flow_jobs, proxy_jobs, queries
from logweave.plans.layouts import FLOW_COUNTERS, PROXY_ACCESS
from logweave.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_totals_do_not_depend_on_partitioning(spark, tables):
    lines = read_table(spark, tables, "proxy_lines")
    layout = queries.layout(spark, tables, PROXY_ACCESS)
    base = _sorted(proxy_jobs.bytes_by_url(lines, layout))
    for n in (1, 3, 17):
        shuffled = lines.repartition(n).orderBy(F.rand(n))
        assert _sorted(proxy_jobs.bytes_by_url(shuffled, layout)) == base


def test_directory_totals_are_file_totals_summed(spark, tables):
    files = read_table(spark, tables, "flow_files")
    layout = queries.layout(spark, tables, FLOW_COUNTERS)
    per_file = flow_jobs.channel_traffic(files, layout).groupBy("channel").agg(
        *[F.sum(c).alias(c) for c in ("flow", "visit", "new_flow")])
    assert _sorted(per_file) == _sorted(flow_jobs.channel_traffic_dir(files, layout))


def test_fitting_lines_agree_across_jobs(spark, tables):
    fitting = queries.match_template(spark, tables).filter("fits").count()
    assert fitting == queries.grand_total_bytes(spark, tables).first()["lines"]
    assert fitting == queries.read_proxy_log(spark, tables).count()


def test_render_reproduces_plain_lines(spark, tables):
    rendered = queries.render_template(spark, tables)
    casts = queries.cast_measures(spark, tables)
    raw = read_table(spark, tables, "proxy_lines").select(
        "file_path", "line_no", F.btrim("line", F.lit("".join(chr(c) for c in range(33)))).alias("trimmed")
    ).distinct()
    joined = rendered.join(casts, ["file_path", "line_no"]).join(raw, ["file_path", "line_no"])
    plain = joined.filter(F.col("bytes_text") == F.col("bytes").cast("string"))
    assert plain.count() > 0
    assert plain.filter(F.col("text") != F.col("trimmed")).count() == 0
