"""Counter-file jobs on small made-up files."""

import datetime as dt

from logweave.plans.flow_jobs import channel_traffic, flow_visit_regression, latest_flow_files
from logweave.plans.layouts import Layout

FLOW = Layout("flow", "delimited", "$channel $flow $post_flow $visit", " ", ("$flow", "$post_flow", "$visit"))


def files(spark, rows):
    return spark.createDataFrame([(p, dt.datetime(2026, 3, 2, 0, m), c) for p, m, c in rows],
                                 "file_path string, modified_at timestamp, content string")


def test_regression_nulls_for_constant_or_single_points(spark):
    # "x" is a deliberately unreadable number; the last line lacks its visit.
    df = files(spark, [("f", 0, "a 10 0 5\na 20 0 5\nb 7 0 1\nc 1 0 1\nc 3 0 2\nc x 0 3\nd 5 0\n")])
    got = {r["channel"]: (r["n"], r["slope"], r["intercept"]) for r in flow_visit_regression(df, FLOW).collect()}
    assert got["a"] == (2, None, None)
    assert got["b"] == (1, None, None)
    assert got["c"][0] == 3 and abs(got["c"][1] + 0.5) < 1e-12 and abs(got["c"][2] - 7 / 3) < 1e-12
    assert "d" not in got


def test_counter_lines_dirty_tokens_and_versions(spark):
    df = files(spark, [
        ("f", 0, "# old\na 1 0 1\n"),
        ("f", 5, "# new\r\n\ta  2 0 3\r\nA 1 0 1\nb - 0 99999999999999999999\n\n"),
    ])
    got = sorted(tuple(r) for r in channel_traffic(df, FLOW).collect())
    # "a  2 0 3" has an empty token after "a": flow "" -> 0, post_flow "2", visit "0".
    assert got == [("f", "A", 1, 1, 2), ("f", "a", 0, 0, 0), ("f", "b", 0, 0, 0)]
    latest = latest_flow_files(df).collect()[0]
    assert (latest["versions"], latest["lines"]) == (2, 3)
