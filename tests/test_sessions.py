"""Sessions cut at gaps over thirty minutes, across hour boundaries."""

import datetime as dt

from logweave.plans.layouts import Layout
from logweave.plans.web_jobs import client_sessions

WEB = Layout("web", "template", '$remote_addr [$time_local] "$http_host" $body_bytes_sent', None,
             ("$body_bytes_sent",))


def test_sessions_cross_bucket_boundaries(spark):
    # Made-up requests; "[not a time]" is a deliberately unreadable time.
    times = ["00:50:00", "01:10:00", "01:40:00", "02:10:01", "03:59:59", "04:00:01"]
    rows = [("w", i + 1, f'c1 [02/Mar/2026:{t} +0000] "h" {i + 1}') for i, t in enumerate(times)]
    rows.append(("w", 10, 'c2 [02/Mar/2026:05:30:00 +0100] "h" 100'))  # 04:30 UTC
    rows.append(("w", 11, 'c2 [not a time] "h" 5'))
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    got = sorted(tuple(r) for r in client_sessions(df, WEB).collect())
    d = lambda h, m, s: dt.datetime(2026, 3, 2, h, m, s)
    assert got == [
        ("c1", d(0, 50, 0), d(1, 40, 0), 3, 6),
        ("c1", d(2, 10, 1), d(2, 10, 1), 1, 4),
        ("c1", d(3, 59, 59), d(4, 0, 1), 2, 11),
        ("c2", d(4, 30, 0), d(4, 30, 0), 1, 100),
    ]
