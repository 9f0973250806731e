"""Service, billing and audit jobs against plain Python over the same tables, odd ones included."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from logweave.functions.template import Template
from logweave.plans import queries
from logweave.plans.layouts import DEFAULT_LAYOUTS, PROXY_NAMES, WEB_NAMES

TRIM = "".join(map(chr, range(33)))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def fields(text, template):
    """Each field up to the first later occurrence of the literal after it; None if one is missing."""
    if not text.startswith(template.prefix):
        return None
    at, found = len(template.prefix), {}
    for i, (field, literal) in enumerate(zip(template.fields, template.literals, strict=True)):
        end = len(text) if i == len(template.fields) - 1 else text.find(literal, at)
        if end < 0:
            return None
        found[field] = text[at:end]
        at = end + len(literal)
    return found


def number(text):
    value = int(text) if text and re.fullmatch(r"[+-]?[0-9]+", text) else 0
    return value if -2**63 <= value < 2**63 else 0


def log_time(text):
    try:
        return int(datetime.strptime(text, "%d/%b/%Y:%H:%M:%S %z").timestamp()) if re.fullmatch(r"\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}", text) else None
    except ValueError:
        return None


def day(seconds):
    return None if seconds is None else datetime.fromtimestamp(seconds, timezone.utc).date()


def plain(host):
    return re.sub(r":[0-9]+\Z", "", host).lower()


def url_host(url):
    return plain((url.split("://", 1)[1] if "://" in url else url).split("/", 1)[0])


def parsed(spark, tables, kind, headers=False):
    """(file_path, line, named fields or None) of every data line."""
    names, layout = (PROXY_NAMES, "proxy_access") if kind == "proxy" else (WEB_NAMES, "web_access")
    rows = {(r.file_path, r.line_no): r.line for r in spark.read.parquet(f"{tables}/{kind}_lines.parquet").collect()}
    current, file = None, None
    for (path, _), line in sorted(rows.items()):
        if path != file:
            file, current = path, Template.parse(DEFAULT_LAYOUTS[layout].template)
        if headers and line.startswith("#Fields: "):
            current = Template.parse(line[9:].strip(TRIM))
        if not line.startswith("#") and (text := line.strip(TRIM)):
            found = fields(text, current)
            yield path, text, found and {names[k]: v for k, v in found.items()}


def fitting(spark, tables, kind):
    return [f for _, _, f in parsed(spark, tables, kind) if f]


def rows(df):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()}


def interval_flows(spark, tables, lower=False):
    """Flow by channel and interval, and all intervals."""
    newest = {}
    for r in spark.read.parquet(f"{tables}/flow_files.parquet").collect():
        newest[r.file_path] = max(newest.get(r.file_path, (r.modified_at, r.content)), (r.modified_at, r.content))
    flows, intervals = defaultdict(Counter), set()
    for path, (_, content) in newest.items():
        name = re.fullmatch(r"(\d\d[A-Z][a-z]{2}\d{10})\.ngFlow", path.rsplit("/", 1)[-1])
        if not name:
            continue
        at = int(datetime.strptime(name[1] + "+0000", "%d%b%Y%H%M%S%z").timestamp())
        intervals.add(at)
        for line in content.split("\n"):
            if not line.startswith("#") and (text := line.strip(TRIM)):
                channel, flow, *_ = [*text.split(" "), None]
                flows[channel.lower() if lower else channel][at] += number(flow)
    return flows, sorted(intervals)


def test_channel_billing_flow(spark, tables):
    flows, intervals = interval_flows(spark, tables)
    expected = set()
    for channel, known in flows.items():
        values = [known.get(at, 0) for at in intervals]
        expected.add((channel, len(values), sorted(values, reverse=True)[len(values) // 20], max(values), intervals[values.index(max(values))]))
    found = queries.channel_billing_flow(spark, tables)
    assert {(*r[:4], int(r[4].timestamp())) for r in rows(found)} == expected


def test_billing_with_absent_intervals_and_negative_flow(spark):
    """60 made-up intervals, so that 3 are dropped: b is always negative, c where it is not absent."""
    from pyspark.sql import functions as F

    from logweave.plans.billing_jobs import channel_billing_flow

    files = []
    for i in range(60):
        lines = [f"a {i} 0 0", f"b {-i - 1} 0 0"] + [f"c {-i - 5} 0 0"] * (i not in (7, 9)) + ["d 5 0 0", "d 6 0 0"] * (i in (3, 4, 5)) + ["e 0 0 0"] * (i == 30)
        files.append((f"n/02Mar202600{i:02d}00.ngFlow", "\n".join(lines)))
    table = spark.createDataFrame(files, "file_path string, content string").withColumn("modified_at", F.timestamp_seconds(F.lit(0)))
    found = {r.channel: (r.intervals, r.billed_flow, r.peak_flow, r.peak_interval.minute) for r in channel_billing_flow(table, DEFAULT_LAYOUTS["flow_counters"]).collect()}
    assert found == {"a": (60, 56, 59, 59), "b": (60, -4, -1, 0), "c": (60, -6, 0, 7), "d": (60, 0, 11, 3), "e": (60, 0, 0, 0)}


def test_web_service_quality(spark, tables):
    groups = defaultdict(list)
    for f in fitting(spark, tables, "web"):
        groups[f["host"], day(log_time(f["time_local"]))].append(f)
    expected = set()
    for key, requests in groups.items():
        times = sorted(float(f["request_time"]) for f in requests if re.fullmatch(r"[0-9]+(\.[0-9]+)?", f["request_time"]))
        reached = next((t for i, t in enumerate(times, 1) if 100 * i >= 95 * len(times)), None)
        expected.add((*key, len(requests), sum(bool(re.fullmatch("5[0-9]{2}", f["status"])) for f in requests), reached))
    assert rows(queries.web_service_quality(spark, tables)) == expected


def test_origin_offload_by_host(spark, tables):
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for side, kind, host in ((0, "proxy", lambda f: url_host(f["url"])), (2, "web", lambda f: plain(f["host"]))):
        for f in fitting(spark, tables, kind):
            if (at := log_time(f["time_local"])) is not None:
                total = sums[host(f), day(at)]
                total[side] += 1
                total[side + 1] += number(f["bytes"])
    expected = {(*key, *t, round(1 - t[3] / t[1], 9) if t[1] > 0 else None) for key, t in sums.items()}
    assert rows(queries.origin_offload_by_host(spark, tables)) == expected


def test_peak_sessions_by_host(spark, tables):
    visits = defaultdict(set)
    for f in fitting(spark, tables, "web"):
        if (at := log_time(f["time_local"])) is not None:
            visits[plain(f["host"]), f["client"]].add(at)
    sessions = defaultdict(list)
    for (host, _), times in visits.items():
        start = last = None
        for at in sorted(times):
            if last is None or at - last > 1800:
                if last is not None:
                    sessions[host].append((start, last + 1800))
                start = at
            last = at
        sessions[host].append((start, last + 1800))
    expected = set()
    for host, spans in sessions.items():
        most, at = max((sum(a <= t <= b for a, b in spans), -t) for t, _ in spans)
        expected.add((host, len(spans), most, -at))
    assert {(*r[:3], int(r[3].timestamp())) for r in rows(queries.peak_sessions_by_host(spark, tables))} == expected


def test_error_rate_by_load(spark, tables):
    flows, _ = interval_flows(spark, tables, lower=True)
    counts = defaultdict(lambda: [0, 0])
    for f in fitting(spark, tables, "web"):
        if (at := log_time(f["time_local"])) is None:
            continue
        known = flows.get(plain(f["host"]), {})
        latest = max((i for i in known if i <= at), default=None)
        quarter = None if latest is None else -(-4 * sum(v <= known[latest] for v in known.values()) // len(known))
        counts[plain(f["host"]), quarter][0] += 1
        counts[plain(f["host"]), quarter][1] += bool(re.fullmatch("5[0-9]{2}", f["status"]))
    assert rows(queries.error_rate_by_load(spark, tables)) == {(*key, n, bad, round(bad / n, 9)) for key, (n, bad) in counts.items()}


def test_traffic_cube(spark, tables):
    directory = {r.address: (r.site, r.segment) for r in queries.current_client_directory(spark, tables).collect()}
    groups = defaultdict(lambda: [0, 0, set()])
    for _, _, f in parsed(spark, tables, "proxy", headers=True):
        if not f:
            continue
        at = log_time(f["time_local"]) if "time_local" in f else None
        values = (*directory.get(f.get("client"), (None, None)), url_host(f["url"]) if "url" in f else None, day(at))
        for totalled in range(16):
            group = groups[(*(None if totalled & bit else v for v, bit in zip(values, (8, 4, 2, 1), strict=True)), totalled)]
            group[0] += 1
            group[1] += number(f.get("bytes"))
            group[2] |= {f["client"]} if "client" in f else set()
    assert rows(queries.traffic_cube(spark, tables)) == {(*key, n, size, len(clients)) for key, (n, size, clients) in groups.items()}


def test_unknown_line_layouts(spark, tables):
    groups = defaultdict(list)
    for kind in ("proxy", "web"):
        for path, text, found in parsed(spark, tables, kind, headers=kind == "proxy"):
            if found is None:
                tokens, n = [], 0
                for token in text.split(" "):
                    n += bool(re.search("[0-9%$]", token))
                    tokens.append(f"$f{n}" if re.search("[0-9%$]", token) else token)
                groups[kind, " ".join(tokens)].append((path, text))
    expected = {(*key, len(found), len({p for p, _ in found}), min(t for _, t in found)) for key, found in groups.items()}
    assert rows(queries.unknown_line_layouts(spark, tables)) == expected


def test_frequent_click_paths(spark, tables):
    requests = defaultdict(list)
    seen = {(r.file_path, r.line_no): r.line for r in spark.read.parquet(f"{tables}/proxy_lines.parquet").collect()}
    template = Template.parse(DEFAULT_LAYOUTS["proxy_access"].template)
    for key, line in seen.items():
        found = None if line.startswith("#") else fields(line.strip(TRIM), template)
        if found and (at := log_time(found["%tl"])) is not None:
            requests[found["%>a"]].append((at, *key, url_host(found["%ru"])))
    sessions = []
    for visits in requests.values():
        last = None
        for at, _, _, host in sorted(visits):
            if last is None or at - last > 1800:
                sessions.append([])
            if sessions[-1][-1:] != [host]:
                sessions[-1].append(host)
            last = at
    paths = Counter()
    for hosts in sessions:
        paths.update({tuple(hosts[i:j]) for i in range(len(hosts)) for j in range(i + 2, min(len(hosts), i + 40) + 1)})
    expected = {p: n for p, n in paths.items() if n >= 2 and n * 5000 >= len(sessions)}
    assert max(map(len, expected), default=0) < 40
    found = queries.frequent_click_paths(spark, tables).collect()
    assert {tuple(r.path): r.sessions for r in found} == expected and len(found) == len(expected)
    assert all(r.share == pytest.approx(r.sessions / len(sessions)) for r in found)


def masked(text, template, secret):
    """The line with pseudonyms, written piece by piece."""
    at, out = len(template.prefix), template.prefix
    for i, (field, literal) in enumerate(zip(template.fields, template.literals, strict=True)):
        end = len(text) if i == len(template.fields) - 1 else text.find(literal, at)
        value = text[at:end]
        if field in ("%>a", "%ui", "%un", "$remote_addr", "$remote_user") and value not in ("", "-"):
            value = hashlib.sha256((secret + value).encode()).hexdigest()[:16]
        out, at = out + value + (literal if end < len(text) else ""), end + len(literal)
    return out


def test_anonymised_logs(spark, tables):
    expected = {}
    for log, layout in (("proxy", "proxy_access"), ("web", "web_access")):
        lines = {(r.file_path, r.line_no): r.line for r in spark.read.parquet(f"{tables}/{log}_lines.parquet").collect()}
        file = None
        for key, line in sorted(lines.items()):
            if key[0] != file:
                file, current = key[0], Template.parse(DEFAULT_LAYOUTS[layout].template)
            text = line.strip(TRIM)
            if log == "proxy" and line.startswith("#Fields: "):
                current = Template.parse(line[9:].strip(TRIM))
                expected[log, *key] = text
            elif text and not line.startswith("#") and fields(text, current):
                expected[log, *key] = masked(text, current, "kestrel-7")
    found = queries.anonymised_logs(spark, tables).collect()
    assert {tuple(r)[:3]: r.line for r in found} == expected and len(found) == len(expected)
