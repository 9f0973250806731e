"""The job runner writes every output of a job and never replaces output."""

import gzip
from urllib.parse import unquote

import pytest

from logweave.plans import queries
from logweave.plans.runs import LOG_JOBS, run
from logweave.sources.raw_lines import latest_versions


def test_bytes_by_url_outputs(spark, small_tables, tmp_path):
    out = str(tmp_path / "bytes_by_url")
    run(spark, "bytes_by_url", small_tables, out)
    result = spark.read.parquet(f"{out}/result")
    report = spark.read.text(f"{out}/report")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert result.count() == report.count() > 0
    assert quarantine.columns == ["file_path", "line_no", "line"]
    with pytest.raises(Exception):
        run(spark, "bytes_by_url", small_tables, out)


def test_one_log_file_per_source_in_line_order(spark, small_tables, tmp_path):
    out = str(tmp_path / "render")
    run(spark, "render_template", small_tables, out)
    expected = {}
    for row in sorted(queries.render_template(spark, small_tables).collect(), key=lambda r: (r.file_path, r.line_no)):
        expected.setdefault(row.file_path, []).append(row.text)
    written = {}
    for folder in (tmp_path / "render" / "logs").glob("source=*"):
        file, = folder.glob("part-*")
        written[unquote(folder.name.removeprefix("source="))] = file.read_text(newline="\n").split("\n")[:-1]
    assert written == expected


def write_files(rows, folder, compress=False):
    """Write (file_path, line_no, text) as the files that the collector read."""
    files = {}
    for path, _, text in sorted(set(rows)):
        files.setdefault(path, []).append(text)
    for path, lines in files.items():
        file = folder / (path + ".gz" if compress else path)
        file.parent.mkdir(parents=True, exist_ok=True)
        data = "".join(line + "\n" for line in lines).encode()
        file.write_bytes(gzip.compress(data) if compress else data)


def test_jobs_read_log_files(spark, small_tables, tmp_path):
    for kind in ("proxy", "web"):
        table = spark.read.parquet(f"{small_tables}/{kind}_lines.parquet")
        write_files([tuple(r) for r in table.select("file_path", "line_no", "line").collect()], tmp_path / kind, kind == "proxy")
    for path, content in latest_versions(spark.read.parquet(f"{small_tables}/flow_files.parquet")).select("file_path", "content").collect():
        (tmp_path / "flow" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "flow" / path).write_text(content, newline="")
    logs = {"proxy": f"{tmp_path}/proxy", "web": f"{tmp_path}/web", "flow": f"{tmp_path}/flow"}
    for job in LOG_JOBS:
        run(spark, job, None, f"{tmp_path}/out/{job}", logs)
        found = spark.read.parquet(f"{tmp_path}/out/{job}/result")
        expected = getattr(queries, job)(spark, small_tables)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str), job
    with pytest.raises(KeyError):
        run(spark, "render_template", None, f"{tmp_path}/out/other", logs)
    with pytest.raises(ValueError):
        run(spark, "client_bytes_join", None, f"{tmp_path}/out/half", {"web": logs["web"]})


def test_anonymised_copies_are_log_files(spark, small_tables, tmp_path, monkeypatch):
    monkeypatch.setenv("PSEUDONYM_SECRET", "made up for this test")
    run(spark, "anonymised_logs", small_tables, str(tmp_path / "out"))
    result = spark.read.parquet(str(tmp_path / "out" / "result"))
    for log in ("proxy", "web"):
        written = spark.read.text(str(tmp_path / "out" / "logs" / log))
        lines = spark.read.parquet(f"{small_tables}/{log}_lines.parquet").select("file_path", "line_no", "line").distinct().collect()
        data = [r for r in lines if r.line.strip("".join(map(chr, range(33)))) and not r.line.startswith("#")]
        assert written.select("source").distinct().count() == result.filter(f"log = '{log}'").select("file_path").distinct().count()
        assert written.count() == result.filter(f"log = '{log}'").count()
        kept = spark.read.parquet(str(tmp_path / "out" / "quarantine" / log)).count()
        assert kept + result.filter(f"log = '{log}' AND line NOT LIKE '#%'").count() == len(data)


def test_unknown_job(spark, small_tables, tmp_path):
    with pytest.raises(KeyError):
        run(spark, "no_such_job", small_tables, str(tmp_path / "x"))
