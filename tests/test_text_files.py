"""File scans: line numbers across many splits, gzip, whole files."""

import gzip
import os

import pytest

from logweave.sources.text_files import scan_files, scan_lines


def _write(root, rel, data: bytes, compress=False):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with (gzip.open(path, "wb") if compress else open(path, "wb")) as fh:
        fh.write(data)


def test_line_numbers_survive_many_splits(spark, tmp_path):
    root = str(tmp_path / "logs")
    lines_a = [f"line {i}\twith tab" + ("\r" if i % 7 == 0 else "") for i in range(1, 20001)]
    lines_b = ["", "x", "", "last"]
    _write(root, "a/big.log", ("\n".join(lines_a) + "\n").encode())
    _write(root, "b/small.log", ("\n".join(lines_b) + "\n").encode())
    _write(root, "c/zipped.log.gz", b"z1\nz2\r\n", compress=True)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = sorted(tuple(r) for r in scan_lines(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = sorted(
        [("a/big.log", i + 1, v) for i, v in enumerate(lines_a)]
        + [("b/small.log", i + 1, v) for i, v in enumerate(lines_b)]
        + [("c/zipped.log.gz", 1, "z1"), ("c/zipped.log.gz", 2, "z2\r")]
    )
    assert got == expected


def test_whole_files_keep_exact_content(spark, tmp_path):
    root = str(tmp_path / "flow")
    _write(root, "n1/f1.ngFlow", b"# c\r\na 1 2 3\r\n")
    _write(root, "n1/f2.ngFlow", b"b 4 5 6")
    got = sorted(tuple(r) for r in scan_files(spark, root).collect())
    assert got == [("n1/f1.ngFlow", "# c\r\na 1 2 3\r\n"), ("n1/f2.ngFlow", "b 4 5 6")]


def test_unnumbered_scan_reads_values_once(spark, tmp_path):
    root = str(tmp_path / "logs")
    _write(root, "a/x.log", b"one\ntwo\n")
    got = sorted(tuple(r) for r in scan_lines(spark, root, numbered=False).collect())
    assert got == [("a/x.log", "one"), ("a/x.log", "two")]


@pytest.mark.parametrize("compress", [False, True])
def test_names_of_a_single_file_a_folder_and_a_glob(spark, tmp_path, compress):
    name = "access-of-a-host-with-a-long-name + 100%.2026-03-02.log" + (".gz" if compress else "")
    _write(str(tmp_path), f"edge/{name}", b"one\ntwo\n", compress)
    for root, pattern, expected in ((f"{tmp_path}/edge/{name}", None, name), (f"{tmp_path}/edge", None, name), (str(tmp_path), "*/*", f"edge/{name}")):
        assert sorted(tuple(r) for r in scan_lines(spark, root, pattern).collect()) == [(expected, 1, "one"), (expected, 2, "two")]
        assert {r.file_path for r in scan_files(spark, root, pattern).collect()} == {expected}
