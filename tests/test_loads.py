"""Repeated loads, superseded files and odd file names. All lines and addresses are made up."""

import os

import pytest
from pyspark.sql import functions as F

from logweave.operators.headers import parse_with_headers
from logweave.plans.layouts import Layout
from logweave.plans.runs import run_channel_traffic_dir
from logweave.sources.text_files import scan_lines

FLOW = Layout("flow_counters", "delimited", "$channel $flow $post_flow $visit", " ", ("$flow", "$post_flow", "$visit"))


def files(spark, *rows):
    return spark.createDataFrame(rows, "file_path string, modified_at string, content string").withColumn(
        "modified_at", F.col("modified_at").cast("timestamp"))


def test_paths_with_spaces_and_percent_signs(spark, tmp_path):
    folder = tmp_path / "a b"
    folder.mkdir()
    (folder / "x%20+y.log").write_text("one\ntwo\n")
    assert sorted(tuple(r) for r in scan_lines(spark, str(tmp_path)).collect()) == [("a b/x%20+y.log", 1, "one"), ("a b/x%20+y.log", 2, "two")]


def test_counter_files_of_a_folder(spark, small_tables, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "n1.ngFlow").write_text("a.test 5 5 1\na.test 6 6 2\n")
    out = str(tmp_path / "out")
    run_channel_traffic_dir(spark, small_tables, out, logs={"flow": str(tmp_path / "in")})
    assert [r.flow for r in spark.read.parquet(os.path.join(out, "result")).collect()] == [11]


def test_header_that_repeats_a_measure(spark):
    rows = [("f", 1, "x - "), ("f", 2, "#Fields: $k $n $n"), ("f", 3, "y 4 -"), ("f", 4, "z - -")]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    found = parse_with_headers(lines, "$k $n", measures=["$n"], keep=["line_no"]).orderBy("line_no").collect()
    assert [tuple(r) for r in found] == [(1, "x", 0), (3, "y", 4), (4, "z", 0)]
