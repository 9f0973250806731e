"""Delimited parsing, derived measures, aggregates, joins and sinks."""

import pytest
from pyspark.sql import functions as F

from logweave.operators.aggregates import dimension_key, fold_rows, sum_by_dimensions, sum_by_key
from logweave.operators.joins import current_records, enrich, join_totals
from logweave.operators.parse import parse_delimited, parse_template
from logweave.operators.sinks import render_join_report, render_report, render_template
from logweave.operators.transforms import accumulate_measure, add_measures, key_measure, select_fields
from logweave.sources.raw_lines import explode_lines, latest_versions


# Lines, hosts and addresses below are made up for the tests.
def lines(spark, *values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_no long, line string")


def test_delimited_lines_sum_by_their_text_fields(spark):
    df = parse_delimited(lines(spark, "north;6;1", "south;9;0", "north;30;5"), "$site;$sent;$hits", sep=";",
                         measures=["$sent", "$hits"], keep=[])
    assert sorted(tuple(r) for r in sum_by_dimensions(df).collect()) == [("north", 36, 6), ("south", 9, 0)]


def test_delimited_doubled_and_extra_separators(spark):
    df = parse_delimited(lines(spark, "a  1", "a 1 2 3"), "$k $n $m", measures=["$n", "$m"],
                         keep=["line_no"]).orderBy("line_no")
    assert [tuple(r)[1:] for r in df.collect()] == [("a", 0, 1), ("a", 1, 2)]


def test_delimited_trailing_empty_tokens_are_absent(spark):
    df = parse_delimited(lines(spark, "a,1,"), "$k,$n,$m", measures=["$n", "$m"], sep=",", keep=[])
    assert [tuple(r) for r in df.collect()] == [("a", 1, None)]
    assert [tuple(r) for r in sum_by_dimensions(df).collect()] == [("a", 1, 0)]


def test_fold_sums_measures_and_keeps_the_first_text(spark):
    df = parse_template(lines(spark, '[disk1] read=5 by "job 7"', '[disk2] read=8 by "job 9"'), '[$disk] read=$read by "$job"',
                        measures=["$read"], keep=["line_no"])
    out = fold_rows(df, keys=[], order=["line_no"], measures=["$read"], dims=["$disk", "$job"]).collect()
    assert [tuple(r) for r in out] == [(13, "disk1", "job 7")]


def test_add_measures_absent_operands(spark):
    df = spark.createDataFrame([(1, 2), (1, None), (None, 2), (None, None)], "a long, b long")
    out = add_measures(df, "a", "b", out="c").collect()
    assert [r["c"] for r in out] == [3, 1, 2, None]
    acc = accumulate_measure(df, "a", "b").collect()
    assert [(r["a"], r["b"]) for r in acc] == [(3, 2), (1, None), (2, 2), (None, None)]


def test_add_measures_rejects_dimensions(spark):
    df = spark.createDataFrame([("x", 1)], "a string, b long")
    with pytest.raises(TypeError):
        add_measures(df, "a", "b", out="c")


def test_key_measure_text_measure_is_zero(spark):
    df = spark.createDataFrame([("k", "12")], "a string, b string")
    assert [tuple(r) for r in key_measure(df, "a", "b").collect()] == [("k", 0)]


def test_select_fields_unknown_column_is_an_error(spark):
    df = spark.createDataFrame([("k", 1)], "a string, b long")
    with pytest.raises(Exception):
        select_fields(df, ["a", "nope"]).collect()


def test_groups_are_real_columns_not_joined_keys(spark):
    df = spark.createDataFrame([("a||b", "c", 1), ("a", "b||c", 1)], "x string, y string, n long")
    assert sum_by_dimensions(df).count() == 2
    keys = {r["dim_key"] for r in dimension_key(df, ["x", "y"]).collect()}
    assert keys == {"a||b||c||"}  # display keys may collide; groups do not


def test_grand_total_and_distinct(spark):
    df = spark.createDataFrame([(1,), (2,)], "n long")
    assert [tuple(r) for r in sum_by_dimensions(df).collect()] == [(3,)]
    assert sum_by_dimensions(df.filter("n > 5")).count() == 0
    dims = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    assert sorted(r["k"] for r in sum_by_dimensions(dims).collect()) == ["a", "b"]


def test_sum_by_key_ignores_other_columns(spark):
    df = spark.createDataFrame([("h", "x", 1), ("h", "y", 2)], "host string, other string, n long")
    assert [tuple(r) for r in sum_by_key(df, "host", "n").collect()] == [("h", 3)]


def test_enrich_joins_on_values(spark):
    df = spark.createDataFrame([("a", "old"), ("b", "old")], "k string, v string")
    lookup = spark.createDataFrame([("a", "X")], "k string, v string")
    out = enrich(df, lookup, ["k"], ["v"]).orderBy("k").collect()
    assert [tuple(r) for r in out] == [("a", "X"), ("b", "old")]


def test_current_records_prefers_latest_then_largest_id(spark):
    df = spark.createDataFrame(
        [("a", 1, None, "x"), ("a", 2, "2025-01-01", None), ("b", 3, None, "p"), ("b", 4, None, "q"),
         ("c", 5, "2025-01-02", "s"), ("c", 6, "2025-01-01", "t")],
        "k string, id long, ts string, v string").withColumn("ts", F.col("ts").cast("timestamp"))
    out = current_records(df, "k", [F.col("ts").isNotNull(), F.col("ts"), F.col("id")], ["id", "v"])
    assert sorted(tuple(r) for r in out.collect()) == [("a", 2, None), ("b", 4, "q"), ("c", 5, "s")]


def test_join_totals_drops_one_sided_keys(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2)], "k string, l long")
    right = spark.createDataFrame([("b", 20), ("c", 30)], "k string, r long")
    assert [tuple(r) for r in join_totals(left, right, "k").collect()] == [("b", 2, 20)]


def test_render_null_values(spark):
    df = spark.createDataFrame([(None, None)], "`$k` string, `$n` long")
    assert render_template(df, "$k $n", measures=["$n"]).collect()[0]["text"] == "- 0"


def test_report_formats(spark):
    df = spark.createDataFrame([("a.test", 134, 21, 155)], "channel string, flow long, visit long, new_flow long")
    assert render_report(df, ["channel"]).collect()[0]["line"] == "a.test||=> a.test 134 21 155 "
    j = spark.createDataFrame([("10.0.0.46", 1231, 900)], "client string, p long, w long")
    assert render_join_report(j, "client", "p", "w").collect()[0]["line"] == "10.0.0.46 (1231,900) 900"


def test_explode_lines_keeps_interior_blanks_and_carriage_returns(spark):
    files = spark.createDataFrame([("f", "a\r\n\nb\n\n"), ("g", ""), ("h", "x")], "file_path string, content string")
    out = sorted(tuple(r) for r in explode_lines(files).collect())
    assert out == [("f", 1, "a\r"), ("f", 2, ""), ("f", 3, "b"), ("h", 1, "x")]


def test_latest_versions_picks_newest(spark):
    files = spark.createDataFrame(
        [("f", "2026-03-02 00:00:00", "old"), ("f", "2026-03-03 00:00:00", "new"),
         ("f", "2026-03-03 00:00:00", "new")], "file_path string, modified_at string, content string"
    ).withColumn("modified_at", F.col("modified_at").cast("timestamp"))
    out = latest_versions(files, count_versions=True).collect()
    assert (out[0]["content"], out[0]["versions"]) == ("new", 2)
