"""Layouts switched by '#Fields: ' header lines."""

from logweave.operators.headers import parse_with_headers


def _lines(spark, files):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_each_file_starts_from_the_default(spark):
    df = _lines(spark, {"f1": ["a 1", "#Fields: $n $k", "2 b"], "f2": ["c 3"]})
    out = parse_with_headers(df, "$k $n", measures=["$n"], keep=["file_path", "line_no"])
    assert sorted(tuple(r) for r in out.collect()) == [("f1", 1, "a", 1), ("f1", 3, "b", 2), ("f2", 1, "c", 3)]


def test_crlf_headers_and_blank_lines(spark):
    df = _lines(spark, {"f1": ["a 1\r", "", "#Fields: $n $k\r", "2 b\r", "   "], "f2": ["c 3\r"]})
    out = parse_with_headers(df, "$k $n", measures=["$n"], keep=["file_path", "line_no"])
    assert sorted(tuple(r)[2:] for r in out.collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_header_order_not_arrival_order(spark):
    # Rows arrive out of file order; the header still governs line 3 only.
    rows = [("f", 3, "2 b"), ("f", 1, "a 1"), ("f", 2, "#Fields: $n $k")]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    out = parse_with_headers(df, "$k $n", measures=["$n"], keep=["line_no"], template_col="template")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "$k $n", "a", 1), (3, "$n $k", "b", 2)]


def test_lines_under_a_header_that_fit_nothing(spark):
    df = _lines(spark, {"f": ["a 1", "#Fields: [$k] $n", "b 2", "#Fields: $k $n", "c 3"]})
    out = parse_with_headers(df, "$k $n", measures=["$n"], keep=["line_no"], on_error="keep")
    got = sorted((r["line_no"], r["fits"]) for r in out.collect())
    assert got == [(1, True), (3, False), (5, True)]


def test_field_missing_from_layout_in_force_is_null(spark):
    df = _lines(spark, {"f": ["a 1 x", "#Fields: $n $k", "2 b"]})
    out = parse_with_headers(df, "$k $n $extra", measures=["$n"], keep=["line_no"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", 1, "x"), (3, "b", 2, None)]


def test_any_number_of_layouts(spark):
    # Made-up layouts: each of 300 headers names a field of its own mark.
    files = {f"f{i}": [f"a{i} 1", f"#Fields: $k <{i}> $n", f"b{i} <{i}> 2", f"c{i} 3"] for i in range(300)}
    out = parse_with_headers(_lines(spark, files), "$k $n", measures=["$n"], keep=["file_path", "line_no"])
    assert sorted(tuple(r) for r in out.collect()) == sorted(
        row for i in range(300) for row in [(f"f{i}", 1, f"a{i}", 1), (f"f{i}", 3, f"b{i}", 2)])


def test_repeated_measures_under_one_layout_only(spark):
    df = _lines(spark, {"f": ["a 1", "#Fields: $n $k $n", "5 b -", "- c 7", "- d -", "#Fields: %", "e 1"]})
    out = parse_with_headers(df, "$k $n", measures=["$n"], keep=["line_no"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", 1), (3, "b", 5), (4, "c", 7), (5, "d", 0)]


def test_lines_are_not_shuffled_for_their_layout(spark, tmp_path):
    # More lines than a broadcast may hold, read by several tasks; made-up text.
    lines = spark.range(40_000).selectExpr(
        "concat('f', id % 7) AS file_path", "id AS line_no",
        "if(id % 5000 = 0, '#Fields: $n $k', concat(id, ' ', repeat(sha2(string(id), 256), 8))) AS line")
    lines.repartition(4).write.parquet(str(tmp_path / "lines"))
    out = parse_with_headers(spark.read.parquet(str(tmp_path / "lines")), "$k $n", measures=["$n"])
    out.write.format("noop").mode("overwrite").save()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan


def test_one_pass_over_all_fields_gives_the_same_rows(spark):
    """Made-up lines, also with a field that comes twice, an unfitting line and a switched layout."""
    df = _lines(spark, {"f": ["a 1 x 2", "b", "c 3 y z", "#Fields: $n $k", "4 d"], "g": ["e 5  6", "h\x01 7 i 8"]})
    read = [parse_with_headers(df, "$k $n $extra $n", measures=["$n"], on_error="keep", template_col="template", all_fields=one_pass) for one_pass in (False, True)]
    rows = [sorted(map(tuple, found.collect()), key=lambda r: r[:2]) for found in read]
    assert rows[0] == rows[1] and len(rows[0]) == 6
