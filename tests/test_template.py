"""Template language and first-occurrence matching."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.functions.template import Template
from logweave.operators.parse import match_template, parse_template


def test_parse_splits_literals_and_fields():
    tpl = Template.parse('%>a [%tl] "%{User-Agent}>h" $remote_addr')
    assert tpl.prefix == ""
    assert tpl.fields == ("%>a", "%tl", "%{User-Agent}>h", "$remote_addr")
    assert tpl.literals == (" [", '] "', '" ', "")


def test_digits_are_name_characters():
    assert Template.parse("$h1 $h2").fields == ("$h1", "$h2")


@pytest.mark.parametrize("text", ["$a %", "%{x", "plain text", "100% $a", ""])
def test_malformed_templates_raise(text):
    with pytest.raises(ValueError):
        Template.parse(text)


# Lines and templates below are made up for the tests.
def rows(spark, *lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no long, line string")


def test_last_field_takes_rest(spark):
    out = parse_template(rows(spark, "x y z"), "$a $b", keep=[]).collect()
    assert [tuple(r) for r in out] == [("x", "y z")]


def test_closing_literal_must_end_line_and_is_stripped(spark):
    out = parse_template(rows(spark, "[x]"), "[$a]", keep=[]).collect()
    assert [tuple(r) for r in out] == [("x",)]
    flagged = parse_template(rows(spark, "[x] y"), "[$a]", keep=[], on_error="keep").collect()
    assert flagged[0]["fits"] is False


def test_non_fitting_line_fails_by_default(spark):
    with pytest.raises(Exception, match="does not fit"):
        parse_template(rows(spark, "x y"), "[$a] $b", keep=[]).collect()


def test_non_fitting_line_drop_and_keep(spark):
    assert parse_template(rows(spark, "x y"), "[$a] $b", keep=[], on_error="drop").count() == 0
    kept = parse_template(rows(spark, "x y"), "[$a] $b", keep=[], on_error="keep").collect()
    assert kept[0]["fits"] is False and kept[0]["$a"] is None and kept[0]["$b"] is None


def test_adjacent_fields_first_is_empty(spark):
    out = parse_template(rows(spark, "xy"), "$a$b", keep=[]).collect()
    assert [tuple(r) for r in out] == [("", "xy")]


def test_repeated_measure_keeps_last_readable_value(spark):
    out = parse_template(rows(spark, "5 -"), "$n $n", measures=["$n"], keep=[]).collect()
    assert out[0]["$n"] == 5


def test_first_occurrence_never_retries_a_later_one(spark):
    # 'a' ends at the first ' ', so 'b' is 'y"'; the quote after 'z' is not
    # used to rescue the match.
    df = rows(spark, 'x y" z"', 'x "y z"')
    out = parse_template(df, '$a "$b"', keep=["line_no"], on_error="keep").orderBy("line_no").collect()
    assert out[0]["fits"] is False
    assert (out[1]["fits"], out[1]["$a"], out[1]["$b"]) == (True, "x", "y z")


def test_line_is_trimmed_of_control_characters(spark):
    out = parse_template(rows(spark, "\t a 1\r"), "$k $n", measures=["$n"], keep=[]).collect()
    assert [tuple(r) for r in out] == [("a", 1)]


def test_blank_line_does_not_fit(spark):
    out = match_template(rows(spark, "   ", "a b"), "$a $b").orderBy("line_no").collect()
    assert [r["fits"] for r in out] == [False, True]


def test_all_fields_in_one_pass(spark):
    df = rows(spark, 'a [b] "7" c d', 'a [b\x1fb] "7" c\x1f', "no fit", '[] "" ', 'x [$1\\] "-" [y] "z" ')
    read = [parse_template(df, '$a [$b] "$n" $c', ["$n"], keep=["line_no"], on_error="keep", all_fields=one).orderBy("line_no").collect()
            for one in (False, True)]
    assert read[0] == read[1]
    assert tuple(read[1][1])[1:5] == ("a", "b\x1fb", 7, "c")
    closed = parse_template(rows(spark, "(p|q)"), "($a|$b)", keep=[], all_fields=True).collect()
    assert [tuple(r) for r in closed] == [("p", "q")]


_value = st.text(alphabet=st.characters(blacklist_characters=' "[]\n', min_codepoint=33, max_codepoint=0x2FF),
                 min_size=1, max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(_value, _value, st.integers(min_value=-(2**63), max_value=2**63 - 1)),
                min_size=1, max_size=8))
def test_render_then_parse_is_identity(spark, records):
    tpl = Template.parse('$a [$b] "$n" $c')
    df = spark.createDataFrame(
        [(i, a, b, n, a) for i, (a, b, n) in enumerate(records)],
        "id long, `$a` string, `$b` string, `$n` long, `$c` string")
    rendered = df.select("id", tpl.render({t: F.col(f"`{t}`") for t in tpl.columns}, ["$n"]).alias("line"))
    back = parse_template(rendered, tpl, measures=["$n"], keep=["id"]).orderBy("id").collect()
    assert [(r["$a"], r["$b"], r["$n"], r["$c"]) for r in back] == [(a, b, n, a) for a, b, n in records]
