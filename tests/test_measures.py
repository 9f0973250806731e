"""Measure typing and sums."""

import pytest
from pyspark.sql import functions as F

from logweave.functions.measures import parse_long
from logweave.operators.aggregates import sum_by_dimensions


@pytest.mark.parametrize("text,expected", [
    ("+7", 7), ("007", 7), ("-3", -3), ("-", 0), ("1.5", 0), (" 12", 0), ("12\r", 0),
    ("9223372036854775807", 9223372036854775807), ("9223372036854775808", 0),
    ("-9223372036854775808", -9223372036854775808), ("1.5e3", 0), ("", 0),
    ("٣", 0),  # an Arabic-Indic digit is not ASCII
    (None, None),
])
def test_parse_long(spark, text, expected):
    out = spark.createDataFrame([(text,)], "t string").select(parse_long(F.col("t")).alias("n")).collect()
    assert out[0]["n"] == expected


def test_sum_overflow_is_an_error(spark):
    df = spark.createDataFrame([("k", 9223372036854775807), ("k", 1)], "k string, n long")
    with pytest.raises(Exception):
        sum_by_dimensions(df).collect()


def test_numeric_looking_dimension_stays_a_dimension(spark):
    df = spark.createDataFrame([("200", 1), ("200", 2)], "k string, n long")
    assert [tuple(r) for r in sum_by_dimensions(df).collect()] == [("200", 3)]
