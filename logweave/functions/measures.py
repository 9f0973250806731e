"""Typing of measure text as 64-bit integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits, nothing else: no padding, decimals or
# exponents. try_cast alone would accept padded text, hence the guard.
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def parse_long(text: Column) -> Column:
    """Measure text as a bigint.

    Plain integer text within signed 64-bit range gives its value ('+7' and
    '007' give 7); any other text, such as '-', '1.5', ' 12' or a number past
    64 bits, gives 0. A null (absent field) stays null.
    """
    value = F.when(text.rlike(_INTEGER_TEXT), text.try_cast("long"))
    return F.when(text.isNotNull(), F.coalesce(value, F.lit(0).cast("long")))


def integer_or_null(text: Column) -> Column:
    """Integer text as a bigint, null for anything else (including null)."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("long"))
