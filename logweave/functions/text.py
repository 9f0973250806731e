"""Line-level text rules shared by every log reader."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a line: every code point from U+0000
# to U+0020 (control characters and the space), the classic Java trim set.
# Spark's own trim() strips only spaces, so btrim gets this set explicitly.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# A line starting with this text declares the layout of the lines after it.
HEADER_PREFIX = "#Fields: "


def java_trim(col: Column) -> Column:
    """Strip U+0000..U+0020 from both ends of a string column."""
    return F.btrim(col, F.lit(TRIM_CHARS))


def is_comment(line: Column) -> Column:
    """True for lines whose first character is '#', tested before trimming."""
    return line.startswith("#")


def is_header(line: Column) -> Column:
    """True for layout header lines ('#Fields: ' at the very start)."""
    return line.startswith(HEADER_PREFIX)


def header_template(line: Column) -> Column:
    """The template a header line sets: the rest of the line, trimmed."""
    return java_trim(F.substr(line, F.lit(len(HEADER_PREFIX) + 1)))
