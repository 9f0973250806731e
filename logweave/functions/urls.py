"""URL pieces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Host of a URL, case kept.

    The text after the first '://' up to the next '/' (or the end); without
    '://', the text up to the first '/' (or the end).
    """
    scheme_end = F.instr(url, "://")
    tail = F.when(scheme_end > 0, F.substr(url, scheme_end + F.lit(3))).otherwise(url)
    return F.substring_index(tail, "/", 1)


def url_scheme(url: Column) -> Column:
    """Text before the first '://'; null when the URL has none."""
    scheme_end = F.instr(url, "://")
    return F.when(scheme_end > 0, F.substring(url, 1, scheme_end - 1))


def plain_host(host: Column) -> Column:
    """A host without its port, in lower case."""
    return F.lower(F.regexp_replace(host, r":[0-9]+\z", ""))
