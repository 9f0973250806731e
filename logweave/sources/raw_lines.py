"""Delivered log lines and file versions: de-duplication and line rules.

The collector delivers at least once, so the same (file_path, line_no) or
(file_path, modified_at) may arrive more than once as an exact copy. These
helpers keep one copy and apply the comment, trimming and blank-line rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import is_comment, java_trim

LINE_KEY = ("file_path", "line_no")


def unique_lines(df: DataFrame) -> DataFrame:
    """One row per delivered line; redelivered copies collapse into one.

    Copies of a (file_path, line_no) are exact, so anything derived from
    them is identical too and a plain ``distinct`` over the projected
    columns removes them. That keeps it a hash aggregate with map-side
    combining (``dropDuplicates`` on the key alone would need a sort-based
    ``first`` per column). Apply it after projecting to the columns a job
    needs, so the shuffle carries those values rather than whole lines.
    """
    return df.distinct()


def drop_comments(df: DataFrame, line: str = "line") -> DataFrame:
    """Drop lines whose first character is '#' (tested before trimming)."""
    return df.filter(~is_comment(F.col(line)))


def data_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Lines that carry data: not a comment and not empty after trimming."""
    return df.filter(~is_comment(F.col(line)) & (java_trim(F.col(line)) != ""))


def latest_versions(files: DataFrame, key: str = "file_path", version: str = "modified_at",
                    content: str = "content", count_versions: bool = False) -> DataFrame:
    """The latest version of each file: (key, version, content[, versions]).

    A grouped max_by, so the content crosses the shuffle once and copies of a
    version collapse map-side. ``versions`` counts distinct version times.
    """
    aggs = [
        F.max(version).alias(version),
        F.max_by(F.col(content), F.col(version)).alias(content),
    ]
    if count_versions:
        aggs.append(F.count_distinct(version).alias("versions"))
    return files.groupBy(key).agg(*aggs)


def explode_lines(files: DataFrame, content: str = "content", key: str = "file_path",
                  keep: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Expand whole-file contents into numbered lines, in file order.

    Split at '\\n' only (a '\\r' before it stays in the line). Empty pieces at
    the end are dropped, so a final newline adds no line; interior empty
    pieces are kept.
    """
    body = F.regexp_replace(F.col(content), "\n+\\z", "")
    pieces = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    exploded = files.select(
        F.col(key), *[F.col(c) for c in keep], F.posexplode(pieces).alias("pos", value)
    )
    return exploded.select(
        key, *keep, (F.col("pos") + 1).cast("long").alias("line_no"), value
    )
