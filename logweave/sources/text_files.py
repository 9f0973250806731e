"""Log files on storage: line scans (plain or gzip) and whole-file reads.

Line numbers without a per-file shuffle: the text reader delivers each
file split's lines contiguously and in order within one task. Each line is
tagged with its split (file, split start) and its position in the task;
a small table with one row per split gets the split's line count and a
running total over the file's earlier splits; a join with that table turns
the position into the line's number in its file. That table is written
first: the planner then knows how small it is and need not shuffle lines.
Only it is windowed, so a very large (or very hot) file never lands in one
task.
Gzip files cannot be split and arrive as one split each.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.session import written

_ROW_BITS = 33  # monotonically_increasing_id: partition id << 33 | row in partition


def _root_path(spark: SparkSession, root: str) -> str:
    """The folder's path component as it appears inside scanned file URIs; for a single file, that of its folder."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    path = fs.makeQualified(path)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        path = path.getParent()
    return path.toUri().getPath().rstrip("/") + "/"


def relative_path(spark: SparkSession, root: str) -> Column:
    """The scanned file's path relative to the folder ``root``; its name if ``root`` is the file itself."""
    prefix = _root_path(spark, root)
    # The scanned path is a URI; "+" stands for itself there.
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substr(full, F.instr(full, prefix) + F.lit(len(prefix)))


def folder_and_glob(path: str) -> tuple[str, str | None]:
    """Cut a path before its first part with a wildcard: '/logs/2026/*.gz' is ('/logs/2026', '*.gz')."""
    parts = path.split("/")
    at = next((i for i, part in enumerate(parts) if set(part) & set("*?[{")), None)
    return (path, None) if at is None else ("/".join(parts[:at]) or "/", "/".join(parts[at:]))


def _reader(spark: SparkSession, root: str, pattern: str | None):
    reader = spark.read
    if pattern is None:
        return reader.option("recursiveFileLookup", "true"), root
    return reader, os.path.join(root, pattern)


def scan_lines(spark: SparkSession, root: str, pattern: str | None = None,
               numbered: bool = True) -> DataFrame:
    """Read text log files under ``root`` as (file_path, line_no, value).

    ``root`` is a folder or a single file. ``pattern`` is a glob relative to
    it; without one every file below ``root`` is read. Files ending in .gz are decompressed. Lines end at
    '\\n' only, so a '\\r' before it stays in the value. file_path is
    relative to ``root``; line_no is 1-based. Numbering reads every split
    twice (once to count its lines); with ``numbered=False`` the result is
    (file_path, value) from a single read.
    """
    reader, paths = _reader(spark, root, pattern)
    raw = reader.option("lineSep", "\n").text(paths)
    if not numbered:
        return raw.select(relative_path(spark, root).alias("file_path"), "value")
    tagged = raw.select(
        relative_path(spark, root).alias("file_path"),
        F.col("_metadata.file_block_start").alias("__split"),
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__id"),
        F.col("value"),
    ).withColumn("__row", F.col("__id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    splits = tagged.groupBy("file_path", "__split", "__part").agg(
        F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__lines"))
    w = Window.partitionBy("file_path").orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    splits = written(splits.withColumn("__before", F.coalesce(F.sum("__lines").over(w), F.lit(0))), "splits")
    numbered = tagged.join(splits, ["file_path", "__split", "__part"], "left")
    before = F.coalesce("__before", F.raise_error(F.lit("files were split differently while they were read; run the scan again")))
    return numbered.select(
        "file_path",
        (before + F.col("__row") - F.col("__first") + 1).cast("long").alias("line_no"),
        "value",
    )


def scan_gzip(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Read gzip-compressed log files (one file or a glob) as numbered lines."""
    return scan_lines(spark, root, pattern)


def scan_files(spark: SparkSession, root: str, pattern: str | None = None, with_times: bool = False) -> DataFrame:
    """Read every file matched under ``root`` whole: (file_path, content), and modified_at if ``with_times``.

    Each file is one row, so each file must fit in one task's memory; use
    :func:`scan_lines` for large files.
    """
    reader, paths = _reader(spark, root, pattern)
    raw = reader.text(paths, wholetext=True)
    times = [F.col("_metadata.file_modification_time").alias("modified_at")] if with_times else []
    return raw.select(relative_path(spark, root).alias("file_path"), *times, F.col("value").alias("content"))


def files_to_lines(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Whole-file rows (file_path, content) as numbered lines (see explode_lines)."""
    from logweave.sources.raw_lines import explode_lines

    return explode_lines(files, keep=keep)
