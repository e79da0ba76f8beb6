"""Header lines of the export files.

An export file starts with a header line, and some files repeat it further down. A file's
header is its first line (lowest ``line_no``); every line of the same file that equals it
exactly is a header too. A line equal to another file's header is data.

One pass finds the first line of every file, each task forwarding one line per file. The
headers are written as a small table of their own, so Spark broadcasts them while they are
few. Removing them is an anti-join on ``(file_name, line)``: should there ever be too many to
broadcast, it spreads a large file over many partitions, because its lines differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearlens.sources.tables import written


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name`` and ``header``, the text of its first line."""
    return written(lines.groupBy("file_name").agg(F.min_by("line", "line_no").alias("header")))


def drop_header_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Remove every line equal to its own file's first line; all other lines stay."""
    if headers is None:
        headers = file_headers(lines)
    return lines.join(headers.withColumnRenamed("header", "line"), ["file_name", "line"], "left_anti").select(*lines.columns)


def mark_header_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Add ``is_header``: whether the line equals its file's first line."""
    return (attach_file_header(lines, headers)
            .select(*lines.columns, F.coalesce(F.col("line") == F.col("header"), F.lit(False)).alias("is_header")))


def attach_file_header(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Add ``header``, the text of the line's file header, to every line."""
    if headers is None:
        headers = file_headers(lines)
    return lines.join(headers, "file_name", "left")
