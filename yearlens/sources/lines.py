"""Export files as text lines.

The city's CSV exports arrive either as raw files or already loaded as line tables with
``file_name``, ``line_no`` (1-based within the file) and ``line``. Both readers here give
that shape, keeping every line byte for byte: blank lines, headers and repeats included.

Reading raw files numbers the lines without funnelling a file through one task: every
input split counts its own lines, a small per-file prefix sum over the splits gives each
split's first line number, and that table of splits is joined back. It also holds each split's
first line, so the first line of every file is known without another pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearlens.sources.tables import read_table, written

INCIDENT_LINES = "incident_lines"
ATTENDANCE_LINES = "attendance_lines"

# Source labels of the two line tables.
SOURCE_LABELS = {INCIDENT_LINES: "incidents", ATTENDANCE_LINES: "attendance"}

LINE_COLUMNS = ("file_name", "line_no", "line")
LINE_SCHEMA = "file_name string, line_no bigint, line string"


def read_line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A line table: ``file_name, line_no, line``."""
    return read_table(spark, data_dir, name, LINE_COLUMNS)


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both export line tables, every line kept exactly, labelled by ``source``."""
    frames = [read_line_table(spark, data_dir, name)
              .select(F.lit(label).alias("source"), *LINE_COLUMNS)
              for name, label in SOURCE_LABELS.items()]
    return frames[0].unionByName(frames[1])


def _raw_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.text(path)
            .select(F.col("value").alias("line"),
                    F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_row")))


def text_splits(spark: SparkSession, path: str) -> DataFrame:
    """The first line of every input split of raw text files, as ``file_name, line_no, line``.

    Further columns tell :func:`read_text_lines` where the splits are.
    """
    blocks = (_raw_text_lines(spark, path).groupBy("file_name", "_path", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row"), F.min_by("line", "_row").alias("line")))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1
    return written(blocks.select("file_name", first.alias("line_no"), "line", "_path", "_block", "_first_row"))


def read_text_lines(spark: SparkSession, path: str, splits: DataFrame | None = None) -> DataFrame:
    """Raw text files as ``file_name, line_no, line``, numbering lines per file.

    ``file_name`` is the file's base name. Line numbers come from each split's position in
    its file plus the number of lines in the file's earlier splits. ``splits`` are the
    :func:`text_splits` of the same path, if they are known already.
    """
    if splits is None:
        splits = text_splits(spark, path)
    starts = splits.select("_path", "_block", "_first_row", F.col("line_no").alias("_first_no"))
    return (_raw_text_lines(spark, path).join(starts, ["_path", "_block"])
            .select("file_name", (F.col("_first_no") + F.col("_row") - F.col("_first_row")).alias("line_no"), "line"))


# One CSV field: a quoted field (may hold commas; a doubled quote stands for a quote), an
# unquoted field that does not start with a quote, or an empty field.
# Repeats are possessive: they never back up, so fields and lines may have any length.
CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|'
# A whole line made only of such fields separated by commas.
CSV_RECORD = rf"^(?:{CSV_FIELD})(?:,(?:{CSV_FIELD}))*+$"


def csv_fields(line) -> "F.Column":
    """Quote-aware fields of a CSV line, still quoted; null when the quoting is broken."""
    line = F.col(line) if isinstance(line, str) else line
    # Without a quote every comma separates, which is much cheaper than the patterns.
    return (F.when(~line.contains('"'), F.split(line, ",", -1))
            .when(line.rlike(CSV_RECORD),
                  F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(rf",({CSV_FIELD})"), 1)))


def with_parsed_fields(lines: DataFrame, column: str = "_f") -> DataFrame:
    """Add the quote-aware fields of ``line`` as ``column``, computed once per line."""
    return evaluate_once(lines.select("*", csv_fields("line").alias(column)))


def evaluate_once(df: DataFrame) -> DataFrame:
    """Keep later filters above the projection that computes ``df``'s columns.

    Catalyst pushes a filter below a projection by substituting the projected expressions
    into the condition. For parsed lines that copies whole parsers (regular expressions,
    date parsing) into the filter, once per column it mentions, and the generated code
    grows until compiling it costs seconds. A column that is not deterministic (the
    partition id) makes the projection a barrier, so each expression runs once per row.
    """
    return df.select("*", F.spark_partition_id().alias("_evaluated_in"))


def parse_csv_records(lines: DataFrame, columns) -> tuple[DataFrame, DataFrame]:
    """Parse ``line`` as one CSV record into named string ``columns``.

    Returns ``(records, rejected)``: lines giving exactly ``len(columns)`` fields become
    rows with those columns (plus every other input column); the rest come back with a
    ``reason`` (``broken_quotes`` or ``fields_<n>``).
    """
    columns = list(columns)
    keep = [c for c in lines.columns if c != "line"]
    parsed = with_parsed_fields(lines, "_fields").withColumn(
        "_n", F.coalesce(F.size("_fields"), F.lit(-1)))
    rejected = (parsed.where(F.col("_n") != len(columns))
                .select(*keep, "line",
                        F.when(F.col("_n") < 0, F.lit("broken_quotes"))
                        .otherwise(F.concat(F.lit("fields_"), F.col("_n").cast("string")))
                        .alias("reason")))
    records = (parsed.where(F.col("_n") == len(columns))
               .select(*keep, *[unquote_field(F.get("_fields", i)).alias(name)
                                for i, name in enumerate(columns)]))
    return records, rejected


def unquote_field(field) -> "F.Column":
    """Text of a field as a CSV reader returns it: outer quotes removed, ``""`` -> ``"``."""
    inner = F.regexp_replace(F.regexp_replace(field, r'^"|"$', ""), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)
