"""The yearly report kept current while export files keep arriving.

Both line tables are read as streams. Every micro-batch drops the header lines of the
files it holds, quarantines bad lines, and reduces the good ones to partial yearly
figures (incident lines per period year, line totals per gate-count year), which go to
an epoch-keyed log. After each batch the report is rebuilt from the log, which is tiny,
and written as a new CSV version. A year whose visitor figures have not arrived yet shows
a null total instead of failing.

An export file may arrive in parts. Its header is its line 1, which is remembered, so that
later parts lose their repeated headers and nothing else. The checkpoints record processed
input files, so a restart neither recounts nor skips a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yearlens.operators import series as S
from yearlens.operators.headers import drop_header_lines
from yearlens.operators.lines import parse_attendance_lines, parse_incident_lines
from yearlens.sources.lines import ATTENDANCE_LINES, INCIDENT_LINES, LINE_COLUMNS, LINE_SCHEMA
from yearlens.sources.reports import DEFAULT_REPORT_HEADERS, write_report_csv
from yearlens.sources.streams import BatchLog, job_state_dir, read_table_stream, run_available

COUNT_SCHEMA = T.StructType([T.StructField("year", T.StringType()),
                             T.StructField("event_count", T.DoubleType())])
TOTAL_SCHEMA = T.StructType([T.StructField("year", T.StringType()),
                             T.StructField("measure_total", T.DoubleType())])
HEADER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                              T.StructField("header", T.StringType())])
BAD_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                           T.StructField("line_no", T.LongType()),
                           T.StructField("line", T.StringType()),
                           T.StructField("reason", T.StringType())])


COMPACT_EVERY = 50


def _sum_by(value):
    return lambda df: df.groupBy("year").agg(F.sum(value).alias(value))


def _one_per_file(headers: DataFrame) -> DataFrame:
    return headers.dropDuplicates(["file_name"])


class _Report:
    def __init__(self, spark, root, lo, hi, headers, compact_every=COMPACT_EVERY):
        self.spark, self.lo, self.hi, self.headers = spark, lo, hi, headers
        self.counts = BatchLog(spark, f"{root}/counts", _sum_by("event_count"), compact_every)
        self.totals = BatchLog(spark, f"{root}/totals", _sum_by("measure_total"), compact_every)
        self.bad = BatchLog(spark, f"{root}/quarantine")
        self.headers_of = {name: BatchLog(spark, f"{root}/headers_{name}", _one_per_file, compact_every)
                           for name in (INCIDENT_LINES, ATTENDANCE_LINES)}
        self.reports = f"{root}/reports"

    def current(self) -> DataFrame:
        counts = (self.counts.read(COUNT_SCHEMA).groupBy("year")
                  .agg(F.sum("event_count").alias("event_count")))
        totals = (self.totals.read(TOTAL_SCHEMA).groupBy("year")
                  .agg(F.sum("measure_total").alias("measure_total")))
        return S.align_by_year(counts, totals).select("year", "event_count", "measure_total")

    def rewrite(self) -> None:
        write_report_csv(self.current(), self.reports, self.headers)

    def without_headers(self, batch: DataFrame, name: str, epoch_id: int) -> DataFrame:
        """The batch without header lines, also of files whose first line came earlier."""
        log = self.headers_of[name]
        log.write(_one_per_file(batch.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))), epoch_id)
        known = _one_per_file(log.read(HEADER_SCHEMA).select("file_name", "header"))
        return drop_header_lines(batch.select(*LINE_COLUMNS), known)

    def incident_batch(self, batch: DataFrame, epoch_id: int) -> None:
        parsed = parse_incident_lines(self.without_headers(batch, INCIDENT_LINES, epoch_id))
        self.bad.write(parsed.where(F.col("reason").isNotNull())
                       .select("file_name", "line_no", "line", "reason"), epoch_id)
        good = S.filter_year_range(parsed.where(F.col("reason").isNull()), self.lo, self.hi)
        self.counts.write(S.count_by_year(good), epoch_id)
        self.rewrite()

    def attendance_batch(self, batch: DataFrame, epoch_id: int) -> None:
        parsed = parse_attendance_lines(self.without_headers(batch, ATTENDANCE_LINES, epoch_id))
        self.bad.write(parsed.where(F.col("reason").isNotNull())
                       .select("file_name", "line_no", "line", "reason"), 1_000_000_000 + epoch_id)
        self.totals.write(S.sum_by_year(parsed.where(F.col("reason").isNull())), epoch_id)
        self.rewrite()


def incremental_yearly_report(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                              lo: int = S.STUDY_FIRST_YEAR, hi: int = S.STUDY_LAST_YEAR,
                              headers: tuple[str, ...] = DEFAULT_REPORT_HEADERS,
                              max_files_per_trigger: int | None = None,
                              compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Process newly arrived export lines of both tables; return the current report rows."""
    root = job_state_dir(spark, "incremental_yearly_report", data_dir, state_dir,
                         (INCIDENT_LINES, ATTENDANCE_LINES))
    report = _Report(spark, root, lo, hi, headers, compact_every)
    for name, handler in ((INCIDENT_LINES, report.incident_batch),
                          (ATTENDANCE_LINES, report.attendance_batch)):
        lines = read_table_stream(spark, data_dir, name, max_files_per_trigger, LINE_SCHEMA)
        run_available(lines.writeStream.foreachBatch(handler), f"{root}/checkpoint_{name}")
    return report.current()
