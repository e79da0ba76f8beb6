"""Loading the export files into typed tables, and checking them against published figures.

* :func:`ingest_incident_lines` parses the incident export lines as real CSV (quoted
  commas, doubled quotes), types the fields, keeps real calendar dates only, and writes a
  table partitioned by occurrence year. Lines that do not parse are quarantined with a
  reason.
* :func:`ingest_attendance_lines` turns the wide gate-count files (one column per venue,
  named in each file's header) into one daily figure per venue. A day resent later in a
  file replaces the earlier value.
* :func:`reconcile_attendance` sets monthly gate counts beside the published monthly
  figures per venue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearlens.functions.fields import DECIMAL_PATTERN, cells_after_first
from yearlens.operators.headers import attach_file_header, drop_header_lines, file_headers
from yearlens.operators.versions import latest_per_key
from yearlens.plans.attendance import current_attendance_figures
from yearlens.plans.export_lines import INCIDENT_EXPORT_COLUMNS
from yearlens.plans.outputs import output_base, write_quarantine, write_table_version
from yearlens.sources.lines import (ATTENDANCE_LINES, INCIDENT_LINES, read_line_table,
                                    evaluate_once, unquote_field, with_parsed_fields)
from yearlens.sources.tables import read_table, written
from yearlens.session import PARSING_CONF, session_conf

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A slash date M/D/YYYY (zero padding optional), optionally followed by a space and a time.
SLASH_DATE_PATTERN = r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( .*)?$"
# Digits grouped by commas, as a quoted cell may hold them ("1,095").
GROUPED_DIGITS_PATTERN = r"^\s*[0-9]{1,3}(,[0-9]{3})+\s*$"



def _calendar_date(text) -> F.Column:
    """A real calendar date from ``M/D/YYYY[ time]``, else null."""
    date_part = F.regexp_extract(text, SLASH_DATE_PATTERN, 1)
    return F.when(date_part != "", F.try_to_date(date_part, "M/d/yyyy"))


def _integer(text) -> F.Column:
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def _number(text) -> F.Column:
    return F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast("double"))


def typed_incident_lines(lines: DataFrame) -> DataFrame:
    """Parse header-free incident lines; adds the typed columns and ``reason`` (null if good)."""
    parsed = with_parsed_fields(lines)
    unquoted = evaluate_once(parsed.select(
        "file_name", "line_no", "line", F.size("_f").alias("_n"),
        *[unquote_field(F.get("_f", i)).alias(name)
          for i, name in enumerate(INCIDENT_EXPORT_COLUMNS)]))
    field = {name: F.col(name) for name in INCIDENT_EXPORT_COLUMNS}
    typed = unquoted.select(
        "file_name", "line_no", "line", "_n",
        _integer(field["report_no"]).alias("report_no"),
        _calendar_date(field["date_reported"]).alias("date_reported"),
        _calendar_date(field["date_occurred"]).alias("date_occurred"),
        F.trim(field["time_occurred"]).alias("time_occurred"),
        F.trim(field["area_name"]).alias("area_name"),
        _integer(field["area_id"]).alias("area_id"),
        _integer(field["offense_code"]).alias("offense_code"),
        *[F.trim(field[c]).alias(c) for c in ("offense_desc", "status", "premise", "location")],
        _number(field["lat"]).alias("lat"),
        _number(field["lon"]).alias("lon"))
    typed = evaluate_once(typed)
    n = len(INCIDENT_EXPORT_COLUMNS)
    reason = (F.when(F.col("_n").isNull(), F.lit("broken_quotes"))
              .when(F.col("_n") != n, F.lit("field_count"))
              .when(F.col("report_no").isNull(), F.lit("bad_report_no"))
              .when(F.col("area_id").isNull(), F.lit("bad_area_id"))
              .when(F.col("offense_code").isNull(), F.lit("bad_offense_code"))
              .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("bad_coordinates"))
              .when(F.col("date_reported").isNull(), F.lit("bad_date_reported"))
              .when(F.col("date_occurred").isNull(), F.lit("bad_date_occurred")))
    return evaluate_once(typed.withColumn("reason", reason))


def ingest_incident_lines(spark: SparkSession, data_dir: str, output: str | None = None,
                          quarantine_dir: str | None = None) -> DataFrame:
    """Typed incident table from the export lines, one row per distinct good line.

    Identical lines are collapsed on the raw text first (a one-column aggregate that
    combines copies inside each task), so each distinct line is parsed once. The table is
    written partitioned by occurrence year into a new version folder; bad lines are
    quarantined with file name, line number and reason.
    """
    lines = (drop_header_lines(read_line_table(spark, data_dir, INCIDENT_LINES))
             .where(F.col("line") != ""))
    bad = typed_incident_lines(lines).where(F.col("reason").isNotNull())
    distinct_lines = lines.select("line").distinct().select(
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), "line")
    good = (typed_incident_lines(distinct_lines).where(F.col("reason").isNull())
            .select(*INCIDENT_EXPORT_COLUMNS, F.year("date_occurred").alias("occurrence_year")))
    with session_conf(spark, PARSING_CONF):
        write_quarantine(spark, bad.select("file_name", "line_no", "line", "reason"),
                         "ingest_incident_lines", quarantine_dir)
        # Rebalance on the partition column: adaptive execution splits a large year over
        # several tasks and merges small ones, so each year gets evenly sized files.
        path = write_table_version(good.hint("rebalance", "occurrence_year"),
                                   output_base(spark, "tables", "incidents_ingested", output),
                                   partition_by=["occurrence_year"])
    return spark.read.parquet(path).select(*INCIDENT_EXPORT_COLUMNS)


def _gate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of every gate-count data line with its venue code, day and parse."""
    raw = read_line_table(spark, data_dir, ATTENDANCE_LINES)
    headers = file_headers(raw)
    lines = attach_file_header(drop_header_lines(raw, headers).where(F.col("line") != ""), headers)
    parsed = with_parsed_fields(lines).select(
        "file_name", "line_no", "line", F.split("header", ",", -1).alias("_names"), "_f")
    parsed = parsed.withColumn(
        "day", F.try_to_date(F.substring(unquote_field(F.get("_f", 0)), 1, 10), "yyyy-MM-dd"))
    cells = parsed.select(
        "file_name", "line_no", "line", "day", "_names", "_f",
        F.posexplode_outer(cells_after_first(F.col("_f"))).alias("_pos", "_cell"))
    cells = evaluate_once(cells.withColumn("_cell_text", unquote_field(F.col("_cell"))))
    cell = F.col("_cell_text")
    value = (F.when(cell.rlike(DECIMAL_PATTERN), F.trim(cell).try_cast("double"))
             .when(cell.rlike(GROUPED_DIGITS_PATTERN),
                   F.regexp_replace(cell, r"[,\s]", "").try_cast("double")))
    return evaluate_once(cells.select(
        "file_name", "line_no", "line", "day",
        (F.col("_pos") + 2).cast("int").alias("position"),
        F.get("_names", F.col("_pos") + 1).alias("venue_code"),
        F.col("_cell").alias("cell"), value.alias("visitors"),
        F.when(F.col("_f").isNull(), F.lit("broken_quotes"))
        .when(F.col("day").isNull(), F.lit("bad_day"))
        .when(F.col("_cell").isNull() | (F.col("_cell") == ""), F.lit(None))
        .when(F.get("_names", F.col("_pos") + 1).isNull(), F.lit("no_venue"))
        .when(value.isNull(), F.lit("bad_cell")).alias("reason")))


def ingest_attendance_lines(spark: SparkSession, data_dir: str, output: str | None = None,
                            quarantine_dir: str | None = None) -> DataFrame:
    """One daily visitor figure per venue code from the wide gate-count files.

    A day sent more than once keeps the value of the line with the greatest line number.
    Unparsable lines and bad cells are quarantined; the long table is written as a new
    version.
    """
    cells = _gate_cells(spark, data_dir)
    good = cells.where(F.col("reason").isNull() & F.col("visitors").isNotNull())
    latest = latest_per_key(good, ["venue_code", "day"], ["line_no", "file_name"])
    daily = latest.select("venue_code", "day", "visitors", "file_name", "line_no")
    with session_conf(spark, PARSING_CONF):
        write_quarantine(spark, cells.where(F.col("reason").isNotNull())
                         .select("file_name", "line_no", "line", "position", "cell", "reason"),
                         "ingest_attendance_lines", quarantine_dir)
        path = write_table_version(daily, output_base(spark, "tables", "gate_counts_daily", output))
    return spark.read.parquet(path)


def daily_gate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long daily table without writing it (``venue_code, day, visitors, ...``)."""
    good = (_gate_cells(spark, data_dir)
            .where(F.col("reason").isNull() & F.col("visitors").isNotNull()))
    return latest_per_key(good, ["venue_code", "day"], ["line_no", "file_name"]).select(
        "venue_code", "day", "visitors", "file_name", "line_no")


def reconcile_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gate counts beside monthly published figures per venue, with the difference."""
    codes = read_table(spark, data_dir, "venues", ["venue_id", "venue_code"])
    gate = (daily_gate_counts(spark, data_dir).join(codes, "venue_code")
            .groupBy("venue_id", F.trunc("day", "month").alias("month_start"))
            .agg(F.sum("visitors").alias("gate_visitors")))
    published = (current_attendance_figures(spark, data_dir)
                 .groupBy("venue_id", "month_start")
                 .agg(F.sum(F.col("visitors").cast("double")).alias("published_visitors")))
    joined = gate.join(published, ["venue_id", "month_start"], "full_outer")
    return joined.select("venue_id", "month_start", "gate_visitors", "published_visitors",
                         (F.col("gate_visitors") - F.col("published_visitors")).alias("difference"))


def area_report_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per police area and year, straight from the export files: reports and gate visitors.

    Incident side: good incident lines (parsed as real CSV, as
    :func:`ingest_incident_lines` accepts them), counted as distinct report numbers per
    ``area_id`` and year of ``date_occurred``. Visitor side: the daily gate counts of
    :func:`ingest_attendance_lines`, mapped to areas through ``venues.venue_code`` and
    summed per year of the day. One row per (area, year) present on either side; the
    missing side is null. Venue codes unknown to ``venues`` are left out.
    """
    lines = (drop_header_lines(read_line_table(spark, data_dir, INCIDENT_LINES))
             .where(F.col("line") != ""))
    # Copies of a line hold the same report number, so they need not be removed first.
    reports = (typed_incident_lines(lines).where(F.col("reason").isNull())
               .groupBy("area_id", F.year("date_occurred").alias("year"))
               .agg(F.count_distinct("report_no").alias("incident_reports")))
    venues = read_table(spark, data_dir, "venues", ["venue_code", "area_id"])
    visitors = (daily_gate_counts(spark, data_dir).join(venues, "venue_code")
                .groupBy("area_id", F.year("day").alias("year"))
                .agg(F.sum("visitors").alias("gate_visitors")))
    with session_conf(spark, PARSING_CONF):
        # Few rows each; the parsers run here, where their code is compiled.
        reports, visitors = written(reports), written(visitors)
    return (reports.join(visitors, ["area_id", "year"], "full_outer")
            .select("area_id", F.col("year").cast("int").alias("year"), "incident_reports",
                    "gate_visitors"))


def visitors_with_gaps_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly visitors per venue, with days whose gate count was lost estimated.

    A day without a figure is lost if the venue reported before and after it, and reported
    the same weekday in the same month; its estimate is the mean of those figures. Other days
    without a figure are days off. The rows without a venue add up all venues.

    How many days are lost follows from the calendar, so no row per missing day is made.
    """
    weekdays = (daily_gate_counts(spark, data_dir)
                .groupBy("venue_code", F.trunc("day", "month").alias("month"), F.weekday("day").alias("weekday"))
                .agg(F.count("*").alias("days"), F.sum("visitors").alias("counted"), F.min("day").alias("first"),
                     F.max("day").alias("last")))
    venue = Window.partitionBy("venue_code")
    begin = F.greatest("month", F.min("first").over(venue))
    end = F.least(F.last_day("month"), F.max("last").over(venue))
    # Days of one weekday are whole weeks away from any of them.
    due = F.floor(F.datediff(end, "first") / 7) - F.floor((F.datediff(begin, "first") - 1) / 7)
    filled = (weekdays.withColumn("lost", due - F.col("days"))
              .withColumn("estimate", F.col("lost") * F.col("counted") / F.col("days"))
              .withColumn("year", F.year("month")))
    sums = {"counted_days": "days", "counted": "counted", "lost_days": "lost", "estimated": "estimate"}
    return (filled.groupingSets([["year", "venue_code"], ["year"]], "year", "venue_code")
            .agg(*[F.sum(column).alias(name) for name, column in sums.items()])
            .select("venue_code", "year", *sums, (F.col("counted") + F.col("estimated")).alias("visitors")))
