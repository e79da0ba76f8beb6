"""Jobs over the raw export lines: the yearly comparison and its building blocks.

The yearly report counts incident export lines per occurrence year within a study period,
totals the gate-count lines per year, checks that every event year has visitor figures,
pairs the two series and writes them as one CSV file. The steps are exposed one by one so
that each can be inspected: scanning, header removal, field and year extraction, number
parsing, line totals, keyed rows, the period filter and the quote-aware reader.

Every job takes ``(spark, data_dir)`` and reads ``incident_lines`` and/or
``attendance_lines`` from ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearlens.functions import fields as ff
from yearlens.operators import series as S
from yearlens.operators.headers import drop_header_lines, file_headers
from yearlens.operators.lines import (ATTENDANCE_SOURCE, INCIDENT_SOURCE,
                                      parse_attendance_lines, parse_incident_lines)
from yearlens.operators.stats import pair_count, pearson_r
from yearlens.plans.outputs import new_version_dir, output_base, write_quarantine, write_table_version
from yearlens.sources.archive import archive_files
from yearlens.sources.tables import written
from yearlens.sources.lines import (ATTENDANCE_LINES, INCIDENT_LINES, parse_csv_records,
                                    read_line_table, read_text_lines, scan_text_lines, text_splits)
from yearlens.session import PARSING_CONF, session_conf, work_root
from yearlens.sources.reports import (DEFAULT_REPORT_HEADERS, read_report, read_report_lines,
                                      write_report_csv)

FIRST_YEAR = S.STUDY_FIRST_YEAR
LAST_YEAR = S.STUDY_LAST_YEAR


class MalformedLineError(ValueError):
    """An export line that the strict report refuses."""


class EmptyInputError(ValueError):
    """A line table without a single line, so it has no header either."""


def _incident_lines(spark, data_dir, keep_headers=False):
    lines = read_line_table(spark, data_dir, INCIDENT_LINES)
    return lines if keep_headers else drop_header_lines(lines)


def _attendance_lines(spark, data_dir, keep_headers=False):
    lines = read_line_table(spark, data_dir, ATTENDANCE_LINES)
    return lines if keep_headers else drop_header_lines(lines)


# ---------------------------------------------------------------- building blocks


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both line tables as raw lines: ``source, file_name, line_no, line``."""
    return scan_text_lines(spark, data_dir)


def drop_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both line tables without header lines (a file's first line and its copies)."""
    inc = _incident_lines(spark, data_dir).select(F.lit(INCIDENT_SOURCE).alias("source"), "*")
    att = _attendance_lines(spark, data_dir).select(F.lit(ATTENDANCE_SOURCE).alias("source"), "*")
    return inc.unionByName(att)


def occurrence_date_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field 3 of every incident line (headers included), split on every comma."""
    lines = _incident_lines(spark, data_dir, keep_headers=True)
    return lines.select("file_name", "line_no", ff.extract_field("line", 2).alias("field"))


def incident_line_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year text of each incident line's slash date, and its value when it is a plain integer."""
    parsed = parse_incident_lines(_incident_lines(spark, data_dir))
    return parsed.select("file_name", "line_no", "year", "year_int")


def attendance_line_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year text of each gate-count line's leading dash date, and its integer value."""
    lines = _attendance_lines(spark, data_dir)
    year = ff.year_from_dash_date(F.substring_index("line", ",", 1))
    return lines.select("file_name", "line_no", year.alias("year"),
                        ff.strict_year_int(year).alias("year_int"))


def attendance_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gate-count cell with its position, parsed value and kind (empty/number/bad)."""
    lines = _attendance_lines(spark, data_dir)
    cell_array = ff.cells_after_first(ff.split_fields("line"))
    cells = lines.select("file_name", "line_no", F.posexplode(cell_array).alias("pos", "cell"))
    return cells.select("file_name", "line_no", (F.col("pos") + 2).cast("int").alias("position"),
                        "cell", ff.parse_decimal("cell").alias("value"),
                        ff.cell_kind("cell").alias("kind"))


def attendance_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gate-count line's year text and cell total (null when a cell is not a number)."""
    lines = _attendance_lines(spark, data_dir)
    parts = ff.split_fields("line")
    return lines.select("file_name", "line_no",
                        ff.year_from_dash_date(F.get(parts, 0)).alias("year"),
                        ff.row_total(parts).alias("row_total"))


def keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good lines of both exports reduced to their key: year, and line total for gate counts."""
    inc = (parse_incident_lines(_incident_lines(spark, data_dir)).where(F.col("reason").isNull())
           .select(F.lit(INCIDENT_SOURCE).alias("source"), "file_name", "line_no", "year",
                   F.lit(None).cast("double").alias("row_total")))
    att = (parse_attendance_lines(_attendance_lines(spark, data_dir))
           .where(F.col("reason").isNull())
           .select(F.lit(ATTENDANCE_SOURCE).alias("source"), "file_name", "line_no", "year",
                   "row_total"))
    return inc.unionByName(att)


def incident_lines_in_period(spark: SparkSession, data_dir: str, lo: int = FIRST_YEAR,
                             hi: int = LAST_YEAR) -> DataFrame:
    """Incident lines whose occurrence year lies in ``[lo, hi]``, compared as integers."""
    parsed = parse_incident_lines(_incident_lines(spark, data_dir))
    return (S.filter_year_range(parsed, lo, hi)
            .select("file_name", "line_no", "line", "year"))


# Column names of the incident export files, in file order.
INCIDENT_EXPORT_COLUMNS = (
    "report_no", "date_reported", "date_occurred", "time_occurred", "area_id", "area_name",
    "offense_code", "offense_desc", "status", "premise", "location", "lat", "lon",
)


def quoted_incident_records(spark: SparkSession, data_dir: str,
                            quarantine_dir: str | None = None) -> DataFrame:
    """Incident lines read as proper CSV into 13 named string columns.

    Headers and blank lines are dropped; lines that do not give exactly 13 fields are
    written to the quarantine folder.
    """
    lines = _incident_lines(spark, data_dir).where(F.col("line") != "")
    records, rejected = parse_csv_records(lines, INCIDENT_EXPORT_COLUMNS)
    with session_conf(spark, PARSING_CONF):
        write_quarantine(spark, rejected.select("file_name", "line_no", "line", "reason"),
                         "scan_quoted_csv", quarantine_dir)
    return records.select("file_name", "line_no", *INCIDENT_EXPORT_COLUMNS)


def distinct_reports_by_year(spark: SparkSession, data_dir: str, lo: int = FIRST_YEAR,
                             hi: int = LAST_YEAR) -> DataFrame:
    """Per period year: kept lines, distinct report numbers, and lines that repeat another."""
    parsed = parse_incident_lines(_incident_lines(spark, data_dir))
    kept = S.filter_year_range(parsed, lo, hi).select(
        "year", "line", ff.extract_field("line", 0).alias("report_no"))
    return kept.groupBy("year").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("report_no").alias("distinct_reports"),
        (F.count(F.lit(1)) - F.count_distinct("line")).alias("repeated_lines"))


# ---------------------------------------------------------------- validation


def incident_line_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed incident line with its reason (no_date, no_year, bad_year)."""
    parsed = parse_incident_lines(_incident_lines(spark, data_dir))
    return (parsed.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def attendance_line_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed gate-count line with its reason and first bad field."""
    parsed = parse_attendance_lines(_attendance_lines(spark, data_dir))
    return (parsed.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason", "bad_field"))


# ---------------------------------------------------------------- the yearly report


def _yearly_inputs(spark, data_dir):
    inc = parse_incident_lines(_incident_lines(spark, data_dir))
    att = parse_attendance_lines(_attendance_lines(spark, data_dir))
    return inc, att


def _yearly_series(inc, att, lo, hi):
    """Event counts in the period and measure totals over all years.

    Both are checkpointed: they are tiny, and the coverage check and the report then read
    the same computed rows instead of scanning the lines again.
    """
    work_root(inc.sparkSession)  # registers the shared checkpoint folder if needed
    good_inc = inc.where(F.col("reason").isNull())
    good_att = att.where(F.col("reason").isNull())
    counts = S.count_by_year(S.filter_year_range(good_inc, lo, hi)).checkpoint(eager=True)
    totals = S.sum_by_year(good_att).checkpoint(eager=True)
    return counts, totals


def _summary(parsed: DataFrame, total, *keys: str) -> DataFrame:
    """One row per year of good lines, with their ``total``, and one per bad line, in one pass.

    With ``keys``, there are such rows for each of their values.
    """
    kept = [F.when(F.col("reason").isNotNull(), F.col(name)).alias(name) for name in ("file_name", "line_no", "line")]
    good = [F.when(F.col("reason").isNull(), F.col(name)).alias(name) for name in ("year", "year_int")]
    return written(parsed.groupBy(*keys, *good, "reason", *kept).agg(total.alias("total")))


def _bad_lines(inc, att):
    return (inc.where(F.col("reason").isNotNull())
            .select(F.lit(INCIDENT_SOURCE).alias("source"), "file_name", "line_no", "line",
                    "reason")
            .unionByName(att.where(F.col("reason").isNotNull())
                         .select(F.lit(ATTENDANCE_SOURCE).alias("source"), "file_name", "line_no",
                                 "line", "reason")))


def yearly_report(spark: SparkSession, data_dir: str, lo: int = FIRST_YEAR, hi: int = LAST_YEAR,
                  headers: tuple[str, ...] = DEFAULT_REPORT_HEADERS, by: str = "year",
                  output: str | None = None, quarantine_dir: str | None = None,
                  on_error: str = "drop") -> DataFrame:
    """Yearly incident counts beside yearly visitor totals, written as one CSV report.

    Header lines are dropped, bad lines are quarantined and left out, and every event year
    must have visitor figures (else :class:`~yearlens.operators.series.MissingYearsError`
    is raised before anything is written). ``by='position'`` pairs the i-th event year with
    the i-th measure year instead (positional pairing). ``on_error='fail'`` refuses any
    malformed line instead (see :func:`strict_yearly_report`). An input table without any
    line raises :class:`EmptyInputError`. Returns the report's rows as read back from the
    written file.
    """
    if on_error == "fail":
        if by != "year":
            raise ValueError("on_error='fail' pairs by year")
        return strict_yearly_report(spark, data_dir, lo, hi, headers, output)
    if on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return report_on_lines(read_line_table(spark, data_dir, INCIDENT_LINES),
                           read_line_table(spark, data_dir, ATTENDANCE_LINES),
                           lo, hi, headers, by, output, quarantine_dir)


def yearly_report_from_files(spark: SparkSession, incident_files: str, attendance_files: str,
                             **kwargs) -> DataFrame:
    """The yearly report on raw CSV exports: a file, folder or pattern for each of both inputs.

    Takes the options of :func:`report_on_lines`.
    """
    paths = incident_files, attendance_files
    splits = [text_splits(spark, path) for path in paths]
    return report_on_lines(*[read_text_lines(spark, path, known) for path, known in zip(paths, splits)],
                           first_lines=[file_headers(known) for known in splits], **kwargs)


def report_on_lines(incident_lines: DataFrame, attendance_lines: DataFrame, lo: int = FIRST_YEAR,
                    hi: int = LAST_YEAR, headers: tuple[str, ...] = DEFAULT_REPORT_HEADERS, by: str = "year",
                    output: str | None = None, quarantine_dir: str | None = None,
                    date_field: int | Sequence[int] = 3, first_lines: Sequence[DataFrame] | None = None) -> DataFrame:
    """The yearly report on two frames of export lines (see :func:`yearly_report`).

    ``date_field`` is the 1-based position of the occurrence date in an incident line. With
    several positions, a report is written for each, all from one pass over the lines, and the
    rows returned have their position as ``date_field``. ``first_lines`` are the
    :func:`~yearlens.operators.headers.file_headers` of both frames, if they are known already.
    """
    if by not in ("year", "position"):
        raise ValueError(f"by must be 'year' or 'position', not {by!r}")
    spark = incident_lines.sparkSession
    if first_lines is None:
        first_lines = [file_headers(incident_lines), file_headers(attendance_lines)]
    for found, name in zip(first_lines, (INCIDENT_LINES, ATTENDANCE_LINES)):
        if found.isEmpty():
            raise EmptyInputError(f"{name} holds no lines")
    positions = [date_field] if isinstance(date_field, int) else list(date_field)
    position = F.lit(positions[0]) if len(positions) == 1 else F.explode(F.array(*map(F.lit, positions)))
    incidents = drop_header_lines(incident_lines, first_lines[0]).withColumn("date_field", position)
    summary = _summary(parse_incident_lines(incidents, F.col("date_field")), F.count("*").cast("double"), "date_field")
    att = _summary(parse_attendance_lines(drop_header_lines(attendance_lines, first_lines[1])), F.sum("row_total"))
    totals = att.where("reason is null").select("year", F.col("total").alias("measure_total"))
    align = S.align_by_year if by == "year" else S.align_by_position
    reports = []
    for number in positions:
        inc = summary.where(F.col("date_field") == number)
        counts = S.filter_year_range(inc.where("reason is null"), lo, hi).select("year", F.col("total").alias("event_count"))
        S.require_coverage(counts, totals)
        write_quarantine(spark, _bad_lines(inc, att), "yearly_report", quarantine_dir)
        version = write_report_csv(align(counts, totals).select("year", "event_count", "measure_total"),
                                   output_base(spark, "reports", f"yearly_report_by_{by}", output), headers)
        reports.append(read_report(spark, version))
    if isinstance(date_field, int):
        return reports[0]
    return reduce(DataFrame.unionByName, [report.select(F.lit(number).alias("date_field"), "*")
                                          for number, report in zip(positions, reports)])


def yearly_report_by_position(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    """The yearly report with the i-th event year beside the i-th measure year's total."""
    return yearly_report(spark, data_dir, by="position", **kwargs)


def strict_yearly_report(spark: SparkSession, data_dir: str, lo: int = FIRST_YEAR,
                         hi: int = LAST_YEAR, headers: tuple[str, ...] = DEFAULT_REPORT_HEADERS,
                         output: str | None = None) -> DataFrame:
    """The yearly report, refused when any line of either input is malformed.

    Every non-header line is checked whatever its year; the first bad line found is named
    in a :class:`MalformedLineError` and no report is written.
    """
    inc, att = _yearly_inputs(spark, data_dir)
    first_bad = _bad_lines(inc, att).limit(1).collect()
    if first_bad:
        row = first_bad[0]
        raise MalformedLineError(
            f"malformed {row['source']} line {row['file_name']}:{row['line_no']} ({row['reason']})")
    counts, totals = _yearly_series(inc, att, lo, hi)
    S.require_coverage(counts, totals)
    version = write_report_csv(S.align_by_year(counts, totals)
                               .select("year", "event_count", "measure_total"),
                               output_base(spark, "reports", "yearly_report_strict", output),
                               headers)
    return read_report(spark, version)


def yearly_chart_table(spark: SparkSession, data_dir: str, lo: int = FIRST_YEAR,
                       hi: int = LAST_YEAR, divisor: float = 1000.0,
                       output: str | None = None) -> DataFrame:
    """Both yearly series stacked for charting, each with its own years, written as a table."""
    inc, att = _yearly_inputs(spark, data_dir)
    counts, totals = _yearly_series(inc, att, lo, hi)
    chart = S.chart_series(counts, totals, divisor=divisor)
    chart = chart.withColumn("year_number", F.col("year").try_cast("int").cast("double"))
    version = write_table_version(chart.coalesce(1),
                                  output_base(spark, "tables", "yearly_chart_series", output))
    return spark.read.parquet(version)


def yearly_line_correlation(spark: SparkSession, data_dir: str, lo: int = FIRST_YEAR,
                            hi: int = LAST_YEAR) -> DataFrame:
    """Pearson correlation of the yearly report's two series, paired by year."""
    inc, att = _yearly_inputs(spark, data_dir)
    counts, totals = _yearly_series(inc, att, lo, hi)
    report = S.align_by_year(counts, totals)
    return report.agg(pair_count("event_count", "measure_total").alias("n_years"),
                      pearson_r("event_count", "measure_total").alias("pearson_r"))


def report_csv_lines(spark: SparkSession, data_dir: str, lo: int = FIRST_YEAR,
                     hi: int = LAST_YEAR, headers: tuple[str, ...] = ("year", "event", "measure"),
                     output: str | None = None) -> DataFrame:
    """Write the yearly report as one CSV file and return its lines (``line_no``, ``text``)."""
    inc, att = _yearly_inputs(spark, data_dir)
    counts, totals = _yearly_series(inc, att, lo, hi)
    S.require_coverage(counts, totals)
    version = write_report_csv(S.align_by_year(counts, totals)
                               .select("year", "event_count", "measure_total"),
                               output_base(spark, "reports", "report_csv", output), headers)
    return read_report_lines(spark, version)


def archive_exports(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Restore every export file byte for byte and list sizes and checksums to verify them by."""
    return archive_files(scan_text_lines(spark, data_dir), new_version_dir(output_base(spark, "archives", "exports", output)))


def profile_incident_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each field of the incident exports holds, to find the date field and judge the data.

    Lines are split on every comma, as the yearly report does. Equal texts in a field are
    counted first, so the patterns run once per text and distinct texts are exact.
    """
    lines = read_line_table(spark, data_dir, INCIDENT_LINES)
    headers = file_headers(lines)
    names = (headers.agg(F.min_by("header", "file_name").alias("header"))
             .select(F.posexplode(ff.split_fields("header")).alias("at", "name")))
    texts = (drop_header_lines(lines, headers).where(F.col("line") != "")
             .select(F.posexplode(ff.split_fields("line")).alias("at", "text"))
             .groupBy("at", "text").agg(F.count("*").alias("n")))

    def lines_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    text = F.col("text")
    usable = ff.strict_year_int(ff.year_from_slash_date("text")).isNotNull()
    return (texts.groupBy("at")
            .agg(F.sum("n").alias("lines"), lines_where(text == "").alias("empty"),
                 F.count_if(text != "").alias("distinct_values"),
                 lines_where(text.rlike(ff.YEAR_PATTERN)).alias("integers"), lines_where(usable).alias("usable_dates"))
            .join(names, "at", "left")
            .select((F.col("at") + 1).alias("position"), "name", "lines", "empty", "distinct_values", "integers", "usable_dates"))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements of what the jobs above return, over views named after the tables.
# They parse the lines with DuckDB's own list and regex functions, so they check the
# Spark parsing independently. Lists are 1-based here.

EXPORT_LINE_PARSING_SQL = r"""
WITH inc_hdr AS (
  SELECT file_name, arg_min(line, line_no) AS header FROM incident_lines GROUP BY file_name
), inc AS (
  SELECT l.file_name, l.line_no, l.line, string_split(l.line, ',') AS f
  FROM incident_lines l JOIN inc_hdr h USING (file_name) WHERE l.line <> h.header
), inc_y AS (
  SELECT *, string_split(f[3], '/')[3] AS year FROM inc
), inc_p AS (
  SELECT *,
    CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year_int,
    CASE WHEN f[3] IS NULL THEN 'no_date'
         WHEN year IS NULL THEN 'no_year'
         WHEN NOT regexp_full_match(year, '[+-]?[0-9]+') OR TRY_CAST(year AS INTEGER) IS NULL
           THEN 'bad_year' END AS reason
  FROM inc_y
), att_hdr AS (
  SELECT file_name, arg_min(line, line_no) AS header FROM attendance_lines GROUP BY file_name
), att AS (
  SELECT l.file_name, l.line_no, l.line, string_split(l.line, ',') AS f
  FROM attendance_lines l JOIN att_hdr h USING (file_name) WHERE l.line <> h.header
), att_y AS (
  SELECT *, split_part(split_part(line, ',', 1), '-', 1) AS year, f[2:] AS cells FROM att
), att_c AS (
  SELECT *,
    CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year_int,
    list_position(list_transform(cells, lambda x: x <> '' AND NOT regexp_full_match(
        x, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')), true) AS bad_pos,
    coalesce(list_sum(list_transform(cells, lambda x: CASE WHEN x = '' THEN 0.0
        ELSE TRY_CAST(trim(x) AS DOUBLE) END)), 0.0) AS total
  FROM att_y
), att_p AS (
  SELECT *,
    CASE WHEN year_int IS NULL THEN 'bad_year'
         WHEN bad_pos IS NOT NULL THEN 'bad_cell' END AS reason,
    CAST(CASE WHEN year_int IS NULL THEN 1 WHEN bad_pos IS NOT NULL THEN bad_pos + 1 END AS INTEGER)
      AS bad_field,
    CASE WHEN bad_pos IS NULL THEN total END AS row_total
  FROM att_c
), counts AS (
  SELECT year, CAST(count(*) AS DOUBLE) AS event_count FROM inc_p
  WHERE reason IS NULL AND year_int BETWEEN 2014 AND 2018 GROUP BY year
), totals AS (
  SELECT year, sum(row_total) AS measure_total FROM att_p WHERE reason IS NULL GROUP BY year
)
"""

YEARLY_REPORT_SQL = EXPORT_LINE_PARSING_SQL + """
SELECT year, event_count, measure_total FROM counts LEFT JOIN totals USING (year)"""

YEARLY_REPORT_BY_POSITION_SQL = EXPORT_LINE_PARSING_SQL + """
SELECT c.year, event_count, measure_total
FROM (SELECT *, row_number() OVER (ORDER BY year) AS p FROM counts) c
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY year) AS p FROM totals) t USING (p)"""

YEARLY_CHART_SERIES_SQL = EXPORT_LINE_PARSING_SQL + """
SELECT 'events' AS series, year, CAST(CAST(year AS INTEGER) AS DOUBLE) AS year_number,
       event_count AS value, event_count / 1000 AS thousands FROM counts
UNION ALL
SELECT 'measures', year, CAST(CAST(year AS INTEGER) AS DOUBLE), measure_total,
       measure_total / 1000 FROM totals"""

YEARLY_CORRELATION_SQL = EXPORT_LINE_PARSING_SQL + """
SELECT count(measure_total) AS n_years,
       CASE WHEN stddev_samp(event_count) FILTER (WHERE measure_total IS NOT NULL) > 0
             AND stddev_samp(measure_total) > 0
            THEN round(corr(event_count, measure_total), 6) END AS pearson_r
FROM counts LEFT JOIN totals USING (year)"""

REPORT_CSV_LINES_SQL = EXPORT_LINE_PARSING_SQL + """
SELECT 1 AS line_no, 'year,event,measure' AS text
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY year) AS INTEGER),
       year || ',' || CAST(event_count AS VARCHAR) || ',' || CAST(measure_total AS VARCHAR)
FROM counts LEFT JOIN totals USING (year)"""

SCANNED_LINES_SQL = """
SELECT 'incidents' AS source, file_name, line_no, line FROM incident_lines
UNION ALL SELECT 'attendance', file_name, line_no, line FROM attendance_lines"""

LINES_WITHOUT_HEADERS_SQL = EXPORT_LINE_PARSING_SQL + """
SELECT 'incidents' AS source, file_name, line_no, line FROM inc
UNION ALL SELECT 'attendance', file_name, line_no, line FROM att"""

OCCURRENCE_DATE_FIELD_SQL = """
SELECT file_name, line_no, string_split(line, ',')[3] AS field FROM incident_lines"""

INCIDENT_LINE_YEARS_SQL = EXPORT_LINE_PARSING_SQL + """
SELECT file_name, line_no, year, year_int FROM inc_p"""

ATTENDANCE_LINE_YEARS_SQL = EXPORT_LINE_PARSING_SQL + """
SELECT file_name, line_no, year, year_int FROM att_c"""

ATTENDANCE_CELLS_SQL = EXPORT_LINE_PARSING_SQL + r"""
SELECT file_name, line_no, CAST(pos + 1 AS INTEGER) AS position, cell,
  CASE WHEN regexp_full_match(cell, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
       THEN TRY_CAST(trim(cell) AS DOUBLE) END AS value,
  CASE WHEN cell = '' THEN 'empty'
       WHEN regexp_full_match(cell, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
       THEN 'number' ELSE 'bad' END AS kind
FROM (SELECT file_name, line_no, unnest(cells) AS cell,
             unnest(range(1, len(cells) + 1)) AS pos FROM att_y)"""

ATTENDANCE_LINE_TOTALS_SQL = EXPORT_LINE_PARSING_SQL + """
SELECT file_name, line_no, year, CASE WHEN bad_pos IS NULL THEN total END AS row_total FROM att_c"""

KEYED_ROWS_SQL = EXPORT_LINE_PARSING_SQL + """
SELECT 'incidents' AS source, file_name, line_no, year, CAST(NULL AS DOUBLE) AS row_total
FROM inc_p WHERE reason IS NULL
UNION ALL
SELECT 'attendance', file_name, line_no, year, row_total FROM att_p WHERE reason IS NULL"""

INCIDENT_LINES_IN_PERIOD_SQL = EXPORT_LINE_PARSING_SQL + """
SELECT file_name, line_no, line, year FROM inc_p
WHERE reason IS NULL AND year_int BETWEEN 2014 AND 2018"""

INCIDENT_LINE_PROBLEMS_SQL = EXPORT_LINE_PARSING_SQL + """
SELECT file_name, line_no, line, reason FROM inc_p WHERE reason IS NOT NULL"""

ATTENDANCE_LINE_PROBLEMS_SQL = EXPORT_LINE_PARSING_SQL + """
SELECT file_name, line_no, line, reason, bad_field FROM att_p WHERE reason IS NOT NULL"""

DISTINCT_REPORTS_BY_YEAR_SQL = EXPORT_LINE_PARSING_SQL + """
SELECT year, count(*) AS line_count, count(DISTINCT f[1]) AS distinct_reports,
       count(*) - count(DISTINCT line) AS repeated_lines
FROM inc_p WHERE reason IS NULL AND year_int BETWEEN 2014 AND 2018 GROUP BY year"""

# The incremental report converges to the yearly report, with a null total for a year
# whose visitor figures are missing instead of an error.
INCREMENTAL_YEARLY_REPORT_SQL = YEARLY_REPORT_SQL

ARCHIVE_EXPORTS_SQL = """
WITH l AS (
  SELECT 'incidents' AS source, * FROM incident_lines UNION ALL SELECT 'attendance', * FROM attendance_lines
), f AS (
  SELECT source, file_name, count(*) AS lines, string_agg(line || chr(10), '' ORDER BY line_no) AS content FROM l GROUP BY 1, 2
)
SELECT source, file_name, lines, octet_length(encode(content)) AS bytes, sha256(content) AS sha256 FROM f"""

PROFILE_INCIDENT_FIELDS_SQL = EXPORT_LINE_PARSING_SQL + """
, h AS (SELECT string_split(arg_min(header, file_name), ',') AS names FROM inc_hdr),
x AS (SELECT unnest(f) AS text, generate_subscripts(f, 1) AS position FROM inc WHERE line <> '')
SELECT position, any_value(h.names[position]) AS name, count(*) AS lines, count(*) FILTER (WHERE text = '') AS empty,
       count(DISTINCT text) FILTER (WHERE text <> '') AS distinct_values,
       count(*) FILTER (WHERE regexp_full_match(text, '[+-]?[0-9]+')) AS integers,
       count(*) FILTER (WHERE regexp_full_match(string_split(text, '/')[3], '[+-]?[0-9]+')
                        AND TRY_CAST(string_split(text, '/')[3] AS INTEGER) IS NOT NULL) AS usable_dates
FROM x, h GROUP BY position"""
