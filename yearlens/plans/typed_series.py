"""The yearly comparison over the typed tables.

These jobs mirror the export-line report on ``incidents`` and ``attendance``. The first
group counts every incident row and sums every attendance row, restatements and copies
included, the way the line report counts its lines; :func:`yearly_report_typed` uses the
current version of each report and figure instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearlens.operators import series as S
from yearlens.operators.stats import pair_count, pearson_r
from yearlens.plans.attendance import current_attendance_figures, sum_visitors_by_year
from yearlens.plans.incidents import current_incident_reports
from yearlens.sources.tables import read_table

FIRST_YEAR = S.STUDY_FIRST_YEAR
LAST_YEAR = S.STUDY_LAST_YEAR


def incident_rows_by_year(spark: SparkSession, data_dir: str, lo: int = FIRST_YEAR,
                          hi: int = LAST_YEAR) -> DataFrame:
    """Incident rows per year of occurrence in ``[lo, hi]``, every row counted (double)."""
    rows = read_table(spark, data_dir, "incidents", ["occurred_on"])
    # A date range (not year(...) BETWEEN) so the filter reaches the Parquet scan.
    rows = rows.where((F.col("occurred_on") >= F.make_date(F.lit(lo), F.lit(1), F.lit(1)))
                      & (F.col("occurred_on") < F.make_date(F.lit(hi + 1), F.lit(1), F.lit(1))))
    return S.count_by_year(rows.select(F.year("occurred_on").cast("int").alias("year")))


def visitor_rows_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per year over all attendance rows and all years (``year, measure_total``)."""
    return sum_visitors_by_year(spark, data_dir, current=False)


def sorted_visitor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly visitor totals in ascending year order with an explicit ``position``."""
    return S.sort_by_year(visitor_rows_by_year(spark, data_dir)).select(
        "position", "year", "measure_total")


def scaled_visitor_totals(spark: SparkSession, data_dir: str, divisor: float = 1000.0) -> DataFrame:
    """Yearly visitor totals and the same in thousands, unrounded."""
    from yearlens.functions.fields import scale_values
    totals = visitor_rows_by_year(spark, data_dir)
    return totals.select("year", "measure_total",
                         scale_values("measure_total", divisor).alias("thousands"))


def _series(spark, data_dir, lo, hi):
    counts = incident_rows_by_year(spark, data_dir, lo, hi)
    totals = visitor_rows_by_year(spark, data_dir)
    return counts, totals


def aligned_series(spark: SparkSession, data_dir: str, lo: int = FIRST_YEAR,
                   hi: int = LAST_YEAR) -> DataFrame:
    """Each incident year in the period beside the same year's visitor total."""
    counts, totals = _series(spark, data_dir, lo, hi)
    return S.align_by_year(counts, totals).select("year", "event_count", "measure_total")


def positionally_aligned_series(spark: SparkSession, data_dir: str, lo: int = FIRST_YEAR,
                                hi: int = LAST_YEAR) -> DataFrame:
    """The i-th incident year beside the i-th attendance year's total (positional pairing)."""
    counts, totals = _series(spark, data_dir, lo, hi)
    return S.align_by_position(counts, totals)


def stacked_chart_series(spark: SparkSession, data_dir: str, lo: int = FIRST_YEAR,
                         hi: int = LAST_YEAR) -> DataFrame:
    """Both yearly series stacked for charting, each with its own years."""
    counts, totals = _series(spark, data_dir, lo, hi)
    return S.chart_series(counts, totals)


def chart_series_in_period(spark: SparkSession, data_dir: str, lo: int = FIRST_YEAR,
                           hi: int = LAST_YEAR) -> DataFrame:
    """Both yearly series stacked for charting, both cut to the study period."""
    counts, totals = _series(spark, data_dir, lo, hi)
    totals = totals.where(F.col("year").between(lo, hi))
    return S.chart_series(counts, totals)


def aligned_series_correlation(spark: SparkSession, data_dir: str, lo: int = FIRST_YEAR,
                               hi: int = LAST_YEAR) -> DataFrame:
    """Pearson correlation of yearly incident rows and visitor totals paired by year."""
    report = aligned_series(spark, data_dir, lo, hi)
    return report.agg(pair_count("event_count", "measure_total").alias("n_years"),
                      pearson_r("event_count", "measure_total").alias("pearson_r"))


def area_missing_years(spark: SparkSession, data_dir: str, lo: int = FIRST_YEAR,
                       hi: int = LAST_YEAR) -> DataFrame:
    """Per area: period years with incidents but no attendance row from the area's venues."""
    events = (read_table(spark, data_dir, "incidents", ["area_id", "occurred_on"])
              .where((F.col("occurred_on") >= F.make_date(F.lit(lo), F.lit(1), F.lit(1)))
                     & (F.col("occurred_on") < F.make_date(F.lit(hi + 1), F.lit(1), F.lit(1))))
              .select("area_id", F.year("occurred_on").cast("int").alias("year"))
              .distinct())
    venues = read_table(spark, data_dir, "venues", ["venue_id", "area_id"])
    measures = (read_table(spark, data_dir, "attendance", ["venue_id", "month_start"])
                .join(venues, "venue_id")
                .select("area_id", F.year("month_start").cast("int").alias("year"))
                .distinct())
    return events.join(measures, ["area_id", "year"], "left_anti")


def yearly_report_typed(spark: SparkSession, data_dir: str, lo: int = FIRST_YEAR,
                        hi: int = LAST_YEAR) -> DataFrame:
    """Distinct current reports per occurrence year beside current visitor totals."""
    reports = (current_incident_reports(spark, data_dir, [])
               .where(F.col("year").between(lo, hi)))
    # One row per report after taking current versions, so a row count is a distinct count.
    counts = reports.groupBy("year").agg(F.count(F.lit(1)).alias("event_count"))
    figures = current_attendance_figures(spark, data_dir)
    totals = (figures.groupBy(F.year("month_start").cast("int").alias("year"))
              .agg(F.coalesce(F.sum(F.col("visitors").cast("double")), F.lit(0.0)).alias("measure_total")))
    return counts.join(totals, "year", "left").select(
        F.col("year").cast("int").alias("year"), "event_count", "measure_total")


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements of what the jobs above return, over views named after the tables.

TYPED_SERIES_SQL = """
WITH counts AS (
  SELECT CAST(year(occurred_on) AS INTEGER) AS year, CAST(count(*) AS DOUBLE) AS event_count
  FROM incidents WHERE year(occurred_on) BETWEEN 2014 AND 2018 GROUP BY 1
), totals AS (
  SELECT CAST(year(month_start) AS INTEGER) AS year,
         coalesce(sum(CAST(visitors AS DOUBLE)), 0.0) AS measure_total
  FROM attendance GROUP BY 1
)
"""

INCIDENT_ROWS_BY_YEAR_SQL = TYPED_SERIES_SQL + "SELECT * FROM counts"
VISITOR_ROWS_BY_YEAR_SQL = TYPED_SERIES_SQL + "SELECT * FROM totals"
SORTED_VISITOR_TOTALS_SQL = TYPED_SERIES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS position, year, measure_total
FROM totals"""
SCALED_VISITOR_TOTALS_SQL = TYPED_SERIES_SQL + """
SELECT year, measure_total, measure_total / 1000 AS thousands FROM totals"""
ALIGNED_SERIES_SQL = TYPED_SERIES_SQL + """
SELECT year, event_count, measure_total FROM counts LEFT JOIN totals USING (year)"""
POSITIONALLY_ALIGNED_SERIES_SQL = TYPED_SERIES_SQL + """
SELECT c.year, event_count, measure_total
FROM (SELECT *, row_number() OVER (ORDER BY year) AS p FROM counts) c
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY year) AS p FROM totals) t USING (p)"""
STACKED_CHART_SERIES_SQL = TYPED_SERIES_SQL + """
SELECT 'events' AS series, CAST(year AS VARCHAR) AS year, CAST(year AS DOUBLE) AS year_number,
       event_count AS value, event_count / 1000 AS thousands FROM counts
UNION ALL
SELECT 'measures', CAST(year AS VARCHAR), CAST(year AS DOUBLE), measure_total,
       measure_total / 1000 FROM totals"""
CHART_SERIES_IN_PERIOD_SQL = STACKED_CHART_SERIES_SQL.replace(
    "FROM totals", "FROM totals WHERE year BETWEEN 2014 AND 2018")
ALIGNED_SERIES_CORRELATION_SQL = TYPED_SERIES_SQL + """
SELECT count(measure_total) AS n_years,
       CASE WHEN stddev_samp(event_count) FILTER (WHERE measure_total IS NOT NULL) > 0
             AND stddev_samp(measure_total) > 0
            THEN round(corr(event_count, measure_total), 6) END AS pearson_r
FROM counts LEFT JOIN totals USING (year)"""

AREA_MISSING_YEARS_SQL = """
SELECT DISTINCT area_id, CAST(year(occurred_on) AS INTEGER) AS year FROM incidents
WHERE year(occurred_on) BETWEEN 2014 AND 2018
EXCEPT
SELECT DISTINCT v.area_id, CAST(year(a.month_start) AS INTEGER)
FROM attendance a JOIN venues v USING (venue_id)"""

YEARLY_REPORT_TYPED_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY updated_at DESC) AS rn
                 FROM incidents) WHERE rn = 1
), fig AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, month_start, channel
                                              ORDER BY loaded_at DESC, reading_id DESC) AS rn
                 FROM attendance) WHERE rn = 1
), c AS (
  SELECT CAST(year(occurred_on) AS INTEGER) AS year, count(DISTINCT report_id) AS event_count
  FROM cur WHERE year(occurred_on) BETWEEN 2014 AND 2018 GROUP BY 1
), t AS (
  SELECT CAST(year(month_start) AS INTEGER) AS year,
         coalesce(sum(CAST(visitors AS DOUBLE)), 0.0) AS measure_total FROM fig GROUP BY 1
)
SELECT year, event_count, measure_total FROM c LEFT JOIN t USING (year)"""
