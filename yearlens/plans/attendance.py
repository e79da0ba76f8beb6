"""Visitor figures: current published values and what they say per venue, area and month.

``attendance`` holds monthly figures per venue and channel, restated by later loads and
sometimes reloaded as exact copies. :func:`current_attendance_figures` keeps each figure's
latest load (ties to the greater ``reading_id``); every job below builds on it. Null
visitor values add nothing to sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearlens.operators.stats import ols_intercept, ols_slope, pair_count
from yearlens.operators.versions import FIGURE_KEY, current_figures
from yearlens.sources.tables import read_table

GRID_FIRST_MONTH = "2010-01-01"
GRID_LAST_MONTH = "2024-12-01"

FIGURE_COLUMNS = ("reading_id", "venue_id", "month_start", "channel", "visitors", "loaded_at")


def current_attendance_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (venue, month, channel) figure's latest load."""
    return current_figures(read_table(spark, data_dir, "attendance", FIGURE_COLUMNS))


def current_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current figure per venue, month and channel, flagged when it was ever restated."""
    attendance = read_table(spark, data_dir, "attendance", FIGURE_COLUMNS)
    order = F.struct("loaded_at", "reading_id")
    chosen = F.max_by(F.struct("visitors", "reading_id", "loaded_at"), order)
    return (attendance.groupBy(*FIGURE_KEY)
            .agg(chosen.alias("_c"), F.count_distinct("reading_id").alias("_readings"))
            .select(*FIGURE_KEY, "_c.visitors", "_c.reading_id", "_c.loaded_at",
                    (F.col("_readings") > 1).alias("restated")))


def _sum_visitors(name="visitors"):
    return F.coalesce(F.sum("visitors"), F.lit(0)).cast("bigint").alias(name)


def venue_attendance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per venue and calendar year, with the number of months reported."""
    figures = current_attendance_figures(spark, data_dir)
    return (figures.groupBy("venue_id", F.year("month_start").alias("year"))
            .agg(_sum_visitors(),
                 F.count_distinct(F.when(F.col("visitors").isNotNull(), F.col("month_start")))
                 .cast("int").alias("months_reported")))


def _venues(spark, data_dir, cols=("venue_id", "area_id")):
    return read_table(spark, data_dir, "venues", cols)


def attendance_by_area_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors to the venues of each police area, per calendar year."""
    figures = current_attendance_figures(spark, data_dir).join(
        _venues(spark, data_dir), "venue_id")
    sums = (figures.groupBy("area_id", F.year("month_start").alias("year"))
            .agg(F.count_distinct("venue_id").alias("venues"), _sum_visitors()))
    names = read_table(spark, data_dir, "areas", ["area_id", "area_name"])
    return sums.join(names, "area_id", "left").select("area_id", "area_name", "year", "venues",
                                                      "visitors")


def attendance_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per year and channel, with each channel's share of the year."""
    sums = (current_attendance_figures(spark, data_dir)
            .groupBy(F.year("month_start").alias("year"), "channel").agg(_sum_visitors()))
    total = F.sum("visitors").over(Window.partitionBy("year"))
    return sums.select("year", "channel", "visitors",
                       F.when(total != 0, F.col("visitors") / total).cast("double").alias("share"))


def venue_yearly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per venue and year over years with figures (``venue_id, year, visitors``)."""
    return (current_attendance_figures(spark, data_dir)
            .groupBy("venue_id", F.year("month_start").alias("year")).agg(_sum_visitors()))


def venue_rank_by_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most visited venues of each year with names, share and rank, ties kept."""
    yearly = venue_yearly_visitors(spark, data_dir)
    # The rank stands alone in its window, so each task forwards only its own top venues.
    by_visitors = Window.partitionBy("year").orderBy(F.col("visitors").desc())
    totals = yearly.groupBy(F.col("year").alias("_year")).agg(F.sum("visitors").alias("_total"))
    ranked = (yearly.withColumn("rank", F.rank().over(by_visitors)).where(F.col("rank") <= k)
              .withColumn("rank", F.col("rank").cast("int"))
              .join(totals, F.col("year") == F.col("_year"))
              .withColumn("share", F.try_divide(F.col("visitors").cast("double"), "_total")))
    names = _venues(spark, data_dir, ("venue_id", "venue_name"))
    return ranked.join(names, "venue_id", "left").select("year", "venue_id", "venue_name",
                                                         "visitors", "rank", "share")


def monthly_venue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per venue and month summed over channels; months of only nulls left out."""
    return (current_attendance_figures(spark, data_dir)
            .where(F.col("visitors").isNotNull())
            .groupBy("venue_id", "month_start")
            .agg(F.sum("visitors").cast("bigint").alias("visitors")))


def attendance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months (2010-01 to 2024-12) a venue was open but has no reported visitor figure."""
    venues = _venues(spark, data_dir, ("venue_id", "opened_on", "closed_on"))
    months = F.explode(F.sequence(F.to_date(F.lit(GRID_FIRST_MONTH)), F.to_date(F.lit(GRID_LAST_MONTH)),
                                  F.expr("INTERVAL 1 MONTH")))
    open_months = (venues.select("venue_id", "opened_on", "closed_on", months.alias("month_start"))
                   .where((F.col("opened_on") <= F.last_day("month_start"))
                          & (F.col("closed_on").isNull() | (F.col("closed_on") > F.col("month_start"))))
                   .select("venue_id", "month_start"))
    reported = (current_attendance_figures(spark, data_dir)
                .where(F.col("visitors").isNotNull()).select("venue_id", "month_start"))
    return open_months.join(reported, ["venue_id", "month_start"], "left_anti")


def attendance_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Months whose total lies more than ``threshold`` standard deviations from the venue mean."""
    monthly = monthly_venue_totals(spark, data_dir)
    stats = (monthly.groupBy("venue_id")
             .agg(F.avg("visitors").alias("mean"), F.stddev_samp("visitors").alias("std"))
             .where(F.col("std").isNotNull() & (F.col("std") > 0)))
    z = (F.col("visitors") - F.col("mean")) / F.col("std")
    return (monthly.join(stats, "venue_id")
            .select("venue_id", "month_start", "visitors", "mean", "std", z.alias("z"))
            .where(F.abs(F.col("z")) > threshold))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each venue's average visitors per calendar month relative to its overall monthly mean."""
    monthly = monthly_venue_totals(spark, data_dir)
    by_month = (monthly.groupBy("venue_id", F.month("month_start").alias("month"))
                .agg(F.avg("visitors").alias("mean_visitors")))
    overall = monthly.groupBy("venue_id").agg(F.avg("visitors").alias("_overall"))
    return (by_month.join(overall, "venue_id")
            .select("venue_id", F.col("month").cast("int").alias("month"), "mean_visitors",
                    F.when(F.col("_overall") != 0, F.col("mean_visitors") / F.col("_overall"))
                    .alias("index")))


def attendance_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each venue's least-squares line of yearly visitors against the year."""
    yearly = venue_yearly_visitors(spark, data_dir)
    return (yearly.groupBy("venue_id")
            .agg(pair_count("year", "visitors").alias("n_years"),
                 ols_slope("year", "visitors").alias("slope"),
                 ols_intercept("year", "visitors").alias("intercept")))


def sum_visitors_by_year(spark: SparkSession, data_dir: str, current: bool = False) -> DataFrame:
    """Visitors per calendar year (``year, measure_total`` as double).

    ``current=False`` sums every row, restatements and reloads included, the way the
    line report totals its measure lines; ``current=True`` uses the current figures only.
    """
    rows = (current_attendance_figures(spark, data_dir) if current
            else read_table(spark, data_dir, "attendance", ["month_start", "visitors"]))
    return (rows.groupBy(F.year("month_start").cast("int").alias("year"))
            .agg(F.coalesce(F.sum(F.col("visitors").cast("double")), F.lit(0.0)).alias("measure_total")))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements of what the jobs above return, over views named after the tables.

CURRENT_FIGURES_SQL = """
WITH fig AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY venue_id, month_start, channel
                                 ORDER BY loaded_at DESC, reading_id DESC) AS _rn
    FROM attendance) WHERE _rn = 1
)
"""

CURRENT_ATTENDANCE_SQL = CURRENT_FIGURES_SQL + """
SELECT f.venue_id, f.month_start, f.channel, f.visitors, f.reading_id,
       CAST(f.loaded_at AS TIMESTAMP) AS loaded_at, r.n > 1 AS restated
FROM fig f JOIN (SELECT venue_id, month_start, channel, count(DISTINCT reading_id) AS n
                 FROM attendance GROUP BY 1, 2, 3) r USING (venue_id, month_start, channel)"""

VENUE_ATTENDANCE_BY_YEAR_SQL = CURRENT_FIGURES_SQL + """
SELECT venue_id, CAST(year(month_start) AS INTEGER) AS year,
       CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors,
       CAST(count(DISTINCT month_start) FILTER (WHERE visitors IS NOT NULL) AS INTEGER)
         AS months_reported
FROM fig GROUP BY 1, 2"""

ATTENDANCE_BY_AREA_YEAR_SQL = CURRENT_FIGURES_SQL + """
SELECT v.area_id, a.area_name, CAST(year(f.month_start) AS INTEGER) AS year,
       count(DISTINCT f.venue_id) AS venues, CAST(coalesce(sum(f.visitors), 0) AS BIGINT) AS visitors
FROM fig f JOIN venues v USING (venue_id) LEFT JOIN areas a ON a.area_id = v.area_id
GROUP BY 1, 2, 3"""

ATTENDANCE_CHANNEL_MIX_SQL = CURRENT_FIGURES_SQL + """
SELECT year, channel, visitors,
       CASE WHEN sum(visitors) OVER (PARTITION BY year) <> 0
            THEN visitors / sum(visitors) OVER (PARTITION BY year) END AS share
FROM (SELECT CAST(year(month_start) AS INTEGER) AS year, channel,
             CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors FROM fig GROUP BY 1, 2)"""

VENUE_RANK_BY_YEAR_SQL = CURRENT_FIGURES_SQL + """
, y AS (SELECT CAST(year(month_start) AS INTEGER) AS year, venue_id,
               CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors FROM fig GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY visitors DESC) AS INTEGER) AS rank,
             visitors / sum(visitors) OVER (PARTITION BY year) AS share FROM y)
SELECT r.year, r.venue_id, v.venue_name, r.visitors, r.rank, r.share
FROM r LEFT JOIN venues v USING (venue_id) WHERE r.rank <= 10"""

ATTENDANCE_GAPS_SQL = CURRENT_FIGURES_SQL + """
, m AS (SELECT v.venue_id, CAST(d AS DATE) AS month_start, v.opened_on, v.closed_on
        FROM venues v, range(DATE '2010-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d))
SELECT venue_id, month_start FROM m
WHERE opened_on <= last_day(month_start) AND (closed_on IS NULL OR closed_on > month_start)
  AND NOT EXISTS (SELECT 1 FROM fig f WHERE f.venue_id = m.venue_id
                  AND f.month_start = m.month_start AND f.visitors IS NOT NULL)"""

MONTHLY_VENUE_TOTALS_CTE = """
, mt AS (SELECT venue_id, month_start, CAST(sum(visitors) AS BIGINT) AS visitors
         FROM fig WHERE visitors IS NOT NULL GROUP BY 1, 2)
"""

ATTENDANCE_OUTLIERS_SQL = CURRENT_FIGURES_SQL + MONTHLY_VENUE_TOTALS_CTE + """
, s AS (SELECT venue_id, avg(visitors) AS mean, stddev_samp(visitors) AS std FROM mt GROUP BY 1)
SELECT mt.venue_id, mt.month_start, mt.visitors, s.mean, s.std, (mt.visitors - s.mean) / s.std AS z
FROM mt JOIN s USING (venue_id)
WHERE s.std > 0 AND abs(mt.visitors - s.mean) > 3 * s.std"""

SEASONAL_INDEX_SQL = CURRENT_FIGURES_SQL + MONTHLY_VENUE_TOTALS_CTE + """
, o AS (SELECT venue_id, avg(visitors) AS overall FROM mt GROUP BY 1)
SELECT venue_id, CAST(month(month_start) AS INTEGER) AS month, avg(visitors) AS mean_visitors,
       CASE WHEN any_value(o.overall) <> 0 THEN avg(visitors) / any_value(o.overall) END AS index
FROM mt JOIN o USING (venue_id) GROUP BY 1, 2"""

ATTENDANCE_TREND_FIT_SQL = CURRENT_FIGURES_SQL + """
, y AS (SELECT venue_id, CAST(year(month_start) AS DOUBLE) AS year,
               CAST(coalesce(sum(visitors), 0) AS DOUBLE) AS visitors FROM fig GROUP BY 1, 2)
SELECT venue_id, count(*) AS n_years,
       CASE WHEN var_samp(year) > 0 THEN regr_slope(visitors, year) END AS slope,
       CASE WHEN var_samp(year) > 0 THEN regr_intercept(visitors, year) END AS intercept
FROM y GROUP BY venue_id"""
