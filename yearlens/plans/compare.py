"""Crime reports set beside visitor figures: per area, per month, with lags, as a fitted line.

Both sides are reduced to small series first (current reports per area and year or per
month; current figures per area and year or per month) and only then joined, so the join
and the statistics run on a few thousand rows however large the inputs are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearlens.operators.stats import (ols_intercept, ols_slope, pair_count, pearson_r,
                                      r_squared)
from yearlens.plans.attendance import current_attendance_figures
from yearlens.plans.incidents import (GRID_FIRST_YEAR, GRID_LAST_YEAR, area_year_grid,
                                      current_incident_reports)
from yearlens.sources.tables import read_table

LAGS = (-2, -1, 0, 1, 2)


def _area_year_visitors(spark, data_dir):
    venues = read_table(spark, data_dir, "venues", ["venue_id", "area_id"])
    return (current_attendance_figures(spark, data_dir).join(venues, "venue_id")
            .groupBy("area_id", F.year("month_start").cast("int").alias("year"))
            .agg(F.coalesce(F.sum("visitors"), F.lit(0)).cast("bigint").alias("visitors")))


def area_incidents_vs_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and year 2010-2024: current reports (0 if none) and venue visitors.

    Visitors are null where the area's venues have no figures in the year.
    """
    incidents = (current_incident_reports(spark, data_dir, ["area_id"])
                 .where(F.col("year").between(GRID_FIRST_YEAR, GRID_LAST_YEAR))
                 .groupBy("area_id", "year").agg(F.count(F.lit(1)).alias("incidents")))
    grid = area_year_grid(spark, data_dir)
    return (grid.join(incidents, ["area_id", "year"], "left")
            .join(_area_year_visitors(spark, data_dir), ["area_id", "year"], "left")
            .select("area_id", "year",
                    F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
                    "visitors"))


def correlation_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, Pearson correlation of yearly reports with yearly venue visitors."""
    cells = area_incidents_vs_attendance(spark, data_dir)
    return cells.groupBy("area_id").agg(pair_count("incidents", "visitors").alias("n_years"),
                                        pearson_r("incidents", "visitors").alias("pearson_r"))


def monthly_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide correlation of monthly reports with monthly visitors, 2010-01 to 2024-12."""
    lo = F.lit(f"{GRID_FIRST_YEAR}-01-01").cast("date")
    hi = F.lit(f"{GRID_LAST_YEAR}-12-01").cast("date")
    incidents = (current_incident_reports(spark, data_dir, [])
                 .groupBy(F.trunc("occurred_on", "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("incidents")))
    visitors = (current_attendance_figures(spark, data_dir)
                .groupBy(F.col("month_start").alias("month"))
                .agg(F.coalesce(F.sum("visitors"), F.lit(0)).alias("visitors")))
    pairs = incidents.join(visitors, "month").where(F.col("month").between(lo, hi))
    return pairs.agg(pair_count("incidents", "visitors").alias("n_months"),
                     pearson_r("incidents", "visitors").alias("pearson_r"))


def lagged_correlation(spark: SparkSession, data_dir: str, lags=LAGS) -> DataFrame:
    """Correlation of yearly reports with visitors ``lag`` years later, for each lag."""
    incidents = (current_incident_reports(spark, data_dir, [])
                 .groupBy("year").agg(F.count(F.lit(1)).alias("incidents")))
    visitors = (current_attendance_figures(spark, data_dir)
                .groupBy(F.year("month_start").cast("int").alias("v_year"))
                .agg(F.coalesce(F.sum("visitors"), F.lit(0)).alias("visitors")))
    shifted = incidents.select("year", "incidents",
                               F.explode(F.array(*[F.lit(int(l)) for l in lags])).alias("lag"))
    pairs = shifted.join(visitors, F.col("v_year") == F.col("year") + F.col("lag"))
    result = pairs.groupBy("lag").agg(pair_count("incidents", "visitors").alias("n_years"),
                                      pearson_r("incidents", "visitors").alias("pearson_r"))
    lag_values = F.array(*[F.lit(int(lag)) for lag in lags])
    every_lag = spark.range(1).select(F.explode(lag_values).alias("lag"))
    return (every_lag.join(result, "lag", "left")
            .select(F.col("lag").cast("int").alias("lag"),
                    F.coalesce("n_years", F.lit(0)).cast("bigint").alias("n_years"), "pearson_r"))


def visitors_incident_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of area-year visitors on area-year reports, with its R squared."""
    points = area_incidents_vs_attendance(spark, data_dir).where(F.col("visitors").isNotNull())
    n = pair_count("incidents", "visitors")
    return points.agg(n.alias("n"),
                      ols_slope("incidents", "visitors").alias("slope"),
                      ols_intercept("incidents", "visitors").alias("intercept"),
                      r_squared("incidents", "visitors").alias("r2"))


def circular_shift_test(series: DataFrame, key: str) -> DataFrame:
    """Is the correlation of two monthly series more than chance? One row per ``key``.

    ``series`` has ``month_start``, ``visitors`` and ``reports``, one row per key and month.
    Turning one series against the other keeps the shape of both and breaks only what ties
    them together in time, so the share of turns that correlate as strongly as the real
    pairing is the chance of such a result. Each turn costs one pass over a key's months.
    """
    def centred(name):
        values = F.transform("points", lambda point: point[name].cast("double"))
        mean = F.aggregate(values, F.lit(0.0), lambda total, value: total + value) / F.size("points")
        return F.transform(F.arrays_zip(values.alias("v"), F.array_repeat(mean, F.size("points")).alias("mean")),
                           lambda pair: pair["v"] - pair["mean"])

    def dot(left, right):
        return F.aggregate(F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda total, value: total + value)

    n = F.size("points")
    points = (series.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("month_start", "visitors", "reports"))).alias("points"),
                                      (F.min("visitors") < F.max("visitors")).alias("_v"),
                                      (F.min("reports") < F.max("reports")).alias("_r"))
              .withColumn("n_months", n.cast("bigint"))
              .withColumn("_usable", (n >= 3) & F.col("_v") & F.col("_r"))
              .withColumn("visitors", centred("visitors")).withColumn("reports", centred("reports")))
    turn = F.col("shift")
    turned = F.concat(F.slice("visitors", turn + 1, F.size("visitors")), F.slice("visitors", F.lit(1), turn))
    scale = F.sqrt(dot(F.col("visitors"), F.col("visitors")) * dot(F.col("reports"), F.col("reports")))
    shifts = (points.select(key, "n_months", "_usable", "visitors", "reports", F.explode(F.sequence(F.lit(0), n - 1)).alias("shift"))
              .select(key, "n_months", "shift", F.when(F.col("_usable"), F.try_divide(dot(F.col("reports"), turned), scale)).alias("r")))
    real = F.max(F.when(F.col("shift") == 0, F.col("r"))).over(Window.partitionBy(key))
    return (shifts.withColumn("real", real).groupBy(F.col(key), "n_months", "real")
            .agg(F.avg((F.abs("r") >= F.abs("real") - 1e-9).cast("int")).alias("p_value"))
            .select(key, "n_months", F.round("real", 6).alias("pearson_r"), "p_value"))


def correlation_shift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significance of the monthly correlation of reports with visitors, per area and for the city.

    The city is the row without an area. Months without any visitor figure are left out.
    """
    venues = read_table(spark, data_dir, "venues", ["venue_id", "area_id"])
    areas = read_table(spark, data_dir, "areas", ["area_id"]).withColumn("series", F.col("area_id").cast("string"))
    visitors = (current_attendance_figures(spark, data_dir)
                .where(F.col("visitors").isNotNull()
                       & F.col("month_start").between(F.lit(f"{GRID_FIRST_YEAR}-01-01"), F.lit(f"{GRID_LAST_YEAR}-12-31")))
                .join(venues, "venue_id", "left")
                .groupBy("area_id", "month_start").agg(F.sum("visitors").alias("visitors")))
    reports = (current_incident_reports(spark, data_dir, ["area_id"])
               .groupBy("area_id", F.trunc("occurred_on", "month").alias("month_start")).agg(F.count("*").alias("reports")))

    def with_city(counts, name):
        """Counts of the listed areas, and of everything under the name ``city``."""
        return (counts.join(areas, "area_id").select("series", "month_start", name)
                .unionByName(counts.groupBy("month_start").agg(F.sum(name).alias(name)).withColumn("series", F.lit("city"))))

    series = (with_city(visitors, "visitors").join(with_city(reports, "reports"), ["series", "month_start"], "left")
              .fillna(0, ["reports"]))
    wanted = areas.unionByName(spark.range(1).select(F.lit(None).cast("bigint").alias("area_id"), F.lit("city").alias("series")))
    return (wanted.join(circular_shift_test(series, "series"), "series", "left")
            .select("area_id", F.coalesce("n_months", F.lit(0)).alias("n_months"), "pearson_r", "p_value"))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements of what the jobs above return, over views named after the tables.

AREA_INCIDENTS_VS_ATTENDANCE_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY updated_at DESC) AS rn
                 FROM incidents) WHERE rn = 1
), fig AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, month_start, channel
                                              ORDER BY loaded_at DESC, reading_id DESC) AS rn
                 FROM attendance) WHERE rn = 1
), g AS (SELECT area_id, CAST(y AS INTEGER) AS year FROM areas, range(2010, 2025) t(y)
), n AS (SELECT area_id, CAST(year(occurred_on) AS INTEGER) AS year, count(*) AS incidents
         FROM cur GROUP BY 1, 2
), v AS (SELECT v.area_id, CAST(year(f.month_start) AS INTEGER) AS year,
                CAST(coalesce(sum(f.visitors), 0) AS BIGINT) AS visitors
         FROM fig f JOIN venues v USING (venue_id) GROUP BY 1, 2
), cells AS (
  SELECT g.area_id, g.year, coalesce(n.incidents, 0) AS incidents, v.visitors
  FROM g LEFT JOIN n USING (area_id, year) LEFT JOIN v USING (area_id, year)
)
"""

AREA_CELLS_SQL = AREA_INCIDENTS_VS_ATTENDANCE_SQL + "SELECT * FROM cells"

CORRELATION_BY_AREA_SQL = AREA_INCIDENTS_VS_ATTENDANCE_SQL + """
SELECT area_id, count(visitors) AS n_years,
       CASE WHEN stddev_samp(incidents) FILTER (WHERE visitors IS NOT NULL) > 0
             AND stddev_samp(visitors) > 0
            THEN round(corr(incidents, visitors), 6) END AS pearson_r
FROM cells GROUP BY area_id"""

VISITORS_INCIDENT_REGRESSION_SQL = AREA_INCIDENTS_VS_ATTENDANCE_SQL + """
SELECT count(*) AS n,
       CASE WHEN var_samp(incidents) > 0 THEN regr_slope(visitors, incidents) END AS slope,
       CASE WHEN var_samp(incidents) > 0 THEN regr_intercept(visitors, incidents) END AS intercept,
       CASE WHEN var_samp(incidents) > 0 THEN
         CASE WHEN var_samp(visitors) > 0 THEN regr_r2(visitors, incidents) ELSE 0.0 END END AS r2
FROM cells WHERE visitors IS NOT NULL"""

MONTHLY_CORRELATION_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY updated_at DESC) AS rn
                 FROM incidents) WHERE rn = 1
), fig AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, month_start, channel
                                              ORDER BY loaded_at DESC, reading_id DESC) AS rn
                 FROM attendance) WHERE rn = 1
), i AS (SELECT CAST(date_trunc('month', occurred_on) AS DATE) AS m, count(*) AS incidents
         FROM cur GROUP BY 1
), v AS (SELECT month_start AS m, coalesce(sum(visitors), 0) AS visitors FROM fig GROUP BY 1
), p AS (SELECT * FROM i JOIN v USING (m) WHERE m BETWEEN DATE '2010-01-01' AND DATE '2024-12-01')
SELECT count(*) AS n_months,
       CASE WHEN stddev_samp(incidents) > 0 AND stddev_samp(visitors) > 0
            THEN round(corr(incidents, visitors), 6) END AS pearson_r
FROM p"""

LAGGED_CORRELATION_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY updated_at DESC) AS rn
                 FROM incidents) WHERE rn = 1
), fig AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, month_start, channel
                                              ORDER BY loaded_at DESC, reading_id DESC) AS rn
                 FROM attendance) WHERE rn = 1
), i AS (SELECT year(occurred_on) AS y, count(*) AS incidents FROM cur GROUP BY 1
), v AS (SELECT year(month_start) AS y, coalesce(sum(visitors), 0) AS visitors FROM fig GROUP BY 1
), l AS (SELECT CAST(lag AS INTEGER) AS lag FROM range(-2, 3) t(lag)
), p AS (SELECT l.lag, i.incidents, v.visitors FROM l
         LEFT JOIN (i JOIN v ON TRUE) ON v.y = i.y + l.lag)
SELECT lag, count(visitors) AS n_years,
       CASE WHEN stddev_samp(incidents) > 0 AND stddev_samp(visitors) > 0
            THEN round(corr(incidents, visitors), 6) END AS pearson_r
FROM p GROUP BY lag"""
