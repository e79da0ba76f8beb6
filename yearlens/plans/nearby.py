"""Crime reports around the venues, and around each other.

Reports are counted per position and day before any are compared, so a busy address is a few
rows. Near reports are counted where they are found: a venue gets at most a row per day or
year and part of its surroundings, however many reports there are.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearlens.operators.nearby import count_near, count_near_pairs
from yearlens.plans.attendance import current_attendance_figures
from yearlens.plans.incidents import (CURRENT_FIGURES_CTE, CURRENT_REPORTS_SQL, GRID_FIRST_YEAR,
                                      GRID_LAST_YEAR, current_incident_reports)
from yearlens.plans.ingest import daily_gate_counts
from yearlens.sources.tables import read_table, written

NEAR_VENUE_METRES = 1000.0
PERIOD_DAYS = 365
# Openings and closings with a whole period of reports on both sides.
FIRST_EVENT, LAST_EVENT = "2011-01-01", "2024-01-02"

NEAR_REPEAT_METRES = 200.0
NEAR_REPEAT_DAYS = 14


def _has_place():
    """Unknown coordinates are stored as zero."""
    return (F.col("lat") != 0) & (F.col("lon") != 0)


def _venue_places(spark, data_dir):
    return read_table(spark, data_dir, "venue_locations", ["venue_id", "lat", "lon"]).dropna()


def _reports_near_venues(reports: DataFrame, venues: DataFrame, metres: float, slot: Column) -> DataFrame:
    """Reports at most ``metres`` from each venue, per ``slot`` of time: ``place, slot, n``."""
    counts = reports.where(_has_place()).groupBy("lat", "lon", slot.alias("slot")).agg(F.count("*").alias("n"))
    return count_near(venues.select(F.col("venue_id").alias("place"), "lat", "lon"), counts, metres)


def daily_reports_near_venues(reports: DataFrame, venues: DataFrame, metres: float = NEAR_VENUE_METRES) -> DataFrame:
    """Reports at most ``metres`` from each venue: ``venue_id, day, reports``, without empty days."""
    return (_reports_near_venues(reports, venues, metres, F.unix_date("occurred_on"))
            .select(F.col("place").alias("venue_id"), F.date_from_unix_date("slot").alias("day"), F.col("n").alias("reports")))


def venue_nearby_incidents(spark: SparkSession, data_dir: str, metres: float = NEAR_VENUE_METRES) -> DataFrame:
    """Per located venue and year 2010-2024: reports nearby (0 if none) beside its visitors."""
    venues = _venue_places(spark, data_dir)
    reports = current_incident_reports(spark, data_dir, ["lat", "lon"])
    near = (_reports_near_venues(reports, venues, metres, F.year("occurred_on"))
            .select(F.col("place").alias("venue_id"), F.col("slot").alias("year"), F.col("n").alias("incidents")))
    visitors = (current_attendance_figures(spark, data_dir)
                .groupBy("venue_id", F.year("month_start").alias("year")).agg(F.sum("visitors").alias("visitors")))
    years = F.explode(F.sequence(F.lit(GRID_FIRST_YEAR), F.lit(GRID_LAST_YEAR)))
    return (venues.select("venue_id", years.alias("year"))
            .join(near, ["venue_id", "year"], "left")
            .join(visitors, ["venue_id", "year"], "left")
            .select("venue_id", "year", F.coalesce("incidents", F.lit(0)).alias("incidents"), "visitors"))


def _total_until(daily: DataFrame, days: DataFrame) -> DataFrame:
    """Reports up to and including each of ``days``: ``day, total``.

    The window has no partitioning, which is fine for one row per calendar day.
    """
    marks = daily.select("day", "reports", F.lit(False).alias("wanted")).unionByName(
        days.select("day", F.lit(0).alias("reports"), F.lit(True).alias("wanted")))
    per_day = marks.groupBy("day").agg(F.sum("reports").alias("reports"), F.max("wanted").alias("wanted"))
    return (per_day.withColumn("total", F.sum("reports").over(Window.orderBy("day")))
            .where("wanted").select("day", "total"))


def venue_opening_effect(spark: SparkSession, data_dir: str, metres: float = NEAR_VENUE_METRES) -> DataFrame:
    """Reports near a venue in the year before and after it opened or closed, against the city's.

    ``effect`` is the change nearby divided by the change in the whole city: 1 means that the
    surroundings moved with the city. It is null where a count that it divides by is 0.
    """
    places = _venue_places(spark, data_dir)
    dates = read_table(spark, data_dir, "venues", ["venue_id", "opened_on", "closed_on"])
    events = (dates.join(places.select("venue_id"), "venue_id")
              .select("venue_id", F.explode(F.create_map(F.lit("opened"), "opened_on", F.lit("closed"), "closed_on"))
                      .alias("event", "event_on"))
              .where(F.col("event_on").between(F.lit(FIRST_EVENT).cast("date"), F.lit(LAST_EVENT).cast("date"))))
    reports = current_incident_reports(spark, data_dir, ["lat", "lon"])

    offset = F.datediff("day", "event_on")
    near = (daily_reports_near_venues(reports, places.join(events.select("venue_id").distinct(), "venue_id"), metres)
            .join(events, "venue_id").where(offset.between(-PERIOD_DAYS, PERIOD_DAYS - 1))
            .groupBy("venue_id", "event")
            .agg(F.sum(F.when(offset < 0, F.col("reports"))).alias("near_before"),
                 F.sum(F.when(offset >= 0, F.col("reports"))).alias("near_after")))

    # The city's reports in a period are the difference of two running totals.
    daily = reports.groupBy(F.col("occurred_on").alias("day")).agg(F.count("*").alias("reports"))
    edges = {"start": -PERIOD_DAYS - 1, "middle": -1, "end": PERIOD_DAYS - 1}
    wanted = events.select(F.explode(F.array(*[F.date_add("event_on", days) for days in edges.values()])).alias("day"))
    totals = _total_until(daily, wanted)
    for name, days in edges.items():
        events = events.join(totals.select(F.date_sub("day", days).alias("event_on"), F.col("total").alias(name)), "event_on")

    counted = (events.join(near, ["venue_id", "event"], "left").fillna(0, ["near_before", "near_after"])
               .withColumn("city_before", F.col("middle") - F.col("start"))
               .withColumn("city_after", F.col("end") - F.col("middle")))
    effect = F.try_divide(F.try_divide("near_after", "near_before"), F.try_divide("city_after", "city_before"))
    return counted.select("venue_id", "event", "event_on", "near_before", "near_after", "city_before", "city_after",
                          effect.alias("effect"))


def busy_day_incidents(spark: SparkSession, data_dir: str, metres: float = NEAR_VENUE_METRES) -> DataFrame:
    """Reports near each venue on its busiest and quietest day of the same month and weekday.

    A month's Mondays, say, differ in visitors but hardly in season or habit, so any
    difference in reports is the visitors'. The row without a venue adds up all venues.
    """
    places = _venue_places(spark, data_dir)
    codes = read_table(spark, data_dir, "venues", ["venue_id", "venue_code"]).join(places.select("venue_id"), "venue_id")
    figures = daily_gate_counts(spark, data_dir).join(codes, "venue_code")
    pairs = (figures.groupBy("venue_id", F.trunc("day", "month").alias("month"), F.weekday("day").alias("weekday"))
             .agg(F.min(F.struct((-F.col("visitors")).alias("less"), "day")).alias("busy"),
                  F.min(F.struct("visitors", "day")).alias("quiet"))
             .where(-F.col("busy.less") > F.col("quiet.visitors")))
    days = pairs.select("venue_id", F.explode(F.array(
        F.struct(F.lit(True).alias("busy"), F.col("busy.day").alias("day"), (-F.col("busy.less")).alias("visitors")),
        F.struct(F.lit(False).alias("busy"), F.col("quiet.day").alias("day"), F.col("quiet.visitors").alias("visitors"))))
        .alias("of")).select("venue_id", "of.*")
    near = daily_reports_near_venues(current_incident_reports(spark, data_dir, ["lat", "lon"]), places, metres)

    def total(column, busy):
        return F.coalesce(F.sum(F.when(F.col("busy") == busy, F.col(column))), F.lit(0))

    per_venue = (days.join(near, ["venue_id", "day"], "left").groupBy("venue_id")
                 .agg(F.count_if("busy").alias("pairs"),
                      total("visitors", True).cast("double").alias("busy_visitors"),
                      total("visitors", False).cast("double").alias("quiet_visitors"),
                      total("reports", True).alias("busy_reports"), total("reports", False).alias("quiet_reports")))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in per_venue.dtypes[1:]]
    return per_venue.unionByName(per_venue.agg(F.lit(None).cast("bigint").alias("venue_id"), *sums))


def near_repeat_incidents(spark: SparkSession, data_dir: str, metres: float = NEAR_REPEAT_METRES,
                          days: int = NEAR_REPEAT_DAYS) -> DataFrame:
    """Pairs of reports of one offense category that are close in place and time, and the number expected.

    If place and time had nothing to do with each other, the share of near pairs would be the
    same among pairs close in time as among all pairs.
    """
    codes = read_table(spark, data_dir, "offense_codes", ["offense_code", "category"])
    reports = written(current_incident_reports(spark, data_dir, ["lat", "lon", "offense_code"]).where(_has_place())
                      .join(codes, "offense_code", "left")
                      .groupBy(F.coalesce("category", F.lit("UNKNOWN")).alias("category"), "lat", "lon",
                               F.col("occurred_on").alias("day")).agg(F.count("*").alias("n")))
    places = written(reports.groupBy("category", "lat", "lon").agg(F.sum("n").alias("n")))
    within = F.expr("n * (n - 1) div 2")  # pairs of reports that share a row of counts
    dates = reports.groupBy("category", "day").agg(F.sum("n").alias("n"), F.sum(within).alias("same_place"))

    recent = F.sum("n").over(Window.partitionBy("category").orderBy(F.unix_date("day")).rangeBetween(-days, 0))
    earlier = F.when(F.col("day").isNotNull(), recent - F.col("n")).otherwise(0)
    parts = [
        dates.withColumn("earlier", earlier).groupBy("category")
        .agg(F.sum("n").alias("reports"), F.sum(F.col("n") * F.col("earlier") + within).alias("soon_pairs"), F.sum("same_place").alias("both_pairs")),
        places.groupBy("category").agg(F.sum(within).alias("near_pairs")),
        count_near_pairs(places, metres, "category").withColumnRenamed("pairs", "near_pairs"),
        count_near_pairs(reports, metres, "category", days).withColumnRenamed("pairs", "both_pairs"),
    ]
    counted = (reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts).groupBy("category")
               .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("reports", "near_pairs", "soon_pairs", "both_pairs")]))
    everything = F.col("reports").cast("double") * (F.col("reports") - 1) / 2
    expected = F.try_divide(F.col("near_pairs").cast("double") * F.col("soon_pairs"), everything)
    return counted.withColumn("expected", expected).withColumn("ratio", F.try_divide("both_pairs", "expected"))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements of what the jobs above return, over views named after the tables. They
# compare all places with all reports.

_DISTANCE_SQL = """
2 * 6371000 * asin(least(1.0, sqrt(
  pow(sin(radians(b.lat - a.lat) / 2), 2)
  + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))"""

_NEAR_VENUES_SQL = f"""
, near AS (
  SELECT a.venue_id, b.occurred_on, b.year
  FROM venue_locations a JOIN cur b ON b.lat <> 0 AND b.lon <> 0 AND {_DISTANCE_SQL} <= 1000
)"""

VENUE_NEARBY_INCIDENTS_SQL = CURRENT_REPORTS_SQL + ", " + CURRENT_FIGURES_CTE + _NEAR_VENUES_SQL + """
, v AS (SELECT venue_id, year(month_start) AS year, sum(visitors) AS visitors FROM fig GROUP BY 1, 2),
n AS (SELECT venue_id, year, count(*) AS incidents FROM near GROUP BY 1, 2)
SELECT l.venue_id, y.year, coalesce(n.incidents, 0) AS incidents, v.visitors
FROM venue_locations l CROSS JOIN range(2010, 2025) y(year)
LEFT JOIN n ON n.venue_id = l.venue_id AND n.year = y.year
LEFT JOIN v ON v.venue_id = l.venue_id AND v.year = y.year
WHERE l.lat IS NOT NULL AND l.lon IS NOT NULL"""

VENUE_OPENING_EFFECT_SQL = CURRENT_REPORTS_SQL + _NEAR_VENUES_SQL + """
, e AS (
  SELECT venue_id, 'opened' AS event, opened_on AS event_on FROM venues
  UNION ALL SELECT venue_id, 'closed', closed_on FROM venues
), f AS (
  SELECT e.* FROM e JOIN venue_locations l USING (venue_id)
  WHERE l.lat IS NOT NULL AND l.lon IS NOT NULL AND event_on BETWEEN DATE '2011-01-01' AND DATE '2024-01-02'
), c AS (
  SELECT *,
    (SELECT count(*) FROM near n WHERE n.venue_id = f.venue_id AND occurred_on BETWEEN event_on - 365 AND event_on - 1) AS nb,
    (SELECT count(*) FROM near n WHERE n.venue_id = f.venue_id AND occurred_on BETWEEN event_on AND event_on + 364) AS na,
    (SELECT count(*) FROM cur WHERE occurred_on BETWEEN event_on - 365 AND event_on - 1) AS cb,
    (SELECT count(*) FROM cur WHERE occurred_on BETWEEN event_on AND event_on + 364) AS ca
  FROM f
)
SELECT *, CASE WHEN nb > 0 AND cb > 0 AND ca > 0 THEN (na / nb) / (ca / cb) END AS effect FROM c"""

NEAR_REPEAT_INCIDENTS_SQL = CURRENT_REPORTS_SQL + f"""
, r AS (
  SELECT report_id, occurred_on, lat, lon, coalesce(o.category, 'UNKNOWN') AS category
  FROM cur LEFT JOIN offense_codes o USING (offense_code) WHERE lat <> 0 AND lon <> 0
), p AS (
  SELECT category, {_DISTANCE_SQL} <= 200 AS is_near, abs(a.occurred_on - b.occurred_on) <= 14 AS is_soon
  FROM r a JOIN r b USING (category) WHERE a.report_id < b.report_id
), c AS (
  SELECT category, count(*) AS pairs, count(*) FILTER (WHERE is_near) AS near,
         count(*) FILTER (WHERE is_soon) AS soon, count(*) FILTER (WHERE is_near AND is_soon) AS near_soon
  FROM p GROUP BY 1
), s AS (SELECT category, count(*) AS reports FROM r GROUP BY 1)
SELECT category, reports, coalesce(near, 0), coalesce(soon, 0), coalesce(near_soon, 0),
       near * soon / pairs AS expected, CASE WHEN near * soon > 0 THEN near_soon / (near * soon / pairs) END AS ratio
FROM s LEFT JOIN c USING (category)"""
