"""Crime report analytics over the current version of every report.

Most jobs start from :func:`current_incident_reports`: the ``incidents`` table keeps every
published version of a report plus exact resends, and only the latest version counts.
Aggregations then run with partial aggregation (one row per group and task crosses the
shuffle), code lists are joined as plain tables whose size Spark knows, and top-k ranks are
filtered right after the window so Spark can cut each group to k rows before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yearlens.functions import text as tx
from yearlens.operators.versions import current_reports
from yearlens.plans.outputs import output_base, write_table_version
from yearlens.sources.reports import read_report, write_report_csv
from yearlens.sources.tables import read_table

GRID_FIRST_YEAR = 2010
GRID_LAST_YEAR = 2024

# Columns the current-report jobs read from ``incidents``.
REPORT_COLUMNS = (
    "report_id", "reported_on", "occurred_on", "occurred_time", "area_id", "offense_code",
    "modus_codes", "victim_age", "victim_sex", "premise", "weapon_code", "status", "location",
    "lat", "lon", "updated_at",
)


def current_incident_reports(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The latest version of every crime report, with ``year`` of occurrence added."""
    cols = list(REPORT_COLUMNS if columns is None else columns)
    for needed in ("report_id", "updated_at", "occurred_on"):
        if needed not in cols:
            cols.append(needed)
    incidents = read_table(spark, data_dir, "incidents", cols)
    return current_reports(incidents).withColumn("year", tx.occurrence_year())


def _areas(spark, data_dir, cols=("area_id", "area_name", "bureau", "population")):
    return read_table(spark, data_dir, "areas", cols)


def _offense_codes(spark, data_dir, cols=("offense_code", "description", "category")):
    return read_table(spark, data_dir, "offense_codes", cols)


def area_year_grid(spark: SparkSession, data_dir: str, first: int = GRID_FIRST_YEAR,
                   last: int = GRID_LAST_YEAR) -> DataFrame:
    """Every area in ``areas`` with every year ``first..last`` (``area_id, year``)."""
    return _areas(spark, data_dir, ("area_id",)).select(
        "area_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"))


def current_incidents_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One row per report: its latest version and how many distinct versions it had.

    The table is written as a new version, which readers take as the current one.
    """
    cols = ["report_id", "reported_on", "occurred_on", "area_id", "offense_code", "status",
            "location", "updated_at"]
    # One shuffle by report serves both the removal of resends and the ranking.
    incidents = read_table(spark, data_dir, "incidents", cols).repartition("report_id")
    versions = incidents.dropDuplicates(["report_id", "updated_at"])
    w = Window.partitionBy("report_id")
    ranked = (versions
              .withColumn("version_count", F.count(F.lit(1)).over(w).cast("int"))
              .withColumn("_rank", F.row_number().over(w.orderBy(F.col("updated_at").desc()))))
    path = write_table_version(ranked.where(F.col("_rank") == 1).select(*cols, "version_count"),
                               output_base(spark, "tables", "current_incidents", output))
    return spark.read.parquet(path)


def incidents_by_area_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports per police area and year of occurrence, with the area's name."""
    counts = (current_incident_reports(spark, data_dir, ["area_id"])
              .groupBy("area_id", "year").agg(F.count(F.lit(1)).alias("incidents")))
    names = _areas(spark, data_dir, ("area_id", "area_name"))
    return counts.join(names, "area_id", "left").select("area_id", "area_name", "year", "incidents")


def incident_rate_per_100k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports per 100,000 residents, per known area and year of occurrence."""
    counts = (current_incident_reports(spark, data_dir, ["area_id"])
              .groupBy("area_id", "year").agg(F.count(F.lit(1)).alias("incidents")))
    pop = _areas(spark, data_dir, ("area_id", "population"))
    return (counts.join(pop, "area_id")
            .select("area_id", "year", "incidents", "population",
                    F.try_divide(F.col("incidents") * F.lit(100000.0), F.col("population")).alias("rate")))


def _with_category(spark, data_dir, reports):
    codes = _offense_codes(spark, data_dir, ("offense_code", "category"))
    return (reports.join(codes, "offense_code", "left")
            .withColumn("category", F.coalesce("category", F.lit("UNKNOWN"))))


def offense_category_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports per offense category and year, with the category's share of the year."""
    reports = _with_category(spark, data_dir,
                             current_incident_reports(spark, data_dir, ["offense_code"]))
    counts = reports.groupBy("category", "year").agg(F.count(F.lit(1)).alias("incidents"))
    year_total = F.sum("incidents").over(Window.partitionBy("year"))
    return counts.select("category", "year", "incidents",
                         (F.col("incidents") / year_total).cast("double").alias("share"))


def top_offenses_per_area(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent offense codes of each area over all years, ties kept."""
    counts = (current_incident_reports(spark, data_dir, ["area_id", "offense_code"])
              .where(F.col("offense_code").isNotNull())
              .groupBy("area_id", "offense_code").agg(F.count(F.lit(1)).alias("incidents")))
    rank = F.rank().over(Window.partitionBy("area_id").orderBy(F.col("incidents").desc()))
    top = counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
    desc = _offense_codes(spark, data_dir, ("offense_code", "description"))
    return (top.join(desc, "offense_code", "left")
            .select("area_id", "offense_code", "description", "incidents", "rank"))


def monthly_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports and arrests per calendar month of occurrence."""
    reports = current_incident_reports(spark, data_dir, ["status"])
    return (reports.groupBy(F.trunc("occurred_on", "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.count(F.when(tx.is_arrest(), F.lit(1))).alias("arrests")))


def yearly_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports per year of occurrence (``year, incidents``)."""
    return (current_incident_reports(spark, data_dir, [])
            .groupBy("year").agg(F.count(F.lit(1)).alias("incidents")))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in current reports from the previous calendar year, absolute and in percent."""
    yearly = yearly_incident_counts(spark, data_dir)
    prev = yearly.select((F.col("year") + 1).alias("year"), F.col("incidents").alias("previous"))
    joined = yearly.join(prev, "year", "left")
    change = F.col("incidents") - F.col("previous")
    return joined.select("year", "incidents", "previous", change.alias("change"),
                         (F.lit(100.0) * change / F.col("previous")).alias("pct_change"))


def rolling_three_year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, the three-year moving average of current reports, 2010 to 2024."""
    counts = (current_incident_reports(spark, data_dir, ["area_id"])
              .where(F.col("year").between(GRID_FIRST_YEAR, GRID_LAST_YEAR))
              .groupBy("area_id", "year").agg(F.count(F.lit(1)).alias("incidents")))
    grid = area_year_grid(spark, data_dir)
    cells = (grid.join(counts, ["area_id", "year"], "left")
             .withColumn("incidents", F.coalesce("incidents", F.lit(0)).cast("bigint")))
    w = Window.partitionBy("area_id").orderBy("year").rowsBetween(-2, 0)
    mean = F.when(F.col("year") >= GRID_FIRST_YEAR + 2, F.avg("incidents").over(w))
    return cells.select("area_id", "year", "incidents", mean.cast("double").alias("mean_3y"))


def reporting_delay_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from occurrence to report, per year of occurrence: mean, maximum, share over 30."""
    reports = current_incident_reports(spark, data_dir, ["reported_on"])
    delay = F.datediff("reported_on", "occurred_on")
    return (reports.withColumn("delay", delay).groupBy("year")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.avg("delay").cast("double").alias("mean_delay_days"),
                 F.max("delay").cast("int").alias("max_delay_days"),
                 F.avg(F.when(F.col("delay") > 30, 1.0).otherwise(0.0)).alias("share_over_30")))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports per ISO weekday and hour of occurrence; malformed times give null hours."""
    reports = current_incident_reports(spark, data_dir, ["occurred_time"])
    return (reports.groupBy(tx.iso_weekday().alias("weekday"), tx.hour_of_hhmm().alias("hour"))
            .agg(F.count(F.lit(1)).alias("incidents")))


def clearance_rate_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of current reports cleared (arrest or otherwise) per area and year."""
    reports = current_incident_reports(spark, data_dir, ["area_id", "status"])
    return (reports.groupBy("area_id", "year")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count(F.when(tx.is_cleared(), F.lit(1))).alias("cleared"))
            .withColumn("rate", (F.col("cleared") / F.col("reports")).cast("double")))


def incident_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts by (year, area), by year, and in total, in one result."""
    counts = (current_incident_reports(spark, data_dir, ["area_id"])
              .groupBy("year", "area_id").agg(F.count(F.lit(1)).alias("_n")))
    rolled = counts.rollup("year", "area_id").agg(F.sum("_n").alias("incidents"),
                                                  F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, F.lit("year_area"))
             .when(F.col("_g") == 1, F.lit("year")).otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "year", "area_id", "incidents")


def incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts for every combination of year, bureau and offense category."""
    counts = (current_incident_reports(spark, data_dir, ["area_id", "offense_code"])
              .groupBy("year", "area_id", "offense_code").agg(F.count(F.lit(1)).alias("_n")))
    counts = _with_category(spark, data_dir, counts)
    bureaus = _areas(spark, data_dir, ("area_id", "bureau"))
    counts = (counts.join(bureaus, "area_id", "left")
              .withColumn("bureau", F.coalesce("bureau", F.lit("UNKNOWN"))))
    return (counts.cube("year", "bureau", "category")
            .agg(F.grouping_id().cast("int").alias("grouping_id"),
                 F.sum("_n").alias("incidents"))
            .select("grouping_id", "year", "bureau", "category", "incidents"))


def location_hotspots(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` street locations with the most current reports in each year, ties kept."""
    reports = current_incident_reports(spark, data_dir, ["location"])
    counts = (reports.select("year", tx.normalise_location("location").alias("location"))
              .where(F.col("location").isNotNull())
              .groupBy("year", "location").agg(F.count(F.lit(1)).alias("incidents")))
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.col("incidents").desc()))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports per 0.01-degree cell; unknown (zero) coordinates left out."""
    reports = (current_incident_reports(spark, data_dir, ["lat", "lon", "status"])
               .where((F.col("lat") != 0) & (F.col("lon") != 0)))
    return (reports.groupBy(tx.grid_cell("lat").alias("lat_cell"), tx.grid_cell("lon").alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.count(F.when(tx.is_arrest(), F.lit(1))).alias("arrests")))


def modus_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per modus operandi code: current reports listing it, and total appearances."""
    reports = current_incident_reports(spark, data_dir, ["modus_codes"])
    # Repeats are counted inside each report's list, so only one total per code is shuffled.
    per_report = reports.select(F.inline(F.transform(F.array_distinct("modus_codes"), lambda code: F.struct(
        code.alias("code"),
        F.size(F.filter("modus_codes", lambda other: other.eqNullSafe(code))).alias("n")))))
    return per_report.groupBy("code").agg(F.count(F.lit(1)).alias("reports"),
                                          F.sum("n").cast("bigint").alias("occurrences"))


def victim_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports per victim age band and recorded sex."""
    reports = current_incident_reports(spark, data_dir, ["victim_age", "victim_sex"])
    return (reports.groupBy(tx.age_band().alias("band"), "victim_sex")
            .agg(F.count(F.lit(1)).alias("incidents")))


def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with more than one row: versions, exact resends and status changes."""
    incidents = read_table(spark, data_dir, "incidents", ["report_id", "updated_at", "status"])
    # Grouped by version first, distinct versions are plain rows; status codes are few.
    versions = incidents.groupBy("report_id", "updated_at").agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_set("status")).alias("_statuses"))
    audit = versions.groupBy("report_id").agg(
        F.sum("_n").alias("rows"),
        F.count("updated_at").alias("versions"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
        F.size(F.array_distinct(F.flatten(F.collect_set("_statuses")))).cast("bigint").alias("statuses"))
    return (audit.where(F.col("rows") > 1)
            .select("report_id", "rows", "versions",
                    (F.col("rows") - F.col("versions")).alias("resends"),
                    "first_updated_at", "last_updated_at", "statuses",
                    (F.col("statuses") > 1).alias("status_changed")))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of status changes between successive versions of a report."""
    versions = (read_table(spark, data_dir, "incidents", ["report_id", "updated_at", "status"])
                .repartition("report_id")
                .dropDuplicates(["report_id", "updated_at", "status"]))
    prev = F.lag("status").over(Window.partitionBy("report_id").orderBy("updated_at"))
    first = F.row_number().over(Window.partitionBy("report_id").orderBy("updated_at"))
    pairs = (versions.select("report_id", prev.alias("from_status"),
                             F.col("status").alias("to_status"), first.alias("_i"))
             .where(F.col("_i") > 1))
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("report_id").alias("reports"))


def museum_incident_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes at museum premises per 100,000 museum visitors, per area and year."""
    from yearlens.plans.attendance import current_attendance_figures
    reports = current_incident_reports(spark, data_dir, ["area_id", "premise"])
    crimes = (reports.where(F.col("premise") == "MUSEUM")
              .groupBy("area_id", "year").agg(F.count(F.lit(1)).alias("museum_incidents")))
    venues = read_table(spark, data_dir, "venues", ["venue_id", "area_id", "kind"])
    museums = venues.where(F.col("kind") == "museum").drop("kind")
    visitors = (current_attendance_figures(spark, data_dir).join(museums, "venue_id")
                .groupBy("area_id", F.year("month_start").alias("year"))
                .agg(F.coalesce(F.sum("visitors"), F.lit(0)).cast("bigint").alias("museum_visitors"))
                .where(F.col("museum_visitors") > 0))
    joined = (visitors.join(crimes, ["area_id", "year"], "left")
              .withColumn("museum_incidents", F.coalesce("museum_incidents", F.lit(0)).cast("bigint")))
    return joined.select("area_id", "year", "museum_incidents", "museum_visitors",
                         (F.col("museum_incidents") * F.lit(100000.0) / F.col("museum_visitors"))
                         .alias("per_100k"))



REPEAT_DAYS = 30


def repeat_location_incidents(spark: SparkSession, data_dir: str, days: int = REPEAT_DAYS) -> DataFrame:
    """Per year, reports at a street location that had another report 1 to ``days`` days before.

    Reports are counted per location and day first. The day before that with reports at the
    location then decides for all of them, however busy the address is.
    """
    location = tx.normalise_location("location")
    per_day = (current_incident_reports(spark, data_dir, ["location"])
               .groupBy(location.alias("location"), "occurred_on").agg(F.count("*").alias("reports"))
               .where(F.col("location").isNotNull()))
    last = F.lag("occurred_on").over(Window.partitionBy("location").orderBy("occurred_on"))
    repeats = F.when(F.datediff("occurred_on", last) <= days, F.col("reports")).otherwise(0)
    return (per_day.withColumn("repeats", repeats).groupBy(tx.occurrence_year().alias("year"))
            .agg(F.sum("reports").alias("reports"), F.sum("repeats").alias("repeats"))
            .withColumn("share", F.col("repeats") / F.col("reports")))


def incident_report_lag_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of the days from occurrence to report, per area and year.

    Both are delays that occur: the smallest that at least half, or nine tenths, of the
    reports do not exceed. Reports are counted per delay, so only counts are sorted.
    """
    delay = F.datediff("reported_on", "occurred_on").alias("delay")
    counts = (current_incident_reports(spark, data_dir, ["area_id", "reported_on"])
              .groupBy("area_id", "year", delay).agg(F.count("*").alias("n")))
    group = Window.partitionBy("area_id", "year")
    so_far, total = F.sum("n").over(group.orderBy("delay")), F.sum("n").over(group)
    return (counts.withColumn("so_far", so_far).withColumn("total", total)
            .groupBy("area_id", "year")
            .agg(F.sum("n").alias("reports"),
                 F.min(F.when(F.col("so_far") * 2 >= F.col("total"), F.col("delay"))).alias("median_days"),
                 F.min(F.when(F.col("so_far") * 10 >= F.col("total") * 9, F.col("delay"))).alias("p90_days")))


LEAST_PUBLISHED = 5
RELEASE_LEVELS = (("area_id", "year", "category", "age_band", "sex"), ("area_id", "year", "category"), ("area_id", "year"))
RELEASE_SCHEMA = T.StructType([
    T.StructField("level", T.IntegerType()), T.StructField("area_id", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("category", T.StringType()), T.StructField("age_band", T.StringType()),
    T.StructField("sex", T.StringType()), T.StructField("reports", T.LongType())])


def public_incident_release(spark: SparkSession, data_dir: str, least: int = LEAST_PUBLISHED,
                            output: str | None = None) -> DataFrame:
    """Report counts that are safe to publish: no group has fewer than ``least`` reports.

    Groups too small for one level are merged at the next, coarser one; what is too small
    even there is withheld. The release is written as one CSV file and returned as read back.
    """
    reports = _with_category(spark, data_dir, current_incident_reports(
        spark, data_dir, ["area_id", "offense_code", "victim_age", "victim_sex"]))
    left = (reports.withColumn("age_band", tx.age_band()).withColumn("sex", F.coalesce("victim_sex", F.lit("unknown")))
            .withColumn("reports", F.lit(1)))
    release = spark.createDataFrame([], RELEASE_SCHEMA)
    for level, keys in enumerate(RELEASE_LEVELS, 1):
        groups = left.groupBy(*keys).agg(F.sum("reports").alias("reports"))
        release = release.unionByName(groups.where(F.col("reports") >= least).withColumn("level", F.lit(level)),
                                      allowMissingColumns=True)
        left = groups.where(F.col("reports") < least)
    version = write_report_csv(release, output_base(spark, "reports", "public_incident_release", output), tuple(release.columns))
    return read_report(spark, version, RELEASE_SCHEMA)


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements of what the jobs above return, over views named after the tables.

CURRENT_REPORTS_SQL = """
WITH cur AS (
  SELECT *, CAST(year(occurred_on) AS INTEGER) AS year FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY updated_at DESC) AS _rn
    FROM incidents) WHERE _rn = 1
)
"""

CURRENT_INCIDENTS_SQL = """
WITH v AS (SELECT DISTINCT ON (report_id, updated_at) * FROM incidents),
r AS (SELECT *, count(*) OVER (PARTITION BY report_id) AS version_count,
             row_number() OVER (PARTITION BY report_id ORDER BY updated_at DESC) AS _rn FROM v)
SELECT report_id, reported_on, occurred_on, area_id, offense_code, status, location,
       CAST(updated_at AS TIMESTAMP) AS updated_at, CAST(version_count AS INTEGER) AS version_count
FROM r WHERE _rn = 1"""

INCIDENTS_BY_AREA_YEAR_SQL = CURRENT_REPORTS_SQL + """
SELECT c.area_id, a.area_name, c.year, count(*) AS incidents
FROM cur c LEFT JOIN areas a USING (area_id) GROUP BY c.area_id, a.area_name, c.year"""

INCIDENT_RATE_PER_100K_SQL = CURRENT_REPORTS_SQL + """
SELECT c.area_id, c.year, count(*) AS incidents, a.population,
       count(*) * 100000.0 / a.population AS rate
FROM cur c JOIN areas a USING (area_id) GROUP BY c.area_id, c.year, a.population"""

OFFENSE_CATEGORY_BY_YEAR_SQL = CURRENT_REPORTS_SQL + """
SELECT category, year, n AS incidents, n / sum(n) OVER (PARTITION BY year) AS share FROM (
  SELECT coalesce(o.category, 'UNKNOWN') AS category, c.year, count(*) AS n
  FROM cur c LEFT JOIN offense_codes o USING (offense_code) GROUP BY 1, 2)"""

TOP_OFFENSES_PER_AREA_SQL = CURRENT_REPORTS_SQL + """
SELECT area_id, offense_code, o.description, n AS incidents, CAST(rk AS INTEGER) AS rank FROM (
  SELECT area_id, offense_code, count(*) AS n,
         rank() OVER (PARTITION BY area_id ORDER BY count(*) DESC) AS rk
  FROM cur WHERE offense_code IS NOT NULL GROUP BY area_id, offense_code) t
LEFT JOIN offense_codes o USING (offense_code) WHERE rk <= 5"""

MONTHLY_INCIDENT_COUNTS_SQL = CURRENT_REPORTS_SQL + """
SELECT CAST(date_trunc('month', occurred_on) AS DATE) AS month_start, count(*) AS incidents,
       count(*) FILTER (WHERE status IN ('AR', 'JA')) AS arrests
FROM cur GROUP BY 1"""

YEAR_OVER_YEAR_CHANGE_SQL = CURRENT_REPORTS_SQL + """
, y AS (SELECT year, count(*) AS incidents FROM cur GROUP BY year)
SELECT y.year, y.incidents, p.incidents AS previous, y.incidents - p.incidents AS change,
       100.0 * (y.incidents - p.incidents) / p.incidents AS pct_change
FROM y LEFT JOIN y p ON p.year = y.year - 1"""

ROLLING_THREE_YEAR_MEAN_SQL = CURRENT_REPORTS_SQL + """
, g AS (SELECT area_id, CAST(y AS INTEGER) AS year FROM areas, range(2010, 2025) t(y)),
n AS (SELECT area_id, year, count(*) AS incidents FROM cur GROUP BY 1, 2),
cell AS (SELECT g.area_id, g.year, coalesce(n.incidents, 0) AS incidents
         FROM g LEFT JOIN n USING (area_id, year))
SELECT area_id, year, incidents,
       CASE WHEN year >= 2012 THEN avg(incidents) OVER (PARTITION BY area_id ORDER BY year
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS mean_3y
FROM cell"""

REPORTING_DELAY_BY_YEAR_SQL = CURRENT_REPORTS_SQL + """
SELECT year, count(*) AS reports, avg(reported_on - occurred_on) AS mean_delay_days,
       CAST(max(reported_on - occurred_on) AS INTEGER) AS max_delay_days,
       avg(CASE WHEN reported_on - occurred_on > 30 THEN 1.0 ELSE 0.0 END) AS share_over_30
FROM cur GROUP BY year"""

WEEKDAY_HOUR_PROFILE_SQL = CURRENT_REPORTS_SQL + """
SELECT CAST(isodow(occurred_on) AS INTEGER) AS weekday,
       CASE WHEN regexp_full_match(occurred_time, '([01][0-9]|2[0-3])[0-5][0-9]')
            THEN CAST(substr(occurred_time, 1, 2) AS INTEGER) END AS hour,
       count(*) AS incidents
FROM cur GROUP BY 1, 2"""

CLEARANCE_RATE_BY_AREA_SQL = CURRENT_REPORTS_SQL + """
SELECT area_id, year, count(*) AS reports,
       count(*) FILTER (WHERE status IN ('AR', 'CO', 'JA')) AS cleared,
       count(*) FILTER (WHERE status IN ('AR', 'CO', 'JA')) / count(*) AS rate
FROM cur GROUP BY area_id, year"""

INCIDENT_ROLLUP_SQL = CURRENT_REPORTS_SQL + """
SELECT 'year_area' AS level, year, area_id, count(*) AS incidents FROM cur GROUP BY year, area_id
UNION ALL SELECT 'year', year, NULL, count(*) FROM cur GROUP BY year
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM cur"""

INCIDENT_CUBE_SQL = CURRENT_REPORTS_SQL + """
, x AS (SELECT c.year, coalesce(a.bureau, 'UNKNOWN') AS bureau,
               coalesce(o.category, 'UNKNOWN') AS category
        FROM cur c LEFT JOIN areas a USING (area_id) LEFT JOIN offense_codes o USING (offense_code))
SELECT CAST(grouping(year, bureau, category) AS INTEGER) AS grouping_id, year, bureau, category,
       count(*) AS incidents
FROM x GROUP BY CUBE (year, bureau, category)"""

LOCATION_HOTSPOTS_SQL = CURRENT_REPORTS_SQL + r"""
, n AS (SELECT year, upper(trim(regexp_replace(location, '[\s\x{00A0}]+', ' ', 'g'))) AS location
        FROM cur),
c AS (SELECT year, location, count(*) AS incidents FROM n WHERE location <> '' GROUP BY 1, 2)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY incidents DESC) AS INTEGER)
               AS rank FROM c) WHERE rank <= 20"""

GEO_GRID_COUNTS_SQL = CURRENT_REPORTS_SQL + """
SELECT CAST(floor(CAST(CAST(lat AS VARCHAR) AS DECIMAL(38, 12)) * 100) AS INTEGER) AS lat_cell,
       CAST(floor(CAST(CAST(lon AS VARCHAR) AS DECIMAL(38, 12)) * 100) AS INTEGER) AS lon_cell,
       count(*) AS incidents, count(*) FILTER (WHERE status IN ('AR', 'JA')) AS arrests
FROM cur WHERE lat <> 0 AND lon <> 0 GROUP BY 1, 2"""

MODUS_CODE_FREQUENCY_SQL = CURRENT_REPORTS_SQL + """
SELECT code, count(DISTINCT report_id) AS reports, count(*) AS occurrences
FROM (SELECT report_id, unnest(modus_codes) AS code FROM cur) GROUP BY code"""

VICTIM_AGE_BANDS_SQL = CURRENT_REPORTS_SQL + """
SELECT CASE WHEN victim_age IS NULL OR victim_age <= 0 OR victim_age > 110 THEN 'unknown'
            WHEN victim_age >= 65 THEN '65+' WHEN victim_age >= 55 THEN '55-64'
            WHEN victim_age >= 45 THEN '45-54' WHEN victim_age >= 35 THEN '35-44'
            WHEN victim_age >= 25 THEN '25-34' WHEN victim_age >= 18 THEN '18-24'
            ELSE '1-17' END AS band,
       victim_sex, count(*) AS incidents
FROM cur GROUP BY 1, 2"""

DUPLICATE_REPORT_AUDIT_SQL = """
SELECT report_id, count(*) AS rows, count(DISTINCT updated_at) AS versions,
       count(*) - count(DISTINCT updated_at) AS resends,
       CAST(min(updated_at) AS TIMESTAMP) AS first_updated_at,
       CAST(max(updated_at) AS TIMESTAMP) AS last_updated_at,
       count(DISTINCT status) AS statuses, count(DISTINCT status) > 1 AS status_changed
FROM incidents GROUP BY report_id HAVING count(*) > 1"""

STATUS_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT report_id, updated_at, status FROM incidents),
p AS (SELECT report_id, lag(status) OVER (PARTITION BY report_id ORDER BY updated_at) AS from_status,
             status AS to_status,
             row_number() OVER (PARTITION BY report_id ORDER BY updated_at) AS i FROM v)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT report_id) AS reports
FROM p WHERE i > 1 GROUP BY 1, 2"""

CURRENT_FIGURES_CTE = """
fig AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY venue_id, month_start, channel
                                 ORDER BY loaded_at DESC, reading_id DESC) AS _rn
    FROM attendance) WHERE _rn = 1
)
"""

MUSEUM_INCIDENT_RATE_SQL = CURRENT_REPORTS_SQL + ", " + CURRENT_FIGURES_CTE + """
, v AS (SELECT v.area_id, CAST(year(f.month_start) AS INTEGER) AS year,
               CAST(coalesce(sum(f.visitors), 0) AS BIGINT) AS museum_visitors
        FROM fig f JOIN venues v USING (venue_id) WHERE v.kind = 'museum' GROUP BY 1, 2),
m AS (SELECT area_id, year, count(*) AS n FROM cur WHERE premise = 'MUSEUM' GROUP BY 1, 2)
SELECT v.area_id, v.year, coalesce(m.n, 0) AS museum_incidents, museum_visitors,
       coalesce(m.n, 0) * 100000.0 / museum_visitors AS per_100k
FROM v LEFT JOIN m USING (area_id, year) WHERE museum_visitors > 0"""


REPEAT_LOCATION_INCIDENTS_SQL = CURRENT_REPORTS_SQL + r"""
, n AS (SELECT report_id, year, occurred_on, upper(trim(regexp_replace(location, '[\s\x{00A0}]+', ' ', 'g'))) AS location
        FROM cur),
r AS (SELECT year, EXISTS (SELECT 1 FROM n o WHERE o.location = n.location
                           AND n.occurred_on - o.occurred_on BETWEEN 1 AND 30) AS again
      FROM n WHERE location <> '')
SELECT year, count(*) AS reports, count(*) FILTER (WHERE again) AS repeats,
       count(*) FILTER (WHERE again) / count(*) AS share
FROM r GROUP BY year"""

INCIDENT_REPORT_LAG_BY_AREA_SQL = CURRENT_REPORTS_SQL + """
SELECT area_id, year, count(*) AS reports,
       quantile_disc(reported_on - occurred_on, 0.5) AS median_days,
       quantile_disc(reported_on - occurred_on, 0.9) AS p90_days
FROM cur GROUP BY 1, 2"""

PUBLIC_INCIDENT_RELEASE_SQL = CURRENT_REPORTS_SQL + """
, r AS (
  SELECT area_id, year, coalesce(o.category, 'UNKNOWN') AS category, coalesce(victim_sex, 'unknown') AS sex,
         CASE WHEN victim_age BETWEEN 1 AND 17 THEN '1-17' WHEN victim_age BETWEEN 18 AND 24 THEN '18-24'
              WHEN victim_age BETWEEN 25 AND 34 THEN '25-34' WHEN victim_age BETWEEN 35 AND 44 THEN '35-44'
              WHEN victim_age BETWEEN 45 AND 54 THEN '45-54' WHEN victim_age BETWEEN 55 AND 64 THEN '55-64'
              WHEN victim_age BETWEEN 65 AND 110 THEN '65+' ELSE 'unknown' END AS age_band
  FROM cur LEFT JOIN offense_codes o USING (offense_code)
), a AS (SELECT *, count(*) OVER (PARTITION BY area_id, year, category, age_band, sex) AS n FROM r),
b AS (SELECT *, count(*) OVER (PARTITION BY area_id, year, category) AS m FROM a WHERE n < 5),
c AS (SELECT *, count(*) OVER (PARTITION BY area_id, year) AS k FROM b WHERE m < 5)
SELECT 1 AS level, area_id, year, category, age_band, sex, count(*) AS reports FROM a WHERE n >= 5 GROUP BY ALL
UNION ALL SELECT 2, area_id, year, category, NULL, NULL, count(*) FROM b WHERE m >= 5 GROUP BY ALL
UNION ALL SELECT 3, area_id, year, NULL, NULL, NULL, count(*) FROM c WHERE k >= 5 GROUP BY ALL"""
