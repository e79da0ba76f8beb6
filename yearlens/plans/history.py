"""What was known at earlier times: the yearly comparison and the open reports as they stood.

Every published version holds from its own time until the next one replaces it. A date asks
for what holds then, so a version counts for a run of consecutive dates. Runs are counted
before they are spread over their dates: the work does not grow with the number of dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearlens.functions import text as tx
from yearlens.operators.series import STUDY_FIRST_YEAR, STUDY_LAST_YEAR
from yearlens.operators.versions import FIGURE_KEY
from yearlens.sources.tables import read_table

# Years at whose start the comparison is reviewed.
FIRST_REVISION, LAST_REVISION = 2015, 2027
# Months at whose start open reports are counted, as months since year 0.
FIRST_BACKLOG_MONTH, LAST_BACKLOG_MONTH = 2010 * 12 + 1, 2027 * 12


def _first_year_after(time: str) -> Column:
    """The first New Year (UTC) that lies after a time."""
    return F.year(tx.unix_day(time)) + 1


def _first_month_after(time: str) -> Column:
    """The first start of a month (UTC) after a time, as months since year 0."""
    day = tx.unix_day(time)
    return F.year(day) * 12 + F.month(day)


def _total_by_date(runs: DataFrame, keys: Sequence[str], sums: dict[str, Column], least: int, most: int) -> DataFrame:
    """Sums at each of the dates ``first`` to ``last`` (the latter null while a run goes on)."""
    counted = (runs.withColumn("first", F.greatest("first", F.lit(least)))
               .withColumn("last", F.least("last", F.lit(most))).where("first <= last")
               .groupBy(*keys, "first", "last").agg(*[total.alias(name) for name, total in sums.items()]))
    return (counted.withColumn("at", F.explode(F.sequence("first", "last")))
            .groupBy("at", *keys).agg(*[F.sum(name).alias(name) for name in sums]))


def yearly_report_revisions(spark: SparkSession, data_dir: str, lo: int = STUDY_FIRST_YEAR,
                            hi: int = STUDY_LAST_YEAR) -> DataFrame:
    """The yearly comparison as it stood at each New Year from 2015 to 2027.

    A report counts in the year that its version of that time gives. Years without reports
    known by then have no row; ``measure_total`` is null where no visitor figure was known.
    """
    def runs(versions: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
        following = F.lead(order[0]).over(Window.partitionBy(*key).orderBy(*order))
        return (versions.withColumn("next", following)
                .withColumn("first", _first_year_after(order[0])).withColumn("last", _first_year_after("next") - 1)
                .where(F.col("year").between(lo, hi)))

    reports = (read_table(spark, data_dir, "incidents", ["report_id", "updated_at", "occurred_on"])
               .dropDuplicates(["report_id", "updated_at"]).withColumn("year", tx.occurrence_year()))
    counts = _total_by_date(runs(reports, ["report_id"], ["updated_at"]), ["year"], {"event_count": F.count("*")},
                            FIRST_REVISION, LAST_REVISION)
    figures = (read_table(spark, data_dir, "attendance", [*FIGURE_KEY, "loaded_at", "reading_id", "visitors"])
               .dropDuplicates(["reading_id"]).withColumn("year", F.year("month_start")))
    totals = _total_by_date(runs(figures, FIGURE_KEY, ["loaded_at", "reading_id"]), ["year"],
                            {"measure_total": F.sum("visitors")}, FIRST_REVISION, LAST_REVISION)
    return (counts.join(totals, ["at", "year"], "left")
            .select(F.make_date("at", F.lit(1), F.lit(1)).alias("as_of"), "year", "event_count", "measure_total"))


def open_report_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open reports per area at the start of each month from 2010-02 to 2027-01.

    Published versions and the change feed are read as one history per report. A published
    version and a delete each start afresh; an upsert changes what it names. Reports known
    from the change feed alone have no area and no date.
    """
    versions = (read_table(spark, data_dir, "incidents", ["report_id", "updated_at", "status", "area_id", "reported_on"])
                .dropDuplicates(["report_id", "updated_at"])
                .select("report_id", F.col("updated_at").alias("time"), F.lit("version").alias("op"),
                        F.lit(None).cast("bigint").alias("change_id"), "status", "area_id", "reported_on"))
    changes = (read_table(spark, data_dir, "incident_updates", ["report_id", "changed_at", "op", "change_id", "status"])
               .dropDuplicates(["change_id"]).withColumnRenamed("changed_at", "time"))
    # A version also replaces changes made at its very time, so it comes after them.
    order = Window.partitionBy("report_id").orderBy("time", F.col("change_id").asc_nulls_last())
    since = Window.partitionBy("report_id", "start").orderBy("time", F.col("change_id").asc_nulls_last())
    history = (versions.unionByName(changes, allowMissingColumns=True)
               .withColumn("next", F.lead("time").over(order))
               .withColumn("start", F.count_if(F.col("op") != "upsert").over(order)))
    for column in ("status", "area_id", "reported_on"):
        # A delete's own status does not count.
        value = F.when(F.col("op") != "delete", F.col(column))
        history = history.withColumn(column, F.last(value, ignorenulls=True).over(since))
    runs = (history.where((F.col("op") != "delete") & (F.col("status") == "OP"))
            .withColumn("first", _first_month_after("time")).withColumn("last", _first_month_after("next") - 1))

    # The first start of a month more than 365 days after the report.
    old = F.date_add("reported_on", 365)
    aged = runs.withColumn("first", F.greatest("first", F.year(old) * 12 + F.month(old))).where("reported_on is not null")
    both = (runs.withColumn("old", F.lit(0)).unionByName(aged.withColumn("old", F.lit(1)))
            .select("area_id", "first", "last", "old"))
    return (_total_by_date(both, ["area_id"], {"open_reports": F.count_if(F.col("old") == 0), "over_a_year": F.sum("old")},
                           FIRST_BACKLOG_MONTH, LAST_BACKLOG_MONTH)
            .select(F.make_date((F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1)).alias("as_of"),
                    "area_id", "open_reports", "over_a_year"))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements of what the jobs above return, over views named after the tables. They
# work out every date on its own.

YEARLY_REPORT_REVISIONS_SQL = """
WITH d AS (SELECT make_date(y, 1, 1) AS as_of FROM range(2015, 2028) t(y)),
v AS (
  SELECT as_of, report_id, arg_max(occurred_on, updated_at) AS occurred_on
  FROM d JOIN incidents ON updated_at < as_of GROUP BY 1, 2
), f AS (
  SELECT as_of, venue_id, month_start, channel, max((loaded_at, reading_id, visitors)) AS latest
  FROM d JOIN attendance ON loaded_at < as_of GROUP BY 1, 2, 3, 4
), c AS (SELECT as_of, year(occurred_on) AS year, count(*) AS event_count FROM v GROUP BY 1, 2),
t AS (SELECT as_of, year(month_start) AS year, sum(latest[3]) AS measure_total FROM f GROUP BY 1, 2)
SELECT as_of, year, event_count, measure_total FROM c LEFT JOIN t USING (as_of, year)
WHERE year BETWEEN 2014 AND 2018"""

OPEN_REPORT_BACKLOG_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2010-02-01', DATE '2027-01-01', INTERVAL 1 MONTH)) AS DATE) AS as_of),
base AS (
  SELECT as_of, report_id, max(updated_at) AS updated_at, arg_max(status, updated_at) AS status,
         arg_max(area_id, updated_at) AS area_id, arg_max(reported_on, updated_at) AS reported_on
  FROM d JOIN incidents ON updated_at < as_of GROUP BY 1, 2
), ch AS (
  SELECT d.as_of, u.*, max((u.changed_at, u.change_id)) FILTER (WHERE op = 'delete')
                         OVER (PARTITION BY d.as_of, u.report_id) AS deleted
  FROM d JOIN incident_updates u ON u.changed_at < d.as_of
  LEFT JOIN base b ON b.as_of = d.as_of AND b.report_id = u.report_id
  WHERE b.updated_at IS NULL OR u.changed_at > b.updated_at
), s AS (
  SELECT as_of, report_id, any_value(deleted) AS deleted,
         arg_max(status, (changed_at, change_id)) FILTER (
           WHERE op = 'upsert' AND status IS NOT NULL AND (deleted IS NULL OR (changed_at, change_id) > deleted)) AS status
  FROM ch GROUP BY 1, 2
), r AS (
  SELECT as_of, CASE WHEN s.deleted IS NULL THEN area_id END AS area_id,
         CASE WHEN s.deleted IS NULL THEN reported_on END AS reported_on,
         coalesce(s.status, CASE WHEN s.deleted IS NULL THEN base.status END) AS status
  FROM base FULL OUTER JOIN s USING (as_of, report_id)
)
SELECT as_of, area_id, count(*) AS open_reports,
       count(*) FILTER (WHERE date_diff('day', reported_on, as_of) > 365) AS over_a_year
FROM r WHERE status = 'OP' GROUP BY 1, 2"""
