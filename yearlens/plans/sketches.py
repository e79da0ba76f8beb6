"""Approximate and sampled views of the crime reports, cheap at any size.

* distinct locations per year with HyperLogLog++ (``approx_count_distinct``),
* reporting-delay quantiles per year with Spark's mergeable quantile summaries
  (``percentile_approx``),
* heavy-hitter locations from partially aggregated counts, and
* an exact-size stratified sample for manual review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearlens.functions import text as tx
from yearlens.operators.sampling import stratified_sample
from yearlens.plans.incidents import current_incident_reports
from yearlens.session import work_root

# Relative standard deviation of the distinct-count sketch. Estimates should stay within
# 5% of the exact count; 1% leaves a wide margin for a sketch about 4x the default size.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Entries of the frequent-items sketch of locations.
TRACKED_LOCATIONS = 20_000


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct normalised locations among each year's current reports."""
    reports = current_incident_reports(spark, data_dir, ["location"])
    return (reports.groupBy("year")
            .agg(F.approx_count_distinct(tx.normalise_location("location"), DISTINCT_RSD)
                 .alias("distinct_locations")))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of reporting delay (days) per occurrence year."""
    reports = current_incident_reports(spark, data_dir, ["reported_on"])
    delay = F.datediff("reported_on", "occurred_on")
    q = F.percentile_approx(delay, [0.5, 0.9], QUANTILE_ACCURACY)
    return (reports.groupBy("year").agg(q.alias("_q"))
            .select("year", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def approx_top_locations(spark: SparkSession, data_dir: str, share: float = 0.0075) -> DataFrame:
    """Locations holding at least ``share`` of current reports with a location, with counts.

    One pass keeps a frequent-items sketch of ``TRACKED_LOCATIONS`` entries in each task and
    merges them, so memory does not grow with the number of locations. A count is off by a few
    ten-thousandths of all reports at most.
    """
    located = (current_incident_reports(spark, data_dir, ["location"])
               .select(tx.normalise_location("location").alias("location"))
               .where(F.col("location").isNotNull()))
    most = int(1 / share) + 1  # no more locations can have such a share
    found = located.agg(F.count(F.lit(1)).alias("total"),
                        F.expr(f"approx_top_k(location, {most}, {TRACKED_LOCATIONS})").alias("top"))
    return (found.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * F.lit(share))
            .select(F.col("item").alias("location"), F.col("count").alias("incidents")))


def stratified_incident_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    """One percent of current reports per (area, year), exactly ``ceil(n / 100)`` each."""
    reports = current_incident_reports(spark, data_dir, ["area_id"]).select(
        "report_id", "area_id", "year")
    work_root(spark)  # make sure the shared checkpoint folder is registered
    reports = reports.checkpoint(eager=True)
    return stratified_sample(reports, ["area_id", "year"], ["report_id"], fraction, seed)
