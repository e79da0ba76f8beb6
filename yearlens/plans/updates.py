"""Applying the records system's change feed to the current crime reports.

The feed is delivered at least once and out of order. Every quantity the merge needs is a
"latest by (changed_at, change_id)" value: the last change, the last delete, the last
upsert, the last upsert that set a status and the last one that set an offense code. Those
are maxima of structs, which are commutative, associative and idempotent, so

* redelivered copies of a change do not alter the result,
* changes can be merged in any order, including weeks-late arrivals, and
* the same reduction runs as a batch aggregate here and as streaming state in
  :mod:`yearlens.streaming.updates`.

Only changes after the base version's ``updated_at`` count. A maximum that is not later than
the base stands for no counted change at all, so the summaries are made without the base and
compared with it once, when both are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearlens.operators.versions import current_reports
from yearlens.plans.outputs import output_base, write_table_version
from yearlens.sources.tables import read_table

BASE_COLUMNS = ("report_id", "reported_on", "occurred_on", "area_id", "offense_code", "status",
                "updated_at")
CHANGE_COLUMNS = ("change_id", "report_id", "op", "status", "offense_code", "changed_at")
RESULT_COLUMNS = BASE_COLUMNS
SUMMARY_COLUMNS = ("last_change", "last_delete", "last_upsert", "last_status", "last_code")


def current_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every report, reduced to the columns the merge keeps."""
    return current_reports(read_table(spark, data_dir, "incidents", BASE_COLUMNS))


def _key() -> Column:
    return F.struct("changed_at", "change_id")


def change_summary_aggs() -> list[Column]:
    """Aggregates reducing a report's changes to the values the merge needs."""
    is_upsert = F.col("op") == "upsert"
    return [
        F.max(_key()).alias("last_change"),
        F.max(F.when(F.col("op") == "delete", _key())).alias("last_delete"),
        F.max(F.when(is_upsert, _key())).alias("last_upsert"),
        F.max(F.when(is_upsert & F.col("status").isNotNull(),
                     F.struct("changed_at", "change_id", "status"))).alias("last_status"),
        F.max(F.when(is_upsert & F.col("offense_code").isNotNull(),
                     F.struct("changed_at", "change_id", "offense_code"))).alias("last_code"),
    ]


def _is_later(change: str, than: str) -> Column:
    c, t = F.col(change), F.col(than)
    return F.struct(c["changed_at"], c["change_id"]) > F.struct(t["changed_at"], t["change_id"])


def merge_summary(base: DataFrame, summary: DataFrame) -> DataFrame:
    """Combine base versions with per-report change summaries into the current table.

    Changes that are not newer than their report's base version are left out.
    """
    b = base.select(*[F.col(c).alias(f"b_{c}") for c in BASE_COLUMNS])
    j = b.join(summary, b["b_report_id"] == summary["report_id"], "full_outer")
    counts = {c: F.when(F.col("b_updated_at").isNull() | (F.col(c)["changed_at"] > F.col("b_updated_at")), F.col(c))
              for c in SUMMARY_COLUMNS}
    j = j.withColumns(counts)
    # A delete takes the values of earlier upserts with it.
    j = j.withColumns({c: F.when(F.col("last_delete").isNull() | _is_later(c, "last_delete"), F.col(c))
                       for c in ("last_status", "last_code")})
    has_base = F.col("b_report_id").isNotNull()
    base_remains = has_base & F.col("last_delete").isNull()
    after_delete = F.col("last_delete").isNull() | (F.col("last_upsert") > F.col("last_delete"))
    upsert_after_delete = F.col("last_upsert").isNotNull() & after_delete
    exists = base_remains | upsert_after_delete
    return (j.where(exists).select(
        F.coalesce("b_report_id", "report_id").alias("report_id"),
        F.when(base_remains, F.col("b_reported_on")).alias("reported_on"),
        F.when(base_remains, F.col("b_occurred_on")).alias("occurred_on"),
        F.when(base_remains, F.col("b_area_id")).alias("area_id"),
        F.coalesce(F.col("last_code.offense_code"),
                   F.when(base_remains, F.col("b_offense_code"))).alias("offense_code"),
        F.coalesce(F.col("last_status.status"),
                   F.when(base_remains, F.col("b_status"))).alias("status"),
        F.coalesce(F.col("last_change.changed_at"), F.col("b_updated_at")).alias("updated_at")))


def merge_incident_updates(spark: SparkSession, data_dir: str,
                           output: str | None = None) -> DataFrame:
    """The current report table after applying the change feed; written as a new version."""
    base = current_base(spark, data_dir)
    changes = read_table(spark, data_dir, "incident_updates", CHANGE_COLUMNS)
    summary = changes.groupBy("report_id").agg(*change_summary_aggs())
    merged = merge_summary(base, summary)
    path = write_table_version(merged,
                               output_base(spark, "tables", "current_incidents_merged", output))
    return spark.read.parquet(path)


def update_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source system: changes, late arrivals (over an hour or a day), worst and negative lags."""
    feed = read_table(spark, data_dir, "incident_updates",
                      ["change_id", "source", "changed_at", "arrived_at"])
    first_arrival = feed.groupBy("change_id").agg(
        F.min("arrived_at").alias("arrived_at"), F.first("changed_at").alias("changed_at"),
        F.first("source").alias("source"))
    lag = F.unix_seconds("arrived_at") - F.unix_seconds("changed_at")
    return (first_arrival.withColumn("lag", lag).groupBy("source")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count(F.when(F.col("lag") > 3600, 1)).alias("late_hour"),
                 F.count(F.when(F.col("lag") > 86400, 1)).alias("late_day"),
                 F.max("lag").cast("bigint").alias("max_lag_seconds"),
                 F.count(F.when(F.col("lag") < 0, 1)).alias("negative")))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements of what the jobs above return, over views named after the tables.

MERGED_INCIDENTS_SQL = """
WITH base AS (
  SELECT * FROM (SELECT report_id, reported_on, occurred_on, area_id, offense_code, status,
                        updated_at,
                        row_number() OVER (PARTITION BY report_id ORDER BY updated_at DESC) AS rn
                 FROM incidents) WHERE rn = 1
), ch AS (
  SELECT DISTINCT u.* FROM incident_updates u LEFT JOIN base b USING (report_id)
  WHERE b.updated_at IS NULL OR u.changed_at > b.updated_at
), marked AS (
  SELECT *, max((changed_at, change_id)) FILTER (WHERE op = 'delete') OVER (PARTITION BY report_id) AS deleted
  FROM ch
), s AS (
  SELECT report_id,
    max(changed_at) AS last_at,
    max((changed_at, change_id)) FILTER (WHERE op = 'delete') AS last_delete,
    max((changed_at, change_id)) FILTER (WHERE op = 'upsert') AS last_upsert,
    arg_max(status, (changed_at, change_id)) FILTER (WHERE op = 'upsert' AND status IS NOT NULL
                AND (deleted IS NULL OR (changed_at, change_id) > deleted)) AS last_status,
    arg_max(offense_code, (changed_at, change_id))
      FILTER (WHERE op = 'upsert' AND offense_code IS NOT NULL
                AND (deleted IS NULL OR (changed_at, change_id) > deleted)) AS last_code
  FROM marked GROUP BY report_id
), j AS (
  SELECT coalesce(b.report_id, s.report_id) AS report_id, b.report_id IS NOT NULL AS has_base,
         b.reported_on, b.occurred_on, b.area_id, b.offense_code, b.status, b.updated_at,
         s.last_at, s.last_delete, s.last_upsert, s.last_status, s.last_code
  FROM base b FULL OUTER JOIN s USING (report_id)
), k AS (
  SELECT *, has_base AND last_delete IS NULL AS base_remains FROM j
)
SELECT report_id,
       CASE WHEN base_remains THEN reported_on END AS reported_on,
       CASE WHEN base_remains THEN occurred_on END AS occurred_on,
       CASE WHEN base_remains THEN area_id END AS area_id,
       coalesce(last_code, CASE WHEN base_remains THEN offense_code END) AS offense_code,
       coalesce(last_status, CASE WHEN base_remains THEN status END) AS status,
       CAST(coalesce(last_at, updated_at) AS TIMESTAMP) AS updated_at
FROM k
WHERE base_remains OR (last_upsert IS NOT NULL AND (last_delete IS NULL OR last_upsert > last_delete))"""

UPDATE_ARRIVAL_LAG_SQL = """
WITH c AS (SELECT change_id, min(arrived_at) AS arrived_at, any_value(changed_at) AS changed_at,
                  any_value(source) AS source FROM incident_updates GROUP BY change_id),
l AS (SELECT source, epoch(arrived_at) - epoch(changed_at) AS lag FROM c)
SELECT source, count(*) AS changes, count(*) FILTER (WHERE lag > 3600) AS late_hour,
       count(*) FILTER (WHERE lag > 86400) AS late_day, CAST(max(lag) AS BIGINT) AS max_lag_seconds,
       count(*) FILTER (WHERE lag < 0) AS negative
FROM l GROUP BY source"""
