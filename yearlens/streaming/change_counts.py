"""Counting record changes from the arriving change feed.

* :func:`daily_change_counts_stream` counts changes, reports and deletes per UTC day of
  ``changed_at``. Redelivered changes are removed by streaming deduplication on
  ``change_id`` (its state lives in the checkpoint), so a restart never counts a change
  twice, and a change that arrives weeks late still lands in its own day.
* :func:`late_change_drop_stream` counts changes per hour of ``changed_at`` under an
  event-time watermark: an hour's count is final once the watermark passes its end, and
  changes arriving after that are dropped, which keeps the state bounded. A change also
  counts as late by its own ``arrived_at``, so the result does not depend on how the feed is
  cut into files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yearlens.functions.text import unix_day
from yearlens.sources.streams import BatchLog, job_state_dir, read_table_stream, run_available

DAY_PARTIAL_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("report_id", T.LongType()),
    T.StructField("changes", T.LongType()),
    T.StructField("deletes", T.LongType()),
])


COMPACT_EVERY = 50


def combine_day_partials(partials: DataFrame) -> DataFrame:
    """Merge per-batch (day, report) partial counts."""
    return partials.groupBy("day", "report_id").agg(F.sum("changes").cast("bigint").alias("changes"),
                                                    F.sum("deletes").cast("bigint").alias("deletes"))


def daily_change_counts_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                               max_files_per_trigger: int | None = None,
                               compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Per UTC day of change: distinct changes, distinct reports and deletes."""
    root = job_state_dir(spark, "daily_change_counts_stream", data_dir, state_dir, ("incident_updates",))
    log = BatchLog(spark, f"{root}/partials", combine_day_partials, compact_every)
    feed = (read_table_stream(spark, data_dir, "incident_updates", max_files_per_trigger)
            .select("change_id", "report_id", "op", "changed_at")
            .dropDuplicates(["change_id"]))

    def record(batch: DataFrame, epoch_id: int) -> None:
        partial = (batch.groupBy(unix_day("changed_at").alias("day"), "report_id")
                   .agg(F.count(F.lit(1)).alias("changes"),
                        F.count(F.when(F.col("op") == "delete", 1)).alias("deletes")))
        log.write(partial, epoch_id)

    run_available(feed.writeStream.foreachBatch(record), f"{root}/checkpoint")
    return (log.read(DAY_PARTIAL_SCHEMA).groupBy("day")
            .agg(F.sum("changes").cast("bigint").alias("changes"),
                 F.count_distinct("report_id").alias("reports"),
                 F.sum("deletes").cast("bigint").alias("deletes")))


HOUR_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("hour_end", T.TimestampType()),
    T.StructField("changes", T.LongType()),
    T.StructField("deletes", T.LongType()),
])


def late_change_drop_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                            max_files_per_trigger: int | None = None,
                            allowed_lateness: str = "1 hour") -> DataFrame:
    """Hourly distinct change counts; changes that arrive later than ``allowed_lateness`` after their hour are dropped.

    Hours are emitted to a Parquet sink once final (append mode). Returns the hours
    written so far: ``hour_start, hour_end, changes, deletes``.
    """
    root = job_state_dir(spark, "late_change_drop_stream", data_dir, state_dir, ("incident_updates",))
    hour_end = F.timestamp_seconds((F.floor(F.unix_seconds("changed_at") / 3600) + 1) * 3600)
    late = F.col("arrived_at") > hour_end + F.expr(f"INTERVAL '{allowed_lateness}'")
    feed = (read_table_stream(spark, data_dir, "incident_updates", max_files_per_trigger)
            .where(~F.coalesce(late, F.lit(False)))
            .select("change_id", "op", "changed_at")
            .withWatermark("changed_at", allowed_lateness)
            .dropDuplicatesWithinWatermark(["change_id"]))
    hourly = (feed.groupBy(F.window("changed_at", "1 hour"))
              .agg(F.count(F.lit(1)).alias("changes"),
                   F.count(F.when(F.col("op") == "delete", 1)).alias("deletes"))
              .select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"),
                      "changes", "deletes"))
    out = f"{root}/hours"
    run_available(hourly.writeStream.outputMode("append").format("parquet").option("path", out),
                  f"{root}/checkpoint")
    return spark.read.schema(HOUR_SCHEMA).parquet(out)


# DuckDB statement of what the daily counts converge to, over a view named after the table.
DAILY_CHANGE_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT change_id, report_id, op, changed_at FROM incident_updates)
SELECT CAST(changed_at AS DATE) AS day, count(*) AS changes, count(DISTINCT report_id) AS reports,
       count(*) FILTER (WHERE op = 'delete') AS deletes
FROM c GROUP BY 1"""
