"""Applying the records system's change feed as it arrives.

Each micro-batch of the feed is reduced to one summary row per report (latest change, latest
delete, latest upsert, latest status and offense code set). Summaries are maxima, so combining
them across batches in any order, or twice, gives the same result: late changes apply in
``changed_at`` order and redelivered changes apply once. The batch summaries go to an
epoch-keyed log; the current table is the base merged with the combined summaries. Which
changes are newer than their report's base version is decided at that merge, so published
versions that appear between two runs are taken into account.

The stream's checkpoint records which feed files were processed, so a restart continues
where the last completed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearlens.plans.updates import (CHANGE_COLUMNS, SUMMARY_COLUMNS, change_summary_aggs, current_base,
                                    merge_summary)
from yearlens.sources.streams import BatchLog, job_state_dir, read_table_stream, run_available
from yearlens.sources.tables import read_table

COMPACT_EVERY = 50


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge per-batch summaries of the same report (maxima, so order does not matter)."""
    return summaries.groupBy("report_id").agg(*[F.max(c).alias(c) for c in SUMMARY_COLUMNS])


def stream_incident_updates(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                            max_files_per_trigger: int | None = None,
                            compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Process every feed file not yet processed, then return the current report table."""
    root = job_state_dir(spark, "stream_incident_updates", data_dir, state_dir, ("incident_updates",))
    log = BatchLog(spark, f"{root}/summaries", combine_summaries, compact_every)

    def summarise(changes: DataFrame) -> DataFrame:
        return changes.groupBy("report_id").agg(*change_summary_aggs())

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        log.write(summarise(batch), epoch_id)

    feed = read_table_stream(spark, data_dir, "incident_updates", max_files_per_trigger)
    run_available(feed.writeStream.foreachBatch(apply_batch), f"{root}/checkpoint")

    schema = summarise(read_table(spark, data_dir, "incident_updates", CHANGE_COLUMNS).limit(0)).schema
    return merge_summary(current_base(spark, data_dir), combine_summaries(log.read(schema)))
