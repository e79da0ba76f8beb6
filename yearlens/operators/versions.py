"""Current versions of versioned records.

Crime reports are published in versions (later ``updated_at``) and sometimes resent as
exact copies; visitor figures are restated by later loads and sometimes reloaded. The
current record of a key is its latest version.

``latest_per_key`` ranks rows within each key with ``row_number`` and keeps rank 1. Spark
turns that filter into a per-task group limit before the shuffle (``WindowGroupLimit``),
so each map task forwards at most one row per key: a key with a huge number of copies
costs no more shuffle or sort than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INCIDENT_KEY = ("report_id",)
FIGURE_KEY = ("venue_id", "month_start", "channel")


def latest_per_key(df: DataFrame, keys, order_desc) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order_desc`` descending."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_desc])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_reports(incidents: DataFrame) -> DataFrame:
    """Each crime report's latest published version (greatest ``updated_at``)."""
    return latest_per_key(incidents, INCIDENT_KEY, ["updated_at"])


def current_figures(attendance: DataFrame) -> DataFrame:
    """Each (venue, month, channel) figure's latest load; ties go to the greater reading_id."""
    return latest_per_key(attendance, FIGURE_KEY, ["loaded_at", "reading_id"])