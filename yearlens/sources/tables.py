"""Reading the city's typed tables.

Each table lives at ``<data_dir>/<name>.parquet``. Readers select only the columns a job
needs, so the Parquet scan reads nothing else, and filters written after them are pushed
into the scan by Catalyst.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from yearlens.session import work_root

# The city's tables: police areas, offense code list, venues and where they stand, versioned crime reports,
# raw incident export lines, the records system's change feed, monthly visitor figures
# and raw gate-count lines.
CITY_TABLES = (
    "areas", "offense_codes", "venues", "venue_locations", "incidents", "incident_lines",
    "incident_updates", "attendance", "attendance_lines",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one table, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def written(frame: DataFrame) -> DataFrame:
    """Write a derived table to the shared work folder and return it as read back.

    It is then computed once, and Spark knows its real size when it plans joins with it: an
    aggregate of a huge table otherwise counts as huge, and the huge table is shuffled.
    """
    path = f"{work_root(frame.sparkSession)}/derived/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
