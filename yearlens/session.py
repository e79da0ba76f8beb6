"""Spark session settings and the shared work folder.

Jobs that cut lineage, keep streaming progress or write reports need a folder that every
executor can reach. On a cluster that folder is ``spark.checkpoint.dir``; it is read from
the session and never replaced. Only when a session has none (a local run or a test) is a
fresh private folder created for it.
"""

from __future__ import annotations

import contextlib
import logging
import re
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings the jobs are written for: adaptive execution re-plans joins and merges small
# shuffle partitions at run time, skewed join partitions are split, and all calendar
# arithmetic happens in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The JVM does not JIT-compile methods above 8000 bytes of bytecode; Spark's default
    # limit (65535) lets whole-stage code beyond that run interpreted and very slowly.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a block, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield spark
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Settings for jobs that parse text with many nested expressions per row.
PARSING_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def build_session(master: str | None = None, app_name: str = "yearlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` of Parquet on ``total_cores`` cores.

    Input splits of ``target_partition_bytes``; an initial shuffle width that keeps each
    reducer near the same size even if a shuffle moves the whole input (adaptive execution
    then merges small partitions); at least a few waves of tasks per core; skew splitting
    for partitions five times the median and over 512 MiB.
    """
    shuffle = max(total_cores * 3, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 << 20),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


# Runtime setting under which a session remembers the work folder chosen for it.
WORK_DIR_KEY = "yearlens.workDir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints, stream state and reports.

    Uses the session's ``spark.checkpoint.dir``, or the checkpoint folder already set on
    its context. When neither exists, a new private folder is made and registered as the
    context's checkpoint folder, which works on one machine only; a cluster session
    without a folder is refused.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(WORK_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if not root:
            if not re.match(r"local(\[|$)", spark.sparkContext.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="yearlens-work-")
            log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.conf.set(WORK_DIR_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")