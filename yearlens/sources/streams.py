"""Streaming sources over the city's tables, and an idempotent micro-batch log.

A table that arrives over time is a folder that new Parquet files land in; a table held in
one file is streamed through a one-file glob, since file stream sources need a folder or a
pattern.

:class:`BatchLog` stores what each micro-batch produced. Every batch writes into
``epoch=<id>/attempt=<uuid>`` and marks completion with ``_SUCCESS``; a batch that Spark
runs again after a failure (same epoch, same input) writes another attempt, and readers
keep exactly one complete attempt per epoch. Nothing is overwritten or deleted, so a
stopped job never loses or double counts a batch.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearlens.sources.tables import table_path
from yearlens.session import work_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def stream_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A path a file stream source accepts for table ``name`` under ``data_dir``."""
    path = table_path(data_dir, name)
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return path
    return path[:-1] + f"[{path[-1]}]"


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None, schema=None) -> DataFrame:
    """Stream a table's Parquet files; the schema is taken from the files present if not given."""
    path = stream_path(spark, data_dir, name)
    if schema is None:
        schema = spark.read.parquet(table_path(data_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def job_state_dir(spark: SparkSession, job: str, data_dir: str, state_dir: str | None = None,
                  tables: tuple[str, ...] = ()) -> str:
    """Folder for one streaming job's checkpoint and outputs, fixed per input location.

    Restarting the job on the same input resumes from the same folder. A stream never reads a
    file twice, so when one of ``tables`` is held in one file, the folder also depends on that
    file's size and time of change: a rewritten file is processed anew, from its start.
    """
    if state_dir:
        root = state_dir.rstrip("/")
    else:
        key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
        root = f"{work_root(spark)}/streams/{job}/{key}"
    files = []
    for name in tables:
        fs, path = _fs(spark, table_path(data_dir, name))
        if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
            status = fs.getFileStatus(path)
            files.append(f"{name}:{status.getLen()}:{status.getModificationTime()}")
    return f"{root}/{hashlib.sha1(' '.join(files).encode()).hexdigest()[:16]}" if files else root


class BatchLog:
    """Append-only, epoch-keyed record of per-batch results under ``root``.

    With ``reduce`` and ``compact_every`` set, every ``compact_every``-th epoch also
    writes ``snapshot=<epoch>``: the reduction of everything up to that epoch. Readers
    take the newest complete snapshot plus the epochs after it, so rebuilding a result
    reads a bounded number of folders however long the stream runs. ``reduce`` must be
    associative (sums, maxima), since snapshots are reduced again together with newer
    epochs.
    """

    def __init__(self, spark: SparkSession, root: str, reduce=None, compact_every: int = 0):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reduce = reduce
        self.compact_every = compact_every

    def write(self, df: DataFrame, epoch_id: int) -> str:
        path = f"{self.root}/epoch={int(epoch_id):012d}/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        if self.reduce is not None and self.compact_every and (epoch_id + 1) % self.compact_every == 0:
            reduced = self.reduce(self.read(df.schema).drop("epoch"))
            snap = f"{self.root}/snapshot={int(epoch_id):012d}/attempt={uuid.uuid4().hex}"
            reduced.write.mode("errorifexists").parquet(snap)
        return path

    def _complete(self, fs, folder):
        attempts = sorted(a.getPath().toString() for a in fs.listStatus(folder)
                          if a.isDirectory() and a.getPath().getName().startswith("attempt=")
                          and fs.exists(a.getPath().suffix("/_SUCCESS")))
        return attempts[0] if attempts else None

    def complete_attempts(self) -> list[str]:
        """The newest complete snapshot, then one complete attempt per later epoch."""
        fs, jroot = _fs(self.spark, self.root)
        if not fs.exists(jroot):
            return []
        folders = [s.getPath() for s in fs.listStatus(jroot) if s.isDirectory()]
        snapshot, after = None, -1
        for folder in sorted((f for f in folders if f.getName().startswith("snapshot=")),
                             key=lambda f: f.getName(), reverse=True):
            snapshot = self._complete(fs, folder)
            if snapshot:
                after = int(folder.getName().split("=", 1)[1])
                break
        chosen = [snapshot] if snapshot else []
        for epoch in sorted((f for f in folders if f.getName().startswith("epoch=")),
                            key=lambda f: f.getName()):
            if int(epoch.getName().split("=", 1)[1]) > after:
                attempt = self._complete(fs, epoch)
                if attempt:
                    chosen.append(attempt)
        return chosen

    def read(self, schema) -> DataFrame:
        """The newest snapshot and all later complete batches, with an ``epoch`` column."""
        paths = self.complete_attempts()
        if not paths:
            return self.spark.createDataFrame([], schema).withColumn("epoch", F.lit(None).cast("long"))
        df = self.spark.read.schema(schema).parquet(*paths)
        epoch = F.regexp_extract(F.col("_metadata.file_path"), r"(?:epoch|snapshot)=([0-9]+)", 1).cast("long")
        return df.withColumn("epoch", epoch)


def run_available(query_builder, checkpoint: str):
    """Start a stream with ``trigger(availableNow=True)`` and wait until it has drained."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
