"""Export files restored from their lines, with a list to verify them by.

A checksum runs over a file from its first byte to its last, so each file is written and
read by one task, in line order. Neither holds more of a file than a batch of lines, however
large it is; different files spread over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearlens.sources.reports import file_system

MANIFEST_SCHEMA = "source string, file_name string, lines bigint, bytes bigint, sha256 string"


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and SHA-256 of every file; the lines come in order, file after file."""
    current, lines, size, digest = None, 0, 0, hashlib.sha256()

    def finished():
        columns = [[value] for value in (*current, lines, size, digest.hexdigest())]
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(
            columns, (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()))],
            names=["source", "file_name", "lines", "bytes", "sha256"])

    for batch in batches:
        start = 0
        names = list(zip(batch.column("source").to_pylist(), batch.column("file_name").to_pylist()))
        texts = batch.column("line").to_pylist()
        while start < len(names):
            end = start + 1
            while end < len(names) and names[end] == names[start]:
                end += 1
            if names[start] != current:
                if current:
                    yield finished()
                current, lines, size, digest = names[start], 0, 0, hashlib.sha256()
            content = "".join(f"{text}\n" for text in texts[start:end]).encode()
            digest.update(content)
            lines, size, start = lines + end - start, size + len(content), end
    if current:
        yield finished()


def file_checksums(lines: DataFrame) -> DataFrame:
    """Lines, bytes and SHA-256 of every file of ``source, file_name, line_no, line``."""
    ordered = (lines.select("source", "file_name", "line_no", "line").repartition("source", "file_name")
               .sortWithinPartitions("source", "file_name", "line_no"))
    return ordered.mapInArrow(_checksums, MANIFEST_SCHEMA)


def archive_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write every file as ``<folder>/<source>/<file_name>`` and list them in ``<folder>/files``.

    A file's content is its lines in order, each ended by one line feed, in UTF-8. ``folder``
    must be new. Returns the list as read back: ``source, file_name, lines, bytes, sha256``.
    """
    spark = lines.sparkSession
    number = F.xxhash64("source", "file_name").alias("number")
    manifest = f"{folder}/files"
    file_checksums(lines).withColumn("number", F.xxhash64("source", "file_name")).write.parquet(manifest)
    files = spark.read.parquet(manifest)

    # Spark names the files it writes itself; each gets its own name once it is complete.
    staging = f"{folder}/_written"
    (lines.select(number, "line_no", "line").repartition("number").sortWithinPartitions("number", "line_no")
     .select("number", F.col("line").alias("value")).write.partitionBy("number").text(staging))
    fs, base = file_system(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for row in files.select("source", "file_name", "number").toLocalIterator():
        if "/" in row["file_name"] or row["file_name"] in ("", ".", ".."):
            raise ValueError(f"not a file name: {row['file_name']!r}")
        target = path(path(base, row["source"]), row["file_name"])
        fs.mkdirs(target.getParent())
        parts = fs.globStatus(path(f"{staging}/number={row['number']}/part-*"))
        if len(parts) != 1 or not fs.rename(parts[0].getPath(), target):
            raise OSError(f"could not write {target.toString()}")
    fs.delete(path(staging), True)
    return files.drop("number")
