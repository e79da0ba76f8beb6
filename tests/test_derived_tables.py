"""Small tables derived from large ones are broadcast, and nothing stays cached."""

from __future__ import annotations

from pyspark.sql import functions as F

from yearlens.operators.headers import drop_header_lines
from yearlens.plans import export_lines
from yearlens.sources.tables import written


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_size_of_an_aggregate_is_known_once_written(spark):
    large = spark.range(5_000_000).withColumn("k", F.col("id") % 7)
    few = large.groupBy("k").agg(F.max("id").alias("most"))
    assert "BroadcastHashJoin" not in _plan(large.join(few, "k"))
    joined = large.join(written(few), "k")
    assert "BroadcastHashJoin" in _plan(joined) and joined.count() == 5_000_000


def test_yearly_report_leaves_nothing_cached(spark, sf0001):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert export_lines.yearly_report(spark, sf0001).count() == 5
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_header_lines_are_dropped_per_file(spark):
    # Made-up lines: b's header is data in a.
    rows = [("a", 1, "x,y"), ("a", 2, "1,2"), ("a", 3, "x,y"), ("a", 4, "p,q"), ("b", 7, "p,q"), ("b", 9, "3,4")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    assert sorted(tuple(r) for r in drop_header_lines(lines).collect()) == [rows[1], rows[3], rows[5]]
