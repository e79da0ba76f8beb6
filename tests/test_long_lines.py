"""Long fields, wide lines and empty first fields, in lines made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from yearlens.functions.fields import cells_all_valid
from yearlens.sources.lines import csv_fields


def test_quoted_fields_of_any_length(spark):
    lines = ['a,"' + "x" * 100_000 + '""y",b', "," * 20_000, "," + ",".join("bcdefghijklm"), 'a,"open']
    rows = spark.createDataFrame([(line,) for line in lines], "line string").select(csv_fields("line").alias("f"))
    first, wide, empty_first, broken = (row.f for row in rows.collect())
    assert len(first) == 3 and len(first[1]) == 100_005
    assert len(wide) == 20_001
    assert empty_first == ["", *"bcdefghijklm"]
    assert broken is None


def test_gate_count_lines_of_any_width(spark):
    lines = ["2015-01-01" + ",12.5, 3 " * 10_000, "2015-01-01" + ",1" * 20_000 + ",n/a", "2015-01-01,,", "2015-01-01, "]
    rows = spark.createDataFrame([(line,) for line in lines], "line string").select(cells_all_valid(F.col("line")).alias("ok"))
    assert [row.ok for row in rows.collect()] == [True, False, True, False]
