"""Reading raw text files with line numbers, and the gate-count reconciliation."""

from __future__ import annotations

from pyspark.sql import functions as F

from yearlens.plans import ingest
from yearlens.plans.attendance import current_attendance_figures
from yearlens.operators.headers import file_headers
from yearlens.sources.lines import csv_fields, read_text_lines, text_splits


def test_raw_text_files_are_numbered_per_file(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    # Made-up files; the big one spans several input splits.
    big = [f"line {i}, with a comma" for i in range(50_000)]
    (folder / "big.csv").write_text("\n".join(["header"] + big) + "\n")
    (folder / "small.csv").write_text("h\n\nlast\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        got = read_text_lines(spark, str(folder)).collect()
        splits = text_splits(spark, str(folder))
        firsts = splits.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r.file_name, {})[r.line_no] = r.line
    assert by_file["small.csv"] == {1: "h", 2: "", 3: "last"}
    assert by_file["big.csv"][1] == "header"
    assert len(by_file["big.csv"]) == 50_001
    assert all(by_file["big.csv"][i + 2] == big[i] for i in range(len(big)))
    assert len(firsts) > 3 and all(by_file[r.file_name][r.line_no] == r.line for r in firsts)
    assert {tuple(r) for r in file_headers(splits).collect()} == {("big.csv", "header"), ("small.csv", "h")}


def test_reconciliation_matches_a_direct_computation(spark, sf001):
    got = {(r.venue_id, r.month_start): r for r in ingest.reconcile_attendance(spark, sf001).collect()}
    codes = {r.venue_code: r.venue_id for r in spark.read.parquet(f"{sf001}/venues.parquet").collect()}
    gate = {}
    for r in ingest.daily_gate_counts(spark, sf001).collect():
        if r.venue_code in codes:
            key = (codes[r.venue_code], r.day.replace(day=1))
            gate[key] = gate.get(key, 0.0) + r.visitors
    published = {}
    for r in current_attendance_figures(spark, sf001).collect():
        key = (r.venue_id, r.month_start)
        if r.visitors is not None:
            published[key] = (published.get(key) or 0.0) + r.visitors
        else:
            published.setdefault(key, None)
    assert set(got) == set(gate) | set(published)
    for key, row in got.items():
        assert row.gate_visitors == gate.get(key)
        assert row.published_visitors == published.get(key)
        if row.gate_visitors is not None and row.published_visitors is not None:
            assert abs(row.difference - (row.gate_visitors - row.published_visitors)) < 1e-9


def test_area_report_from_exports_matches_its_parts(spark, sf001):
    from yearlens.operators.headers import drop_header_lines
    from yearlens.sources.lines import read_line_table
    got = {(r.area_id, r.year): (r.incident_reports, r.gate_visitors)
           for r in ingest.area_report_from_exports(spark, sf001).collect()}
    lines = drop_header_lines(read_line_table(spark, sf001, "incident_lines")).where(F.col("line") != "")
    typed = ingest.typed_incident_lines(lines).where(F.col("reason").isNull()).collect()
    reports = {}
    for r in typed:
        reports.setdefault((r.area_id, r.date_occurred.year), set()).add(r.report_no)
    area_of = {r.venue_code: r.area_id for r in spark.read.parquet(f"{sf001}/venues.parquet").collect()}
    visitors = {}
    for r in ingest.daily_gate_counts(spark, sf001).collect():
        if r.venue_code in area_of:
            key = (area_of[r.venue_code], r.day.year)
            visitors[key] = visitors.get(key, 0.0) + r.visitors
    assert set(got) == set(reports) | set(visitors)
    for key, (n, v) in got.items():
        assert n == (len(reports[key]) if key in reports else None)
        assert (v is None and key not in visitors) or abs(v - visitors[key]) < 1e-6


def test_area_report_parses_the_exports_only_once(spark, sf001):
    report = ingest.area_report_from_exports(spark, sf001)
    assert not [path for path in report.inputFiles() if "_lines.parquet" in path]


def test_lines_without_quotes_have_the_same_fields(spark):
    lines = ["", ",", "a", "a,b", ",a,,", " a , b ", 'a,"b,c"', 'a"b,c', '"a""b",', '"a', None]
    fields = [[""], ["", ""], ["a"], ["a", "b"], ["", "a", "", ""], [" a ", " b "], ["a", '"b,c"'], ['a"b', "c"], ['"a""b"', ""], None, None]
    frame = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    assert [r[0] for r in frame.orderBy("i").select(csv_fields("line")).collect()] == fields
