"""Physical plans: partial aggregation, pushed filters, per-task group limits, no Python UDFs."""

from __future__ import annotations

from yearlens.plans import export_lines, incidents, nearby, typed_series


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_yearly_counts_aggregate_partially_before_the_shuffle(spark, sf001):
    text = plan(typed_series.incident_rows_by_year(spark, sf001))
    assert "partial_count" in text
    assert "PushedFilters: [IsNotNull(occurred_on), GreaterThanOrEqual(occurred_on" in text


def test_current_versions_limit_each_key_before_the_shuffle(spark, sf001):
    text = plan(incidents.incidents_by_area_year(spark, sf001))
    assert "WindowGroupLimit" in text


def test_near_repeats_find_current_reports_once(spark, sf001):
    # The pairs are counted from written counts of reports; nothing goes back to the versions.
    text = plan(nearby.near_repeat_incidents(spark, sf001))
    assert "FileScan" in text and "incidents.parquet" not in text and "WindowGroupLimit" not in text


def test_line_jobs_run_without_python_udfs(spark, sf001):
    for df in (export_lines.keyed_rows(spark, sf001), export_lines.attendance_cells(spark, sf001),
               export_lines.quoted_incident_records(spark, sf001)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(incidents.clearance_rate_by_area(spark, sf001))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "location" not in read_schema and "modus_codes" not in read_schema


def test_header_removal_does_not_shuffle_the_lines(spark, sf001):
    from yearlens.operators.headers import drop_header_lines
    from yearlens.sources.lines import read_line_table
    df = drop_header_lines(read_line_table(spark, sf001, "incident_lines"))
    text = df._jdf.queryExecution().executedPlan().toString()
    # A broadcast hash join that builds on the header side streams the lines unshuffled.
    assert "BroadcastHashJoin" in text and "LeftAnti, BuildRight" in text
