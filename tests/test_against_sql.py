"""Every job with a SQL statement of its result matches DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import compare_query, duck
from yearlens.plans import attendance, compare, export_lines, history, incidents, nearby, typed_series, updates
from yearlens.streaming import change_counts
from yearlens.streaming import updates as stream_updates
from yearlens.streaming import yearly_report as stream_report

CASES = [
    (export_lines.yearly_report, export_lines.YEARLY_REPORT_SQL),
    (export_lines.yearly_report_by_position, export_lines.YEARLY_REPORT_BY_POSITION_SQL),
    (export_lines.yearly_chart_table, export_lines.YEARLY_CHART_SERIES_SQL),
    (export_lines.yearly_line_correlation, export_lines.YEARLY_CORRELATION_SQL),
    (export_lines.report_csv_lines, export_lines.REPORT_CSV_LINES_SQL),
    (export_lines.scan_lines, export_lines.SCANNED_LINES_SQL),
    (export_lines.drop_headers, export_lines.LINES_WITHOUT_HEADERS_SQL),
    (export_lines.occurrence_date_field, export_lines.OCCURRENCE_DATE_FIELD_SQL),
    (export_lines.incident_line_years, export_lines.INCIDENT_LINE_YEARS_SQL),
    (export_lines.attendance_line_years, export_lines.ATTENDANCE_LINE_YEARS_SQL),
    (export_lines.attendance_cells, export_lines.ATTENDANCE_CELLS_SQL),
    (export_lines.attendance_line_totals, export_lines.ATTENDANCE_LINE_TOTALS_SQL),
    (export_lines.keyed_rows, export_lines.KEYED_ROWS_SQL),
    (export_lines.incident_lines_in_period, export_lines.INCIDENT_LINES_IN_PERIOD_SQL),
    (export_lines.incident_line_problems, export_lines.INCIDENT_LINE_PROBLEMS_SQL),
    (export_lines.attendance_line_problems, export_lines.ATTENDANCE_LINE_PROBLEMS_SQL),
    (export_lines.distinct_reports_by_year, export_lines.DISTINCT_REPORTS_BY_YEAR_SQL),
    (typed_series.incident_rows_by_year, typed_series.INCIDENT_ROWS_BY_YEAR_SQL),
    (typed_series.visitor_rows_by_year, typed_series.VISITOR_ROWS_BY_YEAR_SQL),
    (typed_series.sorted_visitor_totals, typed_series.SORTED_VISITOR_TOTALS_SQL),
    (typed_series.scaled_visitor_totals, typed_series.SCALED_VISITOR_TOTALS_SQL),
    (typed_series.area_missing_years, typed_series.AREA_MISSING_YEARS_SQL),
    (typed_series.aligned_series, typed_series.ALIGNED_SERIES_SQL),
    (typed_series.positionally_aligned_series, typed_series.POSITIONALLY_ALIGNED_SERIES_SQL),
    (typed_series.stacked_chart_series, typed_series.STACKED_CHART_SERIES_SQL),
    (typed_series.chart_series_in_period, typed_series.CHART_SERIES_IN_PERIOD_SQL),
    (typed_series.aligned_series_correlation, typed_series.ALIGNED_SERIES_CORRELATION_SQL),
    (typed_series.yearly_report_typed, typed_series.YEARLY_REPORT_TYPED_SQL),
    (incidents.current_incidents_table, incidents.CURRENT_INCIDENTS_SQL),
    (incidents.incidents_by_area_year, incidents.INCIDENTS_BY_AREA_YEAR_SQL),
    (incidents.incident_rate_per_100k, incidents.INCIDENT_RATE_PER_100K_SQL),
    (incidents.offense_category_by_year, incidents.OFFENSE_CATEGORY_BY_YEAR_SQL),
    (incidents.top_offenses_per_area, incidents.TOP_OFFENSES_PER_AREA_SQL),
    (incidents.monthly_incident_counts, incidents.MONTHLY_INCIDENT_COUNTS_SQL),
    (incidents.year_over_year_change, incidents.YEAR_OVER_YEAR_CHANGE_SQL),
    (incidents.rolling_three_year_mean, incidents.ROLLING_THREE_YEAR_MEAN_SQL),
    (incidents.reporting_delay_by_year, incidents.REPORTING_DELAY_BY_YEAR_SQL),
    (incidents.weekday_hour_profile, incidents.WEEKDAY_HOUR_PROFILE_SQL),
    (incidents.clearance_rate_by_area, incidents.CLEARANCE_RATE_BY_AREA_SQL),
    (incidents.incident_rollup, incidents.INCIDENT_ROLLUP_SQL),
    (incidents.incident_cube, incidents.INCIDENT_CUBE_SQL),
    (incidents.location_hotspots, incidents.LOCATION_HOTSPOTS_SQL),
    (incidents.geo_grid_counts, incidents.GEO_GRID_COUNTS_SQL),
    (incidents.museum_incident_rate, incidents.MUSEUM_INCIDENT_RATE_SQL),
    (incidents.modus_code_frequency, incidents.MODUS_CODE_FREQUENCY_SQL),
    (incidents.victim_age_bands, incidents.VICTIM_AGE_BANDS_SQL),
    (incidents.duplicate_report_audit, incidents.DUPLICATE_REPORT_AUDIT_SQL),
    (incidents.status_transitions, incidents.STATUS_TRANSITIONS_SQL),
    (incidents.repeat_location_incidents, incidents.REPEAT_LOCATION_INCIDENTS_SQL),
    (incidents.incident_report_lag_by_area, incidents.INCIDENT_REPORT_LAG_BY_AREA_SQL),
    (incidents.public_incident_release, incidents.PUBLIC_INCIDENT_RELEASE_SQL),
    (export_lines.archive_exports, export_lines.ARCHIVE_EXPORTS_SQL),
    (export_lines.profile_incident_fields, export_lines.PROFILE_INCIDENT_FIELDS_SQL),
    (history.yearly_report_revisions, history.YEARLY_REPORT_REVISIONS_SQL),
    (history.open_report_backlog, history.OPEN_REPORT_BACKLOG_SQL),
    (nearby.venue_nearby_incidents, nearby.VENUE_NEARBY_INCIDENTS_SQL),
    (nearby.venue_opening_effect, nearby.VENUE_OPENING_EFFECT_SQL),
    (nearby.near_repeat_incidents, nearby.NEAR_REPEAT_INCIDENTS_SQL),
    (attendance.current_attendance, attendance.CURRENT_ATTENDANCE_SQL),
    (attendance.venue_attendance_by_year, attendance.VENUE_ATTENDANCE_BY_YEAR_SQL),
    (attendance.attendance_by_area_year, attendance.ATTENDANCE_BY_AREA_YEAR_SQL),
    (attendance.attendance_channel_mix, attendance.ATTENDANCE_CHANNEL_MIX_SQL),
    (attendance.venue_rank_by_year, attendance.VENUE_RANK_BY_YEAR_SQL),
    (attendance.attendance_gaps, attendance.ATTENDANCE_GAPS_SQL),
    (attendance.attendance_outliers, attendance.ATTENDANCE_OUTLIERS_SQL),
    (attendance.seasonal_index, attendance.SEASONAL_INDEX_SQL),
    (attendance.attendance_trend_fit, attendance.ATTENDANCE_TREND_FIT_SQL),
    (compare.area_incidents_vs_attendance, compare.AREA_CELLS_SQL),
    (compare.correlation_by_area, compare.CORRELATION_BY_AREA_SQL),
    (compare.monthly_correlation, compare.MONTHLY_CORRELATION_SQL),
    (compare.lagged_correlation, compare.LAGGED_CORRELATION_SQL),
    (compare.visitors_incident_regression, compare.VISITORS_INCIDENT_REGRESSION_SQL),
    (updates.merge_incident_updates, updates.MERGED_INCIDENTS_SQL),
    (updates.update_arrival_lag, updates.UPDATE_ARRIVAL_LAG_SQL),
    (stream_updates.stream_incident_updates, updates.MERGED_INCIDENTS_SQL),
    (change_counts.daily_change_counts_stream, change_counts.DAILY_CHANGE_COUNTS_SQL),
    (stream_report.incremental_yearly_report, export_lines.INCREMENTAL_YEARLY_REPORT_SQL),
]


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    return [d for d in (os.path.join(root, "sf0.01"), os.path.join(root, "odd")) if os.path.isdir(d)]


@pytest.fixture(scope="module", params=_dirs(), ids=os.path.basename)
def tables(request):
    return request.param, duck(request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    data_dir, con = tables
    compare_query(job(spark, data_dir), con, sql)
