"""Streaming jobs: restarts, redelivery and late data converge to the batch results."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from compare import assert_same_rows
from yearlens.plans import export_lines, updates
from yearlens.streaming import change_counts
from yearlens.streaming import updates as stream_updates
from yearlens.streaming import yearly_report as stream_report


def _feed_folder(src_dir, dst_dir, name, chunks, sort_by=None):
    """Copy table ``name`` into ``dst_dir/name.parquet/`` as ``chunks`` files in order."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if sort_by:
        table = table.take(pc.sort_indices(table, sort_keys=[(sort_by, "ascending")]))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // chunks)
    parts = [table.slice(i * step, step) for i in range(chunks)]
    return folder, parts


def _line_feed_folder(src_dir, dst_dir, name, chunks):
    """Like :func:`_feed_folder` for a line table, keeping every export file in one part."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    files = sorted(set(table.column("file_name").to_pylist()))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    groups = [files[i::chunks] for i in range(chunks)]
    parts = [table.filter(pc.is_in(table.column("file_name"), pa.array(g))) for g in groups]
    return folder, parts


def _write(folder, index, part):
    """Write a part whose time stamp tells its place: streams read files in that order."""
    path = os.path.join(folder, f"part-{index:05d}.parquet")
    pq.write_table(part, path)
    os.utime(path, (time.time() + index,) * 2)


def _link(src_dir, dst_dir, name):
    os.symlink(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dst_dir, f"{name}.parquet"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_change_feed_stream_restarts_and_matches_batch(spark, sf0001, tmp_path):
    data = str(tmp_path / "data")
    os.makedirs(data)
    _link(sf0001, data, "incidents")
    folder, parts = _feed_folder(sf0001, data, "incident_updates", 4, sort_by="arrived_at")
    state = str(tmp_path / "state")
    _write(folder, 0, parts[0])
    _write(folder, 1, parts[1])
    stream_updates.stream_incident_updates(spark, data, state_dir=state, max_files_per_trigger=1)
    _write(folder, 2, parts[2])
    _write(folder, 3, parts[3])
    _write(folder, 4, parts[1])  # the same changes delivered a second time
    streamed = stream_updates.stream_incident_updates(spark, data, state_dir=state,
                                                      max_files_per_trigger=1, compact_every=2)
    batch = updates.merge_incident_updates(spark, data, output=str(tmp_path / "batch"))
    assert_same_rows(rows(streamed), rows(batch))
    assert any(p.name.startswith("snapshot=") for p in (tmp_path / "state" / "summaries").iterdir())


def test_daily_change_counts_do_not_double_count(spark, sf0001, tmp_path):
    data = str(tmp_path / "data")
    os.makedirs(data)
    folder, parts = _feed_folder(sf0001, data, "incident_updates", 3, sort_by="arrived_at")
    state = str(tmp_path / "state")
    _write(folder, 0, parts[0])
    change_counts.daily_change_counts_stream(spark, data, state_dir=state, max_files_per_trigger=1)
    _write(folder, 1, parts[1])
    _write(folder, 2, parts[2])
    _write(folder, 3, parts[0])  # redelivered
    got = change_counts.daily_change_counts_stream(spark, data, state_dir=state,
                                                   max_files_per_trigger=1, compact_every=2)
    from compare import duck
    con = duck(data)
    assert_same_rows(rows(got), con.execute(change_counts.DAILY_CHANGE_COUNTS_SQL).fetchall())


def test_late_changes_after_the_watermark_are_dropped(spark, tmp_path):
    data = str(tmp_path / "data")
    folder = os.path.join(data, "incident_updates.parquet")
    os.makedirs(folder)
    utc = dt.timezone.utc

    def feed(rows):
        return pa.table({
            "change_id": pa.array([r[0] for r in rows], pa.int64()),
            "report_id": pa.array([1] * len(rows), pa.int64()),
            "op": pa.array(["upsert"] * len(rows), pa.string()),
            "status": pa.array([None] * len(rows), pa.string()),
            "offense_code": pa.array([None] * len(rows), pa.int64()),
            "changed_at": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
            "arrived_at": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
            "source": pa.array(["desk"] * len(rows), pa.string()),
        })
    t = lambda h, m=0: dt.datetime(2020, 1, 1, h, m, tzinfo=utc)
    # Made-up changes: two hours of data, a redelivered change, then one change for 08:00
    # arriving after the watermark (latest event time minus one hour) has passed 09:00.
    # Spark drops late rows against the watermark of the batch before, hence three files.
    _write(folder, 0, feed([(1, t(10, 5)), (2, t(10, 40)), (3, t(11, 10)), (4, t(12, 30))]))
    _write(folder, 1, feed([(6, t(12, 45)), (2, t(10, 40))]))
    _write(folder, 2, feed([(5, t(8, 15))]))
    got = change_counts.late_change_drop_stream(spark, data, state_dir=str(tmp_path / "s"),
                                                max_files_per_trigger=1)
    hours = {r.hour_start.hour: r.changes for r in got.collect()}
    # 08:00 was dropped; 10:00 is final and counts change 2 once; 11:00 is still open.
    assert hours == {10: 2}


def test_incremental_report_matches_batch_after_restart(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    os.makedirs(data)
    state = str(tmp_path / "state")
    inc_folder, inc_parts = _line_feed_folder(sf001, data, "incident_lines", 3)
    att_folder, att_parts = _line_feed_folder(sf001, data, "attendance_lines", 1)
    _write(inc_folder, 0, inc_parts[0])
    first = stream_report.incremental_yearly_report(spark, data, state_dir=state,
                                                    max_files_per_trigger=1)
    assert all(r.measure_total is None for r in first.collect())
    _write(inc_folder, 1, inc_parts[1])
    _write(inc_folder, 2, inc_parts[2])
    _write(att_folder, 0, att_parts[0])
    streamed = stream_report.incremental_yearly_report(spark, data, state_dir=state,
                                                       max_files_per_trigger=1, compact_every=2)
    batch = export_lines.yearly_report(spark, sf001, output=str(tmp_path / "batch"))
    assert_same_rows(rows(streamed), rows(batch))


def _report_lines(*years):
    """Made-up incident export lines with a header first."""
    lines = ["report_no,date_reported,date_occurred", *(f"{i},01/02/{y},01/01/{y}" for i, y in enumerate(years))]
    return pa.table({"file_name": ["a.csv"] * len(lines), "line_no": pa.array(range(1, len(lines) + 1), pa.int64()), "line": lines})


def test_newer_base_versions_between_runs_win(spark, sf0001, tmp_path):
    data, state = str(tmp_path / "data"), str(tmp_path / "state")
    base, parts = _feed_folder(sf0001, data, "incidents", 1)
    feed, changes = _feed_folder(sf0001, data, "incident_updates", 1)
    _write(base, 0, parts[0])
    _write(feed, 0, changes[0])
    stream_updates.stream_incident_updates(spark, data, state_dir=state)
    newer = parts[0].slice(0, 500)  # made-up versions, published after all changes
    at = newer.schema.get_field_index("updated_at")
    later = pa.array([dt.datetime(2040, 1, 1)] * newer.num_rows, pa.timestamp("us")).cast(newer.schema.field(at).type)
    _write(base, 1, newer.set_column(at, newer.schema.field(at), later))
    streamed = stream_updates.stream_incident_updates(spark, data, state_dir=state)
    batch = updates.merge_incident_updates(spark, data, output=str(tmp_path / "batch"))
    assert_same_rows(rows(streamed.drop("offense_code", "area_id", "reported_on", "occurred_on", "status").distinct()),
                     rows(batch.select("report_id", "updated_at").distinct()))
    assert batch.where("updated_at > '2039-01-01'").count() == len(set(newer.column("report_id").to_pylist()))


def test_an_export_file_that_arrives_in_parts_loses_no_line(spark, tmp_path):
    data, state = str(tmp_path / "data"), str(tmp_path / "state")
    for name in ("incident_lines", "attendance_lines"):
        os.makedirs(os.path.join(data, f"{name}.parquet"))
    folder, lines = os.path.join(data, "incident_lines.parquet"), _report_lines(2015, 2015, 2015, 2015)
    _write(folder, 0, lines.slice(0, 3))
    stream_report.incremental_yearly_report(spark, data, state_dir=state)
    _write(folder, 1, lines.slice(3))
    report = stream_report.incremental_yearly_report(spark, data, state_dir=state)
    assert [(r.year, r.event_count) for r in report.collect()] == [("2015", 4)]


def test_a_one_file_table_that_grows_is_read_again(spark, sf0001, tmp_path):
    data, state = str(tmp_path / "data"), str(tmp_path / "state")
    os.makedirs(data)
    changes = pq.read_table(os.path.join(sf0001, "incident_updates.parquet"))
    for size in (200, 400):
        pq.write_table(changes.slice(0, size), os.path.join(data, "incident_updates.parquet"))
        counts = change_counts.daily_change_counts_stream(spark, data, state_dir=state)
        known = len(set(changes.slice(0, size).column("change_id").to_pylist()))
        assert sum(r.changes for r in counts.collect()) == known


def test_changes_are_late_by_their_arrival(spark, sf0001, tmp_path):
    kept = change_counts.late_change_drop_stream(spark, sf0001, state_dir=str(tmp_path / "a"))
    every = change_counts.late_change_drop_stream(spark, sf0001, state_dir=str(tmp_path / "b"), allowed_lateness="900 days")
    assert 0 < kept.agg({"changes": "sum"}).first()[0]
    assert every.count() == 0 or every.agg({"changes": "sum"}).first()[0] != kept.agg({"changes": "sum"}).first()[0]


def test_report_on_raw_files_equals_that_on_line_tables(spark, tmp_path):
    # Made-up exports; the occurrence date is the second field here.
    (tmp_path / "i.csv").write_text("date_reported,date_occurred\n01/02/2015,01/01/2015\n01/02/2015,12/31/2014\n")
    (tmp_path / "a.csv").write_text("period,V1,V2\n2014-12-31,1,2\n2015-01-01,,4\n")
    report = export_lines.yearly_report_from_files(spark, str(tmp_path / "i.csv"), str(tmp_path / "a.csv"), date_field=2,
                                                   output=str(tmp_path / "out"), quarantine_dir=str(tmp_path / "bad"))
    assert [tuple(map(float, r)) for r in report.collect()] == [(2014, 1, 3), (2015, 1, 4)]
