"""Jobs on places, gaps and history that SQL states badly, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from yearlens.operators.nearby import count_near, count_near_pairs, near_pairs
from yearlens.plans import compare, ingest, nearby
from yearlens.plans.incidents import current_incident_reports
from yearlens.plans.updates import BASE_COLUMNS, change_summary_aggs, merge_summary
from yearlens.sources.archive import archive_files


def _metres(a, b):
    lat, lon, other_lat, other_lon = map(math.radians, (*a, *b))
    cosine = math.sin(lat) * math.sin(other_lat) + math.cos(lat) * math.cos(other_lat) * math.cos(lon - other_lon)
    return 6_371_000 * math.acos(max(-1.0, min(1.0, cosine)))


def test_near_pairs_at_the_pole_and_the_date_line(spark):
    spots = [(0.0, 179.9999), (0.0, -179.9999), (89.9999, 0.0), (89.9999, 180.0), (-90.0, 5.0), (36.0, -119.0),
             (36.0089, -119.0), (36.0091, -119.0), (36.0, -119.0111), (36.0, -119.0112)]
    points = spark.createDataFrame([(n, *spot) for n, spot in enumerate(spots)] + [(99, None, 1.0)], "n int, lat double, lon double")
    found = {(r.m, r.n) for r in near_pairs(points.withColumnRenamed("n", "m"), points, 1000.0).collect()}
    assert found == {(m, n) for m, a in enumerate(spots) for n, b in enumerate(spots) if _metres(a, b) <= 1000}
    assert {(0, 1), (2, 3), (5, 6)} <= found and (5, 7) not in found


def _crowd(size):
    """Made-up positions in a small town, at the pole and at the date line, with repeats, a day and a count each."""
    rng = random.Random(5)
    spots = [(36 + rng.random() / 50, -119 + rng.random() / 50) for _ in range(size)]
    spots += [(90 - rng.random() / 100, rng.uniform(-180, 180)) for _ in range(size // 10)]
    spots += [(rng.random() / 100, rng.choice((-1, 1)) * (180 - rng.random() / 100)) for _ in range(size // 10)]
    spots += spots[:size // 10]
    return [(rng.choice("ab"), *spot, dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(60)), rng.randrange(1, 4)) for spot in spots]


@pytest.mark.parametrize("days", [None, 14])
def test_near_pairs_are_counted_without_listing_them(spark, days):
    rows = _crowd(900)
    expected = defaultdict(int)
    for a, b in combinations(rows, 2):
        if a[0] == b[0] and (days is None or abs((a[3] - b[3]).days) <= days) and _metres(a[1:3], b[1:3]) <= 200:
            expected[a[0]] += a[4] * b[4]
    points = spark.createDataFrame([*rows, ("a", None, 1.0, rows[0][3], 1)], "kind string, lat double, lon double, day date, n bigint")
    assert {r.kind: r.pairs for r in count_near_pairs(points, 200.0, "kind", days).collect()} == expected


def test_near_repeats_among_odd_reports(spark, tmp_path):
    # Made-up reports: versions and copies, unknown places, days and offenses, and one busy address.
    rng = random.Random(3)
    spots = [(36 + rng.random() / 200, -119 + rng.random() / 200) for _ in range(40)] + [(0.0, 0.0), (36.0, 0.0), (None, -119.0)] + [(36.001, -119.001)] * 20
    days = [dt.date(2020, 1, 1) + dt.timedelta(n) for n in range(40)] + [None] * 5
    reports = [(n, dt.datetime(2021, 1, 1), rng.choice(days), *rng.choice(spots), rng.choice([1, 2, 3, None])) for n in range(300)]
    older = [(n, dt.datetime(2020, 6, 1), days[0], *spots[0], 1) for n in range(0, 300, 3)]
    frame = spark.createDataFrame(reports + older + reports[::5], "report_id bigint, updated_at timestamp, occurred_on date, lat double, lon double, offense_code int")
    frame.write.parquet(f"{tmp_path}/incidents.parquet")
    spark.createDataFrame([(1, "a"), (2, "b")], "offense_code int, category string").write.parquet(f"{tmp_path}/offense_codes.parquet")

    expected = defaultdict(lambda: [0, 0, 0, 0])
    placed = [({1: "a", 2: "b"}.get(code, "UNKNOWN"), day, (lat, lon)) for _, _, day, lat, lon, code in reports if lat and lon]
    for kind, _, _ in placed:
        expected[kind][0] += 1
    for (kind, day, spot), (other_kind, other_day, other_spot) in combinations(placed, 2):
        if kind == other_kind:
            near = _metres(spot, other_spot) <= 200
            soon = day == other_day or None not in (day, other_day) and abs((day - other_day).days) <= 14
            together = near and soon and (day is not None or spot == other_spot)
            expected[kind] = [a + b for a, b in zip(expected[kind], (0, near, soon, together))]
    assert {r[0]: list(r[1:5]) for r in nearby.near_repeat_incidents(spark, str(tmp_path)).collect()} == expected


def test_points_near_places_are_counted_per_slot(spark):
    rows, places = _crowd(900), [(n % 50, *row[1:3]) for n, row in enumerate(_crowd(900)[::17])]
    expected = defaultdict(int)
    for place, *spot in places:
        for row in rows:
            if _metres(spot, row[1:3]) <= 300:
                expected[place, row[3].day] += row[4]
    points = spark.createDataFrame([(*row[1:3], row[3].day, row[4]) for row in rows] + [(None, 1.0, 1, 1), (*places[0][1:], None, 1)],
                                   "lat double, lon double, slot int, n bigint")
    found = count_near(spark.createDataFrame([*places, (7, None, None)], "place bigint, lat double, lon double"), points, 300.0)
    assert {(r.place, r.slot): r.n for r in found.collect()} == expected


def test_no_cube_around_a_place_is_missed(spark):
    # A made-up place with points in all of its surroundings, some of them just within the distance.
    lats = [36 + n * 1e-6 for n in range(0, 60_000, 7)]
    points = spark.createDataFrame([(lat, -119.0, 1, 1) for lat in lats], "lat double, lon double, slot int, n bigint")
    places = [(n, lat) for n, lat in enumerate(lats[2000:6000])]
    found = count_near(spark.createDataFrame([(n, lat, -119.0) for n, lat in places], "place bigint, lat double, lon double"), points, 1000.0)
    reach = math.degrees(1000 / 6_371_000)
    expected = {n: bisect_right(lats, lat + reach) - bisect_left(lats, lat - reach) for n, lat in places}
    assert {r.place: r.n for r in found.collect()} == expected


def _figures(spark, folder):
    figures = defaultdict(dict)
    for row in ingest.daily_gate_counts(spark, folder).collect():
        figures[row.venue_code][row.day] = row.visitors
    return figures


def test_busy_and_quiet_days(spark, sf001):
    venues = {r.venue_code: r.venue_id for r in spark.read.parquet(f"{sf001}/venues.parquet").collect()}
    spots = {r.venue_id: (r.lat, r.lon) for r in spark.read.parquet(f"{sf001}/venue_locations.parquet").collect()
             if r.lat is not None and r.lon is not None}
    reports = [(r.occurred_on, (r.lat, r.lon)) for r in current_incident_reports(spark, sf001, ["lat", "lon"]).collect()
               if r.lat and r.lon]
    expected = {None: [0, 0.0, 0.0, 0, 0]}
    for code, days in _figures(spark, sf001).items():
        if venues[code] not in spots:
            continue
        near = defaultdict(int)
        for day, spot in reports:
            near[day] += _metres(spots[venues[code]], spot) <= 1000
        groups = defaultdict(list)
        for day, figure in days.items():
            groups[day.year, day.month, day.weekday()].append((figure, day))
        row = [0, 0.0, 0.0, 0, 0]
        for group in groups.values():
            busy, quiet = min((-figure, day) for figure, day in group), min(group)
            if -busy[0] > quiet[0]:
                row = [a + b for a, b in zip(row, (1, -busy[0], quiet[0], near[busy[1]], near[quiet[1]]))]
        if row[0]:
            expected[venues[code]] = row
            expected[None] = [a + b for a, b in zip(expected[None], row)]
    assert len(expected) > 1
    assert {r[0]: list(r[1:]) for r in nearby.busy_day_incidents(spark, sf001).collect()} == expected


def test_lost_days_are_estimated(spark, sf001):
    expected = defaultdict(lambda: [0, 0.0, 0, 0.0])
    for code, days in _figures(spark, sf001).items():
        groups = defaultdict(list)
        for day, figure in days.items():
            groups[day.year, day.month, day.weekday()].append(figure)
        day = min(days)
        while day <= max(days):
            like = groups.get((day.year, day.month, day.weekday()))
            for key in ((code, day.year), (None, day.year)):
                if day in days:
                    expected[key][0] += 1
                    expected[key][1] += days[day]
                elif like:
                    expected[key][2] += 1
                    expected[key][3] += sum(like) / len(like)
            day += dt.timedelta(1)
    rows = {(r.venue_code, r.year): r for r in ingest.visitors_with_gaps_filled(spark, sf001).collect()}
    assert set(rows) == set(expected)
    for key, (counted_days, counted, lost_days, estimated) in expected.items():
        row = rows[key]
        assert (row.counted_days, row.lost_days) == (counted_days, lost_days)
        assert (row.counted, row.estimated, row.visitors) == pytest.approx((counted, estimated, counted + estimated))


def _shift_test(visitors, reports):
    def correlation(shift):
        turned = visitors[shift:] + visitors[:shift]
        v, r = sum(visitors) / len(visitors), sum(reports) / len(reports)
        return (sum((a - v) * (b - r) for a, b in zip(turned, reports))
                / math.sqrt(sum((a - v) ** 2 for a in visitors) * sum((b - r) ** 2 for b in reports)))

    if len(visitors) < 3 or len(set(visitors)) == 1 or len(set(reports)) == 1:
        return None, None
    real = correlation(0)
    return real, sum(abs(correlation(s)) >= abs(real) - 1e-9 for s in range(len(visitors))) / len(visitors)


def test_circular_shifts(spark):
    # Made-up series; the last ones are too short or constant.
    series = {1: ([5, 9, 2, 7, 7, 1, 8], [3, 8, 1, 6, 5, 2, 9]), 2: ([1, 2, 1, 2], [4, 3, 4, 3]), 3: ([1, 2], [2, 1]), 4: ([1, 5, 2], [3, 3, 3])}
    rows = [(key, dt.date(2020, month + 1, 1), v, r) for key, (visitors, reports) in series.items()
            for month, (v, r) in enumerate(zip(visitors, reports))]
    frame = spark.createDataFrame(rows, "key int, month_start date, visitors bigint, reports bigint")
    for row in compare.circular_shift_test(frame, "key").collect():
        real, chance = _shift_test(*series[row.key])
        assert row.n_months == len(series[row.key][0])
        assert row.pearson_r == (None if real is None else pytest.approx(real, abs=1e-6))
        assert row.p_value == (None if chance is None else pytest.approx(chance))


def test_shift_test_covers_every_area_and_the_city(spark, sf001):
    rows = compare.correlation_shift_test(spark, sf001).collect()
    areas = {r.area_id for r in spark.read.parquet(f"{sf001}/areas.parquet").collect()}
    assert {r.area_id for r in rows} == areas | {None} and len(rows) == len(areas) + 1
    city = next(r for r in rows if r.area_id is None)
    assert city.n_months == 180 and 0 < city.p_value <= 1


def test_delete_takes_earlier_values_with_it(spark):
    at = [dt.datetime(2024, 1, day) for day in range(1, 5)]
    base = spark.createDataFrame([(1, None, None, 7, 100, "OP", at[0])],
                                 "report_id bigint, reported_on date, occurred_on date, area_id bigint, offense_code bigint, status string, updated_at timestamp")
    changes = spark.createDataFrame([(1, 1, "upsert", "AR", 200, at[1]), (2, 1, "delete", None, None, at[2]), (3, 1, "upsert", None, None, at[3])],
                                    "change_id bigint, report_id bigint, op string, status string, offense_code bigint, changed_at timestamp")
    merged = merge_summary(base.select(*BASE_COLUMNS), changes.groupBy("report_id").agg(*change_summary_aggs())).collect()
    assert [tuple(row) for row in merged] == [(1, None, None, None, None, None, at[3])]


def test_archived_files_equal_their_lines(spark, tmp_path):
    # Made-up files with blank lines, repeats, spaces and characters beyond ASCII.
    files = {("incidents", "a b.csv"): ["x,y", "", " é  ", "x,y", "é"], ("attendance", "a b.csv"): [""], ("incidents", "c.csv"): ["1"] * 3000}
    rows = [(*key, n + 1, line) for key, lines in files.items() for n, line in enumerate(lines)]
    frame = spark.createDataFrame(rows[::-1], "source string, file_name string, line_no bigint, line string")
    folder = tmp_path / "archive"
    listed = archive_files(frame, str(folder)).collect()
    assert len(listed) == len(files)
    for row in listed:
        content = "".join(line + "\n" for line in files[row.source, row.file_name]).encode()
        assert (folder / row.source / row.file_name).read_bytes() == content
        assert (row.lines, row.bytes) == (len(files[row.source, row.file_name]), len(content))
    assert not os.path.exists(folder / "_written")
