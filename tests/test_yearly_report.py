"""The yearly report on small hand-made export files (all rows made up for the tests)."""

from __future__ import annotations

import glob
import os

import pytest
from yearlens.plans import export_lines as E

EVENTS = [
    "id,reported,occurred,note",
    "1,01/02/2014,12/31/2013,before the period",
    "2,01/03/2014,01/01/2014,lower bound",
    '3,01/05/2015,12/30/2014,"reported next year, comma after the date"',
    "id,reported,occurred,note",
    "4,06/01/2015,6/1/2015,duplicate without zero padding",
    "4,06/01/2015,6/1/2015,duplicate without zero padding",
    "5,07/01/2015,13/45/2015,month and day are not checked",
    "6,03/01/2016,02/29/2016,",
    "7,05/05/2017,05/04/2017",
    "8,01/01/2019,12/31/2018,upper bound",
    "9,01/02/2019,01/01/2019,after the period",
]

MEASURES = [
    "period,site_a,site_b,site_c",
    "2015-01-01T00:00:00.000,1000,,500",
    "2014-01-01T00:00:00.000,100,200,300",
    "2014-02-01T00:00:00.000,50,,",
    "period,site_a,site_b,site_c",
    "2016-01-01,,,",
    "2017-01,1.5,-0.25, 2 ,1e3",
    "2018-01-01,12000000,345678",
    "2019-01-01,7,8,9",
]

GOLDEN_CSV = (
    "Year,LACrimesCount,LAMuseumVisitorsCount\n"
    "2014,2.0,650.0\n"
    "2015,3.0,1500.0\n"
    "2016,1.0,0.0\n"
    "2017,1.0,1003.25\n"
    "2018,1.0,1.2345678E7\n"
)

EXPECTED = [("2014", 2.0, 650.0), ("2015", 3.0, 1500.0), ("2016", 1.0, 0.0),
            ("2017", 1.0, 1003.25), ("2018", 1.0, 12345678.0)]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_measure_year_before_the_period_shifts_positional_pairing(spark, line_tables, tmp_path):
    data = line_tables({"events.csv": EVENTS}, {"measures.csv": MEASURES + ["2013-01-01,9"]})
    by_year = [r[2] for r in rows(E.yearly_report(spark, data, output=str(tmp_path / "a")))]
    by_pos = [r[2] for r in rows(E.yearly_report(spark, data, by="position", output=str(tmp_path / "b")))]
    assert by_year == [650.0, 1500.0, 0.0, 1003.25, 12345678.0]
    assert by_pos == [9.0, 650.0, 1500.0, 0.0, 1003.25]


def test_missing_event_year_changes_positional_pairing(spark, line_tables, tmp_path):
    events = [line for line in EVENTS if not line.startswith("6,")]
    data = line_tables({"events.csv": events}, {"measures.csv": MEASURES})
    by_year = [r[2] for r in rows(E.yearly_report(spark, data, output=str(tmp_path / "a")))]
    by_pos = [r[2] for r in rows(E.yearly_report(spark, data, by="position", output=str(tmp_path / "b")))]
    assert by_year == [650.0, 1500.0, 1003.25, 12345678.0]
    assert by_pos == [650.0, 1500.0, 0.0, 1003.25]


# One malformed line appended to the fixture: (input, line). The lenient report leaves it
# out; the strict one refuses to run.
MALFORMED = [
    ("events", "10,x"),
    ("events", ""),
    ("events", "10,x,01/01/2015 12:00:00 AM"),
    ("events", "10,x,01/01/ 2015"),
    ("events", '10,"a,b",01/01/2015'),
    ("measures", '2015-02-01,"1,234"'),
    ("measures", "2015-02-01, ,1"),
    ("measures", "2020-01-01,n/a"),
    ("measures", ""),
]


def test_strict_report_passes_clean_input(spark, line_tables, tmp_path):
    data = line_tables({"events.csv": EVENTS}, {"measures.csv": MEASURES})
    assert rows(E.strict_yearly_report(spark, data, output=str(tmp_path / "s"))) == EXPECTED


def test_header_copies_dropped_only_within_their_file(spark, line_tables):
    other = ["period,x", "id,reported,occurred,note"]
    data = line_tables({"events.csv": EVENTS}, {"measures.csv": MEASURES, "other.csv": other})
    out = {(r.source, r.file_name, r.line_no) for r in E.drop_headers(spark, data).collect()}
    assert ("incidents", "events.csv", 1) not in out and ("incidents", "events.csv", 5) not in out
    assert ("attendance", "measures.csv", 5) not in out
    assert ("attendance", "other.csv", 2) in out
    assert len(out) == (len(EVENTS) - 2) + (len(MEASURES) - 2) + 1


def test_year_texts_group_literally(spark, line_tables, tmp_path):
    events = EVENTS + ["11,x,01/01/02015"]
    measures = MEASURES + ["02015-01-01,5"]
    data = line_tables({"events.csv": events}, {"measures.csv": measures})
    got = dict((r[0], r[1:]) for r in rows(E.yearly_report(spark, data, output=str(tmp_path / "r"))))
    assert got["02015"] == (1.0, 5.0)
    assert got["2015"] == (3.0, 1500.0)


def test_empty_input_has_no_rows(spark, line_tables, tmp_path):
    data = line_tables({"events.csv": ["id,reported,occurred"]}, {"measures.csv": ["period,a"]})
    assert rows(E.yearly_report(spark, data, output=str(tmp_path / "r"))) == []


def test_correlation_of_constant_or_single_pair_is_null(spark, line_tables):
    data = line_tables({"events.csv": EVENTS}, {"measures.csv": MEASURES})
    row = E.yearly_line_correlation(spark, data).collect()[0]
    assert row.n_years == 5 and row.pearson_r is not None
    one = line_tables({"events.csv": EVENTS[:3]}, {"measures.csv": MEASURES})
    row = E.yearly_line_correlation(spark, one).collect()[0]
    assert row.n_years == 1 and row.pearson_r is None


def test_on_error_switch(spark, line_tables, tmp_path):
    data = line_tables({"events.csv": EVENTS + ["10,x"]}, {"measures.csv": MEASURES})
    assert rows(E.yearly_report(spark, data, on_error="drop", output=str(tmp_path / "a"))) == EXPECTED
    with pytest.raises(E.MalformedLineError):
        E.yearly_report(spark, data, on_error="fail", output=str(tmp_path / "b"))


def test_table_without_lines_is_an_error(spark, line_tables, tmp_path):
    data = line_tables({}, {"measures.csv": MEASURES})
    with pytest.raises(E.EmptyInputError, match="incident_lines"):
        E.yearly_report(spark, data, output=str(tmp_path / "r"))


def test_reports_by_several_date_fields_come_from_one_reading(spark, tmp_path):
    # Made-up exports with odd lines: repeated headers, blank and short lines, bad years, a year without its dash.
    (tmp_path / "i").mkdir()
    (tmp_path / "i" / "1.csv").write_text("no,reported,occurred\n1,01/02/2015,12/31/2014\n\n2,01/02/2015\nno,reported,occurred\n3,x,01/01/2015\n")
    (tmp_path / "i" / "2.csv").write_text("4,01/01/2014,01/01/2014\nno,reported,occurred\n5,01/01/2016,01/01/02015\n5,01/01/2016,01/01/2015\n")
    (tmp_path / "a.csv").write_text("period,V1,V2\n2014-12-31,1,2\n2015-01-01,,4\n2016-01-01,,\n02015-01-01,1,1\n2015-01-02,x,4\n\n")
    files = str(tmp_path / "i"), str(tmp_path / "a.csv")

    def report(name, date_field):
        found = E.yearly_report_from_files(spark, *files, date_field=date_field, output=f"{tmp_path}/{name}",
                                           quarantine_dir=f"{tmp_path}/{name}-bad")
        return found.collect(), sorted(map(str, spark.read.parquet(f"{tmp_path}/{name}-bad").drop("version").collect()))

    rows, bad = report("both", (3, 2))
    alone = {position: report(f"field{position}", position) for position in (3, 2)}
    assert sorted(map(tuple, rows)) == sorted((position, *row) for position, (own, _) in alone.items() for row in own)
    assert bad == sorted(line for _, own in alone.values() for line in own)
    assert {(r.date_field, r.year): (r.event_count, r.measure_total) for r in rows} == {
        (3, "2014"): (1, 3), (3, "2015"): (2, 4), (3, "02015"): (1, 2), (2, "2015"): (2, 4), (2, "2016"): (2, 0)}
