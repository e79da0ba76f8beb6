"""Quote-aware parsing checked against a plain Python CSV reader (rows made up for the tests)."""

from __future__ import annotations

import csv
import io

from pyspark.sql import functions as F

from yearlens.plans import export_lines as E
from yearlens.plans import ingest
from yearlens.sources.lines import csv_fields, unquote_field

HEADER = ("report_no,date_reported,date_occurred,time_occurred,area_id,area_name,offense_code,"
          "offense_desc,status,premise,location,lat,lon")
LINES = [
    HEADER,
    '1,01/02/2015,01/01/2015,1200,3,Elm,330,BURGLARY - X,OP,"VEHICLE, PASSENGER",1 MAIN ST,36.1,-118.2',
    '2,"MAR 4, 2016",03/01/2016,930,3,Elm,330,"A ""quoted"" word",AR,HOUSE,2 MAIN ST,36.1,-118.2',
    '3,02/30/2016,02/28/2016,1,3,Elm,330,X,AR,HOUSE,3 MAIN ST,36.1,-118.2',
    '4,6/1/2015,6/1/2015 12:00:00 AM,0100,3, Elm ,330,X,CO,HOUSE,"4 MAIN ST, UNIT 2",0.0,0.0',
    '5,01/02/2015,01/01/2015,1200,3,Elm,330,X,OP,HOUSE',
    '6,01/02/2015,01/01/2015,1200,3,Elm,330,"broken,OP,HOUSE,1 ST,1,2',
    "",
    HEADER,
    '4,6/1/2015,6/1/2015 12:00:00 AM,0100,3, Elm ,330,X,CO,HOUSE,"4 MAIN ST, UNIT 2",0.0,0.0',
]


def python_fields(line):
    return next(csv.reader(io.StringIO(line), strict=True))


def test_fields_match_python_csv(spark):
    ok = [line for line in LINES if line and line.count('"') % 2 == 0]
    df = spark.createDataFrame([(line,) for line in ok], "line string")
    got = df.select("line", F.transform(csv_fields("line"), unquote_field).alias("f")).collect()
    for row in got:
        assert row.f == python_fields(row.line), row.line


def test_broken_quotes_give_null(spark):
    df = spark.createDataFrame([('a,"b,c',), ('"x"y,z',)], "line string")
    assert [r.f for r in df.select(csv_fields("line").alias("f")).collect()] == [None, None]


def test_scan_quoted_csv_keeps_thirteen_field_lines(spark, line_tables):
    data = line_tables({"export.csv": LINES}, {"gate.csv": ["period,V1"]})
    got = {r.line_no: r for r in E.quoted_incident_records(spark, data).collect()}
    assert sorted(got) == [2, 3, 4, 5, 10]
    assert got[2].premise == "VEHICLE, PASSENGER"
    assert got[3].date_reported == "MAR 4, 2016" and got[3].offense_desc == 'A "quoted" word'
    assert got[5].area_name == " Elm "


def test_ingest_keeps_real_dates_and_distinct_lines(spark, line_tables):
    data = line_tables({"export.csv": LINES}, {"gate.csv": ["period,V1"]})
    got = ingest.ingest_incident_lines(spark, data).collect()
    assert sorted(r.report_no for r in got) == [1, 4]
    four = [r for r in got if r.report_no == 4][0]
    assert str(four.date_occurred) == "2015-06-01" and four.area_name == "Elm"
    assert four.location == "4 MAIN ST, UNIT 2"


GATE = [
    "period,V1,V2,V3",
    "2015-01-01T00:00:00.000,10,,5",
    '2015-01-02T00:00:00.000,"1,095", 7 ,n/a',
    "2015-01-03T00:00:00.000,.5",
    "",
    "period,V1,V2,V3",
    "2015-01-01T00:00:00.000,11,,",
]


def test_ingest_attendance_unpivots_and_keeps_last_resend(spark, line_tables):
    data = line_tables({"export.csv": [HEADER]}, {"gate.csv": GATE, "other.csv": ["period,V9", "2015-01-01,3"]})
    got = sorted((r.venue_code, str(r.day), r.visitors, r.line_no)
                 for r in ingest.ingest_attendance_lines(spark, data).collect())
    assert got == [
        ("V1", "2015-01-01", 11.0, 7), ("V1", "2015-01-02", 1095.0, 3), ("V1", "2015-01-03", 0.5, 4),
        ("V2", "2015-01-02", 7.0, 3), ("V3", "2015-01-01", 5.0, 2), ("V9", "2015-01-01", 3.0, 2),
    ]


def test_parse_csv_records_splits_good_and_rejected(spark):
    from yearlens.sources.lines import parse_csv_records
    df = spark.createDataFrame([(1, 'a,"b,c"'), (2, "a,b,c"), (3, 'a,"b')], "n int, line string")
    records, rejected = parse_csv_records(df, ["x", "y"])
    assert [tuple(r) for r in records.orderBy("n").collect()] == [(1, "a", "b,c")]
    assert sorted((r.n, r.reason) for r in rejected.collect()) == [(2, "fields_3"), (3, "broken_quotes")]
