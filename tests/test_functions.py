"""Column functions on edge cases (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from yearlens.functions import fields as ff
from yearlens.functions import text as tx


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_extract_field_keeps_empty_fields_and_ignores_quotes(spark):
    lines = ["a,b,c,d", "a,b", "a,b,", '1,"x,y",01/01/2015', ""]
    assert one_col(spark, lines, lambda c: ff.extract_field(c, 2)) == ["c", None, "", "y\"", None]


def test_slash_and_dash_years(spark):
    dates = ["13/45/2015", "01/02/2014 12:00:00 AM", "6/1/2015", "2015", "01/02/", None]
    assert one_col(spark, dates, ff.year_from_slash_date) == [
        "2015", "2014 12:00:00 AM", "2015", None, "", None]
    periods = ["2017-01", "2015-01-01T00:00:00.000", "2019", "", "-5-1"]
    assert one_col(spark, periods, ff.year_from_dash_date) == ["2017", "2015", "2019", "", ""]


def test_strict_year_int(spark):
    years = ["2015", "+2015", "-12", "02015", " 2015", "2015 ", "20 15", "2147483647",
             "2147483648", "", None, "2015.0"]
    assert one_col(spark, years, ff.strict_year_int) == [
        2015, 2015, -12, 2015, None, None, None, 2147483647, None, None, None, None]


def test_decimal_cells(spark):
    cells = ["743", " 2 ", "1e3", "-0.25", ".5", "5.", "", " ", "n/a", '"1,234"', "1,234", "+7",
             "1e", "inf", "NaN"]
    assert one_col(spark, cells, ff.parse_decimal) == [
        743.0, 2.0, 1000.0, -0.25, 0.5, 5.0, None, None, None, None, None, 7.0, None, None, None]
    assert one_col(spark, cells, ff.cell_kind) == [
        "number", "number", "number", "number", "number", "number", "empty", "bad", "bad", "bad",
        "bad", "number", "bad", "bad", "bad"]


def test_row_total_and_first_bad_cell(spark):
    lines = ["2017-01,1.5,-0.25, 2 ,1e3", "2016-01-01,,,", "2015,7", "2015", "2015,1,n/a,x",
             "2015,1, ,2"]
    parts = lambda c: ff.split_fields(c)
    assert one_col(spark, lines, lambda c: ff.row_total(parts(c))) == [
        1003.25, 0.0, 7.0, 0.0, None, None]
    assert one_col(spark, lines, lambda c: ff.first_bad_cell(parts(c))) == [
        None, None, None, None, 3, 3]


def test_scale_values(spark):
    assert one_col(spark, [12345678.0, 1.0], ff.scale_values, "double") == [12345.678, 0.001]


def test_normalise_location(spark):
    locs = ["  100  N  MAIN  ST      ", "100 n main st", "RUE DES  ÉTANGS", "   ", "", None]
    assert one_col(spark, locs, tx.normalise_location) == [
        "100 N MAIN ST", "100 N MAIN ST", "RUE DES ÉTANGS", None, None, None]


def test_hour_of_hhmm(spark):
    times = ["0000", "2359", "1200", "930", "1", "2400", "1260", "12:00", None]
    assert one_col(spark, times, tx.hour_of_hhmm) == [0, 23, 12, None, None, None, None, None, None]


def test_age_band(spark):
    ages = [None, -1, 0, 1, 17, 18, 24, 25, 34, 35, 44, 45, 54, 55, 64, 65, 110, 111, 120]
    assert one_col(spark, ages, tx.age_band, "int") == [
        "unknown", "unknown", "unknown", "1-17", "1-17", "18-24", "18-24", "25-34", "25-34",
        "35-44", "35-44", "45-54", "45-54", "55-64", "55-64", "65+", "65+", "unknown", "unknown"]


def test_grid_cell_uses_the_decimal_text(spark):
    coords = [36.07, -118.9912, 0.29, -0.01, 36.0]
    assert one_col(spark, coords, tx.grid_cell, "double") == [3607, -11900, 29, -1, 3600]


def test_weekday_and_utc_day(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 7)]
    assert one_col(spark, days, tx.iso_weekday, "date") == [1, 7]
    stamps = [dt.datetime(2024, 1, 1, 23, 59, 59), dt.datetime(2024, 1, 2, 0, 0, 0)]
    assert one_col(spark, stamps, tx.unix_day, "timestamp") == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def test_parse_number_by_kind(spark):
    values = ["2015", " 2015", "1e3", "x"]
    assert one_col(spark, values, lambda c: ff.parse_number(c, "int")) == [2015, None, None, None]
    assert one_col(spark, values, lambda c: ff.parse_number(c, "double")) == [2015.0, 2015.0, 1000.0, None]
