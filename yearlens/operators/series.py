"""Yearly series: counting, totalling, ordering, checking and pairing.

A yearly series is a small two-column frame, one row per year. Both aggregations are
plain ``groupBy().agg()`` calls, so Spark aggregates partially inside every map task and
only one row per year and task crosses the shuffle; a year holding most of the rows costs
nothing extra. Everything after the aggregation (ordering, pairing by position, checking
coverage) works on a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearlens.functions.fields import scale_values

STUDY_FIRST_YEAR = 2014
STUDY_LAST_YEAR = 2018


class MissingYearsError(ValueError):
    """Event years without a matching measure year."""

    def __init__(self, years):
        self.years = list(years)
        super().__init__(f"event years without measure figures: {', '.join(map(str, self.years))}")


def filter_year_range(rows: DataFrame, lo: int = STUDY_FIRST_YEAR, hi: int = STUDY_LAST_YEAR,
                      year_value: str = "year_int") -> DataFrame:
    """Keep rows whose integer year lies in ``[lo, hi]``; null years are dropped."""
    return rows.where(F.col(year_value).between(lo, hi))


def count_by_year(rows: DataFrame, key: str = "year", name: str = "event_count") -> DataFrame:
    """Rows per year as a double; every row counts and absent years have no row."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias(name))


def sum_by_year(rows: DataFrame, value: str = "row_total", key: str = "year",
                name: str = "measure_total") -> DataFrame:
    """Sum of ``value`` per year; nulls add nothing and a year of nulls totals 0.0."""
    return rows.groupBy(key).agg(
        F.coalesce(F.sum(F.col(value).cast("double")), F.lit(0.0)).alias(name))


def sort_by_year(series: DataFrame, key: str = "year") -> DataFrame:
    """The series in ascending ``key`` order with an explicit 1-based ``position``.

    The window has no partitioning, which is only acceptable because a series holds one
    row per year.
    """
    pos = F.row_number().over(Window.orderBy(F.col(key).asc_nulls_first())).cast("int")
    return series.withColumn("position", pos).orderBy("position")


def missing_years(counts: DataFrame, totals: DataFrame, key: str = "year") -> DataFrame:
    """Event years that have no measure year; empty when coverage is complete."""
    return counts.select(key).join(totals.select(key), key, "left_anti")


def require_coverage(counts: DataFrame, totals: DataFrame, key: str = "year") -> None:
    """Raise :class:`MissingYearsError` naming every event year without measures."""
    missing = sorted(r[key] for r in missing_years(counts, totals, key).collect())
    if missing:
        raise MissingYearsError(missing)


def align_by_year(counts: DataFrame, totals: DataFrame, key: str = "year") -> DataFrame:
    """Each event year beside the measure total of the same year (null when absent)."""
    return counts.join(totals, key, "left")


def align_by_position(counts: DataFrame, totals: DataFrame, key: str = "year",
                      count_col: str = "event_count", total_col: str = "measure_total") -> DataFrame:
    """The i-th event year (ascending) beside the i-th measure year's total.

    Equals :func:`align_by_year` only when the event years are a prefix of the sorted
    measure years; otherwise totals sit beside the wrong years.
    """
    order = Window.orderBy(F.col(key).asc())
    c = counts.withColumn("_pos", F.row_number().over(order))
    t = totals.select(F.col(total_col), F.row_number().over(order).alias("_pos"))
    return (c.join(t, "_pos", "left")
            .select(key, count_col, total_col))


def align_series(counts: DataFrame, totals: DataFrame, by: str = "year", key: str = "year") -> DataFrame:
    """Pair the two series by ``year`` (default) or by sorted ``position``."""
    if by == "year":
        return align_by_year(counts, totals, key)
    if by == "position":
        return align_by_position(counts, totals, key)
    raise ValueError(f"by must be 'year' or 'position', not {by!r}")


def chart_series(counts: DataFrame, totals: DataFrame, key: str = "year",
                 count_col: str = "event_count", total_col: str = "measure_total",
                 divisor: float = 1000.0, labels=("events", "measures")) -> DataFrame:
    """Both series stacked: ``series, year (text), year_number, value, thousands``.

    Each series keeps its own years.
    """
    def one(df, label, col):
        return df.select(F.lit(label).alias("series"),
                         F.col(key).cast("string").alias("year"),
                         F.col(key).cast("double").alias("year_number"),
                         F.col(col).cast("double").alias("value"))
    stacked = one(counts, labels[0], count_col).unionByName(one(totals, labels[1], total_col))
    return stacked.withColumn("thousands", scale_values("value", divisor))