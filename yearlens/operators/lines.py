"""Parsing the two export line tables into keyed rows.

Incident export lines carry the occurrence date in field 3 (``MM/DD/YYYY``); gate-count
lines carry a dash date in field 1 and one daily figure per venue in the fields after it.
The yearly report splits on every comma without honouring quotes and reads the year from
the date text, so these operators do the same. A line is bad when its year is missing or
not a plain 32-bit integer, or, for gate counts, when a non-empty cell is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearlens.functions import fields as ff
from yearlens.sources.lines import evaluate_once

INCIDENT_SOURCE = "incidents"
ATTENDANCE_SOURCE = "attendance"


def parse_incident_lines(lines: DataFrame, date_field: int | Column = 3) -> DataFrame:
    """Add ``year`` (text), ``year_int`` and ``reason`` (null for a good line).

    ``date_field`` is the 1-based position of the occurrence date, or a column that holds it.

    Reasons: ``no_date`` (fewer fields than that; blank lines too), ``no_year`` (the date has
    fewer than 3 ``/`` parts) and ``bad_year`` (the year is not a sign plus digits within
    32-bit range).
    """
    parts = ff.split_fields("line")
    date = F.get(parts, date_field - 1)
    year = ff.year_from_slash_date(date)
    year_int = ff.strict_year_int(year)
    reason = (F.when(date.isNull(), F.lit("no_date"))
              .when(year.isNull(), F.lit("no_year"))
              .when(year_int.isNull(), F.lit("bad_year")))
    return evaluate_once(lines.withColumn("year", year)
                         .withColumn("year_int", ff.strict_year_int("year"))
                         .withColumn("reason", reason))


def parse_attendance_lines(lines: DataFrame) -> DataFrame:
    """Add ``year``, ``year_int``, ``row_total``, ``reason`` and ``bad_field``.

    ``reason`` is ``bad_year`` (``bad_field`` 1) when the year is not a plain integer,
    otherwise ``bad_cell`` with the 1-based position of the first cell that is neither
    empty nor a number; both are null for a good line.
    """
    parts = ff.split_fields("line")
    year = ff.year_from_dash_date(F.get(parts, 0))
    df = (lines.withColumn("year", year)
          .withColumn("year_int", ff.strict_year_int("year"))
          .withColumn("_cells_ok", ff.cells_all_valid("line")))
    reason = (F.when(F.col("year_int").isNull(), F.lit("bad_year"))
              .when(~F.col("_cells_ok"), F.lit("bad_cell")))
    # Validity is one regular expression over the line; the array functions run only where
    # needed: the first bad cell's position on bad lines, the sum on good ones.
    bad_field = (F.when(F.col("year_int").isNull(), F.lit(1))
                 .when(~F.col("_cells_ok"), ff.first_bad_cell(parts))).cast("int")
    total = ff.cell_total(parts)
    return evaluate_once(df.withColumn("reason", reason)
                         .withColumn("bad_field", bad_field)
                         .withColumn("row_total", F.when(F.col("reason").isNull(), total))
                         .drop("_cells_ok"))