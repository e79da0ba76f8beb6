"""Column expressions for the typed crime and attendance tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of white space, the no-break space included.
WHITE_SPACE_RUN = "[\\s\\u00A0]+"

# Report statuses: arrest and juvenile arrest count as arrests; those plus "cleared
# otherwise" count as cleared.
ARREST_STATUSES = ("AR", "JA")
CLEARED_STATUSES = ("AR", "CO", "JA")

# A well-formed time of day: exactly four digits HHMM, hours 00-23, minutes 00-59.
HHMM_PATTERN = r"^([01][0-9]|2[0-3])[0-5][0-9]$"

# Victim age bands (inclusive lower bound, label); ages 1 to 110 are plausible.
AGE_BANDS = ((1, "1-17"), (18, "18-24"), (25, "25-34"), (35, "35-44"), (45, "45-54"),
             (55, "55-64"), (65, "65+"))
MAX_PLAUSIBLE_AGE = 110


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def normalise_location(loc) -> Column:
    """Trim, collapse white space (no-break space included) to one space, upper case.

    Accents are kept. An empty result becomes null.
    """
    norm = F.upper(F.trim(F.regexp_replace(_c(loc), WHITE_SPACE_RUN, " ")))
    return F.when(norm != "", norm)


def occurrence_year(col="occurred_on") -> Column:
    return F.year(_c(col)).cast("int")


def is_arrest(status="status") -> Column:
    return F.coalesce(_c(status).isin(*ARREST_STATUSES), F.lit(False))


def is_cleared(status="status") -> Column:
    return F.coalesce(_c(status).isin(*CLEARED_STATUSES), F.lit(False))


def hour_of_hhmm(time_text="occurred_time") -> Column:
    """The hour of a well-formed ``HHMM`` time, else null ('930' and '1' give null)."""
    t = _c(time_text)
    return F.when(t.rlike(HHMM_PATTERN), F.substring(t, 1, 2).cast("int"))


def iso_weekday(date_col="occurred_on") -> Column:
    """ISO day of the week: 1 = Monday to 7 = Sunday."""
    return (F.weekday(_c(date_col)) + 1).cast("int")


def age_band(age="victim_age") -> Column:
    """Victim age band; 'unknown' for null, zero or negative ages and ages above 110."""
    a = _c(age)
    expr = F.when(a.isNull() | (a <= 0) | (a > MAX_PLAUSIBLE_AGE), F.lit("unknown"))
    for lower, label in reversed(AGE_BANDS):
        expr = expr.when(a >= lower, F.lit(label))
    return expr


def grid_cell(coord, cells_per_degree: int = 100) -> Column:
    """``floor(coord * cells_per_degree)`` on the coordinate's shortest decimal text.

    Going through the decimal text avoids binary rounding: 36.07 gives 3607, not 3606.
    """
    exact = _c(coord).cast("string").cast("decimal(38,12)")
    return F.floor(exact * F.lit(cells_per_degree)).cast("int")


def unix_day(ts) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / F.lit(86400)).cast("int"))