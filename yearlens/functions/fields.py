"""Column expressions for the raw export lines.

The exports are comma-separated text. The yearly report splits on every comma and ignores
quotes, addresses fields by position, and reads the year straight out of the date text:
the third ``/`` part of a slash date (``MM/DD/YYYY``), or the text before the first ``-``
of a dash date (``YYYY-MM-DD...``). Month and day are never checked, and a year groups by
its text, so ``02015`` and ``2015`` stay apart while both count as 2015 in a period test.

All functions here are built-in Spark expressions; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A year is an optional sign followed by digits only: no spaces, no time of day.
YEAR_PATTERN = r"^[+-]?[0-9]+$"

# A decimal number as a cell may hold it: optional sign, digits with an optional fraction
# (or a bare fraction such as .5), an optional exponent, and white space around it.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# The same number without the surrounding white space, for use inside larger patterns.
DECIMAL_CORE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# A whole gate-count line whose cells (every field after the first) are each empty or a
# decimal number with optional white space around it. Possessive, so lines may have any width.
CELLS_OK_PATTERN = rf"^[^,]*+(?:,(?:\s*+{DECIMAL_CORE}\s*+)?+)*+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """Split a line on every comma, quotes ignored, empty fields kept (trailing ones too)."""
    return F.split(_col(line), ",", -1)


def extract_field(line: Column | str, index: int) -> Column:
    """The field at 0-based ``index`` after splitting on every comma; null if absent."""
    return F.get(split_fields(line), index)


def year_from_slash_date(date_text: Column | str) -> Column:
    """Third ``/``-separated part of a date text, unchanged; null if it has fewer parts."""
    return F.get(F.split(_col(date_text), "/", -1), 2)


def year_from_dash_date(date_text: Column | str) -> Column:
    """Text before the first ``-``, or the whole text if it has none."""
    return F.substring_index(_col(date_text), "-", 1)


def strict_year_int(year_text: Column | str) -> Column:
    """The year as a 32-bit integer when it is a sign plus digits within range, else null."""
    y = _col(year_text)
    return F.when(y.rlike(YEAR_PATTERN), y.try_cast("int"))


def is_decimal(cell: Column | str) -> Column:
    """True when the text is a decimal number, white space around allowed (null-safe)."""
    return F.coalesce(_col(cell).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(cell: Column | str) -> Column:
    """The text as a double when it is a decimal number, else null."""
    c = _col(cell)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c, F.lit(" \t\n\r\f\u000b")).try_cast("double"))


def parse_number(text: Column | str, kind: str = "double") -> Column:
    """A year text as a 32-bit integer (``kind='int'``) or a cell as a double; null if bad.

    Integers must be an optional sign and digits only; doubles may carry a fraction, an
    exponent and white space around them.
    """
    if kind == "int":
        return strict_year_int(text)
    if kind == "double":
        return parse_decimal(text)
    raise ValueError(f"kind must be 'int' or 'double', not {kind!r}")


def cell_kind(cell: Column | str) -> Column:
    """'empty' for an empty cell, 'number' for a decimal number, 'bad' for anything else."""
    c = _col(cell)
    return (F.when(c == "", F.lit("empty"))
            .when(c.rlike(DECIMAL_PATTERN), F.lit("number"))
            .otherwise(F.lit("bad")))


def cells_after_first(fields: Column) -> Column:
    """The fields from the second one on (the measure cells of a gate-count line)."""
    return F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))


def row_total(fields: Column) -> Column:
    """Sum of the non-empty cells after the first field, added left to right.

    0.0 when no cell holds a value; null when any non-empty cell is not a decimal number.
    """
    cells = cells_after_first(fields)
    all_good = F.forall(cells, lambda x: (x == "") | x.rlike(DECIMAL_PATTERN))
    return F.when(all_good, cell_total(fields))


def cell_total(fields: Column) -> Column:
    """Sum of the non-empty cells after the first field, for lines already known valid."""
    return F.aggregate(
        cells_after_first(fields), F.lit(0.0).cast("double"),
        lambda acc, x: acc + F.when(x == "", F.lit(0.0)).otherwise(parse_decimal(x)))


def cells_all_valid(line: Column | str) -> Column:
    """True when every cell after the first field is empty or a number (one regex, no arrays)."""
    return _col(line).rlike(CELLS_OK_PATTERN)


def first_bad_cell(fields: Column) -> Column:
    """1-based field position of the first cell that is neither empty nor a number, else null."""
    cells = cells_after_first(fields)
    bad_positions = F.filter(
        F.transform(cells, lambda x, i: F.when((x != "") & ~x.rlike(DECIMAL_PATTERN), i + 2)),
        lambda p: p.isNotNull())
    return F.get(bad_positions, 0).cast("int")


def scale_values(value: Column | str, divisor: float = 1000.0) -> Column:
    """Divide by ``divisor`` (1,000 by default) without rounding, for charting."""
    return (_col(value) / F.lit(float(divisor))).cast("double")
