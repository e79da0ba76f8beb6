"""Helpers for expressions over long arrays, and for column names that a table lacks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F


def spare_name(frame: DataFrame, name: str) -> str:
    """A column name that the table does not use yet, whatever the case."""
    used = {column.lower() for column in frame.columns}
    while name.lower() in used:
        name += "_"
    return name


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once and use it in an expression several times."""
    return F.transform(F.array(value), use)[0]


def in_blocks(items: Column) -> Column:
    """Cut an array into blocks of about the square root of its size."""
    def cut(size: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / size).cast("int")),
                           lambda k: F.slice(items, k * size + 1, size))

    return F.when(F.size(items) > 0, let(F.ceil(F.sqrt(F.size(items))).cast("int"), cut)).otherwise(F.array())


def walk(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Walk over an array with a running value and return what the steps put out, of type ``kind``.

    ``step(value, item)`` gives the next value and an output; null ones are left out. Spark
    copies an array that grows, so outputs are gathered in blocks, which keeps the work for
    many items far below their square.
    """
    none = F.array().cast(f"array<{kind}>")

    def inner(done: Column, item: Column) -> Column:
        value, out = step(done["value"], item)
        return F.struct(value.alias("value"), F.concat(done["out"], F.array(out)).alias("out"))

    def outer(done: Column, block: Column) -> Column:
        begin = F.struct(F.element_at(done, -1)["value"].alias("value"), none.alias("out"))
        return F.concat(done, F.array(F.aggregate(block, begin, inner)))

    blocks = F.aggregate(in_blocks(items), F.array(F.struct(start.alias("value"), none.alias("out"))), outer)
    return F.array_compact(F.flatten(F.transform(blocks, lambda block: block["out"])))
