"""Joining places with the points around them, by great-circle distance.

Space is cut into cubes as wide as the distance. A point lies in one cube, and everything
within the distance of a place lies in the place's cube or one next to it, so an ordinary
join on the cube finds all candidates, and the exact distance settles them. Cubes work the
same everywhere on the globe, at the poles and at 180 degrees of longitude too.

Where only the number of near points is wanted, :func:`count_near` and :func:`count_near_pairs`
count them without a row per pair. Their cubes are several distances wide, so few rows are
needed in more than one, and each cube's rows are compared in small blocks as they stream by.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0


def distance_metres(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    north = F.sin(F.radians(other_lat - lat) / 2)
    east = F.sin(F.radians(other_lon - lon) / 2)
    chord = north * north + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * east * east
    return F.lit(2 * EARTH_RADIUS_METRES) * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cube(lat: str, lon: str, width: float) -> list[Column]:
    """The cube of a position, as three whole numbers."""
    across = F.cos(F.radians(lat))
    axes = across * F.cos(F.radians(lon)), across * F.sin(F.radians(lon)), F.sin(F.radians(lat))
    return [F.floor(axis * F.lit(EARTH_RADIUS_METRES / width)) for axis in axes]


def near_pairs(places: DataFrame, points: DataFrame, metres: float, on: Sequence[str] = ()) -> DataFrame:
    """Every place with every point at most ``metres`` away; both have ``lat`` and ``lon``.

    The place's position is returned as ``place_lat`` and ``place_lon``; other columns keep
    their names. ``on`` names columns in which both must also be equal. Positions that are
    null are near nothing. Reduce points that share a position to one row first: a busy
    address then costs no more than a quiet one.
    """
    width = metres * 1.0001  # so that rounding never moves a point two cubes away
    names = ["_x", "_y", "_z"]
    steps = F.array(*[F.struct(*[F.lit(n).alias(name) for n, name in zip(step, "xyz")])
                      for step in product((-1, 0, 1), repeat=3)])
    around = (places.withColumnsRenamed({"lat": "place_lat", "lon": "place_lon"})
              .withColumns(dict(zip(names, _cube("place_lat", "place_lon", width))))
              .withColumn("_step", F.explode(steps))
              .withColumns({name: F.col(name) + F.col("_step")[axis] for name, axis in zip(names, "xyz")}))
    # Cubes that the surface misses hold no points.
    centre = sum(((F.col(name) + 0.5) * (F.col(name) + 0.5) for name in names), F.lit(0.0))
    around = around.where(F.abs(F.sqrt(centre) - F.lit(EARTH_RADIUS_METRES / width)) < 0.9).drop("_step")
    located = points.withColumns(dict(zip(names, _cube("lat", "lon", width))))
    return (around.join(located, [*on, *names])
            .where(distance_metres(F.col("place_lat"), F.col("place_lon"), F.col("lat"), F.col("lon")) <= metres)
            .drop(*names))


# Rows compared at a time: a block's distances fit into a processor's cache.
_BLOCK_ROWS, _BLOCK_PAIRS = 64, 131_072
# Points around one place are spread over so many groups, whole slots each.
_SLOT_GROUPS = 16


def _axes(lat: str, lon: str) -> list[Column]:
    """A position in space, in metres from the centre of the earth."""
    across = F.cos(F.radians(lat)) * EARTH_RADIUS_METRES
    return [across * F.cos(F.radians(lon)), across * F.sin(F.radians(lon)), F.sin(F.radians(lat)) * EARTH_RADIUS_METRES]


def _wide_cube(axes: Sequence[Column], width: float) -> Column:
    """The cube of a position in one whole number; cubes are at least 100 metres wide."""
    numbers = [F.floor(axis / width) + 2 ** 17 for axis in axes]
    return (numbers[0] * 2 ** 18 + numbers[1]) * 2 ** 18 + numbers[2]


def _cubes_around(axes: Sequence[Column], width: float, metres: float) -> Column:
    """All cubes that hold a point within the distance of a position.

    The corners of the box around it tell them, as cubes are more than twice the distance wide.
    """
    reach = metres * 1.0001
    return F.array_distinct(F.array(*[_wide_cube([axis + step for axis, step in zip(axes, steps)], width)
                                      for steps in product((-reach, reach), repeat=3)]))


def _runs(batch: pa.RecordBatch, names: Sequence[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Parts of a sorted batch whose rows are equal in ``names``, with those values."""
    codes = [batch.column(name).dictionary_encode(null_encoding="encode").indices.to_numpy() for name in names]
    starts = np.flatnonzero(np.any([np.diff(code, prepend=-1) != 0 for code in codes], axis=0)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield tuple(batch.column(name)[start].as_py() for name in names), batch.slice(start, end - start)


def _numbers(rows: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    return np.column_stack([rows.column(name).to_numpy(zero_copy_only=False).astype("float64") for name in names])


def _squares(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared straight distances between all of two sets of positions close to the origin."""
    left = np.column_stack([-2 * some, (some * some).sum(axis=1), np.ones(len(some))])
    right = np.column_stack([others, np.ones(len(others)), (others * others).sum(axis=1)])
    return left @ right.T


def _straight(metres: float) -> float:
    """Square of the straight line under a great-circle distance."""
    return float((2 * EARTH_RADIUS_METRES * np.sin(metres / (2 * EARTH_RADIUS_METRES))) ** 2)


def count_near(places: DataFrame, points: DataFrame, metres: float) -> DataFrame:
    """Points at most ``metres`` from each place, per slot: ``place, slot, n``, without empty slots.

    ``places`` has ``place`` (bigint), ``lat`` and ``lon``; ``points`` has ``lat``, ``lon``, ``slot``
    (an int, such as a day or a year) and ``n``, how many it stands for. A place that comes more
    than once counts its points as often. Rows with a null position or slot count nowhere.
    """
    width, limit = max(2.5 * metres, 100.0), _straight(metres)
    xyz = ["x", "y", "z"]
    spots = (places.dropna(subset=["lat", "lon"]).withColumns(dict(zip(xyz, _axes("lat", "lon"))))
             .withColumn("cube", F.explode(_cubes_around([F.col(name) for name in xyz], width, metres)))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_SLOT_GROUPS - 1))))
             .select("cube", "part", F.lit(None).cast("int").alias("slot"), F.col("place").cast("bigint"), *xyz,
                     F.lit(0).cast("bigint").alias("n")))
    located = (points.dropna(subset=["lat", "lon", "slot"]).withColumns(dict(zip(xyz, _axes("lat", "lon"))))
               .select(_wide_cube([F.col(name) for name in xyz], width).alias("cube"),
                       F.pmod("slot", F.lit(_SLOT_GROUPS)).cast("int").alias("part"), F.col("slot").cast("int"),
                       F.lit(None).cast("bigint").alias("place"), *xyz, F.col("n").cast("bigint")))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, around, origin = None, [], [], None
        for batch in batches:
            for (*key, is_place), rows in _runs(batch.append_column("is_place", batch.column("slot").is_null()),
                                                ["cube", "part", "is_place"]):
                if key != group:
                    group, ids, around, origin = key, [], [], None
                at = _numbers(rows, xyz)
                if is_place:
                    origin = at[0] if origin is None else origin
                    ids.append(rows.column("place"))
                    around.append(at - origin)
                    continue
                if not ids:
                    continue
                if len(ids) > 1:
                    ids, around = [pa.concat_arrays(ids)], [np.concatenate(around)]
                slots, n = rows.column("slot").to_numpy(), rows.column("n").to_numpy()
                step = max(1, _BLOCK_PAIRS // len(around[0]))
                for start in range(0, len(at), step):
                    block = slice(start, start + step)
                    near = (_squares(at[block] - origin, around[0]) <= limit) * n[block, None]
                    first = np.flatnonzero(np.diff(slots[block], prepend=slots[start] - 1))
                    sums = np.add.reduceat(near, first, axis=0)
                    row, column = np.nonzero(sums)
                    if len(row):
                        yield pa.record_batch([ids[0].take(pa.array(column)), pa.array(slots[block][first][row], pa.int32()),
                                               pa.array(sums[row, column], pa.int64())], names=["place", "slot", "n"])

    return (spots.unionByName(located).repartition("cube", "part").sortWithinPartitions("cube", "part", F.col("slot").asc_nulls_first())
            .mapInArrow(counted, "place bigint, slot int, n bigint").groupBy("place", "slot").agg(F.sum("n").alias("n")))


def count_near_pairs(points: DataFrame, metres: float, on: str, days: int | None = None) -> DataFrame:
    """Pairs of rows at most ``metres`` apart and equal in ``on``: that column and ``pairs``.

    ``points`` has ``lat``, ``lon`` and ``n``, how many it stands for: two rows make n times n
    pairs, and a row makes none with itself. With ``days``, rows also have a ``day`` and must be
    at most so many days apart. Rows with a null position or day are in no pair.
    """
    width, limit = max(8 * metres, 100.0), _straight(metres)
    xyz = ["x", "y", "z"]
    home = _wide_cube([F.col(name) for name in xyz], width)
    # Rows stream by in order of time or latitude; only those within reach are kept for comparison.
    by = "lat" if days is None else "day"
    order = F.radians("lat") * EARTH_RADIUS_METRES if days is None else F.unix_date("day").cast("double")
    reach = metres * 1.0001 if days is None else days
    # Of two rows in different cubes, the one in the greater cube also visits the other's. Positions
    # in space follow from latitude and longitude, so they are worked out again where the rows meet.
    placed = (points.dropna(subset=["lat", "lon", by]).withColumns(dict(zip(xyz, _axes("lat", "lon"))))
              .select(F.col(on).alias("key"), F.explode(_cubes_around([F.col(name) for name in xyz], width, metres)).alias("cube"),
                      home.alias("home"), *dict.fromkeys(["lat", "lon", by]), "n")
              .where(F.col("cube") <= F.col("home")).drop("home"))
    key_type = placed.schema["key"].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, kept, origin = None, None, None
        for batch in batches:
            totals: dict = {}
            for key, rows in _runs(batch, ["key", "cube"]):
                new = _numbers(rows, [*xyz, "order", "living", "visiting"])
                if key != group:
                    group, kept, origin = key, new[:0], new[0, :3].copy()
                new[:, :3] -= origin
                held = np.concatenate([kept, new])
                for start in range(len(kept), len(held), _BLOCK_ROWS):
                    some = held[start:start + _BLOCK_ROWS]
                    end = start + len(some)
                    step = _BLOCK_PAIRS // _BLOCK_ROWS
                    for low in range(np.searchsorted(held[:, 3], some[0, 3] - reach), end, step):
                        others = held[low:min(low + step, end)]
                        near = _squares(some[:, :3], others[:, :3]) <= limit
                        near &= some[:, 3, None] - others[:, 3] <= reach
                        if low + len(others) > start:  # each pair once, and no row with itself
                            near &= np.arange(start, end)[:, None] > np.arange(low, low + len(others))
                        # Two visitors are not counted here: they also meet in a cube where one of them lives.
                        sums = near.astype("float64") @ others[:, 4:]
                        totals[key[0]] = totals.get(key[0], 0) + int(some[:, 4] @ sums.sum(axis=1)) + int(some[:, 5] @ sums[:, 0])
                kept = held[np.searchsorted(held[:, 3], held[-1, 3] - reach):]
            yield pa.record_batch([pa.array(list(totals), batch.schema.field("key").type), pa.array(list(totals.values()), pa.int64())],
                                  names=["key", "pairs"])

    lives = F.col("cube") == home
    return (placed.repartition("key", "cube").sortWithinPartitions("key", "cube", by)
            .withColumns(dict(zip(xyz, _axes("lat", "lon"))))
            .select("key", "cube", *xyz, order.alias("order"), F.when(lives, F.col("n")).otherwise(0).cast("double").alias("living"),
                    F.when(lives, 0).otherwise(F.col("n")).cast("double").alias("visiting"))
            .mapInArrow(counted, f"key {key_type}, pairs bigint")
            .groupBy(F.col("key").alias(on)).agg(F.sum("pairs").alias("pairs")))
