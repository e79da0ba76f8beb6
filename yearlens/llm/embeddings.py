"""Near-duplicate embeddings by lattice hashing.

Several random projections take each vector, scaled to length one, to blocks of eight
dimensions, where it is decoded to the nearest points of the E8 lattice; these name its cell.
Close vectors mostly meet in the same cell or in a neighbouring one, so each vector also visits
the neighbouring cells nearest to it. Vectors that meet in a cell are compared by their exact
cosine. Of 5,000 pairs of unrelated vectors, about two share a cell.

Only ids and cells are shuffled to find out who meets; vectors follow where others are met.
Of cells in which the same vectors meet, one is enough.

Large cells are compared in blocks, so no task holds more than two blocks at a time. A pair
counts only in the first cell where it meets. Each cell sends on a number of links for each
vector and a chain of linked vectors, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from yearlens.llm.components import connected_components
from yearlens.llm.scratch import Scratch, broadcast_when_small
from yearlens.llm.words import mix

COSINE = 0.93
#: Tables, lattice blocks of a cell in each, and neighbouring cells visited.
TABLES, PARTS, VISITS = 8, 2, 4
#: Length of a unit vector's projection. At a cosine of 0.93, 99.5 % of pairs share a cell.
SCALE = 1.6
BLOCK = 1024

#: Steps from an E8 point to its nearest neighbours: two whole steps, or eight half ones.
ROOTS = np.array(
    [[a if k == i else b if k == j else 0 for k in range(8)] for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    + [signs for signs in product((0.5, -0.5), repeat=8) if sum(sign < 0 for sign in signs) % 2 == 0])


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Decode points to E8: integers with an even sum, or the same shifted by one half."""
    best = []
    for shift in (0.0, 0.5):
        moved = points - shift
        near = np.rint(moved)
        odd = near.sum(1) % 2 != 0
        gap = moved - near
        worst = np.abs(gap).argmax(1)
        rows = np.flatnonzero(odd)
        near[rows, worst[rows]] += np.where(gap[rows, worst[rows]] >= 0, 1, -1)
        best.append(near + shift)
    first = ((points - best[0]) ** 2).sum(1) <= ((points - best[1]) ** 2).sum(1)
    return np.where(first[:, None], best[0], best[1])


def cell_codes(units: np.ndarray) -> np.ndarray:
    """Codes of the cells that each unit vector lies in or visits, for all tables."""
    codes = []
    for table in range(TABLES):
        rng = np.random.default_rng([29, table])
        points = (units @ rng.normal(0, SCALE / np.sqrt(8), (units.shape[1], 8 * PARTS))).reshape(-1, 8)
        home = nearest_e8(points)
        toward = ((points - home) @ ROOTS.T).reshape(len(units), -1)
        # The steps that lead nearest to the vector, in whichever block.
        nearest = np.argsort(-toward, axis=1, kind="stable")[:, :VISITS]
        home = home.reshape(len(units), PARTS, 8)
        for visit in range(-1, VISITS):
            cell = home.copy()
            if visit >= 0:
                part, step = np.divmod(nearest[:, visit], len(ROOTS))
                cell[np.arange(len(units)), part] += ROOTS[step]
            code = np.full(len(units), table + 1, np.uint64)
            for place in np.rint(cell.reshape(len(units), -1) * 2).astype(np.int64).view(np.uint64).T:
                code = mix(code * np.uint64(65537) + place)
            codes.append(code)
    return np.stack(codes, axis=1).view(np.int64)


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of the same length scaled to length one, whatever their magnitude."""
    units = np.asarray(vectors.flatten(), float).reshape(len(vectors), -1)
    units = units / np.abs(units).max(1, keepdims=True)
    return units / np.linalg.norm(units, axis=1, keepdims=True)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells that each vector meets others in."""
    for batch in batches:
        lengths = batch.column("embedding").value_lengths().to_numpy()
        for size in np.unique(lengths):
            of = np.flatnonzero(lengths == size)
            for start in range(0, len(of), 1000):
                piece = batch.take(pa.array(of[start:start + 1000]))
                codes = cell_codes(_units(piece.column("embedding")))
                ends = np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1]
                yield pa.record_batch([piece.column("node"), piece.column("label").cast(pa.int64()), pa.array(np.full(len(codes), size, np.int64)),
                                       pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.ravel()))],
                                      names=["node", "label", "size", "cells"])


def _meet_first(x: np.ndarray, y: np.ndarray, cell: int) -> np.ndarray:
    """Whether a cell is the one with the smallest code among those that two vectors share."""
    x, y = x.reshape(len(x), TABLES, -1), y.reshape(len(y), TABLES, -1)
    common = (x[:, :, :, None] == y[:, :, None, :]).any(3)
    return np.where(common, x, np.iinfo(np.int64).max).min((1, 2)) == cell


def _smallest_reached(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node, the smallest that links ``a[i]``-``b[i]`` (positions in ``nodes``) lead to."""
    order = np.argsort(nodes)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(nodes))
    a, b, low = rank[a], rank[b], np.arange(len(nodes))
    while True:
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
        low = low[low]
        if (low == before).all():
            return nodes[order][low[rank]]


def _compare_cell(group: pa.Table) -> pa.RecordBatch:
    """Links among the vectors of one cell, or between two blocks of it."""
    node, block, copies = (group[c].to_numpy() for c in ("node", "block", "copies"))
    units = _units(group["embedding"].combine_chunks())
    cells = group["cells"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
    cell, low, high = (group[c][0].as_py() for c in ("cell", "low", "high"))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(node), 256):
        a, b = np.nonzero(units[start:start + 256] @ units.T >= COSINE)
        a += start
        keep = (a < b) & ((low == high) | (block[a] != block[b]))
        a, b = a[keep], b[keep]
        for part in range(0, len(a), 8192):
            x, y = a[part:part + 8192], b[part:part + 8192]
            first = _meet_first(cells[x], cells[y], cell)
            left.append(x[first])
            right.append(y[first])
    a, b = np.concatenate(left), np.concatenate(right)
    links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
    linked = links > 0
    return pa.record_batch([pa.array(node[linked]), pa.array(links[linked].astype(np.int64)),
                            pa.array(_smallest_reached(node, a, b)[linked])], names=["node", "links", "other"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare cell by cell; rows come sorted by cell and pair of blocks."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        marks = np.stack([batch.column(c).to_numpy() for c in ("label", "cell", "size", "low", "high")], axis=1)
        cuts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1).tolist(), len(batch)]
        for start, stop in zip(cuts, cuts[1:]):
            if held and tuple(marks[start]) != last:
                yield _compare_cell(pa.Table.from_batches(held))
                held.clear()
            held.append(batch.slice(start, stop - start))
            last = tuple(marks[start])
    if held:
        yield _compare_cell(pa.Table.from_batches(held))


def similar_embeddings(vectors: DataFrame) -> DataFrame:
    """Link vectors of the same label whose cosine is 0.93 or more.

    ``vectors`` needs ``vec_id`` (long), ``embedding`` (array of numbers) and ``label``
    (integer); other columns are ignored. Returns one row per input row: ``vec_id``,
    ``n_links`` (others linked directly), ``component_id`` (smallest ``vec_id`` reachable)
    and ``kept`` (whether it is that vector).

    Vectors without a label, and those that are null, empty, zero or hold null or non-finite
    numbers, have no links; so have vectors of different lengths with each other. Rows that
    repeat a ``vec_id`` are vectors of their own. Equal vectors are compared once, however
    many there are.
    """
    scratch = Scratch(vectors.sparkSession, "embeddings")
    rows = scratch.save(vectors.select("vec_id", "embedding", "label", F.xxhash64("label", "embedding").alias("node")), "rows")
    usable = (F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    alike = scratch.save(rows.filter(F.col("label").isNotNull() & usable).groupBy("node", "label", "embedding")
                         .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first")), "distinct")
    hashed = scratch.save(alike.select("node", "label", "embedding").mapInArrow(
        _cells, "node long, label long, size long, cells array<long>"), "cells")
    visits = hashed.select("node", "label", "size", F.explode("cells").alias("cell"))
    members = [F.count("*").alias("n"), F.min("node").alias("least"), F.max("node").alias("most"), F.bit_xor(F.xxhash64("node")).alias("sum")]
    blocks = scratch.save(visits.groupBy("label", "size", "cell").agg(*members).filter("n > 1")
                          .groupBy("label", "size", "n", "least", "most", "sum").agg(F.min("cell").alias("cell"))
                          .select("label", "size", "cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "blocks")
    met = (visits.join(broadcast_when_small(blocks), ["label", "size", "cell"])
           .withColumn("block", F.pmod("node", "blocks").cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
           .drop("blocks", "other")
           .join(hashed.select("node", "cells"), "node").join(alike.select("node", "copies", "embedding"), "node"))
    keys = ["label", "cell", "size", "low", "high"]
    found = scratch.save(met.repartition(*keys).sortWithinPartitions(*keys)
                         .mapInArrow(_compare, "node long, links long, other long"), "found")
    scratch.drop("cells", "blocks")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")), scratch, "groups")
    grouped = (alike.select("node", "copies", "first")
               .join(groups, "node", "left").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.join(named, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
