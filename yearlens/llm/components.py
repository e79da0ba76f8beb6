"""Connected components of a table of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from yearlens.llm.scratch import Scratch


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step over edges ``(node, low)`` with ``node > low``.

    Every node points its neighbours (the larger ones in a large star, the smaller ones
    and itself in a small star) at the smallest node among them. The minimum is
    aggregated before the shuffle and joined back, so a node with very many neighbours is
    never gathered into one group.
    """
    near = edges.select(F.col("node").alias("at"), F.col("low").alias("other"))
    if large:
        near = near.unionByName(edges.select(F.col("low").alias("at"), F.col("node").alias("other")))
    least = near.groupBy("at").agg(F.min("other").alias("least"))
    joined = near.join(least, "at").withColumn("least", F.least("at", "least"))
    if large:
        moved = joined.filter("other > at").select(F.col("other").alias("node"), F.col("least").alias("low"))
    else:
        moved = (joined.select(F.col("other").alias("node"), F.col("least").alias("low"))
                 .unionByName(least.select(F.col("at").alias("node"), F.col("least").alias("low"))))
    return moved.filter("node > low").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge down, to a node that has none: nothing is left to do."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("node").alias("at"), F.lit(1).alias("down"), F.lit(0).alias("up")),
        F.struct(F.col("low").alias("at"), F.lit(0).alias("down"), F.lit(1).alias("up")))).alias("end")).select("end.*")
    return (ends.groupBy("at").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
            .agg(F.max(F.col("down") + F.when(F.col("down") > 0, F.col("up")).otherwise(0))).first()[0] or 0) < 2


def connected_components(links: DataFrame, scratch: Scratch, name: str, known: DataFrame | None = None) -> DataFrame:
    """Label linked nodes with the smallest node they reach.

    ``links`` has two integer columns ``a`` and ``b``. Returns ``(node, component)`` for
    every node with a link to another one except the smallest of each component; nodes
    missing from the result are their own component. ``known`` is an earlier result, which
    stands for all links that it came from.
    """
    if known is not None:
        links = links.select("a", "b").unionByName(known.select(F.col("node").alias("a"), F.col("component").alias("b")))
    edges = scratch.save(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .filter("node > low").distinct(), f"{name}-0")
    step = 0
    while not _are_stars(edges):
        step += 1
        edges = scratch.save(_star(_star(edges, large=True), large=False), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
    return edges.withColumnRenamed("low", "component")
