"""Merkle manifest of a dataset: digests that prove every single row part of the whole.

Rows are leaves. Those of a group (a source, say) form a tree in the order of their keys,
and the groups' roots form a tree above. Each row gets its proof: the digests that, hashed
together with its own, lead to the root.

Rows are dealt to aligned blocks of ``FANOUT ** 2`` leaves, which first hash what is inside
them. Then blocks meet in rounds, as in a butterfly network: in round ``r`` the ``FANOUT``
blocks whose numbers differ in digit ``r`` only swap the roots of what they know so far, and
each hashes the common ancestor itself. Every round gives a block one level of its rows'
proofs, so nothing has to be sent down from the root afterwards. Only one digest a block
takes part, a small fraction of the rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from yearlens.llm.scratch import Scratch

FANOUT = 16
BLOCK = FANOUT ** 2

_NO_STEPS = "array<struct<before:string,after:string>>"


def leaf_digest(values: Iterable[Column]) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else UTF-8 byte count, ``:`` and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to along a proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _numbered(rows: DataFrame, order: list[str], scratch: Scratch, name: str) -> DataFrame:
    """Add each row's ``place`` in a total order, from 0, with the rows spread over all tasks."""
    rows = scratch.save(rows, f"{name}-rows")  # a range partitioning reads its input twice
    placed = scratch.save(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("place", F.monotonically_increasing_id()), name)
    part = F.shiftright("place", 33)
    # One row for each partition of the sorted table.
    counts = {row.part: row["count"] for row in placed.groupBy(part.alias("part")).count().collect()}
    starts, total = [], 0
    for number in range(max(counts, default=-1) + 1):
        starts.append(total)
        total += counts.get(number, 0)
    scratch.drop(f"{name}-rows")
    before = F.get(F.array(*map(F.lit, starts)).cast("array<long>"), part.cast("int"))
    return placed.withColumn("place", before + F.col("place").bitwiseAND((1 << 33) - 1))


def _exchange(nodes: DataFrame) -> DataFrame:
    """Lead every node of a forest to its root by a butterfly exchange.

    ``nodes`` holds ``tree``, ``at`` (0 to ``size - 1``), ``size`` (nodes of the tree) and
    ``node``, a digest. Returns ``tree``, ``at``, ``root`` and ``steps``, the way up to it.

    The last subtree of a level may hold fewer nodes than the others. Its nodes then also
    meet the partners whose counterparts do not exist.
    """
    nodes = nodes.withColumn("steps", F.array().cast(_NO_STEPS))
    most, span = nodes.agg(F.max("size")).first()[0] or 0, 1
    while span < most:
        low, digit = F.expr(f"at % {span}"), F.expr(f"at div {span} % {FANOUT}")
        rest = F.expr(f"size - (size - 1) div {span} * {span}")  # nodes below the last subtree
        meets = F.when((F.col("at") >= F.col("size") - rest) & (digit > 0), F.sequence(low, F.lit(span - 1).cast("long"), rest))
        met = (nodes.select("tree", "at", "size", "node", "steps", digit.alias("digit"), low.alias("own"),
                            F.explode(F.coalesce(meets, F.array(low))).alias("low"))
               .groupBy("tree", F.expr(f"at div {span * FANOUT}").alias("run"), "low")
               .agg(F.max("size").alias("size"), F.array_sort(F.collect_list(F.struct("digit", "node"))).alias("parts"),
                    F.collect_list(F.when(F.col("low") == F.col("own"), F.struct("at", "digit", "node", "steps"))).alias("members"))
               .select("tree", "size", "parts", F.explode("members").alias("member"))
               .select("tree", "size", "parts", "member.*"))

        def joined(keep) -> Column:
            return F.array_join(F.transform(F.filter("parts", keep), lambda part: part["node"]), "")

        step = F.struct(joined(lambda part: part["digit"] < F.col("digit")).alias("before"),
                        joined(lambda part: part["digit"] > F.col("digit")).alias("after"))
        grows = F.col("size") > span
        nodes = met.select(
            "tree", "at", "size",
            F.when(grows, F.sha2(joined(lambda part: F.lit(True)), 256)).otherwise(F.col("node")).alias("node"),
            F.when(grows, F.concat("steps", F.array(step))).otherwise(F.col("steps")).alias("steps"))
        span *= FANOUT
    return nodes.select("tree", "at", F.col("node").alias("root"), "steps")


def build_manifest(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to a table of leaves.

    ``leaves`` has a ``group``, a ``key`` and the digest ``leaf``; its other columns, except
    three with the result's names, are kept. In each group, every ``FANOUT`` consecutive
    nodes of a level become one of the next until one is left, the ``subroot``. Subroots in
    the order of their groups form the ``root`` in the same way. ``proof`` lists the joined
    digests ``before`` and ``after`` the node at each level; see ``fold``.

    A null group comes first, as does a null key in its group. Rows with equal keys are
    ordered by their digests, so that results do not depend on how the table is stored.
    An empty table gives none.
    """
    scratch = Scratch(leaves.sparkSession, "merkle")
    leaves = leaves.drop("subroot", "root", "proof")
    rows = _numbered(leaves.select(F.col(group).alias("group"), F.col(key).alias("key"), "leaf", F.struct("*").alias("row")),
                     ["group", "key", "leaf"], scratch, "leaves")
    groups = _numbered(rows.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("size")),
                       ["group"], scratch, "groups")
    groups = groups.select(F.col("group").alias("of"), "first", "size", F.col("place").alias("tree"))

    at = F.col("place") - F.col("first")
    level = F.transform("rows", lambda row: row["leaf"])
    runs = F.transform(F.sequence(F.lit(0), F.expr(f"(size(rows) - 1) div {FANOUT}")),
                       lambda run: F.sha2(F.array_join(F.slice("nodes", run * FANOUT + 1, FANOUT), ""), 256))
    blocks = scratch.save(
        rows.join(groups, F.col("group").eqNullSafe(F.col("of")))
        .groupBy("tree", "size", F.floor(at / BLOCK).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct(at.alias("at"), "leaf", "row"))).alias("rows"))
        .withColumn("nodes", level).withColumn("runs", runs), "blocks")

    top = (F.when(F.col("size") == 1, F.col("nodes")[0]).when(F.col("size") <= FANOUT, F.col("runs")[0])
           .otherwise(F.sha2(F.array_join("runs", ""), 256)))
    paths = scratch.save(_exchange(blocks.select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), top.alias("node"))), "paths")
    subroots = paths.filter("at = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("at"),
                                             F.lit(groups.count()).cast("long").alias("size"), F.col("root").alias("node"))
    tops = scratch.save(_exchange(subroots).select(F.col("at").alias("tree"), F.col("root"), F.col("steps").alias("top_steps")), "tops")
    paths = paths.select("tree", F.col("at").alias("block"), F.col("root").alias("subroot"), "steps")

    def around(nodes: str, place: Column) -> Column:
        """What stands before and after a node in its run."""
        inside = place % FANOUT
        return F.struct(F.array_join(F.slice(nodes, place - inside + 1, inside), "").alias("before"),
                        F.array_join(F.slice(nodes, place + 2, FANOUT - 1 - inside), "").alias("after"))

    def proven(row: Column, place: Column) -> Column:
        run = F.floor(place / FANOUT).cast("int")
        own = (F.when(F.col("size") == 1, F.array().cast(_NO_STEPS)).when(F.col("size") <= FANOUT, F.array(around("nodes", place)))
               .otherwise(F.array(around("nodes", place), around("runs", run))))
        return F.struct(row["row"].alias("row"), own.alias("own"))

    return (blocks.join(paths, ["tree", "block"]).join(tops, "tree")
            .select("subroot", "root", "steps", "top_steps", F.explode(F.transform("rows", proven)).alias("leaf"))
            .select("leaf.row.*", "subroot", "root", F.concat("leaf.own", "steps", "top_steps").alias("proof")))
