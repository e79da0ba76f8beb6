"""Mix sources to target weights by pivotal dependent rounding.

A source's target fixes how many copies each of its documents should get on average. The
whole part is given to all; the fractions are rounded in pairs: words move at random from
one document of a pair to the other until one of them is settled at no or one more copy. The
other carries the rest on. Each block of documents leaves one carrier, carriers form the next
blocks, and so on, until one document per source is left. So a source's words stay at its
target throughout, up to that last document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from yearlens.llm.arrays import spare_name
from yearlens.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeating; all targets' share of all words;
#: and how often a source may be repeated.
WEIGHTS, SHARE, MOST_COPIES = (3, 1, 2), 1.5, 2
BLOCK, SEED = 64, 17


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """Split ``share`` of all words by weight; what exceeds ``most`` times a source goes to the others."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, open_, targets = share * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[name] for name in open_)
        full = {name for name in open_ if weight[name] * unit > most * sizes[name]}
        for name in full or open_:
            targets[name] = float(most * sizes[name]) if full else weight[name] * unit
        if not full:
            break
        left -= sum(targets[name] for name in full)
        open_ -= full
    return targets


def _settle(state: Column, item: Column) -> Column:
    """Pair the carried document with the next one; one is settled, the other carried on."""
    held = state["held"]
    words, room = held["part"] * held["size"], (1 - held["part"]) * held["size"]
    item_words, item_room = item["part"] * item["size"], (1 - item["part"]) * item["size"]
    onward, back = F.least(words, item_room), F.least(item_words, room)
    chance = F.pmod(F.xxhash64(held["doc_id"], item["doc_id"], F.lit(SEED)), F.lit(1 << 40)) / float(1 << 40)

    def carry(who: Column, part: Column) -> Column:
        return F.struct(who["doc_id"].alias("doc_id"), who["size"].alias("size"), part.alias("part"))

    def settled(who: Column, extra: int, rest: Column) -> Column:
        done = F.struct(who["doc_id"].alias("doc_id"), F.lit(extra).alias("extra"))
        return F.struct(rest.alias("held"), F.concat(state["done"], F.array(done)).alias("done"))

    to_item = F.when(words <= item_room, settled(held, 0, carry(item, item["part"] + words / item["size"]))).otherwise(
        settled(item, 1, carry(held, held["part"] - item_room / held["size"])))
    to_held = F.when(item_words <= room, settled(item, 0, carry(held, held["part"] + item_words / held["size"]))).otherwise(
        settled(held, 1, carry(item, item["part"] - room / item["size"])))
    return (F.when(held.isNull(), F.struct(carry(item, item["part"]).alias("held"), state["done"].alias("done")))
            .when(chance * (onward + back) < back, to_item).otherwise(to_held))


def _round(units: DataFrame, scratch: Scratch) -> DataFrame:
    """Round each ``part`` to 0 or 1, keeping every source's sum of ``part * size``."""
    settled, level = None, 0
    while True:
        blocks = F.greatest(F.ceil(F.count("*") / BLOCK), F.lit(1)).cast("int")
        counts = units.groupBy(F.col("source").alias("of")).agg(blocks.alias("blocks"))
        last = (counts.agg(F.max("blocks")).first()[0] or 1) == 1
        order = F.xxhash64("doc_id", F.lit(SEED + level))
        items = (units.join(F.broadcast(counts), F.col("source").eqNullSafe(F.col("of"))).select(
            "source", F.pmod(order, "blocks").alias("block"),
            F.struct((-F.col("size")).alias("rank"), order.alias("order"), "doc_id", "size", "part").alias("item"))
            .groupBy("source", "block").agg(F.array_sort(F.collect_list("item")).alias("items")))
        start = F.struct(F.lit(None).cast("struct<doc_id:bigint,size:bigint,part:double>").alias("held"),
                         F.array().cast("array<struct<doc_id:bigint,extra:int>>").alias("done"))
        walked = scratch.save(items.select("source", F.aggregate("items", start, _settle).alias("state")), f"level-{level}")
        done = walked.select("source", F.explode("state.done").alias("d")).select("source", "d.doc_id", "d.extra")
        settled = done if settled is None else settled.unionByName(done)
        units = walked.select("source", "state.held.*")
        if last:
            chance = F.pmod(F.xxhash64("doc_id", F.lit(SEED - 1)), F.lit(1 << 40)) / float(1 << 40)
            return settled.unionByName(units.select("source", "doc_id", (chance < F.col("part")).cast("int").alias("extra")))
        level += 1


def source_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
               most: float = MOST_COPIES) -> DataFrame:
    """How many copies of each document the mix takes.

    Sources are weighed in code point order, null last; there are few enough of them for a
    table on the driver. Returns ``doc_id``, ``source``, ``size`` (words of the whole text, 0
    for null), ``source_size``, ``target`` (words, its source's) and ``copies``, one row per
    input row. Rows that repeat a source and ``doc_id`` are taken or left together, also those
    without an id. Texts without words get the whole part only. Reruns agree.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    rows = scratch.save(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sizes = {r["source"]: r["words"] for r in rows.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = source_targets(sizes, weights, share, most)
    table = docs.sparkSession.createDataFrame(
        [(name, sizes[name], targets[name], targets[name] / max(sizes[name], 1)) for name in sizes],
        "of string, source_size long, target double, ratio double")
    rows = rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    units = (rows.groupBy("source", "doc_id").agg(F.sum("size").alias("size"), F.first("ratio").alias("ratio"))
             .withColumn("part", F.col("ratio") - F.floor("ratio")).filter("size > 0 and part > 0")
             .select("source", "doc_id", "size", "part"))
    extra = _round(units, scratch).withColumnsRenamed({"source": "_source", "doc_id": "_id"})
    return (rows.join(extra, F.col("source").eqNullSafe(F.col("_source")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.floor("ratio") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies")))


def mix_sources(docs: DataFrame) -> DataFrame:
    """Repeat or leave out rows as the mix says; all columns of ``docs`` stay."""
    source, doc_id, copies = (spare_name(docs, name) for name in ("of_source", "of_id", "copies"))
    taken = (source_mix(docs).groupBy(F.col("source").alias(source), F.col("doc_id").alias(doc_id))
             .agg(F.max("copies").alias(copies)).filter(F.col(copies) > 0))
    on = F.col("source").eqNullSafe(F.col(source)) & F.col("doc_id").eqNullSafe(F.col(doc_id))
    return docs.join(taken, on).select(*docs.columns, F.explode(F.sequence(F.lit(1), copies)).alias(copies)).select(*docs.columns)
