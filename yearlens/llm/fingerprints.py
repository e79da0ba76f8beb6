"""Document fingerprints that tell how much two versions differ: invertible Bloom lookups.

A text's paragraphs are hashed into the cells of a small table; each cell holds how many
fell into it and the exclusive or of their digests. Subtracting the tables of two versions
cancels what they share. Peeling then takes out digests that are alone in a cell, which frees
others, until all differing paragraphs are known. If it gets stuck, the comparison starts again
with a larger table, made of small ones so that peeling stays cheap for texts of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from yearlens.llm.scratch import Scratch, broadcast_when_small

#: Sub-tables, each with one cell for every digest, and cells in each of them.
TABLES, WIDTH = 3, 10
ROUNDS = 12
#: Digests of both sides that one table is meant for when a comparison is retried.
PART_DIGESTS = 14
#: Where a paragraph ends: at a line's end, and after sentences that end in one of these
#: letters, about every third. Long lines have several parts that way, wherever they begin.
PARAGRAPH_END = r"\n|(?<=[a-eg-k][.!?]) "
BUCKET_ROWS, MOST_RANGES = 2_000, 20_000
_LOW = 0xFFFF


def _checksum(high: Column) -> Column:
    return F.xxhash64(high).bitwiseAND(F.lit(_LOW))


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of the paragraphs that are not empty; the low 16 bits check the others."""
    def digest(line: Column) -> Column:
        high = F.xxhash64(line).bitwiseAND(F.lit(~_LOW))
        return high.bitwiseOR(_checksum(high))

    return F.array_distinct(F.transform(F.filter(F.split(text, PARAGRAPH_END), lambda line: line != ""), digest))


def _place(digest: Column, table: int) -> Column:
    """Which cell of a sub-table a digest falls into."""
    return F.pmod(F.shiftrightunsigned(digest, 15 * table + 16), F.lit(WIDTH))


def sketch(digests: Column) -> Column:
    """The table of a set of digests: an array of ``(n, key)``, sub-table after sub-table."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"))

    def cells(table: int) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), F.lit(WIDTH - 1).cast("long")), lambda cell: F.aggregate(
            F.filter(digests, lambda d: _place(d, table) == cell), empty,
            lambda c, d: F.struct((c["n"] + 1).alias("n"), c["key"].bitwiseXOR(d).alias("key"))))

    return F.concat(*map(cells, range(TABLES)))


def _subtract(left: Column, right: Column) -> Column:
    return F.struct((left["n"] - right["n"]).alias("n"), left["key"].bitwiseXOR(right["key"]).alias("key"))


def _peel(state: Column, _: Column) -> Column:
    """Take out all digests that are alone in a cell; nothing changes once there are none."""
    alone = F.array_distinct(F.transform(
        F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (
            _checksum(c["key"].bitwiseAND(F.lit(~_LOW))) == c["key"].bitwiseAND(F.lit(_LOW)))),
        lambda c: F.struct(c["n"].alias("n"), c["key"].alias("key"), F.array(
            *((_place(c["key"], t) + t * WIDTH).cast("int") for t in range(TABLES))).alias("at"))))
    # A one-element array binds the list, so that it is worked out once.
    peeled = F.transform(F.array(alone), lambda found: F.struct(
        F.transform(state["cells"], lambda c, i: F.aggregate(
            F.filter(found, lambda d: F.array_contains(d["at"], i)), c, _subtract)).alias("cells"),
        (state["left"] + F.size(F.filter(found, lambda d: d["n"] == 1))).alias("left"),
        (state["right"] + F.size(F.filter(found, lambda d: d["n"] == -1))).alias("right"),
        (F.size(found) > 0).alias("going")))[0]
    return F.when(state["going"], peeled).otherwise(state)


def difference(left: Column, right: Column) -> Column:
    """Digests only in the left or right table: ``(left, right, whole)``; not whole if stuck."""
    start = F.struct(F.zip_with(left, right, _subtract).alias("cells"), F.lit(0).alias("left"), F.lit(0).alias("right"),
                     F.lit(True).alias("going"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, _peel, lambda s: F.struct(
        s["left"].alias("left"), s["right"].alias("right"),
        F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["key"] == 0)).alias("whole")))


def _larger(pairs: DataFrame) -> DataFrame:
    """Deal the digests of ``(row, other, left, right)`` by hash to one small table per ``PART_DIGESTS`` of them.

    Together these tables are a larger one, and none of them grows with its text.
    """
    def side(digests: str, left: bool) -> Column:
        return F.transform(digests, lambda d: F.struct(d.alias("d"), F.lit(left).alias("left")))

    parts = F.ceil((F.size("left") + F.size("right")) / PART_DIGESTS)
    return (pairs.select("row", "other", parts.alias("parts"), F.explode(F.concat(side("left", True), side("right", False))).alias("of"))
            .groupBy("row", "other", F.pmod(F.xxhash64("of.d"), F.col("parts")).alias("part"))
            .agg(F.collect_list(F.when(F.col("of.left"), F.col("of.d"))).alias("left"),
                 F.collect_list(F.when(~F.col("of.left"), F.col("of.d"))).alias("right"))
            .drop("part"))


def _split(stuck: DataFrame, level: int) -> DataFrame:
    """Spread the digests of every stuck table over four new ones."""
    def own(digests: str) -> Column:
        return F.filter(digests, lambda d: F.pmod(F.xxhash64(d, F.lit(level)), F.lit(4)) == F.col("part"))

    return (stuck.select("row", "other", "left", "right", F.explode(F.sequence(F.lit(0), F.lit(3))).alias("part"))
            .select("row", "other", own("left").alias("left"), own("right").alias("right")))


def differences(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Numbers of digests that only one side has, for pairs too different for one table.

    Takes ``(row, other, left, right)`` with the digests of both sides and returns ``row``,
    ``other``, ``only_left`` and ``only_right``. Tables that get stuck are spread over more
    cells until all are peeled.
    """
    peeled, level, pending = None, 0, _larger(pairs)
    while True:
        tried = scratch.save(pending.withColumn("found", difference(sketch(F.col("left")), sketch(F.col("right")))), f"level-{level}")
        done = tried.filter("found.whole").select("row", "other", "found.left", "found.right")
        peeled = done if peeled is None else peeled.unionByName(done)
        stuck = tried.filter("not found.whole")
        if stuck.isEmpty():
            return peeled.groupBy("row", "other").agg(F.sum("left").alias("only_left"), F.sum("right").alias("only_right"))
        level += 1
        pending = _split(stuck, level)


def id_ranges(docs: DataFrame) -> Column:
    """The range of each row's ``doc_id``: higher for higher ids, below 0 without an id.

    Bounds are quantiles of the ids, so ranges are even however the ids are spread. Rows without
    an id are dealt to ranges by a hash of their text, the lowest hashes to the highest range.
    """
    named, rows = docs.agg(F.count("doc_id"), F.count("*")).first()
    ranges, nameless = (min(MOST_RANGES, n // BUCKET_ROWS + 1) for n in (named, rows - named))
    shares = [k / ranges for k in range(1, ranges)]
    found = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * ranges))).first()[0] if shares else []
    bounds = F.split(F.lit(",".join(map(str, sorted(set(found))))), ",").cast("array<bigint>")
    # Binary search: how many bounds are not above the id. Beyond the last bound, get() is null.
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(found).bit_length())))) if found else F.array().cast("array<int>")
    place = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))
    part = F.shiftright((F.shiftright(F.xxhash64("text"), 44) + (1 << 19)) * F.lit(nameless), 20)
    return F.when(F.col("doc_id").isNull(), -1 - part).otherwise(place).cast("long")


def with_next_text(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``next_text``: that of the next row by descending ``doc_id``, after the last the first.

    Rows without an id come last; equal ids are ordered by a hash of their text. Documents are
    dealt to ranges of about as many rows each, and each range also gets the first document of
    the one below it, so every text is moved once and no task sees more than its range.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    without = F.col("doc_id").isNull()
    docs = docs.withColumn("_range", id_ranges(docs)).withColumn("_key", F.struct(
        (~without).alias("named"), F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.when(without, F.bitwise_not(F.xxhash64("text"))).otherwise(F.lit(0)).alias("hash")))
    # One row for every range, a few thousandths of the documents.
    tops = docs.groupBy("_range").agg(F.max("_key").alias("_top"))
    downward = Window.orderBy(F.desc("_range"))
    below = tops.select(F.coalesce(F.lead("_top").over(downward), F.first("_top").over(downward)).alias("_of"), "_range")
    guests = scratch.save(below.groupBy("_of").agg(F.collect_list("_range").alias("_also")), "guests")
    placed = (docs.join(broadcast_when_small(guests), F.col("_key") == F.col("_of"), "left")
              .withColumn("_place", F.explode(F.concat(
                  F.array(F.struct(F.col("_range").alias("at"), F.lit(False).alias("guest"))),
                  F.transform(F.coalesce("_also", F.array().cast("array<bigint>")),
                              lambda at: F.struct(at.alias("at"), F.lit(True).alias("guest"))))))
              .select("doc_id", "text", "_key", "_place.at", "_place.guest"))
    order = Window.partitionBy("at").orderBy("guest", F.desc("_key"), F.xxhash64("text"))
    return placed.withColumn("next_text", F.lead("text").over(order)).filter("not guest").select("doc_id", "text", "next_text")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text and an edited version of it, and compare them.

    In the edited text, the last half of the code points (rounded down) give way to as many
    from the start of the next document by descending ``doc_id``. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``, one row per input row; the last two are the shared share of paragraphs
    with the edited text and with the next document. A fingerprint lists its table's cells as
    ``count:key`` in hexadecimal, so that two of them can be subtracted. A null text counts as empty. Texts with
    the same set of paragraphs have the same fingerprint.
    """
    scratch = Scratch(docs.sparkSession, "fingerprints")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - int(floor(length(text) / 2)))"),
                      F.substring(F.col("next_text"), F.lit(1), half))
    rows = scratch.save(with_next_text(docs, scratch).withColumn("edited", edited).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.monotonically_increasing_id().alias("row"), paragraph_digests(F.col("text")).alias("own"),
        paragraph_digests(F.col("edited")).alias("changed"), paragraph_digests(F.col("next_text")).alias("following")), "digests")
    tables = scratch.save(rows.select("*", *(sketch(F.col(c)).alias(f"{c}_table") for c in ("own", "changed", "following"))), "tables")
    others = ("changed", "following")
    compared = scratch.save(tables.select("*", *(
        difference(F.col("own_table"), F.col(f"{c}_table")).alias(f"{c}_found") for c in others)), "compared")

    stuck = [compared.filter(f"not {c}_found.whole").select("row", F.lit(c).alias("other"), F.col("own").alias("left"), F.col(c).alias("right"))
             for c in others]
    larger = differences(stuck[0].unionByName(stuck[1]), scratch).groupBy("row").agg(*(
        F.max(F.when(F.col("other") == c, F.struct("only_left", "only_right"))).alias(f"{c}_larger") for c in others))

    def near(other: str) -> Column:
        """Shared share of both sets of digests; 1 if both are empty."""
        found, more = F.col(f"{other}_found"), F.col(f"{other}_larger")
        left, right = F.coalesce(more["only_left"], found["left"]), F.coalesce(more["only_right"], found["right"])
        return F.when(F.size("own") + right == 0, 1.0).otherwise((F.size("own") - left) / (F.size("own") + right))

    def text_of(digests: str) -> Column:
        return F.array_join(F.transform(f"{digests}_table", lambda c: F.concat(
            F.lower(F.hex(c["n"])), F.lit(":"), F.lower(F.hex(c["key"])))), ",")

    return compared.join(larger, "row", "left").select(
        "doc_id", "n_chars", "edited_sha256", text_of("own").alias("fingerprint"), text_of("changed").alias("edited_fingerprint"),
        near("changed").alias("near_edited"), near("following").alias("near_next"))
