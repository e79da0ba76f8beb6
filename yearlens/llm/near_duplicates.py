"""Near-duplicate documents by a multi-index Hamming join over MinHash signatures.

Every distinct shingle set gets a signature of 16-bit MinHash values. Signatures are cut
into chunks; two signatures that differ in fewer than ``CHUNKS * (ERRORS + 1)`` positions
have, by the pigeonhole principle, a chunk with at most ``ERRORS`` differing positions.
Each chunk is therefore indexed once for every choice of ``ERRORS`` positions to leave out.
Sets that share an index key are candidates, and every candidate is settled on full sets.

No step pairs up all members of a group. Equal sets are one node from the start, and keys
that the same sets share count once. Each set is first compared with a few leaders: those of
its sharers that have the most sharers themselves, as the original of many copies does. Sets
with the same leader are connected. What is left are sharers of a key with different leaders;
these meet in blocks of bounded size, where a found link makes further comparisons between
the same two groups needless.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from yearlens.llm.arrays import spare_name
from yearlens.llm.components import connected_components
from yearlens.llm.scratch import Scratch, broadcast_when_small
from yearlens.llm.words import find_words, mix, shingles, text_slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: A pair of similarity 0.75 shares a key with a chance of 0.99998.
CHUNKS, CHUNK_SIZE, ERRORS = 14, 6, 1
LEADERS = 3
#: Members of all sets in one block, about.
BLOCK_MEMBERS = 1 << 19

_SEEDS = mix(np.arange(1, 2 * CHUNKS * CHUNK_SIZE + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of each non-empty set, cut to 16 bits: one row per set."""
    out = np.empty((len(first) - 1, CHUNKS * CHUNK_SIZE), np.uint16)
    for k in range(out.shape[1]):
        least = np.minimum.reduceat(values * (_SEEDS[2 * k] | np.uint64(1)) + _SEEDS[2 * k + 1], first[:-1])
        out[:, k] = (mix(least) >> np.uint64(48)).astype(np.uint16)
    return out


def index_keys(signature: np.ndarray) -> np.ndarray:
    """Index keys of each signature: every chunk without every choice of ``ERRORS`` positions."""
    chunks = signature.reshape(len(signature), CHUNKS, CHUNK_SIZE).astype(np.uint64)
    keys = []
    for chunk in range(CHUNKS):
        for kept in combinations(range(CHUNK_SIZE), CHUNK_SIZE - ERRORS):
            key = np.full(len(signature), chunk * 1000 + sum(1 << k for k in kept), np.uint64)
            for k in kept:
                key = mix(key * np.uint64(65537) + chunks[:, chunk, k])
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def _set_ids(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One identifier per non-empty set, equal for equal sets."""
    return mix(np.add.reduceat(mix(values + np.uint64(1)), first[:-1])).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch):
            words = find_words(piece.column("text"))
            values, first = shingles(words, word_hashes(words), SHINGLE_WORDS)
            count = np.diff(first)
            full = np.flatnonzero(count)
            ids = np.zeros(len(count), np.int64)
            blobs = np.full(len(count), None, object)
            if len(full):
                starts = np.append(first[full], len(values))
                ids[full] = _set_ids(values, starts)
                blobs[full] = [row.tobytes() for row in signatures(values, starts)]
            yield pa.record_batch([piece.column("doc_id"), pa.array(count, pa.int64()),
                                   pa.array(ids, mask=count == 0), pa.array(blobs, pa.binary())],
                                  names=["doc_id", "n_shingles", "set_id", "signature"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 2000):
            piece = batch.slice(start, 2000)
            if len(piece):
                keys = index_keys(np.frombuffer(b"".join(piece.column("signature").to_pylist()), np.uint16).reshape(len(piece), -1))
                repeat = np.repeat(np.arange(len(piece)), keys.shape[1])
                yield pa.record_batch([pa.array(keys.ravel()), piece.column("set_id").take(pa.array(repeat)),
                                       piece.column("n_shingles").take(pa.array(repeat))],
                                      names=["key", "set_id", "n_shingles"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch):
            words = find_words(piece.column("text"))
            values, first = shingles(words, word_hashes(words), SHINGLE_WORDS)
            full = np.flatnonzero(np.diff(first))
            if len(full):
                starts = np.append(first[full], len(values))
                yield pa.record_batch([pa.array(_set_ids(values, starts)),
                                       pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values.view(np.int64)))],
                                      names=["set_id", "members"])


def _similar(shared: Column, left: Column, right: Column) -> Column:
    """Whether sets of two sizes with so many shared members reach the threshold."""
    return shared * 100 >= SIMILARITY_PERCENT * (left + right - shared)


def _leader_links(shared: DataFrame, members: DataFrame) -> DataFrame:
    """For each set the most shared of its leaders that it is similar to: ``set_id``, ``leader``."""
    fame = shared.groupBy("set_id").agg(F.sum(F.col("sharers") * F.col("weight")).alias("fame"))
    famous = shared.select("key", "set_id").join(fame, "set_id").groupBy("key").agg(
        F.max(F.struct("fame", "set_id")).alias("leader"))
    pairs = (shared.select("key", "set_id").join(famous, "key").filter("leader.set_id <> set_id")
             .groupBy("set_id").agg(F.slice(F.sort_array(F.collect_set("leader"), asc=False), 1, LEADERS).alias("leaders"))
             .select("set_id", F.explode("leaders").alias("leader")).select("set_id", "leader.fame", F.col("leader.set_id").alias("leader")))
    compared = (pairs.join(members, "set_id").withColumnRenamed("members", "own")
                .join(members.withColumnRenamed("set_id", "leader"), "leader"))
    return (compared.filter(_similar(F.size(F.array_intersect("own", "members")), F.size("own"), F.size("members")))
            .groupBy("set_id").agg(F.max_by("leader", F.struct("fame", "leader")).alias("leader")))


def _still_apart(shared: DataFrame, labels: DataFrame, members: DataFrame) -> DataFrame:
    """Sharers of keys that lie in different groups, dealt to pairs of blocks of bounded size.

    The members of a key's largest group need no comparison with each other, only with the
    rest; so there are pairs of blocks of the rest, and of the rest with the largest group.
    """
    rows = (shared.select("key", "set_id", "n_shingles").join(labels, "set_id", "left")
            .withColumn("label", F.coalesce("label", "set_id")))
    by_label = rows.groupBy("key", "label").agg(F.sum("n_shingles").alias("size"))
    size = F.struct("size", "label")
    keys = (by_label.groupBy("key").agg(F.count("*").alias("labels"), F.max(size).alias("largest"), F.sum("size").alias("total"))
            .filter("labels > 1")
            .select("key", F.col("largest.label").alias("largest"),
                    F.ceil((F.col("total") - F.col("largest.size")) / BLOCK_MEMBERS).alias("rest_blocks"),
                    F.ceil(F.col("largest.size") / BLOCK_MEMBERS).alias("blocks")))
    rest = F.col("label") != F.col("largest")
    own = F.pmod("set_id", F.when(rest, F.col("rest_blocks")).otherwise(F.col("blocks")))
    # Blocks of the rest have numbers from 0, those of the largest group from -1 down.
    met = F.when(rest, F.sequence(-F.col("blocks"), F.col("rest_blocks") - 1)).otherwise(F.sequence(F.lit(0), F.col("rest_blocks") - 1))
    dealt = (rows.join(keys, "key").withColumn("block", F.when(rest, own).otherwise(-1 - own))
             .withColumn("other", F.explode(met))
             .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "set_id", "label",
                     (~rest).alias("largest")))
    return (dealt.join(members, "set_id").repartition("key", "low", "high").sortWithinPartitions("key", "low", "high"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between different groups in each pair of blocks; rows come sorted by these."""
    held: list[pa.RecordBatch] = []
    mark = None
    parent: dict[int, int] = {}  # groups that links found in this task connect

    def root(label: int) -> int:
        while label in parent:
            label = parent[label]
        return label

    def links() -> pa.RecordBatch:
        block = pa.Table.from_batches(held).combine_chunks()
        sets, members = block["set_id"].to_numpy(), block["members"].combine_chunks()
        roots = np.array([root(label) for label in block["label"].to_pylist()])
        first = np.append(0, np.cumsum(block["members"].combine_chunks().value_lengths().to_numpy()))
        size = np.diff(first)
        holder = np.repeat(np.arange(len(size)), size)
        _, value = np.unique(members.flatten().to_numpy(), return_inverse=True)
        order = np.argsort(value, kind="stable")
        posting, start = holder[order], np.append(0, np.cumsum(np.bincount(value)))
        a, b = [], []
        for row in np.flatnonzero(~block["largest"].to_numpy(zero_copy_only=False)):
            if (roots == roots[row]).all():
                continue
            own = value[first[row]:first[row + 1]]
            count = start[own + 1] - start[own]
            place = np.arange(count.sum()) + np.repeat(start[own] - np.append(0, np.cumsum(count)[:-1]), count)
            shared = np.bincount(posting[place], minlength=len(size))
            similar = (shared * 100 >= SIMILARITY_PERCENT * (size + size[row] - shared)) & (roots != roots[row])
            for other in np.unique(np.where(similar, roots, roots[row])):
                if other != roots[row]:
                    a.append(sets[row])
                    b.append(sets[np.argmax(similar & (roots == other))])
                    parent[int(other)] = int(roots[row])
            roots[similar | np.isin(roots, np.unique(roots[similar]))] = roots[row]
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    for batch in batches:
        marks = np.stack([batch.column(c).to_numpy() for c in ("key", "low", "high")], axis=1)
        cuts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1).tolist(), len(marks)]
        for begin, end in zip(cuts, cuts[1:]):
            if begin == end:
                continue
            if held and (marks[begin] != mark).any():
                yield links()
                held.clear()
            mark = marks[begin].copy()
            held.append(batch.slice(begin, end - begin))
    if held:
        yield links()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles are similar by 0.75 or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles`` (size of the set), ``component_id``
    (smallest ``doc_id`` of the group) and ``kept`` (whether the row is that document).

    Null, empty and blank texts have no shingles and stay alone. Rows with equal sets are in
    one group whatever their ids; a null ``doc_id`` takes part, but names a group only by
    null, when all of its ids are null, and such rows are kept. An empty table gives none.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.select("doc_id", "text")
    rows = scratch.save(docs.mapInArrow(_describe, "doc_id long, n_shingles long, set_id long, signature binary"), "rows")
    sets = rows.filter("set_id is not null").groupBy("set_id", "n_shingles", "signature").agg(F.min("doc_id").alias("holder"))

    # Index keys with two or more sets; of keys with the same sets, one.
    index = sets.mapInArrow(_index, "key long, set_id long, n_shingles long")
    keys = (index.groupBy("key").agg(F.count("*").alias("sharers"), F.bit_xor(F.xxhash64("set_id")).alias("sum"),
                                     F.min("set_id").alias("low"), F.max("set_id").alias("high"))
            .filter("low < high").groupBy("sharers", "sum", "low", "high").agg(F.min("key").alias("key"), F.count("*").alias("weight")))
    shared = scratch.save(index.join(keys.select("key", "sharers", "weight"), "key"), "shared")

    # Full sets of all that share a key, from one document each.
    wanted = shared.select("set_id").distinct()
    holders = scratch.save(sets.select("set_id", "holder").join(wanted, "set_id").select("holder").distinct(), "holders")
    texts = docs.join(broadcast_when_small(holders), F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
    members = scratch.save(texts.mapInArrow(_full_sets, "set_id long, members array<long>").dropDuplicates(["set_id"]), "members")

    led = scratch.save(_leader_links(shared, members), "led")
    # A leader's followers carry its name, and so does the leader itself.
    labels = (led.select("set_id", F.col("leader").alias("label"), F.lit(0).alias("leads"))
              .unionByName(led.select(F.col("leader").alias("set_id"), F.col("leader").alias("label"), F.lit(1).alias("leads")))
              .groupBy("set_id").agg(F.max_by("label", "leads").alias("label")))
    found = _still_apart(shared, labels, members).mapInArrow(_compare, "a long, b long")
    links = found.unionByName(led.select(F.col("set_id").alias("a"), F.col("leader").alias("b")))
    groups = connected_components(links, scratch, "groups")

    named = (rows.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("holder"))
             .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    names = scratch.save(named.groupBy("component").agg(F.min("holder").alias("component_id")), "names")
    named = named.join(names, "component").select("set_id", "component_id")
    scratch.drop("shared", "members", "holders", "led")
    return (rows.drop("signature").join(named, "set_id", "left")
            .withColumn("component_id", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each near-duplicate group, with all columns of ``docs``.

    Exactly repeated rows are one document; of rows that repeat the kept id with other
    texts, all stay. Rows without an id stay.
    """
    groups = near_duplicate_groups(docs)
    name = spare_name(docs, "dropped")
    dropped = groups.filter("not kept").select(F.col("doc_id").alias(name)).distinct()
    # Joined by doc_id, rows are already where repeated ones meet.
    return (docs.join(dropped.hint("merge"), F.col("doc_id") == F.col(name), "left_anti")
            .dropDuplicates())
