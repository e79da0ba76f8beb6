"""Ranked lexical search over documents, with bit-sliced Bloom signatures as index.

The index holds a signature of each document's terms. Documents of about the same number of
terms share a block, which is stored by slices: one bitmap over its documents for each
signature position. The bitmaps of a term's positions, intersected, name every document that
has the term and a few that do not. Summed with the terms' weights they bound every
document's score from above.

A search scores the documents with the highest bounds exactly, which gives each item a score
that its results must reach. All documents whose bound reaches it for any item are then
scored on their whole texts. Nothing else can be among the results, so these are exact.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from yearlens.llm.scratch import Scratch, broadcast_when_small
from yearlens.llm.words import find_words, mix, text_slices, word_hashes

RESULTS = 10
#: Bits of a signature for each of its entries, and bits that an entry sets.
BITS_PER_ENTRY, BITS_SET = 16, 3
#: A term has one entry for each of these counts that it reaches in a document.
LEVELS = (1, 2, 4)
#: Documents in a block, and positions of the longest signature.
BLOCK_ROWS, MOST_BITS = 1024, 1 << 24
#: Terms of all items that are searched at once; more items take more passes.
TERMS_AT_ONCE = 1 << 13

# Terms consist of ASCII letters, digits and all characters beyond ASCII.
_GAPS = np.ones(256, bool)
_GAPS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's distinct terms, their counts and texts, and the texts' lengths in terms."""
    words = find_words(texts, gaps=_GAPS)
    term, text = word_hashes(words), words.text
    order = np.lexsort((term, text))
    term, text = term[order], text[order]
    fresh = np.ones(len(term), bool)
    fresh[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(fresh)
    return term[start], np.diff(np.append(start, len(term))), text[start], np.diff(words.first)


def _positions(term: np.ndarray, level: int, width: int) -> list[np.ndarray]:
    """Positions that a term's entry for a level sets in signatures of a width (a power of two)."""
    key = mix(term + np.uint64(level))
    return [((key >> np.uint64(20 * k)) & np.uint64(width - 1)).astype(np.int64) for k in range(BITS_SET)]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents with signatures of one width."""
    waiting: dict[int, list[tuple]] = defaultdict(list)

    def block(width: int) -> pa.RecordBatch:
        rows = waiting.pop(width)
        bits = np.zeros((width, len(rows)), bool)
        for row, (*_, term, count) in enumerate(rows):
            for level in LEVELS:
                for position in _positions(term[count >= level], level, width):
                    bits[position, row] = True
        ids, length, most = zip(*(row[:3] for row in rows))
        return pa.record_batch([pa.array([width], pa.int32()), pa.array([ids], pa.list_(pa.int64())),
                                pa.array([length], pa.list_(pa.int64())), pa.array([most], pa.list_(pa.int64())),
                                pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary())],
                               names=["width", "doc_ids", "lengths", "most", "slices"])

    for batch in batches:
        for piece in text_slices(batch):
            term, count, text, length = _term_counts(piece.column("text"))
            first = np.searchsorted(text, np.arange(len(length) + 1))
            for row, doc_id in enumerate(piece.column("doc_id").to_pylist()):
                own = slice(first[row], first[row + 1])
                if length[row]:
                    entries = sum(int((count[own] >= level).sum()) for level in LEVELS)
                    width = min(1 << max(9, (BITS_PER_ENTRY * entries - 1).bit_length()), MOST_BITS)
                    waiting[width].append((doc_id, length[row], count[own].max(), term[own].copy(), count[own].copy()))
                    if len(waiting[width]) >= min(BLOCK_ROWS, MOST_BITS // width):
                        yield block(width)
    for width in list(waiting):
        yield block(width)


def build_index(docs: DataFrame) -> DataFrame:
    """Index the terms of ``docs`` (``doc_id`` long, ``text``); documents without terms are left out."""
    return docs.select("doc_id", "text").mapInArrow(
        _index, "width int, doc_ids array<long>, lengths array<long>, most array<long>, slices binary")


@dataclass
class Items:
    """Items that are searched together, and what their scores need to know of the corpus."""

    terms: np.ndarray            # sorted hashes of their terms
    weights: np.ndarray          # one row for each item, one column for each term
    documents: int = 0           # documents with terms
    length: int = 1              # terms of all documents, with repeats

    def count_factor(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """How much of a term's weight a document of some length gets for having it so often."""
        normal = 10 + 90 * length * self.documents // self.length
        return 1_000_000_000 * count // (1000 * count + 8 * normal)

    def bounds(self, block: dict) -> np.ndarray:
        """Upper bounds of all scores in an index block: one row for each item."""
        length, most = np.array(block["lengths"]), np.array(block["most"])
        slices = np.frombuffer(block["slices"], np.uint8).reshape(block["width"], -1)
        # Sums of weights are whole numbers, which single precision holds exactly to 2 ** 24.
        kind = np.float32 if self.weights.sum(1).max(initial=0) < 1 << 24 else np.float64
        weights, total, before = self.weights.astype(kind), 0, 0
        for level, following in zip(LEVELS, (*LEVELS[1:], None)):
            held = np.bitwise_and.reduce([slices[p] for p in _positions(self.terms, level, block["width"])])
            has = np.unpackbits(held, axis=1, count=len(length)).astype(kind)
            factor = self.count_factor(np.minimum(most, following - 1) if following else most, length)
            total = total + (weights @ has).astype(np.float64) * (factor - before)
            before = factor
        return total

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Exact scores of whole texts: one row for each item."""
        term, count, text, length = _term_counts(texts)
        at = np.minimum(np.searchsorted(self.terms, term), max(len(self.terms) - 1, 0))
        known = self.terms[at] == term if len(self.terms) else np.zeros(len(term), bool)
        factors = np.zeros((len(self.terms), len(length)))
        factors[at[known], text[known]] = self.count_factor(count[known], length[text[known]])
        return self.weights @ factors


def _best(blocks: Iterator[tuple[np.ndarray, np.ndarray]], n_items: int, most: int) -> pa.RecordBatch:
    """The highest values of each item over blocks of values and their documents' ids."""
    ids, values = np.zeros((n_items, 0), object), np.zeros((n_items, 0))
    for value, doc_ids in blocks:
        values = np.concatenate([values, value], axis=1)
        ids = np.concatenate([ids, np.broadcast_to(doc_ids, value.shape)], axis=1)
        if values.shape[1] > most:  # of equal values, the smallest ids stay
            rank = np.array([-1 if i is None else i for i in ids.ravel()], np.int64).reshape(ids.shape)
            order = np.lexsort((rank, -values), axis=1)[:, :most]
            values, ids = np.take_along_axis(values, order, 1), np.take_along_axis(ids, order, 1)
    item, place = np.nonzero(values > 0)
    return pa.record_batch([pa.array(item, pa.int32()), pa.array(ids[item, place], pa.int64()),
                            pa.array(values[item, place].astype(np.int64))], names=["item", "doc_id", "score"])


def _collect_items(items: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and distinct terms of the items, in parts of about ``TERMS_AT_ONCE`` terms."""
    ids, terms, size = [], [], 0
    for row in items.select("item_id", "text").groupBy("item_id").agg(F.concat_ws("\n", F.collect_list("text"))).toLocalIterator():
        ids.append(row[0])
        terms.append(_term_counts(pa.array([row[1]]))[0])
        size += len(terms[-1])
        if size >= TERMS_AT_ONCE:
            yield ids, terms
            ids, terms, size = [], [], 0
    if ids:
        yield ids, terms


def _weigh(docs: DataFrame, terms: list[np.ndarray], documents: int, length: int) -> Items:
    """Weigh the items' terms by how many documents have them."""
    wanted = np.unique(np.concatenate(terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted) + 1, np.int64)
        for batch in batches:
            for piece in text_slices(batch):
                term = _term_counts(piece.column("text"))[0]
                at = np.searchsorted(wanted, term)
                at[at < len(wanted)] = np.where(wanted[at[at < len(wanted)]] == term[at < len(wanted)], at[at < len(wanted)], len(wanted))
                total += np.bincount(at, minlength=len(total))
        at = np.flatnonzero(total[:-1])
        yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["term", "n"])

    holders = np.zeros(len(wanted), np.int64)
    for term, n in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        holders[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) if n else 0 for n in holders.tolist()], np.int64)
    weights = np.zeros((len(terms), len(wanted)))
    for item, own in enumerate(terms):
        at = np.searchsorted(wanted, own)
        weights[item, at] = weight[at]
    return Items(wanted[holders > 0], weights[:, holders > 0], documents, length)


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Rank all documents for each item by the terms that they share.

    ``docs`` has ``doc_id`` (long) and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored. Returns the ``RESULTS`` best documents of each item with a score above
    0: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Equal scores rank by ``doc_id``,
    a missing id first.

    Null and empty texts have no terms; they are never found and find nothing. Rows that repeat a
    ``doc_id`` are ranked each for itself. Rows that repeat an ``item_id`` are one item with the
    terms of all. Terms are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "search")
    docs = docs.select("doc_id", "text")
    index = scratch.save(build_index(docs), "index")
    documents, length = index.agg(F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    found = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for part, (ids, terms) in enumerate(_collect_items(items)):
        known = spark.sparkContext.broadcast(_weigh(docs, terms, documents or 0, length or 1))

        def highest_bounds(batches: Iterator[pa.RecordBatch], known=known, n=len(ids)) -> Iterator[pa.RecordBatch]:
            blocks = (row for batch in batches for row in batch.to_pylist())
            yield _best(((known.value.bounds(b), np.array(b["doc_ids"], object)) for b in blocks), n, RESULTS)

        def highest_scores(batches: Iterator[pa.RecordBatch], known=known, n=len(ids)) -> Iterator[pa.RecordBatch]:
            pieces = (piece for batch in batches for piece in text_slices(batch))
            yield _best(((known.value.scores(p.column("text")), np.array(p.column("doc_id").to_pylist(), object)) for p in pieces),
                        n, RESULTS)

        def scored(wanted: DataFrame, name: str) -> DataFrame:
            """Best exact scores among some documents."""
            wanted = scratch.save(wanted.select(F.col("doc_id").alias("wanted")).distinct(), f"{name}-ids-{part}")
            texts = docs.join(broadcast_when_small(wanted), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
            return _ranked(texts.mapInArrow(highest_scores, _SCORED))

        likely = _ranked(index.mapInArrow(highest_bounds, _SCORED))
        least = np.ones(len(ids))
        for item, score in scored(likely, "likely").filter(F.col("rank") == RESULTS).select("item", "score").collect():
            least[item] = score

        def possible(batches: Iterator[pa.RecordBatch], known=known, least=least) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.to_pylist():
                    reach = (known.value.bounds(block) >= least[:, None]).any(0)
                    yield pa.record_batch([pa.array(np.array(block["doc_ids"], object)[reach], pa.int64())], names=["doc_id"])

        names = spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = scored(index.mapInArrow(possible, "doc_id long"), "possible").join(F.broadcast(names), "item")
        found = found.unionByName(best.select("item_id", "rank", "doc_id", "score"))
    return found


_SCORED = "item int, doc_id long, score long"


def _ranked(scored: DataFrame) -> DataFrame:
    """The best rows of each item, with their rank."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= RESULTS)
