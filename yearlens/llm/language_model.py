"""Stupid-backoff scores of documents under a trigram model of all other documents.

A word scores the log of how often it follows the two words before it, relative to how often
those two occur. If no other document has the three, 0.4 times the same share for one word
before it counts instead, and failing that, 0.16 times the word's share of all words. A
document's own occurrences are always left out, so that long texts do not explain themselves.

Texts are dealt to slices of a few megabytes. A slice sends each of its n-grams once, with its
count, to the part of the count table that the n-gram's hash names. There the counts of all
slices are added up and joined to every slice's n-grams; the totals go back in the same order,
without the n-grams. The slice then scores its texts. An n-gram that is in every text takes
one entry a slice, so frequent words make no part much larger than others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from yearlens.llm.scratch import Scratch
from yearlens.llm.words import find_words, mix, text_slices, word_hashes

BACKOFF = 0.4
ORDERS = 3
SLICE_BYTES = 3 << 20
#: Text whose words are found at once.
PIECE_BYTES = 1 << 19
#: Text behind one part of the count table; each of its words stands for up to three n-grams.
PART_BYTES = 2 << 20
#: Bits of a hash beyond those that number the corpus's bytes: two n-grams in a million share one.
SPARE_BITS = 20


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as runs of their lowest bytes, the next ones and so on, as far as any has them."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    runs = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((runs.shape[1], 8), np.uint8)
    values[:, :data[0]] = runs.T
    return values.view("<i8").ravel()


def _ngrams(texts: pa.ChunkedArray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For every word its text's index, and hashes of the n-grams that end there, one row for each n.

    An n-gram that would begin before its text has the hash -1.
    """
    texts = pa.record_batch([texts.cast(pa.large_string()).combine_chunks()], names=["text"])
    all_text, all_found, n_texts = [np.zeros(0, np.int64)], [np.zeros((ORDERS, 0), np.int64)], 0
    for piece in text_slices(texts, slice_bytes=PIECE_BYTES):
        words = find_words(piece.column("text"))
        text, hashes = words.text, word_hashes(words)
        found = np.full((ORDERS, len(text)), -1, np.int64)
        value = hashes
        for before in range(min(ORDERS, len(text))):
            if before:  # the n-gram that ended one word earlier, and this word
                value = mix(value[:-1]) + hashes[before:]
            whole = text[before:] == text[:len(text) - before]
            found[before, before:] = np.where(whole, (mix(value + np.uint64(before)) >> np.uint64(64 - bits)).astype(np.int64), -1)
        all_text.append(text + n_texts)
        all_found.append(found)
        n_texts += len(piece)
    return np.concatenate(all_text), np.concatenate(all_found, axis=1)


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every whole text by the mean log probability of its words.

    Returns one row for each distinct ``doc_id``: ``doc_id``, ``n_words``, ``n_backed_off``
    (words scored with less context than their text has before them), ``log_score`` (sum of
    natural logs) and ``score`` (their mean, null without words). The scores of rows that repeat
    a ``doc_id``, or have none, are added up; each is scored by all other rows. A word that no
    other row has counts as if it were there once. N-grams are told apart by hashes whose length
    grows with the corpus.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(size.bit_length() + SPARE_BITS, 63)
    shift = bits - (size // PART_BYTES).bit_length()

    def count(table: pa.Table) -> pa.Table:
        """A slice's n-grams in ascending order, cut where the hashes' upper bits change."""
        text, found = _ngrams(table.column("text"), bits)
        weights = np.broadcast_to(table.column("copies").to_numpy()[text], found.shape)[found >= 0]
        hashes = found[found >= 0]
        order = np.argsort(hashes)
        hashes = hashes[order]
        start = np.flatnonzero(np.diff(hashes, prepend=-1))
        values, counts = hashes[start], np.add.reduceat(weights[order], start) if len(start) else weights
        parts, first = np.unique(values >> shift, return_index=True)
        ends = np.append(first, len(values))[1:]
        steps = [_pack(np.diff(values[a:b], prepend=part << shift)) for part, a, b in zip(parts, first, ends)]
        return pa.table({"slice": pa.array(np.full(len(parts), table.column("slice")[0].as_py())), "part": pa.array(parts, pa.int64()),
                         "steps": pa.array(steps, pa.binary()),
                         "counts": pa.array([_pack(counts[a:b]) for a, b in zip(first, ends)], pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        """Totals of one part's n-grams, for each slice in the order in which it sent them."""
        sent = [np.cumsum(_unpack(steps)) for steps in table.column("steps").to_pylist()]
        counts = np.concatenate([_unpack(data) for data in table.column("counts").to_pylist()])
        _, place = np.unique(np.concatenate(sent), return_inverse=True)
        sums = np.bincount(place, counts).astype(np.int64)
        totals = np.split(sums[place], np.cumsum([len(values) for values in sent])[:-1])
        return pa.table({"slice": table.column("slice"), "part": table.column("part"),
                         "totals": pa.array([_pack(values) for values in totals], pa.binary())})

    def score(texts: pa.Table, replies: pa.Table) -> pa.Table:
        text, found = _ngrams(texts.column("text"), bits)
        n_texts, copies = len(texts), texts.column("copies").to_numpy()
        others = np.zeros(found.shape, np.int64)  # occurrences of each n-gram outside of its text
        if len(text):
            totals = np.concatenate([_unpack(data) for data in replies.sort_by("part").column("totals").to_pylist()])
            # A stable sort leaves the occurrences of an n-gram in the order of their texts.
            there = np.flatnonzero(found >= 0)
            there = there[np.argsort(found.ravel()[there], kind="stable")]
            fresh = np.diff(found.ravel()[there], prepend=-1) != 0
            first = np.flatnonzero(fresh | (np.diff(text[there % len(text)], prepend=-1) != 0))
            own = np.diff(np.append(first, len(there)))
            others.ravel()[there] = np.repeat(totals[np.cumsum(fresh)[first] - 1] - own, own)
        log = np.log(np.maximum(others[0], 1))
        used = np.zeros(len(text), np.int64)
        for before in range(1, ORDERS):
            known = np.flatnonzero(others[before] > 0)
            log[known] = np.log(others[before, known]) - np.log(others[before - 1, known - 1])
            used[known] = before
        context = (found[1:] >= 0).sum(axis=0)
        log += (context - used) * np.log(BACKOFF)

        def per_text(weights: np.ndarray) -> np.ndarray:
            return np.bincount(text, weights, n_texts) * copies

        return pa.table({"doc_id": texts.column("doc_id"), "n_words": per_text(np.ones(len(text))).astype(np.int64),
                         "n_alone": per_text(used == 0).astype(np.int64), "n_backed_off": per_text(used < context).astype(np.int64),
                         "log_score": per_text(log), "length": pa.array(np.bincount(text, minlength=n_texts))})

    # Rows without an id may be many copies of one text: they become one row with a count.
    named = docs.filter("doc_id is not null").select("doc_id", "text", F.lit(1).cast("long").alias("copies"))
    unnamed = docs.filter("doc_id is null").groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    slices = F.pmod(F.xxhash64("doc_id", F.xxhash64("text")), F.lit(size // SLICE_BYTES + 1))
    texts = named.unionByName(unnamed).withColumn("slice", slices)
    replies = (texts.groupBy("slice").applyInArrow(count, "slice long, part long, steps binary, counts binary")
               .groupBy("part").applyInArrow(add_up, "slice long, part long, totals binary"))
    scored = scratch.save(texts.groupBy("slice").cogroup(replies.groupBy("slice")).applyInArrow(
        score, "doc_id long, n_words long, n_alone long, n_backed_off long, log_score double, length long"), "scores")

    total = scored.agg(F.sum("n_words")).first()[0] or 0
    shares = F.col("log_score") - F.col("n_alone") * F.log(F.greatest(total - F.col("length"), F.lit(1)))
    return (scored.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("n_backed_off").alias("n_backed_off"),
                                         F.sum(shares).alias("log_score"))
            .withColumn("score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))))
