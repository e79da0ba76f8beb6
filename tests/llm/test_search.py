"""Ranked search against a brute-force ranking of every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from yearlens.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = [f"w{i}" for i in range(300)] + ["Ähre", "ähre", "THE", "the", "x_y", "naïve"]


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def ranking(docs, items):
    """Scores of all documents for every item, straight from the definition."""
    counts = [(doc_id, terms(text)) for doc_id, text in docs]
    counts = [(doc_id, count) for doc_id, count in counts if count]
    n_docs, length = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, count in counts for term in count)
    out = {}
    for item_id, text in items:
        scores = []
        for doc_id, count in counts:
            m = 10 + 90 * sum(count.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * count[t] // (1000 * count[t] + 8 * m)) for t in terms(text) if t in count)
            if score:
                scores.append((-score, -1 if doc_id is None else doc_id))
        out[item_id] = [(rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1)]
    return out


def found(spark, docs, items):
    docs = spark.createDataFrame([(*row, "clash") for row in docs], "doc_id long, text string, item string").repartition(3)
    items = spark.createDataFrame(items, "item_id long, text string")
    out = {}
    for row in search.search(docs, items).collect():
        out.setdefault(row.item_id, []).append((row["rank"], -1 if row.doc_id is None else row.doc_id, row.score))
    return {item: sorted(rows) for item, rows in out.items()}


def test_search_matches_brute_force(spark, monkeypatch):
    rng = random.Random(3)

    def text(n):
        return " ".join(rng.choices(WORDS, weights=[1 / (k + 1) for k in range(len(WORDS))], k=n))

    docs = [(k, text(rng.choice((1, 5, 40, 40, 300)))) for k in range(400)]
    docs += [(500, None), (501, ""), (502, "?! _"), (503, text(20_000)), (3, docs[3][1]), (None, text(30)), (None, text(30))]
    docs += [(600 + k, docs[7][1]) for k in range(20)]  # more ties than results
    items = [(k, text(rng.randint(1, 30))) for k in range(20)] + [(30, None), (31, "unheard"), (32, docs[7][1])]
    expected = {item: rows for item, rows in ranking(docs, items).items() if rows}
    assert found(spark, docs, items) == expected
    monkeypatch.setattr(search, "TERMS_AT_ONCE", 40)  # items in several parts
    assert found(spark, docs, items) == expected


def test_search_of_empty_tables(spark):
    assert found(spark, [], [(1, "the")]) == {} == found(spark, [(1, "the")], [])
