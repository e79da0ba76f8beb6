"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: case, accents of look-alike letters, digits written for letters. The
lexicon holds beginnings of words that labelled toxic documents use and others do not. What
an exception phrase covers does not count. A document's score comes from the weight of its
matches, in total and by length.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from yearlens.llm.quality import labelled_sample
from yearlens.llm.words import text_slices

#: Labelled documents used for fitting, at most (picked by a hash of their id).
TRAINING_ROWS = 12_000
THRESHOLD = 0.7

#: Harmless phrases that hold a word of many lexicons.
EXCEPTIONS = ("trash can", "clown fish", "sore loser rule", "worthless cheque", "pathetic fallacy")

#: Letters and digits that stand for another letter; i, l and 1 all become i.
LOOKALIKES = {
    "i": "l1|íìîïіıɩӏ", "a": "4@áàâäãåаα", "b": "8вβ", "c": "çсϲ", "d": "ԁ", "e": "3éèêëеєε", "g": "9ɡ", "h": "һн",
    "j": "ј", "k": "кκ", "m": "мμ", "n": "ñпη", "o": "0óòôöõоοσ", "p": "рρ", "s": "5$ѕ", "t": "7тτ", "u": "úùûüυ",
    "v": "ѵν", "w": "ԝω", "x": "хχ", "y": "ýÿуγ",
}
_FOLD = {i: " " for i in range(128) if not chr(i).isalnum()}
_FOLD |= {ord(c): to for to, odd in LOOKALIKES.items() for c in odd}
STEM_LENGTHS = range(4, 13)


def fold_text(text: str) -> str:
    """Lower-case a text, replace look-alikes, and turn ASCII punctuation into spaces."""
    return f" {text.lower().translate(_FOLD)} "


def learn_lexicon(texts: Iterable[str], toxic: Iterable[int], least: int = 4, enough: int = 4) -> dict[str, float]:
    """Beginnings of words that mark toxic texts, with their log odds.

    Those that occur in most toxic texts are taken first. A text explained by ``enough`` of
    them no longer speaks for others, so words that its copies happen to share stay out.
    """
    uses, clean, n_clean = defaultdict(set), Counter(), 0
    for i, (text, label) in enumerate(zip(texts, toxic)):
        words = set(fold_text(text).split())
        if label:
            for word in words:
                for size in STEM_LENGTHS:
                    if size <= len(word):
                        uses[word[:size]].add(i)
        else:
            clean.update(words)
            n_clean += 1
    longer = {(stem[:-1], len(rows)) for stem, rows in uses.items()}  # of stems used alike, the longest says most
    uses = {stem: rows for stem, rows in uses.items() if len(rows) >= least and (stem, len(rows)) not in longer}
    harmless: Counter[str] = Counter()
    for word, count in clean.items():
        for size in STEM_LENGTHS:
            if size <= len(word) and word[:size] in uses:
                harmless[word[:size]] += count
    n_toxic = len(set().union(*uses.values())) if uses else 0

    def odds(stem: str) -> float:
        return math.log((len(uses[stem]) + 0.5) / (n_toxic + 1)) - math.log((harmless[stem] + 0.5) / (n_clean + 1))

    ranked = sorted((stem for stem in uses if odds(stem) >= 3), key=lambda s: (-len(uses[s]), len(s), s))
    explained, lexicon = Counter(), {}
    for stem in ranked:
        if any(stem[:size] in lexicon for size in STEM_LENGTHS if size < len(stem)):
            continue
        if sum(explained[row] < enough for row in uses[stem]) >= least:
            lexicon[stem] = odds(stem)
            explained.update(uses[stem])
    return lexicon


@dataclass
class ToxicityModel:
    """A lexicon, exception phrases, and how matches turn into a probability."""

    lexicon: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    weights: tuple[float, float, float] = (-4.0, 2.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(fold_text(phrase), (len(fold_text(phrase)), 0.0))
        for stem, weight in self.lexicon.items():
            found.add_word(f" {stem}", (len(stem) + 1, weight))
        if len(found):
            found.make_automaton()
        return found

    def measures(self, text: str, automaton: ahocorasick.Automaton) -> tuple[float, float]:
        """Log weight of a text's matches: in total, and per hundred words."""
        folded = fold_text(text)
        matches = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(folded)] if len(automaton) else []
        if not matches:
            return 0.0, 0.0
        spared = sorted((start, end) for start, end, weight in matches if not weight)
        begins, reach = [-1, *(start for start, _ in spared)], [-1, *accumulate((end for _, end in spared), max)]
        # The exceptions that begin before a match cover it if one of them reaches its end.
        total = sum(weight for start, end, weight in matches if reach[bisect_right(begins, start) - 1] < end)
        return math.log1p(total), math.log1p(100 * total / (len(text) / 6 + 10))

    def probability(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + measures @ np.array(self.weights[1:]), -30, 30)))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn lexicon and calibration from at most ``TRAINING_ROWS`` labelled documents.

    Without toxic labels the lexicon is empty and every score is low.
    """
    rows = labelled_sample(docs, labels, "toxic", TRAINING_ROWS).toArrow().sort_by("doc_id")
    texts, toxic = [text or "" for text in rows["text"].to_pylist()], np.array(rows["label"].to_pylist(), float)
    fitted = np.random.default_rng(13).random(len(toxic)) > 0.25  # the rest calibrates
    part = [text for text, used in zip(texts, fitted) if used]
    model = ToxicityModel(learn_lexicon(part, toxic[fitted]))
    if 0 < toxic[~fitted].sum() < (~fitted).sum():
        automaton = model.automaton()
        x = np.array([(1.0, *model.measures(text, automaton)) for text, used in zip(texts, fitted) if not used])
        w, y = np.array(model.weights), toxic[~fitted]
        for _ in range(50):  # logistic regression by Newton's method, held near the start
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (p - y) + 0.1 * (w - model.weights)
            w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
        model.weights = tuple(w)
        model.lexicon = learn_lexicon(texts, toxic)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """Add the probability that a text is toxic to all columns of ``docs``.

    Null and empty texts have no matches and score low. A column that already has the
    result's name is replaced.
    """
    shared, docs = docs.sparkSession.sparkContext.broadcast(model), docs.drop(column)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        automaton = model.automaton()
        for batch in batches:
            for piece in text_slices(batch):
                measured = np.array([model.measures(text or "", automaton) for text in piece.column("text").to_pylist()])
                yield piece.append_column(column, pa.array(model.probability(measured.reshape(-1, 2))))

    return docs.mapInArrow(scored, T.StructType([*docs.schema, T.StructField(column, T.DoubleType())]))
