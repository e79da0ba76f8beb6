"""Secrets in documents, found through a trigram inverted index.

Each rule is a regular expression. From its parse tree follow trigrams that every match must
contain: alternatives of sets, a Boolean query. The index lists the documents that hold each
trigram of any query. Intersecting these postings leaves few candidates for a rule, and only
those are searched with its expression. A rule without such trigrams searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from yearlens.llm.arrays import in_blocks, let, spare_name, walk
from yearlens.llm.scratch import Scratch


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Kinds in the order used for spans that start together. The first three come first.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
PLACEHOLDER = "[secret]"
_SPAN = "struct<start:int,end:int,kind:int>"


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Trigrams (lower-cased) that matches contain: one of the returned sets, completely.

    Empty when some match needs none. At most three trigrams of each alternative are kept.
    """
    runs: list[set[str]] = []

    def read(items, texts: set[str]) -> set[str]:
        """Extend the possible texts so far by a sequence; start anew after open parts."""
        for name, value in items:
            name = str(name)
            options: set[str] | None = None
            if name == "LITERAL":
                options = {chr(value).lower()}
            elif name == "IN" and len(value) <= 5 and all(str(kind) == "LITERAL" for kind, _ in value):
                options = {chr(code).lower() for _, code in value}
            elif name == "SUBPATTERN":
                texts = read(value[-1], texts)
                continue
            elif name == "BRANCH":
                options = set()
                for branch in value[1]:
                    before = len(runs)
                    options |= read(branch, {""})
                    if len(runs) > before:  # not plain text throughout
                        del runs[before:]
                        options = None
                        break
            elif name == "MAX_REPEAT" and value[:2] == (0, 1) and len(value[2]) == 1 and str(value[2][0][0]) == "LITERAL":
                options = {"", chr(value[2][0][1]).lower()}
            if options is None or len(texts) * len(options) > 64:
                runs.append(texts)
                texts = {""}
            else:
                texts = {text + option for text in texts for option in options}
        return texts

    runs.append(read(re._parser.parse(pattern), {""}))
    best = max(runs, key=lambda texts: min(map(len, texts)))
    if min(map(len, best)) < 3:
        return []
    grams = [[text[i:i + 3] for i in range(len(text) - 2)] for text in sorted(best)]
    return [frozenset({g[0], g[len(g) // 2], g[-1]}) for g in grams]


def _spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive), in code points, of a rule's matches that are long enough.

    The parts between the matches and the matches themselves add up to their positions.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))

    def step(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["between"])
        end = start + F.length(part["match"])
        fits = part["match"].isNotNull()
        if rule.least:
            fits &= F.length(F.regexp_extract(part["match"], rule.pattern, rule.group)) >= rule.least
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(RULES.index(rule)).alias("kind"))
        return F.coalesce(end, start), F.when(fits, span)

    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("between"), found.alias("match"))
    walked = let(parts, lambda parts: walk(parts, F.lit(0), step, _SPAN))
    return F.when(text.rlike(rule.pattern), walked).otherwise(F.array().cast(f"array<{_SPAN}>"))


def candidates(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Documents that a rule's trigram query lets through: ``doc_id`` and rule numbers."""
    queries = {i: trigram_query(rule.pattern) for i, rule in enumerate(RULES)}
    grams = sorted({gram for query in queries.values() for part in query for gram in part})
    low = F.lower("text")
    postings = scratch.save(
        docs.filter("doc_id is not null")
        .select("doc_id", F.explode(F.array_compact(F.array(*(F.when(low.contains(g), g) for g in grams)))).alias("trigram")),
        "postings")
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    passed = [F.when(reduce(Column.__or__, (F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(part))))) == len(part)
                                            for part in query)), i) for i, query in queries.items() if query]
    return held.select("doc_id", F.array_compact(F.array(*passed)).alias("rules")).filter("size(rules) > 0")


def find_secrets(docs: DataFrame, column: str = "secrets") -> DataFrame:
    """Add the secrets of each whole text to all columns of ``docs``.

    The result is an array of ``(start, end, kind)``, sorted by start and then by kind, an
    index into ``RULES``; positions count code points. Matches of one kind do not overlap;
    those of different kinds may. A null or empty text has none. Rows that repeat a
    ``doc_id`` are searched for whatever any of them may hold; rows without one are searched
    with every rule. A column that already has the result's name is replaced.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    docs = docs.drop(column)
    id_name, rules = spare_name(docs, "candidate"), spare_name(docs, "rules")
    allowed = candidates(docs, scratch).withColumnsRenamed({"doc_id": id_name, "rules": rules})
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast(f"array<{_SPAN}>")
    found = []
    for i, rule in enumerate(RULES):
        if trigram_query(rule.pattern):
            found.append(F.when(F.col("doc_id").isNull() | F.array_contains(rules, i), _spans(text, rule)).otherwise(none))
        else:
            found.append(_spans(text, rule))
    # Texts are shuffled at every size: how many candidates there are decides nothing.
    return (docs.join(allowed.hint("merge"), F.col("doc_id") == F.col(id_name), "left")
            .withColumn(column, F.array_sort(F.concat(*found)))
            .select(*docs.columns, column))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Replace each secret, or run of overlapping ones, by a placeholder.

    Keeps all rows and columns; an ``n_chars`` column follows the new text.
    """
    secrets = spare_name(docs, "secrets")
    found = find_secrets(docs, secrets)
    text, end = F.col("text"), F.length("text")

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.struct(at.alias("start"), span["start"].alias("end")))

    def cut(block: Column) -> Column:
        """Texts of neighbouring pieces, looked up in the part of the text that holds them."""
        first = block[0]["start"]
        return let(F.substring(text, first + 1, F.element_at(block, -1)["end"] - first), lambda part: F.transform(
            block, lambda piece: F.substring(part, piece["start"] - first + 1, piece["end"] - piece["start"])))

    ended = F.concat(F.col(secrets), F.array(F.struct(end.alias("start"), end.alias("end"), F.lit(0).alias("kind"))))
    pieces = let(ended, lambda spans: walk(spans, F.lit(0), step, "struct<start:int,end:int>"))
    clean = let(pieces, lambda pieces: F.array_join(F.flatten(F.transform(in_blocks(pieces), cut)), PLACEHOLDER))
    changed = F.size(secrets) > 0
    out = found.withColumn("text", F.when(changed, clean).otherwise(text))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the first three kinds, and digests of the spans.

    Spans are written ``kind:start:end`` and joined by commas.
    """
    def joined(spans: Column) -> Column:
        kinds = F.array(*(F.lit(rule.kind) for rule in RULES))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = joined(F.filter("secrets", lambda s: s["kind"] < 3))
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(base, 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
