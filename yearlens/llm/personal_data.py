"""Personal data in texts: expressions propose spans, checksums confirm them, context scores them.

Every kind has an expression for its spans and a test that a span must pass: card numbers
carry a Luhn digit, bank accounts (IBAN) leave a remainder of 1 by 97. A span's score starts
from its kind's and rises by words nearby that name such data. Kinds that ordinary numbers
could be taken for count only with such words; the others always do.

All searches take time in proportion to the text, also where it is one very long run of
digits or letters.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from yearlens.llm.words import text_slices

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                  T.StructField("kind", T.StringType()), T.StructField("score", T.DoubleType())]))
#: How far before and after a span its context reaches, in characters.
CONTEXT = 48
CONTEXT_WEIGHT = 0.3
LEAST_SCORE = 0.6

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Each at sign is looked at once, so long words cost little."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            yield start, last
        at = text.find("@", last)


def _matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    search = re.compile(pattern).finditer
    return lambda text: (match.span() for match in search(text))


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + doubled) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether an account number, its first four characters moved to the end, leaves 1 by 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _is_address(span: str) -> bool:
    parts = [part.lstrip("0") for part in span.split(".")]
    return all(len(part) < 4 and int(part or 0) < 256 for part in parts)


def _is_card(span: str) -> bool:
    number = digits(span) if len(span) < 40 else ""
    return 14 <= len(number) <= 19 and passes_luhn(number)


def _is_account(span: str) -> bool:
    account = span.replace(" ", "")
    return 15 <= len(account) <= 34 and passes_mod97(account)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``score`` is that of a span without helpful context."""

    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: str


#: Kinds in the order used for spans that start together. Starts of runs are looked at once:
#: a match that could begin inside of a run of digits could also begin where the run does.
KINDS = (
    Kind("email", find_emails, lambda span: True, 0.9, r"e-?mail|contact|write"),
    Kind("ip", _matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_address, 0.6, r"\bip\b|address|server|host"),
    Kind("card", _matches(r"[0-9](?:[\x20-]?[0-9])++"), _is_card, 0.7, r"card|visa|credit|payment"),
    Kind("phone", _matches(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda span: 10 <= len(digits(span)) <= 15, 0.6,
         r"phone|\btel|mobile|call|fax"),
    Kind("iban", _matches(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b"), _is_account, 0.8,
         r"iban|account|bank"),
    Kind("national_id", _matches(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
         lambda span: span[:3] not in ("000", "666") and span[0] != "9" and span[4:6] != "00" and span[7:] != "0000", 0.4,
         r"social security|\bssn\b|national id"),
)
#: These are reported whatever their context.
ALWAYS = ("email", "ip", "card", "phone")

_CONTEXT = {kind.name: re.compile(kind.context, re.IGNORECASE) for kind in KINDS}


def personal_spans(text: str) -> list[tuple[int, int, str, float]]:
    """Start, end (exclusive), kind and score of all personal data in a text, by start and kind.

    Spans of one kind do not overlap, those of different kinds may.
    """
    found = []
    for order, kind in enumerate(KINDS):
        for start, end in kind.find(text):
            if kind.confirm(text[start:end]):
                near = text[max(0, start - CONTEXT):start] + "\n" + text[end:end + CONTEXT]
                score = kind.score + (CONTEXT_WEIGHT if _CONTEXT[kind.name].search(near) else 0)
                if kind.name in ALWAYS or score >= LEAST_SCORE:
                    found.append((start, order, end, min(score, 1.0)))
    return [(start, end, KINDS[order].name, score) for start, order, end, score in sorted(found)]


def find_personal_data(docs: DataFrame, column: str = "personal_data") -> DataFrame:
    """Add the personal data of each whole text to all columns of ``docs``.

    The result is an array of ``(start, end, kind, score)`` in the order of ``personal_spans``;
    positions count code points. A null or empty text has none. Rows are looked at one by one,
    so repeated ones have equal results. A column that already has the result's name is replaced.
    """
    docs = docs.drop(column)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("score", pa.float64())]))
    names = ("start", "end", "kind", "score")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch):
                found = [[dict(zip(names, span)) for span in personal_spans(text or "")] for text in piece.column("text").to_pylist()]
                yield piece.append_column(column, pa.array(found, kind))

    return docs.mapInArrow(search, T.StructType([*docs.schema, T.StructField(column, SPANS)]))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the kinds in ``ALWAYS``, and digests of the spans.

    Spans are written ``kind:start:end`` and joined by commas.
    """
    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    base = joined(F.filter("found", lambda s: s["kind"].isin(*ALWAYS)))
    return find_personal_data(docs.select("doc_id", "text"), "found").select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in ALWAYS),
        F.sha2(base, 256).alias("base_sha256"), joined("found").alias("spans"),
        F.coalesce(F.array_max(F.transform("found", lambda s: s["score"])), F.lit(0.0)).alias("score"))
