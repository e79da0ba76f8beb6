"""Personal data against plain expressions. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from yearlens.llm import personal_data as personal

PARTS = ["@", ".", "1", "2", "55", "256", "-", " ", "+", "(", ")", "a", "b.c", "@x.y", "4111 1111 1111 1111", "é", "\n", "_",
         "192.168.1.1", "+1 (555) 010-9999"]


def plain_spans(text):
    """Base kinds by their plain expressions."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part) <= 255 for part in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        number = [int(d) for d in re.sub("[^0-9]", "", m[0])][::-1]
        total = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(number))
        if 14 <= len(number) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def test_base_kinds_match_plain_expressions():
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 25)))
        found = [(start, personal.ALWAYS.index(kind), end) for start, end, kind, _ in personal.personal_spans(text)
                 if kind in personal.ALWAYS]
        assert found == plain_spans(text)


@pytest.mark.parametrize("part", ["a", "1", "1 ", "+1", ".", "a@", "AB12", "+1 "])
def test_long_runs_take_time_in_proportion(part):
    start = time.process_time()
    personal.personal_spans(part * 500_000 + "@")
    assert time.process_time() - start < 10


def test_checksums_and_context():
    account = "GB82 WEST 1234 5698 7654 32"  # the published example of an IBAN
    assert [s[2] for s in personal.personal_spans(f"Pay to {account}.")] == ["iban"]
    assert not personal.personal_spans("Pay to GB83 WEST 1234 5698 7654 32.")
    assert not personal.personal_spans("Part 219-09-9999")
    (span,) = personal.personal_spans("Social security number: 219-09-9999")
    assert span[2:] == ("national_id", pytest.approx(0.7))
    alone, named = (personal.personal_spans(text)[0][3] for text in ("10.0.0.1", "server 10.0.0.1"))
    assert alone < named


def test_report_of_odd_rows(spark):
    texts = ["é mail a.b@c.de, 10.0.0.1", None, "", "10.0.0.1 " * 3, "é mail a.b@c.de, 10.0.0.1"]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, found string")
    rows = {row.doc_id: row for row in personal.personal_data_report(docs).collect()}
    assert (rows[0].n_email, rows[0].n_ip, rows[0].n_card, rows[0].n_phone) == (1, 1, 0, 0)
    assert rows[0].spans == "email:7:15,ip:17:25" and rows[0].base_sha256 == hashlib.sha256(rows[0].spans.encode()).hexdigest()
    assert rows[1].spans == rows[2].spans == "" and rows[3].n_ip == 3 and rows[4].spans == rows[0].spans
    assert personal.find_personal_data(docs).columns == [*docs.columns, "personal_data"]
