"""Texts full of matches, and tables whose columns have names that operators could use themselves."""

from __future__ import annotations

import re
import time

from yearlens.llm import mixing, near_duplicates, secrets, toxicity
from yearlens.llm.arrays import walk
from pyspark.sql import functions as F


def test_walk_equals_a_running_sum(spark):
    frame = spark.createDataFrame([(list(range(n)),) for n in (0, 1, 2, 3, 50, 101)], "n array<int>")
    for (numbers, sums) in frame.select("n", walk(F.col("n"), F.lit(0), lambda at, k: (at + k, F.when(k % 3 != 0, at + k)), "int")).collect():
        assert sums == [sum(numbers[:k + 1]) for k in numbers if k % 3]


def test_a_megabyte_of_secrets(spark):
    # Made-up credentials.
    text = "é token=abcdef123456 x " * 45_000
    docs = spark.createDataFrame([(1, text), (2, "AKIA" + "Q" * 20 + " left")], "doc_id long, text string")
    start = time.time()
    clean = {row.doc_id: row.text for row in secrets.redact_secrets(docs).collect()}
    assert clean[1] == text.replace("token=abcdef123456", "[secret]") and clean[2] == "[secret] left"
    spans = {row.doc_id: row.spans for row in secrets.secret_report(docs).collect()}
    assert spans[1] == ",".join(f"assign:{m.start()}:{m.end()}" for m in re.finditer("token=abcdef123456", text))
    assert time.time() - start < 60


def test_a_megabyte_of_toxic_words():
    model = toxicity.ToxicityModel({"vile": 1.0}, exceptions=("vile weather",))
    start = time.process_time()
    often, _ = model.measures("vile weather, vile " * 55_000, model.automaton())
    once, _ = model.measures("vile " * 55_000, model.automaton())
    assert often == once and time.process_time() - start < 10


def test_clashing_column_names(spark):
    names = ["_id", "_rules", "_source", "_copies", "candidate", "rules", "secrets", "dropped", "copies", "of_id", "of_source", "score"]
    docs = spark.createDataFrame([(k, f"some words of text {k}", "s", *names) for k in range(5)],
                                 "doc_id long, text string, source string, " + ", ".join(f"{name} string" for name in names))
    for stage in (secrets.redact_secrets, near_duplicates.drop_near_duplicates, mixing.mix_sources):
        rows = stage(docs).collect()
        assert rows and all(row[name] == name for row in rows for name in names)
