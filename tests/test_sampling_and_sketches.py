"""Sampling and approximate jobs checked against exact computations."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from yearlens.functions import text as tx
from yearlens.operators.sampling import stratified_sample
from yearlens.plans import sketches
from yearlens.plans.incidents import current_incident_reports


@pytest.fixture(scope="module")
def current(spark, sf001):
    return current_incident_reports(spark, sf001, ["location", "reported_on", "area_id"])


def test_stratified_sample_has_exact_sizes(spark, sf001, current):
    sample = sketches.stratified_incident_sample(spark, sf001).collect()
    sizes = {(r.area_id, r.year): r.n for r in
             current.groupBy("area_id", "year").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {}
    for r in sample:
        got[(r.area_id, r.year)] = got.get((r.area_id, r.year), 0) + 1
    assert got == {k: math.ceil(n / 100) for k, n in sizes.items()}
    assert len({r.report_id for r in sample}) == len(sample)
    truth = {(r.report_id, r.area_id, r.year) for r in current.select("report_id", "area_id", "year").collect()}
    assert {(r.report_id, r.area_id, r.year) for r in sample} <= truth


def test_stratified_sample_is_repeatable_and_seeded(spark, sf001):
    a = {r.report_id for r in sketches.stratified_incident_sample(spark, sf001, seed=7).collect()}
    b = {r.report_id for r in sketches.stratified_incident_sample(spark, sf001, seed=7).collect()}
    c = {r.report_id for r in sketches.stratified_incident_sample(spark, sf001, seed=8).collect()}
    assert a == b and a != c


def test_sample_falls_back_to_full_ranking_when_the_band_misses(spark):
    # Made-up strata; z=0 gives a band too narrow to hold the k-th value in most strata.
    rows = [(i, i % 3, 2020) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, area long, year int")
    got = stratified_sample(df, ["area", "year"], ["id"], fraction=0.05, seed=1, z=0.0).collect()
    counts = {}
    for r in got:
        counts[r.area] = counts.get(r.area, 0) + 1
    assert counts == {0: 50, 1: 50, 2: 50}
    wide = stratified_sample(df, ["area", "year"], ["id"], fraction=0.05, seed=1).collect()
    assert {r.id for r in got} == {r.id for r in wide}


def test_distinct_locations_within_five_percent(spark, sf001, current):
    exact = {r.year: r.n for r in
             current.select("year", tx.normalise_location("location").alias("l"))
             .where(F.col("l").isNotNull()).groupBy("year")
             .agg(F.count_distinct("l").alias("n")).collect()}
    est = {r.year: r.distinct_locations for r in sketches.approx_distinct_locations(spark, sf001).collect()}
    assert set(est) == set(exact)
    for year, n in exact.items():
        assert abs(est[year] - n) <= 0.05 * n


def test_delay_quantiles_within_one_percent_of_rank(spark, sf001, current):
    delays = {}
    for r in current.select("year", F.datediff("reported_on", "occurred_on").alias("d")).collect():
        delays.setdefault(r.year, []).append(r.d)
    got = {r.year: (r.p50, r.p90) for r in sketches.approx_delay_quantiles(spark, sf001).collect()}
    for year, values in delays.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[year]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_top_locations_thresholds(spark, sf001, current):
    counts = {r.l: r.n for r in current.select(tx.normalise_location("location").alias("l"))
              .where(F.col("l").isNotNull()).groupBy("l").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.location: r.incidents for r in sketches.approx_top_locations(spark, sf001).collect()}
    assert {loc for loc, n in counts.items() if n >= 0.01 * total} <= set(got)
    for loc, n in got.items():
        assert counts[loc] >= 0.005 * total and abs(n - counts[loc]) <= 0.001 * total
