"""Properties of the yearly series: order, partitioning and repeated headers change nothing."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from yearlens.plans import export_lines as E

DATES = st.builds(lambda m, d, y: f"{m:02d}/{d:02d}/{y}", st.integers(1, 12), st.integers(1, 28),
                  st.integers(2012, 2020))
EVENT = st.builds(lambda i, d: f"{i},x,{d},note", st.integers(1, 99), DATES)
CELL = st.one_of(st.just(""), st.integers(0, 5000).map(str))
MEASURE = st.builds(lambda y, cells: ",".join([f"{y}-01-01"] + cells), st.integers(2012, 2020),
                    st.lists(CELL, min_size=1, max_size=4))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=st.lists(EVENT, min_size=1, max_size=30),
       measures=st.lists(MEASURE, min_size=1, max_size=30),
       seed=st.integers(0, 10_000))
def test_series_invariant_under_reordering_and_repeated_headers(spark, line_tables, events, measures, seed):
    # Made-up export lines generated for the property.
    base = E.yearly_chart_table(spark, line_tables({"e.csv": ["id,r,o,n"] + events},
                                                   {"m.csv": ["period,a"] + measures}))
    expected = sorted(tuple(r) for r in base.collect())
    rng = random.Random(seed)
    shuffled_e, shuffled_m = events[:], [m + ",," for m in measures]
    rng.shuffle(shuffled_e)
    rng.shuffle(shuffled_m)
    shuffled_e.insert(rng.randrange(len(shuffled_e) + 1), "id,r,o,n")
    other = line_tables({"e1.csv": ["id,r,o,n"] + shuffled_e[::2], "e2.csv": ["id,r,o,n"] + shuffled_e[1::2]},
                        {"m.csv": ["period,a"] + shuffled_m})
    assert sorted(tuple(r) for r in E.yearly_chart_table(spark, other).collect()) == expected
    counted = sum(1 for e in events if 2014 <= int(e.rsplit(",", 2)[1][-4:]) <= 2018)
    assert sum(r.value for r in base.collect() if r.series == "events") == counted
