"""Operators checked against brute-force versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from tests.compare import assert_same_rows, rows_of
from zonekit.operators.asof import asof_last
from zonekit.operators.sampling import sample_per_group
from zonekit.operators.topk import top_k_per_group
from pyspark.sql import functions as F

BASE = dt.datetime(2026, 1, 1)


def test_asof_matches_brute_force(spark):
    rng = random.Random(5)
    facts = [(rng.choice("ab"), BASE + dt.timedelta(minutes=rng.randrange(0, 600)), i, f"v{i}") for i in range(60)]
    probes = [(rng.choice("abc"), BASE + dt.timedelta(minutes=rng.randrange(0, 600)), 1000 + i) for i in range(80)]
    # some probes exactly at a fact's time
    probes += [(k, t, 2000 + i) for i, (k, t, _, _) in enumerate(facts[:10])]
    fdf = spark.createDataFrame(facts, "k string, t timestamp, o long, v string")
    pdf = spark.createDataFrame(probes, "k string, t timestamp, id long")
    got = asof_last(pdf, fdf, ["k"], "t", "t", "o", "v", "found", bucket_seconds=3600)
    expected = []
    for k, t, pid in probes:
        cands = [(ft, o, v) for fk, ft, o, v in facts if fk == k and ft <= t]
        expected.append((k, t, pid, max(cands)[2] if cands else None))
    assert_same_rows(rows_of(got), expected)


def test_top_k_per_group_keeps_ties(spark):
    rows = [("g1", f"t{i}", c) for i, c in enumerate([9, 9, 7, 7, 7, 5, 1])] + [("g2", "x", 1)]
    df = spark.createDataFrame(rows, "g string, item string, n long")
    got = top_k_per_group(df, ["g"], "n", 3, rank_name="r")
    assert_same_rows(rows_of(got), [("g1", "t0", 9, 1), ("g1", "t1", 9, 1), ("g1", "t2", 7, 3), ("g1", "t3", 7, 3),
                                    ("g1", "t4", 7, 3), ("g2", "x", 1, 1)])


def test_sample_sizes_and_rows(spark):
    rows = [("hot", i) for i in range(500)] + [("one", 1)] + [("few", i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = sample_per_group(df, ["g"], 5, seed=11, salt_buckets=8).collect()
    from collections import Counter

    sizes = Counter(r.g for r in got)
    assert sizes == {"hot": 5, "one": 1, "few": 3}
    assert len({(r.g, r.v) for r in got}) == len(got)
    assert all((r.g, r.v) in set(rows) for r in got)
