"""Value corrections: chain closure, reprocessing and release."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from zonekit.plans import corrections as C
from zonekit.sources.tables import read_table


def brute_closure(fixes):
    table = {(c, b): g for c, b, g in fixes}
    out = []
    for (c, b), g in table.items():
        seen, v, steps = {b}, g, 1
        while (c, v) in table and v not in seen:
            seen.add(v)
            v = table[(c, v)]
            steps += 1
        out.append((c, b, None, None) if (c, v) in table else (c, b, v, steps))
    return out


def test_chain_closure_matches_brute_force(spark, small_dir):
    fixes = [tuple(r) for r in read_table(spark, small_dir, "value_fixes").collect()]
    # made-up extra fixes: a loop a -> b -> a, a long chain and a copy of one row
    fixes += [("severity", "a", "b"), ("severity", "b", "a"), ("study_id", "s1", "s2"), ("study_id", "s2", "s3"),
              ("study_id", "s3", "s4"), ("study_id", "s4", "s5"), ("study_id", "s5", "S"), fixes[0]]
    df = spark.createDataFrame(fixes, "column_name string, bad_value string, good_value string")
    assert_same_rows(rows_of(C.fix_chain_closure(df)), brute_closure(set(fixes)))


def test_reprocess_and_coverage(spark, small_dir):
    q = read_table(spark, small_dir, "ae_quarantine")
    fixes = read_table(spark, small_dir, "value_fixes")
    r = C.reprocess_quarantine(q, fixes)
    assert r.count() == q.count()
    cov = C.fix_coverage(q, fixes)
    assert cov.where(F.col("record_count") != F.col("released") + F.col("still_invalid")).count() == 0
    assert cov.agg(F.sum("record_count")).first()[0] == q.count()
