"""Planted copies and hidden codes, among stored reports and narratives."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from zonekit.plans.adverse_events import FIELDS, SEVERITIES
from zonekit.plans.linkage import DETAILS, _candidates, probable_duplicate_reports
from zonekit.plans.narratives import narrative_severity_coding
from zonekit.sources.tables import read_table


def test_copies_with_one_changed_field_are_paired(spark):
    stored = read_table(spark, tables_dir("sf0.01"), "ae_processed").select(*FIELDS).distinct()
    reports = sorted(map(tuple, stored.collect()))
    r, known, original = random.Random(1), set(reports), {}
    for report in r.sample(reports, len(reports) // 100):
        # A made-up copy: another digit in the subject, or another report's value.
        i, copy = r.choice([0, 2, 3, 4, 5]), list(report)
        while copy[i] == report[i]:
            k = r.randrange(4, 9)
            copy[i] = report[0][:k] + r.choice("0123456789") + report[0][k + 1 :] if i == 0 else r.choice(reports)[i]
        if tuple(copy) not in known:
            original[tuple(copy)] = report
            known.add(tuple(copy))
    rows = spark.createDataFrame(reports + list(original) + reports[:99], stored.schema)
    found = []
    for x in probable_duplicate_reports(rows).collect():
        pair = [tuple(x.study_id if f == "study_id" else x[side + f] for f in FIELDS) for side in ("", "other_")]
        assert 0.5 <= x.match_probability <= 1 and [x[d] for d in DETAILS] < [x[f"other_{d}"] for d in DETAILS]
        found.append(tuple(pair))
    assert len(found) == len(set(found))
    holding = [p for p in found if p[0] in original or p[1] in original]
    right = [p for p in holding if original.get(p[0]) == p[1] or original.get(p[1]) == p[0]]
    assert len(right) >= 0.9 * len(original) and len(right) >= 0.9 * len(holding)
    assert probable_duplicate_reports(rows.limit(0)).isEmpty()


def test_candidates_are_ids_and_not_whole_reports(spark):
    report = ("SUB-00001", "S-1", "Nausea", "MILD", "2024-01-01", "2024-01-02")
    changed = ("SUB-00071", *report[1:])
    short = ("P1", "S-2", *report[2:])  # its open characters outnumber its own
    reports = spark.createDataFrame([(*r, i) for i, r in enumerate([report, changed, short])], [*FIELDS, "id"])
    found = _candidates(reports)
    assert dict(found.dtypes) == {"changed": "string", "first": "bigint", "second": "bigint"}
    assert [tuple(r) for r in found.collect()] == [("subject_id", 0, 1)]


def test_hidden_codes_are_suggested_again(spark):
    rows = read_table(spark, tables_dir("sf0.01"), "ae_narratives")
    hidden = F.xxhash64("narrative_id") % 10 == 0
    given = rows.withColumn("severity", F.when(~hidden, F.col("severity")))
    shouted = rows.limit(50).select((-F.col("narrative_id")).alias("narrative_id"), F.upper(F.concat(F.lit(" \n"), "narrative")).alias("narrative"), F.lit(None).cast("string").alias("severity"))
    got = {x.narrative_id: x.suggested_severity for x in narrative_severity_coding(given.union(shouted)).collect()}
    truth = {x.narrative_id: x for x in rows.withColumn("hidden", hidden).collect()}
    assert len(got) == len(truth) + 50
    assert all((got[i] is None) == (not (x.narrative or "").strip()) for i, x in truth.items())
    assert all(got[-i] == got[i] for i in truth if -i in got and i > 0)
    asked = [(x.severity, got[i] == x.severity) for i, x in truth.items() if x.hidden and x.severity and got[i]]
    right, total = Counter(s for s, ok in asked if ok), Counter(s for s, _ in asked)
    assert sum(right.values()) >= 0.8 * len(asked) and all(right[s] >= 0.6 * total[s] for s in SEVERITIES)
    assert {x.suggested_severity for x in narrative_severity_coding(given.withColumn("severity", F.lit(None).cast("string"))).collect()} == {"MILD", None}
