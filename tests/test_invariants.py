"""Laws that hold on any landed batch and zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from zonekit.plans import landed as L
from zonekit.plans import reports as Q
from zonekit.plans.adverse_events import FIELDS, validate_records
from zonekit.sources.tables import read_table


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_split_is_a_partition_of_the_batch(spark, request, folder):
    landed = read_table(spark, request.getfixturevalue(folder), "ae_landed")
    valid, invalid = L.valid_records(landed), L.invalid_records(landed)
    total = landed.count()
    assert valid.count() + invalid.count() == total
    keys = ["upload_id", "line_no"]
    assert valid.join(invalid, keys, "inner").count() == 0
    # raw values come through unchanged
    back = valid.unionByName(invalid.drop("validation_error")).select(*keys, *FIELDS)
    assert back.exceptAll(landed.select(*keys, *FIELDS)).count() == 0
    # re-validating the valid branch finds nothing
    assert validate_records(valid).where(F.col("validation_error").isNotNull()).count() == 0
    counts = L.run_counts(landed).first()
    assert counts["total_records"] == total == counts["valid_records"] + counts["invalid_records"]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    p = read_table(spark, small_dir, "ae_processed")
    q = read_table(spark, small_dir, "ae_quarantine")
    for parts in (1, 7):
        p2, q2 = p.repartition(parts), q.repartition(parts)
        assert_same_rows(rows_of(Q.recent_records(p2)), rows_of(Q.recent_records(p)))
        assert rows_of(Q.recent_records(p2)) == rows_of(Q.recent_records(p))
        assert rows_of(Q.quarantine_audit(q2)) == rows_of(Q.quarantine_audit(q))
        assert_same_rows(rows_of(Q.top_adverse_events(p2)), rows_of(Q.top_adverse_events(p)))
        assert_same_rows(rows_of(Q.quality_ratio(p2, q2)), rows_of(Q.quality_ratio(p, q)))


def test_top_n_is_repeatable_under_ties(spark):
    # 150 made-up rows sharing one ingestion timestamp
    rows = [(f"SUB-{i:05d}", "Cough", "MILD", "2025-01-01", "2025-01-02", None, "2025-01-03 00:00:00")
            for i in range(149, -1, -1)]
    schema = ("subject_id string, adverse_event string, severity string, onset_date string, report_date string, "
              "patient_name string, ts string")
    df = spark.createDataFrame(rows, schema).withColumn("ingestion_timestamp", F.to_timestamp("ts")).drop("ts")
    df = df.withColumn("study_id", F.lit("S"))
    first = [r["subject_id"] for r in Q.recent_records(df.repartition(5)).collect()]
    again = [r["subject_id"] for r in Q.recent_records(df.repartition(3)).collect()]
    assert first == again == [f"SUB-{i:05d}" for i in range(100)]
