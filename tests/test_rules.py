"""Exact failure texts of the adverse-event rules on hand-written rows."""

from __future__ import annotations

import pytest

from zonekit.plans.adverse_events import FIELDS, validate_records

# A valid made-up report; each case changes some fields of it.
BASE = {
    "subject_id": "SUB-70001",
    "study_id": "TRIAL-X",
    "adverse_event": "Cough",
    "severity": "MILD",
    "onset_date": "2025-03-10",
    "report_date": "2025-03-12",
}

CASES = [
    ({}, None),
    ({"report_date": "2025-03-10"}, None),
    ({"onset_date": "2024-02-29"}, None),
    ({"report_date": "9999-12-31"}, None),
    ({"subject_id": "SUB-٧٠٠٠١"}, None),
    ({"subject_id": "SUB-70001\n"}, None),
    ({"subject_id": None}, "Missing required field: subject_id"),
    ({"subject_id": ""}, "Missing required field: subject_id"),
    ({"subject_id": " "}, "Missing required field: subject_id, Invalid subject_id format: ' '"),
    ({"subject_id": "SUB-700011"}, "Invalid subject_id format: 'SUB-700011'"),
    ({"subject_id": "sub-70001"}, "Invalid subject_id format: 'sub-70001'"),
    ({"subject_id": "SUB-70001\r"}, "Invalid subject_id format: 'SUB-70001\r'"),
    ({"subject_id": "SUB-70001\n\n"}, "Invalid subject_id format: 'SUB-70001\n\n'"),
    ({"subject_id": "NULL"}, "Invalid subject_id format: 'NULL'"),
    ({"study_id": "\t"}, "Missing required field: study_id"),
    ({"adverse_event": " "}, "Missing required field: adverse_event"),
    ({"adverse_event": "　 "}, "Missing required field: adverse_event"),
    ({"adverse_event": "​"}, None),
    ({"severity": "MILD "}, "Invalid severity value: 'MILD '"),
    ({"severity": "MILD, SEVERE"}, "Invalid severity value: 'MILD, SEVERE'"),
    ({"severity": "mild"}, "Invalid severity value: 'mild'"),
    ({"severity": " "}, "Missing required field: severity, Invalid severity value: ' '"),
    ({"onset_date": "2023-02-29"}, "Invalid onset_date format: '2023-02-29'"),
    ({"onset_date": "0000-01-01"}, "Invalid onset_date format: '0000-01-01'"),
    ({"onset_date": "2025-3-10"}, "Invalid onset_date format: '2025-3-10'"),
    ({"onset_date": "2025-13-01"}, "Invalid onset_date format: '2025-13-01'"),
    ({"onset_date": "2025/03/10"}, "Invalid onset_date format: '2025/03/10'"),
    ({"onset_date": "2025-03-10 "}, "Invalid onset_date format: '2025-03-10 '"),
    ({"report_date": "2025-03-12T00"}, "Invalid report_date format: '2025-03-12T00'"),
    ({"report_date": "2025-03-09"}, "report_date '2025-03-09' is before onset_date '2025-03-10'"),
    (
        {"subject_id": "X", "report_date": None},
        "Missing required field: report_date, Invalid subject_id format: 'X'",
    ),
    ({"report_date": "２０２５-03-12"}, "Invalid report_date format: '２０２５-03-12'"),
    (
        {"onset_date": "2025-02-30", "report_date": "2025-01-01"},
        "Invalid onset_date format: '2025-02-30'",
    ),
    (
        dict.fromkeys(FIELDS, ""),
        ", ".join(f"Missing required field: {f}" for f in FIELDS),
    ),
    (
        {"subject_id": "S, 'x'", "severity": "BAD, ONE"},
        "Invalid subject_id format: 'S, 'x'', Invalid severity value: 'BAD, ONE'",
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_messages(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = [(i, *[{**BASE, **change}[f] for f in FIELDS]) for i, (change, _) in enumerate(CASES)]
        df = spark.createDataFrame(rows, "case int, " + ", ".join(f"{f} string" for f in FIELDS))
        got = {r["case"]: r["validation_error"] for r in validate_records(df).collect()}
        for i, (_, expected) in enumerate(CASES):
            assert got[i] == expected, (CASES[i][0], got[i])
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
