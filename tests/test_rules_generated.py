"""Validation agrees with a plain-Python statement of the rules on generated rows."""

from __future__ import annotations

import datetime as dt
import random
import re

from zonekit.plans.adverse_events import FIELDS, SEVERITIES, validate_records

SUBJECT = re.compile(r"SUB-\d{5}\n?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def python_rules(row: dict) -> str | None:
    """The rules, written directly in Python for comparison."""
    errors = [f"Missing required field: {f}" for f in FIELDS if row[f] is None or row[f].strip() == ""]

    def real_date(v):
        if not v or not DATE.fullmatch(v):
            return None
        try:
            return dt.date(int(v[:4]), int(v[5:7]), int(v[8:10]))
        except ValueError:
            return None

    s, sev, on, rep = row["subject_id"], row["severity"], row["onset_date"], row["report_date"]
    if s and not SUBJECT.fullmatch(s):
        errors.append(f"Invalid subject_id format: '{s}'")
    if sev and sev not in SEVERITIES:
        errors.append(f"Invalid severity value: '{sev}'")
    if on and real_date(on) is None:
        errors.append(f"Invalid onset_date format: '{on}'")
    if rep and real_date(rep) is None:
        errors.append(f"Invalid report_date format: '{rep}'")
    if real_date(on) and real_date(rep) and real_date(rep) < real_date(on):
        errors.append(f"report_date '{rep}' is before onset_date '{on}'")
    return ", ".join(errors) or None


def _values(rng: random.Random) -> dict:
    # made-up field values mixing valid ones with blanks, other-script digits and odd dates
    spaces = ["", " ", "\t", "\n", " ", "　", " ", "​"]
    digits = "0123456789" + "٠١٢٣٤٥٦٧٨٩" + "０１２３"

    def maybe_space(v):
        return rng.choice(spaces) + v + rng.choice(spaces) if rng.random() < 0.2 else v

    def date():
        y, m, d = rng.randrange(0, 3000), rng.randrange(0, 14), rng.randrange(0, 33)
        v = f"{y:04d}-{m:02d}-{d:02d}" if rng.random() < 0.8 else f"{y}/{m}/{d}"
        return maybe_space(v)

    subject = "SUB-" + "".join(rng.choice(digits) for _ in range(rng.choice([4, 5, 5, 5, 6])))
    if rng.random() < 0.2:
        subject += "\n"
    choices = {
        "subject_id": [maybe_space(subject), "sub-12345", "NULL"],
        "study_id": ["KVB-0417", " kvb-0417", "A,B"],
        "adverse_event": ["Cough", "Nausea, severe", 'said "ouch"'],
        "severity": [*SEVERITIES, "mild", "MILD ", "MILD, SEVERE"],
        "onset_date": [date()],
        "report_date": [date()],
    }
    row = {}
    for f in FIELDS:
        r = rng.random()
        row[f] = None if r < 0.05 else rng.choice(spaces) if r < 0.12 else rng.choice(choices[f])
    return row


def test_generated_rows_match_python_rules(spark):
    rng = random.Random(2024)
    rows = [_values(rng) for _ in range(600)]
    df = spark.createDataFrame(
        [(i, *[r[f] for f in FIELDS]) for i, r in enumerate(rows)],
        "i int, " + ", ".join(f"{f} string" for f in FIELDS),
    )
    got = {r["i"]: r["validation_error"] for r in validate_records(df).collect()}
    mismatches = [(rows[i], got[i], python_rules(rows[i])) for i in range(len(rows)) if got[i] != python_rules(rows[i])]
    assert not mismatches, mismatches[:3]
