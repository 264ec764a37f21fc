"""Overdue uploads against plain Python, and alerts across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from tests.conftest import tables_dir
from zonekit.session import new_work_dir
from zonekit.sources.tables import SCHEMAS, read_table
from zonekit.streaming import alerts as L
from zonekit.streaming.arrivals import RAW_BUCKET, RAW_PREFIX

T0 = dt.datetime(2025, 1, 1)


def overdue_by_hand(rows):
    events = {r["event_id"]: r for r in rows}.values()
    jobs = [r for r in events if (r["source"], r["detail_type"], r["job_name"]) == ("jobs", "Job State Change", L.LOAD_JOB) and r["job_run_id"]]
    out = set()
    for u in events:
        if (u["source"], u["detail_type"], u["bucket"]) != ("storage", "Object Created", RAW_BUCKET) or not (u["object_key"] or "").startswith(RAW_PREFIX):
            continue
        due = u["received_at"] + dt.timedelta(hours=1)
        runs = {
            r["job_run_id"] for r in jobs
            if r["state"] == "RUNNING" and r["object_key"] == u["object_key"] and r["event_time"] >= u["event_time"] and r["received_at"] <= due
        }
        loaded = any(r["state"] == "SUCCEEDED" and r["job_run_id"] in runs and r["received_at"] <= due for r in jobs)
        if not loaded and max(r["received_at"] for r in events) > due:
            out.add((u["event_id"], u["object_key"], due, bool(runs)))
    return out


def made_up_events(seed: int) -> list[dict]:
    """Uploads and runs of a few keys; some come late, twice, or never end."""
    r, rows = random.Random(seed), []
    for i in range(150):
        minutes = r.randrange(1500)
        late = r.choice([0, 0, 1, 70])
        row = dict.fromkeys(SCHEMAS["pipeline_events"].names)
        row.update(event_id=i, event_time=T0 + dt.timedelta(minutes=minutes), received_at=T0 + dt.timedelta(minutes=minutes + late))
        key = RAW_PREFIX + r.choice("abcd")
        if r.random() < 0.3:
            row.update(source="storage", detail_type="Object Created", bucket=r.choice([RAW_BUCKET, RAW_BUCKET, "other"]), object_key=key)
        else:
            state = r.choice(["RUNNING", "SUCCEEDED", "FAILED"])
            row.update(source="jobs", detail_type="Job State Change", job_name=L.LOAD_JOB, job_run_id=r.choice([None, *"12345678"]), state=state)
            row.update(object_key=key if state == "RUNNING" else None)
        rows += [row] * r.choice([1, 1, 1, 2])
    return sorted(rows, key=lambda x: x["received_at"])


def frame(spark, rows):
    schema = SCHEMAS["pipeline_events"]
    return spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema)


@pytest.mark.parametrize("seed", range(3))
def test_overdue_uploads_equal_plain_python(spark, seed):
    rows = made_up_events(seed)
    expected = overdue_by_hand(rows)
    assert expected and {tuple(r) for r in L.overdue_uploads(frame(spark, rows)).collect()} == expected


def test_stored_events_equal_plain_python(spark):
    events = read_table(spark, tables_dir("sf0.01"), "pipeline_events")
    assert {tuple(r) for r in L.overdue_uploads(events).collect()} == overdue_by_hand([r.asDict() for r in events.collect()])


def test_each_upload_is_alerted_once_across_stops(spark, monkeypatch):
    work, rows = new_work_dir(spark, "alerts"), made_up_events(7)
    step = len(rows) // 4

    def arrive(part):
        frame(spark, part).coalesce(1).write.mode("append").parquet(f"{work}/events")

    def watch():
        events = spark.readStream.schema(SCHEMAS["pipeline_events"]).option("maxFilesPerTrigger", 1).parquet(f"{work}/events")
        L.watch_uploads(spark, events, f"{work}/checkpoint", f"{work}/alerts").awaitTermination()

    for i in range(0, len(rows), step):
        arrive(rows[i : i + step])
        if i == step:  # stop between the event log and the alerts, then start again
            with monkeypatch.context() as m:
                m.setattr(L, "overdue_uploads", lambda *_: 1 / 0)
                with pytest.raises(Exception, match="division by zero"):
                    watch()
        watch()
        got = Counter(tuple(r) for r in L.overdue_alerts(spark, f"{work}/alerts").collect())
        assert got == Counter(overdue_by_hand(rows[: i + step]))
