"""Nights applied one by one, from changes alone, leave the same state as the plain model."""

import datetime as dt
import random
import tempfile
from collections import Counter

import pytest

from perilstack.functions.calendar import batch_name
from perilstack.plans.backfill import SnapshotState
from perilstack.plans.file_nights import catch_up, file_nights, trial_job
from perilstack.plans.nightly import NightlyJob
from perilstack.plans.store import Store
from perilstack.schemas import ENTITIES

from replay_model import audit, replay


def made_up_nights(seed):
    """Small random portfolios, made up for the test: few ids, so rows repeat, change and wait for parents."""
    draw = random.Random(seed)
    values = {
        "bigint": [None, 1, 2, 3, 4], "string": [None, "A", "B"], "date": [None, dt.date(2030, 1, 5), dt.date(2029, 12, 1)],
        "decimal(8,2)": [None, -5, 0, 7, 10], "decimal(12,2)": [None, -5, 0, 7, 10],
    }
    nights = [dt.datetime(2030, 1, day, 1) for day in (1, 2, 3)]
    row = lambda e: tuple(draw.choice(values[t.simpleString()]) for _, t in e.fields)
    return {e.name: [dict(zip(e.columns, row(e)), snapshot_at=n) for n in nights for _ in range(12)] for e in ENTITIES}, nights


def check(job, snapshots):
    history, curated = replay(snapshots)
    for e in ENTITIES:
        columns = [*e.columns, "loaded_at"]
        bag = lambda rows: Counter(tuple(r[c] for c in columns) for r in rows)
        assert bag(job.history(e).collect()) == bag(history[e.name]), e.name
        assert bag(job.curated_table(e).collect()) == bag(curated[e.name]), e.name
    log = [tuple(r) for r in job.audit_log().collect()]
    assert set(log) == audit(history, curated) and len(log) == len(set(log))


@pytest.mark.parametrize("seed", [1, 2])
def test_random_nights(spark, seed):
    snapshots, nights = made_up_nights(seed)
    job = NightlyJob(spark, Store(spark, tempfile.mkdtemp(prefix="changes-")))
    for night in nights:
        raw = {}
        for e in ENTITIES:
            rows = [tuple(r[c] for c in e.columns) for r in snapshots[e.name] if r["snapshot_at"] == night]
            as_text = ", ".join(f"{c} {'bigint' if t.simpleString().startswith('decimal') else t.simpleString()}" for c, t in e.fields)
            raw[e.name] = spark.createDataFrame(rows, as_text)
        job.run(raw, night.date(), night, night.date())
    check(job, snapshots)


def test_a_night_reads_only_new_history(spark, small_dir):
    job, landing = trial_job(spark, small_dir, "changes"), file_nights(spark, small_dir, "landing_files")
    catch_up(job, landing)
    for e in ENTITIES:
        added, last = job._added_since("curated", e, landing[0].batch)
        assert last == SnapshotState.of(spark, small_dir).batch
        assert added.inputFiles() and all(f"/{e.history_table}/{landing[0].batch}~" in path for path in added.inputFiles())


def test_nights_run_again_after_an_earlier_one_was_taken_back(spark, small_dir):
    waiting = [*file_nights(spark, small_dir, "landing_files"), *file_nights(spark, small_dir, "delivered_files")]
    job = trial_job(spark, small_dir, "rerun")
    catch_up(job, waiting)
    job.back_out(dt.date(2026, 11, 3))
    state = lambda: {t.name: Counter(map(tuple, job.curated_table(t).collect())) for t in ENTITIES} | {"log": Counter(map(tuple, job.audit_log().collect()))}
    want = state()
    waiting[0].version = "the same files again"
    catch_up(job, waiting)
    assert state() == want and batch_name(dt.date(2026, 11, 3)) not in job.nights()
