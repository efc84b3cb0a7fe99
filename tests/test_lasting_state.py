"""The lasting state of nightly loads: catching up, taking nights back, and what is read from it."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from perilstack.plans import reports
from perilstack.plans.file_nights import catch_up, file_nights, trial_job
from perilstack.plans.marts import BUILDERS, policy_premium_coverage
from perilstack.plans.store import Store
from perilstack.operators.curate import Curated
from perilstack.schemas import ENTITIES


def bag(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(r) for r in df.select(cols).collect())


def tables(job):
    """Every table that readers see, raw rows apart."""
    found = {e.history_table: job.history(e) for e in ENTITIES} | {e.curated_table: job.curated_table(e) for e in ENTITIES}
    return found | {"cleaned_data": job.audit_log()} | {name: job.mart(name) for name in BUILDERS}


def files_under(path):
    return {os.path.join(where, name) for where, _, names in os.walk(path) for name in names}


def test_nights_run_again_when_their_files_change(spark, small_dir):
    job = trial_job(spark, small_dir, "changed-files")
    waiting = [*file_nights(spark, small_dir, "landing_files"), *file_nights(spark, small_dir, "delivered_files")]
    catch_up(job, waiting)
    full = {name: bag(df) for name, df in tables(job).items()}
    half = [*file_nights(spark, small_dir, "landing_files")]
    half[0].parsed = {name: rows.where("line_no % 2 = 0") for name, rows in half[0].parsed.items()}
    half[0].version = "corrected"
    catch_up(job, [*half, waiting[1]])
    changed = {name: bag(df) for name, df in tables(job).items()}
    assert changed["col_payments"] != full["col_payments"]
    fresh = trial_job(spark, small_dir, "fresh")
    catch_up(fresh, [*half, waiting[1]])
    assert changed == {name: bag(df) for name, df in tables(fresh).items()}


@pytest.mark.parametrize("which, bad", [("odd", 1), ("small", 2)])
def test_a_night_taken_back_leaves_no_trace(spark, small_dir, odd_dir, which, bad):
    folder = small_dir if which == "small" else odd_dir
    job = trial_job(spark, folder, "undo")
    night = dt.datetime.strptime(job.nights()[bad], "%Y%m%d").date()
    job.back_out(night)
    without = tempfile.mkdtemp(prefix="other-nights-")
    for e in ENTITIES:
        rows = spark.read.parquet(f"{folder}/{e.snapshot_table}.parquet")
        rows.where(F.to_date("snapshot_at") != F.lit(night)).write.parquet(f"{without}/{e.snapshot_table}.parquet")
    want = tables(trial_job(spark, without, "others"))
    for name, df in tables(job).items():
        assert bag(df) == bag(want[name]), name
    with pytest.raises(ValueError):
        job.back_out(night)


def test_a_file_night_can_be_taken_back(spark, small_dir):
    waiting = [*file_nights(spark, small_dir, "landing_files"), *file_nights(spark, small_dir, "delivered_files")]
    job, other = trial_job(spark, small_dir, "undo-files"), trial_job(spark, small_dir, "one-file-night")
    catch_up(job, waiting)
    job.back_out(waiting[0].night)
    catch_up(other, waiting[1:])
    want = tables(other)
    for name, df in tables(job).items():
        assert bag(df) == bag(want[name]), name
    catch_up(job, waiting)  # the bad files stay out
    assert waiting[0].batch not in job.nights()
    waiting[0].version = "delivered again"
    catch_up(job, waiting)
    full = trial_job(spark, small_dir, "both-file-nights")
    catch_up(full, waiting)
    want = tables(full)
    for name, df in tables(job).items():
        assert bag(df) == bag(want[name]), name


def test_a_new_generation_replaces_all_tables_at_once(spark):
    root = tempfile.mkdtemp(prefix="generations-")
    rows = lambda *ids: spark.createDataFrame([(i,) for i in ids], "k bigint")
    read = lambda store: sorted(r["k"] for r in store.read_all("history", "t", rows(0).schema).collect())
    other = Store(spark, tempfile.mkdtemp(prefix="base-"))
    other.write("history", "t", "20990101", rows(1))
    filled = Store(spark, root, base=other)
    filled.write("history", "t", "20990102", rows(2))
    new = filled.next_generation()
    assert read(new) == [] and read(Store(spark, root, base=other)) == [1, 2]
    new.write("history", "t", "20990103", rows(3))
    assert read(Store(spark, root, base=other)) == [1, 2]
    new.publish()
    assert read(Store(spark, root, base=other)) == [3] and read(filled) == [1, 2] and read(other) == [1]


def test_restated_months_on_hand_worked_rows(spark):
    columns = """yearmonth int, policy_type string, type_total_payments decimal(18,2), type_total_endorsements decimal(18,2),
        closed_claims decimal(18,2), open_claims decimal(18,2), pending_claims decimal(18,2), type_claims decimal(18,2), loss_ratio decimal(20,8)"""
    row = lambda month, kind, pay, closed, opened, ratio: (month, kind, *map(D, (pay, 0, closed, opened, 0, closed + opened)), ratio and D(ratio))
    before = [row(202501, "Auto", 10, 5, 0, "0.5"), row(202501, None, 0, 0, 0, None), row(202502, "Auto", 10, 4, 1, "0.5"), row(202503, "Auto", 0, 0, 0, None)]
    after = [row(202501, "Auto", 10, 5, 0, "0.5"), row(202501, None, 7, 0, 0, "0"), row(202502, "Auto", 10, 5, 0, "0.5"), row(202504, "Auto", 0, 0, 0, None), row(202504, "Fire", 3, 0, 0, "0")]
    found = reports.restated_months(spark.createDataFrame(before, columns), spark.createDataFrame(after, columns)).collect()
    assert {(r["yearmonth"], r["policy_type"]): (r["payments_before"], r["payments_after"], r["claims_before"], r["loss_ratio_before"]) for r in found} == {
        (202501, None): (0, 7, 0, None), (202502, "Auto"): (10, 10, 5, D("0.5")), (202504, "Fire"): (0, 3, 0, None),
    }


def D(x):
    from decimal import Decimal

    return Decimal(x)


def test_premium_is_earned_by_days_in_force(spark):
    day = dt.date.fromisoformat
    policies = [
        (1, 1, "Auto", day("2024-01-01"), day("2024-12-31"), D("365.00")),  # a leap year
        (2, 1, "Auto", day("2024-02-20"), day("2024-02-10"), D("365.00")),  # ends before it starts
        (3, 1, "Auto", day("2024-03-31"), day("2024-04-01"), None),
        (4, 1, "Auto", day("2024-06-30"), day("2024-06-30"), D("100.00")),
    ]
    tables = {
        "customers": spark.createDataFrame([(1, "A", "IL", "Retail", None)], ENTITIES[0].curated_schema()),
        "policies": spark.createDataFrame([(*p, None) for p in policies], ENTITIES[1].curated_schema()),
        "claims": spark.createDataFrame([], ENTITIES[2].curated_schema()),
        "payments": spark.createDataFrame([(1, 1, day("2024-01-05"), D("45.50"), None)], ENTITIES[3].curated_schema()),
        "endorsements": spark.createDataFrame([], ENTITIES[4].curated_schema()),
    }
    found = {(r["policy_id"], r["yearquarter"]): tuple(r)[3:] for r in policy_premium_coverage(Curated(tables), "2024-05-01").collect()}
    assert found == {
        (1, "2024Q1"): (91, D("91.00"), D("45.50"), D("0.5")), (1, "2024Q2"): (91, D("91.00"), D("0.00"), D("0")),
        (2, "2024Q1"): (0, D("0.00"), D("0.00"), None),
        (3, "2024Q1"): (1, None, D("0.00"), None), (3, "2024Q2"): (1, None, D("0.00"), None),
        (4, "2024Q2"): (1, D("0.27"), D("0.00"), D("0")),
    }
