"""Work that must not grow faster than the portfolio: how often rows are dealt anew, and how much is summed at once."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from perilstack.functions.money import cents, from_cents
from perilstack.operators.curate import Curated
from perilstack.operators.history import backfill_history
from perilstack.plans.claim_risk import claim_risk
from perilstack.plans.file_nights import file_nights
from perilstack.plans.marts import profit_cube, segment_facts
from perilstack.plans.nightly import NightlyJob, RunInterrupted
from perilstack.plans.store import Store
from perilstack.schemas import CUSTOMERS, ENTITIES, PAYMENTS
from perilstack.sources.landing import parse_lines

NIGHT = dt.datetime(2026, 11, 4, 1)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def stored(spark, tmp_path):
    for e in ENTITIES:
        spark.createDataFrame([], e.history_schema()).write.parquet(f"{tmp_path}/{e.name}")
    return Curated({e.name: spark.read.parquet(f"{tmp_path}/{e.name}") for e in ENTITIES})


def test_payments_with_an_id_are_dealt_once_for_history(stored):
    snapshots = stored.payments.withColumnRenamed("loaded_at", "snapshot_at").where("payment_id is not null")
    plan = plan_of(backfill_history(snapshots, PAYMENTS))
    assert plan.count("REPARTITION_BY_COL") == 1 and plan.count("Exchange hashpartitioning") <= 3  # two are for rows without an id


def test_cube_makes_no_row_per_policy_and_mix(stored):
    # distinct counts would carry every policy through all 16 mixes
    above = plan_of(profit_cube(stored, NIGHT.date())).split("Expand")[0]
    assert "policy_id" not in above


def test_weights_of_traits_go_to_the_policies(stored):
    assert "BroadcastHashJoin [trait" in plan_of(claim_risk(stored, NIGHT.date()))


def test_stored_sums_replace_the_facts(spark, stored):
    sums = spark.range(1)
    assert segment_facts(Curated(stored.tables, sums)) is sums


def test_cents_are_exact(spark):
    amounts = spark.sql("select explode(array(-0.01, 0.29, 999999.99, 1234567890.12)) a").select(F.col("a").cast("decimal(12,2)").alias("a"))
    assert amounts.where(from_cents(cents("a")) != F.col("a")).count() == 0
    assert amounts.where("false").select(from_cents(F.sum(cents("a"))).alias("s")).first()["s"] == 0


def test_lines_of_other_entities_are_skipped_in_storage(spark, tmp_path):
    row = "'customers_20990101_000.csv' file_name, 2L line_no, '1,Acme,IL,Retail' line"
    spark.sql(f"select {row}").write.parquet(f"{tmp_path}/lines")
    loaded = parse_lines(spark.read.parquet(f"{tmp_path}/lines"), CUSTOMERS)
    assert "StringContains(file_name,customers)" in plan_of(loaded) and loaded.count() == 1


def test_interrupted_night_loads_its_files_side_by_side(spark, tmp_path, monkeypatch):
    all_begun = threading.Barrier(len(ENTITIES), timeout=10)
    monkeypatch.setattr(NightlyJob, "load", lambda *_: all_begun.wait())
    monkeypatch.setattr(NightlyJob, "_collect", lambda *_: None)
    job, raw = NightlyJob(spark, Store(spark, str(tmp_path))), {e.name: None for e in ENTITIES}
    with pytest.raises(RunInterrupted):
        job.run(raw, NIGHT.date(), NIGHT, NIGHT.date(), stop_after="collect:customers")


def test_json_lines_of_one_block_are_typed_by_many_tasks(spark, tmp_path):
    # a made-up endorsement
    row = """'endorsements_20990101_000.json' file_name, 2L line_no, '{"endorsement_id": 1, "policy_id": 2}' line"""
    spark.sql(f"select {row}").write.parquet(f"{tmp_path}/landing_files.parquet")
    (night,) = file_nights(spark, str(tmp_path), "landing_files")
    typed = night.parsed["endorsements"]
    assert "hashpartitioning(file_name" in plan_of(typed) and typed.first()["endorsement_id"] == 1
