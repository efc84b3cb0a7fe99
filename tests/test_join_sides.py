"""Tables that grow with the portfolio are joined on the executors, however small they look on disk."""

import datetime as dt

import pytest

from perilstack.operators.audit import orphans
from perilstack.operators.curate import Curated, admitted
from perilstack.operators.history import new_versions
from perilstack.plans.marts import loss_ratio_by_policy_type_month
from perilstack.plans.quality import curated_integrity
from perilstack.schemas import CLAIMS, ENTITIES, PAYMENTS

NIGHT = dt.datetime(2026, 11, 4, 1)


@pytest.fixture
def stored(spark, tmp_path):
    """Empty stored tables, which Spark would broadcast if it were left to choose."""
    for e in ENTITIES:
        spark.createDataFrame([], e.history_schema()).write.parquet(f"{tmp_path}/{e.name}")
    return Curated({e.name: spark.read.parquet(f"{tmp_path}/{e.name}") for e in ENTITIES})


@pytest.mark.parametrize("build", [
    lambda t: new_versions(t.payments, t.payments.select(*PAYMENTS.columns), PAYMENTS, NIGHT),
    lambda t: orphans(t.claims, CLAIMS, t.policies.select("policy_id")),
    lambda t: admitted(t.claims, CLAIMS, t.policies.select("policy_id")),
    curated_integrity,
])
def test_growing_tables_are_not_broadcast(stored, build):
    plan = build(stored)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_marts_join_policies_on_the_executors(stored):
    plan = loss_ratio_by_policy_type_month(stored, NIGHT.date())._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [policy_id" in plan
