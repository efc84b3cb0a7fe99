"""One hand-made night with each known kind of bad data, through curation and the marts.

Every customer, policy and amount here is made up for the test; expected values were
worked out by hand.
"""

import datetime as dt
import json
import tempfile
from decimal import Decimal as D

import pytest

from perilstack.plans import marts, reports
from perilstack.plans.backfill import SnapshotState

NIGHT = dt.datetime(2025, 7, 1, 1, 0)
AS_OF = dt.date(2025, 6, 30)


def d(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def state(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    cust = [(1, "Acme, Inc", "IL", "Retail"), (2, "Birch LLC", "TX", "Energy"), (3, "Cedar Co", None, "Retail")]
    pol = [
        (10, 1, "Auto", d("2025-01-01"), d("2025-12-31"), D("1200.00")),
        (11, 2, "Property", d("2025-04-01"), d("2026-03-31"), D("2400.00")),
        (12, 3, "Auto", d("2025-06-01"), d("2025-02-01"), D("600.00")),
        (13, 9, "Auto", d("2025-01-01"), d("2025-12-31"), D("500.00")),
        (14, 2, "Marine", d("2025-01-01"), d("2025-12-31"), D("900.00")),
    ]
    clm = [
        (100, 10, d("2025-02-10"), D("300.00"), " closed "),
        (101, 10, d("2025-05-05"), D("200.00"), "Open"),
        (102, 11, d("2025-02-20"), D("900.00"), "Pending"),
        (103, 11, d("2025-05-31"), D("50.00"), "Denied"),
        (104, 999999, d("2025-03-01"), D("75.00"), "Open"),
        (105, 10, d("2025-03-03"), D("0.00"), "Open"),
        (106, 12, d("2024-12-15"), D("100.00"), "Closed"),
    ]
    pay = [
        (200, 10, d("2025-01-15"), D("600.00")),
        (201, 10, d("2025-04-15"), D("600.00")),
        (202, 11, d("2025-04-30"), D("700.00")),
        (203, 11, d("2025-05-01"), D("-500.00")),
        (204, 13, d("2025-02-01"), D("100.00")),
    ]
    docs = [
        {"endorsement_id": 300, "policy_id": 10, "endorsement_type": "Coverage Increase", "endorsement_date": "2025-02-01", "endorsement_amount": 100.00},
        {"endorsement_id": 301, "policy_id": 11, "endorsement_type": "Cancellation", "endorsement_date": "2025-06-30", "endorsement_amount": -100.00},
        {"endorsement_id": 302, "policy_id": 999999, "endorsement_type": "Coverage Decrease", "endorsement_date": "2025-03-01", "endorsement_amount": -20.00},
        {"endorsement_id": 303, "policy_id": 13, "endorsement_type": "Coverage Increase", "endorsement_date": "2025-03-01", "endorsement_amount": 40.00},
    ]
    write = lambda rows, schema, name: spark.createDataFrame([(*r, NIGHT) for r in rows], schema + ", snapshot_at timestamp_ntz").write.parquet(f"{folder}/{name}.parquet")
    write(cust, "customer_id bigint, customer_name string, state string, industry string", "customer_snapshots")
    write(pol, "policy_id bigint, customer_id bigint, policy_type string, effective_date date, expiration_date date, premium decimal(8,2)", "policy_snapshots")
    write(clm, "claim_id bigint, policy_id bigint, claim_date date, claim_amount decimal(12,2), claim_status string", "claim_snapshots")
    write(pay, "payment_id bigint, policy_id bigint, payment_date date, payment_amount decimal(8,2)", "payment_snapshots")
    write([(json.dumps(x),) for x in docs], "doc string", "endorsement_docs")
    return SnapshotState(spark, folder)


def test_curated_and_audit(state):
    counts = {n: state.curated[n].count() for n in ["customers", "policies", "claims", "payments", "endorsements"]}
    assert counts == {"customers": 3, "policies": 4, "claims": 5, "payments": 3, "endorsements": 2}
    log = {(r["table_name"], r["table_id"], r["reason"]) for r in state.audit.collect()}
    assert log == {
        ("trn_policies", 12, "expiration_date before effective_date"),
        ("trn_payments", 203, "negative or zero value"),
        ("trn_policies", 13, "missing parent in trn_customers 9"),
        ("trn_claims", 104, "missing parent in trn_policies 999999"),
        ("trn_payments", 204, "missing parent in trn_policies 13"),
        ("trn_endorsements", 302, None),
    }


def test_loss_ratio_by_type(state):
    m1 = {r["policy_type"]: r for r in marts.loss_ratio_by_policy_type(state.curated).collect()}
    assert m1["Auto"]["type_payments_endorsements"] == D("1300.00") and m1["Auto"]["type_claims"] == D("600.00")
    assert m1["Auto"]["loss_ratio"] == D("0.46153846")
    assert m1["Property"]["net_income"] == D("-350.00") and m1["Property"]["loss_ratio"] == D("1.50000000")
    assert m1["Marine"]["loss_ratio"] is None


def test_dense_marts_and_quarters(state):
    cur = state.curated
    assert marts.loss_ratio_by_policy_type_month(cur, AS_OF).count() == 18
    assert marts.claims_payments_by_segment_month(cur, AS_OF).count() == 24
    assert marts.customer_risk(cur).count() == 4
    m5 = {(r["policy_id"], r["yearquarter"]): r for r in marts.quarterly_policy_data(cur, AS_OF).collect()}
    assert set(m5) == {(10, "2025Q1"), (10, "2025Q2"), (11, "2025Q2"), (14, "2025Q1"), (14, "2025Q2")}
    assert m5[(10, "2025Q1")]["payments_endorsements"] == D("700.00") and m5[(10, "2025Q1")]["loss_ratio"] == D("0.42857143")
    assert m5[(10, "2025Q2")]["loss_ratio"] == D("0.33333333")
    assert m5[(11, "2025Q2")]["net_income"] == D("550.00") and m5[(11, "2025Q2")]["loss_ratio"] == D("0E-8")
    assert m5[(14, "2025Q1")]["loss_ratio"] is None


def test_top_risk_customers(state):
    top = reports.top_risk_customers(marts.customer_risk(state.curated)).collect()
    assert [(r["customer_id"], r["loss_ratio"]) for r in top] == [(2, D("1.50000000"))]


def test_break_even_and_distinct_segments(state):
    from perilstack.plans.reports import best_worst_segment_trend, flag_break_even

    m1 = flag_break_even(marts.loss_ratio_by_policy_type(state.curated))
    flags = {r["policy_type"]: r["above_break_even"] for r in m1.collect()}
    assert flags == {"Auto": False, "Property": True, "Marine": None}
    m3 = marts.claims_payments_by_segment_month(state.curated, AS_OF)
    doubled = {(r["yearmonth"], r["policy_type"], r["state"]): r["t_payments"] for r in best_worst_segment_trend(m3).collect()}
    once = {(r["yearmonth"], r["policy_type"], r["state"]): r["t_payments"] for r in best_worst_segment_trend(m3, distinct_segments=True).collect()}
    # fewer than 10 pairs, so every listed pair sits on both sides
    assert set(doubled) == set(once) and all(doubled[k] == 2 * once[k] for k in once)


def test_integrity_check_fails_on_duplicates(spark, state):
    from perilstack.operators.curate import Curated
    from perilstack.plans.quality import assert_integrity, curated_integrity

    tables = {n: state.curated[n] for n in ["customers", "policies", "claims", "payments", "endorsements"]}
    assert_integrity(curated_integrity(Curated(tables)))
    tables["payments"] = tables["payments"].unionByName(tables["payments"].limit(1))
    with pytest.raises(ValueError):
        assert_integrity(curated_integrity(Curated(tables)))
