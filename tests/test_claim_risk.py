"""Claim risk: what counts as a claim, what a score may depend on, and how well it ranks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from perilstack.operators.curate import Curated
from perilstack.plans.backfill import SnapshotState
from perilstack.plans.claim_risk import claim_risk
from perilstack.schemas import BY_NAME

CUTOFF = dt.date(2025, 10, 31)
DATES = {"claims": "claim_date", "payments": "payment_date", "endorsements": "endorsement_date"}


def scores(curated):
    return {r.policy_id: (r.claimed, r.score) for r in claim_risk(curated, CUTOFF).collect()}


def test_policies_that_claim_rank_higher(spark, folder_of):
    rows = sorted((score, claimed) for claimed, score in scores(SnapshotState.of(spark, folder_of("sf0.1")).curated).values())
    yes, no = ([s for s, c in rows if c is wanted] for wanted in (True, False))
    right = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    assert right / (len(yes) * len(no)) > 0.65


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_later_facts_change_no_score(spark, folder_of, which):
    curated = SnapshotState.of(spark, folder_of(which)).curated
    tables = {n: curated[n].where(F.col(DATES[n]) <= F.lit(CUTOFF)) if n in DATES else curated[n] for n in BY_NAME}
    with_later, without = scores(curated), scores(Curated(tables))
    assert with_later and {p: s for p, (_, s) in with_later.items()} == {p: s for p, (_, s) in without.items()}
    assert not any(claimed for claimed, _ in without.values())


def made_up(spark, policies, claims):
    """Curated tables of made-up policies (id, first and last day) and claims (policy, day)."""
    rows = {"customers": [(1, "Acme", "IL", None, None)], "payments": [], "endorsements": []}
    rows["policies"] = [(i, 1, "Auto", first, last, None, None) for i, first, last in policies]
    rows["claims"] = [(k, p, day, None, "DENIED", None) for k, (p, day) in enumerate(claims)]
    return Curated({n: spark.createDataFrame(rows[n], e.curated_schema()) for n, e in BY_NAME.items()})


def test_bounds_of_terms_and_claims(spark):
    day = lambda n: CUTOFF + dt.timedelta(n)
    terms = [(1, day(0), day(1)), (2, day(1), day(9)), (3, day(-9), day(0)), (4, day(-9), day(9)), (5, None, day(9)), (None, day(0), day(9)), (6, day(-9), day(9))]
    got = scores(made_up(spark, terms, [(1, day(365)), (4, day(366)), (4, day(0)), (6, day(1)), (6, None)]))
    assert {p: claimed for p, (claimed, _) in got.items()} == {1: True, 4: False, 6: True}
    assert {score for _, score in got.values()} == {0.0}  # no earlier year to learn from


def test_policies_like_earlier_claimants_score_higher(spark, folder_of):
    year = lambda n: CUTOFF - dt.timedelta(365 * n)
    long, short = dt.timedelta(300), dt.timedelta(20)
    terms = [(10 + i, year(1), year(1) + long) for i in range(4)] + [(20 + i, year(1), year(1) + short) for i in range(4)]
    claims = [(10 + i, year(1) + dt.timedelta(30)) for i in range(4)]
    got = scores(made_up(spark, terms + [(1, CUTOFF, CUTOFF + long), (2, CUTOFF, CUTOFF + short)], claims))
    assert set(got) == {1, 2} and got[1][1] > 0 > got[2][1]
