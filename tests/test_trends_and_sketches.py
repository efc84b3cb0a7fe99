"""Least-squares trends against numpy, and sketch-based statistics against exact values."""

import math
from collections import defaultdict

import numpy as np
import pytest

from perilstack.plans.backfill import SnapshotState
from perilstack.plans import marts, reports
from perilstack.queries import approx


@pytest.fixture(scope="module")
def m3(spark, odd_dir):
    st = SnapshotState(spark, odd_dir)
    return marts.claims_payments_by_segment_month(st.curated, st.as_of())


def brute_fit(rows, key, y):
    series = defaultdict(list)
    for r in rows:
        series[key(r)].append((r["yearmonth"], float(y(r))))
    out = {}
    for k, pts in series.items():
        ys = [v for _, v in sorted(pts)]
        if len(ys) < 2:
            out[k] = (len(ys), None, None)
        else:
            slope, intercept = np.polyfit(np.arange(len(ys), dtype=float), np.array(ys), 1)
            out[k] = (len(ys), slope, intercept)
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("kind", ["policy_type", "state", "industry"])
def test_linear_trends_match_polyfit(m3, kind):
    if kind == "policy_type":
        trend = reports.trend_by_policy_type(m3)
        fits = reports.linear_trend_by_policy_type(trend)
        ycl = lambda r: r["t_closed_claims"] + r["t_open_claims"] + r["t_pending_claims"]
    else:
        trend = (reports.trend_by_state if kind == "state" else reports.trend_by_industry)(m3)
        fits = (reports.linear_trend_by_state if kind == "state" else reports.linear_trend_by_industry)(trend)
        ycl = lambda r: r["t_claims"]
    rows = trend.collect()
    want_c = brute_fit(rows, lambda r: r[kind], ycl)
    want_p = brute_fit(rows, lambda r: r[kind], lambda r: r["t_payments"])
    got = {r[kind]: r for r in fits.collect()}
    assert set(got) == set(want_c)
    for k, r in got.items():
        assert r["points"] == want_c[k][0]
        assert close(r["claims_slope"], want_c[k][1]) and close(r["claims_intercept"], want_c[k][2])
        assert close(r["payments_slope"], want_p[k][1]) and close(r["payments_intercept"], want_p[k][2])


def test_single_point_series_has_no_fit(spark):
    df = spark.createDataFrame([(202501, "A", 5.0), (202501, "B", 1.0), (202502, "B", 3.0)], "yearmonth int, state string, t_claims double")
    df = df.withColumn("t_payments", df["t_claims"])
    got = {r["state"]: r for r in reports.linear_trend_by_state(df).collect()}
    assert got["A"]["points"] == 1 and got["A"]["claims_slope"] is None
    assert got["B"]["claims_slope"] == pytest.approx(2.0) and got["B"]["claims_intercept"] == pytest.approx(1.0)


def test_quantiles_within_rank_tolerance(spark, odd_dir):
    cur = SnapshotState(spark, odd_dir).curated
    pols = {r["policy_id"]: r["policy_type"] for r in cur.policies.collect() if r["policy_id"] is not None}
    amounts = defaultdict(list)
    for r in cur.claims.collect():
        if r["policy_id"] in pols:
            amounts[pols[r["policy_id"]]].append(r["claim_amount"])
    got = {r["policy_type"]: r for r in approx.approx_claim_quantiles_by_type(spark, odd_dir).collect()}
    assert set(got) == set(amounts)
    for t, vals in amounts.items():
        vals.sort()
        n = len(vals)
        assert got[t]["claims"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[t][col]]
            assert any(abs(k - exact) <= 0.01 * n + 1 for k in ranks), (t, col)


def test_claimants_and_frequent_policies(spark, odd_dir):
    cur = SnapshotState(spark, odd_dir).curated
    owner = {r["policy_id"]: r["customer_id"] for r in cur.policies.collect() if r["policy_id"] is not None}
    per_month, counts = defaultdict(set), defaultdict(int)
    claims_n = defaultdict(int)
    for r in cur.claims.collect():
        if r["policy_id"] is not None:
            claims_n[r["policy_id"]] += 1
        if r["policy_id"] in owner and r["claim_date"] is not None:
            ym = r["claim_date"].year * 100 + r["claim_date"].month
            counts[ym] += 1
            if owner[r["policy_id"]] is not None:
                per_month[ym].add(owner[r["policy_id"]])
    got = {r["yearmonth"]: r for r in approx.approx_claimants_by_month(spark, odd_dir).collect()}
    assert set(got) == set(counts)
    for ym, r in got.items():
        assert r["claims"] == counts[ym]
        assert abs(r["customers"] - len(per_month[ym])) <= 0.05 * len(per_month[ym])
    total = sum(claims_n.values())
    heavy = {r["policy_id"]: r["claims"] for r in approx.approx_frequent_claim_policies(spark, odd_dir).collect()}
    assert {p for p, c in claims_n.items() if c >= 0.001 * total} <= set(heavy)
    assert all(claims_n[p] >= 0.0009 * total and abs(c - claims_n[p]) <= 0.0001 * total for p, c in heavy.items())


def test_trend_lines_lie_on_the_least_squares_fit(m3):
    series = defaultdict(list)
    for r in reports.segment_trend_lines(m3).collect():
        series[r["dimension"], r["policy_type"], r["state"], r["industry"]].append(r)
    assert {key[0] for key in series} == {"policy_type", "state", "industry", "best_worst_segment"}
    for months in series.values():
        months.sort(key=lambda r: r["yearmonth"])
        for name in ("claims", "payments"):
            ys = np.array([float(r[name]) for r in months])
            if len(ys) < 2:
                assert months[0][f"{name}_fit"] is None
                continue
            slope, intercept = np.polyfit(np.arange(len(ys), dtype=float), ys, 1)
            assert np.allclose([r[f"{name}_fit"] for r in months], slope * np.arange(len(ys)) + intercept, atol=1e-4)
