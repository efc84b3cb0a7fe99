"""Reports over the marts: rankings, trends, top-k risk groups, exposure and fits.

Group ratios are always ratios of sums, never averages of ratios. Top-k reports sort by a
total order (ratio, then the keys) and use ``orderBy().limit(k)``, which Spark runs as a
per-partition top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import loss_ratio, money_sum
from ..functions.trend import linear_trends, with_trend_lines
from ..schemas import MONEY

BREAK_EVEN = 1


def rank_policy_types(m1: DataFrame) -> DataFrame:
    return m1.select("policy_type", "loss_ratio").orderBy(F.desc_nulls_last("loss_ratio"), F.asc_nulls_last("policy_type"))


def monthly_loss_ratio_for_year(m2: DataFrame, year: int) -> DataFrame:
    lo, hi = year * 100 + 1, year * 100 + 12
    return (
        m2.where(F.col("yearmonth").between(lo, hi))
        .select("yearmonth", "policy_type", "loss_ratio")
        .orderBy("yearmonth", F.asc_nulls_last("policy_type"))
    )


def flag_break_even(df: DataFrame, threshold=BREAK_EVEN) -> DataFrame:
    """Add ``above_break_even``: the loss ratio exceeds ``threshold`` (null when the ratio is)."""
    return df.withColumn("above_break_even", F.col("loss_ratio") > F.lit(threshold))


def break_even_flags(m2: DataFrame, threshold=BREAK_EVEN) -> DataFrame:
    return flag_break_even(m2.select("yearmonth", "policy_type", "loss_ratio"), threshold)


def trend_by_policy_type(m3: DataFrame) -> DataFrame:
    return m3.groupBy("yearmonth", "policy_type").agg(
        money_sum("total_payments").alias("t_payments"),
        money_sum("closed_claims").alias("t_closed_claims"),
        money_sum("open_claims").alias("t_open_claims"),
        money_sum("pending_claims").alias("t_pending_claims"),
        money_sum("claims").alias("t_claims"),
    )


def _trend_by(m3: DataFrame, key: str) -> DataFrame:
    return m3.groupBy("yearmonth", key).agg(
        money_sum("total_payments").alias("t_payments"), money_sum("claims").alias("t_claims")
    )


def trend_by_state(m3: DataFrame) -> DataFrame:
    return _trend_by(m3, "state")


def trend_by_industry(m3: DataFrame) -> DataFrame:
    return _trend_by(m3, "industry")


def best_worst_segments(m3: DataFrame, k: int = 5) -> DataFrame:
    """The k (type, state) pairs with the highest and the k with the lowest payments minus claims."""
    pairs = m3.groupBy("policy_type", "state").agg(
        (F.sum("total_payments") - F.sum("claims")).cast(MONEY).alias("net_diff")
    )
    ties = [F.asc_nulls_last("policy_type"), F.asc_nulls_last("state")]
    best = pairs.orderBy(F.desc_nulls_last("net_diff"), *ties).limit(k).withColumn("side", F.lit("best"))
    worst = pairs.orderBy(F.asc_nulls_last("net_diff"), *ties).limit(k).withColumn("side", F.lit("worst"))
    return best.unionByName(worst).select("side", "policy_type", "state", "net_diff")


def best_worst_segment_trend(m3: DataFrame, k: int = 5, distinct_segments: bool = False) -> DataFrame:
    """Monthly payments and claims of the best and worst pairs; a pair on both sides counts twice.

    With ``distinct_segments`` a pair listed on both sides counts once. The pair list is
    at most ``2k`` rows, so broadcasting it is bounded by ``k``.
    """
    listed = best_worst_segments(m3, k).select("policy_type", "state")
    pairs = F.broadcast(listed.distinct() if distinct_segments else listed)
    joined = m3.join(pairs, ["policy_type", "state"])
    sums = joined.groupBy("yearmonth", "policy_type", "state").agg(
        money_sum("total_payments").alias("t_payments"),
        money_sum("claims").alias("t_claims"),
    )
    label = F.concat(F.col("policy_type"), F.lit(" - "), F.col("state")).alias("label")
    return sums.select("yearmonth", "policy_type", "state", label, "t_payments", "t_claims")


RISK_SUMS = {
    "total_payments": "t_payments",
    "total_endorsements": "t_endorsements",
    "closed_claims": "t_closed_claims",
    "open_claims": "t_open_claims",
    "pending_claims": "t_pending_claims",
}


def _risk(m4: DataFrame, keys: list[Column | str]) -> DataFrame:
    agg = m4.groupBy(*keys).agg(*[money_sum(c).alias(a) for c, a in RISK_SUMS.items()])
    return agg.withColumn(
        "loss_ratio", loss_ratio("t_closed_claims", "t_open_claims", "t_pending_claims", "t_payments", "t_endorsements")
    )


def top_risk_customers(m4: DataFrame, k: int = 10, threshold=BREAK_EVEN) -> DataFrame:
    r = _risk(m4, ["customer_id", "customer_name"]).where(F.col("loss_ratio") > F.lit(threshold))
    return r.orderBy(F.desc_nulls_last("loss_ratio"), F.asc_nulls_last("customer_id"), F.asc_nulls_last("customer_name")).limit(k)


def risk_by_state(m4: DataFrame) -> DataFrame:
    return _risk(m4, ["state"]).orderBy(F.desc_nulls_last("loss_ratio"), F.asc_nulls_last("state"))


def risk_by_industry(m4: DataFrame) -> DataFrame:
    return _risk(m4, ["industry"]).orderBy(F.desc_nulls_last("loss_ratio"), F.asc_nulls_last("industry"))


def _top_label(m4: DataFrame, a: str, b: str, label: str, k: int) -> DataFrame:
    keyed = m4.withColumn(label, F.concat(F.col(a), F.lit(" - "), F.col(b)))
    return _risk(keyed, [label]).orderBy(F.desc_nulls_last("loss_ratio"), F.asc_nulls_last(label)).limit(k)


def top_risk_state_industry(m4: DataFrame, k: int = 10) -> DataFrame:
    return _top_label(m4, "state", "industry", "state_industry", k)


def top_risk_state_policy_type(m4: DataFrame, k: int = 10) -> DataFrame:
    return _top_label(m4, "state", "policy_type", "state_policy_type", k)


def quarterly_exposure(m5: DataFrame) -> DataFrame:
    return m5.groupBy("yearquarter").agg(
        money_sum("net_income").alias("net_income"),
        money_sum("claims").alias("claims"),
        money_sum("payments_endorsements").alias("payments_endorsements"),
    )


def quarterly_exposure_by_customer(m5: DataFrame) -> DataFrame:
    return m5.groupBy("customer_name", "yearquarter").agg(
        money_sum("net_income").alias("net_income"),
        money_sum("claims").alias("claims"),
        money_sum("payments_endorsements").alias("payments_endorsements"),
    )


def largest_claim_exposures(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k policies with the most claims; ``totals`` is policy totals with customer_id and policy_type."""
    top = totals.orderBy(F.desc_nulls_last("total_claims"), F.asc_nulls_last("policy_id")).limit(k)
    return top.select(
        "policy_id",
        "customer_id",
        "policy_type",
        "total_claims",
        "total_pe",
        loss_ratio("closed_claims", "open_claims", "pending_claims", "total_pe", F.lit(0)).alias("loss_ratio"),
    )


def linear_trend_by_policy_type(trend: DataFrame) -> DataFrame:
    claims = F.col("t_closed_claims") + F.col("t_open_claims") + F.col("t_pending_claims")
    return linear_trends(trend, ["policy_type"], "yearmonth", {"claims": claims, "payments": F.col("t_payments")})


def linear_trend_by_state(trend: DataFrame) -> DataFrame:
    return linear_trends(trend, ["state"], "yearmonth", {"claims": F.col("t_claims"), "payments": F.col("t_payments")})


def linear_trend_by_industry(trend: DataFrame) -> DataFrame:
    return linear_trends(trend, ["industry"], "yearmonth", {"claims": F.col("t_claims"), "payments": F.col("t_payments")})


def linear_trend_best_worst_segments(trend: DataFrame) -> DataFrame:
    return linear_trends(
        trend, ["policy_type", "state"], "yearmonth", {"claims": F.col("t_claims"), "payments": F.col("t_payments")}
    )


def segment_trend_lines(m3: DataFrame, k: int = 5) -> DataFrame:
    """Monthly claims and payments with their fitted lines, for all four kinds of segment."""
    by_type = F.col("t_closed_claims") + F.col("t_open_claims") + F.col("t_pending_claims")
    kinds = [
        ("policy_type", ["policy_type"], trend_by_policy_type(m3), by_type),
        ("state", ["state"], trend_by_state(m3), F.col("t_claims")),
        ("industry", ["industry"], trend_by_industry(m3), F.col("t_claims")),
        ("best_worst_segment", ["policy_type", "state"], best_worst_segment_trend(m3, k), F.col("t_claims")),
    ]
    parts = []
    for dimension, keys, trend, claims in kinds:
        names = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in ("policy_type", "state", "industry")]
        series = trend.select(
            F.lit(dimension).alias("dimension"), *names, "yearmonth",
            claims.cast("decimal(18,2)").alias("claims"), F.col("t_payments").cast("decimal(18,2)").alias("payments"),
        )
        parts.append(with_trend_lines(series, keys, "yearmonth", ["claims", "payments"]))
    return reduce(DataFrame.unionByName, parts)


FIGURES = {"payments": "type_total_payments", "endorsements": "type_total_endorsements", "claims": "type_claims"}


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months and policy types whose figures differ between two versions of the monthly mart.

    A month and type that one version lacks counts there as zero sums without a ratio. A move
    between claim statuses changes no total but is reported too.
    """
    keys = ["yearmonth", "policy_type"]
    old, new = (m.select(F.struct(*keys).alias(f"{side}_key"), F.struct("*").alias(side)) for m, side in ((before, "old"), (after, "new")))
    both = old.join(new, F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    value = lambda side, c: F.coalesce(F.col(f"{side}.{c}"), F.lit(0)).cast(MONEY)
    sums = [c for c in before.columns if c not in (*keys, "loss_ratio")]
    changed = reduce(lambda a, b: a | b, [value("old", c) != value("new", c) for c in sums])
    changed = changed | ~F.col("old.loss_ratio").eqNullSafe(F.col("new.loss_ratio"))
    key = F.coalesce("old_key", "new_key")
    sides = (("old", "before"), ("new", "after"))
    return both.where(changed).select(
        *[key[k].alias(k) for k in keys],
        *[value(side, c).alias(f"{name}_{when}") for name, c in FIGURES.items() for side, when in sides],
        *[F.col(f"{side}.loss_ratio").alias(f"loss_ratio_{when}") for side, when in sides],
    )


# Reports that are written after each night: the stored mart that each reads, and how it is built.
PUBLISHED = {
    "rank_policy_types": ("loss_ratio_by_policy_type", rank_policy_types),
    "monthly_loss_ratio_for_year": ("loss_ratio_by_policy_type_month", lambda m: monthly_loss_ratio_for_year(m, 2025)),
    "break_even_flags": ("loss_ratio_by_policy_type_month", break_even_flags),
    "trend_by_policy_type": ("claims_payments_by_segment_month", trend_by_policy_type),
    "trend_by_state": ("claims_payments_by_segment_month", trend_by_state),
    "trend_by_industry": ("claims_payments_by_segment_month", trend_by_industry),
    "best_worst_segments": ("claims_payments_by_segment_month", best_worst_segments),
    "best_worst_segment_trend": ("claims_payments_by_segment_month", best_worst_segment_trend),
    "linear_trend_by_policy_type": ("claims_payments_by_segment_month", lambda m: linear_trend_by_policy_type(trend_by_policy_type(m))),
    "linear_trend_by_state": ("claims_payments_by_segment_month", lambda m: linear_trend_by_state(trend_by_state(m))),
    "linear_trend_by_industry": ("claims_payments_by_segment_month", lambda m: linear_trend_by_industry(trend_by_industry(m))),
    "linear_trend_best_worst_segments": (
        "claims_payments_by_segment_month", lambda m: linear_trend_best_worst_segments(best_worst_segment_trend(m))
    ),
    "top_risk_customers": ("customer_risk", top_risk_customers),
    "risk_by_state": ("customer_risk", risk_by_state),
    "risk_by_industry": ("customer_risk", risk_by_industry),
    "top_risk_state_industry": ("customer_risk", top_risk_state_industry),
    "top_risk_state_policy_type": ("customer_risk", top_risk_state_policy_type),
    "quarterly_exposure": ("quarterly_policy_data", quarterly_exposure),
    "quarterly_exposure_by_customer": ("quarterly_policy_data", quarterly_exposure_by_customer),
}
