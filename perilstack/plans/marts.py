"""Per-policy totals and the five reporting marts.

All three fact tables are first narrowed into one *ledger* (policy, date and six measures
in whole cents). The marts by segment share one table of sums per segment and month, for which
facts meet their policies once. Elsewhere facts are aggregated per policy (and period), with
map-side partial sums, before anything is joined; a fleet policy holding a large share of all
facts then costs one row per map partition. No join ever fans facts out across tables. Periods are
bucketed in the same aggregate, so the number of scans does not grow with the number of
months or quarters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import as_date, first_payment_date, period_start, period_starts, yearmonth, yearquarter
from ..functions.money import cents, from_cents, loss_ratio, money_sum, ratio
from ..operators.curate import Curated
from ..operators.history import growing
from ..schemas import MONEY

MEASURES = ["total_payments", "total_endorsements", "closed_claims", "open_claims", "pending_claims", "total_claims"]


def ledger(curated: Curated) -> DataFrame:
    """One narrow row per curated fact: policy_id, fact_date and the six measures in cents.

    A partial sum of whole numbers takes 8 bytes in memory and in shuffles; one of decimals takes four times that.
    """
    zero = F.lit(0).cast("long")
    pay = curated.payments.select(
        "policy_id",
        F.col("payment_date").alias("fact_date"),
        cents("payment_amount").alias("total_payments"),
        *[zero.alias(m) for m in MEASURES[1:]],
    )
    amount = cents("claim_amount")
    status = F.col("claim_status")
    clm = curated.claims.select(
        "policy_id",
        F.col("claim_date").alias("fact_date"),
        zero.alias("total_payments"),
        zero.alias("total_endorsements"),
        F.when(status == "CLOSED", amount).otherwise(zero).alias("closed_claims"),
        F.when(status == "OPEN", amount).otherwise(zero).alias("open_claims"),
        F.when(status == "PENDING", amount).otherwise(zero).alias("pending_claims"),
        amount.alias("total_claims"),
    )
    end = curated.endorsements.select(
        "policy_id",
        F.col("endorsement_date").alias("fact_date"),
        zero.alias("total_payments"),
        cents("endorsement_amount").alias("total_endorsements"),
        *[zero.alias(m) for m in MEASURES[2:]],
    )
    return pay.unionByName(clm).unionByName(end)


def _sums() -> list[Column]:
    return [from_cents(F.sum(m)).alias(m) for m in MEASURES]


def policy_activity(curated: Curated, start=None, end=None) -> DataFrame:
    """Per policy_id with activity: the six sums over facts dated within the inclusive bounds.

    A null bound is open; with a bound given, a null date never counts.
    """
    facts = ledger(curated)
    if start is not None:
        facts = facts.where(F.col("fact_date") >= as_date(start))
    if end is not None:
        facts = facts.where(F.col("fact_date") <= as_date(end))
    return facts.groupBy("policy_id").agg(*_sums())


def policy_totals(curated: Curated, start=None, end=None, extra: list[str] | None = None) -> DataFrame:
    """One row per curated policy row with its premium and activity sums (0 when idle)."""
    pols = curated.policies.select("policy_id", "premium", *(extra or []))
    act = policy_activity(curated, start, end)
    joined = pols.join(growing(act), "policy_id", "left")
    sums = [F.coalesce(F.col(m), F.lit(0)).cast(MONEY).alias(m) for m in MEASURES]
    out = joined.select("policy_id", "premium", *(extra or []), *sums)
    return out.select(
        "policy_id",
        "premium",
        *(extra or []),
        "total_payments",
        "total_endorsements",
        (F.col("total_payments") + F.col("total_endorsements")).cast(MONEY).alias("total_pe"),
        "closed_claims",
        "open_claims",
        "pending_claims",
        "total_claims",
        (F.col("total_payments") + F.col("total_endorsements") - F.col("total_claims")).cast(MONEY).alias("net_income"),
    )


TYPE_SUMS = {
    "total_payments": "type_total_payments",
    "total_endorsements": "type_total_endorsements",
    "total_claims": "type_claims",
}


def _type_row(df: DataFrame, keys: list[str]) -> DataFrame:
    """Finish a per-type row: income, net income and loss ratio from the sums."""
    return df.select(
        *keys,
        "type_total_payments",
        "type_total_endorsements",
        (F.col("type_total_payments") + F.col("type_total_endorsements")).cast(MONEY).alias("type_payments_endorsements"),
        "closed_claims",
        "open_claims",
        "pending_claims",
        "type_claims",
        (F.col("type_total_payments") + F.col("type_total_endorsements") - F.col("type_claims")).cast(MONEY).alias("net_income"),
        loss_ratio("closed_claims", "open_claims", "pending_claims", "type_total_payments", "type_total_endorsements").alias(
            "loss_ratio"
        ),
    )


SEGMENT = ["policy_type", "state", "industry"]


def segment_facts(curated: Curated) -> DataFrame:
    """All facts of curated policies summed per segment and month, in cents; three marts are made from these few rows.

    ``has_customer`` tells whether the policies' customer is curated. Facts without a date have a null month.
    """
    if curated.segment_facts is not None:
        return curated.segment_facts
    homes = curated.customers.where(F.col("customer_id").isNotNull()).select("customer_id", "state", "industry", F.lit(True).alias("has_customer"))
    policies = curated.policies.where(F.col("policy_id").isNotNull()).select("policy_id", "customer_id", "policy_type")
    policies = policies.join(growing(homes), "customer_id", "left").select("policy_id", *SEGMENT, "has_customer")
    facts = ledger(curated).withColumn("month", period_start(F.col("fact_date"), "month")).drop("fact_date")
    return facts.join(growing(policies), "policy_id").groupBy(*SEGMENT, "has_customer", "month").agg(*[F.sum(m).alias(m) for m in MEASURES])


def _months(curated: Curated, as_of) -> DataFrame:
    """The sums per segment of the calendar's months."""
    lo, hi = (period_start(d, "month") for d in (first_payment_date(curated.payments), as_date(as_of)))
    return segment_facts(curated).where((F.col("month") >= lo) & (F.col("month") <= hi)).withColumnRenamed("month", "period")


def loss_ratio_by_policy_type(curated: Curated) -> DataFrame:
    """All-time sums and loss ratio per curated policy type (null type is a group)."""
    agg = segment_facts(curated).groupBy("policy_type").agg(*[from_cents(F.sum(m)).alias(TYPE_SUMS.get(m, m)) for m in MEASURES])
    full = _null_safe_join(curated.policies.select("policy_type").distinct(), agg, ["policy_type"])
    return _type_row(full.select("policy_type", *_filled([TYPE_SUMS.get(m, m) for m in MEASURES])), ["policy_type"])


def _period_activity(curated: Curated, unit: str, as_of) -> DataFrame:
    """Sums per (policy_id, period start) over facts dated within the calendar."""
    first = first_payment_date(curated.payments)
    lo = period_start(first, unit)
    hi = period_start(as_date(as_of), unit)
    facts = ledger(curated).withColumn("period", period_start(F.col("fact_date"), unit))
    facts = facts.where((F.col("period") >= lo) & (F.col("period") <= hi))
    return facts.groupBy("policy_id", "period").agg(*_sums())


def _dense(keys: DataFrame, unit: str, curated: Curated, as_of) -> DataFrame:
    """Every calendar period for every row of ``keys`` (a small distinct key set)."""
    periods = period_starts(first_payment_date(curated.payments), as_date(as_of), unit)
    return keys.select("*", F.explode(periods).alias("period"))


def _filled(sums: list[str]) -> list[Column]:
    """Money columns with 0 where a join found no sum."""
    return [F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c) for c in sums]


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[right[c].alias(f"_r_{c}") if c in keys else right[c] for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def loss_ratio_by_policy_type_month(curated: Curated, as_of) -> DataFrame:
    """Monthly sums and loss ratio per policy type, dense over the month calendar."""
    agg = _months(curated, as_of).groupBy("period", "policy_type").agg(*[from_cents(F.sum(m)).alias(TYPE_SUMS.get(m, m)) for m in MEASURES])
    grid = _dense(curated.policies.select("policy_type").distinct(), "month", curated, as_of)
    full = _null_safe_join(grid, agg, ["period", "policy_type"])
    filled = full.select(
        yearmonth(F.col("period")).alias("yearmonth"),
        "policy_type",
        *_filled([TYPE_SUMS.get(m, m) for m in MEASURES]),
    )
    return _type_row(filled, ["yearmonth", "policy_type"])


def _policy_segments(curated: Curated) -> DataFrame:
    """Curated policies with their customer's state and industry (inner join)."""
    cust = curated.customers.where(F.col("customer_id").isNotNull()).select("customer_id", "customer_name", "state", "industry")
    return curated.policies.join(growing(cust), "customer_id")


def claims_payments_by_segment_month(curated: Curated, as_of) -> DataFrame:
    """Monthly payments and claims per observed (type, state, industry) segment, dense."""
    cols = {"total_payments": "total_payments", "closed_claims": "closed_claims", "open_claims": "open_claims", "pending_claims": "pending_claims", "total_claims": "claims"}
    agg = _months(curated, as_of).where("has_customer").groupBy("period", *SEGMENT).agg(*[from_cents(F.sum(m)).alias(c) for m, c in cols.items()])
    grid = _dense(_policy_segments(curated).select(*SEGMENT).distinct(), "month", curated, as_of)
    full = _null_safe_join(grid, agg, ["period", *SEGMENT])
    return full.select(yearmonth(F.col("period")).alias("yearmonth"), *SEGMENT, *_filled(list(cols.values())))


CUSTOMER_KEYS = ["customer_id", "customer_name", "state", "industry", "policy_type"]


def customer_risk(curated: Curated) -> DataFrame:
    """All-time sums per (customer, policy type); ratios are left to the reports."""
    totals = policy_totals(curated, extra=["customer_id", "policy_type"])
    cust = curated.customers.where(F.col("customer_id").isNotNull()).select("customer_id", "customer_name", "state", "industry")
    joined = totals.join(growing(cust), "customer_id")
    agg = joined.groupBy(*CUSTOMER_KEYS).agg(
        money_sum("total_payments").alias("total_payments"),
        money_sum("total_endorsements").alias("total_endorsements"),
        money_sum("closed_claims").alias("closed_claims"),
        money_sum("open_claims").alias("open_claims"),
        money_sum("pending_claims").alias("pending_claims"),
        money_sum("total_claims").alias("claims"),
    )
    return agg.select(
        *CUSTOMER_KEYS,
        "total_payments",
        "total_endorsements",
        (F.col("total_payments") + F.col("total_endorsements")).cast(MONEY).alias("payments_endorsements"),
        "closed_claims",
        "open_claims",
        "pending_claims",
        "claims",
        (F.col("total_payments") + F.col("total_endorsements") - F.col("claims")).cast(MONEY).alias("net_income"),
    )


def quarterly_policy_data(curated: Curated, as_of, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per policy (with a curated customer) and in-force calendar quarter: sums and loss ratio.

    A policy is exploded only into the quarters between its effective and expiration
    quarters, clipped to the calendar, so the work is bounded by the output size.
    ``extra`` adds columns of the policy, its customer's state and industry, or ``period``.
    """
    first = first_payment_date(curated.payments)
    lo = period_start(first, "quarter")
    hi = period_start(as_date(as_of), "quarter")
    pols = _policy_segments(curated).where(F.col("effective_date").isNotNull() & F.col("expiration_date").isNotNull())
    q_from = F.greatest(period_start(F.col("effective_date"), "quarter"), lo)
    q_to = F.least(period_start(F.col("expiration_date"), "quarter"), hi)
    step = F.expr("INTERVAL 3 MONTHS")
    in_force = pols.select(
        "policy_id",
        "customer_id",
        "customer_name",
        *[c for c in extra if c != "period"],
        F.explode(
            F.when(lo.isNotNull() & (q_from <= q_to), F.sequence(q_from, q_to, step)).otherwise(F.array().cast("array<date>"))
        ).alias(
            "period"
        ),
    )
    act = _period_activity(curated, "quarter", as_of)
    joined = in_force.join(act, ["policy_id", "period"], "left")
    sums = [F.coalesce(F.col(m), F.lit(0)).cast(MONEY).alias(m) for m in MEASURES]
    filled = joined.select("policy_id", "customer_id", "customer_name", "period", *[c for c in extra if c != "period"], *sums)
    return filled.select(
        "policy_id",
        F.col("customer_id").cast("string").alias("customer_id"),
        "customer_name",
        yearquarter(F.col("period")).alias("yearquarter"),
        "total_payments",
        "total_endorsements",
        (F.col("total_payments") + F.col("total_endorsements")).cast(MONEY).alias("payments_endorsements"),
        "closed_claims",
        "open_claims",
        "pending_claims",
        F.col("total_claims").alias("claims"),
        (F.col("total_payments") + F.col("total_endorsements") - F.col("total_claims")).cast(MONEY).alias("net_income"),
        loss_ratio("closed_claims", "open_claims", "pending_claims", "total_payments", "total_endorsements").alias("loss_ratio"),
        *extra,
    )


def policy_premium_coverage(curated: Curated, as_of) -> DataFrame:
    """Premium earned by days in force against payments, per policy and in-force quarter.

    The first and last day of a term both count, and an inverted term has no day in force. A
    premium is for 365 days, in leap years too. Without a premium, or with nothing earned,
    there is no coverage.
    """
    quarters = quarterly_policy_data(curated, as_of, ("policy_type", "effective_date", "expiration_date", "premium", "period"))
    first = F.greatest("effective_date", "period")
    last = F.least("expiration_date", F.date_sub(F.add_months("period", 3), 1))
    days = F.greatest(F.date_diff(last, first) + 1, F.lit(0))
    earned = F.round(F.col("premium") * F.col("in_force_days") / F.lit(365), 2).cast(MONEY)
    return quarters.withColumn("in_force_days", days).withColumn("earned_premium", earned).select(
        "policy_id", "yearquarter", "policy_type", "in_force_days", "earned_premium", "total_payments",
        ratio(F.col("total_payments"), F.col("earned_premium")).alias("coverage"),
    )


CUBE = ["yearquarter", "policy_type", "state", "industry"]


def profit_cube(curated: Curated, as_of) -> DataFrame:
    """Profit and loss ratio for every mix of quarter, policy type, state and industry, subtotals included.

    ``grouped_by`` names the columns that a row is grouped by; the others are null in it. A
    policy counts once per row, so counts don't add up over quarters: without a quarter, a policy
    counts in its first one. Rows are summed per full mix first, so subtotals are made from few rows.
    """
    rows = quarterly_policy_data(curated, as_of, ("policy_type", "state", "industry", "effective_date", "period"))
    calendar_start = period_start(first_payment_date(curated.payments), "quarter")
    is_first = F.col("period") == F.greatest(period_start(F.col("effective_date"), "quarter"), calendar_start)
    sums = ["payments_endorsements", "closed_claims", "open_claims", "pending_claims", "claims", "net_income"]
    mixes = rows.groupBy(*CUBE).agg(
        F.count("policy_id").alias("policies"), F.count(F.when(is_first, F.col("policy_id"))).alias("new_policies"),
        *[money_sum(c).alias(c) for c in sums],
    )
    kept = [F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE]
    policies = F.when(F.grouping("yearquarter") == 0, F.sum("policies")).otherwise(F.sum("new_policies"))
    cube = mixes.cube(*CUBE).agg(
        F.concat_ws(", ", *kept).alias("grouped_by"), policies.alias("policies"), F.count("*").alias("found"),
        *[money_sum(c).alias(c) for c in sums],
    )
    ratio_of_sums = loss_ratio("closed_claims", "open_claims", "pending_claims", "payments_endorsements", F.lit(0))
    return cube.where("found > 0").select(
        "grouped_by", *CUBE, "policies", "payments_endorsements", "claims", "net_income", ratio_of_sums.alias("loss_ratio")
    )


# Every mart by name, as a function of the curated tables and the date of the run.
BUILDERS = {
    "loss_ratio_by_policy_type": lambda curated, as_of: loss_ratio_by_policy_type(curated),
    "loss_ratio_by_policy_type_month": loss_ratio_by_policy_type_month,
    "claims_payments_by_segment_month": claims_payments_by_segment_month,
    "customer_risk": lambda curated, as_of: customer_risk(curated),
    "quarterly_policy_data": quarterly_policy_data,
}
# Those made from the stored sums per segment and month.
BY_SEGMENT = ("loss_ratio_by_policy_type", "loss_ratio_by_policy_type_month", "claims_payments_by_segment_month")
# Marts that no nightly run rebuilds; they are built when they are asked for.
ON_REQUEST = {"profit_cube": profit_cube}
