"""Which policies may claim soon: a scorecard learned from earlier years.

The portfolio is looked at on the cutoff and on the same day of earlier years, 365 days
apart. Each policy in force on such a day is described by a few traits, and for the earlier
days it is known whether it claimed within the next 365. A trait's weight is the log of how
much commoner it is among policies that claimed than among the others; a policy's score is
the sum of its weights. Weights come from whole counts and are added as decimals, so scores
don't depend on the order of rows. Nothing dated after the cutoff enters a score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import as_date
from ..operators.curate import Curated

YEAR = 365
# Traits of a policy on a given day, as text.
TRAITS = {
    "months left": lambda: F.floor(F.least(F.date_diff("expiration_date", "day"), F.lit(YEAR)) / 30),
    "months in force": lambda: F.floor(F.least(F.date_diff("day", "effective_date"), F.lit(2 * YEAR)) / 60),
    "claims": lambda: F.least("claims", F.lit(5)),
    "payments": lambda: F.least("payments", F.lit(10)),
    "endorsements": lambda: F.least("endorsements", F.lit(4)),
    "policy type": lambda: F.lower(F.trim("policy_type")),
    "state": lambda: F.upper(F.trim("state")),
    "industry": lambda: F.lower(F.trim("industry")),
}


def _yearly_facts(curated: Curated, cutoff: Column) -> DataFrame:
    """Facts per policy and year before the cutoff; year 0 ends on it, and year -1 follows it."""
    dated = [
        curated[name].select("policy_id", F.col(date).alias("day"), F.lit(name).alias("kind"))
        for name, date in (("claims", "claim_date"), ("payments", "payment_date"), ("endorsements", "endorsement_date"))
    ]
    facts = dated[0].unionByName(dated[1]).unionByName(dated[2]).where(F.col("day").isNotNull() & F.col("policy_id").isNotNull())
    year = F.floor(F.date_diff(cutoff, "day") / YEAR).cast("int")
    counts = [F.count_if(F.col("kind") == name).alias(f"n_{name}") for name in ("claims", "payments", "endorsements")]
    return facts.groupBy("policy_id", year.alias("year")).agg(*counts)


def observed_policies(curated: Curated, cutoff, years: int) -> DataFrame:
    """Policies in force on the cutoff (``ago`` 0) and on the same day of earlier years.

    ``claims``, ``payments`` and ``endorsements`` count what was dated up to that day;
    ``claimed`` tells whether a claim is dated within the 365 days after it.
    """
    cutoff = as_date(cutoff)
    homes = curated.customers.where(F.col("customer_id").isNotNull()).select("customer_id", "state", "industry")
    days = F.explode(F.sequence(F.lit(0), F.lit(years))).alias("ago")
    seen = curated.policies.where(F.col("policy_id").isNotNull()).select("*", days)
    seen = seen.withColumn("day", F.date_sub(cutoff, F.col("ago") * YEAR))
    seen = seen.where((F.col("effective_date") <= F.col("day")) & (F.col("expiration_date") > F.col("day")))
    traits = ["policy_id", "ago", "day", "effective_date", "expiration_date", "policy_type", "state", "industry"]
    before = F.col("year") >= F.col("ago")
    return (
        seen.join(homes, "customer_id", "left").join(_yearly_facts(curated, cutoff), "policy_id", "left").groupBy(*traits).agg(
            *[F.coalesce(F.sum(F.when(before, F.col(f"n_{c}"))), F.lit(0)).alias(c) for c in ("claims", "payments", "endorsements")],
            (F.count_if((F.col("year") == F.col("ago") - 1) & (F.col("n_claims") > 0)) > 0).alias("claimed"),
        )
    )


def claim_risk(curated: Curated, cutoff, years: int = 5) -> DataFrame:
    """Each policy in force on the cutoff, whether it claimed within 365 days, and its score.

    The score is higher the likelier a claim is. A trait that no earlier policy had weighs
    nothing, so without earlier years every score is 0. Weights are as few as the values that traits
    take, so they go to the policies, whose traits stay where they are.
    """
    named = [F.struct(F.lit(name).alias("trait"), F.coalesce(value().cast("string"), F.lit("")).alias("value")) for name, value in TRAITS.items()]
    rows = observed_policies(curated, cutoff, years).select("policy_id", "ago", "claimed", F.inline(F.array(*named)))
    counts = rows.where("ago > 0").groupBy("trait", "value").agg(
        F.count_if("claimed").alias("yes"), F.count_if(~F.col("claimed")).alias("no")
    )
    totals = counts.groupBy("trait").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
    share = lambda part, whole: (F.col(part) + 1) / (F.col(whole) + 2)
    weight = F.log(share("yes", "all_yes") / share("no", "all_no")).cast("decimal(18,9)")
    weights = counts.join(totals, "trait").select("trait", "value", weight.alias("weight"))
    scored = rows.where("ago = 0").join(F.broadcast(weights), ["trait", "value"], "left").groupBy("policy_id", "claimed")
    return scored.agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("double").alias("score"))
