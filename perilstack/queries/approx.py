"""Approximate statistics over curated claims: quantiles, distinct claimants, heavy policies.

Quantiles use ``percentile_approx`` and distinct counts HyperLogLog++
(``approx_count_distinct``); both merge fixed-size sketches map-side, so a huge policy
type or month costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import yearmonth
from ..plans.backfill import SnapshotState

# Sketch accuracy: rank error about 1/QUANTILE_ACCURACY of n; relative std dev of distinct counts.
QUANTILE_ACCURACY = 10000
DISTINCT_RSD = 0.01
# Share of all claims that makes a policy "outsized".
FREQUENT_SHARE = 0.001


def _claims_with_policy(spark, folder):
    cur = SnapshotState.of(spark, folder).curated
    pols = cur.policies.where(F.col("policy_id").isNotNull()).select("policy_id", "customer_id", "policy_type")
    return cur.claims.join(pols, "policy_id")


def approx_claim_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per policy type: claim count and approximate median, 90th and 99th percentile amount."""
    j = _claims_with_policy(spark, folder)
    q = F.percentile_approx("claim_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = j.groupBy("policy_type").agg(F.count(F.lit(1)).cast("bigint").alias("claims"), q.alias("_q"))
    return g.select(
        "policy_type",
        "claims",
        F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(12,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(12,2)").alias("p99"),
    )


def approx_claimants_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per claim month: exact claim count and approximate distinct customers with a claim."""
    j = _claims_with_policy(spark, folder).where(F.col("claim_date").isNotNull())
    return j.groupBy(yearmonth(F.col("claim_date")).alias("yearmonth")).agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("bigint").alias("customers"),
    )


def approx_frequent_claim_policies(spark: SparkSession, folder: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Policies holding at least ``share`` of all curated claims, with their claim counts.

    Counted exactly with one partially combined aggregate; the threshold is a scalar
    subquery over the same counts.
    """
    claims = SnapshotState.of(spark, folder).curated.claims.where(F.col("policy_id").isNotNull())
    per = claims.groupBy("policy_id").agg(F.count(F.lit(1)).cast("bigint").alias("claims"))
    total = per.agg(F.sum("claims")).scalar()
    return per.where(F.col("claims") >= total * F.lit(share))
