"""Report queries over the stored marts of the snapshot nights (``as_of`` = the last night)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..plans import claim_risk, marts, reports
from ..plans.backfill import SnapshotState


def _m1(spark, folder):
    return SnapshotState.of(spark, folder).mart("loss_ratio_by_policy_type")


def _m2(spark, folder):
    return SnapshotState.of(spark, folder).mart("loss_ratio_by_policy_type_month")


def _m3(spark, folder):
    return SnapshotState.of(spark, folder).mart("claims_payments_by_segment_month")


def _m4(spark, folder):
    return SnapshotState.of(spark, folder).mart("customer_risk")


def _m5(spark, folder):
    return SnapshotState.of(spark, folder).mart("quarterly_policy_data")


def rank_policy_types(spark: SparkSession, folder: str) -> DataFrame:
    """Policy types by all-time loss ratio, highest first."""
    return reports.rank_policy_types(_m1(spark, folder))


def monthly_loss_ratio_for_year(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Monthly loss ratio per policy type for one calendar year."""
    return reports.monthly_loss_ratio_for_year(_m2(spark, folder), year)


def break_even_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Policy-type months whose loss ratio is above break-even."""
    return reports.break_even_flags(_m2(spark, folder))


def trend_by_policy_type(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly payments and claims per policy type."""
    return reports.trend_by_policy_type(_m3(spark, folder))


def trend_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly payments and claims per customer state."""
    return reports.trend_by_state(_m3(spark, folder))


def trend_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly payments and claims per customer industry."""
    return reports.trend_by_industry(_m3(spark, folder))


def best_worst_segments(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k best and k worst (policy type, state) pairs by payments minus claims."""
    return reports.best_worst_segments(_m3(spark, folder), k)


def best_worst_segment_trend(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Monthly payments and claims of the best and worst pairs, labelled."""
    return reports.best_worst_segment_trend(_m3(spark, folder), k)


def top_risk_customers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k customers with the highest loss ratio above break-even."""
    return reports.top_risk_customers(_m4(spark, folder), k)


def risk_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Loss ratio and its parts per customer state."""
    return reports.risk_by_state(_m4(spark, folder))


def risk_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Loss ratio and its parts per customer industry."""
    return reports.risk_by_industry(_m4(spark, folder))


def top_risk_state_industry(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k state and industry combinations with the highest loss ratio."""
    return reports.top_risk_state_industry(_m4(spark, folder), k)


def top_risk_state_policy_type(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k state and policy type combinations with the highest loss ratio."""
    return reports.top_risk_state_policy_type(_m4(spark, folder), k)


def quarterly_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio net income, claims and income per quarter."""
    return reports.quarterly_exposure(_m5(spark, folder))


def quarterly_exposure_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Net income, claims and income per customer name and quarter."""
    return reports.quarterly_exposure_by_customer(_m5(spark, folder))


def largest_claim_exposures(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k curated policies carrying the most claims."""
    totals = marts.policy_totals(SnapshotState.of(spark, folder).curated, extra=["customer_id", "policy_type"])
    return reports.largest_claim_exposures(totals, k)


def linear_trend_by_policy_type(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of monthly claims and payments per policy type."""
    return reports.linear_trend_by_policy_type(reports.trend_by_policy_type(_m3(spark, folder)))


def linear_trend_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of monthly claims and payments per state."""
    return reports.linear_trend_by_state(reports.trend_by_state(_m3(spark, folder)))


def linear_trend_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of monthly claims and payments per industry."""
    return reports.linear_trend_by_industry(reports.trend_by_industry(_m3(spark, folder)))


def linear_trend_best_worst_segments(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Least-squares trend of monthly claims and payments per best or worst pair."""
    return reports.linear_trend_best_worst_segments(reports.best_worst_segment_trend(_m3(spark, folder), k))


def segment_trend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly claims and payments of every segment with their fitted lines, ready to chart."""
    return reports.segment_trend_lines(_m3(spark, folder))


def predict_claiming_policies(spark: SparkSession, folder: str, cutoff=dt.date(2025, 10, 31)) -> DataFrame:
    """Policies in force on the cutoff, scored by how likely they are to claim within a year."""
    return claim_risk.claim_risk(SnapshotState.of(spark, folder).curated, cutoff)
