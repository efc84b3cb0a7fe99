"""Queries for per-policy totals, calendars and the five marts, over the stored nights.

``as_of`` defaults to the date of the last stored night. As of that night, marts are written
to the lasting store on first request and read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions import calendar
from ..plans import marts, treatments
from ..plans.backfill import SnapshotState


def policy_totals_all(spark: SparkSession, folder: str) -> DataFrame:
    """Per curated policy: premium and all-time payment, endorsement and claim totals."""
    return marts.policy_totals(SnapshotState.of(spark, folder).curated)


def policy_totals_range(
    spark: SparkSession, folder: str, start=dt.date(2025, 1, 1), end=dt.date(2025, 12, 31)
) -> DataFrame:
    """Per curated policy: totals of facts dated within ``start``..``end`` (inclusive)."""
    return marts.policy_totals(SnapshotState.of(spark, folder).curated, start, end)


def loss_ratio_by_policy_type(spark: SparkSession, folder: str) -> DataFrame:
    """All-time totals and loss ratio per policy type."""
    return SnapshotState.of(spark, folder).mart("loss_ratio_by_policy_type")


def loss_ratio_by_policy_type_month(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Monthly totals and loss ratio per policy type over the dense month calendar."""
    st = SnapshotState.of(spark, folder)
    return st.mart("loss_ratio_by_policy_type_month") if as_of is None else marts.loss_ratio_by_policy_type_month(st.curated, as_of)


def claims_payments_by_segment_month(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Monthly payments and claims per (policy type, state, industry) segment, dense."""
    st = SnapshotState.of(spark, folder)
    return st.mart("claims_payments_by_segment_month") if as_of is None else marts.claims_payments_by_segment_month(st.curated, as_of)


def customer_risk(spark: SparkSession, folder: str) -> DataFrame:
    """All-time totals per customer and policy type."""
    return SnapshotState.of(spark, folder).mart("customer_risk")


def quarterly_policy_data(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per policy and in-force quarter: totals and loss ratio."""
    st = SnapshotState.of(spark, folder)
    return st.mart("quarterly_policy_data") if as_of is None else marts.quarterly_policy_data(st.curated, as_of)


def policy_premium_coverage(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Does income keep up with premium? Premium earned by days in force against payments, per policy and quarter."""
    st = SnapshotState.of(spark, folder)
    return marts.policy_premium_coverage(st.curated, st.as_of(as_of))


def profit_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and loss ratio for any mix of quarter, policy type, state and industry, with subtotals."""
    return SnapshotState.of(spark, folder).mart("profit_cube")


def loss_ratio_by_treatment(spark: SparkSession, folder: str) -> DataFrame:
    """How far the loss ratios depend on the way bad data is treated, side by side."""
    return treatments.loss_ratio_by_treatment(SnapshotState.of(spark, folder))


def month_calendar(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Months from the first curated payment through ``as_of``."""
    st = SnapshotState.of(spark, folder)
    return calendar.month_calendar(st.payments, st.as_of(as_of))


def quarter_calendar(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Quarters from the first curated payment through ``as_of``."""
    st = SnapshotState.of(spark, folder)
    return calendar.quarter_calendar(st.payments, st.as_of(as_of))
