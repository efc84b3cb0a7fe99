"""Streaming queries: each reads the stored tables as file streams, runs until caught up,
and returns the maintained result. State and checkpoints go to a fresh folder under the
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import CLAIMS, PAYMENTS
from ..session import new_state_dir
from ..streaming import jobs


def stream_collect_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment history kept from the payment snapshot feed."""
    out = jobs.StreamingHistory(spark, new_state_dir(spark, "stream-history"), PAYMENTS).run(folder)
    return out.select(*PAYMENTS.history_schema().names)


def stream_monthly_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals of each payment's newest positive version, kept as versions stream in."""
    return jobs.monthly_payment_totals(spark, folder, new_state_dir(spark, "stream-totals"))


def stream_audit_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Inverted-date and non-positive-payment findings with the time each was first seen."""
    return jobs.audit_findings(spark, folder, new_state_dir(spark, "stream-findings"))


def stream_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landing chunks parsed as they arrive; loaded and rejected lines per chunk."""
    return jobs.landing_ingest(spark, folder, new_state_dir(spark, "stream-landing"))


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Claim and payment ids that first arrive late with a business date long past."""
    return jobs.late_arrivals(spark, folder, new_state_dir(spark, "stream-late"))


def stream_curated_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Curated claims kept current from the customer, policy and claim feeds."""
    out = jobs.curated_claims(spark, folder, new_state_dir(spark, "stream-claims"))
    return out.select(*CLAIMS.curated_schema().names)
