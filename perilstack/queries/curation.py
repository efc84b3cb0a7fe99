"""Queries over the stored snapshot nights: history, curated tables and the audit log.

Each function takes a session and the folder holding the snapshot tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.backfill import SnapshotState
from ..schemas import BY_NAME


def _history(spark: SparkSession, folder: str, name: str) -> DataFrame:
    e = BY_NAME[name]
    st = SnapshotState.of(spark, folder)
    return st.histories[name].select(*e.history_schema().names)


def collect_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Append-only customer history after every stored night."""
    return _history(spark, folder, "customers")


def collect_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Append-only policy history after every stored night."""
    return _history(spark, folder, "policies")


def collect_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Append-only claim history, status trimmed and upper-cased, after every stored night."""
    return _history(spark, folder, "claims")


def collect_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Append-only payment history after every stored night."""
    return _history(spark, folder, "payments")


def collect_endorsements(spark: SparkSession, folder: str) -> DataFrame:
    """Endorsement history from the typed JSON docs after every stored night."""
    return _history(spark, folder, "endorsements")


def _curated(spark: SparkSession, folder: str, name: str) -> DataFrame:
    e = BY_NAME[name]
    st = SnapshotState.of(spark, folder)
    return st.curated_alone(name).select(*e.curated_schema().names)


def transform_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Curated customers after the stored nightly runs."""
    return _curated(spark, folder, "customers")


def transform_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Curated policies (with a curated customer) after the stored nightly runs."""
    return _curated(spark, folder, "policies")


def transform_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Curated positive claims of curated policies after the stored nightly runs."""
    return _curated(spark, folder, "claims")


def transform_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Curated positive payments of curated policies after the stored nightly runs."""
    return _curated(spark, folder, "payments")


def transform_endorsements(spark: SparkSession, folder: str) -> DataFrame:
    """Curated endorsements of curated policies (either sign) after the stored nightly runs."""
    return _curated(spark, folder, "endorsements")


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The shared data-quality log after the stored nightly runs."""
    return SnapshotState.of(spark, folder).audit


def curated_customers_as_of(spark: SparkSession, folder: str, night=None) -> DataFrame:
    """Curated customers as they stood after an earlier night (default: the night before the last)."""
    if night is None:
        nights = SnapshotState.of(spark, folder).night_dates()
        night = nights[-2] if len(nights) > 1 else (nights[-1] if nights else None)
    st = SnapshotState.of(spark, folder, upto=night)
    return st.curated_alone("customers").select(*BY_NAME["customers"].curated_schema().names)
