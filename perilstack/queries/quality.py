"""Data-quality, lineage and reconciliation queries over the stored nights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.audit import append_new, audit_slice
from ..plans import marts, quality
from ..plans.backfill import SnapshotState
from ..schemas import ENDORSEMENTS
from ..session import new_state_dir


def customer_version_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """When each stored customer version was valid, newest marked current."""
    return quality.customer_version_timeline(SnapshotState.of(spark, folder).histories["customers"])


def daily_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity and night: ids that arrived, changed or vanished."""
    st = SnapshotState.of(spark, folder)
    return quality.daily_change_summary(st.histories, st.snapshots)


def finding_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """For each logged finding, the load time of the first version showing it."""
    st = SnapshotState.of(spark, folder)
    return quality.finding_first_seen(st.histories, st.curated)


def orphan_endorsements_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Endorsement versions whose policy is not curated, with the policy id in the reason."""
    st = SnapshotState.of(spark, folder)
    return audit_slice(ENDORSEMENTS, st.histories["endorsements"], curated_parent=st.curated["policies"], strict_endorsements=True)


def append_new_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of the last run that the log after the run before did not hold."""
    full = SnapshotState.of(spark, folder)
    nights = full.night_dates()
    if len(nights) < 2:
        return full.audit
    earlier = SnapshotState.of(spark, folder, upto=nights[-2])
    return append_new(earlier.audit, full.audit)


def claim_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of status changes between consecutive stored claim versions."""
    return quality.claim_status_transitions(SnapshotState.of(spark, folder).histories["claims"])


def snapshot_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ids occurring more than once in one nightly snapshot, with copies and distinct versions."""
    return quality.snapshot_duplicate_keys(SnapshotState.of(spark, folder).snapshots)


def vanished_records(spark: SparkSession, folder: str) -> DataFrame:
    """Curated records whose id is missing from the last night's snapshot."""
    st = SnapshotState.of(spark, folder)
    return quality.vanished_records(st.curated, st.snapshots, st.last_night)


def late_parent_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows whose parent first arrived on a later night than the row."""
    st = SnapshotState.of(spark, folder)
    return quality.late_parent_admissions(st.curated, st.snapshots)


def out_of_term_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Curated claims dated outside their policy's term, per policy type."""
    return quality.out_of_term_claims(SnapshotState.of(spark, folder).curated)


def claims_covered_elsewhere(spark: SparkSession, folder: str) -> DataFrame:
    """Claims outside their policy's term, and the customer's other policies that covered the day."""
    return quality.claims_covered_elsewhere(SnapshotState.of(spark, folder).curated)


def policies_without_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Curated policies with no curated payment."""
    return quality.policies_without_payments(SnapshotState.of(spark, folder).curated)


def endorsement_sign_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Curated endorsements whose amount sign contradicts their type."""
    return quality.endorsement_sign_anomalies(SnapshotState.of(spark, folder).curated)


def curated_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate ids, null ids and missing parents per curated table.

    Raises when a curated table has a duplicate id or a row without a curated parent;
    null ids are counted but allowed, since every nightly run adds one null-id row.
    """
    checks = quality.curated_integrity(SnapshotState.of(spark, folder).curated)
    quality.assert_integrity(checks)
    return checks


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Policy-type totals of the loss-ratio mart against the customer-risk mart."""
    cur = SnapshotState.of(spark, folder).curated
    return quality.mart_reconciliation(marts.loss_ratio_by_policy_type(cur), marts.customer_risk(cur))


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Findings and distinct ids per table, kind of finding and action."""
    return quality.audit_summary(SnapshotState.of(spark, folder).audit)


def claim_lag_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """How long claims take to be reported, per policy type."""
    st = SnapshotState.of(spark, folder)
    return quality.claim_lag_by_type(st.curated["claims"], st.curated["policies"], st.snapshots["claims"])


def orphaned_data(spark: SparkSession, folder: str) -> DataFrame:
    """Missing customers and policies with the records that wait for them, stored as a table for alerts."""
    st = SnapshotState.of(spark, folder)
    found = quality.orphaned_data(st.histories, st.curated)
    path = new_state_dir(spark, "orphaned_data")
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)
