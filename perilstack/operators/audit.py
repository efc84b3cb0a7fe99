"""Data-quality audit log: one row per distinct finding over all history versions.

Each curated entity owns one slice of the shared log (``table_name = trn_<entity>``) and
replaces only that slice. Findings: inverted policy dates, non-positive payments, and
rows whose non-null parent id is not curated. Endorsements are checked against policy
*history*, and their reason comes out null. Corrected rows stay flagged because every
version counts; null amounts, dates and keys raise nothing.

A finding about a row's own values stays for good, while one about a missing parent goes once
the parent comes. So a night's slice follows from the last one, the new versions and the
versions that still wait for a parent (:func:`audit_changes`), without a look at all of history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import AUDIT_SCHEMA, ENTITIES, ENDORSEMENTS, PAYMENTS, POLICIES, Entity
from .history import growing

# Reason and action texts of the log.
INVERTED_DATES = "expiration_date before effective_date"
INVERTED_ACTION = "transform data and alert"
NON_POSITIVE = "negative or zero value"
NON_POSITIVE_ACTION = "remove from transform and alert"
ORPHAN_ACTION = "record not transformed"
# Entities that own a slice of the log.
AUDITED = [e for e in ENTITIES if e.parent or e is PAYMENTS]


def missing_parent_reason(parent: Entity, fk: Column) -> Column:
    return F.concat(F.lit(f"missing parent in {parent.curated_table} "), fk.cast("string"))


def _finding(entity: Entity, df: DataFrame, reason: Column, action: str) -> DataFrame:
    return df.select(
        F.lit(entity.curated_table).alias("table_name"),
        F.col(entity.key).cast("bigint").alias("table_id"),
        reason.cast("string").alias("reason"),
        F.lit(action).alias("action_taken"),
    )


def orphans(child_history: DataFrame, entity: Entity, parent_ids: DataFrame) -> DataFrame:
    """Versions whose non-null foreign key matches no id of ``parent_ids`` (one column)."""
    ids = parent_ids.select(F.col(parent_ids.columns[0]).alias(entity.fk))
    return child_history.where(F.col(entity.fk).isNotNull()).join(growing(ids), entity.fk, "left_anti")


def audit_slice(
    entity: Entity,
    history: DataFrame,
    curated_parent: DataFrame | None = None,
    policy_history: DataFrame | None = None,
    strict_endorsements: bool = False,
) -> DataFrame:
    """The findings of one entity's slice of the log, distinct."""
    parts: list[DataFrame] = []
    if entity is POLICIES:
        inv = history.where(F.col("expiration_date") < F.col("effective_date"))
        parts.append(_finding(entity, inv, F.lit(INVERTED_DATES), INVERTED_ACTION))
    if entity is PAYMENTS:
        neg = history.where(F.col("payment_amount") <= 0)
        parts.append(_finding(entity, neg, F.lit(NON_POSITIVE), NON_POSITIVE_ACTION))
    if entity.parent:
        parent = next(e for e in ENTITIES if e.name == entity.parent)
        if entity is ENDORSEMENTS and not strict_endorsements:
            orph = orphans(history, entity, policy_history.select(POLICIES.key))
            parts.append(_finding(entity, orph, F.lit(None), ORPHAN_ACTION))
        else:
            orph = orphans(history, entity, curated_parent.select(parent.key))
            parts.append(_finding(entity, orph, missing_parent_reason(parent, F.col(entity.fk)), ORPHAN_ACTION))
    if not parts:
        return history.sparkSession.createDataFrame([], AUDIT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def audit_changes(
    entity: Entity, last_slice: DataFrame, new: DataFrame, waiting: DataFrame | None,
    curated_parent: DataFrame | None = None, policy_history: DataFrame | None = None,
) -> DataFrame:
    """Tonight's slice from the last one; equal to :func:`audit_slice` over all of history.

    ``new`` holds the history versions added since, ``waiting`` every version whose parent id is
    not curated.
    """
    versions = new.unionByName(waiting) if entity.parent else new
    lasting = last_slice.where(F.col("reason").isin(INVERTED_DATES, NON_POSITIVE))
    return lasting.unionByName(audit_slice(entity, versions, curated_parent, policy_history)).distinct()


def append_new(log: DataFrame, findings: DataFrame) -> DataFrame:
    """Append-style audit: findings the log does not already hold (a null never matches)."""
    cols = ["table_name", "table_id", "reason", "action_taken"]
    return findings.join(log.select(*cols), cols, "left_anti")
