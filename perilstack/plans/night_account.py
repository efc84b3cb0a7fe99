"""What became of a night's lines: an account of every record, and a list of faults for the source.

Both take the night's parsed lines per entity (see :func:`perilstack.sources.landing.parse_lines`)
and the curated tables as the night's run left them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.audit import INVERTED_DATES, NON_POSITIVE, missing_parent_reason
from ..operators.curate import Curated
from ..operators.history import growing, prepare_snapshot
from ..schemas import BY_NAME, ENTITIES, MONEY, POLICIES, Entity

# The amount that each entity's records are summed by.
AMOUNTS = {"policies": "premium", "claims": "claim_amount", "payments": "payment_amount", "endorsements": "endorsement_amount"}


def _with_parent(rows: DataFrame, entity: Entity, curated: Curated) -> DataFrame:
    """Add ``has_parent``: the foreign key equals a curated id (true for entities without a parent)."""
    if not entity.parent:
        return rows.withColumn("has_parent", F.lit(True))
    ids = curated[entity.parent].select(F.col(BY_NAME[entity.parent].key).alias("_parent")).where("_parent is not null").distinct()
    return rows.join(growing(ids), rows[entity.fk] == ids["_parent"], "left").withColumn("has_parent", F.col("_parent").isNotNull()).drop("_parent")


def _account_of(entity: Entity, parsed: DataFrame, curated: Curated) -> DataFrame:
    cols, amount = entity.columns, F.col(AMOUNTS[entity.name]) if entity.name in AMOUNTS else F.lit(None).cast(MONEY)
    loaded = F.col("reject_reason").isNull()
    # One row per key: the copy that history takes, and how many there were with what amount.
    rows = prepare_snapshot(parsed.select(*cols, F.col("reject_reason").alias("snapshot_at")), entity)
    rows = rows.withColumnRenamed("snapshot_at", "reject_reason")
    skipped = rows.where(~loaded).agg(F.count("*").alias("records")).where("records > 0").select(
        F.lit("not loaded").alias("outcome"), "records", F.lit(None).cast(MONEY).alias("amount")
    )
    keyed = rows.where(loaded).groupBy(*entity.dedupe_keys).agg(
        F.max(F.struct(*entity.dedupe_order)).alias("_v"), F.count("*").alias("copies"), F.sum(amount).alias("all_copies")
    )
    kept = keyed.select(*[(F.col(c) if c in entity.dedupe_keys else F.col(f"_v.{c}")).alias(c) for c in cols], "copies", "all_copies")
    stored = curated[entity.name].select(F.struct(*cols).alias("_stored")).distinct()
    kept = _with_parent(kept, entity, curated)
    kept = kept.join(stored, F.struct(*cols).eqNullSafe(F.col("_stored")), "left")
    positive = F.coalesce(F.col(entity.positive) > 0, F.lit(False)) if entity.positive else F.lit(True)
    outcome = (
        F.when(~F.col("has_parent"), "missing parent").when(~positive, "not positive")
        .when(F.col("_stored").isNotNull(), "current").otherwise("superseded")
    )
    own = F.coalesce(amount, F.lit(0))
    both = F.array(
        F.struct(outcome.alias("outcome"), F.lit(1).cast("long").alias("records"), own.cast(MONEY).alias("amount")),
        F.struct(F.lit("repeat").alias("outcome"), (F.col("copies") - 1).alias("records"), (F.coalesce("all_copies", F.lit(0)) - own).cast(MONEY).alias("amount")),
    )
    counted = kept.select(F.inline(both)).where("records > 0").groupBy("outcome").agg(
        F.sum("records").alias("records"), F.sum("amount").cast(MONEY).alias("amount")
    )
    if entity.name not in AMOUNTS:
        counted = counted.withColumn("amount", F.lit(None).cast(MONEY))
    return counted.unionByName(skipped).select(F.lit(entity.name).alias("entity"), "outcome", "records", "amount")


def account_for_night(parsed: dict[str, DataFrame], curated: Curated) -> DataFrame:
    """Records and amounts of a night's files by what became of them.

    The first outcome that applies counts: not loaded, repeat (another copy of its key was kept),
    missing parent, not positive, current (the curated table holds these values), superseded.
    """
    return reduce(DataFrame.unionByName, [_account_of(e, parsed[e.name], curated) for e in ENTITIES])


def _faults_of(entity: Entity, parsed: DataFrame, curated: Curated) -> DataFrame:
    def fault(cond: Column, text: Column | str) -> Column:
        return F.when(cond, F.lit(text) if isinstance(text, str) else text)

    faults = [fault(F.col(c).isNull(), f"missing value in {c}") for c in entity.columns]
    if entity is POLICIES:
        faults.append(fault(F.col("expiration_date") < F.col("effective_date"), INVERTED_DATES))
    if entity.positive:
        faults.append(fault(F.col(entity.positive) <= 0, NON_POSITIVE))
    if entity.parent:
        orphan = F.col(entity.fk).isNotNull() & ~F.col("has_parent")
        faults.append(fault(orphan, missing_parent_reason(BY_NAME[entity.parent], F.col(entity.fk))))
    skipped = F.col("reject_reason").isNotNull()
    problems = F.when(skipped, F.array(F.lit("not loaded"))).otherwise(F.array_compact(F.array(*faults)))
    return _with_parent(parsed, entity, curated).select(
        "file_name", "line_no", F.when(~skipped, F.col(entity.key)).alias("record_id"), F.explode(problems).alias("problem")
    )


def source_corrections(parsed: dict[str, DataFrame], curated: Curated) -> DataFrame:
    """The lines of a night's files that the source should correct, one row per line and fault.

    Each line is judged by its own values, so faults that only earlier nights show aren't listed.
    """
    return reduce(DataFrame.unionByName, [_faults_of(e, parsed[e.name], curated) for e in ENTITIES])
