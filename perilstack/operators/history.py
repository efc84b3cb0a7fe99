"""Append-only change history ("collect").

Each night one copy per dedupe key survives: the first in descending order of the other
business columns, nulls last. It is appended unless history already holds a row equal to
it on every business column; a null equals nothing, so a row with any null is appended
every night, and a value that returns to an earlier one is not appended again.

The survivor is picked with ``max(struct(...))`` in a grouped aggregate rather than a
window: Spark combines partial maxima map-side, so a key that holds a third of all rows
(all null ids are one key) never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import as_ntz
from ..schemas import CLAIMS, Entity


def normalize_status(c: Column) -> Column:
    """Claim status as stored: spaces (not tabs) trimmed at both ends, then upper-cased."""
    return F.upper(F.trim(c))


def growing(side: DataFrame) -> DataFrame:
    """One side of a join, for tables that grow with the portfolio: joined on the executors, never sent through Spark's driver.

    Spark judges by size on disk what is small enough to broadcast. Ids and amounts take many times
    that in memory, and a night joins dozens of such tables.
    """
    return side.hint("merge")


def prepare_snapshot(snapshot: DataFrame, entity: Entity) -> DataFrame:
    """Project the business columns (plus ``snapshot_at`` when present) and normalise them."""
    cols = [
        normalize_status(F.col(n)).alias(n) if (entity is CLAIMS and n == "claim_status") else F.col(n).cast(t).alias(n)
        for n, t in entity.fields
    ]
    extra = ["snapshot_at"] if "snapshot_at" in snapshot.columns else []
    return snapshot.select(*cols, *extra)


def dedupe_survivors(snapshot: DataFrame, entity: Entity, night_col: str = "snapshot_at") -> DataFrame:
    """One row per dedupe key and night: the first in descending order of the other columns, nulls last."""
    picked = snapshot.groupBy(*entity.dedupe_keys, night_col).agg(F.max(F.struct(*entity.dedupe_order)).alias("_v"))
    cols = [(F.col(c) if c in entity.dedupe_keys else F.col(f"_v.{c}")).alias(c) for c in entity.columns]
    return picked.select(*cols, night_col)


def any_null(entity: Entity) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in entity.columns])


def backfill_history(snapshots: DataFrame, entity: Entity) -> DataFrame:
    """The history the nightly append leaves after every night in ``snapshots``, in one pass.

    A null-free survivor is appended on the first night its exact values survive, and
    never again; a survivor with a null is appended on every night it survives.

    Rows are dealt by their dedupe key once, which keeps all nights and versions of a key together.
    Rows without an id are one big key; they are reduced where they lie before they are dealt.
    """
    rows, key = prepare_snapshot(snapshots, entity), F.col(entity.key)
    keyed = _versions(rows.where(key.isNotNull()).repartition(*entity.dedupe_keys), entity)
    return keyed.unionByName(_versions(rows.where(key.isNull()), entity))


def _versions(rows: DataFrame, entity: Entity) -> DataFrame:
    survivors = dedupe_survivors(rows, entity)
    every_night = F.when(any_null(entity), F.col("snapshot_at"))
    versions = survivors.groupBy(*entity.columns, every_night.alias("_night")).agg(F.min("snapshot_at").alias("snapshot_at"))
    return versions.select(
        *entity.columns,
        F.col("snapshot_at").alias("loaded_at"),
        F.lit(entity.record_source).alias("record_source"),
    )


def new_versions(history: DataFrame, snapshot: DataFrame, entity: Entity, loaded_at, null_safe: bool = False) -> DataFrame:
    """Versions one night's snapshot appends to ``history`` (insert-only merge).

    The anti join compares every business column with ``=``, so null never matches and a
    row with a null is appended every night. With ``null_safe`` nulls match nulls, so an
    unchanged row with a null is stored once.
    """
    snap = prepare_snapshot(snapshot, entity).withColumn("snapshot_at", as_ntz(loaded_at))
    survivors = dedupe_survivors(snap, entity)
    stored = growing(history.select(*entity.columns))
    if null_safe:
        stored = stored.select(*[F.col(c).alias(f"_h_{c}") for c in entity.columns])
        cond = [survivors[c].eqNullSafe(stored[f"_h_{c}"]) for c in entity.columns]
        fresh = survivors.join(stored, cond, "left_anti")
    else:
        fresh = survivors.join(stored, entity.columns, "left_anti")
    return fresh.select(
        *entity.columns,
        F.col("snapshot_at").alias("loaded_at"),
        F.lit(entity.record_source).alias("record_source"),
    )


def redelivered(gone: DataFrame, later: DataFrame, entity: Entity) -> DataFrame:
    """Versions taken from history that a later night brings again, as of the first such night.

    ``later`` holds the rows of later nights with their ``snapshot_at``. A version with a null was
    stored every night anyway, so it isn't brought back.
    """
    survivors = dedupe_survivors(prepare_snapshot(later, entity), entity)
    again = survivors.join(growing(gone.select(*entity.columns)), entity.columns, "left_semi")
    return again.groupBy(*entity.columns).agg(F.min("snapshot_at").alias("loaded_at")).withColumn(
        "record_source", F.lit(entity.record_source)
    )


def compacted(history: DataFrame, entity: Entity) -> DataFrame:
    """History without versions that repeat the load before.

    An id's versions of one load are dropped when its load before held the same ones, nulls equal;
    a change back to earlier values stays. Versions are compared by their number and two sums of
    64-bit hashes, so a load of any size costs one row. Versions without an id stay.
    """
    values = [*entity.columns, *[F.col(c).isNull() for c in entity.columns]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).alias(f"h{seed}") for seed in (1, 2)]
    loads = history.where(F.col(entity.key).isNotNull()).groupBy(entity.key, "loaded_at").agg(F.count("*").alias("n"), *sums)
    held = F.struct("n", "h1", "h2")
    repeats = loads.withColumn("same", F.lag(held).over(Window.partitionBy(entity.key).orderBy("loaded_at")) == held).where("same")
    return history.join(growing(repeats.select(entity.key, "loaded_at")), [entity.key, "loaded_at"], "left_anti").select(*history.columns)
