"""Curation: one current, valid row per id, upserted each night and never deleted.

Candidates are history versions that pass the entity's filters (a positive amount, a
curated parent). Filters apply before ranking, so the newest *valid* version wins. Ties
on ``loaded_at`` go to the first in descending order of the other business columns,
nulls last. A null id never matches in the upsert, so each nightly run adds one more
null-id row: the newest null-id candidate of that run.

Two ways to get the same table:

* :func:`advance` takes last night's table one night further. It reads only the versions that
  became candidates since: new ones, and older ones whose parent has come.
* :func:`backfill_curated` gives the table after a whole sequence of nights in one
  declarative pass. History and parents only ever grow, so a version stays a candidate
  from the night it and its parent are both present; the current row per id is then the
  best candidate overall, and only the null-id rows need the per-night view.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import Entity
from .history import growing


def night_of(ts: Column) -> Column:
    return F.to_date(ts)


def _best(entity: Entity) -> Column:
    """Newest loaded_at first, then the other business columns descending, nulls last."""
    return F.max(F.struct("loaded_at", *entity.rank_order)).alias("_best")


def _unpack(entity: Entity, best: str = "_best") -> list[Column]:
    return [
        (F.col(entity.key) if c == entity.key else F.col(f"{best}.{c}")).alias(c) for c in entity.columns
    ] + [F.col(f"{best}.loaded_at").alias("loaded_at")]


def valid_versions(history: DataFrame, entity: Entity) -> DataFrame:
    """History versions that pass the entity's own row filter (a positive amount)."""
    h = history.select(*entity.columns, "loaded_at")
    if entity.positive:
        h = h.where(F.col(entity.positive) > 0)
    return h


# ---------------------------------------------------------------- one night


def admitted(versions: DataFrame, entity: Entity, parent_ids: DataFrame | None) -> DataFrame:
    """Versions that are candidates: they pass the entity's filter and their parent is curated.

    ``parent_ids`` holds one column, the parent key, of the curated parent table.
    """
    cands = valid_versions(versions, entity)
    if entity.parent:
        cands = cands.join(growing(parent_ids.select(F.col(parent_ids.columns[0]).alias(entity.fk))), entity.fk, "left_semi")
    return cands.select(*entity.columns, "loaded_at")


def advance(current: DataFrame, fresh: DataFrame, entity: Entity) -> DataFrame:
    """Update or insert the ids of tonight's new candidates, and never delete.

    A candidate stays one for good, so an id's best version is its current row or a new one. Rows
    of other ids pass through; they aren't shuffled if Spark finds the new candidates small enough
    to broadcast. The best null-id candidate so far is added once more.
    """
    key, ids = F.col(entity.key), fresh.select(entity.key)
    contenders = current.join(ids, entity.key, "left_semi").unionByName(fresh.where(key.isNotNull()))
    winners = contenders.groupBy(entity.key).agg(_best(entity)).select(*_unpack(entity))
    nulls = current.where(key.isNull()).unionByName(fresh.where(key.isNull())).agg(_best(entity)).where(F.col("_best").isNotNull())
    nulls = nulls.select(F.lit(None).cast("bigint").alias(entity.key), "_best").select(*_unpack(entity))
    untouched = current.join(ids, entity.key, "left_anti")
    return untouched.unionByName(winners).unionByName(nulls)


# ---------------------------------------------------------------- many nights


def candidates_from(history: DataFrame, entity: Entity, parent_from: DataFrame | None) -> DataFrame:
    """Valid versions with ``start``: the first night they are candidates.

    ``parent_from`` maps a parent id to the first night it is curated.
    """
    cands = valid_versions(history, entity).withColumn("_night", night_of(F.col("loaded_at")))
    if not entity.parent:
        return cands.withColumn("start", F.col("_night")).drop("_night")
    pf = parent_from.select(F.col(parent_from.columns[0]).alias(entity.fk), F.col("from_night"))
    joined = cands.join(growing(pf), entity.fk, "inner")
    return joined.withColumn("start", F.greatest("_night", "from_night")).drop("_night", "from_night")


def curated_from(cands: DataFrame, entity: Entity) -> DataFrame:
    """First night each non-null id is curated, for its children's parent check."""
    return (
        cands.where(F.col(entity.key).isNotNull())
        .groupBy(entity.key)
        .agg(F.min("start").alias("from_night"))
    )


def null_id_rows(cands: DataFrame, entity: Entity, run_nights: DataFrame) -> DataFrame:
    """One row per run night: the newest null-id candidate available that night.

    Candidates are first reduced to the best per start night (a map-side combined
    aggregate), so the running maximum only sees one row per night.
    """
    per_start = (
        cands.where(F.col(entity.key).isNull())
        .groupBy(F.col("start").alias("night"))
        .agg(_best(entity))
        .withColumn("_run", F.lit(False))
    )
    runs = run_nights.select("night", F.lit(None).alias("_best"), F.lit(True).alias("_run"))
    runs = runs.withColumn("_best", F.col("_best").cast(per_start.schema["_best"].dataType))
    w = Window.orderBy("night", "_run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_start.unionByName(runs).withColumn("_best", F.max("_best").over(w))
    picked = running.where(F.col("_run") & F.col("_best").isNotNull())
    return picked.select(F.lit(None).cast("bigint").alias(entity.key), "_best").select(*_unpack(entity))


def backfill_curated(
    history: DataFrame, entity: Entity, parent_from: DataFrame | None, run_nights: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Curated table after every run night, and the night each id became curated."""
    cands = candidates_from(history, entity, parent_from)
    keyed = cands.where(F.col(entity.key).isNotNull()).groupBy(entity.key).agg(_best(entity)).select(*_unpack(entity))
    curated = keyed.unionByName(null_id_rows(cands, entity, run_nights))
    return curated, curated_from(cands, entity)


@dataclass
class Curated:
    """Curated tables of the five entities, by entity name.

    ``segment_facts`` holds their sums per segment and month, if these are stored.
    """

    tables: dict[str, DataFrame]
    segment_facts: DataFrame | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def customers(self) -> DataFrame:
        return self.tables["customers"]

    @property
    def policies(self) -> DataFrame:
        return self.tables["policies"]

    @property
    def claims(self) -> DataFrame:
        return self.tables["claims"]

    @property
    def payments(self) -> DataFrame:
        return self.tables["payments"]

    @property
    def endorsements(self) -> DataFrame:
        return self.tables["endorsements"]

