"""The nightly job: one night's files through raw, history, curated, audit and marts.

Parents run before children (customers, policies, then the facts). Each step is skipped
when its batch is already committed, and every read is pinned to the batches before
tonight, so restarting an interrupted night finishes with the same state as one
uninterrupted run: no history version is appended twice, no curated row is lost or
doubled, and no half-written table is ever visible (see :mod:`perilstack.plans.store`).

Curation and the audit work from what changed: the history versions added since the last
run, and those that wait for a parent, which are kept in a table of their own.
On request a finished night is run again from corrected files, or taken back.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import as_ntz, batch_name
from ..operators.audit import AUDITED, audit_changes, audit_slice, orphans
from ..operators.curate import Curated, admitted, advance, backfill_curated
from ..operators.history import compacted, new_versions, redelivered
from ..schemas import AUDIT_SCHEMA, BY_NAME, ENTITIES, POLICIES, Entity
from .concurrent import levels, one_by_one, together
from .marts import BUILDERS, BY_SEGMENT, segment_facts
from .quality import assert_integrity, curated_integrity
from .store import Store, upto

AUDIT_TABLE = "cleaned_data"
# A skipped line with where it came from.
REJECTED = T.StructType().add("file_name", "string").add("line_no", "long").add("line", "string").add("reason", "string")


def night_date(batch: str) -> dt.date:
    return dt.datetime.strptime(batch, "%Y%m%d").date()


class RunInterrupted(RuntimeError):
    """Raised by ``stop_after`` to simulate a run that died part-way."""


class NightlyJob:
    def __init__(self, spark: SparkSession, store: Store):
        self.spark = spark
        self.store = store

    # --------------------------------------------------------------- readers
    def raw(self, e: Entity, batch: str) -> DataFrame:
        """The typed rows that one night's files brought."""
        return self.store.read_batch("raw", e.raw_table, batch, e.raw_schema(), part="loaded=true")

    def lines(self, e: Entity, batch: str) -> DataFrame:
        """One night's lines as the load typed them: the business columns, and ``reject_reason`` for skipped lines."""
        both = T.StructType([*e.raw_schema(), REJECTED["reason"]])
        return self.store.read_batch("raw", e.raw_table, batch, both).select(*e.columns, F.col("reason").alias("reject_reason"))

    def rejected(self, batch: str) -> DataFrame:
        """The quarantine table of one night: every line that the load skipped, with the reason."""
        parts = [self.store.read_batch("raw", e.raw_table, batch, REJECTED, part="loaded=false") for e in ENTITIES]
        return reduce(DataFrame.unionByName, parts)

    def history(self, e: Entity, last: str | None = None, before: str | None = None) -> DataFrame:
        return self.store.read_all("history", e.history_table, e.history_schema(), before=upto(last) or before)

    def curated_table(self, e: Entity, last: str | None = None, before: str | None = None) -> DataFrame:
        return self.store.read_latest("curated", e.curated_table, e.curated_schema(), before=upto(last) or before)

    def curated(self, last: str | None = None) -> Curated:
        return Curated({e.name: self.curated_table(e, last) for e in ENTITIES})

    def mart(self, name: str, last: str | None = None) -> DataFrame:
        """A mart as last written (on or before batch ``last``), read back in full."""
        return self.store.read_latest("marts", name, before=upto(last))

    def audit_log(self, last: str | None = None) -> DataFrame:
        slices = [self.store.read_latest("audit", e.curated_table, AUDIT_SCHEMA, before=upto(last)) for e in AUDITED]
        return reduce(DataFrame.unionByName, slices)

    def nights(self) -> list[str]:
        """Batches of the nights that were applied and not taken back, oldest first."""
        return [b for b in self.store.runs() if max((m for m in self.store.marks(b) if m[:1].isdigit()), default="").endswith("applied")]

    def note(self, batch: str, what: str) -> None:
        """Record that a night was ``applied`` or ``undone``; the latest note counts."""
        self.store.mark(batch, f"{time.time_ns():020d}-{what}")

    # --------------------------------------------------------------- run
    def load(self, e: Entity, batch: str, rows: DataFrame, loaded_at: dt.datetime | None, replace: bool = False) -> None:
        """Replace an entity's raw table by tonight's rows.

        ``rows`` holds typed rows, or parsed lines with their ``reject_reason``. Lines that
        were rejected go to quarantine in the same write.
        """
        if not replace and self.store.has_batch("raw", e.raw_table, batch):
            return
        if "reject_reason" not in rows.columns:
            rows = rows.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in REJECTED if f.name != "reason"], F.lit(None).cast("string").alias("reject_reason"))
        bad = F.col("reject_reason").isNotNull()
        self.store.write("raw", e.raw_table, batch, rows.select(
            *[F.col(c).cast(t).alias(c) for c, t in e.fields], as_ntz(loaded_at).alias("loaded_at"),
            *[F.when(bad, F.col(c)).alias(c) for c in ("file_name", "line_no", "line")], F.col("reject_reason").alias("reason"),
            (~bad).alias("loaded"),
        ), split=("loaded",))

    def _collect(self, e: Entity, batch: str, loaded_at: dt.datetime, replace: bool) -> None:
        st = self.store
        if replace or not st.has_batch("history", e.history_table, batch):
            pinned = self.history(e, before=batch)
            st.write("history", e.history_table, batch, new_versions(pinned, self.raw(e, batch), e, loaded_at))
            for b in st.batches("history", e.history_table):
                if b.startswith(f"{batch}."):  # versions that came here when an earlier night was taken back
                    st.write("history", e.history_table, b, self.spark.createDataFrame([], e.history_schema()))

    def _added_since(self, layer: str, e: Entity, batch: str) -> tuple[DataFrame, str]:
        """History versions up to tonight that an entity's last table in ``layer`` didn't know, and that table's batch."""
        last = max((b for b in self.store.batches(layer, e.curated_table) if b < batch), default="")
        added = self.store.read_all("history", e.history_table, e.history_schema(), after=upto(last) or "", before=upto(batch))
        return added, last

    def waiting(self, e: Entity, batch: str) -> DataFrame:
        """History versions whose parent isn't curated as of a batch."""
        table = f"{e.curated_table}_waiting"
        if not self.store.has_batch("curated", table, batch):  # all of history is looked through once
            parent = BY_NAME[e.parent]
            found = orphans(self.history(e, last=batch), e, self.curated_table(parent, last=batch).select(parent.key))
            self.store.write("curated", table, batch, found.select(e.history_schema().names))
        return self.store.read_batch("curated", table, batch, e.history_schema())

    def _curate(self, e: Entity, batch: str, replace: bool) -> None:
        st, parent = self.store, BY_NAME.get(e.parent)
        parents = self.curated_table(parent, last=batch) if parent else None
        if replace or not st.has_batch("curated", e.curated_table, batch):
            fresh, last = self._added_since("curated", e, batch)
            parent_ids = None
            if parent:
                parent_ids = parents.select(parent.key).where(F.col(parent.key).isNotNull())
                if last:
                    fresh = fresh.unionByName(self.waiting(e, last))
                left = orphans(fresh, e, parent_ids).select(e.history_schema().names)
                st.write("curated", f"{e.curated_table}_waiting", batch, left)
            current = self.curated_table(e, before=batch)
            st.write("curated", e.curated_table, batch, advance(current, admitted(fresh, e, parent_ids), e))
        if e in AUDITED and (replace or not st.has_batch("audit", e.curated_table, batch)):
            added, _ = self._added_since("audit", e, batch)
            findings = audit_changes(
                e, st.read_latest("audit", e.curated_table, AUDIT_SCHEMA, before=batch), added, self.waiting(e, batch) if parent else None,
                curated_parent=parents, policy_history=self.history(POLICIES, last=batch),
            )
            st.write("audit", e.curated_table, batch, findings)

    def run(
        self,
        raw: dict[str, DataFrame],
        night: dt.date,
        loaded_at: dict[str, dt.datetime] | dt.datetime,
        as_of: dt.date,
        stop_after: str | None = None,
        check_integrity: bool = False,
        entities: list[str] | None = None,
        replace: bool = False,
    ) -> str:
        """Apply one night's raw rows, or parsed lines (see ``load``); returns the night's batch id.

        Steps that do not depend on each other (the five raw tables, the five history
        appends, sibling fact tables, the marts) run as concurrent Spark jobs; parents are
        always curated before their children. ``entities`` limits the run to those
        entities (parents must be included) and skips the marts. ``stop_after`` (like
        ``"collect:policies"``) raises :class:`RunInterrupted` after that step, running
        the steps after the loads one by one so the stop point is exact. With ``replace`` every step runs
        again although its batch is committed, for a night whose files were corrected;
        nights after it build on it and have to be run again too.
        """
        st = self.store
        batch = batch_name(night)
        stamps = loaded_at if isinstance(loaded_at, dict) else {e.name: loaded_at for e in ENTITIES}
        todo = [e for e in ENTITIES if entities is None or e.name in entities]
        step = one_by_one if stop_after else together
        earlier = [b for b in st.runs() if b < batch]
        if replace and not set(earlier) <= set(self.nights()):  # tables of nights after one taken back still show it
            self._rebuild(max(earlier))

        together([lambda e=e: self.load(e, batch, raw[e.name], stamps[e.name], replace) for e in todo])

        if stop_after:
            for e in todo:
                self._collect(e, batch, stamps[e.name], replace)
                if stop_after == f"collect:{e.name}":
                    raise RunInterrupted(f"stopped after collecting {e.name}")
        else:
            step([lambda e=e: self._collect(e, batch, stamps[e.name], replace) for e in todo])

        for level in levels(todo):
            if stop_after:
                for e in level:
                    self._curate(e, batch, replace)
                    if stop_after == f"curate:{e.name}":
                        raise RunInterrupted(f"stopped after curating {e.name}")
            else:
                step([lambda e=e: self._curate(e, batch, replace) for e in level])

        if entities is not None:
            return batch
        cur = self.curated(last=batch)
        if check_integrity:
            assert_integrity(curated_integrity(cur))
        self._write_marts(cur, as_of, batch, [name for name in BUILDERS if replace or not st.has_batch("marts", name, batch)], step)
        self.note(batch, "applied")
        return batch

    def _write_marts(self, current: Curated, as_of: dt.date, batch: str, names: list[str], step: Callable = together) -> None:
        """Write the named marts; those by segment follow the sums that they share."""
        write = lambda name, build: self.store.write("marts", name, batch, build)
        shared = [name for name in names if name in BY_SEGMENT]
        first = [lambda: write("segment_facts", segment_facts(current))] if shared else []
        step([*first, *(lambda name=name: write(name, BUILDERS[name](current, as_of)) for name in names if name not in shared)])
        if shared:
            summed = Curated(current.tables, self.mart("segment_facts", batch))
            step([lambda name=name: write(name, BUILDERS[name](summed, as_of)) for name in shared])

    # --------------------------------------------------------------- undoing
    def back_out(self, night: dt.date) -> None:
        """Take a night back, as if its files had never been delivered.

        Its history versions go. One that a later night delivered again is stored as of that
        night instead; only such rows are written, the rest of history stays as it is. Curated
        tables, the audit log and the marts are rebuilt from the corrected history, as of the
        last night that is left. The same files aren't applied again, but corrected ones can be.
        """
        st, batch = self.store, batch_name(night)
        if batch not in self.nights():
            raise ValueError(f"no run of {night} to take back")
        applied = self.nights()
        last = max(applied)
        raw_rows = lambda e: T.StructType([*e.raw_schema(), T.StructField("loaded_at", T.TimestampNTZType())])

        def correct(e: Entity) -> None:
            own = [b for b in st.batches("history", e.history_table) if b.split(".")[0] == batch]
            gone = reduce(DataFrame.unionByName, [st.read_batch("history", e.history_table, b, e.history_schema()) for b in own], self.spark.createDataFrame([], e.history_schema()))
            later = st.read_all("raw", e.raw_table, raw_rows(e), after=upto(batch), part="loaded=true")
            later = later.where(F.date_format("loaded_at", "yyyyMMdd").isin(applied))
            kept = redelivered(gone, later.withColumnRenamed("loaded_at", "snapshot_at"), e)
            st.write_nights("history", e.history_table, kept, F.concat(F.date_format("loaded_at", "yyyyMMdd"), F.lit(f".{batch}")))
            for b in own:
                st.write("history", e.history_table, b, self.spark.createDataFrame([], e.history_schema()))

        together([lambda e=e: correct(e) for e in ENTITIES])
        self.note(batch, "undone")
        self._rebuild(last)
        current, as_of = self.curated(), max(map(night_date, self.nights()), default=night)
        self._write_marts(current, as_of, last, list(BUILDERS))

    def _rebuild(self, batch: str) -> None:
        """Derive curated tables and audit log as of a batch from all of history up to it."""
        self._curate_again(batch)

        def audit(e: Entity) -> None:
            parent = self.curated_table(BY_NAME[e.parent], last=batch)
            self.store.write("audit", e.curated_table, batch, audit_slice(e, self.history(e, last=batch), parent, self.history(POLICIES, last=batch)))

        together([lambda e=e: audit(e) for e in AUDITED])

    def _curate_again(self, batch: str) -> None:
        """Rebuild the curated tables as of a batch from history, as the nights up to it leave them."""
        st = self.store
        runs = self.spark.createDataFrame([(night_date(b),) for b in self.nights() if b <= batch], "night date")

        def curate(e: Entity) -> None:
            parent, history = BY_NAME.get(e.parent), self.history(e, last=batch)
            from_night = parent and st.read_latest("curated", f"{parent.curated_table}_since", before=upto(batch))
            current, since = backfill_curated(history, e, from_night, runs)
            st.write("curated", e.curated_table, batch, current)
            if parent:
                ids = self.curated_table(parent, last=batch).select(parent.key)
                st.write("curated", f"{e.curated_table}_waiting", batch, orphans(history, e, ids).select(e.history_schema().names))
            if any(child.parent == e.name for child in ENTITIES):
                st.write("curated", f"{e.curated_table}_since", batch, since)

        for level in levels(list(ENTITIES)):
            together([lambda e=e: curate(e) for e in level])

    def compact(self) -> None:
        """Rid history of versions that repeat the load before, and rebuild the curated tables to match.

        The audit log and the marts stay as they are, for they don't depend on such versions.
        """
        st = self.store

        def shrink(e: Entity) -> None:
            old = st.batches("history", e.history_table)
            kept = compacted(self.history(e), e)
            written = st.write_nights("history", e.history_table, kept, F.date_format("loaded_at", "yyyyMMdd"))
            for b in set(old) - set(written):  # nothing of these is left
                st.write("history", e.history_table, b, self.spark.createDataFrame([], e.history_schema()))

        together([lambda e=e: shrink(e) for e in ENTITIES])
        self._curate_again(max(self.nights()))

    # --------------------------------------------------------------- sizes
    def table_sizes(self, last: str | None = None, with_raw: bool = True, with_marts: bool = True) -> DataFrame:
        """Row count of every stored table as it stood after batch ``last`` (default: the latest night); lazy."""
        last = last or max(self.nights(), default="")
        tables = {}
        for e in ENTITIES:
            if with_raw:
                tables[e.raw_table] = self.raw(e, last)
            tables[e.history_table] = self.history(e, last)
            tables[e.curated_table] = self.curated_table(e, last)
        tables[AUDIT_TABLE] = self.audit_log(last)
        if with_marts:
            tables |= {name: self.mart(name, last) for name in BUILDERS}
        return row_counts(tables)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rows`` for each table (lazy)."""
    counts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)
