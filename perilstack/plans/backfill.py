"""State after a sequence of stored snapshot nights, built in one declarative plan.

The nightly job applies each night's snapshot in turn (see :mod:`perilstack.plans.nightly`).
When the nights are already stored as snapshot tables, the same end state - history,
curated tables and audit log - follows from closed forms over all nights at once,
without materialising any intermediate night. Tests check both ways agree.

Each table - history, curated, a slice of the audit log, a mart - is written to a lasting
store on first use and read back, so every later consumer starts from Parquet instead of
re-deriving the parent-to-child curation chain inside its own plan. The store's folder
follows from the input's version, so later sessions with the same shared folder find it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import batch_name
from ..operators.audit import AUDITED, audit_slice
from ..operators.curate import Curated, backfill_curated
from ..operators.history import backfill_history
from ..schemas import AUDIT_SCHEMA, BY_NAME, ENDORSEMENTS, ENTITIES, PAYMENTS, POLICIES
from ..session import new_state_dir, shared_dir
from ..sources.snapshots import read_snapshots, read_table
from .concurrent import levels, together
from .marts import BUILDERS, BY_SEGMENT, ON_REQUEST, segment_facts
from .store import Store


class LazyTables:
    """A read-only mapping whose tables are built on first access, once, even under threads."""

    def __init__(self, build: Callable[[str], DataFrame]):
        self._build = build
        self._done: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._guard = threading.Lock()

    def __getitem__(self, name: str) -> DataFrame:
        with self._guard:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if name not in self._done:
                self._done[name] = self._build(name)
        return self._done[name]

    def __contains__(self, name: str) -> bool:
        return name in BY_NAME

    def values(self):
        return [self[e.name] for e in ENTITIES]


def fingerprint(spark: SparkSession, folder: str, tables: list[str]) -> tuple:
    """Sizes and modification times of the input tables, to tell input versions apart."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for t in tables:
        p = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{t}.parquet")
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            out.append((t, None))
            continue
        it = fs.listFiles(p, True)
        files = []
        while it.hasNext():
            f = it.next()
            files.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
        out.append((t, tuple(sorted(files))))
    return tuple(out)


def digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:20]


# States per (application, store folder), reused across queries.
_STATES: dict[tuple, "SnapshotState"] = {}


class SnapshotState:
    """History, curated tables, audit log and marts after the stored nights of ``folder``.

    ``upto`` (a date) replays only the nights on or before it. Tables are built on first
    use and kept in the store under ``root`` (by default a new folder). With ``materialize``
    off, nothing is written and every table stays one lazy plan.
    """

    def __init__(self, spark: SparkSession, folder: str, upto=None, materialize: bool = True, root: str | None = None):
        self.spark = spark
        self.folder = folder
        self.upto = upto
        self.store = Store(spark, root or new_state_dir(spark, "snapshots")) if materialize else None
        self.snapshots = LazyTables(self._snapshot)
        self.histories = LazyTables(self._history)
        self._curation: dict[str, tuple[DataFrame, DataFrame]] = {}
        self._locks: dict[str, threading.RLock] = {}
        self._guard = threading.Lock()

    @classmethod
    def of(cls, spark: SparkSession, folder: str, upto=None) -> "SnapshotState":
        """The lasting state of this input version (created on first request)."""
        version = digest(folder.rstrip("/"), str(upto), fingerprint(spark, folder, [e.snapshot_table for e in ENTITIES]))
        key = (spark.sparkContext.applicationId, root := f"{shared_dir(spark)}/portfolio/{version}/snapshots")
        if key not in _STATES:
            _STATES[key] = cls(spark, folder, upto, root=root)
        return _STATES[key]

    def _lock(self, name: str) -> threading.RLock:
        with self._guard:
            return self._locks.setdefault(name, threading.RLock())

    def _kept(self, layer: str, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table of the store as of the last night, written on first request."""
        if self.store is None:
            return build()
        with self._lock(f"{layer}/{table}"):
            if not self.store.has_batch(layer, table, self.batch):
                self.store.write(layer, table, self.batch, build())
            return self.store.read_latest(layer, table)

    # ------------------------------------------------------------ builders
    def _snapshot(self, name: str) -> DataFrame:
        df = read_snapshots(self.spark, self.folder, BY_NAME[name])
        if self.upto is not None:
            df = df.where(F.to_date("snapshot_at") <= F.lit(self.upto).cast("date"))
        # docs are typed once; the other tables are typed as they are
        return self._raw(name, df) if self.store and name == ENDORSEMENTS.name else df

    def _raw(self, name: str, rows: DataFrame) -> DataFrame:
        """The typed rows of every night in the raw layer, a batch per night."""
        e = BY_NAME[name]
        with self._lock(e.raw_table):
            if not self.store.batches("raw", e.raw_table):
                dated = rows.select(*e.columns, F.col("snapshot_at").alias("loaded_at"), F.lit(True).alias("loaded"))
                self.store.write_nights("raw", e.raw_table, dated, F.date_format("loaded_at", "yyyyMMdd"), split=("loaded",))
        schema = T.StructType([*e.raw_schema(), T.StructField("loaded_at", T.TimestampNTZType())])
        return self.store.read_all("raw", e.raw_table, schema, part="loaded=true").withColumnRenamed("loaded_at", "snapshot_at")

    def _history(self, name: str) -> DataFrame:
        e = BY_NAME[name]
        built = lambda: backfill_history(self.snapshots[name], e)
        if self.store is None:
            return built()
        if not self.store.batches("history", e.history_table):
            self.store.write_nights("history", e.history_table, built(), F.date_format("loaded_at", "yyyyMMdd"))
        return self.store.read_all("history", e.history_table, e.history_schema())

    def prepare(self) -> None:
        """Store every history, then every curated table level by level, as concurrent jobs."""
        self.run_nights  # resolve the night list once, before the threads start
        together([lambda e=e: self.histories[e.name] for e in ENTITIES])
        for level in levels(list(ENTITIES)):
            together([lambda e=e: self._curate(e.name) for e in level])

    def _curate(self, name: str) -> tuple[DataFrame, DataFrame]:
        """An entity's curated table, and the first night each id is curated."""
        with self._lock(name):
            if name not in self._curation:
                e = BY_NAME[name]
                parent_from = self._curate(e.parent)[1] if e.parent else None
                cur, since = backfill_curated(self.histories[name], e, parent_from, self.run_nights)
                if any(child.parent == name for child in ENTITIES):
                    since = self._kept("curated", f"{e.curated_table}_since", lambda plan=since: plan)
                self._curation[name] = self._kept("curated", e.curated_table, lambda: cur), since
            return self._curation[name]

    # ------------------------------------------------------------ views
    @cached_property
    def night_list(self) -> list:
        """The run nights as Python dates, oldest first: every night a snapshot table has rows."""
        nights = None
        stored = {table for table, files in fingerprint(self.spark, self.folder, [e.snapshot_table for e in ENTITIES]) if files}
        for e in (e for e in ENTITIES if e.snapshot_table in stored):
            df = read_table(self.spark, self.folder, e.snapshot_table)
            if self.upto is not None:
                df = df.where(F.to_date("snapshot_at") <= F.lit(self.upto).cast("date"))
            n = df.select(F.to_date("snapshot_at").alias("night")).distinct()
            nights = n if nights is None else nights.unionByName(n)
        # one small row per night, so collecting it is bounded by the number of nights
        return sorted({r["night"] for r in nights.distinct().collect()}) if stored else []

    @cached_property
    def run_nights(self) -> DataFrame:
        return self.spark.createDataFrame([(d,) for d in self.night_list], "night date")

    @cached_property
    def last_night(self):
        """The date of the last run as a literal column (null with no nights)."""
        last = self.night_list[-1] if self.night_list else None
        return F.lit(last).cast("date")

    @property
    def batch(self) -> str:
        """Name of the last night's batch in the store."""
        return batch_name(self.night_list[-1] if self.night_list else dt.date.min)

    def curated_alone(self, name: str) -> DataFrame:
        """One curated table; only that entity and its parents are stored, their histories side by side."""
        chain, e = [], BY_NAME[name]
        while e:
            chain.append(e.name)
            e = BY_NAME.get(e.parent)
        together([lambda: self.run_nights, *(lambda n=n: self.histories[n] for n in chain)])
        return self._curate(name)[0]

    def curated_since(self, name: str) -> DataFrame:
        """The first night each id of an entity is curated."""
        return self._curate(name)[1]

    @cached_property
    def curated(self) -> Curated:
        """All curated tables; the first request stages every entity, siblings side by side."""
        self.prepare()
        return Curated(LazyTables(lambda name: self._curate(name)[0]))

    def audit_of(self, name: str) -> DataFrame:
        """One entity's slice of the audit log."""
        e = BY_NAME[name]
        return self._kept("audit", e.curated_table, lambda: audit_slice(
            e, self.histories[name], curated_parent=self.curated_alone(e.parent) if e.parent else None,
            policy_history=self.histories[POLICIES.name],
        ))

    @cached_property
    def audit(self) -> DataFrame:
        """The whole audit log, slice by slice."""
        self.curated  # stores what all slices need
        together([lambda e=e: self.audit_of(e.name) for e in AUDITED])
        slices = [self.audit_of(e.name).select(AUDIT_SCHEMA.names) for e in AUDITED]
        return reduce(DataFrame.unionByName, slices)

    def mart(self, name: str) -> DataFrame:
        """A mart as of the last night."""
        def build() -> DataFrame:
            current = self.curated
            if name in BY_SEGMENT:
                current = Curated(current.tables, self._kept("marts", "segment_facts", lambda: segment_facts(current)))
            return (BUILDERS | ON_REQUEST)[name](current, self.last_night)

        return self._kept("marts", name, build)

    def complete(self) -> Store:
        """Store every table that the nightly run leaves, and the raw rows of all nights."""
        self.prepare()
        together([
            *(lambda e=e: self._raw(e.name, self.snapshots[e.name]) for e in ENTITIES), *(lambda e=e: self.audit_of(e.name) for e in AUDITED), *(lambda n=n: self.mart(n) for n in BUILDERS),
        ])
        for night in self.night_list:
            if not self.store.marks(batch_name(night)):
                self.store.mark(batch_name(night), "0-applied")
        return self.store

    def night_dates(self) -> list:
        return list(self.night_list)

    def as_of(self, as_of=None):
        """``as_of`` when given, else the date of the last stored night."""
        return self.last_night if as_of is None else as_of

    @property
    def payments(self) -> DataFrame:
        return self.curated[PAYMENTS.name]
