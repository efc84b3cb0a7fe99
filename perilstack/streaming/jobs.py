"""Streaming versions of the nightly work.

Snapshot rows arrive as micro-batches; a night may span several batches and its rows may come
in any order. Two patterns are used:

* **Associative state** (a per-key max or min): each trigger appends what its own rows give per
  key, and readers combine these parts. So a trigger costs as much as its rows, however much
  has arrived before.
* **Whole-night rules** (one survivor per id and night, then change detection against
  history) wait until the feed is caught up. Triggers only put rows down by night; then the nights
  that got rows are worked out, and those after them, which build on them.

Every write goes through :class:`perilstack.plans.store.Store`, keyed by micro-batch id,
so a batch replayed after a failure replaces its own earlier attempt instead of adding
to it, and state survives restarts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import yearmonth
from ..operators.audit import INVERTED_ACTION, INVERTED_DATES, NON_POSITIVE, NON_POSITIVE_ACTION
from ..operators.history import backfill_history, dedupe_survivors, growing
from ..plans.concurrent import together
from ..plans.nightly import NightlyJob
from ..plans.store import Store, upto
from ..schemas import AUDIT_SCHEMA, CLAIMS, CUSTOMERS, ENTITIES, PAYMENTS, POLICIES, Entity
from ..sources import landing
from .feeds import read_stream, run_until_caught_up


def _token(batch_id: int) -> str:
    return f"{batch_id:012d}"


# ---------------------------------------------------------------- nights of a feed

NIGHT = "yyyyMMddHHmmss"


class NightFeed:
    """One entity's snapshot rows as they arrive, put down by night in batches ``<night>.<micro-batch>``."""

    def __init__(self, store: Store, root: str, entity: Entity):
        self.store, self.root, self.entity = store, root, entity
        self.table = f"nights_{entity.name}"
        self.schema = T.StructType([*entity.raw_schema(), T.StructField("snapshot_at", T.TimestampNTZType())])

    def receive(self, folder: str) -> None:
        """Take every row that has arrived since the last run."""
        e = self.entity
        src = read_stream(self.store.spark, folder, e.snapshot_table)
        rows = src.select(*[F.col(c).cast(t).alias(c) for c, t in e.fields], "snapshot_at")

        def handle(batch: DataFrame, batch_id: int) -> None:
            night = F.concat(F.date_format("snapshot_at", NIGHT), F.lit(f".{_token(batch_id)}"))
            self.store.write_nights("stream", self.table, batch, night)

        run_until_caught_up(rows, f"{self.root}/_checkpoints/{e.name}", handle)

    def nights(self) -> list[str]:
        return sorted({b.split(".")[0] for b in self.store.batches("stream", self.table)})

    def unfinished(self) -> tuple[str | None, str]:
        """The first night with rows that haven't been worked out, and the last micro-batch so far."""
        done = max(self.store.marks(self.table), default="")
        parts = [b.split(".") for b in self.store.batches("stream", self.table)]
        return min((night for night, token in parts if token > done), default=None), max((token for _, token in parts), default="")

    def finish(self, token: str) -> None:
        """Record that the rows of all micro-batches up to ``token`` have been worked out."""
        if token:
            self.store.mark(self.table, token)

    def rows(self, first: str, last: str | None = None) -> DataFrame:
        """Rows of the nights from ``first`` on, up to ``last``; a date stands for all its nights."""
        return self.store.read_all("stream", self.table, self.schema, after=first, before=upto(last))


# ---------------------------------------------------------------- history upkeep


class StreamingHistory:
    """Append-only history of one entity kept from its snapshot feed."""

    def __init__(self, spark: SparkSession, root: str, entity: Entity):
        self.store = Store(spark, root)
        self.entity = entity
        self.feed = NightFeed(self.store, root, entity)

    def _history(self, before: str | None = None) -> DataFrame:
        e = self.entity
        return self.store.read_all("history", e.history_table, e.history_schema(), before=before)

    def finish_nights(self) -> None:
        """Append the versions of every night that got rows, and of the nights after it, in one pass.

        Rows may still arrive for a night that an earlier run closed. Such a night is worked out
        again from all its rows.
        """
        e, (since, token) = self.entity, self.feed.unfinished()
        if since is None:
            return
        known = growing(self._history(before=since).select(*e.columns))
        fresh = backfill_history(self.feed.rows(since), e).join(known, e.columns, "left_anti")
        written = self.store.write_nights("history", e.history_table, fresh, F.date_format("loaded_at", NIGHT))
        for night in self.store.batches("history", e.history_table):
            if night >= since and night not in written:  # its rows no longer bring a new version
                self.store.write("history", e.history_table, night, self.store.spark.createDataFrame([], e.history_schema()))
        self.feed.finish(token)

    def run(self, folder: str) -> DataFrame:
        self.feed.receive(folder)
        self.finish_nights()
        return self._history()


# ---------------------------------------------------------------- monthly payment totals


def monthly_payment_totals(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Per payment month: total and count of each payment's newest positive version.

    Each trigger stores the survivors per payment and night among its rows. The monthly totals
    are then one grouped pass over them, so late and corrected rows simply move their payment
    to its new month.
    """
    store = Store(spark, root)
    src = read_stream(spark, folder, PAYMENTS.snapshot_table).select(*PAYMENTS.columns, "snapshot_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write("stream", "payment_survivors", _token(batch_id), dedupe_survivors(batch, PAYMENTS))

    run_until_caught_up(src, f"{root}/_checkpoints/payment_totals", handle)
    survivors = dedupe_survivors(store.read_all("stream", "payment_survivors", src.schema), PAYMENTS)
    newest = survivors.where(F.col("payment_amount") > 0).groupBy("payment_id").agg(
        F.max(F.struct("snapshot_at", "policy_id", "payment_date", "payment_amount")).alias("b")
    )
    current = newest.select("b.payment_date", "b.payment_amount").where(F.col("payment_date").isNotNull())
    return current.groupBy(yearmonth(F.col("payment_date")).alias("yearmonth")).agg(
        F.sum("payment_amount").cast("decimal(18,2)").alias("total_payments"),
        F.count(F.lit(1)).cast("bigint").alias("payments"),
    )


# ---------------------------------------------------------------- audit findings


def _findings(src: DataFrame, entity: Entity, cond: Column, reason: str, action: str) -> DataFrame:
    return src.where(cond).select(
        F.lit(entity.curated_table).alias("table_name"),
        F.col(entity.key).cast("bigint").alias("table_id"),
        F.lit(reason).alias("reason"),
        F.lit(action).alias("action_taken"),
        "snapshot_at",
    )


FINDING_KEYS = ["table_name", "table_id", "reason", "action_taken"]


def audit_findings(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Inverted-date and non-positive-payment findings, each raised once with its first sighting."""
    store = Store(spark, root)
    pol = read_stream(spark, folder, POLICIES.snapshot_table)
    pay = read_stream(spark, folder, PAYMENTS.snapshot_table)
    found = _findings(pol, POLICIES, F.col("expiration_date") < F.col("effective_date"), INVERTED_DATES, INVERTED_ACTION)
    found = found.unionByName(_findings(pay, PAYMENTS, F.col("payment_amount") <= 0, NON_POSITIVE, NON_POSITIVE_ACTION))

    def first_sightings(rows: DataFrame, column: str) -> DataFrame:
        return rows.groupBy(*FINDING_KEYS).agg(F.min(column).alias("first_seen"))

    schema = T.StructType([*AUDIT_SCHEMA, T.StructField("first_seen", T.TimestampNTZType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        tok = _token(batch_id)
        store.write("stream", "findings", tok, first_sightings(batch, "snapshot_at"))
        seen = store.read_batch("stream", "findings", tok, schema)
        known = store.read_all("stream", "raised", schema, before=tok)
        cond = [known[k].eqNullSafe(seen[k]) for k in FINDING_KEYS]
        store.write("stream", "raised", tok, seen.join(known, cond, "left_anti"))

    run_until_caught_up(found, f"{root}/_checkpoints/findings", handle)
    return first_sightings(store.read_all("stream", "findings", schema), "first_seen")


# ---------------------------------------------------------------- late arrivals

LATENESS_DAYS = 90


def late_arrivals(spark: SparkSession, folder: str, root: str, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Claim and payment ids first seen on a later night with a business date long past."""
    store = Store(spark, root)
    parts = []
    for e, date_col, label in ((CLAIMS, "claim_date", "claims"), (PAYMENTS, "payment_date", "payments")):
        s = read_stream(spark, folder, e.snapshot_table)
        parts.append(
            s.where(F.col(e.key).isNotNull()).select(
                F.lit(label).alias("table_name"),
                F.col(e.key).alias("id"),
                F.to_date("snapshot_at").alias("night"),
                F.col(date_col).alias("business_date"),
            )
        )
    old = F.col("business_date") < F.date_sub(F.col("night"), lateness_days)
    rows = parts[0].unionByName(parts[1]).select("table_name", "id", "night", F.when(old, F.col("business_date")).alias("late_date"))

    def first_nights(arrivals: DataFrame) -> DataFrame:
        """Per id its first night, with the earliest late date of that night."""
        first = F.min(F.struct("night", F.col("late_date").isNull().alias("in_time"), "late_date")).alias("first")
        return arrivals.groupBy("table_name", "id").agg(first).select("table_name", "id", "first.night", "first.late_date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write("stream", "arrivals", _token(batch_id), first_nights(batch))

    run_until_caught_up(rows, f"{root}/_checkpoints/late", handle)
    arrivals = store.read_all("stream", "arrivals", rows.schema)
    stream_start = arrivals.groupBy("table_name").agg(F.min("night").alias("stream_start"))  # two rows
    late = first_nights(arrivals).where("late_date is not null").join(F.broadcast(stream_start), "table_name").where("night > stream_start")
    return late.select("table_name", "id", F.col("night").alias("first_seen"), F.col("late_date").alias("business_date"))


# ---------------------------------------------------------------- landing ingest


def landing_ingest(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Parse landing chunks as they arrive: rows per entity, quarantined lines, chunk counts.

    Each line is parsed once. Typed rows and rejected lines are written together, with the chunk
    that they came from, and the counts are taken from what was written.
    """
    store = Store(spark, root)
    src = read_stream(spark, folder, "landing_files").select("file_name", "line_no", "line")

    def handle(batch: DataFrame, batch_id: int) -> None:
        def load(e: Entity) -> None:
            bad = F.col("reject_reason").isNotNull()
            store.write("stream", f"raw_{e.name}", _token(batch_id), landing.parse_lines(batch, e).select(
                "file_name", *e.columns, *[F.when(bad, F.col(c)).alias(c) for c in ("line_no", "line")],
                F.col("reject_reason").alias("reason"), (~bad).alias("loaded"),
            ), split=("loaded",))

        chunks = batch.select("file_name").distinct()
        together([*(lambda e=e: load(e) for e in ENTITIES), lambda: store.write("stream", "chunks", _token(batch_id), chunks)])

    run_until_caught_up(src, f"{root}/_checkpoints/landing", handle)
    name = T.StructType().add("file_name", "string")
    counted = [store.read_all("stream", "chunks", name).select("file_name", F.lit(0).alias("loaded"), F.lit(0).alias("rejected"))]
    for e in ENTITIES:
        for loaded in (1, 0):
            lines = store.read_all("stream", f"raw_{e.name}", name, part="loaded=true" if loaded else "loaded=false")
            counted.append(lines.select("file_name", F.lit(loaded).alias("loaded"), F.lit(1 - loaded).alias("rejected")))
    return reduce(DataFrame.unionByName, counted).groupBy("file_name").agg(
        F.sum("loaded").cast("bigint").alias("loaded_rows"),
        F.sum("rejected").cast("bigint").alias("rejected_lines"),
    )


# ---------------------------------------------------------------- curated claims

CLAIM_CHAIN = (CUSTOMERS, POLICIES, CLAIMS)


def curated_claims(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Curated claims kept current from three feeds, whose nights are applied in step.

    Once the feeds are caught up, every night with new rows runs the nightly job for customers,
    policies and claims, so a claim waits in history until its policy is curated and is admitted
    on that night. When rows arrive for a night that an earlier run closed, that night and those
    after it are run again.
    """
    store = Store(spark, root)
    job = NightlyJob(spark, Store(spark, f"{root}/state"))
    feeds = {e.name: NightFeed(store, root, e) for e in CLAIM_CHAIN}
    together([lambda feed=feed: feed.receive(folder) for feed in feeds.values()])
    todo = {name: feed.unfinished() for name, feed in feeds.items()}
    since = min((night[:8] for night, _ in todo.values() if night), default=None)
    for day in sorted({night[:8] for feed in feeds.values() for night in feed.nights()}):
        if since is None or day < since:
            continue
        night = dt.datetime.strptime(day, "%Y%m%d").date()
        raw = {name: feed.rows(day, day) for name, feed in feeds.items()}
        stamps = {name: rows.agg(F.max("snapshot_at")).first()[0] or dt.datetime.combine(night, dt.time(1, 0)) for name, rows in raw.items()}
        job.run(raw, night, stamps, night, entities=list(feeds), replace=True)
    for name, (_, token) in todo.items():
        feeds[name].finish(token)
    return job.curated_table(CLAIMS)
