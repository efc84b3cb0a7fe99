"""Streaming jobs fed a night at a time in several files equal the batch results."""

import os
import shutil
import tempfile
import time
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from perilstack.plans.backfill import SnapshotState
from perilstack.queries import streams
from perilstack.schemas import CLAIMS, PAYMENTS
from perilstack.streaming import feeds, jobs


@pytest.fixture(autouse=True)
def a_file_per_batch(monkeypatch):
    monkeypatch.setattr(feeds, "BATCH_BYTES", 1, raising=False)


def split_feed(src_file, out_dir, id_col, parts=2):
    """Write the table as files in snapshot order, each night split into ``parts`` files in reverse row order."""
    table = pq.read_table(src_file)
    df = table.to_pandas()
    os.makedirs(out_dir)
    n = 0
    for night, rows in sorted(df.groupby("snapshot_at"), key=lambda kv: kv[0]):
        rows = rows.iloc[::-1]
        for k in range(parts):
            piece = rows.iloc[k::parts]
            pq.write_table(table.from_pandas(piece, schema=table.schema, preserve_index=False), f"{out_dir}/part-{n:04d}.parquet")
            n += 1
            time.sleep(0.02)


@pytest.fixture(scope="module")
def feed(small_dir):
    folder = tempfile.mkdtemp(prefix="feed-")
    for table, key in [
        ("customer_snapshots", "customer_id"),
        ("policy_snapshots", "policy_id"),
        ("claim_snapshots", "claim_id"),
        ("payment_snapshots", "payment_id"),
    ]:
        split_feed(f"{small_dir}/{table}.parquet", f"{folder}/{table}.parquet", key)
    return folder


def bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_history_equals_batch(spark, feed, small_dir):
    cols = PAYMENTS.history_schema().names
    got = bag(streams.stream_collect_payments(spark, feed), cols)
    want = bag(SnapshotState(spark, small_dir).histories["payments"], cols)
    assert got == want


def test_stream_curated_claims_equals_batch(spark, feed, small_dir):
    cols = CLAIMS.curated_schema().names
    got = bag(streams.stream_curated_claims(spark, feed), cols)
    want = bag(SnapshotState(spark, small_dir).curated["claims"], cols)
    assert got == want


def test_restarted_streams_take_the_rest_of_a_closed_night(spark, feed, small_dir):
    part, history_root, claims_root = (tempfile.mkdtemp(prefix="restart-") for _ in range(3))
    last_half = {}
    for table in os.listdir(feed):
        os.mkdir(f"{part}/{table}")
        *early, last_half[table] = sorted(os.listdir(f"{feed}/{table}"))
        for name in early:
            shutil.copy2(f"{feed}/{table}/{name}", f"{part}/{table}/{name}")

    def run():
        history = jobs.StreamingHistory(spark, history_root, PAYMENTS).run(part)
        return bag(history, PAYMENTS.history_schema().names), bag(jobs.curated_claims(spark, part, claims_root), CLAIMS.curated_schema().names)

    state = SnapshotState(spark, small_dir)
    want = bag(state.histories["payments"], PAYMENTS.history_schema().names), bag(state.curated["claims"], CLAIMS.curated_schema().names)
    before = run()
    assert before[0] != want[0] and before[1] != want[1]
    for table, name in last_half.items():
        shutil.copy2(f"{feed}/{table}/{name}", f"{part}/{table}/{name}")
    assert run() == want


def test_stream_monthly_totals(spark, feed, small_dir):
    rows = [r.asDict() for r in spark.read.parquet(f"{small_dir}/payment_snapshots.parquet").collect()]
    # brute force: per id and night the max of (policy_id, date, amount) with None smallest
    key = lambda r: tuple((v is not None, v) for v in (r["policy_id"], r["payment_date"], r["payment_amount"]))
    survivors = {}
    for r in rows:
        k = (r["payment_id"], r["snapshot_at"])
        if k not in survivors or key(r) > key(survivors[k]):
            survivors[k] = r
    newest = {}
    for (pid, night), r in survivors.items():
        if r["payment_amount"] is not None and r["payment_amount"] > 0:
            if pid not in newest or night > newest[pid][0]:
                newest[pid] = (night, r)
    want = defaultdict(lambda: [0, 0])
    for _, r in newest.values():
        if r["payment_date"] is not None:
            ym = r["payment_date"].year * 100 + r["payment_date"].month
            want[ym][0] += r["payment_amount"]
            want[ym][1] += 1
    got = {r["yearmonth"]: [r["total_payments"], r["payments"]] for r in streams.stream_monthly_payment_totals(spark, feed).collect()}
    assert got == dict(want)


def test_stream_findings(spark, feed, small_dir):
    got = {(r["table_name"], r["table_id"]): r["first_seen"] for r in streams.stream_audit_findings(spark, feed).collect()}
    want = {}
    for r in spark.read.parquet(f"{small_dir}/payment_snapshots.parquet").where("payment_amount <= 0").collect():
        k = ("trn_payments", r["payment_id"])
        want[k] = min(want.get(k, r["snapshot_at"]), r["snapshot_at"])
    for r in spark.read.parquet(f"{small_dir}/policy_snapshots.parquet").where("expiration_date < effective_date").collect():
        k = ("trn_policies", r["policy_id"])
        want[k] = min(want.get(k, r["snapshot_at"]), r["snapshot_at"])
    assert got == want


@pytest.mark.parametrize("run, table, sources", [
    (jobs.monthly_payment_totals, "payment_survivors", ["payment_snapshots"]),
    (jobs.audit_findings, "findings", ["payment_snapshots", "policy_snapshots"]),
    (jobs.late_arrivals, "arrivals", ["payment_snapshots", "claim_snapshots"]),
])
def test_triggers_store_no_more_than_their_own_rows(spark, feed, tmp_path, run, table, sources):
    run(spark, feed, str(tmp_path))
    stored = list((tmp_path / "stream" / table).glob("*/*.parquet"))
    written = sum(pq.read_metadata(f).num_rows for f in stored)
    assert len({f.parent for f in stored}) > 1
    if table == "findings":
        rows = spark.read.parquet(f"{feed}/payment_snapshots.parquet").where("payment_amount <= 0").count()
        assert written <= rows + spark.read.parquet(f"{feed}/policy_snapshots.parquet").where("expiration_date < effective_date").count()
    else:
        assert written <= sum(spark.read.parquet(f"{feed}/{s}.parquet").count() for s in sources)


def test_history_is_worked_out_once_a_run(spark, feed, tmp_path):
    jobs.StreamingHistory(spark, str(tmp_path), PAYMENTS).run(feed)
    assert len(list((tmp_path / "history" / PAYMENTS.history_table).iterdir())) == 1


def test_landing_chunks_are_counted_without_parsing_again(spark, tmp_path):
    # made-up lines: one policy line is a field short, and one file brings nothing but its header
    lines = [
        ("customers_20261104_000.csv", 1, "customer_id,customer_name,state,industry"), ("customers_20261104_000.csv", 2, "1,Some Name,MI,Retail"),
        ("policies_20261104_000.csv", 1, "header"), ("policies_20261104_000.csv", 2, "1,2"), ("claims_20261104_000.csv", 1, "header"),
    ]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/in/landing_files.parquet")
    counts = {tuple(r) for r in jobs.landing_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/state").collect()}
    assert counts == {("customers_20261104_000.csv", 1, 0), ("policies_20261104_000.csv", 0, 1), ("claims_20261104_000.csv", 0, 0)}
    rejected = spark.read.parquet(*map(str, (tmp_path / "state/stream/raw_policies").glob("*/loaded=false"))).select("line_no", "line", "reason").collect()
    assert [tuple(r) for r in rejected] == [(2, "1,2", "expected 6 fields, found 2")]
