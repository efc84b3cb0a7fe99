"""Random small portfolios over several nights: the Spark state equals the night-by-night model.

Ids come from tiny ranges, so the same id repeats within and across nights, parents go
missing and come back, and every business column may be null. All values are made up.
"""

import datetime as dt
import json
import tempfile
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from perilstack.plans.backfill import SnapshotState
from perilstack.schemas import ENTITIES

from replay_model import audit, replay

IDS = st.one_of(st.none(), st.integers(1, 4))
TEXT = st.sampled_from([None, "A", "B", " b "])
STATES = st.sampled_from([None, "IL", "TX"])
DATES = st.sampled_from([None, dt.date(2030, 1, 5), dt.date(2029, 12, 1), dt.date(2031, 2, 1)])
MONEY = st.sampled_from([None, Decimal("10.00"), Decimal("-5.50"), Decimal("0.00"), Decimal("7.25")])
STATUS = st.sampled_from([None, " closed ", "OPEN", "Pending", "DENIED\t"])

ROWS = {
    "customers": st.tuples(IDS, TEXT, STATES, TEXT),
    "policies": st.tuples(IDS, IDS, TEXT, DATES, DATES, MONEY),
    "claims": st.tuples(IDS, IDS, DATES, MONEY, STATUS),
    "payments": st.tuples(IDS, IDS, DATES, MONEY),
    "endorsements": st.tuples(IDS, IDS, TEXT, DATES, MONEY),
}

SCHEMAS = {
    "customers": "customer_id bigint, customer_name string, state string, industry string",
    "policies": "policy_id bigint, customer_id bigint, policy_type string, effective_date date, expiration_date date, premium decimal(8,2)",
    "claims": "claim_id bigint, policy_id bigint, claim_date date, claim_amount decimal(12,2), claim_status string",
    "payments": "payment_id bigint, policy_id bigint, payment_date date, payment_amount decimal(8,2)",
}


def doc(row):
    eid, pid, etype, edate, amount = row
    return json.dumps(
        {
            "endorsement_id": eid,
            "policy_id": pid,
            "endorsement_type": etype,
            "endorsement_date": edate.isoformat() if edate else None,
            "endorsement_amount": str(amount) if amount is not None else None,
        }
    )


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(data=st.data())
def test_random_nights_match_model(spark, data):
    nights = [dt.datetime(2030, 1, 1, 1, 0) + dt.timedelta(days=i) for i in range(data.draw(st.integers(1, 3)))]
    drawn = {name: [(row, night) for night in nights for row in data.draw(st.lists(rows, max_size=6))] for name, rows in ROWS.items()}
    folder = tempfile.mkdtemp(prefix="random-nights-")
    for e in ENTITIES:
        rows = drawn[e.name]
        if e.name == "endorsements":
            df = spark.createDataFrame([(doc(r), n) for r, n in rows], "doc string, snapshot_at timestamp_ntz")
        else:
            df = spark.createDataFrame([(*r, n) for r, n in rows], SCHEMAS[e.name] + ", snapshot_at timestamp_ntz")
        df.write.parquet(f"{folder}/{e.snapshot_table}.parquet")

    snaps = {e.name: [dict(zip(e.columns, r), snapshot_at=n) for r, n in drawn[e.name]] for e in ENTITIES}
    history, cur = replay(snaps)
    state = SnapshotState(spark, folder, materialize=False)
    for e in ENTITIES:
        cols = e.columns + ["loaded_at"]
        got_h = Counter(tuple(r[c] for c in cols) for r in state.histories[e.name].collect())
        assert got_h == Counter(tuple(r[c] for c in cols) for r in history[e.name]), e.name
        got_c = Counter(tuple(r[c] for c in cols) for r in state.curated[e.name].collect())
        assert got_c == Counter(tuple(r[c] for c in cols) for r in cur[e.name]), e.name
    assert {tuple(r) for r in state.audit.collect()} == audit(history, cur)
