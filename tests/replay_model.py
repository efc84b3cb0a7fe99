"""A slow, obviously-correct model of the nightly job, in plain Python.

It walks the nights one by one exactly as the nightly run is specified - dedupe the
snapshot, append versions history does not hold, pick candidates, upsert the curated
table - and then builds the audit log. Tests compare the Spark results with it on small
tables.
"""

from __future__ import annotations

import functools
from collections import defaultdict

from perilstack.schemas import ENTITIES, POLICIES, PAYMENTS, ENDORSEMENTS, CLAIMS


def _cmp_desc_nulls_last(a, b):
    """Order for 'descending, nulls last' as a max: None is smallest."""
    for x, y in zip(a, b):
        if x == y:
            continue
        if x is None:
            return -1
        if y is None:
            return 1
        return -1 if x < y else 1
    return 0


def best(rows, key):
    return max(rows, key=functools.cmp_to_key(lambda r, s: _cmp_desc_nulls_last(key(r), key(s))))


def replay(snapshots: dict[str, list[dict]]):
    """``snapshots[entity]`` is a list of row dicts with business columns and snapshot_at."""
    nights = sorted({r["snapshot_at"].date() for rows in snapshots.values() for r in rows})
    history = {e.name: [] for e in ENTITIES}
    stored = {e.name: set() for e in ENTITIES}  # null-free versions; a null equals nothing
    curated = {e.name: {"keyed": {}, "nulls": []} for e in ENTITIES}
    for night in nights:
        for e in ENTITIES:
            cols = e.columns
            tonight = [r for r in snapshots.get(e.name, []) if r["snapshot_at"].date() == night]
            groups = defaultdict(list)
            for r in tonight:
                r = dict(r)
                if e is CLAIMS and r["claim_status"] is not None:
                    r["claim_status"] = r["claim_status"].strip(" ").upper()
                groups[tuple(r[k] for k in e.dedupe_keys)].append(r)
            for rows in groups.values():
                s = best(rows, lambda r: tuple(r[c] for c in e.dedupe_order))
                vals = tuple(s[c] for c in cols)
                if None not in vals and vals in stored[e.name]:
                    continue
                if None not in vals:
                    stored[e.name].add(vals)
                history[e.name].append({**{c: s[c] for c in cols}, "loaded_at": s["snapshot_at"]})
            # curate from all history against curated parents of this run
            cands = list(history[e.name])
            if e.positive:
                cands = [r for r in cands if r[e.positive] is not None and r[e.positive] > 0]
            if e.parent:
                parent_ids = set(curated[e.parent]["keyed"].keys())
                cands = [r for r in cands if r[e.fk] is not None and r[e.fk] in parent_ids]
            rank = lambda r: (r["loaded_at"], *[r[c] for c in e.rank_order])
            byid = defaultdict(list)
            nulls = []
            for r in cands:
                (nulls if r[e.key] is None else byid[r[e.key]]).append(r)
            for k, rows in byid.items():
                curated[e.name]["keyed"][k] = best(rows, rank)
            if nulls:
                curated[e.name]["nulls"].append(best(nulls, rank))
    cur = {n: list(v["keyed"].values()) + v["nulls"] for n, v in curated.items()}
    return history, cur


def audit(history, cur):
    out = set()
    for r in history[POLICIES.name]:
        if r["expiration_date"] is not None and r["effective_date"] is not None and r["expiration_date"] < r["effective_date"]:
            out.add(("trn_policies", r["policy_id"], "expiration_date before effective_date", "transform data and alert"))
    for r in history[PAYMENTS.name]:
        if r["payment_amount"] is not None and r["payment_amount"] <= 0:
            out.add(("trn_payments", r["payment_id"], "negative or zero value", "remove from transform and alert"))
    cust_ids = {r["customer_id"] for r in cur["customers"] if r["customer_id"] is not None}
    pol_ids = {r["policy_id"] for r in cur["policies"] if r["policy_id"] is not None}
    pol_hist = {r["policy_id"] for r in history["policies"] if r["policy_id"] is not None}
    for r in history["policies"]:
        if r["customer_id"] is not None and r["customer_id"] not in cust_ids:
            out.add(("trn_policies", r["policy_id"], f"missing parent in trn_customers {r['customer_id']}", "record not transformed"))
    for e in (CLAIMS, PAYMENTS):
        for r in history[e.name]:
            if r["policy_id"] is not None and r["policy_id"] not in pol_ids:
                out.add((e.curated_table, r[e.key], f"missing parent in trn_policies {r['policy_id']}", "record not transformed"))
    for r in history[ENDORSEMENTS.name]:
        if r["policy_id"] is not None and r["policy_id"] not in pol_hist:
            out.add(("trn_endorsements", r["endorsement_id"], None, "record not transformed"))
    return out
