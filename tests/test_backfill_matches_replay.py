"""The one-pass history / curation / audit equals a night-by-night replay of the job."""

from collections import Counter

import pytest

from perilstack.plans.backfill import SnapshotState
from perilstack.schemas import ENTITIES

from replay_model import audit, replay


def rows(df):
    return [r.asDict() for r in df.collect()]


def as_bag(dicts, cols):
    return Counter(tuple(d[c] for c in cols) for d in dicts)


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    st = SnapshotState(spark, folder)
    snaps = {e.name: rows(st.snapshots[e.name]) for e in ENTITIES}
    history, cur = replay(snaps)
    return st, history, cur


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda e: e.name)
def test_history(case, entity):
    st, history, _ = case
    cols = entity.columns + ["loaded_at"]
    got = as_bag(rows(st.histories[entity.name]), cols)
    assert got == as_bag(history[entity.name], cols)


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda e: e.name)
def test_curated(case, entity):
    st, _, cur = case
    cols = entity.columns + ["loaded_at"]
    got = as_bag(rows(st.curated[entity.name]), cols)
    assert got == as_bag(cur[entity.name], cols)


def test_audit(case):
    st, history, cur = case
    got = [tuple(r) for r in st.audit.collect()]
    assert len(got) == len(set(got))
    assert set(got) == audit(history, cur)
