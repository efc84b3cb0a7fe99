"""What became of a night's lines, and compacted history, against plain Python."""

from collections import Counter, defaultdict

import pytest

from perilstack.plans.file_nights import file_nights, trial_job
from perilstack.schemas import ENTITIES


def test_compacted_history_keeps_changes_only(spark, odd_dir):
    job, untouched = trial_job(spark, odd_dir, "compact"), trial_job(spark, odd_dir, "untouched")
    want = {}
    for e in ENTITIES:
        loads = defaultdict(Counter)
        for r in job.history(e).collect():
            loads[r[e.key], r["loaded_at"]][tuple(r[c] for c in e.columns)] += 1
        kept, last = Counter(), {}
        for (key, at), versions in sorted(loads.items(), key=lambda x: x[0][1]):
            if key is None or last.get(key) != versions:
                kept.update({(*v, at): n for v, n in versions.items()})
            last[key] = versions
        want[e.name] = kept
    job.compact()
    landed = file_nights(spark, odd_dir, "landing_files")[-1]
    for e in ENTITIES:
        assert Counter(tuple(r) for r in job.history(e).select(*e.columns, "loaded_at").collect()) == want[e.name]
        values = lambda j: Counter(tuple(r) for r in j.curated_table(e).select(*e.columns).collect())
        assert values(job) == values(untouched)
    for j in (job, untouched):  # the next night appends the same versions
        j.run(landed.parsed, landed.night, landed.loaded_at, landed.night)
    for e in ENTITIES:
        added = lambda j: Counter(tuple(r) for r in j.store.read_batch("history", e.history_table, landed.batch, e.history_schema()).collect())
        assert added(job) == added(untouched)
