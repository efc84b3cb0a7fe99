"""Nights whose files wait to be applied, and the job that catches up with them.

A night's files lie in a table of text lines, ``file_name, line_no, line``. The night is the
eight-digit date in a file's name or folder, and plain file names such as ``customers.csv``
tell the entity.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import batch_name
from ..schemas import BY_NAME, ENDORSEMENTS, ENTITIES, Entity
from ..session import new_state_dir, shared_dir
from ..sources.landing import is_file_of, parse_lines
from ..sources.snapshots import read_delivered_arrays, read_lines
from .backfill import SnapshotState, digest, fingerprint
from .concurrent import together
from .nightly import NightlyJob
from .store import Store

# The nightly schedule starts loading at this time of day.
NIGHTLY_START = dt.time(1, 0, 0)
NIGHT_IN_NAME = r"(?:^|[_/])([0-9]{8})[_/]"


@dataclass
class FileNight:
    """One night's parsed lines per entity; ``version`` tells files apart that replace each other."""

    night: dt.date
    parsed: dict[str, DataFrame]
    version: str

    @property
    def batch(self) -> str:
        return batch_name(self.night)

    @property
    def loaded_at(self) -> dt.datetime:
        return dt.datetime.combine(self.night, NIGHTLY_START)


def file_nights(spark: SparkSession, folder: str, table: str) -> list[FileNight]:
    """The nights that a table of files brings, oldest first."""
    lines, version = read_lines(spark, folder, table), digest(fingerprint(spark, folder, [table]))
    of_night = F.regexp_extract("file_name", NIGHT_IN_NAME, 1)
    # one short value per night, cut from each file's name once rather than from every line
    names = lines.select("file_name").distinct()
    found = sorted(r[0] for r in names.select(of_night.alias("night")).distinct().where("night <> ''").collect())
    nights = []
    for name in found:
        own = {e.name: lines for e in ENTITIES}
        if table == "delivered_files":
            own[ENDORSEMENTS.name] = read_delivered_arrays(spark, folder)
        else:  # JSON objects take long to type and lie next to each other, often in one stored block
            own[ENDORSEMENTS.name] = lines.where(is_file_of(F.col("file_name"), ENDORSEMENTS)).repartition("file_name", "line_no")
        parsed = {e.name: parse_lines(own[e.name].where(is_file_of(F.col("file_name"), e) & (of_night == name)), e) for e in ENTITIES}
        nights.append(FileNight(dt.datetime.strptime(name, "%Y%m%d").date(), parsed, version))
    return nights


def load_files(spark: SparkSession, folder: str, table: str, names: list[str]) -> tuple[NightlyJob, str]:
    """Load a table of files into raw tables, for the named entities only; the job and the batch to read.

    The raw tables are kept per version of the files, apart from the state that nightly runs build.
    """
    version, batch = digest(folder.rstrip("/"), fingerprint(spark, folder, [table])), "files"
    job = NightlyJob(spark, Store(spark, f"{shared_dir(spark)}/portfolio/{version}/{table}"))
    lines = read_lines(spark, folder, table)

    def load(e: Entity) -> None:
        own = read_delivered_arrays(spark, folder) if e is ENDORSEMENTS and table == "delivered_files" else lines
        job.load(e, batch, parse_lines(own, e), None)

    together([lambda n=n: load(BY_NAME[n]) for n in names])
    return job, batch


def lasting_job(spark: SparkSession, folder: str) -> NightlyJob:
    """The nightly job on the folder's lasting state, which begins after the stored snapshot nights."""
    state = SnapshotState.of(spark, folder)
    return NightlyJob(spark, Store(spark, state.store.top.rsplit("/", 1)[0] + "/nights", base=state.complete()))


def trial_job(spark: SparkSession, folder: str, label: str) -> NightlyJob:
    """A job on the state after the snapshot nights that leaves the lasting state as it is."""
    return NightlyJob(spark, Store(spark, new_state_dir(spark, label), base=SnapshotState.of(spark, folder).complete()))


def catch_up(job: NightlyJob, waiting: list[FileNight]) -> None:
    """Apply, in order, every night whose files the job hasn't applied yet.

    A night whose files have changed is run again, and so are the nights after it, which build
    on it. Without new files nothing is written.
    """
    again = False
    for night in sorted(waiting, key=lambda n: n.night):
        mark = f"files-{night.version}"
        if again or mark not in job.store.marks(night.batch):
            replace = any(m.endswith("applied") for m in job.store.marks(night.batch))  # also if it was taken back since
            job.run(night.parsed, night.night, night.loaded_at, night.night, check_integrity=True, replace=replace)
            job.store.mark(night.batch, mark)
            again = True
