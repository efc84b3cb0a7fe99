"""Parquet state of the nightly loads: raw, history, curated, audit, mart and report layers.

Nothing is ever overwritten or deleted in place. Every write goes to a fresh folder
``<layer>/<table>/<batch>~<attempt>``; Spark's commit protocol writes ``_SUCCESS`` only
once the whole folder is complete, and readers see only committed folders, taking the
latest attempt per batch. So a reader never sees a half-written table, a restarted night
simply writes a newer attempt of the same batch (no double appends), and old attempts
are left for the operator's retention policy. Paths go through Hadoop's FileSystem API,
so the store works on any file system Spark can write to.

A store can stand on another one: it reads the other's tables as its own and writes only
under its own root. So a run can be tried, or undone, without copying or changing state.
A store can also start a new generation, which is empty until it is published and then
replaces all tables at once.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

# Folder name for the batches of several nights that were written together.
MANY = "nights"


def upto(batch: str | None) -> str | None:
    """A bound that admits ``batch`` itself and corrections to it; batches compare as strings."""
    return batch and batch + "~"


class Store:
    def __init__(self, spark: SparkSession, root: str, base: Store | None = None):
        self.spark = spark
        self.top = root.rstrip("/")
        self.base = base
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.top).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        published = self._names(f"{self.top}/_generations")
        self.root = self.top
        if published:
            self.root, self.base = f"{self.top}/{max(published)}", None

    # ------------------------------------------------------------ generations
    def next_generation(self) -> Store:
        """An empty store beside this one's tables; readers don't see it before ``publish``."""
        new = Store(self.spark, self.top)
        new.root, new.base = f"{self.top}/{time.time_ns():020d}", None
        return new

    def publish(self) -> None:
        """Let every reader that opens the store from now on see this generation, and nothing else."""
        self._fs.create(self._Path(f"{self.top}/_generations/{self.root.rsplit('/', 1)[1]}"), False).close()

    # ------------------------------------------------------------ paths
    def _dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _names(self, path: str) -> list[str]:
        p = self._Path(path)
        return [s.getPath().getName() for s in self._fs.listStatus(p)] if self._fs.exists(p) else []

    def _attempts(self, layer: str, table: str) -> dict[str, tuple[str, str]]:
        """Latest committed attempt per batch, with its folder."""
        best = dict(self.base._attempts(layer, table)) if self.base else {}
        base = self._dir(layer, table)
        for name in self._names(base):
            if "~" not in name or not self._fs.exists(self._Path(f"{base}/{name}/_SUCCESS")):
                continue
            batch, attempt = name.split("~", 1)
            found = self._nights_in(f"{base}/{name}") if batch == MANY else {batch: f"{base}/{name}"}
            for b, path in found.items():
                if b not in best or attempt > best[b][0]:
                    best[b] = (attempt, path)
        return best

    def _committed(self, layer: str, table: str, before: str | None = None) -> dict[str, str]:
        return {b: path for b, (_, path) in sorted(self._attempts(layer, table).items()) if before is None or b < before}

    # ------------------------------------------------------------ writes
    def write(self, layer: str, table: str, batch: str, df: DataFrame, split: tuple[str, ...] = ()) -> str:
        """Write one batch; with ``split`` its rows are kept apart by the values of those columns. Returns the folder."""
        path = f"{self._dir(layer, table)}/{batch}~{time.time_ns():020d}"
        df.write.mode("errorifexists").partitionBy(*split).parquet(path)
        return path

    def write_nights(self, layer: str, table: str, df: DataFrame, batch: Column, split: tuple[str, ...] = ()) -> list[str]:
        """Append the batches of several nights in one job; ``batch`` names each row's. Returns those with rows."""
        return list(self._nights_in(self.write(layer, table, MANY, df.withColumn("batch", batch), split=("batch", *split))))

    def _nights_in(self, path: str) -> dict[str, str]:
        return {name.split("=")[1]: f"{path}/{name}" for name in self._names(path) if name.startswith("batch=")}

    # ------------------------------------------------------------ reads
    def has_batch(self, layer: str, table: str, batch: str) -> bool:
        return batch in self._attempts(layer, table)

    def batches(self, layer: str, table: str) -> list[str]:
        return sorted(self._attempts(layer, table))

    def _read(self, paths: list[str], schema: T.StructType | None, part: str | None = None) -> DataFrame:
        if part:
            paths = [p for p in (f"{path}/{part}" for path in paths) if self._fs.exists(self._Path(p))]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(*paths)

    def read_batch(self, layer: str, table: str, batch: str, schema: T.StructType, part: str | None = None) -> DataFrame:
        """One batch, or an empty table; ``part`` picks rows that a split write kept apart, like ``loaded=true``."""
        done = self._committed(layer, table)
        return self._read([done[batch]] if batch in done else [], schema, part)

    def read_latest(self, layer: str, table: str, schema: T.StructType | None = None, before: str | None = None) -> DataFrame:
        """The latest committed batch (optionally strictly before ``before``), or an empty table.

        Without a schema the table must have been written.
        """
        done = self._committed(layer, table, before)
        if not done and schema is None:
            raise KeyError(f"no committed batch of {layer} table {table}")
        return self._read([done[max(done)]] if done else [], schema)

    def read_all(
        self, layer: str, table: str, schema: T.StructType, before: str | None = None, after: str = "", part: str | None = None
    ) -> DataFrame:
        """The union of the latest attempt of every committed batch (the append-only layers)."""
        return self._read([path for b, path in self._committed(layer, table, before).items() if b > after], schema, part)

    # ------------------------------------------------------------ run markers
    def mark(self, run: str, step: str) -> None:
        path = self._Path(f"{self.root}/_runs/{run}/{step}")
        if not self._fs.exists(path):
            self._fs.create(path, False).close()

    def marks(self, run: str) -> list[str]:
        """Names of the steps marked done for ``run``, sorted."""
        return sorted({*self._names(f"{self.root}/_runs/{run}"), *(self.base.marks(run) if self.base else ())})

    def runs(self) -> list[str]:
        """Names of all runs with marked steps, sorted."""
        return sorted({*self._names(f"{self.root}/_runs"), *(self.base.runs() if self.base else ())})
