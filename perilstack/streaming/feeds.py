"""Stream sources and the run loop shared by the streaming jobs.

Sources are Structured Streaming file streams over Parquet folders. A micro-batch takes new
files up to ``BATCH_BYTES``, so the number of batches of a backlog follows from its size and not
from the number of its files. Runs use ``availableNow`` triggers: process what
has arrived, checkpoint offsets and state under the shared folder, and stop - a restart
with the same checkpoint resumes exactly where the last run committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


# Files that one micro-batch takes from a feed, together; a larger file makes a batch of its own.
BATCH_BYTES = 1 << 30


def source_path(spark: SparkSession, folder: str, table: str) -> str:
    """Path a file stream can watch: the table folder, or a one-file glob for a single file."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    # the file source watches directories or globs; a character class makes a one-file glob
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").schema
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(
        source_path(spark, folder, table)
    )


def run_until_caught_up(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Feed every available micro-batch to ``handler`` and stop once caught up."""
    q = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
