"""Intermediate tables in the shared folder, and groups cut into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilstack.session import new_state_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back.

    This cuts the lineage, so that a lost executor repeats one step, and several readers
    share one computation.
    """
    path = new_state_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tiles(members: DataFrame, group: str, member: str, rows: int) -> DataFrame:
    """Deal the members of each group of two or more to tiles in which every pair meets.

    A group of up to ``rows`` members is one tile. A larger one is cut into blocks by the
    member's hash, and each pair of blocks is a tile, so a tile never holds much more than
    twice ``rows`` however large the group is. Adds ``tile``, the member's ``block`` and
    ``across``, which says that the tile is there for pairs of two different blocks.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("in_group")).where("in_group > 1")
    blocks = F.ceil(F.col("in_group") / rows)
    dealt = (
        members.join(sizes, group)
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    )
    tile = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))
    across = F.col("block") != F.col("other")
    return dealt.withColumn("tile", tile).withColumn("across", across).drop("in_group", "blocks", "other")


def by_tile(df: DataFrame) -> DataFrame:
    """Bring the rows of each tile together, next to each other."""
    return df.repartition("tile").sortWithinPartitions("tile")


def whole_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
    """Columns of one tile at a time from batches sorted by tile."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        columns = {name: batch[name].to_numpy() for name in batch}
        if rest is not None:
            columns = {name: np.concatenate((rest[name], values)) for name, values in columns.items()}
        at = columns["tile"]
        cuts = [0, *((at[1:] != at[:-1]).nonzero()[0] + 1).tolist()]
        for start, end in zip(cuts, cuts[1:]):
            yield {name: values[start:end] for name, values in columns.items()}
        rest = {name: values[cuts[-1] :] for name, values in columns.items()}
    if rest is not None:
        yield rest


def gathered(found: Iterator[tuple[np.ndarray, np.ndarray]], names: tuple[str, str]) -> Iterator[pd.DataFrame]:
    """Pairs of short columns as batches worth sending."""
    held, rows = [], 0
    for pair in found:
        held.append(pair)
        rows += len(pair[0])
        if rows >= 10_000:
            yield pd.DataFrame({name: np.concatenate(values) for name, values in zip(names, zip(*held))})
            held, rows = [], 0
    if held:
        yield pd.DataFrame({name: np.concatenate(values) for name, values in zip(names, zip(*held))})
