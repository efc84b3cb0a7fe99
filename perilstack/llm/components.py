"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perilstack.llm.staging import stage

SLOTS = 64


def _stars(links: DataFrame, of_larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on the least node next to it.

    A node's neighbours are dealt to ``SLOTS`` keys, since a whole large group may hang on one
    node. Only one row per key then meets at the node itself.
    """
    if of_larger:
        sides = links.union(links.select("low", "high").toDF("high", "low"))
    else:
        sides = links
    sides = sides.toDF("node", "near").withColumn("slot", F.pmod(F.xxhash64("near"), F.lit(SLOTS)))
    in_slot = sides.groupBy("node", "slot").agg(F.min("near").alias("least"))
    least = in_slot.withColumn("least", F.least("node", F.min("least").over(Window.partitionBy("node"))))
    hung = sides.join(least, ["node", "slot"])
    if of_larger:
        hung = hung.where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        hung = hung.select(F.col("near").alias("high"), F.col("least").alias("low")).union(
            least.select("node", "least")
        )
    return hung.where("high <> low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node; the component is its smallest node.

    ``links`` holds two columns of ids in any order. Large-star and small-star steps
    alternate until nothing changes, which takes a number of rounds that grows with the
    logarithm of the number of nodes. Links stay distributed; each round is written to the
    shared folder. No links give an empty table.
    """
    a, b = links.columns
    now = stage(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low").distinct(),
        "links",
    )
    digest = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == digest or not seen[0]:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                now.select("low", "low").distinct()
            )
        digest = seen
        now = stage(_stars(_stars(now, of_larger=True), of_larger=False), "links")
