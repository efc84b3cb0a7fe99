"""Mix sources to target weights by Efraimidis-Spirakis sampling.

A source's target is met by whole epochs first. The rest comes from a weighted draw without
replacement: each document gets an exponential key scaled by its quality weight, documents are
taken in the order of their keys, and a running sum of words stops at the budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perilstack.llm.staging import stage

DRAWS_IN_BUCKET = 2_000  # documents that one task sorts together, about


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    ``share`` times all sizes is dealt by weight. A target stops at ``most`` times its source's
    size, and the excess goes to the others. Ordered by size per weight, the sources that stop
    come first, so the level at which all others are served follows from running sums.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(place) - 1) % len(weights) + 1).cast("int"))
    ordered = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    onward = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    levels = (
        sources.withColumn("weight", weight.cast("double"))
        .withColumn("cap", F.lit(float(most)) * F.col("source_size"))
        .withColumn("level", (F.lit(float(share)) * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("weight").over(onward))
    )
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("at", level).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("at") * F.col("weight"), F.col("cap"))).alias("target")
    )


def mix_sources(
    docs: DataFrame, quality: DataFrame | None = None, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
    most: float = 2.0, seed: int = 0, doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """Words to take from every document so that each source comes to its target.

    Returns ``doc_id, size, source_size, target, taken``, one row per input row. Sources in
    order of their names, null last, get ``weights`` in turn. ``quality`` has a ``doc_id`` and
    a positive ``weight`` for the draw; documents without one, or with one not above 0, count as 1. The document at the edge of
    a budget gives only the words still missing. Null and empty texts have size 0. The draw
    depends on ids and ``seed`` alone, so reruns agree.
    """
    size = F.regexp_count(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.alias("size"))
    if quality is None:
        sized = sized.withColumn("weight", F.lit(1.0))
    else:  # joined to counted documents, so that no text is shuffled
        sized = stage(sized, "counted").join(quality.groupBy("doc_id").agg(F.max("weight").alias("weight")), "doc_id", "left")
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(1.0)
    sized = stage(sized.select("doc_id", "source", "size", (1 - F.pow(chance, 1 / weight)).alias("key")), "sized")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(totals.select("source", "source_size"), weights, share, most)
    plan = stage(
        targets.join(totals.select(F.col("source").alias("name"), "documents"), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
        .select("name", "source_size", "target", "epochs", "budget", F.ceil(F.col("documents") / DRAWS_IN_BUCKET).alias("buckets")),
        "mix-plan",
    )
    # Keys lie between 0 and 1, in the order of the exponential keys. Each source is cut into
    # buckets of keys: sums over buckets and sums inside a bucket give the running sum.
    drawn = sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumn("bucket", F.floor(F.col("key") * F.col("buckets")))
    within = drawn.groupBy("name", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = within.select(F.col("name").alias("of"), F.col("bucket").alias("in"), F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("start"))
    drawn = drawn.join(starts, F.col("name").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
    inside = Window.partitionBy("name", "bucket").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    missing = F.col("budget") - F.col("start") - F.sum("size").over(inside) + F.col("size")
    taken = F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", missing))
    return drawn.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
