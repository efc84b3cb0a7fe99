"""Fingerprints of texts by a homomorphic multiset hash of their paragraphs' clauses.

Every clause is hashed to a wide vector, and a text's vectors are summed modulo powers of two.
The sum doesn't depend on order, and adding or taking away a clause's vector updates it. The
first parts tell equal multisets apart from others. The rest counts, for each of 64 hash bits,
the clauses that have it, so that two fingerprints also tell how much their texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLAUSE_ENDS = r"[.,;:!?\n]+"
HALF = 0xFFFFFFFF


def _vector(clause: Column) -> list[Column]:
    """What a clause adds: one clause, two 64-bit hashes in halves, and 64 bits as 32-bit counts."""
    first, second = F.xxhash64(clause), F.xxhash64(clause, F.lit(1))
    halves = [part for h in (first, second) for part in (h.bitwiseAND(F.lit(HALF)), F.shiftrightunsigned(h, 32))]
    bits = [F.shiftrightunsigned(first, k).bitwiseAND(F.lit(0x0000000100000001)) for k in range(32)]
    return [F.lit(1).cast("long"), *halves, *bits]


def fingerprint_texts(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and ``parts``, the fingerprint of ``text`` as numbers.

    One row per distinct ``keys``, which must determine the text; repeated rows count once.
    Null and empty texts have no clauses, and all their parts are 0.
    """
    clause = F.trim("clause")
    cut = texts.select(*keys, F.posexplode(F.split(F.coalesce(text, F.lit("")), CLAUSE_ENDS)).alias("at", "clause"))
    sums = [F.coalesce(F.sum(F.when(clause != "", part)), F.lit(0)).alias(f"p{k}") for k, part in enumerate(_vector(clause))]
    summed = cut.groupBy(*keys).agg(F.count_if(F.col("at") == 0).alias("copies"), *sums)
    parts = [F.expr(f"p{k} div copies") for k in range(len(sums))]
    return summed.select(*keys, F.array(parts[0], *(p.bitwiseAND(F.lit(HALF)) for p in parts[1:5]), *parts[5:]).alias("parts"))


def insert(parts: Column, more: Column) -> Column:
    """Fingerprint of two texts' clauses together."""
    return F.transform(F.arrays_zip(parts.alias("x"), more.alias("y")), lambda z, i: F.when(i.between(1, 4), (z["x"] + z["y"]).bitwiseAND(F.lit(HALF))).otherwise(z["x"] + z["y"]))


def delete(parts: Column, less: Column) -> Column:
    """Fingerprint after taking away clauses that the first text has."""
    return F.transform(F.arrays_zip(parts.alias("x"), less.alias("y")), lambda z, i: F.when(i.between(1, 4), (z["x"] - z["y"]).bitwiseAND(F.lit(HALF))).otherwise(z["x"] - z["y"]))


def as_text(parts: Column) -> Column:
    """A fingerprint as text: hexadecimal numbers joined by dots."""
    return F.lower(F.array_join(F.transform(parts, F.hex), "."))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of clauses that two texts have in common, from 0 to 1; 1 for two empty ones.

    A clause that only one text has shifts each count by half a clause either way, so the squared
    shifts add up to a quarter of such clauses for each of the 64 counts.
    """
    lead = (a[0] - b[0]) / F.lit(2.0)
    shifts = F.zip_with(
        F.slice(a, 6, 32), F.slice(b, 6, 32),
        lambda x, y: F.pow(x.bitwiseAND(F.lit(HALF)) - y.bitwiseAND(F.lit(HALF)) - lead, 2)
        + F.pow(F.shiftrightunsigned(x, 32) - F.shiftrightunsigned(y, 32) - lead, 2),
    )
    apart = F.aggregate(shifts, F.lit(0.0), lambda total, x: total + x) / 16
    both = a[0] + b[0]
    return F.when(both == 0, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - apart / F.greatest(both, F.lit(1))))
