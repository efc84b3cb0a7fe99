"""Near-duplicate vectors by cross-polytope hashing with exact cosine checks.

Random sign flips and fast Hadamard transforms rotate each vector; its hash is the axis, with
sign, that it then lies closest to. Each table joins two such hashes and also probes the next
best axis of either. Vectors that meet in a bucket are compared exactly; links that join two
parts form components. Inside a component, in which every link lies, all links are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilstack.llm.components import connected_components
from perilstack.llm.minhash_dedup import join_parts
from perilstack.llm.shingles import mix64
from perilstack.llm.staging import by_tile, gathered, stage, tiles, whole_tiles

TABLES = 8
TILE_ROWS = 1024
HASHED = "vec_id long, vector_hash string, vector binary, buckets array<long>"


def rotate(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform."""
    for _ in range(3):
        x = x * rng.choice((-1.0, 1.0), x.shape[1])
        half = 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(x), -1)
            half *= 2
    return x


def polytope_buckets(units: np.ndarray, salt: int) -> np.ndarray:
    """For each vector, three buckets in every table: its own and one probe for each half."""
    size = 1 << max(1, units.shape[1] - 1).bit_length()
    padded = np.zeros((len(units), size))
    padded[:, : units.shape[1]] = units
    rng, rows, found = np.random.default_rng(size), np.arange(len(units)), []
    for table in range(TABLES):
        axes = []
        for _ in range(2):
            turned = rotate(padded, rng)
            best = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            swap = np.abs(turned[rows, best[:, 0]]) < np.abs(turned[rows, best[:, 1]])
            best[swap] = best[swap][:, ::-1]
            axes.append(2 * best + (np.take_along_axis(turned, best, axis=1) < 0))
        for a, b in ((0, 0), (1, 0), (0, 1)):
            key = (axes[0][:, a] * 2 * size + axes[1][:, b]) * TABLES + table
            found.append(mix64(mix64(key.astype(np.uint64)) + np.uint64(salt)))
    return np.column_stack(found).view(np.int64)


def _units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash(batches: Iterator[pd.DataFrame], stored: type) -> Iterator[pd.DataFrame]:
    for batch in batches:
        usable: dict[tuple, list] = {}
        rows = {i: (key, None, None, None) for i, key in enumerate(batch["vec_id"])}
        for i, (label, values) in enumerate(zip(batch["label"], batch["embedding"])):
            if label is None or values is None:
                continue
            vector = np.array(values, dtype=stored)  # a null component becomes NaN
            if np.isfinite(vector).all() and vector.any():
                usable.setdefault((label, len(vector)), []).append((i, vector))
        for (label, size), found in usable.items():
            salt = xxhash.xxh3_64_intdigest(f"{size} {label}")
            units = _units(np.array([vector for _, vector in found]))
            for (i, vector), buckets in zip(found, polytope_buckets(units, salt)):
                raw = vector.tobytes()
                rows[i] = (rows[i][0], xxhash.xxh3_128_hexdigest(raw, salt), raw, np.unique(buckets))
        yield pd.DataFrame(rows.values(), columns=["vec_id", "vector_hash", "vector", "buckets"])


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.93, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label"
) -> DataFrame:
    """Link vectors of one label whose cosine is ``cosine`` or more.

    Returns ``vec_id, n_links, component_id, kept``, one row per input row: the number of
    other vectors linked directly, the smallest id reachable over links, and whether it is the
    vector's own. Vectors without a label, and those that are null, empty, zero or hold null
    or non-finite components, link with nothing. Only vectors of equal length are compared.
    """

    # Single-precision input travels as it is, at half the size; cosines are in double precision.
    single = vectors.schema[embedding].dataType.simpleString() == "array<float>"
    stored = np.float32 if single else np.float64

    def units_of(tile: dict[str, np.ndarray]) -> np.ndarray:
        return _units(np.frombuffer(b"".join(tile["vector"]), dtype=stored).reshape(len(tile["vector"]), -1))

    def links_between(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for tile in whole_tiles(batches):
            ids, units = tile["vec_id"], units_of(tile)
            links = join_parts(lambda i: units @ units[i] >= cosine, len(ids))
            if links:
                a, b = np.array(links).T
                yield ids[a], ids[b]

    def count_links(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for tile in whole_tiles(batches):
            units, copies = units_of(tile), tile["copies"]
            linked = units @ units.T >= cosine
            if tile["across"][0]:
                blocks = tile["block"]
                linked &= blocks[:, None] != blocks
            else:
                np.fill_diagonal(linked, False)
            yield tile["vec_id"], linked @ copies

    rows = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<float>" if single else "array<double>").alias("embedding"),
        F.col(label).cast("string").alias("label"),
    )
    hashed = stage(rows.mapInPandas(lambda batches: _hash(batches, stored), HASHED), "hashed")
    classes = stage(
        hashed.where("vector_hash is not null").groupBy("vector_hash")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vector-classes",
    )
    firsts = hashed.join(classes, (hashed.vector_hash == classes.vector_hash) & (hashed.vec_id == classes.first_id)).select(
        "vec_id", "vector", "buckets", "copies"
    )
    dealt = tiles(firsts.select("vec_id", F.explode("buckets").alias("bucket")), "bucket", "vec_id", TILE_ROWS)
    met = by_tile(dealt.select("tile", "vec_id").join(firsts.select("vec_id", "vector"), "vec_id"))
    parts = connected_components(met.mapInPandas(lambda batches: gathered(links_between(batches), ("a", "b")), "a long, b long")).toDF("vec_id", "component")
    parts = stage(parts, "vector-parts")

    dealt = tiles(parts, "component", "vec_id", TILE_ROWS).select("tile", "vec_id", "block", "across")
    compared = by_tile(dealt.join(firsts.select("vec_id", "vector", "copies"), "vec_id"))
    counted = compared.mapInPandas(
        lambda batches: gathered(count_links(batches), ("vec_id", "links")), "vec_id long, links long"
    ).groupBy("vec_id").agg(F.sum("links").alias("links"))

    found = parts.join(counted, "vec_id", "left").withColumnRenamed("vec_id", "first_id")
    groups = classes.join(found, "first_id", "left").select(
        "vector_hash", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component"),
    )
    component = F.coalesce("component", "vec_id")
    return hashed.join(groups, "vector_hash", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
