"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

Each text becomes its set of distinct five-word shingles. Texts with equal sets form one
class, of which one document goes on. Bands of the signature bring likely pairs together;
within a band's bucket, signatures pick the links worth checking, which join documents into
loose clusters. Full sets are then compared inside each cluster. Only links that join two
parts are written, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilstack.llm.components import connected_components
from perilstack.llm.shingles import WordHasher, circulant_minhash, mix64
from perilstack.llm.staging import by_tile, gathered, stage, tiles, whole_tiles

BANDS, BAND_ROWS = 32, 4  # a pair at 0.75 misses all bands with a chance of 5 in a million
LIKELY = 0.15  # a pair goes on if its signature says at least the threshold less this
TILE_ROWS = 1024

SIGNED = "doc_id long, n_shingles long, set_hash string, signature binary, buckets array<long>"


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = WordHasher()
    band = np.arange(BANDS, dtype=np.uint64)
    weights = mix64(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            found = hasher.shingles(text)
            if not len(found):
                rows.append((doc_id, 0, None, None, None))
                continue
            signature = circulant_minhash(found, BANDS * BAND_ROWS)
            keys = signature.reshape(BANDS, BAND_ROWS).astype(np.uint64) @ weights
            rows.append((
                doc_id, len(found), xxhash.xxh3_128_hexdigest(found.tobytes()),
                signature.astype(np.uint8).tobytes(), mix64(mix64(keys) + band).view(np.int64),
            ))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_hash", "signature", "buckets"])


def join_parts(similar, size: int) -> list[tuple[int, int]]:
    """Links that join separate parts of a tile; ``similar(i)`` marks what row i links with."""
    part = np.arange(size)
    links = []
    for i in range(size - 1):
        apart = part != part[i]
        if not apart.any():
            if (part == part[0]).all():
                break
            continue
        for j in np.flatnonzero(similar(i) & apart):
            if part[j] != part[i]:
                part[part == part[j]] = part[i]
                links.append((i, int(j)))
    return links


def _likely_links(percent: int):
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for tile in whole_tiles(batches):
            ids, n = tile["doc_id"], tile["n_shingles"]
            signatures = np.frombuffer(b"".join(tile["signature"]), dtype=np.uint8).reshape(len(ids), -1)
            enough = (percent / 100 - LIKELY) * signatures.shape[1]

            def similar(i: int) -> np.ndarray:
                fits = 100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i])
                return fits & ((signatures == signatures[i]).sum(axis=1) >= enough)

            links = join_parts(similar, len(ids))
            if links:
                a, b = np.array(links).T
                yield ids[a], ids[b]

    return lambda batches: gathered(found(batches), ("a", "b"))


def _shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = WordHasher()
    for batch in batches:
        yield pd.DataFrame({
            "cluster": batch["cluster"], "doc_id": batch["doc_id"],
            "shingles": [hasher.shingles(text).tobytes() for text in batch["text"]],
        })


def _exact_links(percent: int):
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for tile in whole_tiles(batches):
            ids = tile["doc_id"]
            n = np.array([len(x) // 8 for x in tile["shingles"]])
            flat = np.frombuffer(b"".join(tile["shingles"]), dtype=np.uint64)
            kinds, place = np.unique(flat, return_inverse=True)
            starts = np.concatenate(([0], np.cumsum(n)[:-1]))
            marked = np.zeros(len(kinds), dtype=bool)

            def similar(i: int) -> np.ndarray:
                own = place[starts[i] : starts[i] + n[i]]
                marked[own] = True
                shared = np.add.reduceat(marked[place], starts, dtype=np.int64)
                marked[own] = False
                return 100 * shared >= percent * (n + n[i] - shared)

            links = join_parts(similar, len(ids))
            if links:
                a, b = np.array(links).T
                yield ids[a], ids[b]

    return lambda batches: gathered(found(batches), ("a", "b"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row:
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks the document
    that bears it. Null, empty and blank texts have no shingles and link with nothing. Other
    columns of the input are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    signed = stage(docs.mapInPandas(_sign, SIGNED), "signed")
    classes = stage(
        signed.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("first_id")), "classes"
    )
    firsts = signed.join(classes, (signed.set_hash == classes.set_hash) & (signed.doc_id == classes.first_id), "left_semi")

    dealt = tiles(firsts.select("doc_id", F.explode("buckets").alias("bucket")), "bucket", "doc_id", TILE_ROWS)
    likely = by_tile(dealt.select("tile", "doc_id").join(signed.select("doc_id", "n_shingles", "signature"), "doc_id"))
    clusters = connected_components(likely.mapInPandas(_likely_links(percent), "a long, b long"))
    clusters = stage(clusters.toDF("doc_id", "cluster"), "clusters")

    sets = docs.join(clusters, "doc_id").mapInPandas(_shingle, "cluster long, doc_id long, shingles binary")
    sets = stage(sets, "sets")
    dealt = tiles(sets, "cluster", "doc_id", TILE_ROWS)
    links = by_tile(dealt.select("tile", "doc_id", "shingles")).mapInPandas(_exact_links(percent), "a long, b long")
    found = connected_components(links).toDF("first_id", "component")

    groups = classes.join(found, "first_id", "left").select(
        "set_hash", F.coalesce("component", "first_id").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return signed.join(groups, "set_hash", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
