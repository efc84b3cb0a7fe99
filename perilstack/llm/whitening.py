"""Whiten vectors: centre them and scale their main directions to variance one.

The directions come from an incremental eigendecomposition. Each task keeps the spectrum of the
vectors that it has seen: their number, mean, eigenvalues and eigenvectors. A vector changes the
scatter about the mean by a centred rank-one term, and the new eigenvalues are the roots of a
secular equation; directions that the term doesn't touch are set aside (deflation). Two spectra
combine in the same way, one eigenvector at a time. One more pass over all vectors then refines
the result: it gathers their covariance in the directions found and solves that small problem
(Rayleigh-Ritz). Vectors are first rounded down to steps of 1 over ``steps``, so that counts and
sums are exact, and repeated vectors count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilstack.llm.staging import stage

ROWS = 4096  # vectors that are taken into a spectrum together
SLOTS = 16  # partial results that come to the driver, at most
ROUNDING = 1e-13  # share of the largest eigenvalue below which a value is taken for nought


def rank_one_update(values: np.ndarray, vectors: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors (columns) after adding ``term``'s outer product."""
    z, vectors = vectors.T @ term, vectors.copy()
    tiny = ROUNDING * max(values[-1], z @ z)
    # Neighbours of equal eigenvalue are turned so that only one of them meets the term.
    for k in np.flatnonzero(np.diff(values) <= tiny):
        length = np.hypot(z[k], z[k + 1])
        if length:
            c, s = z[k + 1] / length, z[k] / length
            vectors[:, k : k + 2] = vectors[:, k : k + 2] @ np.array([[c, s], [-s, c]])
            z[k], z[k + 1] = 0.0, length
    met = np.flatnonzero(z * z > tiny * ROUNDING)
    if not len(met):
        return values, vectors
    d, w, rows = values[met], z[met] ** 2, np.arange(len(met))
    # Each root lies between two old eigenvalues. It is sought as a distance from the nearer one.
    gaps = np.append(np.diff(d), w.sum())
    lower = (1 + (w / (d - (d + gaps / 2)[:, None])).sum(axis=1) >= 0) | (rows == len(rows) - 1)
    nearest = d[np.where(lower, rows, np.minimum(rows + 1, len(rows) - 1))]
    offsets = d - nearest[:, None]
    low, high = np.where(lower, 0.0, -gaps), np.where(lower, gaps, 0.0)
    for _ in range(60):
        middle = (low + high) / 2
        beyond = 1 + (w / (offsets - middle[:, None])).sum(axis=1) > 0
        low, high = np.where(beyond, low, middle), np.where(beyond, middle, high)
    apart = offsets - ((low + high) / 2)[:, None]  # old eigenvalues less the new one of each row
    # The term for which these roots are exact keeps the new eigenvectors at right angles.
    between = np.abs(d - d[:, None])
    np.fill_diagonal(between, 1.0)
    exact = np.sign(z[met]) * np.exp(np.log(np.abs(apart) / between).sum(axis=0) / 2)
    turn = exact / apart
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    vectors[:, met] = vectors[:, met] @ turn.T
    values = values.copy()
    values[met] = nearest + (low + high) / 2
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number of vectors, their mean, and eigenvalues and eigenvectors of their scatter about it."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, count: int, mean: np.ndarray, terms: np.ndarray) -> None:
        """Take in ``count`` vectors whose scatter about ``mean`` is the sum of the terms' outer products."""
        total = self.count + count
        shift = np.sqrt(self.count * count / total) * (mean - self.mean)
        for term in (*terms, shift):
            self.values, self.vectors = rank_one_update(self.values, self.vectors, term)
        self.count, self.mean = total, self.mean + (mean - self.mean) * (count / total)

    def add_vectors(self, x: np.ndarray) -> None:
        """Take in vectors; more of them than they have entries first shrink to as many with the same scatter."""
        mean = x.mean(axis=0)
        centred = x - mean
        self.add(len(x), mean, np.linalg.qr(centred, mode="r") if len(x) > x.shape[1] else centred)

    def join(self, other: Spectrum) -> None:
        self.add(other.count, other.mean, np.sqrt(np.maximum(other.values, 0))[:, None] * other.vectors.T)

    def pack(self) -> bytes:
        return np.concatenate(([self.count], self.mean, self.values, self.vectors.ravel())).tobytes()

    @classmethod
    def unpack(cls, raw: bytes, size: int) -> Spectrum:
        x = np.frombuffer(raw)
        return cls(int(x[0]), x[1 : size + 1], x[size + 1 : 2 * size + 1], x[2 * size + 1 :].reshape(size, size))


def _round_down(batches: Iterator[pd.DataFrame], steps: int) -> Iterator[pd.DataFrame]:
    """Vectors without null or non-finite entries in whole steps, as short as each allows."""
    for batch in batches:
        rows = []
        for key, values in zip(batch["vec_id"], batch["embedding"]):
            if values is None:
                continue
            x = np.array(values, dtype=np.float64)  # a null entry becomes NaN
            if np.isfinite(x).all():
                x = np.clip(np.floor(x * steps), -(2.0**63), 2.0**63 - 1024).astype(np.int64)
                short = x.astype(np.int16)
                rows.append((key, len(x), (short if (short == x).all() else x).tobytes()))
        yield pd.DataFrame(rows, columns=["vec_id", "size", "steps"])


def _whole(column: pd.Series, size: int) -> np.ndarray:
    """The vectors of a column, one per row, as 64-bit integers."""
    return np.array([np.frombuffer(raw, np.int16 if len(raw) == 2 * size else np.int64) for raw in column], dtype=np.int64)


def _summed_up(rows: DataFrame, partial: Callable, merge: Callable, columns: str) -> pd.Series:
    """One row from all rows: each task reduces its own, and then at most SLOTS tasks what these leave."""
    parts = rows.mapInPandas(partial, columns).withColumn("slot", F.spark_partition_id() % SLOTS)
    merged = parts.groupBy("slot").applyInPandas(lambda some: merge(some.drop(columns="slot")), columns).toPandas()
    return merge(merged).iloc[0]


def _matrix_sum(rows: DataFrame, size: int, matrix_of: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum over all batches of what ``matrix_of`` gives for each."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            if len(batch):
                total += matrix_of(_whole(batch["steps"], size))
        yield pd.DataFrame({"matrix": [total.tobytes()]})

    def merge(some: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"matrix": [sum(np.frombuffer(raw).reshape(shape) for raw in some["matrix"]).tobytes()]})

    return np.frombuffer(_summed_up(rows, partial, merge, "matrix binary")["matrix"]).reshape(shape)


def _spectrum(distinct: DataFrame, size: int) -> tuple[Spectrum, list[int]]:
    """Spectrum and exact sums of all distinct vectors."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, sums = Spectrum.empty(size), np.zeros(size, dtype=object)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                x = _whole(batch["steps"][at : at + ROWS], size)
                found.add_vectors(x.astype(np.float64))
                sums += (x >> 32).sum(axis=0).astype(object) * 2**32 + (x & 0xFFFFFFFF).sum(axis=0)
        if found.count:
            yield pd.DataFrame({"spectrum": [found.pack()], "sums": [[str(v) for v in sums]]})

    def merge(some: pd.DataFrame) -> pd.DataFrame:
        found, sums = Spectrum.empty(size), np.zeros(size, dtype=object)
        for raw, own in zip(some["spectrum"], some["sums"]):
            found.join(Spectrum.unpack(raw, size))
            sums += np.array([int(v) for v in own], dtype=object)
        return pd.DataFrame({"spectrum": [found.pack()], "sums": [[str(v) for v in sums]]})

    row = _summed_up(distinct, partial, merge, "spectrum binary, sums array<string>")
    return Spectrum.unpack(row["spectrum"], size), [int(v) for v in row["sums"]]


def _exact_deviations(x: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """Squared distance of ``count * x`` from the sums; None where it is too large for 64 bits."""
    if count * (int(np.abs(x.astype(np.float64)).max()) + 1) >= 2**61:
        x = x.astype(object)
    away = count * x - np.array(sums, dtype=x.dtype)
    about = (away.astype(np.float64) ** 2).sum(axis=1)
    safe = about < 2.0**62
    found = np.full(len(x), None, dtype=object)
    found[safe] = [int(v) for v in (away[safe] * away[safe]).sum(axis=1)]
    for i in np.flatnonzero(~safe & (about < 2.0**64)):
        exact = sum(int(v) ** 2 for v in away[i])
        found[i] = exact if exact < 2**63 else None
    return found.tolist()


def whiten(
    vectors: DataFrame, components: int = 4, steps: int = 256, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """Project each vector on the main directions of all, each scaled to variance one.

    Returns ``vec_id, n, deviation, whitened, explained, identity_error``, one row per usable input
    row. ``n`` counts the distinct vectors, ``deviation`` is the exact squared distance of ``n``
    times the vector from their sum, in steps (null beyond 64 bits), and ``whitened`` and
    ``explained`` hold a value per component, by falling variance: the whitened entry and the share
    of all variance. ``identity_error`` is the largest entry by which the covariance of the
    whitened vectors differs from the identity.

    Vectors that are null or hold null or non-finite entries are left out, and so are those that
    don't have the most frequent length (of equally frequent ones, the greatest). Directions in
    which nothing varies are no components, so equal vectors have none, and neither has one alone.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    rounded = stage(rows.mapInPandas(lambda batches: _round_down(batches, steps), "vec_id long, size int, steps binary"), "rounded-vectors")
    columns = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    common = rounded.where("size > 0").groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], columns)
    size = common["size"]
    rounded = rounded.where(F.col("size") == size).select("vec_id", "steps")
    distinct = stage(rounded.select("steps").distinct(), "distinct-vectors")

    found, sums = _spectrum(distinct, size)
    n, mean = found.count, np.array([v / found.count for v in sums])
    directions = np.linalg.qr(found.vectors)[0]

    def scatter(x: np.ndarray) -> np.ndarray:
        turned = (x - mean) @ directions
        return turned.T @ turned

    variances, turn = np.linalg.eigh(_matrix_sum(distinct, size, scatter, (size, size)) / n)
    main = [k for k in np.argsort(-variances)[:components] if variances[k] > ROUNDING * max(variances.max(), (mean**2).max())]
    scaled = directions @ turn[:, main] / np.sqrt(variances[main])
    explained = (variances[main] / variances.sum()).tolist()

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.column_stack(((x - mean) @ scaled, np.ones(len(x))))
        return white.T @ white

    sums_of_white = _matrix_sum(distinct, size, moments, (len(main) + 1, len(main) + 1)) / n
    centre = sums_of_white[-1, :-1]
    error = float(np.abs(sums_of_white[:-1, :-1] - np.outer(centre, centre) - np.eye(len(main))).max(initial=0.0))

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = _whole(batch["steps"], size)
                yield pd.DataFrame({
                    "vec_id": batch["vec_id"], "n": n, "deviation": pd.Series(_exact_deviations(x, n, sums), dtype="Int64"),
                    "whitened": list((x - mean) @ scaled), "explained": [explained] * len(x), "identity_error": error,
                })

    return rounded.mapInPandas(project, columns)
