"""Quality of whole texts from random-indexing word vectors and a small network.

Every word has a sparse random index vector. A word's context vector is the sum of the index
vectors of the words around it, over all documents, so words in like surroundings get like
vectors. A document is the mean of its words' vectors. A network with one hidden layer, fitted on
labelled documents, turns that into a probability, and a temperature fitted on documents set apart
keeps it from being too sure.

Words are counted in groups by a hash, so that all vectors together have a fixed size. Words in
capitals form one group, and so do words that repeat the one before; runs of symbols are words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUPS = 8192
CAPITALS, AGAIN = 0, 1  # groups of their own
ENTRIES = 64
AROUND = 2  # words on either side that make up a word's surroundings
HIDDEN = 32
RARE = 20  # how many average words a group's own vector is mixed with
BLOCK = 20_000  # words of a text that are looked at together
GOOD_FROM = 0.3  # the score from which a document counts as good
# Capital letters (Latin ones with accents take two bytes), other words, numbers, symbols other than usual punctuation.
PIECES = re.compile(
    rb"(?:[A-Z]|\xc3[\x80-\x9e]){2,}(?![a-z\x80-\xff])|[A-Za-z\x80-\xff]+|[0-9]+|[^A-Za-z0-9\x80-\xff\s.,;:'\"()?-]+"
).findall


def index_vectors() -> np.ndarray:
    """Eight entries of 1 or -1 for every group, the rest 0."""
    rng = np.random.default_rng(0)
    table = np.zeros((GROUPS, ENTRIES), dtype=np.float32)
    for row in table:
        row[rng.choice(ENTRIES, 8, replace=False)] = rng.choice((-1, 1), 8)
    return table


class WordGroups(dict):
    """Word -> its group."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        capitals = len(word) > 1 and word[:1] < b"\xe0" and not re.search(rb"[^A-Z\x80-\x9e\xc3]", word)
        group = CAPITALS if capitals else 2 + xxhash.xxh3_64_intdigest(word[:64].lower()) % (GROUPS - 2)
        if len(word) <= 64:
            self[word] = group
        return group

    def of_text(self, text: str | None) -> np.ndarray:
        words = PIECES(text.encode("utf-8", "replace")) if text else []
        groups = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        again = np.flatnonzero(groups[1:] == groups[:-1]) + 1
        groups[again[groups[again] != CAPITALS]] = AGAIN
        return groups


def surroundings(groups: np.ndarray, index: np.ndarray) -> np.ndarray:
    """For each word, the sum of the index vectors of up to AROUND words on either side."""
    own = index[groups]
    running = np.zeros((len(groups) + 1, ENTRIES), dtype=np.float32)
    np.cumsum(own, axis=0, out=running[1:])
    at = np.arange(len(groups))
    return running[np.minimum(at + AROUND + 1, len(groups))] - running[np.maximum(at - AROUND, 0)] - own


def _add_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number and context vector of each group of words in a task's texts."""
    words, index = WordGroups(), index_vectors()
    counts, sums = np.zeros(GROUPS, dtype=np.int64), np.zeros((GROUPS, ENTRIES), dtype=np.int64)
    for batch in batches:
        for text in batch["text"]:
            groups = words.of_text(text)
            counts += np.bincount(groups, minlength=GROUPS)
            for at in range(0, len(groups), BLOCK):
                before = min(at, AROUND)
                own = groups[at : at + BLOCK]
                near = surroundings(groups[at - before : at + BLOCK + AROUND], index)[before : before + len(own)]
                order = np.argsort(own, kind="stable")
                first = np.flatnonzero(np.diff(own[order], prepend=-1))
                sums[own[order[first]]] += np.add.reduceat(near[order], first).astype(np.int64)
    seen = np.flatnonzero(counts)
    table = pd.DataFrame(sums[seen], columns=[f"e{k}" for k in range(ENTRIES)])
    table.insert(0, "n", counts[seen])
    table.insert(0, "word_group", seen)
    yield table


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Mean surroundings of each group of words over all documents, less those of the average word.

    Rare groups lean towards the average word. The table has a fixed size, whatever the input's.
    """
    columns = ["n", *(f"e{k}" for k in range(ENTRIES))]
    found = (
        docs.select(F.col(text).cast("string").alias("text"))
        .mapInPandas(_add_contexts, "word_group int, " + ", ".join(f"{c} long" for c in columns))
        .groupBy("word_group").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    )
    vectors = np.zeros((GROUPS, ENTRIES))
    if len(found):
        counts, sums = found[["n"]].to_numpy(dtype=float), found[columns[1:]].to_numpy(dtype=float)
        average = sums.sum(axis=0) / counts.sum()
        vectors[found["word_group"]] = (sums + RARE * average) / (counts + RARE) - average
    return vectors.astype(np.float32)


class Network:
    """A layer of HIDDEN tanh units and a logistic output, fitted by Adam steps on whole data."""

    def __init__(self, x: np.ndarray, good: np.ndarray, steps: int = 400, pace: float = 0.02, pull: float = 1e-3) -> None:
        rng = np.random.default_rng(0)
        self.centre, self.width = x.mean(axis=0), x.std(axis=0) + 1e-9
        self.temperature = 1.0
        self.layers = [
            rng.normal(size=(x.shape[1], HIDDEN)) / np.sqrt(x.shape[1]), np.zeros(HIDDEN),
            rng.normal(size=HIDDEN) / np.sqrt(HIDDEN), np.zeros(1),
        ]
        z, first, second = (x - self.centre) / self.width, [0.0] * 4, [0.0] * 4
        for step in range(1, steps + 1):
            enter, _, leave, _ = self.layers
            hidden = self._hidden(z)
            wrong = (1 / (1 + np.exp(-self._output(hidden))) - good) / len(good)
            back = np.outer(wrong, leave) * (1 - hidden**2)
            slopes = [z.T @ back + pull * enter, back.sum(axis=0), hidden.T @ wrong + pull * leave, wrong.sum(keepdims=True)]
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                self.layers[k] = self.layers[k] - pace * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)

    def _hidden(self, z: np.ndarray) -> np.ndarray:
        return np.tanh(z @ self.layers[0] + self.layers[1])

    def _output(self, hidden: np.ndarray) -> np.ndarray:
        return np.clip(hidden @ self.layers[2] + self.layers[3], -500, 500)

    def calibrate(self, x: np.ndarray, good: np.ndarray) -> None:
        """Choose the temperature, of one or more, that fits documents set apart best."""
        output = self._output(self._hidden((x - self.centre) / self.width))
        loss = lambda t: np.logaddexp(0, np.where(good == 1, -output, output) / t).mean()
        self.temperature = float(min(np.geomspace(1, 50, 100), key=loss))

    def chance(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._output(self._hidden((x - self.centre) / self.width)) / self.temperature))


class QualityModel:
    """Word vectors, the network over their means, and the score of texts without words."""

    def __init__(self, vectors: np.ndarray, network: Network | None = None, neutral: float = 0.5) -> None:
        self.vectors, self.network, self.neutral = vectors, network, neutral

    def pooled(self, text: Column) -> Column:
        """Mean vector of a text's words; null without words."""
        vectors = self.vectors

        @F.pandas_udf("array<float>")
        def mean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            words = WordGroups()
            for batch in batches:
                yield pd.Series([_mean_vector(words.of_text(t), vectors) for t in batch], dtype=object)

        return mean(text.cast("string"))

    def chance(self, text: Column) -> Column:
        """Probability that a text is good; null and empty texts get the share of good labels."""
        vectors, network, neutral = self.vectors, self.network, self.neutral

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            words = WordGroups()
            for batch in batches:
                means = [_mean_vector(words.of_text(t), vectors) for t in batch] if network else [None] * len(batch)
                scores = np.full(len(batch), neutral)
                usable = [i for i, x in enumerate(means) if x is not None]
                if usable:
                    scores[usable] = network.chance(np.array([means[i] for i in usable], dtype=float))
                yield pd.Series(scores)

        return score(text.cast("string"))


def _mean_vector(groups: np.ndarray, vectors: np.ndarray) -> np.ndarray | None:
    if not len(groups):
        return None
    return sum(vectors[groups[at : at + BLOCK]].sum(axis=0) for at in range(0, len(groups), BLOCK)) / len(groups)


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> QualityModel:
    """Learn word vectors from all documents and quality from the labelled ones.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or 1). The
    network is fitted on at most ``max_documents`` labelled rows, chosen by a hash of their id; a
    fifth of them sets the temperature. Of several labels for one id the greatest counts. If all
    labels agree or there are none, every text gets the same score.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("good"))
        .where("good in (0, 1)").groupBy("doc_id").agg(F.max("good").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
        .withColumn("apart", F.pmod(F.xxhash64("doc_id", F.lit("temperature")), F.lit(5)) == 0)
    )
    plain = QualityModel(word_vectors(docs))
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_documents labels
    # Texts without words are left out here, as a filter in Spark would run over all documents.
    found = known.select("good", "apart", plain.pooled(F.col("text")).alias("x")).toPandas().dropna()
    good, apart = found["good"].to_numpy(), found["apart"].to_numpy(dtype=bool)
    neutral = (good.sum() + 1) / (len(good) + 2)
    if len(set(good[~apart])) < 2:
        return QualityModel(plain.vectors, None, neutral)
    x = np.array(found["x"].tolist(), dtype=float)
    network = Network(x[~apart], good[~apart])
    if apart.any():
        network.calibrate(x[apart], good[apart])
    return QualityModel(plain.vectors, network, neutral)
