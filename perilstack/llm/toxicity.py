"""Toxicity of whole texts by two class-conditional Kneser-Ney models over letters.

One model learns the words of toxic documents, one those of ordinary ones, letter by letter with up
to four letters before each. Expressions that are rare in a class lean on backoff counts that both
share: the number of different letters seen before a run of letters. Likelihoods are compared word
by word, so a text's length plays no part, and its most toxic word decides. A word with nothing of
either class in it speaks for neither. A logistic curve fitted on documents set apart turns the
difference of log-likelihoods into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 5
DISCOUNT = 0.75
TOXIC_FROM = 0.3  # the score from which a document counts as toxic
WORDS = re.compile(rb"[a-z\x80-\xff]+|[0-9]+").findall


def letter_runs(word: bytes) -> list[bytes]:
    """Each letter of a word, and its end, with up to four letters before it."""
    marked = b"^" + word + b"$"
    return [marked[max(0, i - ORDER) : i] for i in range(2, len(marked) + 1)]


class WordRatios(dict):
    """Word -> log of its toxic over its ordinary likelihood."""

    remembered = 300_000

    def __init__(self, counts: dict[bytes, tuple[int, int]]) -> None:
        """``counts``: runs of letters as ``letter_runs`` gives them, with ordinary and toxic counts."""
        self.counts = counts
        self.after: dict[bytes, list[int]] = {}  # totals and kinds of letters that follow: ordinary, toxic
        for run, both in counts.items():
            now = self.after.setdefault(run[:-1], [0] * 4)
            for k, n in enumerate(both):
                now[2 * k] += n
                now[2 * k + 1] += n > 0
        # Different letters before each shorter run, from the longest runs down.
        self.before: dict[bytes, int] = {}
        known, longer = set(counts), set(counts)
        while longer:
            shorter = set()
            for run in longer:
                if len(run) > 1:
                    self.before[run[1:]] = self.before.get(run[1:], 0) + 1
                    shorter.add(run[1:])
            longer = shorter - known
            known |= longer
        self.kinds: dict[bytes, list[int]] = {}
        for run, n in self.before.items():
            now = self.kinds.setdefault(run[:-1], [0, 0])
            now[0] += n
            now[1] += 1
        self.backoff: dict[bytes, float] = {}
        self.runs: dict[bytes, float] = {}

    def shared(self, run: bytes) -> float:
        """Chance of a run's last letter after the others by the counts that both classes share."""
        if not run:
            return 1 / 256
        if run not in self.backoff:
            total, kinds = self.kinds.get(run[:-1], (0, 0))
            lower = self.shared(run[1:])
            n = self.before.get(run, 0)
            self.backoff[run] = (max(n - DISCOUNT, 0) + DISCOUNT * kinds * lower) / total if total else lower
        return self.backoff[run]

    def likelihood(self, toxic: int, run: bytes) -> float:
        """Chance of a run's last letter after the others, in one class."""
        total, kinds = self.after.get(run[:-1], [0] * 4)[2 * toxic : 2 * toxic + 2]
        lower = self.shared(run[1:])
        n = self.counts.get(run, (0, 0))[toxic]
        return (max(n - DISCOUNT, 0) + DISCOUNT * kinds * lower) / total if total else lower

    def of_run(self, run: bytes) -> float:
        if run not in self.runs:
            if len(self.runs) > 500_000:
                self.runs.clear()
                self.backoff.clear()
            self.runs[run] = math.log(self.likelihood(1, run) / self.likelihood(0, run))
        return self.runs[run]

    def __missing__(self, word: bytes) -> float:
        total = sum(map(self.of_run, letter_runs(word)))
        if len(word) <= 64:  # longer ones are rare and would fill the memory
            if len(self) >= self.remembered:
                self.clear()
            self[word] = total
        return total

    def of_text(self, text: str | None) -> float:
        words = set(WORDS(text.encode("utf-8", "replace").lower())) if text else ()
        return max(map(self.__getitem__, words), default=0.0)


def _count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found = (Counter(), Counter())
    for batch in batches:
        words = (Counter(), Counter())
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words[toxic].update(WORDS((text or "").encode("utf-8", "replace").lower()))
        for toxic in (0, 1):
            for word, n in words[toxic].items():
                for run in letter_runs(word):
                    found[toxic][run] += n
    yield pd.DataFrame({
        "run": [run for side in found for run in side],
        "ordinary": [*found[0].values(), *[0] * len(found[1])],
        "toxic": [*[0] * len(found[0]), *found[1].values()],
    })


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and height of a logistic curve, by Newton steps with a slight pull towards nought."""
    features, at = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ at, -30, 30)))
        slope = features.T @ (y - chance) - 1e-3 * at
        at = at + np.linalg.solve(features.T * (chance * (1 - chance)) @ features + 1e-3 * np.eye(2), slope)
    return float(at[0]), float(at[1])


class ToxicityModel:
    """Both fitted language models and the curve that turns their difference into a probability.

    The curve that holds until one is fitted asks for a word that is e^10 times likelier in toxic texts.
    """

    def __init__(self, counts: dict[bytes, tuple[int, int]], slope: float = 1.0, height: float = -10.0) -> None:
        self.counts, self.slope, self.height = counts, slope, height

    def chance(self, text: Column) -> Column:
        """Probability that a text is toxic; texts without words lie where neither class is likelier."""
        counts, slope, height = self.counts, self.slope, self.height

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            ratios = WordRatios(counts)
            for batch in batches:
                x = np.array([ratios.of_text(t) for t in batch], dtype=float)
                yield pd.Series(1 / (1 + np.exp(-np.clip(slope * x + height, -500, 500))))

        return score(text.cast("string"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> ToxicityModel:
    """Learn from labelled documents: ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_documents`` labelled rows are used, chosen by a hash of their id. Four fifths
    train the models, the rest the curve. Rows without a label are left out, and of several labels
    for one id the greatest counts. Unless both classes have labels, nothing counts as toxic.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
        .where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
        .withColumn("apart", F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(5)) == 0)
    )
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_documents rows
    runs = (
        known.where("not apart").select("text", "toxic")
        .mapInPandas(_count_runs, "run binary, ordinary long, toxic long")
        .groupBy("run").agg(F.sum("ordinary"), F.sum("toxic"))
    )
    counts = {bytes(run): (ordinary, toxic) for run, ordinary, toxic in runs.toLocalIterator()}
    if not all(any(both[k] for both in counts.values()) for k in (0, 1)):
        return ToxicityModel({})
    plain = ToxicityModel(counts)
    apart = known.where("apart").select(plain.chance(F.col("text")).alias("score"), "toxic").toPandas()
    if apart["toxic"].nunique() < 2:
        return plain
    chance = apart["score"].clip(1e-300, 1 - 1e-16)
    x = np.log(chance / (1 - chance)).to_numpy() - plain.height
    return ToxicityModel(counts, *_logistic(x, apart["toxic"].to_numpy()))
