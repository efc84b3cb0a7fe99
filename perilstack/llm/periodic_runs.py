"""Find stretches of text that repeat themselves with a fixed period, counted in words.

A run of period q shows as a streak of matches at lag q: each word equals the one q words before
it. A word opens a lag where the stretch that begins there occurred before, and the lag is then
followed along its diagonal until two words differ. A diagonal that ends after enough matches is
a run. Stretches double in length from pass to pass, and a pass of length g only opens lags from g
to 2g, as shorter stretches can't tell such lags apart. Where occurrences lie within half a stretch
of each other, one of any pair that opens a lag must be the first or last of them, for pairs between
lead to the same runs. So even a text that repeats one word a million times takes n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 4  # words in the stretches of the first pass; shorter lags need more matches than that
FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def opened_lags(ranks: np.ndarray, size: int, low: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags, from ``low`` to twice ``size``, where a stretch of ``size`` words occurs again.

    ``ranks`` numbers the stretch that begins at each place. Of places in a row with the same lag
    only the first is returned.
    """
    reach = 2 * size
    key = np.sort(ranks * (len(ranks) + reach) + np.arange(len(ranks)))
    near = np.diff(key) <= (size // 2 if low == size else 0)
    outer = key[~(np.concatenate(([False], near)) & np.concatenate((near, [False])))]
    found = []
    for side, first, last in ((1, outer + low, outer + reach), (-1, outer - reach + 1, outer - low + 1)):
        first, last = np.searchsorted(key, first), np.searchsorted(key, last)
        many = last - first
        partner = key[np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)]
        own = np.repeat(outer, many)
        found.append((np.maximum(own, partner) % (len(ranks) + reach), side * (partner - own)))
    places, lags = (np.concatenate(part) for part in zip(*found))
    cells = np.unique(lags * len(ranks) + places)
    cells = cells[np.diff(cells, prepend=-2) != 1]
    return cells % len(ranks), cells // len(ranks)


def find_runs(words: np.ndarray, min_length: int = 12) -> np.ndarray:
    """``start, length, period`` of every run, ordered by start and period.

    ``words`` holds a number per word. A run is at least ``min_length`` words and two periods
    long, its period is the smallest that it has, and no neighbouring word continues it.
    """
    levels = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    opened = []
    while len(levels[-1]) and (len(levels) == 1 or levels[-1].max() + 1 < len(levels[-1])):
        size = 1 << (len(levels) - 1)
        if size >= SHORTEST:
            opened.append(opened_lags(levels[-1], size, size if size > SHORTEST else 1))
        if len(levels[-1]) <= size:
            break
        pairs = levels[-1][:-size] * (levels[-1].max() + 1) + levels[-1][size:]
        levels.append(np.unique(pairs, return_inverse=True)[1])
    if not any(len(places) for places, _ in opened):
        return np.empty((0, 3), dtype=np.int64)
    at, lag = (np.concatenate(side) for side in zip(*opened))

    # Follow each diagonal both ways, by the longest stretches that still match.
    end, start = at.copy(), at.copy()
    for level in range(len(levels) - 1, -1, -1):
        ranks, size = levels[level], 1 << level
        fits = np.flatnonzero(end < len(ranks))
        end[fits[ranks[end[fits]] == ranks[end[fits] - lag[fits]]]] += size
        fits = np.flatnonzero(start - lag >= size)
        start[fits[ranks[start[fits] - size] == ranks[start[fits] - size - lag[fits]]]] -= size
    start -= lag
    length = end - start
    runs = np.column_stack((start, length, lag))[length >= np.maximum(min_length, 2 * lag)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of the period finds the same stretch again.
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _examine(text: str | None, min_length: int) -> tuple[list[tuple[int, int, int]], str]:
    words = text.encode("utf-8", "replace").split() if text else []  # splits at ASCII white space only
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64), min_length)
    if len(runs):
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return list(map(tuple, runs.tolist())), b" ".join(words).decode()


def collapse_runs(docs: DataFrame, min_length: int = 12, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of every text, and the text with each run cut down to its first period.

    Returns ``doc_id, runs, collapsed``, one row per input row, repeated ids included. ``runs`` is
    ordered by start and period, and places count words from 0. Words are what stands between
    ASCII white space; ``collapsed`` joins those that are left by single spaces. Null, empty and
    blank texts have no runs and collapse to an empty text.
    """

    def examine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("start", "length", "period")
        for batch in batches:
            found = [_examine(t, min_length) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "runs": [[dict(zip(names, run)) for run in runs] for runs, _ in found],
                "collapsed": [text for _, text in found],
            })

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInPandas(examine, f"doc_id long, {FOUND}")
