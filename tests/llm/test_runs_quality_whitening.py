"""Periodic runs, text quality and whitened vectors against plain versions, on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from perilstack.llm import periodic_runs, quality, whitening


def all_runs(words, min_length=12):
    """Every run by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(min_length, 2 * period):
                found.setdefault((at - period, end - at + period), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_all_periods_at_all_places():
    rng = np.random.default_rng(4)
    for _ in range(1500):
        words = rng.integers(0, rng.integers(1, 5), rng.integers(0, 90))
        for _ in range(rng.integers(0, 4)):  # stretches that repeat, some inside others
            start, period = rng.integers(0, len(words) + 1), rng.integers(1, 20)
            for i in range(start + period, rng.integers(start, len(words) + 1)):
                words[i] = words[i - period]
        assert [tuple(r) for r in periodic_runs.find_runs(words).tolist()] == all_runs(words.tolist())


def test_one_word_repeated_without_end_is_one_run():
    words = np.zeros(200_001, dtype=np.int64)
    assert periodic_runs.find_runs(words).tolist() == [[0, 200_001, 1]]
    words[100_000] = 1
    assert periodic_runs.find_runs(words).tolist() == [[0, 100_000, 1], [100_001, 100_000, 1]]


def test_collapsed_texts(spark):
    texts = [None, "", " \n\t ", "a  b\nc", "x " * 11, "x " * 12, "go on\t" * 6 + "and stop é", "a b c " * 4 + "a"]
    rows = spark.createDataFrame([(i // 2, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = [(r["doc_id"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in periodic_runs.collapse_runs(rows).collect()]
    assert sorted(found) == sorted([
        (0, [], ""), (0, [], ""), (1, [], ""), (1, [], "a b c"), (2, [], " ".join("x" * 11)), (2, [(0, 12, 1)], "x"),
        (3, [(0, 12, 2)], "go on and stop é"), (3, [(0, 13, 3)], "a b c"),
    ])
    assert periodic_runs.collapse_runs(rows.where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("size, count", [(1, 5), (3, 2), (8, 300), (6, 40)])
def test_spectra_match_a_full_decomposition(size, count):
    rng = np.random.default_rng(size)
    x = np.floor(rng.normal(size=(2 * count, size)) * 30)
    if size == 6:
        x[:, 3], x[:, 5] = x[:, 2], 7  # equal and constant entries
    halves = []
    for rows in np.split(x, 2):
        halves.append(whitening.Spectrum.empty(size))
        for at in range(0, count, 7):
            halves[-1].add_vectors(rows[at : at + 7])
    first, second = halves
    first.join(whitening.Spectrum.unpack(second.pack(), size))
    centred = x - x.mean(axis=0)
    assert first.count == len(x) and np.allclose(first.mean, x.mean(axis=0))
    assert np.allclose(first.vectors * first.values @ first.vectors.T, centred.T @ centred, atol=1e-8 * abs(x).max() ** 2)
    assert np.allclose(first.vectors.T @ first.vectors, np.eye(size), atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(200, 5)) * [3, 1, 2, 0.5, 1]).tolist()
    rows = [(i, v, "other") for i, v in enumerate(vectors)] + [(300, vectors[0], None), (301, vectors[0], None)]
    odd = [None, [], [None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(400 + i, v, None) for i, v in enumerate(odd)], "vec_id long, embedding array<double>, n string")
    found = {r["vec_id"]: r for r in whitening.whiten(table, components=3).collect()}
    assert set(found) == {*range(200), 300, 301}
    x = np.floor(256 * np.array(vectors))
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ directions[:, :-4:-1] / np.sqrt(values[:-4:-1])
    got = np.array([found[i]["whitened"] for i in range(200)])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(found[0]["explained"], values[:-4:-1] / values.sum())
    away = 200 * x.astype(int) - x.astype(int).sum(axis=0)
    assert [found[i]["deviation"] for i in range(200)] == (away**2).sum(axis=1).tolist()
    assert {r["n"] for r in found.values()} == {200} and found[0]["identity_error"] < 1e-9
    assert found[300]["whitened"] == found[0]["whitened"]


def test_vectors_without_spread_have_no_components(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")
    assert [(r["n"], r["deviation"], r["whitened"]) for r in whitening.whiten(same).collect()] == [(1, 0, [])] * 3
    assert whitening.whiten(same.where("vec_id < 0")).count() == 0
    huge = spark.createDataFrame([(1, [1e300]), (2, [-1e300]), (3, [0.0])], "vec_id long, embedding array<double>")
    assert {r["vec_id"]: r["deviation"] for r in whitening.whiten(huge).collect()}[1] is None


def test_surroundings_are_sums_over_neighbours():
    index, groups = quality.index_vectors(), np.array([5, 9, 5, 7, 7, 3])
    for i, found in enumerate(quality.surroundings(groups, index)):
        near = [index[groups[j]] for j in range(max(0, i - quality.AROUND), min(len(groups), i + quality.AROUND + 1)) if j != i]
        assert np.array_equal(found, np.sum(near, axis=0))


def test_word_vectors_cover_all_texts_whole(spark, monkeypatch):
    texts = [None, "", "one two three two one", "two THREE!! three three four", "one " * 9]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    whole = quality.word_vectors(table)
    monkeypatch.setattr(quality, "BLOCK", 2)
    words, index = quality.WordGroups(), quality.index_vectors()
    counts, sums = np.zeros(quality.GROUPS), np.zeros((quality.GROUPS, quality.ENTRIES))
    for groups in map(words.of_text, texts):
        for group, near in zip(groups, quality.surroundings(groups, index) if len(groups) else ()):
            counts[group] += 1
            sums[group] += near
    average = sums.sum(axis=0) / counts.sum()
    seen = counts > 0
    want = (sums[seen] + quality.RARE * average) / (counts[seen] + quality.RARE)[:, None] - average
    assert np.allclose(whole[seen], want, atol=1e-5) and not whole[~seen].any()
    assert words.of_text("so so so")[1:].tolist() == [quality.AGAIN] * 2 and words.of_text("NASA ÉTÉ Été")[:2].tolist() == [quality.CAPITALS] * 2


def test_quality_is_learned_and_odd_texts_get_a_score(spark):
    rng = np.random.default_rng(2)
    plain, rows = ["river", "stone", "market", "garden", "window", "letter"], []
    for i in range(400):
        words = list(rng.choice(plain, 12))
        rows.append((i, " ".join(f"{w}###" for w in words) if i % 4 == 0 else " ".join(words), int(i % 4 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(table.drop("quality"), table.drop("text"))
    new = spark.createDataFrame([("wood### river### sand###",), ("a letter from the river",), ("",), (None,)], "text string")
    bad, good, empty, null = (r[0] for r in new.select(model.chance(F.col("text"))).collect())
    assert bad < quality.GOOD_FROM < 0.7 < good and empty == null and 0 <= empty <= 1
    alike = quality.fit_quality(table.drop("quality"), table.drop("text").where("quality = 1"))
    assert {r[0] > quality.GOOD_FROM for r in new.select(alike.chance(F.col("text"))).collect()} == {True}
    none = quality.fit_quality(table.drop("quality").where("doc_id < 0"), table.drop("text").where("doc_id < 0"))
    assert {r[0] for r in new.select(none.chance(F.col("text"))).collect()} == {0.5}
