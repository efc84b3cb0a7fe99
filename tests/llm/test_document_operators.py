"""Operators over documents against plain Python, on small texts made up for the tests."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from perilstack.llm import fingerprints, hidden_markov, license_scan, minhash_dedup, mixing, packing, token_counts, toxicity
from perilstack.llm.queries import tokenizer

STORY = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    None, "", " \n\t ", "one", "two words", STORY, STORY, STORY.replace("word30", "changed"), STORY.upper(),
    "  double  spaces\n\nand\ttabs ", "<s> <|endoftext|> ▁ é é ﬁ 😀 don't", "x" * 5000, "lone. " * 3000,
    "Licensed under the Apache License, Version 2.0.\nReleased under the MIT License.", "under the MIT licence",
    "a GNU text\nThis work is licensed under the GNU General Public License, version 3.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, (None, "b", "a", "é")[i % 4], "other") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, component string").cache()


def words(text):
    return (text or "").encode().lower().split()


def test_near_copies_match_brute_force(docs):
    sets = {}
    for i, text in enumerate(TEXTS):
        w = words(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0:
                    component[i] = component[j] = min(component[i], component[j])
    rows = minhash_dedup.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets
    }


def test_large_groups_are_cut_into_tiles_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "TILE_ROWS", 4)
    rows = [(i, f"{STORY} extra{i}") for i in range(30)] + [(99, "something else")]
    found = minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0, 99}


def test_token_counts_equal_the_library(docs, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 7)
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    rows = token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model"), limit=100).collect()
    expected = {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(TEXTS)}
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in rows} == expected
    assert all(r["over_limit"] == (r["n_tokens"] > 100) for r in rows)


def test_packed_pieces_give_back_every_document(docs):
    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    pieces = packing.pack_sequences(docs, tokenizer("word_bpe_49k.json"), capacity=64).orderBy("doc_id", "start").collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["start"] == len(ids[p["doc_id"]])
        ids[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert ids == {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0  # full, or a power of two


@pytest.mark.parametrize("counts", [{5: 3, 3: 2}, {7: 1}, {6: 2, 4: 1, 1: 1}, {10: 1, 9: 4}])
def test_fullest_window_matches_all_choices(counts):
    lengths = [k for k, n in counts.items() for _ in range(n)]
    longest = max(lengths)
    lengths.remove(longest)
    sums = {longest}
    for length in lengths:
        sums |= {s + length for s in sums if s + length <= 10}
    chosen = packing.fullest(counts, 10)
    assert sum(k * n for k, n in chosen.items()) == max(sums)
    assert all(n <= counts[k] for k, n in chosen.items())


def test_license_phrases_and_notices(docs):
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    assert {i: r["n_words"] for i, r in found.items()} == {i: len(pattern.findall((t or "").lower())) for i, t in enumerate(TEXTS)}
    both = found[13]
    assert (both["n_base"], both["first_word"], both["last_word"], both["base_labels"]) == (2, 3, 9, "apache-2,mit")
    assert (found[15]["base_labels"], found[15]["labels"], found[15]["score"]) == ("", "gpl", 1.0)
    assert found[14]["labels"] == "" and found[14]["first_word"] is None


def test_notices_are_found_across_line_breaks(spark):
    # Notices in their usual layout, in files made up for the test.
    texts = {
        "mit": "Copyright (c) 2020 A. Body\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
               "of this software and associated documentation files (the \"Software\"), to deal\n",
        "gpl": "# This program is free software: you can redistribute it and/or modify\n"
               "# it under the terms of the GNU General Public License as published by\n",
        "bsd": " * Redistribution and use in source and binary forms, with or without\n"
               " * modification, are permitted provided that the following conditions\n",
        "": "This program is free software.\n" + "You can play it under water. " * 12 + "\nThe GNU is a general name of public terms.",
    }
    rows = [(k + 10 * long, f"{STORY}\n" * 40 * long + t) for k, t in enumerate(texts.values()) for long in (0, 1)]
    found = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {k + 10 * long: label for k, label in enumerate(texts) for long in (0, 1)}


def test_fingerprints_of_texts_and_their_likeness(spark):
    texts = [None, "", "a. b, c! d", "d; c. b. a", "a. b, c! e", "a. a. b"]
    table = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    found = fingerprints.fingerprint_texts(table, ["k"], "t")
    both = found.toDF("j", "other").crossJoin(found)
    like = {(r["j"], r["k"]): r["near"] for r in both.select("j", "k", fingerprints.likeness(F.col("other"), F.col("parts")).alias("near")).collect()}
    parts = {r["k"]: r["parts"] for r in found.collect()}
    assert parts[0] == parts[1] and parts[2] == parts[3] != parts[4] and parts[5][0] == 3
    assert like[0, 1] == like[2, 3] == 1 and all(0 <= x <= 1 for x in like.values())
    clauses = [f"clause {i}" for i in range(400)]
    half = spark.createDataFrame([(0, ". ".join(clauses)), (1, ". ".join(clauses[:200] + [f"other {i}" for i in range(200)]))], "k int, t string")
    a, b = (r["parts"] for r in fingerprints.fingerprint_texts(half, ["k"], "t").orderBy("k").collect())
    near = spark.createDataFrame([(a, b)], "a array<long>, b array<long>").select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0]
    assert abs(near - 0.5) < 0.15  # half of the clauses are shared


def test_fingerprints_can_be_updated(spark):
    parts = spark.createDataFrame([("a", "x. y"), ("b", "y. z. z"), ("c", "z, y! x; z. y")], "k string, t string")
    a, b, c = (r["parts"] for r in fingerprints.fingerprint_texts(parts, ["k"], "t").orderBy("k").collect())
    joined = spark.createDataFrame([(a, b, c)], "a array<long>, b array<long>, c array<long>").select(
        fingerprints.insert(F.col("a"), F.col("b")), fingerprints.delete(F.col("c"), F.col("b"))).first()
    assert list(joined) == [c, a]


def test_source_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    sizes, targets, taken = Counter(), {}, Counter()
    for r in rows:
        source = (None, "b", "a", "é")[r["doc_id"] % 4]
        assert r["size"] == len(words(TEXTS[r["doc_id"]])) and 0 <= r["taken"] <= 2 * r["size"]
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        targets[source] = r["target"]
    assert math.isclose(sum(targets.values()), 1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 0.5 and targets[s] <= 2 * sizes[s] for s in sizes)


def test_language_model_scores(docs):
    marked = docs.withColumn("out", F.col("doc_id") == 7)
    rows = {r["doc_id"]: r for r in hidden_markov.score_documents(marked, "out", states=2, rounds=1).collect()}
    tokens = {i: [*words(t), None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, own in tokens.items() if i != 7 for w in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert math.isclose(rows[i]["base_score"], base) and rows[i]["n_known"] == sum(counts[w] > 0 for w in own)
        assert rows[i]["score"] < 0 and rows[i]["train_tokens"] == total


def test_training_follows_whole_texts(spark):
    rng = np.random.default_rng(3)
    emits = rng.random((hidden_markov.GROUPS, 2))
    p = hidden_markov.Parameters(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), emits / emits.sum(axis=0))
    texts = [rng.integers(0, 50, n) for n in (3000, 1, 70, 70)]
    first, moves, counts = np.zeros(2), np.zeros((2, 2)), np.zeros_like(emits)
    for text in texts:
        ahead, back = [p.first * p.emits[text[0]]], [np.ones(2)]
        for g in text[1:]:
            ahead.append(ahead[-1] / ahead[-1].sum() @ p.moves * p.emits[g])
        for g in text[:0:-1]:
            back.append(p.moves @ (p.emits[g] * back[-1]) / (p.emits[g] * back[-1]).sum())
        back.reverse()
        for t, g in enumerate(text):
            here = ahead[t] * back[t] / (ahead[t] @ back[t])
            counts[g] += here
            if t:
                pair = ahead[t - 1][:, None] * p.moves * p.emits[g] * back[t]
                moves += pair / pair.sum()
            else:
                first += here
    shares = np.full(hidden_markov.GROUPS, 1 / hidden_markov.GROUPS)
    want = hidden_markov.Parameters.from_counts(first, moves, counts, shares)
    coded = spark.createDataFrame([(bytearray(hidden_markov.pack_codes(t)),) for t in texts], "codes binary")
    got = hidden_markov._baum_welch_step(coded, p, shares)
    for a, b in ((got.first, want.first), (got.moves, want.moves), (got.emits, want.emits)):
        assert np.allclose(a, b, rtol=1e-3, atol=1e-9)


def test_every_training_round_sees_all_texts(docs, monkeypatch):
    seen, step = [], hidden_markov._baum_welch_step
    monkeypatch.setattr(hidden_markov, "_baum_welch_step", lambda coded, p, shares: seen.append((coded.count(), p)) or step(coded, p, shares))
    hidden_markov.score_documents(docs.withColumn("out", F.col("doc_id") == 7), "out", states=2, rounds=2)
    assert [n for n, _ in seen] == [len(TEXTS) - 1] * 2
    assert np.allclose(seen[0][1].moves, [[0.95, 0.05], [0.05, 0.95]])  # nothing was fitted before the first round


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(1)
    emits = rng.random((hidden_markov.GROUPS, 2))
    p = hidden_markov.Parameters(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), emits / emits.sum(axis=0))
    sequences = [np.array(s, dtype=np.uint16) for s in ([3], [1, 2, 3, 1], [5, 5])]
    for sequence, got in zip(sequences, hidden_markov.log10_likelihoods(sequences, p)):
        total = 0.0
        for path in np.ndindex(*[2] * len(sequence)):
            chance = p.first[path[0]]
            for t, state in enumerate(path):
                chance *= p.emits[sequence[t], state] * (p.moves[path[t - 1], state] if t else 1)
            total += chance
        assert math.isclose(got, math.log10(total))


def test_toxic_words_are_learned_and_carried_to_new_forms(spark):
    rng = np.random.default_rng(2)
    plain = ["river", "stone", "market", "garden", "window", "letter"]
    rows = []
    for i in range(400):
        chosen = list(rng.choice(plain, 12))
        if i % 4 == 0:
            chosen[3] = "zorgling"  # an insult made up for the test
        rows.append((i, " ".join(chosen), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.drop("text"))
    new = spark.createDataFrame([("river stone zorglings market",), ("river stone garden market",), ("",), (None,)], "text string")
    bad, good, empty, null = (r[0] for r in new.select(model.chance(F.col("text"))).collect())
    assert bad > 0.5 > good and empty == null and 0 <= empty < toxicity.TOXIC_FROM
    ordinary = spark.createDataFrame([("the weather is fine",), ("Photosynthesis converts sunlight into chemical energy in plants.",),
                                      ("Das Wetter ist schön heute",), ("你好世界",)], "text string")
    assert all(r[0] < toxicity.TOXIC_FROM for r in ordinary.select(model.chance(F.col("text"))).collect())
    untold = toxicity.fit_toxicity(table.drop("toxic"), table.drop("text").where("toxic = 0"))
    assert all(r[0] < toxicity.TOXIC_FROM for r in new.select(untold.chance(F.col("text"))).collect())


def test_letter_models_match_plain_kneser_ney():
    words = {0: [b"river", b"stone", b"rivers", b"on"], 1: [b"zorg", b"river", b"zorgon"]}
    runs = {kind: Counter(run for w in own for run in toxicity.letter_runs(w)) for kind, own in words.items()}
    counts = {run: (runs[0][run], runs[1][run]) for run in runs[0] | runs[1]}
    every = {run[at:] for run in counts for at in range(len(run))}

    def shared(run):
        if not run:
            return 1 / 256
        before = {letter: len({x for x in every if len(x) == len(run) + 1 and x[1:] == run[:-1] + bytes([letter])}) for letter in range(256)}
        total, kinds = sum(before.values()), sum(n > 0 for n in before.values())
        if not total:
            return shared(run[1:])
        return (max(before[run[-1]] - 0.75, 0) + 0.75 * kinds * shared(run[1:])) / total

    def chance(kind, run):
        after = Counter({x[-1]: n for x, n in runs[kind].items() if x[:-1] == run[:-1]})
        if not after:
            return shared(run[1:])
        return (max(after[run[-1]] - 0.75, 0) + 0.75 * len(after) * shared(run[1:])) / sum(after.values())

    ratios = toxicity.WordRatios(counts)
    for word in (b"river", b"zorgs", b"stones", b"q"):
        want = sum(math.log(chance(1, run) / chance(0, run)) for run in toxicity.letter_runs(word))
        assert math.isclose(ratios[word], want, abs_tol=1e-12)
    assert ratios.of_text("a river, ZORGS!") == max(ratios[b"a"], ratios[b"river"], ratios[b"zorgs"]) and ratios.of_text(None) == 0


def test_notices_match_a_search_of_all_passages(spark):
    # Notices and texts that only share their words, made up for the test.
    gpl, mit = (next(n for n, label in license_scan.NOTICES.items() if label == k and len(n.split()) > 12) for k in ("gpl", "mit"))
    texts = [
        "Released in 1999 under the terms of a trade license, the album was recorded at MIT.", gpl.replace("GNU", "GNU Lesser"),
        gpl, mit, f"x y z {mit.replace('free of charge', 'gratis')} and more", " ".join(sorted(mit.split())), "\n# ".join(gpl.split()), None, "",
        " ".join(w for i, w in enumerate(gpl.split()) if i != 4), " ".join(gpl.split()[:14]), "It is licensed under the Apache License, Version 2.0.",
    ]
    split = lambda t: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) if w]
    expected = {}
    for i, text in enumerate(texts):
        words, expected[i] = split(text), set()
        for notice, label in license_scan.NOTICES.items():
            own = split(notice)
            width, pairs = len(own) + license_scan.SPARE, set(zip(own, own[1:]))
            name = max((n for n in license_scan.NAMES if f" {n} " in f" {' '.join(own)} "), key=len, default="")
            for at in range(max(1, len(words) - width + 1)):
                passage = words[at : at + width]
                if (len(set(passage) & set(own)) >= 0.9 * len(set(own)) - 1e-9 and f" {name} ".replace("  ", " ") in f" {' '.join(passage)} "
                        and len(set(zip(passage, passage[1:])) & pairs) >= license_scan.IN_ORDER * len(pairs)):
                    expected[i].add(label)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.similar_passages(rows, license_scan.NOTICES, 0.9).groupBy("doc_id").agg(F.collect_set("label")).collect()
    assert {i: set(labels) for i, labels in found} == {i: labels for i, labels in expected.items() if labels}
    assert not expected[0] and "gpl" not in expected[1] and expected[2] == {"gpl"} and expected[3] == {"mit"} and not expected[5]


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id < 0")
    model = tokenizer("piece_bpe_32k.model")
    assert minhash_dedup.near_duplicates(none).count() == 0
    assert token_counts.count_tokens(none, model).count() == 0
    assert packing.pack_sequences(none, tokenizer("word_bpe_49k.json")).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    assert fingerprints.fingerprint_texts(none, ["doc_id"], "text").count() == 0
    assert toxicity.fit_toxicity(none, none.select("doc_id", F.lit(1).alias("toxic"))).counts == {}
    assert hidden_markov.score_documents(none.withColumn("out", F.lit(False)), "out").count() == 0
