"""Find licence notices in documents: exact phrases and an exact set-similarity join.

Notices wrap over lines in many layouts, so a text is compared as one run of words. A passage
matches a notice if it holds at least ``share`` of the notice's words, most of them in the notice's
order, and the licence's full name where the notice has one. It may have ``SPARE`` words more than
the notice, such as comment marks, names and years. Words are ordered by how rare they are in the
corpus. A match must hold one of a notice's rarest words (prefix filter), and from the first of
these on enough of the others (positional filter), so only the surroundings of those words are
looked at. If they hold enough words (length filter), every passage in them is compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Usual licence notices, short and in full, each with its label.
NOTICES = {
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
    persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
    this permission notice shall be included in all copies or substantial portions of the Software.""": "mit",
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.""": "isc",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
    applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
    WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""": "apache-2",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "This work is licensed under the GNU General Public License": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
    warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.""": "gpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.""": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
}
# Names that a notice must give in full, so that similar licences aren't taken for each other.
NAMES = ("mit license", "apache license version 2", "cc by nc", "gnu general public license", "gnu lesser general public license", "mozilla public license")
IN_ORDER = 0.75  # share of a notice's pairs of neighbouring words that a passage must have as pairs too
SPARE = 20  # words that a passage may have besides a notice's own
PLACES = "array<struct<at:long,label:string>>"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _spaced(text: Column) -> Column:
    """Words in lower case with one space before, between and after."""
    lowered = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    return F.regexp_replace(F.concat(F.lit(" "), lowered, F.lit(" ")), SEPARATORS, " ")


def _words(spaced: Column) -> Column:
    return F.split(F.trim(spaced), " ")


def _places_of(phrase: str, label: str, spaced: Column) -> Column:
    """``at, label`` of every place where a phrase's words stand; other texts aren't searched."""
    wanted, words = phrase.split(), _words(spaced)
    starts = F.filter(F.transform(words, lambda w, i: F.when(w == wanted[0], i)), lambda i: i.isNotNull())
    whole = F.filter(starts, lambda i: F.array_join(F.slice(words, i + 1, len(wanted)), " ") == phrase)
    places = F.transform(whole, lambda i: F.struct(i.cast("long").alias("at"), F.lit(label).alias("label")))
    return F.when(F.contains(spaced, F.lit(f" {phrase} ")), places).otherwise(F.array().cast(PLACES))


def _pairs(words: Column) -> Column:
    """Each word with the one after it."""
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1), lambda a, b: F.concat(a, F.lit(" "), b))


def similar_passages(
    docs: DataFrame, notices: dict[str, str], share: float, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Passages that match a notice: ``doc_id, at, label, containment``.

    ``containment`` is the share of the notice's words in the passage, and ``at`` the place of one of
    the notice's rarest words, counted in words from 0. A passage with several may come up for each.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), _words(_spaced(F.col(text))).alias("words"))
    spark = docs.sparkSession
    whole = [(label, spark.range(1).select(_words(_spaced(F.lit(n)))).first()[0]) for n, label in notices.items()]
    known = sorted(set().union(*(words for _, words in whole)))
    counted = texts.select(F.explode("words").alias("word")).where(F.col("word").isin(known)).groupBy("word").count()
    counts = {word: n for word, n in counted.collect()}  # at most the notices' own words

    index = []
    for label, words in whole:
        ordered = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
        need = math.ceil(share * len(ordered) - 1e-9)
        pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:])})
        name = max((n for n in NAMES if f" {n} " in f" {' '.join(words)} "), key=len, default="")
        for place, word in enumerate(ordered[: len(ordered) - need + 1]):
            index.append((word, need, len(words) + SPARE, ordered[place:], len(ordered), pairs, math.ceil(IN_ORDER * len(pairs)), name, label))
    table = spark.createDataFrame(
        index, "word string, need int, width int, notice array<string>, kinds int, pairs array<string>, need_pairs int, name string, label string"
    )
    rare, reach = sorted({row[0] for row in index}), max((row[2] for row in index), default=1) - 1

    # Only texts with a rare word go on, and of those only what stands around such words.
    likely = texts.where(F.arrays_overlap("words", F.array(*map(F.lit, rare))))
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
    around = F.transform("places", lambda i: F.struct(
        i.alias("at"), F.least(i, F.lit(reach)).alias("before"),
        F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, F.least(i, F.lit(reach)) + reach + 1).alias("near"),
    ))
    met = likely.withColumn("places", places).select("doc_id", F.inline(around))
    met = met.withColumn("word", F.element_at("near", F.col("before") + 1)).join(F.broadcast(table), "word")
    first = F.greatest(F.col("before") - F.col("width") + 1, F.lit(0))
    own = F.slice("near", first + 1, F.col("before") - first + F.col("width"))
    met = met.withColumn("near", own).where(F.size(F.array_intersect("near", "notice")) >= F.col("need"))
    met = met.where(F.size(F.array_intersect(_pairs(F.col("near")), "pairs")) >= F.col("need_pairs"))

    def shared(start: Column) -> Column:
        """The notice's words in the passage that begins at ``start``; null if it doesn't match."""
        passage = F.slice("near", start, F.col("width"))
        ordered = F.size(F.array_intersect(_pairs(passage), "pairs")) >= F.col("need_pairs")
        named = F.contains(F.concat(F.lit(" "), F.array_join(passage, " "), F.lit(" ")), F.concat(F.lit(" "), "name", F.lit(" ")))
        return F.when(ordered & (named | (F.col("name") == "")), F.size(F.array_intersect(passage, "notice")))

    starts = F.sequence(F.lit(1), F.greatest(F.size("near") - F.col("width") + 1, F.lit(1)))
    return met.withColumn("shared", F.array_max(F.transform(starts, shared))).where("shared >= need").select(
        "doc_id", "at", "label", (F.col("shared") / F.col("kinds")).alias("containment")
    )


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, share: float = 0.9,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Licence labels of every document.

    Returns ``doc_id, n_words, n_base`` (places of ``phrases``), ``first_word, last_word`` (where
    the first and last of them start; null without any), ``base_labels, labels`` (from phrases;
    from phrases and notices) and ``score`` (1 for a phrase, else the best containment, else 0).
    One row per input row; null and empty texts have no words. Rows that share an id get the labels
    of all their texts.
    """
    spaced = _spaced(F.col(text))
    places = F.concat(*(_places_of(phrase, label, F.col("spaced")) for phrase, label in phrases.items()))
    based = docs.select(F.col(doc_id).alias("doc_id"), spaced.alias("spaced")).select(
        "doc_id", (F.length("spaced") - F.length(F.replace("spaced", F.lit(" "), F.lit(""))) - 1).cast("long").alias("n_words"),
        places.alias("places"),
    )
    similar = similar_passages(docs, notices, share, doc_id, text).groupBy(F.col("doc_id").alias("found_id")).agg(
        F.collect_set("label").alias("more"), F.max("containment").alias("best")
    )  # a set of at most as many labels as there are notices
    own = F.array_distinct(F.col("places.label"))
    return based.join(similar, F.col("doc_id") == F.col("found_id"), "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places.at").alias("first_word"),
        F.array_max("places.at").alias("last_word"), F.array_join(F.array_sort(own), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(own, F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
