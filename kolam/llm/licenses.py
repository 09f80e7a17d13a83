"""Licence notices in texts, found by their rarest words.

Each notice keeps the positions of its words.  How rare a word is comes from the
texts themselves.  A text is searched only where it has the two rarest words of
a notice at the right distance from each other; there the notice's key phrase
must stand word for word, and the rest of the notice adds to the score.  All of
it is built-in column functions over each row, so nothing is shuffled but the
word counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kolam.llm.frames import column, spare_names, without

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence notice in lower-case words; ``key`` must stand in a text, ``rest`` may follow it."""

    label: str
    key: str
    rest: str = ""

    @property
    def words(self) -> list[str]:
        return f"{self.key} {self.rest}".split()


BASE_NOTICES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)
MORE_NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "of this software and associated documentation files"),
    Notice("apache-2", "licensed under the apache license version 2", "0 the license you may not use this file except in compliance with the license"),
    Notice("bsd", "redistribution and use in source and binary forms", "with or without modification are permitted provided that the following conditions are met"),
    Notice("gpl-2", "gnu general public license version 2"),
    Notice("gpl-2", "gnu general public license as published by the free software foundation either version 2", "of the license or at your option any later version"),
    Notice("gpl-3", "gnu general public license version 3"),
    Notice("gpl-3", "gnu general public license as published by the free software foundation either version 3", "of the license or at your option any later version"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl-3", "gnu affero general public license"),
    Notice("mpl-2", "mozilla public license version 2"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc0", "cc0 1 0 universal"),
)


def words_of(text: Column) -> Column:
    """Words of a text, A-Z in lower case; positions count from 0."""
    # The Kelvin sign is the one other character whose lower case is an ASCII letter.
    return F.regexp_extract_all(F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ"))), F.lit(WORD), F.lit(0))


def word_rarity(docs: DataFrame, text: str, words: list[str]) -> dict[str, float]:
    """Inverse document frequency of each of ``words`` over all texts."""
    held = F.array_intersect(words_of(column(text)), F.array(*map(F.lit, words)))
    counts = {r.word: r["count"] for r in docs.select(F.explode(F.array_append(held, "")).alias("word")).groupBy("word").count().collect()}
    return {w: math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) for w in words}


def scan_licenses(docs: DataFrame, text: str = "text", base: tuple[Notice, ...] = BASE_NOTICES, more: tuple[Notice, ...] = MORE_NOTICES) -> DataFrame:
    """``docs`` with the licence notices that each whole text holds.

    Adds ``n_words``; ``n_base``, ``first_word`` and ``last_word``: places where a
    ``base`` notice's key phrase stands, and the smallest and largest start;
    ``base_labels`` and ``labels``: distinct sorted labels, comma-joined, of the
    base notices and of all; ``score``: of the best notice, the rarity-weighted
    share of its words in place.  A text without notices, empty or null, has
    empty labels, score 0 and null positions.
    """
    docs = without(docs, ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
    notices = (*base, *more)
    rarity = word_rarity(docs, text, sorted({w for n in notices for w in n.words}))
    rarest = [sorted(range(len(n.key.split())), key=lambda i, n=n: -rarity[n.words[i]])[:2] for n in notices]
    anchors = sorted({n.words[at] for n, (at, *_) in zip(notices, rarest, strict=True)})

    words, marks, found = spare_names(docs, "words", "marks", "found")
    with_words = docs.withColumn(words, words_of(column(text)))
    places = F.transform(F.col(words), lambda word, at: F.when(word.isin(anchors), F.struct(word.alias("word"), at.alias("at"))))
    marked = with_words.withColumn(marks, F.filter(places, lambda mark: mark.isNotNull()))

    def starts(notice: Notice, rare: list[int]) -> Column:
        key, first = notice.key.split(), rare[0]
        begin = F.transform(F.filter(F.col(marks), lambda m: m["word"] == key[first]), lambda m: m["at"] - first)
        in_step = lambda at: reduce(lambda a, b: a & b, [F.get(F.col(words), at + i) == key[i] for i in rare[1:]], at >= 0)
        return F.filter(F.filter(begin, in_step), lambda at: F.slice(F.col(words), at + 1, len(key)) == F.array(*map(F.lit, key)))

    def share(notice: Notice, places: Column) -> Column:
        total = sum(rarity[w] for w in notice.words)
        if not notice.rest or total <= 0:
            return F.when(F.size(places) > 0, 1.0).otherwise(0.0)
        in_place = lambda at: sum((F.when(F.get(F.col(words), at + i) == w, rarity[w] / total).otherwise(0.0) for i, w in enumerate(notice.words)), F.lit(0.0))
        return F.least(F.coalesce(F.array_max(F.transform(places, in_place)), F.lit(0.0)), F.lit(1.0))

    each = marked.withColumn(found, F.when(F.size(marks) > 0, F.array(*[starts(n, r) for n, r in zip(notices, rarest, strict=True)])))
    of = [F.coalesce(F.get(F.col(found), F.lit(i)), F.array().cast("array<int>")) for i in range(len(notices))]
    base_places = F.concat(*of[:len(base)])
    labels = lambda some: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(F.size(p) > 0, n.label) for n, p in some])))), ",")
    return each.select(
        *map(column, docs.columns),
        F.size(words).cast("long").alias("n_words"),
        F.size(base_places).cast("long").alias("n_base"),
        F.array_min(base_places).cast("long").alias("first_word"),
        F.array_max(base_places).cast("long").alias("last_word"),
        labels(zip(base, of)).alias("base_labels"),
        labels(zip(notices, of, strict=True)).alias("labels"),
        F.when(F.size(marks) > 0, F.greatest(*[share(n, p) for n, p in zip(notices, of, strict=True)])).otherwise(0.0).alias("score"),
    )
