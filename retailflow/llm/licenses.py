"""Find the licence of each file in a tree of repositories.

Sentences are compared with licence notices by the cosine of their TF-IDF
vectors. Word weights come from how many files hold each word of the notices.
Only files that can match are taken apart: to reach the threshold a sentence must
hold one of a notice's weighty words, since its other words together stay below
it. A file without a notice of its own takes the licence of the nearest licence
file in its directory or one above, found by joining directory paths.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.session import checkpoint_dir

#: Notices by the identifier of their licence; one licence may have several.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
MIN_COSINE = 0.75
LICENSE_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"
SENTENCE_END = r"\n|(?<=[.;:]) "
# A dot belongs to a word only before a digit, as in 2.0; letters with accents belong to words.
BETWEEN_WORDS = r"[^a-z0-9.\u0080-\uffff]+|\.(?![0-9])"


def _words(text: str) -> list[str]:
    return [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]


def _tokens(text: str) -> Column:
    return F.split(F.lower(text), BETWEEN_WORDS)


def _literals(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def word_weights(files: DataFrame, notices: list[tuple[str, str]]) -> dict[str, float]:
    """The inverse document frequency of each word of the notices over all files.

    Whole texts are split at spaces and line breaks only, which is many times
    faster than a pattern; a word may have a stop or a comma after it.
    """
    words = sorted({w for _, notice in notices for w in _words(notice)})
    spaced = F.split(F.replace(F.lower("text"), F.lit("\n"), F.lit(" ")), " ")
    held = F.array_intersect(spaced, _literals([w + sign for w in words for sign in ("", ".", ",")]))
    held = F.explode(F.array_distinct(F.transform(held, lambda w: F.rtrim(w, F.lit(".,"))))).alias("word")
    counts = {r[0]: r[1] for r in files.select(held).groupBy("word").count().collect()}
    n = files.count()
    return {w: math.log((1 + n) / (1 + counts.get(w, 0))) + 1 for w in words}


def needed_words(notices: list[tuple[str, str]], weights: dict[str, float], min_cosine: float) -> list[str]:
    """Words of which a sentence must hold one to reach the threshold with any notice."""
    needed = set()
    for _, notice in notices:
        own = {w: _words(notice).count(w) * weights[w] for w in _words(notice)}
        length = math.sqrt(sum(v * v for v in own.values()))
        rest = 0.0
        for word in sorted(own, key=lambda w: (own[w], w)):
            rest += own[word] ** 2
            if math.sqrt(rest) / length >= min_cosine - 1e-9:
                needed.add(word)
    return sorted(needed)


def notices_in(files: DataFrame, notices: list[tuple[str, str]] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(file_id, license, score)`` of the files that hold a notice, the best one each.

    Every sentence of a text is compared. Words outside the notices weigh as much
    as the heaviest one within, so a notice must stand nearly alone in its sentence.
    """
    notices = NOTICES if notices is None else notices
    weights = word_weights(files, notices)
    needed = needed_words(notices, weights, min_cosine)

    def holds_one(text: Column) -> Column:
        return reduce(lambda a, b: a | b, [F.contains(text, F.lit(w)) for w in needed])

    # The array makes Spark lower a text once, not once for each word.
    sentences = files.where(F.exists(F.array(F.lower("text")), holds_one)).select(
        "file_id", F.posexplode(F.split("text", SENTENCE_END)).alias("place", "sentence"))
    words = sentences.select("file_id", "place", F.xxhash64("sentence").alias("sentence"), _tokens("sentence").alias("words")).where(
        F.arrays_overlap("words", _literals(needed))).select("file_id", "place", "sentence", F.explode("words").alias("word"))
    counts = words.where("word != ''").groupBy("file_id", "place", "sentence", "word").agg(F.count(F.lit(1)).alias("n"))

    def of_word(table: dict[str, float], otherwise: float) -> Column:
        return F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in table.items() for x in pair]), F.col("word")),
                          F.lit(otherwise))

    length = F.sqrt(F.sum(F.pow(F.col("n") * of_word(weights, max(weights.values())), 2)))
    scores = []
    for name, notice in notices:
        own = {w: _words(notice).count(w) * weights[w] for w in _words(notice)}
        size = math.sqrt(sum(v * v for v in own.values()))
        dot = F.sum(F.col("n") * of_word({w: v * weights[w] / size for w, v in own.items()}, 0.0))
        scores.append(F.struct((dot / length).alias("score"), F.lit(name).alias("license")))
    best = counts.groupBy("file_id", "place", "sentence").agg(F.array_max(F.array(*scores)).alias("best"))
    return best.where(F.col("best.score") >= min_cosine - 1e-9).groupBy("file_id").agg(F.max("best").alias("best")).select(
        "file_id", "best.license", F.round("best.score", 6).alias("score"))


def file_licenses(files: DataFrame, notices: list[tuple[str, str]] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(file_id, path, license, score, inherited_from)`` of every file.

    ``files`` has ``(file_id, path, text)``. ``inherited_from`` is the directory
    whose licence file decides; it is null for a file with a notice of its own.
    Of several licence files in one directory the best match decides, then the
    first licence by name. A null path is a file without directories, a null text
    is empty, and rows that repeat an id each get their row.
    """
    checkpoint_dir(files.sparkSession)
    found = notices_in(files, notices, min_cosine).checkpoint()
    directory = F.regexp_extract(F.coalesce("path", F.lit("")), "^(.*)/[^/]*$", 1)
    placed = files.select("file_id", "path", directory.alias("directory"))
    name = F.substring_index("path", "/", -1)
    owners = (placed.where(F.rlike(name, F.lit(LICENSE_FILE))).join(found, "file_id").groupBy("directory").agg(
        F.min(F.struct(-F.col("score"), "license")).alias("own")).select(F.col("directory").alias("above"), "own.license"))
    # Directories are few beside files: paths are joined once for each directory.
    steps = F.split("directory", "/")
    # Depth 0 is the top directory, whose name is empty.
    above = placed.select("directory").distinct().select("directory", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"))
    above = above.withColumn("above", F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/"))
    nearest = above.join(owners, "above").groupBy("directory").agg(
        F.max(F.struct("depth", "above", "license")).alias("from")).select(
        "directory", F.col("from.above").alias("inherited_from"), F.col("from.license").alias("inherited")).checkpoint()
    return (placed.join(found, "file_id", "left").join(nearest, "directory", "left")
            .select("file_id", "path", F.coalesce("license", "inherited").alias("license"), "score",
                    F.when(F.col("license").isNull(), F.col("inherited_from")).alias("inherited_from")))
