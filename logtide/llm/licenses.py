"""Finding the licence of each file in a source tree.

Known notices and whole licence texts slide over the words of each file, across line breaks, and are
compared with every stretch of their own length by the cosine of the TF-IDF vectors.  So they are found
in headers, in licence files and inside long paragraphs alike.  A file without a notice of its own takes
the licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from importlib.resources import files as package_files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices as licences ask for them, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version"],
    "LGPL-2.1": ["This library is licensed under the GNU Lesser General Public License, version 2.1",
                 "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                 "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3",
                 "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                 "License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "ISC": ["Released under the ISC License"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License",
                  "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
}
#: Whole licence texts by SPDX identifier.
TEXTS = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8")
         for f in package_files("logtide.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")}
#: A file without any of these holds no notice; each notice and text above has one.
CUES = r"(?i)licen[cs]e|permission|redistribut|public\W+domain"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"
THRESHOLD = 0.6
#: Whole texts share their common words with any long English text, so they have to agree more closely.
WHOLE_THRESHOLD = 0.9


def _terms(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _window_sums(values: np.ndarray, size: int) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[size:] - total[:-size]


class Matcher:
    """Finds the known licence that a text agrees with best, given how common words are among notices."""

    def __init__(self, common: dict[str, int], notices: int, threshold: float):
        known = [(licence, False, _terms(t)) for licence, forms in NOTICES.items() for t in forms]
        known += [(licence, True, _terms(t)) for licence, t in TEXTS.items()]
        self.licences, self.whole, terms = zip(*known)
        self.sizes = [len(t) for t in terms]
        self.bars = np.where(self.whole, max(threshold, WHOLE_THRESHOLD), threshold)
        self.column = {t: i for i, t in enumerate(sorted(set().union(*terms)))}
        # A word found in no notice is the rarest; the last column stands for all words that no licence has.
        self.weights = np.array([np.log((notices + 1) / (common.get(t, 0) + 1)) + 1 for t in self.column] + [np.log(notices + 1) + 1])
        self.table = np.zeros((len(known), len(self.weights)))
        for row, words in zip(self.table, terms):
            for term, times in Counter(words).items():
                row[self.column[term]] = times
        self.table *= self.weights
        self.table /= np.linalg.norm(self.table, axis=1, keepdims=True)

    def _scores(self, words: list[str]) -> np.ndarray:
        """For each known text, the best cosine with a stretch of its length; 0 where that cannot reach its threshold."""
        scores, length = np.zeros(len(self.sizes)), len(words)
        if not words:
            return scores
        codes, distinct = pd.factorize(np.array(words, object))
        columns = np.array([self.column.get(t, -1) for t in distinct])
        weights = self.weights[columns]
        shared = self.table[:, np.unique(columns)]
        # No stretch can agree better than the words that the file shares with the known text allow.
        possible = np.sqrt((shared**2).sum(axis=1)) >= self.bars - 1e-9
        order = np.argsort(codes, kind="stable")
        places = codes[order] * length + order

        def count(code, start, end):
            return np.searchsorted(places, code * length + end) - np.searchsorted(places, code * length + start)

        for k in np.flatnonzero(possible):
            size = min(self.sizes[k], length)
            products = _window_sums((self.table[k, columns] * weights)[codes], size)
            # Repeated words only make a stretch longer than this.
            if (products < (self.bars[k] - 1e-9) * np.sqrt(_window_sums(weights[codes]**2, size))).all():
                continue
            # Squared lengths of all stretches: each differs from the one before by a word gone and a word come.
            squares = np.full(length - size + 1, ((np.bincount(codes[:size], minlength=len(distinct)) * weights)**2).sum())
            start, gone, come = np.arange(length - size), codes[:length - size], codes[size:]
            squares[1:] += np.cumsum(weights[come]**2 * (2 * count(come, start + 1, start + size) + 1)
                                     - weights[gone]**2 * (2 * count(gone, start, start + size) - 1))
            scores[k] = (products / np.sqrt(squares)).max()
        return scores

    def best(self, text: str) -> tuple[float, str] | None:
        """Score and licence.  A whole licence text counts before the notices quoted in it."""
        scores = self._scores(_terms(text))
        # A line can be shorter than the notice it stands for; its neighbours must not count then.
        for line in {x for x in text.splitlines() if re.search(CUES, x)}:
            scores = np.maximum(scores, self._scores(_terms(line)))
        found = [(not self.whole[k], -round(scores[k], 9), self.licences[k]) for k in np.flatnonzero(scores >= self.bars - 1e-9)]
        return (-min(found)[1], min(found)[2]) if found else None


def _matcher(texts: DataFrame, threshold: float) -> Matcher:
    """Counts how many lines with a notice have each word of the known texts."""
    lines = texts.select(F.explode(F.array_distinct(F.filter(F.split("text", r"\r?\n"), lambda x: x.rlike(CUES)))).alias("line"))
    terms = F.array_distinct(F.regexp_extract_all(F.lower("line"), F.lit(r"[\p{L}\p{N}]+"), 0))
    known = [(t,) for t in [*Matcher({}, 0, threshold).column, ""]]
    # The empty word stands for the line itself.  One row per word of the known texts reaches the driver.
    counts = (lines.select(F.explode(F.array_append(terms, F.lit(""))).alias("term"))
              .join(F.broadcast(texts.sparkSession.createDataFrame(known, "term string")), "term").groupBy("term").count())
    common = {r["term"]: r["count"] for r in counts.collect()}
    return Matcher(common, common.pop("", 0), threshold)


def scan_licences(files: DataFrame, path: str = "path", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Adds licence, score and source ('own', the directory it comes from, or null where none is known).

    `files` has one row per path; its other columns are kept, except ones named like the three added.  Of equal
    scores the first identifier counts.  Null or empty texts hold no notice.  A null path inherits nothing.
    """
    files = files.drop("licence", "score", "source")
    texts = files.select(F.col(path).alias("path"), F.col(text).alias("text")).where(F.col("text").rlike(CUES))
    shared = files.sparkSession.sparkContext.broadcast(_matcher(texts, threshold))

    def match(batches):
        for batch in batches:
            found = [(p, *best) for p, t in zip(batch["path"], batch["text"]) if (best := shared.value.best(t))]
            yield pd.DataFrame(found, columns=["path", "score", "licence"])

    own = (texts.mapInPandas(match, "path string, score double, licence string").groupBy("path")
           .agg(F.min(F.struct((-F.col("score")).alias("score"), "licence")).alias("best"))
           .withColumn("is_file", F.col("path").rlike(LICENCE_FILE)).checkpoint())
    # Every directory above a file, deepest first, against the directories that hold a licence file.
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    covered = own.where("is_file").withColumn("folder", folder).groupBy("folder").agg(F.min("best").alias("folder_best"))
    steps = F.split(folder, "/")
    above = (files.select(F.col(path).alias("path")).where("path IS NOT NULL").distinct()
             .withColumn("steps", steps).withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("steps"))))
             .withColumn("folder", F.array_join(F.slice("steps", 1, F.col("depth")), "/")))
    inherited = above.join(covered, "folder").groupBy("path").agg(F.max_by(F.struct("folder", "folder_best"), "depth").alias("above"))
    best = F.coalesce("best", "above.folder_best")
    return (files.withColumnRenamed(path, "path").join(own.drop("is_file"), "path", "left").join(inherited, "path", "left")
            .withColumn("licence", best["licence"]).withColumn("score", -best["score"])
            .withColumn("source", F.when(F.col("best").isNotNull(), "own").otherwise(F.col("above.folder")))
            .drop("best", "above").withColumnRenamed("path", path))
