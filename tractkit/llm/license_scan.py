"""Finds licence notices in texts by an exact set-similarity join with templates.

A text block matches a template if it holds a given share of the template's words. The words of all templates are put in
one order, rarest in the corpus first. A block that reaches the share must hold one of the first few words of a template
in that order, so only blocks around such rare words are compared at all. Blocks with too few words are left out, and
a comparison ends as soon as the words left on either side cannot reach the share.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.sources.tables import read_table

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


class Notice(NamedTuple):
    """A licence and the text that grants it; ``telling`` words tell it from similar notices and must not be missing."""

    label: str
    text: str
    telling: tuple[str, ...] = ()


#: Phrases that name a licence where their words stand one after another.
PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)

#: Opening sentences of common public licences and of the notices that refer to them.
NOTICES = (
    Notice("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.", ("apache", "2")),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ("redistribution",)),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", ("creative", "commons", "attribution")),
    Notice("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", ("creative", "commons", "noncommercial")),
    Notice("gpl-2", "This work is licensed under the GNU General Public License, version 2", ("gnu", "2")),
    Notice("gpl-3", "This work is licensed under the GNU General Public License, version 3", ("gnu", "3")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ("fee",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction", ("charge", "restriction")),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla", "2")),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ("unencumbered",)),
)
#: Share of a notice's distinct words that a block must hold.
CONTAINMENT = 0.8


def words_of(text: str | None) -> list[str]:
    """Runs of digits, letters a-z and letters beyond ASCII, with A-Z in lower case."""
    return WORD.findall((text or "").encode().lower().decode())


def word_counts(documents: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """Occurrences of each word of ``vocabulary`` in all texts. The driver gets at most one number for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(filter(vocabulary.__contains__, words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    found = documents.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row["word"]: row["n"] for row in found.collect()}


class Template(NamedTuple):
    """A notice prepared for the join: block step, ranks of its distinct words in order, least overlap, telling ranks."""

    label: str
    step: int
    ranks: list[int]
    least: int
    telling: set[int]


def shared_words(template: list[int], block: list[int], least: int) -> int:
    """Size of the intersection of two ascending lists, or 0 as soon as it cannot reach ``least`` any more."""
    i = j = common = 0
    while i < len(template) and j < len(block):
        if common + min(len(template) - i, len(block) - j) < least:
            return 0
        if template[i] == block[j]:
            common, i, j = common + 1, i + 1, j + 1
        elif template[i] < block[j]:
            i += 1
        else:
            j += 1
    return common if common >= least else 0


class NoticeIndex:
    """Phrases and templates by their rarest words.

    Blocks of a notice of n words have 2n words and start at every n-th word, so that each stretch of n words lies in
    one of them whole.
    """

    def __init__(self, phrases: Sequence[Notice], notices: Sequence[Notice], counts: dict[str, int], containment: float):
        vocabulary = {w for notice in (*phrases, *notices) for w in words_of(notice.text)}
        self.rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
        self.phrases: dict[str, list[tuple[str, list[str], int]]] = {}
        for phrase in phrases:
            words = words_of(phrase.text)
            rarest = min(words, key=self.rank.__getitem__)
            self.phrases.setdefault(rarest, []).append((phrase.label, words, words.index(rarest)))
        self.templates: dict[str, list[Template]] = {}
        for notice in notices:
            words = words_of(notice.text)
            ordered = sorted(set(words), key=self.rank.__getitem__)
            least = math.ceil(containment * len(ordered) - 1e-9)
            telling = {self.rank[w] for w in notice.telling}
            template = Template(notice.label, len(words), [self.rank[w] for w in ordered], least, telling)
            for word in ordered[: len(ordered) - least + 1]:
                self.templates.setdefault(word, []).append(template)
        self.rare = self.phrases.keys() | self.templates.keys()

    def find(self, words: list[str]) -> list[tuple[str, int, int, float, bool]]:
        """``(label, start, end, containment, is_phrase)`` of all places, in words from 0, end exclusive."""
        if self.rare.isdisjoint(words):
            return []
        found = set()
        compared = set()
        for place, word in enumerate(words):
            if word not in self.rare:
                continue
            for label, phrase, offset in self.phrases.get(word, ()):
                start = place - offset
                if start >= 0 and words[start : start + len(phrase)] == phrase:
                    found.add((label, start, start + len(phrase), 1.0, True))
            for template in self.templates.get(word, ()):
                for start in {max(place // template.step - 1, 0) * template.step, place // template.step * template.step}:
                    if (id(template), start) in compared:
                        continue
                    compared.add((id(template), start))
                    block = words[start : start + 2 * template.step]
                    if len(block) < template.least:
                        continue
                    ranks = sorted({self.rank[w] for w in block if w in self.rank})
                    common = shared_words(template.ranks, ranks, template.least)
                    if common and template.telling.issubset(ranks):
                        found.add((template.label, start, start + len(block), common / len(template.ranks), False))
        return sorted(found, key=lambda f: (f[1], f[0], f[2]))


def find_licenses(
    documents: DataFrame, phrases: Sequence[Notice] = PHRASES, notices: Sequence[Notice] = NOTICES, containment: float = CONTAINMENT
) -> DataFrame:
    """``(doc_id, n_words, places)`` of every document ``(doc_id, text)``.

    ``places`` is an array of ``(label, start, end, containment, is_phrase)``: every place of a phrase and every block of
    words that holds the share ``containment`` of a notice. The order of words comes from their counts in all texts.
    Null and empty texts have no words. Repeated rows and rows without an id are searched each; other columns are
    ignored. Every task holds the index of the notices, which are arguments and do not grow with the documents.
    """
    vocabulary = {w for notice in (*phrases, *notices) for w in words_of(notice.text)}
    index = NoticeIndex(phrases, notices, word_counts(documents, vocabulary), containment)
    place = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("containment", pa.float64()), ("is_phrase", pa.bool_())])
    names = [field.name for field in place]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, places = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                n_words.append(len(words))
                places.append([dict(zip(names, found)) for found in index.find(words)])
            columns = [batch.column(0), pa.array(n_words, pa.int64()), pa.array(places, pa.list_(place))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "places"])

    schema = "doc_id long, n_words long, places array<struct<label: string, start: long, end: long, containment: double, is_phrase: boolean>>"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of all documents of a data folder: places of the phrases, all labels and the best containment."""
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    named = F.filter("places", lambda p: p["is_phrase"])
    starts = F.transform(named, lambda p: p["start"])
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["containment"])), F.lit(0.0)).alias("score"),
    )
