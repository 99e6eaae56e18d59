"""Licence notices in documents, found by an exact set-similarity join of lines and word windows with notice templates.

A line about as long as a template matches it if it holds at least ``threshold``
of the template's distinct words. So does a window of that many words, which
runs across line breaks and within long lines; windows are compared only in
texts that hold enough of the template's words at all. For lines, words are
ordered by how many documents of the corpus hold them, rarest first. Three filters then spare most comparisons and lose no match:

* prefix: a match shares a word with the template's first ``size - needed + 1``;
* length: a match has at least ``needed`` template words;
* position: from the first shared prefix word on, both sides have enough words left.

Everything is column expressions over one scan. Only templates, whose number is
fixed, travel with the plan, so no document is shuffled and no key can be hot.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
THRESHOLD = 0.9

# Phrases whose words must stand side by side, and the label each one gives.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notice texts and the label each one gives.
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "This library is free software; licensed under the GNU Lesser General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
)


def _words(text: Column) -> Column:
    """Lower-case words of a text; a separator at either end leaves an empty word there."""
    return F.split(F.lower(text), SEPARATORS)


def _literal(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def _template_words(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, list[str]]]:
    return [(label, sorted(set(filter(None, re.split(SEPARATORS, notice.lower()))))) for label, notice in templates]


def order_by_frequency(docs: DataFrame, vocabulary: list[str], text_col: str = "text") -> list[str]:
    """The vocabulary, sorted by the number of documents that hold each word, rarest first."""
    held = docs.select(F.explode(F.array_intersect(_literal(vocabulary), _words(docs[text_col]))).alias("word"))
    counts = {row.word: row["count"] for row in held.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _phrase_starts(words: Column, phrase: str) -> Column:
    """Indexes in ``words`` at which the phrase's words stand one after another."""
    parts = phrase.split(" ")

    def begins(_: Column, at: Column) -> Column:
        found = F.get(words, at) == parts[0]
        for step, part in enumerate(parts[1:], start=1):
            found = found & F.coalesce(F.get(words, at + step) == part, F.lit(False))
        return found

    places = F.transform(words, lambda word, at: F.when(begins(word, at), at))
    return F.array_compact(places)


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Licence phrases and notices of every row's whole text.

    Returns per input row ``id_col``; ``n_words``; ``n_base``, the places where
    a phrase stands; ``first_word`` and ``last_word``, the smallest and largest
    of these (null if none); ``base_labels`` from phrases; ``labels`` from
    phrases and templates; and ``score``, the largest share of a matched
    template's words found in one line or window, 0 without a match. A null or empty text
    has no words and no labels. Repeated rows stay repeated, null ids are kept,
    other columns are ignored.
    """
    by_label = _template_words(templates)
    gates = {phrase.split(" ")[-1] for phrase in phrases}
    vocabulary = sorted({word for _, words in by_label for word in words} | gates)
    ordered = order_by_frequency(docs, vocabulary, text_col)
    rank = {word: place for place, word in enumerate(ordered)}
    entries, prefix_words = [], set()
    for (label, words), (_, notice) in zip(by_label, templates, strict=True):
        # A window has room for as many foreign words as the template may lack.
        width = math.ceil(len(list(filter(None, re.split(SEPARATORS, notice)))) / threshold)
        words = sorted(words, key=rank.__getitem__)
        needed = math.ceil(threshold * len(words) - 1e-9)
        prefix = words[: len(words) - needed + 1]
        prefix_words.update(prefix)
        entries.append(F.struct(F.lit(label).alias("label"), _literal(words).alias("words"), _literal(prefix).alias("prefix"), F.lit(needed).alias("needed"), F.lit(width).alias("width")))

    def matches(read: Column) -> Column:
        """(label, score) of each template that a line's template words, rarest first, match."""
        line = read["held"]

        def compare(template: Column) -> Column:
            first = F.get(F.array_intersect(line, template["prefix"]), F.lit(0))
            left = F.least(F.size(template["words"]) - F.array_position(template["words"], first), F.size(line) - F.array_position(line, first))
            shared = F.size(F.array_intersect(line, template["words"]))
            possible = (F.size(line) >= template["needed"]) & (read["length"] <= template["width"]) & first.isNotNull() & (left + 1 >= template["needed"])
            return F.when(
                possible,
                F.when(shared >= template["needed"], F.struct(template["label"].alias("label"), (shared / F.size(template["words"])).alias("score"))),
            )

        return F.array_compact(F.transform(F.array(*entries), compare))

    text = F.coalesce(docs[text_col], F.lit(""))
    read = docs.select(docs[id_col].alias("id"), text.alias("text"), _words(text).alias("words"))
    held = read.withColumn("held", F.array_intersect(_literal(ordered), F.col("words")))
    words = F.col("words")
    lead = (F.get(words, F.lit(0)) == "").cast("int")
    trail = ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")

    def spread(template: Column) -> Column:
        """(label, score) of the template if a window of the text matches it; the best window begins with one of its words."""

        def shared(word: Column, at: Column) -> Column:
            window = F.slice(words, at + 1, template["width"])
            return F.when(F.array_contains(template["words"], word), F.size(F.array_intersect(window, template["words"])))

        most = F.array_max(F.transform(words, shared))
        match = F.when(most >= template["needed"], F.struct(template["label"].alias("label"), (most / F.size(template["words"])).alias("score")))
        return F.when(F.size(F.array_intersect(F.col("held"), template["words"])) >= template["needed"], match)

    def places(phrase: str, label: str) -> Column:
        return F.transform(_phrase_starts(words, phrase), lambda at: F.struct((at - lead).alias("at"), F.lit(label).alias("label")))

    starts = F.flatten(F.array(*(places(phrase, label) for phrase, label in phrases.items())))
    line_words = F.transform(F.split("text", "\n"), lambda line: F.array_remove(_words(line), ""))
    lines = F.transform(line_words, lambda line: F.struct(F.size(line).alias("length"), F.array_intersect(_literal(ordered), line).alias("held")))
    near = F.concat(F.flatten(F.transform(lines, matches)), F.array_compact(F.transform(F.array(*entries), spread)))
    kind = "array<struct<at:int,label:string>>"
    found = held.select(
        "id",
        (F.size(words) - lead - trail).cast("long").alias("n_words"),
        F.when(F.arrays_overlap("held", _literal(sorted(gates))), starts).otherwise(F.array().cast(kind)).alias("base"),
        F.when(F.arrays_overlap("held", _literal(sorted(prefix_words))), near).otherwise(F.array().cast("array<struct<label:string,score:double>>")).alias("near"),
    )

    def joined(*labels: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")

    return found.select(
        F.col("id").alias(id_col),
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.at").cast("long").alias("first_word"),
        F.array_max("base.at").cast("long").alias("last_word"),
        joined("base.label").alias("base_labels"),
        joined("base.label", "near.label").alias("labels"),
        F.coalesce(F.array_max("near.score"), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of the documents table."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
