"""License scans: exact set-similarity join of text blocks with license statements.

A block (one line of a text, or neighbouring lines that a statement may be
wrapped over) matches a template if it holds at least a given share of the
template's distinct words. The words of the templates are ordered
by how many texts of the whole corpus hold them, rarest first. A block can only
match if it has one of a template's few rarest words (prefix filter), enough
template words at all (length filter), and enough of them left behind the first
common one (positional filter); what passes is compared in full. The filters
lose no match. Fixed phrases that name a license are found beside that.

Templates are a short list, so their words and counts go to every task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import ship_package
from eventide.sources.tables import read_table

CONTAINMENT = 0.85
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Public license statements and notices, with the label that each one gives.
TEMPLATES = {
    "Released under the MIT License.": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
    " General Public License": "gpl",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-4.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
}

# Lower-cases A-Z and blanks every other ASCII character but digits and line ends.
_PLAIN = bytes(i + 32 if 65 <= i < 91 else i if i == 10 or 48 <= i < 58 or 97 <= i < 123 or i >= 128 else 32 for i in range(256))


def _plain(text: bytes | None) -> bytes:
    return (text or b"").translate(_PLAIN)


def places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Every start of ``phrase`` in ``words``."""
    found, at = [], -1
    while True:
        try:
            at = words.index(phrase[0], at + 1)
        except ValueError:
            return found
        if words[at:at + len(phrase)] == phrase:
            found.append(at)


class TemplateIndex:
    """Templates as word sets, filed under their rarest words."""

    def __init__(self, templates: dict[str, str], counts: dict[bytes, int], containment: float):
        vocabulary = {w for t in templates for w in _plain(t.encode()).split()}
        ordered = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
        self.place = {w: i for i, w in enumerate(ordered)}
        self.filed: dict[int, list[tuple[str, list[int], int, int]]] = defaultdict(list)
        for text, label in templates.items():
            words = sorted({self.place[w] for w in _plain(text.encode()).split()})
            needed = math.ceil(containment * len(words) - 1e-9)
            for at, word in enumerate(words[:len(words) - needed + 1]):
                self.filed[word].append((label, words, needed, at))
        self.prefixes = {ordered[i] for i in self.filed}
        self.longest = max((len(_plain(t.encode()).split()) for t in templates), default=0)

    def match(self, block: list[bytes]) -> list[tuple[str, float]]:
        """Label and containment of every template that the block matches."""
        own = sorted({self.place[w] for w in block if w in self.place})
        held, seen, found = set(own), set(), []
        for j, word in enumerate(own):
            for label, words, needed, at in self.filed.get(word, ()):
                # the first common word: nothing before it is shared, so all must come from here on
                if id(words) in seen or len(own) < needed or min(len(words) - at, len(own) - j) < needed:
                    continue
                seen.add(id(words))
                common = sum(w in held for w in words)
                if common >= needed:
                    found.append((label, common / len(words)))
        return found


def joined_lines(lines: list[list[bytes]], longest: int) -> Iterator[tuple[int, list[bytes]]]:
    """For each line end inside the text, the line's number and the words around the end.

    There are up to ``longest`` - 1 words on either side, from as many lines as that
    takes, so any statement of at most ``longest`` words that is wrapped lies in one block.
    """
    words, ends = [], []
    for number, line in enumerate(lines):
        if line:
            words += line
            ends.append((number, len(words)))
    for number, end in ends[:-1]:
        yield number, words[max(0, end - longest + 1):end + longest - 1]


def word_counts(docs: DataFrame, text: str, templates: dict[str, str]) -> dict[bytes, int]:
    """How many texts of ``docs`` hold each template word; at most one number per template word."""
    vocabulary = {w for t in templates for w in _plain(t.encode()).split()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = dict.fromkeys(vocabulary, 0)
        for batch in batches:
            for value in batch[0].cast(pa.binary()).to_pylist():
                for word in vocabulary.intersection(_plain(value).split()):
                    held[word] += 1
        yield pa.record_batch({"word": pa.array(held.keys(), pa.binary()), "n": pa.array(held.values(), pa.int64())})

    rows = docs.select(text).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in rows.collect()}


FOUND = ("struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:array<string>,"
         "blocks:array<struct<line:bigint,label:string,containment:double>>>")


def licenses(text: Column, index: TemplateIndex, phrases: dict[str, str] | None = None) -> Column:
    """Words, phrase places and matching blocks of each text; a null text is empty."""
    named = [(p.encode().split(), label) for p, label in (phrases or PHRASES).items()]

    def scan(value: bytes | None) -> dict:
        plain = _plain(value)
        words = plain.split()
        held = set(words)
        hits = [(at, label) for p, label in named if held.issuperset(p) for at in places(words, p)]
        blocks = []
        if not index.prefixes.isdisjoint(held):
            lines = [line.split() for line in plain.split(b"\n")]
            found = [(number, *m) for number, line in enumerate(lines) for m in index.match(line)]
            known = {label for _, label, _ in found}
            # a wrapped statement is named once, and only where no single line already gives its label
            wrapped: dict[str, tuple[int, str, float]] = {}
            for number, block in joined_lines(lines, index.longest):
                for label, share in index.match(block):
                    if label not in known and (label not in wrapped or share > wrapped[label][2]):
                        wrapped[label] = (number, label, share)
            blocks = [{"line": n, "label": label, "containment": share} for n, label, share in sorted([*found, *wrapped.values()])]
        return {"n_words": len(words), "n_base": len(hits), "first_word": min(hits)[0] if hits else None,
                "last_word": max(hits)[0] if hits else None, "base_labels": sorted({label for _, label in hits}), "blocks": blocks}

    kind = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                      ("base_labels", pa.list_(pa.string())), ("blocks", pa.list_(pa.struct(
                          [("line", pa.int64()), ("label", pa.string()), ("containment", pa.float64())])))])

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([scan(t) for t in texts.cast(pa.binary()).to_pylist()], kind)
    return find(text)


def scan_licenses(docs: DataFrame, text: str = "text", templates: dict[str, str] | None = None,
                  containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` with a ``licenses`` column: phrase places, every line that matches a template, and labels of wrapped statements."""
    ship_package(docs.sparkSession)
    templates = templates or TEMPLATES
    index = TemplateIndex(templates, word_counts(docs, text, templates), containment)
    return docs.withColumn("licenses", licenses(F.col(text), index))


def license_labels(spark: SparkSession, base: str) -> DataFrame:
    """Every document's license labels, from named licenses and from license statements on one line or several."""
    found = scan_licenses(read_table(spark, base, "documents").select("doc_id", "text"))
    at = found.select("doc_id", "licenses.*")
    labels = F.array_sort(F.array_distinct(F.concat("base_labels", "blocks.label")))
    score = F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0)))
    return at.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                     F.array_join("base_labels", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
                     score.alias("score"))
