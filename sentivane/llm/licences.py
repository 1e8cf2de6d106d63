"""Finding licence texts by an exact set-similarity join with templates.

A block of text matches a template if it contains at least a given share of the
template's different words, and among them those that tell the licence from
others. Blocks are the lines, and all stretches of words of about the
template's length wherever they begin, so that wrapped texts are found too. The
join is exact and looks at few pairs: words are put in one global order, rarest in the corpus first. A block
that reaches the threshold must hold one of the first few words of the
template in that order (prefix filter). The places of the first shared word in
both tell how many words can be shared at most, which rules out short blocks
(length filter) and late matches (positional filter). What passes is compared
in full. No stretch has more words than the whole text, so the filters are
applied to that first, and only templates that pass are moved along the text.

Besides, set phrases are looked up wherever their words stand one after the
other.

Defined results for odd input: a null text counts as empty, without words or
labels; repeated rows give equal results; an empty table gives an empty result
(and any order of words serves). Other columns are not read.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of digits, letters a-z and all characters beyond ASCII, in lower-cased text.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

UPPER = {upper: upper + 32 for upper in range(65, 91)}

#: Phrases and their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: Labels and the licence texts and notices that they stand for.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the "
                   "License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                "the License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

#: Words that tell licences apart: a block must contain those that the template has.
TELLING = frozenset(("apache", "attribution", "deal", "general", "gnu", "mit", "mozilla", "nc", "source", "2", "3"))

#: Words that make a notice one of another licence, by label.
FOREIGN = {
    "cc-by": frozenset(("alike", "commercial", "derivatives", "derivs", "noncommercial", "noderivatives", "noderivs",
                        "sharealike")),
    "cc-by-nc": frozenset(("nd", "sa")),
    "gpl-3.0": frozenset(("affero", "lesser", "library")),
}

#: Share of a template's words that a block must contain.
CONTAINMENT = 0.8


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(UPPER))


class Template(NamedTuple):
    label: str
    #: The different words in global order, and how many of them a block must have.
    words: list[str]
    needed: int
    telling: frozenset[str]
    foreign: frozenset[str]
    #: Words in a stretch of text that is compared with the template.
    length: int

    def fits(self, block) -> bool:
        """Whether a block with enough of the words is about this licence and no other."""
        return all(word in block for word in self.telling) and not any(word in block for word in self.foreign)


class TemplateIndex:
    """Templates with their words in global order, found by the words of their prefixes."""

    def __init__(self, order: tuple[str, ...], threshold: float, templates=TEMPLATES, phrases=PHRASES):
        wanted = {word for _, text in templates for word in words_of(text)}
        self.rank = {word: i for i, word in enumerate([*order, *sorted(wanted - set(order))])}
        self.templates: list[Template] = []
        self.by_prefix: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for label, text in templates:
            length = ceil(len(words_of(text)) / threshold)
            words = sorted(set(words_of(text)), key=self.rank.__getitem__)
            needed = ceil(threshold * len(words) - 1e-9)
            for place, word in enumerate(words[:len(words) - needed + 1]):
                self.by_prefix[word].append((len(self.templates), place))
            self.templates.append(Template(label, words, needed, TELLING.intersection(words),
                                           FOREIGN.get(label, frozenset()), length))
        self.phrases = [(phrase.split(), label) for phrase, label in phrases]
        self.starts = {phrase[0] for phrase, _ in self.phrases}
        self.keys = self.by_prefix.keys()

    def candidates(self, block: set[str]) -> Iterator[tuple[Template, int]]:
        """Templates of which the block contains enough words, with their number."""
        tried = set()
        known = sorted(block & self.rank.keys(), key=self.rank.__getitem__)
        for at, word in enumerate(known):
            for number, place in self.by_prefix.get(word, ()):
                if number in tried:
                    continue
                tried.add(number)  # this is the first word that both have, in the global order
                template = self.templates[number]
                if min(len(template.words) - place, len(known) - at) < template.needed:
                    continue
                if (shared := len(block.intersection(template.words))) >= template.needed:
                    yield template, shared

    def matches(self, block: set[str]) -> dict[str, float]:
        """Labels whose template the block contains far enough, with the share contained."""
        found: dict[str, float] = {}
        for template, shared in self.candidates(block):
            if template.fits(block):
                found[template.label] = max(found.get(template.label, 0.0), shared / len(template.words))
        return found

    def stretch_matches(self, words: list[str]) -> dict[str, float]:
        """The same for all stretches of a text's words that are as long as the template needs."""
        found: dict[str, float] = {}
        for template, _ in self.candidates(set(words)):
            if template.telling.issubset(words) and (most := _most_shared(words, template)):
                found[template.label] = max(found.get(template.label, 0.0), most / len(template.words))
        return found

    def phrase_places(self, words: list[str]) -> list[tuple[int, str]]:
        """Every place where a phrase's words stand one after the other, with its label."""
        if self.starts.isdisjoint(words):
            return []
        return [(at, label) for at, word in enumerate(words) if word in self.starts
                for phrase, label in self.phrases if words[at:at + len(phrase)] == phrase]


def _most_shared(words: list[str], template: Template) -> int:
    """The most template words in one fitting stretch of the text, 0 if none has enough."""
    own, inside, shared, most = set(template.words), Counter(), 0, 0
    wanted = own | template.foreign
    # Stretches are shorter at both ends of the text.
    leaving = chain(repeat(None, template.length), words)
    for new, old in zip(chain(words, repeat(None, template.length)), leaving):
        if new in wanted:
            inside[new] += 1
            shared += new in own and inside[new] == 1
        if old in wanted:
            inside[old] -= 1
            if not inside[old]:
                del inside[old]
                shared -= old in own
        if shared >= template.needed and shared > most and template.fits(inside):
            most = shared
    return most


@lru_cache(maxsize=2)
def template_index(order: tuple[str, ...], threshold: float) -> TemplateIndex:
    return TemplateIndex(order, threshold)


def rare_first(docs: DataFrame, text_column: str = "text") -> tuple[str, ...]:
    """The templates' words by how often the corpus has them, rarest first."""
    wanted = {word for _, text in TEMPLATES for word in words_of(text)}

    def count(texts: pa.Array) -> pa.Array:
        return pa.array([list(Counter(filter(wanted.__contains__, words_of(t))).items())
                         for t in texts.to_pylist()], pa.map_(pa.string(), pa.int64()))

    counted = docs.select(F.explode(F.arrow_udf(count, "map<string,long>")(text_column)).alias("word", "n"))
    often = {r["word"]: r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return tuple(sorted(wanted, key=lambda w: (often.get(w, 0), w)))


REPORT = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                    ("score", pa.float64())])


def licence_report(text: Column | str, order: tuple[str, ...], threshold: float = CONTAINMENT) -> Column:
    """Phrase places and licence labels of each text.

    ``score`` is the largest share of a template found in one block, and 1
    where a phrase stands.
    """

    def report(texts: pa.Array) -> pa.Array:
        index, rows = template_index(order, threshold), []
        for text in texts.to_pylist():
            words = words_of(text)
            places = index.phrase_places(words)
            found: dict[str, float] = {}
            if not index.keys.isdisjoint(words):
                found = index.stretch_matches(words)
                for line in text.split("\n"):
                    for label, share in index.matches(set(words_of(line))).items():
                        found[label] = max(found.get(label, 0.0), share)
            base = {label for _, label in places}
            rows.append({
                "n_words": len(words), "n_base": len(places),
                "first_word": places[0][0] if places else None, "last_word": places[-1][0] if places else None,
                "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | found.keys())),
                "score": 1.0 if places else max(found.values(), default=0.0)})
        return pa.array(rows, REPORT)

    return F.arrow_udf(report, "struct<n_words long, n_base long, first_word long, last_word long, "
                               "base_labels string, labels string, score double>")(text)
