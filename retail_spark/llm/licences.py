"""Find licence notices by comparing normalised text with licence templates.

A text is cut into sentences, lines, paragraphs and the whole, each a list of lower-case
words without punctuation. Sentences are formed within a line and also across the line
breaks of a paragraph, since notices are often wrapped. The similarity to a template is the Dice coefficient of
the two sets of word pairs. A template can only reach a similarity of t with a
piece whose number of pairs is between t / (2 - t) and (2 - t) / t times its own,
so most pieces are compared with few templates or none. Where a piece begins like a
full licence text, as many words as that text has are compared too.

Versions often differ in a single word, so a notice must have the numbers of its template.
A notice is reported once: of the pieces that overlap and name the same licence, the one that
shares the most word pairs with its template stays, and of equals the most similar.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.llm.common import map_batches, table

LEAST_SIMILARITY = 0.8

# Opening words of licences and of their standard headers, by SPDX identifier.
TEMPLATES: list[tuple[str, str]] = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may "
                "not use this file except in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
]
# Names that notices use beside the identifier.
NAMES: list[tuple[str, str]] = [
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("Unlicense", "Unlicense"), ("CC0-1.0", "CC0 1.0 Universal License"),
    *[(f"Apache-{v}", f"Apache License, Version {v}") for v in ("1.1", "2.0")],
    *[(f"MPL-{v}", f"Mozilla Public License, version {v}") for v in ("1.1", "2.0")],
    *[(f"BSD-{n}-Clause", f"{n}-Clause BSD License") for n in (2, 3, 4)],
]
for _name, _kind, _version in [("GPL-1.0", "", "1"), ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"),
                               ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"),
                               ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]:
    _free = (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_kind}"
             "General Public License")
    TEMPLATES += [
        (_name, f"{_free} as published by the Free Software Foundation, either version {_version} of the License, or (at "
                "your option) any later version."),
        (_name, f"{_free} version {_version} as published by the Free Software Foundation."),
    ]
    NAMES += [(_name, f"GNU {_kind}General Public License, version {_version}"),
              (_name, f"{_name.split('-')[0]}v{_version}")]
for _version, _scope in [("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"),
                         ("1.0", "Generic")]:
    for _kind, _title in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
        NAMES.append((f"CC-{_kind}-{_version}", f"Creative Commons {_title} {_version} {_scope} License"))

# Every licence is looked for in the same short notices.
OPENINGS = [*[f"{verb} under" for verb in ("Released", "Licensed", "Distributed", "Available", "Published")],
            *[f"This {thing} is licensed under" for thing in ("work", "project", "software")],
            "This project is licensed under the terms of"]
for _id in dict.fromkeys(name for name, _ in NAMES):
    TEMPLATES += [(_id, f"SPDX-License-Identifier: {_id}"), (_id, f"License: {_id}")]
    TEMPLATES += [(_id, f"{opening} {form}.") for opening in OPENINGS for form in (_id, f"the {_id} License")]
for _id, _title in NAMES:
    TEMPLATES.append((_id, f"License: {_title}"))
    TEMPLATES += [(_id, f"{opening} {'a' if _title.startswith('Creative') else 'the'} {_title}.") for opening in OPENINGS]

# The BSD licences begin alike. A clause that follows tells which one it is.
BSD_OPENING = "redistribution and use in source and binary forms"
BSD_CLAUSES = [("BSD-4-Clause", "all advertising materials mentioning features"),
               ("BSD-3-Clause", "endorse or promote products derived from")]
BSD_WORDS = 200
FULL_TEXT_WORDS = 100
OPENING_WORDS = 6

_WORDS = re.compile(r"[^\W_]+").findall
_NUMBERS = re.compile(r"\d+").findall
# The "v." of a version ends no sentence.
_SENTENCES = re.compile(r"(?<=[.!?:])(?<!\bv\.)\s+").split
# Lines without a word, such as a comment sign alone, are between paragraphs.
_PARAGRAPHS = re.compile(r"\n[\W_]*\n").split


class Match(NamedTuple):
    licence: str
    similarity: float
    first_word: int
    words: int


def full_texts() -> list[tuple[str, str]]:
    """Whole licences by SPDX identifier."""
    files = sorted((resources.files(__package__) / "licence_texts").iterdir(), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt")]


class TemplateIndex:
    """Templates by the word pairs they contain."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        self.least = least
        self.names = [name for name, _ in templates]
        self.sizes, self.numbers, self.by_pair = [], [], {}
        self.openings: dict[tuple[str, ...], set[int]] = {}
        for number, (_, text) in enumerate(templates):
            words = _WORDS(text.lower())
            pairs = set(zip(words, words[1:]))
            self.sizes.append(len(pairs))
            full = len(words) >= FULL_TEXT_WORDS
            self.numbers.append(set() if full else set(_NUMBERS(text)))
            if full:
                self.openings.setdefault(tuple(words[:OPENING_WORDS]), set()).add(len(words))
            for pair in pairs:
                self.by_pair.setdefault(pair, []).append(number)
        self.fewest = min(self.sizes, default=1) * least / (2 - least)
        self.most = max(self.sizes, default=0) * (2 - least) / least

    def best(self, words: list[str]) -> tuple[str, float, int] | None:
        """The most similar template, the first of equals, its similarity and the word pairs shared with it.

        None if no template is similar enough.
        """
        if len(words) - 1 < self.fewest:
            return None
        pairs = set(zip(words, words[1:]))
        if not self.fewest <= len(pairs) <= self.most:
            return None
        known = pairs & self.by_pair.keys()
        ratio = (2 - self.least) / self.least
        if len(known) * ratio < len(pairs) - 1e-6:
            return None
        shared = Counter(number for pair in known for number in self.by_pair[pair])
        scores = [(2 * n / (len(pairs) + self.sizes[i]), -i) for i, n in shared.items()
                  if len(pairs) <= ratio * self.sizes[i] and self.sizes[i] <= ratio * len(pairs)]
        scores = sorted((s for s in scores if s[0] >= self.least), reverse=True)
        numbers = set(_NUMBERS(" ".join(words))) if scores else set()
        return next(((self.names[-place], score, shared[-place]) for score, place in scores
                     if self.numbers[-place] <= numbers), None)

    def best_full_text(self, words: list[str], start: int) -> tuple[int, tuple[str, float, int]] | None:
        """Where a full licence text that begins at ``start`` ends, and the most similar template."""
        lengths = self.openings.get(tuple(words[start:start + OPENING_WORDS]), ())
        ends = {min(start + n, len(words)) for n in lengths}
        found = [(end, best) for end in sorted(ends) if (best := self.best(words[start:end]))]
        return max(found, key=lambda f: f[1][1], default=None)


def _pieces(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """The words of a text, and where its pieces begin and end among them, each place once and in order."""
    words: list[str] = []
    places = set()
    for paragraph in _PARAGRAPHS(text.lower()):
        start = sentence = len(words)
        for line in paragraph.split("\n"):
            first = len(words)
            for part in _SENTENCES(line.rstrip()):
                at = len(words)
                words += _WORDS(part)
                places.add((at, len(words)))
                if part.endswith((".", "!", "?", ":")) and not part.endswith(" v."):
                    places.add((sentence, len(words)))
                    sentence = len(words)
            places.add((first, len(words)))
        places |= {(sentence, len(words)), (start, len(words))}
    places.add((0, len(words)))
    return words, sorted(places)


def _bsd_licence(words: list[str], start: int, end: int) -> str | None:
    """The BSD licence with more than two clauses that the piece opens, if it opens one."""
    piece, after = " ".join(words[start:end]), " ".join(words[end:start + BSD_WORDS])
    if BSD_OPENING not in piece:
        return None
    clauses = f"{piece} {after.split(BSD_OPENING)[0]}"
    return next((name for name, clause in BSD_CLAUSES if clause in clauses), None)


def _once(matches: list[tuple[int, Match]]) -> list[Match]:
    """The matches without those that overlap a fuller one of the same licence, in the order of the text.

    Each comes with the number of word pairs that it shares with its template.
    """
    kept: dict[str, list[Match]] = {}
    for _, match in sorted(matches, key=lambda m: (-m[0], -m[1].similarity, m[1].first_word)):
        others = kept.setdefault(match.licence, [])
        at = bisect_left(others, match.first_word, key=lambda m: m.first_word)
        after = at < len(others) and others[at].first_word < match.first_word + match.words
        before = at > 0 and others[at - 1].first_word + others[at - 1].words > match.first_word
        if not before and not after:
            others.insert(at, match)
    return sorted((m for found in kept.values() for m in found), key=lambda m: (m.first_word, m.words))


def find_notices(text: str, index: TemplateIndex) -> list[Match]:
    """The notices of a text, each once, in the order of the text."""
    words, places = _pieces(text)
    found = {(start, end): best for start, end in places
             if end - start > index.fewest and (best := index.best(words[start:end]))}
    for start in {start for start, _ in places}:
        if full := index.best_full_text(words, start):
            found[start, full[0]] = full[1]
    return _once([(shared, Match(name.startswith("BSD-") and _bsd_licence(words, start, end) or name, score, start,
                                 end - start)) for (start, end), (name, score, shared) in found.items()])


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[tuple[str, str]] | None = None, least: float = LEAST_SIMILARITY) -> DataFrame:
    """One row for each row of ``docs``: the id and ``notices``, each notice once, in the order of the text.

    A notice has its licence, similarity, first word and number of words. NULL and
    empty texts have none.
    """
    index = TemplateIndex(TEMPLATES + full_texts() if templates is None else templates, least)
    kind = pa.list_(pa.struct([("licence", pa.string()), ("similarity", pa.float64()), ("first_word", pa.int32()),
                               ("words", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[m._asdict() for m in find_notices(t or "", index)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], [id_col, "notices"])

    return map_batches(docs.select(id_col, F.col(text_col).cast("string")), scan,
                       f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, notices array<struct<licence: string, "
                       "similarity: double, first_word: int, words: int>>")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document, with the names of the licences it mentions."""
    found = scan_licences(table(spark, data_dir, "documents"))
    return found.withColumn("licences", F.array_sort(F.array_distinct("notices.licence")))
