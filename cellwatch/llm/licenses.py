"""Search of documents for licence notices and licence texts."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame

from cellwatch.llm.storage import text_of

LEAST_DICE = 0.8

# (name, text) of common notices and of the passages that identify a licence's full text.  Names are SPDX
# identifiers whose open parts the found text fills in: its version, the restrictions of a Creative Commons
# licence, the kind of a GNU licence, and whether later versions are allowed.  "1.0" stands for any version.
TEMPLATES = [
    ("Apache-{version}", "Licensed under the Apache License, Version 1.0."),
    ("Apache-{version}", "Licensed under the Apache License, Version 1.0 (the \"License\"); you may not use this file "
                         "except in compliance with the License. You may obtain a copy of the License at "
                         "http://www.apache.org/licenses/LICENSE-1.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:"),
    ("BSD", "Licensed under the BSD License."),
    ("BSD-{clauses}-Clause", "Licensed under the BSD 1-Clause License."),
    ("{gnu}-{version}{later}", "This work is licensed under the GNU General Public License, version 1.0."),
    ("{gnu}-{version}{later}", "Licensed under the GNU General Public License, version 1.0 only."),
    *(("{gnu}-{version}{later}", f"This {kind} is free software; you can redistribute it and/or modify it under the terms of "
                                 f"the GNU General Public License as published by the Free Software Foundation; {version}.")
      for kind in ("program", "library") for version in (
          "version 1.0 of the License", "either version 1.0 of the License, or (at your option) any later version")),
    ("MPL-{version}", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.0. If a copy of "
                      "the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/1.0/."),
    ("MPL-{version}", "Licensed under the Mozilla Public License, version 1.0."),
    ("MPL-{version}", "Subject to the terms of the Mozilla Public License, v. 1.0."),
    ("EPL-{version}", "Licensed under the Eclipse Public License, version 1.0."),
    ("EPL-{version}", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                      "License v. 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY{terms}-{version}", "Licensed under CC BY 1.0."),
    ("CC-BY{terms}-{version}", "This work is licensed under a Creative Commons Attribution 1.0 International License."),
    ("CC-BY{terms}-{version}", "Licensed under Creative Commons Attribution 1.0."),
    ("CC-BY{terms}-{version}", "Licensed under a Creative Commons Attribution 1.0 License."),
    # No licence, but a notice that rights are reserved.
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
]

_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
_VERSION = re.compile(r"v?([0-9]{1,2}(?:\.[0-9]+)*)")
# Words that make another licence of the same family; they are left out of the comparison and name the licence.
TERMS = {"noncommercial": "NC", "nc": "NC", "commercial": "NC", "noderivatives": "ND", "noderivs": "ND", "nd": "ND",
         "derivatives": "ND", "sharealike": "SA", "sa": "SA", "alike": "SA", "non": "", "share": "", "version": "", "v": "", "lesser": "LGPL",
         "affero": "AGPL"}
_NEGATED = re.compile(r"(?:\b(?:not|never|cannot|no longer)|n['\u2019]t)[^\w.!?]+(?:\w+[^\w.!?]+){0,2}$", re.IGNORECASE)
_BSD_OPENING = re.compile(r"redistribution\W+and\W+use\W+in\W+source\W+and\W+binary\W+forms", re.IGNORECASE)


def plain_words(text: str) -> list[tuple[str, int, int]]:
    """(word, start, end) of the words that are compared: in lower case, any version as ``#``, and without TERMS."""
    found = []
    for match in _WORD.finditer(text):
        word = match[0].lower()
        if word not in TERMS:
            found.append(("#" if _VERSION.fullmatch(word) else word, *match.span()))
    return found


def bigrams(text: str) -> set[tuple[str, str]]:
    """Distinct pairs of neighbouring compared words."""
    words = [word for word, _, _ in plain_words(text)]
    return set(zip(words, words[1:]))


def license_name(name: str, text: str, start: int, end: int) -> str | None:
    """The licence that ``text[start:end]``, which matches the template ``name``, grants; None if it says that it does not.

    Where the full text of a BSD licence follows, its clauses tell which one it is.
    """
    if _NEGATED.search(text[max(0, start - 80):start]):
        return None
    if name == "BSD" and (opening := _BSD_OPENING.search(text, start, end)):
        following = _BSD_OPENING.search(text, opening.end())
        clauses = " ".join(_WORD.findall(text[opening.end():following.start() if following else len(text)].lower()))
        if "endorse or promote products" in clauses:
            return "BSD-3-Clause"
        return "BSD-2-Clause" if "retain the above copyright notice" in clauses else "BSD"
    words = list(map(str.lower, _WORD.findall(text[start:end])))
    # A version or a condition may stand right behind the words that match.
    behind = "" if text[end - 1] in ".!?;" else re.split(r"[.!?;]\s|\n\s*\n", text[end:end + 120], maxsplit=1)[0].lower()
    versions = [v[1] for word in [*words, *_WORD.findall(behind)[:2]] if (v := _VERSION.fullmatch(word))]
    version = versions[0] if versions else ""
    terms = {TERMS.get(word, "") for word in [*words, *_WORD.findall(behind)[:2]]}
    kinds = {"library general": "LGPL", "lesser general": "LGPL", "affero general": "AGPL"}
    joined = " ".join(words)
    return name.format(
        version=version if "." in version or not version else f"{version}.0", clauses=version,
        terms="".join(f"-{term}" for term in ("NC", "ND", "SA") if term in terms),
        gnu=next((kind for phrase, kind in kinds.items() if phrase in joined), "GPL"),
        later="-or-later" if "later version" in f"{joined} {behind}" else "").rstrip("-")


class LicenseIndex:
    """Templates ordered by their number of bigrams."""

    def __init__(self, templates: Sequence[tuple[str, str]], least: float):
        self.least = least
        self.templates = sorted(((bigrams(text), name) for name, text in templates), key=lambda t: (len(t[0]), t[1]))
        self.sizes = [len(pairs) for pairs, _ in self.templates]
        self.pairs = set().union(*(pairs for pairs, _ in self.templates))
        self.lengths = sorted({(len(plain_words(text)), name, frozenset(bigrams(text))) for name, text in templates},
                              key=lambda t: (t[0], t[1], sorted(t[2])))

    def may_match(self, text: str) -> bool:
        """Whether any pair of neighbouring words occurs in a template; few texts without licences need more."""
        words = list(map(str.lower, _WORD.findall(text)))
        return not self.pairs.isdisjoint(zip(words, words[1:]))

    def best(self, text: str) -> tuple[str, float, int] | None:
        """(name, Dice coefficient, start) of the best template for the whole text, if that reaches the least one.

        2·|A∩B| / (|A|+|B|) cannot reach it unless the sizes are close, which
        rules out most templates before any pair is compared.
        """
        words = plain_words(text)
        places = {}
        for (word, start, _), (after, _, _) in zip(words, words[1:]):
            places.setdefault((word, after), start)
        found = set(places)
        if not found or found.isdisjoint(self.pairs):
            return None
        reach = self.least / (2 - self.least)
        low, high = bisect_left(self.sizes, len(found) * reach - 1e-9), bisect_right(self.sizes, len(found) / reach + 1e-9)
        scores = [(2 * len(found & pairs) / (len(found) + len(pairs)), name, pairs) for pairs, name in self.templates[low:high]]
        dice, name, pairs = max(scores, default=(0.0, "", set()), key=lambda s: s[0])
        return (name, dice, min(places[pair] for pair in found & pairs)) if dice >= self.least else None

    def runs(self, text: str) -> list[tuple[str, float, int, int]]:
        """(name, Dice coefficient, start, end) of runs of words as long as a template that match it.

        Runs start where one of the template's bigrams occurs.  Of runs that
        overlap, the one with the highest coefficient stays, then the longest.
        """
        places = plain_words(text)
        words = [word for word, _, _ in places]
        hits = [(i, pair) for i, pair in enumerate(zip(words, words[1:])) if pair in self.pairs]
        found = []
        for length, name, pairs in self.lengths if hits else []:
            at = [i for i, pair in hits if pair in pairs]
            # The least coefficient needs so many of the template's bigrams in one run.
            needed = max(1, ceil(len(pairs) * self.least / (2 - self.least) - 1e-9))
            for k in range(len(at) - needed + 1):
                if at[k + needed - 1] - at[k] < length - 1:
                    own = set(zip(words[at[k]:at[k] + length], words[at[k] + 1:at[k] + length]))
                    dice = 2 * len(own & pairs) / (len(own) + len(pairs))
                    if dice >= self.least:
                        found.append((dice, length, at[k], name))
        taken, best = bytearray(len(words)), []
        for dice, length, start, name in sorted(found, key=lambda f: (-f[0], -f[1], f[2])):
            end = min(start + length, len(words))
            if not any(taken[start:end]):
                taken[start:end] = b"\1" * (end - start)
                best.append((name, dice, places[start][1], places[end - 1][2]))
        return sorted(best, key=lambda b: b[2])


def passages(text: str) -> Iterator[tuple[int, int, int, int]]:
    """(first line, last line, start, end) of every line with a word and every paragraph of several lines.

    Lines without a word, such as those of comment marks only, part paragraphs.
    """
    opened, at, begin = 0, 0, 0
    for i, line in enumerate([*text.split("\n"), ""]):
        if _WORD.search(line):
            yield i, i, at, at + len(line)
        else:
            if i - opened > 1:
                yield opened, i - 1, begin, at - 1
            opened, begin = i + 1, at + len(line) + 1
        at += len(line) + 1


def license_matches(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    templates: Sequence[tuple[str, str]] = tuple(TEMPLATES), least: float = LEAST_DICE) -> DataFrame:
    """One row per passage that matches a licence template: key, license, dice, first_line, last_line, passage.

    Each line, and each paragraph that runs over several lines, is compared
    whole; notices with other words around them are found by runs of words as
    long as each template.  Texts without a match, null and empty ones among them, give no
    row; repeated rows give their matches each.  A notice that a licence does
    not apply gives no row either.
    """
    rows = docs.select(docs[key].alias("key"), text_of(docs[text]).alias("body"))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(templates, least)
        for batch in batches:
            owners, found = [], []
            for i, body in enumerate(batch.column("body")):
                content = body.as_py()
                if not index.may_match(content):
                    continue
                matches = [(*match, end, first, last, content[start:end].replace("\n", " "), start + match[2])
                           for first, last, start, end in passages(content) if (match := index.best(content[start:end]))]
                matches = [(name, dice, at, end, first, last, passage) for name, dice, _, end, first, last, passage, at in matches]
                whole = {line for match in matches for line in range(match[4], match[5] + 1)}
                for name, dice, start, end in index.runs(content):
                    first = content.count("\n", 0, start)
                    last = first + content.count("\n", start, end)
                    if not whole.issuperset(range(first, last + 1)):
                        matches.append((name, dice, start, end, first, last, content[start:end]))
                for name, dice, start, end, first, last, passage in matches:
                    if granted := license_name(name, content, start, end):
                        owners.append(i)
                        found.append((granted, dice, first, last, passage))
            columns = list(zip(*found)) or [[]] * 5
            kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(owners, pa.int64())), *map(pa.array, columns, kinds)],
                names=["key", "license", "dice", "first_line", "last_line", "passage"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(scanned, f"key {kind}, license string, dice double, first_line long, last_line long, "
                                    "passage string").withColumnRenamed("key", key)
