"""Licence notices in documents, by similarity to templates.

Runs of words anywhere in a text are compared with templates, as sets of word
pairs with the Dice coefficient. A run that is similar shares most pairs of the
template and is not much longer, so few runs need a comparison. Of templates
that match the same words, the best one counts, and words that tell licences
apart (versions, NC, SA, ND, Lesser, Affero) must agree.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkprep.llm.words import plain_words
from sparkprep.sources.tables import read_table

LEAST_SIMILARITY = 0.8

#: Common wordings of licence notices: SPDX identifier (or a plain name) and text.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
                   " compliance with the License. You may obtain a copy of the License at"
                   " http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
            " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
            " Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
            " the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("all rights reserved", "All rights reserved."),
]


def _families():
    """Notices of licences that come in versions and variants."""
    for name, kind, numbers in (("GPL", "", "23"), ("LGPL", "Lesser ", "23"), ("AGPL", "Affero ", "3")):
        full = f"GNU {kind}General Public License"
        yield name, f"This work is licensed under the {full}."
        for n in numbers:
            yield f"{name}-{n}.0", f"This work is licensed under the {full}, version {n}."
            yield f"{name}-{n}.0", f"Licensed under the {full} v{n}.0."
            yield name, (f"This program is free software: you can redistribute it and/or modify it under the terms of the {full}"
                         f" as published by the Free Software Foundation, either version {n} of the License, or (at your option)"
                         " any later version.")
    for name, *kinds in (("CC-BY", ""), ("CC-BY-SA", "-ShareAlike", "-Share Alike"), ("CC-BY-NC", "-NonCommercial"),
                         ("CC-BY-ND", "-NoDerivatives", "-No Derivative Works"),
                         ("CC-BY-NC-SA", "-NonCommercial-ShareAlike", "-NonCommercial-Share Alike"),
                         ("CC-BY-NC-ND", "-NonCommercial-NoDerivatives", "-NonCommercial-No Derivative Works")):
        short = name.replace("-", " ", 1)
        for number, area in (("", ""), ("-4.0", " 4.0 International"), ("-3.0", " 3.0 Unported"), ("-2.5", " 2.5 Generic"),
                             ("-2.0", " 2.0 Generic"), ("-1.0", " 1.0 Generic")):
            yield name + number, f"Licensed under {short} {number[1:]}."
            for kind in kinds:
                yield name + number, f"This work is licensed under a Creative Commons Attribution{kind}{area} License."


TEMPLATES += _families()

#: Words that tell apart the licences of a family, whose notices have one of the words of FAMILIES.
VARIANTS = {b"nc": "NC", b"noncommercial": "NC", b"non": "NC", b"sa": "SA", b"sharealike": "SA", b"share": "SA", b"nd": "ND",
            b"noderivatives": "ND", b"noderivs": "ND", b"derivative": "ND", b"lesser": "Lesser", b"library": "Lesser", b"affero": "Affero"}
FAMILIES = {b"cc", b"commons", b"gnu"}
VERSION = re.compile(rb"v?([1-9]?\d)")


def notice_words(text: str) -> list[bytes]:
    """The words of a text in lower case, cut at hyphens and without other punctuation."""
    return plain_words(text.replace("-", " "))


def versions(words: list[bytes]) -> set[bytes]:
    """The version numbers among words; 2, v2 and 2.0 are the same."""
    found = (VERSION.fullmatch(w) for w in words)
    return {m[1][:1] if m[1].endswith(b"0") else m[1] for m in found if m}


def variants(words: list[bytes]) -> set[str]:
    """The variants that words name."""
    return {VARIANTS[w] for w in words if w in VARIANTS}


@dataclass
class Template:
    """A notice as word pairs, with the fewest pairs that a similar run shares and the most that it has."""

    name: str
    pairs: frozenset[tuple[bytes, bytes]]
    fewest: int
    most: int
    versions: set[bytes]
    variants: set[str] | None

    @classmethod
    def of(cls, name: str, text: str, least: float) -> Template:
        words = notice_words(text)
        pairs = frozenset(zip(words, words[1:]))
        return cls(name, pairs, max(1, math.ceil(len(pairs) * least / (2 - least) - 1e-9)),
                   math.floor((len(words) - 1) * (2 - least) / least + 1e-9), versions(words),
                   variants(words) if FAMILIES.intersection(words) else None)

    def agrees(self, words: list[bytes]) -> bool:
        """Whether words name the version and variant of this licence."""
        return self.versions <= versions(words) and self.variants in (None, variants(words))


class Matcher:
    """Templates by their word pairs."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        self.least = least
        self.having = defaultdict(list)
        for template in (Template.of(name, text, least) for name, text in templates):
            for pair in template.pairs:
                self.having[pair].append(template)
        self.known = frozenset(self.having)

    def runs(self, template: Template, words: list[bytes], pairs: list[tuple[bytes, bytes]]):
        """The most similar run from each place where one starts: similarity, first word and end."""
        places = [i for i, pair in enumerate(pairs) if pair in template.pairs]
        for start, enough in zip(places, places[template.fewest - 1:]):
            if enough - start >= template.most:
                continue
            own, common, best = set(), 0, (0.0, 0, 0)
            for i in range(start, min(start + template.most, len(pairs))):
                known = pairs[i] in template.pairs
                common += known and pairs[i] not in own
                own.add(pairs[i])
                dice = 2 * common / (len(own) + len(template.pairs))
                if known and dice >= self.least and dice > best[0] and template.agrees(words[start:i + 3]):
                    best = (dice, start, i + 2)
            if best[0]:
                yield best

    def notices(self, text: str) -> dict[str, float]:
        """The licences that a text names, each with its highest similarity."""
        words = notice_words(text)
        pairs = list(zip(words, words[1:]))
        shared, having = Counter(), {}
        for pair in self.known.intersection(pairs):
            for template in self.having[pair]:
                shared[id(template)] += 1
                having[id(template)] = template
        found = [(len(t.versions), dice, end - start, start, end, t.name) for key, t in having.items() if shared[key] >= t.fewest
                 for dice, start, end in self.runs(t, words, pairs)]
        taken, out = bytearray(len(words)), {}
        for _, dice, size, start, end, name in sorted(found, reverse=True):
            if taken.find(1, start, end) < 0:
                taken[start:end] = b"\1" * size
                out[name] = max(dice, out.get(name, 0))
        return out


def _search(templates: list[tuple[str, str]], least: float):
    def search(batches):
        matcher = Matcher(templates, least)
        for batch in batches:
            rows, names, scores = [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                found = matcher.notices(text or "")
                rows += [row] * len(found)
                names += found
                scores += found.values()
            yield pa.record_batch({"doc_id": batch.column(0).take(pa.array(rows, pa.int64())),
                                   "license": pa.array(names, pa.string()), "similarity": pa.array(scores, pa.float64())})
    return search


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_SIMILARITY) -> DataFrame:
    """The licences that documents name anywhere in their text.

    ``docs`` has doc_id and text; ``templates`` are pairs of name and text. Two
    notices are similar when twice their common word pairs make up ``least`` of
    the pairs of both. Words count for one licence only, the one whose version is
    named or else the most similar. Returns doc_id, license and similarity (the highest found),
    one row for each document and licence. Texts without a notice, null and
    empty ones give no row; repeated rows give repeated rows. Templates of a
    single word match nothing. Other columns are not read.
    """
    schema = docs.select("doc_id").schema.simpleString()[7:-1] + ", license string, similarity double"
    return docs.select("doc_id", "text").mapInArrow(_search(templates, least), schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in the documents of a folder."""
    return license_notices(read_table(spark, folder, "documents"))
