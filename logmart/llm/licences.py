"""Licence notices in texts, found by patience alignment with known notices.

Words that occur once in both the notice and a stretch of text are anchors;
their longest increasing subsequence is kept, and the gaps between anchors are
aligned the same way. The share of the notice's words that found a partner is
its coverage. Names and versions must be there whatever the coverage, since
notices of different licences may differ in one word.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .licence_texts import WHOLE_TEXTS

LEAST_COVERAGE = 0.8
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")

# Names that notices give to licences, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License"],
    "MIT-0": ["MIT No Attribution License", "MIT-0 License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1", "Apache License 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache Software License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License, Version 1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero v1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["The Unlicense"],
}
# The GNU licences: words before "General Public License", short name, version, date of the text.
GNU = {
    "GPL-2.0": ("", "GPL", "2", "June 1991"),
    "GPL-3.0": ("", "GPL", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser ", "LGPL", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser ", "LGPL", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero ", "AGPL", "3", "19 November 2007"),
}
# The Creative Commons licences, by the part of the identifier between "CC-" and the version.
COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC": ["Attribution-NonCommercial"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}
COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# File headers and openings of full texts, as far as they tell the licence. Words in braces tell it from its relatives.
TEXTS = {
    "All-Rights-Reserved": ["{All rights reserved}"],
    "Apache-2.0": ["{Apache License Version 2.0}, January 2004"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}"],
    "CC0-1.0": [
        "To the extent possible under law, the author has {waived all copyright} and related rights to this work",
        "{creativecommons.org/publicdomain/zero/1.0}",
    ],
    "MIT": [
        "The {MIT License} (MIT)",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "MIT-0": [
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        'to permit persons to whom the Software is {furnished to do so. THE SOFTWARE IS PROVIDED "AS IS"}',
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, {provided that the above copyright notice} and this permission notice appear in all copies",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        '{hereby granted. THE SOFTWARE IS PROVIDED "AS IS"}',
    ],
    "BSD": ["{Redistribution and use in source and binary forms}, with or without modification, are permitted"],
    "Zlib": ["{The origin of this software must not be misrepresented}"],
    "Unlicense": ["This is {free and unencumbered software} released into the public domain"],
}


def _wordings() -> dict[str, list[str]]:
    """The usual wordings of each licence: short notices, file headers and full texts."""
    names = {licence: list(found) for licence, found in NAMES.items()}
    texts = {licence: list(found) for licence, found in TEXTS.items()}
    tags = {licence: [licence] for licence in names}
    for licence, (kind, short, version, date) in GNU.items():
        full, versions = f"{kind}General Public License", dict.fromkeys([version, f"{float(version):.1f}"])
        # "Affero GPL" is as usual as "AGPL".
        shorts = dict.fromkeys([short, f"{kind}GPL"])
        names[licence] = [f"{name} {v}{number}" for name in (f"GNU {full}", *shorts) for number in versions for v in ("version ", "v", "")]
        names[licence] += [f"{name}v{number}" for name in shorts for number in versions]
        tags[licence] = [licence, f"{licence}-only", f"{licence}-or-later"]
        texts[licence] = [
            f"you can redistribute it and/or modify it under the terms of the {{GNU {full}}} as published by the Free "
            f"Software Foundation, either {{version {version}}} of the License, or (at your option) any later version",
            f"{{GNU {full} Version {version}}}, {date}",
        ]
    for kind, titles in COMMONS.items():
        for version in COMMONS_VERSIONS:
            licence = f"CC-{kind}-{version}"
            names[licence] = [*dict.fromkeys([f"CC {kind} {version}", f"CC-{kind} {version}", f"CC {kind.replace('-', ' ')} {version}"])]
            names[licence] += [f"Creative Commons {title} {version}" for title in titles]
            tags[licence] = [licence]
            texts[licence] = [f"{{creativecommons.org/licenses/{kind}/{version}}}"]
    leads = ("This work is licensed under the", "Licensed under the", "Licensed under", "Released under the", "Released under the terms of the")
    for licence, found in names.items():
        short = [f"{lead} {{{name}}}" for name in (licence, *found) for lead in leads]
        short += [f"{{{label}: {name}}}" for name in (licence, *found) for label in ("License", "Licence")]
        short += [f"{{{licence}{gap}licensed}}" for gap in " -"]
        texts[licence] = [*short, *(f"{{SPDX-License-Identifier: {tag}}}" for tag in tags[licence]), *texts.get(licence, [])]
    for licence, text in WHOLE_TEXTS.items():
        texts[licence].append(text)
    return texts


NOTICES = _wordings()

MATCHES = "doc_id bigint, licence string, start int, end int, matched int, coverage double"


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence with rising second members, of pairs in order of the first: patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    back: list[int] = []
    for i, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        back.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1], piles[pile : pile + 1] = [place], [i]
    chain, i = [], piles[-1] if piles else -1
    while i >= 0:
        chain.append(pairs[i])
        i = back[i]
    return chain[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places (in ``a``, in ``b``) of words that patience alignment joins, in rising order."""
    joined: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            joined.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            joined.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        places = {word: b0 + i for i, word in enumerate(b[b0:b1]) if in_b[word] == 1}
        anchors = _increasing([(a0 + i, places[w]) for i, w in enumerate(a[a0:a1]) if in_a[w] == 1 and w in places])
        joined += anchors
        edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
        if anchors:
            gaps += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:], strict=False) if u > x + 1 and v > y + 1]
    return sorted(joined)


class Notice:
    """One wording of a notice, and the phrases that its matches are built around.

    Phrases in braces must all be in the text, word for word. A wording
    without them is looked for around each of its longest words, one more than
    a match may lack.
    """

    def __init__(self, name: str, text: str, least: float):
        self.name, self.least = name, least
        self.words: list[str] = []
        deciding = []
        for i, part in enumerate(re.split("[{}]", text)):
            words = [w.lower() for w in WORD.findall(part)]
            if i % 2 and words:
                deciding.append((len(self.words), words))
            self.words += words
        lacking = len(self.words) - int(-(-least * len(self.words) // 1))
        longest = sorted(range(len(self.words)), key=lambda i: (-len(self.words[i]), i))[: lacking + 1]
        self.cores = [deciding] if deciding else [[(i, [self.words[i]])] for i in longest]
        self.needed = [frozenset(word for _, phrase in core for word in phrase) for core in self.cores]

    def find(self, words: list[str], where: dict[str, list[int]]) -> set[tuple[int, int, int]]:
        """(matched words, first word, last word) of each match; matches may overlap."""
        found = set()
        for core in self.cores:
            phrase = core[0][1]
            for at in where.get(phrase[0], []):
                if words[at : at + len(phrase)] == phrase:
                    joined = self._around(core, at, words, where)
                    if joined and len(joined) >= self.least * len(self.words):
                        found.add((len(joined), joined[0], joined[-1]))
        return found

    def _around(self, core: list[tuple[int, list[str]]], at: int, words: list[str], where: dict[str, list[int]]) -> list[int]:
        """Places in the text that the wording joins if its first phrase is at ``at``; none if a later phrase is missing."""
        slack, place = len(self.words) // 4 + 2, core[0][0]
        # Backwards, so that of repeated words the ones next to the phrase are joined.
        before = align(self.words[:place][::-1], words[max(0, at - place - slack) : at][::-1])
        joined, done, end = [at - 1 - j for _, j in reversed(before)], place, at
        for place, phrase in core:
            wanted = end + place - done
            places = where.get(phrase[0], [])
            near = places[bisect_left(places, end) : bisect_right(places, wanted + slack)]
            near = [i for i in near if words[i : i + len(phrase)] == phrase]
            if not near:
                return []
            at = min(near, key=lambda i: abs(i - wanted))
            joined += [end + j for _, j in align(self.words[done:place], words[end:at])]
            joined += range(at, at + len(phrase))
            done, end = place + len(phrase), at + len(phrase)
        rest = self.words[done:]
        return joined + [end + j for _, j in align(rest, words[end : end + len(rest) + slack])]


class Notices:
    """All wordings to look for, by the words that a text must hold to be worth a closer look."""

    def __init__(self, wordings: dict[str, list[str]], least: float = LEAST_COVERAGE):
        self.by_words: dict[frozenset[str], list[Notice]] = {}
        for name, texts in wordings.items():
            for notice in (Notice(name, text, least) for text in texts):
                for needed in notice.needed:
                    self.by_words.setdefault(needed, []).append(notice)
        self.words = frozenset().union(*self.by_words)
        # Each set of words is looked up by the one that the fewest sets hold.
        shared = Counter(word for needed in self.by_words for word in needed)
        self.by_rarest: dict[str, list[frozenset[str]]] = {}
        for needed in self.by_words:
            self.by_rarest.setdefault(min(needed, key=lambda word: (shared[word], word)), []).append(needed)

    def likely(self, text: str) -> list[Notice]:
        held = self.words.intersection(WORD.findall(text.lower()))
        whole = (needed for word in sorted(held) for needed in self.by_rarest.get(word, []) if needed <= held)
        return list(dict.fromkeys(n for needed in whole for n in self.by_words[needed]))


def scan(text: str, notices: Notices) -> list[tuple[str, int, int, int, float]]:
    """(licence, start, end, matched words, coverage) of the notices in ``text``, in code points.

    Where notices overlap, the one with more matched words counts, then the
    one with the larger share of its words.
    """
    likely = notices.likely(text)
    if not likely:
        return []
    spans = [m.span() for m in WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    where: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        where.setdefault(word, []).append(i)
    found = [(matched, matched / len(n.words), a, b, n.name) for n in likely for matched, a, b in n.find(words, where)]
    chosen: list[tuple[str, int, int, int, float]] = []
    taken: set[int] = set()
    for matched, coverage, a, b, name in sorted(found, key=lambda m: (-m[0], -m[1], m[3] - m[2], m[2:])):
        if taken.isdisjoint(range(a, b + 1)):
            taken.update(range(a, b + 1))
            chosen.append((name, spans[a][0], spans[b][1], matched, coverage))
    return sorted(chosen, key=lambda m: m[1])


def licence_notices(
    docs: DataFrame,
    notices: dict[str, list[str]] | None = None,
    least: float = LEAST_COVERAGE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per notice found in a document; documents without one have no row.

    ``notices`` maps names to their wordings, with braces around phrases that must be
    there word for word. At least the share ``least`` of a wording's words
    must be there, in order. Null and empty texts have none;
    repeated rows repeat their matches.
    """
    wordings = notices or NOTICES

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Notices(wordings, least)
        for batch in batches:
            rows = [(key, *m) for key, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True) for m in scan(value.as_py() or "", known)]
            if rows:
                kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.float64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "licence", "start", "end", "matched", "coverage"])

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(find, MATCHES)
