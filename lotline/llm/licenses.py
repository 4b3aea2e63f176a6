"""License notices in documents, found by how well known wordings help to compress them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Titles of common licenses, by the names under which they are reported.
TITLES = {
    "AGPL": "GNU Affero General Public License",
    "Apache": "Apache License",
    "Artistic": "Artistic License",
    "BSD": "BSD License",
    "BSL": "Boost Software License",
    "CDDL": "Common Development and Distribution License",
    "EPL": "Eclipse Public License",
    "GPL": "GNU General Public License",
    "ISC": "ISC License",
    "LGPL": "GNU Lesser General Public License",
    "MIT": "MIT License",
    "MPL": "Mozilla Public License",
    "OFL": "SIL Open Font License",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "Zlib": "zlib License",
}

#: Parts of the Creative Commons licenses, in their short and long forms.
CREATIVE_COMMONS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}

#: Texts that give permission themselves; projects copy them whole or only their beginning.
TEXTS = {
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions: The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.""",
    "Zlib": """Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions""",
}


def known_wordings() -> dict[str, list[str]]:
    """The wordings of each license: its title, alone and in a usual sentence, the machine-readable line,
    and for those that have one, the text and its first fifteen words."""
    known = {name: [title, f"Licensed under the {title}, Version", f"Released under the {title}",
                    f"This work is licensed under the {title}", f"SPDX-License-Identifier: {name}"]
             for name, title in TITLES.items()}
    for name in ("AGPL", "EPL", "GPL", "LGPL", "MPL"):  # no words of their own
        known[name] += [f"under the {name}", f"under {name}"]
    for parts in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        long = "-".join(CREATIVE_COMMONS[p] for p in parts.split("-"))
        spaced = long.replace("NonC", "Non-C").replace("ShareA", "Share-A").replace("NoD", "No-D")
        known[f"CC-{parts}"] = list(dict.fromkeys([
            f"CC {parts}", f"Licensed under CC {parts}", f"creativecommons.org/licenses/{parts.lower()}", f"SPDX-License-Identifier: CC-{parts}",
            f"Creative Commons {long}", f"Creative Commons {spaced}",
            f"This work is licensed under a Creative Commons {long} International License"]))
    for name, text in TEXTS.items():
        known[name] += [text, " ".join(text.split()[:15])]
    return known


#: Words that make another license of a notice when they stand within it or are tied to its end.
OTHER_TERMS = frozenset(
    "affero alike commercial derivatives derivs except lesser library nc nd no noderivatives "
    "noderivs non noncommercial not sa share sharealike".split())

_CUE = re.compile(r"licen[cs]|copyright|permission|redistribut|spdx|creative commons|under (?:the )?[AL]?GPL"
                  r"|unencumbered", re.IGNORECASE)
_OPENS_TEXT = re.compile(r"permission|redistribut", re.IGNORECASE)
_WORD = re.compile(r"\w+")
_TIED = re.compile(r"(?:-\w+)*")
_BREAK = re.compile(r"\n[ \t\r]*\n|(?<=[.;|])\s+(?=[A-Z(©])|\n")


def _plain(text: str) -> list[str]:
    """Words in lower case; numbers are left out, since versions and years vary."""
    return [w for w in _WORD.findall(text.lower()) if not w.isdigit()]


class Scanner:
    """Ranks notices by the bytes they save as a dictionary, and confirms them word by word."""

    def __init__(self, notices: dict[str, list[str]], min_saving: float = 0.25, max_missing: float = 0.1):
        self.least, self.missing = min_saving, max_missing
        self.plain = zstandard.ZstdCompressor(level=3)
        self.notices = []
        for name, wordings in notices.items():
            for words in map(_plain, wordings):
                raw = zstandard.ZstdCompressionDict(" ".join(words).encode() + b" " * 8,
                                                    dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                self.notices.append((name, words, zstandard.ZstdCompressor(level=3, dict_data=raw)))
        self.reach = 2 * max(len(text) for wordings in notices.values() for text in wordings)

    def blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Sentences and lines that hold a cue, joined where they follow each other.

        Where a cue may open a license text, the block goes on for the length of the longest one. No
        notice reaches farther from its cue than that, so longer sentences are cut there too.
        """
        first, end, at = 0, -9, -1
        for m in _CUE.finditer(text):
            if m.start() < at:
                continue
            back = max(0, at, m.start() - self.reach)
            before = [b.end() for b in _BREAK.finditer(text, back, m.start())]
            start = before[-1] if before else back
            after = None if _OPENS_TEXT.match(m[0]) else _BREAK.search(text, m.end(), m.end() + self.reach)
            at = after.start() if after else min(len(text), m.end() + self.reach)
            if start > end + 2 or at - first > 8 * self.reach:
                if end >= 0:
                    yield first, end
                first = start
            end = at
        if end >= 0:
            yield first, end

    def _place(self, notice: list[str], words: list[str]) -> tuple[int, int, list[str], list[str]] | None:
        """First word, end, absent and added words of the notice, around its longest run in the block."""
        run = SequenceMatcher(None, notice, words, autojunk=False).find_longest_match()
        slack = 10 + int(self.missing * len(notice))  # for words added, as in "the terms of the"
        start = max(0, run.b - run.a - slack)
        near = words[start:run.b - run.a + len(notice) + slack]
        same = [m for m in SequenceMatcher(None, notice, near, autojunk=False).get_matching_blocks() if m.size]
        held = {i for m in same for i in range(m.a, m.a + m.size)}
        absent = [w for i, w in enumerate(notice) if i not in held]
        if not same or len(absent) > self.missing * len(notice):
            return None
        added = [w for m, after in pairwise(same) for w in near[m.b + m.size:after.b]]
        if added and len(notice) < 5:
            return None  # a title stands as it is
        return start + same[0].b, start + same[-1].b + same[-1].size, absent, added

    def identify(self, block: str) -> list[tuple[str, int, int, float, list[str], list[str]]]:
        """All notices that the block's wording confirms, in order: name, first character, end,
        saving, absent and added words. No two share a word; the one that saves most goes first.
        Wordings of which the block lacks too many words are not tried.
        Wording with one of ``OTHER_TERMS`` added is another license's and confirms nothing."""
        found, parts = [], [list(_WORD.finditer(block))]
        while parts:
            spans = [m for m in parts.pop() if not m[0].isdigit()]
            words = [m[0].lower() for m in spans]
            data = " ".join(words).encode()
            alone = len(self.plain.compress(data))
            present = set(words)
            ranked = sorted(((1 - len(c.compress(data)) / alone, name, notice) for name, notice, c in self.notices
                             if sum(w not in present for w in notice) <= self.missing * len(notice)),
                            key=lambda r: (-r[0], r[1], -len(r[2])))
            for saving, name, notice in ranked:
                if saving < self.least * min(1.0, len(" ".join(notice)) / max(1, len(data))):
                    continue
                place = self._place(notice, words)
                if place:
                    first, end, absent, added = place
                    tied = _TIED.match(block, spans[end - 1].end())
                    if not OTHER_TERMS.isdisjoint(added + _plain(tied[0])):
                        continue
                    found.append((name, spans[first].start(), spans[end - 1].end(), saving, absent, added))
                    parts += [part for part in (spans[:first], spans[end:])
                              if part and _CUE.search(block, part[0].start(), part[-1].end())]
                    break
        return sorted(found, key=lambda f: f[1])


def license_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """Find license notices in every whole text of ``docs`` (``doc_id``, ``text``).

    ``notices`` has the wordings of each license, by default ``known_wordings()``. Columns other than
    these two are left out; repeated rows are searched each for itself.

    Returns for each row ``doc_id`` and ``licenses``, an array of the notices in order: ``name``,
    ``first`` and ``end`` of its words (in characters, the end exclusive), ``saving``, the share of
    compressed bytes that the known wording saves, ``absent``, its words that the text lacks (up to
    a tenth), and ``added``, words that the text has in between. Documents without notices, null and
    empty texts have an empty array.
    """
    kind = ("array<struct<name: string, first: int, end: int, saving: double, absent: array<string>, "
            "added: array<string>>>")
    item = pa.struct([("name", pa.string()), ("first", pa.int32()), ("end", pa.int32()),
                      ("saving", pa.float64()), ("absent", pa.list_(pa.string())),
                      ("added", pa.list_(pa.string()))])
    wordings = notices or known_wordings()

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(wordings)
        for texts in batches:
            rows = []
            for text in texts.to_pylist():
                rows.append([{"name": name, "first": a + first, "end": a + end, "saving": saving,
                              "absent": absent, "added": added}
                             for a, b in scanner.blocks(text or "")
                             for name, first, end, saving, absent, added in scanner.identify(text[a:b])])
            yield pa.array(rows, pa.list_(item))

    return docs.select("doc_id", F.arrow_udf(scan, kind)("text").alias("licenses"))
