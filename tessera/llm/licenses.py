"""License notices in texts, found by patience alignment with known wordings.

Two sequences of words are aligned on the words that occur once in both: the
longest run of them in the same order stays fixed, and the gaps between are
aligned the same way, down to gaps without such words. Equal words next to a fixed
one join it. The share of the wording's words that are aligned is its coverage.

Words in [brackets] tell a licence from its versions and variants. They have to stand
in the text one after the other, and only the words around them are aligned. A wording
without brackets can reach the needed coverage only where a minimum of its word pairs
stands on nearly the same diagonal, which finds the places to align in texts of any length.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_arrow, pieces
from tessera.llm.words import PUNCTUATION, hash_words, ngram_runs

COVERAGE = 0.8

# Words that notices use for one another.
ALIKE = {"licensed": "licenced released distributed published available provided offered covered", "license": "licence"}

# How notices name a licence, and the dates in the titles of its versions.
GNU = {
    "gpl": (["GNU General Public License", "General Public License", "GNU GPL", "GPL"], {"2": "June 1991", "3": "29 June 2007"}),
    "lgpl": (["GNU Lesser General Public License", "GNU Library General Public License", "Lesser General Public License", "GNU LGPL", "LGPL"],
             {"2": "June 1991", "2.1": "February 1999", "3": "29 June 2007"}),
    "agpl": (["GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL"], {"3": "19 November 2007"}),
}
NAMES = {
    "mit": ["MIT License", "Expat License", "MIT/X11 License", "MIT open source license"],
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache-2.0", "Apache Software License 2.0",
                   "Apache Software License, Version 2.0", "Apache 2", "Apache v2"],
    "bsd": ["BSD License", "BSD-style license"],
    "bsd-2-clause": ["BSD 2-Clause", "2-Clause BSD", "two-clause BSD", "Simplified BSD", "FreeBSD License"],
    "bsd-3-clause": ["BSD 3-Clause", "3-Clause BSD", "three-clause BSD", "New BSD", "Modified BSD", "Revised BSD"],
    "isc": ["ISC License", "ISC"],
    "mpl-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "Mozilla Public License v1.1", "MPL 1.1", "MPL v1.1"],
    "mpl-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0", "MPL 2.0", "MPL v2.0", "MPLv2"],
    "epl-1.0": ["Eclipse Public License, Version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0", "EPL 1.0"],
    "epl-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "EPL 2.0"],
    "bsl-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "unlicense": ["Unlicense"],
    "zlib": ["zlib License", "zlib/libpng License"],
    "cc0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"],
}
CREATIVE_COMMONS = {
    "by": ["Attribution"], "by-sa": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "by-nd": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
    "by-nc": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "by-nc-sa": ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike", "Attribution-Non-Commercial-Share Alike"],
    "by-nc-nd": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs",
                 "Attribution-Noncommercial-No Derivative Works"],
}

_GNU_HEADER = "you can redistribute it and/or modify it under the terms of the "
_PERMISSION = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "


def usual_wordings() -> dict[str, list[str]]:
    """Notices, headers and titles of common licences, by identifier.

    A notice that names no known version counts for the family, such as "gpl".
    """
    known = {
        "mit": [
            "Released under the [MIT License].",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
            "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
            "[Licensed under MIT]", "[or the MIT License]", "[or MIT License]",
        ],
        "apache-2.0": ["Licensed under the [Apache License, Version 2.0].", "[Apache License Version 2.0, January 2004]"],
        "gpl-3.0": ["This work is licensed under the [GNU General Public License, version 3]."],
        "cc-by-nc-4.0": ["Licensed under [CC BY-NC 4.0]."],
        "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                "the following conditions are met"],
        "bsd-3-clause": ["Neither the name of the copyright holder nor the names of its contributors may be used to [endorse or promote "
                         "products derived from this software without specific prior written permission]"],
        "isc": [f"{_PERMISSION} [granted, provided that the above copyright notice] and this permission notice appear in all copies"],
        "0bsd": [f"{_PERMISSION} [granted. The software is provided as is]"],
        "mpl-1.1": ["The contents of this file are [subject to the Mozilla Public License Version 1.1]"],
        "mpl-2.0": ["This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]."],
        "unlicense": ["This is free and unencumbered software released into the public domain"],
        "zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, "
                 "and to alter it and redistribute it freely, subject to the following restrictions"],
        "cc0-1.0": ["[CC0 1.0 Universal]"],
    }
    names = {key: list(values) for key, values in NAMES.items()}
    for family, (titles, versions) in GNU.items():
        names[family] = titles
        for version, date in versions.items():
            key = f"{family}-{version if '.' in version else version + '.0'}"
            names[key] = [name for title in titles for name in (
                f"{title} version {version}", f"{title} v{version}", f"{title} {version}", f"{title}v{version}",
                f"version {version} of the {title}")]
            for title in titles[:2]:
                known.setdefault(key, []).extend([
                    f"[{title} Version {version}, {date}]", f"{_GNU_HEADER} [{title} version {version}] as published by the Free Software Foundation",
                    *[f"{_GNU_HEADER} [{title} as published by the Free Software Foundation, {either}version {version}]" for either in ("", "either ")]])
    for terms, titles in CREATIVE_COMMONS.items():
        for version in ("", "1.0", "2.0", "2.5", "3.0", "4.0"):
            key = f"cc-{terms}-{version}".rstrip("-")
            names[key] = [f"{name} {version}" for name in (f"CC {terms}", *[f"Creative Commons {title}" for title in titles])]
            known.setdefault(key, []).append(f"[creativecommons.org/licenses/{terms}/{version}]")
    for key, values in names.items():
        notices = [f"Licensed [under {link} {name}]" for name in values for link in ("", "the", "a", "the terms of the")]
        known[key] = known.get(key, []) + notices + [f"[SPDX-License-Identifier: {key}]"]
    return known


WORDINGS = usual_wordings()


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Positions of words of ``a`` and ``b`` that patience alignment pairs up, in order."""
    pairs, waiting = [], [(0, len(a), 0, len(b))]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {word: k for k, word in enumerate(b[b0:b1], b0) if in_b[word] == 1}
        fixed = longest_rising([(k, place[word]) for k, word in enumerate(a[a0:a1], a0) if in_a[word] == 1 and word in place])
        if fixed:
            pairs.extend(fixed)
            edges = [(a0 - 1, b0 - 1), *fixed, (a1, b1)]
            waiting.extend((p + 1, q, r + 1, s) for (p, r), (q, s) in zip(edges[:-1], edges[1:]))
    return sorted(pairs)


def longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second members rise."""
    tops: list[int] = []
    last: list[int] = []
    back: list[int] = []
    for k, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        back.append(last[pile - 1] if pile else -1)
        tops[pile : pile + 1], last[pile : pile + 1] = [value], [k]
    found, k = [], last[-1] if last else -1
    while k >= 0:
        found.append(pairs[k])
        k = back[k]
    return found[::-1]


def _hashes(text: str) -> np.ndarray:
    return hash_words(pa.array([text]), gaps=PUNCTUATION).hashes


_ALIKE = sorted((int(_hashes(other)[0]), int(_hashes(word)[0])) for word, others in ALIKE.items() for other in others.split())
_OTHERS, _USUAL = (np.array(column, np.uint64) for column in zip(*_ALIKE))


def _usual(hashes: np.ndarray) -> np.ndarray:
    """The words with those that notices use for one another made equal."""
    at = np.minimum(np.searchsorted(_OTHERS, hashes), len(_OTHERS) - 1)
    return np.where(_OTHERS[at] == hashes, _USUAL[at], hashes)


class Wording:
    """One known notice, ready to be looked for."""

    def __init__(self, license_: str, text: str, coverage: float):
        self.license = license_
        before, _, rest = text.partition("[")
        telling, _, after = rest.partition("]")
        self.before, self.telling, self.after = (_usual(_hashes(part)) for part in (before, telling, after))
        self.words = np.concatenate([self.before, self.telling, self.after])
        runs = ngram_runs(self.words, 2)
        order = np.argsort(runs)
        self.pairs, self.offsets = runs[order], order
        lost = int((1 - coverage) * len(self.words) + 1e-9)
        self.least_pairs = max(1, len(runs) - 2 * lost)

    def places(self, runs: np.ndarray) -> list[tuple[int, int]]:
        """Stretches of the text that hold enough of the wording's word pairs to be worth aligning."""
        first = np.searchsorted(self.pairs, runs)
        often = np.searchsorted(self.pairs, runs, "right") - first
        at = np.flatnonzero(often)
        diagonals = np.sort(np.concatenate([at[often[at] > k] - self.offsets[first[at[often[at] > k]] + k] for k in range(often.max(initial=0))] or [at]))
        slack = len(self.words) // 2
        cuts = np.flatnonzero(np.diff(diagonals) > slack) + 1
        return [(int(group[0]), int(group[-1]) + len(self.words)) for group in np.split(diagonals, cuts) if len(group) >= self.least_pairs]

    def align_around(self, hashes: np.ndarray, at: int, begin: int, end: int) -> list[int]:
        """Aligned positions within a text from ``begin`` to ``end`` that has the telling words at ``at``; none if it has not."""
        after = at + len(self.telling)
        if at < begin or after > end or not np.array_equal(hashes[at:after], self.telling):
            return []
        first, last = max(begin, at - len(self.before) * 3 // 2), min(end, after + len(self.after) * 3 // 2)
        return [*[first + a for a, _ in align(hashes[first:at].tolist(), self.before.tolist())], *range(at, after),
                *[after + a for a, _ in align(hashes[after:last].tolist(), self.after.tolist())]]


class Wordings:
    """All known notices. Those with telling words are found by the rarest pair of these."""

    def __init__(self, known: dict[str, list[str]], coverage: float):
        wordings = [Wording(name, text, coverage) for name, texts in known.items() for text in texts]
        self.coverage, self.plain = coverage, [w for w in wordings if len(w.telling) < 2]
        told = [w for w in wordings if len(w.telling) >= 2]
        words = Counter(word for w in told for word in w.telling.tolist())
        self.by_pair: dict[int, list[tuple[Wording, int]]] = {}
        for wording in told:
            often = [words[word] for word in wording.telling.tolist()]
            offset = min(range(len(often) - 1), key=lambda k: often[k] + often[k + 1])
            self.by_pair.setdefault(int(ngram_runs(wording.telling[offset : offset + 2], 2)[0]), []).append((wording, offset))
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[[pair & 0xFFFF for pair in self.by_pair]] = True

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, str, float, int, int]]:
        """Row, license, coverage, first word and length of every notice; of notices that overlap, the one with the most words."""
        runs, found = ngram_runs(hashes, 2), []

        def add(row: int, wording: Wording, at: list[int]) -> None:
            if at and len(at) / len(wording.words) >= self.coverage:
                found.append((row, at[0], -len(at), at[-1], len(at) / len(wording.words), wording.license))

        for wording in self.plain:
            for begin, end in wording.places(runs):
                middle = min(max(0, (begin + end) // 2), len(hashes) - 1)
                row = int(np.searchsorted(bounds, middle, "right")) - 1
                begin, end = max(begin, int(bounds[row])), min(end, int(bounds[row + 1]))
                add(row, wording, [begin + a for a, _ in align(hashes[begin:end].tolist(), wording.words.tolist())])
        for place in np.flatnonzero(self.maybe[runs & np.uint64(0xFFFF)]).tolist():
            for wording, offset in self.by_pair.get(int(runs[place]), ()):
                row = int(np.searchsorted(bounds, place, "right")) - 1
                add(row, wording, wording.align_around(hashes, place - offset, int(bounds[row]), int(bounds[row + 1])))
        notices: list[tuple] = []
        for notice in sorted(found):
            if notices and notices[-1][0] == notice[0] and notice[1] <= notices[-1][3]:
                if notice[2] >= notices[-1][2]:
                    continue
                notices.pop()
            notices.append(notice)
        return [(row, name, share, int(first - bounds[row]), last - first + 1) for row, first, _, last, share, name in notices]


def _scan(batches, wordings: Wordings):
    for batch in pieces(batches, "text", 2 << 20):
        words = hash_words(batch.column("text"), gaps=PUNCTUATION)
        columns = list(zip(*wordings.find(_usual(words.hashes), words.bounds))) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(columns[0], pa.int64())),
             *[pa.array(c, kind) for c, kind in zip(columns[1:], (pa.string(), pa.float64(), pa.int64(), pa.int64()))]],
            ["doc_id", "license", "coverage", "first_word", "n_words"])


def scan_licenses(docs: DataFrame, wordings: dict[str, list[str]] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """License notices in every whole text, in any letter case and punctuation.

    Needs doc_id and text, ignores other columns. Returns one row for each
    license that a document names: its best coverage, where that notice begins (in
    words), its length, and how many notices there are. Null and empty texts name none.
    """
    known = Wordings(wordings or WORDINGS, coverage)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = map_arrow(rows, lambda batches: _scan(batches, known),
                      "doc_id long, license string, coverage double, first_word long, n_words long")
    best = F.max(F.struct("coverage", (-F.col("first_word")).alias("back"), "n_words")).alias("best")
    return found.groupBy("doc_id", "license").agg(best, F.count(F.lit(1)).alias("n_notices")).select(
        "doc_id", "license", "best.coverage", (-F.col("best.back")).alias("first_word"), "best.n_words", "n_notices")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in the whole ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
