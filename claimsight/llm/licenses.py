"""Finds licence notices in documents by compressing text against known notices.

A stretch of text that holds a notice compresses far better when the notice is given as a
dictionary. Notices that save enough bytes are aligned with the stretch word by word, which
gives every place where they stand and the words in which these differ from them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from claimsight.llm.columns import as_document
from claimsight.llm.shingles import slices

#: Names of the GNU licences, by SPDX identifier, with their versions.
GNU = [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("AGPL-3.0", "Affero General", "3"),
    ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
]

CREATIVE_COMMONS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]

BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
               "that the following conditions are met")
BSD_COPIES = (f"{BSD_OPENING}: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
              "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
              "the following disclaimer in the documentation and/or other materials provided with the distribution.")
BSD_ADVERTISING = ("All advertising materials mentioning features or use of this software must display the following acknowledgement: "
                   "This product includes software developed by the organization.")
BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission.")

#: Usual wording of notices, by SPDX identifier. A licence can have several.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    *((i, f"This work is licensed under the GNU {name} Public License, version {version}.") for i, name, version in GNU),
    *((i, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
          f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at your "
          "option) any later version.") for i, name, version in GNU),
    *((i, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
          f"Public License version {version} as published by the Free Software Foundation.") for i, name, version in GNU),
    # The opening alone doesn't tell which of the BSD licences it is.
    ("LicenseRef-BSD", BSD_OPENING),
    ("BSD-2-Clause", BSD_COPIES),
    ("BSD-3-Clause", f"{BSD_COPIES} {BSD_NAMES}"),
    ("BSD-4-Clause", f"{BSD_COPIES} {BSD_ADVERTISING} {BSD_NAMES}"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.") for code, _ in CREATIVE_COMMONS),
    *((f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for code, name in CREATIVE_COMMONS),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
]

#: Words that tell a licence from others with nearly the same wording.
NAMES = {"mit", "apache", "affero", "lesser", "mozilla", "nc", "nd", "sa", "attribution", "noncommercial", "noderivatives", "noderivs", "sharealike"}

#: Parts of words, in lower case, of which every notice has some. Only text near them is compared.
MARKS = ("licen", "permission", "permitted", "software", "waived")

WORD = re.compile(r"\w+(?:[.+]+\w+)*")
VERSION = re.compile(r"v?\d(\.\d+)*")


class Match(NamedTuple):
    begin: int
    end: int
    license: str
    saved: float
    missing: list[str]
    added: list[str]


class NoticeFinder:
    """Compares text with `notices` (identifier, wording), word by word and across line breaks."""

    def __init__(self, notices: list[tuple[str, str]], least_saved: float = 0.1, least_alike: float = 0.8):
        self.least_saved, self.least_alike = least_saved, least_alike
        self.plain = zstandard.ZstdCompressor(level=12, write_content_size=False)
        self.notices = []
        for license_id, wording in notices:
            words = WORD.findall(wording.lower())
            data = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.notices.append((license_id, words, zstandard.ZstdCompressor(level=12, dict_data=data, write_content_size=False, write_dict_id=False)))

    def find(self, text: str) -> list[Match]:
        """All notices in `text`, in order, with positions in code points. Of overlapping ones the fullest counts."""
        lowered = text.lower()
        if not any(mark in lowered for mark in MARKS):
            return []
        places = [m.span() for m in WORD.finditer(text)]
        words = [text[begin:end].lower() for begin, end in places]
        marked = [k for k, word in enumerate(words) if any(mark in word for mark in MARKS)]
        alone: dict[tuple[int, int], int] = {}
        found = []
        for license_id, own, packer in self.notices:
            # Stretches overlap by the longest span that a notice can have, so each notice lies whole in one.
            reach = int(len(own) * (2 - self.least_alike)) + 1
            for k in sorted({max(m // reach - back, 0) for m in marked for back in (0, 1)}):
                first, last = k * reach, (k + 2) * reach
                data = " ".join(words[first:last]).encode()
                if (first, last) not in alone:
                    alone[first, last] = len(self.plain.compress(data))
                size = alone[first, last]
                saved = (size - len(packer.compress(data))) / min(size, len(" ".join(own)) + 8)
                if saved < self.least_saved:
                    continue
                for begin, end, missing, added in self._places(own, words[first:last]):
                    if not self._is_other(license_id, own, missing, added):
                        match = Match(places[first + begin][0], places[first + end - 1][1], license_id, saved, missing, added)
                        found.append((2 * len(missing) + len(added) - len(own), match))
        kept: list[Match] = []
        for _, match in sorted(found):
            if not any(match.begin < other.end and other.begin < match.end for other in kept):
                kept.append(match)
        return sorted(kept)

    @staticmethod
    def _is_other(license_id: str, own: list[str], missing: list[str], added: list[str]) -> bool:
        """Whether a version or name differs: that is another licence, however alike the rest is."""
        versioned = any(VERSION.fullmatch(w) for w in own)
        return any(any(c.isdigit() for c in w) or w in NAMES or w in license_id.lower().split("-") for w in missing) \
            or any(w in NAMES or versioned and VERSION.fullmatch(w) for w in added)

    def _places(self, own: list[str], words: list[str]) -> Iterator[tuple[int, int, list[str], list[str]]]:
        """(begin, end, missing, added) of each place in `words` that is alike enough to `own`, without overlaps.

        `costs[i][j]` is the least number of missing and added words with which the first i
        words of `own` end before word j.
        """
        numbers = {word: k for k, word in enumerate(own)}
        codes = np.array([numbers.get(word, -1) for word in words])
        columns = np.arange(len(words) + 1)
        costs = [np.zeros(len(words) + 1, int)]
        for word in own:
            row = costs[-1] + 1
            row[1:] = np.where(codes == numbers[word], costs[-1][:-1], row[1:])
            costs.append(np.minimum.accumulate(row - columns) + columns)
        taken: list[tuple[int, int]] = []
        for end in np.argsort(costs[-1], kind="stable").tolist():
            if 1 - costs[-1][end] / len(own) < self.least_alike:
                return
            i, j, missing, added = len(own), end, [], []
            while i:
                if j and own[i - 1] == words[j - 1]:
                    i, j = i - 1, j - 1
                elif costs[i][j] == costs[i - 1][j] + 1:
                    i -= 1
                    missing.append(own[i])
                else:
                    j -= 1
                    added.append(words[j])
            if not any(j < last and first < end for first, last in taken):
                taken.append((j, end))
                yield j, end, missing[::-1], added[::-1]


@lru_cache(1)
def _finder(notices: tuple[tuple[str, str], ...]) -> NoticeFinder:
    return NoticeFinder(list(notices))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """(doc_id, notices): the licence notices of each document, in order; none for a null or empty text."""
    wanted = tuple(notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.list_(pa.string())
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("license", pa.string()),
                                   ("saved", pa.float64()), ("missing", words), ("added", words)]))
        finder = _finder(wanted)
        for batch in batches:
            for part in slices(batch):
                found = [[m._asdict() for m in finder.find(text)] for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, kind)], ["doc_id", "notices"])

    return as_document(docs).select("doc_id", "text").mapInArrow(
        scan, "doc_id long, notices array<struct<begin int, end int, license string, saved double, missing array<string>, added array<string>>>")
