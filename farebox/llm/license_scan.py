"""Finding licence notices in texts.

The known notices are templates.  Texts are cut into overlapping windows, sized so that
every occurrence of a template lies whole in one of them.  A window whose MinHash
agrees with that of a template in any band is a candidate, and only there the
shingles of the template are looked up one by one.  With ``BANDS`` bands of one row,
a window that holds four fifths of a template is missed with a probability below
one in a million (see ``miss_probability``).
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import read_table

SHINGLE = 5
CONTAINED = 0.8
BANDS = 80
EDGES = bytes(range(33)) + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _gnu_notices() -> list[tuple[str, str]]:
    """The notices of the GNU licences, in short and as file headers."""
    notices = []
    for name, kind, version in [
        ("GPL-2.0", "General", "2"),
        ("GPL-3.0", "General", "3"),
        ("LGPL-2.0", "Library General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"),
        ("AGPL-3.0", "Affero General", "3"),
    ]:
        for number in dict.fromkeys([f"version {version}", f"version {version[0]}.{version[2:] or 0}", f"v{version}", f"v{version[0]}.{version[2:] or 0}"]):
            notices += [(name, f"under {terms}the GNU {kind} Public License {number}") for terms in ("", "the terms of ")]
        start = f"is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
        notices.append((name, f"{start} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."))
        notices.append((name, f"{start} version {version} as published by the Free Software Foundation"))
    return notices


def _creative_commons_notices() -> list[tuple[str, str]]:
    """The names that notices of the Creative Commons licences give, of at least five words."""
    kinds = {
        "BY": "Attribution",
        "BY-SA": "Attribution-ShareAlike",
        "BY-NC": "Attribution-NonCommercial",
        "BY-ND": "Attribution-NoDerivatives",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }
    notices = []
    for short, kind in kinds.items():
        for version, scope in [("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")]:
            if version < "4.0":
                kind = kind.replace("NoDerivatives", "NoDerivs")
            name = f"CC-{short}-{version}"
            notices += [(name, f"Creative Commons {kind} {version} {end}") for end in (scope, "License")]
            notices += [(name, f"{article} Creative Commons {kind} {version}") for article in ("a", "the", "under")]
            notices += [(name, f"{verb} under {cc} {version}") for verb in ("licensed", "released") for cc in (f"CC {short}", f"the CC {short}")]
            notices += [(name, f"{verb} under {article} CC-{short} {version}") for verb in ("licensed", "released") for article in ("a", "the")]
    return notices


_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_CLAUSES = [
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
]


def _bsd_notices() -> list[tuple[str, str]]:
    """The conditions of the BSD licences, listed with numbers or without."""
    return [
        (f"BSD-{n}-Clause", " ".join([_BSD, *(f"{i}. {c}" if numbered else c for i, c in enumerate(_BSD_CLAUSES[:n], 1))]))
        for n in (2, 3)
        for numbered in (True, False)
    ]


#: Public licence notices and the standard headers that projects put in their files.
#: The BSD licences share their first sentence, which by itself only tells the family.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *[("MIT", f"{verb} under the MIT License") for verb in ("distributed", "available", "provided")],
    ("MIT", "under the terms of the MIT License"),
    *[("Apache-2.0", f"under {terms}the Apache License{version} 2.0") for terms in ("", "the terms of ") for version in (" Version", "")],
    ("Apache-1.1", "under the Apache Software License, Version 1.1"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    *[("ISC", f"{verb} under the ISC License") for verb in ("licensed", "released", "distributed")],
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    *[("CC0-1.0", text) for text in ("Creative Commons CC0 1.0 Universal", "under the CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "licensed under CC0 1.0 Universal")],
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."),
    *[("MPL-2.0", f"under {terms}the Mozilla Public License{version} 2.0") for terms in ("", "the terms of ") for version in (" Version", "")],
    *[(f"EPL-{v}", f"under the terms of the Eclipse Public License v{dot}{v}") for v in ("1.0", "2.0") for dot in ("", ". ")],
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"),
    *_bsd_notices(),
    *_gnu_notices(),
    *_creative_commons_notices(),
]

_ODD = np.random.default_rng(0).integers(0, 1 << 63, BANDS, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def miss_probability(shingles: int, window: int) -> float:
    """The chance that no band retrieves a template of which a window holds ``CONTAINED``."""
    common = CONTAINED * shingles
    return (1 - common / (window + shingles - common)) ** BANDS


def placed_words(text: str) -> tuple[list[bytes], list[int]]:
    """The words of a text in lower case, without punctuation at their edges, and the place of each.

    Punctuation that stands alone, such as the comment mark before each line of a file header,
    is no word but counts in the places.
    """
    stripped = [w.strip(EDGES) for w in text.encode().lower().split()]
    places = [i for i, w in enumerate(stripped) if w]
    return [stripped[i] for i in places], places


def words_of(text: str) -> list[bytes]:
    """The words of a text as ``placed_words`` gives them."""
    return placed_words(text)[0]


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """A hash for every run of five words, in order; fewer words make one shingle."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), np.uint64, len(words))
    span = min(SHINGLE, len(words))
    total = np.zeros(max(len(words) - span + 1, 0) if words else 0, np.uint64)
    for i in range(span):
        total = (total ^ (total >> np.uint64(31))) * _PLACE + hashes[i : i + len(total)]
    return total


def version_words(words: list[bytes]) -> set[bytes]:
    """The words that tell the version of a licence: numbers with a point or a ``v``, and those after "version"."""
    return {w for before, w in zip([b"", *words], words) if re.fullmatch(rb"v?\d+(\.\d+)+|v\d+", w) or before == b"version" and w.isdigit()}


class TemplateIndex:
    """Templates by size, with their MinHashes; small and fixed, whatever the corpus."""

    def __init__(self, templates: list[tuple[str, str]]) -> None:
        self.names = [name for name, _ in templates]
        words = [words_of(text) for _, text in templates]
        self.versions = list(map(version_words, words))
        found = [np.unique(shingle_hashes(w), return_index=True) for w in words]
        self.shingles = [hashes for hashes, _ in found]
        self.offsets = [first for _, first in found]  # where in the template each shingle stands
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.shingles]))
        self.by_size: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            size = 1 << (max(len(w) - SHINGLE, 0)).bit_length()  # shingles, rounded up to a power of two
            self.by_size.setdefault(size, []).append(i)
        self.minima = [(s[None] * _ODD[:, None]).min(axis=1) for s in self.shingles]

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Template, start and end of every window (in shingles) that shares a band with a template.

        Windows are two blocks long and start at every block.  Only those with a shingle of some template count.
        """
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hits = np.flatnonzero(self.known[place] == hashes) if len(self.known) else place[:0]
        if not len(hits):
            return
        for size, members in self.by_size.items():
            minima = np.stack([self.minima[i] for i in members])
            block = np.unique(hits // size)
            starts = np.unique(np.r_[block, np.maximum(block - 1, 0)])
            step = max(1, 8192 // size)
            for at in range(0, len(starts), step):  # bounds the memory of a long text
                some = starts[at : at + step]
                where = some[:, None] * size + np.arange(2 * size)
                part = hashes[np.minimum(where, len(hashes) - 1)]
                for start, window in zip(some.tolist(), part):
                    low = (window[None] * _ODD[:, None]).min(axis=1)
                    for m in np.flatnonzero((minima == low).any(axis=1)).tolist():
                        yield members[m], start * size, (start + 2) * size

    def occurrences(self, i: int, hashes: np.ndarray, start: int, end: int) -> Iterator[tuple[int, int, float]]:
        """First and last shingle and containment of each stretch that runs once through template ``i``."""
        wanted = self.shingles[i]
        place = np.minimum(np.searchsorted(wanted, hashes[start:end]), len(wanted) - 1)
        at = np.flatnonzero(wanted[place] == hashes[start:end])
        offset = self.offsets[i][place[at]]
        # Another occurrence starts where the template begins anew, or after a gap of its length.
        anew = (np.diff(offset) <= -len(wanted) / 2) | (np.diff(at) > max(len(wanted), SHINGLE)) | (len(wanted) == 1)
        for part in np.split(np.arange(len(at)), np.flatnonzero(anew) + 1):
            if len(part):
                yield start + int(at[part[0]]), start + int(at[part[-1]]), len(np.unique(offset[part])) / len(wanted)

    def matches(self, words: list[bytes]) -> list[tuple[int, int, int, float]]:
        """Template, first and last shingle, and containment of every verified match, in order of the text.

        The words that tell the template's version must be there.  Where matches overlap, the one
        with the most shingles of its template stays, and of those the best contained.
        """
        hashes = shingle_hashes(words)
        regions: dict[int, list[list[int]]] = {}
        for i, start, end in sorted(self.candidates(hashes)):
            spans = regions.setdefault(i, [])
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(end, spans[-1][1])
            else:
                spans.append([start, end])
        found = [
            (-round(share * len(self.shingles[i])), -share, i, first, last)
            for i, spans in regions.items()
            for start, end in spans
            for first, last, share in self.occurrences(i, hashes, start, end)
            if share >= CONTAINED and self.versions[i] <= set(words[first : last + SHINGLE])
        ]
        kept: list[tuple[int, int, int, float]] = []  # in order of the text, without overlaps
        for _, share, i, first, last in sorted(found):
            at = bisect_left(kept, first - SHINGLE + 1, key=lambda m: m[2])  # the first match with words from here on
            if at == len(kept) or kept[at][1] >= last + SHINGLE:
                kept.insert(at, (i, first, last, -share))
        return kept


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Every licence notice in ``docs``: ``doc_id``, ``license``, ``template``, ``start``, ``end``, ``containment``.

    ``template`` is the place in ``templates``, ``start`` and ``end`` bound the notice in
    code points, and ``containment`` is the share of the template's five-word shingles
    found there, at least 0.8.  Of overlapping notices the fullest counts.  Texts without a notice, NULL texts and empty ones give no row.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                words, at = placed_words(text)
                matches = index.matches(words)
                if matches:
                    spans = [m.span() for m in re.finditer(r"[^\x20\x09-\x0d]+", text)]
                    places = [spans[i] for i in at]
                    for i, first, last, share in matches:
                        end = places[min(last + SHINGLE, len(places)) - 1][1]
                        found.append((doc_id, index.names[i], i, places[first][0], end, share))
            if found:
                types = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.float64()]
                names = ["doc_id", "license", "template", "start", "end", "containment"]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found), types)), names)

    schema = "doc_id long, license string, template int, start long, end long, containment double"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All licence notices in the documents of the corpus."""
    return scan_licenses(read_table(spark, folder, "documents"))
