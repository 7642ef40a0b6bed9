"""License texts and notices in documents, with coverage and place.

Templates and documents are read as words. Word triples of the templates are
hashed and winnowed into an inverted index; a document that shares enough of a
template's fingerprints along near diagonals is a candidate, and a banded
alignment measures how much of the template it holds and where.

Short licenses stand here whole. Long ones are read from a folder with one text
file each, by default the one in which Debian systems keep them.
"""

from __future__ import annotations

import collections
import functools
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from userloom.llm.batches import documents_text, map_batches

GRAM, WINDOW = 3, 2
COVERAGE = 0.8
BAND = 12
SYSTEM_TEXTS = "/usr/share/common-licenses"

# License texts in common use, without their copyright lines.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS",
WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
the documentation and/or other materials provided with the distribution.""",
    "LGPL-2.1": """This library is free software; you can redistribute it and/or modify it under the terms of
the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of
the License, or""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to
copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
}
TEXTS["BSD-3-Clause"] = TEXTS["BSD-2-Clause"] + """ Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific prior
written permission."""
# What follows these parts where the license or notice is given whole.
ENDINGS = {
    "MIT": """IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE
USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "Apache-2.0": """http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
limitations under the License.""",
    "Unlicense": """In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the benefit of the public
at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer to
https://unlicense.org""",
}
ENDINGS["BSD-3-Clause"] = ENDINGS["BSD-2-Clause"]
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}
General Public License as published by the Free Software Foundation, either version {1} of the License, or"""
# Names by which one-line notices call a license.
NAMES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "Unlicense": ["Unlicense"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"], "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1"],
}
NOTICES = ("Licensed under the {}", "Licensed under {}", "Released under the {}", "Released under {}",
           "Distributed under the {}")


@dataclass(frozen=True)
class Template:
    """One license text or notice."""

    license: str
    text: str


def texts_in(folder: str) -> list[Template]:
    """The license texts of a folder, one in each file named like ``GPL-3`` or
    ``Apache-2.0``; other files are left out, and a missing folder holds none."""
    named = [(re.fullmatch(r"(.+-\d+)(\.\d+)?", p.name), p) for p in sorted(Path(folder).glob("*")) if not p.is_symlink()]
    return [Template(name[1] + (name[2] or ".0"), p.read_text("utf-8", "replace")) for name, p in named if name]


def templates(folder: str = SYSTEM_TEXTS) -> tuple[Template, ...]:
    """All texts, those of ``folder``, and the one-line notices made from the names."""
    out = [Template(k, v) for k, v in TEXTS.items()] + texts_in(folder)
    out += [Template(k, f"{TEXTS[k]} {v}") for k, v in ENDINGS.items()]
    names = {k: list(v) for k, v in NAMES.items()}
    for number in "23":
        for short, word in (("GPL", ""), ("LGPL", "Lesser"), ("AGPL", "Affero")):
            out.append(Template(f"{short}-{number}.0", _GNU.format(word, number)))
            full = " ".join(f"GNU {word} General Public License".split())
            names[f"{short}-{number}.0"] = [f"{full}, version {number}", f"{full} v{number}"]
    for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for number in ("3.0", "4.0"):
            names[f"CC-{terms}-{number}"] = [f"CC {terms} {number}"]
    return (*out, *(Template(k, n.format(name)) for k, v in names.items() for name in v for n in NOTICES))


_WORD = re.compile(r"\w+")


def _grams(ids: np.ndarray) -> np.ndarray:
    """Hash of each run of ``GRAM`` words; 0 where a word is in no template."""
    if len(ids) < GRAM:
        return np.zeros(0, "u8")
    parts = [ids[i:len(ids) - GRAM + 1 + i].astype("u8") for i in range(GRAM)]
    known = np.logical_and.reduce([p > 0 for p in parts])
    mixed = sum(p * np.uint64(0x9E3779B97F4A7C15 >> 7 * i | 1) for i, p in enumerate(parts))
    return np.where(known, (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9) | np.uint64(1), 0)


def _winnowed(hashes: np.ndarray) -> np.ndarray:
    """Places of the least hash in each window (the last of equals)."""
    if len(hashes) <= WINDOW:
        return np.arange(len(hashes))[-1:] if len(hashes) else np.zeros(0, "i8")
    views = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    return np.unique(np.arange(len(views)) + WINDOW - 1 - np.argmin(views[:, ::-1], axis=1))


def align(template: np.ndarray, words: np.ndarray, band: int = BAND) -> tuple[int, int, int]:
    """(matched words, first, end): the longest common word sequence near the
    diagonal of two word arrays, and its place in the second."""
    # A cell holds the matched words and, in its low half, where they begin; the greater is
    # the better: more words, then a later begin. Cell n of a row is the place i - band + n.
    width, low = 3 * band + 1, (1 << 32) - 1
    padded = np.full(len(template) + width, -1, "i8")
    inside = words[:len(template) + width - band]
    padded[band:band + len(inside)] = inside
    row = np.zeros(width, "i8")
    begins = np.arange(len(padded), dtype="i8") - band
    for i, word in enumerate(template.tolist()):
        before = row
        above = np.append(before[1:], before[-1]) if i else before
        hit = padded[i:i + width] == word
        row = above
        if hit.any():
            grown = np.where(before >> 32 > 0, before, begins[i:i + width]) + (1 << 32)
            row = np.maximum.accumulate(np.where(hit, np.maximum(above, grown), above))
    matched = int(row[-1] >> 32)
    if not matched:
        return 0, 0, 0
    last = int(np.argmax(row >> 32 == matched))
    return matched, int(row[last] & low), len(template) - 1 - band + last + 1


class LicenseIndex:
    """Word numbers and the inverted index of winnowed fingerprints of templates."""

    def __init__(self, known: tuple[Template, ...]):
        self.known = known
        words = [_WORD.findall(t.text.lower()) for t in known]
        self.numbers = {w: n + 1 for n, w in enumerate(sorted(set().union(*words)))}
        self.ids = [np.array([self.numbers[w] for w in ws], "i8") for ws in words]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for n, ids in enumerate(self.ids):
            grams = _grams(ids)
            # Winnowing finds every run of GRAM + WINDOW - 1 words; shorter notices keep all places.
            kept = _winnowed(grams) if len(ids) >= 2 * (GRAM + WINDOW) else np.arange(len(grams))
            for place in kept.tolist():
                self.places.setdefault(int(grams[place]), []).append((n, place))
        # A fifth of a template may be missing, and shift what follows.
        self.bands = [max(BAND, len(ids) // 5) for ids in self.ids]
        self.values = np.array(sorted(self.places), "u8")

    def find(self, text: str, coverage: float) -> list[tuple[str, float, int, int, int]]:
        """(license, coverage, matched words, start, end) of each place in a text."""
        lower = text.lower()
        if len(lower) != len(text):  # some capitals have a longer small form; places must stay
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        ids = np.array([self.numbers.get(w, 0) for w in _WORD.findall(lower)], "i8")
        hashes = _grams(ids)
        near = np.flatnonzero(hashes)
        if not len(near):
            return []
        chosen = []
        for run in np.split(near, np.flatnonzero(np.diff(near) > 1) + 1):
            chosen.append(run[_winnowed(hashes[run])])
        chosen = np.concatenate(chosen)
        at = np.minimum(np.searchsorted(self.values, hashes[chosen]), len(self.values) - 1)
        chosen = chosen[self.values[at] == hashes[chosen]]
        votes: collections.Counter[tuple[int, int]] = collections.Counter()
        for place in chosen.tolist():
            for n, at in self.places[int(hashes[place])]:
                near_diagonal = (place - at) // self.bands[n]
                votes[n, near_diagonal] += 1
                votes[n, near_diagonal - 1] += 1
        found = []
        for (n, diagonal), count in votes.items():
            size, band = len(self.ids[n]), self.bands[n]
            # With a share of (1 - coverage) of the words changed, at least this many fingerprints are left.
            if count < (size * (1 - (GRAM + WINDOW - 1) * (1 - coverage)) - GRAM) / WINDOW:
                continue
            first = max(0, diagonal * band)
            window = ids[first:first + size + 3 * band]
            if np.isin(self.ids[n], window, kind="table").mean() < coverage:
                continue
            matched, a, b = align(self.ids[n], window, band)
            if matched >= coverage * size and b - a <= size / coverage:
                found.append((matched, matched / size, n, first + a, first + b))
        if not found:
            return []
        spans = [m.span() for m in _WORD.finditer(lower)]
        out, taken = [], []
        for matched, share, n, a, b in sorted(found, key=lambda f: (-f[0] * f[1] ** 3, f[2], f[3])):
            if all(b <= x or a >= y for x, y in taken):
                taken.append((a, b))
                out.append((self.known[n].license, share, matched, spans[a][0], spans[b - 1][1]))
        return sorted(out, key=lambda f: f[3])


@functools.lru_cache(maxsize=2)
def _index(known: tuple[Template, ...]) -> LicenseIndex:
    return LicenseIndex(known)


def find_licenses(docs: DataFrame, known: tuple[Template, ...] | None = None,
                  coverage: float = COVERAGE) -> DataFrame:
    """``doc_id``, ``license``, ``coverage``, ``matched_words``, ``start``, ``end``.

    One row for each place in a whole text that holds at least ``coverage`` of a
    template's words in order; of overlapping places the one that explains most
    stays. Positions are code points. Null and empty texts hold none.
    """
    known = known or templates()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> dict:
        rows = [(n, *hit) for n, text in enumerate(batch.column("text").to_pylist())
                for hit in _index(known).find(text, coverage)]
        row, name, share, matched, start, end = zip(*rows) if rows else ((),) * 6
        return {"doc_id": batch.column("doc_id").take(pa.array(row, pa.int64())),
                "license": pa.array(name, pa.string()), "coverage": pa.array(share, pa.float64()),
                "matched_words": pa.array(matched, pa.int64()), "start": pa.array(start, pa.int64()),
                "end": pa.array(end, pa.int64())}

    return map_batches(documents_text(docs), run, f"doc_id {id_type}, license string, coverage double, "
                       "matched_words bigint, start bigint, end bigint")
