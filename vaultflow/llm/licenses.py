"""Find licence notices in texts.

Text and templates are normalised to lower-case words without punctuation.  A passage matches a template by the
Dice coefficient of their sets of word pairs: twice the shared pairs over the pairs of both.  A coefficient of t
needs a passage between t / (2 - t) and (2 - t) / t times the template's size, so templates with too few pairs
anywhere in the text are dropped at once and only passages within these bounds are scored.  Where matches overlap,
the best one stays.

Null and empty texts match nothing.  Repeated rows each give their matches.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DICE = 0.8

#: Public licence notices in their usual wording.
NOTICES = {
    "Apache-2.0 notice": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License."
    ),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
        "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
        "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION "
        "OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE."
    ),
    "MIT": "Released under the MIT License",
    "BSD redistribution": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution."
    ),
    "GPL notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version."
    ),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}

_WORD = re.compile(r"[^\W_]+")


def word_pairs(text: str) -> list[tuple[str, str]]:
    """The consecutive word pairs of the normalised ``text``."""
    words = _WORD.findall(text.lower())
    return list(zip(words, words[1:], strict=False))


def dice(a: set, b: set) -> float:
    """Dice coefficient of two sets."""
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0.0


class Templates:
    """Templates indexed by their word pairs."""

    def __init__(self, notices: Mapping[str, str], min_dice: float) -> None:
        self.min_dice = min_dice
        self.pairs = {name: set(word_pairs(text)) for name, text in notices.items()}
        self.holders: dict[tuple[str, str], list[str]] = defaultdict(list)
        for name, pairs in self.pairs.items():
            for pair in pairs:
                self.holders[pair].append(name)

    def matches(self, text: str) -> list[tuple[str, float, int, int]]:
        """Matches in ``text``: template, coefficient, first word and number of words; in order, without overlap."""
        pairs, found = word_pairs(text), defaultdict(list)
        for at, pair in enumerate(pairs):
            if pair in self.holders:
                for name in self.holders[pair]:
                    found[name].append(at)
        scored = []
        for name, hits in found.items():
            template, least = self.pairs[name], self.min_dice / (2 - self.min_dice)
            if len(hits) < least * len(template):
                continue
            for i, start in enumerate(hits):
                best, shared, seen = (0.0, 0), set(), set()
                at = start
                for end in hits[i:]:
                    if end - start + 1 > len(template) / least:
                        break
                    seen.update(pairs[at : end + 1])
                    shared.add(pairs[end])
                    at = end + 1
                    best = max(best, (2 * len(shared) / (len(seen) + len(template)), end))
                if best[0] >= self.min_dice:
                    scored.append((best[0], best[1] - start + 2, start, name))
        kept: list[tuple[str, float, int, int]] = []
        taken: set[int] = set()
        for score, n, start, name in sorted(scored, key=lambda x: (-x[0], -x[1], x[2])):
            if taken.isdisjoint(range(start, start + n)):
                taken.update(range(start, start + n))
                kept.append((name, score, start, n))
        return sorted(kept, key=lambda x: x[2])


def license_matches(docs: DataFrame, notices: Mapping[str, str] = NOTICES, min_dice: float = MIN_DICE) -> DataFrame:
    """One row per licence notice in ``docs``: ``doc_id``, ``license``, ``dice``, ``first_word`` and ``n_words``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices, min_dice)
        for batch in batches:
            rows = [
                (doc_id, *match)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                for match in templates.matches(text.as_py() or "")
            ]
            if rows:
                kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "license", "dice", "first_word", "n_words"])

    shape = "doc_id long, license string, dice double, first_word long, n_words long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, shape)
