"""Licence notices planted in made-up text."""

from __future__ import annotations

from vaultflow.llm import licenses

FILLER = " ".join(f"filler{i}" for i in range(300))


def test_notices_are_found_in_any_wrapping(documents):
    mit = licenses.NOTICES["MIT text"]
    rows = [
        (1, f"{FILLER}\n{licenses.NOTICES['Apache-2.0']}."),
        (2, "// " + mit.replace(" ", "\n// ").upper()),
        (3, FILLER),
        (4, None),
        (5, ""),
        (6, f"{mit.replace('person', 'body')} {FILLER} Released under the MIT license! {FILLER}"),
        (7, "This licence was released to the public under a tree, with the Apache helicopter."),
        (8, licenses.NOTICES["Apache-2.0 notice"]),
        (3, f"{licenses.NOTICES['GPL-3.0']} " * 2),
    ]
    got = licenses.license_matches(documents(*rows)).collect()
    found = sorted((r.doc_id, r.license) for r in got)
    assert found == [(1, "Apache-2.0"), (2, "MIT text"), (3, "GPL-3.0"), (3, "GPL-3.0"), (6, "MIT"), (6, "MIT text"), (8, "Apache-2.0 notice")]
    assert all(0.8 <= r.dice <= 1 for r in got)
    assert next(r for r in got if r.doc_id == 1).first_word == 300
    assert licenses.license_matches(documents((1, mit)).limit(0)).count() == 0


def test_scores_equal_the_coefficient_of_the_passage():
    text = f"{FILLER} this file is licensed under the new Apache License version 2.0 {FILLER}"
    ((name, score, first, n),) = licenses.Templates(licenses.NOTICES, 0.6).matches(text)
    passage = set(licenses.word_pairs(text)[first : first + n - 1])
    assert name == "Apache-2.0" and score == licenses.dice(passage, set(licenses.word_pairs(licenses.NOTICES[name])))
