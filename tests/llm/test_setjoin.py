"""Groups of similar documents against a comparison of all sets."""

from __future__ import annotations

import random

import pytest

from vaultflow.llm import setjoin


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def all_groups(rows):
    """Size of the set and smallest linked id of every document, by comparing all pairs."""
    sets, low = {i: shingles(x.lower()) for i, x in rows}, {i: i for i, _ in rows}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 80 * len(a | b) and low[i] != low[j]:
                old, new = max(low[i], low[j]), min(low[i], low[j])
                low = {k: new if v == old else v for k, v in low.items()}
    return {i: (len(sets[i]), low[i], low[i] == i) for i in sets}


@pytest.mark.parametrize(("node", "levels", "block"), [(1024, 4, 1 << 20), (3, 1, 500)])
def test_equals_a_comparison_of_all_pairs(spark, documents, monkeypatch, node, levels, block):
    for name, value in (("NODE", node), ("LEVELS", levels), ("BLOCK", block)):
        monkeypatch.setattr(setjoin, name, value)
    rng, rows = random.Random(3), []
    for _ in range(25):
        text = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([3, 5, 40, 120]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(text)
            for _ in range(rng.choice([0, 1, 2, 4, 8])):
                copy[rng.randrange(len(copy))] = f"n{rng.randint(0, 9)}"
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, "Same WORDS here"), (901, "same words  here"), (902, ""), (903, " "), (904, "x " * 5000)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in setjoin.similar_documents(documents(*rows)).collect()}
    assert got == all_groups(rows)


def test_odd_rows(spark, documents):
    rows = [(1, None), (None, "a b c d e"), (2, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (4, "a b c d e f g h")]
    got = sorted(map(tuple, setjoin.similar_documents(documents(*rows)).collect()), key=str)
    assert got == [(1, 0, 1, True), (2, 2, 2, True), (3, 2, 2, False), (3, 2, 2, False), (4, 5, 4, True), (None, 2, None, True)]
    assert setjoin.similar_documents(documents(*rows).limit(0)).count() == 0
