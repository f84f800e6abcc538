"""Periodic runs against a search at every place and distance."""

from __future__ import annotations

import random

from vaultflow.llm import periodic


def all_runs(words):
    """Every run, found by trying each distance at each place; of those that cover the same words the shortest period."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        i = 0
        while i < n - period:
            j = i
            while j < n - period and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(12, 2 * period):
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(rng):
    """Random words with stretches that repeat, some of them broken or nested."""
    words = []
    for _ in range(rng.randint(1, 6)):
        some = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(1, 25))]
        words += (some * rng.randint(1, 9))[: rng.randint(5, 90)]
        words += [f"w{rng.randint(0, 30)}" for _ in range(rng.choice([0, 0, 3, 15]))]
    return words


def test_equals_a_search_at_every_distance():
    rng = random.Random(5)
    for _ in range(1500):
        words = made_up_words(rng)
        assert periodic.runs_of_words(words) == all_runs(words), words


def test_long_texts_end_soon():
    assert periodic.runs_of_words(["spam"] * 60_000) == [(0, 60_000, 1)]
    block = [f"w{i}" for i in range(9_000)]
    assert periodic.runs_of_words([*block, *block, "end"]) == [(0, 18_000, 9_000)]


def test_documents_and_odd_rows(spark, documents):
    rows = [(1, "say it again " * 5 + "now"), (2, None), (3, " \n\t "), (4, "a b c"), (1, "x\u00a0y " * 12)]
    got = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in periodic.periodic_runs(documents(*rows)).collect()}
    assert got == {
        (1, "say it again now"): [(0, 15, 3)],
        (2, ""): [],
        (3, ""): [],
        (4, "a b c"): [],
        (1, "x\u00a0y"): [(0, 12, 1)],
    }
    assert periodic.periodic_runs(documents(*rows).limit(0)).count() == 0
