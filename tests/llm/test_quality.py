"""Quality rules against a plain Python count, and host verdicts on made-up hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from vaultflow.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_a_plain_count(documents):
    rng = random.Random(1)
    texts = [None, "", " \t\n ", "a", "é ü x \x0b\x1fb", "# * $%&|<> 😀", "x\n\nx\n x\nx", "w " * 500, "a b c d e f g h " * 3 + "z"]
    texts += [" ".join(rng.choice("ab") for _ in range(n)) + "\nend of it\n" * rng.randrange(3) for n in (7, 8, 9, 12, 40, 90)]
    texts += [" ".join(rng.choice("abcdefgh") + rng.choice("xyz\n") for _ in range(4000))]
    got = {r.doc_id: r for r in quality.judged_documents(documents(*enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        assert tuple(got[i][c] for c in quality.COUNTS) == measured(text), repr(text)[:50]
        n, *_, repeated = measured(text)
        assert got[i].base_failed == (n < 20 or 100 * repeated > 30 * n)


def clean(i):
    return " ".join(f"word{i}x{k}" for k in range(40))


def test_documents_that_pass_every_rule_stay_even_at_bad_hosts(documents):
    rows = [(i, clean(i), "good") for i in range(300)]
    rows += [(1000 + i, "too short" if i % 10 else clean(i), "bad") for i in range(200)]
    rows += [(2000, "short", "tiny"), (2001, clean(1), "tiny"), (2002, clean(2), None), (2002, clean(2), None)]
    docs = documents(*rows)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids == Counter([*range(300), *range(1000, 1200, 10), 2001, 2002, 2002])


def test_clear_failures_go_at_any_host_and_slight_ones_only_at_bad_hosts(documents):
    marked = lambda i, n: clean(i) + "#" * n
    rows = [(i, clean(i), "good") for i in range(300)]
    rows += [(1000 + i, marked(i, 20 if i % 2 else 0), "bad") for i in range(200)]
    rows += [(400, marked(400, 5), "good"), (401, marked(401, 7), "good"), (402, clean(402) + "\nsame" * 6, "good")]
    rows += [(403, " ".join("abcdefghijklmnopqrstuvwxyz"), "good"), (2000, marked(2000, 5), "bad")]
    kept = {r.doc_id for r in quality.judged_documents(documents(*rows)).where("kept").collect()}
    assert kept == {*range(300), *range(1000, 1200, 2), 400}


def test_an_empty_table_stays_empty(documents):
    assert quality.judged_documents(documents((1, "a")).limit(0)).count() == 0
    assert quality.keep_good_documents(documents((1, "a")).limit(0)).count() == 0
