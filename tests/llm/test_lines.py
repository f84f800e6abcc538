"""Line deduplication against a scan in document order."""

from __future__ import annotations

import random

import pytest

from vaultflow.llm import lines


def expected(rows, k):
    """Cuts every run of ``k`` lines that was seen before, in order of the ids."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        split = (text or "").split("\n")
        full = [i for i, x in enumerate(split) if x.strip(" \t\n\x0b\x0c\r")]
        gone = set()
        for a in range(len(full) - k + 1):
            run = tuple(split[i] for i in full[a : a + k])
            if run in seen:
                gone.update(range(full[a], full[a + k - 1] + 1))
            seen.add(run)
        out[doc_id] = text if text is None else "\n".join(x for i, x in enumerate(split) if i not in gone)
    return out


@pytest.mark.parametrize("k", [1, 2, 3, 5])
def test_equals_a_scan_in_document_order(documents, k):
    rng = random.Random(k)
    rows = [(i, "\n".join(rng.choice(["a", "b", "c c", "", " d"]) for _ in range(rng.randrange(14)))) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "same\n" * 60), (53, "same\n" * 60), (54, "x" * 100_000 + "\ny\nz"), (55, "x" * 100_000 + "\ny\nz")]
    cut = lines.drop_repeated_lines(documents(*rows), k).select("doc.doc_id", "doc.kept", "text", "cut_lines").collect()
    assert {r.doc_id: r.text for r in cut} == expected(rows, k)
    assert len(cut) == len(rows) and {r.kept for r in cut} == {"own"}
    for r in cut:
        before = dict(rows)[r.doc_id] or ""
        assert before.count("\n") + 1 - r.cut_lines == (r.text or "").count("\n") + 1 or r.text == ""


def test_later_copies_of_single_lines_go(documents):
    passage = " ".join(f"word{i}" for i in range(60))
    cut = lines.drop_repeated_lines(documents((1, f"one\n{passage}\ntwo"), (2, f"three\n\n{passage}\nfour\ntwo"))).collect()
    assert sorted((r.doc.doc_id, r.text, r.cut_lines) for r in cut) == [(1, f"one\n{passage}\ntwo", 0), (2, "three\n\nfour\ntwo", 1)]


def test_short_lines_stay_where_they_stand_alone(documents):
    """Later copies go if they have three lines or five words; made-up lines of one to four words."""
    rng = random.Random(9)
    rows = [(i, "\n".join(rng.choice(["a", "b b", "c c c", "d d d d", "", "e", "f", f"g{i}"]) for _ in range(rng.randrange(12)))) for i in range(60)]
    seen, left = set(), {}
    for doc_id, text in rows:
        split = text.split("\n")
        full = [i for i, x in enumerate(split) if x]
        gone = set()
        for a in range(len(full)):
            for n in range(1, min(3, len(full) - a) + 1):
                run = tuple(split[i] for i in full[a : a + n])
                if run in seen and (n == 3 or len(" ".join(run).split()) >= 5):
                    gone.update(range(full[a], full[a + n - 1] + 1))
                seen.add(run)
        left[doc_id] = "\n".join(x for i, x in enumerate(split) if i not in gone)
    cut = {r.doc.doc_id: r.text for r in lines.drop_repeated_lines(documents(*rows)).collect()}
    assert cut == left and any("a" in x.split("\n") for x in list(cut.values())[30:])


def test_repeated_rows_count_as_one_document(documents):
    text = "one\ntwo\nthree\nfour"
    cut = lines.drop_repeated_lines(documents((1, text), (1, text), (None, "one\ntwo"), (2, text)), 3).collect()
    assert sorted((r.doc.doc_id or 0, r.text) for r in cut) == [(0, "one\ntwo"), (1, text), (1, text), (2, "")]
    assert lines.drop_repeated_lines(documents((1, text)).limit(0)).count() == 0


def test_long_copies_are_followed_to_their_end(documents):
    """A copy of 40 lines is sorted as one, not only as many copies of three lines."""
    text = "\n".join(f"line {i}" for i in range(40))
    runs = lines.repeated_runs(documents((1, text), (2, f"own\n{text}"), (3, "line 7\nline 8\nline 9"))).collect()
    assert sorted((r.id, r.first, r.last, r.copied) for r in runs) == [(2, 1, 40, 24), (3, 0, 2, 3)]
