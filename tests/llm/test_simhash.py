"""Fingerprints and groups against plain Python and all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from vaultflow.llm import simhash


def fingerprint(text, k=3):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(prints, bits):
    """For each of ``prints`` the smallest index that chains of close prints lead to."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j in range(i):
                if root[i] != root[j] and (a ^ prints[j]).bit_count() <= bits:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_fingerprints_and_groups(documents):
    rng = random.Random(3)
    base = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    texts = [None, "", " \n", "One", "one", "ONE two", "É é ß", "a b c a b c a b c", "😀 x\ty"]
    for i in range(40):
        near = list(base)
        near[rng.randrange(400)] = f"new{i}"
        texts.append(" ".join(near))
    docs = documents(*((i + 5, t) for i, t in enumerate(texts)), (5, None))
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == len(texts) + 1
    prints = [fingerprint(t) for t in texts]
    assert {r.doc_id: r.bits % 2**64 for r in got} == {i + 5: p for i, p in enumerate(prints)}
    want = roots(prints, 2)
    assert {r.doc_id: r.component_id for r in got} == {i + 5: w + 5 for i, w in enumerate(want)}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({w + 5 for w in want})


@pytest.mark.parametrize("bits", [1, 2])
def test_bit_sliced_distances(bits):
    rng = np.random.default_rng(bits)
    prints = rng.integers(-(2**63), 2**63 - 1, 150)
    prints[100:] = prints[:50] ^ (1 << rng.integers(0, 62, 50)) ^ (1 << rng.integers(0, 62, 50))
    near = [[i != j and (int(a) ^ int(b)) % 2**64 in range(2**64) and ((int(a) ^ int(b)) % 2**64).bit_count() <= bits for j, b in enumerate(prints)] for i, a in enumerate(prints)]
    assert (simhash.within(prints, bits) == np.array(near)).all()


@pytest.mark.parametrize("bits", [1, 2])
def test_blocks_beyond_the_limit_give_the_same_groups(spark, monkeypatch, bits):
    rng = random.Random(5)
    prints = sorted({rng.getrandbits(64) for _ in range(20)} | {(1 << 63) ^ (rng.getrandbits(9) << rng.randrange(3)) for _ in range(150)})
    df = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "bits long")

    def grouped():
        found = {r.node: r.root for r in simhash.components(simhash.links(df, bits)).collect()}
        groups = {}
        for p in prints:
            signed = p - 2**64 if p >= 2**63 else p
            groups.setdefault(found.get(signed, signed), set()).add(p)
        return {frozenset(g) for g in groups.values()}

    want = {}
    for p, r in zip(prints, roots(prints, bits), strict=True):
        want.setdefault(r, set()).add(p)
    assert grouped() == {frozenset(g) for g in want.values()}
    monkeypatch.setattr(simhash, "BLOCK", 10)
    assert grouped() == {frozenset(g) for g in want.values()}


def test_an_empty_table(documents):
    assert simhash.near_duplicate_groups(documents((1, "a")).limit(0)).count() == 0
