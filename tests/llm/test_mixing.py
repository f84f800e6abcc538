"""Source mixing: targets, words taken and the order of training."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vaultflow.llm import mixing, queries


def targets(sizes, weights):
    """Shares by weight; a source above three times its size is fixed there and the rest shared again."""
    left, out, open_ = float(sum(sizes)), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total >= 3 * sizes[i]}
        if not full:
            return [left * weights[i] / total if i in open_ else out[i] for i in range(len(sizes))]
        for i in full:
            out[i] = 3.0 * sizes[i]
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def test_sources_meet_their_targets(documents):
    rng = random.Random(2)
    rows, doc = [], 0
    for source, n in (("B", 400), ("a", 5), ("é", 300), ("", 150), (None, 80), ("z", 1)):
        for _ in range(n):
            rows.append((doc, " ".join("w" * rng.randrange(1, 60)), source))
            doc += 1
    rows += [(9001, None, "B"), (9002, " ", "nothing"), (9003, "x y", "z"), (9003, "x y", "z")]
    got = mixing.repeats(mixing.stored_sizes(documents(*rows))).collect()
    assert len(got) == len(rows)
    names = ["", "B", "a", "nothing", "z", "é", None]
    sizes = [sum(len((t or "").split()) for _, t, s in rows if s == name) for name in names]
    want = targets(sizes, [5, 2, 1, 5, 2, 1, 5])
    for name, size, target in zip(names, sizes, want, strict=True):
        own = [r for r in got if r.source == name]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.size * r.copies for r in own) - target) <= 30
        assert all(0 <= r.copies <= 3 for r in own)


def test_heavier_weights_at_the_start_come_first(documents):
    docs = documents(*((i, f"some words {i}", "ab"[i % 2]) for i in range(2000)))
    ordered = mixing.training_order(mixing.repeats(mixing.stored_sizes(docs), [(3.0, 1.0), (1.0, 3.0)]))
    thirds = {(r.source, r.third): r.n for r in ordered.groupBy("source", F.floor(F.col("position") * 2).alias("third")).agg(F.count("*").alias("n")).collect()}
    assert thirds["a", 0] == pytest.approx(625, abs=3) and thirds["b", 0] == pytest.approx(375, abs=3)
    positions = [r.position for r in ordered.collect()]
    assert positions == sorted(positions)


def test_every_document_has_its_training_positions(documents, spark, tmp_path):
    docs = documents(*((i, f"some words {i}", "aab"[i % 3] if i < 900 else "c") for i in range(1000)), (1000, None, "c"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.source_mix(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == list(range(1001))
    assert all(len(r.positions) * r.size == r.taken for r in got)
    first = [r.positions[0] for r in got if r.positions]
    assert first == sorted(first) and 0 <= first[0] < 0.01
    ordered = mixing.training_order(mixing.repeats(mixing.stored_sizes(docs)))
    assert sorted((r.doc_id, r.position) for r in ordered.collect()) == sorted((r.doc_id, p) for r in got for p in r.positions)


def test_an_empty_table(documents):
    assert mixing.repeats(mixing.stored_sizes(documents((1, "a")).limit(0))).count() == 0
