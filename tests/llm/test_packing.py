"""Sequence packing: the plan, the round trip of the tokens, and places without gaps."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from vaultflow.llm import packing


@pytest.mark.parametrize("n", [0, 1, 50, 5000])
def test_the_plan_packs_every_document_into_few_sequences(n):
    lengths = np.minimum(np.random.default_rng(n).lognormal(5, 1, n).astype(int) + 1, 512)
    counts = np.bincount(lengths, minlength=513)
    plan = packing.pack_plan(counts)
    placed = np.zeros(513, int)
    for repeats, sequence in plan:
        assert sum(sequence) <= 512 and repeats > 0
        np.add.at(placed, sequence, repeats)
    assert (placed == counts).all()
    assert sum(r for r, _ in plan) <= 1.01 * lengths.sum() / 512 + 1


def test_documents_keep_their_tokens_and_fill_sequences_without_gaps(documents, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    texts = [None, "", "  ", "One  two\n three", "É é <|endoftext|> x", "don't \x85 　 y", "word " * 700, "a\n\n b " * 90]
    rows = [(i, t) for i, t in enumerate(texts * 12)] + [(0, "again"), (0, "again"), (None, "no id")]
    docs, width = documents(*rows), 128
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    want = []
    for doc_id, text in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(doc_id or 0, k, i, len(ids[i : i + width]), zlib.crc32(ids[i : i + width])) for k, i in enumerate(range(0, len(ids), width))]
    got = packing.pack_documents(docs, path, width).collect()
    assert sorted((r.doc_id or 0, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= width
    assert len(sequences) <= 1.03 * sum(r.length for r in got) / width + 1
    assert packing.pack_documents(docs.limit(0), path, width).count() == 0
