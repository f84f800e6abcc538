"""Token files: an exact round trip, and sequences that can be read by their number."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from vaultflow.llm import token_files


def test_round_trip(documents, tokenizers, tmp_path):
    path, folder = f"{tokenizers}/byte_bpe_50k.json", f"file://{tmp_path}/tokens"
    texts = ["", None, "One  two\n three ", " x", "é<|endoftext|>\t\ty", "# # #", "tab\n next", "  z", "long words " * 9000]
    rows = [(7 * i % 90, t) for i, t in enumerate(texts * 9)] + [(3, "twice"), (3, "twice"), (None, "no id")]
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    files = token_files.write_token_files(documents(*rows), path, folder, length=64)
    got = sorted(token_files.read_documents(files, folder).collect(), key=lambda r: r.start)
    encoded = [(-1 if i is None else i, np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4")) for i, t in rows]
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == sorted((i, len(x), zlib.crc32(x)) for i, x in encoded)
    ids = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]

    # Any sequence is a slice of the mapped file, and the masks count the tokens.
    tokens = 0
    for file in files.collect():
        reader = pa.ipc.open_file(pa.memory_map(f"{tmp_path}/tokens/{file.file}"))
        for i in range(reader.num_record_batches):
            batch = reader.get_batch(i)
            assert batch.schema.field("ids").type == pa.list_(pa.uint16(), 64)
            assert len(batch.column("ids").slice(0, 1).flatten().to_numpy(zero_copy_only=True)) == 64
            tokens += batch.column("mask").flatten().true_count
    assert tokens == sum(len(x) for _, x in encoded)
    empty = token_files.write_token_files(documents((1, "a")).limit(0), path, folder)
    assert token_files.read_documents(empty, folder).count() == 0
