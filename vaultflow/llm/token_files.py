"""Write token identifiers as Arrow files of equal-length sequences, and read them back.

Documents are encoded in order of ``doc_id`` and laid end to end.  Each task writes one Arrow IPC file of
record batches with two fixed-size-list columns: ``ids``, of 16 bits where the vocabulary fits, and ``mask`` (true
for a token, false for the filling of the file's last sequence).  In such a file sequence ``i`` lies at a fixed place, so a trainer that maps the
file into memory reads any sequence without a copy.  A second, small file beside it lists the documents:
``doc_id``, ``first`` (tokens before it in this file) and ``n_tokens``.

A task writes under a name of its own attempt and reports it when it is done.  Only reported files count,
so files of lost or repeated attempts are never read.  The folder must be one that every worker reaches by
``pyarrow.fs``: a shared mount or an object store.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.llm.common import stored
from vaultflow.llm.tokens import definition, encoder

SEQUENCE = 2048
#: Sequences in a record batch.
BATCH = 256
END = 2


def _sequences(length: int, vocabulary: int) -> pa.Schema:
    kind = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])


_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64())])


def _batch(ids: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    """``ids`` as sequences, the last one filled up with zeros."""
    length, kind = schema.field("ids").type.list_size, schema.field("ids").type.value_type
    full = np.zeros(-(-len(ids) // length) * length, np.uint32)
    full[: len(ids)] = ids
    columns = pa.array(full).cast(kind), pa.array(np.arange(len(full)) < len(ids))
    return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(x, length) for x in columns], schema=schema)


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, length: int = SEQUENCE, end: int = END
) -> DataFrame:
    """Encode ``docs`` into files under ``folder``; returns one row per file, in order: ``part``, ``file``, ``n_tokens``.

    ``end`` is appended to each document.  A null text is an empty document, null ids come first, and repeated
    rows are documents of their own.
    """
    rules, last = definition(tokenizer), np.array([end], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        encode, part = encoder(rules).encode, TaskContext.get().partitionId()
        schema = _sequences(length, encoder(rules).vocabulary)
        name, total, waiting = f"tokens-{part:06d}-{uuid.uuid4().hex}.arrow", 0, bytearray()
        block = 4 * length * BATCH
        with (
            store.open_output_stream(f"{root}/{name}") as out,
            store.open_output_stream(f"{root}/{name}.documents") as out_documents,
            pa.ipc.new_file(out, schema) as sequences,
            pa.ipc.new_file(out_documents, _DOCUMENTS) as documents,
        ):
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    ids = encode(text.as_py() or "") + last
                    rows.append((doc_id, total, len(ids) // 4))
                    total += len(ids) // 4
                    waiting += ids
                    while len(waiting) >= block:
                        sequences.write_batch(_batch(np.frombuffer(waiting[:block], "<u4"), schema))
                        del waiting[:block]
                if rows:
                    columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                    documents.write_batch(pa.RecordBatch.from_arrays(columns, schema=_DOCUMENTS))
            if waiting:
                sequences.write_batch(_batch(np.frombuffer(waiting, "<u4"), schema))
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_tokens": [total]})

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    return stored(rows.mapInArrow(write, "part long, file string, n_tokens long"), "token-files")


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """The documents in the files that ``write_token_files`` reports: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the tokens of all documents before, over all files.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.to_pylist():
                with store.open_input_file(f"{root}/{file['file']}") as a, store.open_input_file(f"{root}/{file['file']}.documents") as b:
                    yield from _documents(pa.ipc.open_file(a), pa.ipc.open_file(b), file["start"])

    shape = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return placed.repartition(parts, "file").mapInArrow(read, shape)


def _documents(sequences: pa.RecordBatchFileReader, documents: pa.RecordBatchFileReader, start: int) -> Iterator[pa.RecordBatch]:
    """The documents of one file.  Sequences are read a batch at a time, and a document may span several."""
    block, at, held = 0, 0, np.zeros(0, np.uint32)  # held: identifiers from position ``at`` on
    for i in range(documents.num_record_batches):
        rows, checks = documents.get_batch(i), []
        for n in rows.column("n_tokens").to_pylist():
            crc = 0
            while n:
                if at == len(held):
                    batch = sequences.get_batch(block)
                    held, at, block = batch.column("ids").flatten().to_numpy().astype("<u4"), 0, block + 1
                taken = held[at : at + n]
                crc, at, n = zlib.crc32(taken, crc), at + len(taken), n - len(taken)
            checks.append(crc)
        first = rows.column("first").to_numpy() + start
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(first), rows.column("n_tokens"), pa.array(checks, pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"],
        )
