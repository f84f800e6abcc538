"""Pack documents into training sequences of a fixed length.

The histogram of document lengths, at most one count per length, is all that the plan needs.  Patterns of
two or three lengths that fill a sequence exactly are enumerated, and non-negative least squares finds how
often to use each so that together they match the histogram.  The repeat counts are rounded down, and
what is left over is packed best-fit: each time the longest length left opens a sequence, and the longest
lengths that still fit fill it.  Documents then look up their place by their length and their number among
documents of this length.

Documents longer than a sequence are cut into full pieces and a rest; no other document is cut.  A null or
empty text is a document with nothing but its end token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.llm.common import running_total, stored
from vaultflow.llm.tokens import definition, encoder

MAX_TOKENS = 2048
END = 0


def pieces(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS, end: int = END) -> DataFrame:
    """The token pieces of ``docs``: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids``.

    ``tokenizer`` is the path of a file of the ``tokenizers`` library.  ``ids`` holds little-endian unsigned
    32-bit integers, ``end`` closes each document, and ``ids_crc32`` is the checksum of ``ids``.
    """
    rules, last, width = definition(tokenizer), np.array([end], "<u4").tobytes(), 4 * max_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(rules).encode
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                part = batch.slice(at, 500)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = encode(text or "") + last
                    for k, i in enumerate(range(0, len(ids), width)):
                        x = ids[i : i + width]
                        rows.append((doc_id, k, i // 4, len(x) // 4, zlib.crc32(x), x))
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                columns = zip(*rows, strict=True) if rows else [[]] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    shape = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, shape)


def _exact_patterns(width: int) -> np.ndarray:
    """Patterns of two lengths, and of one with two about equal ones, that fill ``width`` exactly (0: no document)."""
    one = np.arange(1, width - 1)
    rest = width - one
    two = np.stack([one, rest, 0 * one], axis=1)[: width // 2]
    three = np.stack([one, rest // 2, rest - rest // 2], axis=1)
    return np.concatenate([two, three])


def _least_squares(patterns: np.ndarray, counts: np.ndarray, steps: int = 2000) -> np.ndarray:
    """Repeat counts x >= 0 that bring the lengths used by ``patterns`` closest to ``counts``.

    Accelerated projected gradient: a pattern touches three lengths, so a step costs a few additions for each.
    """

    def used(x: np.ndarray) -> np.ndarray:
        total = np.bincount(patterns.ravel(), weights=np.repeat(x, patterns.shape[1]), minlength=len(counts))
        total[0] = 0
        return total

    goal = counts.astype(float)
    goal[0] = 0
    rate = 1 / (patterns.shape[1] * np.bincount(patterns[patterns > 0]).max())
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - rate * (used(ahead) - goal)[patterns].sum(axis=1))
        pace, before = (1 + (1 + 4 * pace**2) ** 0.5) / 2, pace
        x, ahead = new, new + (before - 1) / pace * (new - x)
    return x


def pack_plan(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """How to pack ``counts[n]`` documents of each length n: (repeats, lengths in a sequence).

    ``len(counts) - 1`` is the length of a sequence.  The plan's size and the time for it depend on this length,
    not on the number of documents.
    """
    width, left = len(counts) - 1, counts.astype(np.int64).copy()
    plan = [(int(left[width]), [width])] if left[width] else []
    left[width] = 0
    patterns = _exact_patterns(width) if width > 3 else np.zeros((0, 3), int)
    fitted = _least_squares(patterns, left) if len(patterns) and left.any() else np.zeros(len(patterns))
    for k in np.argsort(-fitted, kind="stable"):
        if fitted[k] < 1:
            break
        lengths, times = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
        repeats = int(min(fitted[k], (left[lengths] // times).min()))
        if repeats:
            left[lengths] -= repeats * times
            plan.append((repeats, np.repeat(lengths, times).tolist()))
    while left.any():
        sequence, room, free = [], width, left.copy()
        while room and (fits := np.flatnonzero(free[: room + 1])).size:
            sequence.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= int(fits[-1])
        lengths, times = np.unique(sequence, return_counts=True)
        repeats = int((left[lengths] // times).min())
        left[lengths] -= repeats * times
        plan.append((repeats, sequence))
    return plan


def _slots(plan: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """For each length its runs of documents: first number, first sequence, offset; sorted by number."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    numbers: dict[int, int] = {}
    sequence = 0
    for repeats, lengths in plan:
        offset = 0
        for n in lengths:
            slots.setdefault(n, []).append((numbers.get(n, 0), sequence, offset))
            numbers[n] = numbers.get(n, 0) + repeats
            offset += n
        sequence += repeats
    return {n: np.array(runs) for n, runs in slots.items()}


def packed(rows: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``rows``, a stored table with at least the columns of ``pieces`` but ``ids``."""
    counts = np.zeros(max_tokens + 1, np.int64)
    for length, n in rows.groupBy("length").count().collect():  # at most one row per length
        counts[length] = n
    slots = _slots(pack_plan(counts))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for n, at in length.groupby(length).indices.items():
            runs, own = slots[n], number.to_numpy()[at]
            run = runs[np.searchsorted(runs[:, 0], own, side="right") - 1]
            out[at] = np.stack([run[:, 1] + own - run[:, 0], run[:, 2]], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    order = ["doc_id", "piece", "ids_crc32"]
    numbered = running_total(rows, "length", order, F.lit(1).cast("long"), "number", int(counts.sum()))
    return numbered.withColumn("at", place("length", F.col("number") - 1)).select(*rows.columns, "at.*")


def pack_documents(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Where each piece of each document goes; ``pieces`` gives the identifiers themselves."""
    return packed(stored(pieces(docs, tokenizer, max_tokens).drop("ids"), "pieces"), max_tokens)
