"""Hard negatives by a vertical scan of vectors.

For each anchor the vectors of its own label that score highest (by inner product) are its positives.  A hard negative
has another label and a score in a window below a positive's: near enough to be hard, not so near that it may be a
mislabelled positive.

Vectors are packed into blocks of bounded size, held column by column.  An anchor reads the columns in the order in
which its own components are largest.  After a few columns, the least and the greatest that the others can still add
bound every score, and vectors that can no longer be among the best of any window are dropped, so later columns are
read for few vectors.  When all columns are read, the scores that remain are exact.  Every block of anchors meets
every block of vectors, first for the positives, then for the negatives in the windows that these give.

Defined cases: components are floor(``scale`` * x).  Rows without an id, a label or a vector, or with a null or
non-finite component, take no part.  Vectors are only compared with others of their length.  Of rows that repeat a
``vec_id`` the one with the greatest vector, then label, counts.  Ties go to the smaller ``vec_id``.  An anchor without
another vector of its label, or with windows that no vector meets, gives no row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.llm.common import stored

ANCHOR_BLOCK = 1024
VECTOR_BLOCK = 8192
#: Columns read between two looks at the bounds.
STEP = 8


def labelled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label``, ``size`` and the integer components ``v`` (as doubles) of the vectors that take part."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.struct(F.transform("embedding", lambda x: x.cast("double")).alias("v"), F.col("label").cast("long").alias("label")).alias("row"),
    )
    usable = F.col("vec_id").isNotNull() & F.col("row.label").isNotNull() & (F.size("row.v") > 0) & F.forall("row.v", finite)
    scaled = F.transform("row.v", lambda x: F.floor(x * scale).cast("double"))
    one = rows.where(usable).groupBy("vec_id").agg(F.max("row").alias("row"))
    return one.select("vec_id", F.col("row.label").alias("label"), F.size("row.v").cast("long").alias("size"), scaled.alias("v"))


def _blocks(rows: DataFrame, per_block: int, side: str) -> tuple[DataFrame, int]:
    """``rows`` packed into blocks of about ``per_block`` for each length of vectors, and the number of blocks."""
    n = max(1, -(-rows.count() // per_block))

    def pack(table: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        return pa.table({"size": table.column("size")[:1], side: table.column("block")[:1], f"{side}_rows": [sink.getvalue().to_pybytes()]})

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n)))
    return dealt.groupBy("size", "block").applyInArrow(pack, f"size long, {side} long, {side}_rows binary"), n


def scan(anchor: np.ndarray, columns: np.ndarray, rows: np.ndarray, windows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``rows`` that are among the ``k`` best scores (ties included) of any window, and their scores.

    ``columns`` holds one line per component, and ``windows`` the lowest and the highest score of each window.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor[:, None] * np.stack([columns.min(axis=1), columns.max(axis=1)], axis=1)
    left = np.stack([ends.min(axis=1), ends.max(axis=1)])[:, order]  # the least and the most that each column adds
    score = np.zeros(len(rows))
    for at in range(0, len(order), STEP):
        read = order[at : at + STEP]
        score = score + anchor[read] @ columns[np.ix_(read, rows)]
        least, most = left[:, at + STEP :].sum(axis=1)
        lower, upper = score + least, score + most
        wanted = np.zeros(len(rows), bool)
        for low, high in windows:
            can = (upper >= low) & (lower <= high)
            sure = lower[(lower >= low) & (upper <= high)]
            if len(sure) > k:
                can &= upper >= np.partition(sure, len(sure) - k)[len(sure) - k]
            wanted |= can
        rows, score = rows[wanted], score[wanted]
        if not len(rows):
            break
    return rows, score


def _best(anchors: DataFrame, vectors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best vectors of the anchor's label, or of other labels, in each of the anchor's windows.

    ``anchors`` has ``windows``, an array of (id, low, high), beside its vector.  Returns ``anchor_id``, ``window``
    (its id), ``rank``, ``vec_id`` and ``score``.
    """
    left, n_left = _blocks(anchors, ANCHOR_BLOCK, "a")
    right, n_right = _blocks(vectors, VECTOR_BLOCK, "b")
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    pairs = left.withColumn("b", numbers(n_right)).join(right.withColumn("a", numbers(n_left)), ["size", "a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a_rows, b_rows in zip(batch.column("a_rows"), batch.column("b_rows"), strict=True):
                block = pa.ipc.open_stream(b_rows.as_buffer()).read_all()
                ids, labels = (block.column(c).to_numpy() for c in ("vec_id", "label"))
                size = block.column("size")[0].as_py()
                columns = np.ascontiguousarray(block.column("v").combine_chunks().flatten().to_numpy().reshape(-1, size).T)
                for anchor in pa.ipc.open_stream(a_rows.as_buffer()).read_all().to_pylist():
                    allowed = (labels == anchor["label"]) == same_label
                    rows = np.flatnonzero(allowed & (ids != anchor["vec_id"]))
                    bounds = np.array([(w["low"], w["high"]) for w in anchor["windows"]])
                    rows, score = scan(np.array(anchor["v"]), columns, rows, bounds, k)
                    found = []
                    for window in anchor["windows"]:
                        fits = np.flatnonzero((score >= window["low"]) & (score <= window["high"]))
                        best = fits[np.lexsort((ids[rows[fits]], -score[fits]))[:k]]
                        found += [(anchor["vec_id"], window["id"], int(ids[rows[i]]), int(score[i])) for i in best]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["anchor_id", "window", "vec_id", "score"])

    found = pairs.select("a_rows", "b_rows").mapInArrow(search, "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """The best ``negatives`` of other labels for each anchor and each of its best ``positives``.

    ``is_anchor`` is a condition on ``vec_id``.  A negative scores between ``low`` and ``high`` percent of the positive.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    rows = stored(labelled_vectors(vectors, scale), "vectors")
    anchors = rows.where(is_anchor)
    window = lambda id_, a, b: F.struct(id_.cast("long").alias("id"), a.cast("double").alias("low"), b.cast("double").alias("high"))
    everything = F.array(window(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    near = _best(anchors.withColumn("windows", everything), rows, positives, same_label=True)
    near = stored(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # A positive with a score below zero leaves an empty window.
    below = window(F.col("positive_id"), F.ceil(F.col("positive_score") * low / 100), F.floor(F.col("positive_score") * high / 100))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(below).alias("windows"))
    found = _best(anchors.join(windows, "vec_id"), rows, negatives, same_label=False)
    return found.withColumnRenamed("window", "positive_id").join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
