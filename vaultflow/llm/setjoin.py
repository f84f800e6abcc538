"""Near-duplicate documents by a chosen-path join of their sets of word shingles.

Two texts are linked if their sets of ``SHINGLE``-word shingles have a Jaccard similarity of at least ``PERCENT``;
linked texts form groups.  Texts with equal sets count once until the end.

* **Paths.**  In each of ``TREES`` trees a document first follows its least shingle under that tree's hash, so two
  documents come to the same node with a chance equal to their similarity.  A node with more than ``NODE`` documents
  branches: each document goes on along ``BRANCHES`` further least shingles.  Linked documents miss each other in one
  tree in at most a fourth of all cases, so they miss each other in all trees in under one case in ten million.
* **Nodes.**  In a small node all documents are compared by their signatures, with a limit so low that of 50,000 linked
  pairs one falls below it.  This makes families: documents joined by likely links.
* **Links.**  The full sets of each family are brought together once and every likely link is decided on them.  A
  family too large for one task is cut into blocks, and each pair of blocks is compared.

Where half of a large node would stay together on a branch, branching no longer tells its documents apart.  Such a node,
and one that is still large after ``LEVELS`` branchings, becomes one family as it is, which loses nothing.

Defined cases: a text with fewer words is one shingle; one without words, or null, has none and is linked with nothing.
A document without an id keeps its row, and takes no part.  Rows that repeat an id are grouped by their own texts.  Texts of
any length are read whole.  An empty table gives an empty result.  Other columns aren't read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.llm.common import stored
from vaultflow.llm.components import components
from vaultflow.llm.simhash import shingle_hashes

SHINGLE = 4
PERCENT = 80
TREES = 12
BRANCHES = 3
LEVELS = 4
#: Documents that a node compares at once.
NODE = 1024
#: Least shingles in a signature, and how many of them likely links share.
SIGNATURE = 96
LIKELY = 60
#: Shingles that one task compares with those of another block of this size.
BLOCK = 1 << 20

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def least_shingles(hashes: np.ndarray) -> np.ndarray:
    """The least of ``hashes`` under each hash function of a signature."""
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 1 << 12):
        least = np.minimum(least, (hashes[None, at : at + (1 << 12)] * _FACTORS[:, None]).min(axis=1))
    return least


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``set_id`` (equal for equal sets), ``roots`` and ``signature``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for hashes in batch.column(2):
                found = np.unique(hashes.values.to_numpy().view(np.uint64))
                mixed = (found ^ (found >> np.uint64(31))) * _MIX
                set_id = int((mixed.sum(dtype=np.uint64) ^ np.uint64(len(found))).view(np.int64))
                least = least_shingles(found)
                rows.append((len(found), set_id, least[:TREES].view(np.int64), ((least * _MIX) >> np.uint64(48)).astype("<u2").tobytes()))
            kinds = pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=["doc_id", "text_hash", "n_shingles", "set_id", "roots", "signature"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), shingle_hashes(F.col("text"), SHINGLE))
    return rows.mapInArrow(sketch, "doc_id long, text_hash long, n_shingles long, set_id long, roots array<long>, signature binary")


def _lowest(ids: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    """Links ``a``, ``b`` from each of ``ids`` to the lowest one of its group."""
    order = np.lexsort((ids, groups))
    first = np.concatenate(([True], np.diff(groups[order]) != 0))
    low = ids[order][np.maximum.accumulate(np.where(first, np.arange(len(ids)), 0))]
    a, b = ids[order][~first], low[~first]
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def likely_groups(sizes: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    """A number for each document of a node, equal for those joined by likely links."""
    group = np.arange(len(sizes))
    for i in range(len(sizes) - 1):
        rest = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        near = 100 * np.minimum(sizes[rest], sizes[i]) >= PERCENT * np.maximum(sizes[rest], sizes[i])
        rest = rest[near]
        likely = rest[(signatures[rest] == signatures[i]).sum(axis=1) >= LIKELY]
        if len(likely):
            group[np.isin(group, group[likely])] = group[i]
    return group


def linked_groups(sets: list[np.ndarray]) -> np.ndarray:
    """A number for each of ``sets``, equal for those joined by links."""
    sizes = np.array([len(x) for x in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, group = sizes[order], np.arange(len(sets))
    _, shingles = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    own = np.zeros(shingles.max() + 1, bool)
    for i in range(len(sets) - 1):
        end = int(np.searchsorted(sizes, sizes[i] * 100 // PERCENT, side="right"))
        if end <= i + 1 or (group[i + 1 : end] == group[i]).all():
            continue
        mine = shingles[starts[i] : starts[i + 1]]
        own[mine] = True
        both = np.add.reduceat(own[shingles[starts[i + 1] : starts[end]]], starts[i + 1 : end] - starts[i + 1], dtype=np.int64)
        own[mine] = False
        linked = np.flatnonzero(100 * both >= PERCENT * (sizes[i] + sizes[i + 1 : end] - both)) + i + 1
        if len(linked):
            group[np.isin(group, group[linked])] = group[i]
    result = np.empty_like(group)
    result[order] = group
    return result


def _by_key(links: Callable[[list[pa.RecordBatch]], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Applies ``links`` to all rows of one key at a time; rows come sorted by their first column, the key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            key = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
            for start, end in zip(edges, edges[1:], strict=False):
                if waiting and start < end and waiting[-1].column(0)[0].as_py() != key[start]:
                    yield links(waiting)
                    waiting = []
                if start < end:
                    waiting.append(batch.slice(start, end - start))
        if waiting:
            yield links(waiting)

    return run


def _compare_signatures(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
    ids, sizes = (np.concatenate([b.column(i).to_numpy() for b in rows]) for i in (1, 2))
    signatures = np.frombuffer(b"".join(x.as_py() for b in rows for x in b.column(3)), "<u2").reshape(-1, SIGNATURE)
    return _lowest(ids, likely_groups(sizes, signatures))


def _compare_sets(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
    ids = np.concatenate([b.column(1).to_numpy() for b in rows])
    return _lowest(ids, linked_groups([np.unique(x.values.to_numpy()) for b in rows for x in b.column(2)]))


def likely_links(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the ``set_id`` of sets that paths bring together and whose signatures are alike."""
    links = "a long, b long"
    paths = sets.select("set_id", F.posexplode("roots").alias("tree", "token")).select("set_id", F.xxhash64("tree", "token").alias("node"))
    found = None
    for level in range(LEVELS + 1):
        # Written first, so that a join can split the rows of a very common shingle.
        sizes = stored(paths.groupBy("node").agg(F.count("*").alias("members"), F.min("set_id").alias("lowest")).where("members > 1"), "node-sizes")
        shared = stored(paths.join(sizes, "node").join(sets.select("set_id", "n_shingles", "signature"), "set_id"), "nodes")
        small = shared.where(F.col("members") <= NODE).select("node", "set_id", "n_shingles", "signature")
        compared = small.repartition("node").sortWithinPartitions("node").mapInArrow(_by_key(_compare_signatures), links)
        found = compared if found is None else found.union(compared)
        large = shared.where(F.col("members") > NODE)
        if large.isEmpty():
            return found
        whole = large.select("node")
        if level < LEVELS:
            first = TREES + level * BRANCHES
            tokens = [F.struct(F.lit(k).alias("k"), F.substring("signature", 2 * k + 1, 2).alias("token")) for k in range(first, first + BRANCHES)]
            ahead = large.select("set_id", "node", "members", F.explode(F.array(*tokens)).alias("x"))
            ahead = stored(ahead.select("set_id", "node", "members", F.xxhash64("node", "x.k", "x.token").alias("next")), "branches")
            together = ahead.groupBy("node", "members", "next").agg(F.count("*").alias("n")).where("2 * n >= members")
            whole = stored(together.select("node").distinct(), "whole-nodes")
            paths = ahead.join(whole, "node", "left_anti").select("set_id", F.col("next").alias("node"))
        found = found.union(large.join(whole.distinct(), "node", "left_semi").select(F.col("set_id").alias("a"), F.col("lowest").alias("b")))
    return found


def _with_roots(nodes: DataFrame) -> DataFrame:
    """``components`` with a row for each root too."""
    return nodes.union(nodes.select(F.col("root").alias("node"), "root").distinct())


def links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the ``set_id`` of similar sets, decided on the full sets.

    ``sets`` names a document (``doc_id`` and ``text_hash``) with each set.
    """
    families = stored(_with_roots(components(likely_links(sets))).withColumnRenamed("node", "set_id"), "families")
    members = stored(families.join(sets.select("set_id", "doc_id", "text_hash", "n_shingles"), "set_id"), "members")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks"))
    placed = stored(members.join(stored(blocks, "family-sizes"), "root").drop("n_shingles"), "placed")
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = (
        texts.join(placed.hint("merge"), ["doc_id", "text_hash"])  # one way at every size, so that costs stay in proportion
        .select("set_id", "root", own.alias("own"), "blocks", shingle_hashes(F.col("text"), SHINGLE).alias("shingles"))
        .select("set_id", "root", "own", other.alias("other"), "shingles")
        .select(F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "set_id", "shingles")
    )
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(_by_key(_compare_sets), "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` of the document's group, which is the one that is ``kept``.
    """
    rows = stored(sketches(docs), "sketches")
    one = F.min_by(F.struct("text_hash", "n_shingles", "roots", "signature"), F.struct("doc_id", "text_hash")).alias("one")
    full = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = stored(full.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), one).select("set_id", "doc_id", "one.*"), "sets")
    grouped = sets.select("set_id", "doc_id").join(_with_roots(components(links(docs, sets))), F.col("set_id") == F.col("node"), "left")
    grouped = stored(grouped.select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root")), "grouped")
    heads = grouped.join(stored(grouped.groupBy("root").agg(F.min("doc_id").alias("head")), "heads"), "root").select("set_id", "head")
    head = F.when(F.col("n_shingles") > 0, F.col("head")).otherwise(F.col("doc_id"))
    found = rows.select("doc_id", "n_shingles", "set_id").join(heads, "set_id", "left")
    found = found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), head).alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
