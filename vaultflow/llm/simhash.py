"""Near-duplicate documents by SimHash fingerprints.

Texts whose 64-bit fingerprints differ in at most two bits are linked, and linked texts form groups.
Fingerprints are cut into four parts of 16 bits.  Two differing bits leave at least two parts equal,
so fingerprints that share a pair of parts form a block, and links are only sought inside blocks.  A
block is compared bit-sliced: one plane per bit holds that bit of 64 fingerprints in each machine word,
and a few word operations per plane advance 64 distances at once in carry-save counters.  A comparison
stops at the plane where every distance has passed the limit.

A block of any size is compared whole.  Beyond ``BLOCK`` fingerprints, where comparing would cost the
square of its size, the same links are found by way of the points between: fingerprints at most two bits
apart have a common point at most one bit from either.

Exact copies share one fingerprint and pass through the search once.  Texts without words have the
fingerprint zero and are linked like any others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultflow.llm.common import let, stored, words
from vaultflow.llm.components import components

SHINGLE = 3
MAX_BITS = 2
#: Fingerprints that are compared with each other in one piece.
BLOCK = 2048
_PARTS = [(a, b) for a, b in combinations(range(4), 2)]


def shingle_hashes(text: Column, size: int) -> Column:
    """XXH64 of every shingle of ``size`` words, repeats included; of all words where there are fewer."""

    def of(tokens: Column) -> Column:
        starts = F.slice(tokens, 1, F.greatest(F.size(tokens) - (size - 1), F.lit(1)))
        return F.transform(starts, lambda _, i: F.xxhash64(F.array_join(F.slice(tokens, i + 1, size), " ")))

    return let(words(text, lower=True), lambda t: F.when(F.size(t) == 0, F.array().cast("array<bigint>")).otherwise(of(t)))


def majority_bits(hashes: np.ndarray) -> int:
    """The signed 64-bit number whose bits are set in over half of ``hashes``; 0 for none."""
    ones = np.zeros(64, np.int64)
    raw = np.ascontiguousarray(hashes, dtype="<i8").view(np.uint8).reshape(-1, 8)
    for at in range(0, len(raw), 1 << 15):
        ones += np.unpackbits(raw[at : at + (1 << 15)], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(raw), bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [majority_bits(h.values.to_numpy()) for h in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits, pa.int64())], names=["doc_id", "text_hash", "bits"])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits``, the fingerprint of ``text`` as a signed long, of every document."""
    hashes = shingle_hashes(F.col("text"), shingle)
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), hashes.alias("hashes"))
    return rows.mapInArrow(_fingerprints, "doc_id long, text_hash long, bits long")


def within(prints: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """The n x n matrix that is true where two different rows of ``prints`` differ in at most ``max_bits`` bits."""
    n = len(prints)
    bits = np.unpackbits(np.ascontiguousarray(prints, dtype="<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-n // 64) * 64), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view(np.uint64)
    rows = np.arange(n)
    ones, twos = np.zeros((2, n, planes.shape[1]), np.uint64)
    over = np.zeros_like(ones)
    over[rows, rows // 64] = np.uint64(1) << (rows % 64).astype(np.uint64)  # a row isn't compared with itself
    for k, plane in enumerate(planes):
        carry = plane[None, :] ^ (0 - bits[rows, k].astype(np.uint64))[:, None]
        ones, carry = ones ^ carry, ones & carry
        twos, carry = twos ^ carry, twos & carry
        over |= carry
        if k % 8 == 7:
            open_ = (~(over | _above(ones, twos, max_bits))).any(axis=1)
            rows, ones, twos, over = rows[open_], ones[open_], twos[open_], over[open_]
            if not len(rows):
                break
    near = np.zeros((n, n), bool)
    if len(rows):
        left = ~(over | _above(ones, twos, max_bits))
        near[rows] = np.unpackbits(left.view(np.uint8), axis=1, bitorder="little")[:, :n]
    return near


def _above(ones: np.ndarray, twos: np.ndarray, limit: int) -> np.ndarray:
    """Where the two-bit counters hold more than ``limit``, which is 1 or 2."""
    return twos if limit == 1 else ones & twos


def _smallest_linked(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the ascending ``prints`` the index of the smallest one in its group."""
    near, low = within(prints, max_bits), np.arange(len(prints))
    np.fill_diagonal(near, True)
    while True:
        new = np.where(near, low[None, :], len(prints)).min(axis=1)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _compared(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links from rows sorted by block: every fingerprint with the smallest one of its group."""

    def links(prints: list[np.ndarray]) -> pa.RecordBatch:
        own = np.unique(np.concatenate(prints))
        low = own[_smallest_linked(own, max_bits)]
        own, low = own[own != low], low[own != low]
        return pa.RecordBatch.from_arrays([pa.array(own), pa.array(low)], names=["a", "b"])

    waiting: list[np.ndarray] = []
    held, last = 0, None
    for batch in batches:
        block, bits = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
        for part in np.split(np.arange(len(block)), np.flatnonzero(np.diff(block)) + 1) if len(block) else []:
            if block[part[0]] != last and held >= BLOCK // 8:
                yield links(waiting)
                waiting, held = [], 0
            last = block[part[0]]
            waiting.append(bits[part])
            held += len(part)
    if waiting:
        yield links(waiting)


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints in ``bits`` (distinct longs) at most ``max_bits`` apart.

    Links stay few: those of a block lead to the smallest member of each group, not from all to all.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    part = lambda i: F.shiftrightunsigned("bits", 16 * i).bitwiseAND(F.lit(0xFFFF))
    blocks = [F.struct(F.lit(k).alias("pair"), (part(a) * 65536 + part(b)).alias("parts")) for k, (a, b) in enumerate(_PARTS)]
    keyed = distinct.select("bits", F.explode(F.array(*blocks)).alias("x")).select(
        (F.col("x.parts") * len(_PARTS) + F.col("x.pair")).alias("block"), "bits"
    )
    sizes = keyed.groupBy("block").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(keyed.join(sizes, "block"), "blocks")
    small = shared.where(F.col("size") <= BLOCK).select("block", "bits").repartition("block").sortWithinPartitions("block")
    compared = small.mapInArrow(lambda batches: _compared(batches, max_bits), "a long, b long")

    flips = [0, *(1 << i for i in range(63)), -(1 << 63)]
    large = shared.where(F.col("size") > BLOCK).select("bits").distinct()
    points = F.transform(F.array(*[F.lit(x).cast("long") for x in flips]), lambda x: x.bitwiseXOR(F.col("bits")))
    around = large.select("bits", F.explode(points).alias("point"))
    if max_bits == 1:
        between = around.join(large.select(F.col("bits").alias("point")), "point").select("bits", "point")
    else:
        lowest = around.groupBy("point").agg(F.min("bits").alias("low"), F.count("*").alias("n")).where("n > 1")
        between = around.join(lowest, "point").select("bits", "low")
    return compared.union(between).where("a != b")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``bits``, ``component_id`` and ``stays``.

    ``component_id`` is the smallest ``doc_id`` of the group (null only where all of its ids are).  ``stays`` is true for one
    document of each group, the one with this id; rows equal in id and text share one verdict.
    """
    prints = stored(fingerprints(docs, shingle), "prints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    distinct = stored(prints.groupBy("bits").agg(first.alias("first")), "distinct")
    roots = components(links(distinct.select("bits"), max_bits))
    grouped = distinct.join(roots, F.col("bits") == F.col("node"), "left")
    grouped = stored(grouped.select("bits", "first", F.coalesce("root", "bits").alias("root")), "grouped")
    heads = grouped.groupBy("root").agg(F.min("first").alias("head"))
    of_bits = grouped.join(heads, "root").select("bits", "head")
    return prints.join(of_bits, "bits").select(
        "doc_id",
        "text_hash",
        "bits",
        F.col("head.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_hash") == F.col("head.text_hash"))).alias("stays"),
    )


def keep_one_of_each_group(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, with all columns, that stand for their group of near duplicates."""
    stay = near_duplicate_groups(docs, shingle, max_bits).where("stays").select("doc_id", "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    return rows.join(stay, same, "left_semi").dropDuplicates(["id", "hash"]).select("doc.*")
