"""Periodic runs of words: stretches that repeat the same words over and over.

A run is a stretch whose words recur at a fixed distance, its smallest period.  It holds the period at least twice
and at least ``MIN_LENGTH`` words, and no neighbouring word continues it.  Every word of such a run occurs in it
twice or more, so a word that occurs only once within a segment of the text lies in no run of that segment and splits
it.  The pieces are split again by the words that have become rare in them, until none is left.  Ordinary prose falls
apart at once; the few segments that survive are scanned at every distance up to half their length.

A scan at one distance looks at few places.  A run matches itself there over at least as many words as the distance,
so a window of four words is only compared at steps short enough to meet every such match.

Defined cases: a null or blank text has no words and no runs; repeated rows are judged one by one; texts of any
length are read whole; an empty table gives an empty result.  Other columns of the table, whatever their names,
aren't read.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 12
#: Words compared at once when a distance is probed.
GRAM = 4
_WORD = re.compile(r"[^ \t-\r]+")
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)

Run = tuple[int, int, int]


def segments(ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """The segments of ``ids`` that remain once every word too rare for a run has split its segment."""
    waiting = [(0, len(ids))]
    while waiting:
        start, end = waiting.pop()
        _, word, times = np.unique(ids[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(times[word] < 2)
        if not len(rare):
            yield start, end
            continue
        edges = np.concatenate(([-1], rare, [end - start]))
        for i in np.flatnonzero(np.diff(edges) > MIN_LENGTH):
            waiting.append((start + int(edges[i]) + 1, start + int(edges[i + 1])))


def _matches(ids: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The stretch around ``at`` where each word equals the one ``period`` later: its start and end."""
    n, end, step = len(ids) - period, at, 64
    while end < n:
        same = ids[end : min(end + step, n)] == ids[end + period : min(end + step, n) + period]
        if not same.all():
            end += int(same.argmin())
            break
        end, step = min(end + step, n), 2 * step
    start, step = at, 64
    while start > 0:
        low = max(start - step, 0)
        same = (ids[low:start] == ids[low + period : start + period])[::-1]
        if not same.all():
            start -= int(same.argmin())
            break
        start, step = low, 2 * step
    return start, end


def _has_shorter_period(ids: np.ndarray, start: int, period: int) -> bool:
    """Whether the run from ``start`` also repeats at a divisor of ``period``."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            part = period // factor
            if np.array_equal(ids[start : start + period], ids[start + part : start + part + period]):
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return False


def runs_of_segment(ids: np.ndarray) -> list[Run]:
    """All runs of a segment as (start, length, period)."""
    n = len(ids)
    runs: list[Run] = []
    if n < MIN_LENGTH:
        return runs
    grams = sum(ids[i : n - GRAM + 1 + i].astype(np.uint64) * _FACTORS[i] for i in range(GRAM))
    known = np.zeros((0, 3), np.int64)
    for period in range(1, n // 2 + 1):
        least = max(MIN_LENGTH - period, period)  # a run matches itself over at least so many words
        places = np.arange(0, n - period - GRAM + 1, least - GRAM + 1)
        hits = places[grams[places] == grams[places + period]]
        if not len(hits):
            continue
        if len(known) != len(runs):
            known = np.array(runs, np.int64).reshape(-1, 3)
        multiple = known[period % known[:, 2] == 0]
        done = 0
        for at in hits.tolist():
            if at < done:
                continue
            around = multiple[(multiple[:, 0] <= at) & (at + period < multiple[:, 0] + multiple[:, 1])]
            if len(around):  # inside a run of a shorter period, which matches at its multiples too
                done = int((around[:, 0] + around[:, 1]).max()) - period
                continue
            start, end = _matches(ids, at, period)
            done = end
            if end - start >= least and not _has_shorter_period(ids, start, period):
                runs.append((start, end - start + period, period))
    return runs


def runs_of_words(words: list[str]) -> list[Run]:
    """All runs of a text's words as (start, length, period), by start, then period."""
    numbers: defaultdict[str, int] = defaultdict(count().__next__)
    ids = np.array([numbers[word] for word in words], np.int64)
    found = []
    for start, end in segments(ids):
        found += [(start + at, length, period) for at, length, period in runs_of_segment(ids[start:end])]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs: list[Run]) -> str:
    """The words joined by single spaces, with each run cut down to its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return " ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep).tolist()])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its ``runs`` (start, length and period in words) and the ``collapsed`` text."""
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1):
                words = _WORD.findall(text.as_py() or "")
                found = runs_of_words(words)
                runs.append([dict(zip(("start", "length", "period"), x, strict=True)) for x in found])
                texts.append(collapsed(words, found))
            columns = [batch.column(0), pa.array(runs, pa.list_(run)), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])

    shape = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, shape)
