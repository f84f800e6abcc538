"""Mix sources to target weights along a training run.

Every source has a weight that changes linearly from the start to the end of training.  Its mean is the
source's share of all words; a source gives each document at most three times, and what it can't give is
shared out again by weight.  Integrating a source's weight over time gives its cumulative demand for words,
and inverting that tells when each document is due.  Sorting by this position makes the training order.

All of it is DataFrame expressions.  Words are runs without ASCII white space; a null text has none, and a
document without words is never due.  A null source is a source of its own and comes last.  The order of
documents within a source is pseudo-random but fixed by their ids and texts, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultflow.llm.common import running_total, stored, words
from vaultflow.operators.ranking import global_rank

#: Weight at the start and at the end of training, dealt in turn to the sources in code-point order: means 5, 2, 1.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
MAX_REPEATS = 3


def source_targets(sized: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES) -> DataFrame:
    """One row per source of ``sized`` (``source``, ``size``): its words, target and schedule.

    Targets share all words by weight; one that passes ``MAX_REPEATS`` times its source's words stops there, and the
    loop deals out the excess until none does.  Each turn reads back two sums, whatever the number of sources.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    at = ((F.col("place") - 1) % len(schedules) + 1).cast("int")
    pick = lambda i: F.element_at(F.array(*[F.lit(float(s[i])) for s in schedules]), at)
    ranked = global_rank(sums, [F.asc_nulls_last("source")], out="place")
    sources = stored(ranked.withColumn("start", pick(0)).withColumn("finish", pick(1)), "sources")
    weight, most = (F.col("start") + F.col("finish")) / 2, MAX_REPEATS * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rate, before = 0.0, None
    while rate != before:
        full = most <= rate * weight
        capped, open_weight = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, weight))).first()
        before, rate = rate, (total - (capped or 0)) / open_weight if open_weight else rate
    return sources.select(
        F.col("source").alias("of_source"), "place", "source_size", "start", "finish",
        F.least(most.cast("double"), F.lit(rate) * weight).alias("target"),
    )


def sized(docs: DataFrame) -> DataFrame:
    """What mixing needs of each document, beside the whole row in ``doc``."""
    return docs.select(
        F.struct("*").alias("doc"), "doc_id", "source", F.xxhash64("text").alias("text_hash"), F.size(words(F.col("text"))).cast("long").alias("size")
    )


def stored_sizes(docs: DataFrame) -> DataFrame:
    """``sized`` without the texts, written once so that they are read once."""
    return stored(sized(docs).drop("doc"), "sizes")


def repeats(rows: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES) -> DataFrame:
    """Add to ``rows`` (from ``sized``) the source's ``source_size`` and ``target``, and ``copies``.

    A source is gone through in whole passes; of the last, partial pass it gives the documents whose middle lies
    before the target, so its words miss the target by half a document at most.
    """
    counts = rows.select("source", "size")
    targets = source_targets(counts, schedules)
    placed = rows.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    placed = running_total(placed, "place", ["doc_id", "text_hash"], F.col("size"), "upto", counts.count())
    passes = F.floor(F.col("target") / F.col("source_size"))
    last = F.col("upto") - F.col("size") / 2 < F.col("target") - passes * F.col("source_size")
    return placed.withColumn("copies", F.when(F.col("size") == 0, 0).otherwise(passes + last.cast("long")))


def with_positions(rows: DataFrame) -> DataFrame:
    """Add to ``rows`` (from ``repeats``) ``positions``: when each copy is due, from 0 to 1; empty without copies."""

    def due(copy: Column) -> Column:
        words_before = (copy - 1) * F.col("source_size") + F.col("upto") - F.col("size") / 2
        # The share of the source's demand that is due by then, as an area under its line of weights.
        area = F.least(words_before / F.col("target"), F.lit(1.0)) * (F.col("start") + F.col("finish")) / 2
        root = F.sqrt(F.col("start") ** 2 + 2 * (F.col("finish") - F.col("start")) * area)
        return 2 * area / (F.col("start") + root)

    each = F.transform(F.sequence(F.lit(1), F.col("copies").cast("int")), due)
    return rows.withColumn("positions", F.when(F.col("copies") > 0, each).otherwise(F.array().cast("array<double>")))


def training_order(rows: DataFrame) -> DataFrame:
    """One row per copy that the mix takes (``rows`` from ``repeats``), sorted by ``position`` from 0 to 1.

    ``copy`` numbers a document's copies from 0, and ``positions`` has the positions of all of them.
    """
    due = with_positions(rows).select("*", F.posexplode("positions").alias("copy", "position"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["position", "doc_id", "text_hash", "copy"]
    return due.repartitionByRange(parts, *order).sortWithinPartitions(*order)
