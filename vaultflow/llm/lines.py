"""Line deduplication: delete every later copy of a run of lines that occurs more than once.

The corpus is read as one long sequence of line identifiers, in order of ``doc_id``.  Its suffixes are
ranked by distributed prefix doubling: once suffixes have ranks by their first ``d`` lines, the pair
(own rank, rank of the suffix ``d`` lines on) ranks them by ``2 d`` lines.  Only suffixes whose prefix
occurs again stay in the next round, so a round moves only repeated text.  Sorting goes on until no prefix
occurs again, so the longest copies are followed to their end.  Of suffixes with equal ranks, the first is the
copy that stays, the runs at the others go, and runs that overlap join into the maximal repeated run.

A run counts from ``MIN_LINES`` lines, or with fewer lines from ``MIN_WORDS`` words.  So a repeated passage goes
even if it is one line, and short lines that many texts have, such as a heading or a greeting, stay where they
stand alone.

Defined cases: null and empty texts hold no line and stay as they are; blank lines don't count and stay;
with runs of two or more lines, the blank lines inside a run go with it; runs don't cross documents;
documents equal in ``doc_id`` and ``text`` count as one document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.llm.common import SPACES, let, stored, words

#: Lines from which a run counts as repeated text, and words from which one with fewer lines does.
MIN_LINES = 3
MIN_WORDS = 5

_KEY = ("id", "text_hash")


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc`` (the whole row) beside the key that the steps below use for it."""
    return docs.select(
        F.struct("*").alias("doc"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )


def line_sequence(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int | None = MIN_WORDS) -> DataFrame:
    """One row per line with a word.

    ``line`` is its number in the document, ``left`` counts the lines from here to the end of the document, and
    ``a`` and ``b`` together identify the line by 128 bits.  ``ends`` has the number of the last line of each run
    from here that counts: of ``min_lines`` lines and, given ``min_words``, of 1, 2 and so on before it; null where
    the run is too short.  ``pos`` numbers all lines in order of their documents; the lines of one document have
    consecutive numbers.
    """
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("x")))
    full = F.filter(numbered, lambda x: F.length(F.translate(x["x"], SPACES, "")) > 0)
    if min_words:
        full = F.transform(full, lambda x: x.withField("words", F.size(words(x["x"]))))

    def ends(lines: Column, k: Column) -> Column:
        found = [F.get(lines, k + (min_lines - 1))["line"]]
        for n in reversed(range(1, min_lines) if min_words else ()):
            held = reduce(Column.__add__, [F.get(lines, k + i)["words"] for i in range(n)])
            found.insert(0, F.when(held >= min_words, F.get(lines, k + (n - 1))["line"]))
        return F.array(*found)

    def described(lines: Column) -> Column:
        return F.transform(
            lines,
            lambda x, k: F.struct(
                x["line"].alias("line"),
                ends(lines, k).alias("ends"),
                (F.size(lines) - k).alias("left"),
                F.xxhash64(x["x"]).alias("a"),
                F.xxhash64(F.lit(1), x["x"]).alias("b"),
            ),
        )

    rows = _keyed(docs).select(*_KEY, F.explode(let(full, described)).alias("at")).select(*_KEY, "at.*")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, *_KEY).dropDuplicates([*_KEY, "line"]).sortWithinPartitions(*_KEY, "line")
    return ordered.withColumn("pos", F.monotonically_increasing_id())


def _ranked(suffixes: DataFrame, *by: str) -> DataFrame:
    """The suffixes that share the columns ``by`` with another one; ``rank`` is the first position among them."""
    groups = suffixes.groupBy(*by).agg(F.min("pos").alias("rank"), F.count("*").alias("copies")).where("copies > 1")
    return suffixes.join(groups, list(by)).select(*_KEY, "line", "ends", "left", "pos", "rank")


def repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int | None = MIN_WORDS) -> DataFrame:
    """The maximal runs of lines to delete: ``id``, ``text_hash``, ``first`` and ``last`` (line numbers).

    ``copied`` is the greatest depth, in lines, at which sorting found a copy of one earlier place in the run.
    """
    suffixes = stored(_ranked(stored(line_sequence(docs, min_lines, min_words), "lines"), "a", "b"), "suffixes")
    depth, found = 1, []
    while depth <= min_lines or not suffixes.isEmpty():
        if min_words or depth >= min_lines:  # shorter runs can count too, so with words every depth is visited
            # The lines after the shortest run of a longer copy start copies themselves.
            end = F.get("ends", F.lit(min(depth, min_lines) - 1 if min_words else 0))
            copies = suffixes.where("pos > rank").select(*_KEY, "line", "pos", end.alias("end"), F.lit(depth).alias("depth"))
            found.append(copies.where("end IS NOT NULL"))
        step = depth if depth >= min_lines else 1 if min_words else min(depth, min_lines - depth)
        ahead = suffixes.select((F.col("pos") - step).alias("pos"), F.col("rank").alias("next"))
        pairs = suffixes.where(F.col("left") >= depth + step).withColumnRenamed("rank", "own").join(ahead, "pos")
        suffixes = stored(_ranked(pairs, "own", "next"), "suffixes")
        depth += step
    in_document = Window.partitionBy(*_KEY).orderBy("pos", "end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.max("end").over(in_document.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("line") > before + 1, F.lit(True))
    later = reduce(DataFrame.unionByName, found).withColumn("apart", apart.cast("int"))
    runs = later.withColumn("run", F.sum("apart").over(in_document))
    return runs.groupBy(*_KEY, "run").agg(F.min("line").alias("first"), F.max("end").alias("last"), F.max("depth").alias("copied")).drop("run")


def drop_repeated_lines(docs: DataFrame, min_lines: int | None = None) -> DataFrame:
    """``docs`` without the later copies of repeated runs of lines; with ``min_lines``, only runs of so many lines count.

    ``doc`` holds each row as it was, ``text`` what is left of its text and ``cut_lines`` how many lines went.
    """
    found = repeated_runs(docs, min_lines, None) if min_lines else repeated_runs(docs)
    runs = found.groupBy(*_KEY).agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))
    start = F.array(F.struct(F.lit(-1).alias("first"), F.lit(-1).alias("last")))

    def between_runs(x: Column) -> Column:
        until = lambda i: F.coalesce(F.get("runs", i)["first"], F.size(x))
        return F.flatten(F.transform(F.concat(start, "runs"), lambda r, i: F.slice(x, r["last"] + 2, until(i) - r["last"] - 1)))

    left = F.array_join(let(F.split("text", "\n"), between_runs), "\n")
    lost = F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return _keyed(docs).join(runs, list(_KEY), "left").select(
        "doc",
        F.when(F.col("runs").isNull(), F.col("text")).otherwise(left).alias("text"),
        F.coalesce(lost, F.lit(0)).alias("cut_lines"),
    )
