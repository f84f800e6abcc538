"""Exact global ranks and equal-size tiles without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.  To
rank the whole table instead, the rows are range-partitioned on the sort key
(Spark samples the key to pick balanced bounds, so even a value held by a
third of all rows is split across tasks), sorted within each partition, and
numbered with ``monotonically_increasing_id``.  A per-partition row count,
at most one row per partition, turns those ids into contiguous global ranks.

The sort key must be a total order (add a unique tie-breaker), so the ranks
are deterministic.  The ranked frame is checkpointed to the shared checkpoint
folder before it is read twice, so a lost executor cannot re-partition it
differently between the count and the numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.session import checkpoint_dir


def global_rank(
    df: DataFrame, order: Sequence[Column], out: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` over the whole frame."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: its first id and how many rows precede it.
    stats = ordered.groupBy("_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    stats = stats.select(
        "_pid",
        "_first",
        # The stats frame has one row per partition, so this window is tiny.
        F.sum("_n")
        .over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    ).fillna(0, subset=["_before"])
    return (
        ordered.join(F.broadcast(stats), "_pid")
        .withColumn(out, (F.col("_mid") - F.col("_first") + F.col("_before") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_first", "_before")
    )


def tile_of_rank(rank: Column, total: Column | int, tiles: int) -> Column:
    """Tile (1..tiles) of a 1-based rank, sizes differing by at most one, larger tiles first."""
    total = F.lit(total) if isinstance(total, int) else total
    q = F.floor(total / tiles)
    rem = total - q * tiles
    big = rem * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor((rank - big - 1) / q) + 1
    ).cast("int")
