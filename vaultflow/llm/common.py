"""Helpers shared by the corpus operators: words, stored intermediate tables, running totals."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.session import scratch_location

#: The ASCII white space that separates words: tab, line feed, vertical tab, form feed, return, space.
SPACES = "\t\n\x0b\x0c\r "
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column, lower: bool = False) -> Column:
    """The words of ``text`` as an array: maximal runs without ASCII white space; none for null.

    ``lower`` lower-cases A-Z only, so the result is the same in every locale.
    """
    found, put = SPACES, " " * len(SPACES)
    if lower:
        found, put = found + UPPER, put + UPPER.lower()
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), found, put), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage so that a lost executor costs no earlier step, keeps columns prunable, and
    gives Spark the table's true size when it picks a join.  The folder goes when the application ends.
    """
    spark = df.sparkSession
    path = scratch_location(spark, name)
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def running_total(
    df: DataFrame, group: str, order: Sequence[str], value: Column, out: str, rows: int
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``group`` up to and with this one.

    The order within a group is pseudo-random but fixed by the ``order`` columns.  A group of any size
    is split into hash buckets that are summed side by side, and then only one total per bucket is summed
    along the group.  With as many buckets as the root of ``rows``, the size of the frame, neither step
    has more rows in one place than that.  ``group`` must not hold nulls.
    """
    buckets = isqrt(rows) + 1
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int")).withColumn("_value", value)
    before = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        df.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_at"))
        .agg(F.sum("_value").alias("_total"))
        .select("_group", "_at", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("_inside", F.sum("_value").over(inside))
        .join(totals, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_at")))
        .withColumn(out, F.col("_before") + F.col("_inside"))
        .drop("_group", "_at", "_before", "_bucket", "_value", "_inside")
    )
