"""Reading the landing zone.

The landing zone is a folder with one Parquet dataset per table.  Every read
uses the declared schema, so the column set and types are fixed no matter what
the files say.  Filters on ``extracted_at`` are pushed to the scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.sources.schemas import FEEDS, LANDING_SCHEMAS, LANDING_TABLES


def landing_path(landing_dir: str, table: str) -> str:
    return f"{landing_dir.rstrip('/')}/{table}.parquet"


def read_landing(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Scan one landing table in full with its declared schema."""
    if table not in LANDING_SCHEMAS:
        raise KeyError(f"unknown landing table {table!r}")
    return spark.read.schema(LANDING_SCHEMAS[table]).parquet(landing_path(landing_dir, table))


def read_all_landing(
    spark: SparkSession, landing_dir: str, tables: tuple[str, ...] = LANDING_TABLES
) -> dict[str, DataFrame]:
    return {t: read_landing(spark, landing_dir, t) for t in tables}


def ts_lit(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or ISO text."""
    if isinstance(value, datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def extract_window(
    df: DataFrame, after: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Rows whose extract lies in ``(after, until]``; either bound may be open."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col("extracted_at") > ts_lit(after))
    if until is not None:
        cond = cond & (F.col("extracted_at") <= ts_lit(until))
    return df.where(cond)


def extract_batches(landing: dict[str, DataFrame]) -> list[datetime]:
    """The distinct extract stamps across all feeds, ascending.

    This is one small distributed aggregate: each feed contributes its
    distinct ``extracted_at`` values, and only that short list (one value per
    monthly extract) reaches the driver.
    """
    stamps = None
    for t in FEEDS:
        if t not in landing:
            continue
        part = landing[t].select("extracted_at").where(F.col("extracted_at").isNotNull()).distinct()
        stamps = part if stamps is None else stamps.unionByName(part)
    if stamps is None:
        return []
    return [r[0] for r in stamps.distinct().orderBy("extracted_at").collect()]
