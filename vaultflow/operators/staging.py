"""Staging: landing rows plus the load audit columns.

Staging keeps every row (repeats and NULLs included) and changes no value.  It
selects the table's own columns in declared order and appends ``load_date``
and ``record_source``.

``load_date`` is the batch's single load time.  When ``load_ts`` is None the
frame is staged as a *replay*: each row's batch is its own extract, so
``load_date = extracted_at``.  That lets one lazy plan stand for loading every
extract in order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.sources.landing import ts_lit
from vaultflow.sources.schemas import columns_of

DEFAULT_SOURCE = "LANDING"


def stamp_audit(
    df: DataFrame,
    columns: list[str],
    load_ts: datetime | str | None,
    record_source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Select ``columns`` and append ``load_date`` and ``record_source``."""
    load_date = F.col("extracted_at") if load_ts is None else ts_lit(load_ts)
    return df.select(
        *columns,
        load_date.cast("timestamp_ntz").alias("load_date"),
        F.lit(record_source).alias("record_source"),
    )


def stage(
    df: DataFrame,
    table: str,
    load_ts: datetime | str | None = None,
    record_source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Stage one landing table; ``load_ts=None`` stages it as a replay of its extracts."""
    if load_ts is None and "extracted_at" not in df.columns:
        raise ValueError(f"{table} has no extracted_at; give it a load time")
    return stamp_audit(df, columns_of(table), load_ts, record_source)


def stage_all(
    landing: dict[str, DataFrame],
    load_ts: datetime | str | None = None,
    record_source: str = DEFAULT_SOURCE,
    reference_load_ts: datetime | str | None = None,
) -> dict[str, DataFrame]:
    """Stage every given table.  Reference tables need ``reference_load_ts`` in a replay."""
    out = {}
    for table, df in landing.items():
        ts = load_ts
        if "extracted_at" not in df.columns:
            ts = load_ts if load_ts is not None else reference_load_ts
        out[table] = stage(df, table, ts, record_source)
    return out
