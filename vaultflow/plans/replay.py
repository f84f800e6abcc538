"""A lazy, read-only view of the whole vault, defined by the landing zone.

Loading every extract in ascending order into an empty insert-only vault
gives each key (or version) the earliest extract that carried it.  That
result can be computed in one pass: stage all landing rows as a replay
(``load_date = extracted_at``) and run the loaders with no existing target.
:class:`LandingVault` does that lazily and memoizes every table's plan, so
any stored table, or any report built on it, is one Spark plan over the
landing files with no intermediate writes.

``until`` restricts the view to extracts at or before a point in time, which
gives the vault (and marts) as they stood after that extract.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultflow.functions.hashing import digests_as_bytes
from vaultflow.operators.staging import DEFAULT_SOURCE, stage
from vaultflow.operators.vault import SatSpec, satellite_versions
from vaultflow.plans.model import (
    DERIVED_TABLES,
    RAW_SPECS,
    RAW_TABLES,
    build_derived,
    load_raw_table,
)
from vaultflow.sources.landing import extract_window, read_landing
from vaultflow.sources.schemas import FEEDS, LANDING_TABLES


class LandingVault:
    """Every stored table as a lazy plan over the landing zone."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        record_source: str = DEFAULT_SOURCE,
        until: datetime | None = None,
        reference_load_ts: datetime | str = "2016-10-01 03:00:00",
        run_ts: datetime | None = None,
    ):
        self.spark = spark
        self.landing_dir = landing_dir
        self.record_source = record_source
        self.until = until
        self.reference_load_ts = reference_load_ts
        self.run_ts = run_ts
        self._landing: dict[str, DataFrame] = {}
        self._staged: dict[str, DataFrame] = {}
        self._tables: dict[str, DataFrame] = {}
        self._packed: dict[str, DataFrame] = {}

    def landing(self, table: str) -> DataFrame:
        if table not in self._landing:
            df = read_landing(self.spark, self.landing_dir, table)
            if self.until is not None and table in FEEDS:
                df = extract_window(df, until=self.until)
            self._landing[table] = df
        return self._landing[table]

    def staged(self, table: str) -> DataFrame:
        if table not in self._staged:
            load_ts = None if table in FEEDS else self.reference_load_ts
            self._staged[table] = stage(self.landing(table), table, load_ts, self.record_source)
        return self._staged[table]

    def table(self, name: str) -> DataFrame:
        """A stored table (raw vault, business vault or mart) by name."""
        if name in self._tables:
            return self._tables[name]
        if name in RAW_SPECS:
            self._tables[name] = load_raw_table(name, self.staged(RAW_SPECS[name].source))
        elif name in DERIVED_TABLES:
            raw = {t: self.table(t) for t in RAW_TABLES}
            self._tables.update(build_derived(raw, self.run_ts))
        else:
            raise KeyError(f"unknown stored table {name!r}")
        return self._tables[name]

    def packed(self, name: str) -> DataFrame:
        """A stored table with its digests as bytes, so that plans which join and group by them move half as much."""
        if name in self._packed:
            return self._packed[name]
        if name in RAW_SPECS:
            spec = RAW_SPECS[name]
            staged = self.staged(spec.source)
            sat = isinstance(spec, SatSpec)
            self._packed[name] = satellite_versions(staged, spec, packed=True) if sat else digests_as_bytes(load_raw_table(name, staged))
        elif name in DERIVED_TABLES:
            self._packed.update(build_derived({t: self.packed(t) for t in RAW_TABLES}, self.run_ts))
        else:
            raise KeyError(f"unknown stored table {name!r}")
        return self._packed[name]

    def raw(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in RAW_TABLES}

    def all_landing(self) -> dict[str, DataFrame]:
        return {t: self.landing(t) for t in LANDING_TABLES}
