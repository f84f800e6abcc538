"""Generic raw-vault loaders: hubs, links and satellites.

Each loader takes a staged frame (one batch, or many extracts staged as a
replay) and, optionally, the target's current contents, and returns exactly
the rows to append.  The raw vault is insert-only: a hub gains unseen business
keys, a link unseen key combinations, and a satellite unseen
``(hash key, hashdiff)`` pairs.

Loading several extracts in one call gives the same rows as loading them one
by one: a key's (or version's) row carries the earliest ``load_date`` among
its staged rows, and keys already stored are removed with an anti join.  That
makes the loaders idempotent, so re-running a batch after a failure appends
nothing twice.

Physical shape: one shuffle on the key to group staged rows, plus one
shuffle-join against the target's key columns (never a broadcast: hubs and
satellites grow with the data).  Only key and hashdiff columns of the target
are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.functions.hashing import (
    as_text,
    composite_key,
    hash_key,
    hashdiff,
    sha256_hex,
    spelled,
    trim_spaces,
)

AUDIT = ("load_date", "record_source")


@dataclass(frozen=True)
class HubSpec:
    """A hub keyed by one business key."""

    name: str
    source: str
    key: str
    hk: str


@dataclass(frozen=True)
class LinkSpec:
    """A link over several key parts.

    ``parts`` are ``(column, kind)`` pairs in hash order (``kind`` as in
    :func:`vaultflow.functions.hashing.as_text`).  ``parents`` maps each parent
    hash-key column to the part it hashes.  ``carry`` lists parts stored as
    they are, such as a child sequence number that has no hub.
    """

    name: str
    source: str
    parts: tuple[tuple[str, str], ...]
    hk: str
    parents: tuple[tuple[str, str], ...]
    carry: tuple[str, ...] = ()


@dataclass(frozen=True)
class SatSpec:
    """A satellite: hash key, hashdiff over an ordered payload, stored payload.

    ``key_parts`` with one part gives a plain hash key, several give a
    composite one.  ``required`` rows must have these columns non-NULL.
    ``carry`` columns are stored before the payload but not hashed.
    """

    name: str
    source: str
    hk: str
    key_parts: tuple[tuple[str, str], ...]
    payload: tuple[tuple[str, str], ...]
    required: tuple[str, ...]
    carry: tuple[str, ...] = ()

    def stored_columns(self) -> list[str]:
        return [
            self.hk,
            "hashdiff",
            *self.carry,
            *[c for c, _ in self.payload],
            *AUDIT,
        ]


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key part is NULL; empty strings pass."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def _first_seen(carried: Sequence[str]) -> list[Column]:
    """Aggregate: the row with the earliest load date (ties broken on the stored values)."""
    return [F.min(F.struct(*AUDIT, *carried)).alias("_first")]


def _unpack_first(carried: Sequence[str]) -> list[Column]:
    return [F.col(f"_first.{c}").alias(c) for c in (*carried, *AUDIT)]


def unseen(rows: DataFrame, existing: DataFrame, keys: Sequence[str], whole: bool = False) -> DataFrame:
    """The ``rows`` whose ``keys``, digests as bytes, aren't among the ``existing`` ones.

    Keys are matched by 128 bits of their digests, so that less is moved.  Of the existing ones only those that ``rows``
    holds too are kept.  Where ``rows`` is small enough to be broadcast, the existing table is just scanned, however
    large it is.  With ``whole``, for a batch about as large as the table, the rows are made once and not looked up first.
    """
    known = F.concat(*[F.substring(k, 1, 16 // len(keys)) for k in keys]).alias("_known")
    seen = existing.select(known)
    if not whole:
        seen = seen.join(rows.select(known), "_known", "left_semi")
    return rows.select("*", known).join(seen, "_known", "left_anti").drop("_known")


def load_hub(staged: DataFrame, spec: HubSpec, existing: DataFrame | None = None) -> DataFrame:
    """Unseen trimmed business keys with their hash key and first load."""
    rows = require_keys(staged, [spec.key]).select(
        trim_spaces(spec.key).alias(spec.key), *AUDIT
    )
    first = rows.groupBy(spec.key).agg(*_first_seen([]))
    out = first.select(
        sha256_hex(F.col(spec.key)).alias(spec.hk),
        F.col(spec.key),
        *_unpack_first([]),
    )
    if existing is not None:
        out = out.join(existing.select(spec.hk), spec.hk, "left_anti")
    return out


def load_link(staged: DataFrame, spec: LinkSpec, existing: DataFrame | None = None) -> DataFrame:
    """Unseen key combinations, trimmed before de-duplication, with parent hash keys."""
    part_cols = [c for c, _ in spec.parts]
    rows = require_keys(staged, part_cols).select(
        *[(trim_spaces(c) if kind == "text" else F.col(c)).alias(c) for c, kind in spec.parts],
        *AUDIT,
    )
    first = rows.groupBy(*part_cols).agg(*_first_seen([]))
    out = first.select(
        composite_key(spec.parts).alias(spec.hk),
        *[sha256_hex(as_text(c, "text")).alias(name) for name, c in spec.parents],
        *[F.col(c) for c in spec.carry],
        *_unpack_first([]),
    )
    if existing is not None:
        out = out.join(existing.select(spec.hk), spec.hk, "left_anti")
    return out


def hash_key_expr(spec: HubSpec | LinkSpec | SatSpec) -> Column:
    """A raw table's hash-key expression over staged columns."""
    if isinstance(spec, HubSpec):
        return hash_key(spec.key)
    return composite_key(spec.parts) if isinstance(spec, LinkSpec) else _hash_key_expr(spec)


def _hash_key_expr(spec: SatSpec) -> Column:
    if len(spec.key_parts) == 1:
        c, kind = spec.key_parts[0]
        return sha256_hex(as_text(c, kind))
    return composite_key(spec.key_parts)


def satellite_versions(staged: DataFrame, spec: SatSpec, per_load: bool = False, packed: bool = False) -> DataFrame:
    """Distinct ``(hk, hashdiff)`` versions of a staged frame, with the first row of each.

    With ``per_load=True`` a version is kept once per ``load_date`` instead of
    once overall (used by compare-to-latest loading).  With ``packed=True``
    digests are given as bytes.
    """
    payload_cols = [c for c, _ in spec.payload]
    stored = [*spec.carry, *payload_cols]
    rows = require_keys(staged, spec.required).select(F.unhex(_hash_key_expr(spec)).alias(spec.hk), *stored, *AUDIT)
    group = [spec.hk, "hashdiff"] + (["load_date"] if per_load else [])
    # Partition on the hash key alone: it satisfies this grouping and the
    # per-key "current version" window that usually follows, so the two share
    # one shuffle.  A key's rows are its versions, a bounded number.  Digests
    # don't compress, so the key moves as bytes and the hashdiff is made after.
    key, version = F.col(spec.hk), hashdiff(spec.payload)
    key, version = (key, F.unhex(version)) if packed else (spelled(key), version)
    rows = rows.repartition(key).select(key.alias(spec.hk), version.alias("hashdiff"), *stored, *AUDIT)
    if per_load:
        first = rows.groupBy(*group).agg(F.min(F.struct("record_source", *stored)).alias("_first"))
        return first.select(
            spec.hk,
            "hashdiff",
            *[F.col(f"_first.{c}").alias(c) for c in stored],
            "load_date",
            F.col("_first.record_source").alias("record_source"),
        )
    first = rows.groupBy(*group).agg(*_first_seen(stored))
    return first.select(spec.hk, "hashdiff", *_unpack_first(stored))


def load_satellite(
    staged: DataFrame,
    spec: SatSpec,
    existing: DataFrame | None = None,
    compare: str = "history",
) -> DataFrame:
    """Rows to append to a satellite.

    ``compare="history"`` stores a version once ever: a return to an earlier
    payload is not stored again.  ``compare="latest"`` stores a version when it
    differs from the key's newest stored version before its batch, so a return
    to an earlier payload becomes a new row.
    """
    if compare == "history":
        out = satellite_versions(staged, spec)
        if existing is not None:
            out = out.join(existing.select(spec.hk, "hashdiff"), [spec.hk, "hashdiff"], "left_anti")
        return out
    if compare == "latest":
        return _load_against_latest(staged, spec, existing)
    raise ValueError(f"compare must be 'history' or 'latest', not {compare!r}")


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[Column] | None = None
) -> DataFrame:
    """Newest row of each key: greatest ``load_date``, ties to the greater ``hashdiff``."""
    keys = [key] if isinstance(key, str) else list(key)
    order = order or [F.col("load_date").desc(), F.col("hashdiff").desc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _load_against_latest(
    staged: DataFrame, spec: SatSpec, existing: DataFrame | None
) -> DataFrame:
    """Compare-to-latest loading over one or more batches.

    Per key, the batches are folded in load order: a batch stores each of its
    distinct hashdiffs that differs from the newest version stored before it,
    and the newest version afterwards is the greatest hashdiff it stored (or
    the previous one if it stored none).  The fold runs as a Spark
    higher-order ``aggregate`` over the key's distinct versions, which number
    at most (batches x distinct payloads) per key.
    """
    cand = satellite_versions(staged, spec, per_load=True)
    hk = spec.hk
    # Events sort by load date, then seeds (rank 0) before candidates (rank 1), then hashdiff.
    events = cand.select(
        hk,
        F.struct(
            F.col("load_date").alias("ts"), F.lit(1).alias("rank"), F.col("hashdiff").alias("h")
        ).alias("e"),
    )
    if existing is not None:
        seed = latest_per_key(existing.select(hk, "hashdiff", "load_date"), hk).select(
            hk,
            F.struct(
                F.col("load_date").alias("ts"), F.lit(0).alias("rank"), F.col("hashdiff").alias("h")
            ).alias("e"),
        )
        # Only keys present in this load need their seed.
        seed = seed.join(cand.select(hk).distinct(), hk, "left_semi")
        events = seed.unionByName(events)

    init = F.struct(
        F.lit(None).cast("string").alias("prev"),
        F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit(None).cast("string").alias("cur"),
        F.array().cast("array<struct<ts:timestamp_ntz,h:string>>").alias("out"),
    )

    def step(acc: Column, e: Column) -> Column:
        new_batch = acc["ts"].isNull() | (e["ts"] != acc["ts"])
        prev = F.when(new_batch, F.coalesce(acc["cur"], acc["prev"])).otherwise(acc["prev"])
        cur = F.when(new_batch, F.lit(None).cast("string")).otherwise(acc["cur"])
        is_seed = e["rank"] == 0
        stores = (~is_seed) & (prev.isNull() | (e["h"] != prev))
        # A seed is the newest version stored before this load: the comparison point.
        prev = F.when(is_seed, e["h"]).otherwise(prev)
        cur = F.when(is_seed, F.lit(None).cast("string")).when(stores, e["h"]).otherwise(cur)
        out = F.when(
            stores,
            F.concat(acc["out"], F.array(F.struct(e["ts"].alias("ts"), e["h"].alias("h")))),
        ).otherwise(acc["out"])
        return F.struct(prev.alias("prev"), e["ts"].alias("ts"), cur.alias("cur"), out.alias("out"))

    folded = (
        events.groupBy(hk)
        .agg(F.array_sort(F.collect_list("e")).alias("es"))
        .select(hk, F.aggregate("es", init, step)["out"].alias("out"))
        .select(hk, F.explode("out").alias("o"))
        .select(hk, F.col("o.ts").alias("load_date"), F.col("o.h").alias("hashdiff"))
    )
    return cand.join(folded, [hk, "hashdiff", "load_date"], "left_semi").select(
        *spec.stored_columns()
    )
