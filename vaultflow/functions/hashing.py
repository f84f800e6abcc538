"""Hash keys and change-detection digests, as built-in Spark expressions.

All digests are lower-case hex SHA-256 of UTF-8 text, so they are stable
across engines and runs:

* a hash key is the digest of a business key trimmed of U+0020 spaces (tabs,
  case and inner text are kept);
* a composite key joins its trimmed parts with ``||`` and is NULL when any
  part is NULL, so an incomplete key can never match or be stored;
* a hashdiff joins the payload fields with ``||`` and counts a NULL field as
  the empty string, so NULL and ``''`` give the same version.

Numbers are rendered as plain decimal digits (money keeps its two decimals),
and timestamps as ``yyyy-MM-dd HH:mm:ss.SSS``.  The timestamp text is built
from its calendar fields, so it does not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = "||"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only (Spark's ``trim`` does exactly that)."""
    return F.trim(_col(c))


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def timestamp_text(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` of a timestamp_ntz, truncated to milliseconds."""
    c = _col(c)
    millis = F.floor(F.date_part(F.lit("SECOND"), c) * 1000).cast("int") % 1000
    # format_string renders NULL arguments as text, so keep NULL explicitly.
    return F.when(c.isNotNull(), F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d.%03d",
        F.year(c),
        F.month(c),
        F.dayofmonth(c),
        F.hour(c),
        F.minute(c),
        F.second(c),
        millis,
    ))


def as_text(c: str | Column, kind: str) -> Column:
    """Render one field for hashing.

    ``kind`` is ``"text"`` (trimmed of U+0020), ``"raw"`` (text kept as is),
    ``"number"`` (integer or decimal digits) or ``"timestamp"``.
    """
    c = _col(c)
    if kind == "text":
        return trim_spaces(c)
    if kind == "raw":
        return c
    if kind == "number":
        return c.cast("string")
    if kind == "timestamp":
        return timestamp_text(c)
    raise ValueError(f"unknown field kind {kind!r}")


def spelled(digest: str | Column) -> Column:
    """A digest's 32 bytes as lower-case hex text."""
    return F.lower(F.hex(_col(digest)))


def _digests(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(c).alias(c) if c == "hashdiff" or c.endswith("_hk") else c for c in df.columns])


def digests_as_bytes(df: DataFrame) -> DataFrame:
    """The frame with its hash keys and hashdiffs as bytes: they sort and join alike, at half the size."""
    return _digests(df, F.unhex)


def digests_as_text(df: DataFrame) -> DataFrame:
    """The reverse of :func:`digests_as_bytes`."""
    return _digests(df, spelled)


def fingerprint(columns: Sequence[str | Column]) -> Column:
    """128 bits that stand for the values of the columns, nulls included, where only their equality counts."""
    values = [_col(c) for c in columns]
    values += [v.isNull() for v in values]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def hash_key(c: str | Column) -> Column:
    """Hash key of a single business key."""
    return sha256_hex(trim_spaces(c))


def composite_key(parts: Sequence[tuple[str | Column, str]]) -> Column:
    """Hash key of several parts; NULL if any part is NULL."""
    pieces: list[Column] = []
    for i, (c, kind) in enumerate(parts):
        if i:
            pieces.append(F.lit(SEPARATOR))
        pieces.append(as_text(c, kind))
    return sha256_hex(F.concat(*pieces))


def hashdiff(payload: Sequence[tuple[str | Column, str]]) -> Column:
    """Digest of an ordered payload; NULL fields count as ``''``."""
    fields = [F.coalesce(as_text(c, kind), F.lit("")) for c, kind in payload]
    return sha256_hex(F.concat_ws(SEPARATOR, *fields))
