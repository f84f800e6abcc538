"""Row-multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # Sums and averages of doubles depend on evaluation order in their last bits.
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v).normalize()
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def rows_of_spark(df, ignore=()):
    cols = [c for c in df.columns if c not in ignore]
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    assert not missing, f"reference lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def _pair_off(extra: list, missing: list) -> tuple[list, list]:
    """Drop pairs of rows that differ only in the last digits of a double."""
    left = []
    pool = list(missing)
    for row in extra:
        for i, other in enumerate(pool):
            if len(row) == len(other) and all(_close(a, b) for a, b in zip(row, other)):
                pool.pop(i)
                break
        else:
            left.append(row)
    return left, pool


def assert_same_rows(df, con, sql, ignore=("pl_load_date",), show=5):
    cols, got = rows_of_spark(df, ignore)
    want = rows_of_duck(con, sql, cols)
    cg, cw = Counter(got), Counter(want)
    extra, missing = _pair_off(list((cg - cw).elements()), list((cw - cg).elements()))
    assert not extra and not missing, (
        f"{len(got)} rows vs {len(want)} expected; "
        f"{len(extra)} unexpected e.g. {extra[:show]}; {len(missing)} missing e.g. {missing[:show]}; cols={cols}"
    )
