"""Compare-to-latest satellite loading against a batch-by-batch simulation in plain Python."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import duckdb
import pytest

from vaultflow.plans.jobs import sat_seller_latest_compare


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def simulate(folder: str) -> set[tuple]:
    """Load each extract in order; store a hashdiff when it differs from the newest stored version."""
    rows = duckdb.sql(
        f"SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, extracted_at "
        f"FROM read_parquet('{os.path.join(folder, 'sellers.parquet')}') WHERE seller_id IS NOT NULL"
    ).fetchall()
    by_batch: dict = defaultdict(lambda: defaultdict(set))
    for sid, z, c, s, at in rows:
        hk = _sha(sid.strip(" "))
        hd = _sha("||".join((v or "").strip(" ") for v in (z, c, s)))
        by_batch[at][hk].add(hd)
    newest: dict[str, str] = {}
    stored = set()
    for at in sorted(by_batch):
        for hk, hashdiffs in by_batch[at].items():
            before = newest.get(hk)
            new = sorted(h for h in hashdiffs if h != before)
            for h in new:
                stored.add((hk, h, at))
            if new:
                newest[hk] = new[-1]
    return stored


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_compare_matches_simulation(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r.seller_hk, r.hashdiff, r.load_date) for r in sat_seller_latest_compare(spark, folder).collect()}
    assert got == simulate(folder)
