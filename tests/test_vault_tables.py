"""Every stored vault table, built lazily from the landing zone, against the reference SQL."""

from __future__ import annotations

import hashlib

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from vaultflow.operators.vault import unseen
from vaultflow.plans.model import STORED_TABLES
from vaultflow.plans.reference_sql import vault_table_sql
from vaultflow.plans.replay import LandingVault


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark, sf01, odd):
    folder = {"sf0.01": sf01, "odd": odd}[request.param]
    return LandingVault(spark, folder), duck_for(folder)


@pytest.mark.parametrize("table", STORED_TABLES)
def test_table_matches_reference(setup, table):
    vault, con = setup
    assert_same_rows(vault.table(table), con, vault_table_sql(table))


def test_unseen_rows_are_the_same_for_small_and_whole_batches(spark):
    """Made-up digests; a row without a known pair of digests is new, however the stored ones are looked up."""
    shape = "n int, order_hk binary, hashdiff binary"
    digest = lambda *x: [hashlib.sha256(str(v).encode()).digest() for v in x]
    rows = spark.createDataFrame([(i, *digest(i, i % 3)) for i in range(20)], shape)
    stored = spark.createDataFrame([(i, *digest(i, i % 2)) for i in range(0, 40, 2)], shape)
    new = {i for i in range(20) if i % 2 or i % 3}
    for whole in (False, True):
        left = unseen(rows, stored, ["order_hk", "hashdiff"], whole)
        assert left.columns == rows.columns and {r.n for r in left.collect()} == new
