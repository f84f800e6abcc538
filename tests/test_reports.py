"""Reports built on the vault, against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from vaultflow.operators.reference_sql import REPORT_SQL
from vaultflow.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf01, odd):
    return {"sf0.01": sf01, "odd": odd}[request.param]


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_reference(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, duck_for(folder), REPORT_SQL[name], ignore=())
