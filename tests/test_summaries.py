"""Reports from stored summaries, against exact figures over the same rows."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.conftest import duck_for
from vaultflow.operators import summaries
from vaultflow.operators.reference_sql import ORDER_PERSONS_SQL
from vaultflow.plans import jobs


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf01, odd):
    return {"sf0.01": sf01, "odd": odd}[request.param]


def test_persons_of_every_span_are_near_the_exact_number(spark, folder):
    exact = duck_for(folder).sql(f"""
        WITH p AS (SELECT order_hk, customer_unique_id AS person, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m
                   FROM ({ORDER_PERSONS_SQL})), months AS (SELECT DISTINCT m FROM p)
        SELECT a.m, b.m, count(DISTINCT order_hk), count(DISTINCT person)
        FROM months a JOIN months b ON a.m <= b.m JOIN p ON p.m BETWEEN a.m AND b.m GROUP BY a.m, b.m""").fetchall()
    got = {(r.first_month, r.last_month): r for r in jobs.active_persons_by_period(spark, folder).collect()}
    assert len(got) == len(exact)
    for first, last, orders, persons in exact:
        assert got[first, last].orders == orders
        assert abs(got[first, last].persons_estimate - persons) <= max(5, 0.03 * persons)


def test_drift_is_near_the_exact_distance(spark, folder):
    root, con = tempfile.mkdtemp(prefix="drift-"), duck_for(folder)
    got = {(r.table_name, r.column_name, r.extracted_at): r for r in jobs.extract_drift_report(spark, folder, root=root).collect()}
    rows = 0
    for table, columns in summaries.WATCHED.items():
        for column in columns:
            values = con.sql(f"SELECT extracted_at, list({column}::DOUBLE), count(*) FROM {table} GROUP BY 1 ORDER BY 1").fetchall()
            before = None
            for at, numbers, count in values:
                numbers = sorted(x for x in numbers if x is not None)
                row, rows = got[table, column, at], rows + 1
                assert row.value_count == len(numbers)
                assert row.null_share == pytest.approx(1 - len(numbers) / count)
                if before and numbers:
                    assert row.distance == pytest.approx(_distance(before, numbers), abs=0.01)
                else:
                    assert row.distance is None
                before = numbers
    assert rows == len(got)
    # A second report finds every extract summarised and adds none.
    files = lambda: sum(name.endswith(".parquet") for name in os.listdir(f"{root}/extract_summaries"))
    assert files() and jobs.extract_drift_report(spark, folder, root=root).count() == rows


def _distance(a: list[float], b: list[float]) -> float:
    from bisect import bisect_right

    return max(abs(bisect_right(a, x) / len(a) - bisect_right(b, x) / len(b)) for x in {*a, *b})
