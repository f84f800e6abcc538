"""Quality checks: seeded faults, and landing audits against brute-force DuckDB queries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from vaultflow.operators import quality
from vaultflow.operators.quality_reference_sql import QUALITY_SQL
from vaultflow.plans import jobs


def test_rule_count_is_158():
    assert quality.rule_count() == 158


def test_checks_catch_seeded_faults(spark):
    # Made-up rows: a NULL, a repeated value and an unknown label.
    df = spark.createDataFrame(
        [("a", "COMPLETED"), ("a", "OTHER"), (None, "completed"), ("b", None)], "k string, s string"
    )
    assert quality.check_not_null(df, "k").count() == 1
    assert [tuple(r) for r in quality.check_unique(df, "k").collect()] == [("a", 2)]
    bad = quality.check_accepted_values(df, "s", ["COMPLETED", "OTHER"]).collect()
    assert [tuple(r) for r in bad] == [("completed", 1)]
    report = quality.quality_report(
        {"t": df.withColumnRenamed("s", "business_order_status")},
        {"t": [("k", ("not_null", "unique")), ("business_order_status", ("not_null", "accepted_values"))]},
    )
    got = {(r.column_name, r.check_name): r.failures for r in report.collect()}
    assert got == {
        ("k", "not_null"): 1,
        ("k", "unique"): 1,
        ("business_order_status", "not_null"): 1,
        ("business_order_status", "accepted_values"): 1,
    }


def test_quality_report_on_test_tables(spark, sf001):
    report = jobs.quality_report(spark, sf001).collect()
    assert len(report) == 158
    failing = {(r.table_name, r.column_name, r.check_name) for r in report if r.failures}
    # Vault layers must be clean; only the raw feeds may fail their checks.
    assert all(t.startswith("stg_") for t, _, _ in failing), failing


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck_for(odd)


@pytest.mark.parametrize(
    "name",
    [
        "null_value_profile",
        "status_value_audit",
        "duplicate_keys_per_batch",
        "whitespace_key_audit",
        "referential_integrity_report",
        "quality_report",
    ],
)
def test_audit_matches_reference(spark, odd, odd_duck, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd_duck, QUALITY_SQL[name], ignore=())


def test_landing_ingest_quarantine(spark, odd, odd_duck, tmp_path):
    out = str(tmp_path / "ingest")
    df = jobs.landing_ingest_quarantine(spark, odd, out)
    assert_same_rows(df, odd_duck, QUALITY_SQL["landing_ingest_quarantine"], ignore=())
    written = spark.read.parquet(f"{out}/quarantine/order_items")
    assert written.where(F.col("order_item_id").isNotNull() & F.col("order_id").isNotNull()).count() == 0
    passed = spark.read.parquet(f"{out}/passed/order_items").count()
    total = odd_duck.sql("SELECT count(*) FROM order_items").fetchall()[0][0]
    assert passed + written.count() == total


def test_order_mart_as_of(spark, sf01):
    assert_same_rows(jobs.order_mart_as_of(spark, sf01), duck_for(sf01), QUALITY_SQL["order_mart_as_of"], ignore=())


def test_stored_vault_reports(spark, sf001, tmp_path):
    con = duck_for(sf001)
    for name in ("vault_full_refresh", "vault_high_water_marks", "vault_incremental_run"):
        df = getattr(jobs, name)(spark, sf001, str(tmp_path / name))
        assert_same_rows(df, con, QUALITY_SQL[name], ignore=())
