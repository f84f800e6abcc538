"""Reference SQL for the data-quality jobs and the stored-vault reports, in DuckDB's dialect.

Like the other reference statements, each runs over the landing tables
registered as views under their own names and states what the Spark job of
the same name returns.
"""

from __future__ import annotations

import re

from vaultflow.operators.quality import (
    ACCEPTED_VALUES,
    QUALITY_RULES,
    RELATIONS,
    STAGED_RULE_TABLES,
    WHITESPACE_KEY_COLUMNS,
)
from vaultflow.plans.model import RAW_TABLES, STORED_TABLES
from vaultflow.plans.reference_sql import PL_ORDER_ANALYTICS_SQL, STAGED_FEED_SQL, VAULT_TABLE_SQL
from vaultflow.sources.schemas import FEED_KEYS, FEEDS, LANDING_SCHEMAS, REQUIRED_KEYS


def _types(table: str) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in LANDING_SCHEMAS[table].fields}


NULL_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) AS total_rows FROM {t}"
    for t, schema in LANDING_SCHEMAS.items()
    for c in schema.fieldNames()
)

STATUS_VALUE_AUDIT_SQL = """
SELECT order_status, count(*) AS row_count, count(DISTINCT trim(order_id, ' ')) AS order_count
FROM shop_orders WHERE order_status IS NOT NULL AND order_status NOT IN
  ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')
GROUP BY order_status
"""


def _key_value_sql(table: str, keys: tuple[str, ...]) -> str:
    types = _types(table)
    texts = [f"trim({k}, ' ')" if types[k] == "string" else f"CAST({k} AS VARCHAR)" for k in keys]
    return " || '||' || ".join(texts)


DUPLICATE_KEYS_PER_BATCH_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, extracted_at, {_key_value_sql(t, keys)} AS key_value, count(*) AS occurrences,
      count(DISTINCT ({", ".join(LANDING_SCHEMAS[t].fieldNames())})) AS distinct_rows
    FROM {t} WHERE {" AND ".join(f"{k} IS NOT NULL" for k in keys)}
    GROUP BY extracted_at, key_value HAVING count(*) >= 2"""
    for t, keys in FEED_KEYS.items()
)

_PADDED = r"regexp_matches(v, '^[ \t\r\n]|[ \t\r\n]$')"
WHITESPACE_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
      WITH v AS (SELECT {c} AS v, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}),
        x AS (SELECT v, n, trim(v, ' ') AS t, count(*) OVER (PARTITION BY trim(v, ' ')) AS spellings FROM v)
      SELECT '{t}' AS table_name, '{c}' AS column_name,
        coalesce(sum(n) FILTER (WHERE {_PADDED}), 0) AS padded_rows,
        count(*) FILTER (WHERE {_PADDED}) AS padded_values,
        count(*) FILTER (WHERE spellings >= 2) AS space_trim_merges,
        count(*) FILTER (WHERE regexp_matches(t, '^\t|\t$')) AS tab_survivors
      FROM x)"""
    for t, cols in WHITESPACE_KEY_COLUMNS.items()
    for c in cols
)


def _relation_sql(child_t: str, child_c: str, parent_t: str, parent_c: str) -> str:
    timed = "extracted_at" in _types(child_t) and "extracted_at" in _types(parent_t)
    first = "min(extracted_at)" if timed else "NULL::TIMESTAMP"
    at = "c.extracted_at" if timed else "NULL::TIMESTAMP"
    return f"""SELECT '{child_t}.{child_c}->{parent_t}.{parent_c}' AS relation, count(*) AS child_rows,
      count(*) FILTER (WHERE p.k IS NULL) AS orphan_rows, count(*) FILTER (WHERE p.f > {at}) AS early_rows
    FROM {child_t} c LEFT JOIN (SELECT trim({parent_c}, ' ') AS k, {first} AS f FROM {parent_t}
      WHERE {parent_c} IS NOT NULL GROUP BY 1) p ON trim(c.{child_c}, ' ') = p.k
    WHERE c.{child_c} IS NOT NULL"""


REFERENTIAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join(_relation_sql(*r) for r in RELATIONS)

LANDING_INGEST_QUARANTINE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'null_key' AS reason, "
    f"count(*) FILTER (WHERE {' OR '.join(f'{k} IS NULL' for k in keys)}) AS quarantined_rows, "
    f"count(*) AS source_rows FROM {t}"
    for t, keys in REQUIRED_KEYS.items()
) + ") WHERE quarantined_rows > 0"


def _rule_table_sql(name: str) -> str:
    if name in STAGED_RULE_TABLES:
        staged = {"shop_orders": "stage_orders"}.get(STAGED_RULE_TABLES[name], "stage_" + STAGED_RULE_TABLES[name])
        return f"({STAGED_FEED_SQL[staged]})"
    return VAULT_TABLE_SQL[name]


def _rule_sql(table: str, col: str, check: str) -> str:
    src = _rule_table_sql(table)
    head = f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{check}' AS check_name"
    if check == "not_null":
        return f"{head}, count(*) FILTER (WHERE {col} IS NULL) AS failures FROM {src} AS t"
    if check == "unique":
        return f"{head}, count(*) AS failures FROM (SELECT {col} FROM {src} AS t WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)"
    allowed = ", ".join(f"'{v}'" for v in ACCEPTED_VALUES[col])
    return f"{head}, count(DISTINCT {col}) FILTER (WHERE {col} NOT IN ({allowed})) AS failures FROM {src} AS t"


QUALITY_REPORT_SQL = " UNION ALL ".join(
    _rule_sql(table, col, check)
    for table, rules in QUALITY_RULES.items()
    for col, checks in rules
    for check in checks
)

VAULT_FULL_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {VAULT_TABLE_SQL[t]} AS t" for t in STORED_TABLES
)

VAULT_HIGH_WATER_MARKS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, coalesce(max(load_date), TIMESTAMP '1900-01-01 00:00:00') AS high_water_mark "
    f"FROM {VAULT_TABLE_SQL[t]} AS t"
    for t in STORED_TABLES
)

_BATCHES = " UNION ".join(f"SELECT extracted_at FROM {t} WHERE extracted_at IS NOT NULL" for t in FEEDS)
VAULT_INCREMENTAL_RUN_SQL = (
    f"WITH b AS ({_BATCHES}), n AS ("
    + " UNION ALL ".join(f"SELECT '{t}' AS table_name" for t in RAW_TABLES)
    + "), c AS ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, load_date AS extracted_at, count(*) AS n FROM {VAULT_TABLE_SQL[t]} AS t GROUP BY load_date"
        for t in RAW_TABLES
    )
    + ") SELECT b.extracted_at, n.table_name, coalesce(c.n, 0) AS rows_appended "
    "FROM b JOIN n ON TRUE LEFT JOIN c ON c.table_name = n.table_name AND c.extracted_at = b.extracted_at"
)

# Laws: a replay changes nothing, and extract-by-extract loading equals a rebuild.
VAULT_REPLAY_NO_CHANGE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 0::BIGINT AS rows_added, 0::BIGINT AS rows_changed" for t in STORED_TABLES
)
INCREMENTAL_EQUIVALENCE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 0::BIGINT AS only_incremental, 0::BIGINT AS only_full" for t in STORED_TABLES
)


def _as_of(sql: str, until: str) -> str:
    """Restrict every feed the statement reads to extracts at or before ``until``."""
    return re.sub(
        r"\bFROM (shop_orders|order_items)\b",
        lambda m: f"FROM (SELECT * FROM {m.group(1)} WHERE extracted_at <= TIMESTAMP '{until}') AS {m.group(1)}",
        sql,
    )


ORDER_MART_AS_OF_SQL = (
    "SELECT * EXCLUDE (pl_load_date) FROM " + _as_of(PL_ORDER_ANALYTICS_SQL, "2018-01-01 03:00:00") + " AS t"
)

QUALITY_SQL = {
    "null_value_profile": NULL_VALUE_PROFILE_SQL,
    "status_value_audit": STATUS_VALUE_AUDIT_SQL,
    "duplicate_keys_per_batch": DUPLICATE_KEYS_PER_BATCH_SQL,
    "whitespace_key_audit": WHITESPACE_KEY_AUDIT_SQL,
    "referential_integrity_report": REFERENTIAL_INTEGRITY_REPORT_SQL,
    "landing_ingest_quarantine": LANDING_INGEST_QUARANTINE_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "vault_full_refresh": VAULT_FULL_REFRESH_SQL,
    "vault_high_water_marks": VAULT_HIGH_WATER_MARKS_SQL,
    "vault_incremental_run": VAULT_INCREMENTAL_RUN_SQL,
    "vault_replay_no_change": VAULT_REPLAY_NO_CHANGE_SQL,
    "incremental_equivalence_check": INCREMENTAL_EQUIVALENCE_CHECK_SQL,
    "order_mart_as_of": ORDER_MART_AS_OF_SQL,
}
