"""Landing-zone schemas, readers and the table store used by incremental runs."""

from vaultflow.sources.landing import (
    extract_batches,
    extract_window,
    read_all_landing,
    read_landing,
    ts_lit,
)
from vaultflow.sources.schemas import (
    FEED_KEYS,
    FEEDS,
    LANDING_SCHEMAS,
    LANDING_TABLES,
    REFERENCE_TABLES,
    REQUIRED_KEYS,
    columns_of,
)

__all__ = [
    "FEED_KEYS",
    "FEEDS",
    "LANDING_SCHEMAS",
    "LANDING_TABLES",
    "REFERENCE_TABLES",
    "REQUIRED_KEYS",
    "columns_of",
    "extract_batches",
    "extract_window",
    "read_all_landing",
    "read_landing",
    "ts_lit",
]
