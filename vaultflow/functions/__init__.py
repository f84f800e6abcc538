"""Column-level building blocks: hash keys, hashdiffs, labels and ratios."""

from vaultflow.functions.classify import (
    BUSINESS_STATUSES,
    DELIVERY_LABELS,
    KNOWN_RAW_STATUSES,
    business_order_status,
    days_between,
    delivery_performance,
    safe_ratio,
    zero_if_null,
)
from vaultflow.functions.hashing import (
    composite_key,
    hash_key,
    hashdiff,
    timestamp_text,
    trim_spaces,
)

__all__ = [
    "BUSINESS_STATUSES",
    "DELIVERY_LABELS",
    "KNOWN_RAW_STATUSES",
    "business_order_status",
    "composite_key",
    "days_between",
    "delivery_performance",
    "hash_key",
    "hashdiff",
    "safe_ratio",
    "timestamp_text",
    "trim_spaces",
    "zero_if_null",
]
