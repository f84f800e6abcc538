"""How the operators compose: the vault model, lazy replays and stored runs."""

from vaultflow.plans.model import (
    BUSINESS_TABLES,
    DERIVED_TABLES,
    MART_TABLES,
    RAW_TABLES,
    STORED_TABLES,
    build_derived,
    build_raw,
)
from vaultflow.plans.replay import LandingVault

__all__ = [
    "BUSINESS_TABLES",
    "DERIVED_TABLES",
    "MART_TABLES",
    "RAW_TABLES",
    "STORED_TABLES",
    "LandingVault",
    "build_derived",
    "build_raw",
]
