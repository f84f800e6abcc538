"""Table-level operators: staging, vault loaders, rollups, marts and reports."""
