"""Operators that prepare text corpora for language-model training.

Each module holds one operator: quality rules, line and passage deduplication, SimHash groups,
source mixing, sequence packing, token files, licence scans, page extraction and exact top-k search.
``queries`` applies them to whole tables.
"""
