"""Detect benchmark contamination in training documents with BM25 retrieval and overlap checks."""

from changeflow.llm.decontamination.leaks import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    split_items,
)

__all__ = [
    "LeakRule",
    "drop_contaminated",
    "find_leaks",
    "flag_contaminated",
    "split_items",
]
