"""Near-duplicate detection using SimHash fingerprints and a binary trie self-join."""

from changeflow.llm.simhash.duplicates import (
    drop_near_duplicates,
    near_duplicates,
    simhashes,
)

__all__ = ["drop_near_duplicates", "near_duplicates", "simhashes"]
