"""Size-capped or balanced sharding using best-fit-decreasing bin packing."""

from changeflow.llm.sharding.shards import assign_shards, document_size, write_shards

__all__ = ["assign_shards", "document_size", "write_shards"]
