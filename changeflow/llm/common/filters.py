"""Filter documents by the IDs an operator flagged, preserving their columns.

The ID set is materialized to get its size. A small set is broadcast to avoid shuffling the text.
Otherwise, skewed IDs such as null are spread across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from changeflow.operators.skew import join_many_to_one
from changeflow.runtime.scratch import materialize_with_stats
from changeflow.runtime.sizes import Sized


def exclude_doc_ids(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop the documents whose ``doc_id`` is in ``excluded_ids``."""
    return _matched(
        documents,
        materialize_with_stats(excluded_ids.select("doc_id").distinct()),
        "left_anti",
    )


def deduplicate_repeated_ids(
    documents: DataFrame, duplicate_ids: DataFrame
) -> DataFrame:
    """Deduplicate the documents listed in ``duplicate_ids`` on ``doc_id`` and ``text``."""
    ids = materialize_with_stats(duplicate_ids.select("doc_id"))
    if not ids.row_count:
        return documents
    deduplicated_df = _matched(documents, ids, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return _matched(documents, ids, "left_anti").union(deduplicated_df)


def _matched(documents: DataFrame, ids: Sized, how: str) -> DataFrame:
    # Nest the columns in a struct to preserve their order and avoid name collisions in the join.
    nested_df = documents.select("doc_id", struct("*").alias("row"))
    return join_many_to_one(nested_df, ids, ["doc_id"], how).select("row.*")
