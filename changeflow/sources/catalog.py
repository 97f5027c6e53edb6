"""Apply changes to a catalog table with ``MERGE INTO``.

Requires a table format that supports the statement, such as Delta Lake or Apache Iceberg; plain
Parquet does not. The format handles atomic writes, history and maintenance, and any compatible
reader sees the current rows.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from changeflow.operators.changes import DELETE, get_net_changes
from changeflow.runtime.scratch import short_lived, materialize_with_stats


def merge_changes(
    table_name: str, changes_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> None:
    """Merge the latest change per key into an existing table, given by its SQL identifier.

    Runs as a single statement. Upserts set every target column, including to null. Replaying a
    batch is idempotent, except that upserts with a null key never match and are inserted again.
    """
    spark = changes_df.sparkSession
    view_name = f"changes_{uuid.uuid4().hex}"
    columns = spark.table(table_name).columns
    with short_lived():
        # Materialize the source: MERGE reads it twice, and the changes are expensive to parse.
        net_changes = materialize_with_stats(
            get_net_changes(changes_df, keys, order_by).select("op", *columns)
        )
        if not net_changes.row_count:
            return
        net_changes.rows.createTempView(view_name)
        try:
            spark.sql(_build_merge_sql(table_name, view_name, columns, keys))
        finally:
            spark.catalog.dropTempView(view_name)


def _build_merge_sql(
    table_name: str, view_name: str, columns: Sequence[str], keys: Sequence[str]
) -> str:
    quoted_columns = list(map(_quote_identifier, columns))
    merge_condition = " AND ".join(
        f"held.{key} = incoming.{key}" for key in map(_quote_identifier, keys)
    )
    assignments = ", ".join(f"{name} = incoming.{name}" for name in quoted_columns)
    values = ", ".join(f"incoming.{name}" for name in quoted_columns)
    return f"""
        MERGE INTO {table_name} AS held USING {view_name} AS incoming ON {merge_condition}
        WHEN MATCHED AND incoming.op = '{DELETE}' THEN DELETE
        WHEN MATCHED THEN UPDATE SET {assignments}
        WHEN NOT MATCHED AND incoming.op != '{DELETE}'
            THEN INSERT ({", ".join(quoted_columns)}) VALUES ({values})
    """


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
