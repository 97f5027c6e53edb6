"""Helpers for building small test inputs and comparing results."""

import importlib
import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeflow import schemas
from changeflow.plans.catalog import QUERIES

START = datetime(2025, 3, 3, tzinfo=UTC)

SQL_CHECKS = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def at(**offset) -> datetime:
    """Return ``START`` plus the given ``timedelta`` offset."""
    return START + timedelta(**offset)


def make_arrow_table(schema: StructType, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def order(
    order_id, name="Ada", amount=10.0, status="NEW", updated_at="2025-03-03T00:00:00Z"
):
    """Build a raw order with valid defaults. All names in the tests are synthetic."""
    return dict(
        zip(schemas.RAW_ORDER.names, (order_id, name, amount, status, updated_at))
    )


def change(seq, op, order_id, batch_id=0, captured_at=START, **order_fields) -> dict:
    """Build a change log row."""
    metadata = {"seq": seq, "batch_id": batch_id, "op": op, "captured_at": captured_at}
    return metadata | order(order_id, **order_fields)


def envelope(op, before=None, after=None, ts_ms=1) -> str:
    """Build the JSON envelope of a CDC message."""
    return json.dumps(
        {"payload": {"before": before, "after": after, "op": op, "ts_ms": ts_ms}}
    )


def make_message(
    offset: int, value: str | bytes | None, partition=0, timestamp=START
) -> dict:
    """Build a topic record."""
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "test",
        "msg_key": b"key",
        "msg_value": value.encode() if isinstance(value, str) else value,
        "msg_timestamp": timestamp,
        "timestamp_type": 0,
    }


def messages(spark: SparkSession, *values: str | bytes | None) -> DataFrame:
    """Build a DataFrame with one message per value, all in the same topic partition."""
    return make_df(
        spark, schemas.MESSAGE, [make_message(*record) for record in enumerate(values)]
    )


def event(
    object_id, occurred_at, name=None, value=None, kind="propertyChange", **overrides
) -> dict:
    """Build a contact webhook event. All contact details in the tests are synthetic."""
    return {
        "event_id": 1,
        "portal_id": 1,
        "occurred_at": occurred_at,
        "subscription_type": f"contact.{kind}",
        "attempt_number": 0,
        "object_id": object_id,
        "property_name": name,
        "property_value": value,
        "received_at": START,
    } | overrides


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in data_dir.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = _to_arrow(result)
    values = [
        map(_to_utc, table[name].to_pylist()) for name in columns or table.column_names
    ]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    if isinstance(result, pa.Table):
        return result
    # Arrow rejects a null struct whose fields are declared non-nullable.
    nullable = [
        result[field.name].cast(field.dataType) for field in result.schema.toNullable()
    ]
    return result.select(nullable).toArrow()


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> list:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
