"""Tests for merging into catalog tables. Plain Spark cannot run MERGE INTO, so DuckDB runs it."""

import re

import duckdb
import pytest
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession

from changeflow import orders, schemas
from changeflow.cli import common, main
from changeflow.operators.changes import LOG_POSITION
from changeflow.sources.catalog import merge_changes
from tests.support import (
    make_arrow_table,
    change,
    envelope,
    make_df,
    make_message,
    order,
    collect_sorted_rows,
)


@pytest.fixture
def shop(spark, monkeypatch):
    """Yield a DuckDB connection with a ``shop_orders`` table and redirect Spark merges to it."""
    rows = [order(1), order(2), order(3), order(None)]
    make_df(spark, schemas.RAW_ORDER, []).createOrReplaceTempView("shop_orders")
    with duckdb.connect() as conn:
        conn.from_arrow(make_arrow_table(schemas.RAW_ORDER, rows)).create("shop_orders")

        def execute_in_duckdb(session, statement):
            view = re.search(r"USING (\w+)", statement)[1]
            conn.register(view, session.table(view).toArrow())
            conn.execute(statement.replace("`", '"'))

        monkeypatch.setattr(SparkSession, "sql", execute_in_duckdb)
        yield conn
    spark.catalog.dropTempView("shop_orders")


def read_customer_names(conn) -> list[tuple]:
    return collect_sorted_rows(
        conn.table("shop_orders").to_arrow_table(), "id", "customer_name"
    )


def test_merge_applies_latest_change_per_key_and_is_idempotent(spark, shop):
    log = [
        change(1, "d", 1),
        change(2, "c", 1, name=None),
        change(3, "u", 2),
        change(4, "d", 2),
    ]
    log += [change(5, "c", 4, name="Bo")] * 2 + [
        change(6, "d", 5),
        change(7, "t", 3, name="No"),
    ]
    changes_df = make_df(spark, schemas.ORDER_CHANGE, [*log, change(8, "d", None)])
    for _ in range(2):
        merge_changes("shop_orders", changes_df, orders.KEYS, LOG_POSITION)
        assert read_customer_names(shop) == [
            (None, "Ada"),
            (1, None),
            (3, "Ada"),
            (4, "Bo"),
        ]


def test_merge_into_command_resumes_from_checkpoint(
    spark, shop, add, workspace, monkeypatch
):
    monkeypatch.setattr(common, "open_session", lambda name: spark)
    topic = add(
        "order_messages", make_message(0, envelope("c", after=order(None, "Bo")))
    ).parent
    command = [
        "merge-into",
        "shop_orders",
        "--source",
        str(topic),
        "--workspace",
        workspace.root,
    ]
    main([*command, "--once"])
    add(
        "order_messages",
        make_message(1, envelope("d", order(1))),
        make_message(2, None),
    )
    main([*command, "--once"])
    assert read_customer_names(shop) == [
        (None, "Ada"),
        (None, "Bo"),
        (2, "Ada"),
        (3, "Ada"),
    ]


def test_merge_resolves_in_spark_but_is_unsupported_on_plain_parquet(spark, add):
    table = f"parquet.`{add('bronze_orders', order(1)).parent}`"
    changes_df = make_df(spark, schemas.ORDER_CHANGE, [change(1, "d", 1)])
    merge_changes(table, changes_df.where("op = 'c'"), orders.KEYS, LOG_POSITION)
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        merge_changes(table, changes_df, orders.KEYS, LOG_POSITION)
