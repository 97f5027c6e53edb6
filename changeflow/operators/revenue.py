"""Reporting tables built from Silver orders. Non-finite amounts are treated as null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
    struct,
    when,
)

from changeflow import orders
from changeflow.functions.numbers import finite_or_null, total
from changeflow.functions.times import utc_day

# Aggregation levels of the (day, status) cube, indexed by grouping ID.
_GRAINS = ["day_status", "day", "status", "all"]


def revenue_rollup(silver: DataFrame) -> DataFrame:
    """Aggregate orders, customers and amounts by day and status; ``grain`` labels the subtotals."""
    return (
        silver.withColumn("updated_day", utc_day("updated_at"))
        .cube("updated_day", "status")
        .agg(
            get(lit(_GRAINS), grouping_id().cast("int")).alias("grain"),
            count("*").alias("order_count"),
            count_distinct("customer_name").alias("customers"),
            total(finite_or_null(col("amount"))).alias("total_amount"),
        )
        .select(
            "grain", "updated_day", "status", "order_count", "customers", "total_amount"
        )
    )


def summarize_customers(silver: DataFrame) -> DataFrame:
    """Return the order counts, total completed amount and latest order for each customer."""
    status = col("status")
    latest_order = F.max(struct("updated_at", "id", "status"))
    completed_amount = when(status == orders.COMPLETED, finite_or_null(col("amount")))
    return silver.groupBy("customer_name").agg(
        count("*").alias("order_count"),
        count_if(status.isin(*orders.OPEN_STATUSES)).alias("open_orders"),
        count_if(status == orders.CANCELLED).alias("cancelled_orders"),
        total(completed_amount).alias("completed_amount"),
        latest_order["id"].alias("last_order_id"),
        latest_order["status"].alias("last_status"),
        latest_order["updated_at"].alias("last_updated_at"),
    )
