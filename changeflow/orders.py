"""Order-specific definitions: primary key, statuses and data quality rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim, when

from changeflow import schemas
from changeflow.functions.times import utc_text
from changeflow.operators.quality import Cleanser, Rule

KEYS = ("id",)
COLUMNS = tuple(schemas.RAW_ORDER.names)
VALUES = ("customer_name", "amount", "status")
# Break ties between rows of the same order that have equal timestamps and no log position.
TIE_BREAKERS = ("amount", "status", "customer_name")

# Allowed statuses, in lifecycle order.
STATUSES = ("NEW", "PENDING", "COMPLETED", "CANCELLED")
NEW, PENDING, COMPLETED, CANCELLED = STATUSES
OPEN_STATUSES = (NEW, PENDING)
OTHER_STATUS = "OTHER"

# Validation rules, in evaluation order. Consumers of the rejected table match on the exact reason
# strings.
RULES = (
    Rule("Missing id", "id IS NULL"),
    Rule("Missing customer_name", "customer_name IS NULL"),
    Rule("Missing amount", "amount IS NULL"),
    Rule("Invalid amount — must be > 0", "amount <= 0"),
    Rule("Missing status", "status IS NULL"),
    Rule("Invalid status value", f"status NOT IN {STATUSES}"),
)

CLEANSER = Cleanser(
    schemas.ORDER,
    KEYS,
    version=("updated_at",),
    rules=RULES,
    trimmed=("customer_name", "status"),
)


def status_group() -> Column:
    """Return the trimmed status if it is allowed, otherwise ``OTHER``."""
    status = trim("status")
    return when(status.isin(*STATUSES), status).otherwise(OTHER_STATUS)


def validate_latest_orders(raw_orders: DataFrame) -> DataFrame:
    """Standardize raw orders, keep the latest row per order and validate it."""
    return CLEANSER.judge(
        CLEANSER.deduplicate(CLEANSER.standardize(raw_orders), TIE_BREAKERS)
    )


def cast_dump_to_raw(source_orders: DataFrame) -> DataFrame:
    """Cast source database rows to the column types used by the change feed."""
    return source_orders.withColumns(
        {"amount": col("amount").cast("double"), "updated_at": utc_text("updated_at")}
    )
