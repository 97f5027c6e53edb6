"""Explicit schemas for all topics and tables. Schema inference is not used."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(10, 2)
TEXT = StringType()
TIME = TimestampType()


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``fields``.

    A repeated field name overrides the type but keeps its original position.
    """
    types = {field.name: field.dataType for base in bases for field in base} | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named fields."""
    return build_schema(**{name: schema[name].dataType for name in names})


# A Kafka record, uniquely identified within its topic by partition and offset.
MESSAGE = build_schema(
    msg_offset=LONG,
    msg_partition=INT,
    topic=TEXT,
    msg_key=BINARY,
    msg_value=BINARY,
    msg_timestamp=TIME,
    timestamp_type=INT,
)

# Order schemas for the raw CDC feed, the cleansed output and the source database.
RAW_ORDER = build_schema(
    id=LONG, customer_name=TEXT, amount=DOUBLE, status=TEXT, updated_at=TEXT
)
ORDER = build_schema(RAW_ORDER, updated_at=TIME)
SOURCE_ORDER = build_schema(ORDER, amount=MONEY)

BRONZE_ORDER = build_schema(RAW_ORDER, msg_partition=INT, msg_offset=LONG)
BRONZE_CHANGE = build_schema(
    BRONZE_ORDER, op=TEXT, msg_timestamp=TIME, ts_ms=LONG, read_at=TIME
)
SILVER_ORDER = build_schema(ORDER, ingested_at=TIME)
REJECTED_ORDER = build_schema(ORDER, reject_reason=TEXT, ingested_at=TIME)

# A change log record. Rows with the same seq are duplicates of the same change.
ORDER_CHANGE = build_schema(
    build_schema(seq=LONG, batch_id=LONG, op=TEXT), RAW_ORDER, captured_at=TIME
)
ORDER_VERSION = build_schema(
    id=LONG,
    version_no=LONG,
    customer_name=TEXT,
    amount=DOUBLE,
    status=TEXT,
    from_seq=LONG,
    valid_from=TIME,
    to_seq=LONG,
    valid_to=TIME,
    closed_by=TEXT,
)

# A contact event. object_id is the contact, portal_id its account, and occurred_at is in epoch ms.
WEBHOOK_EVENT = build_schema(
    event_id=LONG,
    subscription_id=LONG,
    portal_id=LONG,
    app_id=LONG,
    occurred_at=LONG,
    subscription_type=TEXT,
    attempt_number=INT,
    object_id=LONG,
    property_name=TEXT,
    property_value=TEXT,
    change_source=TEXT,
    source_id=TEXT,
)
WEBHOOK_DELIVERY = build_schema(WEBHOOK_EVENT, received_at=TIME)
ERASURE = build_schema(object_id=LONG, deleted_at=LONG)
SILVER_EVENT = build_schema(
    event_id=LONG,
    event_type=TEXT,
    object_id=LONG,
    property_name=TEXT,
    property_value=TEXT,
    kafka_received_at=TIME,
    processed_at=TIME,
)

# Commit history and data file metadata for lakehouse tables.
TABLE_COMMIT = build_schema(
    table_name=TEXT,
    commit_version=LONG,
    committed_at=TIME,
    operation=TEXT,
    rows_inserted=LONG,
    rows_updated=LONG,
    rows_deleted=LONG,
    rows_copied=LONG,
    execution_ms=LONG,
)
TABLE_FILE = build_schema(
    file_path=TEXT,
    table_name=TEXT,
    size_bytes=LONG,
    modified_at=TIME,
    added_version=LONG,
    removed_version=LONG,
    removed_at=TIME,
    num_records=LONG,
    min_id=LONG,
    max_id=LONG,
)
