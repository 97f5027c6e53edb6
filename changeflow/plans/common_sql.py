"""SQL fragments shared by the DuckDB reference queries.

The reference queries favor simplicity, using plain windows and all-pairs joins, and share no logic
with the Spark code. They read each input table from a view of the same name and assume the time
zone is UTC.
"""

ORDER = "id, customer_name, amount, status, updated_at"
IS_UPSERT = "op IN ('c', 'u', 'r')"
IS_CHANGE = "op IN ('c', 'u', 'r', 'd')"
ALLOWED_STATUSES = "('NEW', 'PENDING', 'COMPLETED', 'CANCELLED')"
STATUS_GROUP = f"CASE WHEN trim(status, ' ') IN {ALLOWED_STATUSES} THEN trim(status, ' ') ELSE 'OTHER' END"
RUN_TIME = "TIMESTAMP '2025-03-03'"

REJECT_REASON_EXPR = f"""CASE
    WHEN id IS NULL THEN 'Missing id'
    WHEN customer_name IS NULL THEN 'Missing customer_name'
    WHEN amount IS NULL THEN 'Missing amount'
    WHEN amount <= 0 THEN 'Invalid amount — must be > 0'
    WHEN status IS NULL THEN 'Missing status'
    WHEN status NOT IN {ALLOWED_STATUSES} THEN 'Invalid status value'
END"""

LOG = "(SELECT DISTINCT * REPLACE (captured_at::TIMESTAMP AS captured_at) FROM order_change_log)"
KEYED_CHANGES = f"(SELECT * FROM {LOG} WHERE {IS_CHANGE} AND id IS NOT NULL)"

_TIMESTAMP_CASTS = (
    "updated_at::TIMESTAMP AS updated_at, ingested_at::TIMESTAMP AS ingested_at"
)
SILVER = f"(SELECT * REPLACE ({_TIMESTAMP_CASTS}) FROM silver_orders)"
REJECTED = f"(SELECT * REPLACE ({_TIMESTAMP_CASTS}) FROM rejected_orders)"

RAW_DUMP = """(
    SELECT id, customer_name, amount::DOUBLE AS amount, status,
        strftime(updated_at::TIMESTAMP, '%Y-%m-%dT%H:%M:%SZ') AS updated_at
    FROM source_orders
)"""


def order_desc_nulls_last(*columns: str) -> str:
    """Build an ORDER BY list that sorts each column descending with nulls last."""
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


def standardize_sql(raw_orders: str) -> str:
    """Build SQL that trims the name and status of raw orders and parses ``updated_at``."""
    return rf"""(
        SELECT * REPLACE (
            trim(customer_name, ' ') AS customer_name,
            trim(status, ' ') AS status,
            CASE WHEN regexp_matches(updated_at, '^ *\d{{4}}-\d\d-\d\d')
                THEN try_cast(updated_at AS TIMESTAMPTZ)::TIMESTAMP END AS updated_at)
        FROM {raw_orders}
    )"""


def validate_sql(raw_orders: str) -> str:
    """Build SQL that standardizes raw orders and adds ``reject_reason``."""
    return f"(SELECT *, {REJECT_REASON_EXPR} AS reject_reason FROM {standardize_sql(raw_orders)})"


def last_changes(changes: str, order_by: str, per: str = "id") -> str:
    """Build SQL for the latest change per id, plus every upsert with a null id.

    ``order_by`` must sort the latest change first.
    """
    return f"""(
        SELECT * FROM {changes}
        WHERE {IS_UPSERT} OR (op = 'd' AND id IS NOT NULL)
        QUALIFY id IS NULL OR row_number() OVER (PARTITION BY {per} ORDER BY {order_by}) = 1
    )"""


def bronze_after_changes(change_log: str) -> str:
    """Build SQL for the existing Bronze table with a change log applied as a single batch."""
    return f"""(
        SELECT {ORDER} FROM bronze_orders b
        WHERE NOT EXISTS (SELECT 1 FROM {change_log} c WHERE c.id = b.id AND {IS_CHANGE})
        UNION ALL
        SELECT {ORDER} FROM {last_changes(change_log, "seq DESC")} WHERE {IS_UPSERT}
    )"""


def documents(topic: str) -> str:
    """Build SQL for a topic's messages, with the decoded value in ``doc`` if it is valid JSON."""
    return f"""(
        SELECT * REPLACE (msg_timestamp::TIMESTAMP AS msg_timestamp),
            CASE WHEN json_valid(decode(msg_value)) THEN decode(msg_value) END AS doc
        FROM {topic}
    )"""


def extract_text(path: str) -> str:
    """Build SQL that extracts a JSON field from ``doc`` as a string."""
    return f"json_extract_string(doc, '$.{path}')"


def extract_integer(path: str, sql_type: str = "BIGINT") -> str:
    """Build SQL that extracts an integer field from ``doc``; null if invalid or out of range."""
    text = extract_text(path)
    return rf"CASE WHEN regexp_full_match({text}, '-?\d+') THEN try_cast({text} AS {sql_type}) END"


def _row_image(image: str) -> str:
    amount = extract_text(f"payload.{image}.amount")
    return rf"""struct_pack(
        id := {extract_integer(f"payload.{image}.id")},
        customer_name := {extract_text(f"payload.{image}.customer_name")},
        amount := CASE WHEN regexp_full_match({amount}, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
            THEN try_cast({amount} AS DOUBLE) END,
        status := {extract_text(f"payload.{image}.status")},
        updated_at := {extract_text(f"payload.{image}.updated_at")})"""


def parse_messages_sql(messages: str) -> str:
    """Build SQL that parses each message's ``doc`` into its op, row images and order columns."""
    return f"""(
        SELECT *, unnest(CASE WHEN op = 'd' THEN old ELSE new END)
        FROM (
            SELECT *, {extract_text("payload.op")} AS op, {extract_integer("payload.ts_ms")} AS ts_ms,
                {_row_image("before")} AS old, {_row_image("after")} AS new
            FROM {messages}
        )
    )"""


PARSED_MESSAGES = parse_messages_sql(documents("order_messages"))
LATEST_MESSAGE_ORDER = "msg_offset DESC, msg_partition DESC"
BRONZE_FROM_MESSAGES = f"(SELECT {ORDER} FROM {last_changes(PARSED_MESSAGES, LATEST_MESSAGE_ORDER)} WHERE {IS_UPSERT})"

LATEST_BRONZE = f"""(
    SELECT * FROM {validate_sql("bronze_orders")}
    QUALIFY id IS NULL OR 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY {order_desc_nulls_last("updated_at", "amount", "status", "customer_name")})
)"""


def latest_upserts_per_batch(change_log: str) -> str:
    """Build SQL that validates the latest upsert after the last delete, per batch and id."""
    return f"""(
        SELECT * FROM {validate_sql(change_log)} u
        WHERE {IS_UPSERT} AND NOT EXISTS (
            SELECT 1 FROM {change_log} d
            WHERE d.op = 'd' AND d.id = u.id AND d.batch_id = u.batch_id AND d.seq > u.seq)
        QUALIFY id IS NULL OR 1 = row_number() OVER (
            PARTITION BY batch_id, id ORDER BY {order_desc_nulls_last("updated_at", "seq")})
    )"""


EVENT_COLUMNS = """event_id, subscription_id, portal_id, app_id, occurred_at, subscription_type, object_id,
    property_name, property_value, change_source, source_id"""
STORED_DELIVERIES = (
    "(SELECT * REPLACE (received_at::TIMESTAMP AS received_at) FROM bronze_webhooks)"
)

REQUESTS = f"""(
    SELECT *, CASE
        WHEN json_type(doc) = 'OBJECT' THEN [doc::JSON]
        WHEN json_type(doc) = 'ARRAY'
            AND len(list_filter(json_type(doc, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
            THEN json_extract(doc, '$[*]')
    END AS events
    FROM {documents("webhook_messages")}
)"""

DELIVERIES_WITH_OFFSETS = f"""(
    SELECT msg_partition, msg_offset,
        {extract_integer("eventId")} AS event_id,
        {extract_integer("subscriptionId")} AS subscription_id,
        {extract_integer("portalId")} AS portal_id,
        {extract_integer("appId")} AS app_id,
        {extract_integer("occurredAt")} AS occurred_at,
        {extract_text("subscriptionType")} AS subscription_type,
        {extract_integer("attemptNumber", "INTEGER")} AS attempt_number,
        {extract_integer("objectId")} AS object_id,
        {extract_text("propertyName")} AS property_name,
        {extract_text("propertyValue")} AS property_value,
        {extract_text("changeSource")} AS change_source,
        {extract_text("sourceId")} AS source_id,
        msg_timestamp AS received_at
    FROM (SELECT msg_partition, msg_offset, msg_timestamp, unnest(events) AS doc FROM {REQUESTS})
)"""
NEW_DELIVERIES = (
    f"(SELECT * EXCLUDE (msg_partition, msg_offset) FROM {DELIVERIES_WITH_OFFSETS})"
)
