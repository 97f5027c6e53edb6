"""DuckDB reference SQL for validating the raw CDC message queries."""

from changeflow.plans.common_sql import (
    IS_CHANGE,
    ORDER,
    PARSED_MESSAGES,
    IS_UPSERT,
    documents,
    extract_integer,
    extract_text,
)

MESSAGE_STREAM_SOURCE = """
SELECT msg_offset, msg_partition, topic, decode(msg_key) AS msg_key, decode(msg_value) AS msg_value,
    msg_timestamp::TIMESTAMP AS msg_timestamp, timestamp_type
FROM order_messages
"""

CDC_PARSE_ENVELOPE = (
    f"SELECT msg_partition, msg_offset, op, {ORDER}, ts_ms FROM {PARSED_MESSAGES}"
)

CDC_DROP_NON_EVENTS = f"{CDC_PARSE_ENVELOPE} WHERE op IS NOT NULL"

CDC_ROUTE_UPSERTS = f"SELECT {ORDER} FROM {PARSED_MESSAGES} WHERE {IS_UPSERT}"

CDC_ROUTE_DELETES = f"SELECT id FROM {PARSED_MESSAGES} WHERE op = 'd'"

CDC_DEAD_LETTERS = f"""
SELECT msg_partition, msg_offset, msg_timestamp,
    CASE
        WHEN msg_value IS NULL THEN 'tombstone'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
        WHEN json_type(doc, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
        WHEN op IS NULL THEN 'no_op'
        WHEN NOT {IS_CHANGE} THEN 'unknown_op'
        WHEN op = 'd' AND id IS NULL THEN 'delete_without_id'
    END AS reason,
    octet_length(msg_value) AS value_bytes
FROM {PARSED_MESSAGES}
WHERE reason IS NOT NULL
"""

CDC_COLUMN_CHANGES = f"""
WITH updates AS (SELECT * FROM {PARSED_MESSAGES} WHERE op = 'u')
SELECT msg_partition, msg_offset, 'amount' AS column_name, id, NULL::VARCHAR AS old_text,
    NULL::VARCHAR AS new_text, old.amount AS old_amount, new.amount AS new_amount
FROM updates WHERE old.amount IS DISTINCT FROM new.amount
UNION ALL
SELECT msg_partition, msg_offset, 'status', id, old.status, new.status, NULL, NULL
FROM updates WHERE old.status IS DISTINCT FROM new.status
UNION ALL
SELECT msg_partition, msg_offset, 'customer_name', id, old.customer_name, new.customer_name,
    NULL, NULL
FROM updates WHERE old.customer_name IS DISTINCT FROM new.customer_name
"""

CDC_CHAIN_AUDIT = f"""
WITH changes AS (
    SELECT *, row_number() OVER copies AS copy_no, first(msg_offset) OVER copies AS first_offset
    FROM {PARSED_MESSAGES}
    WHERE {IS_CHANGE} AND id IS NOT NULL
    WINDOW copies AS (PARTITION BY msg_value ORDER BY msg_offset, msg_partition)
), chain AS (
    SELECT *, lag(op) OVER w AS prior_op, lag(new) OVER w AS was,
        lag(msg_offset) OVER w AS prior_at
    FROM changes WHERE copy_no = 1
    WINDOW w AS (PARTITION BY id ORDER BY msg_offset, msg_partition)
)
SELECT msg_partition, msg_offset, id, op,
    CASE
        WHEN prior_op IS NULL THEN 'no_predecessor'
        WHEN prior_op = 'd' THEN 'after_delete'
        WHEN old.customer_name IS DISTINCT FROM was.customer_name
            OR old.status IS DISTINCT FROM was.status
            OR old.updated_at IS DISTINCT FROM was.updated_at THEN 'image_mismatch'
    END AS finding,
    prior_at AS previous_offset
FROM chain WHERE op IN ('u', 'd') AND finding IS NOT NULL
UNION ALL
SELECT msg_partition, msg_offset, id, op, 'resent', first_offset FROM changes WHERE copy_no > 1
"""

MESSAGE_KEY_AUDIT = f"""
WITH keyed AS (
    SELECT id, msg_partition, msg_key,
        CASE WHEN json_valid(decode(msg_key)) THEN decode(msg_key) END AS doc
    FROM {PARSED_MESSAGES} WHERE {IS_CHANGE} AND id IS NOT NULL
)
SELECT id, count(*) AS messages, count(DISTINCT msg_partition) AS partitions,
    count(*) - count(msg_key) AS unkeyed_messages,
    count(msg_key) FILTER ({extract_integer("id")} IS DISTINCT FROM id) AS miskeyed_messages
FROM keyed GROUP BY id
HAVING partitions > 1 OR unkeyed_messages > 0 OR miskeyed_messages > 0
"""

CDC_SCHEMA_DRIFT = f"""
WITH fields AS (
    SELECT msg_timestamp, unnest(json_keys(doc, '$.payload.after')) AS field_name,
        unnest(json_type(doc, '$.payload.after.*')) AS kind
    FROM {documents("order_messages")}
    WHERE json_type(doc, '$.payload.after') = 'OBJECT'
), counted AS (
    SELECT field_name,
        CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
        count(*) AS messages, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
    FROM fields GROUP BY ALL
)
SELECT *,
    (field_name IN ('id', 'amount') AND json_type IN ('number', 'null'))
    OR (field_name IN ('customer_name', 'status', 'updated_at') AND json_type IN ('string', 'null'))
    AS is_expected
FROM counted
"""

DECIMAL_AMOUNT_RECOVERY = f"""
WITH strings AS (
    SELECT msg_partition, msg_offset, id, {extract_text("payload.after.amount")} AS raw_amount
    FROM {PARSED_MESSAGES}
    WHERE {IS_UPSERT} AND amount IS NULL AND json_type(doc, '$.payload.after.amount') = 'VARCHAR'
), decoded AS (
    SELECT *, from_base64(CASE WHEN regexp_full_match(
        raw_amount, '([A-Za-z0-9+/]{{4}})*([A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?'
    ) THEN raw_amount END) AS bytes
    FROM strings
), numbers AS (
    SELECT *, CASE WHEN octet_length(bytes) BETWEEN 1 AND 8 THEN octet_length(bytes) END AS width,
        1::HUGEINT << (8 * width) AS span,
        try_cast('0x' || hex(bytes) AS UBIGINT)::HUGEINT AS magnitude,
        magnitude - span * (2 * magnitude >= span)::INTEGER AS cents
    FROM decoded
)
SELECT msg_partition, msg_offset, id, raw_amount,
    try_cast(cents::DECIMAL(20, 0) * 0.01 AS DECIMAL(10, 2)) AS amount
FROM numbers
"""

TOPIC_PARTITION_AUDIT = """
WITH records AS (
    SELECT 'orders' AS feed, * FROM order_messages
    UNION ALL SELECT 'webhooks', * FROM webhook_messages
), steps AS (
    SELECT *, coalesce(msg_offset - lag(msg_offset) OVER w - 1, 0) AS skipped,
        msg_timestamp < lag(msg_timestamp) OVER w AS reversed
    FROM records WINDOW w AS (PARTITION BY feed, msg_partition ORDER BY msg_offset)
)
SELECT feed, msg_partition, count(*) AS messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, count(*) FILTER (skipped > 0) AS gaps,
    sum(skipped)::BIGINT AS missing_offsets, max(skipped) AS largest_gap,
    count(*) FILTER (reversed) AS time_reversals,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM steps GROUP BY ALL
"""
