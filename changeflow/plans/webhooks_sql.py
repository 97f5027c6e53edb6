"""DuckDB reference queries for the webhook plans."""

from changeflow.plans.common_sql import (
    EVENT_COLUMNS,
    NEW_DELIVERIES,
    DELIVERIES_WITH_OFFSETS,
    REQUESTS,
    STORED_DELIVERIES,
)


def _silver_columns(default: str) -> str:
    return f"""event_id, subscription_type AS event_type, object_id,
        coalesce(property_name, {default}) AS property_name,
        coalesce(property_value, {default}) AS property_value, received_at AS kafka_received_at"""


_PROCESSED_AT = "TIMESTAMP '2025-03-31' AS processed_at"
_FILLED_COLUMNS = _silver_columns("'N/A'")

WEBHOOK_EXPLODE = f"SELECT * FROM {NEW_DELIVERIES}"

WEBHOOK_BRONZE_STREAM = WEBHOOK_EXPLODE

WEBHOOK_BRONZE_APPEND = f"SELECT * FROM {STORED_DELIVERIES} UNION ALL {WEBHOOK_EXPLODE}"

WEBHOOK_PROJECT = (
    f"SELECT {_silver_columns('NULL')}, {_PROCESSED_AT} FROM {STORED_DELIVERIES}"
)

WEBHOOK_FILL_DEFAULTS = (
    f"SELECT {_FILLED_COLUMNS}, {_PROCESSED_AT} FROM {STORED_DELIVERIES}"
)

WEBHOOK_SILVER_APPEND = WEBHOOK_FILL_DEFAULTS

WEBHOOK_FLOW = f"SELECT {_FILLED_COLUMNS} FROM ({WEBHOOK_BRONZE_APPEND})"

WEBHOOK_DEAD_LETTERS = f"""
WITH incomplete AS (
    SELECT msg_partition, msg_offset, count(*) AS lacking FROM {DELIVERIES_WITH_OFFSETS}
    WHERE event_id IS NULL OR object_id IS NULL OR subscription_type IS NULL OR occurred_at IS NULL
    GROUP BY ALL
)
SELECT msg_partition, msg_offset, msg_timestamp,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_body'
        WHEN doc IS NULL THEN 'not_json'
        WHEN events IS NULL THEN 'wrong_shape'
        WHEN len(events) = 0 THEN 'empty_array'
        WHEN lacking > 0 THEN 'incomplete_events'
    END AS reason,
    coalesce(len(events), 0) AS event_count, coalesce(lacking, 0) AS incomplete_count
FROM {REQUESTS} LEFT JOIN incomplete USING (msg_partition, msg_offset)
WHERE reason IS NOT NULL
"""

WEBHOOK_INCREMENTAL_LOAD = f"""
SELECT * EXCLUDE (is_new) FROM (
    SELECT *, false AS is_new FROM {STORED_DELIVERIES}
    UNION ALL SELECT *, true FROM {NEW_DELIVERIES}
)
WHERE event_id IS NOT NULL
QUALIFY is_new AND 1 = row_number() OVER (
    PARTITION BY {EVENT_COLUMNS} ORDER BY is_new, received_at, attempt_number NULLS LAST)
"""

STREAM_WEBHOOK_DEDUP = (
    f"SELECT DISTINCT {EVENT_COLUMNS} FROM bronze_webhooks WHERE event_id IS NOT NULL"
)

WEBHOOK_DELIVERY_REPORT = f"""
WITH per_event AS (
    SELECT portal_id, min(received_at)::DATE AS received_day, count(*) AS arrivals,
        max(attempt_number) AS attempt, epoch_us(min(received_at)) // 1000 - occurred_at AS delay
    FROM (SELECT DISTINCT * FROM {STORED_DELIVERIES})
    WHERE event_id IS NOT NULL AND portal_id IS NOT NULL AND occurred_at IS NOT NULL
    GROUP BY {EVENT_COLUMNS}
)
SELECT portal_id, received_day, count(*) AS event_count, sum(arrivals)::BIGINT AS deliveries,
    count(*) FILTER (arrivals > 1) AS redelivered_events, max(attempt) AS max_attempt,
    median(delay) AS median_delay_ms, max(delay) AS max_delay_ms
FROM per_event GROUP BY ALL
"""
