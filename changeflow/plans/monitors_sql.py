"""DuckDB reference SQL for validating the monitoring streams' final tables."""

from changeflow.plans.common_sql import (
    IS_CHANGE,
    KEYED_CHANGES,
    LOG,
    PARSED_MESSAGES,
    STATUS_GROUP,
    IS_UPSERT,
    bronze_after_changes,
    validate_sql,
    last_changes,
)
from changeflow.plans.messages_sql import CDC_DEAD_LETTERS

STREAM_CHANGE_RATE = f"""
SELECT date_trunc('hour', msg_timestamp) AS window_start,
    count(*) FILTER (op = 'c') AS creates, count(*) FILTER (op = 'u') AS updates,
    count(*) FILTER (op = 'd') AS deletes, count(*) FILTER (op = 'r') AS snapshot_reads,
    count(*) FILTER (msg_value IS NULL) AS tombstones,
    count(msg_value) FILTER (({IS_CHANGE}) IS NOT TRUE) AS unusable
FROM {PARSED_MESSAGES} GROUP BY ALL
"""

STREAM_DEAD_LETTERS = f"""
SELECT reason, count(*) AS messages, min(msg_timestamp) AS first_seen,
    max(msg_timestamp) AS last_seen
FROM ({CDC_DEAD_LETTERS}) WHERE reason <> 'tombstone' GROUP BY ALL
"""

STREAM_REJECT_ALERTS = f"""
WITH periods AS (
    SELECT reject_reason,
        time_bucket(INTERVAL 30 MINUTE, captured_at) - unnest([0, 1, 2, 3]) * INTERVAL 30 MINUTE
            AS window_start
    FROM {validate_sql(LOG)} WHERE {IS_UPSERT}
)
SELECT window_start, count(*) AS checked, count(reject_reason) AS invalid,
    invalid / checked AS invalid_share, checked >= 20 AND 4 * invalid > checked AS alert
FROM periods GROUP BY window_start
"""

STREAM_LATE_QUARANTINE = f"""
WITH batches AS (SELECT batch_id, max(captured_at) AS newest FROM {LOG} GROUP BY ALL),
cutoffs AS (
    SELECT batch_id,
        (SELECT max(newest) FROM batches e WHERE e.batch_id < b.batch_id) - INTERVAL 10 MINUTE
            AS cutoff
    FROM batches b
)
SELECT batch_id, cutoff, count(*) FILTER ((captured_at < cutoff) IS NOT TRUE) AS on_time_rows,
    count(*) FILTER (captured_at < cutoff) AS late_rows,
    min(captured_at) FILTER (captured_at < cutoff) AS oldest_late
FROM {LOG} JOIN cutoffs USING (batch_id) GROUP BY ALL
"""

STREAM_STATUS_TOTALS = f"""
SELECT status, count(*) AS order_count,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM (SELECT {STATUS_GROUP} AS status, amount FROM {bronze_after_changes(LOG)})
GROUP BY ALL
"""

STREAM_STUCK_ORDERS = f"""
WITH idle AS (
    SELECT *, (SELECT epoch_us(max(captured_at)) FROM {LOG}) - epoch_us(captured_at) AS idle_us
    FROM {last_changes(KEYED_CHANGES, "seq DESC")}
)
SELECT id, seq AS last_seq, trim(status, ' ') AS status, captured_at AS last_changed_at,
    idle_us // 3600000000 AS idle_hours
FROM idle
WHERE {IS_UPSERT} AND trim(idle.status, ' ') IN ('NEW', 'PENDING') AND idle_us > 72 * 3600000000
"""
