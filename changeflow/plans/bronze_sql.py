"""DuckDB reference SQL for the Bronze queries."""

from changeflow.plans.common_sql import (
    BRONZE_FROM_MESSAGES,
    IS_CHANGE,
    LATEST_MESSAGE_ORDER,
    LOG,
    ORDER,
    PARSED_MESSAGES,
    RAW_DUMP,
    IS_UPSERT,
    bronze_after_changes,
    documents,
    last_changes,
    parse_messages_sql,
    extract_text,
)


def _upserts_after_two_runs(cutoff_date: str) -> str:
    """Build SQL for the final upserts, prioritizing messages on or after ``cutoff_date``."""
    run_no = f"1 + (msg_timestamp >= TIMESTAMP '{cutoff_date}')::INTEGER"
    messages = f"(SELECT *, {run_no} AS run_no FROM {PARSED_MESSAGES})"
    return f"(SELECT * FROM {last_changes(messages, f'run_no DESC, {LATEST_MESSAGE_ORDER}')} WHERE {IS_UPSERT})"


_BATCH_EFFECTS = f"""(
    SELECT *, id IS NOT NULL AND coalesce(
        lag(op <> 'd') OVER (PARTITION BY id ORDER BY batch_id),
        id IN (SELECT id FROM bronze_orders WHERE id IS NOT NULL)) AS held
    FROM {last_changes(LOG, "seq DESC", per="batch_id, id")}
)"""

BRONZE_STREAM = f"SELECT * FROM {BRONZE_FROM_MESSAGES}"

STREAM_TRIGGER = BRONZE_STREAM

BRONZE_STREAM_RESUME = f"""
SELECT msg_partition, msg_offset, run_no, {ORDER} FROM {_upserts_after_two_runs("2025-03-17")}
"""

BRONZE_SCHEMA_EVOLUTION = f"""
SELECT {ORDER},
    CASE WHEN run_no = 2 THEN {extract_text("payload.after.currency")} END AS currency,
    CASE WHEN run_no = 2 THEN {extract_text("payload.after.note")} END AS note
FROM {_upserts_after_two_runs("2025-03-19")}
"""

_ALL_WRAPPED = f"""(
    SELECT * REPLACE (if(replayed, '{{"payload":' || doc || '}}', doc) AS doc)
    FROM (
        SELECT *, json_type(doc, '$.payload') IS DISTINCT FROM 'OBJECT' AS replayed
        FROM {documents("order_messages")}
    )
)"""

DEAD_LETTER_REPLAY = f"""
SELECT {ORDER}, replayed FROM {last_changes(parse_messages_sql(_ALL_WRAPPED), LATEST_MESSAGE_ORDER)} WHERE {IS_UPSERT}
"""

BRONZE_CHANGE_FEED = f"""
SELECT NULL::BIGINT AS batch_id, 'snapshot' AS change_type, {ORDER} FROM bronze_orders
UNION ALL
SELECT batch_id, if(held, 'update', 'insert'), {ORDER} FROM {_BATCH_EFFECTS} WHERE {IS_UPSERT}
UNION ALL
SELECT batch_id, 'delete', id, NULL, NULL, NULL, NULL FROM {_BATCH_EFFECTS} WHERE op = 'd' AND held
"""

TABLE_STREAM_SOURCE = f"""
SELECT {ORDER}, change_type, if(batch_id IS NULL, 1, 2) AS run_no FROM ({BRONZE_CHANGE_FEED})
"""

CDC_APPLY_BATCH = f"SELECT * FROM {bronze_after_changes(LOG)}"

TABLE_BOOTSTRAP = (
    f"SELECT {ORDER} FROM {last_changes(LOG, 'seq DESC')} WHERE {IS_UPSERT}"
)

SKIP_EMPTY_BATCH = f"""
SELECT 'ignored' AS delivery, count(*) AS delivered_rows, 0 AS table_writes, 0::BIGINT AS table_rows
FROM order_change_log WHERE ({IS_CHANGE}) IS NOT TRUE
UNION ALL
SELECT 'changes', count(*), (count(*) FILTER ({IS_UPSERT}) > 0)::INTEGER,
    (SELECT count(*) FROM ({TABLE_BOOTSTRAP}))
FROM order_change_log WHERE {IS_CHANGE}
"""

MERGE_UPSERT = f"""
SELECT {ORDER},
    if(EXISTS (SELECT 1 FROM bronze_orders b WHERE b.id = s.id), 'updated', 'inserted') AS action
FROM {RAW_DUMP} s
UNION ALL
SELECT {ORDER}, 'kept' FROM bronze_orders b
WHERE NOT EXISTS (SELECT 1 FROM source_orders s WHERE s.id = b.id)
"""

SNAPSHOT_CATCH_UP = f"""
WITH later AS (SELECT * FROM {LOG} WHERE captured_at >= TIMESTAMP '2025-03-22'),
net AS {last_changes("later", "seq DESC")}
SELECT {ORDER}, 'dump' AS origin FROM {RAW_DUMP} s
WHERE NOT EXISTS (SELECT 1 FROM net WHERE net.id = s.id)
UNION ALL
SELECT {ORDER}, 'log' FROM net WHERE {IS_UPSERT}
"""

BRONZE_BATCH_COUNTS = f"""
SELECT batch_id, count(*) FILTER ({IS_UPSERT}) AS upserts,
    count(*) FILTER (op = 'r') AS snapshot_reads, count(*) FILTER (op = 'd') AS deletes,
    count(*) FILTER (({IS_CHANGE}) IS NOT TRUE) AS ignored
FROM order_change_log GROUP BY ALL
"""

MERGE_METRICS = f"""
WITH counted AS (
    SELECT batch_id, count(id) AS source_keys,
        count(id) FILTER ({IS_UPSERT} AND NOT held) AS inserted,
        count(id) FILTER ({IS_UPSERT} AND held) AS updated,
        count(id) FILTER (op = 'd' AND held) AS deleted,
        count(id) FILTER (op = 'd' AND NOT held) AS unmatched_deletes
    FROM (SELECT DISTINCT batch_id FROM order_change_log)
    LEFT JOIN {_BATCH_EFFECTS} USING (batch_id)
    GROUP BY ALL
)
SELECT *, ((SELECT count(DISTINCT id) FROM bronze_orders)
    + sum(inserted - deleted) OVER (ORDER BY batch_id))::BIGINT AS keys_after
FROM counted
"""
