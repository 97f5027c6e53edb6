"""DuckDB reference queries for the maintenance plans whose results do not depend on file layout."""

from changeflow.plans.common_sql import (
    KEYED_CHANGES,
    LOG,
    ORDER,
    REJECT_REASON_EXPR,
    REJECTED,
    RUN_TIME,
    SILVER,
    IS_UPSERT,
    latest_upserts_per_batch,
    last_changes,
    standardize_sql,
)

_LIVE_FILES = (
    "(SELECT * FROM table_files WHERE added_version IS NOT NULL AND removed_at IS NULL)"
)

TABLE_SCAN = f"""
SELECT 'rejected' AS layer, {ORDER}, NULL::VARCHAR AS updated_at_text, reject_reason, ingested_at
FROM {REJECTED}
UNION ALL SELECT 'silver', {ORDER}, NULL, NULL, ingested_at FROM {SILVER}
UNION ALL
SELECT 'bronze', id, customer_name, amount, status, NULL, updated_at, NULL, NULL FROM bronze_orders
"""


def _table_health_sql(layer: str, relation: str) -> str:
    return f"""
        SELECT '{layer}' AS layer, count(*) AS row_count, count(*) - count(id) AS null_ids,
            count(DISTINCT id) AS distinct_ids,
            count(DISTINCT id) FILTER (copies > 1) AS repeated_ids,
            count({REJECT_REASON_EXPR}) AS invalid_rows, max(updated_at) AS newest_update
        FROM (
            SELECT * REPLACE (trim(status, ' ') AS status),
                count(*) OVER (PARTITION BY id) AS copies
            FROM {relation}
        )"""


VERIFY_TABLES = " UNION ALL ".join(
    [
        _table_health_sql("bronze", standardize_sql("bronze_orders")),
        _table_health_sql("silver", SILVER),
        _table_health_sql("rejected", REJECTED),
    ]
)

_COLUMN_STATISTICS = ", ".join(
    f"min({c}) AS min_{c}, max({c}) AS max_{c}, count(*) - count({c}) AS nulls_{c}"
    for c in ORDER.split(", ")
)

FILE_STATS = f"""
SELECT captured_at::DATE AS captured_day, count(*) AS num_records, {_COLUMN_STATISTICS}
FROM order_change_log GROUP BY ALL
"""

TABLE_HISTORY = """
SELECT table_name,
    row_number() OVER (PARTITION BY table_name ORDER BY commit_version DESC)::INTEGER AS recency,
    commit_version, committed_at::TIMESTAMP AS committed_at, operation
FROM table_commits QUALIFY recency <= 3
"""

TABLE_GROWTH = """
SELECT table_name, commit_version, operation,
    count(*) FILTER (added_version = commit_version) AS files_added,
    count(*) FILTER (removed_version = commit_version) AS files_removed,
    count(*) FILTER (belongs) AS file_count,
    coalesce(sum(size_bytes) FILTER (belongs), 0)::BIGINT AS total_bytes
FROM (
    SELECT *, added_version <= commit_version
        AND (removed_version IS NULL OR removed_version > commit_version) AS belongs
    FROM table_commits
    LEFT JOIN (SELECT * FROM table_files WHERE added_version IS NOT NULL) USING (table_name)
)
GROUP BY ALL
"""

WRITE_AMPLIFICATION = """
SELECT table_name, committed_at::DATE AS commit_day, count(*) AS commits,
    sum(changed)::BIGINT AS rows_changed, sum(copied)::BIGINT AS rows_copied,
    sum(copied) / nullif(sum(changed), 0) AS copied_per_change,
    median(execution_ms) AS median_ms, max(execution_ms) AS max_ms
FROM (
    SELECT *, coalesce(rows_copied, 0) AS copied,
        coalesce(rows_inserted, 0) + coalesce(rows_updated, 0) + coalesce(rows_deleted, 0)
            AS changed
    FROM table_commits WHERE operation IN ('MERGE', 'DELETE')
)
GROUP BY ALL
"""

RETENTION_SWEEP = f"""
SELECT * FROM (
    SELECT file_path, table_name, size_bytes, 'superseded' AS reason,
        removed_at::TIMESTAMP AS unused_since
    FROM table_files WHERE removed_at IS NOT NULL
    UNION ALL
    SELECT file_path, table_name, size_bytes, 'orphan', modified_at::TIMESTAMP
    FROM table_files WHERE removed_at IS NULL AND added_version IS NULL
)
WHERE unused_since < {RUN_TIME} - INTERVAL 168 HOUR
"""

COMPACTION_PLAN = f"""
WITH assigned AS (
    SELECT *, (sum(size_bytes) OVER w - size_bytes)::BIGINT // 134217728 AS group_no
    FROM {_LIVE_FILES} WHERE size_bytes < 134217728
    WINDOW w AS (PARTITION BY table_name ORDER BY min_id NULLS LAST, file_path)
)
SELECT file_path, table_name, group_no, count(*) OVER w AS group_files,
    (sum(size_bytes) OVER w)::BIGINT AS group_bytes
FROM assigned
WINDOW w AS (PARTITION BY table_name, group_no)
QUALIFY group_files > 1
"""

FILE_OVERLAP = f"""
WITH ranged AS (SELECT * FROM {_LIVE_FILES} WHERE min_id <= max_id)
SELECT f.file_path, f.table_name, f.min_id, f.max_id, count(*) - 1 AS overlapping_files,
    (sum(o.size_bytes) - max(f.size_bytes))::BIGINT AS overlapping_bytes
FROM ranged f
JOIN ranged o ON o.table_name = f.table_name AND o.min_id <= f.max_id AND f.min_id <= o.max_id
GROUP BY ALL
"""

MERGE_FILE_PRUNING = f"""
WITH files AS (SELECT * FROM {_LIVE_FILES} WHERE table_name = 'bronze_orders'),
batch_ids AS (SELECT DISTINCT batch_id, id FROM {KEYED_CHANGES}),
touched AS (
    SELECT batch_id, file_path, size_bytes
    FROM batch_ids JOIN files ON id BETWEEN min_id AND max_id
    UNION
    SELECT batch_id, file_path, size_bytes
    FROM (SELECT DISTINCT batch_id FROM batch_ids) JOIN files ON min_id IS NULL OR max_id IS NULL
), counted AS (
    SELECT batch_id, count(file_path) AS files_touched,
        coalesce(sum(size_bytes), 0)::BIGINT AS bytes_touched
    FROM (SELECT DISTINCT batch_id FROM order_change_log) LEFT JOIN touched USING (batch_id)
    GROUP BY ALL
)
SELECT batch_id, (SELECT count(*) FROM batch_ids k WHERE k.batch_id = c.batch_id) AS batch_keys,
    files_touched, bytes_touched, (SELECT count(*) FROM files) - files_touched AS files_skipped,
    (SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM files) - bytes_touched AS bytes_skipped
FROM counted c
"""

_BATCHES = "(SELECT DISTINCT batch_id FROM order_change_log)"


def _batch_snapshots_sql(initial_rows: str, inserts: str, deletes: str) -> str:
    """Build SQL for a table's snapshot after each batch: rows added so far and not yet removed."""
    return f"""(
        WITH removals AS MATERIALIZED {deletes}
        SELECT b.batch_id, {ORDER} FROM {_BATCHES} b, (
            SELECT NULL::BIGINT AS came, {ORDER} FROM {initial_rows}
            UNION ALL SELECT batch_id, {ORDER} FROM {inserts}
        ) r
        WHERE (came > b.batch_id) IS NOT TRUE AND NOT EXISTS (
            SELECT 1 FROM removals x
            WHERE x.id = r.id AND x.batch_id <= b.batch_id AND (x.batch_id <= came) IS NOT TRUE)
    )"""


_BRONZE_SNAPSHOTS = _batch_snapshots_sql(
    "bronze_orders",
    f"{last_changes(LOG, 'seq DESC', per='batch_id, id')} WHERE {IS_UPSERT}",
    KEYED_CHANGES,
)
_VALID_UPSERTS = f"{latest_upserts_per_batch(LOG)} WHERE reject_reason IS NULL"
_SILVER_SNAPSHOTS = _batch_snapshots_sql(
    SILVER,
    _VALID_UPSERTS,
    f"(SELECT batch_id, id FROM {_VALID_UPSERTS} UNION SELECT batch_id, id FROM {LOG} WHERE op = 'd')",
)
_REJECTED_SNAPSHOTS = _batch_snapshots_sql(
    REJECTED,
    f"{latest_upserts_per_batch(LOG)} WHERE reject_reason IS NOT NULL",
    f"(FROM {LOG} WHERE false)",
)


def _snapshot_metrics_sql(layer: str, snapshots: str) -> str:
    return f"""
        SELECT batch_id, '{layer}' AS layer, count(held) AS row_count,
            count(held) - count(id) AS null_ids, count(DISTINCT id) AS distinct_ids,
            count({REJECT_REASON_EXPR}) FILTER (held) AS invalid_rows, max(updated_at) AS newest_update,
            coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
        FROM {_BATCHES} LEFT JOIN (
            SELECT * REPLACE (trim(status, ' ') AS status), true AS held FROM {snapshots}
        ) USING (batch_id)
        GROUP BY batch_id"""


PUBLISH_PLAIN_TABLES = " UNION ALL ".join(
    [
        _snapshot_metrics_sql("bronze", standardize_sql(_BRONZE_SNAPSHOTS)),
        _snapshot_metrics_sql("silver", _SILVER_SNAPSHOTS),
        _snapshot_metrics_sql("rejected", _REJECTED_SNAPSHOTS),
    ]
)

STATES_AFTER_VACUUM = f"""
WITH commits AS (
    SELECT batch_id, max(max(captured_at)) OVER (ORDER BY batch_id) AS committed_at
    FROM {LOG} GROUP BY batch_id
), aged AS (
    SELECT *, (lead(committed_at) OVER (ORDER BY batch_id) < '2025-03-24') IS TRUE AS expired
    FROM commits
)
SELECT a.*, if(expired, NULL, count(s.batch_id)) AS row_count,
    if(expired, NULL, count(DISTINCT id)) AS distinct_ids
FROM aged a LEFT JOIN {_BRONZE_SNAPSHOTS} s ON s.batch_id = a.batch_id
GROUP BY a.batch_id, committed_at, expired
"""
