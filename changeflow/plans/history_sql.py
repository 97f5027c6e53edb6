"""DuckDB reference SQL for validating the history and reconciliation queries."""

from changeflow.plans.common_sql import (
    ALLOWED_STATUSES,
    KEYED_CHANGES,
    LOG,
    LATEST_BRONZE,
    ORDER,
    RAW_DUMP,
    SILVER,
    STATUS_GROUP,
    IS_UPSERT,
    bronze_after_changes,
    order_desc_nulls_last,
    last_changes,
)


def _changed_columns(left: str, right: str, *columns: str) -> str:
    """Build SQL for a comma-separated list of columns that differ in two rows (empty if none)."""
    exprs = (
        f"if({left}.{c} IS DISTINCT FROM {right}.{c}, '{c}', NULL)" for c in columns
    )
    return f"concat_ws(',', {', '.join(exprs)})"


CHANGE_LOG_COMPACTION = f"""
SELECT *, (SELECT count(*) FROM {KEYED_CHANGES} c WHERE c.id = n.id AND c.seq < n.seq) AS replaced
FROM {last_changes(LOG, "seq DESC")} n
"""

CHANGE_ORDER_ANOMALIES = f"""
WITH history AS (
    SELECT *,
        coalesce(lag(op <> 'd') OVER w, id IN (SELECT id FROM bronze_orders WHERE id IS NOT NULL))
            AS live,
        epoch_us(max(captured_at) OVER (w ROWS UNBOUNDED PRECEDING)) - epoch_us(captured_at)
            AS late_us
    FROM {KEYED_CHANGES} WINDOW w AS (PARTITION BY id ORDER BY seq)
)
SELECT seq, id, op,
    CASE WHEN op = 'c' AND live THEN 'create_of_live'
        WHEN op = 'u' AND NOT live THEN 'update_of_absent'
        WHEN op = 'd' AND NOT live THEN 'delete_of_absent' END AS op_conflict,
    CASE WHEN late_us > 0 THEN late_us // 1000 END AS late_ms
FROM history WHERE op_conflict IS NOT NULL OR late_ms IS NOT NULL
"""

ORDER_HISTORY_SCD2 = f"""
WITH turns AS (
    SELECT * FROM {KEYED_CHANGES}
    WINDOW w AS (PARTITION BY id ORDER BY seq)
    QUALIFY op = 'd' OR coalesce(lag(op) OVER w, 'd') = 'd'
        OR customer_name IS DISTINCT FROM lag(customer_name) OVER w
        OR amount IS DISTINCT FROM lag(amount) OVER w
        OR status IS DISTINCT FROM lag(status) OVER w
)
SELECT id, count(*) FILTER ({IS_UPSERT}) OVER w AS version_no, customer_name, amount, status,
    seq AS from_seq, captured_at AS valid_from,
    lead(seq) OVER w AS to_seq, lead(captured_at) OVER w AS valid_to,
    lead(if(op = 'd', 'delete', 'update')) OVER w AS closed_by
FROM turns
WINDOW w AS (PARTITION BY id ORDER BY seq)
QUALIFY {IS_UPSERT}
"""

STREAM_ORDER_HISTORY = ORDER_HISTORY_SCD2

ORDERS_AS_OF = f"""
WITH moments AS (SELECT unnest(['2025-03-10', '2025-03-17', '2025-03-24'])::TIMESTAMP AS as_of)
SELECT as_of, seq, {ORDER}
FROM {KEYED_CHANGES} JOIN moments ON captured_at < as_of
QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY seq DESC) = 1 AND {IS_UPSERT}
"""

BRONZE_ROLLBACK = f"""
WITH latest AS (SELECT max(batch_id) FROM order_change_log),
logged AS (
    SELECT * FROM {KEYED_CHANGES} WHERE batch_id < (FROM latest)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, seq DESC) = 1
), earlier AS (
    SELECT {ORDER} FROM logged WHERE {IS_UPSERT}
    UNION ALL
    SELECT {ORDER} FROM bronze_orders WHERE id NOT IN (SELECT id FROM logged)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY {order_desc_nulls_last("updated_at", "amount", "status", "customer_name")})
)
SELECT if(e.id IS NULL, 'remove', 'restore') AS action, t.id, e.* EXCLUDE (id)
FROM (SELECT DISTINCT id FROM {KEYED_CHANGES} WHERE batch_id = (FROM latest)) t
LEFT JOIN earlier e ON e.id = t.id
"""

DUPLICATE_ORDERS = f"""
WITH creations AS (
    SELECT id, trim(customer_name, ' ') AS customer_name, amount, captured_at
    FROM {KEYED_CHANGES} WHERE op = 'c'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
), marked AS (
    SELECT *, (captured_at <= lag(captured_at) OVER w + INTERVAL 10 MINUTE) IS NOT TRUE AS opens
    FROM creations WHERE amount IS NOT NULL AND customer_name <> ''
    WINDOW w AS (PARTITION BY customer_name, amount ORDER BY captured_at, id)
), runs AS (
    SELECT *, count(*) FILTER (opens) OVER w AS run_no FROM marked
    WINDOW w AS (PARTITION BY customer_name, amount ORDER BY captured_at, id)
)
SELECT id, customer_name, amount, max(id) FILTER (opens) OVER run AS original_id,
    count(*) OVER run AS run_size
FROM runs
WINDOW run AS (PARTITION BY customer_name, amount, run_no)
QUALIFY NOT opens
"""

STATUS_TRANSITIONS = f"""
WITH stays AS (
    SELECT id, seq, captured_at, trim(status, ' ') AS from_status
    FROM {KEYED_CHANGES} WHERE {IS_UPSERT} AND from_status IN {ALLOWED_STATUSES}
    QUALIFY from_status IS DISTINCT FROM lag(from_status) OVER (PARTITION BY id ORDER BY seq)
), moves AS (
    SELECT id, from_status, lead(from_status) OVER w AS to_status,
        (epoch_us(lead(captured_at) OVER w) - epoch_us(captured_at)) / 1e6 AS stay
    FROM stays WINDOW w AS (PARTITION BY id ORDER BY seq)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS distinct_orders,
    avg(stay) AS mean_seconds, median(stay) AS median_seconds
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL
"""

DAILY_STATUS_SNAPSHOT = f"""
WITH days AS (
    SELECT unnest(generate_series(min(captured_at)::DATE, max(captured_at)::DATE, INTERVAL 1 DAY))
        ::DATE AS snapshot_day
    FROM {LOG}
), grid AS (
    SELECT *, unnest(['NEW', 'PENDING', 'COMPLETED', 'CANCELLED', 'OTHER']) AS status FROM days
), states AS (
    SELECT snapshot_day, id, {STATUS_GROUP} AS status
    FROM {KEYED_CHANGES} JOIN days ON captured_at::DATE <= snapshot_day
    QUALIFY row_number() OVER (PARTITION BY snapshot_day, id ORDER BY seq DESC) = 1 AND {IS_UPSERT}
), counted AS (
    SELECT snapshot_day, status, count(id) AS order_count
    FROM grid LEFT JOIN states USING (snapshot_day, status) GROUP BY ALL
)
SELECT *, order_count - lag(order_count, 1, 0) OVER (PARTITION BY status ORDER BY snapshot_day)
    AS net_change
FROM counted
"""

SNAPSHOT_DIFF = f"""
WITH dump AS (
    SELECT id, trim(customer_name, ' ') AS customer_name, amount::DOUBLE AS amount,
        trim(status, ' ') AS status, updated_at::TIMESTAMP AS updated_at
    FROM source_orders
)
SELECT 'u' AS op, d.*,
    {_changed_columns("s", "d", "customer_name", "amount", "status", "updated_at")} AS changed_columns
FROM dump d JOIN {SILVER} s ON s.id = d.id WHERE changed_columns <> ''
UNION ALL SELECT 'c', {ORDER}, NULL FROM dump WHERE id NOT IN (SELECT id FROM silver_orders)
UNION ALL SELECT 'd', {ORDER}, NULL FROM {SILVER} WHERE id NOT IN (SELECT id FROM dump)
"""

SOURCE_RECONCILE = f"""
WITH captured AS (SELECT * FROM {LOG} WHERE captured_at < TIMESTAMP '2025-03-22'),
replica AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS copies
    FROM {bronze_after_changes("captured")} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id) = 1
), compared AS (
    SELECT coalesce(r.id, s.id) AS id, coalesce(copies, 0) AS replica_rows,
        {_changed_columns("r", "s", "customer_name", "amount", "status")} AS differences,
        CASE WHEN r.id IS NULL THEN 'missing_in_replica'
            WHEN s.id IS NULL THEN 'missing_in_source'
            WHEN copies > 1 THEN 'repeated_in_replica'
            WHEN differences <> '' THEN 'values_differ' END AS finding
    FROM replica r FULL JOIN {RAW_DUMP} s ON s.id = r.id
)
SELECT id, finding, replica_rows,
    if(finding = 'values_differ', differences, NULL) AS changed_columns
FROM compared WHERE finding IS NOT NULL
"""

REPLICA_CHECKSUMS = f"""
WITH captured AS (SELECT * FROM {LOG} WHERE captured_at < TIMESTAMP '2025-03-22'),
sides AS (
    SELECT *, 1 AS side FROM {RAW_DUMP} UNION ALL SELECT *, -1 FROM {bronze_after_changes("captured")}
), balanced AS (
    SELECT *, sum(side) OVER (PARTITION BY id) AS key_balance,
        sum(side) OVER (PARTITION BY id, customer_name, amount, status) AS row_balance
    FROM sides WHERE id IS NOT NULL
)
SELECT (id - (id % 100 + 100) % 100) // 100 AS range_no, min(id) AS min_id, max(id) AS max_id,
    count(*) FILTER (side = 1) AS source_rows, count(*) FILTER (side = -1) AS replica_rows,
    bool_and(key_balance = 0) AS same_keys, bool_and(row_balance = 0) AS same_rows
FROM balanced GROUP BY range_no
"""

LAYER_RECONCILE = f"""
SELECT coalesce(b.id, s.id) AS id,
    CASE
        WHEN b.id IS NULL THEN 'orphan'
        WHEN b.reject_reason IS NOT NULL THEN if(r.id IS NULL, 'reject_unrecorded', 'rejected')
        WHEN s.id IS NULL THEN 'missing'
        WHEN {_changed_columns("b", "s", "customer_name", "amount", "status", "updated_at")} = ''
            THEN 'in_sync'
        ELSE 'stale'
    END AS finding,
    b.reject_reason AS bronze_reason, s.id IS NOT NULL AS in_silver
FROM (SELECT * FROM {LATEST_BRONZE} WHERE id IS NOT NULL) b
FULL JOIN {SILVER} s ON s.id = b.id
LEFT JOIN (SELECT DISTINCT id, reject_reason FROM rejected_orders) r
    ON r.id = b.id AND r.reject_reason = b.reject_reason
"""
