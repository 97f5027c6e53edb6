"""DuckDB reference queries for verifying the Silver queries."""

from changeflow.plans.bronze_sql import BRONZE_CHANGE_FEED
from changeflow.plans.common_sql import (
    BRONZE_FROM_MESSAGES,
    LATEST_MESSAGE_ORDER,
    LOG,
    LATEST_BRONZE,
    ORDER,
    PARSED_MESSAGES,
    REJECT_REASON_EXPR,
    REJECTED,
    RUN_TIME,
    SILVER,
    IS_UPSERT,
    latest_upserts_per_batch,
    order_desc_nulls_last,
    validate_sql,
    last_changes,
)


def _cleansing_ctes(log: str) -> str:
    """Build CTEs for rejected log rows, log rows loaded into Silver and unchanged Silver rows."""
    return f"""
    WITH winners AS {latest_upserts_per_batch(log)},
    rejections AS (SELECT * FROM winners WHERE reject_reason IS NOT NULL),
    effects AS (
        SELECT batch_id, id FROM winners WHERE reject_reason IS NULL
        UNION ALL SELECT batch_id, id FROM {log} WHERE op = 'd'
    ), admitted AS (
        SELECT * FROM winners w WHERE reject_reason IS NULL AND NOT EXISTS (
            SELECT 1 FROM effects e WHERE e.id = w.id AND e.batch_id > w.batch_id)
    ), untouched AS (
        SELECT * FROM {SILVER} s WHERE NOT EXISTS (SELECT 1 FROM effects e WHERE e.id = s.id)
    )"""


_VALID_UPSERTS = (
    f"(SELECT * FROM {validate_sql(LOG)} WHERE {IS_UPSERT} AND reject_reason IS NULL)"
)

SILVER_STREAM = f"""
{_cleansing_ctes(LOG)}
SELECT 'silver' AS layer, seq, batch_id, {ORDER}, reject_reason FROM admitted
UNION ALL SELECT 'rejected', seq, batch_id, {ORDER}, reject_reason FROM rejections
"""

STREAM_RESUME = SILVER_STREAM

SILVER_FOLLOW_BRONZE = f"""
WITH received AS (
    SELECT * FROM {validate_sql(f"({BRONZE_CHANGE_FEED})")} WHERE batch_id IS NOT NULL
    UNION ALL BY NAME SELECT *, 'snapshot' AS change_type FROM {LATEST_BRONZE}
)
SELECT 'rejected' AS layer, batch_id, {ORDER}, reject_reason
FROM received WHERE change_type <> 'delete' AND reject_reason IS NOT NULL
UNION ALL
SELECT 'silver', batch_id, {ORDER}, NULL
FROM received WHERE change_type = 'delete' OR reject_reason IS NULL
QUALIFY change_type <> 'delete'
    AND row_number() OVER (PARTITION BY id ORDER BY {order_desc_nulls_last("batch_id")}) = 1
"""

SILVER_CRASH_RECOVERY = f"""
{_cleansing_ctes(LOG)}
SELECT 'silver' AS layer, seq, {ORDER}, reject_reason FROM admitted
UNION ALL SELECT 'silver', NULL, {ORDER}, NULL FROM untouched
UNION ALL SELECT 'rejected', seq, {ORDER}, reject_reason FROM rejections
UNION ALL SELECT 'rejected', NULL, {ORDER}, reject_reason FROM {REJECTED}
"""

SILVER_BATCH = f"""
{_cleansing_ctes(f"(SELECT * REPLACE (0 AS batch_id) FROM {LOG})")}
SELECT 'silver' AS layer, {ORDER}, reject_reason, {RUN_TIME} AS ingested_at FROM admitted
UNION ALL SELECT 'silver', {ORDER}, NULL, ingested_at FROM untouched
UNION ALL SELECT 'rejected', {ORDER}, reject_reason, {RUN_TIME} FROM rejections
UNION ALL SELECT 'rejected', {ORDER}, reject_reason, ingested_at FROM {REJECTED}
"""

MEDALLION_FLOW = f"""
WITH dated AS (SELECT *, date_trunc('week', msg_timestamp) AS week FROM {PARSED_MESSAGES}),
weekly AS {validate_sql(last_changes("dated", LATEST_MESSAGE_ORDER, per="week, id"))},
final AS (
    SELECT * FROM weekly WHERE op = 'd' OR reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY week DESC) = 1
)
SELECT 'silver' AS layer, {ORDER}, NULL::VARCHAR AS updated_at_text, reject_reason
FROM final WHERE {IS_UPSERT}
UNION ALL
SELECT 'rejected', {ORDER}, NULL, reject_reason
FROM weekly WHERE {IS_UPSERT} AND reject_reason IS NOT NULL
UNION ALL
SELECT 'bronze', id, customer_name, amount, status, NULL, updated_at, NULL
FROM {BRONZE_FROM_MESSAGES}
"""

SILVER_BACKFILL = f"""
WITH batch AS {LATEST_BRONZE}
SELECT if(reject_reason IS NULL, 'silver', 'rejected') AS layer, {ORDER}, reject_reason,
    {RUN_TIME} AS ingested_at
FROM batch
UNION ALL
SELECT 'silver', {ORDER}, NULL, ingested_at FROM {SILVER}
WHERE id NOT IN (SELECT id FROM batch WHERE reject_reason IS NULL)
UNION ALL
SELECT 'rejected', {ORDER}, reject_reason, ingested_at FROM {REJECTED}
"""

SILVER_UPSERT = f"""
SELECT {ORDER}, {RUN_TIME} AS ingested_at FROM {last_changes(_VALID_UPSERTS, "seq DESC")}
UNION ALL
SELECT {ORDER}, ingested_at FROM {SILVER} WHERE id NOT IN (SELECT id FROM {_VALID_UPSERTS})
"""

REJECTED_APPEND = f"""
SELECT {ORDER}, reject_reason, ingested_at FROM {REJECTED}
UNION ALL
SELECT {ORDER}, reject_reason, {RUN_TIME} FROM {validate_sql(LOG)}
WHERE {IS_UPSERT} AND reject_reason IS NOT NULL
"""

SILVER_GUARDED_UPSERT = f"""
WITH decided AS (
    SELECT c.*, CASE
        WHEN s.id IS NULL THEN 'inserted'
        WHEN s.updated_at IS NULL OR c.updated_at >= s.updated_at THEN 'updated'
        ELSE 'stale'
    END AS action
    FROM {last_changes(_VALID_UPSERTS, order_desc_nulls_last("updated_at", "seq"))} c
    LEFT JOIN {SILVER} s ON s.id = c.id
)
SELECT {ORDER}, action FROM decided WHERE action <> 'stale'
UNION ALL
SELECT {ORDER}, if(id IN (SELECT id FROM decided), 'stale', 'kept') FROM {SILVER}
WHERE id NOT IN (SELECT id FROM decided WHERE action <> 'stale')
"""

DELETE_BY_KEY = f"""
SELECT * FROM {SILVER}
WHERE id NOT IN (SELECT id FROM {last_changes(LOG, "seq DESC")} WHERE op = 'd')
"""

REJECTED_REPROCESS = f"""
WITH latest AS (
    SELECT * FROM {REJECTED}
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY
        {order_desc_nulls_last("ingested_at", "updated_at", "amount", "status", "customer_name")})
), repaired AS (
    SELECT * REPLACE (translate(
        trim(status, ' ' || chr(9)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS status)
    FROM latest
), admitted AS (
    SELECT * FROM repaired r
    WHERE {REJECT_REASON_EXPR} IS NULL AND NOT EXISTS (
        SELECT 1 FROM {SILVER} s WHERE s.id = r.id AND s.ingested_at >= r.ingested_at)
)
SELECT {ORDER}, if(id IN (SELECT id FROM silver_orders), 'updated', 'inserted') AS action
FROM admitted
UNION ALL
SELECT {ORDER}, 'kept' FROM {SILVER} WHERE id NOT IN (SELECT id FROM admitted)
"""

CUSTOM_RULES_CLEANSE = f"""
WITH kept AS (
    SELECT * FROM lineitem
    QUALIFY l_orderkey IS NULL OR l_linenumber IS NULL OR 1 = row_number() OVER (
        PARTITION BY l_orderkey, l_linenumber
        ORDER BY {order_desc_nulls_last("l_shipdate", "l_quantity", "l_extendedprice")})
)
SELECT l_orderkey, l_linenumber, l_quantity, l_extendedprice, l_shipdate::DATE AS ship_day,
    CASE
        WHEN l_orderkey IS NULL OR l_linenumber IS NULL THEN 'Missing key'
        WHEN (l_quantity > 0) IS NOT TRUE THEN 'Invalid quantity'
        WHEN (l_extendedprice > 0) IS NOT TRUE THEN 'Invalid price'
        WHEN o_orderkey IS NULL THEN 'Unknown order'
        WHEN l_shipdate < o_orderdate THEN 'Shipped before ordered'
    END AS reject_reason
FROM kept LEFT JOIN orders ON o_orderkey = l_orderkey
"""
