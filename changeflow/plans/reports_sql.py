"""DuckDB reference queries for verifying the exact (non-approximate) reports."""

from changeflow.plans.common_sql import REJECTED, SILVER, order_desc_nulls_last


def _rollup_level_sql(grain: str, day_expr: str, status_expr: str) -> str:
    return f"""
        SELECT '{grain}' AS grain, level_day AS updated_day, level_status AS status,
            count(*) AS order_count, count(DISTINCT customer_name) AS customers,
            coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
        FROM (SELECT *, {day_expr}::DATE AS level_day, {status_expr}::VARCHAR AS level_status FROM {SILVER})
        GROUP BY level_day, level_status"""


REVENUE_ROLLUP = " UNION ALL ".join(
    [
        _rollup_level_sql("day_status", "updated_at", "status"),
        _rollup_level_sql("day", "updated_at", "NULL"),
        _rollup_level_sql("status", "NULL", "status"),
        _rollup_level_sql("all", "NULL", "NULL"),
    ]
)

_ORDER_BY_LATEST = f"ORDER BY {order_desc_nulls_last('updated_at', 'id')}"

CUSTOMER_ORDER_SUMMARY = f"""
SELECT customer_name, count(*) AS order_count,
    count(*) FILTER (status IN ('NEW', 'PENDING')) AS open_orders,
    count(*) FILTER (status = 'CANCELLED') AS cancelled_orders,
    coalesce(sum(amount) FILTER (status = 'COMPLETED' AND isfinite(amount)), 0) AS completed_amount,
    first(id {_ORDER_BY_LATEST}) AS last_order_id, first(status {_ORDER_BY_LATEST}) AS last_status,
    max(updated_at) AS last_updated_at
FROM {SILVER} GROUP BY ALL
"""

REJECT_RESOLUTION = f"""
WITH per_order AS (
    SELECT id, count(*) AS rejections, min(ingested_at) AS first_rejected_at,
        max(ingested_at) AS last_rejected_at,
        first(reject_reason ORDER BY ingested_at DESC, reject_reason) AS last_reason
    FROM (SELECT DISTINCT * FROM {REJECTED}) WHERE id IS NOT NULL GROUP BY ALL
)
SELECT r.*,
    CASE WHEN s.id IS NULL THEN 'not_in_silver'
        WHEN ingested_at > last_rejected_at THEN 'resolved'
        ELSE 'older_version_in_silver' END AS resolution,
    CASE WHEN resolution = 'resolved'
        THEN (epoch_us(ingested_at) - epoch_us(first_rejected_at)) // 1000000
    END AS seconds_to_resolve
FROM per_order r LEFT JOIN {SILVER} s ON s.id = r.id
"""

REJECT_TREND = f"""
WITH daily AS (
    SELECT ingested_at::DATE AS ingested_day, reject_reason, count(*) AS rejections,
        count(DISTINCT id) AS distinct_orders
    FROM (SELECT DISTINCT * FROM {REJECTED}) GROUP BY ALL
)
SELECT *, rejections / sum(rejections) OVER (PARTITION BY ingested_day) AS day_share,
    (SELECT coalesce(sum(p.rejections), 0) / 7 FROM daily p
     WHERE p.reject_reason = d.reject_reason AND d.ingested_day - p.ingested_day BETWEEN 1 AND 7)
    AS prior_week_mean
FROM daily d
"""
