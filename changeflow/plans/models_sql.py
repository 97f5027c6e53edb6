"""DuckDB reference SQL for validating status repair, the only purely count-based model."""

from changeflow.plans.common_sql import ALLOWED_STATUSES, KEYED_CHANGES, IS_UPSERT

STATUS_REPAIR_MODEL = f"""
WITH bad AS (
    SELECT trim(status, ' ') AS bad_status,
        lead(if(op = 'u' AND trim(status, ' ') IN {ALLOWED_STATUSES}, trim(status, ' '), NULL))
            OVER (PARTITION BY id ORDER BY seq) AS fix
    FROM {KEYED_CHANGES}
    QUALIFY {IS_UPSERT} AND bad_status NOT IN {ALLOWED_STATUSES}
), voted AS (SELECT *, count(fix) OVER (PARTITION BY bad_status, fix) AS votes FROM bad)
SELECT bad_status, count(*) AS occurrences, count(fix) AS corrections,
    first(fix ORDER BY votes DESC, fix) AS suggested_status,
    max(votes) / nullif(count(fix), 0) AS confidence
FROM voted GROUP BY ALL
"""
