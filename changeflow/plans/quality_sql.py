"""DuckDB reference queries for verifying the cleansing steps."""

from changeflow.plans.common_sql import (
    ALLOWED_STATUSES,
    BRONZE_FROM_MESSAGES,
    LOG,
    LATEST_BRONZE,
    ORDER,
    RUN_TIME,
    IS_UPSERT,
    latest_upserts_per_batch,
    order_desc_nulls_last,
    validate_sql,
    standardize_sql,
)

_REJECT_REASONS = """[
    'Missing id', 'Missing customer_name', 'Missing amount', 'Invalid amount — must be > 0',
    'Missing status', 'Invalid status value'
]"""
_AMOUNT_BANDS = "[0, 25, 50, 100, 200, 500, 1000, 10000]"

CURRENT_VALID_ORDERS = f"SELECT {ORDER} FROM {validate_sql(BRONZE_FROM_MESSAGES)} WHERE reject_reason IS NULL"

STANDARDIZE = f"SELECT * FROM {standardize_sql('bronze_orders')}"

REJECT_REASON = f"SELECT * FROM {validate_sql('bronze_orders')}"

STAMP_INGESTED_AT = (
    f"SELECT *, {RUN_TIME} AS ingested_at FROM {validate_sql('bronze_orders')}"
)

SPLIT_VALID = f"SELECT {ORDER}, ingested_at FROM ({STAMP_INGESTED_AT}) WHERE reject_reason IS NULL"

SPLIT_REJECTED = f"{STAMP_INGESTED_AT} WHERE reject_reason IS NOT NULL"

VALIDATE_ORDERS = (
    f"SELECT seq, {ORDER}, reject_reason FROM {validate_sql(LOG)} WHERE {IS_UPSERT}"
)

DEDUP_LATEST = f"""
SELECT seq, batch_id, {ORDER},
    if(id IS NULL, 1, count(*) OVER (PARTITION BY batch_id, id)) AS versions
FROM {standardize_sql(LOG)}
WHERE {IS_UPSERT}
QUALIFY id IS NULL OR 1 = row_number() OVER (
    PARTITION BY batch_id, id ORDER BY {order_desc_nulls_last("updated_at", "seq")})
"""

SILVER_BATCH_COUNTS = f"""
SELECT l.batch_id, count(*) FILTER (l.{IS_UPSERT}) AS input_rows,
    count(*) FILTER (l.{IS_UPSERT} AND w.seq IS NULL) AS superseded_rows,
    count(w.seq) FILTER (w.reject_reason IS NULL) AS valid_rows,
    count(w.reject_reason) AS rejected_rows
FROM {LOG} l LEFT JOIN {latest_upserts_per_batch(LOG)} w ON w.seq = l.seq
GROUP BY ALL
"""

RULE_FAILURE_REPORT = f"""
WITH tested AS (
    SELECT batch_id, reject_reason AS first_reason, [
        id IS NULL, customer_name IS NULL, amount IS NULL, (amount <= 0) IS TRUE,
        status IS NULL, (status NOT IN {ALLOWED_STATUSES}) IS TRUE
    ] AS failures
    FROM {validate_sql(LOG)} WHERE {IS_UPSERT}
), per_rule AS (
    SELECT *, unnest(failures) AS fails, unnest([1, 2, 3, 4, 5, 6]) AS rule_no,
        unnest({_REJECT_REASONS}) AS reject_reason,
        len(list_filter(failures, lambda failure: failure)) AS failure_count
    FROM tested
)
SELECT batch_id, rule_no, reject_reason, count(*) AS checked, count(*) FILTER (fails) AS failed,
    count(*) FILTER (first_reason = reject_reason) AS failed_first,
    count(*) FILTER (fails AND failure_count = 1) AS failed_only,
    count(*) FILTER (fails) / count(*) AS failure_rate
FROM per_rule GROUP BY ALL
"""

RULE_CHANGE_IMPACT = f"""
WITH retried AS (
    SELECT id, reject_reason AS current_reason, CASE
        WHEN reject_reason <> 'Invalid status value' OR upper(status) NOT IN {ALLOWED_STATUSES}
            THEN reject_reason
        WHEN customer_name = '' THEN 'Blank customer_name'
        WHEN NOT isfinite(amount) THEN 'Amount is not finite'
        WHEN updated_at IS NULL THEN 'Missing updated_at'
    END AS proposed_reason
    FROM {LATEST_BRONZE}
)
SELECT current_reason, proposed_reason, count(*) AS row_count, min(id) AS lowest_id,
    CASE WHEN current_reason IS NOT DISTINCT FROM proposed_reason THEN 'unchanged'
        WHEN current_reason IS NULL THEN 'newly_rejected'
        WHEN proposed_reason IS NULL THEN 'newly_valid'
        ELSE 'other_reason' END AS effect
FROM retried GROUP BY current_reason, proposed_reason
"""

BATCH_DRIFT_REPORT = f"""
WITH bins AS (
    SELECT 'amount' AS feature, 'up to ' || unnest({_AMOUNT_BANDS}) AS bin
    UNION ALL SELECT 'status', unnest(['NEW', 'PENDING', 'COMPLETED', 'CANCELLED'])
    UNION ALL SELECT 'verdict', unnest({_REJECT_REASONS})
    UNION ALL SELECT unnest(['amount', 'status', 'verdict']), 'other'
), binned AS (
    SELECT batch_id AS arrived_in, unnest(['amount', 'status', 'verdict']) AS feature,
        coalesce(unnest([
            'up to ' || list_filter({_AMOUNT_BANDS}, lambda top: amount <= top)[1],
            if(status IN {ALLOWED_STATUSES}, status, NULL),
            reject_reason
        ]), 'other') AS bin
    FROM {validate_sql(LOG)} WHERE {IS_UPSERT}
), counted AS (
    SELECT batch_id, feature, bin, count(*) FILTER (arrived_in = batch_id) AS now,
        count(*) FILTER (arrived_in < batch_id) AS earlier
    FROM (SELECT DISTINCT arrived_in AS batch_id FROM binned),
        bins LEFT JOIN binned USING (feature, bin)
    GROUP BY ALL
), shares AS (
    SELECT *, (now::DOUBLE + 0.5) / sum(now::DOUBLE + 0.5) OVER w AS p,
        (earlier::DOUBLE + 0.5) / sum(earlier::DOUBLE + 0.5) OVER w AS q
    FROM counted WINDOW w AS (PARTITION BY batch_id, feature)
)
SELECT batch_id, feature, sum(now)::BIGINT AS batch_rows, sum(earlier)::BIGINT AS earlier_rows,
    sum((p - q) * ln(p / q)) AS stability_index, first(bin ORDER BY q - p, bin) AS rising_bin,
    stability_index >= 0.1 AS drifted
FROM shares GROUP BY batch_id, feature HAVING earlier_rows > 0
"""

CUSTOMER_SPELLINGS = r"""
WITH spellings AS (
    SELECT customer_name, count(*) AS spelling_rows,
        lower(nfc_normalize(trim(regexp_replace(customer_name, '[ \t\x{a0}]+', ' ', 'g'), ' ')))
            AS name
    FROM silver_orders GROUP BY customer_name
)
SELECT customer_name,
    first(customer_name) OVER (PARTITION BY name ORDER BY spelling_rows DESC, customer_name)
        AS usual_spelling,
    spelling_rows, (sum(spelling_rows) OVER (PARTITION BY name))::BIGINT AS name_rows
FROM spellings WHERE name <> ''
QUALIFY customer_name <> usual_spelling
"""


def _column_profile_sql(column: str, is_text: bool) -> str:
    top_value_clause = f"""FROM bronze_orders WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"""
    text_metrics = f"""
        count(*) FILTER (trim({column}, ' ') = '') AS blank_count,
        count(*) FILTER (trim({column}, ' ') <> {column}) AS padded_count,
        max(length({column})) AS max_length,
        (SELECT {column} {top_value_clause}) AS top_value, (SELECT count(*) {top_value_clause}) AS top_count"""
    return f"""
        SELECT '{column}' AS column_name, count(*) AS row_count,
            count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
            {text_metrics if is_text else "NULL, NULL, NULL, NULL, NULL"}
        FROM bronze_orders"""


COLUMN_PROFILE = " UNION ALL ".join(
    [
        _column_profile_sql(column, True)
        for column in ("customer_name", "status", "updated_at")
    ]
    + [_column_profile_sql(column, False) for column in ("id", "amount")]
)
