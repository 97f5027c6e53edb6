"""DuckDB reference SQL for validating the contact queries."""

from changeflow.plans.common_sql import (
    NEW_DELIVERIES,
    STORED_DELIVERIES,
    order_desc_nulls_last,
)

_HAS_CONTACT_AND_TIME = "object_id IS NOT NULL AND occurred_at IS NOT NULL"
_IS_PROPERTY_CHANGE = (
    "subscription_type = 'contact.propertyChange' AND property_name IS NOT NULL"
)
_LATEST_EVENT_ORDER = order_desc_nulls_last("occurred_at", "event_id", "property_value")


def _latest_deletions(events: str) -> str:
    return f"""(
        SELECT object_id, max(occurred_at) AS deleted_at FROM {events}
        WHERE {_HAS_CONTACT_AND_TIME} AND subscription_type = 'contact.deletion' GROUP BY ALL
    )"""


def _normalize_email(column: str) -> str:
    return f"nullif(lower(trim({column}, ' ')), '')"


def _normalize_phone(column: str) -> str:
    return f"nullif(regexp_replace({column}, '[^0-9]', '', 'g'), '')"


# Connected components by minimum id propagation across shared identifiers.
# Requires the CTEs "people" (object_id) and "held" (object_id, identifier).
_CLUSTER_CTES = """
links AS (
    SELECT DISTINCT a.object_id AS here, b.object_id AS there
    FROM held a JOIN held b USING (identifier)
), reached (object_id, origin) AS (
    SELECT object_id, object_id FROM people
    UNION
    SELECT there, origin FROM reached JOIN links ON here = object_id WHERE origin < there
), grouped AS (SELECT object_id, min(origin) AS group_id FROM reached GROUP BY ALL)
"""

_LAST_VALUES = ", ".join(
    f"""first(property_value ORDER BY {_LATEST_EVENT_ORDER})
        FILTER ({_IS_PROPERTY_CHANGE} AND property_name = '{name}') AS {name}"""
    for name in ("email", "firstname", "lastname", "phone", "company", "lifecyclestage")
)

CONTACT_CURRENT_STATE = f"""
SELECT object_id, {_LAST_VALUES}, max(occurred_at) AS last_occurred_at
FROM bronze_webhooks LEFT JOIN {_latest_deletions("bronze_webhooks")} USING (object_id)
WHERE {_HAS_CONTACT_AND_TIME} AND subscription_type IN ('contact.creation', 'contact.propertyChange')
    AND (deleted_at IS NULL OR occurred_at > deleted_at)
GROUP BY object_id
"""

CONTACT_PROPERTY_HISTORY = f"""
WITH settled AS (
    SELECT * FROM bronze_webhooks WHERE {_HAS_CONTACT_AND_TIME} AND {_IS_PROPERTY_CHANGE}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY object_id, property_name, occurred_at ORDER BY {_LATEST_EVENT_ORDER})
), versions AS (
    SELECT * FROM settled
    WINDOW w AS (PARTITION BY object_id, property_name ORDER BY occurred_at)
    QUALIFY row_number() OVER w = 1 OR property_value IS DISTINCT FROM lag(property_value) OVER w
)
SELECT object_id, property_name, occurred_at AS valid_from, lead(occurred_at) OVER w AS valid_to,
    property_value,
    row_number() OVER w > 2 AND property_value IS NOT DISTINCT FROM lag(property_value, 2) OVER w
        AS is_revert
FROM versions WINDOW w AS (PARTITION BY object_id, property_name ORDER BY occurred_at)
"""

CONTACT_ERASURE = f"""
WITH known AS (SELECT * FROM {STORED_DELIVERIES} UNION ALL SELECT * FROM {NEW_DELIVERIES})
SELECT event_id, object_id, occurred_at, subscription_type, property_name,
    if(erased, NULL, property_value) AS property_value, received_at, erased
FROM (
    SELECT *, deleted_at IS NOT NULL AND (occurred_at > deleted_at) IS NOT TRUE AS erased
    FROM {STORED_DELIVERIES} LEFT JOIN {_latest_deletions("known")} USING (object_id)
)
"""

CONTACT_ORDER_MATCH = f"""
WITH named AS (
    SELECT object_id,
        lower(nullif(trim(firstname, ' '), '') || ' ' || nullif(trim(lastname, ' '), ''))
            AS match_name
    FROM ({CONTACT_CURRENT_STATE})
), counted AS (SELECT *, count(match_name) OVER (PARTITION BY match_name) AS namesakes FROM named)
SELECT object_id, match_name, namesakes, count(id) AS order_count,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount
FROM counted LEFT JOIN source_orders ON lower(trim(customer_name, ' ')) = match_name
GROUP BY ALL
"""

CONTACT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE people AS (
    SELECT DISTINCT object_id FROM bronze_webhooks WHERE object_id IS NOT NULL
), held AS (
    SELECT DISTINCT object_id, portal_id || property_name || CASE property_name
        WHEN 'email' THEN {_normalize_email("property_value")}
        WHEN 'phone' THEN {_normalize_phone("property_value")}
    END AS identifier
    FROM bronze_webhooks WHERE object_id IS NOT NULL
), {_CLUSTER_CTES}
SELECT object_id, group_id AS cluster_id, count(*) OVER (PARTITION BY group_id) AS cluster_size
FROM grouped
"""

_GOLDEN_FIELD_EXPRS = ", ".join(
    f"first({name} ORDER BY last_occurred_at DESC, object_id DESC) FILTER ({name} <> '') AS {name}"
    for name in ("email", "phone", "firstname", "lastname", "company")
)

CONTACT_GOLDEN_RECORDS = f"""
WITH RECURSIVE normalized AS (
    SELECT * REPLACE ({_normalize_email("email")} AS email, {_normalize_phone("phone")} AS phone)
    FROM ({CONTACT_CURRENT_STATE})
), people AS (
    SELECT * REPLACE (
        if(count(*) OVER (PARTITION BY normalized.email) <= 5, email, NULL) AS email,
        if(count(*) OVER (PARTITION BY normalized.phone) <= 5, phone, NULL) AS phone)
    FROM normalized
), held AS (
    SELECT object_id, unnest(['email' || email, 'phone' || phone]) AS identifier FROM people
), {_CLUSTER_CTES}
SELECT group_id AS golden_id, count(*) AS contacts, {_GOLDEN_FIELD_EXPRS}
FROM people JOIN grouped USING (object_id) GROUP BY group_id
"""

STREAM_CONTACT_PROPERTIES = f"""
SELECT object_id, property_name, property_value, occurred_at, event_id
FROM {NEW_DELIVERIES} LEFT JOIN {_latest_deletions(NEW_DELIVERIES)} USING (object_id)
WHERE {_HAS_CONTACT_AND_TIME} AND {_IS_PROPERTY_CHANGE}
QUALIFY row_number() OVER (PARTITION BY object_id, property_name ORDER BY {_LATEST_EVENT_ORDER}) = 1
    AND (deleted_at IS NULL OR occurred_at > deleted_at)
"""

STREAM_EDIT_SESSIONS = f"""
WITH marked AS (
    SELECT *, occurred_at - lag(occurred_at) OVER w > 30 * 60 * 1000 AS opens
    FROM bronze_webhooks WHERE {_HAS_CONTACT_AND_TIME}
    WINDOW w AS (PARTITION BY object_id ORDER BY occurred_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY object_id ORDER BY occurred_at) AS visit
    FROM marked
)
SELECT object_id, min(occurred_at) AS first_occurred_at, max(occurred_at) AS last_occurred_at,
    count(DISTINCT (event_id, occurred_at)) AS event_count,
    count(DISTINCT property_name) AS properties
FROM numbered GROUP BY object_id, visit
"""

STREAM_CREATION_FOLLOWUP = f"""
WITH creations AS (
    SELECT DISTINCT object_id, occurred_at AS created_at FROM bronze_webhooks
    WHERE {_HAS_CONTACT_AND_TIME} AND subscription_type = 'contact.creation'
), emails AS (
    SELECT * FROM bronze_webhooks
    WHERE {_IS_PROPERTY_CHANGE} AND property_name = 'email' AND property_value <> ''
)
SELECT c.object_id, created_at, property_value AS email, occurred_at - created_at AS delay_ms
FROM creations c LEFT JOIN emails e
    ON e.object_id = c.object_id AND occurred_at BETWEEN created_at AND created_at + 60 * 60 * 1000
QUALIFY 1 = row_number() OVER (
    PARTITION BY c.object_id, created_at ORDER BY occurred_at, property_value)
"""

CONTACT_LIFECYCLE_FUNNEL = """
WITH stages(stage_no, stage) AS (
    VALUES (1, 'lead'), (2, 'qualified'), (3, 'opportunity'), (4, 'customer')
), events AS (
    SELECT * FROM bronze_webhooks
    WHERE object_id IS NOT NULL AND occurred_at >= 0 AND occurred_at < epoch_ms(DATE '10000-01-01')
), created AS (
    SELECT object_id, min(occurred_at) AS created_at FROM events
    WHERE subscription_type = 'contact.creation' GROUP BY ALL
), waits AS (
    SELECT c.*, s.*, (
        SELECT min(occurred_at) FROM events e JOIN stages later ON later.stage = e.property_value
        WHERE e.object_id = c.object_id AND e.occurred_at >= c.created_at
            AND subscription_type = 'contact.propertyChange' AND property_name = 'lifecyclestage'
            AND later.stage_no >= s.stage_no
    ) - created_at AS wait_ms
    FROM created c, stages s
)
SELECT date_trunc('week', epoch_ms(created_at))::DATE AS cohort_week, stage_no, stage,
    count(*) AS contacts, count(wait_ms) AS reached, median(wait_ms / 3600000) AS median_hours
FROM waits GROUP BY ALL
"""
