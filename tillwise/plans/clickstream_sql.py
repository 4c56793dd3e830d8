"""DuckDB reference SQL for validating `tillwise.plans.clickstream`."""

from tillwise.plans.attribution_sql import transitions_sql

ITEM_CATEGORIES = """
SELECT item_id, property_value AS category, changed_at
FROM item_properties WHERE property_name = 'category' AND property_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, property_value DESC) = 1
"""

SESSION_EVENTS = """
SELECT *, max(event_time) FILTER (opens) OVER (PARTITION BY visitor_id ORDER BY position)
          AS session_start
FROM (
    SELECT *, row_number() OVER visit AS position,
           coalesce(event_time > lag(event_time) OVER visit + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT * FROM web_events WHERE visitor_id IS NOT NULL)
    WINDOW visit AS (PARTITION BY visitor_id ORDER BY event_time, event_id))
"""

WEB_SESSIONS = f"""
SELECT visitor_id, session_start, max(event_time) AS session_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'addtocart') AS carts,
       count(*) FILTER (event_type = 'transaction') AS purchases
FROM ({SESSION_EVENTS}) GROUP BY ALL
"""

_STATES = f"""
SELECT *, CASE
    WHEN event_type = 'addtocart' THEN 'Add to Cart'
    WHEN event_type <> 'view' THEN NULL
    WHEN item_id IS NOT NULL AND row_number() OVER same_item > 1 THEN 'Item Revisit'
    WHEN category <> lag(category) OVER same_type THEN 'Category Explore'
    WHEN row_number() OVER same_type >= 3 THEN 'Deep Browse'
    ELSE 'Browse' END AS state,
    bool_or(event_type = 'transaction')
        OVER (PARTITION BY visitor_id, session_start ORDER BY position) AS has_bought
FROM ({SESSION_EVENTS}) LEFT JOIN ({ITEM_CATEGORIES}) USING (item_id)
WINDOW same_type AS (PARTITION BY visitor_id, session_start, event_type ORDER BY position),
       same_item AS (PARTITION BY visitor_id, session_start, event_type, item_id ORDER BY position)
"""

BEHAVIOR_STATES = f"""
SELECT event_id, visitor_id, session_start, category, state FROM ({_STATES}) WHERE state IS NOT NULL
"""

BEHAVIOR_JOURNEYS = f"""
SELECT visitor_id, session_start, states[1:19] AS path, converted, len(states) > 19 AS truncated
FROM (
    SELECT visitor_id, session_start, bool_or(has_bought) AS converted,
           coalesce(list(state ORDER BY position) FILTER (state IS NOT NULL AND NOT has_bought), [])
               AS states
    FROM ({_STATES}) GROUP BY ALL)
"""

_PATHS = f"SELECT path AS channels, converted FROM ({BEHAVIOR_JOURNEYS})"

BEHAVIOR_TRANSITION_COUNTS = (
    f"SELECT src, dst, n FROM ({transitions_sql(_PATHS, 'true')})"
)

CONVERSION_ENTRY_AUDIT = f"""
SELECT coalesce(sum(n), 0)::BIGINT AS purchases,
       coalesce(sum(n) FILTER (src = 'Add to Cart'), 0)::BIGINT AS from_cart,
       purchases - from_cart AS from_other,
       coalesce(sum(n) FILTER (src = 'Start'), 0)::BIGINT AS from_start,
       from_other / nullif(purchases, 0) AS other_share
FROM ({BEHAVIOR_TRANSITION_COUNTS}) WHERE dst = 'Conv'
"""
