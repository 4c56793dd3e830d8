"""DuckDB SQL equivalents of the queries in `tillwise.plans.scoring`."""

from tillwise.plans.customers_sql import (
    COMPLETE_ROWS,
    DISTINCT_ROWS,
    format_per_feature,
)

_LOG_ODDS = f"{format_per_feature('{w} * {f}', ' + ')} - 0.2"
_CHURN_SCORE = f"round(1 / (1 + exp(least(-({_LOG_ODDS}), 700))), 4) AS churn_score"

SCORED_CUSTOMERS = f"SELECT *, {_CHURN_SCORE} FROM ({COMPLETE_ROWS})"

ROUTED_SCORES = f"""
SELECT customer_id, snapshot_date, IF(tenure_days <= 90, 'cold_start', 'primary') AS route,
       IF(tenure_days <= 90, live_score, shadow_score) AS score
FROM ({DISTINCT_ROWS})
"""

RETENTION_TARGETS = f"""
SELECT customer_id, row_number() OVER (ORDER BY churn_score DESC, customer_id) AS rank,
       churn_score, segment
FROM ({SCORED_CUSTOMERS}) WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_months)
QUALIFY rank <= ceil(count(*) OVER () / 10)
"""

_CHECKED_REQUESTS = f"""
WITH documents AS (
    SELECT DISTINCT request_id, caller, IF(json_valid(body), body, 'null')::JSON AS doc
    FROM score_requests),
named AS (
    SELECT *, [{format_per_feature("'{f}'")}] AS expected, json_keys(doc, '$.features') AS found,
           list_sort([name FOR name IN expected IF NOT list_contains(found, name)]) AS missing,
           list_sort([name FOR name IN found IF NOT list_contains(expected, name)]) AS unexpected
    FROM documents)
SELECT *, CASE
    WHEN json_type(doc) <> 'OBJECT' THEN 'malformed'
    WHEN json_type(doc, '$.customer_id') IS DISTINCT FROM 'VARCHAR'
         OR (doc ->> '$.customer_id') = '' THEN 'bad_id'
    WHEN json_type(doc, '$.features') IS DISTINCT FROM 'OBJECT'
         OR NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(doc, '$.features.*'))
         THEN 'bad_features'
    WHEN len(missing) + len(unexpected) > 0 THEN 'mismatch' ELSE 'ok' END AS status,
    {format_per_feature("TRY_CAST(doc ->> '$.features.{f}' AS DOUBLE) AS {f}")}
FROM named
"""

VALIDATED_REQUESTS = f"""
SELECT request_id, status,
       IF(status IN ('mismatch', 'ok'), missing, NULL) AS missing_names,
       IF(status IN ('mismatch', 'ok'), unexpected, NULL) AS unexpected_names,
       IF(status = 'ok', [{format_per_feature("{f}")}], NULL) AS feature_values
FROM ({_CHECKED_REQUESTS})
"""

REQUEST_STATUS_BY_CALLER = f"""
SELECT caller, status, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY caller) AS share
FROM ({_CHECKED_REQUESTS}) GROUP BY caller, status
"""

SCORED_REQUESTS = f"""
SELECT request_id, doc ->> '$.customer_id' AS customer_id, {_CHURN_SCORE},
       'model_v1' AS model_version
FROM ({_CHECKED_REQUESTS}) WHERE status = 'ok'
"""

_REQUESTS_WITH_LATENCY = (
    "SELECT DISTINCT * FROM score_requests WHERE NOT isnan(latency_ms)"
)
_PERCENTILE = "list(latency_ms ORDER BY latency_ms)[count(*) * {} // 100 + 1]"

LATENCY_SUMMARY = f"""
SELECT caller, count(*) AS n, avg(latency_ms) AS mean_ms, {_PERCENTILE.format(50)} AS p50_ms,
       {_PERCENTILE.format(95)} AS p95_ms, {_PERCENTILE.format(99)} AS p99_ms,
       max(latency_ms) AS max_ms, 1000 / nullif(avg(latency_ms), 0) AS throughput_rps
FROM ({_REQUESTS_WITH_LATENCY}) GROUP BY caller
"""

HOURLY_LATENCY_BUDGET = f"""
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS n,
       count(*) FILTER (latency_ms > 50) AS over_budget, avg(latency_ms) AS mean_ms,
       max(latency_ms) AS max_ms, {_PERCENTILE.format(99)} > 50 AS breached
FROM ({_REQUESTS_WITH_LATENCY}) GROUP BY 1
"""
