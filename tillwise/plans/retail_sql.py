"""DuckDB SQL equivalents of the queries in `tillwise.plans.retail`."""

_VALID_LINE_FILTER = "customer_id IS NOT NULL AND price > 0 AND NOT isnan(price)"

CLEAN_TRANSACTIONS = f"""
SELECT invoice, stock_code, quantity, invoice_date, price AS unit_price,
       customer_id::VARCHAR AS customer_id, starts_with(invoice, 'C') AS is_return,
       quantity * price AS line_revenue
FROM invoice_lines WHERE {_VALID_LINE_FILTER}
"""

TRANSACTION_SUMMARY = f"""
SELECT count(*) AS raw_lines,
       count(*) - count(customer_id) AS no_customer,
       count(customer_id) - count(*) FILTER ({_VALID_LINE_FILTER}) AS bad_price,
       count(*) FILTER ({_VALID_LINE_FILTER}) AS kept_lines,
       count(DISTINCT customer_id) FILTER ({_VALID_LINE_FILTER}) AS customers,
       min(invoice_date::DATE) FILTER ({_VALID_LINE_FILTER}) AS first_date,
       max(invoice_date::DATE) FILTER ({_VALID_LINE_FILTER}) AS last_date
FROM invoice_lines
"""

CUSTOMER_LIFETIMES = f"""
SELECT customer_id, min(invoice_date) AS first_seen, max(invoice_date) AS last_seen,
       max(invoice_date) FILTER (NOT is_return) AS last_purchase, count(*) AS line_count,
       count(*) FILTER (is_return) AS return_lines,
       coalesce(sum(line_revenue) FILTER (NOT is_return), 0) AS purchase_revenue
FROM ({CLEAN_TRANSACTIONS}) GROUP BY customer_id
"""

_LOOKBACK_FILTER = "invoice_date >= s - INTERVAL 90 DAY AND invoice_date < s"
_FEATURES = f"""
    (epoch_us(s) - epoch_us(max(invoice_date) FILTER (invoice_date < s))) // 86400000000
        AS recency_days,
    count(DISTINCT invoice) FILTER (NOT is_return AND {_LOOKBACK_FILTER}) AS frequency_90d,
    coalesce(sum(line_revenue) FILTER (NOT is_return AND {_LOOKBACK_FILTER}), 0) AS monetary_90d,
    (epoch_us(s) - epoch_us(min(invoice_date))) // 86400000000 AS tenure_days,
    count(DISTINCT stock_code) FILTER (NOT is_return AND {_LOOKBACK_FILTER}) AS distinct_products_90d,
    coalesce(monetary_90d / nullif(frequency_90d, 0), 0) AS avg_basket_value_90d,
    coalesce(avg(is_return::INT) FILTER ({_LOOKBACK_FILTER}), 0) AS return_rate_90d
"""

CUSTOMER_FEATURES_AS_OF = f"""
SELECT customer_id, {_FEATURES}
FROM (SELECT *, TIMESTAMP '2011-11-15' AS s FROM ({CLEAN_TRANSACTIONS}))
GROUP BY customer_id, s HAVING min(invoice_date) < s
"""


def snapshots_sql(last_month: str = "2011-06-01", line_filter: str = "true") -> str:
    """Build monthly snapshot SQL that cross joins lines matching `line_filter` with all snapshot dates."""
    return f"""
    WITH lines AS ({CLEAN_TRANSACTIONS} AND {line_filter}),
    dated AS (
        SELECT *, max(invoice_date) OVER () AS ledger_end,
               unnest(generate_series(TIMESTAMP '2010-03-01', '{last_month}', INTERVAL 1 MONTH)) AS s
        FROM lines)
    SELECT customer_id, s::DATE AS snapshot_date, {_FEATURES},
        (NOT bool_or(NOT is_return AND invoice_date >= s
                     AND invoice_date < s + INTERVAL 180 DAY))::INT AS churn_label_180d,
        bool_or(NOT is_return AND invoice_date >= s
                AND invoice_date < s + INTERVAL 30 DAY)::INT AS propensity_label_30d
    FROM dated WHERE s + INTERVAL 179 DAY <= ledger_end
    GROUP BY customer_id, s HAVING min(invoice_date) < s
    """


TRAINING_SNAPSHOTS = snapshots_sql()

SNAPSHOT_SUMMARY = f"""
WITH snapshots AS ({snapshots_sql("2011-12-01")}),
requested AS (
    SELECT s::DATE AS snapshot_date,
           s + INTERVAL 179 DAY > (SELECT max(invoice_date) FROM ({CLEAN_TRANSACTIONS})) AS skipped
    FROM generate_series(TIMESTAMP '2010-03-01', TIMESTAMP '2011-12-01', INTERVAL 1 MONTH) AS t(s))
SELECT coalesce(snapshot_date::VARCHAR, 'all') AS period,
       snapshot_date IS NOT NULL AND bool_or(requested.skipped) AS skipped,
       count(customer_id) AS row_count, count(DISTINCT customer_id) AS customers,
       avg(churn_label_180d) AS churn_rate, avg(propensity_label_30d) AS propensity_rate
FROM requested LEFT JOIN snapshots USING (snapshot_date) GROUP BY ROLLUP (snapshot_date)
"""

_SPLIT_SNAPSHOTS = f"""
SELECT *, CASE WHEN snapshot_date <= '2011-01-01' THEN 'train'
               WHEN snapshot_date <= '2011-04-01' THEN 'validation' ELSE 'test' END AS split
FROM ({TRAINING_SNAPSHOTS})
"""

CHURN_DATASET = f"SELECT * EXCLUDE (propensity_label_30d) FROM ({_SPLIT_SNAPSHOTS})"

PROPENSITY_DATASET = f"SELECT * EXCLUDE (churn_label_180d) FROM ({_SPLIT_SNAPSHOTS})"

SPLIT_SUMMARY = f"""
SELECT split, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
       count(DISTINCT snapshot_date) AS snapshot_dates, min(snapshot_date) AS first_date,
       max(snapshot_date) AS last_date, avg(churn_label_180d) AS churn_rate,
       avg(propensity_label_30d) AS propensity_rate
FROM ({_SPLIT_SNAPSHOTS}) GROUP BY split
"""

SPLIT_CUSTOMER_OVERLAP = f"""
WITH members AS (SELECT DISTINCT customer_id, split FROM ({_SPLIT_SNAPSHOTS}))
SELECT earlier_split, later_split, count(earlier.customer_id) AS shared_customers,
       count(later.customer_id) - count(earlier.customer_id) AS only_later
FROM (VALUES ('train', 'validation'), ('train', 'test'), ('validation', 'test'))
    AS pairs(earlier_split, later_split)
LEFT JOIN members later ON later.split = later_split
LEFT JOIN members earlier
    ON earlier.split = earlier_split AND earlier.customer_id = later.customer_id
GROUP BY ALL
"""

PRODUCT_AFFINITY_RULES = f"""
WITH RECURSIVE
sold AS (SELECT DISTINCT invoice, stock_code FROM ({CLEAN_TRANSACTIONS}) WHERE NOT is_return),
total AS (SELECT count(DISTINCT invoice) AS n FROM sold),
held(invoice, items) AS (
    SELECT invoice, [stock_code] FROM sold
    UNION ALL
    SELECT invoice, list_append(items, stock_code)
    FROM held JOIN sold USING (invoice), total WHERE stock_code > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, stock_code) >= greatest(3, n / 1000)),
sets AS (SELECT items, count(*) AS baskets FROM held GROUP BY items),
rules AS (SELECT items, baskets, unnest(items) AS consequent FROM sets WHERE len(items) > 1)
SELECT others.items AS antecedent, consequent, rules.baskets, rules.baskets / n AS support,
       rules.baskets / others.baskets AS confidence, confidence / (alone.baskets / n) AS lift
FROM rules
JOIN sets others ON others.items = list_filter(rules.items, lambda item: item <> consequent)
JOIN sets alone ON alone.items = [consequent], total
"""
