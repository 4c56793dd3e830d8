"""DuckDB SQL equivalents of the queries in `tillwise.plans.marketing`."""


def _round_to_cents_sql(amount: str) -> str:
    """Build SQL to round half-even to two decimals, ignoring float error below a millionth of a cent."""
    return f"(round_even(round(({amount}) * 100, 6), 0) / 100)"


_CONVERSIONS = """
    count(user_id) AS total_clicks, count(conversion_time) AS conversions,
    coalesce(sum(IF(isnan(revenue), NULL, revenue)), 0) AS total_revenue,
    100 * count(conversion_time) / nullif(count(user_id), 0) AS conversion_rate
FROM ad_clicks WHERE channel IS NOT NULL GROUP BY ALL
"""

CHANNEL_CONVERSIONS = f"SELECT channel, {_CONVERSIONS}"

DAILY_CHANNEL_CONVERSIONS = (
    f"SELECT channel, click_time::DATE AS click_date, {_CONVERSIONS}"
)

CTR_CPC = """
SELECT *, IF(impressions > 0, 100 * clicks / impressions, NULL) AS ctr,
       IF(clicks > 0, cost / clicks, NULL) AS cpc
FROM (SELECT * REPLACE (IF(isnan(cost), NULL, cost) AS cost, IF(isnan(margin), NULL, margin) AS margin)
      FROM campaign_days)
"""

CAMPAIGN_PROFILE = f"""
SELECT column_name, count(x) AS n, count(*) - count(x) AS missing, avg(x) AS mean,
       stddev_samp(x) AS sd, min(x) AS minimum, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS maximum
FROM (SELECT unnest(['impressions', 'clicks', 'cost', 'margin']) AS column_name,
             unnest([impressions, clicks, cost, margin]) AS x FROM ({CTR_CPC}))
GROUP BY column_name
"""


def histogram_sql(query: str, num_bins: int) -> str:
    """Build SQL for an equal-width histogram of column `x` in `query`."""
    return f"""
    WITH observed AS (SELECT x FROM ({query}) WHERE NOT isnan(x)),
    bins AS (
        SELECT unnest(range(1, {num_bins} + 1))::INT AS bin, IF(min(x) = max(x), 0.5, 0) AS padding,
               min(x) - padding AS low, (max(x) + padding - low) / {num_bins} AS width
        FROM observed HAVING count(*) > 0)
    SELECT bin, low + (bin - 1) * width AS bin_low, low + bin * width AS bin_high,
           count(x) AS row_count
    FROM bins LEFT JOIN observed
        ON x >= low + (bin - 1 - 1e-9) * width AND (x < low + (bin - 1e-9) * width OR bin = {num_bins})
    GROUP BY ALL
    """


CTR_HISTOGRAM = histogram_sql(f"SELECT ctr AS x FROM ({CTR_CPC})", 30)

CAMPAIGN_RETURNS = f"""
SELECT campaign_id, spend, coalesce(earned, 0) AS revenue,
       IF(spend > 0, revenue / spend, NULL) AS roas, margin,
       IF(margin > 0 AND margin <= 1, {_round_to_cents_sql("1 / margin")}, NULL) AS breakeven_roas,
       roas >= breakeven_roas AS profitable
FROM (SELECT campaign_id, coalesce(sum(cost::DECIMAL(18, 6)), 0)::DOUBLE AS spend,
             first(margin ORDER BY report_date DESC, margin) FILTER (margin IS NOT NULL) AS margin
      FROM ({CTR_CPC}) GROUP BY campaign_id)
LEFT JOIN (SELECT campaign_id, sum(IF(isnan(revenue), NULL, revenue)) AS earned FROM ad_clicks GROUP BY ALL)
    USING (campaign_id)
"""

_PLANS = """
SELECT *, CASE
    WHEN coalesce(isnan(total_budget + margin_pct + sem_pct + social_pct + affiliate_pct + sem_roas
                        + social_roas + affiliate_roas + display_roas), true) THEN 'missing_field'
    WHEN margin_pct < 1 OR margin_pct > 100 THEN 'impossible_margin'
    WHEN sem_pct < 0 OR social_pct < 0 OR affiliate_pct < 0 THEN 'negative_share'
    WHEN sem_pct + social_pct + affiliate_pct > 100 THEN 'shares_over_100' END AS reason
FROM (SELECT DISTINCT market_id, week_start, media_plan.* FROM market_weeks
      WHERE media_plan IS NOT NULL)
"""

INVALID_PLANS = (
    f"SELECT market_id, week_start, reason FROM ({_PLANS}) WHERE reason IS NOT NULL"
)

_PLAN_CHANNELS = f"""
SELECT market_id, week_start, total_budget, channel, budget_pct,
       {_round_to_cents_sql("total_budget * budget_pct / 100")} AS budget, target_roas,
       {_round_to_cents_sql("budget * target_roas")} AS projected_revenue,
       {_round_to_cents_sql("100 / margin_pct")} AS breakeven_roas,
       target_roas >= breakeven_roas AS above_breakeven
FROM (
    SELECT *, unnest(['SEM', 'Social Media', 'Affiliates', 'Display']) AS channel,
           unnest([sem_pct, social_pct, affiliate_pct, 100 - sem_pct - social_pct - affiliate_pct])
               AS budget_pct,
           unnest([sem_roas, social_roas, affiliate_roas, display_roas]) AS target_roas
    FROM ({_PLANS}) WHERE reason IS NULL)
"""

PLAN_PROJECTION = f"SELECT * EXCLUDE (total_budget) FROM ({_PLAN_CHANNELS})"

BLENDED_ROAS = f"""
SELECT market_id, week_start, total_budget, sum(projected_revenue) AS total_projected,
       IF(total_budget > 0, {_round_to_cents_sql("total_projected / total_budget")}, 0) AS blended_roas,
       breakeven_roas, blended_roas - breakeven_roas AS gap
FROM ({_PLAN_CHANNELS}) GROUP BY market_id, week_start, total_budget, breakeven_roas
"""

CLICK_VOCABULARY = """
WITH entries AS (
    SELECT 1 AS place, 'channel' AS feature, channel AS value, NULL AS number FROM ad_clicks
    UNION ALL SELECT 2, 'campaign_id', campaign_id::VARCHAR, campaign_id FROM ad_clicks
    UNION ALL SELECT 3, 'user_id', user_id, NULL FROM ad_clicks)
SELECT feature, value, row_number() OVER (ORDER BY place, number, value) - 1 AS position, count(*) AS rows
FROM entries WHERE value IS NOT NULL GROUP BY place, feature, number, value
"""
