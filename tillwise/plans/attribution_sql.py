"""DuckDB reference SQL for validating `tillwise.plans.attribution`."""

_JOURNEYS = """
SELECT *, date_trunc('month', started_at)::DATE AS month_start,
       [c FOR c IN coalesce(path, []) IF c IS NOT NULL] AS channels
FROM journeys
"""


def transitions_sql(journeys: str, group: str) -> str:
    """Build SQL that counts transitions per `grp` from a query with `channels` and `converted` columns."""
    return f"""
    SELECT grp, src, dst, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY grp, src) AS probability
    FROM (SELECT {group} AS grp, unnest(['Start'] || channels) AS src,
                 unnest(channels || [IF(converted, 'Conv', 'Null')]) AS dst FROM ({journeys}))
    GROUP BY grp, src, dst
    """


def _removal_effects_sql(group: str) -> str:
    """Build removal effect SQL that propagates probability mass from Start, removing each channel in turn."""
    return f"""
    WITH RECURSIVE edges AS ({transitions_sql(_JOURNEYS, group)}),
    walk(grp, removed, state, mass) AS (
        SELECT DISTINCT grp, src, 'Start', 1::DOUBLE FROM edges
        UNION ALL
        SELECT walk.grp, removed, dst, sum(mass * probability)
        FROM walk JOIN edges ON walk.grp IS NOT DISTINCT FROM edges.grp AND state = src
        WHERE dst <> removed AND mass > 1e-16 GROUP BY 1, 2, 3),
    outcomes AS (
        SELECT grp, removed AS channel, coalesce(sum(mass) FILTER (state = 'Conv'), 0) AS p_without
        FROM walk GROUP BY ALL),
    effects AS (
        SELECT *, max(p_without) FILTER (channel = 'Start') OVER (PARTITION BY grp) AS p_conversion,
               1 - p_without / nullif(p_conversion, 0) AS raw_effect,
               IF(raw_effect < 1e-12, 0, raw_effect) AS removal_effect
        FROM outcomes QUALIFY channel <> 'Start')
    SELECT *, removal_effect / nullif(sum(removal_effect) OVER (PARTITION BY grp), 0) AS share,
           (SELECT sum(n)::BIGINT FROM edges
            WHERE edges.grp IS NOT DISTINCT FROM effects.grp AND dst = channel) AS touches
    FROM effects
    """


JOURNEY_SUMMARY = f"""
SELECT segment, count(*) AS journeys, count(*) FILTER (converted) AS conversions,
       avg(converted::INT) AS conversion_rate, avg(len(channels)) AS mean_path_length
FROM ({_JOURNEYS}) GROUP BY segment
"""

JOURNEY_TRANSITIONS = f"""
SELECT grp AS segment, src, dst, n, probability FROM ({transitions_sql(_JOURNEYS, "segment")})
"""

JOURNEY_GRAPH = f"""
WITH edges AS ({transitions_sql(_JOURNEYS, "'all'")}),
visits AS (SELECT dst AS state, sum(n)::BIGINT AS n FROM edges GROUP BY dst)
SELECT src, dst, probability, coalesce(a.n, 0) AS src_visits, b.n AS dst_visits
FROM edges LEFT JOIN visits a ON a.state = src JOIN visits b ON b.state = dst
WHERE src <> dst AND probability > 0.055
"""

LAST_TOUCH = f"""
SELECT segment, channel, count(*) FILTER (converted AND channel = channels[-1]) AS credited,
       credited / nullif(conversions, 0) AS share
FROM (SELECT *, unnest(list_distinct(channels)) AS channel,
             count(*) FILTER (converted) OVER (PARTITION BY segment) AS conversions
      FROM ({_JOURNEYS}))
GROUP BY segment, channel, conversions
"""

REMOVAL_EFFECTS = f"""
SELECT grp AS segment, channel, p_conversion, p_without, removal_effect, share
FROM ({_removal_effects_sql("segment")})
"""

MONTHLY_ATTRIBUTION = f"""
SELECT grp AS month_start, channel, touches, removal_effect, share
FROM ({_removal_effects_sql("month_start")})
"""
