"""DuckDB SQL equivalents of the queries in `tillwise.plans.monitoring`."""

from tillwise.plans.customers_sql import DISTINCT_ROWS, format_per_feature

_SCORES = f"""
SELECT * FROM (
    SELECT *, churn_label_180d AS label, unnest(['live', 'shadow']) AS model,
           unnest([live_score, shadow_score]) AS score
    FROM ({DISTINCT_ROWS}))
WHERE score IS NOT NULL
"""

_LABELLED_SCORES = f"{_SCORES} AND label IN (0, 1)"


def _roc_auc_sql(query: str, by: str) -> str:
    """Build SQL for ROC AUC using the rank-sum formula, with average ranks for tied scores."""
    return f"""
    SELECT {by}, (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
                 / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY {by} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS mid_rank FROM ({query}))
    GROUP BY {by}
    """


def _decile_edges_sql(column: str) -> str:
    sorted_sql = f"list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL)"
    return (
        "["
        + ", ".join(
            f"({sorted_sql})[{k} * (count({column}) - 1) // 10 + 1]"
            for k in range(1, 10)
        )
        + "]"
    )


def _calibration_bins_sql(query: str, by: str) -> str:
    return f"""
    SELECT {by}, (1 + len([e FOR e IN edges IF e < score]))::INT AS bin, count(*) AS row_count,
           avg(score) AS mean_predicted_probability, avg(label) AS actual_positive_rate
    FROM ({query}) JOIN (SELECT {by}, {_decile_edges_sql("score")} AS edges FROM ({query}) GROUP BY {by})
        USING ({by})
    GROUP BY ALL
    """


def _calibration_error_sql(query: str, by: str) -> str:
    return f"""
    SELECT {by}, sum(row_count)::BIGINT AS row_count,
           weighted_avg(mean_predicted_probability, row_count) AS mean_score,
           weighted_avg(actual_positive_rate, row_count) AS actual_rate,
           weighted_avg(abs(mean_predicted_probability - actual_positive_rate), row_count)
               AS calibration_error
    FROM ({_calibration_bins_sql(query, by)}) GROUP BY {by}
    """


CLASSIFIER_METRICS = f"""
SELECT model, snapshot_date, tn, fp, fn, tp,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, roc_auc, pr_auc
FROM (
    SELECT model, snapshot_date, avg(precision_here) FILTER (label = 1) AS pr_auc,
           count(*) FILTER (label = 0 AND score < 0.5) AS tn,
           count(*) FILTER (label = 0 AND score >= 0.5) AS fp,
           count(*) FILTER (label = 1 AND score < 0.5) AS fn,
           count(*) FILTER (label = 1 AND score >= 0.5) AS tp
    FROM (SELECT *, avg(label) OVER (PARTITION BY model, snapshot_date ORDER BY score DESC)
                    AS precision_here FROM ({_LABELLED_SCORES}))
    GROUP BY ALL)
JOIN ({_roc_auc_sql(_LABELLED_SCORES, "model, snapshot_date")}) USING (model, snapshot_date)
"""

THRESHOLD_SWEEP = f"""
SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
FROM (
    SELECT model, threshold_pct,
           count(*) FILTER (label = 1 AND score >= threshold_pct / 100) AS tp,
           count(*) FILTER (label = 0 AND score >= threshold_pct / 100) AS fp,
           count(*) FILTER (label = 1 AND score < threshold_pct / 100) AS fn,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM (SELECT *, unnest(range(5, 96))::INT AS threshold_pct FROM ({_LABELLED_SCORES}))
    GROUP BY model, threshold_pct)
"""

ROC_PR_CURVES = f"""
WITH points AS (
    SELECT DISTINCT model, dense_rank() OVER falling AS point, score AS threshold,
           (sum(label) OVER falling)::BIGINT AS tp, (sum(1 - label) OVER falling)::BIGINT AS fp,
           fp / nullif(sum(1 - label) OVER (PARTITION BY model), 0) AS false_positive_rate,
           tp / nullif(sum(label) OVER (PARTITION BY model), 0) AS recall,
           tp / (tp + fp) AS precision
    FROM ({_LABELLED_SCORES}) WINDOW falling AS (PARTITION BY model ORDER BY score DESC))
SELECT * FROM points UNION ALL SELECT DISTINCT model, 0, NULL, 0, 0, 0, 0, 1 FROM points
"""

CALIBRATION_TABLE = _calibration_bins_sql(_LABELLED_SCORES, "model")

CALIBRATION_DECAY = f"""
SELECT *, calibration_error > 0.05 AS decayed
FROM ({_calibration_error_sql(_LABELLED_SCORES, "model, snapshot_date")})
"""

DECILE_LIFT_TABLE = f"""
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY model) AS n,
           row_number() OVER (PARTITION BY model ORDER BY score, snapshot_date, customer_id) AS r
    FROM ({_LABELLED_SCORES})),
deciles AS (
    SELECT model, (11 - greatest(1, ceil(10 * (r - 1) / (n - 1))))::INT AS decile,
           count(*) AS row_count, sum(label)::BIGINT AS positives, avg(score) AS mean_probability,
           avg(label) AS positive_rate
    FROM ranked WHERE n > 1 GROUP BY ALL)
SELECT *, positive_rate * sum(row_count) OVER whole / nullif(sum(positives) OVER whole, 0) AS lift,
       (sum(positives) OVER so_far)::BIGINT AS cumulative_positives,
       sum(positives) OVER so_far / nullif(sum(positives) OVER whole, 0) AS cumulative_capture_rate,
       sum(row_count) OVER so_far / sum(row_count) OVER whole AS cumulative_population_rate
FROM deciles WINDOW whole AS (PARTITION BY model), so_far AS (PARTITION BY model ORDER BY decile)
"""

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT snapshot_date, is_training, unnest([{format_per_feature("'{f}'")}]) AS feature,
           unnest([{format_per_feature("{f}")}]) AS x
    FROM ({DISTINCT_ROWS})),
binned AS (
    SELECT snapshot_date, is_training, feature, unnest(range(11)) AS bin,
           IF(x IS NULL, 10, len([e FOR e IN edges IF e < x])) AS own_bin
    FROM cells
    JOIN (SELECT feature, {_decile_edges_sql("x")} AS edges FROM cells WHERE is_training GROUP BY feature)
        USING (feature)),
shares AS (
    SELECT IF(is_training, NULL, snapshot_date) AS snapshot_date, feature, bin,
           greatest(avg((bin = own_bin)::INT), 1e-6) AS share
    FROM binned GROUP BY 1, 2, 3)
SELECT a.snapshot_date, feature, sum((a.share - e.share) * ln(a.share / e.share)) AS psi,
       psi > 0.2 AS drifted
FROM shares a JOIN shares e USING (feature, bin)
WHERE a.snapshot_date IS NOT NULL AND e.snapshot_date IS NULL GROUP BY 1, 2
"""

SCORE_SHIFT = f"""
SELECT model, snapshot_date, mean_score,
       avg(mean_score) FILTER (is_training) OVER (PARTITION BY model) AS baseline_mean,
       stddev_samp(mean_score) FILTER (is_training) OVER (PARTITION BY model) AS baseline_sd,
       (mean_score - baseline_mean) / nullif(baseline_sd, 0) AS z, abs(z) > 2 AS shifted
FROM (SELECT model, snapshot_date, is_training, avg(score) AS mean_score
      FROM ({_SCORES}) GROUP BY ALL)
QUALIFY NOT is_training
"""

FEATURE_HEALTH = f"""
WITH cells AS (
    SELECT snapshot_date, is_training,
           unnest(['segment', 'signup_channel', {format_per_feature("'{f}'")}]) AS feature,
           unnest([segment = '', signup_channel = '', {format_per_feature("{f} = 0")}]) AS is_default,
           unnest([segment, signup_channel]) AS category
    FROM ({DISTINCT_ROWS})),
rates AS (
    SELECT IF(is_training, NULL, snapshot_date) AS snapshot_date, feature,
           avg((is_default IS NULL)::INT) AS missing_rate,
           avg(coalesce(is_default, false)::INT) AS default_rate,
           list_sort(list_distinct(list(category))) AS categories
    FROM cells GROUP BY 1, 2)
SELECT a.snapshot_date, feature, a.missing_rate, a.default_rate,
       b.missing_rate AS baseline_missing_rate, b.default_rate AS baseline_default_rate,
       [c FOR c IN a.categories IF NOT list_contains(b.categories, c)] AS new_categories,
       sum((a.missing_rate > b.missing_rate)::INT) OVER latest = 3
           OR sum((a.default_rate > b.default_rate)::INT) OVER latest = 3 AS sustained
FROM rates a JOIN rates b USING (feature)
WHERE a.snapshot_date IS NOT NULL AND b.snapshot_date IS NULL
WINDOW latest AS (PARTITION BY feature ORDER BY a.snapshot_date ROWS 2 PRECEDING)
"""

RETRAINING_TRIGGERS = f"""
WITH drift AS (
    SELECT *, sum(drifted::INT) OVER (PARTITION BY feature ORDER BY snapshot_date ROWS 2 PRECEDING) = 3
              AS lasting
    FROM ({FEATURE_DRIFT})),
months AS (
    SELECT snapshot_date,
           coalesce(list(feature ORDER BY feature) FILTER (drifted), []) AS drifted_features,
           coalesce(list(feature ORDER BY feature) FILTER (sustained), []) AS unhealthy_features,
           bool_or(lasting) AS sustained_drift
    FROM ({FEATURE_HEALTH}) LEFT JOIN drift USING (snapshot_date, feature) GROUP BY ALL)
SELECT months.*, coalesce(shifted, false) AS score_shifted,
       coalesce(decayed, false) AS calibration_decayed,
       sustained_drift OR calibration_decayed AS retrain
FROM months
LEFT JOIN (FROM ({SCORE_SHIFT}) WHERE model = 'live') USING (snapshot_date)
LEFT JOIN (FROM ({CALIBRATION_DECAY}) WHERE model = 'live') USING (snapshot_date)
"""

COLD_START_METRICS = f"""
WITH cohorts AS (
    SELECT *, unnest(['all', IF(is_seen, 'seen', 'new')]) AS cohort
    FROM (SELECT *, customer_id IN (SELECT customer_id FROM ({DISTINCT_ROWS}) WHERE is_training)
                    AS is_seen
          FROM ({_LABELLED_SCORES}) WHERE NOT is_training))
SELECT model, cohort, count(customer_id) AS row_count, count(DISTINCT customer_id) AS customers,
       any_value(roc_auc) AS roc_auc
FROM (SELECT model, unnest(['seen', 'new', 'all']) AS cohort
      FROM (VALUES ('live'), ('shadow')) AS models(model))
LEFT JOIN cohorts USING (model, cohort)
LEFT JOIN ({_roc_auc_sql("FROM cohorts", "model, cohort")}) USING (model, cohort)
GROUP BY ALL
"""

_COMPARABLE = (
    f"{_LABELLED_SCORES} AND NOT is_training AND live_score + shadow_score IS NOT NULL"
)

ROUTING_THRESHOLD_SWEEP = f"""
WITH routed AS (
    SELECT cutoff_days, label, tenure_days <= cutoff_days AS is_new,
           IF(is_new, live_score, shadow_score) AS score
    FROM (SELECT *, unnest([0, 30, 60, 90, 120, 180, 365]) AS cutoff_days FROM ({_COMPARABLE})
          WHERE model = 'live' AND snapshot_date <= '2026-03-01'))
SELECT cutoff_days, count(*) FILTER (is_new) AS cold_start_rows, roc_auc,
       roc_auc IS NOT NULL AND row_number() OVER (ORDER BY roc_auc DESC, cutoff_days) = 1 AS is_best
FROM routed JOIN ({_roc_auc_sql("FROM routed", "cutoff_days")}) USING (cutoff_days)
GROUP BY cutoff_days, roc_auc
"""

PROMOTION_GATE = f"""
WITH compared AS ({_COMPARABLE}),
segments AS ({_roc_auc_sql("FROM compared", "model, segment")}),
criteria AS (
    SELECT 'min_auc' AS criterion, 'all' AS scope, roc_auc AS candidate_value,
           0.7::DOUBLE AS required_value, coalesce(roc_auc >= 0.7, false) AS passed
    FROM ({_roc_auc_sql("FROM compared", "model")}) WHERE model = 'shadow'
    UNION ALL
    SELECT 'segment_auc', segment, s.roc_auc, l.roc_auc, s.roc_auc >= l.roc_auc
    FROM segments s JOIN segments l USING (segment)
    WHERE s.model = 'shadow' AND l.model = 'live' AND s.roc_auc IS NOT NULL
    UNION ALL
    SELECT 'calibration', 'all', calibration_error, 0.05, calibration_error <= 0.05
    FROM ({_calibration_error_sql("FROM compared", "model")}) WHERE model = 'shadow')
SELECT *, bool_and(passed) OVER () AS promote FROM criteria
"""

# Isotonic regression (max-min formula): the fit at score i is max(j <= i) min(k >= i) mean(label[j..k]).
RECALIBRATED_SCORES = """
WITH months AS (SELECT DISTINCT * FROM customer_months),
scored AS (
    SELECT model, customer_id, snapshot_date, churn_label_180d AS label,
           IF(model = 'live', live_score, shadow_score) AS score
    FROM months, (VALUES ('live'), ('shadow')) models(model) WHERE NOT isnan(score)),
served AS (FROM scored WHERE snapshot_date >= DATE '2026-01-01'),
levels AS (
    SELECT model, day, score, count(*) AS n, sum(label) AS positives
    FROM scored, (SELECT DISTINCT snapshot_date AS day FROM served)
    WHERE label IN (0, 1) AND date_diff('month', snapshot_date, day) BETWEEN 1 AND 3 GROUP BY ALL),
running AS (
    SELECT *, sum(n) OVER up AS n_so_far, sum(positives) OVER up AS positives_so_far
    FROM levels WINDOW up AS (PARTITION BY model, day ORDER BY score)),
stretches AS (
    SELECT model, day, b.score,
           min((b.positives_so_far - a.positives_so_far + a.positives) / (b.n_so_far - a.n_so_far + a.n))
               OVER (PARTITION BY model, day, a.score ORDER BY b.score DESC) AS lowest
    FROM running a JOIN running b USING (model, day) WHERE a.score <= b.score),
knots AS (SELECT model, day, score, max(lowest) AS rate FROM stretches GROUP BY ALL),
sizes AS (SELECT model, day, sum(n)::BIGINT AS n FROM levels GROUP BY ALL)
SELECT s.model, customer_id, snapshot_date, s.score, coalesce(n, 0) AS fit_rows,
       coalesce(lo.rate + (hi.rate - lo.rate) * (s.score - lo.score) / (hi.score - lo.score),
                lo.rate, hi.rate) AS calibrated_score
FROM served s
LEFT JOIN sizes ON sizes.model = s.model AND sizes.day = snapshot_date
ASOF LEFT JOIN knots lo ON lo.model = s.model AND lo.day = snapshot_date AND s.score >= lo.score
ASOF LEFT JOIN knots hi ON hi.model = s.model AND hi.day = snapshot_date AND s.score < hi.score
"""
