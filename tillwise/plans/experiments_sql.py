"""DuckDB SQL equivalents of the queries in `tillwise.plans.experiments`."""

_CUSTOMERS = """
SELECT a.*,
       coalesce(sum(revenue) FILTER (strftime(event_date, '%Y-%m') = '2026-01'), 0) AS pre_outcome,
       coalesce(sum(revenue) FILTER (strftime(event_date, '%Y-%m') = '2026-02'), 0)
           AS observed_post_outcome,
       count(*) FILTER (strftime(event_date, '%Y-%m') = '2026-01' AND revenue > 0) > 0 AS bought
FROM experiment_assignments a
LEFT JOIN (FROM customer_outcomes WHERE NOT isnan(revenue)) USING (customer_id)
GROUP BY ALL
"""

PRE_POST_OUTCOMES = f"""
SELECT customer_id, experiment, treatment, pre_outcome, observed_post_outcome FROM ({_CUSTOMERS})
"""

DETECTABLE_EFFECT = f"""
SELECT *,
       sqrt(((n_test - 1) * test_sd ** 2 + (n_control - 1) * control_sd ** 2)
            / nullif(n_test + n_control - 2, 0)) AS pooled_sd,
       2.80 * pooled_sd * sqrt(1 / n_test + 1 / n_control) AS mde_absolute,
       test_mean - control_mean AS observed_difference,
       observed_difference / nullif(control_mean, 0) AS observed_lift_pct
FROM (
    SELECT experiment, nullif(count(test), 0) AS n_test, nullif(count(control), 0) AS n_control,
           avg(test) AS test_mean, avg(control) AS control_mean,
           stddev_samp(test) AS test_sd, stddev_samp(control) AS control_sd
    FROM (SELECT experiment, IF(treatment = 1, observed_post_outcome, NULL) AS test,
                 IF(treatment = 0, observed_post_outcome, NULL) AS control FROM ({_CUSTOMERS}))
    GROUP BY experiment)
"""

COVARIATE_BALANCE = """
SELECT experiment, variable, avg(x) FILTER (treatment = 1) AS test_mean,
       avg(x) FILTER (treatment = 0) AS control_mean,
       (test_mean - control_mean) / nullif(sqrt(
           (var_samp(x) FILTER (treatment = 1) + var_samp(x) FILTER (treatment = 0)) / 2), 0) AS smd,
       CASE WHEN abs(smd) < 0.1 THEN 'good' WHEN abs(smd) <= 0.2 THEN 'investigate'
            WHEN abs(smd) > 0.2 THEN 'imbalanced' END AS balance
FROM (
    SELECT experiment, treatment,
           unnest(['pre_revenue', 'pre_orders', 'pre_sessions', 'customer_tenure']) AS variable,
           unnest([IF(isnan(v), NULL, v)
                   FOR v IN [pre_revenue, pre_orders, pre_sessions, customer_tenure]]) AS x
    FROM experiment_assignments)
GROUP BY experiment, variable
"""

COUNTERFACTUALS = f"""
WITH customers AS ({PRE_POST_OUTCOMES}),
fits AS (
    SELECT experiment, nullif(var_pop(x) * var_pop(t) - covar_pop(x, t) ** 2, 0) AS determinant,
           (var_pop(t) * covar_pop(x, y) - covar_pop(x, t) * covar_pop(t, y)) / determinant AS slope,
           (var_pop(x) * covar_pop(t, y) - covar_pop(x, t) * covar_pop(x, y)) / determinant AS effect,
           avg(y) - slope * avg(x) - effect * avg(t) AS intercept
    FROM customers AS c(customer_id, experiment, t, x, y) GROUP BY experiment)
SELECT customers.*, intercept + slope * pre_outcome + effect * treatment AS predicted_post_outcome,
       intercept + slope * pre_outcome AS predicted_without_treatment,
       observed_post_outcome - predicted_without_treatment AS observed_minus_predicted_control
FROM customers JOIN fits USING (experiment)
"""

SAMPLE_SIZES = f"""
SELECT segment, lift_pct, customers, baseline_rate,
       baseline_rate * (100 + lift_pct) / 100 AS target_rate,
       CASE WHEN baseline_rate > 0 AND target_rate <= 1 THEN ceil(
           2 * (2.801582 / (2 * asin(sqrt(target_rate)) - 2 * asin(sqrt(baseline_rate)))) ** 2 / 0.85
       )::BIGINT END AS per_arm,
       2 * per_arm AS total
FROM (SELECT segment, count(*) AS customers, avg(bought::INT) AS baseline_rate,
             unnest([5, 10, 20]) AS lift_pct
      FROM ({_CUSTOMERS}) GROUP BY segment)
"""
