"""DuckDB reference SQL for validating `tillwise.plans.customers`."""

from itertools import combinations
from math import factorial

WEIGHTS = {
    "recency_days": 0.03,
    "frequency_90d": -0.25,
    "monetary_90d": -0.004,
    "tenure_days": -0.0008,
    "support_tickets_90d": 0.6,
    "web_sessions_30d": -0.08,
}


def format_per_feature(template: str, separator: str = ", ") -> str:
    """Format the template with each feature's name (`{f}`) and weight (`{w}`), and join the results."""
    return separator.join(
        template.format(f=name, w=f"({w}::DOUBLE)") for name, w in WEIGHTS.items()
    )


_NAN_AS_NULL = f"""
SELECT * REPLACE ({format_per_feature("IF(isnan({f}), NULL, {f}) AS {f}")},
    IF(isnan(live_score), NULL, live_score) AS live_score,
    IF(isnan(shadow_score), NULL, shadow_score) AS shadow_score)
FROM customer_months
"""

DISTINCT_ROWS = f"SELECT DISTINCT *, snapshot_date < '2026-01-01' AS is_training FROM ({_NAN_AS_NULL})"

COMPLETE_ROWS = f"SELECT * FROM ({DISTINCT_ROWS}) WHERE {format_per_feature('{f} IS NOT NULL', ' AND ')}"

_MISSING_COUNT = "SELECT 'missing', '{f}', count(*) - count({f}) FROM delivered"

FEATURE_TABLE_VALIDATION = f"""
WITH delivered AS ({_NAN_AS_NULL})
SELECT *, violations = 0 AS passed FROM (
    SELECT 'repeated_key' AS check_name, 'customer_id' AS column_name,
           count(*) - count(DISTINCT (customer_id, snapshot_date)) AS violations FROM delivered
    UNION ALL {format_per_feature(_MISSING_COUNT, " UNION ALL ")}
    UNION ALL {_MISSING_COUNT.format(f="segment")}
    UNION ALL {_MISSING_COUNT.format(f="signup_channel")}
    UNION ALL {_MISSING_COUNT.format(f="churn_label_180d")}
    UNION ALL SELECT 'not_binary', 'churn_label_180d',
                     count(*) FILTER (churn_label_180d NOT IN (0, 1)) FROM delivered)
"""

_IMPUTED = "coalesce({f}, median({f}) FILTER (is_training) OVER ()) AS {f}"
_STANDARDISED = """({f} - avg({f}) FILTER (is_training) OVER ())
    / coalesce(nullif(stddev_pop({f}) FILTER (is_training) OVER (), 0), 1) AS {f}"""

NUMERIC_PREPROCESSING = f"""
SELECT customer_id, snapshot_date, {format_per_feature(_STANDARDISED)}
FROM (SELECT * REPLACE ({format_per_feature(_IMPUTED)}) FROM ({DISTINCT_ROWS}))
"""

_IMPUTED_CATEGORY = """coalesce({c}, (
    SELECT {c} FROM months WHERE is_training AND {c} IS NOT NULL
    GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c},
    (SELECT list_sort(list_distinct(list({c}))) FROM months WHERE is_training) AS {c}s"""

CATEGORICAL_ENCODING = f"""
WITH months AS ({DISTINCT_ROWS})
SELECT customer_id, snapshot_date, segment, signup_channel,
       [(v = segment)::INT FOR v IN segments]
           || [(v = signup_channel)::INT FOR v IN signup_channels] AS indicators
FROM (SELECT customer_id, snapshot_date, {_IMPUTED_CATEGORY.format(c="segment")},
             {_IMPUTED_CATEGORY.format(c="signup_channel")} FROM months)
"""

_CONTRIBUTIONS = format_per_feature("{w} * ({f} - avg({f}) OVER ()) AS {f}")

LINEAR_SHAPLEY_VALUES = f"""
SELECT customer_id, snapshot_date,
       {format_per_feature("{w} * avg({f}) OVER ()", " + ")} - 0.2 AS base_value, {_CONTRIBUTIONS}
FROM ({COMPLETE_ROWS})
"""

SHAPLEY_IMPORTANCE = f"""
SELECT segment, feature, avg(abs(contribution)) AS mean_abs_contribution,
       row_number() OVER (PARTITION BY segment ORDER BY avg(abs(contribution)) DESC, feature)::INT
           AS rank
FROM (UNPIVOT (SELECT segment, {_CONTRIBUTIONS} FROM ({COMPLETE_ROWS}))
      ON {format_per_feature("{f}")} INTO NAME feature VALUE contribution)
GROUP BY segment, feature
"""

_RULE_FEATURES = ("recency_days", "frequency_90d", "tenure_days", "support_tickets_90d")
_R, _F, _T, _S = _RULE_FEATURES
_RULE_TREES = (
    (_R, 45, (_F, 2, 0.1, -0.8), (_S, 1, (_R, 120, 0.3, 0.9), 1.4)),
    (_T, 500, (_S, 1, 0.05, 0.7), -0.3),
)


def _tree_value_sql(
    node: tuple | float, coalition: tuple[str, ...], path_condition: str = "true"
) -> str:
    if not isinstance(node, tuple):
        return f"({node}::DOUBLE)"
    feature, threshold, yes_child, no_child = node
    split_condition = f"{feature} <= {threshold}"
    yes_fraction = f"(SELECT coalesce(avg(({split_condition})::INT), 0.5) FROM used WHERE {path_condition})"
    weight = f"({split_condition})::INT" if feature in coalition else yes_fraction
    yes_value = _tree_value_sql(
        yes_child, coalition, f"{path_condition} AND {split_condition}"
    )
    no_value = _tree_value_sql(
        no_child, coalition, f"{path_condition} AND NOT {split_condition}"
    )
    return f"({weight} * {yes_value} + (1 - {weight}) * {no_value})"


def _coalition_column(coalition: tuple[str, ...]) -> str:
    """Return the name of the column holding the trees' expected output for a feature coalition."""
    return "known_" + "".join(
        str(int(feature in coalition)) for feature in _RULE_FEATURES
    )


def _shapley_value_sql(feature: str) -> str:
    return " + ".join(
        f"{factorial(len(coalition)) * factorial(3 - len(coalition))} / 24"
        f" * ({_coalition_column((*coalition, feature))} - {_coalition_column(coalition)})"
        for coalition in _COALITIONS
        if feature not in coalition
    )


_COALITIONS = [
    coalition for size in range(5) for coalition in combinations(_RULE_FEATURES, size)
]
_COALITION_VALUES = ", ".join(
    f"{' + '.join(_tree_value_sql(tree, coalition) for tree in _RULE_TREES)} AS {_coalition_column(coalition)}"
    for coalition in _COALITIONS
)

TREE_SHAPLEY_VALUES = f"""
WITH used AS (SELECT * FROM ({DISTINCT_ROWS}) WHERE {" + ".join(_RULE_FEATURES)} IS NOT NULL)
SELECT customer_id, snapshot_date, {_coalition_column(())} AS base_value,
       {", ".join(f"{_shapley_value_sql(feature)} AS {feature}" for feature in _RULE_FEATURES)}
FROM (SELECT customer_id, snapshot_date, {_COALITION_VALUES} FROM used)
"""
