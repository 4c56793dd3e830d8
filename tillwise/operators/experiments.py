"""Design and analysis of two-arm experiments; `treatment` is 1 for test and 0 for control."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sqrt, try_divide, when

from tillwise.functions.columns import array_literal, parse_expressions, nan_to_null
from tillwise.functions.money import money_sum
from tillwise.functions.probability import two_sided_normal_p
from tillwise.operators.quality import unpivot_numeric_columns
from tillwise.operators.skew import join_lookup
from tillwise.sources.tables import union_by_name

# Sum of the normal quantiles for a two-sided 5% level and 80% power, as conventionally rounded.
MDE_MULTIPLIER = 2.80
# Normal quantile of a two-sided 95% interval.
Z_95 = 1.959964
# Standardised mean difference thresholds: good below the first, imbalanced above the second.
SMD_BANDS = (0.10, 0.20)

TERMS = ("intercept", "pre_outcome", "treatment")

_TREATMENT_ARMS = {"test": 1, "control": 0}


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self):
        if self.first > self.last:
            raise ValueError(
                f"The period starts on {self.first}, after its end {self.last}"
            )

    def holds(self, column: str) -> Column:
        return col(column).cast("date").between(self.first, self.last)


def pre_post_outcomes(
    assignments: DataFrame, outcomes: DataFrame, pre: Period, post: Period
) -> DataFrame:
    """Add each assigned customer's pre- and post-period revenue, defaulting to 0.

    Outcomes are aggregated before the join, so high-volume accounts do not skew it.
    """
    periods = {"pre_outcome": pre, "observed_post_outcome": post}
    totals = (
        outcomes.filter(pre.holds("event_date") | post.holds("event_date"))
        .groupBy("customer_id")
        .agg(
            *(
                money_sum(when(period.holds("event_date"), col("revenue"))).alias(name)
                for name, period in periods.items()
            )
        )
    )
    return assignments.join(totals, "customer_id", "left").fillna(0.0, list(periods))


def minimum_detectable_effect(
    customers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the minimum detectable effect and the observed difference in the post-period outcome.

    `observed_lift_pct` is a fraction of the control mean. Statistics for a missing arm are null.
    """
    pooled_sd = """sqrt(try_divide(
        (n_test - 1) * test_var + (n_control - 1) * control_var, n_test + n_control - 2))"""
    return _arm_moments(customers, "observed_post_outcome", by).select(
        *by,
        *(expr(f"nullif(n_{arm}, 0) AS n_{arm}") for arm in _TREATMENT_ARMS),
        *(f"{arm}_mean" for arm in _TREATMENT_ARMS),
        *(sqrt(f"{arm}_var").alias(f"{arm}_sd") for arm in _TREATMENT_ARMS),
        expr(f"{pooled_sd} AS pooled_sd"),
        expr(
            f"{MDE_MULTIPLIER}D * {pooled_sd}"
            " * sqrt(try_divide(1D, n_test) + try_divide(1D, n_control)) AS mde_absolute"
        ),
        expr("test_mean - control_mean AS observed_difference"),
        expr("try_divide(test_mean - control_mean, control_mean) AS observed_lift_pct"),
    )


def covariate_balance(
    assignments: DataFrame, covariates: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each covariate's standardised mean difference between arms and classify its balance."""
    good_threshold, imbalance_threshold = SMD_BANDS
    values = unpivot_numeric_columns(
        assignments, covariates, "variable", [*by, "treatment"]
    )
    smd = "try_divide(test_mean - control_mean, sqrt((test_var + control_var) / 2)) AS smd"
    abs_smd = F.abs("smd")
    return (
        _arm_moments(values, "value", [*by, "variable"])
        .select(*by, "variable", "test_mean", "control_mean", expr(smd))
        .withColumn(
            "balance",
            when(abs_smd < good_threshold, "good")
            .when(abs_smd <= imbalance_threshold, "investigate")
            .when(abs_smd > imbalance_threshold, "imbalanced"),
        )
    )


def ancova(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit an OLS regression of the post-period outcome on the pre-period outcome and treatment.

    Returns one row per term, with HC3 standard errors (MacKinnon and White, 1985), which are robust to
    the higher variance of big spenders. With collinear regressors, all statistics but `n` are null. With a
    perfect fit, or a customer with leverage 1, only the coefficients are estimated. The input is scanned
    twice, for the fit and for the standard errors, and neither pass collects an experiment into one task.
    """
    # Each coefficient is a weighted sum of the outcomes; these are the per-customer weights.
    weights = {
        "intercept": "IF(treatment = 1, 0D, own_share) - pre_control * slope_weight",
        "pre_outcome": "slope_weight",
        "treatment": "(2 * treatment - 1) * own_share - (pre_test - pre_control) * slope_weight",
    }
    fit_stats = (
        _with_ancova_fit(customers, by)
        .withColumns(
            parse_expressions(
                own_share="1D / IF(treatment = 1, n_test, n_control)",
                deviation="pre_outcome - IF(treatment = 1, pre_test, pre_control)",
                residual="observed_post_outcome - predicted_post_outcome",
            )
        )
        .withColumn("slope_weight", expr("try_divide(deviation, spread)"))
        .withColumn("leverage", expr("own_share + deviation * slope_weight"))
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            expr(
                "max(leverage) < 1 - 1e-9 AND sum(residual * residual)"
                " > 1e-22 * sum(observed_post_outcome * observed_post_outcome) AS has_errors"
            ),
            *(F.max(f"b_{term}").alias(f"b_{term}") for term in TERMS),
            *(
                expr(
                    f"sum(pow(({weight}) * try_divide(residual, 1 - leverage), 2)) AS v_{term}"
                )
                for term, weight in weights.items()
            ),
        )
    )
    stack_args = ", ".join(
        f"'{term}', b_{term}, IF(has_errors, sqrt(v_{term}), NULL)" for term in TERMS
    )
    return (
        fit_stats.select(
            *by, "n", expr(f"stack(3, {stack_args}) AS (term, coefficient, std_error)")
        )
        .select(*by, "term", "n", "coefficient", "std_error")
        .withColumn("z", try_divide("coefficient", "std_error"))
        .withColumn("p_value", two_sided_normal_p(col("z")))
        .withColumns(
            parse_expressions(
                ci_low=f"coefficient - {Z_95}D * std_error",
                ci_high=f"coefficient + {Z_95}D * std_error",
            )
        )
    )


def ancova_counterfactual(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each customer's fitted outcome, untreated counterfactual, and observed minus counterfactual."""
    return _with_ancova_fit(customers, by).select(
        *customers.columns,
        "predicted_post_outcome",
        "predicted_without_treatment",
        expr("observed_post_outcome - predicted_without_treatment").alias(
            "observed_minus_predicted_control"
        ),
    )


def experiment_readout(
    customers: DataFrame, covariates: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Summarise covariate balance, minimum detectable effect and adjusted effect in one row per group.

    `significant` uses the 5% level, with no correction for multiple comparisons.
    """
    measures = {
        "n_test": "coalesce(max(n_test), 0)",
        "n_control": "coalesce(max(n_control), 0)",
        "max_abs_smd": "max(abs(smd))",
        "observed_difference": "max(observed_difference)",
        "mde_absolute": "max(mde_absolute)",
        "adjusted_effect": "max(coefficient)",
        "std_error": "max(std_error)",
    }
    reports = [
        minimum_detectable_effect(customers, by),
        covariate_balance(customers, covariates, by),
        ancova(customers, by).filter("term = 'treatment'"),
    ]
    return (
        union_by_name(reports)
        .groupBy(*by)
        .agg(*(expr(f"{measure} AS {name}") for name, measure in measures.items()))
        .withColumn("significant", expr(f"abs(adjusted_effect) > {Z_95}D * std_error"))
    )


def purchase_rates(
    customers: DataFrame, outcomes: DataFrame, period: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Count `customers` and compute `baseline_rate`, the fraction with revenue in the period."""
    buyers = (
        outcomes.filter(period.holds("event_date") & (nan_to_null("revenue") > 0))
        .select("customer_id", lit(True).alias("bought"))
        .distinct()
    )
    return (
        customers.join(buyers, "customer_id", "left")
        .groupBy(*by)
        .agg(
            count("*").alias("customers"),
            expr("avg(nvl2(bought, 1, 0)) AS baseline_rate"),
        )
    )


def sample_sizes(
    rates: DataFrame,
    lifts_pct: Sequence[int] = (5, 10, 20),
    alpha: float = 0.05,
    power: float = 0.8,
    dropout: float = 0.15,
) -> DataFrame:
    """Compute the sample size a two-sided, equal-arm test needs to detect each lift on `baseline_rate`.

    Sizes use Cohen's effect size for proportions and allow for dropout. They are null where the
    target rate is outside [0, 1] or equal to the baseline.
    """
    if not (0 < alpha < power < 1 and 0 <= dropout < 1):
        raise ValueError("Expected 0 < alpha < power < 1 and 0 <= dropout < 1")
    effect_size = "2 * asin(sqrt(target_rate)) - 2 * asin(sqrt(baseline_rate))"
    n_per_arm = f"ceil(2 * pow({_detectable_shift(alpha, power)}D / ({effect_size}), 2) / {1 - dropout}D)"
    is_testable = "target_rate BETWEEN 0 AND 1 AND target_rate <> baseline_rate"
    return (
        rates.withColumn("lift_pct", explode(array_literal(lifts_pct, "int")))
        .withColumn("target_rate", expr("baseline_rate * (100 + lift_pct) / 100"))
        .withColumn("per_arm", expr(f"IF({is_testable}, {n_per_arm}, NULL)"))
        .withColumn("total", expr("2 * per_arm"))
    )


def _detectable_shift(alpha: float, power: float) -> float:
    """Return the shift a two-sided test detects with the given power, in standard errors to six decimals."""
    normal = NormalDist()
    z_critical = normal.inv_cdf(1 - alpha / 2)
    shift = z_critical + normal.inv_cdf(power)
    for _ in range(50):
        shift = z_critical + normal.inv_cdf(power - normal.cdf(-shift - z_critical))
    return round(shift, 6)


def _arm_value_sql(value: str, flag: int) -> str:
    return f"IF(treatment = {flag}, {value}, NULL)"


def _variance_sql(function: str, value: str) -> str:
    """Build SQL for a variance that is exactly 0 for constant values, despite floating-point error."""
    return f"{function}({value}) * int(min({value}) < max({value}))"


def _arm_moments(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    moments = []
    for arm, flag in _TREATMENT_ARMS.items():
        arm_value = _arm_value_sql(value, flag)
        moments += [
            f"count({arm_value}) AS n_{arm}",
            f"avg({arm_value}) AS {arm}_mean",
            f"{_variance_sql('var_samp', arm_value)} AS {arm}_var",
        ]
    return df.groupBy(*by).agg(*map(expr, moments))


def _with_ancova_fit(customers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each group's ANCOVA fit (a common slope through both arms' means) and its predictions."""
    moments = []
    sums_of_squares = []
    cross_products = []
    for arm, flag in _TREATMENT_ARMS.items():
        pre = _arm_value_sql("pre_outcome", flag)
        post = _arm_value_sql("observed_post_outcome", flag)
        moments += [f"count({pre}) AS n_{arm}", f"avg({pre}) AS pre_{arm}"]
        moments.append(f"avg({post}) AS post_{arm}")
        sums_of_squares.append(f"count({pre}) * {_variance_sql('var_pop', pre)}")
        cross_products.append(f"count({pre}) * covar_pop({pre}, {post})")
    moments += [
        f"{' + '.join(sums_of_squares)} AS spread",
        f"{' + '.join(cross_products)} AS covariation",
    ]
    complete_cases = customers.dropna(
        subset=["treatment", "pre_outcome", "observed_post_outcome"]
    )
    fits = (
        complete_cases.groupBy(*by)
        .agg(*map(expr, moments))
        .withColumn("b_pre_outcome", try_divide("covariation", "spread"))
        .withColumns(
            parse_expressions(
                b_intercept="post_control - b_pre_outcome * pre_control",
                b_treatment="post_test - post_control - b_pre_outcome * (pre_test - pre_control)",
            )
        )
    )
    untreated_prediction = "b_intercept + b_pre_outcome * pre_outcome"
    return join_lookup(complete_cases, fits, by).withColumns(
        parse_expressions(
            predicted_without_treatment=untreated_prediction,
            predicted_post_outcome=f"{untreated_prediction} + b_treatment * treatment",
        )
    )
