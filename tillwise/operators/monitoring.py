"""Production model monitoring: drift, score shift, calibration, feature health and promotion.

Rows before `monitored_from` form the baseline; each later value of `period` is compared with it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    first,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from tillwise.functions.columns import (
    all_present,
    as_column,
    array_literal,
    parse_expressions,
    quoted,
)
from tillwise.operators.metrics import ScoreLevels, labelled_scores
from tillwise.operators.ordering import Quantile, exact_quantiles
from tillwise.operators.quality import is_missing, unpivot_numeric_columns
from tillwise.operators.scoring import route_scores
from tillwise.session import run_concurrently
from tillwise.sources.tables import create_literal_df, union_by_name

# Minimum bin share in the population stability index (PSI), which keeps its logarithm finite.
SHARE_FLOOR = 1e-6
# A signal is sustained when it is true for this many consecutive periods.
SUSTAINED_PERIODS = 3


def feature_drift(
    df: DataFrame,
    features: Sequence[str],
    period: str,
    monitored_from: date,
    num_bins: int = 10,
    psi_threshold: float = 0.2,
) -> DataFrame:
    """Compute PSI per period and feature, and flag values above `psi_threshold` as `drifted`.

    Bin edges are the baseline's exact quantiles, with an extra bin for missing values.
    """
    baseline = unpivot_numeric_columns(
        df.filter(col(period) < monitored_from), features, "feature"
    )
    quantile_specs = {
        f"edge_{k}": Quantile.edge(k, num_bins) for k in range(1, num_bins)
    }
    quantiles = exact_quantiles(baseline, "value", quantile_specs, ["feature"])
    edges = dict(quantiles.select("feature", array(*quantile_specs)).collect())

    def build_bin_sql(feature: str) -> str:
        value = quoted(feature)
        edges_below = "".join(
            f" + int({edge!r}D < {value})" for edge in edges.get(feature, [])
        )
        return f"IF({value} IS NULL OR isnan({value}), {num_bins}, 0{edges_below})"

    feature_bins = expr(
        f"posexplode(array({', '.join(map(build_bin_sql, features))})) AS (position, bin)"
    )
    actual, expected = (
        f"greatest({column}[bin], {SHARE_FLOOR}D)" for column in ("shares", "usual")
    )
    psi = f"aggregate(sequence(0, {num_bins}), 0D, (psi, bin) -> psi + ({actual} - {expected}) * ln({actual} / {expected}))"
    return (
        df.select(_monitored_period(period, monitored_from), feature_bins)
        .groupBy(period, "position", "bin")
        .agg(count("*").alias("n"))
        .withColumn("feature", get(array_literal(features, "string"), "position"))
        .repartition("feature")
        .withColumn(
            "share", col("n") / F.sum("n").over(Window.partitionBy("feature", period))
        )
        .groupBy(period, "feature")
        .agg(expr("map_from_entries(collect_list(struct(bin, share))) AS shares"))
        .withColumn("usual", _baseline_value("shares", period))
        .filter(col(period).isNotNull())
        .select(period, "feature", expr(psi).alias("psi"))
        .withColumn("drifted", col("psi") > psi_threshold)
    )


def score_shift(
    scores: DataFrame,
    period: str,
    monitored_from: date,
    by: Sequence[str] = (),
    z_threshold: float = 2.0,
) -> DataFrame:
    """Compute the z-score of each period's mean `score` against the baseline's period means."""
    group_window = Window.partitionBy(*by)
    baseline_score = when(col(period) < monitored_from, col("mean_score"))
    return (
        scores.groupBy(*by, period)
        .agg(expr("IF(min(score) = max(score), min(score), avg(score)) AS mean_score"))
        .withColumns(
            {
                "baseline_mean": avg(baseline_score).over(group_window),
                "baseline_sd": stddev_samp(baseline_score).over(group_window),
            }
        )
        .filter(col(period) >= monitored_from)
        .withColumn("z", expr("try_divide(mean_score - baseline_mean, baseline_sd)"))
        .withColumn("shifted", F.abs("z") > z_threshold)
    )


def calibration_decay(
    scored: DataFrame, by: Sequence[str], tolerance: float = 0.05
) -> DataFrame:
    """Compute calibration error per group (usually model and period); flag `decayed` above `tolerance`."""
    errors = ScoreLevels(scored, by).calibration_error()
    return errors.withColumn("decayed", col("calibration_error") > tolerance)


def feature_health(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    period: str,
    monitored_from: date,
) -> DataFrame:
    """Report missing and default (0 or empty) rates and unseen categories per period and feature.

    `sustained` marks a rate that has been above its baseline for three consecutive periods.
    """

    def build_rate_struct(feature: str, default: object) -> Column:
        row_count = count("*")
        return struct(
            lit(feature).alias("feature"),
            (count_if(is_missing(df, feature)) / row_count).alias("missing_rate"),
            (count_if(as_column(feature) == default) / row_count).alias("default_rate"),
        )

    pooled_df = df.withColumn(period, _monitored_period(period, monitored_from))
    rate_structs = [build_rate_struct(name, 0) for name in numeric] + [
        build_rate_struct(name, "") for name in categorical
    ]
    rate_columns = ("missing_rate", "default_rate")
    sustained_flags = [
        _is_sustained(expr(f"{name} > baseline_{name}"), period)
        for name in rate_columns
    ]
    health = (
        pooled_df.groupBy(period)
        .agg(array(*rate_structs).alias("cells"))
        .select(period, inline("cells"))
        .withColumns(
            {f"baseline_{name}": _baseline_value(name, period) for name in rate_columns}
        )
        .filter(col(period).isNotNull())
        .withColumn("sustained", sustained_flags[0] | sustained_flags[1])
    )
    new_categories = array_literal([], "string")
    if categorical:
        health = health.join(
            _find_new_categories(pooled_df, categorical, period),
            [period, "feature"],
            "left",
        )
        new_categories = coalesce("new_categories", new_categories)
    return health.select(
        period,
        "feature",
        *rate_columns,
        *(f"baseline_{name}" for name in rate_columns),
        new_categories.alias("new_categories"),
        "sustained",
    )


def retraining_triggers(
    drift: DataFrame, health: DataFrame, shift: DataFrame, decay: DataFrame, period: str
) -> DataFrame:
    """Combine one model's four monitoring reports into a retraining decision per monitored period.

    Sustained feature drift or calibration decay triggers retraining. The other signals are only
    reported for investigation.
    """
    signals = union_by_name(
        [
            drift.select(
                period,
                "feature",
                "drifted",
                _is_sustained(col("drifted"), period).alias("lasting"),
            ),
            health.select(period, "feature", "sustained"),
            shift.select(period, "shifted"),
            decay.select(period, "decayed"),
        ]
    )
    return (
        signals.groupBy(period)
        .agg(
            expr(
                "sort_array(collect_list(IF(drifted, feature, NULL))) AS drifted_features"
            ),
            expr(
                "sort_array(collect_list(IF(sustained, feature, NULL))) AS unhealthy_features"
            ),
            expr("count_if(lasting) > 0 AS sustained_drift"),
            expr("count_if(shifted) > 0 AS score_shifted"),
            expr("count_if(decayed) > 0 AS calibration_decayed"),
            expr("count(feature) > 0 AS monitored"),
        )
        .filter("monitored")
        .drop("monitored")
        .withColumn("retrain", expr("sustained_drift OR calibration_decayed"))
    )


def monitoring_figures(
    drift: DataFrame, health: DataFrame, shift: DataFrame, decay: DataFrame, period: str
) -> DataFrame:
    """Join the four monitoring reports and the `retrain` flag into one row per period and feature."""
    scores = shift.select(
        period, "mean_score", "baseline_mean", "baseline_sd", "shifted"
    )
    return (
        drift.join(health, [period, "feature"], "right")
        .join(scores, period, "left")
        .join(decay.select(period, "calibration_error", "decayed"), period, "left")
        .join(
            retraining_triggers(drift, health, shift, decay, period).select(
                period, "retrain"
            ),
            period,
        )
    )


def cold_start_metrics(
    scored: DataFrame, training: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Compute ROC-AUC per `model` for three customer cohorts: `seen` in training, `new` and `all`."""
    seen_customers = training.select(
        "customer_id", lit("seen").alias("own_cohort")
    ).distinct()
    cohort_scores = scored.join(seen_customers, "customer_id", "left").withColumn(
        "cohort", expr("explode(array(coalesce(own_cohort, 'new'), 'all'))")
    )
    keys = ["model", "cohort"]
    cohorts = [(model, cohort) for model in models for cohort in ("seen", "new", "all")]
    partial_results = [
        create_literal_df(scored.sparkSession, cohorts, "model string, cohort string"),
        ScoreLevels(cohort_scores, keys).roc_auc(),
        cohort_scores.groupBy(*keys).agg(
            count_distinct("customer_id").alias("customers")
        ),
    ]
    return (
        union_by_name(partial_results)
        .groupBy(*keys)
        .agg(
            *(F.max(name).alias(name) for name in ("row_count", "customers", "roc_auc"))
        )
        .fillna(0, ["row_count", "customers"])
    )


def routing_threshold_sweep(
    df: DataFrame, cold_start: str, primary: str, label: str, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute ROC-AUC of the routed score per tenure cut-off. `is_best` breaks ties by lowest cut-off."""
    candidates = (
        df.filter(col(label).isin(0, 1) & all_present([cold_start, primary]))
        .select("tenure_days", cold_start, primary, col(label).alias("label"))
        .withColumn("cutoff_days", explode(array_literal(cutoffs, "int")))
    )
    routed = route_scores(candidates, cold_start, primary, col("cutoff_days"))
    partial_results = [
        create_literal_df(
            df.sparkSession, [(days,) for days in cutoffs], "cutoff_days int"
        ),
        ScoreLevels(routed, ["cutoff_days"]).roc_auc(),
        routed.select("cutoff_days", "route"),
    ]
    rank_window = Window.orderBy(desc_nulls_last("roc_auc"), "cutoff_days")
    return (
        union_by_name(partial_results)
        .groupBy("cutoff_days")
        .agg(
            expr("count_if(route = 'cold_start') AS cold_start_rows"),
            expr("max(roc_auc) AS roc_auc"),
        )
        .withColumn(
            "is_best", isnotnull("roc_auc") & (row_number().over(rank_window) == 1)
        )
    )


@dataclass(frozen=True)
class PromotionLimits:
    """Thresholds a candidate model must meet for promotion. Set these before looking at its results."""

    min_auc: float = 0.7
    max_calibration_error: float = 0.05


def evaluate_promotion_criteria(
    df: DataFrame,
    candidate: str,
    incumbent: str,
    label: str,
    segment: str,
    limits: PromotionLimits = PromotionLimits(),
) -> DataFrame:
    """Evaluate the candidate's score column against the incumbent's, returning one row per criterion.

    The candidate must reach the minimum ROC-AUC, not regress in any segment with both classes, and
    stay within the calibration error limit. All criteria are measured on the rows that both models
    scored. `promote` is true when every criterion passes.
    """
    scored_by_both = df.filter(all_present([candidate, incumbent])).withColumn(
        "scope", col(segment).cast("string")
    )
    models = {"candidate": candidate, "incumbent": incumbent}
    scored = labelled_scores(scored_by_both, models, label, ["scope"])
    overall, by_segment = run_concurrently(
        df.sparkSession,
        [
            lambda: ScoreLevels(scored.filter("model = 'candidate'")),
            lambda: ScoreLevels(scored.filter("scope IS NOT NULL"), ["scope", "model"]),
        ],
    )

    def build_criterion(
        metrics: DataFrame, criterion: str, metric_column: str, limit: float
    ) -> DataFrame:
        return metrics.selectExpr(
            f"'{criterion}' AS criterion",
            "'all' AS scope",
            f"{metric_column} AS candidate_value",
            f"{float(limit)!r}D AS required_value",
        )

    segment_criteria = (
        by_segment.roc_auc()
        .filter("roc_auc IS NOT NULL")
        .groupBy(lit("segment_auc").alias("criterion"), "scope")
        .agg(
            expr("max(IF(model = 'candidate', roc_auc, NULL)) AS candidate_value"),
            expr("max(IF(model = 'incumbent', roc_auc, NULL)) AS required_value"),
        )
    )
    calibration = overall.calibration_error()
    criteria = [
        build_criterion(overall.roc_auc(), "min_auc", "roc_auc", limits.min_auc),
        segment_criteria,
        build_criterion(
            calibration,
            "calibration",
            "calibration_error",
            limits.max_calibration_error,
        ),
    ]
    passed = """coalesce(IF(criterion = 'calibration',
        candidate_value <= required_value, candidate_value >= required_value), false)"""
    return (
        union_by_name(criteria)
        .withColumns(parse_expressions(passed=passed))
        .withColumn("promote", bool_and("passed").over(Window.partitionBy()))
    )


def _monitored_period(period: str, monitored_from: date) -> Column:
    """Return the period for monitored rows, and null for baseline rows to pool them into one group."""
    return when(col(period) >= monitored_from, col(period)).alias(period)


def _baseline_value(column: str, period: str) -> Column:
    """Return the value of `column` in the pooled baseline row of the same feature."""
    baseline_value = when(col(period).isNull(), col(column))
    return first(baseline_value, ignorenulls=True).over(Window.partitionBy("feature"))


def _is_sustained(signal: Column, period: str) -> Column:
    trailing_window = (
        Window.partitionBy("feature")
        .orderBy(period)
        .rowsBetween(1 - SUSTAINED_PERIODS, 0)
    )
    return count_if(signal).over(trailing_window) == SUSTAINED_PERIODS


def _find_new_categories(
    df: DataFrame, categorical: Sequence[str], period: str
) -> DataFrame:
    category_structs = (
        struct(
            lit(name).alias("feature"), as_column(name).cast("string").alias("category")
        )
        for name in categorical
    )
    return (
        df.select(period, inline(array(*category_structs)))
        .filter("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(
            collect_set(period).alias("periods"), bool_or(isnull(period)).alias("known")
        )
        .filter("NOT known")
        .select(explode("periods").alias(period), "feature", "category")
        .groupBy(period, "feature")
        .agg(sort_array(collect_list("category")).alias("new_categories"))
    )
