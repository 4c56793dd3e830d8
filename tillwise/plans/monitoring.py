"""Queries that evaluate and monitor the two logged churn models, `live` and `shadow`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.jobs.monitoring import (
    PERIOD,
    decide_promotion,
    monitor_model,
    recalibrate_scores,
)
from tillwise.jobs.scoring import CUSTOMER_EXTRACT
from tillwise.operators import metrics, monitoring
from tillwise.plans.customers import (
    FEATURES,
    DEPLOYMENT_DATE,
    KEYS,
    LABEL,
    customer_months,
)
from tillwise.sources.scratch import materialize, scratch_path
from tillwise.sources.tables import create_literal_df, load_table

MODELS = {"live": "live_score", "shadow": "shadow_score"}
TENURE_CUTOFFS = (0, 30, 60, 90, 120, 180, 365)


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly ranking and classification metrics for both models."""
    return metrics.ScoreLevels(
        _load_labelled_scores(spark, data_dir), ["model", PERIOD]
    ).classification_metrics()


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 at each decision threshold from 5% to 95% and flag the best per model."""
    sweep = metrics.threshold_sweep(
        _load_labelled_scores(spark, data_dir), by=["model"], groups=_model_names(spark)
    )
    return sweep.selectExpr(
        "model",
        "int(rint(threshold * 100)) AS threshold_pct",
        "tp",
        "fp",
        "fn",
        "f1",
        "is_best",
    )


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ROC and precision-recall curve points for both models."""
    return metrics.ScoreLevels(
        _load_labelled_scores(spark, data_dir), ["model"]
    ).curves(_model_names(spark))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual churn rates in ten score quantile bins."""
    return metrics.ScoreLevels(
        _load_labelled_scores(spark, data_dir), ["model"]
    ).calibration_table()


def decile_lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churner counts and lift per score decile."""
    return metrics.decile_table(
        _load_labelled_scores(spark, data_dir), [PERIOD, "customer_id"], ["model"]
    )


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's monthly population stability index (PSI) against the training period."""
    features_df = materialize(customer_months(spark, data_dir, *FEATURES))
    return monitoring.feature_drift(features_df, FEATURES, PERIOD, DEPLOYMENT_DATE)


def score_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months whose mean score is more than two standard deviations from the baseline mean."""
    scores = metrics.model_scores(
        customer_months(spark, data_dir, *MODELS.values()), MODELS, [PERIOD]
    )
    return monitoring.score_shift(scores, PERIOD, DEPLOYMENT_DATE, ["model"])


def calibration_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual churn rates by month to detect calibration decay."""
    return monitoring.calibration_decay(
        _load_labelled_scores(spark, data_dir), ["model", PERIOD]
    )


def feature_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rising missing-value or default-value rates and unseen categories."""
    categorical_cols = CUSTOMER_EXTRACT.categorical_features
    features_df = customer_months(spark, data_dir, *FEATURES, *categorical_cols)
    return monitoring.feature_health(
        features_df, FEATURES, categorical_cols, PERIOD, DEPLOYMENT_DATE
    )


def cold_start_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model performance on new customers and customers seen in the training period."""
    is_training = col(PERIOD) < DEPLOYMENT_DATE
    training_df = load_table(spark, data_dir, "customer_months").filter(is_training)
    evaluation_df = _load_labelled_scores(spark, data_dir).filter(~is_training)
    return monitoring.cold_start_metrics(evaluation_df, training_df, list(MODELS))


def routing_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the tenure cutoff for cold-start routing on the first three months in production."""
    scores = customer_months(spark, data_dir, "tenure_days", LABEL, *MODELS.values())
    validation_df = scores.filter(
        col(PERIOD).between(DEPLOYMENT_DATE, date(2026, 3, 1))
    )
    return monitoring.routing_threshold_sweep(
        validation_df, *MODELS.values(), LABEL, TENURE_CUTOFFS
    )


def model_promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each criterion for promoting the shadow model to live."""
    df = load_table(spark, data_dir, "customer_months")
    return decide_promotion(spark, df, scratch_path(spark), DEPLOYMENT_DATE).read(
        "criteria"
    )


def retraining_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly retraining decision for the live model."""
    df = load_table(spark, data_dir, "customer_months")
    return monitor_model(spark, df, scratch_path(spark), DEPLOYMENT_DATE).read()


def recalibrate_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate both models' production scores monthly on the previous three months' churn rates."""
    df = load_table(spark, data_dir, "customer_months")
    return recalibrate_scores(
        spark, df, scratch_path(spark), DEPLOYMENT_DATE, list(MODELS)
    ).read("scores")


def _model_names(spark: SparkSession) -> DataFrame:
    return create_literal_df(spark, zip(MODELS), "model string")


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = customer_months(spark, data_dir, LABEL, *MODELS.values())
    return metrics.labelled_scores(scores, MODELS, LABEL, KEYS)
