"""Validation, splitting, preprocessing and model explanation queries for the monthly customer extract."""

from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.functions.columns import all_present
from tillwise.jobs.datasets import preprocess_features
from tillwise.jobs.scoring import CUSTOMER_EXTRACT
from tillwise.models import explain
from tillwise.models.model import Model
from tillwise.models.trees import Split
from tillwise.operators import splits
from tillwise.sources.scratch import scratch_path
from tillwise.sources.tables import load_table

KEYS = CUSTOMER_EXTRACT.identifier_columns
FEATURES = CUSTOMER_EXTRACT.numeric_features
LABEL = CUSTOMER_EXTRACT.target

# Months before this date are used for training; later months are used for evaluation and monitoring.
DEPLOYMENT_DATE = date(2026, 1, 1)

# Log-odds of churn per unit of each feature.
CHURN_SCORECARD = Model.scorecard(
    {
        "recency_days": 0.03,
        "frequency_90d": -0.25,
        "monetary_90d": -0.004,
        "tenure_days": -0.0008,
        "support_tickets_90d": 0.6,
        "web_sessions_30d": -0.08,
    },
    intercept=-0.2,
)

# Two decision trees of business rules whose outputs sum to the log-odds of churn.
_RECENCY, _FREQUENCY, _TENURE, _TICKETS = range(4)
CHURN_RULES = Model.of_trees(
    ["recency_days", "frequency_90d", "tenure_days", "support_tickets_90d"],
    [
        Split(
            _RECENCY,
            45,
            yes=Split(_FREQUENCY, 2, yes=0.1, no=-0.8),
            no=Split(_TICKETS, 1, yes=Split(_RECENCY, 120, yes=0.3, no=0.9), no=1.4),
        ),
        Split(_TENURE, 500, yes=Split(_TICKETS, 1, yes=0.05, no=0.7), no=-0.3),
    ],
)


def customer_months(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the keys and requested columns from the extract, deduplicating redelivered rows."""
    return (
        load_table(spark, data_dir, "customer_months")
        .select(*KEYS, *columns)
        .distinct()
    )


def feature_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, missing values and invalid labels in the raw extract."""
    return CUSTOMER_EXTRACT.report(load_table(spark, data_dir, "customer_months"))


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled rows 75/25, stratified by label."""
    return splits.stratified_holdout(
        _load_labelled_rows(spark, data_dir), LABEL, KEYS, fraction=0.25, seed=7
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to five shuffled, stratified folds."""
    train = _load_labelled_rows(spark, data_dir).filter(
        col("snapshot_date") < DEPLOYMENT_DATE
    )
    return splits.stratified_folds(train, LABEL, KEYS, folds=5, seed=42)


def customer_grouped_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to five folds grouped by customer, for validation on unseen customers."""
    train = _load_labelled_rows(spark, data_dir).filter(
        col("snapshot_date") < DEPLOYMENT_DATE
    )
    return splits.grouped_folds(train, LABEL, "customer_id", folds=5, seed=42)


def numeric_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise numeric features using statistics from the training period."""
    return _preprocess_features(spark, data_dir, categorical_features=())


def categorical_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and one-hot encode categorical features using the training period's vocabulary."""
    return _preprocess_features(spark, data_dir, numeric_features=())


def linear_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each scorecard prediction into per-feature log-odds contributions."""
    shapley_df = _compute_shapley_values(spark, data_dir, CHURN_SCORECARD)
    return explain.build_contribution_table(shapley_df, CHURN_SCORECARD, KEYS)


def tree_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values for each prediction of the rule-based trees."""
    return explain.build_contribution_table(
        _compute_shapley_values(spark, data_dir, CHURN_RULES), CHURN_RULES, KEYS
    )


def shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the scorecard's features by mean absolute contribution, per customer segment."""
    shapley_df = _compute_shapley_values(spark, data_dir, CHURN_SCORECARD, "segment")
    return explain.shapley_importance(shapley_df, CHURN_SCORECARD, ["segment"])


def _load_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_months(spark, data_dir, LABEL).filter(col(LABEL).isin(0, 1))


def _preprocess_features(spark: SparkSession, data_dir: str, **overrides) -> DataFrame:
    raw_df = load_table(spark, data_dir, "customer_months")
    contract = asdict(replace(CUSTOMER_EXTRACT, **overrides))
    run = preprocess_features(
        spark, raw_df, contract, scratch_path(spark), DEPLOYMENT_DATE
    )
    return run.read("features")


def _compute_shapley_values(
    spark: SparkSession, data_dir: str, model: Model, *extra_columns: str
) -> DataFrame:
    features_df = customer_months(spark, data_dir, *model.features, *extra_columns)
    return explain.shapley_values(
        model, features_df.filter(all_present(model.features))
    )
