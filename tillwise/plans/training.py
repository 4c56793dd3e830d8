"""Queries that train models with the bundled configurations."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.configs import resolve_workspace_path, load_config
from tillwise.jobs import retraining, training
from tillwise.jobs.datasets import read_dataset
from tillwise.jobs.monitoring import monitor_saved_model
from tillwise.jobs.scoring import register_model
from tillwise.models.contract import FeatureContract
from tillwise.models.model import TrainingSet
from tillwise.models.registry import Registry
from tillwise.models.settings import ModelSettings
from tillwise.operators.skew import join_lookup
from tillwise.operators.snapshots import KEYS, DEFAULT_HORIZONS
from tillwise.plans import retail
from tillwise.session import run_concurrently
from tillwise.sources.outputs import Version
from tillwise.sources.scratch import materialize, scratch_path
from tillwise.sources.tables import load_table, union_by_name

CHURN_MODELS = {"logistic": "churn_logistic", "boosted": "churn_boosted_leaves"}


def train_churn_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic churn model and return validation and test predictions."""
    return _train_and_predict(spark, data_dir, "churn", "logistic")


def train_propensity_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic 30-day purchase propensity model and return validation and test predictions."""
    return _train_and_predict(spark, data_dir, "propensity", "logistic")


def train_churn_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted-tree churn model and return validation and test predictions."""
    return _train_and_predict(spark, data_dir, "churn", "boosted_leaves")


def train_propensity_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the shallow boosted-tree propensity model and return validation and test predictions."""
    return _train_and_predict(spark, data_dir, "propensity", "boosted_shallow")


def tune_churn_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 20 hyperparameter trials for the boosted churn model, ranked by cross-validated ROC-AUC."""
    workspace = retail.prepare_workspace(spark, data_dir, "churn")
    trials = training.tune_classifier(spark, "churn_boosted_tuned", workspace).read(
        "trials"
    )
    return trials.withColumnsRenamed(
        {"fold_scores": "fold_auc", "mean_score": "mean_auc"}
    )


def configured_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every node of the leaf-wise and shallow churn trees with its training statistics."""
    return training.publish_trees(
        spark, retail.prepare_workspace(spark, data_dir, "churn")
    ).read("trees")


def train_click_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad click's conversion probability and its channel, campaign and user indicators."""
    clicks = load_table(spark, data_dir, "ad_clicks")
    workspace = scratch_path(spark, "workspace")
    return training.train_event_classifier(
        spark, clicks, "click_conversion", workspace
    ).read("predictions")


def general_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 20 random search trials for the logistic propensity model, ranked by held-out log-loss."""
    workspace = retail.prepare_workspace(spark, data_dir, "propensity")
    trials = training.tune_classifier(
        spark, "propensity_logistic_tuned", workspace
    ).read("trials")
    return trials.selectExpr(
        "rank",
        "1 / penalty AS c",
        "class_weight",
        "fold_scores AS fold_log_loss",
        "mean_score AS mean_log_loss",
    )


def monitor_ledger_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the logistic churn model's post-training drift, feature health, score shift and calibration."""
    workspace = retail.prepare_workspace(spark, data_dir, "churn")
    config = load_config(spark, CHURN_MODELS["logistic"])
    training.train_classifier(spark, config, workspace)
    run, dataset = (
        resolve_workspace_path(workspace, config[key]) for key in ("output", "dataset")
    )
    metrics = monitor_saved_model(
        spark, run, dataset, retail.CUTOFFS.train_end, f"{workspace}/monitoring"
    )
    return metrics.read().drop("model", "new_categories")


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining of the logistic churn model and return metrics and promotion decisions."""
    snapshots = retail.monthly_snapshots(spark, data_dir)
    registry_path = scratch_path(spark, "registry")
    contract = asdict(
        FeatureContract(retail.TARGETS["churn"], DEFAULT_HORIZONS.features)
    )
    retraining.retrain_monthly(
        spark,
        snapshots,
        CHURN_MODELS["logistic"],
        contract,
        registry_path,
        retail.CUTOFFS.train_end,
    )
    return retraining.build_decision_table(spark, registry_path)


def evaluate_routed_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn with the logistic model for new customers and boosted trees for established ones."""
    workspace = retail.prepare_workspace(spark, data_dir, "churn")
    run_concurrently(
        spark,
        [
            partial(training.train_classifier, spark, c, workspace)
            for c in CHURN_MODELS.values()
        ],
    )
    return training.evaluate_routed(spark, "churn_routed", workspace).read(
        "predictions"
    )


def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model families with the baseline, including test results for each target's best model."""
    workspace = retail.prepare_workspace(spark, data_dir, *training.TARGETS)
    return training.compare_families(spark, workspace).read("comparison")


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance for the logistic and boosted churn models."""
    dataset = read_dataset(
        spark, f"{retail.prepare_workspace(spark, data_dir, 'churn')}/datasets/churn"
    )
    training_set = TrainingSet(dataset.split("train"), dataset.contract)

    def rank_features(name: str, config: str) -> DataFrame:
        model = training_set.fit(
            ModelSettings.from_config(load_config(spark, config)["model"])
        )
        return model.feature_importance(spark).select(lit(name).alias("model"), "*")

    return union_by_name(
        run_concurrently(
            spark, [partial(rank_features, *model) for model in CHURN_MODELS.items()]
        )
    )


def boosted_churn_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's `contribution` to every test prediction of the boosted churn model.

    `base_value` plus a prediction's contributions equals the log-odds of its `probability`. Each row
    also includes the feature's `mean_abs_contribution` and `rank` over the whole test set.
    """
    workspace = retail.prepare_workspace(spark, data_dir, "churn")
    training.train_classifier(spark, CHURN_MODELS["boosted"], workspace)
    explanations = training.explain_predictions(
        spark, CHURN_MODELS["boosted"], workspace
    )
    contributions = explanations.read("contributions").unpivot(
        [*KEYS, "probability", "base_value"],
        list(DEFAULT_HORIZONS.features),
        "feature",
        "contribution",
    )
    return join_lookup(contributions, explanations.read("importance"), ["feature"])


def ledger_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ledger customers' current churn risk with a logistic model fit on all labelled snapshots."""
    contract = FeatureContract(retail.TARGETS["churn"], DEFAULT_HORIZONS.features)
    settings = ModelSettings.from_config(
        load_config(spark, CHURN_MODELS["logistic"])["model"]
    )
    snapshots = materialize(retail.monthly_snapshots(spark, data_dir))
    model = TrainingSet(snapshots, contract, impute=False).fit(settings)
    scored = model.predict(
        retail.customer_features_as_of(spark, data_dir), "churn_score"
    )
    return scored.select("customer_id", "churn_score")


def train_revenue_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's revenue over the next 180 days with ridge regression."""
    return _train_revenue_model(spark, data_dir, "revenue_ridge").read("predictions")


def train_revenue_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's revenue over the next 180 days with boosted trees."""
    return _train_revenue_model(spark, data_dir, "revenue_boosted").read("predictions")


def revenue_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for the ridge revenue model and a baseline that predicts the training mean."""
    return _train_revenue_model(spark, data_dir, "revenue_ridge").read("metrics")


def register_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the churn model twice, then list the two immutable registry versions."""
    registry_path = scratch_path(spark, "registry")
    for _ in range(2):
        register_model(
            spark, load_table(spark, data_dir, "customer_months"), registry_path
        )
    return Registry(spark, registry_path).describe()


def _train_and_predict(
    spark: SparkSession, data_dir: str, target: str, family: str
) -> DataFrame:
    workspace = retail.prepare_workspace(spark, data_dir, target)
    return training.train_classifier(spark, f"{target}_{family}", workspace).read(
        "predictions"
    )


def _train_revenue_model(spark: SparkSession, data_dir: str, config: str) -> Version:
    customers = load_table(spark, data_dir, "customer_months")
    return training.train_regressor(
        spark, customers, config, scratch_path(spark, "workspace")
    )
