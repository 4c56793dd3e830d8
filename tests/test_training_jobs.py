import json
from importlib.resources import files
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_rows_equal, collect_by_key, run_sql
from tillwise.configs import load_config
from tillwise.jobs import training
from tillwise.jobs.datasets import read_dataset
from tillwise.jobs.scoring import batch_score, register_run
from tillwise.models.settings import ModelSettings
from tillwise.operators.snapshots import KEYS, DEFAULT_HORIZONS
from tillwise.plans import retail_sql
from tillwise.plans import training as plans
from tillwise.plans.customers import FEATURES, DEPLOYMENT_DATE
from tillwise.plans.retail import prepare_workspace
from tillwise.sources.outputs import Output
from tillwise.sources.tables import load_table

MODELS = {
    "linear": {"type": "logistic", "class_weight": "balanced"},
    "trees": {
        "type": "boosted",
        "class_weight": "balanced",
        "trees": 8,
        "leaves": 7,
        "min_leaf_rows": 10,
    },
}


@pytest.fixture(scope="module")
def workspace(spark, data_root) -> str:
    return prepare_workspace(spark, f"{data_root}/sf0.01", "churn")


@pytest.fixture(scope="module")
def comparison(spark, workspace, tmp_path_factory):
    """Train and compare both model families from configuration files."""
    config_dir = tmp_path_factory.mktemp("configs")
    for family, model in MODELS.items():
        config = {
            "dataset": "datasets/churn",
            "output": f"runs/churn/{family}",
            "model": model,
        }
        Path(config_dir, f"{family}.json").write_text(json.dumps(config))
    return training.compare_families(
        spark, workspace, ["churn"], list(MODELS), f"{config_dir}/{{family}}.json"
    )


@pytest.fixture(scope="module")
def runs(spark, workspace, comparison):
    return {
        family: Output(spark, f"{workspace}/runs/churn/{family}").open()
        for family in MODELS
    }


@pytest.fixture(scope="module")
def dataset(spark, workspace):
    return read_dataset(spark, f"{workspace}/datasets/churn")


def assert_evaluation_consistent(version) -> None:
    """Assert that the stored threshold, predictions and metrics agree with the stored probabilities."""
    predictions = version.read("predictions").toPandas()
    validation = predictions[predictions.split == "validation"]
    threshold = brute_force.find_best_threshold(
        validation.actual, validation.probability
    )
    assert set(predictions.threshold) == {threshold}
    assert (predictions.prediction == (predictions.probability >= threshold)).all()
    metrics = collect_by_key(version.read("metrics"), "split")
    assert set(metrics) == set(predictions.split) == {"validation", "test"}
    for split, group in predictions.groupby("split"):
        assert metrics[split].roc_auc == pytest.approx(
            brute_force.roc_auc(group.actual, group.probability)
        )
        assert metrics[split].tp == (group.actual & group.prediction).sum()


@pytest.mark.parametrize("family", MODELS)
def test_run_saves_model_and_all_reports(spark, workspace, dataset, runs, family):
    run = runs[family]
    assert_evaluation_consistent(run)
    model = training.load_model(spark, f"{workspace}/runs/churn/{family}")
    rescored = model.predict(dataset.split("validation", "test")).select(*KEYS, "score")
    assert_rows_equal(
        rescored, run.read("predictions").select(*KEYS, "probability").collect(), rel=0
    )
    assert run.read("baseline_metrics").first().roc_auc == 0.5
    assert (
        run.read("feature_importance").count()
        == run.read("shapley_importance").count()
        == 7
    )
    for name in ("calibration", "deciles"):
        assert (
            sum(row.row_count for row in run.read(name).collect())
            == dataset.split("test").count()
        )


def test_logistic_run_matches_reference_fit_on_train_split(dataset, runs):
    rows = dataset.rows.join(
        runs["linear"].read("predictions"), [*KEYS, "split"], "left"
    ).toPandas()
    is_train = (rows.split == "train").to_numpy()
    y = rows.churn_label_180d.to_numpy()
    x = rows[list(DEFAULT_HORIZONS.features)].to_numpy(float)
    x = brute_force.standardise(x[is_train], x)
    weights = (is_train.sum() / 2 / np.bincount(y[is_train]))[y[is_train]]
    log_odds = brute_force.add_intercept(x) @ brute_force.logistic(
        x[is_train], y[is_train], weights
    )
    assert np.abs(rows.probability - 1 / (1 + np.exp(-log_odds))).max() < 1e-3


def test_comparison_reports_test_metrics_only_for_best_validation_model(
    comparison, runs
):
    rows = collect_by_key(comparison.read("comparison"), "model")
    best_model = max(rows, key=lambda model: rows[model].roc_auc)
    assert set(rows) == {"prior", *MODELS}
    assert (rows["prior"].roc_auc, rows["prior"].pr_auc) == (
        0.5,
        pytest.approx(rows["prior"].positive_rate),
    )
    assert [
        model for model, row in rows.items() if row.selected or row.test_roc_auc
    ] == [best_model]
    metrics = collect_by_key(comparison.read("metrics"), "run", "split", "metric")
    assert (
        rows[best_model].test_roc_auc
        == metrics[f"churn/{best_model}", "test", "roc_auc"].value
        > 0.7
    )


def test_list_runs_includes_settings_and_metrics(spark, workspace, runs, folder):
    listing = training.list_runs(
        spark, [f"{workspace}/runs/churn/{family}" for family in MODELS], folder
    )
    assert (
        collect_by_key(listing.read("settings"), "run", "setting")[
            runs["trees"].path, "leaves"
        ].value
        == "7"
    )
    metrics = collect_by_key(listing.read("metrics"), "run", "split", "metric")
    assert (
        metrics[runs["linear"].path, "test", "threshold"].value
        == runs["linear"].facts["threshold"]
    )


def test_ledger_scores_match_reference_fit_on_all_snapshots(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    features = list(DEFAULT_HORIZONS.features)
    train_pdf = run_sql(data_dir, retail_sql.TRAINING_SNAPSHOTS).df()
    scoring_pdf = run_sql(data_dir, retail_sql.CUSTOMER_FEATURES_AS_OF).df()
    x = train_pdf[features].to_numpy(float)
    y = train_pdf.churn_label_180d.to_numpy()
    beta = brute_force.logistic(
        brute_force.standardise(x, x), y, (len(y) / 2 / np.bincount(y))[y]
    )
    log_odds = (
        beta[0]
        + brute_force.standardise(x, scoring_pdf[features].to_numpy(float)) @ beta[1:]
    )
    expected = zip(scoring_pdf.customer_id, 1 / (1 + np.exp(-log_odds)))
    assert_rows_equal(plans.ledger_churn_scores(spark, data_dir), expected, rel=1e-3)


def test_routing_selects_saved_model_by_tenure(spark, workspace, dataset, runs):
    routing = {
        "cold_start_model": "runs/churn/linear",
        "primary_model": "runs/churn/trees",
        "cutoff_days": 90,
    }
    config = {
        "dataset": "datasets/churn",
        "output": "runs/churn/routed",
        "routing": routing,
    }
    version = training.evaluate_routed(spark, config, workspace)
    assert_evaluation_consistent(version)
    predictions = {
        family: collect_by_key(run.read("predictions"), *KEYS)
        for family, run in runs.items()
    }
    features = collect_by_key(dataset.rows, *KEYS)
    for key, row in collect_by_key(version.read("predictions"), *KEYS).items():
        family = "linear" if features[key].tenure_days <= 90 else "trees"
        assert row.probability == predictions[family][key].probability
    cold_start_count = dataset.split("test").where("tenure_days <= 90").count()
    assert version.facts["cold_start_test_rows"] == cold_start_count > 0


def test_every_test_prediction_is_explained(spark, workspace, dataset, runs):
    config = {"dataset": "datasets/churn", "output": "runs/churn/trees"}
    version = training.explain_predictions(spark, config, workspace)
    rows = version.read("contributions").toPandas()
    contributions = rows[list(DEFAULT_HORIZONS.features)]
    assert len(rows) == dataset.split("test").count()
    assert np.allclose(
        1 / (1 + np.exp(-rows.base_value - contributions.sum(axis=1))), rows.probability
    )
    assert (
        version.read("importance").where("rank = 1").first().feature
        == contributions.abs().mean().idxmax()
    )


def test_registered_run_reproduces_predictions_in_batch_scoring(
    spark, workspace, dataset, runs, folder
):
    register_run(spark, f"{workspace}/runs/churn/trees", f"{folder}/registry")
    version = batch_score(
        spark, dataset.split("test"), f"{folder}/scores", f"{folder}/registry"
    )
    scores = version.read("scores")
    expected = (
        runs["trees"]
        .read("predictions")
        .where("split = 'test'")
        .select(*KEYS, "probability")
    )
    assert_rows_equal(scores.select(*KEYS, "churn_score"), expected.collect(), rel=1e-4)


def test_tuning_ranks_trials_and_refits_with_best_settings(spark, workspace):
    search = {"trials": 4, "folds": 3, "space": {"trees": [2, 4], "max_depth": [1, 3]}}
    config = {
        "dataset": "datasets/churn",
        "output": "runs/tuned",
        "model": MODELS["trees"],
        "tuning": search,
    }
    version = training.tune_classifier(spark, config, workspace)
    trials = version.read("trials").orderBy("rank").collect()
    means = [row.mean_score for row in trials]
    assert len({(row.trees, row.max_depth) for row in trials}) == 4
    assert (
        means
        == sorted(means, reverse=True)
        == pytest.approx([np.mean(r.fold_scores) for r in trials])
    )
    best_settings = version.file("best_settings.json").read_json()
    assert (best_settings["trees"], best_settings["max_depth"]) == (trials[0].trees, 3)
    assert version.facts["settings"] == best_settings
    assert_evaluation_consistent(version)


def test_revenue_ridge_matches_the_normal_equations(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = load_table(spark, data_dir, "customer_months").distinct().toPandas()
    rows = rows.dropna(subset="future_revenue_180d")
    is_train = (rows.snapshot_date < DEPLOYMENT_DATE).to_numpy()
    y = rows.future_revenue_180d.to_numpy()
    x = rows[list(FEATURES)].to_numpy(float)
    segments = rows.segment.fillna(rows.segment[is_train].mode()[0]).to_numpy(str)
    x = np.column_stack(
        [
            brute_force.standardise(x[is_train], x),
            segments[:, None] == np.unique(segments[is_train]),
        ]
    )
    rows["prediction"] = brute_force.add_intercept(x) @ brute_force.ridge(
        x[is_train], y[is_train]
    )
    expected = rows[~is_train][[*KEYS, "future_revenue_180d", "prediction"]]
    assert_rows_equal(
        plans.train_revenue_ridge(spark, data_dir), expected.itertuples(index=False)
    )

    metrics = collect_by_key(plans.revenue_regression_metrics(spark, data_dir), "model")
    for model, predicted in {
        "mean": y[is_train].mean(),
        "ridge": expected.prediction,
    }.items():
        assert metrics[model].mae == pytest.approx(
            np.abs(y[~is_train] - predicted).mean()
        )


def test_bundled_configs_are_valid_and_unknown_model_type_raises(spark, folder):
    names = [
        file.name.removesuffix(".toml")
        for file in files("tillwise.configs").glob("*.toml")
    ]
    configs = [load_config(spark, name) for name in names]
    assert all(
        "routing" in config or ModelSettings.from_config(config["model"])
        for config in configs
    )
    assert len({config["output"] for config in configs}) == len(configs) == 12
    with pytest.raises(ValueError, match="Unknown model type"):
        training.train_classifier(spark, {"model": {"type": "forest"}}, folder)
