"""The training queries with the bundled, full-size configurations. Each model is fitted only once."""

import threading
from collections import defaultdict
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import run_sql
from tillwise.models.model import TrainingSet
from tillwise.operators.snapshots import KEYS, DEFAULT_HORIZONS
from tillwise.plans import retail, retail_sql
from tillwise.plans import training as plans
from tillwise.session import run_concurrently

FEATURES = list(DEFAULT_HORIZONS.features)
QUERIES = (
    plans.tune_churn_boosted,
    plans.compare_model_families,
    plans.configured_boosted_trees,
    plans.train_revenue_boosted,
    plans.train_churn_boosted,
    plans.train_propensity_boosted,
    plans.train_propensity_logistic,
    plans.churn_feature_importance,
    plans.boosted_churn_explanations,
)


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict[str, pd.DataFrame]:
    fit = TrainingSet.fit
    models = {}
    locks = defaultdict(threading.Lock)

    def fit_once(rows: TrainingSet, settings):
        key = rows.contract, settings
        with locks[key]:
            if key not in models:
                models[key] = fit(rows, settings)
        return models[key]

    def run(query) -> tuple[str, pd.DataFrame]:
        return query.__name__, query(spark, data_dir).toArrow().to_pandas(
            date_as_object=False
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TrainingSet, "fit", fit_once)
        return dict(run_concurrently(spark, [partial(run, query) for query in QUERIES]))


@pytest.fixture(scope="module")
def datasets(data_dir) -> dict[str, pd.DataFrame]:
    statements = {
        "churn": retail_sql.CHURN_DATASET,
        "propensity": retail_sql.PROPENSITY_DATASET,
    }
    return {
        target: run_sql(data_dir, sql)
        .df()
        .rename(columns={retail.TARGETS[target]: "label"})
        for target, sql in statements.items()
    }


def fit_reference_logistic(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The coefficients of the balanced logistic model, and every row's probability."""
    is_train = (rows.split == "train").to_numpy()
    x = rows[FEATURES].to_numpy(float)
    y = rows.label.to_numpy()
    x = brute_force.standardise(x[is_train], x)
    weights = is_train.sum() / 2 / np.bincount(y[is_train])
    beta = brute_force.logistic(x[is_train], y[is_train], weights[y[is_train]])
    return beta[1:], 1 / (1 + np.exp(-brute_force.add_intercept(x) @ beta))


@pytest.mark.parametrize(
    "model", ["churn_boosted", "propensity_boosted", "propensity_logistic"]
)
def test_classifiers_decide_every_later_row_at_the_best_threshold(
    results, datasets, model
):
    target, family = model.split("_")
    predicted = results[f"train_{model}"]
    rows = datasets[target]
    assert list(predicted) == [
        *KEYS,
        "split",
        "actual",
        "probability",
        "threshold",
        "prediction",
    ]
    both = rows.assign(best=fit_reference_logistic(rows)[1]).merge(
        predicted, on=[*KEYS, "split"], validate="1:1"
    )
    assert len(both) == len(predicted) == (rows.split != "train").sum()
    assert (both.actual == both.label).all() and both.probability.between(0, 1).all()
    assert (both.groupby(FEATURES).probability.nunique() == 1).all()

    validation = both[both.split == "validation"]
    test = both[both.split == "test"]
    assert set(both.threshold) == {
        brute_force.find_best_threshold(validation.actual, validation.probability)
    }
    assert (both.prediction == (both.probability >= both.threshold)).all()
    by_recency = brute_force.roc_auc(
        test.actual, test.recency_days * (1 if target == "churn" else -1)
    )
    assert brute_force.roc_auc(test.actual, test.probability) >= by_recency - 0.03
    if family == "logistic":
        assert (both.probability - both.best).abs().max() < 0.005


def test_boosted_revenue_beats_the_training_mean(results, data_dir):
    predicted = results["train_revenue_boosted"]
    sql = "SELECT DISTINCT customer_id, snapshot_date, future_revenue_180d AS revenue FROM customer_months"
    rows = run_sql(data_dir, sql).df().dropna()
    both = rows.merge(predicted, on=list(KEYS), validate="1:1")
    is_train = rows.snapshot_date < "2026-01-01"
    assert list(predicted) == [*KEYS, "actual", "prediction"]
    assert (
        len(both) == len(predicted) == (~is_train).sum()
        and (both.actual == both.revenue).all()
    )
    baseline = np.linalg.norm(both.actual - rows.revenue[is_train].mean())
    assert np.linalg.norm(both.actual - both.prediction) <= 0.95 * baseline


def test_importances_are_coefficients_or_shares_of_gain(results, datasets):
    names = [f"numeric__{feature}" for feature in FEATURES]
    by_model = dict(
        list(results["churn_feature_importance"].set_index("feature").groupby("model"))
    )
    assert list(results["churn_feature_importance"]) == [
        "model",
        "feature",
        "importance",
        "rank",
    ]
    for rows in by_model.values():
        assert sorted(rows["rank"][names]) == list(range(1, 8))
        assert rows.sort_values("rank").importance.abs().is_monotonic_decreasing
    coefficients, shares = (
        by_model[model].importance[names].to_numpy()
        for model in ("logistic", "boosted")
    )
    assert coefficients == pytest.approx(
        fit_reference_logistic(datasets["churn"])[0], abs=0.02
    )
    assert shares.min() >= 0 and shares.sum() == pytest.approx(1)


def test_contributions_add_up_to_each_test_prediction(results):
    rows = results["boosted_churn_explanations"]
    predictions = rows.groupby(list(KEYS))
    log_odds = predictions.base_value.first() + predictions.contribution.sum()
    expected = (
        results["train_churn_boosted"]
        .query("split == 'test'")
        .set_index(list(KEYS))
        .sort_index()
    )
    assert (predictions.feature.nunique() == 7).all() and log_odds.index.equals(
        expected.index
    )
    assert np.allclose(1 / (1 + np.exp(-log_odds)), expected.probability)
    features = rows.assign(size=rows.contribution.abs()).groupby("rank")
    assert np.allclose(features["size"].mean(), features.mean_abs_contribution.first())
    assert features["size"].mean().is_monotonic_decreasing


def test_families_are_compared_on_validation_and_only_the_winner_on_test(
    results, datasets
):
    assert len(results["compare_model_families"]) == 8
    for target, table in (
        results["compare_model_families"].set_index("model").groupby("target")
    ):
        validation = (
            datasets[target]
            .assign(best=fit_reference_logistic(datasets[target])[1])
            .query("split == 'validation'")
        )
        assert (table.validation_rows == len(validation)).all()
        assert (table.roc_auc.prior, table.pr_auc.prior) == pytest.approx(
            (0.5, validation.label.mean())
        )
        logistic = brute_force.roc_auc(validation.label, validation.best)
        assert table.roc_auc.logistic == pytest.approx(logistic, abs=0.005)
        assert (
            table.roc_auc[["boosted_leaves", "boosted_shallow"]].min()
            >= logistic - 0.03
        )
        winner = [table.roc_auc.idxmax()]
        assert (
            list(table.index[table.selected])
            == list(table.test_roc_auc.dropna().index)
            == winner
        )


def test_the_search_ranks_twenty_settings_and_its_best_rivals_recency(
    results, datasets
):
    trials = results["tune_churn_boosted"].sort_values("rank")
    train = datasets["churn"].query("split == 'train'")
    settings = ["trees", "leaves", "max_depth", "learning_rate", "min_leaf_rows"]
    assert list(trials) == ["rank", *settings, "fold_auc", "mean_auc"]
    assert (
        list(trials["rank"]) == list(range(1, 21))
        and not trials.duplicated(settings).any()
    )
    assert np.allclose(
        np.stack(trials.fold_auc).reshape(20, 5).mean(axis=1), trials.mean_auc
    )
    assert trials.mean_auc.is_monotonic_decreasing
    assert (
        trials.mean_auc.max()
        >= brute_force.roc_auc(train.label, train.recency_days) - 0.01
    )


def test_published_trees_can_be_audited_against_the_training_rows_and_scored_from(
    results, datasets
):
    rows = datasets["churn"]
    is_train, is_test = ((rows.split == name).to_numpy() for name in ("train", "test"))
    columns = {name: rows[name].to_numpy(float) for name in FEATURES}
    labels = rows.label.to_numpy()
    weights = is_train * (is_train.sum() / 2 / np.bincount(labels[is_train]))[labels]
    for model, nodes in results["configured_boosted_trees"].groupby("model"):
        log_odds = np.zeros(len(rows))
        penalty = {"leafwise": 0, "shallow": 1}[model]
        for _, tree in nodes.sort_values("node").groupby("tree"):
            p = 1 / (1 + np.exp(-log_odds))
            reaching = {1: np.ones(len(rows), bool)}
            amounts = np.array(
                [is_train, weights * (p - labels), weights * p * (1 - p)]
            )
            for node in tree.itertuples():
                own = reaching[node.node]
                if model == "leafwise":
                    assert np.allclose(
                        amounts @ own,
                        [node.row_count, node.gradient, node.hessian],
                        0,
                        1e-6,
                    )
                if node.feature is None:
                    log_odds[own] += node.value
                else:
                    yes = columns[node.feature] <= node.threshold
                    reaching |= {
                        2 * node.node: own & yes,
                        2 * node.node + 1: own & ~yes,
                    }
        assert np.allclose(
            nodes.value, -0.05 * nodes.gradient / (nodes.hessian + penalty)
        )
        assert set(nodes.tree) == set(range(1, 201))
        if model == "leafwise":
            assert (
                set(nodes.groupby("tree").size()) == {29}
                and nodes.row_count.min() >= 10
            )
        else:
            assert nodes.node.max() < 16 and nodes.hessian.min() >= 5
        by_recency = brute_force.roc_auc(
            labels[is_test], columns["recency_days"][is_test]
        )
        assert (
            brute_force.roc_auc(labels[is_test], log_odds[is_test]) >= by_recency - 0.03
        )
