from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.support import NAN, assert_rows_equal, collect_by_key
from tillwise.configs import load_config
from tillwise.errors import DataError
from tillwise.models import explain, tuning, wide_linear
from tillwise.models.contract import FeatureContract
from tillwise.models.model import Model, TrainingSet, class_weights, fit_model
from tillwise.models.preprocessing import Preprocessor
from tillwise.models.settings import ModelSettings
from tillwise.models.trees import Split
from tillwise.operators.splits import stratified_folds
from tillwise.session import session_settings

CLASSIFICATION_CONTRACT = FeatureContract(
    "y", ("a", "b", "flat"), ("c",), identifier_columns=("id",)
)
REGRESSION_CONTRACT = replace(
    CLASSIFICATION_CONTRACT, target="amount", target_type="continuous"
)
SMALL_BOOSTED_SETTINGS = ModelSettings(
    "boosted", trees=12, max_depth=3, learning_rate=0.2, row_fraction=0.8
)


@pytest.fixture
def sample(table):
    """Return a DataFrame, its encoded feature matrix, and binary and continuous targets.

    The data includes missing values, a constant column and a categorical column.
    """
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [rng.normal(50, 20, 400), rng.normal(size=400), np.full(400, 0.1)]
    )
    is_web = rng.random(400) < 0.4
    signal = (x[:, 0] - 60) / 8 + 0.3 * x[:, 1] + is_web
    y = (rng.random(400) < 1 / (1 + np.exp(-signal))).astype(int)
    amount = 100 + 30 * signal + rng.normal(0, 10, 400)
    x[::17, 1] = NAN
    rows = zip(range(400), *x.T, np.where(is_web, "web", "shop").tolist(), y, amount)
    df = table(
        "id int, a double, b double, flat double, c string, y int, amount double", rows
    )
    return (
        df,
        np.column_stack([brute_force.standardise(x, x), ~is_web, is_web]),
        y,
        amount,
    )


def scores(model: Model, df) -> np.ndarray:
    return np.ravel(model.predict(df).orderBy("id").select("score").collect())


@pytest.mark.usefixtures("any_group_size")
def test_preprocessor_uses_training_statistics_only(spark, table, folder):
    schema = "x double, flat double, empty double, c string"
    train_df = table(
        schema, [(1.0, 0.1, None, "y"), (2.0, 0.1, NAN, "x"), (NAN, None, None, None)]
    )
    preprocessor = Preprocessor.fit(train_df, ["x", "flat", "empty"], ["c"])
    test_df = table(schema, [(None, 2.1, 5.0, None), (2.0, NAN, 5.0, "X")])
    expected = [(0.0, 2.0, None, "x", [1, 0]), (1.5**0.5, 0.0, None, "X", [0, 0])]
    assert_rows_equal(preprocessor.transform(test_df), expected)
    with_vocabulary = preprocessor.listed(2)
    assert with_vocabulary.names(prefixed=True)[2:] == [
        "numeric__empty",
        "categorical__c_x",
        "categorical__c_y",
    ]
    assert (
        Preprocessor.load(spark, folder, with_vocabulary.save(folder))
        == with_vocabulary
    )
    assert_rows_equal(
        Preprocessor.load(spark, folder, preprocessor.save(folder)).transform(test_df),
        expected,
    )


@pytest.mark.parametrize("kind", ["logistic", "ridge"])
def test_high_cardinality_feature_is_encoded_fitted_and_explained(spark, kind):
    df = spark.range(20_000).selectExpr(
        "id", "concat('é', id % 5000) AS c", "int(id % 5000 % 3 = 0) AS y"
    )
    contract = FeatureContract(
        "y", (), ("c",), (), ("id",), "binary" if kind == "logistic" else "continuous"
    )
    model = fit_model(df, contract, ModelSettings(kind, penalty=0.01))
    assert len(model.estimator.weights) == 5_000
    assert model.predict(df).filter("abs(score - y) > 0.1").isEmpty()

    subset_df = df.filter("id < 3").selectExpr("id", "IF(id = 0, 'unseen', c) AS c")
    encoded = (
        subset_df.withColumn("indicators", model.preprocessor.array())
        .orderBy("id")
        .collect()
    )
    assert [sum(row.indicators) for row in encoded] == [0, 1, 1]
    assert model.preprocessor.names()[encoded[2].indicators.index(1)] == "c_é2"
    for row in explain.shapley_values(model, model.predict(subset_df), df).collect():
        raw_prediction = (
            np.log(row.score / (1 - row.score)) if kind == "logistic" else row.score
        )
        assert row.base_value + sum(row.contributions) == pytest.approx(raw_prediction)


@pytest.mark.parametrize("scheme", ["none", "balanced", "scale_positives"])
def test_logistic_model_matches_regularised_reference(sample, scheme):
    df, x, y, _ = sample
    weights_by_scheme = {
        "none": [1, 1],
        "balanced": 200 / np.bincount(y),
        "scale_positives": [1, 1 / y.mean() - 1],
    }
    beta = brute_force.logistic(x, y, np.array(weights_by_scheme[scheme])[y])
    model = fit_model(
        df, CLASSIFICATION_CONTRACT, ModelSettings("logistic", class_weight=scheme)
    )
    assert scores(model, df) == pytest.approx(
        1 / (1 + np.exp(-beta[0] - x @ beta[1:])), abs=1e-3
    )
    assert (
        model.feature_importance(df.sparkSession).filter("rank = 1").first().feature
        == "numeric__a"
    )


def test_ridge_model_matches_reference(sample):
    df, x, _, amount = sample
    expected = brute_force.add_intercept(x) @ brute_force.ridge(x, amount)
    assert scores(
        fit_model(df, REGRESSION_CONTRACT, ModelSettings("ridge")), df
    ) == pytest.approx(expected, rel=1e-9)


def test_wide_logistic_model_converges_and_has_additive_shap_values(
    spark, sample, folder, monkeypatch
):
    df, x, y, _ = sample
    step_multipliers = iter([30.0])
    original_newton_step = wide_linear._newton_step

    def overshoot_first_step(*args) -> list[float]:
        return (
            next(step_multipliers, 1.0) * np.array(original_newton_step(*args))
        ).tolist()

    monkeypatch.setattr(wide_linear, "_newton_step", overshoot_first_step)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        TrainingSet(df, CLASSIFICATION_CONTRACT, listed=1).fit(
            ModelSettings("logistic", "balanced")
        ).save(spark, folder)
    model = Model.load(spark, folder)
    beta = brute_force.logistic(x, y, (200 / np.bincount(y))[y])
    assert scores(model, df) == pytest.approx(
        1 / (1 + np.exp(-beta[0] - x @ beta[1:])), abs=1e-3
    )

    for row in explain.shapley_values(model, model.predict(df)).collect():
        assert row.base_value + sum(row.contributions) == pytest.approx(
            np.log(row.score / (1 - row.score))
        )
    importance = collect_by_key(model.feature_importance(spark), "feature")[
        "categorical__c"
    ].importance
    assert importance == pytest.approx((x[:, 3:] @ beta[4:]).std(), abs=2e-3)


def test_wide_ridge_model_matches_reference(sample):
    df, x, _, amount = sample
    model = TrainingSet(df, REGRESSION_CONTRACT, listed=None).fit(
        ModelSettings("ridge")
    )
    expected = brute_force.add_intercept(x) @ brute_force.ridge(x, amount)
    assert scores(model, df) == pytest.approx(expected, abs=1e-3 * amount.std())


def test_baselines_predict_the_training_mean(sample):
    df, _, y, amount = sample
    assert scores(
        fit_model(df, CLASSIFICATION_CONTRACT, ModelSettings("prior")), df
    ) == pytest.approx(y.mean())
    assert scores(
        fit_model(df, REGRESSION_CONTRACT, ModelSettings("prior")), df
    ) == pytest.approx(amount.mean())


def test_boosted_classifier_generalises_reloads_and_has_additive_shap_values(
    spark, sample, folder
):
    df, _, y, _ = sample
    model = fit_model(
        df.filter("id < 300"), CLASSIFICATION_CONTRACT, SMALL_BOOSTED_SETTINGS
    )
    predictions = scores(model, df)
    assert brute_force.roc_auc(y[300:], predictions[300:]) > 0.85
    refitted = fit_model(
        df.filter("id < 300").repartition(5),
        CLASSIFICATION_CONTRACT,
        SMALL_BOOSTED_SETTINGS,
    )
    assert (scores(refitted, df) == predictions).all()
    model.save(spark, folder)
    reloaded = Model.load(spark, folder)
    assert (scores(reloaded, df) == predictions).all()

    importance = reloaded.feature_importance(spark).collect()
    assert importance[0].feature == "numeric__a"
    assert sum(row.importance for row in importance) == pytest.approx(1)
    shap_rows = explain.shapley_values(reloaded, df).orderBy("id").collect()
    totals = [row.base_value + sum(row.contributions) for row in shap_rows]
    assert totals == pytest.approx(np.log(predictions / (1 - predictions)))


def test_boosted_regressor_outperforms_mean_baseline_on_holdout(sample):
    df, _, _, amount = sample
    predictions = scores(
        fit_model(df.filter("id < 300"), REGRESSION_CONTRACT, SMALL_BOOSTED_SETTINGS),
        df,
    )
    assert np.std((predictions - amount)[300:]) < 0.4 * amount.std()


def test_rejects_invalid_settings_and_training_data(sample):
    df = sample[0]
    with pytest.raises(ValueError, match="Unknown model type"):
        ModelSettings("forest")
    with pytest.raises(ValueError, match="Unknown model settings: depht"):
        ModelSettings.from_config({"type": "boosted", "depht": 3})
    with pytest.raises(ValueError, match="cannot fit a binary"):
        fit_model(df, CLASSIFICATION_CONTRACT, ModelSettings("ridge"))
    with pytest.raises(DataError, match="absent: b"):
        fit_model(df.drop("b"), CLASSIFICATION_CONTRACT, ModelSettings("logistic"))
    with pytest.raises(DataError, match="both classes"):
        class_weights("balanced", rows=5, positives=5)


def test_settings_accept_xgboost_and_sklearn_aliases(spark, folder):
    pytest.importorskip("yaml")
    Path(folder, "model.yaml").write_text(
        "model: {type: xgboost, n_estimators: 12, max_depth: 3, learning_rate: 0.2, subsample: 0.8,"
        " reg_lambda: 1.0, min_child_weight: 5, balance_classes: true}"
    )
    settings = ModelSettings.from_config(
        load_config(spark, f"{folder}/model.yaml")["model"]
    )
    assert settings == replace(
        SMALL_BOOSTED_SETTINGS,
        class_weight="scale_positives",
        leaf_penalty=1,
        min_leaf_hessian=5,
    )
    linear_settings = ModelSettings.from_config(
        {"type": "logistic_regression", "C": 0.1, "class_weight": None}
    )
    assert linear_settings == ModelSettings("logistic", penalty=10)
    assert tuning.parse_search_space({"C": [0.1, 2], "n_estimators": [5]}) == {
        "penalty": [10, 0.5],
        "trees": [5],
    }


def test_max_leaves_uses_stricter_of_leaf_and_depth_limits():
    limits = [(7, -1), (15, -1), (63, 4), (-1, 3)]
    max_leaves = [
        ModelSettings("boosted", leaves=leaves, max_depth=depth).most_leaves
        for leaves, depth in limits
    ]
    assert max_leaves == [7, 15, 16, 8]


def test_linear_shap_values_are_additive_and_rank_strongest_feature_first(
    spark, sample, folder
):
    df = sample[0]
    fit_model(df, CLASSIFICATION_CONTRACT, ModelSettings("logistic")).save(
        spark, folder
    )
    model = Model.load(spark, folder)
    shap_df = explain.shapley_values(
        model, model.predict(df), background=df.filter("id < 100")
    )
    for row in shap_df.collect():
        assert row.base_value + sum(row.contributions) == pytest.approx(
            np.log(row.score / (1 - row.score))
        )
    ranking = explain.shapley_importance(shap_df, model).orderBy("rank").collect()
    assert (ranking[0].feature, ranking[-1].feature) == ("a", "flat")


def test_tree_shap_values_match_brute_force_permutations(spark, table, folder):
    rng = np.random.default_rng(3)

    def build_tree(depth: int):
        if not depth or rng.random() < 0.15:
            return rng.normal()
        return Split(
            int(rng.integers(4)),
            int(rng.integers(5)),
            build_tree(depth - 1),
            build_tree(depth - 1),
        )

    trees = [0.25, *(build_tree(depth) for depth in (1, 3, 5, 6))]
    feature_names = list("abcd")
    x = rng.integers(0, 6, (30, 4)).astype(float)
    df = table(
        "id int, a double, b double, c double, d double",
        [(i, *row) for i, row in enumerate(x)],
    )
    Model.of_trees(feature_names, trees).save(spark, folder)
    model = Model.load(spark, folder)
    shap_df = explain.shapley_values(
        model, model.predict(df), background=df.filter("id < 12")
    )
    for row in shap_df.collect():
        base_value, contributions = brute_force.compute_tree_shap(
            trees, x[:12], x[row.id]
        )
        assert [row.base_value, *row.contributions] == pytest.approx(
            [base_value, *contributions]
        )
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-base_value - contributions.sum()))
        )


def test_only_linear_and_tree_models_can_be_explained(sample):
    with pytest.raises(TypeError, match="Only linear and tree"):
        explain.shapley_values(
            fit_model(sample[0], CLASSIFICATION_CONTRACT, ModelSettings("prior")),
            sample[0],
        )


def test_sampled_settings_are_unique_deterministic_and_within_search_space():
    space = {"trees": [10, 20, 30], "leaves": [7, 15, 31], "learning_rate": [0.01, 0.1]}
    candidates = tuning.sample_settings(SMALL_BOOSTED_SETTINGS, space, 8)
    assert len(set(candidates)) == 8
    assert all(
        getattr(settings, name) in space[name]
        for settings in candidates
        for name in space
    )
    assert candidates == tuning.sample_settings(SMALL_BOOSTED_SETTINGS, space, 8)
    assert len(tuning.sample_settings(SMALL_BOOSTED_SETTINGS, space, 100)) == 18


def test_bundled_tuning_config_samples_every_search_space_value(spark):
    config = load_config(spark, "churn_boosted_tuned")
    space = tuning.parse_search_space(config["tuning"]["space"])
    candidates = tuning.sample_settings(
        ModelSettings.from_config(config["model"]), space, 20
    )
    assert len(set(candidates)) == 20
    assert all(
        {getattr(settings, name) for settings in candidates} == set(space[name])
        for name in space
    )


def test_independent_sampling_follows_configured_distributions():
    space = tuning.parse_search_space(
        {
            "C": {"distribution": "log_uniform", "low": 0.01, "high": 10},
            "subsample": {"distribution": "uniform", "low": 0.5, "high": 1},
            "max_depth": {"distribution": "integers", "low": 2, "high": 4},
            "trees": [10, 20],
        }
    )
    candidates = tuning.sample_settings(
        SMALL_BOOSTED_SETTINGS, space, 2_000, "independent"
    )
    assert len({settings.penalty for settings in candidates}) == 2_000
    exponents = np.log10([1 / settings.penalty for settings in candidates])
    assert np.quantile(exponents, [0, 0.5, 1]) == pytest.approx([-2, -0.5, 1], abs=0.1)
    assert np.mean([settings.row_fraction for settings in candidates]) == pytest.approx(
        0.75, abs=0.02
    )
    assert len({(settings.max_depth, settings.trees) for settings in candidates}) == 6


def test_rejects_unknown_settings_distributions_and_scorers(sample):
    with pytest.raises(ValueError, match="Unknown model settings: depht"):
        tuning.parse_search_space({"depht": [1]})
    with pytest.raises(ValueError, match="Unknown distribution"):
        tuning.parse_search_space(
            {"C": {"distribution": "normal", "low": 0, "high": 1}}
        )
    with pytest.raises(ValueError, match="Unknown scoring"):
        tuning.cross_validate(
            sample[0], CLASSIFICATION_CONTRACT, [SMALL_BOOSTED_SETTINGS], scoring="luck"
        )


def test_cross_validation_shared_fit_matches_separate_fit(sample):
    df, _, y, _ = sample
    candidates = tuning.sample_settings(SMALL_BOOSTED_SETTINGS, {"trees": [2, 5]}, 2)
    trials = tuning.cross_validate(df, CLASSIFICATION_CONTRACT, candidates, folds=2)
    assert trials[0].mean_score >= trials[1].mean_score
    fewest_trees_trial = min(trials, key=lambda trial: trial.settings.trees)
    folds_df = stratified_folds(df, "y", ["id"], 2, SMALL_BOOSTED_SETTINGS.seed)
    model = fit_model(
        folds_df.filter("fold = 0"),
        CLASSIFICATION_CONTRACT,
        fewest_trees_trial.settings,
    )
    labels, predictions = zip(
        *model.predict(folds_df.filter("fold = 1")).select("y", "score").collect()
    )
    assert fewest_trees_trial.fold_scores[1] == pytest.approx(
        brute_force.roc_auc(labels, predictions)
    )


def test_cross_validation_ranks_over_regularised_model_last(sample):
    candidates = tuning.sample_settings(
        ModelSettings("logistic"), {"penalty": [1.0, 1e6]}, 20
    )
    trials = tuning.cross_validate(
        sample[0],
        CLASSIFICATION_CONTRACT,
        candidates,
        folds=2,
        scoring="f1",
        group="id",
    )
    assert [trial.settings.penalty for trial in trials] == [1.0, 1e6]
