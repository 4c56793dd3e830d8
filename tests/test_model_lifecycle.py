"""Tests for tuning, monitoring, retraining and rolling back the ledger's logistic models."""

from dataclasses import asdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import collect_by_key, run_sql
from tillwise.errors import DataError
from tillwise.jobs.monitoring import monitor_saved_model
from tillwise.jobs.retraining import build_decision_table, retrain_monthly, roll_back
from tillwise.jobs.scoring import batch_score
from tillwise.models.contract import FeatureContract
from tillwise.models.registry import Registry
from tillwise.operators.snapshots import DEFAULT_HORIZONS
from tillwise.plans import training as plans
from tillwise.plans.retail_sql import TRAINING_SNAPSHOTS

FEATURES = list(DEFAULT_HORIZONS.features)
MONTHS = [date(2026, month, 1) for month in range(1, 6)]


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def snapshots(data_dir) -> pd.DataFrame:
    return run_sql(data_dir, TRAINING_SNAPSHOTS).df()


def compute_reference_churn_scores(
    train_df: pd.DataFrame, eval_df: pd.DataFrame
) -> np.ndarray:
    x = train_df[FEATURES].to_numpy(float)
    y = train_df.churn_label_180d.to_numpy()
    beta = brute_force.logistic(
        brute_force.standardise(x, x), y, (len(y) / 2 / np.bincount(y))[y]
    )
    return 1 / (
        1
        + np.exp(
            -beta[0]
            - brute_force.standardise(x, eval_df[FEATURES].to_numpy(float)) @ beta[1:]
        )
    )


def test_random_search_ranks_independent_trials_by_log_loss(spark, data_dir, snapshots):
    trials = plans.general_random_search(spark, data_dir).orderBy("rank").toPandas()
    assert (
        list(trials["rank"]) == list(range(1, 21))
        and trials.mean_log_loss.is_monotonic_increasing
    )
    assert trials.c.is_unique and 1e-4 <= trials.c.min() < 0.1 < trials.c.max() <= 100
    assert set(trials.class_weight) == {"balanced", "none"}

    train_df = snapshots[snapshots.snapshot_date <= "2011-01-01"].sample(
        frac=1, random_state=0
    )
    train_df = train_df.sort_values("propensity_label_30d", kind="stable")
    x = train_df[FEATURES].to_numpy(float)
    y = train_df.propensity_label_30d.to_numpy()
    for trial in trials.itertuples():
        losses = []
        for is_holdout in (np.arange(len(y)) % 5 == fold for fold in range(5)):
            x_scaled = brute_force.standardise(x[~is_holdout], x)
            y_train = y[~is_holdout]
            weights = (
                len(y_train) / 2 / np.bincount(y_train)
                if trial.class_weight == "balanced"
                else np.ones(2)
            )
            log_odds = brute_force.add_intercept(x_scaled) @ brute_force.logistic(
                x_scaled[~is_holdout], y_train, trial.c * weights[y_train]
            )
            losses.append(np.logaddexp(0, (1 - 2 * y) * log_odds)[is_holdout].mean())
        assert trial.mean_log_loss == pytest.approx(np.mean(trial.fold_log_loss))
        assert trial.mean_log_loss == pytest.approx(
            np.mean(losses), abs=0.005 + 25 / len(y)
        )


def test_ledger_model_monitoring_matches_reference_per_feature(
    spark, data_dir, snapshots
):
    metrics = collect_by_key(
        plans.monitor_ledger_model(spark, data_dir), "snapshot_date", "feature"
    )
    is_train = snapshots.snapshot_date <= "2011-01-01"
    mean_scores = (
        snapshots.assign(
            score=compute_reference_churn_scores(snapshots[is_train], snapshots)
        )
        .groupby("snapshot_date")
        .score.mean()
    )
    baseline = mean_scores[:"2011-01-01"]
    assert len(metrics) == 5 * 7
    for (day, feature), row in metrics.items():
        current, reference = (
            snapshots[snapshots.snapshot_date == str(day)][feature],
            snapshots[is_train][feature],
        )
        edges = np.sort(reference)[np.arange(1, 10) * (len(reference) - 1) // 10]
        current_dist, reference_dist = (
            np.maximum(np.bincount(edges.searchsorted(v), minlength=10) / len(v), 1e-6)
            for v in (current, reference)
        )
        assert (row.psi, row.default_rate) == pytest.approx(
            (
                (
                    (current_dist - reference_dist)
                    * np.log(current_dist / reference_dist)
                ).sum(),
                (current == 0).mean(),
            )
        )
        expected = mean_scores[str(day)], baseline.mean(), baseline.std()
        assert (row.mean_score, row.baseline_mean, row.baseline_sd) == pytest.approx(
            expected, abs=1e-3
        )
        assert (row.drifted, row.decayed) == (
            row.psi > 0.2,
            row.calibration_error > 0.05,
        )
        assert row.retrain or not row.decayed


def test_monthly_candidate_is_evaluated_against_live_version(
    spark, data_dir, snapshots
):
    decisions = (
        plans.retrain_and_promote(spark, data_dir).orderBy("holdout_date").collect()
    )
    assert [row.model_version for row in decisions] == [
        f"model_v{number}" for number in range(1, 6)
    ]
    live_version, train_dfs = None, {}
    for row in decisions:
        train_df = train_dfs[row.model_version] = snapshots[
            snapshots.snapshot_date < str(row.holdout_date)
        ]
        holdout_df = snapshots[snapshots.snapshot_date == str(row.holdout_date)]

        def auc(version: str, df: pd.DataFrame) -> float:
            return brute_force.roc_auc(
                df.churn_label_180d,
                compute_reference_churn_scores(train_dfs[version], df),
            )

        assert (row.train_rows, row.holdout_rows) == (len(train_df), len(holdout_df))
        assert row.roc_auc == pytest.approx(
            auc(row.model_version, holdout_df), abs=0.005
        )
        established_df = holdout_df[holdout_df.tenure_days > 90]
        auc_gain = live_version and auc(row.model_version, established_df) - auc(
            live_version, established_df
        )
        assert row.established_gain == pytest.approx(auc_gain, abs=0.005)
        segment_regressed = min(row.new_gain or 0, row.established_gain or 0) < 0
        assert row.promoted == (
            not live_version
            or (
                row.roc_auc >= 0.7
                and row.calibration_error <= 0.05
                and not segment_regressed
            )
        )
        live_version = row.model_version if row.promoted else live_version
        assert row.live_version == live_version


def test_live_version_reflects_promotions_rejections_and_rollbacks(
    spark, table, folder
):
    # Simulate concept drift: the feature-label relationship is inverted in April.
    rows = [
        (k, day, float(k % 10), int((k % 10 > 4) == (day < MONTHS[3])))
        for day in MONTHS[:4]
        for k in range(50)
    ]
    snapshots_df = table("customer_id int, snapshot_date date, x double, y int", rows)
    registry_path = f"{folder}/registry"
    config = {
        "model": {"type": "logistic"},
        "promotion": {"max_calibration_error": 1, "segments": {"odd": "x % 2 = 1"}},
    }
    retrain_args = (
        spark,
        snapshots_df,
        config,
        asdict(FeatureContract("y", ("x",))),
        registry_path,
        MONTHS[0],
    )
    assert retrain_monthly(*retrain_args).facts["candidate"] == "model_v3"
    assert retrain_monthly(*retrain_args) is None
    decisions = (
        build_decision_table(spark, registry_path)
        .select("odd_gain", "promoted", "live_version")
        .collect()
    )
    assert list(map(tuple, decisions)) == [
        (None, True, "model_v1"),
        (0, True, "model_v2"),
        (0, False, "model_v2"),
    ]
    assert (
        batch_score(
            spark, snapshots_df, f"{folder}/scores", registry_path, "live"
        ).facts["model_version"]
        == "model_v2"
    )

    roll_back(spark, registry_path, "model_v1", MONTHS[4])
    history = [Registry(spark, registry_path).live_version(day) for day in MONTHS]
    assert history == [None, "model_v1", "model_v2", "model_v2", "model_v1"]
    with pytest.raises(FileNotFoundError):
        roll_back(spark, registry_path, "model_v9", MONTHS[4])

    for _ in range(2):
        output = monitor_saved_model(
            spark, registry_path, snapshots_df, MONTHS[2], f"{folder}/figures", "live"
        )
    (april_row,) = output.read().collect()
    assert (
        april_row.model.endswith("model_v1")
        and april_row.decayed
        and april_row.retrain
        and not april_row.drifted
    )
    with pytest.raises(DataError, match="absent: x"):
        monitor_saved_model(
            spark, registry_path, snapshots_df.drop("x"), MONTHS[2], f"{folder}/figures"
        )
