import numpy as np
import pytest

from tests import brute_force
from tests.support import NAN, assert_rows_equal, collect_by_key
from tillwise.operators import metrics

SCORED_SCHEMA = "label int, score double"


def generate_noisy_scores(size: int, places: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(size)
    scores = rng.random(size).round(places)
    return (rng.random(size) < scores).astype(int), scores


@pytest.mark.usefixtures("any_group_size")
def test_classification_metrics_match_reference_with_tied_scores(table):
    labels, scores = generate_noisy_scores(300, places=2)
    scored_df = table(SCORED_SCHEMA, zip(labels, scores))
    levels = metrics.ScoreLevels(scored_df)
    actual = levels.classification_metrics(0.5).first()
    assert actual.roc_auc == pytest.approx(brute_force.roc_auc(labels, scores))
    assert actual.pr_auc == pytest.approx(brute_force.average_precision(labels, scores))
    assert actual.precision == pytest.approx(labels[scores >= 0.5].mean())
    assert actual.recall == pytest.approx((scores[labels == 1] >= 0.5).mean())
    assert metrics.best_threshold(scored_df) == brute_force.find_best_threshold(
        labels, scores
    )

    points = levels.curves().orderBy("point").collect()
    assert [row.point for row in points] == list(range(len(set(scores)) + 1))
    auc = np.trapezoid(
        [row.recall for row in points], [row.false_positive_rate for row in points]
    )
    assert auc == pytest.approx(actual.roc_auc)


def test_average_precision_is_not_interpolated(table):
    levels = metrics.ScoreLevels(
        table(SCORED_SCHEMA, [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)])
    )
    assert_rows_equal(levels.average_precision(), [(5 / 6,)])
    assert_rows_equal(levels.roc_auc(), [(4, 0.75)])


def test_classification_metrics_handle_ties_and_single_class_groups(table):
    rows = [("tied", 1, 0.2), ("tied", 0, 0.2), ("ones", 1, 0.9), (None, 0, 0.9)]
    metrics_df = metrics.ScoreLevels(
        table(f"g string, {SCORED_SCHEMA}", rows), ["g"]
    ).classification_metrics()
    expected = [
        ("tied", 1, 0, 1, 0, 0.0, 0.0, 0.0, 0.5, 0.5),
        ("ones", 0, 0, 0, 1, 1.0, 1.0, 1.0, None, 1.0),
        (None, 0, 1, 0, 0, 0.0, 0.0, 0.0, None, None),
    ]
    assert_rows_equal(metrics_df, expected)


def test_labelled_scores_exclude_unknown_labels_and_missing_scores(table):
    rows = [(1, 0.5, NAN), (-1, 0.5, 0.5), (None, 0.5, 0.5), (0, None, 0.1)]
    df = table("y int, a double, b double", rows)
    scored_df = metrics.labelled_scores(df, {"first": "a", "second": "b"}, "y")
    assert_rows_equal(scored_df, [(1, "first", 0.5), (0, "second", 0.1)])


def test_thresholds_are_inclusive_and_ties_select_lowest_threshold(table):
    on_grid_df = table(
        SCORED_SCHEMA, [(1, percent / 100) for percent in range(-20, 120)]
    )
    sweep = collect_by_key(metrics.threshold_sweep(on_grid_df), "threshold")
    assert {t: row.tp for t, row in sweep.items()} == {
        p / 100: 120 - p for p in range(5, 96)
    }
    assert metrics.best_threshold(table(SCORED_SCHEMA, [(0, 0.29), (1, 0.8)])) == 0.3


@pytest.mark.parametrize(("size", "places"), [(1, 2), (7, 2), (91, 6), (200, 1)])
def test_calibration_bins_use_quantile_edges(table, size, places):
    labels, scores = generate_noisy_scores(size, places)
    edges = np.sort(scores)[[k * (size - 1) // 10 for k in range(1, 10)]]
    bins = 1 + (edges < scores[:, None]).sum(axis=1)
    expected = [
        (
            int(b),
            int((bins == b).sum()),
            scores[bins == b].mean(),
            labels[bins == b].mean(),
        )
        for b in set(bins)
    ]
    assert_rows_equal(
        metrics.ScoreLevels(
            table(SCORED_SCHEMA, zip(labels, scores))
        ).calibration_table(),
        expected,
    )


@pytest.mark.usefixtures("any_group_size")
def test_deciles_order_tied_scores_by_tiebreaker_columns(table):
    rows = [("thirteen", i, int(i > 9), 0.5) for i in range(13)] + [
        ("single", 0, 1, 0.5)
    ]
    deciles_df = metrics.decile_table(
        table(f"g string, id int, {SCORED_SCHEMA}", rows), ["id"], ["g"]
    )
    deciles = deciles_df.orderBy("decile").collect()
    assert [row.row_count for row in deciles] == [2, 1, 1, 1, 1, 2, 1, 1, 1, 2]
    assert [row.cumulative_positives for row in deciles] == [2] + [3] * 9
    assert deciles[0].lift == pytest.approx(13 / 3)
    assert (
        deciles[-1].cumulative_capture_rate,
        deciles[-1].cumulative_population_rate,
    ) == (1, 1)


def test_regression_metrics_with_zero_and_constant_actuals(table):
    rows = [("a", 0.0, 10.0), ("a", 0.0, 5.0), ("a", 100.0, 90.0), ("zero", 0.0, 2.0)]
    metrics_df = metrics.regression_metrics(
        table("g string, actual double, prediction double", rows), ["g"]
    )
    expected = [
        ("a", 3, 75**0.5, 25 / 3, 1 - 225 / (20_000 / 3), 0.25),
        ("zero", 1, 2.0, 2.0, None, None),
    ]
    assert_rows_equal(metrics_df, expected)


def test_model_selection_ignores_test_set_and_prefers_simpler_model_on_tie(table):
    aucs_by_model = {"simple": (0.8, 0.6), "complex": (0.8, 0.9), "lucky": (0.7, 0.99)}
    rows = [
        (model, split, 1, 1, 1, 1, auc, 0.5)
        for model, split_aucs in aucs_by_model.items()
        for split, auc in zip(("validation", "test"), split_aucs)
    ]
    schema = "model string, split string, tn int, fp int, fn int, tp int, roc_auc double, pr_auc double"
    result_df = metrics.select_model(table(schema, rows), list(aucs_by_model)).select(
        "model", "selected", "test_roc_auc"
    )
    assert_rows_equal(
        result_df,
        [("simple", True, 0.6), ("complex", False, None), ("lucky", False, None)],
    )
