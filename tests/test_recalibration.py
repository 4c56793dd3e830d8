from datetime import date

import numpy as np
import pytest

from tests.support import NAN, assert_rows_equal, collect_by_key
from tillwise.jobs.monitoring import recalibrate_scores
from tillwise.operators.recalibration import calibrate, fit_calibration_maps


@pytest.mark.usefixtures("any_group_size")
def test_calibration_map_matches_linearly_interpolated_isotonic_regression(table):
    rng = np.random.default_rng(0)
    scores = rng.integers(5, 60, 400) / 64
    labels = (rng.random(400) < scores**2).astype(int)
    levels = np.unique(scores)
    intervals = [(a, b) for a in levels for b in levels[levels >= a]]
    means = {(a, b): labels[(a <= scores) & (scores <= b)].mean() for a, b in intervals}
    fitted = [
        max(min(means[a, b] for b in levels[k:]) for a in levels[: k + 1])
        for k in range(len(levels))
    ]
    test_scores = np.arange(257) / 256
    maps_df = fit_calibration_maps(
        table("score double, label int", zip(scores, labels))
    )
    expected = zip(test_scores, [400] * 257, np.interp(test_scores, levels, fitted))
    assert_rows_equal(
        calibrate(table("score double", zip(test_scores)), maps_df), expected
    )


def test_recalibration_fits_on_prior_months_only_and_saves_maps(spark, table, folder):
    rows = [
        (1, date(2025, 9, 30), 1, 0.2),
        (1, date(2025, 10, 1), 0, 0.2),
        *[(2, date(2025, 12, 31), 1, 0.6)] * 2,
        (3, date(2025, 12, 1), -1, 0.4),
        (1, date(2026, 1, 1), 0, 0.3),
        (2, date(2026, 1, 15), None, 0.9),
        (3, date(2026, 1, 1), 1, NAN),
        (1, date(2026, 6, 1), 1, 0.5),
    ]
    snapshots_df = table(
        "customer_id long, snapshot_date date, churn_label_180d int, live_score double",
        rows,
    )
    run = recalibrate_scores(spark, snapshots_df, folder, date(2026, 1, 1), ["live"])
    expected = [(0.3, 2, 0.25), (0.9, 2, 1.0), (0.5, 0, None)]
    assert_rows_equal(
        run.read("scores").select("score", "fit_rows", "calibrated_score"), expected
    )
    errors = collect_by_key(run.read("errors"), "snapshot_date")[date(2026, 1, 1)]
    assert (errors.error_before, errors.error_after) == pytest.approx((0.3, 0.25))

    january_map_df = run.read("maps").filter("snapshot_date = '2026-01-01'")
    new_scores_df = table("score double", [(0.5,), (None,)])
    assert_rows_equal(
        calibrate(new_scores_df, january_map_df), [(0.5, 2, 0.75), (None, 2, None)]
    )
