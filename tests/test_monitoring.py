import math
from datetime import date

import pytest

from tests.support import NAN, assert_matches_sql, assert_rows_equal, collect_by_key
from tillwise.jobs.monitoring import decide_promotion, evaluate_scores, monitor_model
from tillwise.operators import monitoring
from tillwise.plans import monitoring_sql
from tillwise.sources.tables import load_table

MONTHS = [date(2026, month, 1) for month in range(1, 7)]


def test_feature_drift_for_stable_shifted_and_previously_missing_features(table):
    rows = [(MONTHS[0], float(i), float(i), NAN) for i in range(10)]
    rows += [(MONTHS[1], float(i), 99.0, 1.0) for i in range(10)]
    df = table("m date, stable double, moved double, unseen double", rows)
    shifted_psi = 0.9 * math.log(10) + 9 * (1e-6 - 0.1) * math.log(1e-5)
    unseen_psi = 2 * (1 - 1e-6) * math.log(1e6)
    drift_df = monitoring.feature_drift(
        df, ["stable", "moved", "unseen"], "m", MONTHS[1]
    ).drop("m")
    assert_rows_equal(
        drift_df,
        [
            ("stable", 0.0, False),
            ("moved", shifted_psi, True),
            ("unseen", unseen_psi, True),
        ],
    )


def test_score_shift_requires_nonzero_baseline_variance(table):
    series = {
        "varies": [0.1, 0.2, 0.3, 0.5],
        "flat": [0.2, 0.2, 0.2, 0.5],
        "new": [None] * 3 + [0.5],
    }
    rows = [
        (g, m, s) for g, scores in series.items() for m, s in zip(MONTHS, scores) if s
    ]
    shift_df = monitoring.score_shift(
        table("g string, m date, score double", rows), "m", MONTHS[3], ["g"]
    )
    expected = [("varies", 3.0, True), ("flat", None, None), ("new", None, None)]
    assert_rows_equal(shift_df.select("g", "z", "shifted"), expected)


def test_feature_health_alert_is_sustained_only_when_same_rate_stays_high(table):
    values = [(1.0, "web"), (None, ""), (NAN, None), (None, "Web "), (1.0, "web")]
    df = table(
        "m date, x double, c string",
        [(month, *row) for month, row in zip(MONTHS, values)],
    )
    health = collect_by_key(
        monitoring.feature_health(df, ["x"], ["c"], "m", MONTHS[1]), "feature", "m"
    )
    assert [key for key, row in health.items() if row.sustained] == [("x", MONTHS[3])]
    assert [health["c", month].new_categories for month in MONTHS[1:5]] == [
        [""],
        [],
        ["Web "],
        [],
    ]
    assert health["c", MONTHS[1]].default_rate == 1


def test_empty_cohorts_and_routing_thresholds_are_reported(table):
    scored_df = table(
        "customer_id int, model string, label int, score double", [(1, "a", 1, 0.5)]
    )
    metrics_df = monitoring.cold_start_metrics(
        scored_df, table("customer_id int", [(1,), (1,)]), ["a"]
    )
    assert_rows_equal(
        metrics_df,
        [("a", "seen", 1, 1, None), ("a", "new", 0, 0, None), ("a", "all", 1, 1, None)],
    )
    empty_df = table("tenure_days double, a double, b double, y int", [])
    sweep_df = monitoring.routing_threshold_sweep(empty_df, "a", "b", "y", [0, 30])
    assert_rows_equal(sweep_df, [(0, 0, None, False), (30, 0, None, False)])


def test_segment_regression_or_empty_input_blocks_promotion(table):
    rows = [("big", 1, 0.99, 0.6), ("big", 0, 0.01, 0.7)] * 20 + [
        ("pure", 1, 0.99, 0.5)
    ]
    regressed_rows = [("small", 1, 0.4, 0.9), ("small", 0, 0.5, 0.1)]

    def get_failed_criteria(rows) -> list[tuple]:
        df = table("segment string, y int, new double, old double", rows)
        criteria = monitoring.evaluate_promotion_criteria(
            df, "new", "old", "y", "segment"
        ).collect()
        assert {row.promote for row in criteria} == {
            all(row.passed for row in criteria)
        }
        return sorted((row.criterion, row.scope) for row in criteria if not row.passed)

    assert get_failed_criteria(rows) == []
    assert get_failed_criteria(rows + regressed_rows) == [("segment_auc", "small")]
    assert get_failed_criteria([]) == [("calibration", "all"), ("min_auc", "all")]


@pytest.fixture
def extract(spark, data_root):
    return load_table(spark, f"{data_root}/sf0.001", "customer_months")


def test_logged_scores_are_evaluated_in_one_job(spark, data_root, extract, folder):
    renamed_df = extract.withColumnsRenamed(
        {"live_score": "live", "shadow_score": "shadow"}
    )
    version = evaluate_scores(spark, renamed_df, folder, ["live", "shadow"])
    assert set(version.tables) == {
        "metrics",
        "curves",
        "calibration",
        "thresholds",
        "deciles",
    }
    assert_matches_sql(
        version.read("deciles"),
        f"{data_root}/sf0.001",
        monitoring_sql.DECILE_LIFT_TABLE,
    )


def test_promotion_decision_is_recorded_with_thresholds(spark, extract, folder):
    version = decide_promotion(spark, extract, folder, MONTHS[0], min_auc=1.1)
    assert version.facts == {
        "min_auc": 1.1,
        "max_calibration_error": 0.05,
        "promote": False,
    }


def test_monitoring_rerun_overwrites_only_reprocessed_months(spark, extract, folder):
    first_run = collect_by_key(
        monitor_model(spark, extract, folder, MONTHS[0]).read(), "snapshot_date"
    )
    through_january_df = extract.filter(extract.snapshot_date <= MONTHS[0])
    unscored_df = through_january_df.withColumn("live_score", extract.live_score * NAN)
    second_run = collect_by_key(
        monitor_model(spark, unscored_df, folder, MONTHS[0]).read(), "snapshot_date"
    )
    assert first_run.pop(MONTHS[0]).calibration_decayed
    assert not second_run.pop(MONTHS[0]).calibration_decayed
    assert first_run == second_run
