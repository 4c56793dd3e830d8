import math
from datetime import date, datetime

import numpy as np
import pytest

from tests import brute_force
from tests.support import NAN, assert_rows_equal, collect_by_key, run_sql
from tillwise.errors import DataError
from tillwise.jobs import experiments as jobs
from tillwise.operators import experiments
from tillwise.plans import experiments as plans
from tillwise.plans.experiments_sql import PRE_POST_OUTCOMES

CUSTOMER_SCHEMA = (
    "g string, treatment int, pre_outcome double, observed_post_outcome double"
)
PERIODS = date(2026, 1, 1), date(2026, 1, 31), date(2026, 2, 1), date(2026, 2, 28)


def simulate_treatment_effect(
    group: str | None, size: int, offset: float = 0.0
) -> list[tuple]:
    rng = np.random.default_rng(size)
    treatment = (rng.random(size) < 0.3).astype(int)
    pre = rng.gamma(2, 30, size)
    post = 5 + 0.8 * pre + 12 * treatment + rng.normal(size=size) * (1 + pre / 10)
    return [(group, *row) for row in zip(treatment, pre + offset, post)]


def test_analysis_table_uses_inclusive_periods_and_custom_column_names(
    spark, table, folder
):
    assignments_df = table("id string, arm int", [("a", 1), ("b", 0)])
    amounts = {
        (2025, 12, 31): 1.0,
        (2026, 1, 1): 2.0,
        (2026, 1, 31, 23): -4.0,
        (2026, 2, 1): NAN,
    }
    amounts |= {(2026, 2, 28, 23): 8.0, (2026, 3, 1): 16.0}
    rows = [
        (key, datetime(*ts), spend)
        for ts, spend in amounts.items()
        for key in ("a", "a", None, "z")
    ]
    outcomes_df = table("id string, at timestamp_ntz, spend double", rows)
    column_names = "id", "arm", "at", "spend"
    version = jobs.build_analysis_table(
        spark, assignments_df, outcomes_df, folder, *PERIODS, *column_names
    )
    assert_rows_equal(
        version.read("customers"), [("a", 1, -4.0, 16.0), ("b", 0, 0.0, 0.0)]
    )
    with pytest.raises(DataError, match="repeated_key"):
        duplicated_df = assignments_df.union(assignments_df)
        jobs.build_analysis_table(
            spark, duplicated_df, outcomes_df, folder, *PERIODS, *column_names
        )


def test_detectable_effect_with_empty_single_row_and_all_zero_arms(table):
    groups = {
        "usual": ([2, 6], [1, 3]),
        "one arm": ([2, 6], []),
        "single": ([2], [0, 0]),
    }
    rows = [
        (g, 1 - i, 0.0, float(y))
        for g, arms in groups.items()
        for i, arm in enumerate(arms)
        for y in arm
    ]
    expected = [
        ("usual", 2, 2, 4.0, 2.0, 8**0.5, 2**0.5, 5**0.5, 2.8 * 5**0.5, 2.0, 1.0),
        ("one arm", 2, None, 4.0, None, 8**0.5, *[None] * 5),
        ("single", 1, 2, 2.0, 0.0, None, 0.0, None, None, 2.0, None),
    ]
    assert_rows_equal(
        experiments.minimum_detectable_effect(table(CUSTOMER_SCHEMA, rows), ["g"]),
        expected,
    )


def test_covariate_balance_classifies_smd_and_handles_constant_covariates(table):
    rows = [(0, x, x, x, 0.1) for x in (-1.0, 0.0, 1.0, NAN)]
    rows += [(1, x + 0.05, x - 0.15, x + 0.5, 0.7) for x in (-1.0, 0.0, 1.0)]
    df = table("treatment int, a double, b double, c double, d double", rows)
    actual = experiments.covariate_balance(df, list("abcd")).select(
        "variable", "smd", "balance"
    )
    expected = [
        ("a", 0.05, "good"),
        ("b", -0.15, "investigate"),
        ("c", 0.5, "imbalanced"),
        ("d", None, None),
    ]
    assert_rows_equal(actual, expected)


@pytest.mark.usefixtures("any_group_size")
def test_ancova_matches_sandwich_estimator(table):
    groups = {
        "large": simulate_treatment_effect("large", 900),
        None: simulate_treatment_effect(None, 25, offset=1e4),
    }
    df = table(CUSTOMER_SCHEMA, [row for rows in groups.values() for row in rows])
    actual = collect_by_key(experiments.ancova(df, ["g"]), "g", "term")
    for group, rows in groups.items():
        _, treatment, pre, post = map(np.array, zip(*rows))
        fit = brute_force.fit_robust_least_squares(
            np.column_stack([pre, treatment]), post
        )
        for term, coef, se in zip(experiments.TERMS, *fit):
            p_value = math.erfc(abs(coef / se) / math.sqrt(2))
            expected = (
                len(rows),
                coef,
                se,
                coef / se,
                p_value,
                coef - 1.959964 * se,
                coef + 1.959964 * se,
            )
            assert actual[group, term][2:] == pytest.approx(expected, rel=1e-6)
    assert (
        actual["large", "treatment"].ci_low < 12 < actual["large", "treatment"].ci_high
    )
    ungrouped_df = experiments.ancova(df.filter("g = 'large'"))
    assert_rows_equal(
        ungrouped_df, [row[1:] for key, row in actual.items() if key[0] == "large"]
    )


def test_degenerate_experiments_return_null_for_undefined_statistics(table):
    base = simulate_treatment_effect("", 30)
    rows = [("one arm", 1, pre, post) for _, _, pre, post in base]
    rows += [("pre follows arm", t, 0.1 + 0.2 * t, post) for _, t, _, post in base]
    rows += [("silent", t, 0.0, 0.0) for _, t, _, _ in base]
    rows += [("perfect", t, pre, 1 + 0.3 * pre + 2 * t) for _, t, pre, _ in base]
    rows += [
        ("lone test", int(i == 0), pre, post)
        for i, (_, _, pre, post) in enumerate(base)
    ]
    rows += [
        ("lone buyer", t, 9.9 * (i == 0), post)
        for i, (_, t, _, post) in enumerate(base)
    ]
    df = table(CUSTOMER_SCHEMA, rows)
    fitted_groups = {"perfect", "lone test", "lone buyer"}
    actual = experiments.ancova(df, ["g"]).collect()
    assert len(actual) == 18
    for row in actual:
        assert (row.n, row.coefficient is not None, *row[4:]) == (
            30,
            row.g in fitted_groups,
            *[None] * 5,
        )
    for row in experiments.ancova_counterfactual(df, ["g"]).collect():
        assert (row.predicted_post_outcome is not None) == (row.g in fitted_groups)
        if row.g == "perfect":
            assert row.observed_minus_predicted_control == pytest.approx(
                2 * row.treatment, abs=1e-9
            )


def test_segment_readout_matches_per_group_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    sql = f"FROM ({PRE_POST_OUTCOMES}) NATURAL JOIN experiment_assignments"
    customers_pdf = run_sql(data_dir, sql).df().fillna({"segment": "none"})
    actual = plans.experiment_segment_readout(spark, data_dir).fillna("none", "segment")
    actual = collect_by_key(actual, "experiment", "segment")
    num_checked = 0
    for key, group in customers_pdf.groupby(["experiment", "segment"]):
        row = actual.pop(key)
        test = group[group.treatment == 1]
        control = group[group.treatment == 0]
        assert (row.n_test, row.n_control) == (len(test), len(control))
        if min(len(test), len(control), (group.pre_outcome != 0).sum()) < 3:
            continue
        x = group[["pre_outcome", "treatment"]].to_numpy()
        y = group.observed_post_outcome.to_numpy()
        (*_, effect), (*_, se) = brute_force.fit_robust_least_squares(x, y)
        x_test = test[list(jobs.COVARIATES)]
        x_control = control[list(jobs.COVARIATES)]
        smd = (
            (
                (x_test.mean() - x_control.mean())
                / np.sqrt((x_test.var() + x_control.var()) / 2)
            )
            .abs()
            .max()
        )
        assert (row.adjusted_effect, row.std_error, row.max_abs_smd) == pytest.approx(
            (effect, se, smd)
        )
        assert row.significant == (abs(effect) > 1.959964 * se)
        num_checked += 1
    assert num_checked > 20
    assert not actual


def test_readout_job_writes_all_four_reports(spark, table, folder):
    customers_df = table(CUSTOMER_SCHEMA, simulate_treatment_effect("a", 40))
    version = jobs.read_out_experiments(
        spark, customers_df, folder, by=["g"], covariates=["pre_outcome"]
    )
    row_counts = {name: version.read(name).count() for name in version.tables}
    assert row_counts == {
        "balance": 1,
        "detectable_effect": 1,
        "ancova": 3,
        "counterfactuals": 40,
    }


def test_sample_sizes_for_textbook_case_and_invalid_rates(table):
    rates_df = table("baseline_rate double", [(0.3,), (0.0,), (0.6,)])
    actual = experiments.sample_sizes(rates_df, [100]).select(
        "baseline_rate", "per_arm", "total"
    )
    assert_rows_equal(actual, [(0.3, 50, 100), (0.0, None, None), (0.6, None, None)])
    assert experiments.sample_sizes(rates_df, [100], dropout=0).first().per_arm == 42


def test_sample_sizes_use_segment_conversion_rate_as_baseline(spark, table, folder):
    customers_df = table(
        "customer_id int, segment string",
        [(i, None) for i in range(10)] + [(10, "new")],
    )
    valid_orders = [(i, PERIODS[0], 5.0) for i in (0, 0, 1, 2, 99)]
    excluded_orders = [
        (3, PERIODS[0], NAN),
        (4, PERIODS[0], -5.0),
        (5, PERIODS[2], 5.0),
    ]
    outcomes_df = table(
        "customer_id int, event_date date, revenue double",
        valid_orders + excluded_orders,
    )
    version = jobs.plan_sample_sizes(
        spark, customers_df, outcomes_df, folder, *PERIODS[:2], lifts_pct=[100]
    )
    expected = [
        (None, 10, 0.3, 100, 0.6, 50, 100),
        ("new", 1, 0.0, 100, 0.0, None, None),
    ]
    assert_rows_equal(version.read("sample_sizes"), expected)
