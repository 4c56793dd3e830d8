import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from tests import brute_force
from tests.support import NAN, assert_rows_equal
from tillwise.functions import regression
from tillwise.functions.columns import all_present, nan_to_null
from tillwise.functions.money import money_sum, round_cents
from tillwise.functions.probability import sigmoid, two_sided_normal_p
from tillwise.functions.randomness import hash_uniform, laplace_noise
from tillwise.functions.times import hour_start, time_bucket, whole_days_until
from tillwise.session import session_settings


def test_nan_counts_as_missing(table):
    df = table("`a.b` double, c int", [(1.0, 1), (NAN, 1), (None, 1), (2.0, None)])
    actual = df.select(nan_to_null("a.b"), all_present(["a.b", "c"]))
    assert_rows_equal(actual, [(1.0, True), (None, False), (None, False), (2.0, False)])


def test_money_sum_nets_charges_and_refunds_to_exactly_zero(table):
    df = table(
        "k int, v double",
        [(1, 0.1), (1, 0.2), (1, -0.3), (2, NAN), (2, None), (3, 0.001)],
    )
    assert dict(df.groupBy("k").agg(money_sum("v")).collect()) == {
        1: 0.0,
        2: 0.0,
        3: 0.001,
    }


def test_round_cents_matches_decimal_half_even_rounding(table):
    amounts = [Decimal(cents) / 100 for cents in (*range(-300, 3000, 5), 123456789015)]
    pairs = [
        (amount, Decimal(factor))
        for amount in amounts
        for factor in ("2.5", "1.1", "0.35")
    ]
    df = table("a double, b double", [(float(a), float(b)) for a, b in pairs])
    expected = [
        float((a * b).quantize(Decimal("0.01"), ROUND_HALF_EVEN)) for a, b in pairs
    ]
    assert [
        row[0] for row in df.select(round_cents(expr("a * b"))).collect()
    ] == expected


def test_normal_p_value_and_sigmoid_are_stable_for_extreme_inputs(table):
    values = [0.0, -0.3, 1.959964, 5.0, -12.0, 1e6, -1e6]
    df = table("z double", [(z,) for z in [*values, None]])
    z = col("z")
    expected = [
        (math.erfc(abs(z) / math.sqrt(2)), (1 + math.tanh(z / 2)) / 2) for z in values
    ]
    assert_rows_equal(
        df.select(two_sided_normal_p(z), sigmoid(z)),
        [*expected, (None, None)],
        rel=2e-7,
    )


def test_hashed_noise_is_laplace_and_independent_of_partitioning(spark):
    def sample_noise(seed: str, num_partitions: int) -> np.ndarray:
        df = spark.range(0, 20_000, 1, num_partitions)
        return np.ravel(
            df.select(laplace_noise(lit(3.0), hash_uniform(seed, "id"))).collect()
        )

    sample = sample_noise("a", 1)
    assert (sample == sample_noise("a", 5)).all()
    assert abs(np.corrcoef(sample, sample_noise("b", 1))[0, 1]) < 0.03
    assert (sample.mean(), np.abs(sample).mean()) == pytest.approx((0, 3), abs=0.1)
    assert sample.var() == pytest.approx(18, rel=0.06)


def test_time_arithmetic_ignores_daylight_saving(spark, table):
    dst_gap_time = datetime(2026, 3, 8, 2, 30)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = table(
            "t timestamp_ntz, u timestamp_ntz",
            [(dst_gap_time, dst_gap_time + timedelta(hours=1))],
        )
        half_hour = timedelta(minutes=30)
        actual = df.select(
            hour_start("t"),
            time_bucket("u", half_hour) - time_bucket("t", half_hour),
            whole_days_until("t", lit(date(2026, 3, 10))),
        )
        assert_rows_equal(actual, [(datetime(2026, 3, 8, 2), 2, 1)])


@pytest.mark.parametrize("freedom", [1, 2, 3, 10, 151, 5000])
def test_student_t_p_value_matches_numerical_integration(freedom):
    values = np.array([0.0, 1e-14, 0.2, -1.0, 2.5, 7.9, 8.1, 60.0, 1e8])
    with np.errstate(divide="ignore"):
        actual = regression.student_two_sided_p(
            values, np.full(len(values), float(freedom))
        )
    assert actual == pytest.approx(
        [brute_force.student_two_sided_p(t, freedom) for t in values], abs=1e-9
    )
    critical_value = regression.student_critical_value(
        0.05, np.array([float(freedom)])
    )[0]
    assert brute_force.student_two_sided_p(critical_value, freedom) == pytest.approx(
        0.05
    )


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10_000),
    rows=st.integers(3, 12),
    shared=st.sampled_from([0, 1, 20]),
)
def test_lasso_path_matches_exact_solution(seed, rows, shared):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(rows, 4)) + shared * rng.normal(size=(rows, 1))
    y = x @ rng.normal(size=4) + rng.normal(size=rows)
    covariance = np.cov(np.column_stack([x, y]).T, bias=True)
    alphas = np.abs(covariance[4, :4]).max() * np.geomspace(1.5, 1e-3, 30)
    with np.errstate(divide="ignore", invalid="ignore"):
        path = regression.lasso_path(
            covariance[None, :4, :4], covariance[None, 4, :4], alphas[None]
        )
    assert path[0] == pytest.approx(brute_force.fit_lasso_path(x, y, alphas), abs=1e-6)
