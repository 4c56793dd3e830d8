from datetime import date, timedelta

import numpy as np
import pytest

from tests import brute_force
from tests.support import NAN, assert_rows_equal, collect_by_key
from tillwise.errors import DataError
from tillwise.jobs.marketing import SPEND_CHANNELS, allocate_budgets, fit_marketing_mix
from tillwise.operators import marketing_mix
from tillwise.plans import marketing as plans
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.tables import load_table, table_path

(
    USUAL,
    FOUR_WEEKS,
    FIVE_WEEKS,
    SIX_WEEKS,
    NO_TV,
    TWINS,
    NO_EFFECT,
    FLAT_SALES,
    PERFECT,
) = range(9)


def generate_markets() -> dict[int, tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(0)
    markets = {}
    for market in range(9):
        num_weeks = {FOUR_WEEKS: 4, FIVE_WEEKS: 5, SIX_WEEKS: 6}.get(market, 53)
        spend = rng.uniform(100, 1000, (num_weeks, 4))
        if market == NO_TV:
            spend[:, 0] = 0.1
        if market == TWINS:
            spend[:, 2] = spend[:, 1]
        sales = 900 + spend @ [5, 0.7, -1, 0.1] * (
            market not in (NO_EFFECT, FLAT_SALES)
        )
        markets[market] = spend, sales + rng.normal(0, 200, num_weeks) * (
            market < FLAT_SALES
        )
    return markets


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    rows = [
        (market, date(2025, 1, 6) + timedelta(weeks=week), *map(float, (*x, y)), None)
        for market, (spend, sales) in generate_markets().items()
        for week, (x, y) in enumerate(zip(spend, sales))
    ]
    incomplete_rows = [
        (market, date(2024, 1, 1), 1.0, NAN, None, 1.0, 1.0, None)
        for market in (USUAL, 99)
    ]
    panel_df = spark.createDataFrame(
        rows[::-1] + rows[:30] + incomplete_rows, SCHEMAS["market_weeks"]
    )
    return allocate_budgets(
        spark, panel_df, str(tmp_path_factory.mktemp("mix")), budget=5_000
    )


def assert_least_squares(
    actual: dict, market: int, spend: np.ndarray, sales: np.ndarray
) -> None:
    x = brute_force.add_intercept(spend)
    dof = len(sales) - 5
    beta, (rss,), *_ = np.linalg.lstsq(x, sales)
    std_errors = np.sqrt((np.linalg.pinv(x) ** 2).sum(axis=1) * rss / dof)
    r_squared = 1 - rss / (len(sales) * sales.var())
    for term, coef, se in zip(["intercept", *SPEND_CHANNELS], beta, std_errors):
        row = actual[market, term]
        assert row[2:6] == pytest.approx((len(sales), coef, se, coef / se), rel=1e-6)
        assert row.p_value == pytest.approx(
            brute_force.student_two_sided_p(coef / se, dof), abs=1e-7
        )
        assert brute_force.student_two_sided_p(
            (row.ci_high - coef) / se, dof
        ) == pytest.approx(0.05)
        assert row.ci_low + row.ci_high == pytest.approx(2 * coef)
        assert row[-2:] == pytest.approx(
            (r_squared, r_squared / (1 - r_squared) * dof / 4), rel=1e-6
        )


def assert_lasso(
    actual: dict, market: int | None, spend: np.ndarray, sales: np.ndarray
) -> None:
    alpha, coefficients = brute_force.fit_lasso_cv(spend, sales)
    for channel, coefficient in zip(SPEND_CHANNELS, coefficients):
        row = actual[market, channel]
        assert (row.alpha, row.coefficient) == pytest.approx(
            (alpha, coefficient), rel=1e-7, abs=0
        )


def test_least_squares_fits_only_estimable_markets(fitted):
    actual = collect_by_key(fitted.read("least_squares"), "market_id", "term")
    markets = generate_markets()
    assert {market for market, _ in actual} == {
        USUAL,
        SIX_WEEKS,
        NO_EFFECT,
        FLAT_SALES,
        PERFECT,
    }
    for market in (USUAL, SIX_WEEKS, NO_EFFECT):
        assert_least_squares(actual, market, *markets[market])
    assert_rows_equal(
        [actual[PERFECT, "tv_spend"][3:]], [(5.0, 0.0, None, None, 5.0, 5.0, 1.0, None)]
    )
    assert_rows_equal(
        [actual[FLAT_SALES, "tv_spend"][3:]],
        [(0.0, 0.0, None, None, 0.0, 0.0, None, None)],
    )


def test_lasso_matches_exhaustive_search(fitted):
    actual = collect_by_key(fitted.read("allocation"), "market_id", "channel")
    for market, (spend, sales) in generate_markets().items():
        if market != FOUR_WEEKS:
            assert_lasso(actual, market, spend, sales)
    assert (
        actual[TWINS, "social_spend"].coefficient
        == actual[NO_TV, "tv_spend"].coefficient
        == 0
    )
    total_allocation = sum(
        actual[USUAL, channel].allocation for channel in SPEND_CHANNELS
    )
    assert total_allocation == pytest.approx(5_000, abs=0.02)
    assert_rows_equal(fitted.read("unfitted_markets"), [(FOUR_WEEKS,), (99,)])


def test_ols_and_lasso_match_reference_on_sample_markets(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    weeks_pdf = (
        load_table(spark, data_dir, "market_weeks")
        .drop("media_plan")
        .dropna()
        .distinct()
        .toPandas()
    )
    lasso = collect_by_key(plans.mmm_lasso(spark, data_dir), "market_id", "channel")
    least_squares = collect_by_key(plans.mmm_ols(spark, data_dir), "market_id", "term")
    for market, group in weeks_pdf.sort_values("week_start").groupby("market_id"):
        spend = group[list(SPEND_CHANNELS)].to_numpy()
        sales = group.sales.to_numpy()
        is_estimable = (
            len(group) > 5
            and np.linalg.matrix_rank(brute_force.add_intercept(spend)) == 5
        )
        assert ((market, "intercept") in least_squares) == is_estimable
        assert ((market, "tv_spend") in lasso) == (len(group) >= 5)
        if is_estimable:
            assert_least_squares(least_squares, market, spend, sales)
        if len(group) >= 5:
            assert_lasso(lasso, market, spend, sales)

    measures = [*SPEND_CHANNELS, "sales"]
    weeks_pdf = weeks_pdf.sort_values(["week_start", "market_id"])
    demeaned = (
        weeks_pdf[measures] - weeks_pdf.groupby("market_id")[measures].transform("mean")
    ).to_numpy()
    pooled_df = plans.mmm_single_series(spark, data_dir).withColumnRenamed(
        "lasso_coefficient", "coefficient"
    )
    actual = {(None, row.channel): row for row in pooled_df.collect()}
    assert_lasso(actual, None, demeaned[:, :4], demeaned[:, 4])
    slopes = np.linalg.lstsq(
        brute_force.add_intercept(demeaned[:, :4]), demeaned[:, 4]
    )[0][1:]
    assert_rows_equal(
        [row[:3] for row in actual.values()],
        zip(SPEND_CHANNELS, [len(demeaned)] * 4, slopes),
    )


@pytest.mark.parametrize("tv_effect", [0, 2])
def test_staggered_market_entry_does_not_create_spurious_effects(
    spark, table, folder, tv_effect
):
    rng, rows = np.random.default_rng(1), []
    for market in range(3):
        for week in range(20 * market, 80):
            spend = rng.uniform(100, 200, 4) * (market + 1)
            sales = 1_000.1 * 10**market + tv_effect * spend[0]
            rows.append(
                (market, date(2025, 1, 6) + timedelta(weeks=week), *spend, sales, None)
            )
    table(SCHEMAS["market_weeks"], rows).write.parquet(
        table_path(folder, "market_weeks")
    )
    actual = collect_by_key(plans.mmm_national_allocation(spark, folder), "channel")
    assert [actual[channel].allocation for channel in SPEND_CHANNELS] == [
        2_500 * tv_effect,
        0,
        0,
        0,
    ]


@pytest.mark.usefixtures("any_group_size")
def test_fit_marketing_mix_preserves_csv_row_order(spark, folder):
    spend, sales = generate_markets()[USUAL]
    header = ",".join([*SPEND_CHANNELS, "Net Sales"])
    np.savetxt(
        f"{folder}/in.csv",
        np.column_stack([spend, sales]),
        delimiter=",",
        header=header,
        comments="",
    )
    version = fit_marketing_mix(
        spark, f"{folder}/in.csv", f"{folder}/out", 100, target="Net Sales"
    )
    assert_lasso(
        {(None, row.channel): row for row in version.read("allocation").collect()},
        None,
        spend,
        sales,
    )
    assert (version.read("least_squares").count(), version.facts) == (5, {"rows": 53})
    with pytest.raises(DataError, match="absent: radio, sales"):
        fit_marketing_mix(
            spark, f"{folder}/in.csv", f"{folder}/out", 100, channels=["radio"]
        )


def test_budget_allocation_is_proportional_to_positive_coefficients(table):
    markets = {
        "a": [2.0, 1.0, 1.0, 0.0],
        "b": [3.0, -5.0, 1.0, 0.0],
        "c": [0.0, -1.0],
        "d": [1.0] * 3,
    }
    df = table(
        "m string, coefficient double",
        [(m, c) for m, coefs in markets.items() for c in coefs],
    )
    allocations = {
        "a": [500, 250, 250, 0],
        "b": [750, 0, 250, 0],
        "c": [0, 0],
        "d": [333.33] * 3,
    }
    expected = [(m, *pair) for m in markets for pair in zip(markets[m], allocations[m])]
    assert_rows_equal(marketing_mix.allocate_budget(df, 1_000, ["m"]), expected)


def test_error_lists_missing_spend_and_sales_columns(spark, table, folder):
    panel_df = table(SCHEMAS["market_weeks"], []).drop("tv_spend", "sales")
    with pytest.raises(DataError, match="absent: tv_spend, sales"):
        allocate_budgets(spark, panel_df, folder, budget=1)
