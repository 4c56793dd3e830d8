import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.support import NAN, assert_rows_equal
from tillwise.operators import ordering, skew
from tillwise.operators.ordering import Quantile
from tillwise.session import ROWS_PER_TASK, session_settings
from tillwise.sources.scratch import materialize


@pytest.mark.usefixtures("any_group_size")
def test_running_totals_match_sorted_cumulative_sum(table):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["a", "a", "é", None]),
            rng.choice([0.5, 0.5, -1e300, 2.0]),
            i,
            i % 5,
        )
        for i in range(200)
    ]
    expected = []
    for group in ("a", "é", None):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: (-row[1], row[2])
        )
        running_totals = np.cumsum([row[3] for row in group_rows]).tolist()
        expected += [
            (*row, total, running_totals[-1])
            for row, total in zip(group_rows, running_totals)
        ]
    df = table("g string, x double, id int, n int", rows)
    assert_rows_equal(
        ordering.with_running_totals(df, [-col("x"), "id"], {"n": "n"}, ["g"]), expected
    )


@pytest.mark.usefixtures("any_group_size")
def test_rank_orders_by_date_timestamp_and_string_columns(table):
    start = datetime(2026, 1, 1)
    rows = [
        (date(2026, 1, day), start + timedelta(microseconds=offset_us), text)
        for day in (1, 2)
        for offset_us in range(0, 3000, 250)
        for text in ("", "Z", "a")
    ]
    df = table("d date, t timestamp_ntz, s string", rows[::-1])
    expected = [(*row, rank, len(rows)) for rank, row in enumerate(rows, 1)]
    assert_rows_equal(ordering.with_rank(df, ["d", "t", "s"]), expected)
    assert ordering.with_rank(df.limit(0), ["d"]).count() == 0


def test_range_partitions_stay_balanced_with_skewed_sort_key(spark):
    df = materialize(
        spark.range(60_000).withColumn("x", expr("IF(id % 3 = 0, 7, id % 1000)"))
    )
    with session_settings(spark, {ROWS_PER_TASK: "1000"}):
        range_sizes_df = (
            ordering.with_range_ids(df, ["x", "id"], 60_000)
            .groupBy(ordering.RANGE_COLUMN)
            .count()
        )
    assert range_sizes_df.agg(F.max("count")).first()[0] < 2_500


@pytest.mark.usefixtures("any_group_size")
@pytest.mark.parametrize("size", [1, 2, 91, 600])
def test_quantiles_are_exact(table, size):
    values = (
        np.random.default_rng(size).integers(-20, 20 + size // 3, size).astype(float)
    )
    quantiles = [Quantile.interpolated(fraction) for fraction in (0.0, 0.25, 0.5, 1.0)]
    quantiles += [Quantile.edge(9, 10), Quantile.percentile(50)]
    df = table("x double", zip([*values, None, NAN]))
    result_df = ordering.exact_quantiles(
        df, "x", {f"q{i}": quantile for i, quantile in enumerate(quantiles)}
    )
    order_stats = np.sort(values)[[9 * (size - 1) // 10, size // 2]]
    assert_rows_equal(
        result_df,
        [(size, values.mean(), *np.quantile(values, (0, 0.25, 0.5, 1)), *order_stats)],
    )


@pytest.mark.usefixtures("any_group_size")
def test_join_lookup_is_null_safe_left_join(table):
    df = table("k string, id int", [("a", 1), ("a", 2), (None, 3), ("b", 4)])
    lookup_df = table("k string, v int", [("a", 10), (None, 20), ("c", 30)])
    expected = [("a", 1, 10), ("a", 2, 10), (None, 3, 20), ("b", 4, None)]
    assert_rows_equal(skew.join_lookup(df, lookup_df, ["k"]), expected)
    assert_rows_equal(
        skew.join_lookup(df, lookup_df.agg(F.sum("v").alias("v")), []).select("v"),
        [(60,)] * 4,
    )


def test_hot_key_condition_matches_hot_keys_or_all_rows_above_key_limit(
    spark, table, monkeypatch
):
    df = table("k int", zip([1] * 5 + [2] * 4 + [3]))
    assert skew.hot_key_condition(df, "k") is None
    with session_settings(spark, {ROWS_PER_TASK: "3"}):
        assert df.filter(skew.hot_key_condition(df, "k")).count() == 9
        monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
        assert df.filter(skew.hot_key_condition(df, "k")).count() == 10
