import pytest

from tests.support import NAN, assert_rows_equal
from tillwise.errors import DataError
from tillwise.jobs.datasets import validate_features
from tillwise.operators.quality import histogram, profile_table, validation_report
from tillwise.sources.outputs import Output

CONTRACT = {
    "target": "y",
    "numeric_features": ["x"],
    "categorical_features": ["c"],
    "identifier_columns": ["id"],
}


@pytest.fixture
def delivered(table):
    rows = [
        (1, NAN, "", 1),
        (1, NAN, "", 1),
        (1, NAN, "", 1),
        (2, None, None, -1),
        (3, 0.0, "a", None),
    ]
    return table("id int, x double, c string, y int", rows)


def test_validation_report_counts_all_failing_rows(spark, delivered, folder):
    report_df = validate_features(spark, delivered, CONTRACT, folder).read("checks")
    expected = [
        ("repeated_key", "id", 2),
        ("missing", "x", 4),
        ("missing", "c", 1),
        ("missing", "y", 1),
        ("not_binary", "y", 1),
    ]
    assert_rows_equal(report_df, [(*row, False) for row in expected])


def test_empty_table_passes_all_checks(delivered):
    report_df = validation_report(delivered.limit(0), ["id"], ["x"])
    assert_rows_equal(
        report_df, [("repeated_key", "id", 0, True), ("missing", "x", 0, True)]
    )


def test_strict_validation_and_missing_columns_fail_without_publishing(
    spark, delivered, folder
):
    with pytest.raises(DataError, match="repeated_key id: 2 rows"):
        validate_features(spark, delivered, CONTRACT, folder, strict=True)
    with pytest.raises(DataError, match="absent: x, c"):
        validate_features(spark, delivered.drop("x", "c"), CONTRACT, folder)
    assert Output(spark, folder).latest() is None


def test_profile_handles_complete_single_value_and_all_missing_columns(table):
    df = table(
        "a int, b double, c double", [(1, 5.0, NAN), (2, None, None), (6, NAN, None)]
    )
    expected = [
        ("a", 3, 0, 3.0, 7**0.5, 1.0, 1.5, 2.0, 4.0, 6.0),
        ("b", 1, 2, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
        ("c", 0, 3, *[None] * 7),
    ]
    assert_rows_equal(profile_table(df, ["a", "b", "c"]), expected)


@pytest.mark.usefixtures("any_group_size")
def test_histogram_edges_empty_bins_and_constant_groups(table):
    rows = [("a", 0.1), ("a", 0.3), ("a", 0.4), (None, 2.0), (None, 2.0), ("none", NAN)]
    expected = [
        ("a", 1, 0.1, 0.2, 1),
        ("a", 2, 0.2, 0.3, 0),
        ("a", 3, 0.3, 0.4, 2),
        (None, 1, 1.5, 11 / 6, 0),
        (None, 2, 11 / 6, 13 / 6, 2),
        (None, 3, 13 / 6, 2.5, 0),
    ]
    df = table("g string, x double", rows)
    assert_rows_equal(histogram(df, "x", 3, ["g"]), expected)
    assert_rows_equal(histogram(df.filter("g = 'none'"), "x", 3), [])
