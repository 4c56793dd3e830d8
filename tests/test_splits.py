import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import desc, expr, lit

from tests.support import assert_rows_equal
from tillwise.errors import DataError
from tillwise.jobs import datasets
from tillwise.operators import splits
from tillwise.operators.snapshots import DEFAULT_HORIZONS
from tillwise.sources.outputs import Output

CUTOFFS = splits.Cutoffs(date(2011, 2, 1), date(2011, 3, 1))
CHURN, PROPENSITY = DEFAULT_HORIZONS.labels


@pytest.fixture
def panel(table):
    """Return monthly snapshots where customer N first appears in month N and only customer 1 churns."""
    rows = [
        (
            str(customer_id),
            date(2011, month, 1),
            1,
            1,
            1.0,
            1,
            1,
            1.0,
            0.0,
            int(customer_id == 1),
            0,
        )
        for customer_id in (1, 2, 3, 4)
        for month in range(customer_id, 5)
    ]
    return table(DEFAULT_HORIZONS.schema, rows)


def prepare(spark, df, folder, target=CHURN, validation_end=CUTOFFS.validation_end):
    paths = f"{folder}/{target}", f"{folder}/splits"
    return datasets.prepare_dataset(
        spark, df, *paths, target, CUTOFFS.train_end, validation_end
    )


def test_time_split_summary_and_overlap(panel):
    split_df = splits.assign_time_split(panel, CUTOFFS)
    expected_summary = [
        ("train", 3, 2, 2, date(2011, 1, 1), date(2011, 2, 1), 2 / 3),
        ("validation", 3, 3, 1, date(2011, 3, 1), date(2011, 3, 1), 1 / 3),
        ("test", 4, 4, 1, date(2011, 4, 1), date(2011, 4, 1), 1 / 4),
    ]
    assert_rows_equal(splits.split_summary(split_df, {"rate": CHURN}), expected_summary)
    expected_overlap = [
        ("train", "validation", 2, 1),
        ("train", "test", 2, 2),
        ("validation", "test", 3, 1),
    ]
    assert_rows_equal(splits.split_overlap(split_df), expected_overlap)


def test_splits_with_overlapping_dates_are_rejected(panel):
    customer_split_df = panel.withColumn(
        "split", expr("IF(customer_id = '1', 'train', 'test')")
    )
    with pytest.raises(DataError, match="overlap"):
        splits.check_split_order(
            splits.split_summary(customer_split_df, {}).collect(), allow_empty=True
        )


def test_apply_split_requires_one_to_one_key_match(panel):
    assignment_df = splits.assign_time_split(panel, CUTOFFS)
    for df, stored_split_df in [
        (panel, assignment_df.where("customer_id <> '4'")),
        (panel.where("customer_id <> '4'"), assignment_df),
        (panel, assignment_df.union(assignment_df.where("customer_id = '4'"))),
    ]:
        with pytest.raises(DataError, match="1 keys"):
            splits.apply_split(df, stored_split_df)


def test_stored_split_is_reused_only_when_inputs_are_unchanged(panel, folder):
    subset_df = panel.where("customer_id <> '4'")
    earlier_cutoffs = splits.Cutoffs(date(2011, 1, 1), date(2011, 3, 1))
    runs = [
        (panel, CUTOFFS, False),
        (panel.orderBy(desc("customer_id")), CUTOFFS, False),
        (panel, earlier_cutoffs, False),
        (subset_df, earlier_cutoffs, False),
        (subset_df, earlier_cutoffs, True),
    ]
    results = [
        datasets.get_or_create_split(df, cutoffs, folder, force)
        for df, cutoffs, force in runs
    ]
    assert [reused for _, reused in results] == [False, True, False, False, False]
    assert [version.name for version, _ in results] == ["v1", "v1", "v2", "v3", "v4"]
    assert len({version.facts["fingerprint"] for version, _ in results}) == 2


def test_target_datasets_share_split_and_exclude_other_label(spark, panel, folder):
    churn, propensity = (
        prepare(spark, panel, folder, target) for target in DEFAULT_HORIZONS.labels
    )
    assert (churn.facts["split_reused"], propensity.facts["split_reused"]) == (
        False,
        True,
    )
    assert churn.facts["shared_customers"]["validation/test"] == 3
    contract = churn.file(datasets.CONTRACT_FILE).read_json()
    assert (contract["train_end"], contract["test_rows"]) == ("2011-02-01", 4)
    assert contract["test_positive_rate"] == 0.25
    dataset = datasets.read_dataset(spark, f"{folder}/{CHURN}")
    assert dataset.contract.numeric_features == DEFAULT_HORIZONS.features
    assert_rows_equal(
        dataset.rows,
        splits.assign_time_split(panel.drop(PROPENSITY), CUTOFFS).collect(),
    )


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda df: df.drop("tenure_days"), "absent: tenure_days"),
        (lambda df: df.union(df), "repeated_key"),
        (
            lambda df: df.withColumn("monetary_90d", lit(float("nan"))),
            "missing monetary_90d",
        ),
        (lambda df: df.withColumn(PROPENSITY, lit(2)), f"not_binary {PROPENSITY}"),
        (lambda df: df.where("month(snapshot_date) < 4"), "no rows for: test"),
    ],
)
def test_invalid_snapshots_raise_without_publishing_dataset(
    spark, panel, folder, damage, message
):
    with pytest.raises(DataError, match=message):
        prepare(spark, damage(panel), folder)
    assert Output(spark, f"{folder}/{CHURN}").latest() is None


def test_cutoffs_must_be_in_order(spark, panel, folder):
    with pytest.raises(ValueError, match="must end before"):
        prepare(spark, panel, folder, validation_end=CUTOFFS.train_end)


@pytest.mark.usefixtures("any_group_size")
@pytest.mark.parametrize(("size", "fraction"), [(1, 0.25), (1001, 0.25), (1002, 0.3)])
def test_holdout_has_exact_size_and_class_proportions(spark, size, fraction):
    df = spark.range(size).withColumn("y", expr("int(id % 7 < 2)"))
    split_rows = splits.stratified_holdout(df, "y", ["id"], fraction).collect()
    test_rows = [row for row in split_rows if row.split == "test"]
    assert len(test_rows) == math.ceil(size * fraction)
    assert (
        abs(
            sum(row.y for row in test_rows)
            - fraction * sum(row.y for row in split_rows)
        )
        <= 1
    )
    assert abs(
        sum(row.id < size / 2 for row in test_rows) - len(test_rows) / 2
    ) <= 2 * math.sqrt(len(test_rows))


def test_stratified_folds_are_balanced_and_deterministic_per_seed(spark):
    df = spark.range(503).withColumn("y", expr("int(id % 7 < 2)"))
    fold_rows = splits.stratified_folds(df, "y", ["id"]).collect()
    for label in (0, 1):
        sizes = Counter(row.fold for row in fold_rows if row.y == label)
        assert sorted(sizes) == [0, 1, 2, 3, 4]
        assert max(sizes.values()) - min(sizes.values()) <= 1
    assert set(
        splits.stratified_folds(df.repartition(3), "y", ["id"]).collect()
    ) == set(fold_rows)
    assert set(splits.stratified_folds(df, "y", ["id"], seed=1).collect()) != set(
        fold_rows
    )


def test_grouped_folds_assign_one_fold_per_customer_and_balance_classes(spark):
    df = spark.range(1_500).selectExpr(
        "id % 300 AS customer", "int(id % 300 < 100 OR id % 7 = 0) AS y"
    )
    folds_pdf = splits.grouped_folds(df, "y", "customer").toPandas()
    assert set(folds_pdf.groupby("customer").fold.nunique()) == {1}
    assert list(folds_pdf.groupby("fold").size()) == [300] * 5
    assert list(folds_pdf.groupby("fold").y.mean()) == pytest.approx(
        [folds_pdf.y.mean()] * 5, abs=0.01
    )


def test_drop_training_gap_removes_only_training_rows(panel):
    filtered_df = splits.drop_training_gap(
        splits.assign_time_split(panel, CUTOFFS), CUTOFFS, gap_days=30
    )
    assert_rows_equal(
        filtered_df.groupBy("split").count(),
        [("train", 1), ("validation", 3), ("test", 4)],
    )
