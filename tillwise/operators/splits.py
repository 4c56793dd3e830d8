"""Chronological and stratified splits of a feature table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations, pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    expr,
    inline,
    when,
    xxhash64,
)

from tillwise.errors import DataError
from tillwise.functions.randomness import shuffle_key
from tillwise.operators.ordering import with_rank
from tillwise.operators.skew import join_lookup
from tillwise.operators.snapshots import KEYS

SPLITS = ("train", "validation", "test")


@dataclass(frozen=True)
class Cutoffs:
    """The last snapshot dates (inclusive) of the training and validation sets."""

    train_end: date
    validation_end: date

    def __post_init__(self):
        if self.train_end >= self.validation_end:
            raise ValueError("The training set must end before the validation set does")


def assign_time_split(df: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Assign `split` based only on `snapshot_date`, so a model is always tested on later months."""
    snapshot_date = col("snapshot_date")
    return df.withColumn(
        "split",
        when(snapshot_date <= cutoffs.train_end, "train")
        .when(snapshot_date <= cutoffs.validation_end, "validation")
        .otherwise("test"),
    )


def drop_training_gap(df: DataFrame, cutoffs: Cutoffs, gap_days: int) -> DataFrame:
    """Drop the training set's last `gap_days` to avoid leakage from labels that overlap later splits."""
    last_train_date = cutoffs.train_end - timedelta(days=gap_days)
    return df.filter(
        (col("snapshot_date") <= last_train_date) | (col("split") != "train")
    )


def key_fingerprint(df: DataFrame, keys: Sequence[str] = KEYS) -> tuple[str, int]:
    """Return an order-independent checksum of the keys, and the row count."""
    hashes = xxhash64(*(col(key).cast("string") for key in keys)).cast("decimal(28, 0)")
    hash_sum, row_count = df.agg(F.sum(hashes), count("*")).first()
    return f"{int(hash_sum or 0) % 2**64:016x}", row_count


def apply_split(
    df: DataFrame, assignment: DataFrame, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Join the stored `split` assignment to each row. Raise `DataError` unless keys match one-to-one.

    Both sides are grouped and joined only on `keys`, so identically bucketed tables avoid a shuffle.
    """
    row_counts, assignment_counts = (
        side.groupBy(*keys).agg(count("*").alias(name))
        for name, side in (("a", df), ("b", assignment))
    )
    mismatch_count = (
        row_counts.join(assignment_counts, list(keys), "full")
        .filter("NOT (a <=> 1 AND b <=> 1)")
        .count()
    )
    if mismatch_count:
        raise DataError(
            f"{mismatch_count} keys do not match the split assignment one to one"
        )
    return df.join(assignment.select(*keys, "split"), list(keys))


def split_summary(df: DataFrame, rate_labels: dict[str, str]) -> DataFrame:
    """Summarize counts, dates and label means per split. `rate_labels` maps output names to label columns."""
    return df.groupBy("split").agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("customers"),
        count_distinct("snapshot_date").alias("snapshot_dates"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        *(avg(label_col).alias(name) for name, label_col in rate_labels.items()),
    )


def check_split_order(summary: Sequence[Row], allow_empty: bool = False) -> None:
    """Raise `DataError` if splits overlap in time, or if one is empty and `allow_empty` is false."""
    by_split = {row.split: row for row in summary}
    if (
        empty_splits := [split for split in SPLITS if split not in by_split]
    ) and not allow_empty:
        raise DataError(f"The cut-offs leave no rows for: {', '.join(empty_splits)}")
    for earlier, later in pairwise(
        by_split[split] for split in SPLITS if split in by_split
    ):
        if earlier.last_date >= later.first_date:
            raise DataError(
                f"The {earlier.split} and {later.split} sets overlap in time"
            )


def split_overlap(df: DataFrame) -> DataFrame:
    """For each pair of splits, count the customers in both and those only in the later one."""
    membership = df.groupBy("customer_id").agg(
        *(expr(f"bool_or(split = '{split}') AS {split}") for split in SPLITS)
    )
    pairs = (
        expr(f"""struct(
                '{earlier}' AS earlier_split,
                '{later}' AS later_split,
                count_if({later} AND {earlier}) AS shared_customers,
                count_if({later} AND NOT {earlier}) AS only_later)""")
        for earlier, later in combinations(SPLITS, 2)
    )
    return membership.agg(array(*pairs).alias("pairs")).select(inline("pairs"))


def stratified_holdout(
    df: DataFrame,
    label_col: str,
    keys: Sequence[str],
    fraction: float = 0.25,
    seed: int = 7,
) -> DataFrame:
    """Set `split` to `test` for a random `fraction` of the rows, rounded up, and `train` otherwise.

    Each class is split proportionally to within one row. `keys` must uniquely identify the rows.
    """
    if not 0 < fraction < 1:
        raise ValueError("The held-out fraction must lie between 0 and 1")
    numerator, denominator = (
        Fraction(fraction).limit_denominator(10_000).as_integer_ratio()
    )
    is_test = f"pmod(rank * {numerator} - 1, {denominator}) < {numerator}"
    return _assign_stratified(
        df, label_col, keys, seed, "split", f"IF({is_test}, 'test', 'train')"
    )


def stratified_folds(
    df: DataFrame, label_col: str, keys: Sequence[str], folds: int = 5, seed: int = 42
) -> DataFrame:
    """Assign a random zero-based `fold`. Within each class, fold sizes differ by at most one."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    return _assign_stratified(
        df, label_col, keys, seed, "fold", f"int((rank - 1) % {folds})"
    )


def grouped_folds(
    df: DataFrame, label_col: str, group_col: str, folds: int = 5, seed: int = 42
) -> DataFrame:
    """Assign one random `fold` per group, so no customer appears in both training and validation data.

    Groups are stratified by their mean label, which approximately balances the classes.
    """
    rates = df.groupBy(group_col).agg(avg(label_col).alias("_rate"))
    return join_lookup(
        df,
        stratified_folds(rates, "_rate", [group_col], folds, seed).drop("_rate"),
        [group_col],
    )


def _assign_stratified(
    df: DataFrame,
    label_col: str,
    keys: Sequence[str],
    seed: int,
    output_col: str,
    assignment_sql: str,
) -> DataFrame:
    """Rank rows by class, in random order within each class, and derive `output_col` from the `rank`."""
    ranked_df = with_rank(df, [label_col, shuffle_key(seed, *keys), *keys])
    return ranked_df.withColumn(output_col, expr(assignment_sql)).drop(
        "rank", "group_size"
    )
