"""Queries on the retail transaction ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import datasets
from tillwise.jobs import ledger as ledger_jobs
from tillwise.jobs.affinity import find_product_affinities
from tillwise.jobs.segments import segment_customers
from tillwise.operators import ledger, snapshots, splits
from tillwise.sources.scratch import materialize, scratch_path
from tillwise.sources.tables import load_table, table_path
from tillwise.streaming.totals import stream_customer_lifetimes

FIRST_SNAPSHOT = date(2010, 3, 1)
LAST_SNAPSHOT = date(2011, 6, 1)
CUTOFFS = splits.Cutoffs(train_end=date(2011, 1, 1), validation_end=date(2011, 4, 1))
SCORING_DAY = date(2011, 11, 15)
TARGETS = dict(zip(("churn", "propensity"), snapshots.DEFAULT_HORIZONS.labels))


def raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "invoice_lines").withColumnRenamed(
        "price", "unit_price"
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep invoice lines with a customer ID and a valid price, adding a return flag and line revenue."""
    return ledger.with_text_ids(_load_transactions(spark, data_dir))


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the invoice lines dropped and retained during cleaning."""
    return ledger.transaction_summary(raw_ledger(spark, data_dir))


def transaction_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of customers, invoices and products per month and overall."""
    return ledger.approximate_monthly_summary(_load_transactions(spark, data_dir))


def customer_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer features as of 15 November 2011, a date with no labels available yet."""
    return snapshots.features_as_of(_load_transactions(spark, data_dir), SCORING_DAY)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five recency, frequency and monetary (RFM) segments as of 15 November 2011."""
    run = segment_customers(
        spark, raw_ledger(spark, data_dir), scratch_path(spark), SCORING_DAY
    )
    return run.read("customers")


def product_affinity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine product association rules with a minimum support of 0.1% and at least three invoices."""
    return find_product_affinities(
        spark, raw_ledger(spark, data_dir), scratch_path(spark)
    ).read("rules")


def customer_lifetime_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger and aggregate lifetime metrics per customer."""
    source_path = table_path(data_dir, "invoice_lines")
    return stream_customer_lifetimes(spark, source_path, scratch_path(spark)).read()


def retail_training_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly point-in-time customer features with churn and purchase labels."""
    return ledger_jobs.build_snapshots(
        spark,
        raw_ledger(spark, data_dir),
        scratch_path(spark),
        FIRST_SNAPSHOT,
        LAST_SNAPSHOT,
    ).read("snapshots")


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label completeness, row counts and label rates per month through the end of the ledger."""
    transactions = _load_transactions(spark, data_dir)
    ledger_end_date = snapshots.ledger_end(transactions)
    calendar = snapshots.snapshot_calendar(
        date(2010, 2, 15), date(2011, 12, 1), ledger_end_date
    )
    return snapshots.snapshot_summary(
        snapshots.build_snapshots(transactions, calendar.dates), calendar
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the train, validation and test splits, raising an error if they overlap in time."""
    split_snapshots = splits.assign_time_split(
        monthly_snapshots(spark, data_dir), CUTOFFS
    )
    rate_cols = {f"{name}_rate": label for name, label in TARGETS.items()}
    summary = materialize(splits.split_summary(split_snapshots, rate_cols))
    splits.check_split_order(summary.collect(), allow_empty=True)
    return summary


def split_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers shared by each pair of splits."""
    return splits.split_overlap(
        splits.assign_time_split(monthly_snapshots(spark, data_dir), CUTOFFS)
    )


def retail_churn_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the churn dataset with chronological splits and return its rows."""
    workspace = prepare_workspace(spark, data_dir, "churn")
    return datasets.read_dataset(spark, f"{workspace}/datasets/churn").rows


def retail_propensity_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchase propensity dataset with the splits shared by all targets and return its rows."""
    workspace = prepare_workspace(spark, data_dir, "propensity")
    return datasets.read_dataset(spark, f"{workspace}/datasets/propensity").rows


def retail_bucketed_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the propensity dataset from snapshots bucketed to join the churn splits without a shuffle."""
    workspace = scratch_path(spark, "workspace")
    num_buckets = spark.sparkContext.defaultParallelism
    snapshots_path = f"{workspace}/snapshots"
    splits_path = f"{workspace}/splits"
    invoice_lines = raw_ledger(spark, data_dir)
    ledger_jobs.build_snapshots(
        spark, invoice_lines, snapshots_path, FIRST_SNAPSHOT, LAST_SNAPSHOT, num_buckets
    )
    for name, target in TARGETS.items():
        output_path = f"{workspace}/datasets/{name}"
        datasets.prepare_dataset(
            spark,
            snapshots_path,
            output_path,
            splits_path,
            target,
            **vars(CUTOFFS),
            buckets=num_buckets,
        )
    return datasets.read_dataset(spark, f"{workspace}/datasets/propensity").rows


def monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    transactions = _load_transactions(spark, data_dir)
    return snapshots.monthly_snapshots(transactions, FIRST_SNAPSHOT, LAST_SNAPSHOT)


def prepare_workspace(spark: SparkSession, data_dir: str, *targets: str) -> str:
    """Create a workspace with each target's dataset at the path the bundled configurations expect."""
    workspace = scratch_path(spark, "workspace")
    snapshots_df = materialize(monthly_snapshots(spark, data_dir))
    for target in targets:
        datasets.prepare_dataset(
            spark,
            snapshots_df,
            output=f"{workspace}/datasets/{target}",
            split_store=f"{workspace}/splits",
            target=TARGETS[target],
            train_end=CUTOFFS.train_end,
            validation_end=CUTOFFS.validation_end,
        )
    return workspace


def _load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.clean_transactions(raw_ledger(spark, data_dir))
