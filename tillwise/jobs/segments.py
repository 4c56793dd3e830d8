"""Customer segmentation job."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import avg, count

from tillwise.jobs.ledger import read_ledger
from tillwise.models.segments import assign_segments
from tillwise.operators.ledger import clean_transactions
from tillwise.operators.snapshots import features_as_of
from tillwise.sources.outputs import Output, Version
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Source, require_columns


def segment_customers(
    spark: SparkSession,
    ledger: Source,
    output: str,
    day: date,
    features: Sequence[str] = ("recency_days", "frequency_90d", "monetary_90d"),
    segments: int = 5,
    seed: int = 42,
) -> Version:
    """Cluster all customers by their features as of `day`, and write each segment's size and feature means."""
    features_df = features_as_of(clean_transactions(read_ledger(spark, ledger)), day)
    require_columns(features_df, features)
    customers_df = materialize(features_df.select("customer_id", *features))
    with Output(spark, output).publish() as version:
        assignments_df = version.write(
            "customers", assign_segments(customers_df, features, segments, seed)
        )
        mean_exprs = (avg(name).alias(name) for name in features)
        summary_df = assignments_df.groupBy("segment").agg(
            count("*").alias("customers"), *mean_exprs
        )
        version.write("segments", summary_df, "csv")
    return version
