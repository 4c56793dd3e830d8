"""Queries that attribute conversions to the marketing channels in completed journeys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillwise.jobs.attribution import attribute_journeys
from tillwise.operators import attribution, journeys, quality
from tillwise.sources.scratch import materialize, scratch_path
from tillwise.sources.tables import load_table, table_path
from tillwise.streaming.attribution import stream_attribution

SEGMENT = ["segment"]


def journey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise journey counts, conversions and path lengths per segment."""
    return journeys.journey_summary(load_table(spark, data_dir, "journeys"), SEGMENT)


def journey_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities per segment."""
    return journeys.transition_probabilities(
        _transition_counts(spark, data_dir, *SEGMENT), SEGMENT
    )


def journey_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main channel transitions with visit counts for their source and destination states."""
    return journeys.journey_graph(_transition_counts(spark, data_dir))


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each conversion to the last channel before it, per segment."""
    return journeys.last_touch(_transition_counts(spark, data_dir, *SEGMENT), SEGMENT)


def removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in conversion probability when each channel is removed, per segment."""
    return attribution.removal_effects(
        _transition_counts(spark, data_dir, *SEGMENT), SEGMENT
    ).drop("touches")


def posterior_attribution_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate channel attribution shares per segment, with 94% credible intervals."""
    edges = materialize(_transition_counts(spark, data_dir, *SEGMENT))
    traffic = journeys.channel_traffic(edges, SEGMENT).select(
        *SEGMENT, "channel", "touches"
    )
    intervals = attribution.share_intervals(
        attribution.sample_posterior(edges, by=SEGMENT), SEGMENT
    )
    return attribution.combine_channel_tables([traffic, intervals], SEGMENT)


def posterior_share_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 60-bin density histogram of each channel's posterior share across all journeys."""
    posterior = attribution.Posterior()
    draws = materialize(
        attribution.sample_posterior(_transition_counts(spark, data_dir), posterior)
    )
    density = expr(f"row_count / {posterior.draws} / (bin_high - bin_low)")
    return quality.histogram(draws, "share", 60, ["channel"]).withColumn(
        "density", density
    )


def channel_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that one channel's attribution exceeds another's, per segment."""
    return attribution.channel_dominance(
        _transition_counts(spark, data_dir, *SEGMENT), by=SEGMENT
    )


def journey_attribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removal-effect attribution with intervals alongside last-touch attribution for all journeys."""
    journeys_df = load_table(spark, data_dir, "journeys")
    return attribute_journeys(spark, journeys_df, scratch_path(spark)).read(
        "attribution"
    )


def attribution_interval_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare attribution interval widths between the first 2,000 journeys and the full dataset."""
    journeys_df = load_table(spark, data_dir, "journeys")
    return attribution.interval_by_volume(
        journeys_df, ["started_at", "journey_id"], sizes=[2_000]
    )


def journey_attribution_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly channel attribution incrementally from a stream of journeys."""
    return stream_attribution(
        spark, table_path(data_dir, "journeys"), scratch_path(spark)
    ).read()


def _transition_counts(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    return journeys.transition_counts(load_table(spark, data_dir, "journeys"), by)
