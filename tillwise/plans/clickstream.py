"""Clickstream queries for sessionization, behaviour classification and attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise.jobs.attribution import (
    attribute_items,
    attribute_privately,
    count_behaviors,
    map_categories,
)
from tillwise.operators import (
    attribution,
    behavior,
    item_graph,
    journeys,
    privacy,
    sessions,
)
from tillwise.sources.scratch import materialize, scratch_path
from tillwise.sources.tables import load_table, table_path
from tillwise.streaming.sessions import SESSION_DATE_EXPRS, stream_sessions

# A public seed makes these reports reproducible but provides no privacy. Real releases use a secret seed.
DEMO_SEED = "42"


def item_category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's latest category from the catalogue change log."""
    change_log = load_table(spark, data_dir, "item_properties")
    return map_categories(spark, [change_log], scratch_path(spark)).read("categories")


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's events with a 30-minute inactivity timeout."""
    return sessions.sessionize(load_table(spark, data_dir, "web_events"))


def web_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same sessions as `web_sessions` with a streaming query."""
    session_table = stream_sessions(
        spark, table_path(data_dir, "web_events"), scratch_path(spark)
    )
    return session_table.read().drop(*SESSION_DATE_EXPRS)


def web_sessions_bounded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same sessions as `web_sessions`, limiting streaming state to the last two hours of events."""
    events_path = table_path(data_dir, "web_events")
    return (
        stream_sessions(spark, events_path, scratch_path(spark), lateness="2 hours")
        .read()
        .drop(*SESSION_DATE_EXPRS)
    )


def behavior_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each view and cart event with its shopping behaviour."""
    return behavior.behavior_states(_session_events(spark, data_dir))


def behavior_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each session to an ordered path of behaviours with a conversion outcome."""
    return behavior.behavior_journeys(_session_events(spark, data_dir)).drop(
        "event_count"
    )


def behavior_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return transition counts between behaviours, without identifiers."""
    events = load_table(spark, data_dir, "web_events")
    categories = item_category_map(spark, data_dir)
    return count_behaviors(spark, events, categories, scratch_path(spark)).read(
        "transition_counts"
    )


def conversion_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit tracking gaps by counting purchases that do not directly follow an add-to-cart."""
    return journeys.conversion_entry_audit(
        _transition_counts(spark, data_dir), behavior.ADD_TO_CART
    )


def behavior_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each behaviour's removal effect on purchases, with rare transitions suppressed."""
    edges = materialize(_suppressed_transition_counts(spark, data_dir))
    visits = (
        edges.filter(col("dst").isin(*behavior.BEHAVIORS))
        .groupBy(col("dst").alias("channel"))
        .agg(F.sum("n").alias("visits"))
    )
    effects = attribution.effect_intervals(attribution.sample_posterior(edges))
    return attribution.combine_channel_tables([visits, effects]).withColumnRenamed(
        "channel", "state"
    )


def behavior_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that one behaviour's purchase attribution exceeds another's."""
    return attribution.channel_dominance(
        _suppressed_transition_counts(spark, data_dir)
    ).toDF("state_a", "state_b", "probability")


def private_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transition counts with session-level noise and small-cell suppression at two privacy levels."""
    return privacy.release_noisy_counts(_transition_counts(spark, data_dir), DEMO_SEED)


def private_behavior_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate behaviour removal effects using only the noisy counts, at two privacy levels."""
    counts = behavior_transition_counts(spark, data_dir)
    run = attribute_privately(spark, counts, scratch_path(spark), seed=DEMO_SEED)
    return run.read("removal_effects")


def privacy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error that noise adds to each behaviour's removal effect across privacy levels."""
    return privacy.privacy_cost(
        _transition_counts(spark, data_dir), DEMO_SEED, (2.0, 1.0, 0.5, 0.1, 0.05)
    )


def item_conversion_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a shopper converts after viewing each item."""
    events = sessions.session_events(load_table(spark, data_dir, "web_events"))
    return item_graph.item_conversion_probability(item_graph.count_item_moves(events))


def item_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's removal effect on purchases alongside its last-touch attribution."""
    events = load_table(spark, data_dir, "web_events")
    return attribute_items(spark, events, scratch_path(spark)).read("attribution")


def _session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    categories = behavior.item_category_map(
        load_table(spark, data_dir, "item_properties")
    )
    return sessions.session_events(
        load_table(spark, data_dir, "web_events"), categories
    )


def _transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.transition_counts(behavior_journeys(spark, data_dir))


def _suppressed_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return privacy.suppress_rare_edges(
        privacy.with_unobserved_transitions(_transition_counts(spark, data_dir))
    )
