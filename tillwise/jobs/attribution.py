"""Attribution of conversions to marketing channels and to on-site behaviours."""

import secrets
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import avg, expr

from tillwise.operators import attribution, behavior, item_graph, privacy
from tillwise.operators.attribution import Posterior
from tillwise.operators.item_attribution import item_removal_effects
from tillwise.operators.journeys import journey_totals, transition_counts
from tillwise.operators.sessions import session_events
from tillwise.session import run_concurrently
from tillwise.sources.outputs import Output, Version
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Source, read_job_output, read_source, union_by_name

EDGE_SCHEMA = "src string, dst string, n bigint"
EVENT_COLUMNS = ("event_id", "event_time", "visitor_id", "event_type", "item_id")


def attribute_journeys(
    spark: SparkSession,
    journeys: Source,
    output: str,
    draws: int = Posterior.draws,
    seed: int = Posterior.seed,
) -> Version:
    """Attribute conversions to channels by removal effect (with credible intervals) and by last touch."""
    journeys_df = read_source(spark, journeys, required=["path", "converted"])
    edges_df = materialize(transition_counts(journeys_df))
    posterior_df = materialize(
        attribution.sample_posterior(edges_df, Posterior(draws, seed=seed))
    )
    with Output(spark, output).publish() as version:

        def write_report() -> None:
            report_df = version.write(
                "attribution", attribution.attribution_report(edges_df, posterior_df)
            )
            difference = expr("post_median - last_touch")
            version.write(
                "report",
                report_df.withColumn("median_minus_last_touch", difference),
                "csv",
            )

        (journey_count, conversion_count), (posterior_mean,), *_ = run_concurrently(
            spark,
            [
                journey_totals(edges_df).first,
                posterior_df.agg(avg("p_conversion")).first,
                write_report,
                partial(version.write, "transition_counts", edges_df, "csv"),
            ],
        )
        version.facts.update(
            journeys=journey_count,
            observed_conversion_probability=(
                conversion_count / journey_count if journey_count else None
            ),
            posterior_conversion_probability=posterior_mean,
        )
    return version


def map_categories(
    spark: SparkSession, change_logs: Sequence[Source], output: str
) -> Version:
    """Build the item-to-category lookup table from the catalogue's change log files."""
    required = ["item_id", "changed_at", "property_name", "property_value"]
    log_df = union_by_name(
        read_source(spark, src, SCHEMAS["item_properties"], required)
        for src in change_logs
    )
    with Output(spark, output).publish() as version:
        version.write("categories", behavior.item_category_map(log_df))
    return version


def count_behaviors(
    spark: SparkSession, events: Source, categories: Source, output: str
) -> Version:
    """Aggregate the clickstream into behaviour transition counts that contain no identifiers."""
    events_df = read_source(spark, events, SCHEMAS["web_events"], EVENT_COLUMNS)
    categories_df = read_job_output(
        spark, categories, "categories", "item_id bigint, category string"
    )
    sessions_df = behavior.behavior_journeys(session_events(events_df, categories_df))
    paths_df = materialize(sessions_df.select("path", "converted", "event_count"))
    totals_df = paths_df.selectExpr(
        "coalesce(sum(event_count), 0) AS events",
        "count(*) AS sessions",
        "count_if(converted) AS purchasing_sessions",
    )
    with Output(spark, output).publish() as version:
        write_counts = partial(
            version.write, "transition_counts", transition_counts(paths_df), "csv"
        )
        version.facts.update(
            run_concurrently(spark, [totals_df.first, write_counts])[0].asDict()
        )
    return version


def attribute_items(
    spark: SparkSession, events: Source, output: str, tolerance: float = 0.01
) -> Version:
    """Attribute purchases to catalogue items by removal effect and by last touch.

    Also writes the item transition counts, which contain no visitor or session identifiers.
    """
    events_df = session_events(
        read_source(spark, events, SCHEMAS["web_events"], EVENT_COLUMNS)
    )
    session_keys = ["visitor_id", "session_start"]
    df = materialize(
        events_df.select(
            *session_keys, "event_type", "item_id", "previous_item", "purchases"
        )
    )
    edges_df = materialize(item_graph.count_item_moves(df))
    session_count = df.select(*session_keys).distinct().count()
    with Output(spark, output).publish() as version:
        version.write(
            "transition_counts",
            item_graph.item_transition_counts(edges_df, session_count),
        )
        version.write("attribution", item_removal_effects(edges_df, tolerance))
        version.facts.update(sessions=session_count, tolerance=tolerance)
    return version


def attribute_privately(
    spark: SparkSession,
    counts: Source,
    output: str,
    epsilons: Sequence[float] = privacy.EPSILONS,
    min_count: int = privacy.MIN_COUNT,
    seed: str | None = None,
) -> Version:
    """Publish noisy behaviour counts with small counts suppressed, and the resulting removal effects.

    Neither the true counts nor the noise seed are written. If `seed` is omitted, a cryptographically
    secure seed is generated and discarded after use.
    """
    edges_df = read_job_output(
        spark, counts, "transition_counts", EDGE_SCHEMA, ["src", "dst", "n"]
    )
    noise_seed = secrets.token_hex() if seed is None else seed
    with Output(spark, output).publish() as version:
        noisy_df = privacy.release_noisy_counts(
            edges_df, noise_seed, epsilons, min_count
        )
        released_df = version.write(
            "released_counts", noisy_df, "csv"
        ).withColumnRenamed("released", "n")
        posterior_df = attribution.sample_posterior(released_df, by=["epsilon"])
        effects_df = attribution.effect_intervals(posterior_df, ["epsilon"])
        version.write(
            "removal_effects", effects_df.withColumnRenamed("channel", "state"), "csv"
        )
        version.facts.update(epsilons=list(epsilons), min_count=min_count)
    return version
