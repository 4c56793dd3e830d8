"""Small-count suppression and differential privacy for externally shared transition counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, expr, when

from tillwise.functions.columns import array_literal
from tillwise.functions.randomness import hash_uniform, laplace_noise
from tillwise.operators.attribution import effect_intervals, sample_posterior
from tillwise.operators.behavior import BEHAVIORS, MAX_TRANSITIONS
from tillwise.operators.journeys import CONV, NULL, START
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import create_literal_df, union_by_name

MIN_COUNT = 50
EPSILONS = (0.5, 0.05)


def with_unobserved_transitions(
    edges: DataFrame, states: Sequence[str] = BEHAVIORS
) -> DataFrame:
    """Return one row per valid transition, with a count of 0 if unobserved. Drop invalid transitions."""
    transitions = [
        (src, dst, 0, True) for src in (START, *states) for dst in (*states, CONV, NULL)
    ]
    possible_edges = create_literal_df(
        edges.sparkSession,
        transitions,
        "src string, dst string, n bigint, possible boolean",
    )
    return (
        possible_edges.unionByName(edges, allowMissingColumns=True)
        .groupBy("src", "dst")
        .agg(F.sum("n").alias("n"), bool_or("possible").alias("possible"))
        .filter("possible")
        .drop("possible")
    )


def suppress_rare_edges(edges: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Set counts below `min_count` to 0, since a rare transition may identify a single shopper."""
    return edges.withColumn("n", when(col("n") >= min_count, col("n")).otherwise(0))


def release_noisy_counts(
    edges: DataFrame,
    seed: int | str,
    epsilons: Sequence[float] = EPSILONS,
    min_count: int = MIN_COUNT,
    sensitivity: int = MAX_TRANSITIONS,
    states: Sequence[str] = BEHAVIORS,
) -> DataFrame:
    """Return counts with Laplace noise per `epsilon` and transition, zeroing those below `min_count`.

    Noise is added to every possible transition before suppression, so neither row presence nor
    zeros reveal a true count. Anyone with the seed can remove the noise: keep it secret and use it
    for one set of counts only. Releasing several epsilons consumes their sum as privacy budget.
    """
    if not epsilons or min(epsilons) <= 0:
        raise ValueError("Epsilons must be positive")
    noise = laplace_noise(
        sensitivity / col("epsilon"), hash_uniform(seed, "epsilon", "src", "dst")
    )
    noisy_edges = (
        with_unobserved_transitions(edges, states)
        .withColumn(
            "epsilon", explode(array_literal(dict.fromkeys(epsilons), "double"))
        )
        .withColumn("n", col("n") + noise)
    )
    return suppress_rare_edges(noisy_edges, min_count).selectExpr(
        "epsilon", "src", "dst", "n AS released"
    )


def privacy_cost(
    edges: DataFrame,
    seed: int | str,
    epsilons: Sequence[float] = EPSILONS,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Compare the median removal effect with and without noise, per `epsilon` and `state`.

    The difference, `shift`, helps to choose an epsilon. Do not publish the result: it uses true counts.
    """
    edges = materialize(edges)
    edge_variants = union_by_name(
        [
            release_noisy_counts(edges, seed, epsilons, min_count).withColumnRenamed(
                "released", "n"
            ),
            suppress_rare_edges(with_unobserved_transitions(edges), min_count),
        ]
    )
    baseline_sql = (
        "max(IF(epsilon IS NULL, removal_effect_med, NULL)) OVER (PARTITION BY channel)"
    )
    return (
        effect_intervals(sample_posterior(edge_variants, by=["epsilon"]), ["epsilon"])
        .selectExpr(
            "epsilon",
            "channel AS state",
            "removal_effect_med",
            f"{baseline_sql} AS without_noise",
        )
        .filter("epsilon IS NOT NULL")
        .withColumn("shift", expr("removal_effect_med - without_noise"))
    )
