"""Aggregations over journeys, each a `path` of channels with a `converted` flag.

A journey runs from Start through its path's non-null elements to Conv or Null. `Null` is a state name,
not SQL NULL. Everything downstream of `transition_counts` uses its edges, which contain no identifiers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, try_divide, when

START, CONV, NULL = "Start", "Conv", "Null"

_CHANNELS_SQL = "coalesce(array_compact(path), array())"


def journey_summary(journeys: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute journey and conversion counts, conversion rate and mean path length."""
    return journeys.groupBy(*by).agg(
        expr("count(*) AS journeys"),
        expr("count_if(converted) AS conversions"),
        expr("avg(int(converted)) AS conversion_rate"),
        expr(f"avg(size({_CHANNELS_SQL})) AS mean_path_length"),
    )


def transition_counts(journeys: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count transitions between consecutive states as edges (`src`, `dst`, `n`), including self-loops."""
    outcome = f"IF(converted, '{CONV}', '{NULL}')"
    states = f"concat(array('{START}'), {_CHANNELS_SQL}, array({outcome})) AS states"
    transitions = (
        "arrays_zip(slice(states, 1, size(states) - 1), slice(states, 2, size(states)))"
    )
    return (
        journeys.select(*by, expr(states))
        .select(*by, expr(f"inline({transitions}) AS (src, dst)"))
        .groupBy(*by, "src", "dst")
        .agg(count("*").alias("n"))
    )


def journey_totals(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive total `journeys` and `conversions` from the transition counts."""
    return edges.groupBy(*by).agg(
        expr(f"coalesce(sum(IF(src = '{START}', n, 0)), 0) AS journeys"),
        expr(f"coalesce(sum(IF(dst = '{CONV}', n, 0)), 0) AS conversions"),
    )


def transition_probabilities(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `probability`: each edge's share of all transitions out of its source."""
    outflow = F.sum("n").over(Window.partitionBy(*by, "src"))
    return edges.withColumn("probability", try_divide("n", outflow))


def channel_traffic(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each channel's `touches` and last-touch conversions (`credited`), with total `conversions`."""
    return (
        edges.groupBy(*by, col("src").alias("channel"))
        .agg(
            F.sum("n").alias("touches"),
            expr(f"sum(IF(dst = '{CONV}', n, 0)) AS credited"),
        )
        .withColumn("conversions", F.sum("credited").over(Window.partitionBy(*by)))
        .filter(col("channel") != START)
    )


def last_touch(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each channel's `share` of conversions under last-touch attribution.

    Conversions without any channel stay in the denominator, so shares may add up to less than 1.
    """
    share = try_divide("credited", "conversions").alias("share")
    return channel_traffic(edges, by).select(*by, "channel", "credited", share)


def journey_graph(
    edges: DataFrame, min_probability: float = 0.055, by: Sequence[str] = ()
) -> DataFrame:
    """Return edges above `min_probability`, excluding self-loops, with visit counts for both endpoints."""
    inflow = F.sum("n").over(Window.partitionBy(*by, "dst"))
    outflow = F.sum("n").over(Window.partitionBy(*by, "src"))
    # Every journey that enters a channel also leaves it, so a channel's outflow equals its visits.
    return (
        transition_probabilities(edges.withColumn("dst_visits", inflow), by)
        .withColumn("src_visits", when(col("src") == START, 0).otherwise(outflow))
        .filter((col("src") != col("dst")) & (col("probability") > min_probability))
        .select(*by, "src", "dst", "probability", "src_visits", "dst_visits")
    )


def conversion_entry_audit(edges: DataFrame, cart_state: str) -> DataFrame:
    """Count purchases by preceding state; any not preceded by the cart indicate a tracking gap."""
    purchases = edges.filter(col("dst") == CONV)
    source = col("src")
    conditions = {
        "purchases": lit(True),
        "from_cart": source == cart_state,
        "from_other": source != cart_state,
        "from_start": source == START,
    }
    return purchases.agg(
        *(
            coalesce(F.sum(when(condition, col("n"))), lit(0)).alias(name)
            for name, condition in conditions.items()
        )
    ).withColumn("other_share", try_divide("from_other", "purchases"))
