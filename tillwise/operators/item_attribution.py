"""Removal effects on the journey graph with one state per catalogue item.

Removing an item loses the shoppers who reach it and later convert. An item's reach is its total visits
divided by the expected visits per shopper who reaches it, so that expectation is the only extra quantity
needed. It is computed for all items at once, by propagating random walks along the edges with joins.

A forward and a backward walk start from each item, and their intersections are return paths. Any missed
path runs from the forward frontier to the backward one, so the residual mass of the two walks bounds the
error (compare Lofgren, Banerjee and Goel, 2016). Nearly every item converges within a few steps.

The remaining items, such as pages in a bot's loop, fall back to a forward walk that runs to convergence.
Probability mass at an item is pushed only while it could still affect the result. The inflow to the walk's
origin bounds how much mass can return: little from a high-traffic item to a low-traffic one (compare
Andersen, Chung and Lang, 2006). Both methods have a proven error bound, and their cost scales with the
number of moves in the graph rather than quadratically with the number of items.
"""

import math
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, least, lit, try_divide

from tillwise.functions.columns import parse_expressions
from tillwise.operators import item_graph
from tillwise.operators.skew import join_lookup
from tillwise.session import run_concurrently, rows_per_task
from tillwise.sources.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    successive_tables,
)
from tillwise.sources.tables import union_by_name

# Per-step push thresholds, in multiples of the tolerance, on a walk's share of an item's traffic.
_BIDIRECTIONAL_WALK_SHARES = (2.5, 2.0, 1.0, 0.5, 0.2, 0.1)
# Up to this journey length, the coarse bound from the first few steps is tight enough.
_SHORT_JOURNEY_LENGTH = 32
# Walks still unconverged after this many steps are in a bot's loop, and switch to path doubling.
_SINGLE_WALK_STEPS = 12
# Chains of up to about this many items are traversed rather than contracted.
_SHORT_CORRIDOR = 256


def item_removal_effects(moves: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute `visits`, `last_touch_purchases`, `removal_effect` and `share` for each item.

    `moves` is the output of `item_graph.count_item_moves`. Effects and shares are within a relative
    `tolerance`. An item with no path to a purchase has an effect of exactly 0. Effects are null if there
    are no purchases, and shares are null if no item has an effect.
    """
    spark = moves.sparkSession
    output_path = scratch_path(spark)
    with scratch_scope(spark):
        moves = materialize(moves)
        edges = materialize(item_graph.build_item_edges(moves))
        reversed_edges = edges.withColumns(parse_expressions(src="dst", dst="src"))
        (
            conversion_probs,
            (forward_lengths, _),
            (backward_lengths, max_length),
            (purchases,),
        ) = run_concurrently(
            spark,
            [
                partial(item_graph.item_conversion_probability, moves, tolerance / 10),
                partial(_bound_journey_lengths, edges),
                partial(_bound_journey_lengths, reversed_edges),
                moves.filter("dst IS NULL").agg(F.sum("n")).first,
            ],
        )
        items = edges.filter("src = dst").selectExpr(
            "src AS item_id", "exits", "bought"
        )
        # An item that cannot convert has no path back to one that can.
        non_converting = conversion_probs.filter("p_conversion = 0")
        pruned_edges = edges.join(non_converting, expr("dst = item_id"), "left_anti")
        graph, representatives = _contract_chains(
            pruned_edges, items.select("item_id"), max_length
        )
        reach = _estimate_reach(
            graph, forward_lengths, backward_lengths, 0.75 * tolerance
        )
        shares = reach.join(items, "item_id").selectExpr(
            "item_id AS twin", "first_visits / exits AS first"
        )
        lost_purchases = expr("IF(p_conversion = 0, 0D, exits * first * p_conversion)")
        effects = materialize(
            items.join(conversion_probs, "item_id")
            .join(representatives.join(shares, "twin", "left"), "item_id")
            .select(
                "item_id",
                "visits",
                expr("bigint(bought) AS last_touch_purchases"),
                (least(lost_purchases, lit(purchases)) / lit(purchases)).alias(
                    "removal_effect"
                ),
            )
        )
        total = effects.agg(F.sum("removal_effect")).first()[0]
        return materialize(
            effects.withColumn("share", try_divide("removal_effect", lit(total))),
            output_path,
        )


def _bound_journey_lengths(edges: DataFrame) -> tuple[DataFrame, float]:
    """Return upper bounds on each item's expected remaining journey `length` and on their maximum."""
    for tolerance in (0.5, 1e-3):
        lengths = item_graph.solve_expected_purchases(
            edges.withColumn("bought", col("exits")), tolerance, relative_to="1"
        )
        max_length = (
            lengths.agg(expr("max(converted / (1 - pending))")).first()[0] or 1.0
        )
        if max_length <= _SHORT_JOURNEY_LENGTH:
            break
    # Rounding up lowers the cardinality, which improves compression.
    bound = f"ceil(8 * (converted + pending * {max_length!r}D)) / 8 AS length"
    return lengths.selectExpr("item_id", bound), max_length


def _contract_chains(
    edges: DataFrame, items: DataFrame, max_length: float
) -> tuple[DataFrame, DataFrame]:
    """Contract long chains and map each item to a representative (`twin`) with the same revisit rate.

    In a chain, such as a crawler's path through otherwise unvisited pages, each item has one successor and
    is its only predecessor. Every cycle through either item therefore passes through both.
    """
    spark = edges.sparkSession
    representatives = items.withColumn("twin", col("item_id"))
    for seed in range(math.ceil(math.log(max_length / _SHORT_CORRIDOR, 4 / 3))):
        moves = edges.filter("src <> dst")
        sole_neighbours = (
            moves.groupBy(key).agg(
                expr(f"IF(count(*) = 1, min({neighbour}), NULL) AS {neighbour}")
            )
            for key, neighbour in (("src", "dst"), ("dst", "src"))
        )
        # Sampling on the sign of each item's hash selects a quarter of the links, no two of them adjacent.
        is_sampled = f"xxhash64({seed}, src) < 0 AND xxhash64({seed}, dst) >= 0"
        links = (
            next(sole_neighbours)
            .join(next(sole_neighbours), ["src", "dst"])
            .filter(is_sampled)
        )
        links = materialize(links.selectExpr("src AS staying", "dst AS twin"))
        if links.count() < _SHORT_CORRIDOR / 4:
            break
        out_edges = edges.join(links, expr("src = twin"), "left_semi")
        remapped = representatives.join(links, "twin", "left").selectExpr(
            "item_id", "coalesce(staying, twin) AS twin"
        )
        tables = item_graph.bypass_nodes(edges, out_edges), remapped
        edges, representatives = run_concurrently(
            spark, [partial(materialize, table) for table in tables]
        )
    return edges, representatives


def _estimate_reach(
    edges: DataFrame, ahead: DataFrame, behind: DataFrame, tolerance: float
) -> DataFrame:
    """Estimate `first_visits`, the number of journeys that reach each item.

    Overestimates by at most the relative `tolerance`. `ahead` and `behind` are the forward and backward
    length bounds from `_bound_journey_lengths`.
    """
    spark = edges.sparkSession
    item_exits = edges.filter("src = dst").selectExpr("src AS item_id", "exits")
    lengths = ahead.toDF("item_id", "ahead").join(
        behind.toDF("item_id", "behind"), "item_id"
    )
    items = materialize(item_exits.join(lengths, "item_id"))
    adjacency = _build_adjacency_lists(edges, items)
    estimates = []
    # Both of an item's walks are combined in one task, so the highest-traffic items use forward walks only.
    walks = items.filter(col("exits") <= rows_per_task(spark)).selectExpr(
        "item_id AS origin",
        "exits AS total",
        "item_id AS item",
        "1D AS ahead",
        "1D AS behind",
    )
    for share in _BIDIRECTIONAL_WALK_SHARES:
        advanced = materialize(
            _advance_bidirectional_walks(walks, adjacency, share * tolerance, tolerance)
        )
        estimates.append(
            advanced.filter("NOT busy").selectExpr("origin AS item_id", "first_visits")
        )
        walks = advanced.filter("busy")
        if walks.isEmpty():
            break
    remaining = materialize(
        items.join(union_by_name(estimates), "item_id", "left_anti").selectExpr(
            "item_id AS origin"
        )
    )
    if not remaining.isEmpty():
        inflows = items.selectExpr("item_id", "exits * behind AS inflow")
        estimates.append(
            _estimate_first_visits(
                _initialize_walks(edges, inflows), remaining, tolerance
            )
        )
    return union_by_name(estimates)


def _build_adjacency_lists(edges: DataFrame, items: DataFrame) -> DataFrame:
    """Build arrays of neighbours and their statistics per item (`via`) and `direction`, including self-loops.

    Arrays are much cheaper to shuffle than one row per edge. Those of high-traffic items are split into chunks.
    """
    sources = items.selectExpr("item_id AS via", "exits AS leaving")
    two_way_edges = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (direction, via, item_id)", "n"
    )
    entry = (
        "struct(item_id AS item, n, exits, IF(direction, ahead, behind) - 1 AS further)"
    )
    chunk_id = expr(
        f"pmod(xxhash64(item_id), ceil(leaving / {rows_per_task(edges.sparkSession)}))"
    )
    adjacency = (
        join_lookup(
            join_lookup(two_way_edges, items, ["item_id"], "inner"),
            sources,
            ["via"],
            "inner",
        )
        .groupBy("direction", "via", "leaving", chunk_id)
        .agg(collect_list(expr(entry)).alias("next"))
    )
    columns = (f"next.{name}" for name in ("item", "n", "exits", "further"))
    return materialize(adjacency.select("direction", "via", "leaving", *columns))


def _advance_bidirectional_walks(
    walks: DataFrame, adjacency: DataFrame, share: float, tolerance: float
) -> DataFrame:
    """Advance each `origin`'s forward and backward walks one step, flagging unconverged origins as `busy`.

    `walks` holds only the items to expand, with their forward (`ahead`) and backward (`behind`) visits.
    The expansion to their neighbours is recomputed at each step, and is neither shuffled nor stored.

    By the Cauchy-Schwarz inequality, the uncounted visits to the origin are at most the geometric mean
    of the two walks' error terms (`doubt_*`). A converged origin keeps only its own row.
    """
    sides = {"ahead": "forward", "behind": "NOT forward"}
    item_aggs, error_terms, next_visits = {}, {}, {}
    for side, is_side in sides.items():
        item_aggs[side] = (
            f"sum(IF({is_side}, seen * n / leaving, 0)) + int(item = origin)"
        )
        item_aggs[f"seen_{side}"] = f"sum(IF({is_side} AND item = place, seen, 0))"
        item_aggs[f"further_{side}"] = f"max(IF({is_side}, further, 0))"
        error_terms[f"doubt_{side}"] = (
            f"sum(total / exits * pow({side} - seen_{side}, 2) * further_{side})"
        )
        next_visits[f"next_{side}"] = (
            f"IF(seen_{side} > 0 OR total * {side} > {share!r}D * exits, {side}, 0)"
        )
    origin_visits = "sum(IF(item = origin, seen_ahead, 0) + total / exits * (ahead - seen_ahead) * behind)"
    origin_aggs = error_terms | {"visits": origin_visits}
    unpivot_sides = "stack(2, true, ahead, false, behind) AS (forward, seen)"
    return (
        walks.selectExpr("origin", "total", "item AS place", unpivot_sides)
        .filter("seen > 0")
        .join(adjacency, expr("place <=> via AND forward = direction"))
        .drop("via", "direction")
        .repartition("origin")
        .selectExpr(
            *("origin", "total", "place", "forward", "seen", "leaving"),
            "inline(arrays_zip(item, n, exits, further)) AS (item, n, exits, further)",
        )
        .groupBy("origin", "total", "item", "exits")
        .agg(
            *(
                column.alias(name)
                for name, column in parse_expressions(**item_aggs).items()
            )
        )
        .withColumns(parse_expressions(**next_visits))
        .groupBy(
            "origin",
            "total",
            *next_visits,
            expr("IF(next_ahead + next_behind > 0, item, NULL) AS kept"),
        )
        .agg(
            *(
                column.alias(name)
                for name, column in parse_expressions(**origin_aggs).items()
            )
        )
        .withColumns(
            {
                name: F.sum(name).over(Window.partitionBy("origin"))
                for name in origin_aggs
            }
        )
        .withColumn(
            "busy", expr(f"sqrt(doubt_ahead * doubt_behind) > {tolerance!r}D * visits")
        )
        .filter("kept = origin OR (busy AND kept IS NOT NULL)")
        .withColumnsRenamed(
            {"kept": "item", "next_ahead": "ahead", "next_behind": "behind"}
        )
        .selectExpr(
            "origin", "total", "item", *sides, "busy", "total / visits AS first_visits"
        )
    )


def _initialize_walks(edges: DataFrame, inflows: DataFrame) -> DataFrame:
    """Return each walk's state after one step: one visit `seen` at its `origin`, and `pending` mass elsewhere."""
    items = (
        edges.filter("src = dst")
        .selectExpr("src AS item_id", "exits")
        .join(inflows, "item_id")
    )
    origins = items.toDF("src", "total", "inflow")
    targets = items.selectExpr("item_id AS dst", "exits")
    moves = join_lookup(
        join_lookup(edges.select("src", "dst", "n"), origins, ["src"]), targets, ["dst"]
    )
    state_columns = ["double(int(src = dst)) AS seen", "n / total AS pending"]
    return materialize(
        moves.selectExpr(
            "src AS origin", "inflow", "dst AS item", "exits", *state_columns
        )
    )


def _estimate_first_visits(
    initial_walks: DataFrame, origins: DataFrame, tolerance: float
) -> DataFrame:
    """Estimate `first_visits` for `origins` as in `_estimate_reach`, using only forward walks."""
    # The maximum of this over a walk's rows bounds its uncounted visits to the origin.
    error_bound = expr("pending * inflow / exits")
    walks = initial_walks.join(origins, "origin", "left_semi")
    with successive_tables(initial_walks.sparkSession) as store:
        for step in count(1):
            unconverged = (
                walks.filter(error_bound > tolerance)
                .selectExpr("origin", "true AS busy")
                .distinct()
            )
            retained = walks.join(unconverged, "origin", "left").filter(
                "busy OR origin = item"
            )
            strides = initial_walks
            if step > _SINGLE_WALK_STEPS:
                strides = union_by_name(
                    [
                        retained.filter("busy"),
                        initial_walks.join(unconverged, "origin", "left_anti"),
                    ]
                )
            # Push at half the tolerance so that rows do not cross the bound one by one in later steps.
            flagged = retained.withColumn(
                "pushed", col("busy").isNotNull() & (error_bound > tolerance / 2)
            )
            observation = Observation()
            walks = store(
                _follow(flagged, strides).observe(
                    observation, F.max(error_bound).alias("doubt")
                )
            )
            if (observation.get["doubt"] or 0.0) <= tolerance:
                origin_rows = walks.filter("origin = item")
                reach = origin_rows.selectExpr(
                    "item AS item_id", "exits / (seen + pending) AS first_visits"
                )
                return materialize(reach)


def _follow(walks: DataFrame, strides: DataFrame) -> DataFrame:
    """Propagate each `pushed` row's pending mass along the walk in `strides` that starts at its item."""
    transitions = strides.selectExpr(
        "origin AS via", "item", "exits", "seen", "pending"
    )
    propagated = (
        walks.filter("pushed")
        .selectExpr("origin", "inflow", "item AS place", "pending AS chance")
        # The null-safe join key forces a plain shuffle on both sides, so skewed partitions can be split.
        .join(transitions, expr("place <=> via"))
        .withColumns(
            parse_expressions(seen="chance * seen", pending="chance * pending")
        )
    )
    retained = walks.withColumn("pending", expr("IF(pushed, 0D, pending)"))
    return (
        union_by_name([propagated, retained])
        .groupBy("origin", "inflow", "item", "exits")
        .agg(expr("sum(seen) AS seen"), expr("sum(pending) AS pending"))
    )
