"""The journey graph with catalogue items as states, which is too large to solve as one matrix.

Two values per item are propagated along the edges with joins: the probability of converting within
the steps taken so far, and the probability that the journey is still in progress. The true conversion
probability lies between the first and their sum, which gives an exact stopping criterion.

Long chains and cycles created by bots would need one pass for every few steps, so slowly converging
items get two exact optimisations. Low-degree items are eliminated by connecting their neighbours
directly, which shrinks chains and cycles by a third per round. The rest are solved in parallel
blocks.
"""

from functools import partial
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillwise.operators.journeys import CONV, NULL, START
from tillwise.operators.ordering import with_rank
from tillwise.operators.sessions import PURCHASE, VIEW
from tillwise.session import run_concurrently
from tillwise.sources.scratch import materialize, scratch_path, scratch_scope
from tillwise.sources.tables import create_literal_df, union_by_name

_STEPS_PER_PASS = 8
# Maximum number of items that one task solves as a dense linear system.
_BLOCK_ITEMS = 2_000
# Eliminating an item connects each predecessor to each successor. This caps the edges created.
_MAX_ELIMINATION_EDGES = 36


def count_item_moves(events: DataFrame) -> DataFrame:
    """Count item transitions in `session_events`, up to each session's first purchase.

    A null `src` is a session start and a null `dst` is a purchase. Drop-offs are implicit: they are
    an item's visits minus its outgoing moves.
    """
    is_view = f"event_type = '{VIEW}' AND item_id IS NOT NULL"
    is_purchase = f"event_type = '{PURCHASE}'"
    return (
        events.where(f"purchases = 0 AND ({is_view} OR {is_purchase})")
        .selectExpr("previous_item AS src", f"IF({is_view}, item_id, NULL) AS dst")
        .groupBy("src", "dst")
        .agg(F.count("*").alias("n"))
    )


def item_transition_counts(moves: DataFrame, sessions: int) -> DataFrame:
    """Build the full journey graph, with Start, Conv and Null, from `count_item_moves` and a session count."""
    transitions = moves.selectExpr(
        f"coalesce(string(src), '{START}') AS src",
        f"coalesce(string(dst), '{CONV}') AS dst",
        "n",
    )
    flows = transitions.selectExpr("stack(2, dst, n, src, -n) AS (src, n)").where(
        col("src") != CONV
    )
    starts = create_literal_df(
        moves.sparkSession, [(START, sessions)], "src string, n bigint"
    )
    drop_offs = (
        union_by_name([flows, starts])
        .groupBy("src")
        .agg(lit(NULL).alias("dst"), F.sum("n").alias("n"))
    )
    return union_by_name([transitions, drop_offs.where("n > 0")])


def item_conversion_probability(
    moves: DataFrame, tolerance: float = 1e-3, max_passes: int | None = None
) -> DataFrame:
    """Compute each item's `visits` and eventual conversion probability, within a relative `tolerance`.

    Raises RuntimeError if `max_passes` is set and convergence needs more passes.
    """
    output_path = scratch_path(moves.sparkSession)
    with scratch_scope(moves.sparkSession):
        values = solve_expected_purchases(
            materialize(build_item_edges(materialize(moves))), tolerance, max_passes
        )
        # Assume that pending journeys convert at the same rate as completed ones.
        estimate = "least(converted / (1 - pending), 1D) AS p_conversion"
        return materialize(
            values.selectExpr("item_id", "visits", estimate), output_path
        )


def solve_expected_purchases(
    edges: DataFrame,
    tolerance: float,
    max_passes: int | None = None,
    relative_to: str = "converted",
) -> DataFrame:
    """Solve for the expected purchases from each item onwards, and the residual probability `pending`.

    `edges` is the output of `build_item_edges`. Iterates until `pending` is at most `tolerance` times
    the SQL expression `relative_to`.
    """
    values = edges.where("src = dst").selectExpr(
        "src AS item_id", "0D AS converted", "1D AS pending"
    )
    # Freeze items at half the tolerance, leaving the other half for the items that depend on them.
    is_final = f"pending <= {tolerance / 2}D * {relative_to}"
    converged = []
    elimination_rounds = []
    previous = Row(unreached=None, pending=1.0)
    for _ in islice(count(), max_passes):
        for _ in range(_STEPS_PER_PASS):
            values = _advance(edges, values)
        values = materialize(values)
        progress = values.selectExpr(
            "count_if(converted = 0 AND pending > 0) AS unreached",
            f"count_if(converted > 0 AND pending > {tolerance}D * {relative_to}) AS unsettled",
            f"avg(int({is_final})) AS final_share",
            "max(pending) AS pending",
        ).first()
        if progress.unreached in (0, previous.unreached):
            # Reachability has stabilised, so items that have not reached a purchase never will.
            values = values.withColumn(
                "pending", expr("IF(converted = 0, 0D, pending)")
            )
            if not progress.unsettled:
                return _back_substitute(
                    elimination_rounds, union_by_name([values, *converged])
                )
        if progress.final_share > 0.5:
            converged.append(values.where(is_final))
            block_values = values.withColumn("block", expr(f"IF({is_final}, NULL, 0)"))
            edges = materialize(
                _build_intra_block_edges(edges, block_values).drop("block")
            )
            values = values.where(f"NOT {is_final}")
        if progress.pending > previous.pending / 2:
            is_slow = f"pending >= {progress.pending / 4}D"
            edges, values, rounds = _eliminate_sparse_items(
                edges, values, is_slow, len(elimination_rounds)
            )
            elimination_rounds += rounds
            values = materialize(_solve_in_blocks(edges, values, is_slow))
        previous = progress
    raise RuntimeError(f"Item probabilities did not settle within {max_passes} passes")


def build_item_edges(moves: DataFrame) -> DataFrame:
    """Build the edges between distinct items, plus a zero-weight self-loop for each item.

    The self-loop stores the item's `visits`, the purchases that directly followed it, and its `exits`.
    Exits exclude consecutive views of the same item, which only delay the outcome.
    """
    arrivals = moves.selectExpr(
        "dst AS item", "n AS visits", "IF(src <=> dst, 0, n) AS exits"
    )
    purchases = moves.where("dst IS NULL").selectExpr("src AS item", "n AS bought")
    self_loops = (
        union_by_name([arrivals, purchases])
        .where("item IS NOT NULL")
        .groupBy("item")
        .agg(*(F.sum(name).alias(name) for name in ("visits", "exits", "bought")))
        .selectExpr("item AS src", "item AS dst", "visits", "exits", "bought")
    )
    weights = {name: col(name).cast("double") for name in ("n", "exits", "bought")}
    edges = union_by_name([moves.where("src <> dst"), self_loops]).fillna(0)
    return edges.withColumns(weights | {"undecided": lit(0.0)})


def _join_target_values(edges: DataFrame, values: DataFrame) -> DataFrame:
    # The null-safe join key forces a plain shuffle on both sides, so skewed partitions can be split.
    return edges.join(values.drop("visits"), expr("dst <=> item_id"), "left")


def _advance(edges: DataFrame, values: DataFrame) -> DataFrame:
    return (
        _join_target_values(edges, values)
        .groupBy(expr("src AS item_id"))
        .agg(
            expr("sum(visits) AS visits"),
            expr("sum(bought + n * coalesce(converted, 0)) / sum(exits) AS converted"),
            expr("sum(undecided + n * coalesce(pending, 0)) / sum(exits) AS pending"),
        )
    )


def _build_intra_block_edges(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Build the edges within each non-null `block`.

    Edges that leave a block are absorbed into `bought` and `undecided`, using the target's values.
    """
    members = values.where("block IS NOT NULL").selectExpr(
        "item_id AS member", "block AS own_block"
    )
    return (
        _join_target_values(edges.join(members, expr("src <=> member")), values)
        .withColumn("inside", expr("block <=> own_block"))
        .groupBy(expr("own_block AS block"), "src", expr("IF(inside, dst, src) AS dst"))
        .agg(
            expr("sum(IF(inside, n, 0)) AS n"),
            expr("sum(visits) AS visits"),
            expr("sum(exits) AS exits"),
            expr("sum(bought + IF(inside, 0, n * converted)) AS bought"),
            expr("sum(undecided + IF(inside, 0, n * pending)) AS undecided"),
        )
    )


def _eliminate_sparse_items(
    edges: DataFrame, values: DataFrame, is_slow: str, seed: int
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Eliminate slowly converging items until the rest fit in one block or a round removes too few.

    Returns the remaining edges and values, and the outgoing edges of the items eliminated in each round.
    """
    spark, rounds = edges.sparkSession, []
    slow_count = values.where(is_slow).count()
    previous_count = np.inf
    while _BLOCK_ITEMS < slow_count < 0.97 * previous_count:
        selected = materialize(
            _select_independent_set(edges, values.where(is_slow), seed + len(rounds))
        )
        out_edges = materialize(
            edges.join(selected, expr("src = item_id"), "left_semi")
        )
        remaining = [
            bypass_nodes(edges, out_edges),
            values.join(selected, "item_id", "left_anti"),
        ]
        edges, values = run_concurrently(
            spark, [partial(materialize, table) for table in remaining]
        )
        rounds.append(out_edges)
        slow_count, previous_count = values.where(is_slow).count(), slow_count
    return edges, values, rounds


def _select_independent_set(edges: DataFrame, items: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of low-degree items: those that hash lower than all adjacent candidates."""
    moves = edges.where("src <> dst")
    candidates = materialize(
        moves.selectExpr(
            "stack(2, src, 1, 0, dst, 0, 1) AS (item_id, outgoing, incoming)"
        )
        .groupBy("item_id")
        .agg(expr("sum(outgoing) * sum(incoming) AS new_edges"))
        .where(col("new_edges") <= _MAX_ELIMINATION_EDGES)
        .join(items, "item_id", "left_semi")
        .select("item_id")
    )
    excluded = (
        moves.join(candidates, expr("src = item_id"), "left_semi")
        .join(candidates, expr("dst = item_id"), "left_semi")
        .selectExpr(
            f"IF(xxhash64({seed}, src) > xxhash64({seed}, dst), src, dst) AS item_id"
        )
    )
    return candidates.join(excluded, "item_id", "left_anti")


def bypass_nodes(edges: DataFrame, out_edges: DataFrame) -> DataFrame:
    """Remove the source nodes of `out_edges`, rerouting their incoming edges proportionally to successors."""
    totals = out_edges.where("src = dst").selectExpr("src AS via", "exits AS total")
    shares = out_edges.join(totals, expr("src = via")).selectExpr(
        "via",
        "dst AS next",
        "n / total AS moving",
        "bought / total AS buying",
        "undecided / total AS waiting",
    )
    return (
        edges.join(totals, expr("src = via"), "left_anti")
        .join(shares, expr("dst = via"), "left")
        .groupBy(
            "src",
            expr(
                "CASE WHEN via IS NULL THEN dst WHEN next = via THEN src ELSE next END AS dst"
            ),
        )
        .agg(
            expr("sum(IF(next = src, 0, n * coalesce(moving, 1))) AS n"),
            expr("sum(visits) AS visits"),
            expr("sum(exits - IF(next = src, n * moving, 0)) AS exits"),
            expr("sum(bought + n * coalesce(buying, 0)) AS bought"),
            expr("sum(undecided + n * coalesce(waiting, 0)) AS undecided"),
        )
    )


def _back_substitute(rounds: list[DataFrame], values: DataFrame) -> DataFrame:
    """Restore eliminated items in reverse order, computing their values from those of their successors."""
    for out_edges in reversed(rounds):
        values = union_by_name([values, materialize(_advance(out_edges, values))])
    return values


def _solve_in_blocks(edges: DataFrame, values: DataFrame, is_slow: str) -> DataFrame:
    """Solve slowly converging items directly, as one linear system per block.

    Blocks are assigned by `pending` rank, since items in the same cycle converge at about the same rate.
    """

    def solve_block(graph: pd.DataFrame) -> pd.DataFrame:
        items = graph[graph["src"] == graph["dst"]].set_index("src")
        system = np.diag(items["exits"].to_numpy(float))
        indices = items.index.get_indexer(graph["src"]), items.index.get_indexer(
            graph["dst"]
        )
        system[indices] -= graph["n"].to_numpy()
        # The transpose is diagonally dominant by columns and so inverts without pivoting, which
        # keeps the probability of an item that cannot convert at exactly 0.
        converted, pending = (
            np.linalg.inv(system.T).T @ items[["bought", "undecided"]].to_numpy()
        ).T
        return pd.DataFrame(
            {"item_id": items.index, "converted": converted, "pending": pending}
        )

    fast_items = values.where(f"NOT {is_slow}")
    ranked = with_rank(values.where(is_slow), [-col("pending"), "item_id"])
    slow_items = ranked.selectExpr(
        *values.columns, f"(rank - 1) div {_BLOCK_ITEMS} AS block"
    )
    blocks = _build_intra_block_edges(
        edges, union_by_name([fast_items, slow_items])
    ).groupBy("block")
    return union_by_name(
        [
            fast_items,
            blocks.applyInPandas(
                solve_block, "item_id bigint, converted double, pending double"
            ),
        ]
    )
