"""Exact attribution for journey graphs that are too large for a single task.

The inverse of a graph's flow matrix (outgoing transition counts on the diagonal, minus the counts between
states) gives the removal effects of all channels at once. The matrix is split into square tiles, stored
one per row, and inverted by block Gauss-Jordan elimination. There is one pass per block row, in which
each tile is grouped with the two tiles that update it. A task holds three tiles at a time, all-zero tiles
are omitted, and each pass processes every graph in the table. Cycles with a low exit probability add no cost.

Each posterior draw is treated as another graph in the same passes, and is sampled tile by tile.

Dense graphs produce dense tiles, so the cost is cubic in the number of states. If the state space grows
with the data, use `item_attribution`, which is approximate but scales linearly.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from tillwise.functions.arrays import from_bytes
from tillwise.functions.columns import parse_expressions
from tillwise.functions.randomness import shuffle_key
from tillwise.operators.journeys import CONV, NULL, START
from tillwise.operators.ordering import with_rank
from tillwise.operators.skew import join_lookup
from tillwise.sources.scratch import materialize, successive_tables
from tillwise.sources.tables import union_by_name

TILE_STATES = 1_024

_TILE_SCHEMA = (
    "graph string, tiles bigint, i bigint, j bigint, cells binary, entries binary"
)
_TILE_KEYS = ["graph", "tiles", "i", "j"]
# Matrix indices of the two states present in every graph.
_START, _CONV = 0, 1
# Posterior draws are batched up to this many tiles per core to bound storage.
_TILES_PER_CORE = 64


def absorb_in_tiles(edges: DataFrame) -> DataFrame:
    """Compute `touches` and `p_through` for each `state` except Conv and Null.

    `edges` must have `graph`, `src`, `dst` and `n` columns. `p_through` is the probability of
    visiting the state and later converting. For Start, it is the overall conversion probability.
    """
    size = TILE_STATES
    states = _numbered_states(edges, size)
    probabilities = _solve_absorbing_chains(
        _flow_tiles(edges, states, size), states, size
    )
    return states.join(probabilities, ["graph", "number"]).select(
        "graph", "state", "touches", "p_through"
    )


def draw_in_tiles(edges: DataFrame, draws: int, prior: float, seed: int) -> DataFrame:
    """Sample `p_through` per `graph`, `draw` and `state`, with Dirichlet(counts + prior) transitions.

    Draws are deterministic for a given seed, regardless of partitioning or task retries.
    """
    size = TILE_STATES
    states = _numbered_states(edges, size)
    counts = materialize(_count_tiles(edges, states, size))
    max_tiles = _TILES_PER_CORE * edges.sparkSession.sparkContext.defaultParallelism
    batch_size = max(1, max_tiles // max(counts.count(), 1))
    batch_results = []
    for batch_start in range(0, draws, batch_size):
        draw_ids = explode(
            sequence(lit(batch_start), lit(min(batch_start + batch_size, draws) - 1))
        )
        replicated = counts.withColumn("draw", draw_ids).withColumn(
            "graph", concat_ws(":", "draw", "graph")
        )
        batch_results.append(
            _solve_absorbing_chains(
                _sample_flow_tiles(replicated, size, prior, seed), states, size
            )
        )
    key_columns = parse_expressions(
        draw="int(split(graph, ':', 2)[0])", graph="split(graph, ':', 2)[1]"
    )
    samples = (
        union_by_name(batch_results)
        .withColumns(key_columns)
        .join(states, ["graph", "number"])
    )
    return samples.select("graph", "draw", "state", "p_through")


def _solve_absorbing_chains(
    flow_tiles: DataFrame, states: DataFrame, size: int
) -> DataFrame:
    """Invert the flow matrices and return `p_through` per `graph` and state `number`, excluding Conv."""

    def extract_vectors(
        tile: np.ndarray, i: int, j: int
    ) -> dict[str, tuple[int, np.ndarray]]:
        vectors = {"returns": (i, tile.diagonal())} if i == j else {}
        vectors |= {"from_start": (j, tile[_START])} if i == 0 else {}
        return vectors | ({"converts": (i, tile[:, _CONV])} if j == 0 else {})

    def extract_state_values(rows: pa.Table) -> pa.Table:
        graph, _, i, j = (rows[key][0].as_py() for key in _TILE_KEYS)
        return pa.concat_tables(
            pa.table(
                [[graph] * size, k * size + np.arange(size), [kind] * size, values],
                column_names,
            )
            for kind, (k, values) in extract_vectors(
                _to_dense(rows, 0, size), i, j
            ).items()
        )

    column_names = ["graph", "number", "kind", "value"]
    with successive_tables(flow_tiles.sparkSession) as checkpoint:
        tiles = checkpoint(flow_tiles)
        for pivot in range(states.agg(F.max("tiles")).first()[0] or 0):
            tiles = checkpoint(_eliminate_pivot(tiles, pivot, size))
        state_values = materialize(
            tiles.filter("i = j OR i = 0 OR j = 0")
            .groupBy(*_TILE_KEYS)
            .applyInArrow(
                extract_state_values,
                "graph string, number bigint, kind string, value double",
            )
            .groupBy("graph", "number")
            .pivot("kind", ["from_start", "returns", "converts"])
            .sum("value")
        )
    p_through_expr = "coalesce(from_start / returns * converts, 0D) AS p_through"
    return state_values.filter(col("number") != _CONV).selectExpr(
        "graph", "number", p_through_expr
    )


def _numbered_states(edges: DataFrame, size: int) -> DataFrame:
    """Return each graph's states with their matrix index (`number`) and the tile count per side (`tiles`)."""
    state_occurrences = edges.selectExpr(
        "graph",
        f"""stack(4, src, double(n), IF(src = dst, 0D, double(n)), dst, 0D, 0D,
                  '{START}', 0D, 0D, '{CONV}', 0D, 0D) AS (state, touches, exits)""",
    )
    states = (
        state_occurrences.filter(col("state") != NULL)
        .groupBy("graph", "state")
        .agg(expr("bigint(rint(sum(touches))) AS touches"), expr("sum(exits) AS exits"))
    )
    ranked = with_rank(
        states, [col("state") != START, col("state") != CONV, "state"], ["graph"]
    )
    index_columns = parse_expressions(
        number="rank - 1", tiles=f"(group_size - 1) div {size} + 1"
    )
    return materialize(ranked.withColumns(index_columns).drop("rank", "group_size"))


def _flow_tiles(edges: DataFrame, states: DataFrame, size: int) -> DataFrame:
    """Build the tiled flow matrix. Self-loops do not affect outcomes, and states without exits are terminal."""
    transitions = edges.filter(f"src <> dst AND dst <> '{NULL}' AND n > 0")
    off_diagonal = _numbered_transitions(transitions, states).withColumn("n", -col("n"))
    diagonal = states.withColumns(
        parse_expressions(row="number", column="number", n="IF(exits > 0, exits, 1D)")
    )
    return _entries_to_tiles(union_by_name([off_diagonal, diagonal]), size)


def _count_tiles(edges: DataFrame, states: DataFrame, size: int) -> DataFrame:
    """Build all transition count tiles, including empty ones, with the graph's state count in `states`.

    Self-loops do not affect outcomes, so the diagonal is reused to store transitions to Null.
    """
    transitions = edges.filter("src <> dst").withColumn(
        "dst", expr(f"IF(dst = '{NULL}', src, dst)")
    )
    indices = expr("explode(sequence(0, tiles - 1))")
    graphs = states.groupBy("graph", "tiles").agg(count("*").alias("states"))
    tile_grid = graphs.withColumn("i", indices).withColumn("j", indices)
    tiles = tile_grid.join(
        _entries_to_tiles(_numbered_transitions(transitions, states), size),
        _TILE_KEYS,
        "left",
    )
    return tiles.withColumns(
        {name: coalesce(name, lit(b"")) for name in ("cells", "entries")}
    )


def _sample_flow_tiles(
    counts: DataFrame, size: int, prior: float, seed: int
) -> DataFrame:
    """Sample a flow matrix with gamma-distributed weights, adding each tile's row sums to the diagonal."""

    def sample_tile(rows: pa.Table) -> pa.Table:
        i, j, num_states, tile_seed = (
            rows[name][0].as_py() for name in ("i", "j", "states", "seed")
        )
        sources = i * size + np.arange(size)
        targets = j * size + np.arange(size)
        valid_mask = np.outer(
            (sources < num_states) & (sources != _CONV), targets < num_states
        )
        rng = np.random.default_rng(tile_seed % 2**64)
        weights = rng.standard_gamma((_to_dense(rows, 0, size) + prior) * valid_mask)
        diagonal = rows.drop_columns("j").append_column("j", rows["i"])
        row_sums = _to_sparse(diagonal, np.diag(weights.sum(axis=1)))
        return pa.concat_tables(
            [_to_sparse(rows, -weights * (sources[:, None] != targets)), row_sums]
        )

    def sum_tiles(rows: pa.Table) -> pa.Table:
        # Sum in a fixed order so floating-point results are reproducible.
        sorted_rows = rows.sort_by("entries")
        cells, entries = (
            b"".join(sorted_rows[name].to_pylist()) for name in ("cells", "entries")
        )
        return _to_sparse(
            rows, np.bincount(np.frombuffer(cells, np.int32), np.frombuffer(entries))
        )

    num_partitions = counts.sparkSession.sparkContext.defaultParallelism
    seeded = counts.withColumn("seed", shuffle_key(seed, *_TILE_KEYS)).repartition(
        num_partitions, *_TILE_KEYS
    )
    return (
        seeded.groupBy(*_TILE_KEYS)
        .applyInArrow(sample_tile, _TILE_SCHEMA)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(sum_tiles, _TILE_SCHEMA)
    )


def _numbered_transitions(transitions: DataFrame, states: DataFrame) -> DataFrame:
    sources = states.selectExpr("graph", "state AS src", "number AS row", "tiles")
    targets = states.selectExpr("graph", "state AS dst", "number AS column")
    return join_lookup(
        join_lookup(transitions, sources, ["graph", "src"]), targets, ["graph", "dst"]
    )


def _entries_to_tiles(entries: DataFrame, size: int) -> DataFrame:
    """Convert matrix entries in coordinate format (`row`, `column`, `n`) to sparse tiles."""
    position_exprs = [
        f"row div {size} AS i",
        f"column div {size} AS j",
        f"row % {size} * {size} + column % {size}",
    ]
    cells = entries.selectExpr("graph", "tiles", *position_exprs, "double(n)").toDF(
        *_TILE_KEYS, "cell", "n"
    )

    def build_tile(rows: pa.Table) -> pa.Table:
        return _to_sparse(
            rows, np.bincount(rows["cell"].to_numpy(), rows["n"].to_numpy())
        )

    return cells.groupBy(*_TILE_KEYS).applyInArrow(build_tile, _TILE_SCHEMA)


def _eliminate_pivot(tiles: DataFrame, pivot: int, size: int) -> DataFrame:
    """Run one in-place Gauss-Jordan step, reusing the pivot column for the augmented identity column."""

    def normalize_pivot_row(rows: pa.Table, row_by_role: dict[str, int]) -> pa.Table:
        if "own" not in row_by_role and rows["j"][0].as_py() != pivot:
            return _select_own_tile(rows)
        pivot_tile = _to_dense(rows, row_by_role["corner"], size)
        # The transpose is column diagonally dominant, so it inverts without pivoting, which preserves zeros.
        inverse = np.linalg.inv(pivot_tile.T + np.diag(pivot_tile.diagonal() == 0)).T
        if "own" not in row_by_role:
            return _to_sparse(rows, inverse)
        return _to_sparse(
            rows, _matmul(inverse, _to_dense(rows, row_by_role["own"], size))
        )

    def update_tile(rows: pa.Table, row_by_role: dict[str, int]) -> pa.Table:
        if not {"left", "right"} <= set(row_by_role):
            return _select_own_tile(rows)
        operands = {
            role: _to_dense(rows, row, size) for role, row in row_by_role.items()
        }
        return _to_sparse(
            rows,
            operands.get("own", 0.0) - _matmul(operands["left"], operands["right"]),
        )

    def replicate(df: DataFrame, index_column: str) -> DataFrame:
        return df.withColumn(index_column, expr("explode(sequence(0, tiles - 1))"))

    in_pivot_row = col("i") == pivot
    in_pivot_col = col("j") == pivot
    pivot_tiles = tiles.filter(in_pivot_row & in_pivot_col)
    pivot_row = tiles.filter(in_pivot_row & ~in_pivot_col)
    pivot_col = tiles.filter(~in_pivot_row & in_pivot_col)
    other_tiles = tiles.filter(~in_pivot_row & ~in_pivot_col)
    normalized_row = _combine_tiles(
        normalize_pivot_row,
        _with_role("corner", replicate(pivot_tiles, "j")),
        _with_role("own", pivot_row),
    )
    replicated_row = replicate(normalized_row, "i").withColumn(
        "role", when(in_pivot_row, "own").otherwise("right")
    )
    return _combine_tiles(
        update_tile,
        _with_role("own", other_tiles),
        _with_role("left", replicate(pivot_col, "j")),
        replicated_row,
    )


def _with_role(role: str, tiles: DataFrame) -> DataFrame:
    return tiles.withColumn("role", lit(role))


def _combine_tiles(
    combine_fn: Callable[[pa.Table, dict[str, int]], pa.Table], *operands: DataFrame
) -> DataFrame:
    """Group tiles by key and call `combine_fn` with each group and a mapping from `role` to row index."""

    def combine_group(rows: pa.Table) -> pa.Table:
        return combine_fn(
            rows, {role: row for row, role in enumerate(rows["role"].to_pylist())}
        )

    # Small partitions can still be compute-heavy, so AQE must not coalesce them by size.
    num_partitions = operands[0].sparkSession.sparkContext.defaultParallelism
    return (
        union_by_name(operands)
        .repartition(num_partitions, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(combine_group, _TILE_SCHEMA)
    )


def _select_own_tile(rows: pa.Table) -> pa.Table:
    return rows.filter(pc.field("role") == "own").drop_columns("role")


def _matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    nonzero_mask = left.any(axis=0) & right.any(axis=1)
    return (
        left @ right
        if nonzero_mask.all()
        else left[:, nonzero_mask] @ right[nonzero_mask]
    )


def _to_dense(rows: pa.Table, row: int, size: int) -> np.ndarray:
    tile = np.zeros(size * size)
    tile[np.frombuffer(rows["cells"][row].as_buffer(), np.int32)] = from_bytes(
        rows["entries"][row]
    )
    return tile.reshape(size, size)


def _to_sparse(rows: pa.Table, tile: np.ndarray) -> pa.Table:
    """Encode the tile as one sparse row with the tile key of `rows`. An all-zero tile produces no rows."""
    cells = np.flatnonzero(tile).astype(np.int32)
    payload = {"cells": [cells.tobytes()], "entries": [tile.ravel()[cells].tobytes()]}
    return pa.table({key: rows[key][:1] for key in _TILE_KEYS} | payload)[: len(cells)]
