"""Exact ranks, running totals and quantiles that never sort a large group in one task.

Rows are range-partitioned into ranges of roughly equal size. Each range is sorted independently, and
its running totals are then offset by the totals of the preceding ranges.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tillwise.functions.columns import as_column, nan_to_null
from tillwise.operators.skew import join_lookup
from tillwise.session import rows_per_task
from tillwise.sources.scratch import materialize

RANGE_COLUMN = "_range"
_SMALL_RANGE_LIMIT = 16_384
_SAMPLES_PER_RANGE = 20


def with_range_ids(
    materialized_df: DataFrame, order_by: Sequence[Column | str], row_count: int
) -> DataFrame:
    """Add `RANGE_COLUMN`, a range ID that is non-decreasing along `order_by`, to a materialised table.

    The boundaries come from a bounded sample of keys and are embedded in the query plan as a literal.
    They affect only load balancing, and a retried task assigns the same IDs.
    """
    task_row_limit = rows_per_task(materialized_df.sparkSession)
    # Ranges are hash-partitioned, and several small ones per task cause less skew than one large one.
    num_small_ranges = math.ceil(
        row_count / max(task_row_limit // 8, min(task_row_limit, 1_000))
    )
    num_ranges = max(
        min(num_small_ranges, _SMALL_RANGE_LIMIT), math.ceil(row_count / task_row_limit)
    )
    with_ranges = materialized_df.withColumn(RANGE_COLUMN, lit(0))
    if num_ranges <= 1:
        return with_ranges
    sort_key = struct(
        *(as_column(column).alias(f"k{i}") for i, column in enumerate(order_by))
    )
    sampled_keys = materialized_df.select(sort_key.alias("key")).sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / row_count), 0
    )
    stride = min(_SAMPLES_PER_RANGE, math.ceil(row_count / num_ranges))
    boundary_keys = F.filter(
        sort_array(collect_list("key")), lambda _, i: (i + 1) % stride == 0
    )
    boundaries_json, num_boundaries = sampled_keys.agg(
        to_json(boundary_keys), size(boundary_keys)
    ).first()
    boundaries = from_json(
        lit(boundaries_json), ArrayType(sampled_keys.schema["key"].dataType)
    )
    # Binary search over the boundaries, using one projection per step.
    with_ranges = with_ranges.withColumn("_key", sort_key)
    for bit in reversed(range(num_boundaries.bit_length())):
        candidate_id = col(RANGE_COLUMN) + (1 << bit)
        above_boundary = get(boundaries, candidate_id - 1) < col("_key")
        with_ranges = with_ranges.withColumn(
            RANGE_COLUMN,
            when(above_boundary, candidate_id).otherwise(col(RANGE_COLUMN)),
        )
    return with_ranges.drop("_key")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column | str],
    by: Sequence[str] = (),
    needed: Sequence[tuple[float, float]] = (),
) -> DataFrame:
    """Add the inclusive running total `<name>_so_far` and group total `<name>_total` for each measure.

    `order_by` is ascending and must be unique within a group. Measures must not be null. A caller that
    uses only some intervals of the sort order can list them in `needed`, as fractions of the first
    measure's total. Ranges outside all of these intervals are pruned before sorting and not returned.
    """
    materialized_df = materialize(df)
    row_count = materialized_df.count()
    if row_count <= rows_per_task(df.sparkSession):
        return materialized_df.withColumns(
            _cumulative_sums(
                measures, by, order_by, so_far=0, total=Window.unboundedFollowing
            )
        )

    partition_keys = [*by, RANGE_COLUMN]
    with_ranges = with_range_ids(materialized_df, [*by, *order_by], row_count)
    subtotals = {name: f"{name}_within" for name in measures}
    offsets = (
        with_ranges.groupBy(*partition_keys)
        .agg(
            *(
                F.sum(measure).alias(subtotals[name])
                for name, measure in measures.items()
            )
        )
        .withColumns(
            _cumulative_sums(
                subtotals,
                by,
                [RANGE_COLUMN],
                before=-1,
                total=Window.unboundedFollowing,
            )
        )
        .fillna(0, [f"{name}_before" for name in measures])
    )
    with_offsets = join_lookup(with_ranges, offsets, partition_keys)
    if needed:
        weight = next(iter(measures))
        # The margin of 2 keeps both neighbours of a position that falls between two ranges.
        overlap_predicates = (
            f"{weight}_before - 2 <= {high}D * {weight}_total AND {weight}_before + {weight}_within + 2 >= {low}D * {weight}_total"
            for low, high in needed
        )
        with_offsets = with_offsets.filter(" OR ".join(overlap_predicates))
    running_totals = {
        f"{name}_so_far": expr(f"{name}_so_far + {name}_before") for name in measures
    }
    return (
        with_offsets.withColumns(
            _cumulative_sums(measures, partition_keys, order_by, so_far=0)
        )
        .withColumns(running_totals)
        .select(
            *map(as_column, df.columns),
            *running_totals,
            *(f"{name}_total" for name in measures),
        )
    )


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    needed: Sequence[tuple[float, float]] = (),
) -> DataFrame:
    """Add `rank`, the 1-based row number within each group sorted by `order_by`, and `group_size`."""
    ranked = with_running_totals(df, order_by, {"ones": lit(1)}, by, needed)
    return ranked.withColumnsRenamed(
        {"ones_so_far": "rank", "ones_total": "group_size"}
    )


@dataclass(frozen=True)
class Quantile:
    """A quantile defined by its zero-based sorted `position`, a SQL expression of the count `n_total`.

    Fractional positions are interpolated linearly. The position is within 1 of `fraction * n_total`.
    """

    fraction: float
    position: str

    @classmethod
    def interpolated(cls, fraction: float) -> Quantile:
        return cls(fraction, f"(n_total - 1) * {float(fraction)!r}D")

    @classmethod
    def edge(cls, k: int, num_bins: int) -> Quantile:
        """Select the observed value at the upper edge of the k-th of `num_bins` equal-frequency bins."""
        return cls(k / num_bins, f"{k} * (n_total - 1) div {num_bins}")

    @classmethod
    def percentile(cls, percent: int) -> Quantile:
        """Select the smallest observed value with more than this percentage of rows at or below it."""
        return cls(percent / 100, f"least({percent} * n_total div 100, n_total - 1)")


def exact_quantiles(
    df: DataFrame,
    value: Column | str,
    quantiles: Mapping[str, Quantile],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the count `n`, `mean` and named quantiles per group, after dropping missing values."""
    value_counts = (
        df.select(*by, nan_to_null(value).alias("value"))
        .filter("value IS NOT NULL")
        .groupBy(*by, "value")
        .agg(count("*").alias("n"))
    )
    intervals = [
        (quantile.fraction, quantile.fraction) for quantile in quantiles.values()
    ]
    cumulative_counts = with_running_totals(
        value_counts, ["value"], {"n": "n", "sum": expr("value * n")}, by, intervals
    )

    def interpolate_quantile(name: str, position: str) -> Column:
        lower, upper = (
            f"min(IF(n_so_far > {round_fn}({position}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return expr(f"{lower} + ({upper} - {lower}) * max(({position}) % 1)").alias(
            name
        )

    return cumulative_counts.groupBy(*by).agg(
        expr("max(n_total) AS n"),
        expr("max(sum_total / n_total) AS mean"),
        *(
            interpolate_quantile(name, quantile.position)
            for name, quantile in quantiles.items()
        ),
    )


def _cumulative_sums(
    measures: Mapping[str, Column | str],
    partition_keys: Sequence[str],
    order_by: Sequence[Column | str],
    **frame_ends: int,
) -> dict[str, Column]:
    """Build window sums from a partition's first row to each frame end, named `<measure>_<suffix>`."""
    window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    return {
        f"{name}_{suffix}": F.sum(measure).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for suffix, frame_end in frame_ends.items()
        for name, measure in measures.items()
    }
