"""Score calibration by isotonic regression, which maps scores monotonically to observed rates.

Rows are first aggregated by score. The pool adjacent violators algorithm (PAVA) is independent of
merge order, so score ranges are pooled in parallel and only the few resulting blocks need a final merge.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    collect_set,
    explode,
    expr,
    lit,
    trunc,
)

from tillwise.operators.ordering import RANGE_COLUMN, with_range_ids
from tillwise.operators.skew import join_lookup
from tillwise.session import rows_per_task
from tillwise.sources.scratch import materialize


def fit_calibration_maps(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit a least-squares isotonic regression of the binary `label` on `score` for each group.

    Each output row is a score interval from `low` to `high` with a constant `rate`, equal to
    `positives / rows`. Rates are strictly increasing across intervals.
    """
    by_score = scores.groupBy(*by, expr("score AS low"), expr("score AS high"))
    blocks = materialize(
        by_score.agg(expr("count(*) AS rows"), expr("count_if(label = 1) AS positives"))
    )
    size, previous_size = blocks.count(), float("inf")
    while rows_per_task(scores.sparkSession) < size < previous_size / 2:
        blocks = materialize(
            _pool_adjacent_violators(
                with_range_ids(blocks, [*by, "low"], size), [*by, RANGE_COLUMN]
            ).drop(RANGE_COLUMN)
        )
        size, previous_size = blocks.count(), size
    return _pool_adjacent_violators(blocks, by).withColumn(
        "rate", expr("positives / rows")
    )


def calibrate(
    scores: DataFrame, calibration_maps: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Apply each group's calibration map, adding `calibrated_score` and the map's sample size `fit_rows`.

    Values are linearly interpolated between intervals and clamped outside the fitted range. Groups
    without a map get a null `calibrated_score`.
    """
    knots_sql = "sort_array(collect_list(struct(low, high, rate)))"
    curves = calibration_maps.groupBy(*by).agg(
        expr("sum(rows) AS fit_rows"),
        expr(f"flatten(transform({knots_sql}, k -> array(k.low, k.high))) AS _x"),
        expr(f"flatten(transform({knots_sql}, k -> array(k.rate, k.rate))) AS _y"),
    )
    # Binary search for the last knot at or below the score, excluding the final knot.
    search_sql = """aggregate(sequence(int(log2(size(_x))), 0), 0, (at, bit) ->
        IF(at + (1 << bit) < size(_x) - 1 AND get(_x, at + (1 << bit)) <= score, at + (1 << bit), at))"""
    x0, x1, y0, y1 = (
        f"get({axis}, _at + {offset})" for axis in ("_x", "_y") for offset in (0, 1)
    )
    interpolated_sql = (
        f"least({y0} + ({y1} - {y0}) * (score - {x0}) / ({x1} - {x0}), {y1})"
    )
    calibrated_sql = f"""CASE WHEN score <= {x0} THEN {y0} WHEN score < {x1} THEN {interpolated_sql}
        WHEN score >= {x1} AND NOT isnan(score) THEN {y1} END"""
    return (
        join_lookup(scores, curves, by)
        .withColumn("_at", expr(search_sql))
        .withColumns(
            {
                "fit_rows": coalesce("fit_rows", lit(0)),
                "calibrated_score": expr(calibrated_sql),
            }
        )
        .drop("_x", "_y", "_at")
    )


def recent_outcomes(
    outcomes: DataFrame, periods: DataFrame, period_col: str, months: int
) -> DataFrame:
    """Replicate each row for every date in `periods` within the `months` calendar months after its own."""
    target_month = explode(
        array(
            *(add_months(trunc(period_col, "month"), k) for k in range(1, months + 1))
        )
    )
    by_month = periods.groupBy(trunc(period_col, "month").alias("_month"))
    dates_by_month = by_month.agg(collect_set(period_col).alias("_dates"))
    matched_df = join_lookup(
        outcomes.withColumn("_month", target_month), dates_by_month, ["_month"], "inner"
    )
    return matched_df.withColumn(period_col, explode("_dates")).drop("_month", "_dates")


def _pool_adjacent_violators(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent blocks within each group until rates are strictly increasing."""

    def merge_blocks(group: pa.Table) -> pa.Table:
        group, stack = group.sort_by("low"), []
        for i, (rows, positives) in enumerate(
            zip(*(group[k].to_pylist() for k in ("rows", "positives")))
        ):
            start = i
            while stack and stack[-1][3] * rows >= positives * stack[-1][2]:
                start, _, previous_rows, previous_positives = stack.pop()
                rows = rows + previous_rows
                positives = positives + previous_positives
            stack.append((start, i, rows, positives))
        starts, ends, rows, positives = map(list, zip(*stack))
        columns = dict(zip(group.column_names, group.take(starts).columns))
        return pa.table(
            columns
            | {"high": group["high"].take(ends), "rows": rows, "positives": positives}
        )

    return blocks.groupBy(*keys).applyInArrow(merge_blocks, blocks.schema.toNullable())
