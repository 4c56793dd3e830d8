"""Marketing-mix models that estimate the effect of each channel's spend on sales, per market.

Spark aggregates the periods to sufficient statistics (counts, means and covariances), giving one
small row per market regardless of its history. Each Arrow batch of these rows is then fitted in one
vectorised call. The models are linear in same-period spend, with no carry-over or saturation.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    ntile,
    size,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from tillwise.functions import regression
from tillwise.functions.columns import all_present, as_column, array_literal
from tillwise.functions.money import round_cents
from tillwise.operators.moments import compute_moments, read_moments
from tillwise.operators.ordering import with_rank
from tillwise.sources.tables import require_columns


def filter_complete_periods(
    panel: DataFrame,
    channels: Sequence[str],
    target: str,
    period: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Drop periods with missing sales or channel spend, and deduplicate the remaining rows."""
    columns = [*by, period, *channels, target]
    require_columns(panel, columns)
    return panel.filter(all_present([*channels, target])).select(*columns).distinct()


def demean_by_market(
    periods: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Subtract the market mean from each measure, so that markets can be pooled into one series.

    Otherwise market size would confound the fit, as large markets have both high spend and high sales.
    """
    market_window = Window.partitionBy(*by)

    def demean(value: Column) -> Column:
        # The mean of a constant column can have floating-point error, which the lasso would then fit.
        has_variance = F.min(value).over(market_window) < F.max(value).over(
            market_window
        )
        return when(has_variance, value - avg(value).over(market_window)).otherwise(0.0)

    return periods.withColumns({name: demean(as_column(name)) for name in measures})


def mmm_ols(
    periods: DataFrame, channels: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit OLS of sales on raw spend. Return one row per term, with classical standard errors and tests.

    A market is excluded if it has no more periods than terms, or if its channel spends are collinear.
    """
    terms = ["intercept", *channels]

    def fit_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return regression.least_squares(
            read_moments(batch.to_struct_array(), len(terms))
        )

    market_moments = compute_moments(periods, [*channels, target], by).filter(
        col("n") > len(terms)
    )
    measures = regression.LEAST_SQUARES_MEASURES
    return (
        _solve_markets(market_moments, [*by, "n"], fit_batch, measures, "term", terms)
        .filter("coefficient IS NOT NULL")
        .select(*by, "term", col("n").alias("weeks"), *measures)
    )


def mmm_lasso(
    periods: DataFrame,
    channels: Sequence[str],
    target: str,
    period: str,
    by: Sequence[str] = (),
    folds: int = 5,
) -> DataFrame:
    """Fit lasso coefficients on standardised spend, selecting `alpha` by cross-validation.

    Folds are contiguous time blocks, with any remainder assigned to the earlier ones. Markets with
    fewer periods than folds are excluded.
    """
    num_columns = len(channels) + 1

    def fit_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        n, means, covariance = read_moments(batch["folds"].flatten(), num_columns)
        fold_moments = regression.Moments(
            n.reshape(-1, folds),
            means.reshape(-1, folds, num_columns),
            covariance.reshape(-1, folds, num_columns, num_columns),
        )
        alpha, coefficients = regression.fit_lasso_cv(fold_moments)
        return {"alpha": alpha[:, None], "coefficient": coefficients}

    if by:
        # A market has one row per period, so the number of periods bounds each window partition.
        with_folds = periods.withColumn(
            "fold", ntile(folds).over(Window.partitionBy(*by).orderBy(period))
        )
    else:
        fold_size = f"group_size div {folds}"
        remainder = f"group_size % {folds}"
        fold_sql = f"greatest((rank - 1) div ({fold_size} + 1), (rank - 1 - {remainder}) div nullif({fold_size}, 0))"
        with_folds = with_rank(periods, [period]).withColumn("fold", expr(fold_sql))
    market_moments = (
        compute_moments(with_folds, [*channels, target], [*by, "fold"])
        .groupBy(*by)
        .agg(
            expr(
                "sort_array(collect_list(struct(fold, n, means, covariances))) AS folds"
            )
        )
        .filter(size("folds") == folds)
    )
    return _solve_markets(
        market_moments, by, fit_batch, ["alpha", "coefficient"], "channel", channels
    )


def allocate_budget(
    coefficients: DataFrame, budget: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add `allocation`: the budget split in proportion to the positive coefficients, rounded to cents.

    Standardised coefficients measure the effect of a one-standard-deviation change in spend, not the
    return per unit spent, so this is a starting point rather than an optimum. If no coefficient is
    positive, all allocations are 0.
    """
    weight = greatest("coefficient", lit(0.0))
    share = try_divide(weight, F.sum(weight).over(Window.partitionBy(*by)))
    return coefficients.withColumn(
        "allocation", round_cents(budget * coalesce(share, lit(0.0)))
    )


def _solve_markets(
    market_moments: DataFrame,
    passthrough_columns: Sequence[str],
    solver: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
    measures: Sequence[str],
    term_column: str,
    terms: Sequence[str],
) -> DataFrame:
    """Return one row per market and term. `solver` outputs must broadcast to shape (markets, terms)."""
    passthrough_columns, num_terms = list(passthrough_columns), len(terms)

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with np.errstate(divide="ignore", invalid="ignore"):
                results = solver(batch)
            market_indices, term_indices = np.indices((len(batch), num_terms), np.int32)
            columns = {
                name: batch[name].take(market_indices.ravel())
                for name in passthrough_columns
            }
            columns[term_column] = term_indices.ravel()
            for measure in measures:
                values = np.broadcast_to(results[measure], market_indices.shape).ravel()
                columns[measure] = pa.array(values, mask=~np.isfinite(values))
            yield pa.record_batch(columns)

    schema = (
        StructType([market_moments.schema[name] for name in passthrough_columns])
        .toNullable()
        .add(term_column, "integer")
    )
    for measure in measures:
        schema.add(measure, "double")
    results = market_moments.mapInArrow(solve_batches, schema)
    return results.withColumn(
        term_column, get(array_literal(terms, "string"), term_column)
    )
