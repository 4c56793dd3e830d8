"""Sufficient statistics for linear regression: counts, means and covariances per group."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tillwise.functions.columns import quoted
from tillwise.functions.regression import Moments


def compute_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count `n`, column `means` and upper triangle of `covariances` for each group."""
    quoted_names = [quoted(name) for name in columns]
    means = (f"avg({name})" for name in quoted_names)
    covariances = (
        f"covar_pop({a}, {b})"
        for a, b in combinations_with_replacement(quoted_names, 2)
    )
    return df.groupBy(*by).agg(
        count("*").alias("n"),
        expr(f"array({', '.join(means)}) AS means"),
        expr(f"array({', '.join(covariances)}) AS covariances"),
    )


def read_moments(rows: pa.StructArray, num_columns: int) -> Moments:
    """Convert Arrow rows from `compute_moments` to NumPy arrays with one entry per group."""
    row_idx, col_idx = np.triu_indices(num_columns)
    covariance = np.empty((len(rows), num_columns, num_columns))
    upper_triangle = (
        rows.field("covariances").flatten().to_numpy().reshape(len(rows), len(row_idx))
    )
    covariance[:, row_idx, col_idx] = covariance[:, col_idx, row_idx] = upper_triangle
    means = rows.field("means").flatten().to_numpy().reshape(len(rows), num_columns)
    return Moments(rows.field("n").to_numpy().astype(float), means, covariance)
