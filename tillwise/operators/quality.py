"""Data quality checks, profiling and histograms for delivered tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count_if,
    expr,
    inline,
    lit,
    stddev_samp,
    struct,
)

from tillwise.errors import DataError
from tillwise.functions.columns import as_column, parse_expressions, nan_to_null
from tillwise.operators.ordering import Quantile, exact_quantiles
from tillwise.operators.skew import join_lookup
from tillwise.sources.tables import require_columns


def is_missing(df: DataFrame, column: str) -> Column:
    """Check for null, or NaN in a floating-point column. Empty strings do not count as missing."""
    is_float = df.schema[column].dataType.typeName() in ("double", "float")
    return (nan_to_null(column) if is_float else as_column(column)).isNull()


def unpivot_numeric_columns(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    id_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Unpivot numeric columns to long format as `name_col` and `value`, converting NaN to null."""
    structs = (
        struct(lit(c).alias(name_col), nan_to_null(c).alias("value")) for c in columns
    )
    return df.select(*id_cols, inline(array(*structs)))


def validation_report(
    df: DataFrame,
    keys: Sequence[str],
    non_null_cols: Sequence[str],
    binary_cols: Sequence[str] = (),
) -> DataFrame:
    """Count the rows that violate each constraint of a feature table, in a single scan.

    `repeated_key` counts rows beyond the first per key, `missing` counts nulls and NaNs in each of
    `non_null_cols`, and `not_binary` counts values other than 0 and 1 in each of `binary_cols`.
    If `keys` is empty, the uniqueness check and its shuffle are skipped.
    """
    require_columns(df, dict.fromkeys([*keys, *non_null_cols, *binary_cols]))
    checks = [("repeated_key", keys[0], F.count("*") - 1)] if keys else []
    checks += [
        ("missing", name, count_if(is_missing(df, name))) for name in non_null_cols
    ]
    checks += [
        ("not_binary", name, count_if(~as_column(name).isin(0, 1)))
        for name in binary_cols
    ]
    counts_by_key = df.groupBy(*keys).agg(
        *(count.alias(f"_{i}") for i, (*_, count) in enumerate(checks))
    )
    results = (
        struct(
            lit(check).alias("check_name"),
            lit(column).alias("column_name"),
            expr(f"coalesce(sum(_{i}), 0) AS violations"),
        )
        for i, (check, column, _) in enumerate(checks)
    )
    return (
        counts_by_key.agg(array(*results).alias("results"))
        .select(inline("results"))
        .withColumn("passed", expr("violations = 0"))
    )


def violations(report: DataFrame) -> list[str]:
    """Return a message for each failed check in a validation report."""
    return [
        f"{row.check_name} {row.column_name}: {row.violations} rows"
        for row in report.collect()
        if not row.passed
    ]


def require_valid(report: DataFrame) -> None:
    if failures := violations(report):
        raise DataError("Validation failed: " + "; ".join(failures))


def profile_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, missing count, mean, sample stddev, min, max and exact quartiles per numeric column."""
    require_columns(df, columns)
    long_df = unpivot_numeric_columns(df, columns, "column_name")
    quantile_specs = {
        f"p{percent}": Quantile.interpolated(percent / 100) for percent in (25, 50, 75)
    }
    quartiles = exact_quantiles(long_df, "value", quantile_specs, ["column_name"]).drop(
        "n", "mean"
    )

    def summarize_column(name: str) -> Column:
        value = nan_to_null(name)
        return struct(
            lit(name).alias("column_name"),
            F.count(value).alias("n"),
            count_if(value.isNull()).alias("missing"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("sd"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
        )

    return (
        df.agg(array(*map(summarize_column, columns)).alias("columns"))
        .select(inline("columns"))
        .join(quartiles, "column_name", "left")
        .select(
            "column_name",
            "n",
            "missing",
            "mean",
            "sd",
            "minimum",
            "p25",
            "p50",
            "p75",
            "maximum",
        )
    )


def histogram(
    df: DataFrame, value: Column | str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows in equal-width bins between each group's minimum and maximum.

    Empty bins are included, the last bin is right-inclusive, and a constant value gets a range of
    width 1. A value within 1e-9 bin widths below an edge is treated as being on that edge.
    """
    values = df.select(*by, nan_to_null(value).alias("value")).filter(
        "value IS NOT NULL"
    )
    padding_sql = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges = values.groupBy(*by).agg(
        expr(f"min(value) - {padding_sql} AS low"),
        expr(f"(max(value) - min(value) + 2 * {padding_sql}) / {bins} AS width"),
    )
    bin_number = expr(
        f"int(least(floor((value - low) / width + 1e-9) + 1, {bins})) AS bin"
    )
    return (
        join_lookup(values, ranges, by)
        .groupBy(*by, "low", "width", bin_number)
        .agg(F.count("*").alias("n"))
        .groupBy(*by, "low", "width")
        .agg(expr("map_from_entries(collect_list(struct(bin, n))) AS counts"))
        .withColumn("bin", expr(f"explode(sequence(1, {bins}))"))
        .withColumns(
            parse_expressions(
                bin_low="low + (bin - 1) * width",
                bin_high="low + bin * width",
                row_count="coalesce(counts[bin], 0)",
            )
        )
        .drop("low", "width", "counts")
    )
