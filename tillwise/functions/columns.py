"""Helpers for column names, literals and missing values."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    inline,
    isnan,
    lit,
    nanvl,
    struct,
)


def quoted(name: str) -> str:
    """Backtick-quote a column name so it is safe in SQL even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    return col(quoted(column)) if isinstance(column, str) else column


def parse_expressions(**expressions: str) -> dict[str, Column]:
    """Parse SQL expressions into columns keyed by output name, for use with `withColumns`."""
    return {name: expr(sql) for name, sql in expressions.items()}


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns like `withColumns`, but evaluate each only once per row.

    Predicate pushdown copies an ordinary column's expression into every downstream filter that
    references it. Wrapping the columns in a generator prevents this.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col)))


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single JSON string, avoiding a JVM call per element."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def add_up(terms: Sequence[Column]) -> Column:
    """Sum columns pairwise to keep the expression tree shallow."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return add_up(terms[:middle]) + add_up(terms[middle:])


def nan_to_null(column: Column | str) -> Column:
    """Cast to double and replace NaN with null, since Spark sorts NaN above every other value."""
    return nanvl(as_column(column).cast("double"), lit(None))


def all_present(columns: Iterable[Column | str]) -> Column:
    """Return a condition that is true when none of the numeric columns is null or NaN."""
    conditions = (
        column.isNotNull() & ~isnan(column) for column in map(as_column, columns)
    )
    return reduce(operator.and_, conditions, lit(True))
