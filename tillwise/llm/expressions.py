"""Column expressions for positions and spans within a text, composed from built-in array functions."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.types import StructType

from tillwise.functions.columns import array_literal


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would re-evaluate it on each use in a lambda."""
    return transform(array(value), body)[0]


def positions(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if `count` is not positive."""
    return F.slice(sequence(lit(0), count), 1, greatest(count, lit(0)))


def span(start: Column, end: Column) -> Column:
    """Return a struct for the zero-based, half-open interval [`start`, `end`)."""
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def merged_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order."""

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    sorted_bounds = array(sort_array(spans["start"]), sort_array(spans["end"]))
    return let(sorted_bounds, lambda bounds: merge(bounds[0], bounds[1]))


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame of config rows, embedded in the query plan as a literal."""
    struct_type = StructType.fromDDL(schema)
    records = (dict(zip(struct_type.names, row, strict=True)) for row in rows)
    return spark.range(0, 1, 1, 1).select(
        inline(array_literal(records, struct_type.simpleString()))
    )
