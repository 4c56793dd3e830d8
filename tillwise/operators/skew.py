"""Joins, deduplication and hot key detection for skewed tables."""

import operator
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tillwise.session import rows_per_task
from tillwise.sources.files import Location
from tillwise.sources.scratch import materialize, scratch_path

BROADCAST_BYTES = "spark.tillwise.broadcastBytes"
MAX_LISTED_KEYS = 2_000
# Sequential keys compress extremely well, so broadcasts are limited by row count as well as by bytes.
MAX_BROADCAST_ROWS = 2_000_000

_HOT_KEY_SAMPLE_ROWS = 2_500


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with one row per key, using null-safe equality.

    The lookup is materialized first and broadcast only if its measured size is small, which avoids
    shuffling `rows`. Larger lookups use a plain shuffle on both sides, the plan shape that AQE needs
    to split skewed partitions. Without join keys, the lookup's single row is added as literal columns.
    """
    spark = rows.sparkSession
    if not on:
        lookup_row = lookup.first() or dict.fromkeys(lookup.columns)
        return rows.withColumns(
            {
                field.name: lit(lookup_row[field.name]).cast(field.dataType)
                for field in lookup.schema
            }
        )
    key_aliases = {key: f"_lookup_{key}" for key in on}
    path = scratch_path(spark, "lookup")
    materialized_df = materialize(lookup.withColumnsRenamed(key_aliases), path)
    size_bytes = Location(spark, path).size()
    is_small = size_bytes <= int(spark.conf.get(BROADCAST_BYTES, str(16 << 20)))
    # Each distinct key takes at least one byte, so the smallest tables can skip the row count.
    if is_small and (
        size_bytes <= MAX_BROADCAST_ROWS
        or materialized_df.count() <= MAX_BROADCAST_ROWS
    ):
        materialized_df = broadcast(materialized_df)
    join_condition = reduce(
        operator.and_, (col(key).eqNullSafe(col(key_aliases[key])) for key in on)
    )
    return rows.join(materialized_df, join_condition, how).drop(*key_aliases.values())


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicate rows, assuming that rows with the same key are identical.

    Batch `distinct` drops duplicates before the shuffle, but streaming deduplication sends all rows
    for a key to one task, so streams are deduplicated map-side first. Streaming duplicates are
    dropped however late they arrive.
    """
    return (
        deduplicate_locally(df, key).dropDuplicates([key])
        if df.isStreaming
        else df.distinct()
    )


def deduplicate_locally(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without a shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)


def hot_key_condition(df: DataFrame, key: str) -> Column | None:
    """Return a predicate matching keys that exceed the per-task row limit, or None if there are none.

    If there are too many hot keys to list, the predicate matches all rows. Counts are estimated from a
    sample, so use the predicate only to choose between equivalent plans.
    """
    row_limit = rows_per_task(df.sparkSession)
    fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / row_limit)
    key_counts = df.select(key).sample(fraction, 0).groupBy(key).count()
    hot_keys = key_counts.filter(col("count") > fraction * row_limit).take(
        MAX_LISTED_KEYS + 1
    )
    if not hot_keys:
        return None
    return (
        col(key).isin([row[key] for row in hot_keys])
        if len(hot_keys) <= MAX_LISTED_KEYS
        else lit(True)
    )
