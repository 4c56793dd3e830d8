"""Streaming deduplication with bounded state and late data handling.

Spark's state store holds only the IDs within the watermark, which is enough to deduplicate on-time rows.
The rows Spark drops are either duplicates or late. Only those are checked against a persisted ID log,
filtered to their event dates. Unseen rows are written to a side table and added back to their batch, so
no row is lost or double-counted, however late it arrives.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, to_date

from tillwise.operators.skew import deduplicate_locally
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.scratch import materialize, scratch_scope
from tillwise.sources.tables import union_by_name
from tillwise.streaming.runner import run_stream

# If the dropped rows cover more days than this, treat the batch as a backfill and scan the full ID log.
_MAX_LISTED_DAYS = 200


def run_deduplicated_stream(
    stream_df: DataFrame,
    key: str,
    time_col: str,
    lateness: str,
    batch_handler: Callable[[DataFrame, int], None],
    output: str,
    every: str | None,
) -> None:
    """Run the stream, calling `batch_handler` with each batch's previously unseen rows and its batch ID.

    Rows with the same `key` must be exact duplicates, and `key` and `time_col` (TIMESTAMP_NTZ) must be
    non-null. State is evicted once it is `lateness` (e.g. `2 hours`) behind the latest event time. A batch
    replayed after a restart yields the same rows. The ID log is stored in `<output>/ids` and late rows in
    `<output>/late`.
    """
    spark = stream_df.sparkSession
    day = to_date(time_col).alias("day")

    def to_log_entries(df: DataFrame, batch_id: int) -> DataFrame:
        return df.select(day, key, lit(batch_id).cast("bigint").alias("batch"))

    id_log = KeyedTable(
        spark,
        f"{output}/ids",
        ["day", key],
        to_log_entries(stream_df, 0).schema,
        cluster_by=["day", key],
    )
    late_table = KeyedTable(spark, f"{output}/late", [key], stream_df.schema)

    def recover_late_rows(dropped_df: DataFrame, batch_id: int) -> DataFrame:
        days = [
            row.day
            for row in dropped_df.select(day).distinct().take(_MAX_LISTED_DAYS + 1)
        ]
        if not days:
            return dropped_df
        seen_ids_df = id_log.read().filter(col("batch") < batch_id)
        if len(days) <= _MAX_LISTED_DAYS:
            seen_ids_df = seen_ids_df.filter(col("day").isin(days))
        return late_table.upsert(
            dropped_df.join(seen_ids_df.select(key), key, "left_anti")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            batch_df = materialize(batch_df)
            on_time_df, raw_df = (
                batch_df.filter(cond).drop("_passed")
                for cond in ("_passed", "NOT _passed")
            )
            dropped_df = materialize(
                raw_df.distinct().join(on_time_df.select(key), key, "left_anti")
            )
            new_df = union_by_name(
                [on_time_df, recover_late_rows(dropped_df, batch_id)]
            )
            batch_handler(new_df, batch_id)
            if batch_id > id_log.facts.get("batch", -1):
                id_log.upsert(to_log_entries(new_df, batch_id), batch=batch_id)

    event_time = expr(
        f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {time_col}))"
    )
    watermarked_df = (
        deduplicate_locally(stream_df, key)
        .withColumn("_instant", event_time)
        .withWatermark("_instant", lateness)
    )
    deduped_df = (
        watermarked_df.dropDuplicates([key, "_instant"])
        .drop("_instant")
        .withColumn("_passed", lit(True))
    )
    tagged_df = deduped_df.unionByName(stream_df.withColumn("_passed", lit(False)))
    run_stream(spark, tagged_df.writeStream.foreachBatch(process_batch), output, every)
