"""Helpers for running streaming queries and upserting their micro-batches into a keyed table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwise.session import session_settings
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.scratch import scratch_scope

# Streams accept arbitrarily late rows, so store their state on disk rather than on the heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None
) -> None:
    """Run a streaming query with the RocksDB state store and wait for it to terminate.

    If `every` is set, it is the trigger interval; otherwise the query processes the available data and
    stops. State store settings already configured by the caller take precedence.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = {
        name: value
        for name, value in ROCKSDB_STATE_STORE_CONF.items()
        if spark.conf.get(name, None) is None
    }
    # The query copies the session config at startup, so the settings only need to apply during start().
    with session_settings(spark, defaults):
        query = (
            writer.option("checkpointLocation", f"{output}/_checkpoint")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregates(
    agg_df: DataFrame,
    keys: Sequence[str],
    output: str,
    every: str | None,
    after_upsert: Callable[[KeyedTable, DataFrame], None] | None = None,
) -> KeyedTable:
    """Upsert the rows of a streaming aggregation as they change.

    Each updated row contains its cumulative totals, so replaying a batch after a restart is idempotent.
    """
    spark = agg_df.sparkSession
    table = KeyedTable(spark, output, keys, agg_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = table.upsert(batch_df, batch=batch_id)
        if after_upsert:
            with scratch_scope(spark):
                after_upsert(table, upserted_df)

    run_stream(
        spark,
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output,
        every,
    )
    return table
