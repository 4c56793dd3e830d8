"""Running totals per customer, per channel and day, and per hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillwise.jobs.ledger import read_ledger
from tillwise.operators.campaigns import channel_conversion
from tillwise.operators.latency import (
    BUDGET_MS,
    hourly_latency_budget,
    merge_hourly_budgets,
)
from tillwise.operators.ledger import clean_transactions, lifetime_facts
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import FILES_PER_BATCH, Source, read_parquet_stream
from tillwise.streaming.lateness import run_deduplicated_stream
from tillwise.streaming.runner import upsert_streaming_aggregates


def stream_customer_lifetimes(
    spark: SparkSession,
    ledger: Source,
    output: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> KeyedTable:
    """Incrementally update each customer's first and last activity, line counts and revenue."""
    invoice_lines_df = read_parquet_stream(
        spark, ledger, SCHEMAS["invoice_lines"], files_per_batch
    )
    lifetimes_df = lifetime_facts(
        clean_transactions(read_ledger(spark, invoice_lines_df))
    )
    return upsert_streaming_aggregates(lifetimes_df, ["customer_id"], output, every)


def stream_channel_conversions(
    spark: SparkSession,
    clicks: Source,
    output: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> KeyedTable:
    """Incrementally update clicks, conversions and revenue per channel and day."""
    clicks_df = read_parquet_stream(
        spark, clicks, SCHEMAS["ad_clicks"], files_per_batch
    )
    daily_df = channel_conversion(clicks_df, [expr("date(click_time) AS click_date")])
    return upsert_streaming_aggregates(
        daily_df, ["channel", "click_date"], output, every
    )


def stream_latency_budget(
    spark: SparkSession,
    requests: Source,
    output: str,
    budget_ms: float = BUDGET_MS,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    lateness: str | None = None,
) -> KeyedTable:
    """Flag hours whose p99 latency exceeds the budget.

    If `lateness` is set (e.g. `2 hours`), older request IDs are evicted from state, late requests are
    routed through the side table `<output>/late`, and each batch is merged into the stored hourly
    aggregates. Do not switch between the two modes for an existing output.
    """
    requests_df = read_parquet_stream(
        spark, requests, SCHEMAS["score_requests"], files_per_batch
    )
    hourly_df = hourly_latency_budget(requests_df, budget_ms)
    if not lateness:
        return upsert_streaming_aggregates(hourly_df, ["hour_start"], output, every)
    table = KeyedTable(spark, output, ["hour_start"], hourly_df.schema)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.facts.get("batch", -1):
            batch_hourly_df = materialize(hourly_latency_budget(batch_df, budget_ms))
            stored_df = table.read().join(
                batch_hourly_df.select("hour_start"), "hour_start", "left_semi"
            )
            table.upsert(
                merge_hourly_budgets(stored_df.unionByName(batch_hourly_df)),
                batch=batch_id,
            )

    input_df = requests_df.select("request_id", "requested_at", "latency_ms")
    run_deduplicated_stream(
        input_df, "request_id", "requested_at", lateness, merge_batch, output, every
    )
    return table
