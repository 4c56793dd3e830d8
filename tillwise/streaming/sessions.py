"""Streaming sessionization of clickstream events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise.functions.columns import parse_expressions
from tillwise.functions.times import interval_literal
from tillwise.operators import sessions
from tillwise.operators.skew import deduplicate
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.scratch import materialize, scratch_scope
from tillwise.sources.tables import FILES_PER_BATCH, Source, read_parquet_stream
from tillwise.streaming.lateness import run_deduplicated_stream
from tillwise.streaming.runner import run_stream

# Stored as part of each session's key for predicate pushdown: Spark can skip Parquet pages by date but
# not by TIMESTAMP_NTZ, and only filters on key columns are pushed down to every layer of a keyed table.
SESSION_DATE_EXPRS = {
    "first_day": "date(session_start)",
    "last_day": "date(session_end)",
}
# If a batch covers more days than this, treat it as a backfill and scan the full table.
_MAX_LISTED_DAYS = 200


def stream_sessions(
    spark: SparkSession,
    events: Source,
    output: str,
    timeout_minutes: int = 30,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    lateness: str | None = None,
) -> KeyedTable:
    """Maintain a table of all sessions, including open ones, handling late and duplicate events.

    A late event can extend a session or merge two sessions, which a watermarked session window would miss.
    Each batch is therefore merged with the stored sessions within the session timeout of its events, and
    the result replaces those sessions.

    If `lateness` is set (e.g. `2 hours`), older event IDs are evicted from state and late events are routed
    through the side table `<output>/late`. Do not switch between the two modes for an existing output.
    """
    timeout = timedelta(minutes=timeout_minutes)
    events_df = read_parquet_stream(
        spark, events, SCHEMAS["web_events"], files_per_batch
    )
    identified_df = sessions.identified_events(events_df)
    date_cols = parse_expressions(**SESSION_DATE_EXPRS)
    schema = (
        sessions.partial_sessions(identified_df, timeout).withColumns(date_cols).schema
    )
    keys = [*sessions.SESSION_KEYS, *date_cols]
    table = KeyedTable(
        spark, output, keys, schema, cluster_by=["last_day", "visitor_id"]
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Consume the batch even on replay, because that commits its event IDs to the state store.
            partial_sessions_df = materialize(
                sessions.partial_sessions(batch_df, timeout)
            )
            if batch_id > table.facts.get("batch", -1):
                candidates_df = materialize(
                    _find_candidate_sessions(table.read(), partial_sessions_df, timeout)
                )
                merged_df = sessions.merge_sessions(
                    partial_sessions_df.unionByName(candidates_df.drop(*date_cols)),
                    timeout,
                )
                table.upsert(
                    merged_df.withColumns(date_cols),
                    replacing=candidates_df,
                    batch=batch_id,
                )

    if lateness:
        run_deduplicated_stream(
            identified_df,
            "event_id",
            "event_time",
            lateness,
            merge_batch,
            output,
            every,
        )
    else:
        run_stream(
            spark,
            deduplicate(identified_df, "event_id").writeStream.foreachBatch(
                merge_batch
            ),
            output,
            every,
        )
    return table


def _find_candidate_sessions(
    stored_df: DataFrame, partial_sessions_df: DataFrame, timeout: timedelta
) -> DataFrame:
    """Return the stored sessions that may merge with the batch's partial sessions.

    The scan is pruned to the days within `timeout` of a partial session, with a visitor ID range per day.
    A late event therefore adds only a few Parquet pages from one day to the scan, not every day since.
    """
    windows_df = partial_sessions_df.select(
        "visitor_id",
        (col("session_start") - interval_literal(timeout)).alias("earliest"),
        (col("session_end") + interval_literal(timeout)).alias("latest"),
    )
    daily_id_ranges = (
        windows_df.selectExpr(
            "visitor_id", "explode(sequence(date(earliest), date(latest))) AS day"
        )
        .groupBy("day")
        .agg(F.min("visitor_id"), F.max("visitor_id"))
        .take(_MAX_LISTED_DAYS + 1)
    )
    if len(daily_id_ranges) <= _MAX_LISTED_DAYS:
        predicates = (
            f"visitor_id BETWEEN {min_id} AND {max_id} AND DATE '{day}' BETWEEN first_day AND last_day"
            for day, min_id, max_id in daily_id_ranges
        )
        stored_df = stored_df.filter(" OR ".join(predicates) or "false")
    bounds_df = windows_df.groupBy("visitor_id").agg(
        F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    )
    candidates_df = stored_df.join(bounds_df, "visitor_id").filter(
        "session_end >= earliest AND session_start <= latest"
    )
    return candidates_df.drop("earliest", "latest")
