"""Test streaming jobs with out-of-order input files, replaying the last micro-batch on each restart."""

import os
import time
from datetime import timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, assert_rows_equal, run_sql
from tests.test_clickstream import EVENT_SCHEMA, expected_sessions, generate_events
from tillwise.operators.sessions import sessionize
from tillwise.operators.skew import deduplicate
from tillwise.plans import attribution_sql, marketing_sql, retail_sql, scoring_sql
from tillwise.plans.scoring import create_scorecard_registry
from tillwise.session import session_settings
from tillwise.sources.tables import read_parquet_stream, table_path
from tillwise.streaming import totals
from tillwise.streaming.attribution import stream_attribution
from tillwise.streaming.scoring import stream_scores
from tillwise.streaming.sessions import SESSION_DATE_EXPRS, stream_sessions


def run_stream_in_batches(arrow_table, run_stream, folder: str):
    """Stream the rows as four files with decreasing mtimes over three runs and return the last run's result."""
    input_dir = Path(folder, "arrivals")
    input_dir.mkdir()
    row_indices_by_file = np.array_split(
        np.random.default_rng(0).permutation(len(arrow_table)), 4
    )
    for file_indices in ([0, 1], [2], [3]):
        for file_index in file_indices:
            pq.write_table(
                arrow_table.take(row_indices_by_file[file_index]),
                input_dir / f"{file_index}.parquet",
            )
            mtime = time.time() - file_index * timedelta(days=30).total_seconds()
            os.utime(input_dir / f"{file_index}.parquet", (mtime, mtime))
        delete_last_commit(folder)
        result = run_stream(str(input_dir), f"{folder}/out")
    return result


def delete_last_commit(folder: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    if commits := sorted(Path(folder).rglob("commits/[0-9]")):
        commits[-1].unlink()
        commits[-1].with_name(f".{commits[-1].name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    [
        (
            totals.stream_customer_lifetimes,
            "invoice_lines",
            retail_sql.CUSTOMER_LIFETIMES,
        ),
        (
            totals.stream_channel_conversions,
            "ad_clicks",
            marketing_sql.DAILY_CHANNEL_CONVERSIONS,
        ),
        (
            totals.stream_latency_budget,
            "score_requests",
            scoring_sql.HOURLY_LATENCY_BUDGET,
        ),
        (stream_attribution, "journeys", attribution_sql.MONTHLY_ATTRIBUTION),
    ],
    ids=["lifetimes", "channels", "latency", "attribution"],
)
def test_streaming_aggregates_match_batch_results(
    spark, data_root, folder, job, source, sql
):
    data_dir = f"{data_root}/sf0.01"
    arrow_table = pq.read_table(table_path(data_dir, source))
    sink = run_stream_in_batches(
        arrow_table, lambda *paths: job(spark, *paths, files_per_batch=1), folder
    )
    assert_matches_sql(sink.read(), data_dir, sql)


def test_late_events_extend_and_merge_existing_sessions(spark, table, folder):
    events = generate_events()
    arrow_table = table(EVENT_SCHEMA, events).toArrow()
    sink = run_stream_in_batches(
        arrow_table,
        lambda *paths: stream_sessions(spark, *paths, files_per_batch=1),
        folder,
    )
    assert_rows_equal(sink.read().drop(*SESSION_DATE_EXPRS), expected_sessions(events))


@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, data_root, folder, chosen
):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    settings = (
        {config_key: f"org.apache.spark.sql.execution.streaming.state.{chosen}"}
        if chosen
        else {}
    )
    with session_settings(spark, settings):
        totals.stream_channel_conversions(
            spark, table_path(f"{data_root}/sf0.001", "ad_clicks"), folder
        )
        assert spark.conf.get(config_key, None) == settings.get(config_key)
    assert any(Path(folder).rglob("*.changelog")) == (chosen is None)


def test_stream_scores_processes_each_request_exactly_once(spark, data_root, folder):
    data_dir = f"{data_root}/sf0.01"
    registry = create_scorecard_registry(spark)
    requests = pq.read_table(table_path(data_dir, "score_requests"))
    responses_df = run_stream_in_batches(
        requests,
        lambda *paths: stream_scores(spark, *paths, registry, files_per_batch=1),
        folder,
    )
    expected_statuses = run_sql(
        data_dir, f"SELECT request_id, status FROM ({scoring_sql.VALIDATED_REQUESTS})"
    )
    assert_rows_equal(
        responses_df.select("request_id", "status"), expected_statuses.fetchall()
    )
    scored_df = responses_df.filter("outcome = 'scored'")
    columns = ["request_id", "customer_id", "churn_score", "model_version"]
    assert_matches_sql(
        scored_df.select(*columns), data_dir, scoring_sql.SCORED_REQUESTS
    )


def test_hot_key_is_deduplicated_before_shuffle(spark, folder):
    spark.range(0, 30_000, 1, 2).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id"
    ).write.parquet(f"{folder}/in")
    deduplicated_df = deduplicate(
        read_parquet_stream(spark, f"{folder}/in", "id bigint"), "id"
    )
    writer = deduplicated_df.writeStream.format("noop").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numRowsUpdated == 20_001
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_stream_without_input_files_returns_empty_table(spark, folder):
    Path(folder, "arrivals").mkdir()
    assert_rows_equal(
        totals.stream_latency_budget(
            spark, f"{folder}/arrivals", f"{folder}/out"
        ).read(),
        [],
    )


def test_latency_budget_with_watermark_deduplicates_requests_and_evicts_state(
    spark, data_root, folder
):
    data_dir = f"{data_root}/sf0.01"
    requests = pq.read_table(table_path(data_dir, "score_requests"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        sink = run_stream_in_batches(
            requests,
            partial(totals.stream_latency_budget, spark, lateness="1 hour"),
            folder,
        )
    assert_matches_sql(sink.read(), data_dir, scoring_sql.HOURLY_LATENCY_BUDGET)
    assert (
        spark.read.format("statestore").load(f"{folder}/out/_checkpoint").count()
        < len(requests) / 50
    )
