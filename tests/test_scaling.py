"""Tests for query plan properties that determine scalability on large, skewed tables."""

import re
import time

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tillwise.operators import ordering, skew
from tillwise.plans import attribution, clickstream, experiments, retail, scoring
from tillwise.session import ROWS_PER_TASK, run_concurrently, session_settings


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_snapshots_use_two_pruned_scans_and_no_join(spark, data_root, plan_of):
    plan = plan_of(retail.monthly_snapshots(spark, f"{data_root}/sf0.001"))
    scans = re.findall(r"PushedFilters: (.*), ReadSchema: (.*)", plan)
    assert len(scans) == 2
    assert all(
        "GreaterThan(price,0.0)" in filters and "description" not in schema
        for filters, schema in scans
    )
    assert not re.search("Join|Window|Sort", plan)


def test_outcome_date_filter_is_pushed_down(spark, data_root, plan_of):
    plan = plan_of(
        experiments.experiment_detectable_effect(spark, f"{data_root}/sf0.001")
    )
    assert "GreaterThanOrEqual(event_date,2026-01-01)" in plan


def test_journeys_use_single_shuffle_for_non_skewed_visitors(spark, data_root, plan_of):
    plan = plan_of(clickstream.behavior_journeys(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "query",
    [
        attribution.journey_transitions,
        clickstream.web_sessions,
        experiments.experiment_ancova,
        scoring.validate_score_requests,
    ],
)
def test_plans_avoid_python_udfs_single_partitions_and_cross_joins(
    spark, data_root, plan_of, query
):
    plan = plan_of(query(spark, f"{data_root}/sf0.001"))
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|Cartesian|NestedLoop", plan
    )


def test_ranking_large_table_partitions_by_range_id(spark, plan_of):
    with session_settings(spark, {ROWS_PER_TASK: "100"}):
        plan = plan_of(ordering.with_rank(spark.range(1_000), ["id"]))
    assert f"hashpartitioning({ordering.RANGE_COLUMN}" in plan
    assert "SinglePartition" not in plan


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark, plan_of):
    settings = {
        skew.BROADCAST_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS x"
    )
    with session_settings(spark, settings):
        aggregated_df = (
            skew.join_lookup(df, df.groupBy("k").count(), ["k"])
            .groupBy("k")
            .max("x", "count")
        )
        assert len(aggregated_df.collect()) == 60_001
    assert "skew=true" in plan_of(aggregated_df)


def test_failing_step_cancels_concurrent_jobs(spark):
    def fail() -> None:
        time.sleep(0.5)
        raise RuntimeError("stopped")

    long_running_df = spark.range(0, 10**12, 1, 1).agg(F.max(xxhash64("id")))
    with pytest.raises(RuntimeError, match="stopped"):
        run_concurrently(spark, [long_running_df.collect, fail])
    assert run_concurrently(spark, [spark.range(2).count, spark.range(3).count]) == [
        2,
        3,
    ]
