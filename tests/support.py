"""Test helpers for comparing Spark results with expected rows or reference SQL."""

import math
from collections.abc import Callable, Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.tables import table_path

NAN = float("nan")


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the raw tables in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection.execute(sql)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of input records Spark reads while running `action`."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle records Spark writes while running `action`."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)

    start_marker_id = run_marker_stage()
    action()
    # In a long-running session, Spark evicts skipped stages from the status store immediately.
    retained_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_marker_id + 1, run_marker_stage()),
    )
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[k] for k in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), "keys repeat"
    return rows_by_key


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: Iterable[Sequence], rel: float = 1e-9
) -> None:
    """Assert that rows match, ignoring order and comparing floats within tolerance `rel`."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    mismatches = [
        pair for pair in zip(actual, expected) if not _values_match(*pair, rel)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; first (actual, expected): {mismatches[0]}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_rows_equal(df, expected.fetchall())


def _values_match(actual, expected, rel: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=rel)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(*pair, rel) for pair in zip(actual, expected)
        )
    return actual == expected


def _sort_key(row: tuple) -> list:
    def format_value(value) -> str:
        if isinstance(value, list | tuple):
            return ",".join(map(format_value, value))
        if isinstance(value, float) and value.is_integer():
            return f"{int(value)}.000000"
        return (
            f"{round(value, 6) + 0:.6f}"
            if isinstance(value, int | float)
            else str(value)
        )

    return list(map(format_value, row))
