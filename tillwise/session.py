"""SparkSession defaults and helpers, including the row threshold for splitting large groups."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

ROWS_PER_TASK = "spark.tillwise.rowsPerTask"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Multi-step jobs generate more classes than the default cache size of 100, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying SQL defaults for settings the cluster leaves unset.

    The library also works with sessions created elsewhere.
    """
    builder = SparkSession.builder.appName("tillwise").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per group that one task may sort; larger groups are range-partitioned.

    This setting only affects how work is distributed and never changes results.
    """
    return int(spark.conf.get(ROWS_PER_TASK, "250000"))


def task_slots(spark: SparkSession) -> int:
    """Return the maximum number of concurrent tasks, or 0 if dynamic allocation is enabled.

    `defaultParallelism` may be set higher than this.
    """
    sc = spark.sparkContext
    if sc.getConf().get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return 0
    jvm_sc = sc._jsc.sc()
    return jvm_sc.maxNumConcurrentTasks(
        jvm_sc.resourceProfileManager().defaultResourceProfile()
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    If an action fails or the caller is interrupted, the remaining actions' Spark jobs are cancelled.
    """
    sc = spark.sparkContext
    job_tag = f"tillwise-{uuid.uuid4().hex}"

    def run_tagged(action: Callable[[], T]) -> T:
        sc.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_tagged), fn
            )
            for fn in actions
        ]
        try:
            for future in as_completed(futures):
                future.result()
        except BaseException:
            started = [future for future in futures if not future.cancel()]
            while wait(started, timeout=0.05).not_done:
                sc.cancelJobsWithTag(job_tag)
            raise
    return [future.result() for future in futures]
