"""Store intermediate tables in the cluster's shared checkpoint directory or cache them on executors."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_lock = threading.Lock()
_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, also setting it on the SparkContext for MLlib if unset.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tillwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique temporary path on shared storage.

    It is cleaned up when the active `scratch_scope` exits, or at application exit if there is none.
    """
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store scratch tables created in this context in a temporary directory that is deleted on exit."""
    with Location(spark, _application_folder(spark)).temporary_folder(
        "scope"
    ) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Compute `df` once, write it to shared storage and read it back.

    This truncates the lineage, tolerates executor loss, and allows downstream column pruning.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def successive_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes the state of an iterative algorithm.

    Each call deletes the previous table, and the last table is deleted when the context exits.
    """
    parent = Location(spark, _application_folder(spark))
    with ExitStack() as stack:

        def materialize_state(df: DataFrame) -> DataFrame:
            with stack.pop_all():
                return materialize(
                    df, stack.enter_context(parent.temporary_folder("state")) + "/table"
                )

        yield materialize_state


@contextmanager
def cached(rdd: RDD) -> Iterator[RDD]:
    """Persist `rdd` on first use and unpersist it when the context exits."""
    try:
        yield rdd.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        rdd.unpersist()


def _application_folder(spark: SparkSession) -> str:
    with _lock:
        root = checkpoint_root(spark)
        key = (spark.sparkContext.applicationId, root)
        if key not in _application_folders:
            _application_folders[key] = Location(spark, root).new_temporary_folder(
                "tillwise"
            )
        return _application_folders[key]
