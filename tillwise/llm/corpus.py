"""What the text operators share: identities of rows, stored steps, and functions of whole texts."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillwise.session import session_settings
from tillwise.sources.scratch import materialize, scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """The `text` column, with null as empty."""
    return coalesce(col("text").cast("string"), lit(""))


def content_hash(value: Column) -> Column:
    """Sixteen bytes that stand for a text. Eight would collide in a corpus of billions."""
    return unhex(substring(sha2(value, 256), 1, 32))


def row_key() -> Column:
    """What results are joined back on. Unlike `doc_id` it is never null and tells texts apart."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return content_hash(concat(doc_id, lit(":"), text_or_empty())).alias("row_key")


def seniority(*tie_breakers: str) -> Column:
    """A struct that is smallest for the lowest `doc_id` and largest for a null one."""
    return struct(col("doc_id").isNull().alias("anonymous"), "doc_id", *tie_breakers)


def with_row_key(docs: DataFrame) -> DataFrame:
    """`row_key` beside the whole row as the struct `row`, where no column name can clash."""
    return docs.select(row_key(), struct("*").alias("row"))


def hint_shuffle_join(results: DataFrame) -> DataFrame:
    """Mark the narrow side of a join as one that grows with the corpus.

    It is never broadcast, so the plan is the same at every size, and the texts are not sorted for it.
    """
    return results.hint("shuffle_hash")


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a step to shared storage and free its shuffle files, which may be as large as the corpus.

    Spark knows the size of a stored table, and so broadcasts it only if it is small. A larger one is
    joined by two plain shuffles, the shape in which adaptive execution splits hot keys.
    """
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, path)


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function of a DataFrame: its result is stored, and the tables behind it are freed."""

    @wraps(step)
    def run(df: DataFrame, *args, **options) -> DataFrame:
        path = scratch_path(df.sparkSession, step.__name__.strip("_"))
        with scratch_scope(df.sparkSession):
            return store(step(df, *args, **options), path)

    return run


def apply_text_udf(function: Callable[[bytes], Any], result_type: str) -> Column:
    """A column with `function` of each whole text's UTF-8 bytes, computed in Arrow batches."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(text.as_py()) for text in texts], arrow_type)

    return arrow_udf(apply, spark_type)(text_or_empty().cast("binary"))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of `text`. A longer text is never cut."""
    held, room = [], size
    for batch in batches:
        while len(batch):
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
            taken = min(ends.searchsorted(room) + 1, len(batch))
            held.append(batch[:taken])
            batch = batch[taken:]
            room = room - ends[taken - 1]
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], size
    if held:
        yield pa.concat_batches(held)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
