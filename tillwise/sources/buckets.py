"""Bucketed Parquet tables. Matching bucket specs allow aggregations and joins without a shuffle.

Spark stores bucketing metadata only in its catalog. Here it is saved in the output manifest so that any
session can use it. A table is registered as an external table only while it is being written or opened.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.functions.columns import quoted
from tillwise.sources.files import Location


@dataclass(frozen=True)
class BucketSpec:
    """A layout of `count` bucket files, with rows hash-partitioned and sorted by `keys`."""

    count: int
    keys: Sequence[str]

    def write(self, df: DataFrame, path: str) -> None:
        # The catalog would resolve a relative path against the warehouse directory.
        location = Location(df.sparkSession, path).absolute()
        writer = df.repartition(self.count, *map(quoted, self.keys)).write.option(
            "path", location
        )
        with _temp_table_name(df.sparkSession) as name:
            writer.bucketBy(self.count, *self.keys).sortBy(*self.keys).saveAsTable(
                name, "parquet"
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        keys = ", ".join(map(quoted, self.keys))
        location = (
            Location(spark, path).absolute().replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. An external table's files are preserved."""
    name = f"tillwise_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
