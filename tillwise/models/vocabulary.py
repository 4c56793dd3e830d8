"""Categorical values seen in training, stored as a table to support any cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    desc,
    expr,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)
from pyspark.sql.types import NumericType

from tillwise.functions.columns import as_column
from tillwise.operators.ordering import with_rank
from tillwise.operators.skew import join_lookup
from tillwise.sources.scratch import materialize

TABLE_NAME = "vocabulary"


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table of the categories seen in training.

    `table` has one row per `feature` and non-null `value`, with its count (`rows`) and index (`position`).
    Indices are contiguous from 0, ordered by feature and then by value: numerically for numbers, by code
    point for strings. Only each feature's cardinality and fill value are kept on the driver. Nulls are
    imputed with the fill value, which is the mode, with ties broken by the lowest index.
    """

    features: tuple[str, ...]
    fills: tuple[str | None, ...]
    sizes: tuple[int, ...]
    table: DataFrame = field(compare=False)

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Vocabulary:
        entries = posexplode(
            array(*(as_column(name).cast("string") for name in features))
        )
        counts_df = (
            train_df.select(entries.alias("index", "value"))
            .dropna()
            .groupBy("index", "value")
            .count()
        )
        is_numeric = lit(
            [
                isinstance(train_df.schema[name].dataType, NumericType)
                for name in features
            ]
        )
        numeric_value = when(is_numeric[col("index")], col("value"))
        # Break ties as bigint, because doubles lack the precision to distinguish large IDs.
        sort_keys = [
            "index",
            numeric_value.cast("double"),
            numeric_value.try_cast("bigint"),
            "value",
        ]
        vocabulary_df = materialize(
            with_rank(counts_df, sort_keys).select(
                lit(list(features))[col("index")].alias("feature"),
                "value",
                expr("rank - 1 AS position"),
                expr("count AS rows"),
            )
        )
        summary_df = vocabulary_df.groupBy("feature").agg(
            expr("min(struct(-rows, position, value)).value"), F.count("*")
        )
        feature_stats = {name: stats for name, *stats in summary_df.collect()}
        return cls(
            tuple(features),
            *zip(*(feature_stats.get(name, (None, 0)) for name in features)),
            vocabulary_df,
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str, metadata: Mapping) -> Vocabulary:
        field_values = (
            tuple(metadata[name]) for name in ("features", "fills", "sizes")
        )
        return cls(*field_values, spark.read.parquet(f"{directory}/{TABLE_NAME}"))

    def save(self, directory: str) -> dict:
        """Write the table to `directory` and return metadata for the caller to save as JSON."""
        self.table.write.parquet(f"{directory}/{TABLE_NAME}")
        return {"features": self.features, "fills": self.fills, "sizes": self.sizes}

    @property
    def size(self) -> int:
        return sum(self.sizes)

    def filled(self) -> dict[str, Column]:
        """Return each feature as a string column with nulls imputed."""
        return {
            name: coalesce(as_column(name).cast("string"), lit(fill_value))
            for name, fill_value in zip(self.features, self.fills)
        }

    def look_up(self, df: DataFrame, lookup_col: str, output_col: str) -> DataFrame:
        """Add an array of the table's `lookup_col` value for each feature, null for unseen categories."""
        temp_cols = [f"_{output_col}_{k}" for k in range(len(self.features))]
        for (name, value), temp_col in zip(self.filled().items(), temp_cols):
            lookup_df = (
                self.table.filter(col("feature") == name)
                .select("value", lookup_col)
                .toDF("_value", temp_col)
            )
            df = join_lookup(df.withColumn("_value", value), lookup_df, ["_value"])
        return df.withColumn(output_col, array(*temp_cols)).drop("_value", *temp_cols)

    def encode(self, df: DataFrame, output_col: str = "positions") -> DataFrame:
        """Add each row's non-zero one-hot indices in ascending order, omitting unseen categories."""
        return self.look_up(df, "position", output_col).withColumn(
            output_col, array_compact(output_col)
        )

    def indicators(self, active_indices: Column) -> Column:
        """Expand sparse indices into a dense 0/1 array. Row size grows with the vocabulary size."""
        all_indices = F.slice(sequence(lit(0), lit(self.size)), 1, self.size)
        return transform(
            all_indices, lambda idx: array_contains(active_indices, idx).cast("int")
        )

    def most_frequent(self, feature: str, count: int) -> tuple[str, ...]:
        """Return up to `count` of a feature's most frequent values, sorted lexicographically."""
        feature_df = self.table.filter(col("feature") == feature)
        return tuple(
            sorted(
                row.value
                for row in feature_df.orderBy(desc("rows"), "position").take(count)
            )
        )
