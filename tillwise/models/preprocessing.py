"""Imputation, standardisation and one-hot encoding, fitted on the training data only."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import islice

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    lit,
    struct,
    var_pop,
    when,
)

from tillwise.functions.columns import (
    add_up,
    as_column,
    array_literal,
    nan_to_null,
    quoted,
)
from tillwise.models.vocabulary import Vocabulary
from tillwise.operators.ordering import Quantile, exact_quantiles
from tillwise.operators.quality import unpivot_numeric_columns
from tillwise.session import run_concurrently

# Up to this many categories are inlined as literals in the query plan, so scoring needs no join.
MAX_LISTED_CATEGORIES = 10_000

_EFFECTS_COLUMN = "_effects"


@dataclass(frozen=True)
class NumericFeature:
    """A numeric feature, imputed with the median and standardised as (value - mean) / scale.

    The defaults leave the column unchanged. If the training data has no values, the mean is None and
    every result is null.
    """

    name: str
    median: float | None = None
    mean: float | None = 0.0
    scale: float = 1.0
    varies: bool = True

    def column(self) -> Column:
        median_sql, mean_sql = (
            f"{x!r}D" if x is not None else "NULL" for x in (self.median, self.mean)
        )
        imputed_sql = (
            f"coalesce(nanvl(double({quoted(self.name)}), NULL), {median_sql})"
        )
        return expr(f"({imputed_sql} - {mean_sql}) / {self.scale!r}D")


@dataclass(frozen=True)
class CategoricalFeature:
    """A one-hot encoded feature, imputed with the mode. Categories not in `values` encode as all zeros."""

    name: str
    fill: str | None
    values: tuple[str, ...]

    def column(self) -> Column:
        return coalesce(as_column(self.name).cast("string"), lit(self.fill))

    def position(self) -> Column:
        """Return the category's index in `values` using binary search, or `len(values)` if not found."""
        values = array_literal(self.values, "string")
        target = self.column()
        steps = array_literal(
            (1 << bit for bit in reversed(range(len(self.values).bit_length()))), "int"
        )
        return aggregate(
            steps,
            lit(0),
            lambda idx, step: when(
                get(values, idx + step) <= target, idx + step
            ).otherwise(idx),
            lambda idx: when(get(values, idx) == target, idx).otherwise(
                len(self.values)
            ),
        )

    def indicators(self) -> Column:
        values = array_literal(self.values, "string")
        return F.transform(
            values, lambda value: value.eqNullSafe(self.column()).cast("int")
        )


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing, with categories inlined in `categorical` or stored in a `vocabulary` table.

    Each inlined category is a separate model input. Each vocabulary feature is a single input: the
    coefficient that a fitted model has stored for its value.
    """

    numeric: tuple[NumericFeature, ...] = ()
    categorical: tuple[CategoricalFeature, ...] = ()
    vocabulary: Vocabulary | None = None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str] = (),
        categorical_cols: Sequence[str] = (),
        impute: bool = True,
    ) -> Preprocessor:
        """Compute exact medians, population standard deviations and the vocabulary.

        MLlib's built-in stages would use an approximate median and the sample standard deviation.
        Disabling `impute` skips the medians, which saves a shuffle when values are never missing.
        """
        numeric_features, vocabulary = run_concurrently(
            train_df.sparkSession,
            [
                lambda: _fit_numeric(train_df, numeric_cols, impute),
                lambda: (
                    Vocabulary.fit(train_df, categorical_cols)
                    if categorical_cols
                    else None
                ),
            ],
        )
        return cls(numeric_features, (), vocabulary)

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, metadata: Mapping
    ) -> Preprocessor:
        return cls(
            tuple(NumericFeature(**entry) for entry in metadata["numeric"]),
            tuple(
                CategoricalFeature(entry["name"], entry["fill"], tuple(entry["values"]))
                for entry in metadata["categorical"]
            ),
            (
                Vocabulary.load(spark, directory, metadata["vocabulary"])
                if metadata.get("vocabulary")
                else None
            ),
        )

    def save(self, directory: str) -> dict:
        """Write the vocabulary table to `directory` and return metadata for the caller to save as JSON."""
        return {
            "numeric": list(map(asdict, self.numeric)),
            "categorical": list(map(asdict, self.categorical)),
            "vocabulary": self.vocabulary and self.vocabulary.save(directory),
        }

    def listed(self, max_categories: int) -> Preprocessor:
        """Replace the vocabulary by inlining each feature's `max_categories` most frequent categories."""
        if not (vocabulary := self.vocabulary):
            return self
        categorical = (
            CategoricalFeature(
                name, fill_value, vocabulary.most_frequent(name, max_categories)
            )
            for name, fill_value in zip(vocabulary.features, vocabulary.fills)
        )
        return Preprocessor(self.numeric, tuple(categorical))

    def unscaled(self) -> Preprocessor:
        """Return a copy that imputes without scaling, so that tree thresholds stay interpretable."""
        numeric = (
            f if f.mean is None else replace(f, mean=0.0, scale=1.0)
            for f in self.numeric
        )
        return replace(self, numeric=tuple(numeric))

    @property
    def stored_features(self) -> tuple[str, ...]:
        return self.vocabulary.features if self.vocabulary else ()

    @property
    def category_inputs(self) -> list[str]:
        return [*(feature.name for feature in self.categorical), *self.stored_features]

    @property
    def inputs(self) -> list[str]:
        """The required input columns, in model order."""
        return [feature.name for feature in self.numeric] + self.category_inputs

    @property
    def plain_width(self) -> int:
        """The number of model inputs that precede the one-hot indicators."""
        return len(self.numeric) + len(self.stored_features)

    def names(self, prefixed: bool = False) -> list[str]:
        """Return the model input names: numeric features, vocabulary features, then inlined categories."""
        numeric_prefix, categorical_prefix = (
            ("numeric__", "categorical__") if prefixed else ("", "")
        )
        one_hot_names = (
            f"{feature.name}_{value}"
            for feature in self.categorical
            for value in feature.values
        )
        return [numeric_prefix + feature.name for feature in self.numeric] + [
            categorical_prefix + name
            for name in (*self.stored_features, *one_hot_names)
        ]

    def using(
        self, df: DataFrame, transform_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a transformation that uses the model inputs, temporarily joining any stored coefficients."""
        if not self.vocabulary:
            return transform_fn(df)
        return transform_fn(
            self.vocabulary.look_up(df, "coefficient", _EFFECTS_COLUMN)
        ).drop(_EFFECTS_COLUMN)

    def spreads(self) -> list[float]:
        """Return scales that make weights comparable: 1, or a vocabulary feature's standard deviation."""
        if not self.vocabulary:
            return [1.0] * len(self.names())
        mean_sql, mean_square_sql = (
            f"sum(rows * pow(coefficient, {power})) / sum(rows)" for power in (1, 2)
        )
        stddev = expr(f"sqrt(greatest({mean_square_sql} - pow({mean_sql}, 2), 0))")
        stddev_by_feature = dict(
            self.vocabulary.table.groupBy("feature").agg(stddev).collect()
        )
        return [1.0] * len(self.numeric) + [
            stddev_by_feature.get(name, 0.0) for name in self.stored_features
        ]

    def varying(self) -> list[int]:
        """Return the indices of the model inputs that were not constant in the training data."""
        flags = [feature.varies for feature in self.numeric]
        flags += [
            len(feature.values) > 1
            for feature in self.categorical
            for _ in feature.values
        ]
        return [index for index, varies in enumerate(flags) if varies]

    def column(self, index: int) -> Column:
        """Return the model input at `index` in `names` as a double column."""
        if index < len(self.numeric):
            feature = self.numeric[index]
            return feature.column() if feature.mean is not None else lit(0.0)
        if index < self.plain_width:
            return coalesce(col(_EFFECTS_COLUMN)[index - len(self.numeric)], lit(0.0))
        return self.array()[index]

    def array(self) -> Column:
        """Return all model inputs as an array of doubles, in the order of `names`."""
        numeric = F.array(*map(self.column, range(self.plain_width)))
        indicators = (feature.indicators() for feature in self.categorical)
        return concat(numeric, *indicators).cast("array<double>")

    def means(self, df: DataFrame) -> list[float]:
        """Return the mean of each model input, or zeros if `df` is empty."""
        mean_exprs = (avg(self.column(index)) for index in range(self.plain_width))
        row_count, *means = self.using(
            df, lambda input_df: input_df.agg(count("*"), *mean_exprs)
        ).first()
        for feature in self.categorical:
            counts = dict(
                df.groupBy(feature.position().alias("position")).count().collect()
            )
            means += [
                counts.get(index, 0) / (row_count or 1)
                for index in range(len(feature.values))
            ]
        return [mean or 0.0 for mean in means]

    def weighted_sum(self, weights: Sequence[float]) -> Column:
        """Return the dot product of the inputs and `weights`, using one lookup per categorical feature."""
        weight_iter = iter(weights)
        terms = [
            self.column(index) * next(weight_iter) for index in range(self.plain_width)
        ]
        for feature in self.categorical:
            category_weights = array_literal(
                [*islice(weight_iter, len(feature.values)), 0.0], "double"
            )
            terms.append(category_weights[feature.position()])
        return add_up(terms)

    def with_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the inputs as an MLlib vector column. One-hot encoding is sparse, so zeros take no space."""
        if not any(feature.values for feature in self.categorical):
            return df.withColumn(output_col, array_to_vector(self.array()))
        numeric_cols = {
            f"{output_col}_{index}": self.column(index)
            for index in range(len(self.numeric))
        }
        features = {
            f"{output_col}_position_{k}": f
            for k, f in enumerate(self.categorical)
            if f.values
        }
        one_hot_cols = [f"{index_col}_indicators" for index_col in features]
        # The encoder drops the last category, which is reserved here for unknown values.
        index_exprs = (
            feature.position().alias(
                index_col,
                metadata={
                    "ml_attr": {"type": "nominal", "num_vals": len(feature.values) + 1}
                },
            )
            for index_col, feature in features.items()
        )
        indexed_df = df.withColumns(numeric_cols).select("*", *index_exprs)
        encoded_df = (
            OneHotEncoder(inputCols=list(features), outputCols=one_hot_cols)
            .fit(indexed_df)
            .transform(indexed_df)
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *one_hot_cols],
            outputCol=output_col,
            handleInvalid="keep",
        )
        # Clear the assembler's metadata so that trees treat the indicators as continuous features.
        return (
            assembler.transform(encoded_df)
            .drop(*numeric_cols, *features, *one_hot_cols)
            .withMetadata(output_col, {})
        )

    def transform(self, df: DataFrame, sparse: bool = False) -> DataFrame:
        """Replace the features with their preprocessed values and add the vocabulary's one-hot `indicators`.

        If `sparse` is set, add `positions`, the indices of the non-zero indicators, instead.
        """
        scaled_df = df.withColumns(
            {feature.name: feature.column() for feature in self.numeric}
        )
        if not (vocabulary := self.vocabulary):
            return scaled_df
        output_col = "positions" if sparse else "indicators"
        encoded_df = vocabulary.encode(scaled_df, output_col).withColumns(
            vocabulary.filled()
        )
        return (
            encoded_df
            if sparse
            else encoded_df.withColumn(
                output_col, vocabulary.indicators(col(output_col))
            )
        )


def _fit_numeric(
    train_df: DataFrame, columns: Sequence[str], impute: bool
) -> tuple[NumericFeature, ...]:
    if not columns:
        return ()

    def build_summary_expr(name: str) -> Column:
        value = nan_to_null(name)
        return struct(
            avg(value.isNotNull().cast("int")).alias("present"),
            avg(value).alias("mean"),
            var_pop(value).alias("variance"),
            when(F.min(value) == F.max(value), F.min(value)).alias("only_value"),
        )

    def compute_medians() -> dict[str, float]:
        if not impute:
            return {}
        quantiles = {"median": Quantile.interpolated(0.5)}
        medians_df = exact_quantiles(
            unpivot_numeric_columns(train_df, columns, "feature"),
            "value",
            quantiles,
            ["feature"],
        )
        return dict(medians_df.select("feature", "median").collect())

    summaries, medians = run_concurrently(
        train_df.sparkSession,
        [
            lambda: train_df.agg(*map(build_summary_expr, columns)).first(),
            compute_medians,
        ],
    )

    def fit_feature(name: str, summary: Row) -> NumericFeature:
        median = medians.get(name)
        if summary.mean is None or summary.only_value is not None:
            return NumericFeature(name, median, summary.only_value, varies=False)
        # The imputed column is a mixture of the observed values and copies of the median.
        non_null_rate, delta = (
            (summary.present, summary.mean - median) if impute else (1.0, 0.0)
        )
        variance = non_null_rate * (summary.variance + (1 - non_null_rate) * delta**2)
        return NumericFeature(
            name,
            median,
            summary.mean - (1 - non_null_rate) * delta,
            math.sqrt(variance) or 1.0,
        )

    return tuple(map(fit_feature, columns, summaries))
