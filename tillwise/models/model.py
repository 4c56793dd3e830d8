"""Fit, save and apply a preprocessor and an estimator as a single model."""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, stddev_pop, when, xxhash64

from tillwise.errors import DataError
from tillwise.functions.columns import all_present, as_column, quoted
from tillwise.models import boosting, estimators, newton
from tillwise.models.contract import FeatureContract
from tillwise.models.preprocessing import (
    MAX_LISTED_CATEGORIES,
    NumericFeature,
    Preprocessor,
)
from tillwise.models.settings import ModelSettings
from tillwise.models.trees import Tree
from tillwise.models.wide_linear import fit_wide_linear
from tillwise.session import run_concurrently
from tillwise.sources.files import Location
from tillwise.sources.scratch import checkpoint_root
from tillwise.sources.tables import create_literal_df, require_columns

MODEL_FILE = "model.json"


@dataclass(frozen=True)
class Model:
    preprocessor: Preprocessor
    estimator: estimators.Estimator

    @classmethod
    def scorecard(cls, weights: Mapping[str, float], intercept: float) -> Model:
        """Build a logistic model from the given weights on raw features."""
        linear = estimators.Linear(
            tuple(map(float, weights.values())), float(intercept)
        )
        return cls(Preprocessor(tuple(map(NumericFeature, weights))), linear)

    @classmethod
    def of_trees(cls, features: Sequence[str], trees: Sequence[Tree]) -> Model:
        """Build a classifier whose log-odds are the sum of the given trees' outputs on raw features."""
        return cls(
            Preprocessor(tuple(map(NumericFeature, features))),
            estimators.PretrainedTrees(tuple(trees)),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Model:
        saved = Location(spark, f"{folder}/{MODEL_FILE}").read_json()
        preprocessor = Preprocessor.load(spark, folder, saved["preprocessor"])
        return cls(preprocessor, estimators.load_estimator(saved["estimator"]))

    def save(self, spark: SparkSession, folder: str) -> None:
        saved = {
            "preprocessor": self.preprocessor.save(folder),
            "estimator": self.estimator.save(),
        }
        Location(spark, f"{folder}/{MODEL_FILE}").write_json(saved)

    @property
    def features(self) -> list[str]:
        return self.preprocessor.inputs

    @property
    def schema(self) -> str:
        """DDL schema for reading the features from text sources."""
        numeric = [
            f"{quoted(feature.name)} double" for feature in self.preprocessor.numeric
        ]
        categorical = [
            f"{quoted(name)} string" for name in self.preprocessor.category_inputs
        ]
        return ", ".join(numeric + categorical)

    def predict(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the positive-class probability or the regression prediction.

        Supports streaming DataFrames. Shuffles only if a stored vocabulary is too large to broadcast.
        """
        require_columns(df, self.features)
        preprocessor = self.preprocessor
        return preprocessor.using(
            df,
            lambda prepared_df: self.estimator.predict(
                prepared_df, preprocessor, output_col
            ),
        )

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Return signed coefficients, or normalized gain for trees, ranked by magnitude.

        For a feature with stored coefficients, importance is their standard deviation over the training rows.
        """
        names = self.preprocessor.names(prefixed=True)
        importances = map(
            operator.mul,
            self.estimator.importances(len(names)),
            self.preprocessor.spreads(),
        )
        ranked = sorted(zip(names, importances), key=lambda p: (-abs(p[1]), p[0]))
        rows = [(name, value, rank) for rank, (name, value) in enumerate(ranked, 1)]
        return create_literal_df(
            spark, rows, "feature string, importance double, rank int"
        )

    def tree_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `trees.Node` of a boosted model, with its 1-based `tree` ID and feature name."""
        if not isinstance(self.estimator, estimators.Boosted):
            raise ValueError("Only boosted models have a tree table")
        names = dict(enumerate(self.preprocessor.names()))
        rows = (
            (tree_id, *node._replace(feature=names.get(node.feature)))
            for tree_id, tree in enumerate(self.estimator.nodes, 1)
            for node in tree
        )
        split_schema = "tree int, node bigint, feature string, threshold double"
        stats_schema = "row_count bigint, gradient double, hessian double, value double"
        return create_literal_df(spark, rows, f"{split_schema}, {stats_schema}")


def class_weights(scheme: str, rows: int, positives: int) -> tuple[float, float]:
    """Return the (negative, positive) class weights for the given weighting scheme."""
    negatives = rows - positives
    if not positives or not negatives:
        raise DataError("The training rows must hold both classes")
    return {
        "none": (1.0, 1.0),
        "balanced": (rows / (2 * negatives), rows / (2 * positives)),
        "scale_positives": (1.0, negatives / positives),
    }[scheme]


class TrainingSet:
    """Training data that is profiled and checkpointed once, then reused across fits.

    Linear models inline up to `listed` categories. If there are more, or `listed` is None, the vocabulary
    stays in a stored table.
    """

    def __init__(
        self,
        train_df: DataFrame,
        contract: FeatureContract,
        impute: bool = True,
        listed: int | None = MAX_LISTED_CATEGORIES,
    ):
        spark = train_df.sparkSession
        numeric = contract.numeric_features
        categorical = contract.categorical_features
        require_columns(train_df, [*numeric, *categorical, contract.target])
        label = as_column(contract.target).cast("double")
        train_df = train_df.filter(all_present([label]))
        label_stats_df = train_df.agg(
            count("*"), avg(label), stddev_pop(label), count_if(~label.isin(0, 1))
        )
        self.contract = contract
        self._learned, (self.rows, self.mean, self._deviation, num_non_binary) = (
            run_concurrently(
                spark,
                [
                    lambda: Preprocessor.fit(train_df, numeric, categorical, impute),
                    label_stats_df.first,
                ],
            )
        )
        if not self.rows:
            raise DataError("There are no training rows")
        if contract.is_binary and num_non_binary:
            raise DataError(
                f"{contract.target} is neither 0 nor 1 in {num_non_binary} rows"
            )

        is_wide = bool(categorical) and (
            listed is None or self._learned.vocabulary.size > listed
        )
        self.preprocessor = self._learned if is_wide else self._learned.listed(listed)

        # Partitioning and sort order depend only on the data, which makes seeded fits reproducible.
        checkpoint_root(spark)
        key_hash = xxhash64(*contract.identifier_columns).alias("_position")
        self._examples = (
            train_df.select(
                *map(as_column, self.preprocessor.inputs),
                label.alias("_label"),
                key_hash,
            )
            .repartition(fitting_partitions(self.rows), "_position")
            .sortWithinPartitions("_position")
            .checkpoint()
        )

    def fit(self, settings: ModelSettings) -> Model:
        preprocessor = self.preprocessor
        is_binary = self.contract.is_binary
        if settings.type == "prior":
            return Model(Preprocessor(), estimators.Constant(self.mean))
        if settings.type == "boosted":
            return self.fit_together([(self, settings)])[0]
        if settings.type == ("ridge" if is_binary else "logistic"):
            raise ValueError(
                f"A {settings.type} model cannot fit a {self.contract.target_type} target"
            )

        neg_weight, pos_weight = self._class_weights(settings) or (1.0, 1.0)
        weight = when(col("_label") == 1, pos_weight).otherwise(neg_weight)
        weighted_df = self._examples.withColumn("_weight", weight)
        if preprocessor.vocabulary:
            scale = 1.0 if is_binary else self._deviation or 1.0
            return Model(*fit_wide_linear(weighted_df, preprocessor, settings, scale))
        train_df = preprocessor.with_vector(weighted_df, "_features").selectExpr(
            "_features", "_label AS label", "_weight AS weight"
        )
        if settings.type == "logistic":
            total_weight = self.rows * (
                self.mean * pos_weight + (1 - self.mean) * neg_weight
            )
            return Model(
                preprocessor, estimators.fit_logistic(train_df, settings, total_weight)
            )
        penalty = settings.penalty * self._deviation / self.rows
        return Model(
            preprocessor,
            estimators.fit_ridge(
                train_df, penalty, len(preprocessor.names()), preprocessor.varying()
            ),
        )

    @staticmethod
    def fit_together(
        requests: Sequence[tuple[TrainingSet, ModelSettings]], parallelism: int = 8
    ) -> list[Model]:
        """Fit one model per request, running up to `parallelism` fits concurrently.

        Boosted models share Spark jobs, as do low-dimensional logistic models on the same training set.
        """
        spark = requests[0][0]._examples.sparkSession
        boosted = []
        narrow = defaultdict(list)
        others = []
        for dataset, settings in requests:
            if settings.type == "boosted":
                boosted.append((dataset, settings))
            elif dataset._is_narrow_logistic(settings):
                narrow[dataset].append(settings)
            else:
                others.append((dataset, settings))
        fit_fns = [partial(dataset.fit, settings) for dataset, settings in others]
        models = dict(zip(others, run_concurrently(spark, fit_fns, parallelism)))
        fit_fns = [
            partial(dataset._fit_narrow_logistic, variants)
            for dataset, variants in narrow.items()
        ]
        for (dataset, variants), fitted in zip(
            narrow.items(), run_concurrently(spark, fit_fns, parallelism)
        ):
            models |= {
                (dataset, settings): model for settings, model in zip(variants, fitted)
            }
        if boosted:
            sources = {(dataset, settings.bins) for dataset, settings in boosted}
            preprocessors = {
                (dataset, bins): dataset._learned.listed(bins).unscaled()
                for dataset, bins in sources
            }
            examples = {
                (dataset, bins): dataset._for_trees(preprocessors[dataset, bins])
                for dataset, bins in sources
            }
            fitted = boosting.boost(
                [
                    (examples[dataset, s.bins], dataset._objective(s), s)
                    for dataset, s in boosted
                ]
            )
            for (dataset, settings), estimator in zip(boosted, fitted):
                models[dataset, settings] = Model(
                    preprocessors[dataset, settings.bins], estimator
                )
        return [models[request] for request in requests]

    def _is_narrow_logistic(self, settings: ModelSettings) -> bool:
        num_features = (
            0 if self.preprocessor.vocabulary else len(self.preprocessor.names())
        )
        return (
            self.contract.is_binary
            and num_features > 0
            and newton.supports_newton_solver(settings, num_features)
        )

    def _fit_narrow_logistic(self, variants: Sequence[ModelSettings]) -> list[Model]:
        preprocessor = self.preprocessor
        penalties = [settings.penalty for settings in variants]
        train_df = self._examples.select(preprocessor.array(), "_label").toDF(
            "inputs", "label"
        )
        weights = list(map(self._class_weights, variants))
        fitted = newton.fit_logistic_models(
            train_df, len(preprocessor.names()), penalties, weights
        )
        return [Model(preprocessor, linear) for linear in fitted]

    def _class_weights(self, settings: ModelSettings) -> tuple[float, float] | None:
        if not self.contract.is_binary:
            return None
        return class_weights(
            settings.class_weight, self.rows, round(self.mean * self.rows)
        )

    def _objective(self, settings: ModelSettings) -> boosting.Objective:
        if self.contract.is_binary:
            return boosting.Objective(self._class_weights(settings))
        return boosting.Objective(start=self.mean, scale=self._deviation or 1.0)

    def _for_trees(self, preprocessor: Preprocessor) -> boosting.Examples:
        if not preprocessor.names():
            raise DataError("Boosted trees need at least one feature with a value")
        train_df = self._examples.select(
            preprocessor.array(), "_label", "_position"
        ).toDF("inputs", "label", "lot")
        return boosting.Examples(train_df, self.rows, len(preprocessor.names()))


def fit_model(
    train_df: DataFrame, contract: FeatureContract, settings: ModelSettings
) -> Model:
    """Fit the preprocessor and estimator on the labeled rows."""
    return TrainingSet(train_df, contract).fit(settings)


def fitting_partitions(rows: int) -> int:
    """Return the number of training partitions for the given row count.

    Training runs hundreds of short passes, so both partition size and count grow with the data.
    """
    return math.ceil(max(math.sqrt(rows / 10_000), rows / 2_000_000))
