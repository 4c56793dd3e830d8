"""Fitted estimators and MLlib helpers for training linear models on preprocessed features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, transform

from tillwise.functions.arrays import arrays_to_matrix, matrix_to_arrays
from tillwise.functions.columns import add_up
from tillwise.functions.probability import sigmoid
from tillwise.models.preprocessing import Preprocessor
from tillwise.models.settings import ModelSettings
from tillwise.models.trees import (
    Node,
    Tree,
    splits,
    tree_column,
    tree_from_json,
    tree_from_nodes,
    tree_values,
)


@dataclass(frozen=True)
class Constant:
    """Baseline estimator that predicts the same value for every row."""

    value: float

    def predict(
        self, df: DataFrame, preprocessor: Preprocessor, output_col: str
    ) -> DataFrame:
        return df.withColumn(output_col, lit(self.value))

    def importances(self, num_features: int) -> list[float]:
        return [0.0] * num_features

    def save(self) -> dict:
        return {"kind": "constant", "value": self.value}


@dataclass(frozen=True)
class Linear:
    """Linear model. For a classifier, the weighted sum is interpreted as log-odds."""

    weights: tuple[float, ...]
    intercept: float
    is_classifier: bool = True

    def predict(
        self, df: DataFrame, preprocessor: Preprocessor, output_col: str
    ) -> DataFrame:
        raw_score = preprocessor.weighted_sum(self.weights) + self.intercept
        return df.withColumn(
            output_col, sigmoid(raw_score) if self.is_classifier else raw_score
        )

    def importances(self, num_features: int) -> list[float]:
        """Return the signed coefficients."""
        return list(self.weights)

    def save(self) -> dict:
        return {"kind": "linear", **vars(self)}


@dataclass(frozen=True)
class PretrainedTrees:
    """Externally trained tree ensemble whose outputs sum to the log-odds or the regression prediction."""

    trees: tuple[Tree, ...]
    is_classifier: bool = True

    def predict(
        self, df: DataFrame, preprocessor: Preprocessor, output_col: str
    ) -> DataFrame:
        get_column = cache(preprocessor.column)
        raw_score = add_up([tree_column(tree, get_column) for tree in self.trees])
        return df.withColumn(
            output_col, sigmoid(raw_score) if self.is_classifier else raw_score
        )

    def importances(self, num_features: int) -> list[float]:
        """Return the fraction of splits that use each feature."""
        split_features = [
            split.feature for tree in self.trees for split in splits(tree)
        ]
        return [
            split_features.count(i) / max(len(split_features), 1)
            for i in range(num_features)
        ]

    def save(self) -> dict:
        return {"kind": "trees", **vars(self)}


@dataclass(frozen=True)
class Boosted:
    """Gradient-boosted trees stored as tuples of nodes. Leaf values are added to the base score `start`."""

    nodes: tuple[tuple[Node, ...], ...]
    start: float
    is_classifier: bool

    @cached_property
    def trees(self) -> tuple[Tree, ...]:
        """The base score as a single-leaf tree, followed by the fitted trees."""
        return (self.start, *map(tree_from_nodes, self.nodes))

    def predict(
        self, df: DataFrame, preprocessor: Preprocessor, output_col: str
    ) -> DataFrame:
        return df.withColumn(
            output_col, self.staged(preprocessor, [len(self.nodes)])[0]
        )

    def staged(self, preprocessor: Preprocessor, tree_counts: Sequence[int]) -> Column:
        """Return an array column with the prediction of the first n trees for each n in `tree_counts`."""
        trees, tree_counts = self.trees[: max(tree_counts) + 1], np.array(tree_counts)

        @arrow_udf("array<double>")
        def predict_raw(batch: pa.Array) -> pa.Array:
            matrix = arrays_to_matrix(batch)
            raw_score = 0.0
            scores = np.empty((len(tree_counts), len(batch)))
            for num_trees, tree in enumerate(trees):
                raw_score = raw_score + tree_values(tree, matrix)
                scores[tree_counts == num_trees] = raw_score
            return matrix_to_arrays(scores)

        return (
            transform(predict_raw(preprocessor.array()), sigmoid)
            if self.is_classifier
            else predict_raw(preprocessor.array())
        )

    def importances(self, num_features: int) -> list[float]:
        """Return each feature's fraction of the total split gain."""
        gains = np.zeros(num_features)
        for tree in self.nodes:
            scores = {node.node: -node.gradient * node.value for node in tree}
            for node_id, feature, *_ in tree:
                if feature is not None:
                    gains[feature] += (
                        scores[2 * node_id] + scores[2 * node_id + 1] - scores[node_id]
                    )
        return (gains / (gains.sum() or 1.0)).tolist()

    def save(self) -> dict:
        return {
            "kind": "boosted",
            **{name: getattr(self, name) for name in self.__dataclass_fields__},
        }


Estimator = Constant | Linear | PretrainedTrees | Boosted


def load_estimator(saved: dict) -> Estimator:
    match saved["kind"]:
        case "constant":
            return Constant(saved["value"])
        case "linear":
            return Linear(
                tuple(saved["weights"]), saved["intercept"], saved["is_classifier"]
            )
        case "trees":
            return PretrainedTrees(
                tuple(map(tree_from_json, saved["trees"])), saved["is_classifier"]
            )
        case "boosted":
            nodes = tuple(tuple(map(Node._make, tree)) for tree in saved["nodes"])
            return Boosted(nodes, saved["start"], saved["is_classifier"])
    raise ValueError(f"Unknown kind of model: {saved['kind']}")


def fit_logistic(
    train_df: DataFrame, settings: ModelSettings, total_weight: float
) -> Linear:
    """Fit a weighted logistic regression with MLlib.

    The penalty is defined on the summed loss. MLlib averages the loss, so divide by the total weight.
    """
    model = LogisticRegression(
        featuresCol="_features",
        weightCol="weight",
        regParam=settings.penalty / total_weight,
        standardization=False,
        maxIter=settings.max_iterations,
    ).fit(train_df)
    return Linear(tuple(model.coefficients.toArray().tolist()), model.intercept)


def fit_ridge(
    train_df: DataFrame,
    penalty: float,
    num_features: int,
    nonconstant_indices: Sequence[int],
) -> Linear:
    """Fit a ridge regression by solving the normal equations in one pass.

    `penalty` is per row and per unit of target standard deviation. MLlib falls back to an iterative solver
    if there are thousands of features or any are constant, so constant features are excluded from the fit
    and given a weight of 0.
    """
    slicer = VectorSlicer(
        inputCol="_features", outputCol="_varying", indices=nonconstant_indices or [0]
    )
    regression = LinearRegression(
        featuresCol="_varying",
        regParam=penalty,
        standardization=False,
        maxIter=2_000,
        tol=1e-10,
    )
    model = regression.fit(slicer.transform(train_df))
    weights = dict(zip(nonconstant_indices, model.coefficients.toArray().tolist()))
    return Linear(
        tuple(weights.get(i, 0.0) for i in range(num_features)), model.intercept, False
    )
