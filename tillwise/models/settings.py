"""Model type and hyperparameters, as defined in the `model` section of a configuration file."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any

MODEL_TYPES = ("prior", "logistic", "ridge", "boosted")
CLASS_WEIGHTS = ("none", "balanced", "scale_positives")

# Map scikit-learn, XGBoost and LightGBM names to the model types and settings used here.
TYPE_ALIASES = {
    "logistic_regression": "logistic",
    "xgboost": "boosted",
    "lightgbm": "boosted",
}
SETTING_ALIASES = {
    "random_state": "seed",
    "alpha": "penalty",
    "max_iter": "max_iterations",
    "n_estimators": "trees",
    "num_leaves": "leaves",
    "min_child_samples": "min_leaf_rows",
    "min_child_weight": "min_leaf_hessian",
    "reg_lambda": "leaf_penalty",
    "max_bin": "bins",
    "subsample": "row_fraction",
    "colsample_bytree": "feature_fraction",
}


def normalize_setting(setting: str, value: Any) -> tuple[str, Any]:
    """Convert a setting name and value from any supported library to the `ModelSettings` equivalent."""
    if setting == "C":
        return "penalty", 1 / value
    if setting == "balance_classes":
        return "class_weight", "scale_positives" if value else "none"
    if setting == "type":
        return setting, TYPE_ALIASES.get(value, value)
    return SETTING_ALIASES.get(setting, setting), value


@dataclass(frozen=True)
class ModelSettings:
    """Model type and hyperparameters.

    `prior` is the baseline that always predicts the training mean or positive rate.

    Linear models minimise their summed loss plus `penalty` times the sum of squared coefficients,
    halved for `logistic`. `balanced` weights each class by n / (2 * class count); `scale_positives`
    weights the positive class by negatives / positives.

    `boosted` trees grow leaf-wise, always taking the valid split with the highest gain. A leaf's value is
    -learning_rate * gradient / (hessian + leaf_penalty), with gradient and hessian summed over its rows.
    Set `leaves` or `max_depth` to -1 for no limit. Rows and features are sampled once per tree. Numeric
    features split between `bins` quantiles; categorical features split one-vs-rest on one of their `bins`
    most frequent values.
    """

    type: str
    class_weight: str = "none"
    seed: int = 42
    penalty: float = 1.0
    max_iterations: int = 2_000
    trees: int = 200
    learning_rate: float = 0.05
    leaves: int = -1
    max_depth: int = -1
    min_leaf_rows: int = 1
    min_leaf_hessian: float = 0.001
    leaf_penalty: float = 0.0
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    bins: int = 32

    def __post_init__(self):
        if self.type not in MODEL_TYPES:
            raise ValueError(
                f"Unknown model type {self.type!r}; expected one of {MODEL_TYPES}"
            )
        if self.class_weight not in CLASS_WEIGHTS:
            raise ValueError(
                f"Unknown class weight {self.class_weight!r}; expected {CLASS_WEIGHTS}"
            )
        if self.type == "boosted" and max(self.leaves, self.max_depth) < 1:
            raise ValueError("Boosted trees need a limit on leaves or depth")

    @classmethod
    def from_config(cls, config: Mapping) -> ModelSettings:
        """Parse a `model` config section, accepting field names or their aliases from other libraries."""
        values = dict(normalize_setting(*entry) for entry in config.items())
        if unknown := sorted(set(values) - {field.name for field in fields(cls)}):
            raise ValueError(f"Unknown model settings: {', '.join(unknown)}")
        return cls(
            **{name: value for name, value in values.items() if value is not None}
        )

    @property
    def most_leaves(self) -> int:
        """The maximum number of leaves per tree allowed by both `leaves` and `max_depth`."""
        leaves_at_max_depth = 2**self.max_depth if self.max_depth > 0 else -1
        return min(limit for limit in (self.leaves, leaves_at_max_depth) if limit > 0)
