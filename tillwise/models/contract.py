"""Feature contract defining the identifier, feature and target columns of a dataset."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from tillwise.functions.columns import quoted
from tillwise.operators.quality import validation_report, violations
from tillwise.sources.tables import require_columns

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureContract:
    """Column roles for a dataset. Boolean features are validated but not used by any model."""

    target: str
    numeric_features: tuple[str, ...]
    categorical_features: tuple[str, ...] = ()
    boolean_features: tuple[str, ...] = ()
    identifier_columns: tuple[str, ...] = ("customer_id", "snapshot_date")
    target_type: str = "binary"

    @classmethod
    def from_json(cls, document: Mapping) -> FeatureContract:
        field_values = {
            f.name: document[f.name] for f in fields(cls) if f.name in document
        }
        return cls(
            **{
                k: tuple(v) if isinstance(v, list) else v
                for k, v in field_values.items()
            }
        )

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric_features + self.categorical_features + self.boolean_features

    @property
    def is_binary(self) -> bool:
        return self.target_type == "binary"

    @property
    def numeric_schema(self) -> str:
        """DDL schema for reading the numeric features and target from text sources."""
        return ", ".join(
            f"{quoted(name)} double" for name in (*self.numeric_features, self.target)
        )

    def select(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the identifiers, features, target and any extra columns.

        Other labels are dropped to prevent target leakage.
        """
        columns = [
            *self.identifier_columns,
            *self.features,
            self.target,
            *extra_columns,
        ]
        require_columns(df, columns)
        return df.select(*columns)

    def report(self, df: DataFrame) -> DataFrame:
        """Count duplicate keys, missing values and invalid labels. Raise if a column is missing."""
        binary_columns = [self.target] if self.is_binary else []
        return validation_report(
            df, self.identifier_columns, [*self.features, self.target], binary_columns
        )

    def warn_of_gaps(self, df: DataFrame) -> list[str]:
        """Raise on missing columns, but only warn on missing values because preprocessing imputes them."""
        issues = violations(validation_report(df, [], [*self.features, self.target]))
        for issue in issues:
            log.warning("Dataset has %s", issue)
        return issues
