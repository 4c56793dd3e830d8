"""Registration and scoring of immutable model versions (`model_v1`, `model_v2`, ...)."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillwise.functions.columns import all_present
from tillwise.models.model import Model
from tillwise.operators.scoring import validate_requests
from tillwise.sources.outputs import Output, Version
from tillwise.sources.tables import create_literal_df, require_columns

SCORE_PLACES = 4
# Alias for the version selected by the latest deployment decision.
LIVE = "live"

# Request values are clipped to this magnitude so that opposite infinities cannot sum to NaN.
_MAX_VALUE = 1e300


@dataclass(frozen=True)
class RegisteredModel:
    version: str
    model: Model

    def scorable(self, customers_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into complete rows and rows with missing features. Scoring never imputes."""
        require_columns(customers_df, self.model.features)
        is_complete = self._is_complete()
        return customers_df.filter(is_complete), customers_df.filter(~is_complete)

    def score(self, customers_df: DataFrame) -> DataFrame:
        """Add `churn_score`, rounded to four decimal places, and `model_version`."""
        scored_df = self.model.predict(customers_df, "churn_score")
        return scored_df.withColumns(
            {
                "churn_score": F.round("churn_score", SCORE_PLACES),
                "model_version": lit(self.version),
            }
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Run `validate_requests` and score the rows with status `ok`. Also supports streaming input."""
        features = self.model.features
        clipped_cols = {
            name: expr(
                f"greatest(-{_MAX_VALUE}, least(feature_values[{i}], {_MAX_VALUE}))"
            )
            for i, name in enumerate(features)
        }
        return (
            self.score(
                validate_requests(requests_df, features).withColumns(clipped_cols)
            )
            .withColumn("churn_score", expr("IF(status = 'ok', churn_score, NULL)"))
            .drop(*features, "feature_values")
        )

    def _is_complete(self) -> Column:
        preprocessor = self.model.preprocessor
        is_complete = all_present(feature.name for feature in preprocessor.numeric)
        for name in preprocessor.category_inputs:
            is_complete &= col(name).isNotNull()
        return is_complete


class Registry:
    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._output = Output(spark, root, prefix="model_v")
        self._decisions = Output(spark, f"{root}/decisions")

    def register(self, model: Model, **facts) -> Version:
        """Save the model as the next version, with metadata (`facts`) such as its target and metrics."""
        with self._output.publish() as version:
            model.save(self._spark, version.path)
            trained_at = datetime.now(UTC).isoformat()
            version.facts.update(
                feature_names=model.features, trained_at=trained_at, **facts
            )
        return version

    def load(self, version: str | None = None) -> RegisteredModel:
        """Load a model by version name or the `LIVE` alias. Defaults to the highest version number."""
        stored_version = self.open(version)
        return RegisteredModel(
            stored_version.name, Model.load(self._spark, stored_version.path)
        )

    def open(self, version: str | None = None) -> Version:
        """Resolve the stored version as `load` does, without loading the model."""
        return self._output.open(
            self.live_version() or "live version" if version == LIVE else version
        )

    def record_decision(self, day: date, live_version: str, **metrics) -> Version:
        """Record which version is live from `day` onwards, with the metrics behind the decision."""
        version_name = self.open(live_version).name
        with self._decisions.publish() as decision:
            decision.facts.update(day=str(day), live_version=version_name, **metrics)
        return decision

    def decisions(self) -> list[dict]:
        """Return all deployment decisions, sorted by effective date and then by creation order."""
        records = [decision.facts for decision in self._decisions.versions()]
        return sorted(reversed(records), key=lambda facts: facts["day"])

    def live_version(self, as_of: date = date.max) -> str | None:
        """Return the version that was live on `as_of`. Defaults to that of the latest decision."""
        history = [
            facts["live_version"]
            for facts in self.decisions()
            if facts["day"] <= str(as_of)
        ]
        return history[-1] if history else None

    def describe(self) -> DataFrame:
        """Return one row per version, with its features and holdout metrics."""
        metadata_keys = (
            "feature_names",
            "n_train",
            "n_test",
            "base_churn_rate",
            "auc_test",
        )
        return create_literal_df(
            self._spark,
            [
                (version.name, *map(version.facts.get, metadata_keys))
                for version in self._output.versions()
            ],
            """model_version string, feature_names array<string>, n_train bigint, n_test bigint,
            base_churn_rate double, auc_test double""",
        )
