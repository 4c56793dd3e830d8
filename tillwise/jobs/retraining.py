"""Scheduled retraining. Every candidate is registered, but only those that pass validation are promoted."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    explode,
    expr,
    lit,
    when,
)

from tillwise.configs import Config, load_config
from tillwise.jobs.monitoring import PERIOD
from tillwise.models.contract import FeatureContract
from tillwise.models.model import Model, TrainingSet
from tillwise.models.registry import Registry
from tillwise.models.settings import ModelSettings
from tillwise.operators.metrics import ScoreLevels, labelled_scores
from tillwise.operators.monitoring import PromotionLimits
from tillwise.session import run_concurrently
from tillwise.sources.outputs import Version
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Source, create_literal_df, read_job_output

TENURE_SEGMENTS = {"new": "tenure_days <= 90", "established": "tenure_days > 90"}


@dataclass(frozen=True)
class PromotionPolicy(PromotionLimits):
    """Promotion thresholds, plus the segments (SQL predicates) in which ROC-AUC must not regress."""

    segments: Mapping[str, str] = field(default_factory=TENURE_SEGMENTS.copy)

    def passes(
        self,
        roc_auc: float | None,
        calibration_error: float,
        gains: Mapping[str, float | None],
    ) -> bool:
        return (
            roc_auc is not None
            and roc_auc >= self.min_auc
            and calibration_error <= self.max_calibration_error
            and all(gain is None or gain >= 0 for gain in gains.values())
        )


def retrain_monthly(
    spark: SparkSession,
    snapshots: Source,
    config: Config,
    contract: Config,
    registry: str,
    after: date,
) -> Version | None:
    """Train and evaluate a candidate for each snapshot date later than `after` with no promotion decision.

    Each candidate is fitted on all earlier rows and evaluated on that date's rows against the stored live
    model. It is promoted if it passes the `PromotionPolicy` set in the config's `promotion` section. The
    first candidate is always promoted. Returns the last decision, or None if no dates were pending.
    """
    config = load_config(spark, config)
    model_registry = Registry(spark, registry)
    settings = ModelSettings.from_config(config["model"])
    policy = PromotionPolicy(**config.get("promotion", {}))
    feature_contract = FeatureContract.from_json(load_config(spark, contract))
    snapshots_df = read_job_output(
        spark,
        snapshots,
        "snapshots",
        f"{PERIOD} date, {feature_contract.numeric_schema}",
        feature_contract.features,
    )
    labelled_df = materialize(
        snapshots_df.filter(col(feature_contract.target).isin(0, 1)).distinct()
    )
    processed_days = {
        decision["day"]
        for decision in model_registry.decisions()
        if "candidate" in decision
    }
    date_rows = (
        labelled_df.filter(col(PERIOD) > after).select(PERIOD).distinct().collect()
    )
    days = sorted(day for (day,) in date_rows if str(day) not in processed_days)

    def fit(day: date) -> tuple[Model, int]:
        training_set = TrainingSet(
            labelled_df.filter(col(PERIOD) < day), feature_contract
        )
        return training_set.fit(settings), training_set.rows

    decision = None
    for day, (model, n_train) in zip(
        days, run_concurrently(spark, [partial(fit, day) for day in days])
    ):
        live_version = model_registry.live_version(day)
        models = {"candidate": model} | (
            {"live": model_registry.load(live_version).model} if live_version else {}
        )
        n_test, metrics = _evaluate_candidate(
            labelled_df.filter(col(PERIOD) == day),
            models,
            feature_contract.target,
            policy,
        )
        row_counts = {"n_train": n_train, "n_test": n_test}
        metadata = {
            "target": feature_contract.target,
            "contract": asdict(feature_contract),
            "auc_test": metrics["roc_auc"],
        }
        candidate = model_registry.register(
            model, **metadata, **row_counts, metrics=metrics
        ).name
        promoted = live_version is None or policy.passes(**metrics)
        outcome = {
            "candidate": candidate,
            "promoted": promoted,
            "policy": asdict(policy),
        }
        decision = model_registry.record_decision(
            day,
            candidate if promoted else live_version,
            **outcome,
            **row_counts,
            **metrics,
        )
    return decision


def roll_back(spark: SparkSession, registry: str, version: str, day: date) -> Version:
    """Roll back to an earlier model version, effective from `day`, without retraining."""
    return Registry(spark, registry).record_decision(day, version, rolled_back=True)


def build_decision_table(spark: SparkSession, registry: str) -> DataFrame:
    """Return one row per candidate with its metrics, ROC-AUC gain per segment and resulting live version."""
    decisions = [
        decision
        for decision in Registry(spark, registry).decisions()
        if "candidate" in decision
    ]
    segments = (
        dict.fromkeys(name for decision in decisions for name in decision["gains"])
        or TENURE_SEGMENTS
    )
    rows = [
        (
            date.fromisoformat(decision["day"]),
            *map(
                decision.get,
                ("candidate", "n_train", "n_test", "roc_auc", "calibration_error"),
            ),
            *map(decision["gains"].get, segments),
            *map(decision.get, ("promoted", "live_version")),
        )
        for decision in decisions
    ]
    gain_fields = ", ".join(f"`{name}_gain` double" for name in segments)
    schema = f"""holdout_date date, model_version string, train_rows bigint, holdout_rows bigint,
        roc_auc double, calibration_error double, {gain_fields}, promoted boolean, live_version string"""
    return create_literal_df(spark, rows, schema)


def _evaluate_candidate(
    holdout_df: DataFrame,
    models: Mapping[str, Model],
    label_column: str,
    policy: PromotionPolicy,
) -> tuple[int, dict]:
    """Return the holdout row count and the candidate's metrics as kwargs for `PromotionPolicy.passes`."""
    for name, model in models.items():
        holdout_df = model.predict(holdout_df, f"_{name}")
    segment_exprs = (
        when(expr(condition), name) for name, condition in policy.segments.items()
    )
    scopes = array_append(
        array_compact(array(*segment_exprs)), lit(None).cast("string")
    )
    exploded_df = holdout_df.withColumn("_scope", explode(scopes))
    scored_df = labelled_scores(
        exploded_df, {name: f"_{name}" for name in models}, label_column, ["_scope"]
    )
    levels = ScoreLevels(scored_df, ["model", "_scope"])
    calibration_df = levels.calibration_error().filter(
        "model = 'candidate' AND _scope IS NULL"
    )
    auc_rows, calibration_row = run_concurrently(
        holdout_df.sparkSession, [levels.roc_auc().collect, calibration_df.first]
    )
    auc = {
        (model, scope): value
        for model, scope, _, value in auc_rows
        if value is not None
    }
    gains = {
        name: (
            auc["candidate", name] - auc["live", name]
            if ("live", name) in auc
            else None
        )
        for name in policy.segments
    }
    metrics = {
        "roc_auc": auc.get(("candidate", None)),
        "calibration_error": calibration_row.calibration_error,
        "gains": gains,
    }
    return calibration_row.row_count, metrics
