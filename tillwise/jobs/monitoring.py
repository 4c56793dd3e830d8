"""Scheduled monitoring jobs for the production model and the shadow candidate."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.configs import Config, load_config
from tillwise.functions.columns import quoted
from tillwise.jobs.scoring import CUSTOMER_EXTRACT
from tillwise.models.contract import FeatureContract
from tillwise.models.model import Model
from tillwise.models.registry import Registry
from tillwise.operators import latency, metrics, monitoring, recalibration
from tillwise.session import run_concurrently
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.outputs import Output, Version
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Source, read_job_output, read_source

PERIOD = "snapshot_date"


def evaluate_scores(
    spark: SparkSession,
    scores: Source,
    output: str,
    models: Sequence[str],
    label: str = CUSTOMER_EXTRACT.target,
    keys: Sequence[str] = (PERIOD, "customer_id"),
    by: Sequence[str] = (),
    threshold: float = 0.5,
) -> Version:
    """Write metrics, curves, calibration, deciles and a threshold sweep for logged score columns."""
    id_columns = list(dict.fromkeys([*keys, *by]))
    group_keys = ["model", *by]
    columns = [*id_columns, label, *models]
    df = read_source(spark, scores, f"{label} int", columns).select(*columns).distinct()
    scored_df = materialize(
        metrics.labelled_scores(df, {name: name for name in models}, label, id_columns)
    )
    levels = metrics.ScoreLevels(scored_df, group_keys)
    tables = {
        "metrics": levels.classification_metrics(threshold),
        "curves": levels.curves(),
        "calibration": levels.calibration_table(),
        "thresholds": metrics.threshold_sweep(scored_df, by=group_keys),
        "deciles": metrics.decile_table(
            scored_df, [key for key in keys if key not in by], group_keys
        ),
    }
    with Output(spark, output).publish() as version:
        version.write_all(tables)
    return version


def recalibrate_scores(
    spark: SparkSession,
    scores: Source,
    output: str,
    start: date,
    models: Sequence[str] = ("live", "shadow"),
    months: int = 3,
    label: str = CUSTOMER_EXTRACT.target,
    keys: Sequence[str] = ("customer_id",),
) -> Version:
    """Recalibrate each `<model>_score` against recently observed rates, without retraining.

    One calibration map is fitted per model and date from `start` onwards, using labelled rows from the
    `months` calendar months before that date's month. `recalibration.calibrate` applies the saved `maps`
    to new scores. `errors` holds each month's calibration error before and after recalibration.
    """
    if months < 1:
        raise ValueError("A map needs at least one month of outcomes")
    score_columns = {model: f"{model}_score" for model in models}
    by = ["model", PERIOD]
    columns = [*keys, PERIOD, label, *score_columns.values()]
    df = (
        read_source(spark, scores, f"{PERIOD} date, {quoted(label)} int", columns)
        .select(*columns)
        .distinct()
    )
    df = df.withColumnRenamed(label, "label")
    scored_df = materialize(
        metrics.model_scores(df, score_columns, [*keys, PERIOD, "label"])
    )
    current_df = scored_df.filter(col(PERIOD) >= start)
    is_labelled = col("label").isin(0, 1)
    recent_df = recalibration.recent_outcomes(
        scored_df.filter(is_labelled), current_df, PERIOD, months
    )
    with Output(spark, output).publish() as version:
        maps_df = version.write(
            "maps", recalibration.fit_calibration_maps(recent_df, by)
        )
        calibrated_df = materialize(recalibration.calibrate(current_df, maps_df, by))
        stages_df = calibrated_df.filter(is_labelled).selectExpr(
            *by,
            "label",
            "stack(2, 'error_before', score, 'error_after', calibrated_score) AS (stage, score)",
        )
        errors = (
            metrics.ScoreLevels(stages_df.dropna(), [*by, "stage"])
            .calibration_error()
            .groupBy(*by)
        )
        version.write_all(
            {
                "scores": calibrated_df.select(
                    "model", *keys, PERIOD, "score", "fit_rows", "calibrated_score"
                ),
                "errors": errors.pivot("stage", ["error_before", "error_after"]).max(
                    "calibration_error"
                ),
            }
        )
    return version


def monitor_model(
    spark: SparkSession,
    customers: Source,
    output: str,
    monitored_from: date,
    score: str = "live_score",
    contract: Config | None = None,
) -> KeyedTable:
    """Evaluate retraining triggers for each monitored month from a model's logged scores.

    `contract` defines the features and target, and defaults to the customer extract's contract. The
    supporting metrics are written to `<output>/figures`. A rerun overwrites the months it covers.
    """
    feature_contract = _load_contract(spark, contract)
    df = read_source(
        spark,
        customers,
        f"{PERIOD} date, {quoted(score)} double, {feature_contract.numeric_schema}",
    )
    reports = _build_reports(
        feature_contract.select(df, score).distinct(),
        feature_contract,
        score,
        monitored_from,
    )
    _store_metrics(reports, score, f"{output}/figures")
    decisions_df = monitoring.retraining_triggers(*reports, PERIOD)
    table = KeyedTable(spark, output, [PERIOD], decisions_df.schema)
    table.upsert(decisions_df)
    return table


def monitor_saved_model(
    spark: SparkSession,
    model: str,
    features: Source,
    baseline_end: date,
    output: str,
    version: str | None = None,
) -> KeyedTable:
    """Monitor a saved classifier for each month after `baseline_end`, using its own feature contract.

    `model` is a training run's output or a registry, and `features` is a table or a prepared dataset. Drift,
    feature health, score shift and calibration are stored with their flags, by model, month and feature.
    A rerun overwrites the months it covers.
    """
    runs = Output(spark, model)
    model_version = (
        runs.open(version) if runs.latest() else Registry(spark, model).open(version)
    )
    contract = FeatureContract.from_json(model_version.facts["contract"])
    features_df = read_job_output(
        spark, features, "sets", f"{PERIOD} date, {contract.numeric_schema}"
    )
    scored_df = Model.load(spark, model_version.path).predict(
        contract.select(features_df).distinct(), "_score"
    )
    reports = _build_reports(
        scored_df, contract, "_score", baseline_end + timedelta(days=1)
    )
    return _store_metrics(reports, model_version.path, output)


def decide_promotion(
    spark: SparkSession,
    customers: Source,
    output: str,
    evaluated_from: date,
    candidate: str = "shadow_score",
    incumbent: str = "live_score",
    min_auc: float = monitoring.PromotionLimits.min_auc,
    max_calibration_error: float = monitoring.PromotionLimits.max_calibration_error,
    contract: Config | None = None,
    segment: str = "segment",
) -> Version:
    """Record whether the candidate qualifies to replace the incumbent, with the supporting metrics.

    `contract` defines the keys and target, and defaults to the customer extract's contract.
    """
    limits = monitoring.PromotionLimits(min_auc, max_calibration_error)
    feature_contract = _load_contract(spark, contract)
    numeric_columns = [feature_contract.target, candidate, incumbent]
    columns = [*feature_contract.identifier_columns, segment, *numeric_columns]
    schema = ", ".join(
        [f"{PERIOD} date", *(f"{quoted(name)} double" for name in numeric_columns)]
    )
    df = read_source(spark, customers, schema, columns).filter(
        col(PERIOD) >= evaluated_from
    )
    criteria_df = monitoring.evaluate_promotion_criteria(
        df.select(*columns).distinct(),
        candidate,
        incumbent,
        feature_contract.target,
        segment,
        limits,
    )
    with Output(spark, output).publish() as version:
        version.facts.update(
            asdict(limits),
            promote=version.write("criteria", criteria_df).first().promote,
        )
    return version


def report_latency(spark: SparkSession, requests: Source, output: str) -> Version:
    """Write the scoring service's latency per caller, per day, and per hour against its latency budget."""
    requests_df = read_source(spark, requests, SCHEMAS["score_requests"])
    with Output(spark, output).publish() as version:
        version.write(
            "by_caller", latency.latency_summary(requests_df, ["caller"]), "csv"
        )
        version.write("by_day", latency.approximate_daily_latency(requests_df), "csv")
        hourly_df = version.write(
            "by_hour", latency.hourly_latency_budget(requests_df), "csv"
        )
        version.facts["breached_hours"] = hourly_df.filter("breached").count()
    return version


def _load_contract(spark: SparkSession, contract: Config | None) -> FeatureContract:
    return (
        FeatureContract.from_json(load_config(spark, contract))
        if contract
        else CUSTOMER_EXTRACT
    )


def _build_reports(
    scored_df: DataFrame, contract: FeatureContract, score: str, monitored_from: date
) -> list[DataFrame]:
    """Return materialized reports on drift, feature health, score shift and calibration."""
    df = materialize(scored_df)
    models = {"model": score}
    numeric = contract.numeric_features
    categorical = contract.categorical_features
    monitored_df = df.filter(col(PERIOD) >= monitored_from)
    labelled_df = metrics.labelled_scores(
        monitored_df, models, contract.target, [PERIOD]
    )
    model_scores_df = metrics.model_scores(df, models, [PERIOD])
    return run_concurrently(
        df.sparkSession,
        [
            lambda: materialize(
                monitoring.feature_drift(df, numeric, PERIOD, monitored_from)
            ),
            lambda: materialize(
                monitoring.feature_health(
                    df, numeric, categorical, PERIOD, monitored_from
                )
            ),
            lambda: materialize(
                monitoring.score_shift(model_scores_df, PERIOD, monitored_from)
            ),
            lambda: materialize(monitoring.calibration_decay(labelled_df, [PERIOD])),
        ],
    )


def _store_metrics(reports: list[DataFrame], model: str, output: str) -> KeyedTable:
    metrics_df = monitoring.monitoring_figures(*reports, PERIOD).select(
        lit(model).alias("model"), "*"
    )
    table = KeyedTable(
        metrics_df.sparkSession, output, ["model", PERIOD, "feature"], metrics_df.schema
    )
    table.upsert(
        metrics_df,
        replacing=table.read().join(metrics_df, ["model", PERIOD], "left_semi"),
    )
    return table
