"""Jobs that register churn models and batch-score the customer extract."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from tillwise.functions.columns import all_present
from tillwise.models import explain
from tillwise.models.contract import FeatureContract
from tillwise.models.model import Model, TrainingSet
from tillwise.models.registry import SCORE_PLACES, Registry
from tillwise.models.settings import ModelSettings
from tillwise.operators.metrics import ScoreLevels
from tillwise.operators.scoring import top_risk_customers
from tillwise.operators.splits import stratified_holdout
from tillwise.session import run_concurrently
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.outputs import Output, Version
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import (
    Source,
    read_job_output,
    read_source,
    require_columns,
)

# The customer system's monthly extract, with its numeric features in model order.
CUSTOMER_EXTRACT = FeatureContract(
    target="churn_label_180d",
    numeric_features=(
        "recency_days",
        "frequency_90d",
        "monetary_90d",
        "tenure_days",
        "support_tickets_90d",
        "web_sessions_30d",
    ),
    categorical_features=("segment", "signup_channel"),
)


def register_model(
    spark: SparkSession,
    customers: Source,
    registry: str,
    holdout: float = 0.25,
    seed: int = 7,
) -> Version:
    """Train a logistic churn model, evaluate it on a holdout set and register it as the next version."""
    contract = FeatureContract(
        CUSTOMER_EXTRACT.target, CUSTOMER_EXTRACT.numeric_features
    )
    label = col(contract.target)
    valid_df = (
        contract.select(read_source(spark, customers, SCHEMAS["customer_months"]))
        .filter(label.isin(0, 1) & all_present(contract.features))
        .distinct()
    )
    keys = contract.identifier_columns
    split_df = materialize(
        stratified_holdout(valid_df, contract.target, keys, holdout, seed)
    )
    training_set = TrainingSet(
        split_df.filter("split = 'train'"), contract, impute=False
    )
    model = training_set.fit(ModelSettings("logistic"))
    scored_df = model.predict(split_df.filter("split = 'test'")).withColumn(
        "label", label
    )
    test_metrics = ScoreLevels(scored_df).classification_metrics().first()
    n_test = test_metrics.tn + test_metrics.fp + test_metrics.fn + test_metrics.tp
    n_churned = (
        training_set.mean * training_set.rows + test_metrics.fn + test_metrics.tp
    )
    return Registry(spark, registry).register(
        model,
        target=contract.target,
        contract=asdict(contract),
        n_train=training_set.rows,
        n_test=n_test,
        base_churn_rate=round(n_churned / (training_set.rows + n_test), SCORE_PLACES),
        auc_test=test_metrics.roc_auc and round(test_metrics.roc_auc, SCORE_PLACES),
    )


def register_run(spark: SparkSession, run: str, registry: str) -> Version:
    """Register a training run's model as the next version, making it available for scoring."""
    run_version = Output(spark, run).open()
    test_metrics = run_version.read("metrics").filter("split = 'test'").first()
    return Registry(spark, registry).register(
        Model.load(spark, run_version.path),
        target=run_version.facts["target"],
        contract=run_version.facts.get("contract"),
        run=run_version.path,
        n_test=test_metrics.tn + test_metrics.fp + test_metrics.fn + test_metrics.tp,
        auc_test=test_metrics.roc_auc and round(test_metrics.roc_auc, SCORE_PLACES),
    )


def batch_score(
    spark: SparkSession,
    customers: Source,
    output: str,
    registry: str,
    version: str | None = None,
    id_column: str = "customer_id",
) -> Version:
    """Score customers with the latest, `live` or named model. Quarantine incomplete rows in `set_aside`."""
    registered = Registry(spark, registry).load(version)
    required_columns = [id_column, *registered.model.features]
    features_df = read_job_output(
        spark, customers, "features", registered.model.schema, required_columns
    )
    complete_df, incomplete_df = registered.scorable(features_df)
    scores_df = registered.score(complete_df).select(
        id_column,
        *(["snapshot_date"] if "snapshot_date" in features_df.columns else []),
        "churn_score",
        "model_version",
        lit(datetime.now(UTC)).alias("scored_at"),
    )
    with Output(spark, output).publish() as result:
        _, quarantined_count = run_concurrently(
            spark,
            [
                lambda: result.write("scores", scores_df, "csv"),
                lambda: result.write("set_aside", incomplete_df).count(),
            ],
        )
        result.facts.update(
            model_version=registered.version, set_aside=quarantined_count
        )
    return result


def explain_scores(
    spark: SparkSession,
    customers: Source,
    output: str,
    registry: str,
    version: str | None = None,
    by: Sequence[str] = (),
) -> Version:
    """Write Shapley values for a registered model's scores, and feature importance per group."""
    registered = Registry(spark, registry).load(version)
    model = registered.model
    keys = CUSTOMER_EXTRACT.identifier_columns
    columns = list(dict.fromkeys([*keys, *by, *model.features]))
    complete_df, _ = registered.scorable(
        read_job_output(spark, customers, "features", model.schema, columns)
    )
    shapley_df = materialize(
        explain.shapley_values(model, complete_df.select(*columns).distinct())
    )
    tables = {
        "contributions": explain.build_contribution_table(shapley_df, model, keys),
        "importance": explain.shapley_importance(shapley_df, model, by),
    }
    with Output(spark, output).publish() as result:
        result.write_all(tables)
        result.facts["model_version"] = registered.version
    return result


def update_current_scores(
    spark: SparkSession,
    customers: Source,
    run: int,
    output: str,
    registry: str,
    version: str | None = None,
) -> KeyedTable:
    """Upsert each customer's latest score into the current scores table, tagged with the run number.

    Only a newer snapshot replaces a stored one, so backfills and reruns leave existing scores unchanged.
    """
    scored_df = _score_extract(spark, customers, registry, version)
    latest_df = (
        scored_df.groupBy("customer_id")
        .agg(
            F.max("snapshot_date").alias("snapshot_date"),
            max_by("churn_score", "snapshot_date").alias("churn_score"),
        )
        .withColumn("written_by_run", lit(run))
    )
    table = KeyedTable(spark, output, ["customer_id"], latest_df.schema)
    existing_df = table.read().select(
        "customer_id", col("snapshot_date").alias("stored_date")
    )
    is_newer = "stored_date IS NULL OR snapshot_date > stored_date"
    table.upsert(
        latest_df.join(existing_df, "customer_id", "left").filter(is_newer), run=run
    )
    return table


def export_target_list(
    spark: SparkSession,
    customers: Source,
    output: str,
    registry: str,
    version: str | None = None,
    fraction: float = 0.1,
) -> Version:
    """Write the latest snapshot's highest-risk customers to `targets`, and to `export` as CSV sorted by rank.

    Campaign tools read the CSV, which does not distinguish empty segments from nulls. `targets` does.
    """
    customers_df = read_source(
        spark, customers, "snapshot_date date", ["snapshot_date", "segment"]
    )
    latest_date = customers_df.agg(F.max("snapshot_date")).first()[0]
    scored_df = _score_extract(
        spark,
        customers_df.filter(col("snapshot_date") == latest_date),
        registry,
        version,
    )
    candidates_df = scored_df.select("customer_id", "churn_score", "segment").distinct()
    targets_df = top_risk_customers(candidates_df, "churn_score", fraction)
    with Output(spark, output).publish() as result:
        stored_df = result.write(
            "targets",
            targets_df.select("customer_id", "rank", "churn_score", "segment"),
        )
        result.write("export", stored_df.orderBy("rank"), "csv")
        result.facts["snapshot_date"] = latest_date
    return result


def _score_extract(
    spark: SparkSession, customers: Source, registry: str, version: str | None
) -> DataFrame:
    registered = Registry(spark, registry).load(version)
    features_df = read_job_output(
        spark, customers, "features", f"snapshot_date date, {registered.model.schema}"
    )
    require_columns(features_df, CUSTOMER_EXTRACT.identifier_columns)
    return registered.score(registered.scorable(features_df)[0])
