"""Config-driven jobs for model training, hyperparameter tuning and model comparison.

Models and thresholds are selected on the training and validation sets. The test set is for evaluation only.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from tillwise.configs import Config, resolve_workspace_path, load_config
from tillwise.functions.columns import all_present, as_column, quoted
from tillwise.jobs.datasets import Dataset, read_dataset
from tillwise.models import explain, tuning
from tillwise.models.contract import FeatureContract
from tillwise.models.model import Model, TrainingSet
from tillwise.models.settings import ModelSettings
from tillwise.operators import metrics
from tillwise.operators.scoring import route_scores
from tillwise.session import run_concurrently
from tillwise.sources.outputs import Output, Version
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import (
    Source,
    create_literal_df,
    read_source,
    union_by_name,
)

BASELINE = ModelSettings("prior")
TARGETS = ("churn", "propensity")
FAMILIES = ("logistic", "boosted_leaves", "boosted_shallow")


def load_model(spark: SparkSession, run: str) -> Model:
    """Load the model saved by the latest training run in the given output directory."""
    return Model.load(spark, Output(spark, run).open().path)


def train_classifier(spark: SparkSession, config: Config, workspace: str) -> Version:
    """Train a classifier, select its decision threshold, and save it with its metrics and diagnostics."""
    return train_classifiers(spark, [config], workspace)[0]


def train_classifiers(
    spark: SparkSession, configs: Sequence[Config], workspace: str
) -> list[Version]:
    """Train one classifier per config, as in `train_classifier`, preparing each distinct dataset only once.

    Boosted models share training passes. Trained separately, each would occupy every core and block the rest.
    """
    run_configs = [load_config(spark, config) for config in configs]
    settings = [ModelSettings.from_config(config["model"]) for config in run_configs]
    paths = [
        resolve_workspace_path(workspace, config["dataset"]) for config in run_configs
    ]
    context_tasks = {
        path: partial(_build_training_context, read_dataset(spark, path))
        for path in dict.fromkeys(paths)
    }
    contexts = dict(zip(context_tasks, run_concurrently(spark, context_tasks.values())))
    fit_requests = [
        (contexts[path].training, model_settings)
        for path, model_settings in zip(paths, settings)
    ]
    versions = {}

    def publish(index: int, model: Model) -> None:
        with Output(
            spark, resolve_workspace_path(workspace, run_configs[index]["output"])
        ).publish() as version:
            _write_reports(
                version,
                contexts[paths[index]],
                model,
                settings[index],
                run_configs[index],
            )
        versions[index] = version

    def train_single(index: int) -> None:
        training_set, model_settings = fit_requests[index]
        publish(index, training_set.fit(model_settings))

    def train_batch(runs: Sequence[int]) -> None:
        models = TrainingSet.fit_together([fit_requests[index] for index in runs])
        run_concurrently(
            spark,
            [partial(publish, index, model) for index, model in zip(runs, models)],
        )

    boosted_runs = [
        index
        for index, model_settings in enumerate(settings)
        if model_settings.type == "boosted"
    ]
    batched_runs = boosted_runs if len(boosted_runs) > 1 else []
    fit_tasks = [
        partial(train_single, index)
        for index in range(len(run_configs))
        if index not in batched_runs
    ]
    run_concurrently(
        spark,
        [partial(train_batch, batched_runs), *fit_tasks] if batched_runs else fit_tasks,
    )
    return [versions[index] for index in range(len(run_configs))]


def tune_classifier(spark: SparkSession, config: Config, workspace: str) -> Version:
    """Tune hyperparameters by cross-validation on the training set, then refit with the best settings."""
    config = load_config(spark, config)
    tuning_config = dict(config["tuning"])
    search_space = tuning.parse_search_space(tuning_config.pop("space"))
    base_settings = ModelSettings.from_config(config["model"])
    dataset = read_dataset(spark, resolve_workspace_path(workspace, config["dataset"]))
    candidates = tuning.sample_settings(
        base_settings,
        search_space,
        tuning_config.pop("trials", 20),
        tuning_config.pop("draws", "covering"),
    )
    trials = tuning.cross_validate(
        dataset.split("train"), dataset.contract, candidates, **tuning_config
    )
    with Output(
        spark, resolve_workspace_path(workspace, config["output"])
    ).publish() as version:
        version.write(
            "trials", tuning.build_trial_table(spark, trials, list(search_space))
        )
        version.file("best_settings.json").write_json(asdict(trials[0].settings))
        context = _build_training_context(dataset)
        _write_reports(
            version,
            context,
            context.training.fit(trials[0].settings),
            trials[0].settings,
            config,
        )
    return version


def evaluate_routed(spark: SparkSession, config: Config, workspace: str) -> Version:
    """Evaluate routing between two saved models: cold-start for new customers, primary for the rest."""
    config = load_config(spark, config)
    routing = config["routing"]
    dataset = read_dataset(spark, resolve_workspace_path(workspace, config["dataset"]))
    scored_df = dataset.split("validation", "test")
    score_columns = {
        f"{route}_probability": f"{route}_model" for route in ("cold_start", "primary")
    }
    for column, config_key in score_columns.items():
        scored_df = load_model(
            spark, resolve_workspace_path(workspace, routing[config_key])
        ).predict(scored_df, column)
    routed_df = route_scores(scored_df, *score_columns, routing["cutoff_days"])

    with Output(
        spark, resolve_workspace_path(workspace, config["output"])
    ).publish() as version:
        predictions_df = _write_predictions(
            version, routed_df, dataset, config, ["route", *score_columns]
        )
        _write_metrics(version, metrics.ScoreLevels(predictions_df, ["split"]))
        cold_start_df = predictions_df.filter("split = 'test' AND route = 'cold_start'")
        version.facts["cold_start_test_rows"] = cold_start_df.count()
    return version


def compare_families(
    spark: SparkSession,
    workspace: str,
    targets: Sequence[str] = TARGETS,
    families: Sequence[str] = FAMILIES,
    configs: str = "{target}_{family}",
) -> Version:
    """Train every model family for every target and select the best per target on the validation set.

    `configs` is the config name template for each (target, family) pair. The comparison shows test results
    only for the selected model, so the test set cannot bias model selection.
    """
    pairs = list(product(targets, families))
    names = [configs.format(target=target, family=family) for target, family in pairs]
    runs = dict(zip(pairs, train_classifiers(spark, names, workspace)))
    metric_dfs = {pair: run.read("metrics") for pair, run in runs.items()}
    metric_dfs |= {
        (t, BASELINE.type): runs[t, families[0]].read("baseline_metrics")
        for t in targets
    }
    results_df = union_by_name(
        df.withColumns({"target": lit(target), "model": lit(model)})
        for (target, model), df in metric_dfs.items()
    )
    run_metrics_df = results_df.withColumn(
        "run", concat_ws("/", "target", "model")
    ).drop("target", "model")
    with Output(
        spark, resolve_workspace_path(workspace, "runs/comparison")
    ).publish() as version:
        version.write(
            "metrics", metrics.metrics_table(run_metrics_df, ["run", "split"]), "json"
        )
        version.write(
            "comparison",
            metrics.select_model(results_df, [BASELINE.type, *families], ["target"]),
        )
    return version


def list_runs(spark: SparkSession, runs: Sequence[str], output: str) -> Version:
    """Write the settings and metrics of every version under the given training outputs."""
    versions = [version for run in runs for version in Output(spark, run).versions()]
    if not versions:
        raise FileNotFoundError(f"No finished training run in {', '.join(runs)}")
    settings = [
        (version.path, name, str(value))
        for version in versions
        for name, value in version.facts.get("settings", {}).items()
    ]
    metrics_df = union_by_name(
        version.read("metrics").withColumn("run", lit(version.path))
        for version in versions
    )
    keys = [name for name in ("run", "split", "model") if name in metrics_df.columns]
    with Output(spark, output).publish() as result:
        result.write(
            "settings",
            create_literal_df(
                spark, settings, "run string, setting string, value string"
            ),
        )
        result.write("metrics", metrics.metrics_table(metrics_df, keys))
    return result


def explain_predictions(spark: SparkSession, config: Config, workspace: str) -> Version:
    """Write Shapley values for a trained model's test predictions, and the resulting feature importance."""
    config = load_config(spark, config)
    run_path = resolve_workspace_path(workspace, config["output"])
    dataset = read_dataset(spark, resolve_workspace_path(workspace, config["dataset"]))
    model = load_model(spark, run_path)
    keys = dataset.contract.identifier_columns
    scored_df = model.predict(dataset.split("test"), "probability")
    shapley_df = materialize(
        explain.shapley_values(model, scored_df, dataset.split("train"))
    )
    with Output(spark, f"{run_path}/explanations").publish() as version:
        version.write("importance", explain.shapley_importance(shapley_df, model))
        contributions_df = explain.build_contribution_table(
            shapley_df, model, [*keys, "probability"]
        )
        version.write("contributions", contributions_df)
    return version


def train_regressor(
    spark: SparkSession, customers: Source, config: Config, workspace: str
) -> Version:
    """Train a regressor on snapshots before `test_from`; evaluate it and the mean baseline on the rest."""
    config = load_config(spark, config)
    settings = ModelSettings.from_config(config["model"])
    contract = FeatureContract.from_json(config["features"])
    customers_df = contract.select(
        read_source(spark, customers, contract.numeric_schema)
    )
    labelled_df = materialize(
        customers_df.filter(all_present([contract.target])).distinct()
    )
    is_training = col("snapshot_date") < lit(config["test_from"]).cast("date")
    training_set = TrainingSet(labelled_df.filter(is_training), contract)
    model = training_set.fit(settings)
    predictions_df = model.predict(
        labelled_df.filter(~is_training), "prediction"
    ).select(
        *contract.identifier_columns, col(contract.target).alias("actual"), "prediction"
    )
    with Output(
        spark, resolve_workspace_path(workspace, config["output"])
    ).publish() as version:
        model.save(spark, version.path)
        stacked_df = version.write("predictions", predictions_df).selectExpr(
            "actual",
            f"stack(2, 'mean', {training_set.mean!r}D, '{settings.type}', prediction)"
            " AS (model, prediction)",
        )
        version.write(
            "metrics", metrics.regression_metrics(stacked_df, ["model"]), "json"
        )
        version.facts.update(
            contract=asdict(contract),
            settings=asdict(settings),
            training_rows=training_set.rows,
        )
    return version


def publish_trees(
    spark: SparkSession,
    workspace: str,
    configs: Sequence[str] = ("churn_boosted_leaves", "churn_boosted_shallow"),
    names: Sequence[str] = ("leafwise", "shallow"),
) -> Version:
    """Fit boosted models in shared passes, save each under its name, and write all tree nodes to a table.

    The table is sufficient for scoring. It includes row counts, gradients and hessians so that each split
    and leaf value can be audited against the training data.
    """
    run_configs = {
        name: load_config(spark, config)
        for name, config in zip(names, configs, strict=True)
    }
    settings = {
        name: ModelSettings.from_config(config["model"])
        for name, config in run_configs.items()
    }
    training_sets = {}
    for path in {config["dataset"] for config in run_configs.values()}:
        dataset = read_dataset(spark, resolve_workspace_path(workspace, path))
        training_sets[path] = TrainingSet(dataset.split("train"), dataset.contract)
    fit_requests = [
        (training_sets[config["dataset"]], settings[name])
        for name, config in run_configs.items()
    ]
    models = dict(zip(names, TrainingSet.fit_together(fit_requests)))
    with Output(
        spark, resolve_workspace_path(workspace, "runs/trees")
    ).publish() as version:
        tree_dfs = [
            m.tree_table(spark).select(lit(name).alias("model"), "*")
            for name, m in models.items()
        ]
        version.write("trees", union_by_name(tree_dfs))
        for name, model in models.items():
            model.save(spark, f"{version.path}/models/{name}")
        version.facts["models"] = {
            name: asdict(model_settings) for name, model_settings in settings.items()
        }
    return version


def train_event_classifier(
    spark: SparkSession, events: Source, config: Config, workspace: str
) -> Version:
    """Train and evaluate a classifier for whether an event (e.g. a click) has an outcome, splitting by time.

    Categorical features, such as user IDs, are one-hot encoded with no cardinality limit. The saved model's
    `vocabulary` table holds each value's index and coefficient. Rows are not deduplicated.
    """
    config = load_config(spark, config)
    settings = ModelSettings.from_config(config["model"])
    time_column = config["time_column"]
    outcome_column = config["outcome_column"]
    contract = FeatureContract.from_json(
        {
            "numeric_features": [],
            **config["features"],
            "target": "actual",
            "identifier_columns": [time_column],
        }
    )
    if settings.type != "logistic" or not contract.categorical_features:
        raise ValueError(
            "An event classifier is a logistic model with at least one categorical feature"
        )
    schema = f"{contract.numeric_schema}, {quoted(time_column)} timestamp_ntz"
    is_training = as_column(time_column) < lit(str(config["test_from"])).cast(
        "timestamp_ntz"
    )
    events_df = read_source(
        spark, events, schema, [*contract.features, time_column, outcome_column]
    ).select(
        *map(as_column, [*contract.features, time_column]),
        when(is_training, "train").otherwise("test").alias("split"),
        as_column(outcome_column).isNotNull().cast("int").alias("actual"),
    )
    training_set = TrainingSet(events_df.filter(is_training), contract, listed=None)
    model = training_set.fit(settings)
    vocabulary = model.preprocessor.vocabulary
    with Output(
        spark, resolve_workspace_path(workspace, config["output"])
    ).publish() as version:
        model.save(spark, version.path)
        fill_values = zip(vocabulary.features, vocabulary.fills)
        fill_values_df = create_literal_df(
            spark, fill_values, "feature string, fill string"
        )
        scored_df = model.predict(vocabulary.encode(events_df), "probability")
        version.write_all(
            {
                "fills": fill_values_df,
                "predictions": scored_df,
                "feature_importance": model.feature_importance(spark),
            }
        )
        test_df = (
            version.read("predictions")
            .filter("split = 'test'")
            .withColumn("rate", lit(training_set.mean))
        )
        stacked_df = metrics.labelled_scores(
            test_df, {BASELINE.type: "rate", settings.type: "probability"}, "actual"
        )
        version.write(
            "metrics",
            metrics.ScoreLevels(stacked_df, ["model"]).classification_metrics(),
            "json",
        )
        version.facts.update(
            contract=asdict(contract),
            settings=asdict(settings),
            indicators=vocabulary.size,
        )
    return version


@dataclass(frozen=True)
class _TrainingContext:
    """State shared by all classifiers trained on the same dataset."""

    dataset: Dataset
    training: TrainingSet
    gaps: list[str]
    baseline: metrics.ScoreLevels


def _build_training_context(dataset: Dataset) -> _TrainingContext:
    spark = dataset.rows.sparkSession
    contract = dataset.contract
    train_df = dataset.split("train")
    warnings, training_set = run_concurrently(
        spark,
        [
            partial(contract.warn_of_gaps, dataset.rows),
            partial(TrainingSet, train_df, contract),
        ],
    )
    validation_df = dataset.split("validation").withColumn(
        "label", col(contract.target)
    )
    baseline = metrics.ScoreLevels(
        training_set.fit(BASELINE).predict(validation_df), ["split"]
    )
    return _TrainingContext(dataset, training_set, warnings, baseline)


def _write_reports(
    version: Version,
    context: _TrainingContext,
    model: Model,
    settings: ModelSettings,
    config: Mapping,
) -> None:
    spark = version.spark
    dataset = context.dataset
    contract = context.dataset.contract
    train_df = dataset.split("train")
    test_df = dataset.split("test")
    version.facts.update(target=contract.target, contract=asdict(contract))
    version.facts.update(settings=asdict(settings), warnings=context.gaps)

    def write_baseline() -> None:
        version.write(
            "baseline_metrics", context.baseline.classification_metrics(), "json"
        )

    def write_model() -> None:
        model.save(spark, version.path)
        version.write(
            "feature_importance", model.feature_importance(spark).coalesce(1), "csv"
        )

    def write_shapley_importance() -> None:
        shapley_df = explain.shapley_values(model, test_df, train_df)
        version.write(
            "shapley_importance", explain.shapley_importance(shapley_df, model), "csv"
        )

    def write_evaluation() -> None:
        scored_df = model.predict(dataset.split("validation", "test"))
        _write_diagnostics(
            version, _write_predictions(version, scored_df, dataset, config), contract
        )

    tasks = [write_evaluation, write_model, write_baseline]
    run_concurrently(
        spark,
        tasks if settings.type == BASELINE.type else [*tasks, write_shapley_importance],
    )


def _write_predictions(
    version: Version,
    scored_df: DataFrame,
    dataset: Dataset,
    config: Mapping,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Select the threshold on the validation set, write predictions, and return them with label and score."""
    scored_df = scored_df.withColumn("label", col(dataset.contract.target))
    grid = metrics.ThresholdGrid(**config.get("threshold", {}))
    threshold = metrics.best_threshold(scored_df.filter("split = 'validation'"), grid)
    version.facts["threshold"] = threshold
    predictions_df = scored_df.select(
        *dataset.contract.identifier_columns,
        "split",
        col("label").alias("actual"),
        *extra_columns,
        col("score").alias("probability"),
        lit(threshold).alias("threshold"),
        (col("score") >= threshold).cast("int").alias("prediction"),
    )
    stored_df = version.write("predictions", predictions_df, partition_by=["split"])
    return stored_df.withColumnsRenamed({"actual": "label", "probability": "score"})


def _write_metrics(version: Version, levels: metrics.ScoreLevels) -> None:
    threshold = version.facts["threshold"]
    metrics_df = levels.classification_metrics(threshold).withColumn(
        "threshold", lit(threshold)
    )
    version.write("metrics", metrics_df, "json")


def _write_diagnostics(
    version: Version, predictions_df: DataFrame, contract: FeatureContract
) -> None:
    def filter_test_split(df: DataFrame) -> DataFrame:
        return df.filter("split = 'test'").drop("split")

    def write_deciles() -> None:
        deciles_df = metrics.decile_table(
            filter_test_split(predictions_df), contract.identifier_columns[::-1]
        )
        version.write("deciles", deciles_df, "csv")

    def write_metrics_and_curves() -> None:
        levels = metrics.ScoreLevels(predictions_df, ["split"])
        tasks = [
            partial(_write_metrics, version, levels),
            partial(
                version.write,
                "calibration",
                filter_test_split(levels.calibration_table()),
                "csv",
            ),
            partial(version.write, "curves", filter_test_split(levels.curves())),
        ]
        run_concurrently(version.spark, tasks)

    run_concurrently(version.spark, [write_metrics_and_curves, write_deciles])
