"""Random hyperparameter search, scored by stratified cross-validation."""

import random
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from statistics import fmean
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, avg, col, expr, posexplode

from tillwise.errors import DataError
from tillwise.functions.columns import all_present
from tillwise.models.contract import FeatureContract
from tillwise.models.estimators import Boosted
from tillwise.models.model import Model, TrainingSet
from tillwise.models.settings import ModelSettings, normalize_setting
from tillwise.operators.metrics import ScoreLevels
from tillwise.operators.splits import grouped_folds, stratified_folds
from tillwise.session import run_concurrently
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import create_literal_df

# The best trial has the highest score, or the lowest loss.
SCORES = ("roc_auc", "pr_auc", "f1", "precision", "recall")
LOSSES = {
    "log_loss": "-ln(least(greatest(IF(label = 1, score, 1 - score), 1e-15), 1 - 1e-15))",
    "brier": "pow(score - label, 2)",
}
DISTRIBUTIONS = {
    "uniform": random.Random.uniform,
    "log_uniform": lambda rng, low, high: low * (high / low) ** rng.random(),
    "integers": random.Random.randint,
}


@dataclass(frozen=True)
class Trial:
    settings: ModelSettings
    fold_scores: tuple[float, ...]

    @property
    def mean_score(self) -> float:
        return fmean(self.fold_scores)


@dataclass(frozen=True)
class Distribution:
    """A setting's sampling distribution. The name and bounds are as configured, before alias conversion."""

    setting: str
    distribution: str
    low: float
    high: float

    def __post_init__(self):
        if self.distribution not in DISTRIBUTIONS:
            raise ValueError(
                f"Unknown distribution {self.distribution!r}; expected one of {list(DISTRIBUTIONS)}"
            )

    def draw(self, rng: random.Random) -> float:
        value = DISTRIBUTIONS[self.distribution](rng, self.low, self.high)
        return normalize_setting(self.setting, value)[1]


Space = Mapping[str, Sequence | Distribution]


def parse_search_space(config: Mapping[str, Sequence | Mapping]) -> Space:
    """Parse a list of values or a distribution for each setting, accepting other libraries' aliases."""
    space = {}
    for config_key, values in config.items():
        name, _ = normalize_setting(config_key, 1)
        if name not in get_type_hints(ModelSettings):
            raise ValueError(f"Unknown model settings: {config_key}")
        if isinstance(values, Mapping):
            space[name] = Distribution(config_key, **values)
        else:
            space[name] = list(
                dict.fromkeys(
                    normalize_setting(config_key, value)[1] for value in values
                )
            )
    return space


def build_trial_table(
    spark: SparkSession, trials: Sequence[Trial], setting_names: Sequence[str]
) -> DataFrame:
    """Build a DataFrame of ranked trials with their tuned settings, fold scores and mean score."""
    sql_types = {int: "int", float: "double", str: "string"}
    settings_ddl = ", ".join(
        f"{name} {sql_types[get_type_hints(ModelSettings)[name]]}"
        for name in setting_names
    )
    rows = [
        (
            rank,
            *(getattr(trial.settings, name) for name in setting_names),
            trial.fold_scores,
            trial.mean_score,
        )
        for rank, trial in enumerate(trials, 1)
    ]
    return create_literal_df(
        spark,
        rows,
        f"rank int, {settings_ddl}, fold_scores array<double>, mean_score double",
    )


def sample_settings(
    base_settings: ModelSettings,
    space: Space,
    num_trials: int,
    strategy: str = "covering",
) -> list[ModelSettings]:
    """Sample up to `num_trials` distinct candidates from the search space, using the base settings' seed.

    The `independent` strategy samples every value with replacement. `covering` exhausts each list in
    random order before repeating a value, so a few trials cover all values. It also pairs each
    combination with every listed tree count, because a single fit can evaluate them all.
    """
    if strategy not in ("independent", "covering"):
        raise ValueError(
            f"Unknown draws {strategy!r}; expected independent or covering"
        )
    rng = random.Random(base_settings.seed)

    def generate_samples(values: Sequence | Distribution) -> Iterator:
        while True:
            if isinstance(values, Distribution):
                yield values.draw(rng)
            else:
                yield from rng.sample(
                    values, len(values) if strategy == "covering" else 1
                )

    samplers = {name: generate_samples(values) for name, values in space.items()}
    shares_fits = strategy == "covering" and isinstance(space.get("trees"), Sequence)
    candidates: dict[ModelSettings, None] = {}
    # Assume the search space is exhausted after this many attempts.
    for _ in range(100 * num_trials):
        candidate = replace(
            base_settings, **{name: next(sampler) for name, sampler in samplers.items()}
        )
        tree_counts = (
            rng.sample(space["trees"], len(space["trees"]))
            if shares_fits
            else [candidate.trees]
        )
        candidates |= {replace(candidate, trees=count): None for count in tree_counts}
        if len(candidates) >= num_trials:
            break
    return list(candidates)[:num_trials]


def cross_validate(
    train_df: DataFrame,
    contract: FeatureContract,
    candidates: Sequence[ModelSettings],
    folds: int = 5,
    scoring: str = "roc_auc",
    group: str | None = None,
    parallel_fits: int = 8,
) -> list[Trial]:
    """Score all candidates on the same folds and rank them best first. Preprocessing is refitted per fold.

    Truncating a boosted model is equivalent to fitting fewer trees, so candidates that differ only in
    tree count share one fit, and all boosted fits share their passes over the data. If a `group`
    column is given, rows with the same value are assigned to the same fold.
    """
    if scoring not in (*SCORES, *LOSSES):
        raise ValueError(
            f"Unknown scoring {scoring!r}; expected one of {(*SCORES, *LOSSES)}"
        )
    spark = train_df.sparkSession
    key_cols = contract.identifier_columns
    seed = candidates[0].seed
    labelled_df = contract.select(train_df).filter(all_present([contract.target]))
    if group:
        folds_df = materialize(
            grouped_folds(labelled_df, contract.target, group, folds, seed)
        )
    else:
        folds_df = materialize(
            stratified_folds(labelled_df, contract.target, key_cols, folds, seed)
        )
    training_sets = run_concurrently(
        spark,
        [
            partial(TrainingSet, folds_df.filter(f"fold <> {k}"), contract)
            for k in range(folds)
        ],
    )
    fit_groups: dict[ModelSettings, list[ModelSettings]] = defaultdict(list)
    for candidate in candidates:
        fit_groups[replace(candidate, trees=1)].append(candidate)

    def evaluate_fold(fit_group: list[ModelSettings], fold: int, model: Model) -> dict:
        validation_df = folds_df.filter(f"fold = {fold}").withColumn(
            "label", col(contract.target)
        )
        scored_df = _staged_scores(
            model, validation_df, [settings.trees for settings in fit_group]
        )
        if scoring in LOSSES:
            metrics_df = scored_df.groupBy("stage").agg(
                avg(expr(LOSSES[scoring])).alias(scoring)
            )
        else:
            metrics_df = ScoreLevels(scored_df, ["stage"]).classification_metrics()
        return {
            (fit_group[row.stage], fold): row[scoring] for row in metrics_df.collect()
        }

    fits = [
        (fit_group, fold) for fit_group in fit_groups.values() for fold in range(folds)
    ]
    max_tree_fits = [
        (training_sets[fold], max(fit_group, key=lambda s: s.trees))
        for fit_group, fold in fits
    ]
    models = TrainingSet.fit_together(max_tree_fits, parallel_fits)
    tasks = [partial(evaluate_fold, *fit, model) for fit, model in zip(fits, models)]
    scores = {
        k: v
        for result in run_concurrently(spark, tasks, parallel_fits)
        for k, v in result.items()
    }
    trials = [
        Trial(c, tuple(scores.get((c, fold)) for fold in range(folds)))
        for c in candidates
    ]
    if any(None in trial.fold_scores for trial in trials):
        raise DataError(
            f"The training rows are too few for {folds} folds with both classes"
        )
    return sorted(trials, key=lambda trial: trial.mean_score, reverse=scoring in SCORES)


def _staged_scores(
    model: Model, df: DataFrame, tree_counts: Sequence[int]
) -> DataFrame:
    """Return `label` and `score` for each row and `stage`, where `stage` is an index into `tree_counts`."""
    if isinstance(model.estimator, Boosted):
        scores = model.estimator.staged(model.preprocessor, tree_counts)
    else:
        df = model.predict(df)
        scores = array_repeat("score", len(tree_counts))
    return df.select("label", posexplode(scores).alias("stage", "score"))
