"""Queries for the experiments that started on 1 February 2026."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.experiments import COVARIATES, build_analysis_table, score_uplift
from tillwise.operators import experiments
from tillwise.sources.scratch import materialize, scratch_path
from tillwise.sources.tables import load_table

PRE_PERIOD = experiments.Period(date(2026, 1, 1), date(2026, 1, 31))
POST_PERIOD = experiments.Period(date(2026, 2, 1), date(2026, 2, 28))
EXPERIMENT = ["experiment"]

_ANALYSIS_COLUMNS = (
    "customer_id",
    "experiment",
    "treatment",
    "pre_outcome",
    "observed_post_outcome",
)


def experiment_pre_post_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each assigned customer's revenue in the month before and the month after the experiment start."""
    period_bounds = (
        PRE_PERIOD.first,
        PRE_PERIOD.last,
        POST_PERIOD.first,
        POST_PERIOD.last,
    )
    run = build_analysis_table(
        spark,
        *_load_experiment_tables(spark, data_dir),
        scratch_path(spark),
        *period_bounds
    )
    return run.read("customers").select(*_ANALYSIS_COLUMNS)


def customer_uplift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect on each customer's revenue within their experiment."""
    period_bounds = (
        PRE_PERIOD.first,
        PRE_PERIOD.last,
        POST_PERIOD.first,
        POST_PERIOD.last,
    )
    return score_uplift(
        spark,
        *_load_experiment_tables(spark, data_dir),
        scratch_path(spark),
        *period_bounds
    ).read("scores")


def experiment_detectable_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each experiment's minimum detectable effect, observed difference and lift."""
    return experiments.minimum_detectable_effect(
        _load_customer_outcomes(spark, data_dir), EXPERIMENT
    )


def experiment_covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pre-treatment covariate balance between the treatment and control groups."""
    assignments = load_table(spark, data_dir, "experiment_assignments")
    return experiments.covariate_balance(assignments, COVARIATES, EXPERIMENT)


def experiment_ancova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each experiment's effect, adjusted for pre-period revenue, with robust standard errors."""
    return experiments.ancova(
        materialize(_load_customer_outcomes(spark, data_dir)), EXPERIMENT
    )


def experiment_counterfactuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's counterfactual spend without treatment and its difference from observed spend."""
    return experiments.ancova_counterfactual(
        materialize(_load_customer_outcomes(spark, data_dir)), EXPERIMENT
    )


def experiment_segment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report covariate balance, minimum detectable effect and adjusted effect per experiment and segment."""
    customers = materialize(
        _load_customer_outcomes(spark, data_dir, "segment", *COVARIATES)
    )
    return experiments.experiment_readout(
        customers, COVARIATES, [*EXPERIMENT, "segment"]
    )


def sample_size_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample size required per segment for a future conversion test at three target lifts."""
    rates = experiments.purchase_rates(
        *_load_experiment_tables(spark, data_dir), PRE_PERIOD, ["segment"]
    )
    return experiments.sample_sizes(rates).select(
        "segment",
        "lift_pct",
        "customers",
        "baseline_rate",
        "target_rate",
        "per_arm",
        "total",
    )


def _load_experiment_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    assignments = load_table(spark, data_dir, "experiment_assignments")
    return assignments, load_table(spark, data_dir, "customer_outcomes")


def _load_customer_outcomes(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    customers = experiments.pre_post_outcomes(
        *_load_experiment_tables(spark, data_dir), PRE_PERIOD, POST_PERIOD
    )
    return customers.select(*_ANALYSIS_COLUMNS, *extra_columns)
