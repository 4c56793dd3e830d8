"""Jobs that build customer-level analysis tables and experiment readouts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from tillwise.functions.columns import quoted
from tillwise.operators import experiments
from tillwise.operators.quality import require_valid, validation_report
from tillwise.operators.uplift import uplift_scores
from tillwise.session import run_concurrently
from tillwise.sources.outputs import Output, Version
from tillwise.sources.tables import Source, read_job_output, read_source

COVARIATES = ("pre_revenue", "pre_orders", "pre_sessions", "customer_tenure")
OUTCOME_COLUMNS = ("customer_id", "event_date", "revenue")
OUTCOME_SCHEMA = "event_date date, revenue double"


def build_analysis_table(
    spark: SparkSession,
    assignments: Source,
    outcomes: Source,
    output: str,
    pre_start: date,
    pre_end: date,
    post_start: date,
    post_end: date,
    customer_column: str = "customer_id",
    treatment_column: str = "treatment",
    date_column: str = "event_date",
    outcome_column: str = "revenue",
) -> Version:
    """Write each assigned customer's pre-period and post-period outcomes.

    Fails if a customer is assigned twice, or to an arm other than 0 or 1.
    """
    pre = experiments.Period(pre_start, pre_end)
    post = experiments.Period(post_start, post_end)
    column_mapping = {
        customer_column: "customer_id",
        treatment_column: "treatment",
        date_column: "event_date",
        outcome_column: "revenue",
    }

    def read_and_rename(source: Source, schema: str, *required: str) -> DataFrame:
        return read_source(
            spark, source, schema, required, lambda name: column_mapping.get(name, name)
        )

    assignments_df = read_and_rename(
        assignments, "treatment int", "customer_id", "treatment"
    )
    outcomes_df = read_and_rename(outcomes, OUTCOME_SCHEMA, *OUTCOME_COLUMNS)
    require_valid(
        validation_report(assignments_df, ["customer_id"], ["treatment"], ["treatment"])
    )
    with Output(spark, output).publish() as version:
        version.write(
            "customers",
            experiments.pre_post_outcomes(assignments_df, outcomes_df, pre, post),
        )
    return version


def score_uplift(
    spark: SparkSession,
    assignments: Source,
    outcomes: Source,
    output: str,
    pre_start: date,
    pre_end: date,
    post_start: date,
    post_end: date,
    inputs: Sequence[str] = ("pre_outcome", *COVARIATES),
) -> Version:
    """Estimate each customer's uplift, and list experiments that cannot be fitted due to a missing arm."""
    period_bounds = pre_start, pre_end, post_start, post_end
    analysis_version = build_analysis_table(
        spark, assignments, outcomes, f"{output}/analysis", *period_bounds
    )
    schema = ", ".join(f"{quoted(name)} double" for name in inputs)
    customers_df = read_source(
        spark, analysis_version.read("customers"), schema, ["experiment", *inputs]
    )
    scores_df = uplift_scores(
        customers_df, inputs, "observed_post_outcome", ["experiment"]
    )
    columns = [
        "customer_id",
        "experiment",
        "treatment",
        "expected_without_treatment",
        "uplift",
    ]
    arms_df = customers_df.groupBy("experiment").agg(
        count_distinct("treatment").alias("arms")
    )
    with Output(spark, output).publish() as version:
        version.write_all(
            {
                "scores": scores_df.select(*columns),
                "unfitted_experiments": arms_df.filter("arms < 2"),
            }
        )
    return version


def read_out_experiments(
    spark: SparkSession,
    analysis_table: Source,
    output: str,
    by: Sequence[str] = ("experiment",),
    covariates: Sequence[str] = COVARIATES,
) -> Version:
    """Write covariate balance, minimum detectable effect, ANCOVA estimates and counterfactuals per group."""
    required = [*by, *covariates, "treatment", "pre_outcome", "observed_post_outcome"]
    schema = "treatment int, pre_outcome double, observed_post_outcome double"
    df = read_job_output(spark, analysis_table, "customers", schema, required)
    with Output(spark, output).publish() as version:
        write = version.write
        tasks = [
            lambda: write(
                "balance", experiments.covariate_balance(df, covariates, by), "csv"
            ),
            lambda: write(
                "detectable_effect",
                experiments.minimum_detectable_effect(df, by),
                "csv",
            ),
            lambda: write("ancova", experiments.ancova(df, by), "csv"),
            lambda: write("counterfactuals", experiments.ancova_counterfactual(df, by)),
        ]
        run_concurrently(spark, tasks)
    return version


def plan_sample_sizes(
    spark: SparkSession,
    customers: Source,
    outcomes: Source,
    output: str,
    start: date,
    end: date,
    by: Sequence[str] = ("segment",),
    lifts_pct: Sequence[int] = (5, 10, 20),
    alpha: float = 0.05,
    power: float = 0.8,
    dropout: float = 0.15,
) -> Version:
    """Compute conversion test sample sizes from each segment's purchase rate between `start` and `end`."""
    rates_df = experiments.purchase_rates(
        read_source(spark, customers, required=["customer_id", *by]),
        read_source(spark, outcomes, OUTCOME_SCHEMA, OUTCOME_COLUMNS),
        experiments.Period(start, end),
        by,
    )
    sample_sizes_df = experiments.sample_sizes(
        rates_df, lifts_pct, alpha, power, dropout
    )
    with Output(spark, output).publish() as version:
        version.write("sample_sizes", sample_sizes_df, "csv")
    return version
