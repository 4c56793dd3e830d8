"""Queries for customer scoring, request scoring and scoring service monitoring."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.scoring import export_target_list
from tillwise.models.registry import Registry
from tillwise.operators import latency, scoring
from tillwise.plans.customers import CHURN_SCORECARD, FEATURES, KEYS, customer_months
from tillwise.sources.scratch import scratch_path
from tillwise.sources.tables import load_table, table_path
from tillwise.streaming.scoring import stream_scores
from tillwise.streaming.totals import stream_latency_budget


def create_scorecard_registry(spark: SparkSession) -> str:
    """Create a model registry containing only the churn scorecard and return its path."""
    root = scratch_path(spark, "registry")
    Registry(spark, root).register(CHURN_SCORECARD)
    return root


def route_scores_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the live model's score for a tenure of up to 90 days, and the shadow model's otherwise."""
    customers = customer_months(
        spark, data_dir, "tenure_days", "live_score", "shadow_score"
    )
    return scoring.route_scores(customers, "live_score", "shadow_score").select(
        *KEYS, "route", "score"
    )


def retention_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of customers by churn risk in the latest snapshot."""
    customers = load_table(spark, data_dir, "customer_months")
    run = export_target_list(
        spark, customers, scratch_path(spark), create_scorecard_registry(spark)
    )
    return run.read("targets")


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged request against the model's feature contract."""
    validated = scoring.validate_requests(
        load_table(spark, data_dir, "score_requests"), FEATURES
    )
    columns = [
        "request_id",
        "status",
        "missing_names",
        "unexpected_names",
        "feature_values",
    ]
    return validated.select(*columns).distinct()


def request_status_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each caller's requests by validation status."""
    validated = scoring.validate_requests(
        load_table(spark, data_dir, "score_requests"), FEATURES
    )
    return scoring.rejection_summary(validated, ["caller"])


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log and score all valid requests."""
    return _streamed_scores(spark, data_dir, None)


def score_request_bounded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log and score valid requests, keeping only the last two hours in state."""
    return _streamed_scores(spark, data_dir, "2 hours")


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize latency by caller, with exact tail percentiles."""
    return latency.latency_summary(
        load_table(spark, data_dir, "score_requests"), ["caller"]
    )


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per day and overall."""
    return latency.approximate_daily_latency(
        load_table(spark, data_dir, "score_requests")
    )


def latency_budget_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log and track hourly latency against the 50 ms budget."""
    requests_path = table_path(data_dir, "score_requests")
    return stream_latency_budget(spark, requests_path, scratch_path(spark)).read()


def latency_budget_bounded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly latency against the budget, keeping only the last two hours in streaming state."""
    requests_path = table_path(data_dir, "score_requests")
    return stream_latency_budget(
        spark, requests_path, scratch_path(spark), lateness="2 hours"
    ).read()


def _streamed_scores(
    spark: SparkSession, data_dir: str, lateness: str | None
) -> DataFrame:
    requests_path = table_path(data_dir, "score_requests")
    registry_path = create_scorecard_registry(spark)
    responses = stream_scores(
        spark, requests_path, scratch_path(spark), registry_path, lateness=lateness
    )
    scored = responses.filter("outcome = 'scored'")
    return scored.select("request_id", "customer_id", "churn_score", "model_version")
