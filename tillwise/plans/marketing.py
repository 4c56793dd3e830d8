"""Queries on advertising channels, campaigns, media plans and the marketing mix."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import marketing as jobs
from tillwise.jobs.marketing import PLAN_KEYS, SPEND_CHANNELS
from tillwise.models.vocabulary import Vocabulary
from tillwise.operators import campaigns, marketing_mix, media_plans, quality
from tillwise.sources.outputs import Version
from tillwise.sources.scratch import scratch_path
from tillwise.sources.tables import load_table, table_path
from tillwise.streaming.totals import stream_channel_conversions

MARKET = ["market_id"]
BUDGET = 5_000.0


def channel_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks, conversions, revenue and conversion rate per channel."""
    return campaigns.channel_conversion(load_table(spark, data_dir, "ad_clicks"))


def channel_conversion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the click log and aggregate conversion metrics per channel and day."""
    clicks_path = table_path(data_dir, "ad_clicks")
    return stream_channel_conversions(spark, clicks_path, scratch_path(spark)).read()


def click_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot index and click count of each channel, campaign and user in the click log."""
    clicks = load_table(spark, data_dir, "ad_clicks")
    return Vocabulary.fit(clicks, ["channel", "campaign_id", "user_id"]).table


def campaign_ctr_cpc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add click-through rate and cost per click to each campaign report row."""
    campaign_days = load_table(spark, data_dir, "campaign_days")
    jobs.add_ctr_cpc(spark, campaign_days, scratch_path(spark))
    # Recompute instead of reading the job's CSV, which cannot distinguish an empty channel from null.
    return campaigns.ctr_cpc(campaign_days)


def campaign_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of the campaign table, including exact quartiles."""
    return quality.profile_table(
        load_table(spark, data_dir, "campaign_days"), jobs.CAMPAIGN_MEASURES
    )


def campaign_ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count campaign report rows in 30 equal-width bins of click-through rate."""
    campaign_metrics = campaigns.ctr_cpc(load_table(spark, data_dir, "campaign_days"))
    return quality.histogram(campaign_metrics, "ctr", jobs.CTR_BINS)


def campaign_breakeven_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's return on ad spend (ROAS) with breakeven at its contribution margin."""
    campaign_days, clicks = (
        load_table(spark, data_dir, name) for name in ("campaign_days", "ad_clicks")
    )
    return jobs.report_campaign_returns(
        spark, campaign_days, clicks, scratch_path(spark)
    ).read("campaigns")


def media_plan_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project budget and revenue per channel for each valid media plan."""
    market_weeks = load_table(spark, data_dir, "market_weeks")
    return jobs.project_media_plans(spark, market_weeks, scratch_path(spark)).read(
        "channels"
    )


def media_plan_blended_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid plan's total revenue, blended ROAS and gap to breakeven."""
    return media_plans.blended_roas(_load_checked_plans(spark, data_dir), PLAN_KEYS)


def invalid_media_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plans that fail validation, with the reason, so their markets can correct them."""
    return media_plans.invalid_plans(_load_checked_plans(spark, data_dir)).select(
        *PLAN_KEYS, "reason"
    )


def mmm_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline OLS regression of sales on channel spend for each market."""
    return marketing_mix.mmm_ols(
        _load_complete_weeks(spark, data_dir), SPEND_CHANNELS, "sales", MARKET
    )


def mmm_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the channels that drive each market's sales using a cross-validated lasso."""
    complete_weeks = _load_complete_weeks(spark, data_dir)
    return marketing_mix.mmm_lasso(
        complete_weeks, SPEND_CHANNELS, "sales", "week_start", MARKET
    )


def mmm_budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a budget of 5,000 per market according to the positive lasso coefficients."""
    market_weeks = load_table(spark, data_dir, "market_weeks")
    allocation = jobs.allocate_budgets(
        spark, market_weeks, scratch_path(spark), BUDGET
    ).read("allocation")
    return allocation.drop("alpha")


def mmm_national_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the national budget using one lasso model fitted on within-market variation."""
    return _fit_pooled_model(spark, data_dir).read("allocation")


def mmm_single_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OLS results, lasso coefficients and budget allocation with all markets pooled."""
    model_version = _fit_pooled_model(spark, data_dir)
    ols_results = model_version.read("least_squares").withColumnsRenamed(
        {"term": "channel", "coefficient": "ols_coefficient"}
    )
    return (
        model_version.read("allocation")
        .join(ols_results, "channel", "left")
        .selectExpr(
            "channel",
            f"{model_version.facts['rows']}L AS row_count",
            "ols_coefficient",
            "std_error",
            "p_value",
            "r_squared",
            "alpha",
            "coefficient AS lasso_coefficient",
            "allocation",
        )
    )


def _fit_pooled_model(spark: SparkSession, data_dir: str) -> Version:
    demeaned = marketing_mix.demean_by_market(
        _load_complete_weeks(spark, data_dir), [*SPEND_CHANNELS, "sales"], MARKET
    )
    return jobs.fit_marketing_mix(
        spark, demeaned, scratch_path(spark), BUDGET, order=["week_start", *MARKET]
    )


def _load_checked_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return media_plans.validate_plans(
        load_table(spark, data_dir, "market_weeks"), PLAN_KEYS
    )


def _load_complete_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    market_weeks = load_table(spark, data_dir, "market_weeks")
    return marketing_mix.filter_complete_periods(
        market_weeks, SPEND_CHANNELS, "sales", "week_start", MARKET
    )
