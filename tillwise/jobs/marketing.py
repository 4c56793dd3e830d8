"""Reports on advertising channels, campaigns, media plans and the marketing mix."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct

from tillwise.functions.columns import all_present, as_column, quoted
from tillwise.operators import campaigns, marketing_mix, media_plans
from tillwise.operators.quality import histogram, profile_table
from tillwise.sources.outputs import Output, Version
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Source, read_source

SPEND_CHANNELS = ("tv_spend", "digital_spend", "social_spend", "search_spend")
CAMPAIGN_MEASURES = ("impressions", "clicks", "cost", "margin")
PLAN_KEYS = ("market_id", "week_start")
CTR_BINS = 30


def report_channels(spark: SparkSession, clicks: Source, output: str) -> Version:
    """Write clicks, conversions, revenue and conversion rate per advertising channel."""
    required = ["user_id", "channel", "conversion_time", "revenue"]
    clicks_df = read_source(spark, clicks, SCHEMAS["ad_clicks"], required)
    with Output(spark, output).publish() as version:
        version.write("channels", campaigns.channel_conversion(clicks_df))
    return version


def add_ctr_cpc(spark: SparkSession, report_lines: Source, output: str) -> Version:
    """Write the campaign report as CSV, with click-through rate and cost per click added."""
    report_df = read_source(spark, report_lines, SCHEMAS["campaign_days"])
    enriched_df = campaigns.ctr_cpc(report_df)
    with Output(spark, output).publish() as version:
        version.write("report_lines", enriched_df, "csv")
        version.facts["rows"] = report_df.count()
    return version


def profile_campaigns(
    spark: SparkSession, report_lines: Source, output: str
) -> Version:
    """Write a data profile of the campaign report and a histogram of its click-through rates."""
    report_df = campaigns.ctr_cpc(
        read_source(spark, report_lines, SCHEMAS["campaign_days"])
    )
    measures = [
        name for name in (*CAMPAIGN_MEASURES, "ctr", "cpc") if name in report_df.columns
    ]
    with Output(spark, output).publish() as version:
        version.write("profile", profile_table(report_df, measures), "csv")
        version.write("ctr_histogram", histogram(report_df, "ctr", CTR_BINS), "csv")
    return version


def report_campaign_returns(
    spark: SparkSession, report_lines: Source, clicks: Source, output: str
) -> Version:
    """Report which campaigns break even, and list those with a missing or invalid margin."""
    required = ["campaign_id", "report_date", "cost", "margin"]
    report_df = read_source(spark, report_lines, SCHEMAS["campaign_days"], required)
    clicks_df = read_source(
        spark, clicks, SCHEMAS["ad_clicks"], ["campaign_id", "revenue"]
    )
    with Output(spark, output).publish() as version:
        returns_df = version.write(
            "campaigns", campaigns.campaign_returns(report_df, clicks_df)
        )
        unusable_margins_df = returns_df.filter("breakeven_roas IS NULL").selectExpr(
            "campaign_id",
            "margin",
            "IF(margin IS NULL, 'unknown', 'invalid') AS reason",
        )
        version.write("unusable_margins", unusable_margins_df, "csv")
    return version


def project_media_plans(
    spark: SparkSession, market_weeks: Source, output: str
) -> Version:
    """Write per-channel and total projections for each media plan, and quarantine invalid plans."""
    weeks_df = read_source(spark, market_weeks, required=[*PLAN_KEYS, "media_plan"])
    plans_df = materialize(media_plans.validate_plans(weeks_df, PLAN_KEYS))
    tables = {
        "channels": media_plans.plan_projection(plans_df, PLAN_KEYS),
        "plans": media_plans.blended_roas(plans_df, PLAN_KEYS),
        "invalid_plans": media_plans.invalid_plans(plans_df),
    }
    with Output(spark, output).publish() as version:
        version.write_all(tables)
    return version


def fit_marketing_mix(
    spark: SparkSession,
    series: Source,
    output: str,
    budget: float,
    channels: Sequence[str] = SPEND_CHANNELS,
    target: str = "sales",
    order: Sequence[str] = (),
) -> Version:
    """Fit the marketing-mix models on a single spend and sales series, and allocate a budget.

    All rows without missing values are used, including duplicates. The lasso's cross-validation folds
    follow the `order` columns if given, and otherwise the read order (line order for a single file).
    """
    measures = [*channels, target]
    schema = ", ".join(f"{quoted(name)} double" for name in measures)
    df = read_source(spark, series, schema, [*measures, *order]).filter(
        all_present(measures)
    )
    sort_key = (
        struct(*map(as_column, [*order, *measures]))
        if order
        else monotonically_increasing_id()
    )
    df = materialize(df.select(*map(as_column, measures), sort_key.alias("_place")))
    lasso_df = marketing_mix.mmm_lasso(df, channels, target, "_place")
    tables = {
        "allocation": marketing_mix.allocate_budget(lasso_df, budget),
        "least_squares": marketing_mix.mmm_ols(df, channels, target),
    }
    with Output(spark, output).publish() as version:
        version.write_all(tables)
        version.facts["rows"] = df.count()
    return version


def allocate_budgets(
    spark: SparkSession,
    market_weeks: Source,
    output: str,
    budget: float,
    channels: Sequence[str] = SPEND_CHANNELS,
    target: str = "sales",
) -> Version:
    """Fit each market's marketing-mix models and recommend a budget allocation across channels."""
    by = ["market_id"]
    measures = [name.lower() for name in (*channels, target)]
    schema = ", ".join(
        [
            "market_id bigint, week_start date",
            *(f"{quoted(name)} double" for name in measures),
        ]
    )
    panel_df = read_source(
        spark, market_weeks, schema, [*by, "week_start", *measures], str.lower
    )
    model_kwargs = {"channels": measures[:-1], "target": measures[-1], "by": by}
    weeks_df = materialize(
        marketing_mix.filter_complete_periods(
            panel_df, period="week_start", **model_kwargs
        )
    )
    lasso_df = marketing_mix.mmm_lasso(weeks_df, period="week_start", **model_kwargs)
    tables = {
        "allocation": marketing_mix.allocate_budget(lasso_df, budget, by),
        "least_squares": marketing_mix.mmm_ols(weeks_df, **model_kwargs),
    }
    with Output(spark, output).publish() as version:
        version.write_all(tables)
        unfitted_df = (
            panel_df.select(*by)
            .distinct()
            .join(version.read("allocation"), by, "left_anti")
        )
        version.write("unfitted_markets", unfitted_df, "csv")
    return version
