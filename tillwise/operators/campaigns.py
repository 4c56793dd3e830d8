"""Advertising performance: conversions per channel, click-through rates and return on ad spend (ROAS)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, when

from tillwise.functions.columns import parse_expressions, nan_to_null
from tillwise.functions.money import money_sum, round_cents
from tillwise.sources.tables import require_columns


def channel_conversion(clicks: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Aggregate clicks, conversions, revenue and conversion rate (%) per channel. Supports streaming input.

    Clicks are rows with a non-null `user_id`, and conversions are rows with a non-null `conversion_time`.
    """
    return (
        clicks.filter("channel IS NOT NULL")
        .groupBy("channel", *by)
        .agg(
            count("user_id").alias("total_clicks"),
            count("conversion_time").alias("conversions"),
            money_sum("revenue").alias("total_revenue"),
        )
        .withColumn(
            "conversion_rate", expr("try_divide(100D * conversions, total_clicks)")
        )
    )


def ctr_cpc(report_lines: DataFrame) -> DataFrame:
    """Add click-through rate (%) and cost per click. Each is null unless its denominator is positive."""
    require_columns(report_lines, ["clicks", "impressions", "cost"])
    cleaned_cols = {
        name: nan_to_null(name)
        for name, dtype in report_lines.dtypes
        if dtype == "double"
    }
    return report_lines.withColumns(cleaned_cols).withColumns(
        parse_expressions(
            ctr="IF(impressions > 0, 100D * clicks / impressions, NULL)",
            cpc="IF(clicks > 0, double(cost) / clicks, NULL)",
        )
    )


def breakeven_roas(margin: Column) -> Column:
    """Return the break-even ROAS (1 / margin), or null if the margin is outside (0, 1]."""
    return when((margin > 0) & (margin <= 1), round_cents(try_divide(lit(1.0), margin)))


def campaign_returns(report_lines: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute each campaign's spend, revenue, ROAS and whether it is `profitable` at its margin.

    Uses the latest reported margin, taking the lowest if there are several for that date.
    """
    margin = nan_to_null("margin")
    daily_spend = report_lines.groupBy("campaign_id", "report_date").agg(
        money_sum("cost").alias("cost"), F.min(margin).alias("margin")
    )
    spend = daily_spend.groupBy("campaign_id").agg(
        money_sum("cost").alias("spend"),
        expr("max_by(margin, IF(margin IS NULL, NULL, report_date)) AS margin"),
    )
    revenue = clicks.groupBy("campaign_id").agg(money_sum("revenue").alias("revenue"))
    return (
        spend.join(revenue, "campaign_id", "left")
        .fillna(0.0, ["revenue"])
        .select(
            "campaign_id",
            "spend",
            "revenue",
            expr("IF(spend > 0, revenue / spend, NULL) AS roas"),
            "margin",
            breakeven_roas(col("margin")).alias("breakeven_roas"),
        )
        .withColumn("profitable", expr("roas >= breakeven_roas"))
    )
