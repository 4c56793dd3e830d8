"""Media plan projections from a `media_plan` struct per key, holding budget shares and ROAS targets.

Amounts are rounded to cents at every step, as they would be on the plan itself.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tillwise.functions.columns import add_up, all_present
from tillwise.functions.money import round_cents
from tillwise.operators.campaigns import breakeven_roas

# Each channel's budget share in percent and its target ROAS. Display gets the remaining share.
CHANNELS = {
    "SEM": ("sem_pct", "sem_roas"),
    "Social Media": ("social_pct", "social_roas"),
    "Affiliates": ("affiliate_pct", "affiliate_roas"),
    "Display": ("100 - sem_pct - social_pct - affiliate_pct", "display_roas"),
}


def validate_plans(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flatten and deduplicate non-null plans, and add a validation failure `reason` (null if valid)."""
    plans = df.filter("media_plan IS NOT NULL").select(*keys, "media_plan.*").distinct()
    fields = [name for name in plans.columns if name not in keys]
    return plans.withColumn(
        "reason",
        when(~all_present(fields), "missing_field")
        .when(expr("margin_pct NOT BETWEEN 1 AND 100"), "impossible_margin")
        .when(expr("least(sem_pct, social_pct, affiliate_pct) < 0"), "negative_share")
        .when(
            expr("bigint(sem_pct) + social_pct + affiliate_pct > 100"),
            "shares_over_100",
        ),
    )


def invalid_plans(plans: DataFrame) -> DataFrame:
    """Return the rows from `validate_plans` that failed validation."""
    return plans.filter("reason IS NOT NULL")


def plan_projection(plans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Project budget, revenue and breakeven status per channel for valid rows from `validate_plans`."""
    stack_args = ", ".join(
        f"'{name}', {share}, {roas}" for name, (share, roas) in CHANNELS.items()
    )
    return (
        _filter_valid_plans(plans)
        .selectExpr(
            "*",
            f"stack({len(CHANNELS)}, {stack_args}) AS (channel, budget_pct, target_roas)",
        )
        .withColumn("budget", _budget("budget_pct"))
        .select(
            *keys,
            "channel",
            "budget_pct",
            "budget",
            "target_roas",
            _revenue(col("budget"), "target_roas").alias("projected_revenue"),
            "breakeven_roas",
            expr("target_roas >= breakeven_roas AS above_breakeven"),
        )
    )


def blended_roas(plans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute total projected revenue, blended ROAS and its gap to breakeven for each valid plan."""
    revenues = [_revenue(_budget(share), roas) for share, roas in CHANNELS.values()]
    blended = round_cents(
        expr("IF(total_budget > 0, total_projected / total_budget, 0D)")
    )
    return (
        _filter_valid_plans(plans)
        .withColumn("total_projected", round_cents(add_up(revenues)))
        .select(
            *keys,
            "total_budget",
            "total_projected",
            blended.alias("blended_roas"),
            "breakeven_roas",
        )
        .withColumn("gap", round_cents(expr("blended_roas - breakeven_roas")))
    )


def _filter_valid_plans(plans: DataFrame) -> DataFrame:
    valid_plans = plans.filter("reason IS NULL")
    return valid_plans.withColumn(
        "breakeven_roas", breakeven_roas(expr("margin_pct / 100D"))
    )


def _budget(share: str) -> Column:
    return round_cents(expr(f"total_budget * ({share}) / 100"))


def _revenue(budget: Column, roas: str) -> Column:
    return round_cents(budget * col(roas))
