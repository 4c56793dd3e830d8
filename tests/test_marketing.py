from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import NAN, assert_rows_equal
from tillwise.errors import DataError
from tillwise.jobs import marketing
from tillwise.operators import campaigns
from tillwise.sources.schemas import SCHEMAS

DAY, NEXT_DAY = date(2026, 1, 5), date(2026, 1, 6)


def test_channel_report_from_csv_click_log(spark, folder):
    Path(folder, "clicks.csv").write_text(
        "user_id,channel,click_time,conversion_time,revenue\n"
        + "u1,Search,2026-01-01 10:00:00,,\n" * 3
        + "u2,Search,2026-01-01 10:00:00,2026-01-01T09:00:00,12.5\n"
        ",search,2026-01-01,2026-01-02,NaN\n"
        "u3,,2026-01-01,,5\n"
    )
    version = marketing.report_channels(spark, f"{folder}/clicks.csv", f"{folder}/out")
    assert_rows_equal(
        version.read("channels"),
        [("Search", 4, 1, 12.5, 25.0), ("search", 0, 1, 0.0, None)],
    )


def test_ctr_and_cpc_require_positive_denominator(spark, folder):
    Path(folder, "lines.csv").write_text(
        "clicks,impressions,cost\n10,1000,5\n0,0,5\n-2,100,5\n4,,NaN\n"
    )
    version = marketing.add_ctr_cpc(spark, f"{folder}/lines.csv", f"{folder}/out")
    rates_df = version.read("report_lines").select("ctr", "cpc")
    assert_rows_equal(rates_df, [(1.0, 0.5), (None, None), (-2.0, None), (None, None)])
    assert version.facts == {"rows": 4}
    profile = marketing.profile_campaigns(
        spark, f"{folder}/lines.csv", f"{folder}/profile"
    )
    assert profile.read("profile").count() == 5
    assert profile.read("ctr_histogram").filter("row_count > 0").count() == 2


def test_error_lists_missing_campaign_columns(spark, table, folder):
    with pytest.raises(DataError, match="absent: impressions, cost"):
        marketing.add_ctr_cpc(spark, table("clicks int", []), folder)


def test_breakeven_roas_is_rounded_reciprocal_of_valid_margin(table):
    expected = {
        0.4: 2.5,
        1.0: 1.0,
        0.32: 3.12,
        0.064: 15.62,
        0.3: 3.33,
        0.0: None,
        1.5: None,
        -0.1: None,
    }
    margins_df = table("margin double", zip(expected))
    assert (
        dict(
            margins_df.select(
                "margin", campaigns.breakeven_roas(col("margin"))
            ).collect()
        )
        == expected
    )


def test_campaign_returns_use_latest_margin_with_lowest_as_tiebreaker(
    spark, table, folder
):
    lines = [(1, DAY, 60.0, 0.9), (1, NEXT_DAY, 40.0, 0.5), (1, NEXT_DAY, NAN, 0.3)]
    lines += [
        (2, DAY, 0.1, 1.2),
        (2, DAY, 0.2, None),
        (2, NEXT_DAY, -0.3, NAN),
        (3, DAY, 5.0, None),
    ]
    version = marketing.report_campaign_returns(
        spark,
        table(
            "campaign_id bigint, report_date date, cost double, margin double", lines
        ),
        table(
            "campaign_id bigint, revenue double",
            [(1, 333.0), (1, NAN), (2, 1.0), (None, 9.0), (8, 9.0)],
        ),
        folder,
    )
    expected = [
        (1, 100.0, 333.0, 3.33, 0.3, 3.33, True),
        (2, 0.0, 1.0, None, 1.2, None, None),
        (3, 5.0, 0.0, 0.0, None, None, None),
    ]
    assert_rows_equal(version.read("campaigns"), expected)
    assert_rows_equal(
        version.read("unusable_margins"), [(2, 1.2, "invalid"), (3, None, "unknown")]
    )


def test_projects_valid_media_plans_and_quarantines_invalid_ones(spark, table, folder):
    roas_targets = (3.5, 2.0, 1.8, 1.5)
    plans = [
        (2000.0, 40, 40, 35, 15),
        (0.0, 100, 100, 0, 0),
        (NAN, 40, 40, 35, 15),
        (2000.0, 0, 40, 35, 15),
        (2000.0, 40, -1, 35, 15),
        (2000.0, 40, 2**31 - 1, 35, 15),
    ]
    rows = [
        (market, DAY, *[None] * 5, (*plan, *roas_targets))
        for market, plan in enumerate(plans)
    ]
    weeks_df = table(SCHEMAS["market_weeks"], [*rows, rows[0], (9, DAY, *[None] * 6)])
    version = marketing.project_media_plans(spark, weeks_df, folder)
    channels = [
        ("SEM", 40, 800.0, 3.5, 2800.0, 2.5, True),
        ("Social Media", 35, 700.0, 2.0, 1400.0, 2.5, False),
        ("Affiliates", 15, 300.0, 1.8, 540.0, 2.5, False),
        ("Display", 10, 200.0, 1.5, 300.0, 2.5, False),
    ]
    assert_rows_equal(
        version.read("channels").filter("market_id = 0"),
        [(0, DAY, *row) for row in channels],
    )
    totals = [
        (0, DAY, 2000.0, 5040.0, 2.52, 2.5, 0.02),
        (1, DAY, 0.0, 0.0, 0.0, 1.0, -1.0),
    ]
    assert_rows_equal(version.read("plans"), totals)
    reasons = [
        "missing_field",
        "impossible_margin",
        "negative_share",
        "shares_over_100",
    ]
    assert_rows_equal(
        version.read("invalid_plans").select("market_id", "reason"),
        enumerate(reasons, 2),
    )
