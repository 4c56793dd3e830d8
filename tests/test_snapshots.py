import random
from datetime import date, datetime, timedelta

import pytest

from tests.support import NAN, assert_rows_equal, collect_by_key, run_sql
from tillwise.errors import DataError
from tillwise.operators import snapshots
from tillwise.operators.ledger import (
    clean_transactions,
    transaction_summary,
    with_text_ids,
)
from tillwise.plans import retail, retail_sql

LEDGER_LINE_SCHEMA = """
    invoice string, stock_code string, quantity bigint, invoice_date timestamp_ntz,
    unit_price double, customer_id bigint"""
NEW_YEAR = datetime(2011, 1, 1)
ONE_MICROSECOND = timedelta(microseconds=1)


def line(
    customer_id, invoice_date, invoice="1", quantity=1, price=10.0, stock_code="A"
):
    return invoice, stock_code, quantity, invoice_date, price, customer_id


def generate_ledger(seed: int, size: int = 400) -> list[tuple]:
    """Generate two years of invoice lines with a skewed customer key, multi-month invoices and duplicates."""
    rng = random.Random(seed)
    lines = [
        line(
            rng.choice([1] * 10 + list(range(2, 22))),
            datetime(2009, 12, 1)
            + timedelta(rng.randrange(730), rng.choice([0, 0, 40_000])),
            rng.choice(["", "", "", "C", "c"]) + str(rng.randrange(30)),
            rng.randint(-2, 5),
            rng.choice([0.001, 1.25, 9.99]),
            rng.choice(["A", "a", "A ", "B", "C"]),
        )
        for _ in range(size)
    ]
    return lines + lines[:20]


def expected_snapshots(
    lines, dates, lookback_days=90, churn_days=180, propensity_days=30
) -> list[tuple]:
    rows = []
    for snapshot_date in dates:
        cutoff = datetime.combine(snapshot_date, datetime.min.time())
        for customer_id in {row[5] for row in lines if row[3] < cutoff}:
            customer_lines = [row for row in lines if row[5] == customer_id]
            days_ago = [
                (cutoff - row[3]).days for row in customer_lines if row[3] < cutoff
            ]
            lookback_lines = [
                row
                for row in customer_lines
                if cutoff - timedelta(lookback_days) <= row[3] < cutoff
            ]
            purchases = [row for row in lookback_lines if not row[0].startswith("C")]
            days_to_purchase = [
                (row[3] - cutoff).days
                for row in customer_lines
                if row[3] >= cutoff and not row[0].startswith("C")
            ]
            invoice_count = len({row[0] for row in purchases})
            spend = sum(row[2] * row[4] for row in purchases)
            features = (
                *(
                    min(days_ago),
                    invoice_count,
                    spend,
                    max(days_ago),
                    len({row[1] for row in purchases}),
                ),
                spend / max(invoice_count, 1),
                (len(lookback_lines) - len(purchases)) / max(len(lookback_lines), 1),
            )
            labels = int(all(d >= churn_days for d in days_to_purchase)), int(
                any(d < propensity_days for d in days_to_purchase)
            )
            rows.append((str(customer_id), snapshot_date, *features, *labels))
    return rows


@pytest.fixture
def snapshots_of(table):
    def build(lines, dates=(NEW_YEAR.date(),), horizons=snapshots.DEFAULT_HORIZONS):
        return snapshots.build_snapshots(
            clean_transactions(table(LEDGER_LINE_SCHEMA, lines)), dates, horizons
        )

    return build


def test_clean_transactions_requires_customer_id_and_positive_price(table):
    valid_lines = [
        line(111, NEW_YEAR),
        line(111, NEW_YEAR, "C4", -1),
        line(10**15, NEW_YEAR, "c5", 0),
    ]
    invalid_lines = [
        line(None, NEW_YEAR),
        *(line(2, NEW_YEAR, price=p) for p in (0.0, -1.0, NAN, None)),
    ]
    ledger_df = table(LEDGER_LINE_SCHEMA, valid_lines + invalid_lines)
    cleaned_df = with_text_ids(clean_transactions(ledger_df)).select(
        "customer_id", "is_return", "line_revenue"
    )
    assert_rows_equal(
        cleaned_df,
        [("111", False, 10.0), ("111", True, -10.0), (str(10**15), False, 0.0)],
    )
    assert_rows_equal(
        transaction_summary(ledger_df),
        [(8, 1, 4, 3, 2, NEW_YEAR.date(), NEW_YEAR.date())],
    )
    assert_rows_equal(
        transaction_summary(ledger_df.limit(0)), [(0, 0, 0, 0, 0, None, None)]
    )


def test_snapshots_handle_active_customers_lapsed_customers_and_returns(snapshots_of):
    lines = [
        line(1, datetime(2010, 6, 1), "100"),
        line(1, datetime(2010, 12, 15), "101", 2),
        line(1, datetime(2011, 2, 1), "102"),
        line(2, datetime(2010, 2, 1), "200"),
        line(3, datetime(2010, 12, 1), "300", 5),
        line(3, datetime(2010, 12, 10), "C301", -2),
        line(99, datetime(2011, 3, 1), "400"),
    ]
    expected = [
        ("1", 17, 1, 20.0, 214, 1, 20.0, 0.0, 0, 0),
        ("2", 334, 0, 0.0, 334, 0, 0.0, 0.0, 1, 0),
        ("3", 22, 1, 50.0, 31, 1, 50.0, 0.5, 1, 0),
    ]
    assert_rows_equal(snapshots_of(lines).drop("snapshot_date"), expected)


def test_windows_are_start_inclusive_and_end_exclusive(snapshots_of):
    boundaries = [
        NEW_YEAR + timedelta(days) - offset
        for days in (-90, 0, 30, 180)
        for offset in (ONE_MICROSECOND, 0 * ONE_MICROSECOND)
    ]
    lines = [line(i, timestamp) for i, timestamp in enumerate(boundaries)]
    lines += [line(i, datetime(2010, 1, 1), "C1") for i in range(len(boundaries))]
    actual_df = snapshots_of(lines).select(
        "customer_id",
        "recency_days",
        "frequency_90d",
        "churn_label_180d",
        "propensity_label_30d",
    )
    expected = [(90, 0, 1, 0), (90, 1, 1, 0), (0, 1, 1, 0), (365, 0, 0, 1)]
    expected += [(365, 0, 0, 1), (365, 0, 0, 0), (365, 0, 0, 0), (365, 0, 1, 0)]
    assert_rows_equal(actual_df, [(str(i), *row) for i, row in enumerate(expected)])


@pytest.mark.parametrize(
    ("step", "count", "horizons"),
    [(31, 16, (90, 180, 30)), (7, 70, (90, 180, 30)), (100, 5, (10, 20, 45))],
)
def test_snapshots_match_reference_implementation(snapshots_of, step, count, horizons):
    lines = generate_ledger(step)
    dates = [date(2010, 1, 15) + timedelta(step * i) for i in range(count)]
    actual_df = snapshots_of(lines, dates, snapshots.Horizons(*horizons))
    assert_rows_equal(actual_df, expected_snapshots(lines, dates, *horizons))


def test_future_transactions_do_not_leak_into_features(table, snapshots_of):
    lines = generate_ledger(5)
    history_df = clean_transactions(
        table(LEDGER_LINE_SCHEMA, [row for row in lines if row[3] < NEW_YEAR])
    )
    features_df = snapshots.features_as_of(history_df, NEW_YEAR.date())
    assert_rows_equal(
        snapshots_of(lines).select(*features_df.columns), features_df.collect()
    )


def test_calendar_starts_at_next_month_and_skips_incomplete_labels():
    calendar = snapshots.snapshot_calendar(
        date(2010, 11, 2), date(2011, 2, 1), date(2011, 6, 29)
    )
    assert calendar.dates == [date(2010, 12, 1), date(2011, 1, 1)]
    assert calendar.skipped == [date(2011, 2, 1)]
    with pytest.raises(DataError, match="no line before"):
        calendar.require_history(date(2010, 12, 1))
    with pytest.raises(DataError, match="No snapshot date"):
        snapshots.snapshot_calendar(
            date(2011, 1, 1), date(2011, 1, 1), None
        ).require_history(None)
    with pytest.raises(ValueError, match="after the end"):
        snapshots.snapshot_calendar(date(2011, 1, 2), date(2011, 1, 1), None)


def test_approximate_distinct_counts_are_close_to_exact_counts(spark, data_root):
    expected = run_sql(
        f"{data_root}/sf0.1",
        f"""SELECT coalesce(month, 'all'), count(*), count(DISTINCT customer_id),
                   count(DISTINCT invoice), count(DISTINCT stock_code)
            FROM (SELECT *, strftime(invoice_date, '%Y-%m') AS month
                  FROM ({retail_sql.CLEAN_TRANSACTIONS})) GROUP BY ROLLUP (month)""",
    ).fetchall()
    actual = collect_by_key(
        retail.transaction_summary_approx(spark, f"{data_root}/sf0.1"), "period"
    )
    assert len(actual) == len(expected)
    for period, line_count, *distinct_counts in expected:
        assert actual[period].line_count == line_count
        assert actual[period][2:] == pytest.approx(distinct_counts, rel=0.03, abs=3)
