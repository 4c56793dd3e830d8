"""Point-in-time customer features and labels.

A snapshot describes a customer as of midnight at the start of a date: features use only earlier line
items and labels only later ones. All dates are computed together without replicating line items per
date. Instead, each line item is tagged with bitsets of the dates it affects and pre-aggregated by
those bitsets, and only the small aggregates are exploded by date.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    posexplode,
)

from tillwise.errors import DataError
from tillwise.functions.columns import array_literal, parse_expressions
from tillwise.functions.money import money_sum
from tillwise.functions.times import whole_days_until
from tillwise.operators.ledger import with_text_ids
from tillwise.sources.tables import create_literal_df, union_by_name

KEYS = ("customer_id", "snapshot_date")

_DATES_PER_BIT_SET = 63


@dataclass(frozen=True)
class Horizons:
    """Lengths in days of the feature window and of the two label windows."""

    lookback: int = 90
    churn: int = 180
    propensity: int = 30

    @property
    def features(self) -> tuple[str, ...]:
        return (
            "recency_days",
            f"frequency_{self.lookback}d",
            f"monetary_{self.lookback}d",
            "tenure_days",
            f"distinct_products_{self.lookback}d",
            f"avg_basket_value_{self.lookback}d",
            f"return_rate_{self.lookback}d",
        )

    @property
    def labels(self) -> tuple[str, str]:
        return f"churn_label_{self.churn}d", f"propensity_label_{self.propensity}d"

    @property
    def schema(self) -> str:
        types = "string date bigint bigint double bigint bigint double double int int".split()
        return ", ".join(
            map(" ".join, zip([*KEYS, *self.features, *self.labels], types))
        )


DEFAULT_HORIZONS = Horizons()


@dataclass(frozen=True)
class SnapshotCalendar:
    """The requested month starts, split by whether the ledger covers their label windows."""

    dates: list[date]
    skipped: list[date]

    def require_history(self, first_day: date | None) -> None:
        """Raise `DataError` unless there are dates and the ledger's `first_day` precedes them all."""
        if not self.dates:
            raise DataError(
                "No snapshot date has a complete label window in the ledger"
            )
        if first_day >= self.dates[0]:
            raise DataError(
                f"The ledger has no line before the snapshot date {self.dates[0]}"
            )


def ledger_end(transactions: DataFrame) -> date | None:
    """Return the latest invoice date, or None if the ledger is empty."""
    return transactions.selectExpr("date(max(invoice_date))").first()[0]


def snapshot_calendar(
    start: date, end: date, last_day: date | None, horizons: Horizons = DEFAULT_HORIZONS
) -> SnapshotCalendar:
    """Build a calendar of month starts from `start` through `end` for a ledger ending on `last_day`.

    Dates whose label window extends past the ledger are skipped: their labels are right-censored,
    so customers would appear to churn only because the data ends.
    """
    if start > end:
        raise ValueError(f"The start {start} is after the end {end}")
    months = range(
        start.year * 12 + start.month - (start.day == 1), end.year * 12 + end.month
    )
    requested_dates = [date(month // 12, month % 12 + 1, 1) for month in months]
    label_window = timedelta(days=max(horizons.churn, horizons.propensity) - 1)
    dates = [
        day for day in requested_dates if last_day and day + label_window <= last_day
    ]
    return SnapshotCalendar(dates, requested_dates[len(dates) :])


def build_snapshots(
    transactions: DataFrame,
    dates: Iterable[date],
    horizons: Horizons = DEFAULT_HORIZONS,
) -> DataFrame:
    """Compute seven features and two labels per date and customer with an earlier purchase or return.

    Recency and tenure are whole days since the last and first line item. Frequency (distinct
    invoices), spend, distinct products and basket value use purchases in the lookback window, while
    the return rate uses all its line items. The churn label is 1 if its window has no purchase, and
    the propensity label is 1 if its window has one. Windows are start-inclusive and end-exclusive.
    """
    dates = sorted(set(dates))
    if not dates:
        return create_literal_df(transactions.sparkSession, [], horizons.schema)
    return union_by_name(
        _compute_snapshots(
            transactions, dates[offset : offset + _DATES_PER_BIT_SET], horizons
        )
        for offset in range(0, len(dates), _DATES_PER_BIT_SET)
    )


def build_incremental_snapshots(
    previous_snapshots: DataFrame,
    transactions: DataFrame,
    dates: Sequence[date],
    horizons: Horizons = DEFAULT_HORIZONS,
) -> DataFrame:
    """Build snapshots incrementally from those of one earlier date, without the full history.

    `transactions` must contain every line item from that date on, in a lookback window of `dates`, or
    not yet reflected in `previous_snapshots`. Of the remaining history, only each customer's first and
    last line items matter, so two synthetic rows are derived from tenure and recency to replace them.
    """
    days_ago = explode(array("tenure_days", "recency_days")).alias("days_ago")
    timestamp_sql = (
        "CAST(snapshot_date AS timestamp_ntz) - make_dt_interval(days_ago, 0, 0, 1)"
    )
    customer_id = col("customer_id").cast(transactions.schema["customer_id"].dataType)
    synthetic_rows = (
        previous_snapshots.select(customer_id, "snapshot_date", days_ago)
        .selectExpr(
            "customer_id", f"{timestamp_sql} AS invoice_date", "true AS is_return"
        )
        .filter(f"invoice_date < {_midnight_sql(min(dates), -horizons.lookback)}")
    )
    return build_snapshots(
        union_by_name([transactions, synthetic_rows]), dates, horizons
    )


def monthly_snapshots(
    transactions: DataFrame,
    start: date,
    end: date,
    horizons: Horizons = DEFAULT_HORIZONS,
) -> DataFrame:
    """Build snapshots for every month start from `start` through `end` with complete label windows."""
    calendar = snapshot_calendar(start, end, ledger_end(transactions), horizons)
    return build_snapshots(transactions, calendar.dates, horizons)


def features_as_of(
    transactions: DataFrame, as_of_date: date, horizons: Horizons = DEFAULT_HORIZONS
) -> DataFrame:
    """Compute each customer's features as of a date, for scoring before labels are available."""
    history = transactions.filter(f"invoice_date < {_midnight_sql(as_of_date)}")
    return build_snapshots(history, [as_of_date], horizons).select(
        "customer_id", *horizons.features
    )


def snapshot_summary(
    snapshots: DataFrame,
    calendar: SnapshotCalendar,
    horizons: Horizons = DEFAULT_HORIZONS,
) -> DataFrame:
    """Summarize counts and label rates per requested date, including skipped dates, plus an `all` row."""
    churn_col, propensity_col = horizons.labels
    periods = [
        (str(day), day in calendar.skipped) for day in calendar.dates + calendar.skipped
    ]
    periods_df = create_literal_df(
        snapshots.sparkSession,
        [*periods, ("all", False)],
        "period string, skipped boolean",
    )
    metrics_df = (
        snapshots.withColumn(
            "period", expr("explode(array(string(snapshot_date), 'all'))")
        )
        .groupBy("period")
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
            avg(churn_col).alias("churn_rate"),
            avg(propensity_col).alias("propensity_rate"),
        )
    )
    return periods_df.join(metrics_df, "period", "left").fillna(
        0, ["row_count", "customers"]
    )


def _midnight_sql(day: date, offset_days: int = 0) -> str:
    return f"TIMESTAMP_NTZ '{day + timedelta(days=offset_days)}'"


def _future_dates_bitset_sql(dates: Sequence[date], offset_days: int = 0) -> str:
    """Build SQL for the bitset of dates that fall after `invoice_date` when shifted by `offset_days`."""
    full_mask = (1 << len(dates)) - 1
    cases = (
        f"WHEN invoice_date < {_midnight_sql(day, offset_days)} THEN {full_mask >> bit << bit}L"
        for bit, day in enumerate(dates)
    )
    return f"(CASE {' '.join(cases)} ELSE 0L END)"


def _compute_snapshots(
    transactions: DataFrame, dates: Sequence[date], horizons: Horizons
) -> DataFrame:
    line_items = transactions.withColumn(
        "past", expr(_future_dates_bitset_sql(dates))
    ).withColumns(
        parse_expressions(
            recent=f"past & ~{_future_dates_bitset_sql(dates, -horizons.lookback)}",
            retains=f"IF(is_return, 0L, {_future_dates_bitset_sql(dates, horizons.churn)} & ~past)",
            converts=f"IF(is_return, 0L, {_future_dates_bitset_sql(dates, horizons.propensity)} & ~past)",
        )
    )
    recent_purchases = line_items.filter(
        f"NOT is_return AND invoice_date >= {_midnight_sql(dates[0], -horizons.lookback)}"
        f" AND invoice_date < {_midnight_sql(dates[-1])}"
    )
    # Pre-aggregate both sides of the union to avoid skew: even a customer with a third of the
    # ledger contributes only a few rows to its partition.
    aggregates = (
        union_by_name([_period_totals(line_items), _distinct_counts(recent_purchases)])
        .repartition("customer_id")
        .select(
            "*", posexplode(array_literal(dates, "date")).alias("bit", "snapshot_date")
        )
        .filter("getbit(coalesce(past | retains | converts, recent), bit) = 1")
        .groupBy(*KEYS)
        .agg(
            expr("min(IF(getbit(past, bit) = 1, first_seen, NULL)) AS first_seen"),
            expr("max(IF(getbit(past, bit) = 1, last_seen, NULL)) AS last_seen"),
            *(
                expr(
                    f"coalesce(sum(getbit(recent, bit) * {count_col}), 0) AS {count_col}"
                )
                for count_col in ("lines", "return_lines", "invoices", "products")
            ),
            money_sum(expr("getbit(recent, bit) * revenue")).alias("revenue"),
            expr("int(max(getbit(retains, bit))) AS retained"),
            expr("int(max(getbit(converts, bit))) AS converted"),
        )
    )
    return (
        with_text_ids(aggregates.filter("first_seen IS NOT NULL"))
        .select(
            *KEYS,
            whole_days_until("last_seen", "snapshot_date"),
            "invoices",
            "revenue",
            whole_days_until("first_seen", "snapshot_date"),
            "products",
            expr("coalesce(try_divide(revenue, invoices), 0D)"),
            expr("coalesce(try_divide(return_lines, lines), 0D)"),
            expr("1 - retained"),
            "converted",
        )
        .toDF(*KEYS, *horizons.features, *horizons.labels)
    )


def _period_totals(line_items: DataFrame) -> DataFrame:
    """Aggregate totals per customer and interval between consecutive window boundaries."""
    return line_items.groupBy("customer_id", "past", "recent").agg(
        expr("min(invoice_date) AS first_seen"),
        expr("max(invoice_date) AS last_seen"),
        expr("count(*) AS lines"),
        expr("count_if(is_return) AS return_lines"),
        expr("sum(IF(is_return, 0D, line_revenue)) AS revenue"),
        expr("bit_or(retains) AS retains"),
        expr("bit_or(converts) AS converts"),
    )


def _distinct_counts(purchases: DataFrame) -> DataFrame:
    """Count distinct invoices and products per customer and exact set of lookback windows they occur in."""
    return (
        purchases.selectExpr(
            "customer_id",
            "recent",
            "posexplode(array(invoice, stock_code)) AS (kind, code)",
        )
        .groupBy("customer_id", "kind", "code")
        .agg(expr("bit_or(recent) AS recent"))
        .groupBy("customer_id", "recent")
        .agg(
            expr("count(IF(kind = 0, code, NULL)) AS invoices"),
            expr("count(IF(kind = 1, code, NULL)) AS products"),
        )
    )
