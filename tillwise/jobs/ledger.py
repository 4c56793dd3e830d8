"""Jobs that ingest ledger extracts and build the customer snapshot table."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trunc
from pyspark.sql.types import StringType, StructType

from tillwise.operators import snapshots
from tillwise.operators.ledger import (
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    clean_transactions,
    ledger_column,
    transaction_summary,
)
from tillwise.operators.quality import require_valid, validation_report
from tillwise.operators.skew import MAX_LISTED_KEYS
from tillwise.operators.snapshots import KEYS, DEFAULT_HORIZONS
from tillwise.sources.buckets import BucketSpec
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.outputs import Output, Version
from tillwise.sources.scratch import materialize, scratch_scope
from tillwise.sources.tables import Source, read_job_output, read_source, union_by_name

log = logging.getLogger(__name__)

_LABEL_WINDOW = timedelta(days=max(DEFAULT_HORIZONS.churn, DEFAULT_HORIZONS.propensity))


def read_ledger(spark: SparkSession, ledger: Source) -> DataFrame:
    """Read ledger lines with standard column names, from files or the output of `ingest_extracts`."""
    ledger_df = read_job_output(spark, ledger, "ledger")
    return read_source(spark, ledger_df, LEDGER_SCHEMA, LEDGER_COLUMNS, ledger_column)


def require_valid_snapshots(table: DataFrame) -> None:
    """Fail on missing columns, duplicate keys, missing values, or labels other than 0 or 1."""
    non_null_columns = [*KEYS, *DEFAULT_HORIZONS.features, *DEFAULT_HORIZONS.labels]
    require_valid(
        validation_report(table, KEYS, non_null_columns, DEFAULT_HORIZONS.labels)
    )


def ingest_extracts(
    spark: SparkSession, extracts: Sequence[str], output: str, force: bool = False
) -> Version:
    """Union CSV ledger extracts, whose headers may differ, into one typed raw table.

    No cleaning is applied. If a complete table already exists, it is reused unless `force` is set.
    """
    store = Output(spark, output)
    if not force and (latest_version := store.latest()):
        log.info("Keeping the complete table at %s", latest_version.path)
        return latest_version
    df = union_by_name(
        read_source(spark, src, LEDGER_SCHEMA, LEDGER_COLUMNS, ledger_column)
        for src in extracts
    )
    columns = [
        name for name in StructType.fromDDL(LEDGER_SCHEMA).names if name in df.columns
    ]
    with store.publish() as version:
        version.facts["lines"] = version.write("ledger", df.select(*columns)).count()
    return version


def build_snapshots(
    spark: SparkSession,
    ledger: Source,
    output: str,
    start: date,
    end: date,
    buckets: int | None = None,
) -> Version:
    """Write monthly customer features and labels as CSV, ordered by date and customer.

    If `buckets` is set, write Parquet bucketed by key instead, which avoids shuffles in `prepare_dataset`.
    """
    ledger_df = read_ledger(spark, ledger)
    summary = transaction_summary(ledger_df).first()
    calendar = snapshots.snapshot_calendar(start, end, summary.last_date)
    calendar.require_history(summary.first_date)
    snapshots_df = materialize(
        snapshots.build_snapshots(clean_transactions(ledger_df), calendar.dates)
    )
    require_valid_snapshots(snapshots_df)
    with Output(spark, output).publish() as version:
        if buckets:
            version.write_bucketed("snapshots", snapshots_df, BucketSpec(buckets, KEYS))
        else:
            version.write(
                "snapshots", snapshots_df.orderBy("snapshot_date", "customer_id"), "csv"
            )
        version.facts.update(
            summary.asDict(), skipped_dates=list(map(str, calendar.skipped))
        )
    return version


def build_features(
    spark: SparkSession, ledger: Source, output: str, day: date
) -> Version:
    """Write every customer's features as of `day`, ready for scoring."""
    features_df = snapshots.features_as_of(
        clean_transactions(read_ledger(spark, ledger)), day
    )
    with Output(spark, output).publish() as version:
        stored_df = version.write(
            "features", features_df.withColumn("snapshot_date", lit(day))
        )
        version.facts["customers"] = stored_df.count()
    return version


def refresh_snapshots(
    spark: SparkSession,
    delivery: Source,
    load: int,
    output: str,
    start: date,
    end: date,
) -> KeyedTable:
    """Incrementally update the snapshot table from one numbered batch of ledger lines.

    Snapshot dates are added once their label windows are complete. Existing dates are recomputed only
    for customers that late-arriving lines can affect. Both cases resume from the latest unaffected
    snapshots and read only the required months and customers from the history.

    `added_in` records the load that first inserted a row. Loads are atomic and idempotent: a load is
    marked complete in the same commit that writes its rows, and is skipped if resubmitted.
    """
    schema = f"{DEFAULT_HORIZONS.schema}, added_in int"
    table = KeyedTable(
        spark, f"{output}/snapshots", KEYS, schema, cluster_by=KEYS[::-1]
    )
    loads: dict[str, dict] = table.facts.get("loads", {})
    if str(load) in loads:
        log.info("Load %s is finished already", load)
        return table

    history = _LedgerHistory(
        Output(spark, f"{output}/transactions"), list(loads.values())
    )
    batch_df, load_metadata = history.store(
        clean_transactions(read_ledger(spark, delivery))
    )
    loads = {**loads, str(load): load_metadata}
    max_ledger_date = max(
        (
            date.fromisoformat(day)
            for metadata in loads.values()
            for _, day in metadata["months"]
        ),
        default=None,
    )
    min_batch_date = min(
        (date.fromisoformat(day) for day, _ in load_metadata["months"]),
        default=date.max,
    )
    stored_dates = list(map(date.fromisoformat, table.facts.get("dates", [])))
    new_dates = sorted(
        set(snapshots.snapshot_calendar(start, end, max_ledger_date).dates)
        - set(stored_dates)
    )
    stale_dates = [day for day in stored_dates if min_batch_date < day + _LABEL_WINDOW]

    def compute_snapshots(
        dates: Sequence[date], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        base_date = max(
            (day for day in stored_dates if day < dates[0]), default=date.min
        )
        since = min(base_date, dates[0] - timedelta(days=DEFAULT_HORIZONS.lookback))
        ledger_df = history.read(
            batch_df.schema, since, dates[-1] + _LABEL_WINDOW
        ).unionByName(batch_df)
        base_df = table.read().filter(f"snapshot_date = DATE '{base_date}'")
        return snapshots.build_incremental_snapshots(
            filter_fn(base_df), filter_fn(ledger_df), dates
        )

    with scratch_scope(spark):
        changes = [table.read().limit(0)]
        if new_dates:
            changes.append(compute_snapshots(new_dates, lambda df: df))
        if stale_dates:
            late_df = batch_df.filter(
                f"invoice_date < TIMESTAMP_NTZ '{stale_dates[-1] + _LABEL_WINDOW}'"
            )
            filter_fn = _build_customer_filter(late_df)
            changes.append(
                _find_changed_rows(
                    compute_snapshots(stale_dates, filter_fn),
                    filter_fn(table.read()),
                    stale_dates,
                )
            )
        dates = sorted(map(str, [*stored_dates, *new_dates]))
        table.upsert(
            union_by_name(changes).fillna(load, ["added_in"]), loads=loads, dates=dates
        )
    return table


@dataclass(frozen=True)
class _LedgerHistory:
    """Ledger lines from completed loads, partitioned by load and month and then sorted by customer.

    Each entry in `receipts` holds a load's version name and its minimum and maximum date per month.
    """

    deliveries: Output
    receipts: list[dict]

    def store(self, lines: DataFrame) -> tuple[DataFrame, dict]:
        with_month_df = lines.withColumn("month", trunc("invoice_date", "month"))
        with self.deliveries.publish() as version:
            stored_df = version.write(
                "lines", with_month_df, partition_by=["month"], sort_by=["customer_id"]
            )
        day = col("invoice_date").cast("date")
        months = (
            stored_df.filter("month IS NOT NULL")
            .groupBy("month")
            .agg(F.min(day), F.max(day))
            .collect()
        )
        date_ranges = [
            [str(min_date), str(max_date)] for _, min_date, max_date in months
        ]
        return stored_df.drop("month"), {"version": version.name, "months": date_ranges}

    def read(self, schema: StructType, since: date, until: date) -> DataFrame:
        """Read the partitions overlapping [since, until) in one scan; may return rows outside that range."""
        partition_paths = [
            f"{self.deliveries.root}/{load_metadata['version']}/lines/month={min_date[:7]}-01"
            for load_metadata in self.receipts
            for min_date, max_date in load_metadata["months"]
            if str(since) <= max_date and min_date < str(until)
        ]
        return self.deliveries.spark.read.schema(schema).parquet(*partition_paths)


def _build_customer_filter(lines: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the customers in `lines`.

    Small customer sets use an IN predicate instead of a semi join so that the scan can skip pages.
    """
    customers_df = materialize(lines.select("customer_id").distinct())
    customer_ids = [row.customer_id for row in customers_df.take(MAX_LISTED_KEYS + 1)]

    def filter_customers(table: DataFrame) -> DataFrame:
        id_type = table.schema["customer_id"].dataType
        if len(customer_ids) > MAX_LISTED_KEYS:
            return table.join(
                customers_df.select(col("customer_id").cast(id_type)),
                "customer_id",
                "left_semi",
            )
        id_literals = (
            f"'{value}'" if id_type == StringType() else f"{value}L"
            for value in customer_ids
        )
        return table.filter(f"customer_id IN ({', '.join(id_literals)})")

    return filter_customers


def _find_changed_rows(
    new_df: DataFrame, stored: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return new and changed rows with their stored `added_in` value, which is null for new rows."""
    values = struct(*DEFAULT_HORIZONS.features, *DEFAULT_HORIZONS.labels)
    old_df = stored.filter(col("snapshot_date").isin(dates)).select(
        *KEYS, values.alias("stored"), "added_in"
    )
    return (
        new_df.join(old_df, list(KEYS), "left")
        .filter(~values.eqNullSafe(col("stored")))
        .drop("stored")
    )
