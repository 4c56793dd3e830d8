"""Clickstream sessionization: a visitor's session ends when inactivity exceeds the timeout.

Events without a visitor are dropped and re-sent events are deduplicated. A crawler may produce a
large share of all events, even within a single session, so no step assumes that a visitor or a
session fits in one task.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tillwise.functions.times import interval_literal, time_bucket
from tillwise.operators.ordering import RANGE_COLUMN, with_range_ids
from tillwise.operators.skew import join_lookup, hot_key_condition
from tillwise.sources.scratch import materialize

SESSION_TIMEOUT = timedelta(minutes=30)

VIEW = "view"
CART = "addtocart"
PURCHASE = "transaction"

SESSION_KEYS = ("visitor_id", "session_start")

_TYPE_COUNTS = {"views": VIEW, "carts": CART, "purchases": PURCHASE}
_EVENT_ORDER = ("event_time", "event_id")
# View attributes forward-filled within a session, using the last non-null value of each expression.
_FORWARD_FILL_EXPRS = {
    "previous_view": f"IF(event_type = '{VIEW}', struct(category), NULL)",
    "previous_item": f"IF(event_type = '{VIEW}', item_id, NULL)",
}


def identified_events(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return events with a visitor id, selecting the sessionization columns and `extra_cols`."""
    return events.filter("visitor_id IS NOT NULL").select(
        "visitor_id", *_EVENT_ORDER, "event_type", *extra_cols
    )


def sessionize(events: DataFrame, timeout: timedelta = SESSION_TIMEOUT) -> DataFrame:
    """Return one row per session with its start time, end time and event counts by type."""
    return merge_sessions(
        partial_sessions(identified_events(events).distinct(), timeout), timeout
    )


def partial_sessions(
    events: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Pre-aggregate deduplicated events into partial sessions with the same schema as sessions.

    A visitor's events in one timeout-sized time bucket always share a session, so a plain
    aggregation is enough. It yields at most one row per visitor and bucket, regardless of skew.
    """
    return (
        events.groupBy("visitor_id", time_bucket("event_time", timeout).alias("slot"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("event_count"),
            *(
                _count_event_type(event_type).alias(name)
                for name, event_type in _TYPE_COUNTS.items()
            ),
        )
        .drop("slot")
    )


def merge_sessions(
    sessions: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Merge a visitor's partial or full sessions that overlap or are at most `timeout` apart."""
    visitor_window = Window.partitionBy("visitor_id").orderBy(
        "session_start", "session_end"
    )
    return (
        _with_session_start(
            sessions, "session_start", "session_end", visitor_window, timeout
        )
        .groupBy(*SESSION_KEYS)
        .agg(
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in ("event_count", *_TYPE_COUNTS)),
        )
    )


def session_events(
    events: DataFrame,
    categories: DataFrame | None = None,
    timeout: timedelta = SESSION_TIMEOUT,
) -> DataFrame:
    """Enrich each event with its item's `category` and its preceding session history.

    Adds `session_start`; counts of earlier `views`, `carts` and `purchases`; `previous_view`, a
    struct with that view's category; `previous_item`, the last non-null item viewed; and `revisit`,
    which flags repeat views of an item. Events are ordered by time, then id.

    Non-skewed visitors need one shuffle. Visitors with too many events for one task are split into
    ranges that are processed separately and then merged, giving the same result.
    """
    events = identified_events(events, "item_id")

    def with_category(df: DataFrame) -> DataFrame:
        if categories is None:
            return df.withColumn("category", lit(None).cast("string"))
        return join_lookup(df, categories.select("item_id", "category"), ["item_id"])

    def with_visitor_history(df: DataFrame) -> DataFrame:
        return _with_session_history(with_category(df), ["visitor_id"], timeout).drop(
            "_is_last"
        )

    is_hot_key = hot_key_condition(events, "visitor_id")
    if is_hot_key is None:
        return with_visitor_history(events)
    skewed_events = materialize(with_category(events.filter(is_hot_key).distinct()))
    ranged_events = with_range_ids(
        skewed_events, ["visitor_id", *_EVENT_ORDER], skewed_events.count()
    )
    partial_histories = materialize(
        _with_session_history(ranged_events, ["visitor_id", RANGE_COLUMN], timeout)
    )
    return with_visitor_history(events.filter(~is_hot_key)).unionByName(
        _merge_partial_histories(partial_histories, timeout)
    )


def _count_event_type(event_type: str) -> Column:
    return F.expr(f"count_if(event_type = '{event_type}')")


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_session_start(
    df: DataFrame, start_col: str, end_col: str, window: WindowSpec, timeout: timedelta
) -> DataFrame:
    """Set `session_start` to the latest `start_col` that followed a gap longer than the timeout."""
    within_timeout = col(start_col) <= F.max(end_col).over(
        _preceding_rows(window)
    ) + interval_literal(timeout)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("_opening", when(within_timeout, None).otherwise(col(start_col)))
        .withColumn("session_start", F.max("_opening").over(running_window))
        .drop("_opening")
    )


def _with_session_history(
    events: DataFrame, partition_cols: Sequence[str], timeout: timedelta
) -> DataFrame:
    """Compute the `session_events` columns per window partition and flag each session's last event."""
    event_window = Window.partitionBy(*partition_cols).orderBy(*_EVENT_ORDER)
    session_window = Window.partitionBy(*partition_cols, "session_start").orderBy(
        *_EVENT_ORDER
    )
    item_window = Window.partitionBy(
        *partition_cols, "session_start", "item_id"
    ).orderBy(*_EVENT_ORDER)
    is_item_view = F.expr(_FORWARD_FILL_EXPRS["previous_item"]).isNotNull()
    # Duplicate events are adjacent in sort order, so comparing with the previous row finds them.
    flagged_df = events.withColumn(
        "_is_copy", lag("event_id").over(event_window).eqNullSafe(col("event_id"))
    )
    deduped_df = _with_session_start(
        flagged_df, "event_time", "event_time", event_window, timeout
    ).filter("NOT _is_copy")
    return deduped_df.drop("_is_copy").withColumns(
        {
            name: _count_event_type(event_type).over(_preceding_rows(session_window))
            for name, event_type in _TYPE_COUNTS.items()
        }
        | {
            name: last(F.expr(expr), True).over(_preceding_rows(session_window))
            for name, expr in _FORWARD_FILL_EXPRS.items()
        }
        | {
            "revisit": is_item_view
            & (_count_event_type(VIEW).over(_preceding_rows(item_window)) > 0),
            "_is_last": lead("event_id").over(session_window).isNull(),
        }
    )


def _merge_partial_histories(
    partial_histories: DataFrame, timeout: timedelta
) -> DataFrame:
    """Merge per-range session histories by carrying state forward from earlier ranges."""
    join_keys = ["visitor_id", RANGE_COLUMN, "piece_start"]
    events = partial_histories.withColumnRenamed("session_start", "piece_start")
    summaries = events.filter("_is_last").selectExpr(
        *join_keys,
        "event_time AS piece_end",
        *(
            f"{name} + int(event_type = '{event_type}') AS {name}"
            for name, event_type in _TYPE_COUNTS.items()
        ),
        *(
            f"coalesce({expr}, {name}) AS {name}"
            for name, expr in _FORWARD_FILL_EXPRS.items()
        ),
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy(
        RANGE_COLUMN, "piece_start"
    )
    session_window = _preceding_rows(
        Window.partitionBy(*SESSION_KEYS).orderBy(RANGE_COLUMN)
    )
    prior_state = _with_session_start(
        summaries, "piece_start", "piece_end", visitor_window, timeout
    ).select(
        *join_keys,
        "session_start",
        struct(
            *(F.sum(name).over(session_window).alias(name) for name in _TYPE_COUNTS),
            *(
                last(name, True).over(session_window).alias(name)
                for name in _FORWARD_FILL_EXPRS
            ),
        ).alias("carried"),
    )
    # Only an item's first view in each range needs checking against earlier ranges. All other
    # events stay partitioned by range, so a hot item cannot pull a whole session into one task.
    first_view_item = F.expr(
        f"IF(revisit, NULL, {_FORWARD_FILL_EXPRS['previous_item']})"
    )
    item_window = Window.partitionBy(
        *SESSION_KEYS,
        first_view_item,
        when(first_view_item.isNull(), col(RANGE_COLUMN)),
    ).orderBy(RANGE_COLUMN)
    seen_in_earlier_range = first_view_item.isNotNull() & (
        row_number().over(item_window) > 1
    )
    return (
        join_lookup(events, prior_state, join_keys)
        .withColumns(
            {
                name: F.expr(f"{name} + coalesce(carried.{name}, 0)")
                for name in _TYPE_COUNTS
            }
            | {name: coalesce(name, f"carried.{name}") for name in _FORWARD_FILL_EXPRS}
            | {"revisit": col("revisit") | seen_in_earlier_range}
        )
        .drop(RANGE_COLUMN, "piece_start", "carried", "_is_last")
    )
