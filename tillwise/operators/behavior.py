"""Classify session events into shopping behaviours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, transform, when

from tillwise.functions.columns import array_literal
from tillwise.operators.sessions import CART, PURCHASE, SESSION_KEYS, VIEW

BROWSE = "Browse"
DEEP_BROWSE = "Deep Browse"
CATEGORY_EXPLORE = "Category Explore"
ITEM_REVISIT = "Item Revisit"
ADD_TO_CART = "Add to Cart"
BEHAVIORS = (BROWSE, DEEP_BROWSE, CATEGORY_EXPLORE, ITEM_REVISIT, ADD_TO_CART)

# Maximum contribution of one session to the transition counts. Privacy noise is scaled to this bound.
MAX_TRANSITIONS = 20

# Number of octal digits that fit in a 64-bit integer.
_DIGITS = 21


def item_category_map(properties: DataFrame) -> DataFrame:
    """Return each item's latest category from the change log, breaking timestamp ties by greatest value."""
    return (
        properties.filter("property_name = 'category' AND property_value IS NOT NULL")
        .groupBy("item_id")
        .agg(expr("max(struct(changed_at, property_value)) AS latest"))
        .selectExpr("item_id", "latest.property_value AS category", "latest.changed_at")
    )


def behavior_states(events: DataFrame) -> DataFrame:
    """Label each view and cart event from `session_events` with its behaviour."""
    return events.filter(col("event_type").isin(VIEW, CART)).select(
        "event_id",
        *SESSION_KEYS,
        "category",
        _behavior_name(_behavior_code()).alias("state"),
    )


def behavior_journeys(
    events: DataFrame, max_transitions: int = MAX_TRANSITIONS
) -> DataFrame:
    """Build one journey per session in `session_events`, listing its behaviours up to the first purchase.

    Paths are capped at `max_transitions - 1` states, the per-session privacy limit, and flagged as
    `truncated` if they were longer. The cap does not affect `converted`.
    """
    max_states = max_transitions - 1
    is_step = expr(f"event_type IN ('{VIEW}', '{CART}') AND purchases = 0")
    steps = events.withColumns(
        {"step": when(is_step, expr("views + carts")), "code": _behavior_code()}
    )
    # Bit-pack each path as octal digits in a few integers, which is twice as fast as collecting a list.
    bit_offset = f"int(step % {_DIGITS}) * 3"
    pack_exprs = (
        f"bit_or(IF(step BETWEEN {start} AND {start + _DIGITS - 1}, shiftleft(bigint(code), {bit_offset}), 0))"
        for start in range(0, max(max_states, 1), _DIGITS)
    )
    codes = expr(
        f"""transform(array_repeat(0, int(least(steps, {max_states}))),
            (_, step) -> int(shiftright(numbers[int(step div {_DIGITS})], {bit_offset}) & 7))"""
    )
    return (
        steps.groupBy(*SESSION_KEYS)
        .agg(
            expr(f"array({', '.join(pack_exprs)}) AS numbers"),
            expr("count(step) AS steps"),
            expr(f"bool_or(event_type = '{PURCHASE}') AS converted"),
            expr("count(*) AS event_count"),
        )
        .select(
            *SESSION_KEYS,
            transform(codes, _behavior_name).alias("path"),
            "converted",
            (col("steps") > max_states).alias("truncated"),
            "event_count",
        )
    )


def _behavior_code() -> Column:
    """Return the index in `BEHAVIORS` of the first behaviour that matches an event."""
    index_of = BEHAVIORS.index
    return (
        when(col("event_type") == CART, index_of(ADD_TO_CART))
        .when(col("revisit"), index_of(ITEM_REVISIT))
        .when(expr("category <> previous_view.category"), index_of(CATEGORY_EXPLORE))
        .when(expr("views >= 2"), index_of(DEEP_BROWSE))
        .otherwise(index_of(BROWSE))
    )


def _behavior_name(code: Column) -> Column:
    return get(array_literal(BEHAVIORS, "string"), code)
