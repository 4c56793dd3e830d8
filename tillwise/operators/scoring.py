"""Score routing between two models, target lists, and scoring request validation."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    exists,
    expr,
    isnull,
    map_keys,
    map_values,
    size,
    sort_array,
    transform_values,
    when,
)

from tillwise.functions.columns import (
    array_literal,
    nan_to_null,
    with_columns_evaluated_once,
)
from tillwise.functions.strict_json import (
    json_fields,
    json_number,
    json_string,
    with_json_object,
)
from tillwise.operators.ordering import with_rank

COLD_START_DAYS = 90


def route_scores(
    df: DataFrame,
    cold_start_col: str,
    primary_col: str,
    cutoff_days: Column | int = COLD_START_DAYS,
) -> DataFrame:
    """Add `route` and `score`, using the cold-start model for tenure up to `cutoff_days`.

    Longer or unknown tenure uses the primary model. Scores are never averaged, and there is no
    fallback to the other model if the selected score is missing.
    """
    is_cold_start = nan_to_null("tenure_days") <= cutoff_days
    return df.withColumns(
        {
            "route": when(is_cold_start, "cold_start").otherwise("primary"),
            "score": nan_to_null(
                when(is_cold_start, col(cold_start_col)).otherwise(col(primary_col))
            ),
        }
    )


def top_risk_customers(
    scores: DataFrame, score_col: str, fraction: float = 0.1
) -> DataFrame:
    """Return the top `fraction` by score, rounded up, with `rank`. Break ties by ascending customer id."""
    numerator, denominator = (
        Fraction(fraction).limit_denominator(10_000).as_integer_ratio()
    )
    return (
        with_rank(scores, [-col(score_col), "customer_id"], needed=[(0.0, fraction)])
        .filter(f"(rank - 1) * {denominator} < group_size * {numerator}")
        .drop("group_size")
    )


def validate_requests(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Validate each JSON `body` against a model's feature names. Supports batch and streaming input.

    `status` is the first match among `malformed` (not exactly one JSON object), `bad_id` (no
    non-empty string id), `bad_features` (not an object of numbers), `mismatch` (feature names differ
    from the model's) and `ok`. The last two populate `missing_names` and `unexpected_names`, and `ok`
    also populates `feature_values` in model order. Nothing is imputed, since a silent default would
    hide a broken caller.
    """
    fields = col("_fields")
    feature_map = col("_numbers")
    feature_values = col("_values")
    customer_id = json_string(fields["customer_id"])
    features_match = (size(feature_map) == len(features)) & ~exists(
        feature_values, isnull
    )
    parsed_df = (
        with_json_object(requests, "body", "_fields")
        .withColumn(
            "_numbers",
            transform_values(
                json_fields(fields["features"]), lambda _, v: json_number(v)
            ),
        )
        .withColumns(
            {
                "customer_id": customer_id,
                "_values": array(*(feature_map[f] for f in features)),
            }
        )
    )
    status_expr = (
        when(fields.isNull(), "malformed")
        .when(expr("coalesce(customer_id, '') = ''"), "bad_id")
        .when(features_match, "ok")
        .when(~exists(map_values(feature_map), isnull), "mismatch")
        .otherwise("bad_features")
    )
    status = col("status")
    expected = array_literal(features, "string")
    actual = map_keys(feature_map)

    def diff_names(left: Column, right: Column) -> Column:
        difference = when(status == "mismatch", sort_array(array_except(left, right)))
        return difference.when(status == "ok", array())

    return (
        with_columns_evaluated_once(parsed_df, {"status": status_expr})
        .withColumns(
            {
                "missing_names": diff_names(expected, actual),
                "unexpected_names": diff_names(actual, expected),
                "feature_values": when(status == "ok", feature_values),
            }
        )
        .drop("_fields", "_numbers", "_values")
    )


def rejection_summary(validated_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the request count and share of its group for each `status` from `validate_requests`."""
    return (
        validated_df.select("request_id", *by, "status")
        .distinct()
        .groupBy(*by, "status")
        .agg(count("*").alias("requests"))
        .withColumn(
            "share", col("requests") / F.sum("requests").over(Window.partitionBy(*by))
        )
    )
