"""Strict parsing of JSON from external systems, built on Spark's variant type.

`from_json` coerces numbers to strings and ignores trailing text. Validation needs the original types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    schema_of_variant,
    substring,
    try_parse_json,
    when,
    xxhash64,
)

from tillwise.functions.columns import as_column


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse the JSON object in `input_col` into `output_col` as map<string, variant>.

    The result is null unless the input is exactly one JSON object. Duplicate keys keep the last
    value. Spark supports this only through a session setting, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after one value, so wrap the input as [text, hash of text]. Trailing content
    # then invalidates the array or displaces the sentinel hash, which the text itself cannot contain.
    sentinel = xxhash64(input_col).cast("string")
    wrapped = concat(lit("["), as_column(input_col), lit(',"'), sentinel, lit('"]'))
    items = col("_items")
    is_single_value = get(items, 1).try_cast("string") == sentinel
    return (
        df.withColumn("_items", try_parse_json(wrapped).try_cast("array<variant>"))
        .withColumn(output_col, when(is_single_value, json_fields(get(items, 0))))
        .drop("_items")
    )


def json_fields(value: Column) -> Column:
    """Return a JSON object's fields as map<string, variant>, or null for any other type."""
    return value.try_cast("map<string, variant>")


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including numeric strings."""
    is_number = substring(schema_of_variant(value), 1, 7).isin(
        "BIGINT", "DOUBLE", "DECIMAL"
    )
    return when(is_number, value.try_cast("double"))
