"""Market basket analysis: frequent itemsets of any size and their association rules.

Itemsets grow by one item per pass. Each basket is projected onto the frequent itemsets it contains, keeping
only the items that can still extend them. All counts are sums over rows, so a popular item is not
concentrated in a single task, as its conditional tree would be in FP-growth.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
)

from tillwise.operators.skew import join_lookup
from tillwise.sources.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    successive_tables,
)
from tillwise.sources.tables import union_by_name


def find_frequent_itemsets(
    line_items: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: float = 0.001,
    min_baskets: int = 3,
) -> DataFrame:
    """Return the itemsets that meet both `min_support` and `min_baskets`.

    Each row has the sorted `items`, the `baskets` count and the `support`. A basket is the set of distinct
    items that share a `basket_col` value. Rows with a null basket or item are ignored.
    """
    if not 0 < min_support <= 1:
        raise ValueError("The minimum support must be above 0 and at most 1")
    spark = line_items.sparkSession
    path = scratch_path(spark, "sets")
    with scratch_scope(spark), successive_tables(spark) as store:
        basket_items = store(
            line_items.select(basket_col, item_col)
            .toDF("basket", "item")
            .dropna()
            .distinct()
        )
        num_baskets = basket_items.select("basket").distinct().count()
        is_frequent = col("baskets") >= max(
            math.ceil(Fraction(str(min_support)) * num_baskets), min_baskets
        )
        frequent_items = materialize(
            basket_items.groupBy("item")
            .agg(count("*").alias("baskets"))
            .filter(is_frequent)
        )
        levels = [frequent_items.selectExpr("array(item) AS items", "baskets")]
        projected = (
            join_lookup(
                basket_items, frequent_items.select("item"), ["item"], "left_semi"
            )
            .groupBy("basket")
            .agg(expr("sort_array(collect_list(item)) AS rest"))
            .selectExpr("slice(rest, 1, 0) AS items", "rest", "1 AS baskets")
        )
        while True:
            extended = _extend_prefixes(
                store(
                    _sum_basket_counts(
                        projected.filter("size(rest) > 1"), "items", "rest"
                    )
                )
            )
            candidates = extended.withColumn("item", explode("rest"))
            frequent_itemsets = materialize(
                _sum_basket_counts(candidates, "items", "item").filter(is_frequent)
            )
            if frequent_itemsets.isEmpty():
                break
            levels.append(
                frequent_itemsets.selectExpr(
                    "array_append(items, item) AS items", "baskets"
                )
            )
            extensions = frequent_itemsets.groupBy("items").agg(
                collect_list("item").alias("extensions")
            )
            projected = join_lookup(
                extended, extensions.filter("size(extensions) > 1"), ["items"], "inner"
            )
            projected = projected.withColumn(
                "rest", array_intersect("rest", "extensions")
            )
        return materialize(
            union_by_name(levels).withColumn("support", col("baskets") / num_baskets),
            path,
        )


def association_rules(itemsets: DataFrame) -> DataFrame:
    """Generate all rules with a single-item consequent from the output of `find_frequent_itemsets`.

    `confidence` is the fraction of baskets containing the `antecedent` that also contain the `consequent`.
    `lift` is the confidence divided by the consequent's support.
    """
    rules = (
        itemsets.filter("size(items) > 1")
        .withColumn("consequent", explode("items"))
        .withColumn("antecedent", expr("array_remove(items, consequent)"))
    )
    antecedents = itemsets.selectExpr(
        "items AS antecedent", "baskets AS with_antecedent"
    )
    consequents = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS consequent", "support AS expected"
    )
    return join_lookup(
        join_lookup(rules, antecedents, ["antecedent"]), consequents, ["consequent"]
    ).selectExpr(
        "antecedent",
        "consequent",
        "baskets",
        "support",
        "baskets / with_antecedent AS confidence",
        "baskets / with_antecedent / expected AS lift",
    )


def _sum_basket_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("baskets").alias("baskets"))


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Emit a row per item in `rest` except the last, appending it to `items` and keeping the later items."""
    exploded = projected.selectExpr(
        "*", "posexplode(slice(rest, 1, size(rest) - 1)) AS (at, item)"
    )
    return exploded.selectExpr(
        "array_append(items, item) AS items",
        "slice(rest, at + 2, size(rest)) AS rest",
        "baskets",
    )
