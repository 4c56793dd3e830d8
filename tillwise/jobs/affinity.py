"""Market basket analysis for cross-selling and bundling."""

from pyspark.sql import SparkSession

from tillwise.jobs.ledger import read_ledger
from tillwise.operators.affinity import association_rules, find_frequent_itemsets
from tillwise.operators.ledger import clean_transactions
from tillwise.sources.outputs import Output, Version
from tillwise.sources.tables import Source


def find_product_affinities(
    spark: SparkSession,
    ledger: Source,
    output: str,
    min_support: float = 0.001,
    min_baskets: int = 3,
) -> Version:
    """Mine frequent product itemsets from invoices and write them with their association rules.

    Product returns are excluded. Rules are not filtered by confidence or lift.
    """
    sales = clean_transactions(read_ledger(spark, ledger)).filter("NOT is_return")
    itemsets = find_frequent_itemsets(
        sales, "invoice", "stock_code", min_support, min_baskets
    )
    with Output(spark, output).publish() as version:
        version.write_all({"sets": itemsets, "rules": association_rules(itemsets)})
        version.facts.update(min_support=min_support, min_baskets=min_baskets)
    return version
