"""Jobs that run predefined queries and preview stored outputs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.outputs import Output, Version


def run_query(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    data_dir: str,
    output: str,
) -> Version:
    """Run a query such as `tillwise.plans.retail:snapshot_summary` and write its result."""
    result_df = query(spark, data_dir)
    with Output(spark, output).publish() as version:
        version.write(query.__name__, result_df)
    return version


def show(spark: SparkSession, output: str, rows: int = 20) -> Version:
    """Print the first rows of every table in the latest version of an output."""
    version = Output(spark, output).open()
    if "layers" in version.facts:
        tables = {"current rows": KeyedTable.open(spark, output).read()}
    else:
        tables = {name: version.read(name) for name in version.tables}
    for name, df in tables.items():
        print(name)
        df.show(rows, truncate=40)
    return version
