"""Latency metrics for the scoring service, computed from its request log.

The p-th percentile is the sorted latency at zero-based index floor(n * p / 100), so it is always a
logged value. Requests are deduplicated by `request_id`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, percentile_approx

from tillwise.functions.columns import all_present
from tillwise.functions.times import hour_start
from tillwise.operators.ordering import Quantile, exact_quantiles
from tillwise.operators.skew import deduplicate
from tillwise.sources.tables import union_by_name

PERCENTILES = (50, 95, 99)
BUDGET_MS = 50.0

_BREACHED_SQL = "over_budget >= n - n * 99 div 100"


def _deduplicate_timed_requests(
    requests: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    timed_requests = requests.filter(all_present(["latency_ms"]))
    return deduplicate(
        timed_requests.select("request_id", "latency_ms", *extra_columns), "request_id"
    )


def latency_summary(requests: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, exact percentiles, maximum, and the throughput of one sequential caller."""
    quantiles = {f"p{p}_ms": Quantile.percentile(p) for p in PERCENTILES} | {
        "max_ms": Quantile.percentile(100)
    }
    return (
        exact_quantiles(
            _deduplicate_timed_requests(requests, *by), "latency_ms", quantiles, by
        )
        .withColumnRenamed("mean", "mean_ms")
        .withColumn("throughput_rps", expr("try_divide(1000D, mean_ms)"))
    )


def approximate_daily_latency(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate percentiles per day and overall (`all`), using sketches with rank error n / `accuracy`."""
    fractions = [p / 100 for p in PERCENTILES]
    measures = [
        count("*").alias("n"),
        percentile_approx("latency_ms", fractions, accuracy).alias("percentiles"),
        F.max("latency_ms").alias("max_ms"),
    ]
    timed_requests = _deduplicate_timed_requests(
        requests, expr("date(requested_at) AS day")
    )
    return union_by_name(
        [timed_requests.groupBy("day").agg(*measures), timed_requests.agg(*measures)]
    ).selectExpr(
        "coalesce(string(day), 'all') AS period",
        "n",
        *(f"percentiles[{i}] AS p{p}_ms" for i, p in enumerate(PERCENTILES)),
        "max_ms",
    )


def hourly_latency_budget(
    requests: DataFrame, budget_ms: float = BUDGET_MS
) -> DataFrame:
    """Flag each hour in which p99 latency `breached` the budget. Also supports streaming input.

    The p99 exceeds the budget exactly when enough requests do, so only two counts are needed.
    """
    return (
        _deduplicate_timed_requests(
            requests, hour_start("requested_at").alias("hour_start")
        )
        .groupBy("hour_start")
        .agg(
            count("*").alias("n"),
            count_if(col("latency_ms") > budget_ms).alias("over_budget"),
            avg("latency_ms").alias("mean_ms"),
            F.max("latency_ms").alias("max_ms"),
        )
        .withColumn("breached", expr(_BREACHED_SQL))
    )


def merge_hourly_budgets(partial_results: DataFrame) -> DataFrame:
    """Merge `hourly_latency_budget` results for disjoint sets of requests into one row per hour."""
    return (
        partial_results.groupBy("hour_start")
        .agg(
            F.sum("n").alias("n"),
            F.sum("over_budget").alias("over_budget"),
            expr("sum(n * mean_ms) / sum(n) AS mean_ms"),
            F.max("max_ms").alias("max_ms"),
        )
        .withColumn("breached", expr(_BREACHED_SQL))
    )
