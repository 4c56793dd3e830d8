"""Customer segmentation with k-means, on features log-transformed to compress long tails."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    desc,
    expr,
    get,
    lit,
    log1p,
    signum,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from tillwise.functions.columns import add_up, all_present, as_column, array_literal
from tillwise.models.model import fitting_partitions
from tillwise.session import run_concurrently
from tillwise.sources.scratch import checkpoint_root


def assign_segments(
    customers_df: DataFrame,
    features: Sequence[str],
    num_segments: int = 5,
    seed: int = 42,
    num_runs: int = 6,
) -> DataFrame:
    """Add each customer's `segment`, its centroid (`centre`) and the `distance` to that centroid.

    Features are transformed with sign(x) * ln(1 + |x|) and standardised. The best of `num_runs` k-means
    runs is kept, and segments are numbered from 1 by descending size. There are fewer than `num_segments`
    only if there are fewer distinct points. Customers with a missing feature are dropped.
    """
    customers_df = customers_df.filter(all_present(features))
    log_cols = [
        signum(value) * log1p(F.abs(value)) for value in map(as_column, features)
    ]
    stat_exprs = (
        struct(avg(x), when(F.min(x) < F.max(x), stddev_pop(x))) for x in log_cols
    )
    stats = customers_df.agg(*stat_exprs).first()
    scaled_cols = (
        (x - (mean or 0.0)) / (stddev or 1.0)
        for x, (mean, stddev) in zip(log_cols, stats)
    )
    scaled_df = customers_df.withColumn("_point", array(*scaled_cols))

    centroids = _fit_centroids(
        scaled_df.groupBy("_point").agg(F.count("*").alias("weight")),
        num_segments,
        seed,
        num_runs,
    )
    nearest = _nearest(centroids or [[0.0] * len(features)])
    return (
        scaled_df.withColumn("_nearest", nearest)
        .withColumn("segment", col("_nearest.number") + 1)
        .withColumn(
            "centre",
            get(array_literal(centroids, "array<double>"), col("_nearest.number")),
        )
        .withColumn("distance", sqrt("_nearest.square"))
        .drop("_point", "_nearest")
    )


def _fit_centroids(
    points_df: DataFrame, count: int, seed: int, num_runs: int
) -> list[list[float]]:
    """Fit up to `count` centroids to distinct, weighted points, ordered by descending cluster weight."""
    spark = points_df.sparkSession
    checkpoint_root(spark)
    points_df = points_df.checkpoint()
    num_points = points_df.count()
    if num_points <= count:
        return [
            point for point, _ in points_df.orderBy(desc("weight"), "_point").collect()
        ]
    # Partitioning and row order depend only on the points, which makes seeded runs reproducible.
    partitioned_df = points_df.repartition(fitting_partitions(num_points), "_point")
    points_df = partitioned_df.sortWithinPartitions("_point").checkpoint()

    def run_kmeans(run_index: int) -> tuple[int, float, list[list[float]]]:
        kmeans = KMeans(
            k=count, seed=seed + run_index, weightCol="weight", maxIter=300, tol=1e-3
        )
        model = kmeans.fit(points_df.withColumn("features", array_to_vector("_point")))
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        clusters = (
            points_df.select("weight", _nearest(centroids).alias("nearest"))
            .groupBy("nearest.number")
            .agg(
                F.sum("weight").alias("size"),
                expr("sum(weight * nearest.square) AS cost"),
            )
            .orderBy(desc("size"), "number")
            .collect()
        )
        num_empty_clusters = count - len(clusters)
        cost = sum(row.cost for row in clusters)
        return num_empty_clusters, cost, [centroids[row.number] for row in clusters]

    return min(
        run_concurrently(spark, [partial(run_kmeans, i) for i in range(num_runs)])
    )[-1]


def _nearest(centroids: Sequence[Sequence[float]]) -> Column:
    def build_distance_struct(index: int, centroid: Sequence[float]) -> Column:
        squared_distance = add_up(
            [(col("_point")[axis] - value) ** 2 for axis, value in enumerate(centroid)]
        )
        return struct(squared_distance.alias("square"), lit(index).alias("number"))

    return array_min(
        array(*(build_distance_struct(*entry) for entry in enumerate(centroids)))
    )
