import numpy as np
import pytest

from tests import brute_force
from tests.support import NAN, assert_rows_equal
from tillwise.models.segments import assign_segments
from tillwise.plans.retail import customer_segments


def compute_best_kmeans_cost(points: np.ndarray, count: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(30):
        centroids = rng.choice(np.unique(points, axis=0), count, replace=False)
        for _ in range(50):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[assignments == k].mean(axis=0) for k in np.unique(assignments)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_customer_segments_are_five_compact_clusters_in_descending_size_order(
    spark, data_root
):
    segments_pdf = customer_segments(spark, f"{data_root}/sf0.01").toPandas()
    features = segments_pdf[["recency_days", "frequency_90d", "monetary_90d"]].to_numpy(
        float
    )
    log_features = np.sign(features) * np.log1p(np.abs(features))
    points = brute_force.standardise(log_features, log_features)
    sizes = segments_pdf.groupby("segment").size()
    assert list(sizes.index) == [1, 2, 3, 4, 5] and sizes.is_monotonic_decreasing

    centroids = np.stack(segments_pdf.groupby("segment").centre.first())
    assert centroids == pytest.approx(
        np.array([points[segments_pdf.segment == k].mean(axis=0) for k in sizes.index]),
        abs=0.02,
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) + 1 == segments_pdf.segment).all()
    assert segments_pdf.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (segments_pdf.distance**2).sum() <= 1.05 * compute_best_kmeans_cost(
        points, 5
    )


def test_assign_segments_handles_few_distinct_points_and_empty_input(table):
    df = table(
        "x double, flat double",
        [(-3.0, 1.0)] + [(5.0, 1.0)] * 3 + [(NAN, 1.0), (None, 1.0)],
    )
    actual_df = assign_segments(df, ["x", "flat"]).select("x", "segment", "distance")
    assert_rows_equal(actual_df, [(-3.0, 2, 0.0)] + [(5.0, 1, 0.0)] * 3)
    assert_rows_equal(assign_segments(df.where("x > 9 AND x < 99"), ["x"]), [])
