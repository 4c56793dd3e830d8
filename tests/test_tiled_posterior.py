import numpy as np
import pytest

from tests.support import assert_rows_equal, collect_by_key
from tillwise.jobs.attribution import EDGE_SCHEMA
from tillwise.operators import attribution, tiled_chains
from tillwise.operators.attribution import Posterior

TRANSITIONS = [
    ("Start", "a", 9),
    ("Start", "b", 4),
    ("a", "a", 20),
    ("a", "b", 3),
    ("a", "Conv", 2),
    ("a", "Null", 6),
    ("b", "a", 2),
    ("b", "Conv", 4),
    ("b", "Null", 1),
    ("unseen", "Null", 0),
]


@pytest.fixture
def edges(table):
    """Return transition counts for a null segment with three channels and a single-channel segment."""
    small_segment = [("small", "Start", "a", 5), ("small", "a", "Conv", 5)]
    return table(
        "segment string, src string, dst string, n long",
        [(None, *edge) for edge in TRANSITIONS] + small_segment,
    )


def configure_tiling(monkeypatch, tiles_per_core: int) -> None:
    monkeypatch.setattr(attribution, "_DENSE_STATES", 2)
    monkeypatch.setattr(tiled_chains, "TILE_STATES", 3)
    monkeypatch.setattr(tiled_chains, "_TILES_PER_CORE", tiles_per_core)


def test_tiled_posterior_matches_dense_distribution(edges, monkeypatch):
    def compute_moments(num_draws: int):
        draws_pdf = attribution.sample_posterior(
            edges, Posterior(num_draws), ["segment"]
        ).toPandas()
        groups = draws_pdf.groupby(["segment", "channel"], dropna=False)
        assert all(sorted(group.draw) == list(range(num_draws)) for _, group in groups)
        metrics = groups[["p_conversion", "effect", "share"]]
        return metrics.mean().to_numpy(), metrics.std().to_numpy()

    dense_means, dense_stddevs = compute_moments(8_000)
    configure_tiling(monkeypatch, 10_000)
    tiled_means, tiled_stddevs = compute_moments(400)
    assert np.all(
        np.abs(tiled_means - dense_means) <= 4 * dense_stddevs / np.sqrt(400) + 1e-12
    )
    assert tiled_stddevs == pytest.approx(dense_stddevs, rel=0.2, abs=1e-12)


def test_tiled_channel_dominance_matches_posterior_draws(edges, monkeypatch):
    configure_tiling(monkeypatch, 10_000)
    posterior = Posterior(draws=20)
    draws = collect_by_key(
        attribution.sample_posterior(edges, posterior, ["segment"]),
        "segment",
        "channel",
        "draw",
    )
    effects = {
        c: np.array([draws[None, c, k].effect for k in range(20)])
        for c in ("a", "b", "unseen")
    }
    expected = [
        (None, a, b, np.mean(effects[a] > effects[b]))
        for a in effects
        for b in effects
        if a != b
    ]
    assert_rows_equal(
        attribution.channel_dominance(edges.repartition(3), posterior, ["segment"]),
        expected,
    )


def test_large_graph_posterior_converges_to_point_estimate_with_high_counts(
    table, monkeypatch
):
    monkeypatch.setattr(tiled_chains, "_TILES_PER_CORE", 0)
    weights = {f"keyword {k}": 1 + k % 5 for k in range(2_100)}
    transitions = []
    for channel, weight in weights.items():
        transitions += [
            ("Start", channel, weight * 10**13),
            (channel, "Conv", 10**13),
            (channel, "Null", 3 * 10**13),
        ]
    draws_df = attribution.sample_posterior(
        table(EDGE_SCHEMA, transitions), Posterior(draws=2)
    )
    actual = collect_by_key(draws_df, "channel", "draw")
    total_weight = sum(weights.values())
    expected = {
        (channel, draw): weight / total_weight
        for channel, weight in weights.items()
        for draw in range(2)
    }
    assert {key: row.effect for key, row in actual.items()} == pytest.approx(
        expected, rel=1e-4
    )
    assert sorted({row.p_conversion for row in actual.values()}) == pytest.approx(
        [0.25, 0.25], rel=1e-4
    )
