import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import is_close_to_percentile
from tests.support import assert_rows_equal, collect_by_key
from tillwise.jobs.attribution import EDGE_SCHEMA, attribute_journeys
from tillwise.operators import attribution, journeys, tiled_chains
from tillwise.plans.attribution import posterior_share_density
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.tables import table_path

# Worked example: transition counts for 25,000 journeys, from each state to each of TARGET_STATES.
TARGET_STATES = ("Social", "Display", "Search", "Email", "Direct", "Conv", "Null")
EXAMPLE_COUNTS = {
    "Start": (6984, 4046, 6533, 3029, 4408, 0, 0),
    "Social": (563, 755, 2006, 1466, 929, 150, 3331),
    "Display": (481, 303, 1212, 689, 780, 53, 2854),
    "Search": (503, 671, 1273, 1503, 1757, 758, 6411),
    "Email": (405, 330, 1091, 636, 1203, 455, 3904),
    "Direct": (264, 267, 761, 701, 630, 781, 6303),
}
# Expected results: last-touch share, Markov share, posterior median, 94% interval bounds, median removal effect.
EXAMPLE_RESULTS = {
    "Social": (0.068274920, 0.167926236, 0.1680, 0.1625, 0.1739, 0.2809),
    "Display": (0.024123805, 0.095078612, 0.0952, 0.0914, 0.0994, 0.1592),
    "Search": (0.345015931, 0.296811744, 0.2965, 0.2872, 0.3059, 0.4957),
    "Email": (0.207100592, 0.189691987, 0.1896, 0.1816, 0.1980, 0.3168),
    "Direct": (0.355484752, 0.250491422, 0.2504, 0.2404, 0.2601, 0.4187),
}


def generate_journeys(size: int = 300) -> list[tuple]:
    """Generate journeys with null segments, null and empty paths, null elements, loops and a late-appearing channel."""
    rng = random.Random(0)
    rows = []
    for i in range(size):
        channels = ["a", "a", "b", "B ", None, *(["late"] if i > size / 2 else [])]
        path = rng.choices(channels, k=rng.randrange(5)) if i % 25 else None
        started_at = datetime(2026, 1, 1) + timedelta(hours=i // 2 * 12)
        rows.append((i, rng.choice(["x", None]), started_at, path, rng.random() < 0.3))
    return rows


def count_journey_transitions(rows) -> Counter:
    return brute_force.count_transitions([row[3:] for row in rows])


def sample_posterior_shares(counts: Counter) -> tuple[list, np.ndarray, np.ndarray]:
    channels, matrix = brute_force.build_count_matrix(counts)
    effects = brute_force.sample_posterior_effects(matrix)
    return channels, effects / effects.sum(axis=1, keepdims=True), effects


@pytest.fixture
def edges_of(table):
    return lambda rows, *group_cols: journeys.transition_counts(
        table(SCHEMAS["journeys"], rows), group_cols
    )


def test_report_matches_worked_example(table):
    rows = [
        (src, dst, n)
        for src, counts in EXAMPLE_COUNTS.items()
        for dst, n in zip(TARGET_STATES, counts)
    ]
    edges = table(EDGE_SCHEMA, rows)
    report = collect_by_key(
        attribution.attribution_report(edges, attribution.sample_posterior(edges)),
        "channel",
    )
    for channel, expected in EXAMPLE_RESULTS.items():
        assert report[channel][1:3] == pytest.approx(expected[:2], abs=1e-8)
        assert report[channel][3:7] == pytest.approx(expected[2:], abs=0.001)
        assert report[channel].conv_credit_med == pytest.approx(
            2197 * report[channel].post_median
        )
    assert_rows_equal(attribution.conversion_probability(edges), [(2197 / 25_000,)])


def test_transition_counts_and_removal_effects_match_brute_force(edges_of):
    rows = generate_journeys()
    assert_rows_equal(
        edges_of(rows),
        [(*edge, n) for edge, n in count_journey_transitions(rows).items()],
    )
    actual = collect_by_key(
        attribution.removal_effects(edges_of(rows, "segment"), ["segment"]),
        "segment",
        "channel",
    )
    for segment in ("x", None):
        channels, matrix = brute_force.build_count_matrix(
            count_journey_transitions([r for r in rows if r[1] == segment])
        )
        effects = brute_force.removal_effects(
            matrix / matrix.sum(axis=1, keepdims=True)
        )
        assert [actual[segment, c].removal_effect for c in channels] == pytest.approx(
            effects
        )
        assert [actual[segment, c].share for c in channels] == pytest.approx(
            effects / effects.sum()
        )


def test_handles_segments_without_conversions_channels_or_credit(edges_of):
    paths = [
        ("never", ["a"], False),
        ("bare", [], True),
        ("aside", ["a", "a"], False),
        ("aside", None, True),
    ]
    edges = edges_of(
        [
            (i, segment, datetime(2026, 1, 1), *rest)
            for i, (segment, *rest) in enumerate(paths)
        ],
        "segment",
    )
    expected_effects = [
        ("never", "a", 1, 0.0, 0.0, None, None),
        ("aside", "a", 2, 0.5, 0.5, 0.0, None),
    ]
    assert_rows_equal(attribution.removal_effects(edges, ["segment"]), expected_effects)
    assert_rows_equal(
        journeys.last_touch(edges, ["segment"]),
        [("never", "a", 0, None), ("aside", "a", 0, 0.0)],
    )
    intervals = attribution.share_intervals(
        attribution.sample_posterior(edges, by=["segment"]), ["segment"]
    )
    assert_rows_equal(
        intervals.select("segment", "post_median"), [("never", 1.0), ("aside", 1.0)]
    )
    assert_rows_equal(attribution.channel_dominance(edges, by=["segment"]), [])


def test_intervals_and_dominance_match_large_independent_sample(edges_of):
    rows = generate_journeys()
    group_cols = ["segment"]
    edges = edges_of(rows, *group_cols)
    draws = attribution.sample_posterior(edges, by=group_cols)
    intervals = collect_by_key(
        attribution.share_intervals(draws, group_cols), *group_cols, "channel"
    )
    dominance = collect_by_key(
        attribution.channel_dominance(edges, by=group_cols),
        *group_cols,
        "channel_a",
        "channel_b",
    )
    assert len(dominance) == 2 * 4 * 3
    for segment in ("x", None):
        channels, shares, effects = sample_posterior_shares(
            count_journey_transitions([r for r in rows if r[1] == segment])
        )
        for i, channel in enumerate(channels):
            row = intervals[segment, channel]
            assert is_close_to_percentile(row.ci94_lo, shares[:, i], 3)
            assert is_close_to_percentile(row.post_median, shares[:, i], 50)
            assert is_close_to_percentile(row.ci94_hi, shares[:, i], 97)
            assert is_close_to_percentile(row.removal_effect_med, effects[:, i], 50)
            for j, other in enumerate(channels[:i]):
                probability = dominance[segment, channel, other].probability
                assert probability == pytest.approx(
                    (shares[:, i] > shares[:, j]).mean(), abs=0.035
                )
                assert probability + dominance[
                    segment, other, channel
                ].probability == pytest.approx(1)


def test_draws_depend_on_seed_but_not_partitioning(edges_of):
    edges = edges_of(generate_journeys())
    posterior = attribution.Posterior(draws=1_050, seed=1)
    draws = attribution.sample_posterior(edges, posterior).collect()
    assert sorted(row.draw for row in draws if row.channel == "a") == list(range(1_050))
    assert len({row.effect for row in draws}) == len(draws)
    assert set(
        attribution.sample_posterior(edges.repartition(5), posterior).collect()
    ) == set(draws)
    assert not set(
        attribution.sample_posterior(edges, attribution.Posterior(1_050)).collect()
    ) & set(draws)


@pytest.mark.usefixtures("any_group_size")
def test_earliest_journeys_give_wider_intervals_for_same_channels(table):
    rows = generate_journeys()
    df = table(SCHEMAS["journeys"], rows[::-1])
    actual = collect_by_key(
        attribution.interval_by_volume(df, ["started_at", "journey_id"], [41]),
        "volume",
        "channel",
    )
    early_counts = count_journey_transitions(rows[:41])
    early_counts["late", "Null"] = 0
    channels, shares, _ = sample_posterior_shares(early_counts)
    assert len(actual) == 2 * len(channels)
    for i, channel in enumerate(channels):
        row = actual["first_41", channel]
        assert (row.journeys, row.conversions) == (41, sum(r[4] for r in rows[:41]))
        assert is_close_to_percentile(row.median_pct, 100 * shares[:, i], 50)
        assert row.width_pct > actual["all", channel].width_pct


def test_report_job_writes_counts_without_identifiers(spark, table, folder):
    rows = generate_journeys()
    version = attribute_journeys(spark, table(SCHEMAS["journeys"], rows), folder)
    assert_rows_equal(
        version.read("transition_counts"),
        [(*edge, n) for edge, n in count_journey_transitions(rows).items()],
    )
    conversion_rate = np.mean([row[4] for row in rows])
    assert version.facts["observed_conversion_probability"] == pytest.approx(
        conversion_rate
    )
    assert version.facts["posterior_conversion_probability"] == pytest.approx(
        conversion_rate, abs=0.02
    )
    report = version.read("attribution").collect()
    expected = [(*row, row.post_median - row.last_touch) for row in report]
    assert_rows_equal(version.read("report"), expected)


def test_share_densities_integrate_to_one_and_match_posterior_mean(
    spark, table, folder
):
    rows = generate_journeys()
    table(SCHEMAS["journeys"], rows).write.parquet(table_path(folder, "journeys"))
    bins = posterior_share_density(spark, folder).toPandas()
    channels, shares, _ = sample_posterior_shares(count_journey_transitions(rows))
    for channel, sample in zip(channels, shares.T):
        channel_bins = bins[bins.channel == channel]
        mass = channel_bins.density * (channel_bins.bin_high - channel_bins.bin_low)
        assert (len(channel_bins), mass.sum()) == pytest.approx((60, 1))
        assert (
            mass * (channel_bins.bin_low + channel_bins.bin_high) / 2
        ).sum() == pytest.approx(sample.mean(), abs=0.003)


def test_tiled_solver_matches_dense_solver(table, monkeypatch):
    corner_cases = [
        (10**6, "never", None, ["a", "b", "a"], False),
        (10**6 + 1, "direct", None, [], True),
    ]
    edges = journeys.transition_counts(
        table(SCHEMAS["journeys"], generate_journeys() + corner_cases), ["segment"]
    )
    solvers = attribution.removal_effects, attribution.conversion_probability
    dense_results = [solve(edges, ["segment"]).collect() for solve in solvers]
    monkeypatch.setattr(attribution, "_DENSE_STATES", 1)
    monkeypatch.setattr(tiled_chains, "TILE_STATES", 2)
    for solve, expected in zip(solvers, dense_results):
        assert_rows_equal(solve(edges, ["segment"]), expected)


def test_large_graph_with_high_probability_cycle_matches_dense_solver(table):
    num_channels = 5_000
    rng = np.random.default_rng(0)
    counts = np.zeros((num_channels + 1, num_channels + 3))
    counts[0, 1 : num_channels + 1] = 1
    counts[
        np.repeat(np.arange(1, num_channels + 1), 6),
        rng.integers(1, num_channels + 1, 6 * num_channels),
    ] = 3
    counts[1:, -2], counts[1:, -1] = rng.integers(0, 2, num_channels), 2
    counts[7, 4_000] = counts[4_000, 7] = 10**6
    states = ["Start", *(f"keyword {i}" for i in range(num_channels)), "Conv", "Null"]
    edges = table(
        EDGE_SCHEMA,
        [
            (states[src], states[dst], int(counts[src, dst]))
            for src, dst in zip(*counts.nonzero())
        ],
    )
    actual = collect_by_key(attribution.removal_effects(edges), "channel")
    p_conversion, p_conversion_via_channel = (
        attribution._solve_absorption_probabilities(counts)
    )
    effects = [actual[channel].removal_effect for channel in states[1:-2]]
    assert effects == pytest.approx(p_conversion_via_channel / p_conversion, rel=1e-9)


def test_removal_effects_have_no_channel_limit(table):
    channels = [f"keyword {i}" for i in range(12_000)]
    edges = [
        edge
        for name in channels
        for edge in (("Start", name, 2), (name, "Conv", 1), (name, "Null", 1))
    ]
    effects = attribution.removal_effects(table(EDGE_SCHEMA, edges))
    assert_rows_equal(
        effects.selectExpr("channel", "12000 * removal_effect"),
        [(name, 1.0) for name in channels],
    )


def test_small_batches_produce_each_draw_exactly_once(table, monkeypatch):
    monkeypatch.setattr(attribution, "_WORK_PER_TASK", 50)
    edges = table(EDGE_SCHEMA, [("Start", "a", 2), ("a", "Conv", 1), ("a", "Null", 1)])
    draws = collect_by_key(
        attribution.sample_posterior(edges, attribution.Posterior(draws=30)), "draw"
    )
    assert sorted(draws) == list(range(30))
    assert len({row.p_conversion for row in draws.values()}) == 30
