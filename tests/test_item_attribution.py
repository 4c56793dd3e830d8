import random
from datetime import datetime

import pytest

from tests import brute_force
from tests.support import assert_rows_equal, collect_by_key
from tillwise.jobs.attribution import attribute_items
from tillwise.operators import item_attribution
from tillwise.operators.item_attribution import item_removal_effects
from tillwise.session import ROWS_PER_TASK, session_settings
from tillwise.sources.schemas import SCHEMAS

TRANSITION_SCHEMA = "src long, dst long, n long"


def assert_item_removal_effects(spark, table, folder, journeys) -> None:
    events = []
    for visitor, (items, converted) in enumerate(journeys):
        steps = [
            ("wishlist", 1),
            *(("view", item) for item in items),
            *[("transaction", None)] * converted,
        ]
        events += [
            (len(events) + i, datetime(2026, 1, 1), visitor, *s, None)
            for i, s in enumerate(steps)
        ]
    version = attribute_items(
        spark, table(SCHEMAS["web_events"], events + events[:50]), folder
    )
    edges = brute_force.count_transitions(journeys)
    assert_rows_equal(
        version.read("transition_counts"),
        [(str(a), str(b), n) for (a, b), n in edges.items()],
    )

    items, counts = brute_force.build_count_matrix(edges)
    effects = brute_force.removal_effects(counts / counts.sum(axis=1, keepdims=True))
    effects[effects < 1e-11] = 0
    actual = collect_by_key(version.read("attribution"), "item_id")
    assert sorted(actual) == items
    assert [actual[item][1:3] for item in items] == list(
        zip(counts[1:].sum(axis=1), counts[1:, -2])
    )
    assert [actual[item].removal_effect for item in items] == pytest.approx(
        effects, rel=0.01, abs=0
    )
    assert [actual[item].share for item in items] == pytest.approx(
        effects / effects.sum(), rel=0.01, abs=0
    )


def test_removal_effects_match_reference_with_skewed_item_popularity(
    spark, table, folder
):
    rng = random.Random(0)
    journeys = [([], True), ([], False), ([900, 901, 900], False)]
    for _ in range(1_500):
        path = []
        while not path or rng.random() < 0.65:
            is_revisit = path and rng.random() < 0.35
            path.append(
                rng.choice(path) if is_revisit else int(200 * rng.random() ** 4)
            )
        journeys.append((path, rng.random() < 0.1))
    assert_item_removal_effects(spark, table, folder, journeys)


def test_only_most_visited_item_needs_long_walk_for_typical_traffic(
    spark, table, folder, monkeypatch
):
    walk_origins = set()
    original_follow = item_attribution._follow

    def follow_spy(walks, strides):
        walk_origins.update(row.origin for row in walks.select("origin").collect())
        return original_follow(walks, strides)

    monkeypatch.setattr(item_attribution, "_follow", follow_spy)
    rng = random.Random(1)
    paths = (
        rng.choices(range(150), [15] + [1] * 149, k=rng.randint(1, 4))
        for _ in range(1_500)
    )
    journeys = [(path, rng.random() < 0.2) for path in paths]
    with session_settings(spark, {ROWS_PER_TASK: "200"}):
        assert_item_removal_effects(spark, table, folder, journeys)
    assert walk_origins == {0}


def test_removal_effects_handle_cycles_and_chains_from_bots(
    spark, table, folder, monkeypatch
):
    monkeypatch.setattr(item_attribution, "_SHORT_CORRIDOR", 100)
    journeys = [
        ([7, *range(100, 200), 7], True),
        ([*range(300, 340)] * 20, True),
        ([3, *[1, 2] * 1_000, 3], True),
        ([8, 9] * 500, False),
        ([7, 1, 8], False),
        ([150, 310], False),
    ]
    assert_item_removal_effects(spark, table, folder, journeys)


@pytest.mark.parametrize(
    ("moves", "expected"),
    [
        ([], []),
        ([(None, 1, 2)], [(1, 2, 0, None, None)]),
        ([(None, 1, 2), (None, None, 1)], [(1, 2, 0, 0.0, None)]),
    ],
    ids=["no events", "no purchase", "no purchase after a view"],
)
def test_effects_and_shares_are_null_when_denominator_is_zero(table, moves, expected):
    assert_rows_equal(item_removal_effects(table(TRANSITION_SCHEMA, moves)), expected)
