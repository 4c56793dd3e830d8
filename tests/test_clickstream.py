import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import is_close_to_percentile
from tests.support import assert_rows_equal, collect_by_key, run_sql
from tillwise.jobs.attribution import (
    EDGE_SCHEMA,
    attribute_privately,
    count_behaviors,
    map_categories,
)
from tillwise.operators import behavior, item_graph, privacy, sessions
from tillwise.plans import clickstream, clickstream_sql
from tillwise.sources.schemas import SCHEMAS

EVENT_SCHEMA = SCHEMAS["web_events"]
CATEGORIES = {1: "x", 2: "x", 3: "y", 4: "z"}
START = datetime(2026, 1, 1, 23)


def generate_events(seed: int = 0) -> list[tuple]:
    """Generate events for a crawler with long sessions and several low-volume visitors.

    Includes tied timestamps, nulls, unrecognized event types and duplicate events.
    """
    rng = random.Random(seed)
    event_ids = rng.sample(range(10_000), 700)
    events = []
    for visitor, num_events in [
        (1, 300),
        (None, 10),
        *((v, rng.randint(1, 12)) for v in range(2, 30)),
    ]:
        event_time = START
        for _ in range(num_events):
            weights = [40, 40, 5, 1, 1] if visitor == 1 else [2, 5, 1, 1, 1]
            event_time += timedelta(
                seconds=rng.choices([0, 100, 1800, 1800.000001, 9000], weights)[0]
            )
            event_type = rng.choices(
                ["view", "addtocart", "transaction", "View"], [30, 5, 1, 3]
            )[0]
            item = rng.choice([None, 1, 2, 3, 4, rng.randint(5, 30)])
            events.append(
                (event_ids.pop(), event_time, visitor, event_type, item, None)
            )
    events += rng.choices(events, k=60)
    rng.shuffle(events)
    return events


def sessionize_events(events) -> list[list[tuple]]:
    sessionized = []
    for event in sorted(
        {e for e in events if e[2] is not None}, key=lambda e: (e[2], e[1], e[0])
    ):
        previous = sessionized[-1][-1] if sessionized else None
        if (
            not previous
            or previous[2] != event[2]
            or event[1] - previous[1] > timedelta(minutes=30)
        ):
            sessionized.append([])
        sessionized[-1].append(event)
    return sessionized


def expected_sessions(events) -> list[tuple]:
    rows = []
    for session in sessionize_events(events):
        (_, start, visitor, *_), type_counts = session[0], Counter(
            event[3] for event in session
        )
        counts = (
            len(session),
            type_counts["view"],
            type_counts["addtocart"],
            type_counts["transaction"],
        )
        rows.append((visitor, start, session[-1][1], *counts))
    return rows


def get_event_state(event, prior_events) -> str | None:
    viewed_items = [e[4] for e in prior_events if e[3] == "view"]
    if event[3] != "view":
        return "Add to Cart" if event[3] == "addtocart" else None
    if event[4] is not None and event[4] in viewed_items:
        return "Item Revisit"
    recent_categories = {
        CATEGORIES.get(item) for item in (event[4], *viewed_items[-1:])
    }
    if len(recent_categories) == 2 and None not in recent_categories:
        return "Category Explore"
    return "Deep Browse" if len(viewed_items) >= 2 else "Browse"


def before_purchase(session) -> tuple[list[tuple], bool]:
    types = [event[3] for event in session]
    return (
        (session[: types.index("transaction")], True)
        if "transaction" in types
        else (session, False)
    )


@pytest.fixture
def categories(table):
    return table("item_id bigint, category string", CATEGORIES.items())


def test_sessionize_matches_reference(table):
    events = generate_events()
    assert_rows_equal(
        sessions.sessionize(table(EVENT_SCHEMA, events)), expected_sessions(events)
    )


@pytest.mark.usefixtures("any_group_size")
@pytest.mark.parametrize("seed", [0, 1])
def test_states_and_journeys_match_reference(table, categories, seed):
    events = generate_events(seed)
    expected_states, expected_journeys = [], []
    for session in sessionize_events(events):
        key = session[0][2], session[0][1]
        labelled = [
            (event, get_event_state(event, session[:i]))
            for i, event in enumerate(session)
        ]
        expected_states += [
            (e[0], *key, CATEGORIES.get(e[4]), state) for e, state in labelled if state
        ]
        pre_purchase, converted = before_purchase(session)
        path = [state for _, state in labelled[: len(pre_purchase)] if state]
        expected_journeys.append(
            (*key, path[:19], converted, len(path) > 19, len(session))
        )
    assert any(row[4] for row in expected_journeys)
    session_events_df = sessions.session_events(table(EVENT_SCHEMA, events), categories)
    assert_rows_equal(behavior.behavior_states(session_events_df), expected_states)
    assert_rows_equal(behavior.behavior_journeys(session_events_df), expected_journeys)


def test_map_categories_keeps_latest_category_across_files(spark, folder):
    header = "item_id,changed_at,property_name,property_value\n"
    Path(folder, "1.csv").write_text(
        header + "1,2026-01-02,category,10\n1,2026-01-03,category,\n"
    )
    Path(folder, "2.csv").write_text(
        header
        + "1,2026-01-02,category,9\n1,2026-01-01,category,99\n2,2026-01-01,Category,5\n"
    )
    version = map_categories(
        spark, [f"{folder}/1.csv", f"{folder}/2.csv"], f"{folder}/out"
    )
    assert_rows_equal(version.read("categories"), [(1, "9", datetime(2026, 1, 2))])


def test_count_behaviors_reports_totals_and_drops_identifiers(
    spark, table, categories, folder
):
    events = generate_events()
    version = count_behaviors(spark, table(EVENT_SCHEMA, events), categories, folder)
    expected = expected_sessions(events)
    totals = [
        sum(row[3] for row in expected),
        len(expected),
        sum(row[6] > 0 for row in expected),
    ]
    assert list(version.facts.values()) == totals
    counts_df = version.read("transition_counts")
    assert counts_df.columns == ["src", "dst", "n"]
    assert sum(row.n for row in counts_df.collect() if row.src == "Start") == len(
        expected
    )


def assert_effects_match_counts(effects_by_state: dict, counts: Counter) -> None:
    counts.update({(state, "Null"): 0 for state in behavior.BEHAVIORS})
    states, matrix = brute_force.build_count_matrix(counts)
    assert set(effects_by_state) == set(states)
    for state, sample in zip(states, brute_force.sample_posterior_effects(matrix).T):
        assert is_close_to_percentile(effects_by_state[state].ci94_lo, sample, 3)
        assert is_close_to_percentile(
            effects_by_state[state].removal_effect_med, sample, 50
        )
        assert is_close_to_percentile(effects_by_state[state].ci94_hi, sample, 97)


def test_suppression_keeps_counts_equal_to_threshold(table):
    edges_df = table(EDGE_SCHEMA, [("Start", "Browse", 50), ("Browse", "Conv", 49)])
    assert_rows_equal(privacy.suppress_rare_edges(edges_df).select("n"), [(50,), (0,)])


def test_behavior_removal_effects_use_counts_after_suppression(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    edges = run_sql(data_dir, clickstream_sql.BEHAVIOR_TRANSITION_COUNTS).fetchall()
    counts = Counter({(src, dst): n for src, dst, n in edges if n >= 50})
    actual = collect_by_key(
        clickstream.behavior_removal_effects(spark, data_dir), "state"
    )
    assert_effects_match_counts(actual, counts)
    assert actual["Browse"].visits == sum(
        n for (_, dst), n in counts.items() if dst == "Browse"
    )


def test_behavior_dominance_matches_reference_posterior(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    edges = run_sql(data_dir, clickstream_sql.BEHAVIOR_TRANSITION_COUNTS).fetchall()
    states, matrix = brute_force.build_count_matrix(
        Counter({(a, b): n * (n >= 50) for a, b, n in edges})
    )
    effects = dict(zip(states, brute_force.sample_posterior_effects(matrix).T))
    expected = [
        (a, b, (effects[a] > effects[b]).mean())
        for a in states
        for b in states
        if a != b
    ]
    assert_rows_equal(
        clickstream.behavior_dominance(spark, data_dir), expected, rel=0.035
    )


def test_privacy_cost_is_negligible_until_noise_scale_approaches_counts(table):
    counts = Counter(
        {("Start", "Browse"): 9_000, ("Start", "Conv"): 900, ("Browse", "Conv"): 900}
    )
    counts["Browse", "Null"] = 8_100
    edges_df = table(EDGE_SCHEMA, [(*edge, n) for edge, n in counts.items()])
    actual = collect_by_key(
        privacy.privacy_cost(edges_df, seed=1, epsilons=[100, 0.001]),
        "epsilon",
        "state",
    )
    assert len(actual) == 10
    assert actual[100, "Browse"][2:] == pytest.approx((0.5, 0.5, 0), abs=0.005)
    assert max(abs(actual[0.001, state].shift) for state in behavior.BEHAVIORS) > 0.1


def test_noise_covers_all_possible_transitions_at_expected_scale(table):
    edges = [
        (src, dst, 100_000)
        for src in behavior.BEHAVIORS
        for dst in (*behavior.BEHAVIORS, "Null")
    ]
    released = collect_by_key(
        privacy.release_noisy_counts(table(EDGE_SCHEMA, edges), seed=1),
        "epsilon",
        "src",
        "dst",
    )
    assert len(released) == 84
    assert all(row.released == 0 or row.released >= 50 for row in released.values())
    assert any(released[0.05, "Start", dst].released for dst in behavior.BEHAVIORS)
    noise = [
        [
            (released[epsilon, src, dst].released - n) * epsilon / 20
            for src, dst, n in edges
        ]
        for epsilon in privacy.EPSILONS
    ]
    assert 0.6 < np.abs(noise).mean() < 1.4
    assert abs(np.corrcoef(noise)[0, 1]) < 0.6


def test_private_attribution_uses_released_counts_without_leaking_inputs(
    spark, table, folder
):
    true_counts = [
        ("Start", "Browse", 987_654_321),
        ("Browse", "Conv", 900),
        ("Browse", "Null", 5_000),
    ]
    # Dummy test value, not a real secret.
    seed = "correct-horse"
    version = attribute_privately(
        spark, table(EDGE_SCHEMA, true_counts), folder, seed=seed
    )
    released = version.read("released_counts").collect()
    effects_df = version.read("removal_effects")
    for epsilon in privacy.EPSILONS:
        counts = Counter(
            {
                (row.src, row.dst): row.released
                for row in released
                if row.epsilon == epsilon
            }
        )
        assert_effects_match_counts(
            collect_by_key(effects_df.filter(effects_df.epsilon == epsilon), "state"),
            counts,
        )
    output_bytes = b"".join(
        file.read_bytes() for file in Path(folder).rglob("*") if file.is_file()
    )
    assert seed.encode() not in output_bytes
    assert b"987654321" not in output_bytes
    unseeded_version = attribute_privately(
        spark, table(EDGE_SCHEMA, true_counts), folder
    )
    assert set(unseeded_version.read("released_counts").collect()) != set(released)


def assert_item_probabilities(table, events) -> None:
    journeys = [
        ([e[4] for e in pre_purchase if e[3] == "view"], converted)
        for pre_purchase, converted in map(before_purchase, sessionize_events(events))
    ]
    items, counts = brute_force.build_count_matrix(
        brute_force.count_transitions(journeys)
    )
    exact_probs = brute_force.compute_absorption_probabilities(
        counts / counts.sum(axis=1, keepdims=True)
    )
    transitions_df = item_graph.count_item_moves(
        sessions.session_events(table(EVENT_SCHEMA, events))
    )
    actual = collect_by_key(
        item_graph.item_conversion_probability(transitions_df), "item_id"
    )
    assert sorted(actual) == items
    assert [actual[item].visits for item in items] == list(counts.sum(axis=1)[1:])
    expected = np.where(exact_probs[1:] < 1e-13, 0, exact_probs[1:])
    assert [actual[item].p_conversion for item in items] == pytest.approx(
        expected, rel=1e-3, abs=0
    )


@pytest.mark.usefixtures("any_group_size")
def test_item_probabilities_match_dense_solver(table):
    assert_item_probabilities(table, generate_events())


def test_item_probabilities_handle_long_chains_and_short_cycles_from_bots(table):
    journeys = [
        (range(100, 400), True),
        (range(500, 700), False),
        ([1, 2] * 2_000 + [3], True),
        ([3, 4] * 1_500, False),
        ([8, 9] * 1_000, False),
        ([7, 1, 8], False),
        ([7, 100, 500], False),
    ]
    events = []
    for visitor, (items, converted) in enumerate(journeys):
        steps = [("view", item) for item in items] + [("transaction", None)] * converted
        events += [
            (len(events) + i, START, visitor, *step, None)
            for i, step in enumerate(steps)
        ]
    assert_item_probabilities(table, events)


def test_node_elimination_preserves_item_probabilities(table, monkeypatch):
    monkeypatch.setattr(item_graph, "_BLOCK_ITEMS", 60)
    rng, events = random.Random(1), []
    for visitor in range(3):
        item = rng.randrange(100)
        for _ in range(3_000):
            item = (item + rng.choice([-1, 0, 1, 1, 2])) % 100
            events.append((len(events), START, visitor, "view", item, None))
        events.append(
            (
                len(events),
                START,
                visitor,
                "transaction" if visitor else "wishlist",
                None,
                None,
            )
        )
    assert_item_probabilities(table, events)


def test_large_cycles_and_chains_converge_in_few_passes(table):
    edges, expected = [], {}
    for first, size, repeats in [
        (0, 2_500, 200),
        (10**5, 20_000, 200),
        (2 * 10**5, 2_500, 1),
        (3 * 10**5, 20_000, 1),
    ]:
        # Four sessions each traverse the items `repeats` times, then one of them converts.
        last = first + size - 1
        edges += [
            (None, first, 4),
            *((item, item + 1, 4 * repeats) for item in range(first, last)),
            (last, None, 1),
        ]
        edges += [(last, first, 4 * (repeats - 1))] * (repeats > 1)
        expected |= dict.fromkeys(range(first, last + 1), 4 * repeats)
    actual = item_graph.item_conversion_probability(
        table("src long, dst long, n long", edges), max_passes=6
    )
    assert_rows_equal(
        actual, [(item, visits, 0.25) for item, visits in expected.items()], rel=2.5e-4
    )


def test_item_probabilities_are_empty_for_empty_input(table):
    transitions_df = item_graph.count_item_moves(
        sessions.session_events(table(EVENT_SCHEMA, []))
    )
    assert_rows_equal(item_graph.item_conversion_probability(transitions_df), [])
