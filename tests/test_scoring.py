import json
import math
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.support import NAN, assert_rows_equal, collect_by_key
from tillwise.errors import DataError
from tillwise.jobs import scoring as jobs
from tillwise.models.model import Model
from tillwise.models.registry import RegisteredModel, Registry
from tillwise.operators import latency, scoring
from tillwise.plans.customers import FEATURES
from tillwise.plans.training import register_churn_model
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.tables import load_table

MODEL = Model.scorecard({"a": 1.0, "b": -2.0}, intercept=0.0)
CUSTOMER_SCHEMA = (
    "b double, customer_id bigint, snapshot_date date, a double, segment string"
)
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


@pytest.fixture
def registry(spark, folder) -> str:
    Registry(spark, f"{folder}/registry").register(MODEL)
    return f"{folder}/registry"


def make_request(features: str, customer_id: str = '"c_1"') -> str:
    return f'{{"customer_id": {customer_id}, "features": {features}}}'


def test_route_scores_selects_model_by_tenure_without_fallback(table):
    rows = [
        (90.0, 0.9, 0.1),
        (90.5, 0.9, 0.1),
        (NAN, 0.9, 0.1),
        (None, 0.9, 0.1),
        (1.0, NAN, 0.1),
    ]
    routed_df = scoring.route_scores(
        table("tenure_days double, a double, b double", rows), "a", "b"
    )
    expected = [("cold_start", 0.9), *[("primary", 0.1)] * 3, ("cold_start", None)]
    assert_rows_equal(routed_df.select("route", "score"), expected)


def test_validate_requests_assigns_first_matching_status(table):
    valid_body = make_request('{"b": 2, "a": 1.5e0}')
    # Synthetic request bodies keyed by expected status; most are intentionally invalid.
    bodies_by_status = {
        "malformed": [
            None,
            "",
            "[]",
            "7",
            json.dumps(valid_body),
            valid_body[:-1],
            valid_body.replace('"', "'"),
        ]
        + [valid_body + suffix for suffix in (" x", valid_body, "]", ", {}", ',"0"]')]
        + [
            make_request('{"a": NaN, "b": 1}'),
            make_request('{"a": 01, "b": 1}'),
            make_request('{"a": 1, "b": 1,}'),
        ],
        "bad_id": [
            "{}",
            make_request("[]", "7"),
            make_request("{}", '""'),
            make_request("{}", "null"),
        ],
        "bad_features": [
            '{"customer_id": "c"}',
            make_request("[1, 2]"),
            make_request("null"),
            make_request('"{}"'),
        ]
        + [
            make_request(f'{{"a": 1, "b": {value}}}')
            for value in ('"2"', "null", "true", "[2]", "{}")
        ],
        "mismatch": [
            make_request("{}"),
            make_request('{"A": 1, "b": 2}'),
            make_request('{"a": 1, "b": 2, "c": 3}'),
        ],
        "ok": [
            valid_body,
            f" \n{valid_body}\t",
            make_request('{"a": "x", "b": 2, "a": 1.5}', '5, "customer_id": "c"'),
        ],
    }
    rows = [
        (status, body) for status, bodies in bodies_by_status.items() for body in bodies
    ]
    validated = scoring.validate_requests(
        table("expected string, body string", rows), ["a", "b"]
    ).collect()
    assert [
        (row.body, row.status) for row in validated if row.status != row.expected
    ] == []
    details = [
        (row.missing_names, row.unexpected_names, row.feature_values)
        for row in validated
    ]
    assert details[-6:-3] == [
        (["a", "b"], [], None),
        (["a"], ["A"], None),
        ([], ["c"], None),
    ]
    assert details[-3:] == [([], [], [1.5, 2.0])] * 3
    assert details[:-6] == [(None, None, None)] * (len(rows) - 6)


def test_extreme_request_values_score_zero_or_one(table):
    values = [
        ("1e999", "0"),
        ("-1e999", "0"),
        ("1e999", "1e999"),
        ("1" + "0" * 60, "0"),
        ("0", '"x"'),
    ]
    bodies = [(make_request(f'{{"a": {a}, "b": {b}}}'),) for a, b in values]
    responses_df = RegisteredModel("model_v1", MODEL).answer(
        table("body string", bodies)
    )
    assert [row.churn_score for row in responses_df.collect()] == [
        1.0,
        0.0,
        0.0,
        1.0,
        None,
    ]


def test_registry_orders_versions_numerically_and_ignores_incomplete_versions(
    spark, folder
):
    registry = Registry(spark, folder)
    with pytest.raises(FileNotFoundError):
        registry.load()
    for version_number in range(1, 11):
        registry.register(Model.scorecard({"a": version_number}, 0.0))
    MODEL.save(spark, f"{folder}/model_v11")
    assert registry.load().version == "model_v10"
    assert registry.load("model_v9").model.estimator.weights == (9.0,)
    with pytest.raises(FileNotFoundError):
        registry.load("model_v11")


def test_retraining_on_same_data_is_reproducible(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    versions = collect_by_key(register_churn_model(spark, data_dir), "model_version")
    labeled_df = load_table(spark, data_dir, "customer_months").where(
        "churn_label_180d IN (0, 1)"
    )
    labeled_df = labeled_df.distinct().dropna(subset=FEATURES).toPandas()
    x = labeled_df[list(FEATURES)].to_numpy()
    y = labeled_df.churn_label_180d.to_numpy()
    x = brute_force.standardise(x, x)
    reference_auc = brute_force.roc_auc(
        y, x @ brute_force.logistic(x, y, np.ones(len(y)))[1:]
    )
    holdout_size = math.ceil(len(y) / 4)
    metrics = round(y.mean(), 4), pytest.approx(reference_auc, abs=0.05)
    expected = (list(FEATURES), len(y) - holdout_size, holdout_size, *metrics)
    assert versions["model_v1"][1:] == versions["model_v2"][1:] == expected


def test_batch_scoring_reads_csv_and_skips_incomplete_rows(spark, registry, folder):
    Path(folder, "in.csv").write_text(
        "b,extra,customer_id,a\n0,x,c_1,1\n0,x,c_1,1\n,x,c_2,1\nNaN,x,c_3,1\n"
    )
    version = jobs.batch_score(spark, f"{folder}/in.csv", f"{folder}/out", registry)
    scores_df = version.read("scores")
    assert_rows_equal(scores_df.drop("scored_at"), [("c_1", 0.7311, "model_v1")] * 2)
    ((scored_at,),) = scores_df.select("scored_at").distinct().collect()
    assert abs((datetime.now() - scored_at).total_seconds()) < 600
    assert version.facts == {"model_version": "model_v1", "set_aside": 2}


def test_batch_scoring_reports_missing_columns(spark, table, registry, folder):
    with pytest.raises(DataError, match="absent: customer_id, b"):
        jobs.batch_score(spark, table("a double", []), f"{folder}/out", registry)


def test_explain_scores_skips_duplicate_and_incomplete_rows(
    spark, table, registry, folder
):
    rows = [
        (0.0, 1, JANUARY, 1.0, "x"),
        (2.0, 2, JANUARY, 3.0, None),
        (NAN, 3, JANUARY, 9.0, "x"),
    ]
    customers_df = table(CUSTOMER_SCHEMA, rows + rows[:1])
    version = jobs.explain_scores(
        spark, customers_df, f"{folder}/out", registry, by=["segment"]
    )
    assert_rows_equal(
        version.read("contributions"),
        [(1, JANUARY, 0.0, -1.0, 2.0), (2, JANUARY, 0.0, 1.0, -2.0)],
    )
    assert_rows_equal(
        version.read("importance").where("rank = 1"),
        [("x", "b", 2.0, 1), (None, "b", 2.0, 1)],
    )


def test_current_score_is_updated_only_by_newer_snapshot(
    spark, table, registry, folder
):
    batches = [
        [
            (0.0, 1, FEBRUARY, 0.0, None),
            (0.0, 2, JANUARY, 0.0, None),
            (0.0, 3, JANUARY, 0.0, None),
        ],
        [
            (0.0, 1, JANUARY, 1.0, None),
            (0.0, 2, FEBRUARY, 1.0, None),
            (NAN, 3, FEBRUARY, 1.0, None),
        ]
        * 2,
        [(0.0, 1, FEBRUARY, 9.0, None)],
    ]
    for run_id, rows in enumerate(batches, 1):
        scores_table = jobs.update_current_scores(
            spark, table(CUSTOMER_SCHEMA, rows), run_id, f"{folder}/out", registry
        )
    assert_rows_equal(
        scores_table.read(),
        [(1, FEBRUARY, 0.5, 1), (2, FEBRUARY, 0.7311, 2), (3, JANUARY, 0.5, 1)],
    )


@pytest.mark.usefixtures("any_group_size")
def test_target_list_selects_top_decile_of_latest_snapshot(
    spark, table, registry, folder
):
    rows = [
        (0.0, i, FEBRUARY, float(i >= 15) + i * 1e-7, ["s", "", None][i % 3])
        for i in range(21)
    ] * 2
    rows += [(0.0, 50, JANUARY, 9.0, "s"), (None, 51, FEBRUARY, 9.0, "s")]
    version = jobs.export_target_list(
        spark, table(CUSTOMER_SCHEMA, rows), f"{folder}/out", registry
    )
    assert_rows_equal(
        version.read("targets"),
        [(15, 1, 0.7311, "s"), (16, 2, 0.7311, ""), (17, 3, 0.7311, None)],
    )
    assert_rows_equal(
        version.read("export").drop("segment"),
        version.read("targets").drop("segment").collect(),
    )


@pytest.fixture
def request_log(table):
    latencies = np.random.default_rng(0).lognormal(2, 1, 30_000).round(2)
    rows = [
        (i, datetime(2026, 6, 1 + i % 2), None, None, ms)
        for i, ms in enumerate(latencies)
    ]
    missing_latency_rows = [
        (-1, datetime(2026, 6, 3), "x", None, NAN),
        (-2, datetime(2026, 6, 3), "x", None, None),
    ]
    return (
        table(SCHEMAS["score_requests"], rows + rows[:500] + missing_latency_rows),
        latencies,
    )


def test_exact_latency_percentiles_are_not_interpolated(request_log):
    requests_df, latencies = request_log
    sorted_latencies = np.sort(latencies)
    mean = latencies.mean()
    expected = (
        None,
        30_000,
        mean,
        *sorted_latencies[[15_000, 28_500, 29_700, -1]],
        1000 / mean,
    )
    assert_rows_equal(latency.latency_summary(requests_df, ["caller"]), [expected])


def test_approximate_latency_percentiles_are_within_rank_error(request_log):
    requests_df, latencies = request_log
    actual = collect_by_key(latency.approximate_daily_latency(requests_df), "period")
    latencies_by_period = {
        "all": latencies,
        "2026-06-01": latencies[::2],
        "2026-06-02": latencies[1::2],
    }
    assert set(actual) == set(latencies_by_period)
    for period, period_latencies in latencies_by_period.items():
        assert (actual[period].n, actual[period].max_ms) == (
            len(period_latencies),
            period_latencies.max(),
        )
        for p in latency.PERCENTILES:
            low, high = np.percentile(period_latencies, [p - 0.05, p + 0.05])
            assert low <= actual[period][f"p{p}_ms"] <= high


def test_hourly_latency_budget_breach_is_based_on_p99(table):
    latencies_by_hour = {
        0: [50.0] * 99 + [51.0],
        1: [50.0] * 100 + [51.0],
        2: [51.0],
        3: [50.0],
    }
    rows = [
        (1000 * hour + i, datetime(2026, 6, 1, hour, 59), None, None, ms)
        for hour, latencies in latencies_by_hour.items()
        for i, ms in enumerate(latencies)
    ]
    actual = latency.hourly_latency_budget(
        table(SCHEMAS["score_requests"], rows)
    ).collect()
    assert {row.hour_start.hour for row in actual if row.breached} == {0, 2}
