"""Tests for table-backed vocabularies and the wide linear models fitted on them."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter

from tests import brute_force
from tests.support import assert_rows_equal, collect_by_key
from tillwise.jobs.training import train_event_classifier
from tillwise.models import wide_linear
from tillwise.models.contract import FeatureContract
from tillwise.models.model import Model, TrainingSet
from tillwise.models.settings import ModelSettings
from tillwise.models.vocabulary import Vocabulary
from tillwise.operators.skew import BROADCAST_BYTES
from tillwise.session import session_settings
from tillwise.sources.tables import load_table

NO_BROADCAST_CONF = {BROADCAST_BYTES: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.usefixtures("any_group_size")
def test_vocabulary_orders_by_feature_and_value_and_imputes_first_mode(table):
    schema = "word string, number bigint, nothing string"
    big = 2**60
    words = ["b", "é", "B", "b ", "", "😀", "￮", None]
    numbers = [10, 9, big + 1, big, -5, 10, 9, None]
    vocabulary = Vocabulary.fit(
        table(schema, zip(words, numbers, [None] * 8)), ["word", "nothing", "number"]
    )
    assert (vocabulary.fills, vocabulary.sizes) == (("", None, "9"), (7, 0, 5))
    expected_values = [*sorted(words[:-1]), *map(str, sorted(set(numbers[:-1])))]
    assert_rows_equal(
        vocabulary.table.select("position", "value"), enumerate(expected_values)
    )
    scoring_df = table(
        schema, [(None, None, None), ("new", 10, "new"), ("new", 11, None)]
    )
    assert_rows_equal(
        vocabulary.encode(scoring_df).select("positions"), [([0, 8],), ([9],), ([],)]
    )


def test_high_cardinality_vocabulary_round_trips_without_inlining_or_broadcast(
    spark, folder
):
    df = spark.range(1_500_000).selectExpr("IF(id < 1000000, id, 7) AS user")
    with session_settings(spark, NO_BROADCAST_CONF):
        metadata = Vocabulary.fit(df, ["user"]).save(folder)
        encoded_df = Vocabulary.load(spark, folder, metadata).encode(df)
        assert encoded_df.where("positions = array(user)").count() == 1_500_000
        plan = encoded_df._jdf.queryExecution().executedPlan().toString()
    assert metadata == {"features": ("user",), "fills": ("7",), "sizes": (1_000_000,)}
    assert len(plan) < 5_000 and "Broadcast" not in plan


def test_click_encoding_and_probabilities_match_reference_fit(spark, data_root, folder):
    clicks = load_table(spark, f"{data_root}/sf0.001", "ad_clicks")
    run = train_event_classifier(spark, clicks, "click_conversion", folder)
    rows = run.read("predictions").toPandas()
    features = ["channel", "campaign_id", "user_id"]
    assert list(rows) == [
        *features,
        "click_time",
        "split",
        "actual",
        "positions",
        "probability",
    ]
    input_rows = clicks.selectExpr(
        *features, "click_time", "int(conversion_time IS NOT NULL)"
    ).collect()
    assert_rows_equal(
        run.read("predictions").select(*features, "click_time", "actual"), input_rows
    )

    is_train = (rows.click_time < "2026-05-01").to_numpy()
    y = rows.actual.to_numpy()
    assert ((rows.split == "train") == is_train).all()
    imputed = (rows[name].fillna(rows[name][is_train].mode()[0]) for name in features)
    x = np.hstack(
        [
            pd.get_dummies(pd.Categorical(col, sorted(set(col[is_train]))))
            for col in imputed
        ]
    )
    assert [list(np.flatnonzero(row)) for row in x] == list(map(list, rows.positions))
    weights = (is_train.sum() / 2 / np.bincount(y[is_train]))[y[is_train]]
    beta = brute_force.logistic(x[is_train].astype(float), y[is_train], weights)
    assert (
        np.abs(rows.probability - 1 / (1 + np.exp(-beta[0] - x @ beta[1:]))).max()
        < 0.002
    )

    metrics = collect_by_key(run.read("metrics"), "model")
    expected_auc = brute_force.roc_auc(y[~is_train], rows.probability[~is_train])
    assert (metrics["prior"].roc_auc, metrics["logistic"].roc_auc) == pytest.approx(
        (0.5, expected_auc)
    )
    rescored = Model.load(spark, run.path).predict(run.read("predictions"))
    assert rescored.where("score <> probability").isEmpty()


def test_sharded_fit_converges_without_writes_between_newton_steps(table, monkeypatch):
    rng = np.random.default_rng(3)
    shops = rng.integers(0, 5, 300)
    users = rng.zipf(1.3, 300) % 60
    amounts = rng.random(300)
    y = (rng.random(300) < (1 + shops + users % 3 + 2 * amounts) / 10).astype(int)
    schema = "id int, amount double, shop int, user int, y int"
    df = table(
        schema,
        zip(range(300), *(column.tolist() for column in (amounts, shops, users, y))),
    )
    contract = FeatureContract(
        "y", ("amount",), ("shop", "nothing", "user"), identifier_columns=("id",)
    )
    df = df.selectExpr("*", "string(NULL) AS nothing")
    training_set = TrainingSet(df, contract, listed=None)

    calls = []
    write = DataFrameWriter.parquet
    step = wide_linear._newton_step
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *args: calls.append("w") or write(*args)
    )
    monkeypatch.setattr(
        wide_linear, "_newton_step", lambda *args: calls.append("s") or step(*args)
    )
    monkeypatch.setattr(wide_linear, "_SHARD_ROWS", (100, 100))
    model = training_set.fit(ModelSettings("logistic"))
    assert set("".join(calls).strip("w")) == {"s"}

    x = np.column_stack(
        [
            (amounts - amounts.mean()) / amounts.std(),
            *map(pd.get_dummies, (shops, users)),
        ]
    )
    beta = brute_force.logistic(x, y, np.ones(300))
    scores = [row.score for row in model.predict(df).orderBy("id").collect()]
    assert scores == pytest.approx(1 / (1 + np.exp(-beta[0] - x @ beta[1:])), abs=1e-3)
