import math

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import documents
from tests.support import NAN, assert_rows_equal
from tillwise.llm.hard_negatives import (
    MiningSettings,
    mine_hard_negatives,
    quantize_embeddings,
    threshold_join,
)

SCHEMA = "vec_id long, label int, embedding array<double>"


def mined(spark, rows: list[tuple], settings: MiningSettings = MiningSettings()):
    quantized_df = quantize_embeddings(documents(spark, rows, SCHEMA), scale=1)
    return mine_hard_negatives(
        quantized_df, quantized_df.filter("vec_id % 10 = 0"), settings
    )


@pytest.mark.parametrize("density", [1.0, 0.05])
def test_threshold_join_keeps_all_matches_and_prunes_most_pairs(density):
    rng = np.random.default_rng(0)
    vectors = np.rint(
        rng.normal(0, 40, (2_000, 70)) * (rng.random((2_000, 70)) < density)
    )
    scores = vectors[:50] @ vectors.T
    thresholds = np.maximum(np.sort(scores)[:, -5], 1)
    candidates = dict(threshold_join(vectors[:50], thresholds, vectors))
    assert all(
        set(np.flatnonzero(scores[k] >= thresholds[k])) <= set(candidates[k])
        for k in range(50)
    )
    assert sum(map(len, candidates.values())) < scores.size / 5


def test_triplets_match_brute_force(spark):
    rng = np.random.default_rng(1)
    # Low-dimensional vectors with small components produce many ties, duplicates and non-positive scores.
    rows = [
        (k, int(rng.integers(4)), rng.integers(-2, 4, 3).tolist()) for k in range(200)
    ]
    rows += [(k, k % 2, [3, 3, 1]) for k in range(200, 300)]
    rows += [
        (300, 1, [0, 0, 0]),
        (310, 2, []),
        (320, 3, [2]),
        (321, 0, [1, 1, 1, 9]),
        (330, 9, [1, 2, 3]),
    ]
    rows += [
        (340, 8, [1, 0, 0]),
        (341, 8, [0, 1, 0]),
        (342, 8, [-1, 0, 0]),
        (-10, 0, [2, 1, 3]),
    ]
    rows += [
        (350, 7, [2**30, 1]),
        (351, 7, [2**30, 0]),
        (352, 6, [2**29, 1]),
        (353, 6, [2**29, 2]),
    ]
    invalid_rows = [(400, None, [1, 1, 1]), (410, 1, None), (None, 1, [3, 3, 3])]
    invalid_rows += [
        (420 + 10 * k, 1, [3, 3, value])
        for k, value in enumerate([None, NAN, math.inf, -math.inf])
    ]
    valid_rows = [
        (k, label, [x + 0.5 for x in vector]) for k, label, vector in rows + rows[:31]
    ]
    assert_rows_equal(
        mined(spark, valid_rows + invalid_rows, MiningSettings(block_values=80)),
        brute_force.find_hard_negatives(rows, 10),
    )


def test_empty_input_returns_no_triplets(spark):
    assert_rows_equal(mined(spark, []), [])


def test_score_overflow_raises(spark):
    with pytest.raises(Exception, match="too long for exact scores"):
        mined(spark, [(0, 1, [2.0**31]), (1, 1, [2.0**31])])
