import random

import pytest

from tests.llm import brute_force
from tests.llm.samples import documents, make_edge_case_rows
from tests.support import assert_rows_equal
from tillwise.llm import collocations
from tillwise.llm.collocations import (
    SamplingSettings,
    frequent_phrases,
    top_collocations,
)
from tillwise.sources.tables import create_literal_df

SCHEMA = "lang string, text string"


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    words = [
        "a",
        "A",
        "b",
        "c",
        "É",
        "é",
        "z",
        "日本",
        "x y",
        "Once upon a time there was",
        "ad hoc",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?!"]
    texts = (
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(40))
        for _ in range(90)
    )
    rows = [(rng.choice(["en", "de", None, "und", ""]), text) for text in texts]
    return [
        *rows,
        rows[0],
        ("fr", "la " * 30),
        *(("en", text) for _, text in make_edge_case_rows()),
    ]


def test_ranked_phrases_match_brute_force(spark):
    result_df = top_collocations(
        documents(spark, make_corpus(), SCHEMA),
        25,
        6,
        sampling=SamplingSettings(0.5, 1.6, 1 << 12),
    )
    assert result_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert_rows_equal(result_df, brute_force.rank_collocations(make_corpus(), 6, 25))


@pytest.mark.parametrize(
    ("sampling", "passes_over_the_corpus"),
    [
        (SamplingSettings(1.0, 0, 1 << 16), {1}),
        (SamplingSettings(0.0, 0, 1 << 16), {5}),
        (SamplingSettings(0.1, 0, 128), {3, 4, 5}),
    ],
    ids=["perfect sample", "no sample", "poor sample and crowded sieve"],
)
def test_negative_border_expansion_finds_all_frequent_phrases(
    spark, monkeypatch, sampling, passes_over_the_corpus
):
    expansion_flags = []
    original_counting_pass = collocations._counting_pass

    def spy_counting_pass(texts, candidates, previous, *limits):
        expansion_flags.append(previous is not None)
        return original_counting_pass(texts, candidates, previous, *limits)

    monkeypatch.setattr(collocations, "_counting_pass", spy_counting_pass)
    monkeypatch.setattr(collocations, "_BYTES_AT_ONCE", 2_000)
    result_df = frequent_phrases(
        documents(spark, make_corpus(), SCHEMA), 6, sampling=sampling
    )
    counts = brute_force.count_phrases(make_corpus()).items()
    expected = [
        (lang, b" ".join(w).decode(), len(w), n)
        for (lang, w), n in counts
        if n >= 6 or not w
    ]
    assert_rows_equal(result_df, expected)
    assert expansion_flags[::-1].index(False) + 1 in passes_over_the_corpus


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    n_words = 10**14 + 1
    left_count = 3 * 10**12 + 7
    right_count = 10**11 + 3
    phrase_count = 10**11 - 1
    counts = [
        ("en", "", 0, n_words),
        ("en", "a", 1, left_count),
        ("en", "b", 1, right_count),
        ("en", "a b", 2, phrase_count),
    ]
    frequent_df = create_literal_df(
        spark, counts, "lang string, phrase string, words int, count long"
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: frequent_df)
    score = 1000 * phrase_count * n_words // (left_count * right_count)
    assert_rows_equal(
        top_collocations(frequent_df),
        [("en", 1, "a b", phrase_count, left_count, right_count, n_words, score)],
    )


@pytest.mark.parametrize("rows", [[], [("en", None), (None, " .\n")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert_rows_equal(top_collocations(documents(spark, rows, SCHEMA)), [])
