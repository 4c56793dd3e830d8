from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import documents
from tests.llm.test_packing import EDGE_CASE_FRAGMENTS, make_corpus
from tests.support import assert_rows_equal
from tillwise.llm import tokenizing
from tillwise.llm.packing import TOKEN_ID_DTYPE, assemble_sequences
from tillwise.llm.packing_plan import (
    best_fit,
    enumerate_exact_patterns,
    fit_repeats,
    plan_sequences,
)
from tillwise.llm.pattern_packing import pack_by_patterns
from tillwise.llm.queries import WORD_TOKENIZER_FILE, tokenizer_path

TEXT_FRAGMENTS = [
    *EDGE_CASE_FRAGMENTS,
    *"0ÉÿßİΣ×÷ö\x00",
    "</w>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]
histograms = st.lists(st.integers(0, 6), min_size=1, max_size=24).map(
    lambda counts: np.array([0, *counts])
)


@pytest.fixture(scope="module")
def loaded():
    return tokenizing.load_tokenizer(tokenizer_path(WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder(loaded):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "_REMEMBERED_BYTES", 5_000)
        yield tokenizing.create_batch_tokenizer(*loaded)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS + [" "] * 12), max_size=40).map(
            "".join
        ),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(loaded, encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [loaded[0].encode(text, add_special_tokens=False).ids for text in texts]
    assert isinstance(encoder, tokenizing.WordTokenizer)
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(histograms)
def test_plan_assigns_every_piece_once_within_capacity(histogram):
    capacity = len(histogram) - 1
    plan = plan_sequences(histogram)
    assigned_counts = Counter(
        length for pattern in plan.elements() for length in pattern
    )
    assert assigned_counts == Counter(dict(enumerate(histogram)))
    assert all(0 < sum(pattern) <= capacity for pattern in plan)

    triples = combinations_with_replacement([*np.flatnonzero(histogram)[::-1], 0], 3)
    assert sorted(map(tuple, enumerate_exact_patterns(histogram))) == sorted(
        t for t in triples if sum(t) == capacity
    )


@settings(deadline=None, derandomize=True, database=None)
@given(histograms)
def test_histogram_best_fit_matches_per_piece_best_fit(histogram):
    capacity = len(histogram) - 1
    bin_loads = [0] * histogram.sum()
    for length in np.repeat(np.arange(capacity + 1), histogram)[::-1]:
        bin_loads[
            bin_loads.index(
                max(load for load in bin_loads if load + length <= capacity)
            )
        ] += length
    assert sorted(map(sum, best_fit(histogram.tolist()).elements())) == sorted(
        filter(None, bin_loads)
    )


def test_repeat_counts_satisfy_least_squares_optimality_conditions():
    histogram = np.bincount(
        np.random.default_rng(0).integers(10, 50, 5_000), minlength=65
    )
    patterns = enumerate_exact_patterns(histogram)
    active_patterns, repeats = fit_repeats(patterns, histogram)
    weighted_residual = (
        np.arange(65)
        / 65
        * (histogram - np.bincount(active_patterns.ravel(), repeats.repeat(3), 65))
    )
    assert repeats.min() > 0 and np.abs(weighted_residual).max() > 1
    assert (
        weighted_residual[patterns].sum(axis=1).max() < 0.06
        and np.abs(weighted_residual[active_patterns].sum(axis=1)).max() < 0.01
    )


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = np.bincount(
        np.random.default_rng(0).integers(500, 900, 100_000), minlength=2049
    )
    assert (
        plan_sequences(histogram).total() < 0.95 * best_fit(histogram.tolist()).total()
    )


def test_packs_every_token_once_without_gaps(spark, loaded):
    rows, expected = [*make_corpus(), *[(7, "the same short row")] * 150], []
    for doc_id, text in rows:
        ids = np.array(
            [*loaded[0].encode(text or "", add_special_tokens=False).ids, 7],
            TOKEN_ID_DTYPE,
        )
        chunks = enumerate(np.split(ids, range(128, len(ids), 128)))
        expected += [
            (doc_id, k, 128 * k, len(chunk), chunk.tobytes()) for k, chunk in chunks
        ]
    pieces = pack_by_patterns(
        documents(spark, rows), tokenizer_path(WORD_TOKENIZER_FILE), 128, end_id=7
    )
    assert_rows_equal(pieces.drop("sequence_id", "offset"), expected)

    sequences = defaultdict(list)
    for piece in pieces.orderBy("offset").collect():
        sequences[piece.sequence_id].append(piece)
    for chunks in sequences.values():
        *offsets, n_tokens = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and n_tokens <= 128
    assert sorted(sequences) == list(range(assemble_sequences(pieces, 128).count()))
    assert len(sequences) < 1.02 * sum(piece[3] for piece in expected) / 128


def test_empty_input_returns_no_pieces(spark):
    assert_rows_equal(
        pack_by_patterns(documents(spark, []), tokenizer_path(WORD_TOKENIZER_FILE)), []
    )
