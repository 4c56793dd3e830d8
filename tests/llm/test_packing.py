import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal
from tillwise.llm.packing import (
    TOKEN_ID_DTYPE,
    assemble_sequences,
    first_fit,
    pack_documents,
)
from tillwise.llm.tokenizing import BatchTokenizer, load_tokenizer

EDGE_CASE_FRAGMENTS = [
    *"ab sZ1'.,!\n\t\ré日🙂\u00a0\u0085\u2003\u0301",
    "the",
    " the",
    "'s",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def loaded(tokenizer_file):
    return load_tokenizer(tokenizer_file)


def make_corpus() -> list[tuple]:
    return [
        *((k, generate_text(k, 1 + k * 7 % 90)) for k in range(300)),
        *make_edge_case_rows(3_000),
    ]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(loaded, texts):
    ids, offsets = BatchTokenizer(*loaded).encode(pa.array(["skipped", *texts])[1:])
    expected = [loaded[0].encode(text, add_special_tokens=False).ids for text in texts]
    assert loaded[1] is not None
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizer_file):
    tokenizer, token_bytes = load_tokenizer(
        os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")
    )
    ids, offsets = BatchTokenizer(tokenizer, token_bytes).encode(
        pa.array(["Two  Words.", ""])
    )
    assert ids.tolist() == tokenizer.encode("Two  Words.", add_special_tokens=False).ids
    assert offsets.tolist() == [0, len(ids), len(ids)]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(k for k, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


def test_packs_every_token_once_with_little_padding(spark, tokenizer_file, loaded):
    pieces = pack_documents(
        documents(spark, make_corpus()),
        tokenizer_file,
        128,
        end_id=7,
        group_bytes=60_000,
    )
    expected = []
    for doc_id, text in make_corpus():
        ids = [*loaded[0].encode(text or "", add_special_tokens=False).ids, 7]
        expected += [
            (doc_id, start, len(ids), ids[start : start + 128])
            for start in range(0, len(ids), 128)
        ]

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, 128, pad_id=9).collect()
    }
    actual, token_counts = [], defaultdict(int)
    for piece in sorted(pieces.collect(), key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, TOKEN_ID_DTYPE)[
            piece.offset :
        ][: piece.length]
        actual.append((piece.doc_id, piece.start, piece.doc_tokens, ids.tolist()))
    assert_rows_equal(actual, expected)

    for row in sequences.values():
        padding = np.frombuffer(row.ids, TOKEN_ID_DTYPE)[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [9] * (128 - row.n_tokens)
        )
    assert len({sequence_id >> 32 for sequence_id in sequences}) == 3
    assert max(token_counts.values()) == 128
    assert sum(token_counts.values()) > 0.95 * 128 * len(token_counts)


def test_packing_is_independent_of_partitioning(spark, tokenizer_file):
    docs = documents(spark, make_corpus()[:300])
    one_partition_df, two_partition_df = (
        pack_documents(docs.repartition(n), tokenizer_file, group_bytes=30_000)
        for n in (1, 2)
    )
    assert_rows_equal(one_partition_df, two_partition_df.collect())


def test_duplicate_rows_are_distributed_across_groups(spark, tokenizer_file):
    pieces = pack_documents(
        documents(spark, [(1, "again")] * 900), tokenizer_file, group_bytes=20_000
    )
    assert (
        pieces.groupBy(pieces.sequence_id).count().agg({"count": "max"}).first()[0]
        < 300
    )


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert (
        assemble_sequences(
            pack_documents(documents(spark, []), tokenizer_file)
        ).collect()
        == []
    )
