"""Edge-case tests for each corpus pipeline stage in isolation."""

import pytest

import corpus_pipeline
from tests.llm.samples import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, text string, lang string, source string"
STAGES = dict(corpus_pipeline.STAGES)
ROWS = [(*row, None, None) for row in make_edge_case_rows()]
# Indices of the edge-case rows that each stage should drop.
EXPECTED_DROPPED_BY_STAGE = {
    "quality_rules": {0, 1, 2, 3, 4, 11},
    "line_dedup": set(),
    "jaccard_join": {7},
    "decontamination": set(),
}


@pytest.mark.parametrize("name", EXPECTED_DROPPED_BY_STAGE)
def test_filter_stage_keeps_expected_edge_case_rows_and_preserves_schema(
    spark, data_root, name
):
    docs = documents(spark, ROWS, SCHEMA)
    filtered_df = STAGES[name](spark, docs, f"{data_root}/sf0.001")
    assert filtered_df.dtypes == docs.dtypes
    expected = [
        row
        for index, row in enumerate(ROWS)
        if index not in EXPECTED_DROPPED_BY_STAGE[name]
    ]
    assert_rows_equal(filtered_df, documents(spark, expected, SCHEMA).collect())


def test_packs_every_edge_case_row(spark, data_root):
    pieces = STAGES["packing"](
        spark, documents(spark, ROWS, SCHEMA), f"{data_root}/sf0.001"
    )
    first_pieces = pieces.filter("start = 0").selectExpr("doc_id", "doc_tokens = 1")
    assert_rows_equal(first_pieces, [(doc_id, not text) for doc_id, text, *_ in ROWS])


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, data_root, name):
    assert STAGES[name](
        spark, documents(spark, [], SCHEMA), f"{data_root}/sf0.001"
    ).isEmpty()


def test_line_dedup_drops_near_duplicate_but_keeps_quoting_document(spark, data_root):
    original = generate_text(1, 600)
    unique_text = generate_text(2, 300)
    rows = [
        (1, original),
        (2, replace_random_words(original, 0, 3)),
        (3, f"{unique_text}\n{original}"),
    ]
    deduplicated_df = STAGES["line_dedup"](spark, documents(spark, rows), data_root)
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [(1, original), (3, unique_text)]
    )
