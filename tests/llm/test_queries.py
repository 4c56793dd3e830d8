"""Integration tests for the queries and the corpus pipeline on the sample tables."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force
from tests.support import assert_rows_equal, collect_by_key
from tillwise.llm import queries, url_filter
from tillwise.llm.corpus import store


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


def read_table_rows(
    data_dir: str, table: str = "documents", columns: tuple = ("doc_id", "text")
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def expected_pieces(rows: list[tuple], tokenizer_file: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 1024):
            pieces.append(
                (
                    doc_id,
                    start,
                    len(ids[start:][:1024]),
                    zlib.crc32(ids[start:][:1024]),
                    len(ids),
                )
            )
    return pieces


def test_url_verdicts(spark, data_dir):
    results = collect_by_key(queries.url_verdicts(spark, data_dir), "page_id")
    for page_id, url in read_table_rows(data_dir, "pages", ("page_id", "url")):
        *match_fields, verdict = brute_force.match_url_rule(url, queries.URL_LIST)
        row = results.pop(page_id)
        assert row[1:5] == (
            *match_fields,
            verdict or ("block" if row.rule_tokens else "allow"),
        )
    assert not results


def test_mined_url_rules_generalize_to_held_out_urls(spark, table, data_root):
    pages, labels = (
        queries.read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("pages", "labels")
    )
    labelled_df = store(
        queries.label_urls(pages, labels).filter("bad IS NOT NULL").distinct()
    )
    rules = url_filter.mine_rules(labelled_df.filter("crc32(url) % 4 > 0"))
    held_out_df = labelled_df.filter("crc32(url) % 4 = 0").selectExpr(
        "bad AS page_id", "url"
    )
    classified_df = url_filter.classify_urls(
        held_out_df, table("host string, path string, verdict string", []), rules
    )
    confusion_matrix = Counter(
        map(tuple, classified_df.select("page_id", "verdict").collect())
    )
    assert confusion_matrix[True, "block"] > 20 * confusion_matrix[False, "block"]
    assert confusion_matrix[True, "block"] > confusion_matrix[True, "allow"] / 3


def test_document_licenses(spark, data_dir):
    licensed_ids = {
        doc_id
        for doc_id, text in read_table_rows(data_dir)
        if re.search("Licens|rights reserved", text)
    }
    results = collect_by_key(queries.document_licenses(spark, data_dir), "doc_id")
    assert (
        {doc_id for doc_id, row in results.items() if row.license}
        == licensed_ids
        != set()
    )


def test_near_duplicate_classes(spark, data_dir):
    result_df = queries.near_duplicate_classes(spark, data_dir).drop(
        "is_representative"
    )
    assert_rows_equal(
        result_df, brute_force.compute_jaccard_clusters(read_table_rows(data_dir))
    )


def test_packed_pieces(spark, data_dir, tokenizer_file):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert_rows_equal(
        [piece[:5] for piece in pieces],
        expected_pieces(read_table_rows(data_dir), tokenizer_file),
    )
    assert sum(piece.length for piece in pieces) > 0.97 * 1024 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_quality_verdicts_match_labels(spark, data_dir):
    results = collect_by_key(queries.quality_verdicts(spark, data_dir), "doc_id")
    for doc_id, text in read_table_rows(data_dir):
        counts = brute_force.compute_quality_counts(text)
        assert results[doc_id][1:7] == (
            *counts,
            counts[0] < 50 or 2 * counts[4] > counts[0],
        )
    for doc_id, quality in read_table_rows(data_dir, "labels", ("doc_id", "quality")):
        assert results[doc_id].kept == (
            quality == 1 and not results[doc_id].base_failed
        )


def test_benchmark_contamination(spark, data_dir):
    contamination = brute_force.compute_contamination(
        read_table_rows(data_dir),
        read_table_rows(data_dir, "benchmark", ("item_id", "text")),
    )
    expected = [
        (
            *counts,
            len(matched_items),
            sha256(",".join(matched_items).encode()),
            bool(matched_items),
        )
        for *counts, matched_items in contamination
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, data_dir), expected)


def test_language_predictions_on_held_out_documents(spark, data_dir):
    predictions = collect_by_key(
        queries.language_predictions(spark, data_dir), "doc_id"
    )
    labels = read_table_rows(data_dir, columns=("doc_id", "lang"))
    held_out = [
        (doc_id, lang)
        for doc_id, lang in labels
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == dict(
        held_out
    ).keys()
    assert sum(
        predictions[doc_id].lang_pred == lang for doc_id, lang in held_out
    ) >= 0.96 * len(held_out)


def test_repeated_bytes(spark, data_dir):
    rows = read_table_rows(data_dir)
    reference_results = zip(
        brute_force.find_repeated_bytes(rows, 400),
        brute_force.find_repeated_words(rows, 51),
        strict=True,
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            sha256(kept_bytes),
            n_repeated_words,
            n_removed + n_repeated_words > 0,
        )
        for (doc_id, n_bytes, spans, n_removed, kept_bytes), (
            _,
            _,
            n_repeated_words,
        ) in reference_results
    ]
    assert_rows_equal(queries.repeated_bytes(spark, data_dir), expected)


def test_deduplicated_lines_preserves_every_distinct_line(spark, data_dir):
    deduplicated_rows = queries.deduplicated_lines(spark, data_dir).collect()
    input_lines = [
        line for _, text in read_table_rows(data_dir) for line in text.splitlines()
    ]
    output_lines = [line for row in deduplicated_rows for line in row.text.splitlines()]
    assert set(output_lines) == set(input_lines)
    assert len(output_lines) < len(input_lines)


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, data_dir, tokenizer_file
):
    docs = queries.read_table(spark, data_dir)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = store(stage(spark, docs, data_dir))
        assert result_df.dtypes == docs.dtypes
        docs, stage_outputs[name] = result_df, sorted(
            map(tuple, result_df.select("doc_id", "text").collect())
        )
    assert docs.filter("n_chars != length(text)").isEmpty()
    assert (
        len(read_table_rows(data_dir))
        > len(stage_outputs["quality_rules"])
        > len(stage_outputs["line_dedup"])
    )

    cluster_assignments = brute_force.compute_jaccard_clusters(
        stage_outputs["line_dedup"]
    )
    assert stage_outputs["jaccard_join"] == [
        row
        for row, reference_row in zip(stage_outputs["line_dedup"], cluster_assignments)
        if reference_row[0] == reference_row[1]
    ]
    contamination = brute_force.compute_contamination(
        stage_outputs["jaccard_join"],
        read_table_rows(data_dir, "benchmark", ("item_id", "text")),
    )
    assert stage_outputs["decontamination"] == [
        row
        for row, reference_row in zip(stage_outputs["jaccard_join"], contamination)
        if not reference_row[2]
    ]
    pieces = [piece[:5] for piece in corpus_pipeline.run(spark, data_dir).collect()]
    assert_rows_equal(
        pieces, expected_pieces(stage_outputs["decontamination"], tokenizer_file)
    )


def test_phrase_collocations(spark, data_root):
    rows = read_table_rows(f"{data_root}/sf0.01", columns=("lang", "text"))
    expected = brute_force.rank_collocations(rows, 100, 2_000)
    assert len(expected) > 10
    assert_rows_equal(
        queries.phrase_collocations(spark, f"{data_root}/sf0.01"), expected
    )


def test_hard_negative_triples(spark, data_root):
    embedding_rows = read_table_rows(
        f"{data_root}/sf0.1", "embeddings", ("vec_id", "label", "embedding")
    )
    quantized_rows = [
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in embedding_rows
    ]
    triples = queries.hard_negative_triples(spark, f"{data_root}/sf0.1")
    assert dict(triples.dtypes)["rank"] == "int"
    assert_rows_equal(triples, brute_force.find_hard_negatives(quantized_rows, 100))


def test_best_fit_pieces_uses_near_minimal_sequence_count(spark, data_root):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER_FILE))
    expected = []
    for doc_id, text in read_table_rows(f"{data_root}/sf0.01"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = enumerate(np.split(ids, range(2048, len(ids), 2048)))
        expected += [
            (doc_id, k, 2048 * k, len(chunk), zlib.crc32(chunk)) for k, chunk in chunks
        ]
    pieces = queries.best_fit_pieces(spark, f"{data_root}/sf0.01").collect()
    assert_rows_equal([piece[:5] for piece in pieces], expected)
    assert (
        len({piece.sequence_id for piece in pieces})
        < sum(piece.length for piece in pieces) / 2048 + 3
    )
