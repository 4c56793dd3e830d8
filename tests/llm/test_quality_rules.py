import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, collect_by_key
from tillwise.llm.quality_rules import (
    COUNTS,
    estimate_beta_prior,
    drop_low_quality_documents,
    evaluate_document_quality,
)

SCHEMA = "doc_id long, text string, source string"


def make_host_rows(
    host: str | None, first_id: int, n_passing: int, n_failing: int
) -> list[tuple]:
    return [
        (first_id + k, generate_text(first_id + k, 60 if k < n_passing else 5), host)
        for k in range(n_passing + n_failing)
    ]


def test_counts_match_brute_force(spark):
    rows = [
        (1, "a b c a b c d a b\n\n#1 <b>\n#1 <b>\n \n "),
        (2, "x x x x"),
        (3, "x x x"),
        *make_edge_case_rows(),
    ]
    result_df = evaluate_document_quality(
        documents(spark, [(*row, None) for row in rows], SCHEMA)
    )
    expected = [
        (doc_id, *brute_force.compute_quality_counts(text)) for doc_id, text in rows
    ]
    assert_rows_equal(result_df.select("doc_id", *COUNTS[:5]), expected)


def test_reports_failed_rules_and_passes_values_at_threshold(spark):
    cases = {
        generate_text(1, 50): [],
        generate_text(1, 49): ["too_short"],
        f"{generate_text(2, 25, 99)} {generate_text(3, 50, 99)} {generate_text(2, 25, 99)}": [],
        f"{generate_text(2, 25, 99)} {generate_text(3, 49, 99)} {generate_text(2, 25, 99)}": [
            "repetitive"
        ],
        generate_text(4, 60).replace(" ", "### "): ["symbols"],
        "\nmenu\nmenu x\nmenu\n".join(generate_text(5, 600, 60).split("\n")): [
            "duplicate_lines"
        ],
        generate_text(6, 60).upper(): ["shouting"],
    }
    results = collect_by_key(
        evaluate_document_quality(
            documents(spark, [(*row, "a") for row in enumerate(cases)], SCHEMA)
        ),
        "doc_id",
    )
    assert [results[k].failed_rules for k in range(len(cases))] == list(cases.values())
    assert all(row.kept == (not row.failed_rules) for row in results.values())


def test_rejects_host_only_with_sufficient_evidence(spark, any_group_size):
    baseline_rows = [
        row
        for k in range(30)
        for row in make_host_rows(f"usual{k}", 1_000 + 20 * k, 18, 2)
    ]
    rows = [
        *baseline_rows,
        *make_host_rows("farm", 0, 10, 30),
        *make_host_rows("newcomer", 100, 1, 3),
        *make_host_rows(None, 200, 1, 30),
    ]
    docs = documents(spark, rows, SCHEMA)
    results = collect_by_key(evaluate_document_quality(docs), "doc_id")
    assert (results[0].host_rejected, results[0].kept, results[0].failed_rules) == (
        True,
        False,
        [],
    )
    assert (
        results[1_000].host_rate
        < results[100].host_rate
        < 0.5
        < results[0].host_rate
        < 0.75
    )
    assert results[100].kept and results[200].kept and results[200].host_rate is None

    filtered_df = drop_low_quality_documents(docs)
    assert filtered_df.columns == docs.columns
    assert collect_by_key(filtered_df, "doc_id").keys() == {
        doc_id for doc_id, row in results.items() if row.kept
    }


def test_keeps_passing_documents_when_all_hosts_are_low_quality(spark):
    docs = documents(
        spark,
        [*make_host_rows("a", 0, 2, 20), *make_host_rows("b", 100, 2, 20)],
        SCHEMA,
    )
    assert drop_low_quality_documents(docs).count() == 4


def test_beta_prior_estimate_recovers_true_parameters(table):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(2, 200, 5_000)
    failures = rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts)))
    mean, weight = estimate_beta_prior(
        table(
            "documents long, failures long", zip(doc_counts.tolist(), failures.tolist())
        )
    )
    assert (mean, weight) == (pytest.approx(0.2, abs=0.01), pytest.approx(15, rel=0.15))


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality_documents(documents(spark, [], SCHEMA)).collect() == []
