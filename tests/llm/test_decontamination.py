import pytest

from tests.llm import brute_force
from tests.llm.samples import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal
from tillwise.llm import decontamination
from tillwise.llm.decontamination import drop_contaminated, find_contamination, winnow

WORDS = generate_text(1, 40).split()
BENCHMARK_ITEMS = [
    (2, " ".join(WORDS)),
    (10, " ".join(WORDS[20:35])),
    (10, "Capital of Größe?"),
    (3, "ha " * 12),
    (4, "one"),
    (None, generate_text(2, 9)),
    (5, None),
    (6, "?!"),
]


def make_corpus() -> list[tuple]:
    return [
        *(
            (k, f"{generate_text(10 + k, k)} {' '.join(WORDS[k : k + 10])} end")
            for k in range(31)
        ),
        *((100 + k, f"start {' '.join(WORDS[k : k + 9])} end") for k in range(31)),
        (200, ", ".join(WORDS).replace("a", "A")),
        (201, " ".join([*WORDS[:12], "gap", *WORDS[12:21], "gap", *WORDS[:10]])),
        (202, "the CAPITAL_of-größe, not the capital of GRÖSSE"),
        (203, "ha " * 2_000),
        (204, "ha " * 9),
        (205, f"{generate_text(2, 9)} {generate_text(2, 8)}"),
        (None, " ".join(WORDS)),
        *make_edge_case_rows(),
    ]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    ("window", "sieve_bits"), [(10, decontamination.SIEVE_BITS), (4, 64)]
)
def test_hits_match_brute_force_even_with_saturated_prefilter(
    spark, monkeypatch, window, sieve_bits
):
    monkeypatch.setattr(decontamination, "SIEVE_BITS", sieve_bits)
    result_df = find_contamination(
        documents(spark, make_corpus()), benchmark(spark), window
    )
    expected = brute_force.compute_contamination(make_corpus(), BENCHMARK_ITEMS, window)
    assert_rows_equal(result_df.select("doc_id", "n_words", "n_hit", "items"), expected)


def test_only_contaminated_rows_are_dropped(spark, any_group_size):
    docs = documents(spark, make_corpus())
    clean_df = drop_contaminated(docs, benchmark(spark))
    expected = [
        row
        for row, stats in zip(
            make_corpus(),
            brute_force.compute_contamination(make_corpus(), BENCHMARK_ITEMS),
        )
        if not stats[2]
    ]
    assert clean_df.columns == docs.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), expected)


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert drop_contaminated(
        documents(spark, make_corpus()), benchmark(spark, [])
    ).count() == len(make_corpus())


def test_winnowing_selects_few_k_grams_but_covers_every_window():
    positions = [
        position
        for _, _, position, *_ in winnow(generate_text(3, 5_000).encode().split(), [10])
    ]
    assert len(positions) < 0.45 * 5_000
    assert max(b - a for a, b in zip(positions, positions[1:])) <= 4


def test_shared_instruction_does_not_cause_join_explosion(spark, table, monkeypatch):
    instruction = generate_text(1, 14, 99)
    join_row_counts = []
    original_join = type(spark.range(0)).join
    items = [(k, f"{instruction} {generate_text(100 + k, 12)}") for k in range(300)]
    rows = [
        (k, " ".join(f"{instruction} reply {k} {n}" for n in range(20)))
        for k in range(30)
    ]
    monkeypatch.setattr(
        type(spark.range(0)),
        "join",
        lambda *args: join_row_counts.append(original_join(*args).count())
        or original_join(*args),
    )
    result_df = find_contamination(
        documents(spark, rows), table("item_id long, text string", items)
    )
    assert_rows_equal(
        result_df.selectExpr("doc_id", "n_hit", "size(items)"),
        [(k, 20 * 14, 300) for k in range(30)],
    )
    assert max(join_row_counts) <= 30 * 20 * 14
