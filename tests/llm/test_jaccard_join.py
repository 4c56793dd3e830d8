import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal
from tillwise.llm.components import connected_components
from tillwise.llm.jaccard_join import (
    MinHashBandHasher,
    SimilaritySettings,
    _link_tile,
    drop_near_duplicates,
    jaccard_join,
)


def make_corpus() -> list[tuple]:
    sliding_words = generate_text(3, 400).split()
    words = generate_text(4, 104).split()
    return [
        *(
            (k, replace_random_words(generate_text(1, 200), k, 1 + k % 4))
            for k in range(40)
        ),
        *(
            (50 + k, replace_random_words(generate_text(5, 700), k, 1 if k % 5 else 14))
            for k in range(25)
        ),
        *((100 + k, generate_text(2, 80)) for k in range(30)),
        (130, generate_text(2, 80).replace("a", "A").replace(" ", "  ")),
        (None, generate_text(2, 80)),
        *((200 + k, " ".join(sliding_words[9 * k : 9 * k + 100])) for k in range(25)),
        (300, " ".join(words)),
        (301, " ".join(words[:84])),
        (302, " ".join(words[21:])),
        (400, "two words"),
        (401, "Two words"),
        (402, "two other words"),
        (403, ""),
        (404, replace_random_words(generate_text(905, 30_000), 0, 50)),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize("block_bytes", [1_000_000, 9_000])
def test_clusters_and_links_match_brute_force_for_any_block_size(spark, block_bytes):
    result_df = jaccard_join(
        documents(spark, make_corpus()), SimilaritySettings(block_bytes=block_bytes)
    )
    expected = brute_force.compute_jaccard_clusters(make_corpus())
    assert {
        (301, 300, 2, 1),
        (302, 302, 1, 0),
        (224, 200, 25, 1),
        (403, 403, 1, 0),
    } <= set(expected)
    assert_rows_equal(
        result_df.select("doc_id", "class_id", "class_size", "n_links"), expected
    )


def test_keeps_one_row_per_cluster(spark):
    docs = documents(spark, make_corpus())
    deduped_df = drop_near_duplicates(docs, SimilaritySettings(block_bytes=9_000))
    assignments = zip(
        make_corpus(), brute_force.compute_jaccard_clusters(make_corpus())
    )
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        {row for row, assignment in assignments if assignment[0] == assignment[1]},
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(tile, similarity):
        raise AssertionError("a tile was verified")

    monkeypatch.setattr("tillwise.llm.jaccard_join._link_tile", fail_if_called)
    docs = documents(
        spark, [(k, f"{generate_text(6, 100)} visitor{k}") for k in range(2_000)]
    )
    assert_rows_equal(
        jaccard_join(docs).select("class_id", "n_links"), [(0, 1_999)] * 2_000
    )


def test_dissimilar_texts_sharing_a_passage_are_not_compared(spark, monkeypatch):
    original_link_tile = _link_tile

    def link_at_most_one_pair(tile, similarity):
        if len(tile) > 2:
            raise AssertionError("unlike texts were verified")
        return original_link_tile(tile, similarity)

    monkeypatch.setattr("tillwise.llm.jaccard_join._link_tile", link_at_most_one_pair)
    rows = [
        (k, " ".join([generate_text(7, 150), *(f"own{k}word{i}" for i in range(50))]))
        for k in range(1_500)
    ]
    docs = documents(spark, [*rows, (1_500, f"{rows[0][1]} more")])
    result_df = jaccard_join(docs, SimilaritySettings(block_bytes=3_000))
    assert_rows_equal(
        result_df.filter("n_links > 0").select("doc_id", "class_id"),
        [(0, 0), (1_500, 0)],
    )


def test_text_exactly_at_similarity_threshold_is_not_pruned(spark):
    words = [f"word{k}" for k in range(104)]
    docs = documents(spark, [(1, " ".join(words)), (2, " ".join(words[:84]))])
    result_df = jaccard_join(docs, SimilaritySettings(block_bytes=3_000))
    assert_rows_equal(
        result_df.select("doc_id", "class_id", "n_links"), [(1, 1, 1), (2, 1, 1)]
    )


def test_original_text_is_chosen_as_pivot_for_edited_copies(spark, monkeypatch):
    def fail_if_called(tile, similarity):
        raise AssertionError("a tile was verified")

    monkeypatch.setattr("tillwise.llm.jaccard_join._link_tile", fail_if_called)
    # Each copy is similar enough to form a cluster core with the original, but not with most other copies.
    words = [f"word{k}" for k in range(120)]
    rows = [
        (k, " ".join([*words[: 9 + k % 99], f"edit{k}", *words[10 + k % 99 :]]))
        for k in range(900)
    ]
    result_df = jaccard_join(
        documents(spark, [*rows, (900, " ".join(words))]),
        SimilaritySettings(block_bytes=500_000),
    )
    assert_rows_equal(result_df.select("class_id", "n_links"), [(0, 900)] * 901)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1.0, 0.999)]
)
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    bands, rows = SimilaritySettings(threshold=threshold, recall=recall).banding()
    assert bands * rows <= 192
    assert (
        1 - (1 - threshold**rows) ** (bands - 1)
        < recall
        <= 1 - (1 - threshold**rows) ** bands
    )


def test_unreachable_recall_raises():
    with pytest.raises(ValueError, match="cannot reach"):
        SimilaritySettings(threshold=0.1, max_hashes=8).banding()


def test_band_collision_rate_matches_expected_probability():
    hasher = MinHashBandHasher(5, 31, 6)
    collision_rates = []
    for seed in range(300):
        words = generate_text(seed, 104).encode().split()
        collision_rates.append(
            (
                hasher.band_hashes(b" ".join(words))
                == hasher.band_hashes(b" ".join(words[:84]))
            ).mean()
        )
    assert min(collision_rates) > 0
    assert sum(collision_rates) / len(collision_rates) == pytest.approx(
        0.8**6, abs=0.02
    )


def test_path_and_star_graphs_each_form_one_component(table):
    edges_df = table(
        "a long, b long",
        [*((k, k + 1) for k in range(60)), *((999, k) for k in range(100, 200))],
    )
    component_sizes_df = (
        connected_components(edges_df).groupBy("root").agg({"node": "count"})
    )
    assert sorted(size for _, size in component_sizes_df.collect()) == [61, 101]
