import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, collect_by_key
from tillwise.llm.induced_sort import MAX_SYMBOLS
from tillwise.llm.suffix_dedup import (
    ShardingConfig,
    split_into_segments,
    dedup_substrings,
)

PASSAGE = generate_text(1, 90)


def make_corpus() -> list[tuple]:
    return [
        *(
            (k, f"{generate_text(10 + k, 30)} {PASSAGE} {generate_text(30 + k, 20)}")
            for k in range(8)
        ),
        *(
            (20 + k, replace_random_words(generate_text(2, 900), k, 5))
            for k in range(3)
        ),
        (30, "a" * 401),
        (31, "b" * 400),
        (32, "xyz" * 40_000),
        (33, f"{generate_text(3, 80)} between {generate_text(3, 80)}"),
        (34, "é" * 300 + "ü" * 150),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("min_bytes", "sharding"),
    [
        (400, ShardingConfig()),
        (40, ShardingConfig(shard_bytes=9_000, anchor_segments=2, memory_bytes=4_096)),
    ],
)
def test_removed_bytes_match_brute_force_regardless_of_sharding(
    spark, min_bytes, sharding
):
    result_df = dedup_substrings(documents(spark, make_corpus()), min_bytes, sharding)
    assert_rows_equal(
        result_df, brute_force.find_repeated_bytes(make_corpus(), min_bytes)
    )


def test_min_length_is_exact_and_matches_do_not_span_documents(spark):
    first, second, third = (
        generate_text(seed, 200).encode("ascii", "ignore").decode()
        for seed in (4, 5, 6)
    )
    rows = [
        (1, f"<{first[:400]}>"),
        (2, f"({first[:400]})"),
        (3, f"<{second[:399]}>"),
        (4, f"({second[:399]})"),
        (5, third[:300]),
        (6, third[300:600]),
        (7, third[:600]),
    ]
    results = collect_by_key(dedup_substrings(documents(spark, rows)), "doc_id")
    assert [results[k].n_removed for k in range(1, 8)] == [400, 400, 0, 0, 0, 0, 0]
    assert results[1].kept == b"<>"


def test_repeated_words_match_brute_force_with_skewed_anchors_and_disk_spill(spark):
    sharding = ShardingConfig(shard_bytes=9_000, anchor_segments=2, memory_bytes=4_096)
    result_df = dedup_substrings(
        documents(spark, make_corpus()), sharding=sharding, min_words=12
    )
    expected = brute_force.find_repeated_words(make_corpus(), 12)
    assert_rows_equal(
        result_df.select("doc_id", "word_spans", "n_repeated_words"), expected
    )


def test_short_word_passage_is_reported_regardless_of_wrapping_but_not_removed(spark):
    passage = [f"a{k}" for k in range(51)]
    shorter_passage = [f"b{k}" for k in range(50)]
    rows = [
        (1, " ".join(["one", *passage, "two"])),
        (2, "\n ".join(["three", "four", *passage])),
        (3, " ".join(["five", *shorter_passage, "six"])),
        (4, " ".join(["seven", *shorter_passage, "eight"])),
    ]
    result_df = dedup_substrings(documents(spark, rows), min_words=51)
    expected = [(1, 0, [(1, 52)]), (2, 0, [(2, 53)]), (3, 0, []), (4, 0, [])]
    assert_rows_equal(result_df.select("doc_id", "n_removed", "word_spans"), expected)


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(documents(spark, []), min_words=51).collect() == []


def test_periodic_text_is_not_split_into_one_segment_per_byte():
    segments = split_into_segments(pa.array([b"a" * 100_000]), 400, 64)
    assert sum(segments["length"] - 399) == 100_000 - 399
    assert len(segments) < 400


def test_segmentation_is_independent_of_other_rows_in_batch():
    texts = pa.array([(text or "").encode() for _, text in make_corpus()])
    batch_segments = split_into_segments(texts, 400, 176)
    fields = ["start", "length", "anchor", "segment"]
    for row in range(len(texts)):
        row_segments = split_into_segments(texts[row : row + 1], 400, 176)
        assert (
            batch_segments[batch_segments["row"] == row][fields].tolist()
            == row_segments[fields].tolist()
        )


def test_shard_size_scales_with_corpus_within_sort_limit():
    shard_sizes = [
        size / ShardingConfig().shard_count(size, 100, can_spill=True)
        for size in (1 << 30, 1 << 38, 1 << 46)
    ]
    assert shard_sizes[0] == ShardingConfig().shard_bytes
    assert (
        ShardingConfig().memory_bytes
        < shard_sizes[1]
        < shard_sizes[2]
        < MAX_SYMBOLS / 2
    )
    assert (
        ShardingConfig().shard_count(1 << 38, 100, can_spill=False)
        * ShardingConfig().shard_bytes
        == 1 << 38
    )
