"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words is fingerprinted by its k-gram with the smallest hash. Identical windows select the
same k-gram, so joining on fingerprints finds every shared window. Each fingerprint includes its
surrounding words, so a match can be expanded to the windows that contain it and verified word by word.
Benchmark item IDs are joined last, so an instruction shared by thousands of items is compared as one row.
"""

import math
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    to_json,
)

from tillwise.llm.corpus import (
    hint_shuffle_join,
    content_hash,
    with_row_key,
    apply_text_udf,
    row_key,
    store,
    stored_step,
)
from tillwise.llm.expressions import total_span_length, merged_spans, span
from tillwise.llm.hashing import window_hashes, window_minima, word_hashes

# The Bloom filter is 8 MiB regardless of benchmark size. False positives only send more rows to the join.
SIEVE_BITS = 1 << 26

_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_FINGERPRINTS_TYPE = (
    "array<struct<hash: long, window: int, position: long,"
    " gram: array<binary>, before: array<binary>, after: array<binary>>>"
)


@stored_step
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return, per input row, `n_words`, the matched `spans`, their word count `n_hit`, and the matched `items`.

    `benchmark` has `item_id` and `text` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. A word matches if it is part of `window` consecutive words that also
    appear in a benchmark item, or part of a full match of a shorter item. Null and empty texts have no
    words in either input. `items` holds the distinct item IDs as sorted strings, with a null ID
    represented by the empty string.
    """

    def fingerprint_item(text: bytes) -> list[tuple]:
        words = split_words(text)
        return winnow(words, [min(window, len(words))]) if words else []

    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item")
    benchmark_fingerprints = store(
        benchmark.select(
            item_id, inline(apply_text_udf(fingerprint_item, _FINGERPRINTS_TYPE))
        ).distinct()
    )
    windows = [
        row.window
        for row in benchmark_fingerprints.select("window").distinct().collect()
    ]
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_fingerprints)
    )

    def scan_document(text: bytes) -> tuple[int, list[tuple]]:
        words = split_words(text)
        return len(words), winnow(words, windows, broadcast_filter.value)

    scan_result = apply_text_udf(
        scan_document, f"n_words long, fingerprints {_FINGERPRINTS_TYPE}"
    )
    scanned = store(docs.select("doc_id", row_key(), scan_result.alias("found")))
    matches = store(
        _find_matching_spans(
            scanned.select("row_key", inline("found.fingerprints")),
            benchmark_fingerprints,
        )
    )
    spans = coalesce("spans", array())
    return scanned.join(hint_shuffle_join(matches), "row_key", "left").select(
        "doc_id",
        "row_key",
        "found.n_words",
        total_span_length(spans).alias("n_hit"),
        spans.alias("spans"),
        coalesce("items", array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving all input columns."""
    contaminated_keys = store(
        find_contamination(docs, benchmark, window)
        .filter("n_hit > 0")
        .select("row_key")
        .distinct()
    )
    return (
        with_row_key(docs)
        .join(hint_shuffle_join(contaminated_keys), "row_key", "left_anti")
        .select("row.*")
    )


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def winnow(
    words: list[bytes], windows: Sequence[int], bloom_filter: np.ndarray | None = None
) -> list[tuple]:
    """Return a text's fingerprints for each window length, prefiltered by `bloom_filter` if given.

    A fingerprint's `before` words are in reverse order. Ties between equal hashes go to the leftmost.
    """
    hashes, fingerprints = word_hashes(words), []
    for window in windows:
        # Long k-grams rarely match by chance, so most fingerprint matches extend to a full window.
        k = math.ceil(2 * window / 3)
        context_size = window - k
        gram_hashes = window_hashes(hashes, k).view(np.int64)
        minima = window_minima(gram_hashes, context_size + 1)
        starts = (
            np.arange(len(minima))
            if bloom_filter is None
            else np.flatnonzero(_might_contain(bloom_filter, minima))
        )
        if not len(starts):
            continue
        min_positions = starts + sliding_window_view(gram_hashes, context_size + 1)[
            starts
        ].argmin(axis=1)
        for pos in sorted(set(min_positions.tolist())):
            before = words[max(pos - context_size, 0) : pos][::-1]
            after = words[pos + k : pos + window]
            fingerprints.append(
                (gram_hashes[pos], window, pos, words[pos : pos + k], before, after)
            )
    return fingerprints


def _find_matching_spans(
    doc_fingerprints: DataFrame, benchmark_fingerprints: DataFrame
) -> DataFrame:
    """Return the merged `spans` and matched `items` for each document that shares a benchmark window."""
    items = sort_array(collect_set("item")).alias("items")
    benchmark_windows = (
        _expand_to_windows(benchmark_fingerprints).groupBy("hash", "words").agg(items)
    )
    benchmark_windows = store(
        benchmark_windows.withColumn("owners", content_hash(to_json("items")))
    )
    doc_windows = _expand_to_windows(
        doc_fingerprints.join(
            store(benchmark_fingerprints.select("hash").distinct()), "hash", "left_semi"
        )
    )
    matched_windows = doc_windows.join(
        benchmark_windows.drop("items"), ["hash", "words"]
    )
    matches = store(
        matched_windows.groupBy("row_key").agg(
            collect_set(span(col("start"), col("start") + col("window"))).alias(
                "spans"
            ),
            collect_set("owners").alias("owners"),
        )
    )
    matched_items = (
        matches.select("row_key", explode("owners").alias("owners"))
        .join(store(benchmark_windows.select("owners", "items").distinct()), "owners")
        .groupBy("row_key")
        .agg(expr("sort_array(array_distinct(flatten(collect_list(items)))) AS items"))
    )
    spans = matches.select("row_key", merged_spans(col("spans")).alias("spans"))
    return spans.join(hint_shuffle_join(matched_items), "row_key")


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per enclosing window, with that window's `start` and `words`."""
    gram_offset = expr(
        "explode(sequence(window - size(gram) - size(after), size(before)))"
    )
    words_sql = (
        "slice(concat(reverse(before), gram, after), size(before) - back + 1, window)"
    )
    return fingerprints.withColumn("back", gram_offset).withColumns(
        {
            "start": expr("position - back"),
            "words": array_join(expr(words_sql).cast("array<string>"), " "),
        }
    )


def _build_bloom_filter(fingerprints: DataFrame) -> np.ndarray:
    """Build a fixed-size, single-hash Bloom filter from the benchmark fingerprints."""
    bitmasks = (
        fingerprints.select(pmod("hash", lit(SIEVE_BITS)).cast("int").alias("bit"))
        .groupBy(expr("bit div 64 AS cell"))
        .agg(expr("bit_or(shiftleft(1L, bit % 64)) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(SIEVE_BITS // 64, np.int64)
    bloom_filter[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (bloom_filter[(hashes >> 6) & (len(bloom_filter) - 1)] >> (hashes & 63)) & 1
