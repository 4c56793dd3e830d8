"""Mine frequent phrases with Toivonen's algorithm (1996) and rank them as collocations.

Candidate phrases (`proposals`) are mined from a sample at a lowered threshold. One pass over the corpus
then computes exact counts for the candidates and their negative border: all single words, and every phrase
whose prefix and suffix, each one word shorter, are both candidates. If no border phrase is frequent, no
frequent phrase was missed. Otherwise the frequent border phrases become candidates, and another pass counts
only the border they add, until no border phrase is frequent. These additional passes read only the text
segments that contain a frequent border phrase.

The candidate set grows with the corpus, so it is broadcast as a fixed-size Bloom filter. A false positive
acts as an extra candidate. It adds counting work but does not affect the result: phrases are counted by
their text, and either all of their occurrences are counted or none are.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    split,
    xxhash64,
)

from tillwise.llm.corpus import (
    rebatch_by_bytes,
    hint_shuffle_join,
    store,
    stored_step,
    text_buffers,
    text_or_empty,
)
from tillwise.llm.hashing import mix64
from tillwise.sources.scratch import scratch_scope
from tillwise.sources.tables import union_by_name

UNDETERMINED_LANGUAGE = "und"
# PIECE_ENDS delimit segments, which phrases never cross. BLANKS only separate words.
PIECE_ENDS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"

_END, _BLANK = PIECE_ENDS[0], BLANKS[0]
_NORMALIZATION_TABLE = bytes(
    _END if b in PIECE_ENDS else _BLANK if b in BLANKS else b for b in range(256)
).lower()
_BYTES_AT_ONCE = 8 << 20
# Number of Bloom filter partitions to build in parallel.
_BLOOM_FILTER_PARTITIONS = 64

_TEXT_SCHEMA = "lang binary, text binary"
_COUNT_SCHEMA = "bucket int, lang binary, on_border boolean, count long, phrases binary"


@dataclass(frozen=True)
class SamplingSettings:
    """Settings for candidate generation. They affect performance but never the result.

    The sample threshold is `deviations` standard deviations below the expected sample count of a phrase
    that just meets the minimum count. `sieve_bytes` is the Bloom filter size. It must be a power of two,
    ideally at least twice the number of candidates.
    """

    fraction: float = 0.1
    deviations: float = 1.6
    sieve_bytes: int = 16 << 20
    seed: int = 0


def top_collocations(
    docs: DataFrame,
    top: int = 2_000,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_percent: int = 100,
    sampling: SamplingSettings = SamplingSettings(),
) -> DataFrame:
    """Return the `top` frequent phrases of two or more words per language, with their `rank`.

    A `phrase` occurs `a` times among `n` words. When it is split in two, its parts occur `l` and `r` times,
    giving a `score` of floor(1000 a n / (l r)). The lowest-scoring split is used, or the earliest on a tie.
    A phrase is dropped if a longer frequent phrase contains it and accounts for at least `absorbed_percent`
    of its occurrences. Ties in score are broken by descending count, then by byte order. See
    `frequent_phrases` for the handling of nulls, duplicates and invalid text.
    """
    frequent = frequent_phrases(docs, min_count, max_words, sampling)
    candidates = frequent.filter("words > 1").withColumnRenamed("count", "a")
    subphrases_sql = "array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))"
    superphrase_counts = (
        candidates.filter("words > 2")
        .selectExpr("lang", f"explode({subphrases_sql}) AS phrase", "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    splits = (
        candidates.join(
            hint_shuffle_join(superphrase_counts), ["lang", "phrase"], "left"
        )
        .filter(f"longer IS NULL OR 100 * longer < {int(absorbed_percent)} * a")
        .withColumn("k", expr("explode(sequence(1, words - 1))"))
    )
    for name, word_count_sql in (("l", "k"), ("r", "k - words")):
        counts = frequent.select("lang", "phrase", "count").toDF("lang", "part", name)
        parts = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {word_count_sql})")
        )
        splits = parts.join(hint_shuffle_join(counts), ["lang", "part"])
    a, n, left, right = (f"CAST({name} AS DECIMAL(19, 0))" for name in "anlr")
    scored = (
        splits.join(
            store(frequent.filter("words = 0").selectExpr("lang", "count AS n")), "lang"
        )
        .withColumn("score", expr(f"({a} * {n} * 1000) div ({left} * {right})"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(expr("min(struct(score, k, l, r)) AS cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    # The data may be skewed toward one language, so take the top phrases per salted partition first.
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    for partition_keys in (
        ["lang", pmod(xxhash64("phrase"), lit(8 * parallelism))],
        ["lang"],
    ):
        rank_window = Window.partitionBy(*partition_keys).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        scored = scored.withColumn("rank", row_number().over(rank_window).cast("long"))
        scored = scored.filter(col("rank") <= top)
    return scored.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


@stored_step
def frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    sampling: SamplingSettings = SamplingSettings(),
) -> DataFrame:
    """Return, per `lang`, every `phrase` of up to `max_words` `words` with a `count` of at least `min_count`.

    A-Z are lowercased, and overlapping occurrences are counted. The empty phrase holds the total word count.
    A null language is treated as `und` and a null text as empty. Texts are never truncated, and rows are not
    deduplicated. Invalid UTF-8 bytes become replacement characters. Only `lang` and `text` are read. The
    result is empty if the input has no words.
    """
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANGUAGE))
    text = make_valid_utf8(text_or_empty())
    texts = docs.select(
        lang.cast("binary").alias("lang"), text.cast("binary").alias("text")
    )
    expected_count = sampling.fraction * min_count
    sample_min_count = max(
        2, round(expected_count - sampling.deviations * math.sqrt(expected_count))
    )
    with scratch_scope(docs.sparkSession):
        sample = store(texts.sample(float(sampling.fraction), sampling.seed))
        empty_filter = np.zeros(sampling.sieve_bytes, np.uint8)
        proposals, _ = _mine_until_converged(
            sample, empty_filter, sample_min_count, max_words
        )
    _, frequent = _mine_until_converged(texts, proposals, min_count, max_words)
    return frequent.selectExpr("string(lang) AS lang", "phrase", "words", "count")


def _mine_until_converged(
    texts: DataFrame, proposals: np.ndarray, min_count: int, max_words: int
) -> tuple[np.ndarray, DataFrame]:
    """Count and expand the candidates until no phrase on the negative border is frequent.

    Return the final candidate Bloom filter and the frequent phrases from all passes.
    """
    pass_results, earlier = [], None
    while True:
        pass_results.append(
            _counting_pass(texts, proposals, earlier, min_count, max_words)
        )
        frequent_border = (
            pass_results[-1]
            .filter("on_border AND words > 0")
            .filter(col("words") < max_words)
        )
        if frequent_border.isEmpty():
            return proposals, union_by_name(pass_results)
        earlier = proposals
        proposals = proposals | _build_bloom_filter(frequent_border, len(proposals))
        if len(pass_results) == 1 and earlier.any():
            # Every frequent phrase that is still missing contains one of these frequent border phrases.
            with _scan_phrases(
                texts,
                proposals,
                earlier,
                max_words,
                _emit_segments_with_new_phrases,
                _TEXT_SCHEMA,
            ) as segments:
                texts = store(segments)


def _counting_pass(
    texts: DataFrame,
    proposals: np.ndarray,
    earlier: np.ndarray | None,
    min_count: int,
    max_words: int,
) -> DataFrame:
    """Return the frequent candidate and border phrases, excluding those already counted under `earlier`."""
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    report = partial(_emit_packed_counts, buckets=buckets)
    unpacked_phrase = explode(split("phrases", "\n"))
    with _scan_phrases(
        texts, proposals, earlier, max_words, report, _COUNT_SCHEMA
    ) as packed_counts:
        return store(
            packed_counts.repartitionById(buckets, col("bucket"))
            .select(
                "bucket", "lang", "on_border", "count", unpacked_phrase.alias("phrase")
            )
            .groupBy("bucket", "lang", "phrase", "on_border")
            .agg(F.sum("count").alias("count"))
            .filter((col("count") >= min_count) | (col("phrase") == ""))
            .withColumn("words", expr("IF(phrase = '', 0, size(split(phrase, ' ')))"))
        )


class _TokenizedBatch(NamedTuple):
    """The words of a batch, each with its language and whether it `continues` the previous word's segment."""

    words: pa.DictionaryArray
    langs: pa.DictionaryArray
    continues: np.ndarray


class _PhraseLevel(NamedTuple):
    """A batch's distinct candidate and border phrases of one length, and the end positions of new ones."""

    phrases: pa.Array
    lang_ids: np.ndarray
    hashes: np.ndarray
    proposed: np.ndarray
    new_counts: np.ndarray
    new_ends: np.ndarray


@contextmanager
def _scan_phrases(
    texts: DataFrame,
    proposals: np.ndarray,
    earlier: np.ndarray | None,
    max_words: int,
    report: Callable[
        [_TokenizedBatch, Iterator[_PhraseLevel]], Iterator[pa.RecordBatch]
    ],
    schema: str,
) -> Iterator[DataFrame]:
    """Yield a DataFrame of `report` applied to each batch. The Bloom filter broadcast is destroyed on exit."""
    broadcast_filters = texts.sparkSession.sparkContext.broadcast((proposals, earlier))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_tokenize_batch, rebatch_by_bytes(batches, _BYTES_AT_ONCE)):
            yield from report(
                batch, _levels(batch, *broadcast_filters.value, max_words)
            )

    try:
        yield texts.mapInArrow(scan_partition, schema)
    finally:
        broadcast_filters.destroy()


def _levels(
    batch: _TokenizedBatch,
    proposals: np.ndarray,
    earlier: np.ndarray | None,
    max_words: int,
) -> Iterator[_PhraseLevel]:
    """Yield one level per phrase length, starting at zero. Phrases are keyed by prefix ID and last word ID."""
    vocabulary = batch.words.dictionary
    word_ids = batch.words.indices.to_numpy()
    word_hashes = _crc32_hashes(vocabulary)
    phrases = pa.repeat(b"", len(batch.langs.dictionary))
    lang_ids = np.arange(len(phrases))
    hashes = mix64(_crc32_hashes(batch.langs.dictionary))
    # Per occurrence: the position of its last word, its phrase ID, and whether it was already counted.
    ends = np.arange(len(word_ids), dtype=np.int32)
    phrase_ids = batch.langs.indices.to_numpy()
    counted = np.full(len(ends), earlier is not None)
    yield _PhraseLevel(
        phrases,
        lang_ids,
        hashes,
        lang_ids >= 0,
        np.bincount(phrase_ids[~counted]),
        ends[:0],
    )
    for length in range(1, max_words + 1):
        if not len(ends):
            return
        encoded = pa.array(
            phrase_ids.astype(np.int64) * len(vocabulary) + word_ids[ends]
        ).dictionary_encode()
        phrase_ids, (prefix_ids, last_word_ids) = encoded.indices.to_numpy(), np.divmod(
            encoded.dictionary, len(vocabulary)
        )
        lang_ids = lang_ids[prefix_ids]
        hashes = mix64(hashes[prefix_ids] + word_hashes[last_word_ids])
        phrases = pc.binary_join_element_wise(
            phrases.take(prefix_ids),
            vocabulary.take(last_word_ids),
            b" " * (length > 1),
        )
        proposed = _might_contain(proposals, hashes)
        yield _PhraseLevel(
            phrases,
            lang_ids,
            hashes,
            proposed,
            np.bincount(phrase_ids[~counted]),
            ends[~counted],
        )

        is_candidate = proposed[phrase_ids]
        pairs = np.flatnonzero(
            is_candidate[:-1]
            & is_candidate[1:]
            & (np.diff(ends) == 1)
            & batch.continues[ends[1:]]
        )
        if earlier is not None:
            counted &= _might_contain(earlier, hashes)[phrase_ids]
        ends = ends[pairs + 1]
        phrase_ids = phrase_ids[pairs]
        counted = counted[pairs] & counted[pairs + 1]


def _emit_packed_counts(
    batch: _TokenizedBatch, levels: Iterator[_PhraseLevel], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the counts of new phrases.

    Phrases that match on all other columns are packed into one newline-delimited value, which halves the
    shuffle size.
    """
    for level in levels:
        new_ids = np.flatnonzero(level.new_counts)
        bucket = (level.hashes[new_ids] >> np.uint64(32)).view(np.int64) % buckets
        counts = level.new_counts[new_ids]
        base_keys = (
            bucket * len(batch.langs.dictionary) + level.lang_ids[new_ids]
        ) * 2 + level.proposed[new_ids]
        group_keys = base_keys * (counts.max(initial=0) + 1) + counts
        order = np.argsort(group_keys)
        starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
        phrase_groups = pa.ListArray.from_arrays(
            np.append(starts, len(new_ids)), level.phrases.take(new_ids[order])
        )
        first_indices = order[starts]
        yield pa.record_batch(
            {
                "bucket": bucket[first_indices].astype(np.int32),
                "lang": batch.langs.dictionary.take(
                    level.lang_ids[new_ids[first_indices]]
                ),
                "on_border": ~level.proposed[new_ids[first_indices]],
                "count": counts[first_indices],
                "phrases": pc.binary_join(phrase_groups, b"\n"),
            }
        )


def _emit_segments_with_new_phrases(
    batch: _TokenizedBatch, levels: Iterator[_PhraseLevel]
) -> Iterator[pa.RecordBatch]:
    """Emit one text row for each segment that contains a new phrase."""
    segment_ids = np.cumsum(~batch.continues)
    has_new_phrase = np.zeros(len(batch.words) + 1, bool)
    for level in levels:
        has_new_phrase[segment_ids[level.new_ends]] = True
    word_indices = np.flatnonzero(has_new_phrase[segment_ids])
    starts = np.flatnonzero(~batch.continues[word_indices])
    words = pa.ListArray.from_arrays(
        np.append(starts, len(word_indices)),
        batch.words.take(word_indices).dictionary_decode(),
    )
    langs = batch.langs.take(word_indices[starts]).dictionary_decode()
    yield pa.record_batch({"lang": langs, "text": pc.binary_join(words, b" ")})


def _tokenize_batch(batch: pa.RecordBatch) -> _TokenizedBatch:
    data, offsets = text_buffers(batch["text"])
    data = np.insert(
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
        offsets,
        _END,
    )
    in_word = (data != _END) & (data != _BLANK)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    word_offsets = np.append(0, np.cumsum(boundaries[1::2] - boundaries[::2])).astype(
        np.int32
    )
    continues = np.ones(len(starts) + 1, bool)
    continues[starts.searchsorted(np.flatnonzero(data == _END))] = False
    words_per_row = np.diff(starts.searchsorted(offsets + np.arange(len(offsets))))
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data[in_word])]
    words = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
    langs = (
        batch["lang"]
        .dictionary_encode()
        .take(np.repeat(np.arange(len(batch), dtype=np.int32), words_per_row))
    )
    return _TokenizedBatch(words, langs, continues[:-1])


def _build_bloom_filter(phrases: DataFrame, size: int) -> np.ndarray:
    """Build a single-hash Bloom filter of `size` bytes from the given phrases."""
    bits_per_partition = 8 * max(size // _BLOOM_FILTER_PARTITIONS, 1)

    @arrow_udf("long")
    def compute_bit_positions(langs: pa.Array, texts: pa.Array) -> pa.Array:
        words = pc.split_pattern(texts, " ")
        lengths = pc.list_value_length(words).to_numpy()
        word_hashes = _crc32_hashes(words.flatten())
        hashes = mix64(_crc32_hashes(langs))
        starts = np.cumsum(lengths) - lengths
        for k in range(lengths.max()):
            hashes[lengths > k] = mix64(
                hashes[lengths > k] + word_hashes[starts[lengths > k] + k]
            )
        return pa.array(_bit_positions(hashes, size))

    def pack_partition_bits(rows: pa.Table) -> pa.Table:
        flags = np.zeros(bits_per_partition, bool)
        flags[rows["bit"].to_numpy() % bits_per_partition] = True
        return pa.table(
            {
                "part": rows["part"][:1],
                "bits": [np.packbits(flags, bitorder="little").tobytes()],
            }
        )

    bits = phrases.select(
        compute_bit_positions("lang", col("phrase").cast("binary")).alias("bit")
    ).distinct()
    partitions = bits.withColumn("part", expr(f"bit div {bits_per_partition}")).groupBy(
        "part"
    )
    bloom_filter = np.zeros(size, np.uint8).reshape(-1, bits_per_partition // 8)
    for partition_id, packed_bits in partitions.applyInArrow(
        pack_partition_bits, "part long, bits binary"
    ).collect():
        bloom_filter[partition_id] = np.frombuffer(packed_bits, np.uint8)
    return bloom_filter.ravel()


def _crc32_hashes(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(zlib.crc32, values.to_numpy(zero_copy_only=False)), np.uint64, len(values)
    )


def _bit_positions(hashes: np.ndarray, size: int) -> np.ndarray:
    return hashes.view(np.int64) & (8 * size - 1)


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = _bit_positions(hashes, len(bloom_filter))
    return (bloom_filter[bits >> 3] >> (bits & 7)) & 1 == 1
