"""Exact substring deduplication with suffix arrays: remove every long byte string repeated in a corpus.

A suffix array only finds repeats within its shard, so equal substrings must be co-located first:

1. Each window of `min_bytes` has an anchor (minimizer), the smallest hash among its fixed-length
   substrings. Consecutive windows with the same anchor form a segment. Equal windows have equal anchors.
2. Segments with a unique anchor contain no repeats. The rest are deduplicated, counted and partitioned
   by anchor. The shard is derived from the anchor's first occurrence, so the overlapping segments of
   a duplicated passage are shuffled together as one contiguous chunk (the `stretches` column).
   An anchor is skipped if all of its segments have exact duplicates.
3. Each shard sorts its suffixes. Adjacent suffixes with a common prefix of `min_bytes` are repeats.
4. A skewed anchor with many distinct segments would overload its shard. Its segments are split again
   using longer anchors, up to the full window length, at which point windows sharing an anchor are equal.

A passage of many short words may be shorter than `min_bytes`. To report such passages, the same steps
run on a word-level encoding of the texts, with one symbol per word.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    floor,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from tillwise.llm.corpus import (
    rebatch_by_bytes,
    hint_shuffle_join,
    row_key,
    store,
    stored_step,
    text_buffers,
    text_or_empty,
)
from tillwise.llm.expressions import total_span_length, let, merged_spans, span
from tillwise.llm.hashing import window_hashes, window_minima, word_hashes
from tillwise.llm.induced_sort import MAX_SYMBOLS, suffix_array
from tillwise.llm.spill import Workspace
from tillwise.sources.files import Location
from tillwise.sources.scratch import scratch_path

_SEGMENT_DTYPE = np.dtype(
    [(name, np.int64) for name in ("row", "start", "length", "anchor")]
    + [("recurs", bool), ("segment", "V16")]
)
_SEGMENT_SCHEMA = "source binary, copies long, start long, length long, anchor long, recurs boolean, segment binary"
_RUN_SCHEMA = "segment binary, first long, stop long"
# Anchor lengths as fractions of the window. Longer anchors produce more segments but fewer candidates.
_BYTE_ANCHOR_SHARES = (0.44, 0.9, 1)
_WORD_ANCHOR_SHARES = (0.4, 1)
_BYTE = np.dtype(np.uint8)
_WORD = np.dtype(np.uint32)
_BYTES_AT_ONCE = 2 << 20
# Windows per part when splitting long texts, and target symbols per batch when grouping short ones.
_WINDOWS_AT_ONCE = 1 << 16
_SYMBOLS_AT_ONCE = 1 << 15
_MIN_SHARD_BYTES = 1 << 18
_SHARDS_PER_CORE = 32
# Hash partitioning produces uneven shards, so keep the mean size well below the limit for one sort.
_MAX_SHARD_BYTES = MAX_SYMBOLS // 4
# Anchors that first occur in the same bucket of a text are assigned to the same shard.
_BUCKET_BYTES = 4_096
# Shard encoding: 0 terminates the shard, 1 terminates a chunk, and text symbols start at 2.
_STRETCH_END, _FIRST_SYMBOL = 1, 2


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and spill settings for the suffix sort. These never affect the result.

    Each shard holds about `shard_bytes`, with at most `anchor_segments` segments per anchor. During the
    sort, any queue or array larger than `memory_bytes` spills to `spill_dir`, a directory mounted on
    the executors. This defaults to the session's shared directory; if that is on remote storage rather
    than mounted, shards are sorted in memory. When spilling is available and there are 32 shards per
    core, shard size grows with the corpus, up to 256 MiB.
    """

    shard_bytes: int = 4 << 20
    anchor_segments: int = 1_000
    memory_bytes: int = 32 << 20
    spill_dir: str | None = None

    def shard_count(self, total_bytes: int, cores: int, can_spill: bool) -> int:
        """Return the number of shards to use for `total_bytes` of data."""
        num_shards = max(
            math.ceil(total_bytes / self.shard_bytes),
            min(cores, total_bytes // _MIN_SHARD_BYTES),
        )
        if can_spill:
            num_shards = min(num_shards, _SHARDS_PER_CORE * cores)
        return max(num_shards, math.ceil(total_bytes / _MAX_SHARD_BYTES))


def dedup_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    sharding: ShardingConfig = ShardingConfig(),
    min_words: int | None = None,
) -> DataFrame:
    """Remove repeated substrings, returning `doc_id`, `n_bytes`, `spans`, `n_removed` and `kept` per input row.

    A UTF-8 byte is removed if it is part of a `min_bytes` window that also occurs at another position in
    any row, including overlapping matches. All occurrences are removed, so a duplicate row of at least
    that length loses all its text. Matches never cross document boundaries. Null text is treated as
    empty. `spans` holds the removed ranges and `kept` the remaining bytes, as binary because a span may
    end inside a character. Other columns are ignored, and empty input produces no rows.

    If `min_words` is set, repeated sequences of at least that many words are reported but not removed:
    `word_spans` holds their word offsets and `n_repeated_words` their total word count. Words are split
    on any run of ASCII whitespace and compared by a 31-bit hash.
    """
    texts = docs.select(
        "doc_id", row_key(), text_or_empty().cast("binary").alias("text")
    )
    sources = texts.select(col("row_key").alias("source"), "text", expr("1L AS copies"))
    anchor_lengths = _anchor_lengths(min_bytes, _BYTE_ANCHOR_SHARES)
    span_dfs = {
        "spans": _repeated_spans(sources, min_bytes, anchor_lengths, _BYTE, sharding)
    }
    word_cols = []
    if min_words:
        span_dfs["word_spans"] = _repeated_words(sources, min_words, sharding)
        word_cols = [
            "word_spans",
            total_span_length(col("word_spans")).alias("n_repeated_words"),
        ]
    for name, span_df in span_dfs.items():
        texts = texts.join(
            hint_shuffle_join(span_df.toDF("row_key", name)), "row_key", "left"
        )
    return texts.withColumns(
        {name: coalesce(name, array()) for name in span_dfs}
    ).select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        "spans",
        total_span_length(col("spans")).alias("n_removed"),
        _remove_spans(col("text"), col("spans")).alias("kept"),
        *word_cols,
    )


def split_into_segments(
    texts: pa.Array, window: int, anchor_length: int, symbol: np.dtype = _BYTE
) -> np.ndarray:
    """Split each `row` into segments that cover every window once. `recurs` flags anchors that repeat nearby."""
    data, offsets = text_buffers(texts)
    segments = [np.empty(0, _SEGMENT_DTYPE)]
    batch = []
    batch_size = 0
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        text = data[start:end].view(symbol)
        for offset in range(0, len(text) - window + 1, _WINDOWS_AT_ONCE):
            part = text[offset : offset + _WINDOWS_AT_ONCE + window - 1]
            batch.append((row, offset, part))
            if (batch_size := batch_size + len(part)) >= _SYMBOLS_AT_ONCE:
                segments.append(_segment_batch(batch, window, anchor_length))
                batch, batch_size = [], 0
    if batch:
        segments.append(_segment_batch(batch, window, anchor_length))
    return np.concatenate(segments)


def _segment_batch(
    batch: Sequence[tuple[int, int, np.ndarray]], window: int, anchor_length: int
) -> np.ndarray:
    """Concatenate and segment a batch of (row, offset, text part) tuples, ignoring windows that cross parts."""
    rows, offsets, parts = zip(*batch)
    symbols = np.concatenate(parts)
    bounds = np.cumsum([0, *map(len, parts)])
    hashes_per_window = window - anchor_length + 1
    hashes = window_hashes(symbols, anchor_length).view(np.int64)
    minima = window_minima(hashes, hashes_per_window)
    anchor_changes = np.flatnonzero(minima[:-1] != minima[1:]) + 1
    splits = np.sort(
        np.concatenate([anchor_changes, bounds[:-1], bounds[1:] - window + 1])
    )
    part_ids = bounds.searchsorted(splits[:-1], "right") - 1
    # Only periodic text keeps the same anchor beyond `hashes_per_window` windows, requiring multiple segments.
    counts = -(-np.diff(splits) // hashes_per_window) * (
        splits[:-1] + window <= bounds[part_ids + 1]
    )
    run_ids = np.repeat(np.arange(len(counts)), counts)
    starts = splits[run_ids] + hashes_per_window * (
        np.arange(len(run_ids)) - (np.cumsum(counts) - counts)[run_ids]
    )
    ends = np.minimum(starts + hashes_per_window, splits[run_ids + 1]) + window - 1
    part_ids = part_ids[run_ids]
    anchors = minima[starts]
    content = memoryview(symbols)
    sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
    digests = b"".join(
        [
            xxh3_128_digest(content[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    )

    segments = np.empty(len(run_ids), _SEGMENT_DTYPE)
    segments["row"], segments["start"] = (
        np.array(rows)[part_ids],
        starts + (offsets - bounds[:-1])[part_ids],
    )
    segments["length"], segments["anchor"] = ends - starts, anchors
    segments["recurs"] = (
        sorted_hashes.searchsorted(anchors, "right")
        - sorted_hashes.searchsorted(anchors)
        > 1
    )
    segments["segment"] = np.frombuffer(digests, _SEGMENT_DTYPE["segment"])
    return segments


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each `text` with its word hashes, dropping one bit to leave room for the shard's sentinel symbols."""
    for batch in rebatch_by_bytes(batches, _BYTES_AT_ONCE):
        word_lists = pc.ascii_split_whitespace(
            batch["text"].cast(pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().dictionary_encode()
        vocabulary = words.dictionary.view(pa.binary())
        word_ids = words.indices.to_numpy()
        hashes = (word_hashes(vocabulary.to_numpy(zero_copy_only=False)) >> 1).astype(
            _WORD
        )
        # Skip the empty tokens produced by leading or trailing whitespace.
        nonempty_indices = np.flatnonzero(
            pc.binary_length(vocabulary).to_numpy()[word_ids]
        )
        offsets = (
            nonempty_indices.searchsorted(word_lists.offsets.to_numpy())
            * _WORD.itemsize
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(hashes[word_ids[nonempty_indices]]),
        ]
        texts = pa.Array.from_buffers(pa.binary(), len(batch), buffers).cast(
            batch["text"].type
        )
        yield batch.set_column(batch.column_names.index("text"), "text", texts)


def _anchor_lengths(window: int, fractions: Sequence[float]) -> list[int]:
    return sorted({math.ceil(window * fraction) for fraction in fractions})


@stored_step
def _repeated_words(
    sources: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Run `_repeated_spans` on word hashes, with lengths and offsets measured in words."""
    words = store(sources.mapInArrow(_hash_words, sources.schema.toNullable()))
    return _repeated_spans(
        words, window, _anchor_lengths(window, _WORD_ANCHOR_SHARES), _WORD, sharding
    )


@stored_step
def _repeated_spans(
    sources: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    symbol: np.dtype,
    sharding: ShardingConfig,
) -> DataFrame:
    """Given (`source`, `text`, `copies`) rows, return each source that contains repeats with their `spans`.

    Each text is an array of dtype `symbol`, and all lengths and offsets are measured in symbols.
    """
    candidates = _suspects(sources, window, anchor_lengths[0], symbol)
    distinct = store(
        candidates.groupBy("anchor", "segment", "length").agg(
            F.sum("copies").alias("copies"),
            F.min(struct("source", "start")).alias("origin"),
        )
    )
    shard_key = xxhash64(
        F.min("origin")["source"], floor(F.min("origin")["start"] / _BUCKET_BYTES)
    )
    is_skewed = (count("*") > sharding.anchor_segments) & lit(len(anchor_lengths) > 1)
    anchors = store(
        distinct.groupBy("anchor")
        .agg(
            shard_key.alias("home"),
            is_skewed.alias("crowded"),
            F.min("copies").alias("fewest"),
        )
        .filter("fewest = 1")
    )
    bundles = _parcels(
        distinct.join(anchors, "anchor"), sources, window, symbol.itemsize
    )
    exact_duplicates = distinct.filter("copies > 1").selectExpr(
        "segment", "0L", "length"
    )
    repeats = _sort_shards(
        bundles.filter("NOT crowded"), window, symbol, sharding
    ).union(exact_duplicates)
    if not anchors.filter("crowded").isEmpty():
        skewed_segments = bundles.filter("crowded").selectExpr(
            "segments[0].segment AS source",
            "stretches[0] AS text",
            "segments[0].copies AS copies",
        )
        skewed_repeats = _repeated_spans(
            skewed_segments, window, anchor_lengths[1:], symbol, sharding
        )
        repeats = repeats.union(skewed_repeats.select("source", inline("spans")))
    source_span = span(col("start") + col("first"), col("start") + col("stop"))
    spans = (
        candidates.join(repeats, "segment")
        .groupBy("source")
        .agg(collect_set(source_span).alias("spans"))
    )
    return spans.withColumn("spans", merged_spans(col("spans")))


@stored_step
def _suspects(
    sources: DataFrame, window: int, anchor_length: int, symbol: np.dtype
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, as metadata without their content."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BYTES_AT_ONCE):
            records = split_into_segments(batch["text"], window, anchor_length, symbol)
            buffers = [None, pa.py_buffer(records["segment"].tobytes())]
            yield pa.record_batch(
                {
                    name: batch[name].take(records["row"].copy())
                    for name in ("source", "copies")
                }
                | {
                    name: records[name].copy()
                    for name in ("start", "length", "anchor", "recurs")
                }
                | {
                    "segment": pa.Array.from_buffers(
                        pa.binary(16), len(records), buffers
                    ).cast(pa.binary())
                }
            )

    segments = store(sources.mapInArrow(segment_batches, _SEGMENT_SCHEMA))
    occurrences = F.sum(col("copies") + col("recurs").cast("int")).alias("occurrences")
    repeated_anchors = store(
        segments.groupBy("anchor")
        .agg(occurrences)
        .filter("occurrences > 1")
        .select("anchor")
    )
    return segments.drop("recurs").join(
        hint_shuffle_join(repeated_anchors), "anchor", "left_semi"
    )


@stored_step
def _parcels(
    distinct: DataFrame, sources: DataFrame, window: int, width: int
) -> DataFrame:
    """Bundle sorted `segments` by source and shard key, with the text chunks (`stretches`) they cover.

    Each segment of a skewed anchor gets its own bundle. `width` is the number of bytes per symbol.
    """
    end = col("origin.start") + col("length") - window + 1
    segment_struct = struct("origin.start", end.alias("end"), "segment", "copies")
    bundles_by_source = (
        distinct.groupBy(
            "origin.source", "home", "crowded", when(col("crowded"), col("segment"))
        )
        .agg(sort_array(collect_list(segment_struct)).alias("segments"))
        .groupBy("source")
        .agg(collect_list(struct("home", "crowded", "segments")).alias("orders"))
    )

    def attach_chunks(bundle: Column, text: Column) -> Column:
        def extract_chunk(run: Column) -> Column:
            return _slice_bytes(
                text, width * run["start"], width * (run["end"] + window - 1)
            )

        return bundle.withField(
            "stretches", transform(merged_spans(bundle["segments"]), extract_chunk)
        )

    size = aggregate(
        "stretches", lit(0).cast("long"), lambda acc, chunk: acc + length(chunk)
    )
    texts = sources.select("source", "text").dropDuplicates(["source"])
    bundles = let(
        col("text"),
        lambda text: transform("orders", lambda bundle: attach_chunks(bundle, text)),
    )
    return (
        texts.join(bundles_by_source, "source")
        .select(inline(bundles))
        .withColumn("size", size)
    )


def _sort_shards(
    bundles: DataFrame, window: int, symbol: np.dtype, sharding: ShardingConfig
) -> DataFrame:
    """Return one row per run of repeated windows: its `segment` and the `first` and `stop` offsets within it."""
    spark = bundles.sparkSession
    total_bytes = bundles.agg(F.sum("size")).first()[0] or 1
    spill_dir = sharding.spill_dir or _create_shared_scratch_dir(spark)
    space = Workspace(spill_dir, sharding.memory_bytes)
    num_shards = sharding.shard_count(
        total_bytes, spark.sparkContext.defaultParallelism, can_spill=bool(spill_dir)
    )
    return store(
        bundles.repartitionById(num_shards, pmod("home", lit(num_shards)).cast("int"))
        .select("segments", "stretches")
        .mapInArrow(
            partial(_find_repeats, window=window, symbol=symbol, space=space),
            _RUN_SCHEMA,
        )
    )


def _find_repeats(
    batches: Iterator[pa.RecordBatch], window: int, symbol: np.dtype, space: Workspace
) -> Iterator[pa.RecordBatch]:
    segment_metadata = []
    shard_dtype = np.promote_types(symbol, np.uint16)

    def encode_batches() -> Iterator[np.ndarray]:
        for batch in batches:
            segment_metadata.append(batch["segments"].take(np.arange(len(batch))))
            chunks = batch["stretches"].flatten().to_pylist()
            content = (
                np.frombuffer(b"".join(chunks), symbol).astype(shard_dtype)
                + _FIRST_SYMBOL
            )
            yield np.insert(
                content, np.cumsum([*map(len, chunks)]) // symbol.itemsize, _STRETCH_END
            )

    shard = space.concatenate(chain(encode_batches(), [[0]]), shard_dtype)
    is_repeated = _flag_repeated_windows(
        shard if symbol == _BYTE else _rank_encode(shard, space), window, space
    )
    offset = -window
    for bundles in segment_metadata:
        runs = []
        for segments in bundles.to_pylist():
            for previous, segment in zip([None, *segments], segments):
                if not previous or previous["end"] != segment["start"]:
                    offset += window
                flags = is_repeated[
                    offset : (offset := offset + segment["end"] - segment["start"])
                ]
                for run in (
                    re.finditer(b"\1+", flags.tobytes())
                    if segment["copies"] == 1
                    else ()
                ):
                    runs.append(
                        (segment["segment"], run.start(), run.end() + window - 1)
                    )
        if runs:
            yield pa.record_batch(
                list(map(pa.array, zip(*runs))), ["segment", "first", "stop"]
            )


def _rank_encode(text: np.ndarray, space: Workspace) -> np.ndarray:
    """Replace each symbol with its dense rank in the shard, because the sort allocates an alphabet-sized table."""
    blocks = [text[start:end] for start, end in space.blocks(0, len(text))]
    alphabet = np.unique(np.concatenate([*map(np.unique, blocks)]))
    return space.concatenate(map(alphabet.searchsorted, blocks), np.int32)


def _flag_repeated_windows(
    text: np.ndarray, window: int, space: Workspace
) -> np.ndarray:
    """Return a boolean mask of the positions whose window also occurs elsewhere in the shard."""
    suffixes, lcp = suffix_array(text, window, space)
    is_repeated = space.empty(len(text), bool)
    is_repeated[:] = False
    for start, end in space.blocks(1, len(text)):
        ranks = start + np.flatnonzero(lcp[start:end] == window)
        is_repeated[suffixes[ranks]] = is_repeated[suffixes[ranks - 1]] = True
    return is_repeated


def _create_shared_scratch_dir(spark: SparkSession) -> str | None:
    """Create a directory in the session's shared scratch space. Return its path, or None if it is not mounted."""
    uri = urlparse(
        Location(spark, scratch_path(spark, "spill")).new_temporary_folder("queues")
    )
    scheme = (
        uri.scheme
        or urlparse(spark._jsc.hadoopConfiguration().get("fs.defaultFS")).scheme
    )
    return uri.path if scheme == "file" else None


def _remove_spans(text: Column, spans: Column) -> Column:
    """Concatenate the bytes outside `spans`. Casting between binary and string is lossless."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(text)))
    parts = let(
        text,
        lambda data: zip_with(
            starts, ends, lambda a, b: _slice_bytes(data, a, b).cast("string")
        ),
    )
    return array_join(parts, "").cast("binary")


def _slice_bytes(text: Column, start: Column, end: Column) -> Column:
    return substring(text, (start + 1).cast("int"), (end - start).cast("int"))
