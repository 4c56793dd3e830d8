"""Deduplicate runs of lines across a corpus, such as menus, footers and quoted blocks.

Content-defined chunking picks boundaries with a rolling hash over line hashes. Each boundary depends only
on the two preceding lines, so a block splits into the same chunks regardless of its position or what is
inserted above it. Chunks are counted by hash, then duplicate candidates are compared byte by byte.

A block rarely starts or ends on a boundary, so each duplicate chunk is extended in both directions using
sliding windows of a few lines, compared the same way. A block with a few long lines may contain no chunk
at all, in which case a large enough window serves as the seed instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    get,
    inline_outer,
    lit,
    octet_length,
    posexplode_outer,
    rtrim,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillwise.llm.corpus import (
    hint_shuffle_join,
    with_row_key,
    row_key,
    seniority,
    store,
    stored_step,
    text_or_empty,
)
from tillwise.llm.expressions import let, merged_spans, positions, span

# Blank lines stay attached to the line above them.
_LINE_BREAK = r"\n(?=[^\S\n]*+\S)"
# Average number of lines between chunk boundaries.
_LINES_PER_BOUNDARY = 3
# Smaller blocks, such as the closing braces of two functions, repeat by chance.
MIN_BYTES = 64


def dedup_lines(
    docs: DataFrame,
    window: int = 2,
    keep_first: bool = True,
    min_bytes: int = MIN_BYTES,
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_removed_chunks` and `n_removed_bytes` for each input row.

    A chunk, or any `window` consecutive lines (minimum two), is removed if it has at least `min_bytes`
    and identical lines occur elsewhere in the corpus. Smaller duplicate windows that overlap it are also
    removed, up to the edges of the block. With `keep_first`, only earlier occurrences count (in the same
    document or one with a lower id), so at least one copy of every line is kept. Overlapping or adjacent
    removed chunks count as one. Null, empty and single-line texts are unchanged, and a text with every
    line removed becomes empty. Rows with the same id and text are treated as one document.
    """
    removed_bytes = octet_length("row.text") - octet_length("remaining")
    return _with_deduplicated_text(
        docs.select("doc_id", "text"), window, keep_first, min_bytes
    ).select(
        "row.doc_id",
        col("remaining").alias("text"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed_chunks"),
        coalesce(removed_bytes, lit(0)).cast("long").alias("n_removed_bytes"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    window: int = 2,
    keep_first: bool = True,
    min_bytes: int = MIN_BYTES,
    max_loss: float = 1.0,
) -> DataFrame:
    """Deduplicate `text` as in `dedup_lines`, preserving all other columns.

    Drop a row if the fraction of bytes removed reaches `max_loss` (by default, only if nothing remains).
    """
    is_below_max_loss = octet_length("remaining") > (1 - max_loss) * octet_length(
        "row.text"
    )
    return (
        _with_deduplicated_text(docs, window, keep_first, min_bytes)
        .filter(col("removed").isNull() | is_below_max_loss)
        .select(col("row").withField("text", col("remaining")).alias("row"))
        .select("row.*")
    )


def line_chunks(text: Column, min_bytes: int = MIN_BYTES) -> Column:
    """Return content-defined chunks as structs of `start` line, `end` line and `chunk` text.

    Each chunk runs from a boundary to the first boundary at least `min_bytes` later, or the end of the text.
    """
    return let(
        split(text, _LINE_BREAK),
        lambda lines: _attach_chunk_text(lines, _chunk_spans(lines, min_bytes)),
    )


def line_windows(text: Column, window: int = 2) -> Column:
    """Return sliding windows of `window` lines, with the same schema as `line_chunks`."""
    return let(
        split(text, _LINE_BREAK),
        lambda lines: _attach_chunk_text(lines, _window_spans(lines, window)),
    )


def chunk_hash(chunk: Column) -> Column:
    """Hash a chunk for counting, so only duplicate candidates need a byte-by-byte comparison."""
    return xxhash64(chunk)


def _chunk_spans(lines: Column, min_bytes: int) -> Column:
    def find_boundaries(hashes: Column) -> Column:
        def is_boundary(pos: Column) -> Column:
            first_hash = get(hashes, pos - 2)
            second_hash = get(hashes, pos - 1)
            rolling_hash = (
                shiftleft(first_hash, 1)
                .bitwiseOR(shiftrightunsigned(first_hash, 63))
                .bitwiseXOR(second_hash)
            )
            return (
                (pos == 0)
                | (pos == F.size(hashes))
                | (rolling_hash % _LINES_PER_BOUNDARY == 0)
            )

        return F.filter(sequence(lit(0), F.size(hashes)), is_boundary)

    def build_spans(bounds: Column) -> Column:
        def build_span(sizes: Column, k: Column) -> Column:
            def extend(acc: Column, size: Column) -> Column:
                extended = array(acc[0] + 1, acc[1] + size)
                return when(acc[1] > min_bytes, acc).otherwise(extended)

            # A line and its newline take at least two bytes, which limits the lookahead.
            lookahead = F.slice(sizes, k + 1, min_bytes // 2 + 2)
            return span(
                bounds[k], bounds[aggregate(lookahead, array(k, lit(0)), extend)[0]]
            )

        def get_segment_size(k: Column) -> Column:
            return (
                octet_length(
                    array_join(
                        F.slice(lines, bounds[k] + 1, bounds[k + 1] - bounds[k]), "\n"
                    )
                )
                + 1
            )

        indices = positions(F.size(bounds) - 1)
        segment_sizes = transform(indices, get_segment_size)
        return let(
            segment_sizes,
            lambda sizes: transform(indices, lambda k: build_span(sizes, k)),
        )

    spans = let(
        let(transform(lines, lambda line: xxhash64(line)), find_boundaries), build_spans
    )
    return F.filter(spans, lambda line_span: line_span["end"] - line_span["start"] > 1)


def _window_spans(lines: Column, window: int) -> Column:
    return transform(
        positions(F.size(lines) - window + 1), lambda start: span(start, start + window)
    )


def _attach_chunk_text(lines: Column, spans: Column) -> Column:
    """Add each span's text as `chunk`, without the final line ending or trailing blank lines.

    `chunk` is null if the span includes blank lines at the start of the document.
    """

    def with_chunk(line_span: Column) -> Column:
        first = line_span["start"].cast("int")
        last = line_span["end"].cast("int") - 1
        last_line = rtrim(substring_index(lines[last], "\n", 1), lit("\r"))
        chunk = concat_ws("\n", F.slice(lines, first + 1, last - first), last_line)
        return line_span.withField(
            "chunk", when((first > 0) | lines[0].rlike(r"\S"), chunk)
        )

    return transform(spans, with_chunk)


def _with_deduplicated_text(
    docs: DataFrame, window: int, keep_first: bool, min_bytes: int
) -> DataFrame:
    text = col("row.text").cast("string")
    removed = col("removed")

    def remove_spans(lines: Column) -> Column:
        retained_segments = zip_with(
            concat(array(lit(0)), removed["end"]),
            concat(removed["start"], array(F.size(lines))),
            lambda start, end: F.slice(
                lines, (start + 1).cast("int"), (end - start).cast("int")
            ),
        )
        retained_text = array_join(flatten(retained_segments), "\n")
        return let(retained_text, lambda x: when(x.rlike(r"\S"), x).otherwise(""))

    remaining = when(removed.isNull(), text).otherwise(
        let(split(text, _LINE_BREAK), remove_spans)
    )
    removals = _removals(docs, max(window, 2), keep_first, min_bytes)
    return (
        with_row_key(docs)
        .join(hint_shuffle_join(removals), "row_key", "left")
        .withColumn("remaining", remaining)
    )


@stored_step
def _removals(
    docs: DataFrame, window: int, keep_first: bool, min_bytes: int
) -> DataFrame:
    """Return the spans of line numbers to remove from each affected document."""
    candidates = _suspects(docs, window, min_bytes)
    sort_key = seniority("row_key", "start")
    duplicate_chunks = store(
        candidates.groupBy("chunk")
        .agg(F.min(sort_key).alias("earliest"), F.max(sort_key).alias("latest"))
        .filter("earliest != latest")
    )
    duplicates = candidates.join(hint_shuffle_join(duplicate_chunks), "chunk")
    if keep_first:
        duplicates = duplicates.filter(sort_key != col("earliest"))
    # Use spans of line breaks, which touch only when the corresponding line spans overlap.
    break_spans = collect_set(span(col("start"), col("end") - 1)).alias("breaks")
    seeds = collect_set(when(octet_length("chunk") >= min_bytes, col("start"))).alias(
        "seeds"
    )
    spans_by_doc = (
        duplicates.groupBy("row_key").agg(break_spans, seeds).filter("size(seeds) > 0")
    )
    blocks = _select_seeded_runs(merged_spans(col("breaks")), col("seeds"))
    return spans_by_doc.select("row_key", let(blocks, merged_spans).alias("removed"))


def _select_seeded_runs(runs: Column, seeds: Column) -> Column:
    """Return line spans for the runs of line breaks that contain a seed.

    With seeds and run ends sorted together, a run contains a seed if one immediately precedes its end.
    """

    def extract_seeded_spans(events: Column) -> Column:
        seeded_ends = F.filter(
            events,
            lambda event, i: (F.size(event) == 2) & (F.size(get(events, i - 1)) == 1),
        )
        return transform(seeded_ends, lambda event: span(event[1], event[0] + 1))

    end_events = transform(runs, lambda run: array(run["end"], run["start"]))
    return let(
        sort_array(concat(end_events, transform(seeds, lambda seed: array(seed)))),
        extract_seeded_spans,
    )


@stored_step
def _suspects(docs: DataFrame, window: int, min_bytes: int) -> DataFrame:
    """Return the chunks and windows whose hash occurs more than once.

    Chunks and windows overlap, so non-candidates are shuffled only as hashes to limit data volume.
    """
    texts = docs.select("doc_id", row_key(), text_or_empty().alias("text"))
    chunks = let(
        split("text", _LINE_BREAK),
        lambda lines: _attach_chunk_text(
            lines, concat(_chunk_spans(lines, min_bytes), _window_spans(lines, window))
        ),
    )
    chunk_hashes = transform(
        chunks["chunk"], lambda chunk: when(chunk.isNotNull(), chunk_hash(chunk))
    )
    hashes_df = store(
        texts.select("row_key", "text")
        .select("row_key", posexplode_outer(chunk_hashes).alias("number", "hash"))
        .filter("hash IS NOT NULL")
    )
    duplicate_hashes = store(
        hashes_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidate_indices = store(
        hashes_df.join(hint_shuffle_join(duplicate_hashes), "hash", "left_semi")
        .groupBy("row_key")
        .agg(collect_set("number").alias("numbers"))
    )

    def select_candidates(doc_chunks: Column) -> Column:
        return transform("numbers", lambda k: doc_chunks[k])

    candidate_docs = texts.join(hint_shuffle_join(candidate_indices), "row_key")
    return candidate_docs.select(
        "doc_id", "row_key", inline_outer(let(chunks, select_candidates))
    )
