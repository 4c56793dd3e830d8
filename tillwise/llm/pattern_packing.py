"""Pack documents into as few sequences as possible, splitting only those that exceed the sequence length.

Spark counts the pieces of each length, and `packing_plan` turns that histogram into patterns with repeat
counts for the whole corpus. The n-th piece of a length is assigned to the n-th slot for that length. Each
task numbers its pieces locally, so a piece's global index only needs the count from preceding tasks.
Pieces are never sorted or gathered by length, however skewed the length distribution is.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    make_valid_utf8,
    spark_partition_id,
)

from tillwise.llm.corpus import rebatch_by_bytes, store, text_or_empty
from tillwise.llm.packing import PIECE_SCHEMA, split_into_pieces
from tillwise.llm.packing_plan import Pattern, plan_sequences
from tillwise.llm.tokenizing import create_batch_tokenizer, load_tokenizer
from tillwise.operators.skew import join_lookup
from tillwise.sources.tables import create_literal_df

_BYTES_AT_ONCE = 4 << 20
# Each row places `count` pieces of one length, from index `first`, with `each` per sequence from offset `at`.
_PLACEMENT_SCHEMA = (
    "length long, first long, count long, each long, first_sequence long, at long"
)


def pack_by_patterns(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `end_id`, and return one row per piece with its position in a sequence.

    Documents longer than `capacity` are split into pieces of that length plus a remainder. Each piece has
    `doc_id`, its index `piece`, `start` (token offset in the document), `length`, `ids`, `sequence_id` and
    `offset` within that sequence. Sequences are numbered from 0 with identical patterns adjacent, so
    shuffle them before training. Use `packing.assemble_sequences` to build them from these rows.

    Every input row is packed, including duplicates and rows with null ids; extra columns are ignored. Null
    or empty text produces only `end_id`, and invalid UTF-8 bytes become replacement characters. Pieces of
    equal length are assigned to slots in input order. Empty input produces no pieces.
    """
    pieces = store(_tokenize_and_number_pieces(docs, tokenizer_file, capacity, end_id))
    counts = store(pieces.groupBy("length", "task").count())
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts.groupBy("length").sum("count").collect():
        histogram[length] = count
    placements = create_literal_df(
        docs.sparkSession,
        _generate_placements(plan_sequences(histogram)),
        _PLACEMENT_SCHEMA,
    )

    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    partition_offsets = counts.select(
        "length", "task", (cumulative_count - col("count")).alias("earlier")
    )
    return (
        join_lookup(pieces, partition_offsets, ["length", "task"])
        # Safe to broadcast: the plan has only a few patterns per length, regardless of corpus size.
        .join(broadcast(placements), "length")
        .withColumn("place", expr("earlier + number - first"))
        .filter("place >= 0 AND place < count")
        .selectExpr(
            "doc_id",
            f"int(start div {capacity}) AS piece",
            "start",
            "length",
            "ids",
            "first_sequence + place div each AS sequence_id",
            "at + place % each * length AS offset",
        )
    )


def _tokenize_and_number_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize and split documents, adding `task` (partition id) and `number` (index per task and length)."""
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        load_tokenizer(tokenizer_file)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = create_batch_tokenizer(*tokenizer_broadcast.value)
        length_counts = Counter()
        for batch in rebatch_by_bytes(batches, _BYTES_AT_ONCE):
            ids, offsets = tokenizer.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            pieces = split_into_pieces(
                batch.select(["doc_id"]), ids, doc_tokens, capacity
            )
            local_indices = []
            for length in pieces["length"].to_pylist():
                local_indices.append(length_counts[length])
                length_counts[length] += 1
            yield pieces.append_column("number", pa.array(local_indices, pa.int64()))

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition, f"{PIECE_SCHEMA}, number long"
    ).withColumn("task", spark_partition_id())


def _generate_placements(plan: Counter[Pattern]) -> Iterator[tuple[int, ...]]:
    assigned_counts, sequence_id = Counter(), 0
    for pattern, repeats in sorted(plan.items()):
        offset = 0
        for length, run in groupby(pattern):
            n_per_sequence = len(list(run))
            yield length, assigned_counts[
                length
            ], n_per_sequence * repeats, n_per_sequence, sequence_id, offset
            assigned_counts[length] += n_per_sequence * repeats
            offset += n_per_sequence * length
        sequence_id += repeats
