"""Pack tokenized documents into fixed-length training sequences with little padding.

A document is split only if it exceeds the sequence length. Pieces are randomly assigned to groups of
bounded size, and each group is packed independently using first-fit decreasing. Token ids are
serialized as little-endian unsigned 32-bit integers in a binary column.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwise.functions.randomness import shuffle_key
from tillwise.llm.corpus import text_or_empty
from tillwise.llm.tokenizing import BatchTokenizer, load_tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_BYTES_AT_ONCE = 6 << 20
# Estimated per-row overhead on top of the text, so that tiny documents cannot overfill a group.
_ROW_BYTES = 128


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    group_bytes: int = 16 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and return one row per piece with its position in a sequence.

    Each piece has `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` (the document's
    token count), `ids`, `sequence_id` and `offset` within that sequence. Sequence ids are not consecutive.
    Each group holds the pieces for about `group_bytes` of text.

    Every input row is packed, including duplicates and rows with null ids. Null or empty text produces
    only `end_id`, and invalid UTF-8 bytes become replacement characters. Pieces of equal length are
    placed in order of `doc_id` and `start`.
    """
    total_bytes = (
        docs.agg(
            F.sum(octet_length(text_or_empty()).cast("long") + _ROW_BYTES)
        ).first()[0]
        or 1
    )
    pieces = _tokenize_and_split(docs, tokenizer_file, capacity, end_id)
    return _pack_groups(pieces, capacity, math.ceil(total_bytes / group_bytes), seed)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Build training sequences with padded `ids`, `n_tokens`, and their pieces' `doc_ids` and `offsets`.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(
                token_ids,
                padded_length * TOKEN_ID_DTYPE.itemsize,
                lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
            ).alias("ids"),
            "n_tokens",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the first bin it fits. Return the bin indices and offsets.

    Bins are the leaves of a tournament tree whose nodes store the maximum free space in their subtree,
    so finding the first fit takes one root-to-leaf traversal.
    """
    n_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces.

    `copy` numbers duplicate rows within a partition, so they can be assigned to different groups.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        load_tokenizer(tokenizer_file)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_counts = Counter()
        for sub_batch in (
            sub_batch for batch in batches for sub_batch in _split_batch_by_bytes(batch)
        ):
            copy_indices = []
            for key in zip(
                sub_batch["doc_id"].to_pylist(), sub_batch["text_hash"].to_pylist()
            ):
                copy_indices.append(row_counts[key])
                row_counts[key] += 1
            ids, offsets = BatchTokenizer(*tokenizer_broadcast.value).encode(
                sub_batch["text"]
            )
            doc_metadata = pa.record_batch(
                {"copy": copy_indices, "doc_id": sub_batch["doc_id"]}
            )
            yield split_into_pieces(
                doc_metadata,
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                capacity,
            )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.withColumn("text_hash", xxhash64("text")).mapInArrow(
        tokenize_partition, f"copy long, {PIECE_SCHEMA}"
    )


def _pack_groups(
    pieces: DataFrame, capacity: int, n_groups: int, seed: int
) -> DataFrame:
    """Pack each group in its own partition. Hash partitioning would send several groups to one task."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "start", "ids")),
        ]
        table = pa.Table.from_batches(batches).sort_by(sort_keys)
        bins, offsets = first_fit(table["length"].to_pylist(), capacity)
        sequence_ids = (table["group"][0].as_py() << 32) + np.array(bins, np.int64)
        packed = table.drop_columns(["copy", "group"]).append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        yield from packed.append_column(
            "offset", pa.array(offsets, pa.int64())
        ).to_batches()

    group_id = pmod(
        shuffle_key(seed, "doc_id", "copy", "start", "ids"), lit(n_groups)
    ).cast("int")
    partitioned = pieces.withColumn("group", group_id).repartitionById(
        n_groups, col("group")
    )
    return partitioned.mapInArrow(
        pack_partition, f"{PIECE_SCHEMA}, sequence_id long, offset long"
    )


def _split_batch_by_bytes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices of similar size, each with up to about `_BYTES_AT_ONCE` of text."""
    cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
    target_offsets = np.linspace(
        0, cumulative_bytes[-1], math.ceil(cumulative_bytes[-1] / _BYTES_AT_ONCE) + 1
    )
    bounds = np.unique(cumulative_bytes.searchsorted(target_offsets, "right"))
    return (batch[start:end] for start, end in zip(bounds, bounds[1:]))


def split_into_pieces(
    doc_metadata: pa.RecordBatch, ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split each document's ids into pieces of `capacity` plus a remainder, each with its `doc_metadata`."""
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    start = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    ) * capacity
    length = np.minimum(doc_tokens[doc_indices] - start, capacity)
    offsets = np.append(0, np.cumsum(length)) * TOKEN_ID_DTYPE.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(ids.astype(TOKEN_ID_DTYPE, copy=False)),
    ]
    return pa.record_batch(
        {
            **{
                name: doc_metadata[name].take(doc_indices)
                for name in doc_metadata.column_names
            },
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )
