"""Split CSV files into records in parallel, with support for multiline quoted values.

A task reading from the middle of a file cannot know whether it starts inside a quoted value, so it groups
its lines into blocks and computes record boundaries for both cases. One cumulative pass over the block
summaries resolves each block's initial quote state. Only records that span blocks are shuffled.

As in spreadsheets, a quote opens a value only at the start of a field. Elsewhere it is a literal character.
"""

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    instr,
    last,
    length,
    lit,
    rtrim,
    size,
    when,
)

from tillwise.sources.scratch import materialize

_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_COMPLETE_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_NON_BLANK_CHAR = r"[^\x00-\x20]"

_BLOCK_KEYS = ["file", "split", "block"]
_BLOCK_SCHEMA = """file string, split bigint, block bigint, lines array<string>,
    ends_if_outside array<int>, open_if_outside boolean, ends_if_inside array<int>, open_if_inside boolean"""


def has_multiline_values(spark: SparkSession, path: str) -> bool:
    """Return whether any line contains an unclosed quoted value."""
    return not spark.read.text(path).filter(_has_unclosed_quote(col("value"))).isEmpty()


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return header and data DataFrames, each with a `record` column. Blank records are skipped."""
    blocks = materialize(
        _read_lines(spark, path).mapInArrow(_pack_lines_into_blocks, _BLOCK_SCHEMA)
    )
    states = materialize(_block_start_states(blocks))
    headers = _assemble_records(blocks, states.filter("first = 0")).filter("number = 0")
    return headers.select("record"), _assemble_records(blocks, states).filter(
        "number > 0"
    ).select("record")


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & ~line.rlike(_COMPLETE_RECORD)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their terminators and flag those that end inside a quoted value.

    `opens` assumes the line starts outside a quoted value; `stays` assumes it starts inside one.
    """
    text = concat("value", lit("\n"))
    line = col("line")
    has_bare_cr = instr("value", "\r").between(1, length("value") - 1)
    parts = when(has_bare_cr, F.split(text, r"(?<=\r)(?!\n)")).otherwise(array(text))
    metadata_cols = expr("_metadata.file_path AS file"), expr(
        "_metadata.file_block_start AS split"
    )
    stays_quoted = ~line.contains('"') | _has_unclosed_quote(concat(lit('"'), line))
    lines = spark.read.text(path, lineSep="\n").select(
        *metadata_cols, explode(parts).alias("line")
    )
    return lines.withColumns(
        {"opens": _has_unclosed_quote(line), "stays": stays_quoted}
    )


def _pack_lines_into_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one block row per file split in each batch, dropping blank lines before the header."""
    block_ids, seen_files = count(), set()
    for batch in filter(len, batches):
        file_changes, split_changes = (
            pc.not_equal(batch[k][1:], batch[k][:-1]) for k in ("file", "split")
        )
        boundaries = np.flatnonzero(pc.or_(file_changes, split_changes)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            rows = batch[start:stop]
            file = batch["file"][start].as_py()
            split = batch["split"][start].as_py()
            if split == 0 and file not in seen_files:
                if (
                    offset := pc.match_substring_regex(rows["line"], _NON_BLANK_CHAR)
                    .index(True)
                    .as_py()
                ) < 0:
                    continue
                rows = rows[offset:]
                seen_files.add(file)
            block = {"file": [file], "split": [split], "block": [next(block_ids)]}
            block["lines"] = pa.ListArray.from_arrays([0, len(rows)], rows["line"])
            for case, in_quotes in (("outside", False), ("inside", True)):
                is_open = _quote_state_after_lines(
                    np.asarray(rows["opens"]), np.asarray(rows["stays"]), in_quotes
                )
                block[f"ends_if_{case}"] = pa.array(
                    [np.flatnonzero(~is_open) + 1], pa.list_(pa.int32())
                )
                block[f"open_if_{case}"] = is_open[-1:]
            yield pa.record_batch(block)


def _quote_state_after_lines(
    opens_quote: np.ndarray, stays_quoted: np.ndarray, in_quotes: bool
) -> np.ndarray:
    """Return whether each line ends inside a quoted value. A line preserves, toggles or resets the state."""
    toggles = np.append(0, np.cumsum(opens_quote & ~stays_quoted))
    last_reset = np.maximum.accumulate(
        np.where(opens_quote == stays_quoted, np.arange(1, len(opens_quote) + 1), 0)
    )
    return np.append(in_quotes, opens_quote)[last_reset] ^ (
        (toggles[1:] - toggles[last_reset]) % 2 == 1
    )


def _block_start_states(blocks: DataFrame) -> DataFrame:
    """Compute each block's initial quote state (`inside`) and first record number in the file (`first`)."""
    window = (
        Window.partitionBy("file")
        .orderBy("split", "block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    toggles = expr("count_if(open_if_outside AND NOT open_if_inside)").over(window)
    reset_offset = expr(
        "IF(open_if_outside = open_if_inside, int(open_if_outside) - flips, NULL)"
    )
    state = coalesce(last(reset_offset, ignorenulls=True).over(window), lit(0)) + col(
        "flips"
    )
    record_offset = F.sum(expr("IF(inside, if_inside, if_outside)")).over(window)
    record_counts = {
        f"if_{case}": size(f"ends_if_{case}") for case in ("outside", "inside")
    }
    return (
        blocks.withColumns(record_counts)
        .withColumn("flips", toggles)
        .withColumn("inside", state % 2 == 1)
        .select(*_BLOCK_KEYS, "inside", coalesce(record_offset, lit(0)).alias("first"))
    )


def _assemble_records(blocks: DataFrame, start_states: DataFrame) -> DataFrame:
    """Return each `record` with its `number`, merging fragments of records that span adjacent blocks."""
    boundaries_sql = "concat(array(0), IF(inside, ends_if_inside, ends_if_outside), array(size(lines)))"
    resolved_blocks = blocks.join(start_states, _BLOCK_KEYS).withColumn(
        "cuts", expr(boundaries_sql)
    )

    def extract_fragments(indices_sql: str) -> DataFrame:
        text_sql = "array_join(slice(lines, cuts[k] + 1, cuts[k + 1] - cuts[k]), '')"
        fragments_sql = f"transform({indices_sql}, k -> struct(first + k AS number, {text_sql} AS record))"
        return resolved_blocks.selectExpr(
            *_BLOCK_KEYS, f"inline_outer({fragments_sql})"
        )

    inner_records = extract_fragments(
        "slice(sequence(0, size(cuts)), 2, greatest(size(cuts) - 3, 0))"
    )
    sorted_fragments_sql = (
        "sort_array(collect_list(struct(split, block, record))).record"
    )
    edge_fragments = extract_fragments(
        "array_distinct(array(0, size(cuts) - 2))"
    ).groupBy("file", "number")
    edge_records = edge_fragments.agg(
        expr(f"array_join({sorted_fragments_sql}, '') AS record")
    )
    records = inner_records.select("number", "record").union(
        edge_records.select("number", "record")
    )
    non_blank = records.filter(col("record").rlike(_NON_BLANK_CHAR))
    return non_blank.withColumn("record", rtrim("record", lit("\r\n")))
