"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All stages except
the last return documents and preserve any extra columns, regardless of their names. Every stage processes
texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillwise.llm.corpus import store
from tillwise.llm.decontamination import drop_contaminated
from tillwise.llm.jaccard_join import drop_near_duplicates
from tillwise.llm.line_dedup import drop_repeated_lines
from tillwise.llm.quality_rules import drop_low_quality_documents
from tillwise.llm.queries import pack_with_checksums, read_table
from tillwise.sources.scratch import scratch_path, scratch_scope

# A document that loses this fraction of its bytes to line deduplication is treated as a duplicate.
MAX_LINE_DEDUP_LOSS_RATIO = 0.8


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source.

    Null and empty texts are dropped as too short. IDs are ignored, and duplicate rows get the same result.
    """
    return drop_low_quality_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove multi-line chunks seen earlier in the corpus, and drop documents with little text remaining.

    Documents are ordered by ascending ID, nulls last. Null and empty texts are unchanged, and duplicate
    rows count as one document. If present, the `n_chars` column is updated to the new text length.
    """
    deduped_df = drop_repeated_lines(docs, max_loss=MAX_LINE_DEDUP_LOSS_RATIO)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Null IDs sort last. Duplicate rows are reduced to one. Null and empty texts never match and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts never match and are kept. IDs are ignored, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a 1,024-token sequence.

    All rows are packed, including duplicates and null IDs. A null or empty text yields only the end token.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to Parquet and reading it back for the next stage."""
    docs = read_table(spark, sf_dir)
    result_path = scratch_path(spark, "packed")
    with scratch_scope(spark):
        for name, stage in STAGES:
            path = result_path if stage is STAGES[-1][1] else scratch_path(spark, name)
            with scratch_scope(spark):
                docs = store(stage(spark, docs, sf_dir), path)
    return docs
