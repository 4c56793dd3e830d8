"""Corpus operators configured with production parameters. Each query takes a session and a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    regexp_extract,
    sha2,
    size,
)

from tillwise.llm import url_filter
from tillwise.llm.collocations import top_collocations
from tillwise.llm.corpus import hint_shuffle_join
from tillwise.llm.decontamination import find_contamination
from tillwise.llm.expressions import constant_table
from tillwise.llm.hard_negatives import mine_hard_negatives, quantize_embeddings
from tillwise.llm.jaccard_join import jaccard_join
from tillwise.llm.language_id import LanguageModel
from tillwise.llm.license_scan import scan_licenses
from tillwise.llm.line_dedup import dedup_lines
from tillwise.llm.packing import pack_documents
from tillwise.llm.pattern_packing import pack_by_patterns
from tillwise.llm.quality_rules import evaluate_document_quality
from tillwise.llm.suffix_dedup import dedup_substrings
from tillwise.sources.tables import table_path

URL_LIST = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Hosts containing any of these words are labelled bad without a review.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
)
TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the curated list, falling back to rules mined from labelled URLs."""
    pages = read_table(spark, data_dir, "pages")
    mined_rules = url_filter.mine_rules(
        label_urls(pages, read_table(spark, data_dir, "labels"))
    )
    curated_rules = constant_table(
        spark, URL_LIST, "host string, path string, verdict string"
    )
    return url_filter.classify_urls(pages, curated_rules, mined_rules)


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each `url` with a `bad` label, which is null if unknown.

    The number in a page's URL path is its document ID. A page is bad if that document is labelled
    toxic or low quality, or if its host contains a blocked word.
    """
    url = col("url").cast("string")
    doc_id = (
        regexp_extract(url_filter.url_path(url), r"/(\d++)", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    reviews = labels.groupBy("doc_id").agg(
        expr("max(toxic = 1 OR quality = 0) AS rejected")
    )
    is_bad = url_filter.has_host_word(url, BLOCKED_HOST_WORDS) | col("rejected")
    urls_with_ids = pages.select(url, doc_id).filter("doc_id IS NOT NULL").distinct()
    reviewed_urls = urls_with_ids.join(hint_shuffle_join(reviews), "doc_id")
    return reviewed_urls.unionByName(
        pages.select(url), allowMissingColumns=True
    ).select("url", is_bad.alias("bad"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count at Jaccard similarity 0.8 over word 5-grams."""
    return jaccard_join(read_table(spark, data_dir)).drop("row_key")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token ID checksum."""
    return pack_with_checksums(read_table(spark, data_dir)).drop("ids")


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed chunks with `ids` and `ids_crc32`. The tokenizer directory defaults to `TOKENIZER_DIR`."""
    checksum = crc32("ids").alias("ids_crc32")
    chunks = pack_documents(docs, tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, host-level results and `kept` flag."""
    return evaluate_document_quality(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        "failed_rules",
        "host_rate",
        "host_rejected",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = LanguageModel.fit(docs.filter(~is_held_out))
    return model.predict(docs).select(
        "doc_id",
        coalesce(is_held_out, lit(False)).alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        "family",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document counts and a digest of the remaining bytes.

    Repeated passages of over 50 words are also counted, even if they are below the byte threshold for removal.
    """
    return dedup_substrings(read_table(spark, data_dir), min_words=51).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "n_repeated_words",
        expr("n_removed > 0 OR n_repeated_words > 0 AS has_repeats"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove multi-line chunks that appear earlier in the corpus from each document's text."""
    return dedup_lines(read_table(spark, data_dir))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words with at least 100 occurrences."""
    return top_collocations(read_table(spark, data_dir))


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_training_triples` on the `embeddings` table, using its existing labels."""
    return build_training_triples(read_table(spark, data_dir, "embeddings"))


def build_training_triples(embeddings: DataFrame) -> DataFrame:
    """For every hundredth vector and each of its five positives, mine the ten hardest negatives from all vectors."""
    quantized_df = quantize_embeddings(embeddings)
    return mine_hard_negatives(quantized_df, quantized_df.filter("vec_id % 100 = 0"))


def best_fit_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, splitting only oversized ones, and return each chunk's position."""
    chunks = pack_by_patterns(
        read_table(spark, data_dir), tokenizer_path(WORD_TOKENIZER_FILE)
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
