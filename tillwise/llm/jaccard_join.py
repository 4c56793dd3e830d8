"""Find near-duplicate documents using MinHash LSH over word n-grams, followed by exact verification.

1. Exact duplicates are collapsed into one text with a count.
2. Texts that match on a band of their MinHash signatures share a bucket.
3. Texts in a hot (oversized) bucket are first compared with its most central text, the pivot. Those
   very close to it form a core, where the triangle inequality guarantees every link, so a large set
   of near-duplicates costs one comparison per text. Texts with too many unique n-grams to be linked
   are pruned from hot buckets, so dissimilar texts that quote the same passage are not compared.
4. Each text is assigned to one block of bounded weight: its heaviest small bucket, or a salted
   partition of its pivot group. Two blocks that share a bucket form a tile, unless both are in the
   same core. Each remaining candidate pair is therefore compared exactly once, and the largest
   bucket is spread over many tasks.
5. Each tile compares full n-gram sets and emits link counts and local components, never pairs.
6. Connected components over the cores and local components give the final clusters.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    mode,
    octet_length,
    pmod,
    size,
    struct,
    unhex,
    xxhash64,
)

from tillwise.llm.components import connected_components
from tillwise.llm.corpus import (
    hint_shuffle_join,
    content_hash,
    with_row_key,
    apply_text_udf,
    row_key,
    seniority,
    store,
    stored_step,
    text_or_empty,
)
from tillwise.llm.hashing import mix64, window_hashes, word_hashes

# A text's weight is its size in bytes. This lower bound also limits the number of texts per block.
_MIN_WEIGHT = 2_000
_COLUMNS_PER_BATCH = 4_096
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking texts whose word `n`-gram sets have a Jaccard similarity of at least `threshold`.

    `recall` is the probability of finding a pair exactly at the threshold; it is higher for closer pairs.
    `max_hashes` caps the signature length; longer signatures send fewer false positives to verification.
    `block_bytes` is the approximate size of the text on one side of a tile.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_bytes: int = 1_000_000

    def banding(self) -> tuple[int, int]:
        """Return (number of bands, rows per band), using the longest bands that meet the target recall."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def jaccard_join(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size`, `n_links` and `is_representative` for each input row.

    `n_links` counts the other rows similar to this one, including exact text matches and duplicate rows.
    A cluster is a connected component of linked rows, and its `class_id` is the id of its representative,
    the row with the lowest id. Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer
    than `n` words is a single n-gram. Null texts and texts without words match nothing.
    """
    # By the triangle inequality, two texts within half the maximum distance of a pivot are linked.
    return _classes(docs, similarity, core_threshold=(1 + similarity.threshold) / 2)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each cluster's representative with all its columns, once even if its row is duplicated."""
    # Link counts are not needed here, and all texts linked to a pivot end up in one cluster anyway.
    clusters = _classes(docs, similarity, core_threshold=similarity.threshold)
    representative_keys = (
        clusters.filter("is_representative").select("row_key").distinct()
    )
    return (
        with_row_key(docs)
        .dropDuplicates(["row_key"])
        .join(representative_keys, "row_key")
        .select("row.*")
    )


@stored_step
def _classes(
    docs: DataFrame, similarity: SimilaritySettings, core_threshold: float
) -> DataFrame:
    hasher = MinHashBandHasher(similarity.n, *similarity.banding())
    rows = store(
        docs.select(
            "doc_id",
            row_key(),
            content_hash(text_or_empty()).alias("node"),
            greatest(octet_length(text_or_empty()), lit(_MIN_WEIGHT)).alias("weight"),
            apply_text_udf(hasher.band_hashes, "array<long>").alias("bands"),
        )
    )
    texts = store(
        rows.filter("size(bands) > 0")
        .groupBy("node", "weight", "bands")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
    )
    links = _links(
        _candidates(texts, docs, similarity.block_bytes), similarity, core_threshold
    )
    roots = connected_components(
        links.filter("node != leader").selectExpr("node AS a", "leader AS b")
    )
    members = store(
        texts.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(roots, "node", "left")
        .select(
            "node",
            "copies",
            seniority("node").alias("seniority"),
            coalesce("root", "node").alias("root"),
            expr("coalesce(links, 0) + copies - 1 AS n_links"),
        )
        .filter("n_links > 0")
    )
    clusters = store(
        members.groupBy("root").agg(
            F.min("seniority").alias("senior"), F.sum("copies").alias("size")
        )
    )
    return rows.join(members.join(clusters, "root"), "node", "left").selectExpr(
        "doc_id",
        "row_key",
        "IF(root IS NULL, doc_id, senior.doc_id) AS class_id",
        "coalesce(size, 1) AS class_size",
        "coalesce(n_links, 0) AS n_links",
        "root IS NULL OR (doc_id <=> senior.doc_id AND node = senior.node) AS is_representative",
    )


def ngram_hashes(text: bytes, n: int) -> np.ndarray:
    """Return the hash of each word n-gram in the text, in order."""
    words = text.lower().split()
    return (
        window_hashes(word_hashes(words), min(n, len(words)))
        if words
        else np.empty(0, np.uint64)
    )


class MinHashBandHasher:
    """Computes a text's MinHash signature and hashes each band to a single integer."""

    def __init__(self, n: int, bands: int, rows: int):
        rng = np.random.default_rng(0)
        self._n = n
        self._permutations = (
            rng.integers(1 << 32, size=(bands * rows, 1), dtype=np.uint32) | 1
        )
        self._band_weights = (
            rng.integers(1 << 64, size=(bands, rows), dtype=np.uint64) | 1
        )

    def band_hashes(self, text: bytes) -> np.ndarray:
        ngrams = ngram_hashes(text, self._n).astype(np.uint32)
        if not len(ngrams):
            return np.empty(0, np.int64)
        batch_starts = range(0, len(ngrams), _COLUMNS_PER_BATCH)
        minima = [
            (self._permutations * ngrams[i : i + _COLUMNS_PER_BATCH]).min(axis=1)
            for i in batch_starts
        ]
        signature = np.minimum.reduce(minima).reshape(self._band_weights.shape)
        return mix64((signature * self._band_weights).sum(axis=1)).view(np.int64)


@stored_step
def _candidates(texts: DataFrame, docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each `text` that shares a bucket, with its hot (`crowded`) and small (`quiet`) buckets.

    Small buckets fit in one block, and `home` is the heaviest of them. Texts in hot buckets get a `pivot`.
    """
    entries = texts.select("node", "weight", "copies", explode("bands").alias("band"))
    buckets = store(
        entries.groupBy("band")
        .agg(F.count("*").alias("texts"), F.sum("weight").alias("load"))
        .filter("texts > 1")
    )
    bucket_members = store(entries.join(hint_shuffle_join(buckets), "band"))
    pivots = store(_select_pivots(bucket_members.filter(col("load") > block_bytes)))
    candidate_metadata = (
        bucket_members.join(pivots, "band", "left")
        .groupBy("node", "copies", "weight")
        .agg(
            expr("collect_list(band) FILTER (WHERE pivot IS NOT NULL) AS crowded"),
            expr("collect_list(band) FILTER (WHERE pivot IS NULL) AS quiet"),
            expr("max(struct(load, band)) FILTER (WHERE pivot IS NULL)")["band"].alias(
                "home"
            ),
            unhex(mode(F.hex("pivot"), deterministic=True)).alias("pivot"),
        )
    )
    contents = docs.select(
        content_hash(text_or_empty()).alias("node"),
        text_or_empty().cast("binary").alias("text"),
    )
    return contents.dropDuplicates(["node"]).join(candidate_metadata, "node")


def _select_pivots(hot_bucket_members: DataFrame) -> DataFrame:
    """Select each `band`'s most central text, the one with the most band collisions, as its pivot."""
    return (
        hot_bucket_members.groupBy("node")
        .agg(F.sum("texts").alias("agreements"), collect_list("band").alias("bands"))
        .select("node", "agreements", explode("bands").alias("band"))
        .groupBy("band")
        .agg(F.max(struct("agreements", "node"))["node"].alias("pivot"))
    )


@stored_step
def _links(
    candidates: DataFrame, similarity: SimilaritySettings, core_threshold: float
) -> DataFrame:
    """Return each linked text's matching row count (`links`) and local root (`leader`), per core or tile."""
    cores = store(_assign_cores(candidates, similarity.n, core_threshold))
    core_sizes = store(cores.groupBy("core").agg(F.sum("copies").alias("size")))
    core_links = cores.join(core_sizes, "core").selectExpr(
        "node", "core AS leader", "size - copies AS links"
    )
    routes = _assign_block_pairs(
        candidates,
        cores,
        store(_find_isolated_texts(candidates, similarity)),
        similarity.block_bytes,
    )
    routed_candidates = candidates.select("node", "text", "copies").join(routes, "node")
    return _verify_candidates(routed_candidates, similarity).unionByName(core_links)


def _assign_cores(candidates: DataFrame, n: int, threshold: float) -> DataFrame:
    """Return texts whose similarity to their pivot meets `threshold`, with the pivot as their `core` id."""

    @arrow_udf("double")
    def jaccard(texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                jaccard_matrix([a.as_py(), b.as_py()], n)[0, 1]
                for a, b in zip(texts, pivot_texts)
            ]
        )

    hot_candidates = candidates.filter("pivot IS NOT NULL")
    pivot_pairs = hot_candidates.join(
        hot_candidates.selectExpr("node AS pivot", "text AS pivot_text"), "pivot"
    )
    core_members = pivot_pairs.filter(jaccard("text", "pivot_text") >= threshold)
    return core_members.selectExpr("node", "copies", "pivot AS core")


def _find_isolated_texts(
    candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return texts in hot buckets that have too many unique n-grams to match another text there.

    Hash collisions between n-grams or texts are safe: they can only prevent a text from being pruned.
    """

    def hash_ngrams(text: bytes) -> np.ndarray:
        return ngram_hashes(text, similarity.n).view(np.int64)

    # Use a numeric text id, because aggregating a binary column would force Spark to sort the n-grams.
    hot_candidates = candidates.filter("pivot IS NOT NULL").withColumn(
        "number", xxhash64("node")
    )
    isolated_ids = (
        hot_candidates.select(
            "number", apply_text_udf(hash_ngrams, "array<long>").alias("grams")
        )
        .select(
            "number",
            size("grams").alias("length"),
            explode_outer("grams").alias("gram"),
        )
        .groupBy("gram")
        .agg(
            F.min("number").alias("number"),
            F.max("number").alias("last"),
            F.max("length").alias("length"),
        )
        .filter("number = last")
        .groupBy("number", "length")
        .count()
        .filter((col("length") - col("count")) / col("length") < similarity.threshold)
    )
    nodes_by_id = hot_candidates.groupBy("number").agg(
        F.min("node").alias("node"), F.count("*").alias("owners")
    )
    return (
        nodes_by_id.filter("owners = 1")
        .join(isolated_ids, "number", "left_semi")
        .select("node")
    )


def _assign_block_pairs(
    candidates: DataFrame, cores: DataFrame, isolated: DataFrame, block_bytes: int
) -> DataFrame:
    """Return the `block` and each `partner` block for every text that still needs comparisons.

    A pivot's core and non-core texts form separate pivot groups (`crowd`). Each is salted into blocks by
    its own weight, so a few non-core texts share one block and the large core is shuffled only once.
    """
    group_key = expr(
        "IF(pivot IS NULL OR is_loner, NULL, xxhash64(pivot, core)) AS crowd"
    )
    texts = store(
        candidates.join(cores, "node", "left")
        .join(isolated.withColumn("is_loner", lit(True)), "node", "left")
        .select("node", "weight", "core", "home", "quiet", "crowded", group_key)
    )
    num_blocks = ceil(F.sum("weight") / block_bytes).alias("parts")
    pivot_groups = store(
        texts.filter("crowd IS NOT NULL").groupBy("crowd").agg(num_blocks)
    )
    salted_key = xxhash64("crowd", pmod(xxhash64("node"), "parts"))
    group_members = store(
        texts.join(pivot_groups, "crowd").withColumn("block", salted_key)
    )
    ungrouped_texts = texts.filter("crowd IS NULL").withColumn("block", col("home"))
    assigned_texts = group_members.unionByName(
        ungrouped_texts, allowMissingColumns=True
    )
    return (
        _route_hot_buckets(group_members)
        .union(_route_small_buckets(assigned_texts))
        .distinct()
    )


def _route_hot_buckets(group_members: DataFrame) -> DataFrame:
    """Pair each text with all blocks of every pivot group that shares one of its hot buckets."""
    group_bands = store(
        group_members.select(
            "crowd", "core", "parts", explode("crowded").alias("band")
        ).distinct()
    )
    group_pairs = store(
        group_bands.join(
            group_bands.selectExpr(
                "band", "crowd AS their_crowd", "parts AS their_parts"
            ),
            "band",
        )
        .filter("core IS NULL OR crowd != their_crowd")
        .groupBy("crowd", "their_crowd", "their_parts")
        .agg(collect_list("band").alias("common"))
    )
    return (
        group_members.join(group_pairs, "crowd")
        .filter(arrays_overlap("crowded", "common"))
        .withColumn("part", explode(expr("sequence(0L, their_parts - 1)")))
        .select("node", "block", xxhash64("their_crowd", "part").alias("partner"))
    )


def _route_small_buckets(texts: DataFrame) -> DataFrame:
    """Pair each text with the block of every text in its small buckets, whose size bounds the fan-out."""
    entries = texts.select("node", "core", "block", explode("quiet").alias("band"))
    blocks = collect_set("block").alias("blocks")
    return (
        entries.join(
            store(entries.groupBy("band", col("core").alias("their_core")).agg(blocks)),
            "band",
        )
        .filter("core IS NULL OR NOT core <=> their_core")
        .select("node", "block", explode("blocks").alias("partner"))
    )


def _verify_candidates(
    routed_candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Repartition candidates by tile and verify one tile at a time within each task."""
    schema = pa.schema(
        {"node": pa.binary(), "leader": pa.binary(), "links": pa.int64()}
    )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("low", "high"),
        )
        links = (
            link for _, tile in tiles for link in _link_tile(list(tile), similarity)
        )
        for link_batch in batched(links, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(link_batch), schema)

    return (
        routed_candidates.withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .repartition("low", "high")
        .sortWithinPartitions("low", "high", "node")
        .mapInArrow(verify_tiles, "node binary, leader binary, links long")
    )


def _link_tile(tile: Sequence[dict], similarity: SimilaritySettings) -> Iterator[dict]:
    if len(tile) < 2:
        return
    adjacency = (
        jaccard_matrix([row["text"] for row in tile], similarity.n)
        >= similarity.threshold
    )
    is_single_block = tile[0]["low"] == tile[0]["high"]
    side = (
        np.arange(len(tile))
        if is_single_block
        else np.array([row["block"] for row in tile])
    )
    adjacency &= side[:, None] != side
    link_counts = adjacency @ np.array([row["copies"] for row in tile])

    labels = np.arange(len(tile))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        labels, previous_labels = min_labels[min_labels], labels
    for i in np.flatnonzero(link_counts):
        yield {
            "node": tile[i]["node"],
            "leader": tile[labels[i]]["node"],
            "links": link_counts[i],
        }


def jaccard_matrix(texts: Sequence[bytes], n: int) -> np.ndarray:
    """Return exact pairwise Jaccard similarities for a small set of texts. The diagonal is undefined."""
    ngram_ids = {}
    id_counter = count()
    ngram_sets = []
    for text in texts:
        words = text.lower().split()
        ngrams = zip(*(words[shift:] for shift in range(min(n, len(words)))))
        ngram_sets.append(
            np.fromiter(set(map(ngram_ids.setdefault, ngrams, id_counter)), np.int64)
        )
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    text_indices, ngrams = np.repeat(np.arange(len(ngram_sets)), sizes), np.concatenate(
        ngram_sets
    )

    # Only n-grams that occur in at least two texts get a column in the incidence matrix.
    is_shared = np.bincount(ngrams) > 1
    batch_ids, columns = np.divmod(
        np.where(is_shared, np.cumsum(is_shared) - 1, -1)[ngrams], _COLUMNS_PER_BATCH
    )
    intersection_sizes = np.zeros((len(ngram_sets), len(ngram_sets)))
    for batch_id in range(math.ceil(is_shared.sum() / _COLUMNS_PER_BATCH)):
        in_batch = batch_ids == batch_id
        incidence = np.zeros((len(ngram_sets), columns[in_batch].max() + 1), np.float32)
        incidence[text_indices[in_batch], columns[in_batch]] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)
