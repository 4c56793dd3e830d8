"""Mine hard negatives for contrastive training with exact threshold joins (L2AP; Anastasiu and Karypis, 2014).

Each anchor has score ranges (`windows`) and needs the top-k rows in each. A join finds the rows that meet
a threshold, and anchors with too few results in a window are joined again at a lower threshold.

Each join builds an inverted index per block of rows. The index omits a row's trailing dimensions as long
as their norm alone cannot reach any threshold. Partial scores are accumulated over the index, pairs whose
upper bound from the remaining norms is below the threshold are pruned, and the rest are scored exactly.
A block emits only its top-k rows per window, so a heavily duplicated vector costs no more than any other.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    desc,
    expr,
    floor,
    forall,
    lit,
    row_number,
    sqrt,
    struct,
    transform,
)

from tillwise.errors import DataError
from tillwise.llm.corpus import hint_shuffle_join, store, stored_step
from tillwise.sources.tables import union_by_name

# Thresholds for successive joins, as fractions of a window's maximum score.
_POSITIVE_THRESHOLDS = (0.5, 0.28, 0.0)
_NEGATIVE_THRESHOLDS = (0.95, 0.7, 0.0)
# Number of dimensions per posting list.
_BAND = 16
_SCORES_PER_BATCH = 1 << 19
# Bounds are computed in single precision, so they are widened by this fraction of the norms per dimension.
_TOLERANCE = 1e-6

_HIT_SCHEMA = "anchor_id long, window long, vec_id long, score long"


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining.

    `positives` is the number of positives per anchor, and `negatives` is the number of negatives per
    positive. Negatives must score between `low_percent` and `high_percent` of the positive's score.
    Each task holds about `block_values` vector components for rows and the same number for anchors. The
    block size does not affect the result.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    block_values: int = 1 << 22

    def __post_init__(self):
        if not 0 <= self.low_percent < self.high_percent:
            raise ValueError(
                "The low percent must be at least 0 and below the high one"
            )


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id`, `label` and `vector`, quantizing each component x of `embedding` to floor(scale * x).

    Rows with a null ID, label or embedding, or with a null or non-finite component, are dropped. Other
    columns are ignored.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    vector = transform(components, lambda x: floor(x * scale)).alias("vector")
    valid_rows = embeddings.filter(
        expr("vec_id IS NOT NULL AND label IS NOT NULL") & is_finite
    )
    return valid_rows.select(
        col("vec_id").cast("long"), col("label").cast("long"), vector
    )


@stored_step
def mine_hard_negatives(
    rows: DataFrame, anchors: DataFrame, mining: MiningSettings = MiningSettings()
) -> DataFrame:
    """Return (`anchor_id`, `positive_id`, `negative_id`) triplets with the negative's `rank` and both scores.

    `rows` and `anchors` use the output schema of `quantize_embeddings`. A score is the exact inner product
    with the anchor. Results are ranked by descending score, then ascending ID. Positives are the top rows
    with the anchor's label, excluding the anchor itself. Negatives are the top rows with a different label
    that score within the configured percentage range, so a positive with a score below 0 has none. If fewer
    rows qualify than requested, all are returned. An empty input gives an empty result.

    Short or empty vectors are zero-padded. Duplicate rows count once, as does an ID with multiple vectors:
    a row uses its highest score, and an anchor uses its smallest label and vector. Vectors with norms so
    large that scores could overflow 63 bits raise an error.
    """
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    rows = store(
        rows.select("vec_id", "label", "vector").withColumns(
            {"norm": norm, "n": F.size("vector")}
        )
    )
    num_rows, num_dims, max_norm = rows.agg(
        F.count("*"), F.max("n"), F.max("norm")
    ).first()
    find_top_k = partial(
        _find_top_k_per_window,
        rows,
        num_rows,
        max(1, mining.block_values // (num_dims or 1)),
    )
    anchors = store(
        anchors.groupBy(col("vec_id").alias("anchor_id"))
        .agg(F.min(struct("label", "vector")).alias("first"))
        .select("anchor_id", "first.*")
    )

    max_score = ceil(norm * (max_norm or 0.0) * (1 + _TOLERANCE))
    positive_window = struct(
        expr("anchor_id AS id"), expr("0L AS low"), max_score.alias("high")
    )
    positives = find_top_k(
        anchors.withColumn("windows", array(positive_window)),
        mining.positives,
        same_label=True,
    )

    score = "CAST(score AS DECIMAL(19, 0))"
    low = f"({score} * {mining.low_percent} + 99) div 100"
    high = f"{score} * {mining.high_percent} div 100"
    negative_windows = expr(
        f"collect_list(struct(vec_id AS id, {low} AS low, {high} AS high)) AS windows"
    )
    anchors_with_windows = anchors.join(
        hint_shuffle_join(positives.groupBy("anchor_id").agg(negative_windows)),
        "anchor_id",
    )
    negatives = find_top_k(anchors_with_windows, mining.negatives, same_label=False)

    positive_pairs = positives.selectExpr(
        "anchor_id", "vec_id AS window", "score AS positive_score"
    )
    return negatives.join(
        hint_shuffle_join(positive_pairs), ["anchor_id", "window"]
    ).selectExpr(
        "anchor_id",
        "window AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def threshold_join(
    queries: np.ndarray, thresholds: np.ndarray, vectors: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query's index with the indices of vectors that may meet its threshold, which must be >= 0."""
    queries, vectors = queries.astype(np.float32), vectors.astype(np.float32)
    query_suffix_norms = _suffix_norms(queries)
    suffix_norms = _suffix_norms(vectors)
    min_scores = (
        thresholds
        - _TOLERANCE
        * vectors.shape[1]
        * query_suffix_norms[:, 0]
        * suffix_norms[:, 0].max()
    )
    min_scores = min_scores.astype(np.float32)
    prefix_lengths = (
        suffix_norms[:, :-1]
        >= (min_scores / np.maximum(query_suffix_norms[:, 0], 1)).min()
    ).sum(axis=1)
    indexed = np.where(
        np.arange(vectors.shape[1]) < prefix_lengths[:, None], vectors, 0
    )
    postings = []
    for band in (
        slice(start, start + _BAND) for start in range(0, vectors.shape[1], _BAND)
    ):
        row_indices = np.flatnonzero(indexed[:, band].any(axis=1))
        row_selector = row_indices if len(row_indices) < len(vectors) else slice(None)
        postings.append((band, row_selector, indexed[row_indices, band]))

    unindexed_norms = suffix_norms[np.arange(len(vectors)), prefix_lengths]
    batch_size = max(1, _SCORES_PER_BATCH // len(vectors))
    for start in range(0, len(queries), batch_size):
        batch_slice = slice(start, start + batch_size)
        upper_bounds = (
            unindexed_norms[:, None] * query_suffix_norms[batch_slice].T[prefix_lengths]
        )
        for band, row_indices, values in postings:
            upper_bounds[row_indices] += values @ queries[batch_slice, band].T
        for query_index, is_candidate in enumerate(
            np.ascontiguousarray((upper_bounds >= min_scores[batch_slice]).T), start
        ):
            yield query_index, np.flatnonzero(is_candidate)


def _find_top_k_per_window(
    rows: DataFrame,
    size: int,
    block_rows: int,
    anchors: DataFrame,
    count: int,
    same_label: bool,
) -> DataFrame:
    """Return the top `count` rows, with their `score` and `rank`, for each of the anchors' `windows`."""
    results = []
    rank_window = Window.partitionBy("anchor_id", "window").orderBy(
        desc("score"), "vec_id"
    )
    for share in _POSITIVE_THRESHOLDS if same_label else _NEGATIVE_THRESHOLDS:
        anchors = store(anchors)
        if not (num_anchors := anchors.count()) and results:
            break
        join_tile = partial(
            _join_blocks, share=share, count=count, same_label=same_label
        )
        hits = _group_into_tiles(
            rows, size, anchors, num_anchors, block_rows
        ).applyInArrow(lambda tile: join_tile(tile), _HIT_SCHEMA)
        ranked = store(
            hits.repartition("anchor_id", "window")
            .groupBy("anchor_id", "window", "vec_id")
            .agg(F.max("score").alias("score"))
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= count)
        )
        results.append(ranked)
        completed_windows = (
            ranked.filter(f"rank = {count}")
            .groupBy("anchor_id")
            .agg(expr("collect_list(window) AS ids"))
        )
        is_incomplete = f"w -> floor({share}D * w.high) > w.low AND NOT coalesce(array_contains(ids, w.id), false)"
        anchors = (
            anchors.join(hint_shuffle_join(completed_windows), "anchor_id", "left")
            .selectExpr(
                "anchor_id",
                "label",
                "vector",
                f"filter(windows, {is_incomplete}) AS windows",
            )
            .filter("size(windows) > 0")
        )
    # Deduplicate: hits from a higher threshold reappear with the same ranks at lower thresholds.
    return store(union_by_name(results).distinct())


def _group_into_tiles(
    rows: DataFrame, size: int, anchors: DataFrame, num_anchors: int, block_rows: int
) -> GroupedData:
    """Group rows and anchors for a blocked cross join, with one tile per (row block, anchor block) pair."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(math.ceil(size / block_rows), parallelism)
    anchor_blocks = math.ceil(num_anchors / block_rows) or 1

    def assign_tiles(
        df: DataFrame, key: str, num_blocks: int, num_replicas: int, tile: str
    ) -> DataFrame:
        replicated = df.selectExpr(
            "*", f"explode(sequence(0L, {num_replicas - 1})) AS other"
        )
        return replicated.withColumn(
            "tile", expr(tile.format(own=f"pmod(xxhash64({key}), {num_blocks})"))
        )

    vectors = rows.select("vec_id", "label", "vector")
    tiled = union_by_name(
        [
            assign_tiles(
                vectors,
                "vec_id",
                row_blocks,
                anchor_blocks,
                f"other * {row_blocks} + {{own}}",
            ),
            assign_tiles(
                anchors,
                "anchor_id",
                anchor_blocks,
                row_blocks,
                f"{{own}} * {row_blocks} + other",
            ),
        ]
    )
    num_partitions = min(row_blocks * anchor_blocks, 64 * parallelism)
    return tiled.drop("other").repartition(num_partitions, "tile").groupBy("tile")


def _join_blocks(
    tile: pa.Table, share: float, count: int, same_label: bool
) -> pa.Table:
    """Return the tile's top `count` rows at or above the threshold for each of its anchors' windows."""
    rows, anchors = (
        tile.filter(pc.is_valid(tile[key])) for key in ("vec_id", "anchor_id")
    )
    hits = []
    if len(rows) and len(anchors):
        num_dims = max(pc.max(pc.list_value_length(tile["vector"])).as_py(), 1)
        vectors, queries = (
            _to_matrix(side["vector"], num_dims) for side in (rows, anchors)
        )
        # Put low-magnitude dimensions last so the index can omit most of them.
        dim_order = np.argsort(-np.abs(vectors).sum(axis=0), kind="stable")
        ids = rows["vec_id"].to_numpy()
        labels = rows["label"].to_numpy()
        anchor_records = anchors.select(["anchor_id", "label", "windows"]).to_pylist()
        min_scores = [
            [max(w["low"], math.floor(share * w["high"])) for w in anchor["windows"]]
            for anchor in anchor_records
        ]
        thresholds = np.array(list(map(min, min_scores)), float)
        for i, candidates in threshold_join(
            queries[:, dim_order], thresholds, vectors[:, dim_order]
        ):
            candidates = candidates[
                (labels[candidates] == anchor_records[i]["label"]) == same_label
            ]
            candidates = candidates[ids[candidates] != anchor_records[i]["anchor_id"]]
            scores = vectors[candidates] @ queries[i]
            for window, min_score in zip(anchor_records[i]["windows"], min_scores[i]):
                in_range = (min_score <= scores) & (scores <= window["high"])
                top_hits = _select_top_k(
                    ids[candidates[in_range]], scores[in_range], count
                )
                hits += [
                    (anchor_records[i]["anchor_id"], window["id"], *hit)
                    for hit in top_hits
                ]
    columns = list(np.array(hits, np.int64).reshape(-1, 4).T)
    return pa.table(columns, ["anchor_id", "window", "vec_id", "score"])


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, count: int
) -> Sequence[tuple[int, int]]:
    """Return the top `count` distinct IDs with their highest scores, ordered by descending score, then ID."""
    best_scores: dict[int, int] = {}
    for i in np.lexsort((ids, -scores)):
        best_scores.setdefault(ids[i], scores[i])
        if len(best_scores) == count:
            break
    return list(best_scores.items())


def _to_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors)
    )
    if np.square(matrix, dtype=float).sum(axis=1).max() >= 2.0**62:
        raise DataError(
            "Some vectors are too long for exact scores; quantise them at a smaller scale"
        )
    return matrix


def _suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of every suffix of each vector, including the empty suffix."""
    squares = np.pad(np.square(vectors), [(0, 0), (0, 1)])
    return np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])
