"""Exact evaluation metrics for classifiers and regressors.

Classification metrics take rows with a `score` and a 0/1 `label`, as produced by `labelled_scores`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    expr,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    try_divide,
)

from tillwise.functions.columns import array_literal, parse_expressions, nan_to_null
from tillwise.operators.ordering import with_running_totals, with_rank

# Cast counts to double before multiplying: positives * negatives can overflow a 64-bit integer.
_ROC_AUC = (
    "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg)) AS roc_auc"
)
_AVERAGE_PRECISION = "try_divide(sum(pos * (tp / (tp + fp))), sum(pos)) AS pr_auc"
_F1 = "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)"


def model_scores(
    df: DataFrame, models: Mapping[str, str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per `model` and non-missing `score`. `models` maps names to score columns."""
    score_structs = (
        struct(lit(model).alias("model"), nan_to_null(column).alias("score"))
        for model, column in models.items()
    )
    return df.select(*passthrough_columns, inline(array(*score_structs))).filter(
        "score IS NOT NULL"
    )


def labelled_scores(
    df: DataFrame,
    models: Mapping[str, str],
    label: str,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return `model_scores` with a `label` column, for the rows labelled 0 or 1."""
    labelled = df.withColumn("label", col(label)).filter("label IN (0, 1)")
    return model_scores(labelled, models, [*passthrough_columns, "label"])


class ScoreLevels:
    """Label counts per distinct score, from which all ranking metrics are derived.

    The counts are materialised, so computing several metrics scans the input only once.
    """

    def __init__(self, scored: DataFrame, by: Sequence[str] = ()):
        self.by = list(by)
        counts = scored.groupBy(*by, "score").agg(
            expr("count_if(label = 1) AS pos"), expr("count_if(label = 0) AS neg")
        )
        measures = {"pos": "pos", "neg": "neg", "levels": lit(1)}
        self._levels = with_running_totals(
            counts, [-col("score")], measures, by
        ).withColumnsRenamed(
            {"pos_so_far": "tp", "neg_so_far": "fp", "levels_so_far": "point"}
        )

    def roc_auc(self) -> DataFrame:
        """Compute ROC-AUC, counting tied pairs as half. It is null if only one class is present."""
        return self._per_group("sum(pos + neg) AS row_count", _ROC_AUC)

    def average_precision(self) -> DataFrame:
        """Compute `pr_auc` as precision weighted by each increase in recall, without interpolation."""
        return self._per_group(_AVERAGE_PRECISION)

    def classification_metrics(self, threshold: float = 0.5) -> DataFrame:
        """Compute confusion counts, precision, recall and F1 at `threshold`, plus ROC-AUC and PR-AUC."""
        predicted_positive = f"score >= {float(threshold)!r}D"
        counts = self._per_group(
            f"sum(IF({predicted_positive}, 0, neg)) AS tn",
            f"sum(IF({predicted_positive}, neg, 0)) AS fp",
            f"sum(IF({predicted_positive}, 0, pos)) AS fn",
            f"sum(IF({predicted_positive}, pos, 0)) AS tp",
            _ROC_AUC,
            _AVERAGE_PRECISION,
        )
        rates = parse_expressions(
            precision="coalesce(try_divide(tp, tp + fp), 0D)",
            recall="coalesce(try_divide(tp, tp + fn), 0D)",
            f1=_F1,
        )
        return counts.withColumns(rates).select(
            *self.by, "tn", "fp", "fn", "tp", *rates, "roc_auc", "pr_auc"
        )

    def curves(self, groups: DataFrame | None = None) -> DataFrame:
        """Return all ROC and precision-recall curve points, from point 0 (no predicted positives).

        Pass all groups in `groups` to also emit point 0 for those with no scored rows.
        """
        groups = self._levels.filter("point = 1") if groups is None else groups
        points = parse_expressions(
            point="point",
            threshold="score",
            tp="tp",
            fp="fp",
            false_positive_rate="try_divide(fp, neg_total)",
            recall="try_divide(tp, pos_total)",
            precision="tp / (tp + fp)",
        )
        origin = dict.fromkeys(points, 0) | {"threshold": None, "precision": 1}
        return self._levels.select(
            *self.by, *(points[name].alias(name) for name in points)
        ).unionByName(
            groups.select(*self.by, *(lit(origin[name]).alias(name) for name in points))
        )

    def calibration_table(self, num_bins: int = 10) -> DataFrame:
        """Compute mean score and actual positive rate per quantile bin. Ties go to the lower bin."""
        # Edge k is the sorted score at index floor(k * (n - 1) / num_bins). It lies strictly below a
        # score exactly when that index is smaller than the number of rows below the score.
        rows_below = "(pos_total - tp + neg_total - fp)"
        edges_below = f"({num_bins} * {rows_below} - 1) div (pos_total + neg_total - 1)"
        bin_number = expr(f"int(IF({rows_below} = 0, 1, 1 + {edges_below})) AS bin")
        return self._levels.groupBy(*self.by, bin_number).agg(
            expr("sum(pos + neg) AS row_count"),
            expr(
                "sum(score * (pos + neg)) / sum(pos + neg) AS mean_predicted_probability"
            ),
            expr("sum(pos) / sum(pos + neg) AS actual_positive_rate"),
        )

    def calibration_error(self, num_bins: int = 10) -> DataFrame:
        """Compute expected calibration error: mean |predicted - actual| rate, weighted by bin size."""
        bin_metrics = {
            "mean_score": "mean_predicted_probability",
            "actual_rate": "actual_positive_rate",
            "calibration_error": "abs(mean_predicted_probability - actual_positive_rate)",
        }
        return (
            self.calibration_table(num_bins)
            .groupBy(*self.by)
            .agg(
                F.sum("row_count").alias("row_count"),
                *(
                    expr(f"sum(row_count * {value}) / sum(row_count) AS {name}")
                    for name, value in bin_metrics.items()
                ),
            )
        )

    def _per_group(self, *aggregates: str) -> DataFrame:
        return self._levels.groupBy(*self.by).agg(*map(expr, aggregates))


@dataclass(frozen=True)
class ThresholdGrid:
    """Evenly spaced decision thresholds, including both endpoints."""

    first: float = 0.05
    last: float = 0.95
    step: float = 0.01

    def values(self) -> list[float]:
        if self.step <= 0 or self.last < self.first:
            raise ValueError(f"{self} holds no threshold")
        num_steps = int((self.last - self.first) / self.step + 1e-9)
        return [round(self.first + i * self.step, 12) for i in range(num_steps + 1)]


def threshold_sweep(
    scored: DataFrame,
    grid: ThresholdGrid = ThresholdGrid(),
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Compute confusion counts and F1 at every threshold in a single pass over the input.

    `is_best` marks the highest F1 in each group, breaking ties by lowest threshold. Groups listed in
    `groups` appear in the output even if they have no scored rows.
    """
    if groups is not None:
        scored = scored.unionByName(groups, allowMissingColumns=True)
    values = grid.values()
    thresholds = array_literal(values, "double")
    nearest_index = expr(
        f"int(greatest(0, least({len(values) - 1}, rint((score - {grid.first}) / {grid.step}))))"
    )
    num_thresholds_met = nearest_index + (
        col("score") >= get(thresholds, nearest_index)
    ).cast("int")
    histograms = (
        scored.groupBy(*by, num_thresholds_met.alias("reached"))
        .agg(expr("count_if(label = 1) AS pos"), expr("count_if(label = 0) AS neg"))
        .groupBy(*by)
        .agg(expr("collect_list(struct(reached, pos, neg)) AS cells"))
    )
    confusion_counts = parse_expressions(
        tp="aggregate(cells, 0L, (n, cell) -> n + IF(cell.reached > position, cell.pos, 0))",
        fp="aggregate(cells, 0L, (n, cell) -> n + IF(cell.reached > position, cell.neg, 0))",
        fn="aggregate(cells, 0L, (n, cell) -> n + IF(cell.reached > position, 0, cell.pos))",
    )
    rank_window = Window.partitionBy(*by).orderBy(desc("f1"), "threshold")
    return (
        histograms.select("*", posexplode(thresholds).alias("position", "threshold"))
        .withColumns(confusion_counts)
        .select(*by, "threshold", *confusion_counts, expr(_F1).alias("f1"))
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def best_threshold(scored: DataFrame, grid: ThresholdGrid = ThresholdGrid()) -> float:
    """Return the lowest threshold that maximises F1."""
    return threshold_sweep(scored, grid).filter("is_best").first().threshold


def decile_table(
    scored: DataFrame,
    tiebreakers: Sequence[str],
    by: Sequence[str] = (),
    num_bins: int = 10,
) -> DataFrame:
    """Compute lift and gains by score decile (1 is the highest). `tiebreakers` orders equal scores."""
    ranked = with_rank(
        scored.select(*by, "score", "label", *tiebreakers), ["score", *tiebreakers], by
    )
    ascending_bin = f"({num_bins} * (rank - 1) + group_size - 2) div (group_size - 1)"
    deciles = (
        ranked.filter("group_size > 1")
        .groupBy(
            *by, expr(f"int({num_bins} + 1 - greatest(1, {ascending_bin})) AS decile")
        )
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(label = 1) AS positives"),
            expr("avg(score) AS mean_probability"),
            expr("avg(label) AS positive_rate"),
        )
    )
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy("decile")
    row_count = F.sum("row_count")
    positives = F.sum("positives")
    return deciles.withColumns(
        {
            "lift": try_divide(
                "positive_rate",
                positives.over(group_window) / row_count.over(group_window),
            ),
            "cumulative_positives": positives.over(cumulative_window),
            "cumulative_capture_rate": try_divide(
                positives.over(cumulative_window), positives.over(group_window)
            ),
            "cumulative_population_rate": row_count.over(cumulative_window)
            / row_count.over(group_window),
        }
    )


def regression_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute RMSE, MAE, R² and weighted absolute percentage error of `prediction` against `actual`."""
    return (
        predictions.withColumn("error", expr("double(actual - prediction)"))
        .groupBy(*by)
        .agg(
            expr("count(*) AS row_count"),
            expr("sqrt(avg(error * error)) AS rmse"),
            expr("avg(abs(error)) AS mae"),
            expr(
                "IF(min(actual) < max(actual),"
                " 1 - try_divide(avg(error * error), var_pop(actual)), NULL) AS r2"
            ),
            expr("try_divide(sum(abs(error)), sum(abs(actual))) AS wape"),
        )
    )


def metrics_table(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot to one `value` row per key and `metric`, so that different runs can share one table."""
    return metrics.unpivot(list(keys), None, "metric", "value")


def select_model(
    results: DataFrame, model_priority: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compare `classification_metrics` per `model` and `split`, and mark the best validation ROC-AUC.

    Ties go to the earlier model in `model_priority`. Only the selected model's test result is reported.
    """
    priority = array_position(array_literal(model_priority, "string"), col("model"))
    rank_window = Window.partitionBy(*by).orderBy(desc("roc_auc"), priority)
    test_auc = expr("max(IF(split = 'test', roc_auc, NULL))").over(
        Window.partitionBy(*by, "model")
    )
    return (
        results.withColumn("test_roc_auc", test_auc)
        .filter("split = 'validation'")
        .withColumn("selected", row_number().over(rank_window) == 1)
        .selectExpr(
            *by,
            "model",
            "tn + fp + fn + tp AS validation_rows",
            "(fn + tp) / (tn + fp + fn + tp) AS positive_rate",
            "roc_auc",
            "pr_auc",
            "selected",
            "IF(selected, test_roc_auc, NULL) AS test_roc_auc",
        )
    )
