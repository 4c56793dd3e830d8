"""Rule-based quality filtering for documents, and rejection of hosts with high failure rates.

Three failures out of four pages is weaker evidence than 3,000 out of 4,000, so each host's failure
rate is smoothed towards the mean rate using a beta prior fitted across all hosts.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    struct,
    var_pop,
    when,
)

from tillwise.functions.columns import as_column
from tillwise.llm.corpus import apply_text_udf, store

SYMBOLS = b"#*$%&|<>"
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
)
# Lower and upper bounds on the prior weight, as an equivalent number of documents.
PRIOR_WEIGHTS = (2.0, 1_000.0)

_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and failure rate limits for hosts.

    A host is rejected if its smoothed failure rate exceeds both `max_host_rate` and the mean rate plus
    `host_margin`. The margin prevents a uniformly low-quality corpus from losing its good documents.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 50
    max_upper_word_percent: int = 50
    max_host_rate: float = 0.5
    host_margin: float = 0.1

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the `COUNTS` columns."""

        def exceeds_percent(
            count_col: str, percent: int, total_col: str = "n_words"
        ) -> Column:
            return 100 * col(count_col) > percent * col(total_col)

        return {
            "too_short": col("n_words") < self.min_words,
            "repetitive": exceeds_percent(
                "n_repeat_words", self.max_repeat_word_percent
            ),
            "symbols": exceeds_percent("n_symbols", self.max_symbols_per_100_words),
            "duplicate_lines": exceeds_percent(
                "n_dup_lines", self.max_duplicate_line_percent, "n_lines"
            ),
            "shouting": exceeds_percent("n_upper_words", self.max_upper_word_percent),
        }


def evaluate_document_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per input row with its `COUNTS`, `failed_rules`, host-level results and `kept` flag.

    A document is kept if it passes every rule and its host is not rejected. Null or empty text has no
    words and fails as too short. If the host is null, only document-level rules apply. Duplicate rows
    each count towards their host's rate. A value exactly at its threshold passes.
    """
    metrics_df = _compute_quality_metrics(docs, host, rules, col("doc_id"))
    host_stats = evaluate_host_quality(metrics_df, rules).select(
        "host", "host_rate", "host_rejected"
    )
    is_host_rejected = coalesce("host_rejected", lit(False))
    return metrics_df.join(host_stats, "host", "left").select(
        *metrics_df.drop("failed").columns,
        "host_rate",
        is_host_rejected.alias("host_rejected"),
        (~col("failed") & ~is_host_rejected).alias("kept"),
    )


def drop_low_quality_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_document_quality` marks as kept, with all their original columns.

    Rows are materialized with their metrics, which avoids shuffling the text to join the results back.
    """
    metrics_df = _compute_quality_metrics(docs, host, rules, struct("*").alias("row"))
    rejected_hosts = (
        evaluate_host_quality(metrics_df, rules).filter("host_rejected").select("host")
    )
    return (
        metrics_df.filter("NOT failed")
        .join(store(rejected_hosts), "host", "left_anti")
        .select("row.*")
    )


def evaluate_host_quality(
    doc_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate (`host`, `failed`) rows into per-host counts, a smoothed `host_rate` and `host_rejected`."""
    host_stats = store(
        doc_results.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(count("*").alias("documents"), count_if("failed").alias("failures"))
    )
    prior_mean, prior_weight = estimate_beta_prior(host_stats)
    smoothed_rate = (col("failures") + prior_mean * prior_weight) / (
        col("documents") + prior_weight
    )
    threshold = max(rules.max_host_rate, prior_mean + rules.host_margin)
    return host_stats.withColumns(
        {"host_rate": smoothed_rate, "host_rejected": smoothed_rate > threshold}
    )


def estimate_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior mean and weight (alpha + beta) of host failure rates by the method of moments.

    Hosts are weighted equally so that one large host cannot dominate the prior. The sampling variance
    expected from small hosts is subtracted first.
    """
    rate = col("failures") / col("documents")
    mean, variance, mean_inv_size = host_stats.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    min_weight, max_weight = PRIOR_WEIGHTS
    if not variance or mean_inv_size == 1:
        return mean or 0.0, max_weight
    correlation = (variance / (mean * (1 - mean)) - mean_inv_size) / (1 - mean_inv_size)
    return mean, (
        min(max(1 / correlation - 1, min_weight), max_weight)
        if correlation > 0
        else max_weight
    )


def text_counts(text: bytes) -> dict[str, int]:
    """Compute the `COUNTS` metrics for one text, splitting on ASCII whitespace and ignoring blank lines.

    A word counts as repeated if it is part of a trigram that occurs more than once in the text.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = (
        [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
        if len(counts) < len(trigrams)
        else []
    )
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeats for offset in range(3)}
        ),
        "n_lines": len(lines),
        "n_upper_words": sum(map(bytes.isupper, words)),
    }


def _compute_quality_metrics(
    docs: DataFrame, host: Column | str, rules: QualityRules, passthrough: Column
) -> DataFrame:
    counts = apply_text_udf(text_counts, ", ".join(f"{name} long" for name in COUNTS))
    failed_rules = array_compact(
        array(*(when(condition, name) for name, condition in rules.failures().items()))
    )
    return store(
        docs.select(
            passthrough,
            as_column(host).cast("string").alias("host"),
            counts.alias("counts"),
        )
        .select("*", "counts.*")
        .drop("counts")
        .withColumns({"failed_rules": failed_rules, "failed": size(failed_rules) > 0})
    )
