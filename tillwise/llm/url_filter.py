"""Classify URLs with a curated allow/block list, falling back to rules mined from labelled URLs.

A mined rule is a set of URL tokens, such as `host:free` with `path:spins`, that mostly occurs in bad
URLs. FP-growth generates candidate itemsets, which are pruned by support and confidence. Everything
runs in the JVM.

FP-growth has no maximum itemset length, so n tokens shared by many URLs would produce 2 ** n itemsets.
Two steps prevent this without losing any rules. Tokens that occur in exactly the same URLs are mined
as a single placeholder token. Each URL is also split into short transactions, such that every subset
of its tokens up to the maximum rule length appears in at least one of them.
"""

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_union,
    arrays_overlap,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    startswith,
    struct,
    transform,
    translate,
    xxhash64,
)

from tillwise.llm.corpus import hint_shuffle_join, content_hash, store, stored_step
from tillwise.llm.expressions import let, positions

_URL_PATTERN = r"://([^/?#]*+)([^?#]*+)(?:\?([^#]*+))?"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TRANSACTION_TOKENS = 9


def url_host(url: Column) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`) with A-Z lowercased; empty if absent."""
    return translate(_extract_url_part(url, 1), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`)."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct words in the host, path and query, prefixed by component. Numbers are dropped."""

    def tokenize_component(component: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}++"), 0
        )
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(
            tokenize_component("host", 1),
            tokenize_component("path", 2),
            tokenize_component("query", 3),
        )
    )


def has_host_word(url: Column, words: Sequence[str]) -> Column:
    """Return whether any of `words` is a host token. Seed words provide labels for unreviewed URLs."""
    return arrays_overlap(
        url_tokens(url), array(*(lit(f"host:{word}") for word in words))
    )


@stored_step
def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.001,
    min_urls: int = 5,
    min_confidence: float = 0.9,
    max_tokens: int = 3,
) -> DataFrame:
    """Mine the minimal token sets that predict a bad URL, with their `support` and `confidence`.

    `labelled` has `url` and `bad` columns. Returns every set of up to `max_tokens` tokens that matches
    at least `min_urls` and a `min_support` fraction of the bad URLs, reaches `min_confidence`, and
    contains no shorter rule. URLs are deduplicated, use all their tokens, and count as bad if any of
    their labels is bad; null URLs and labels are ignored. `key` is the rule's rarest token and serves
    as its inverted index key.
    """
    urls = store(
        labelled.filter("url IS NOT NULL AND bad IS NOT NULL")
        .groupBy("url")
        .agg(F.max(col("bad").cast("boolean")).alias("bad"))
        .select(
            content_hash(col("url")).alias("url"),
            "bad",
            url_tokens(col("url")).alias("tokens"),
        )
    )
    bad_url_count = urls.filter("bad").count()
    min_count = max(min_urls, math.ceil(min_support * bad_url_count), 1)
    count_aggs = (count("*").alias("urls"), count_if("bad").alias("bad_urls"))
    support = col("bad_urls") / max(bad_url_count, 1)
    confidence = col("bad_urls") / col("urls")
    meets_support = col("bad_urls") >= min_count
    meets_confidence = confidence >= min_confidence

    occurrences = urls.select("url", "bad", explode("tokens").alias("token"))
    vocabulary = store(
        occurrences.groupBy("token")
        .agg(*count_aggs, bit_xor(xxhash64("url")).alias("company"))
        .filter(meets_support)
        .withColumn(
            "stand_in", F.min("token").over(Window.partitionBy("urls", "company"))
        )
    )
    baskets = store(
        occurrences.join(vocabulary.filter("token = stand_in"), "token", "left_semi")
        .groupBy("url", "bad")
        .agg(sort_array(collect_list("token")).alias("tokens"))
    )
    candidates = store(
        _mine_candidate_itemsets(baskets.filter("bad"), min_count, max_tokens)
        .withColumn("token", explode("rule_tokens"))
        .join(vocabulary, "token")
        .groupBy("rule_tokens")
        .agg(F.min(struct("urls", "token"))["token"].alias("key"))
    )
    strong_rules = store(
        _count_rule_matches(candidates, baskets.groupBy("tokens").agg(*count_aggs))
        .filter(meets_support & meets_confidence)
        .select(
            "rule_tokens",
            "key",
            support.alias("support"),
            confidence.alias("confidence"),
        )
    )
    supersets = _match_rules(
        strong_rules.selectExpr("rule_tokens AS tokens"), strong_rules
    ).filter("tokens != rule_tokens")
    minimal_rules = strong_rules.join(
        supersets.select(col("tokens").alias("rule_tokens")), "rule_tokens", "left_anti"
    )
    return _expand_placeholder_tokens(minimal_rules, vocabulary, max_tokens)


def classify_urls(
    pages: DataFrame, curated_list: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matching list `rule` and the `verdict` for each row of `pages`.

    `curated_list` has `host`, `path` and `verdict` columns. An entry matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest entry takes precedence, and `block` wins
    ties. If no entry matches, a URL is blocked when it contains all tokens of a mined rule; the rule
    with the highest confidence is reported in `rule_tokens` and `confidence`. A null URL, or one without
    `://`, has an empty host and path and is allowed. Duplicate rows get the same verdict.
    """
    url = col("url").cast("string")
    parsed_urls = pages.select(
        "page_id", url, url_host(url).alias("host"), url_path(url).alias("path")
    )
    best_rule = F.max(struct("confidence", "support", "rule_tokens")).alias("mined")
    tokenized = parsed_urls.select("url", url_tokens(url).alias("tokens"))
    rule_matches = store(
        _match_rules(tokenized, mined_rules).groupBy("url").agg(best_rule)
    )
    list_matches = store(_match_list_entries(parsed_urls, curated_list))
    return parsed_urls.join(
        hint_shuffle_join(store(list_matches.join(rule_matches, "url", "full"))),
        "url",
        "left",
    ).select(
        "page_id",
        "host",
        "path",
        "entry.rule",
        coalesce("entry.verdict", expr("IF(mined IS NULL, 'allow', 'block')")).alias(
            "verdict"
        ),
        "mined.rule_tokens",
        "mined.confidence",
    )


def _mine_candidate_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Return itemsets of up to `max_tokens` tokens, including all that occur in at least `min_count` baskets."""
    transactions = store(_build_transactions(baskets, max_tokens))
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(transactions.count(), min_count)
    )
    itemsets = fp_growth.fit(transactions).freqItemsets.filter(
        size("items") <= max_tokens
    )
    return itemsets.select(sort_array("items").alias("rule_tokens"))


def _build_transactions(baskets: DataFrame, max_tokens: int) -> DataFrame:
    """Split each basket into blocks and return the `items` of every combination of `max_tokens` blocks.

    An itemset can appear in several transactions from one basket, so its support may be overestimated
    but is never underestimated.
    """
    block_size = max(1, _TRANSACTION_TOKENS // max_tokens)
    num_blocks = greatest(ceil(size("tokens") / block_size), lit(max_tokens)).cast(
        "int"
    )
    items = concat(
        "items", F.slice("tokens", col("block") * block_size + 1, block_size)
    )
    combinations = baskets.select(
        "tokens", F.slice("tokens", 1, 0).alias("items"), lit(-1).alias("block")
    )
    for remaining in range(max_tokens, 0, -1):
        next_block = explode(sequence(col("block") + 1, num_blocks - remaining))
        combinations = combinations.select(
            "tokens", "items", next_block.alias("block")
        ).withColumn("items", items)
    return combinations.select("items")


def _expand_placeholder_tokens(
    rules: DataFrame, vocabulary: DataFrame, max_tokens: int
) -> DataFrame:
    """Expand each rule into one row per combination of the tokens its placeholders represent."""
    rules = rules.withColumn("stand_ins", array_union(array("key"), "rule_tokens"))
    token_cols = [f"token_{position}" for position in range(max_tokens)]
    for position, col_name in enumerate(token_cols):
        members = vocabulary.select("stand_in", col("token").alias(col_name))
        rules = rules.withColumn("stand_in", get("stand_ins", position)).join(
            members, "stand_in", "left"
        )
    rule_tokens = sort_array(array_compact(array(*token_cols)))
    return rules.select(
        rule_tokens.alias("rule_tokens"),
        col(token_cols[0]).alias("key"),
        "support",
        "confidence",
    )


def _count_rule_matches(rules: DataFrame, baskets: DataFrame) -> DataFrame:
    """Sum `urls` and `bad_urls` over the distinct baskets that match each rule."""
    # The input is small but expensive to process. Grouping by a struct forces a separate shuffle for
    # the aggregation; without it, AQE could not split the join's skewed partitions (frequent tokens).
    repartitioned = baskets.repartition(
        baskets.sparkSession.sparkContext.defaultParallelism
    )
    return (
        _match_rules(repartitioned, rules)
        .groupBy(struct("rule_tokens", "key").alias("rule"))
        .agg(F.sum("urls").alias("urls"), F.sum("bad_urls").alias("bad_urls"))
        .select("rule.*", "urls", "bad_urls")
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule that is a subset of its `tokens`, using the rule's `key` as the join key."""
    has_all_tokens = forall(
        "rule_tokens", lambda token: array_contains("tokens", token)
    )
    return (
        df.withColumn("key", explode("tokens"))
        .join(rules, "key")
        .filter(has_all_tokens)
    )


def _match_list_entries(parsed_urls: DataFrame, curated_list: DataFrame) -> DataFrame:
    """Return the highest-precedence list `entry` for each matching URL. The list can be arbitrarily large."""
    entries = curated_list.filter("host != '' AND verdict IS NOT NULL").select(
        translate("host", _UPPER, _UPPER.lower()).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    max_depth = entries.agg(F.max(size(split("domain", r"\.")))).first()[0] or 0

    def get_suffixes(labels: Column) -> Column:
        indices = positions(least(size(labels), lit(max_depth)))
        return transform(
            indices, lambda k: array_join(F.slice(labels, -k - 1, k + 1), ".")
        )

    rule = concat("domain", "prefix")
    return (
        parsed_urls.withColumn(
            "domain", explode(let(split("host", r"\."), get_suffixes))
        )
        .join(entries, "domain")
        .filter(startswith("path", "prefix"))
        .groupBy("url")
        .agg(
            F.max(
                struct(length(rule).alias("length"), "verdict", rule.alias("rule"))
            ).alias("entry")
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
