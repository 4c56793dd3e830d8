"""Detect license notices by Dice similarity of word bigrams, using only built-in Spark functions.

A notice is rarely the whole document, so the scan also compares every paragraph, line and sentence,
plus template-length sliding windows that ignore line breaks. Two exact filters keep this cheap: a
passage can only match a template of similar size, and only if it contains one of that template's
prefilter bigrams (`cues`). Texts with no prefilter bigram are never split. The scan makes a single
pass over the corpus with no shuffle.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    exists,
    flatten,
    forall,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tillwise.functions.columns import array_literal, with_columns_evaluated_once
from tillwise.llm.corpus import text_or_empty
from tillwise.llm.expressions import constant_table, let, positions
from tillwise.llm.license_templates import standard_templates

# Templates are embedded in the query plan as literals, so they are sent to every task.
MAX_TEMPLATE_CHARACTERS = 8_000_000

# Delimiters for paragraphs (a line without letters or digits), lines and sentences.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"\n|[.!?]\s++(?=\p{Lu})")
# A word and its trailing separators. A dotted capital I ends a word, as lowercasing adds a combining mark.
_RAW_WORD_PATTERN = r"(?:[\p{L}\p{N}&&[^İ]]*+İ|[\p{L}\p{N}]++)[^\p{L}\p{N}]*+"
# Words that a notice may add to or omit from a license name.
_STOP_WORDS = ("a", "the", "license", "international", "v", "version")
_TEMPLATE_TYPE = "struct<license: string, bigrams: array<string>, length: int, names: array<string>, cues: array<string>>"
_MATCHES_TYPE = "array<struct<license: string, dice: double, passage: string>>"
_ROUNDING_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, the best-matching `license`, its `dice` score and all `matches` for each input row.

    `templates` are (license, text) pairs. A passage matches its most similar template if their Dice
    coefficient is at least `threshold`. A sliding window matches the template it was sized for, unless
    an overlapping window fits another license better. `matches` lists each license once with its best
    passage or window, ordered by descending score, then license name. Null, empty or unlicensed texts
    have no matches and a null license. Duplicate rows are each scanned.

    Notices for different licenses share most of their words, so any phrase a template wraps in braces,
    such as a name or version, must also appear in the match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1]")
    prepared = _prepare_templates(
        docs.sparkSession,
        list(standard_templates() if templates is None else templates),
    )
    prepared = [
        entry | {"cues": _select_prefilter_bigrams(entry["bigrams"], threshold)}
        for entry in prepared
    ]
    prefilter_bigrams = list(
        map(lit, sorted({bigram for entry in prepared for bigram in entry["cues"]}))
    )
    template_array = array_literal(prepared, _TEMPLATE_TYPE)

    def passes_prefilter(passage: Column) -> Column:
        return exists(
            word_bigrams(passage), lambda bigram: bigram.isin(prefilter_bigrams)
        )

    text = col("text")
    passages = array_distinct(
        concat(array(text), *(split(text, pattern) for pattern in _PASSAGE_DELIMITERS))
    )
    passage_matches = transform(
        F.filter(passages, passes_prefilter),
        lambda passage: _find_best_match(passage, template_array, threshold),
    )
    texts = docs.select("doc_id", text_or_empty().alias("whole"))
    # Null out texts that fail the prefilter, so every derived expression is null too.
    prefiltered = with_columns_evaluated_once(
        texts, {"text": when(passes_prefilter(col("whole")), col("whole"))}
    ).drop("whole")
    scored = with_columns_evaluated_once(
        _with_matching_windows(prefiltered, prepared, threshold),
        {"closest": F.filter(passage_matches, lambda x: x.isNotNull())},
    )
    matches = let(
        _rank_matches(col("closest"), col("windows")), _best_match_per_license
    )
    scanned = with_columns_evaluated_once(
        scored, {"matches": coalesce(matches, array().cast(_MATCHES_TYPE))}
    )
    best = get("matches", 0)
    return scanned.select(
        "doc_id",
        best["license"].alias("license"),
        best["dice"].alias("dice"),
        "matches",
    )


def word_bigrams(text: Column) -> Column:
    """Return lowercase word bigrams, dropping punctuation and markup and normalizing `licence` to `license`."""

    def build_bigrams(words: Column) -> Column:
        return transform(
            positions(size(words) - 1), lambda i: concat_ws(" ", words[i], words[i + 1])
        )

    return let(_words(text), build_bigrams)


def _prepare_templates(
    spark: SparkSession, templates: list[tuple[str, str]]
) -> list[dict]:
    """Compute each template's distinct bigrams and length with the same expression used for documents."""
    templates = [(name, text) for name, text in templates if name and text]
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates hold over {MAX_TEMPLATE_CHARACTERS} characters; scan for them in parts"
        )
    templates_df = constant_table(spark, templates, "license string, wording string")
    bigrams = array_distinct(word_bigrams(col("wording"))).alias("bigrams")
    length = size(word_bigrams(col("wording"))).alias("length")
    names = transform(
        regexp_extract_all("wording", lit(r"\{([^{}]*+)\}"), 1), _remove_stop_words
    )
    prepared = templates_df.select("license", bigrams, length, names.alias("names"))
    return [row.asDict() for row in prepared.collect() if row.bigrams]


def _words(text: Column) -> Column:
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]++"), 0)


def _remove_stop_words(text: Column) -> Column:
    """Remove stop words and join the remaining words, with a space on both sides of each."""
    content_words = F.filter(_words(text), lambda word: ~word.isin(*_STOP_WORDS))
    return concat_ws(" ", lit(""), content_words, lit(""))


def _contains_license_name(text: Column, template: Column) -> Column:
    return forall(
        template["names"], lambda name: _remove_stop_words(text).contains(name)
    )


def _select_prefilter_bigrams(bigrams: list[str], threshold: float) -> list[str]:
    """Select enough bigrams that any match must contain one. Prefer long ones, which tend to be rare."""
    min_overlap = math.ceil(
        len(bigrams) * threshold / (2 - threshold) - _ROUNDING_TOLERANCE
    )
    return sorted(bigrams, key=len, reverse=True)[: len(bigrams) - min_overlap + 1]


def _find_best_match(passage: Column, templates: Column, threshold: float) -> Column:
    """Return the passage's best match as a struct that sorts by descending score, or null if none."""
    min_size_ratio = threshold / (2 - threshold) - _ROUNDING_TOLERANCE

    def select_best(bigrams: Column) -> Column:
        def has_similar_size(template: Column) -> Column:
            passage_size = size(bigrams)
            template_size = size(template["bigrams"])
            return least(passage_size, template_size) >= min_size_ratio * greatest(
                passage_size, template_size
            )

        def score_template(template: Column) -> Column:
            overlap = size(array_intersect(bigrams, template["bigrams"]))
            dice = 2 * overlap / (size(bigrams) + size(template["bigrams"]))
            match = struct(
                template["license"].alias("license"),
                dice.alias("dice"),
                passage.alias("passage"),
            )

            def keep_if_match(candidate: Column) -> Column:
                is_match = (candidate["dice"] >= threshold) & _contains_license_name(
                    passage, template
                )
                return when(
                    is_match,
                    struct(
                        (-candidate["dice"]).alias("order"), candidate.alias("match")
                    ),
                )

            return let(match, keep_if_match)

        return array_min(
            transform(F.filter(templates, has_similar_size), score_template)
        )

    return let(array_distinct(word_bigrams(passage)), select_best)


def _with_matching_windows(
    texts: DataFrame, templates: list[dict], threshold: float
) -> DataFrame:
    """Add `windows`: the sliding windows of `text` that match a template where no other license fits better."""
    vocabulary = sorted(
        {bigram for template in templates for bigram in template["bigrams"]}
    )
    bigrams, hits = col("bigrams"), col("hits")

    def prefilter_templates(hit_bigrams: Column) -> Column:
        return F.filter(
            array_literal(templates, _TEMPLATE_TYPE),
            lambda t: arrays_overlap(t["cues"], hit_bigrams),
        )

    # Use a column per step, since Spark is slow to plan a single deeply nested expression.
    steps = {
        "bigrams": word_bigrams(col("text")),
        "hits": F.filter(
            positions(size(bigrams)), lambda pos: bigrams[pos].isin(vocabulary)
        ),
        "templates": let(
            array_distinct(transform(hits, lambda pos: bigrams[pos])),
            prefilter_templates,
        ),
        "scored": transform(
            "templates", lambda t: _match_template_windows(t, bigrams, hits, threshold)
        ),
        "aligned": flatten(
            transform(
                "scored",
                lambda windows: _suppress_overlapping_windows(
                    windows, "start", "order"
                ),
            )
        ),
        "unbeaten": _suppress_overlapping_windows(col("aligned"), "license", "misfit"),
        "windows": _windows_to_matches(col("text"), col("unbeaten")),
    }
    result = texts
    for name, column in steps.items():
        result = with_columns_evaluated_once(result, {name: column})
    return result.select(*texts.columns, "windows")


def _match_template_windows(
    template: Column, bigrams: Column, hits: Column, threshold: float
) -> Column:
    """Return all windows matching a template, scoring only those with enough `hits` on its bigrams."""
    length = template["length"]
    template_bigrams = template["bigrams"]
    min_overlap = size(template_bigrams) - size(template["cues"]) + 1

    def find_candidate_starts(template_hits: Column) -> Column:
        def get_starts_for_first_hit(pos: Column, k: Column) -> Column:
            last_required_hit = get(template_hits, k + min_overlap - 1)
            low = greatest(
                last_required_hit - length + 1, get(template_hits, k - 1) + 1, lit(0)
            )
            high = least(pos, size(bigrams) - length)
            return when(
                last_required_hit.isNotNull() & (low <= high), sequence(low, high)
            )

        return flatten(
            F.filter(
                transform(template_hits, get_starts_for_first_hit),
                lambda x: x.isNotNull(),
            )
        )

    def score_window(start: Column) -> Column:
        def build_window(window_bigrams: Column, overlap: Column) -> Column:
            total = size(window_bigrams) + size(template_bigrams)
            # Differing minus shared bigrams, so a long license outranks a shorter one that it contains.
            cost = total - 3 * overlap
            return struct(
                start.alias("start"),
                (start + length).alias("end"),
                template["license"].alias("license"),
                (2 * overlap / total).alias("dice"),
                (-2 * overlap / total).alias("order"),
                cost.alias("misfit"),
            )

        def score_bigrams(window_bigrams: Column) -> Column:
            return let(
                size(array_intersect(window_bigrams, template_bigrams)),
                lambda overlap: build_window(window_bigrams, overlap),
            )

        return let(array_distinct(F.slice(bigrams, start + 1, length)), score_bigrams)

    def is_match(window: Column) -> Column:
        second_words = transform(
            F.slice(bigrams, window["start"] + 2, length - 1), _second_word
        )
        text = concat_ws(" ", bigrams[window["start"]], second_words)
        return (window["dice"] >= threshold) & _contains_license_name(text, template)

    hit_positions = F.filter(
        hits, lambda pos: array_contains(template_bigrams, bigrams[pos])
    )
    return F.filter(
        transform(let(hit_positions, find_candidate_starts), score_window), is_match
    )


def _second_word(bigram: Column) -> Column:
    return substring_index(bigram, " ", -1)


def _suppress_overlapping_windows(
    windows: Column, key_field: str, cost_field: str
) -> Column:
    """Drop each window that overlaps one with a different `key_field` and a lower `cost_field`.

    Each window is compared only with its neighbors, which are found by binary search.
    """
    steps = array_literal((1 << bit for bit in reversed(range(31))), "int")

    def sort_key(window: Column) -> Column:
        return struct(
            *(window[field].alias(field) for field in (cost_field, "license", "start"))
        )

    def filter_windows(sorted_windows: Column, max_length: Column) -> Column:
        def count_before(position: Column) -> Column:
            def advance(n: Column, step: Column) -> Column:
                return when(
                    get(sorted_windows, n + step - 1)["start"] < position, n + step
                ).otherwise(n)

            return aggregate(steps, lit(0), advance)

        def should_keep(window: Column) -> Column:
            def suppresses(other: Column) -> Column:
                is_conflict = (other["end"] > window["start"]) & (
                    other[key_field] != window[key_field]
                )
                return is_conflict & (sort_key(other) < sort_key(window))

            low = count_before(window["start"] - max_length)
            high = count_before(window["end"])
            return ~exists(
                let(
                    low,
                    lambda offset: F.slice(sorted_windows, offset + 1, high - offset),
                ),
                suppresses,
            )

        return F.filter(sorted_windows, should_keep)

    max_window_length = array_max(
        transform(windows, lambda window: window["end"] - window["start"])
    )
    search_inputs = struct(
        sort_array(windows).alias("ordered"), max_window_length.alias("longest")
    )
    return let(
        search_inputs,
        lambda inputs: filter_windows(inputs["ordered"], inputs["longest"]),
    )


def _windows_to_matches(text: Column, windows: Column) -> Column:
    """Convert windows to match structs, each with its passage taken from the original text."""

    def build_match(words: Column, window: Column) -> Column:
        raw_text = array_join(
            F.slice(words, window["start"] + 1, window["end"] - window["start"] + 1), ""
        )
        passage = regexp_extract(raw_text, r"(?s)^.*[\p{L}\p{N}]", 0)
        return struct(
            window["license"].alias("license"),
            window["dice"].alias("dice"),
            passage.alias("passage"),
        )

    raw_words = regexp_extract_all(text, lit(_RAW_WORD_PATTERN), 0)
    return let(
        raw_words,
        lambda words: transform(windows, lambda window: build_match(words, window)),
    )


def _rank_matches(passage_matches: Column, windows: Column) -> Column:
    """Sort matches by descending score, dropping windows inside a passage that scores at least as high."""

    def should_keep(window: Column) -> Column:
        def subsumes(match: Column) -> Column:
            return (match["dice"] >= window["dice"]) & contains(
                match["passage"], window["passage"]
            )

        return ~exists(passage_matches["match"], subsumes)

    def add_sort_key(match: Column) -> Column:
        return struct((-match["dice"]).alias("order"), match.alias("match"))

    return sort_array(
        concat(passage_matches, transform(F.filter(windows, should_keep), add_sort_key))
    )


def _best_match_per_license(ranked: Column) -> Column:
    def get_first_match(license_name: Column) -> Column:
        return F.filter(
            ranked["match"], lambda match: match["license"] == license_name
        )[0]

    return transform(array_distinct(ranked["match"]["license"]), get_first_match)
