"""Leaked credential detection: a high-recall regex finds candidates and a random forest filters false positives.

Checksums, identifiers and placeholders often resemble keys. The classifier distinguishes them using
the candidate's length, character class transitions, dictionary word coverage, document path and
surrounding words. Everything runs in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    endswith,
    inline,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    startswith,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillwise.functions.columns import as_column, with_columns_evaluated_once
from tillwise.llm.corpus import with_row_key, row_key, store, text_or_empty
from tillwise.llm.expressions import merged_spans, span
from tillwise.sources.scratch import scratch_scope

# Words common in identifiers, placeholders and comments about credentials.
DICTIONARY = """access account admin api app auth build cache change client config create data default demo
disabled dummy enabled encrypted env example expired fake field file forgotten get handler hash here hidden
image incorrect index insert invalid item key list load local manager master missing model module name none
null number optional param pass password path placeholder private process project provided public read
redacted release replace report request required response sample secret server service session set settings
string system table test the this todo token type undefined unknown update user value version word write xxx
your""".split()
# Context words that indicate a credential, and those that indicate a harmless value.
SECRET_WORDS = """access api apikey auth authorization bearer credential credentials key login pass passphrase
passwd password private pwd secret token""".split()
HARMLESS_WORDS = """build cache checksum commit digest dummy etag example file guid hash id image integrity md
order placeholder primary public request revision sample sha sort trace uuid version""".split()
# Path components associated with real credentials, and those associated with dummy ones.
CONFIG_PATH_WORDS = (
    "conf config credentials deploy env prod production secrets settings".split()
)
SAMPLE_PATHS = "doc docs example examples fixture fixtures mock readme sample samples test tests".split()

CONTEXT_CHARACTERS = 60
NEIGHBOURS = 3

_SECRET_NAME_PATTERN = r"(?i:pass|password|passwd|passphrase|pwd|secret|token|key|credential|credentials|auth)"
_ASSIGNMENT_PATTERN = r"""[ \t]*+[:=][ \t]*+["']?+"""
# The match starts after the name, because a key-like name is a separate candidate.
_ASSIGNED_SECRET_PATTERN = rf"""(?<![ \t])(?=[ \t]*+[:=])(?<={_SECRET_NAME_PATTERN}["']?){_ASSIGNMENT_PATTERN}[^\s"',;]{{8,}}+"""
_KEY_LIKE_PATTERN = (
    r"(?<![\w+/-])(?=[\w+/-]{16})(?=AKIA|ASIA|[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z])"
    rf"""[\w+/-]++(?:(?!{_ASSIGNED_SECRET_PATTERN})={{1,2}}+(?![^\s"',;]|["']\w))?+"""
)
_URL_PASSWORD_PATTERN = r""":(?=[^\s/@"']{4,}+@)(?<=://[^\s/:@]{0,128}:)[^@]++"""
CANDIDATE_PATTERN = (
    f"{_URL_PASSWORD_PATTERN}|{_ASSIGNED_SECRET_PATTERN}|{_KEY_LIKE_PATTERN}"
)

_FINDING_COLUMNS = ("path", "before", "value", "after")


@dataclass(frozen=True)
class SecretClassifier:
    """Classifier for secret candidates. If `forest` is None, it is untrained and flags every candidate."""

    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_findings: int = 20_000,
        num_trees: int = 40,
        max_depth: int = 10,
    ) -> SecretClassifier:
        """Train on reviewed candidates with `path`, `before`, `value`, `after` and the label `is_secret`.

        Uses at most `max_findings` distinct rows, sampled by hash. Rows without a value or label are
        ignored, and a null path or context is treated as empty. No model is trained unless both classes occur.
        """
        text_cols = (
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in _FINDING_COLUMNS
        )
        label = col("is_secret").cast("boolean").cast("double").alias("label")
        sample_key = xxhash64(*_FINDING_COLUMNS, "label") / 2.0**64 + 0.5
        with scratch_scope(labelled_df.sparkSession):
            valid_df = store(
                labelled_df.select(*text_cols, label)
                .filter("value != '' AND label IS NOT NULL")
                .distinct()
            )
            prefiltered_df = valid_df.filter(
                sample_key * valid_df.count() <= 1.25 * max_findings + 20
            )
            sampled_df = prefiltered_df.orderBy(sample_key).limit(max_findings)
            train_df = store(with_features(sampled_df).select("features", "label"))
            if train_df.select("label").distinct().count() < 2:
                return cls(None)
            forest = RandomForestClassifier(
                numTrees=num_trees, maxDepth=max_depth, seed=0
            ).fit(train_df.coalesce(1))
            # Copy the model to drop its training summary, which would serialize the session into every task.
            return cls(forest.copy())

    def judge(self, candidates: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `probability` and an `is_secret` flag that is true at or above `threshold`."""
        if self.forest is None:
            return candidates.withColumns(
                {"probability": lit(1.0), "is_secret": lit(True)}
            )
        predictions = self.forest.transform(with_features(candidates))
        scored_df = predictions.select(
            *candidates.columns, vector_to_array("probability")[1].alias("probability")
        )
        return scored_df.withColumn("is_secret", col("probability") >= threshold)


def find_candidates(docs: DataFrame, path: Column | str = "source") -> DataFrame:
    """Return one row per candidate: `doc_id`, `path`, `start` and `end` character offsets, `value` and context.

    A candidate is a value of at least 8 characters assigned to a name like `password`, a URL password
    of at least 4 characters, or a key-like string of at least 16 characters with both letters and digits.
    Null and empty texts yield no candidates, and a null path is treated as empty. Rows with the same ID,
    path and text are deduplicated. Any number of spaces or tabs may surround the `=` or `:` of an
    assignment; they are collapsed to one in `before` so the name stays within the context window.
    """
    text = col("text")
    path_col = coalesce(as_column(path).cast("string"), lit("")).alias("path")
    texts = docs.select(
        "doc_id", row_key(), path_col, text_or_empty().alias("text")
    ).filter(text.rlike(CANDIDATE_PATTERN))
    split_df = with_columns_evaluated_once(
        texts,
        {
            "matches": regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0),
            "gaps": split(text, CANDIDATE_PATTERN),
        },
    )

    def parse_match(match: Column, index: Column) -> Column:
        prefix = regexp_extract(match, f"^{_ASSIGNMENT_PATTERN}", 0)
        gap = col("gaps")[index]
        context_width = lit(CONTEXT_CHARACTERS)
        return struct(
            index.alias("number"),
            (F.length(gap) + F.length(match)).alias("advance"),
            right(
                concat(gap, regexp_replace(prefix, r"[ \t]{2,}+", " ")), context_width
            ).alias("before"),
            substr(match, F.length(prefix) + 1).alias("value"),
            left(col("gaps")[index + 1], context_width).alias("after"),
        )

    candidates = split_df.select(
        "doc_id", "row_key", "path", inline(transform("matches", parse_match))
    ).distinct()
    running_window = (
        Window.partitionBy("row_key", "path")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return candidates.withColumn("end", F.sum("advance").over(running_window)).select(
        "doc_id",
        "row_key",
        (col("end") - F.length("value")).alias("start"),
        "end",
        *_FINDING_COLUMNS,
    )


def scan_secrets(
    docs: DataFrame, classifier: SecretClassifier, path: Column | str = "source"
) -> DataFrame:
    """Return every row from `find_candidates` with the classifier's `probability` and `is_secret`."""
    return classifier.judge(find_candidates(docs, path))


def redact_secrets(
    docs: DataFrame, findings: DataFrame, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each finding flagged `is_secret` with `mask`, preserving all document columns."""
    secret_spans = collect_set(span(col("start"), col("end"))).alias("spans")
    secrets = findings.filter("is_secret").groupBy("row_key").agg(secret_spans)
    text, spans = col("row.text"), col("spans")
    parts = zip_with(
        concat(array(lit(0)), spans["end"]),
        concat(spans["start"], array(F.length(text))),
        lambda start, end: substr(
            text, (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    redacted = when(spans.isNull(), text).otherwise(array_join(parts, mask))
    joined_df = with_row_key(docs).join(
        store(secrets.withColumn("spans", merged_spans(spans))), "row_key", "left"
    )
    return joined_df.select(col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def with_features(findings: DataFrame) -> DataFrame:
    """Add a `features` vector column, ordered as in `feature_columns`."""
    values = (column.cast("double") for column in feature_columns().values())
    return findings.withColumn("features", array_to_vector(array(*values)))


def feature_columns() -> dict[str, Column]:
    """Return the classifier's feature expressions, keyed by name."""
    value, length = col("value"), F.length("value")
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    words_before = F.slice(reverse(_words("before")), 1, NEIGHBOURS)
    words_after = F.slice(_words("after"), 1, NEIGHBOURS)

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def count_keywords(words: Column, keywords: list[str]) -> Column:
        return size(array_intersect(words, split(lit(" ".join(keywords)), " ")))

    return {
        "length": length,
        "kind_changes": match_ratio(r"[a-z]++|[A-Z]++|\d++|[^a-zA-Z\d]++") - 1 / length,
        "digit_letter_changes": match_ratio(r"\d(?=[a-zA-Z])|[a-zA-Z](?=\d)"),
        "doubled_characters": match_ratio(r"(.)(?=\1)"),
        "capitals": match_ratio("[A-Z]"),
        "punctuation": match_ratio(r"[^a-zA-Z\d]"),
        "code_signs": match_ratio(r"[<>{}()\[\]*._]"),
        "dictionary_coverage": 1
        - F.length(regexp_replace(value, f"(?i){dictionary_pattern}", "")) / length,
        "settings_path": count_keywords(_words("path"), CONFIG_PATH_WORDS),
        "sample_path": count_keywords(_words("path"), SAMPLE_PATHS),
        "in_url": (endswith("before", lit(":")) & startswith("after", lit("@"))).cast(
            "int"
        ),
        "secret_word_adjacent": count_keywords(
            F.slice(words_before, 1, 1), SECRET_WORDS
        ),
        "harmless_name": count_keywords(F.slice(words_before, 1, 2), HARMLESS_WORDS),
        "secret_words_before": count_keywords(words_before, SECRET_WORDS),
        "harmless_words_before": count_keywords(words_before, HARMLESS_WORDS),
        "secret_words_after": count_keywords(words_after, SECRET_WORDS),
        "harmless_words_after": count_keywords(words_after, HARMLESS_WORDS),
    }


def _words(col_name: str) -> Column:
    """Tokenize a column into lowercase words, splitting `camelCase` and `snake_case`."""
    spaced = regexp_replace(col_name, r"(?<=\p{Ll})(?=\p{Lu})", " ")
    return regexp_extract_all(lower(spaced), lit(r"\p{L}++"), 0)
