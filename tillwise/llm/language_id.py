"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one classification, with a linear support vector machine (SVM) over hashed byte
n-grams for each pair of classes. An SVM for two closely related languages is trained only on those
two, so its weights focus on what distinguishes them. The SVMs are fitted in parallel, one per task.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, xxhash64

from tillwise.llm.corpus import apply_text_udf, store
from tillwise.llm.expressions import constant_table
from tillwise.sources.scratch import scratch_scope

# ISO 639-1 codes by language family. Unlisted labels are clustered by text similarity.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}
UNDETERMINED_LANGUAGE = "und"
FEATURE_BITS = 15
# The model is collected and broadcast. Above about 300 languages, the hash space shrinks to fit this limit.
MODEL_BYTES = 256 << 20

_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_BYTES_AT_ONCE = 1 << 20
_EXCERPT_WORDS = (2, 8)
_PROFILE_BITS = 11
_FAMILY_CLASSIFIER_KEY = ""

# Class labels and a weight matrix with one column per pair of classes.
OneVsOneClassifier = tuple[list[str], np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-one classifier over language families, plus one over the languages in each family."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        per_language: int = 1_000,
        families: Mapping[str, Iterable[str]] = FAMILIES,
        cost: float = 1.0,
    ) -> LanguageModel:
        """Train on `text` and `lang`, sampling up to `per_language` distinct texts per language by hash.

        Rows with no label or no letters are ignored. If no rows remain, the model always predicts `und`.
        """
        family_by_lang = {
            code: family for family, codes in families.items() for code in codes
        }
        with scratch_scope(labelled_docs.sparkSession):
            sample = store(_sample_per_language(labelled_docs, per_language))
            family_langs: dict[str, list[str]] = {}
            for (lang,) in sorted(sample.select("lang").distinct().collect()):
                family_langs.setdefault(family_by_lang.get(lang, "other"), []).append(
                    lang
                )
            family_langs |= _infer_families(sample, family_langs.pop("other", []))
            class_maps = {
                family: {lang: [lang] for lang in langs}
                for family, langs in family_langs.items()
            }
            classifiers = _fit_one_vs_one_classifiers(
                sample, class_maps | {_FAMILY_CLASSIFIER_KEY: family_langs}, cost
            )
        return cls(classifiers.pop(_FAMILY_CLASSIFIER_KEY), classifiers)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `family`, `lang` and `score` for each input row, based only on its full text.

        The score ranges from 0 to 1 and increases with the predicted class's minimum margin at each stage.
        Null texts and texts without letters get `und` with a score of 0. Ties are broken alphabetically.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.families, self.languages)
        )

        def identify_language(text: bytes) -> tuple[str | None, str, float]:
            family_classifier, lang_classifiers = broadcast_model.value
            words = extract_words(text)
            if not words or not lang_classifiers:
                return None, UNDETERMINED_LANGUAGE, 0.0
            features = ngram_features(words, len(family_classifier[1]).bit_length() - 1)
            family, family_score = _predict_class(family_classifier, *features)
            lang, lang_score = _predict_class(lang_classifiers[family], *features)
            return family, lang, family_score * lang_score

        prediction = apply_text_udf(
            identify_language, "family string, lang string, score double"
        )
        return docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )


def extract_words(text: bytes) -> list[bytes]:
    """Return lowercased words without ASCII digits or punctuation, or an empty list if there are no letters."""
    decoded = text.decode(errors="replace")
    return (
        decoded.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split()
        if any(map(str.isalpha, decoded))
        else []
    )


def ngram_features(
    words: Sequence[bytes], bits: int = FEATURE_BITS
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector of square-rooted relative frequencies of hashed 2- to 4-byte n-grams."""
    data = np.frombuffer(b" " + b" ".join(words) + b"   ", np.uint8)
    counts = 0
    for start in range(0, len(data) - 3, _BYTES_AT_ONCE):
        chunk = data[start : start + _BYTES_AT_ONCE + 3].astype(np.uint32)
        bigrams = chunk[:-3] << 8 | chunk[1:-2]
        trigrams = bigrams << 8 | chunk[2:-1]
        ngrams = np.concatenate([bigrams, trigrams, trigrams << 8 | chunk[3:]])
        hashes = ngrams * np.uint32(0x9E3779B1) >> (32 - bits)
        counts += np.bincount(hashes, minlength=1 << bits)
    indices = np.flatnonzero(counts > 0)
    frequencies = counts[indices].astype(np.float32)
    return indices, np.sqrt(frequencies / frequencies.sum())


def fit_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray, int]],
    cost: float,
    max_epochs: int = 20,
) -> np.ndarray:
    """Fit SVM weights to (indices, values, sign) examples by dual coordinate descent on squared hinge loss.

    Based on Hsieh et al. (2008). Every example must be a unit vector.
    """
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    regularization = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        largest_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            indices, values, sign = examples[i]
            gradient = (
                sign * float(weights[indices] @ values) - 1 + regularization * duals[i]
            )
            if step := max(-gradient / (1 + regularization), -duals[i]):
                duals[i] += step
                weights[indices] += step * sign * values
                largest_step = max(largest_step, abs(step))
        if largest_step < 0.05:
            break
    return weights


def _sample_per_language(labelled_docs: DataFrame, per_language: int) -> DataFrame:
    valid_docs = labelled_docs.select(col("lang").cast("string"), "text").filter(
        col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.filter("lang IS NOT NULL").withColumn(
        "lot", xxhash64("text") / 2.0**64 + 0.5
    )
    # Downsample to slightly above the target size first to avoid sorting the whole corpus.
    lang_counts = store(
        valid_docs.groupBy("lang").agg(approx_count_distinct("lot").alias("texts"))
    )
    downsampled = valid_docs.join(lang_counts, "lang").filter(
        col("lot") * col("texts") <= 1.25 * per_language + 20
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("lot", "text"))
    return (
        downsampled.distinct()
        .withColumn("place", row_number)
        .filter(col("place") <= per_language)
    )


def _infer_families(sample: DataFrame, langs: list[str]) -> dict[str, list[str]]:
    """Cluster unlisted languages by recursively bisecting their n-gram profiles along the principal axis."""
    # This size roughly balances the number of SVMs between families with the number within families.
    max_family_size = math.ceil(1.5 * (2 * len(langs)) ** (1 / 3))
    if len(langs) <= max_family_size:
        return {"other": langs} if langs else {}

    def compute_profile(rows: pa.Table) -> pa.Table:
        total = np.zeros(1 << _PROFILE_BITS)
        for text in rows.sort_by("place")["text"].cast(pa.large_binary()).to_pylist():
            np.add.at(total, *ngram_features(extract_words(text), _PROFILE_BITS))
        return pa.table(
            {
                "lang": rows["lang"][:1],
                "profile": [(total / np.linalg.norm(total)).tobytes()],
            }
        )

    def bisect_group(group: list[str]) -> list[list[str]]:
        if len(group) <= max_family_size:
            return [sorted(group)]
        points = np.array([np.frombuffer(profiles[lang]) for lang in group])
        projections = np.linalg.svd(
            points - points.mean(axis=0), full_matrices=False
        ).U[:, 0]
        ordered = [group[i] for i in np.argsort(projections, kind="stable")]
        return bisect_group(ordered[: len(group) // 2]) + bisect_group(
            ordered[len(group) // 2 :]
        )

    profiles = dict(
        sample.groupBy("lang")
        .applyInArrow(compute_profile, "lang string, profile binary")
        .collect()
    )
    return {
        f"other-{number}": group
        for number, group in enumerate(sorted(bisect_group(langs)), 1)
    }


def _fit_one_vs_one_classifiers(
    sample: DataFrame, class_maps: Mapping[str, Mapping[str, list[str]]], cost: float
) -> dict[str, OneVsOneClassifier]:
    """Fit a classifier for each entry of `class_maps`, which maps its name to {class label: languages}."""
    num_pairs = sum(math.comb(len(classes), 2) for classes in class_maps.values())
    bits = min(
        FEATURE_BITS, max((MODEL_BYTES // (4 * num_pairs or 1)).bit_length() - 1, 1)
    )
    pair_labels = [
        (lang, name, pair_index, sign)
        for name, classes in class_maps.items()
        for pair_index, pair in enumerate(combinations(sorted(classes), 2))
        for label, sign in zip(pair, (1, -1))
        for lang in classes[label]
    ]

    def fit_pair(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("lang", "ascending"), ("place", "ascending")])
        examples = [
            (
                np.frombuffer(indices, np.uint16).astype(np.intp),
                np.frombuffer(values, np.float32),
                sign,
            )
            for text_examples, sign in zip(
                rows["examples"].to_pylist(), rows["sign"].to_pylist()
            )
            for indices, values in map(dict.values, text_examples)
        ]
        weights = pa.array([fit_svm(examples, cost)[: 1 << bits].tobytes()])
        return (
            rows.select(["name", "contest"])
            .slice(0, 1)
            .append_column("weights", weights)
        )

    examples_schema = "array<struct<indices: binary, values: binary>>"
    examples = apply_text_udf(partial(_examples, bits=bits), examples_schema).alias(
        "examples"
    )
    label_lookup = constant_table(
        sample.sparkSession,
        pair_labels,
        "lang string, name string, contest int, sign int",
    )
    pair_weights = (
        sample.select("lang", "place", examples)
        .join(broadcast(label_lookup), "lang")
        .groupBy("name", "contest")
        .applyInArrow(fit_pair, "name string, contest int, weights binary")
    )
    classifiers = {
        name: (
            sorted(classes),
            np.zeros((1 << bits, math.comb(len(classes), 2)), np.float32),
        )
        for name, classes in class_maps.items()
    }
    for name, pair_index, weights in pair_weights.collect():
        classifiers[name][1][:, pair_index] = np.frombuffer(weights, np.float32)
    return classifiers


def _examples(text: bytes, bits: int) -> list[tuple[bytes, bytes]]:
    """Build training vectors for the full text and two short excerpts, so the model handles short inputs."""
    words = extract_words(text)
    starts = (
        zlib.crc32(text, length) % max(len(words) - length, 1)
        for length in _EXCERPT_WORDS
    )
    excerpts = (
        words[start : start + length] for start, length in zip(starts, _EXCERPT_WORDS)
    )
    vectors = (
        ngram_features(example_words, bits) for example_words in (words, *excerpts)
    )
    return [
        (indices.astype(np.uint16).tobytes(), values.tobytes())
        for indices, values in vectors
    ]


def _predict_class(
    classifier: OneVsOneClassifier, indices: np.ndarray, values: np.ndarray
) -> tuple[str, float]:
    """Return the class with the most votes and its minimum margin mapped to (0, 1].

    Ties are broken by the largest minimum margin.
    """
    classes, weights = classifier
    votes = dict.fromkeys(classes, 0)
    min_margins = dict.fromkeys(classes, math.inf)
    for pair, margin in zip(
        combinations(classes, 2), (values @ weights.take(indices, axis=0)).tolist()
    ):
        for label, class_margin in zip(pair, (margin, -margin)):
            votes[label] += class_margin > 0
            min_margins[label] = min(min_margins[label], class_margin)
    best_label = max(classes, key=lambda name: (votes[name], min_margins[name]))
    return best_label, (1 + math.tanh(2 * min_margins[best_label])) / 2
