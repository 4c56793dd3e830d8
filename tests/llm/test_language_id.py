import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import documents, make_edge_case_rows
from tests.support import collect_by_key
from tillwise.llm import language_id
from tillwise.llm.language_id import LanguageModel

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. Those in the same family differ by a single syllable.
SYLLABLES = {
    "da": "en er og de sk st æg",
    "nb": "en er og de sk st ei",
    "sv": "en er og de sk st ää",
    "es": "la os ra que do mi ción",
    "pt": "la os ra que do mi ção",
    "xx": "ка но ри мо",
}


def generate_language_text(lang: str, seed: int, n_words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_labelled_rows(ids: range) -> list[tuple]:
    return [
        (k, generate_language_text(lang := list(SYLLABLES)[k % 6], k), lang)
        for k in ids
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    noise_rows = [
        (None, None, "da"),
        (900, "123", "zz"),
        (901, "unlabelled", None),
        *make_labelled_rows(range(1)) * 200,
    ]
    return LanguageModel.fit(
        documents(spark, [*make_labelled_rows(range(600)), *noise_rows], SCHEMA),
        per_language=60,
    )


def test_trains_one_vs_one_classifiers_within_each_family(model):
    assert model.families[0] == ["germanic", "other", "romance"]
    classifiers = {
        family: (langs, weights.shape[1])
        for family, (langs, weights) in model.languages.items()
    }
    assert classifiers == {
        "germanic": (["da", "nb", "sv"], 3),
        "other": (["xx"], 0),
        "romance": (["es", "pt"], 1),
    }


def test_distinguishes_related_languages_in_held_out_texts(spark, model):
    held_out_rows = make_labelled_rows(range(1_000, 1_300))
    predictions = collect_by_key(
        model.predict(
            documents(spark, held_out_rows, SCHEMA).withColumn("lang", lit("xx"))
        ),
        "doc_id",
    )
    assert (
        sum(predictions[doc_id].lang == lang for doc_id, _, lang in held_out_rows)
        >= 297
    )
    assert all(0 < row.score <= 1 for row in predictions.values())


def test_uses_full_text_and_marks_text_without_letters_undetermined(spark, model):
    mixed_text = generate_language_text("es", 1, 250_000) + generate_language_text(
        "sv", 2, 900_000
    )
    rows = model.predict(
        documents(spark, [(1, mixed_text), (2, "12 + 3 … 🙂"), *make_edge_case_rows()])
    ).collect()
    assert len(rows) == 2 + len(make_edge_case_rows())
    assert [row.lang for row in rows if row.doc_id == 1] == ["sv"]
    undetermined = [(row.doc_id, row.score) for row in rows if row.lang == "und"]
    assert sorted(undetermined, key=str) == [
        (2, 0),
        (9_000, 0),
        (9_001, 0),
        (9_002, 0),
        (None, 0),
    ]


def test_fit_and_predict_handle_empty_input(spark, model):
    empty_model = LanguageModel.fit(documents(spark, [], SCHEMA))
    assert empty_model.predict(documents(spark, [(1, "words")])).first().lang == "und"
    assert model.predict(documents(spark, [])).collect() == []


def test_learns_200_unlisted_languages_within_model_size_limit(spark, monkeypatch):
    def make_text(lang: int, seed: int) -> str:
        lang_rng = random.Random(lang)
        text_rng = random.Random(seed)
        syllables = [
            "".join(lang_rng.choices("abcdefghiklmnoprstuvжшя"[lang % 8 :], k=2))
            for _ in range(6)
        ]
        return " ".join("".join(text_rng.choices(syllables, k=2)) for _ in range(40))

    monkeypatch.setattr(language_id, "MODEL_BYTES", 20 << 20)
    rows = [(k, make_text(k % 200, k), f"lang {k % 200}") for k in range(1_000)]
    model = LanguageModel.fit(documents(spark, rows[:800], SCHEMA))
    assert (
        sum(
            weights.nbytes for _, weights in (model.families, *model.languages.values())
        )
        <= 20 << 20
    )
    assert max(len(langs) for langs, _ in model.languages.values()) <= 12
    predictions = collect_by_key(
        model.predict(documents(spark, rows[800:], SCHEMA)), "doc_id"
    )
    assert (
        sum(predictions[doc_id].lang == lang for doc_id, _, lang in rows[800:]) >= 196
    )


def test_features_are_sqrt_of_hashed_ngram_relative_frequencies():
    padded = " größe ab ab   ".encode()
    counts = Counter()
    for pos in range(len(padded) - 3):
        counts.update(
            int.from_bytes(padded[pos : pos + n]) * 0x9E3779B1 % 2**32 >> 17
            for n in (2, 3, 4)
        )
    features = dict(
        zip(
            *language_id.ngram_features(
                language_id.extract_words("Größe: AB, 12 ab".encode())
            )
        )
    )
    assert features == pytest.approx(
        {index: (n / counts.total()) ** 0.5 for index, n in counts.items()}
    )


def test_svm_converges_to_near_optimal_loss():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 8))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y, optimal_weights = np.sign(x[:, 0] + rng.normal(0, 0.2, 200)), np.zeros(8)
    for _ in range(3_000):
        optimal_weights -= 0.005 * (
            optimal_weights - 2 * (y * np.maximum(1 - y * (x @ optimal_weights), 0)) @ x
        )
    fitted_weights = language_id.fit_svm(
        [(np.arange(8), row, label) for row, label in zip(x, y)], cost=1.0
    )[:8]
    losses = [
        w @ w / 2 + (np.maximum(1 - y * (x @ w), 0) ** 2).sum()
        for w in (fitted_weights, optimal_weights)
    ]
    assert losses[0] == pytest.approx(losses[1], rel=0.002)


@pytest.mark.parametrize(
    ("margins", "winner"),
    [((-1, 5, 0.1), "b"), ((3, -2, 1), "c"), ((1, -1, 1), "a"), ((0, 0, 0), "a")],
    ids=["most wins", "narrowest defeat", "a circle of equal wins", "no evidence"],
)
def test_one_vs_one_voting_and_tie_breaking(margins, winner):
    classifier = ["a", "b", "c"], np.array([margins], float)
    assert (
        language_id._predict_class(classifier, np.array([0]), np.array([1.0]))[0]
        == winner
    )
