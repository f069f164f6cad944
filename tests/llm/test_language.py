import hashlib

import numpy as np
import pytest

from tagloom.llm import language, queries
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    in_fold,
    make_df,
    with_conflicting_columns,
)
from tests.support import load, sorted_rows

TRAINING_SAMPLES = [
    (
        "en",
        "The weather is fine and the children are playing with their friends in the garden.",
    ),
    ("de", "Das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten."),
    ("el", "Ο καιρός είναι καλός και τα παιδιά παίζουν με τους φίλους τους στον κήπο."),
    ("xx", "123"),
    ("yy", None),
    (None, "Texte sans langue"),
]


def make_training_df(spark, rows):
    return make_df(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def profiles(spark):
    return language.fit_profiles(
        with_conflicting_columns(make_training_df(spark, TRAINING_SAMPLES))
    )


def test_profile_is_sum_of_products_of_permuted_letter_vectors():
    def letter_vector(letter: str, shift: int) -> np.ndarray:
        digest = hashlib.shake_128(b"%d" % (letter != " " and ord(letter))).digest(16)
        return np.roll(
            1 - 2 * np.unpackbits(np.frombuffer(digest, np.uint8)).astype(int),
            8 * shift,
        )

    normalized = " ab ab ée "
    trigrams = zip(normalized, normalized[1:], normalized[2:])
    expected = sum(
        letter_vector(a, 2) * letter_vector(b, 1) * letter_vector(c, 0)
        for a, b, c in trigrams
    )
    assert (
        language.compute_profile("Ab, 12 ab\nÉe!", 128).tolist() == expected.tolist()
    )


def test_predictions_match_brute_force_cosine_similarity(spark, small_dir):
    rows = sorted_rows(load(small_dir, "documents"), "doc_id", "lang", "text")[:150]
    vectors = np.array([language.compute_profile(text) for *_, text in rows], float)
    languages, labels = np.unique(
        [lang for _, lang, _ in rows[:100]], return_inverse=True
    )
    prototypes = np.array(
        [vectors[:100][labels == n].sum(axis=0) for n in range(len(languages))]
    )
    norm_products = np.outer(
        *(np.linalg.norm(matrix, axis=1) for matrix in (vectors, prototypes))
    )
    cosines = (vectors @ prototypes.T / norm_products).clip(0)
    profiles = language.fit_profiles(
        make_training_df(spark, [row[1:] for row in rows[:100]])
    )
    result = language.identify_language(
        make_docs_df(spark, [row[::2] for row in rows]), profiles
    )
    _, predicted, scores = zip(*sorted_rows(result, "doc_id", "lang_pred", "score"))
    assert list(predicted) == languages[cosines.argmax(axis=1)].tolist()
    assert scores == pytest.approx(cosines.max(axis=1))


def test_identifies_language_of_unseen_sentences(spark, profiles):
    rows = [
        (1, "THE FRIENDS ARE THERE"),
        (2, "die Kinder sind im Garten"),
        (3, "τα καλά παιδιά"),
    ]
    result = language.identify_language(make_docs_df(spark, rows), profiles)
    assert sorted_rows(result, "doc_id", "lang_pred") == [
        (1, "en"),
        (2, "de"),
        (3, "el"),
    ]
    assert profiles.languages == ["de", "el", "en"]


def test_long_text_is_not_truncated(spark, profiles):
    text = f"{TRAINING_SAMPLES[0][1] * 5_000} {TRAINING_SAMPLES[1][1] * 20_000}"
    result = language.identify_language(make_docs_df(spark, [(1, text)]), profiles)
    assert sorted_rows(result, "lang_pred") == [("de",)]


def test_held_out_accuracy(spark, small_dir):
    labels = dict(sorted_rows(load(small_dir, "documents"), "doc_id", "lang"))
    result = sorted_rows(queries.document_languages(spark, small_dir))
    assert [(n, held_out) for n, held_out, _, _ in result] == [
        (n, in_fold(n, 2, 4)) for n in labels
    ]
    assert (
        np.mean([labels[n] == lang for n, held_out, lang, _ in result if held_out])
        > 0.98
    )


def test_edge_case_rows(spark, profiles):
    result = language.identify_language(
        with_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS)), profiles
    )
    rows = sorted_rows(result, "doc_id", "lang_pred", "score")
    assert [row for row in rows if row[1] == "und"] == [
        (n, "und", 0) for n in (1, 2, 3, 4)
    ]
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for *_, score in rows
    )


def test_filter_drops_texts_without_letters_or_in_unknown_scripts(spark, profiles):
    rows = [
        (1, "the children"),
        (2, None),
        (3, "42"),
        (4, "Погода хорошая, и дети играют в саду."),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows))
    assert (
        sorted_rows(language.keep_known_languages(docs, profiles))
        == sorted_rows(docs)[:1]
    )


def test_ties_are_broken_alphabetically(spark):
    tied_profiles = language.fit_profiles(
        make_training_df(spark, [("b", "same text"), ("a", "same text")])
    )
    result = language.identify_language(
        make_docs_df(spark, [(1, "same")]), tied_profiles
    )
    assert sorted_rows(result, "lang_pred") == [("a",)]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="max_languages"):
        language.fit_profiles(
            make_training_df(spark, TRAINING_SAMPLES), max_languages=2
        )


def test_empty_tables(spark, profiles):
    assert (
        sorted_rows(language.identify_language(make_docs_df(spark, []), profiles)) == []
    )
    empty_profiles = language.fit_profiles(make_training_df(spark, []))
    result = language.identify_language(
        make_docs_df(spark, [(1, "text")]), empty_profiles
    )
    assert sorted_rows(result, "lang_pred", "score") == [("und", 0)]
