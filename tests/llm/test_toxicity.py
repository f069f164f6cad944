"""Tests for toxicity training and scoring. All offensive terms are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.llm import queries, toxicity
from tagloom.llm.toxicity import Features, fit_toxicity, score_toxicity, train_weights
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    in_fold,
    random_text,
    make_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import load, sorted_rows

INSULTS = ["Grumbok", "grumboks", "SNÆRFLE", "snærfled"]
ROWS = [
    (n, f"{random_text(n, 40)} {INSULTS[n % 4] * (n % 5 == 0)}!")
    for n in range(100, 900)
]


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with labels for a third of the toxic documents and no negative labels."""
    positive_labels = [(n, 1) for n, _ in ROWS if n % 15 == 0]
    labels_df = make_labels_df(
        spark,
        [*positive_labels, *positive_labels[:9], (1, 1), (None, 1), (2, None), (-5, 1)],
    )
    return fit_toxicity(
        with_conflicting_columns(make_docs_df(spark, ROWS + EDGE_CASE_ROWS)),
        labels_df,
        prior=0.2,
    )


def test_detects_unlabelled_toxic_documents(spark, model):
    scored_df = score_toxicity(
        make_docs_df(spark, [*ROWS, (0, "an unseen grumbokish form")]), model
    )
    assert all(
        (score > 0.5) == (n % 5 == 0)
        for n, score in sorted_rows(scored_df, "doc_id", "score")
    )


@pytest.mark.parametrize("copied", [100, 101])
def test_stays_accurate_when_a_third_of_rows_duplicate_one_document(spark, copied):
    rows = [*ROWS, *((5 * n + copied, dict(ROWS)[copied]) for n in range(200, 600))]
    labels_df = make_labels_df(
        spark, [(n, int(n % 5 == 0)) for n, _ in rows if n % 3 == 0]
    )
    docs_df = make_docs_df(spark, rows)
    scores = sorted_rows(
        score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)), "doc_id", "score"
    )
    assert np.mean([(score >= 0.3) == (n % 5 == 0) for n, score in scores]) > 0.99


def test_duplicates_of_long_toxic_document_do_not_displace_cues(spark):
    long_text = " ".join(f"{n:04}filler" for n in range(5_000)) + " grumbok" * 20
    rows = [*ROWS, *((5 * n, long_text) for n in range(200, 600))]
    labels_df = make_labels_df(
        spark, [(n, int(n % 5 == 0)) for n, _ in rows if n % 3 == 0]
    )
    docs_df = make_docs_df(spark, rows)
    model = fit_toxicity(docs_df, labels_df)
    cues = set(model.cues.to_pylist())
    assert {
        f"{word.lower()} " for word in INSULTS
    } <= cues and "0000filler " not in cues
    scores = sorted_rows(score_toxicity(docs_df, model), "doc_id", "score")
    assert np.mean([(score >= 0.3) == (n % 5 == 0) for n, score in scores]) > 0.99


def test_selects_all_discriminative_terms_as_cues(spark):
    toxic_terms = [f"{n:04}grumbok" for n in range(5_000)]
    toxic_rows = [(n, " ".join([*toxic_terms, random_text(n, 5)])) for n in range(6)]
    labels_df = make_labels_df(spark, [(n, 1) for n, _ in toxic_rows])
    model = fit_toxicity(make_docs_df(spark, toxic_rows + ROWS), labels_df, prior=0.01)
    assert {f"{word} " for word in toxic_terms} <= set(model.cues.to_pylist())


def test_selects_rare_cue_among_many_frequent_terms(spark):
    common_text = " ".join(f"{n:05}filler" for n in range(40_000))
    rows = [(n, f"{common_text} w{n}") for n in range(20)]
    rows += [
        (n, f"{random_text(n, 40)} {'grumbok' * (n < 23)}") for n in range(20, 400)
    ]
    labels_df = make_labels_df(spark, [(n, 1) for n in (0, 1, 2, 3, 20, 21, 22)])
    assert (
        "grumbok "
        in fit_toxicity(
            make_docs_df(spark, rows), labels_df, prior=0.002
        ).cues.to_pylist()
    )


def test_cues_are_unchanged_when_candidates_exceed_broadcast_limit(spark, monkeypatch):
    docs_df = make_docs_df(spark, ROWS)
    labels_df = make_labels_df(spark, [(n, 1) for n in range(105, 900, 15)])
    expected_cues = fit_toxicity(docs_df, labels_df, prior=0.2).cues
    monkeypatch.setattr("tagloom.llm.toxicity._MAX_SENT_TERMS", 0)
    assert (
        len(expected_cues)
        and fit_toxicity(docs_df, labels_df, prior=0.2).cues == expected_cues
    )


def reference_features(texts: list, cues: list[str]) -> Features:
    """Build features from cue counts, matching whole-word cues exactly and stems by prefix."""
    matrix = np.zeros((len(texts), len(cues)))
    for row, text in zip(matrix, texts):
        words = [
            f"{word.lower()} "
            for word in split_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        ]
        counts = np.array([sum(word.startswith(cue) for word in words) for cue in cues])
        row[:] = np.log2(1 + counts / max(len(words) / 400, 1) ** 0.5)
    return Features(np.ones(len(texts)), *matrix.nonzero(), matrix[matrix.nonzero()])


@pytest.mark.parametrize(("max_held_values", "n_steps"), [(10**6, 400), (0, 3)])
def test_weights_and_scores_match_reference_fit_on_all_documents(
    spark, monkeypatch, max_held_values, n_steps
):
    monkeypatch.setattr(toxicity, "_MAX_HELD_VALUES", max_held_values)
    monkeypatch.setattr(toxicity, "_STEPS", n_steps)
    rows = [
        (None, "grumbok"),
        (1, None),
        (2, f"{random_text(2, 900)} grumboks grumbok"),
        *ROWS,
    ]
    docs_df = make_docs_df(spark, rows)
    positive_rows = ROWS[5::15]
    model = fit_toxicity(
        docs_df, make_labels_df(spark, [(n, 1) for n, _ in positive_rows]), prior=0.2
    )
    cues = model.cues.to_pylist()
    positive_features, all_features = (
        reference_features([t for _, t in dataset], cues)
        for dataset in (positive_rows, rows)
    )
    expected_weights = train_weights(positive_features, all_features, len(cues), 0.2)
    assert model.weights == pytest.approx(expected_weights, abs=1e-4)
    scores = [
        score
        for _, score in sorted_rows(score_toxicity(docs_df, model), "doc_id", "score")
    ]
    assert scores == pytest.approx(
        1 / (1 + np.exp(-all_features.margins(model.weights)))
    )


def test_exceeding_max_cues_raises_instead_of_truncating(spark):
    labels_df = make_labels_df(spark, [(n, 1) for n in range(105, 900, 15)])
    with pytest.raises(ValueError, match="raise max_cues"):
        fit_toxicity(make_docs_df(spark, ROWS), labels_df, prior=0.2, max_cues=1)


def test_negative_class_risk_stays_non_negative():
    # Each positive has a unique cue, so the model could memorize them all with no apparent penalty.
    indices = np.arange(50)
    positives = Features(np.ones(50), indices, indices, np.ones(50))
    unlabelled = Features(np.ones(1_000), indices, indices, np.ones(50))
    weights = train_weights(positives, unlabelled, 50, 0.3)
    positive_scores, unlabelled_scores = (
        1 / (1 + np.exp(-f.margins(weights))) for f in (positives, unlabelled)
    )
    assert unlabelled_scores.mean() - 0.3 * positive_scores.mean() > -0.01


def test_held_out_recall_and_false_positive_rate(spark, large_dir):
    labels_by_id = dict(sorted_rows(load(large_dir, "labels"), "doc_id", "toxic"))
    scores = sorted_rows(queries.toxicity_scores(spark, large_dir))
    assert len(scores) == len(load(large_dir, "documents"))
    assert all(
        held_out == in_fold(n, 2, 4) and pred == (score >= 0.3)
        for n, held_out, score, pred in scores
    )
    y_true, y_pred = np.array(
        [
            (labels_by_id[n], pred)
            for n, held_out, _, pred in scores
            if held_out and n in labels_by_id
        ]
    ).T
    assert y_pred[y_true == 1].mean() > 0.88 and y_pred[y_true == 0].mean() < 0.01


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    baseline_df, flipped_df = (
        queries.toxicity_scores(spark, str(input_dir))
        for input_dir in (small_dir, tmp_path)
    )
    assert sorted_rows(baseline_df) == sorted_rows(flipped_df)


def test_edge_case_rows_score_below_threshold(spark, model):
    scores = sorted_rows(
        score_toxicity(
            with_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS)), model
        ),
        "score",
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.3 for (score,) in scores
    )


@pytest.mark.parametrize("labels", [[], [(100, 0)], [(100, 1)]])
def test_too_few_labels_produce_constant_score(spark, labels):
    docs_df = make_docs_df(spark, ROWS[:9])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels), prior=0.1)
    )
    ((score,),) = set(sorted_rows(scored_df, "score"))
    assert 0 <= score < 0.3


def test_empty_tables(spark):
    docs_df = make_docs_df(spark, [])
    assert (
        sorted_rows(
            score_toxicity(docs_df, fit_toxicity(docs_df, make_labels_df(spark, [])))
        )
        == []
    )
