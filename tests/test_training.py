from collections import defaultdict

import numpy as np
import pytest

from tagloom.functions.logistic import SIGMOID, SOFTMAX
from tagloom.operators import fitting, iterations, taggers
from tagloom.plans import scoring, training
from tagloom.plans.inputs import read_model_versions
from tagloom.plans.shared_sql import UPLOADED_CTE
from tagloom.sources import stored
from tests import media
from tests.support import load, sorted_rows, run_sql, session_settings

EXAMPLE_SCHEMA = (
    "project string, file_id bigint, features array<double>, tags array<string>"
)


@pytest.fixture(scope="module")
def true_tags(large_dir) -> dict[int, set[str]]:
    query = f"""WITH {UPLOADED_CTE}
        SELECT file_id, list(tag_name)
        FROM image_files JOIN named USING (project, url) GROUP BY file_id"""
    return {
        file_id: set(tags) for file_id, tags in sorted_rows(run_sql(large_dir, query))
    }


def group_scores_by_project_and_file(rows) -> dict[str, dict[int, dict[str, float]]]:
    scores = defaultdict(lambda: defaultdict(dict))
    for row in rows:
        scores[row.project][row.file_id][row.tag_name] = row.probability
    return scores


def mean_f1(file_scores: dict[int, dict[str, float]], true_tags) -> float:
    labelled = {
        file_id: scores
        for file_id, scores in file_scores.items()
        if file_id in true_tags
    }
    f1_scores = []
    for tag in next(iter(labelled.values())):
        predicted_ids = {
            file_id for file_id, scores in labelled.items() if scores[tag] >= 0.5
        }
        true_ids = {file_id for file_id in labelled if tag in true_tags[file_id]}
        f1_scores.append(
            2 * len(predicted_ids & true_ids) / (len(predicted_ids) + len(true_ids))
        )
    return np.mean(f1_scores)


def accuracy(file_scores: dict[int, dict[str, float]], true_tags) -> float:
    return np.mean(
        [
            max(s, key=s.get) in true_tags[f]
            for f, s in file_scores.items()
            if f in true_tags
        ]
    )


def test_classifier_trained_on_search_results_meets_minimum_accuracy(
    spark, large_dir, true_tags
):
    held_out_df = training.search_train_predict(spark, large_dir).filter(
        "NOT is_example"
    )
    (file_scores,) = group_scores_by_project_and_file(held_out_df.collect()).values()
    assert accuracy(file_scores, true_tags) >= 0.9
    assert [sum(scores.values()) for scores in file_scores.values()] == pytest.approx(
        [1] * len(file_scores)
    )


def test_multilabel_model_trained_on_listings_meets_minimum_f1(
    spark, large_dir, true_tags
):
    held_out_df = training.listing_train_predict(spark, large_dir).filter(
        "NOT is_example"
    )
    (file_scores,) = group_scores_by_project_and_file(held_out_df.collect()).values()
    assert mean_f1(file_scores, true_tags) >= 0.9


def test_pixel_tagger_accuracy_on_held_out_images(spark, large_dir, true_tags):
    held_out_df = training.train_tagger(spark, large_dir).filter("NOT is_training")
    single_label_tags = {
        file_id: tags for file_id, tags in true_tags.items() if len(tags) == 1
    }
    project_scores = group_scores_by_project_and_file(held_out_df.collect())
    assert len(project_scores) >= 3
    assert (
        min(
            accuracy(file_scores, single_label_tags)
            for file_scores in project_scores.values()
        )
        >= 0.85
    )


def test_feature_tagger_f1_on_held_out_images(spark, large_dir, true_tags):
    predictions = training.train_multi_tagger(spark, large_dir).collect()
    train_scores = group_scores_by_project_and_file(
        row for row in predictions if row.is_training
    )
    held_out_scores = group_scores_by_project_and_file(
        row for row in predictions if not row.is_training
    )
    large_projects = [
        project
        for project, file_scores in train_scores.items()
        if len(file_scores) >= 200
    ]
    assert (
        min(mean_f1(held_out_scores[project], true_tags) for project in large_projects)
        >= 0.75
    )


def test_softmax_fit_converges_to_optimum(spark, large_dir, true_tags):
    """Check first-order optimality: the residuals sum to zero and determine the weights."""
    features = dict(sorted_rows(load(large_dir, "image_files"), "file_id", "features"))
    project_scores = group_scores_by_project_and_file(
        training.fit_softmax_tagger(spark, large_dir).collect()
    )
    assert len(project_scores) >= 3
    for file_scores in project_scores.values():
        ids = [
            file_id for file_id in file_scores if len(true_tags.get(file_id, ())) == 1
        ]
        tags = sorted(file_scores[ids[0]])
        inputs = np.array([features[file_id] for file_id in ids])
        probs = np.array(
            [[file_scores[file_id][tag] for tag in tags] for file_id in ids]
        )
        residuals = (
            np.array([[tag in true_tags[f] for tag in tags] for f in ids]) - probs
        )
        weights = residuals.T @ inputs / len(ids) / (2 * 0.005)
        biases = np.diff(np.log(probs) - inputs @ weights.T, axis=1)
        assert np.abs(residuals.mean(axis=0)).max() < 1e-6
        assert np.ptp(biases, axis=0).max() < 1e-3


def make_synthetic_examples(activation: str) -> list[tuple]:
    """Build examples for a large and a small project; one tag in the large one occurs only once."""
    rng = np.random.default_rng(0)
    extra_tags = ["always"] if activation == SIGMOID else []
    tag_lists = [["abc"[n % 3] if n else "rare", *extra_tags] for n in range(6_010)]
    return [
        (
            "large" if n < 6_000 else "small",
            n,
            [*rng.normal(n % 3, 1, 2).tolist(), 7.0],
            tags,
        )
        for n, tags in enumerate(tag_lists)
    ]


@pytest.mark.parametrize("activation", [SOFTMAX, SIGMOID])
@pytest.mark.parametrize("max_direct_sums", [fitting.MAX_DIRECT_SUMS, 0])
def test_large_and_small_projects_converge_in_the_same_fit(
    spark, monkeypatch, activation, max_direct_sums
):
    monkeypatch.setattr(fitting, "MAX_DIRECT_SUMS", max_direct_sums)
    rows = make_synthetic_examples(activation)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        models_df = taggers.fit_taggers(
            spark.createDataFrame(rows, EXAMPLE_SCHEMA), activation, 0.005, 1e-5
        )
    assert sorted_rows(models_df, "project") == [("large",), ("small",)]
    for project, labels, weights in sorted_rows(
        models_df, "project", "labels", "weights"
    ):
        inputs = np.array([[*row[2], 1] for row in rows if row[0] == project])
        targets = np.array(
            [[tag in row[3] for tag in labels] for row in rows if row[0] == project]
        )
        odds = np.exp(inputs @ np.transpose(weights))
        probs = odds / (
            odds.sum(axis=1, keepdims=True) if activation == SOFTMAX else 1 + odds
        )
        l2_gradient = np.multiply(weights, [0.01, 0.01, 0.01, 0])
        assert (
            np.abs((probs - targets).T @ inputs / len(inputs) + l2_gradient).max()
            < 1e-5
        )


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_STEPS", 2)
    examples_df = spark.createDataFrame(
        make_synthetic_examples(SOFTMAX)[:50], EXAMPLE_SCHEMA
    )
    with pytest.raises(RuntimeError, match="not converged"):
        taggers.fit_taggers(examples_df, SOFTMAX, 0.005)


@pytest.fixture
def two_colours(tables):
    """Create a project whose searches match a red and a blue image, plus a single-tag project."""
    tables.add(
        "image_index",
        "image_id title url",
        (1, "red", "u1"),
        (2, "blue", "u2"),
        image_type="photo",
    )
    tables.add(
        "search_queries",
        "query_id project tag_name query",
        (1, "p", " red\n", "red"),
        (2, "p", "blue", "blue"),
        (3, "lone", "blue", "blue"),
    )

    def make_solid_png(*rgb):
        return media.png(np.full((2, 2, 3), rgb, np.uint8))

    tables.add(
        "image_files",
        "file_id path project url content",
        (1, "1", "p", "u1", make_solid_png(250, 0, 0)),
        (2, "2", "p", "u2", make_solid_png(0, 0, 250)),
        (3, "3", "p", None, make_solid_png(200, 30, 30)),
        (4, "4", "p", "u1", b""),
        (5, "5", "lone", "u2", make_solid_png(0, 0, 250)),
    )
    versions = (7, "p", "Failed"), (8, "lone", "Failed")
    tables.add(
        "model_iterations", "iteration_id project status", *versions, is_default=True
    )
    return tables


def test_default_model_changes_only_after_successful_training(
    spark, two_colours, output_dir, monkeypatch
):
    def read_default_versions():
        versions_df = stored.read_published(spark, f"{output_dir}/model_iterations")
        return sorted_rows(versions_df.filter("is_default"), "project", "iteration_id")

    scored_df = training.search_train_predict(spark, two_colours.dir, output_dir)
    assert sorted_rows(
        scored_df.filter("probability > 0.5"), "file_id", "tag_name", "is_example"
    ) == [
        (1, " red\n", True),
        (2, "blue", True),
        (3, " red\n", False),
    ]
    assert read_default_versions() == [("lone", 8), ("p", 9)]

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(iterations, "with_defaults", raise_interrupted)
        training.search_train_predict(spark, two_colours.dir, output_dir)
    assert read_default_versions() == [("lone", 8), ("p", 9)]

    labelled_df = scoring.classify_image_files(spark, two_colours.dir, output_dir)
    assert sorted_rows(labelled_df.filter("file_id = 3"), "iteration_id", "label") == [
        (9, " red\n")
    ]


def test_all_scorers_use_the_new_default_model(spark, two_colours, output_dir):
    blue_png = media.png(np.full((3, 3, 3), (9, 9, 220), np.uint8))
    response = 1, "u", "media", 200, blue_png
    two_colours.add(
        "http_responses", "response_id url service status_code content", response
    )
    two_colours.add("project_tags", "tag_id project tag_name", ("b", "p", "blue"))
    two_colours.add(
        "training_images", "upload_id project url tag_ids", (1, "p", "u2", ["b"])
    )
    training.search_train_predict(spark, two_colours.dir, output_dir)

    (prediction,) = scoring.predict_tags(
        spark, two_colours.dir, output_dir, project="p"
    ).collect()
    assert (
        prediction.tag_names == [" red\n", "blue"] and prediction.probabilities[1] > 0.9
    )
    metrics_df = scoring.tagger_precision_recall(spark, two_colours.dir, output_dir)
    assert sorted_rows(metrics_df, "label", "n_correct") == [(" red\n", 0), ("blue", 1)]

    # Add an input model version whose ID collides with that of the trained version.
    two_colours.add(
        "model_iterations", "iteration_id project status", (9, "lone", "Training")
    )
    versions_df = read_model_versions(spark, two_colours.dir, output_dir)
    assert sorted_rows(
        versions_df.filter("iteration_id > 8"), "iteration_id", "project", "is_default"
    ) == [
        (9, "lone", None),
        (10, "p", True),
    ]
