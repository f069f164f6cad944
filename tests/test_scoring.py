from collections import defaultdict

import numpy as np
import pytest

from tagloom.operators import inference, pictures, taggers
from tagloom.plans import media_files, scoring
from tagloom.sources import stored
from tagloom.sources.tables import read_table
from tests import media
from tests.support import InputTables, assert_same_rows, utc_datetime, sorted_rows

IMAGES = [media.random_rgb(9, 6, seed) for seed in range(2)]
WEIGHTS = np.random.default_rng(0).normal(0, 0.001, (4, 3, 148)).astype(np.float32)
LABELS = ["a", "", "c"]


def reference_probabilities(image_idx: int, version: int) -> np.ndarray:
    exp_logits = np.exp(
        WEIGHTS[version]
        @ np.append(media.reference_cell_means(IMAGES[image_idx], 6), 1)
    )
    return exp_logits / exp_logits.sum()


def best(image_idx: int, version: int) -> tuple[str, float]:
    probabilities = reference_probabilities(image_idx, version)
    return LABELS[probabilities.argmax()], float(probabilities.max())


def content(image_idx: int) -> bytes:
    return media.png(IMAGES[image_idx], media.exif(6))


@pytest.fixture
def projects(tables):
    labels_txt = " a\r\n\r\nc\t\n"
    valid_weights = WEIGHTS[0].tolist()
    tables.add(
        "model_iterations",
        "iteration_id project status is_default labels_txt weights",
        (0, "p", "Completed", True, labels_txt, valid_weights),
        (1, "p", "Completed", True, labels_txt, WEIGHTS[1].tolist()),
        (2, "p", "Completed", False, labels_txt, WEIGHTS[2].tolist()),
        (3, "q", "Completed", False, labels_txt, WEIGHTS[3].tolist()),
        (4, "p", "Training", True, labels_txt, valid_weights),
        (5, "p", "Completed", True, None, valid_weights),
        (
            6,
            "p",
            "Completed",
            True,
            labels_txt,
            [valid_weights[0], valid_weights[1][:-1]],
        ),
        (7, "p", "Completed", True, labels_txt, [valid_weights[0], None]),
        (8, "p", "Completed", True, labels_txt, [[None] * 148]),
        (9, "r", "Completed", True, labels_txt, []),
    )
    tables.add(
        "image_files",
        "file_id path project url content",
        (0, "0", "p", "u0", content(0)),
        (1, "1", "p", "u1", content(1)),
        (2, "2", "q", "u0", content(0)),
        (3, "3", "p", "u0", b""),
        (4, "4", "r", None, content(0)),
    )
    return tables


def test_classification_uses_latest_valid_default_model_per_project(
    spark, projects, output_dir
):
    predictions_df = scoring.classify_image_files(spark, projects.dir, output_dir)
    rejected = [
        (2, "no_model", None, None, None),
        (3, "invalid_input", None, None, None),
        (4, "no_model", None, None, None),
    ]
    assert_same_rows(
        sorted_rows(predictions_df),
        [(n, "ok", 1, *best(n, 1)) for n in (0, 1)] + rejected,
    )
    rejected_df = stored.read_published(spark, f"{output_dir}/rejected_classifications")
    assert sorted_rows(rejected_df) == rejected


def test_latest_version_becomes_the_only_default(spark, projects, output_dir):
    def build_expected_row(image_idx):
        (old_label, old_prob), (new_label, new_prob) = best(image_idx, 1), best(
            image_idx, 2
        )
        return image_idx, 1, 2, old_label, new_label, old_prob, new_prob

    assert_same_rows(
        sorted_rows(scoring.score_model_version(spark, projects.dir, output_dir)),
        [
            build_expected_row(0),
            build_expected_row(1),
            (2, None, 3, None, best(0, 3)[0], None, best(0, 3)[1]),
        ],
    )
    versions_df = stored.read_published(spark, f"{output_dir}/model_iterations")
    assert versions_df.count() == 10
    assert sorted_rows(versions_df.filter("is_default"), "iteration_id") == [
        (2,),
        (3,),
        (9,),
    ]


def test_selects_version_completed_between_runs(spark, tmp_path, output_dir):
    selected_versions = []
    for status in ("Training", "Completed"):
        tables = InputTables(tmp_path / status)
        tables.add("image_files", "file_id project content", (0, "p", content(0)))
        tables.add(
            "model_iterations",
            "iteration_id status is_default",
            (1, "Completed", True),
            (2, status, False),
            project="p",
            labels_txt="a",
            weights=WEIGHTS[0].tolist(),
        )
        comparison_df = scoring.score_model_version(spark, tables.dir, output_dir)
        selected_versions += sorted_rows(
            comparison_df, "old_iteration_id", "new_iteration_id"
        )
    assert selected_versions == [(1, 1), (1, 2)]


def test_classifies_directory_with_custom_label_files(spark, projects, tmp_path):
    for name in ("new", "models"):
        (tmp_path / name).mkdir()
    (tmp_path / "new/x").write_bytes(content(1))
    (tmp_path / "models/1.txt").write_text("z\nz\nz")
    options = {
        "picture_dir": str(tmp_path / "new"),
        "model_dir": str(tmp_path / "models"),
    }
    predictions_df = scoring.classify_image_files(
        spark, projects.dir, project="p", **options
    )
    actual = sorted_rows(
        predictions_df.filter("status = 'ok'"), "path", "label", "probability"
    )
    assert_same_rows(actual, [("x", "z", best(1, 1)[1])])


def test_stored_model_inputs_can_be_scored(spark, projects, output_dir):
    media_files.preprocess_images(spark, projects.dir, output_dir)
    pooled_df = pictures.pool_model_inputs(
        stored.read_published(spark, f"{output_dir}/model_inputs")
    )
    scored_df = inference.predict_pooled(
        pooled_df, read_table(spark, projects.dir, "model_iterations")
    )
    predictions_df = taggers.with_best_label(scored_df.filter("status = 'ok'"))
    actual = sorted_rows(predictions_df, "file_id", "label", "probability")
    assert_same_rows(actual, [(n, *best(n, 1)) for n in (0, 1)])


def test_urls_are_scored_with_explicit_iteration_id(spark, projects):
    projects.add(
        "http_responses",
        "response_id url status_code content fetched_at",
        (1, "picture" * 100, 404, b"", utc_datetime(1)),
        (2, "picture" * 100, 200, content(1), utc_datetime(2)),
        (3, "sound", 200, media.wav([0.5]), utc_datetime()),
        (4, "timeout", None, content(0), utc_datetime()),
        (5, "void", 200, None, utc_datetime()),
        service="media",
    )
    assert_same_rows(
        sorted_rows(
            scoring.predict_tags(spark, projects.dir, project="p", iteration_id=2)
        ),
        [
            ("picture" * 100, "ok", LABELS, reference_probabilities(1, 2).tolist()),
            ("sound", "invalid_input", None, None),
            ("timeout", "backend_error", None, None),
            ("void", "invalid_input", None, None),
        ],
    )


def test_precision_and_recall_count_only_tagged_and_classified_files(spark, projects):
    projects.add("project_tags", "tag_id tag_name", *zip("xyz", LABELS), project="p")
    uploads = (1, "u0", ["x", "y"]), (2, "u1", ["x"]), (3, "u1", ["gone"])
    projects.add("training_images", "upload_id url tag_ids", *uploads, project="p")
    true_tags = [{"a", ""}, {"a"}]
    predictions = [best(image_idx, 1)[0] for image_idx in (0, 1)]
    expected = []
    for label in LABELS:
        n_tagged, n_predicted = sum(
            label in tags for tags in true_tags
        ), predictions.count(label)
        n_correct = sum(
            label == pred and label in tags
            for pred, tags in zip(predictions, true_tags)
        )
        precision_recall = (
            n_correct / n if n else None for n in (n_predicted, n_tagged)
        )
        expected.append(
            ("p", label, 2, n_tagged, n_predicted, n_correct, *precision_recall)
        )
    assert_same_rows(
        sorted_rows(scoring.tagger_precision_recall(spark, projects.dir)), expected
    )


def test_read_labels_preserves_blank_lines(spark, tables):
    texts = [" boots\t\r\n\nhigh heels \n", "a\ra", "\n", "", None]
    tables.add("model_iterations", "iteration_id labels_txt", *enumerate(texts, -1))
    assert sorted_rows(scoring.read_labels(spark, tables.dir)) == [
        (-1, 0, "boots"),
        (-1, 1, ""),
        (-1, 2, "high heels"),
        (0, 0, "a"),
        (0, 1, "a"),
        (1, 0, ""),
    ]


def test_exported_graph_scores_match_weight_based_scores(spark, small_dir):
    graph_scores = defaultdict(dict)
    for row in scoring.score_exported_model(spark, small_dir).collect():
        graph_scores[row.file_id, row.iteration_id][row.label] = row.probability
    weight_scores = (
        scoring.classify_image_files(spark, small_dir).filter("status = 'ok'").collect()
    )
    assert len(weight_scores) == len(graph_scores) > 100
    for row in weight_scores:
        probabilities = graph_scores[row.file_id, row.iteration_id]
        assert probabilities[row.label] == pytest.approx(row.probability, abs=1e-4)
        assert sum(probabilities.values()) == pytest.approx(1, abs=1e-5)
