import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

import tagloom
from tagloom.operators.tagger_stages import Tagger
from tagloom.plans import network_training
from tagloom.sources import stored
from tests.support import InputTables, utc_datetime, load, sorted_rows, run_sql
from tests.test_training import mean_f1

_TAGS_SQL = """SELECT file_id, list(DISTINCT tag_name)
    FROM (SELECT project, url, unnest(tag_ids) AS tag_id FROM training_images)
    JOIN (SELECT tag_id, tag_name FROM project_tags) USING (tag_id)
    JOIN image_files USING (project, url) GROUP BY ALL"""


@pytest.fixture(scope="module")
def trained(spark, large_dir, tmp_path_factory):
    """Fit a pipeline on the sample images and return its model directory and predictions."""
    tmp_dir = tmp_path_factory.mktemp("chain")
    graphs = sorted_rows(load(large_dir, "model_iterations"), "iteration_id", "graph")
    onnx_path = tmp_dir / "given.onnx"
    onnx_path.write_bytes([graph for _, graph in graphs if graph][-1])
    options = {"network": str(onnx_path), "model_dir": f"{tmp_dir}/models"}
    rows = network_training.train_on_network_outputs(
        spark, large_dir, **options
    ).collect()
    onnx_path.write_bytes(b"the chain has its own copy")
    return options["model_dir"], rows


def test_holdout_predictions_meet_f1_threshold(trained, large_dir):
    tags = {
        file_id: set(names)
        for file_id, names in sorted_rows(run_sql(large_dir, _TAGS_SQL))
    }
    mtimes = dict(sorted_rows(load(large_dir, "image_files"), "file_id", "modified_at"))
    rows_by_project, f1_scores = {}, []
    for row in trained[1]:
        assert row.is_training == (
            row.file_id in tags and mtimes[row.file_id] < utc_datetime(3)
        )
        rows_by_project.setdefault(row.project, []).append(row)
    for rows in rows_by_project.values():
        train_tags = [tags[row.file_id] for row in rows if row.is_training]
        assert {tuple(row.tag_names) for row in rows} == {
            tuple(sorted(set().union(*train_tags)))
        }
        holdout = (row for row in rows if mtimes[row.file_id] >= utc_datetime(3))
        predicted = {
            row.file_id: dict(zip(row.tag_names, row.probabilities)) for row in holdout
        }
        if len(train_tags) >= 100:
            f1_scores.append(mean_f1(predicted, tags))
    assert len(f1_scores) > 1 and min(f1_scores) >= 0.75, f1_scores


def test_new_session_reproduces_predictions_from_raw_bytes(
    spark, trained, large_dir, tmp_path
):
    model_dir, rows = trained
    expected = {row.file_id: row for row in rows[::40]}
    files = sorted_rows(load(large_dir, "image_files"), "file_id", "project", "content")
    files = [file for file in files if file[0] in expected]
    files += [(-1, files[0][1], b"no picture"), (-2, "no such project", files[0][2])]
    tables = InputTables(tmp_path / "input")
    tables.add("image_files", "file_id project content", *files)
    command = [
        sys.executable,
        "-m",
        "tagloom",
        "tag_with_saved_chain",
        "--master",
        "local[1]",
    ]
    command += [
        "--input",
        tables.dir,
        "--output",
        str(tmp_path),
        "--set",
        f"model_dir={model_dir}",
    ]
    subprocess.run(
        command, cwd=Path(tagloom.__file__).parent.parent, check=True, timeout=600
    )
    actual = stored.read_published(spark, f"{tmp_path}/tag_with_saved_chain").collect()
    assert {row.file_id for row in actual} == set(expected)
    for row in actual:
        assert row.tag_names == expected[row.file_id].tag_names
        assert row.probabilities == pytest.approx(
            expected[row.file_id].probabilities, abs=1e-5
        )


def test_tagger_fits_raw_features_and_supports_save_and_load(spark, tmp_path):
    rows = [
        (n, "p", [n % 2 - 0.5, 0.0], [["flat"], ["heel\n"]][n % 2]) for n in range(8)
    ]
    rows += [
        (8, "p", None, ["x"]),
        (9, "p", [np.nan, 0.0], ["x"]),
        (10, "q", [1.0, 0.0], []),
    ]
    schema = "file_id long, project string, outputs array<double>, tags array<string>"
    features_df = spark.createDataFrame(rows, schema)
    tagger = Tagger(fromProbabilities=False, activation="softmax")
    Pipeline(stages=[tagger]).save(f"{tmp_path}/plan")
    Pipeline.load(f"{tmp_path}/plan").fit(features_df).save(f"{tmp_path}/fitted")
    tagged_df = PipelineModel.load(f"{tmp_path}/fitted").transform(
        features_df.drop("tags")
    )
    actual = sorted_rows(tagged_df, "file_id", "tag_names", "probabilities")
    for n, names, probabilities in actual[:8]:
        assert names == ["flat", "heel\n"] and probabilities[n % 2] > 0.9
        assert sum(probabilities) == pytest.approx(1)
    assert (actual[8][2], actual[10][1:]) == (None, (None, None))
