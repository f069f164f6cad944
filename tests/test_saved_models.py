import numpy as np
import pytest

from tagloom.plans import commands, saved_models, spoken_commands
from tagloom.sources import stored
from tagloom.streaming import jobs
from tests import media
from tests.media import synthesize_speech, wav
from tests.support import InputTables, assert_same_rows, utc_datetime, sorted_rows
from tests.test_watched_folder import write_files_with_epoch_mtime


@pytest.fixture(scope="module")
def model_dir(spark, tmp_path_factory) -> str:
    """Save models trained on synthetic commands. Holdout rows have contradictory labels."""
    tables = InputTables(tmp_path_factory.mktemp("lessons"))
    save_dir = tmp_path_factory.mktemp("models")
    utterances = (
        (1, "on", "On", utc_datetime()),
        (2, "off", "Off", utc_datetime()),
        (3, "on on on", "Off", utc_datetime(3)),
    )
    tables.add("utterances", "utterance_id text intent said_at", *utterances)
    clips = [
        ("lamp on", "lamp on", utc_datetime()),
        ("fan off", "fan off", utc_datetime()),
        ("on", "fan", utc_datetime(3)),
    ]
    rows = [
        (n, str(n), wav(synthesize_speech(text)), *rest)
        for n, (text, *rest) in enumerate(clips)
    ]
    tables.add("audio_clips", "clip_id path content transcript modified_at", *rows)
    version = 1, "p", "Completed", True, "a\nb\n", [[0.0] * 148, [0.0] * 147 + [30.0]]
    columns = "iteration_id project status is_default labels_txt weights"
    tables.add("model_iterations", columns, version)
    saved_models.save_models(spark, tables.dir, str(save_dir))
    return str(save_dir)


def test_predicts_intents_for_unlabelled_text_clips_and_urls(
    spark, tables, model_dir, output_dir
):
    utterances = (
        (1, "Off!", utc_datetime(3)),
        (2, None, utc_datetime(3)),
        (3, "what", utc_datetime(3)),
        (4, "on", utc_datetime(2)),
    )
    tables.add("utterances", "utterance_id text said_at", *utterances, utterances[0])
    audio = wav(synthesize_speech("fan on"))
    clips = (
        (1, audio, utc_datetime(3)),
        (2, wav([]), utc_datetime(3)),
        (3, audio, utc_datetime(2)),
    )
    tables.add("audio_clips", "clip_id content modified_at", *clips)
    downloads = (
        (1, "a", 200, audio),
        (2, "b", 404, audio),
        (3, "c", 200, b""),
        (4, "d", 200, None),
    )
    tables.add(
        "http_responses",
        "response_id url status_code content",
        *downloads,
        service="media",
    )
    result_df = saved_models.interpret_with_saved_models(
        spark, tables.dir, output_dir, model_dir=model_dir
    )
    assert_same_rows(
        sorted_rows(result_df),
        [
            ("clip", "1", True, "ok", "fan on", "On", 2 / 3),
            ("clip", "2", True, "unrecognized", None, None, None),
            ("typed", "1", True, "ok", "Off!", "Off", 2 / 3),
            ("typed", "2", False, "invalid_input", None, None, None),
            ("typed", "3", True, "ok", "what", None, None),
            ("url", "a", True, "ok", "fan on", "On", 2 / 3),
            ("url", "b", False, "backend_error", None, None, None),
            ("url", "c", False, "invalid_input", None, None, None),
            ("url", "d", False, "backend_error", None, None, None),
        ],
    )
    assert (
        stored.read_published(spark, f"{output_dir}/rejected_interpretations").count()
        == 5
    )


@pytest.fixture
def mixed_folder(tmp_path) -> str:
    contents = {
        "picture.wav": media.bmp(np.zeros((1, 4, 3), np.uint8)),
        "more/.clip.png": wav(synthesize_speech("lamp off")),
        "more/silence": wav([]),
        "_empty": b"",
    }
    (tmp_path / "mixed/more").mkdir(parents=True)
    for path, content in contents.items():
        (tmp_path / "mixed" / path).write_bytes(content)
    return str(tmp_path / "mixed")


def test_media_type_is_detected_from_file_content(spark, mixed_folder, model_dir):
    result_df = saved_models.process_media_folder(
        spark, mixed_folder, model_dir=model_dir, project="p"
    )
    assert_same_rows(
        sorted_rows(result_df),
        [
            ("_empty", 0, "other", "invalid_input", None, None, None),
            ("more/.clip.png", 2_604, "audio", "ok", None, None, "lamp off"),
            ("more/silence", 44, "audio", "unrecognized", None, None, None),
            ("picture.wav", 66, "image", "ok", "b", 1.0, None),
        ],
    )


def test_speech_to_intent_scores_directory_with_saved_models(
    spark, mixed_folder, model_dir
):
    intents_df = spoken_commands.speech_to_intent(
        spark, mixed_folder, clip_dir=mixed_folder, model_dir=model_dir
    )
    recognized = sorted_rows(intents_df.filter("status = 'ok'"), "path", "top_intent")
    assert (recognized, intents_df.count()) == ([("more/.clip.png", "Off")], 4)


def test_text_commands_are_scored_with_saved_model(spark, tables, model_dir):
    tables.add("utterances", "utterance_id text intent", (1, "on", "Other"))
    intents_df = commands.command_to_intent(spark, tables.dir, model_dir=model_dir)
    assert_same_rows(sorted_rows(intents_df), [(1, "On", 2 / 3)])


def test_missing_models_raise_file_not_found(spark, tables):
    with pytest.raises(FileNotFoundError, match="word_spectra"):
        saved_models.interpret_with_saved_models(
            spark, tables.dir, model_dir=tables.dir
        )


def test_stream_processes_each_file_once_in_numbered_runs(
    spark, model_dir, tmp_path, output_dir
):
    def run_stream(contents: dict[str, bytes]) -> list[tuple]:
        write_files_with_epoch_mtime(tmp_path / "inbox", contents)
        options = {"model_dir": model_dir, "project": "p"}
        result_df = jobs.stream_media_folder(
            spark, f"{tmp_path}/inbox", output_dir, **options
        )
        return sorted_rows(
            result_df, "path", "run_no", "kind", "status", "label", "text"
        )

    image = media.bmp(np.zeros((1, 4, 3), np.uint8))
    initial_rows = [
        ("a", 1, "image", "ok", "b", None),
        ("b", 1, "other", "invalid_input", None, None),
    ]
    assert (
        run_stream({"a": image, "b": b""}) == initial_rows == run_stream({"b": image})
    )
    late_row = ("_more/.c", 2, "audio", "ok", None, "fan on")
    assert run_stream({late_row[0]: wav(synthesize_speech("fan on"))}) == [
        late_row,
        *initial_rows,
    ]
    assert sorted_rows(
        spark.read.parquet(f"{output_dir}/rejected_arrived_media"), "path"
    ) == [("b",)]
