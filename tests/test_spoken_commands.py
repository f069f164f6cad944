import hashlib
import re
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.functions.text import word_edit_distance
from tagloom.operators import speech
from tagloom.plans import spoken_commands
from tagloom.sources import stored
from tests.media import synthesize_speech, wav
from tests.support import utc_datetime, load, sorted_rows

# Intentionally invalid WAV files: empty, wrong format or truncated.
CORRUPT_CLIPS = [b"", b"<html></html>", wav(np.zeros(9))[:-1], wav(np.zeros(9))[:30]]


def add_clips(tables, contents, first_id=0, **constants):
    rows = [
        (n, f"hub/{n}.WAV", content) for n, content in enumerate(contents, first_id)
    ]
    tables.add("audio_clips", "clip_id path content", *rows, **constants)


def test_scan_audio_extracts_metadata_from_valid_clips(spark, tables):
    mono = wav([0.25, -1.0])
    with_list_chunk = mono[:36] + b"LIST\3\0\0\0abc\0" + mono[36:]
    with_list_chunk = (
        with_list_chunk[:4]
        + struct.pack("<I", len(with_list_chunk) - 8)
        + with_list_chunk[8:]
    )
    stereo = wav([[0.0, -0.5]] * 3, 11025, 1)
    mono_24bit = wav([-0.75], 16000, 3)
    add_clips(tables, [with_list_chunk, stereo, mono_24bit, wav([]), *CORRUPT_CLIPS])

    def hash_pcm(pcm):
        return hashlib.sha256(pcm).hexdigest()

    assert sorted_rows(spoken_commands.scan_audio(spark, tables.dir)) == [
        (0, "ok", 8000, 1, 2, 2, 2 / 8000, hash_pcm(mono[44:]), 1.0),
        (1, "ok", 11025, 2, 1, 3, 3 / 11025, hash_pcm(b"\x80\x40" * 3), 0.5),
        (2, "ok", 16000, 1, 3, 1, 1 / 16000, hash_pcm(b"\0\0\xa0"), 0.75),
        (3, "ok", 8000, 1, 2, 0, 0.0, hash_pcm(b""), 0.0),
        *((n, "invalid_input", *[None] * 7) for n in range(4, 8)),
    ]


def test_clip_content_is_preserved_with_duplicate_or_invalid_paths(spark, tables):
    paths = ["a.wav", "b/c.wav", "b/c.wav", "", "/d.wav", "../e.wav", "b/", "./a.wav"]
    rows = [(n, path, wav(np.zeros(n))) for n, path in enumerate(paths)]
    tables.add("audio_clips", "clip_id path content", *rows)
    scanned_df = spoken_commands.scan_audio(spark, tables.dir)
    assert sorted_rows(scanned_df, "clip_id", "n_frames") == [
        (n, n) for n in range(len(paths))
    ]


@pytest.mark.parametrize("max_words", [speech.WORDS_PER_PASS, 1])
def test_recognises_unseen_sentences_and_rejects_noise(
    spark, tables, output_dir, monkeypatch, max_words
):
    monkeypatch.setattr(speech, "WORDS_PER_PASS", max_words)
    # Synthetic commands.
    tables.add(
        "utterances", "utterance_id text intent", (1, "on", "On"), (2, "off", "Off")
    )
    add_clips(tables, [wav(synthesize_speech("lamp on"))], 0, transcript="Lamp on.")
    add_clips(tables, [wav(synthesize_speech("fan off"))], 1, transcript="fan off")
    antiphase_stereo = np.outer(
        synthesize_speech("lamp off", 11025, pitch=0.98), [1, -1]
    )
    noise = np.random.default_rng(0).uniform(-0.3, 0.3, 4000)
    held_out_clips = [
        wav(
            np.pad(
                synthesize_speech("fan on", 16000, pitch=1.02, volume=0.02), (0, 50_000)
            ),
            16000,
        ),
        wav(antiphase_stereo, 11025, 1),
        wav(synthesize_speech("fan")[:480]),
        *(
            wav(samples)
            for samples in ([], [0.5] * 900, noise, np.pad(noise[:500], 500))
        ),
        CORRUPT_CLIPS[2],
    ]
    add_clips(
        tables, held_out_clips, 2, transcript="not learned", modified_at=utc_datetime(3)
    )

    intents_df = spoken_commands.speech_to_intent(spark, tables.dir, output_dir)
    assert [row[:5] for row in sorted_rows(intents_df)] == [
        (0, True, "ok", "lamp on", "On"),
        (1, True, "ok", "fan off", "Off"),
        (2, True, "ok", "fan on", "On"),
        (3, True, "ok", "lamp off", "Off"),
        (4, True, "ok", "fan", None),
        *((n, True, "unrecognized", None, None) for n in range(5, 9)),
        (9, False, "invalid_input", None, None),
    ]
    assert (
        stored.read_published(spark, f"{output_dir}/rejected_spoken_intents").count()
        == 5
    )


def test_unusable_training_clips_are_reported(spark, tables, output_dir):
    contents = [
        wav(synthesize_speech("lamp on")),
        wav(synthesize_speech("lamp")),
        CORRUPT_CLIPS[1],
    ]
    add_clips(tables, contents, transcript="lamp on")
    words_df = spoken_commands.train_recogniser(spark, tables.dir, output_dir)
    assert sorted_rows(words_df, "word") == [("lamp",), ("on",)]
    rejected_df = stored.read_published(spark, f"{output_dir}/rejected_speech_lessons")
    assert sorted_rows(rejected_df, "clip_id", "status") == [
        (1, "unrecognized"),
        (2, "invalid_input"),
    ]


def test_transcription_accuracy_on_held_out_clips(spark, large_dir):
    expected = {
        row["clip_id"]: " ".join(re.findall(r"\w+", row["transcript"].lower()))
        for row in load(large_dir, "audio_clips").to_pylist()
        if row["transcript"] is not None and row["modified_at"] >= utc_datetime(3)
    }
    readable_df = spoken_commands.transcribe_audio(spark, large_dir).filter(
        "is_readable"
    )
    actual = {
        clip_id: text or ""
        for clip_id, *_, text in sorted_rows(readable_df)
        if clip_id in expected
    }
    assert (
        np.mean([text == expected[clip_id] for clip_id, text in actual.items()]) >= 0.95
    )

    errors = spoken_commands.transcription_error_rate(spark, large_dir).collect()
    assert {row.clip_id: row.text for row in errors} == actual
    assert all(
        (row.n_edits == 0) == (row.text == expected[row.clip_id]) for row in errors
    )
    assert sum(row.n_edits for row in errors) <= 0.03 * sum(
        row.n_words for row in errors
    )


def reference_edit_distance(left, right):
    if not left or not right:
        return len(left) + len(right)
    return min(
        reference_edit_distance(left[1:], right) + 1,
        reference_edit_distance(left, right[1:]) + 1,
        reference_edit_distance(left[1:], right[1:]) + (left[0] != right[0]),
    )


def test_word_edit_distance(spark):
    rng = np.random.default_rng(0)
    sentences = [
        rng.choice(["a", "ab", "b", "é"], rng.integers(6)).tolist() for _ in range(300)
    ]
    schema = "a array<string>, b array<string>"
    pairs_df = spark.createDataFrame(list(zip(sentences, sentences[1:])), schema)
    distances_df = pairs_df.withColumn(
        "edits", word_edit_distance(F.col("a"), F.col("b"))
    )
    for left, right, edits in distances_df.collect():
        assert edits == reference_edit_distance(left, right)


def test_custom_recogniser_errors_are_isolated_per_clip(spark, tables):
    def recognise(clip):
        if clip.n_frames == 1:
            raise ConnectionError("no answer")
        return "any words" if clip.samples().any() else None

    add_clips(tables, [wav([0.5, 0]), wav([0, 0]), wav([0]), CORRUPT_CLIPS[0]])
    transcripts_df = spoken_commands.transcribe_open_vocabulary(
        spark, tables.dir, load_recogniser=lambda: recognise
    )
    assert sorted_rows(transcripts_df) == [
        (0, "ok", "any words", None),
        (1, "unrecognized", None, None),
        (2, "backend_error", None, "ConnectionError: no answer"),
        (3, "invalid_input", None, None),
    ]


def test_missing_clip_directory_raises(spark, tables, tmp_path):
    with pytest.raises(FileNotFoundError):
        spoken_commands.scan_audio(
            spark, tables.dir, clip_dir=str(tmp_path / "nowhere")
        )
