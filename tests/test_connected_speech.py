"""Tests for connected speech recognition. All clips are synthesized from tones."""

import itertools

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagloom.functions import warping
from tagloom.functions.warping import N_BANDS, N_STATES, SpectralFrames, WordDecoder
from tagloom.operators import connected_speech
from tagloom.plans import spoken_commands
from tagloom.sources import stored
from tagloom.sources.tables import read_table
from tests.media import WORD_FREQUENCIES, synthesize_speech, wav
from tests.support import InputTables, utc_datetime, sorted_rows

TRAINING_TRANSCRIPTS = [
    "lamp on",
    "fan off",
    "on fan lamp",
    "off lamp on",
    "fan on off lamp",
    "lamp fan",
]


def synthesize_connected_speech(
    text: str, seed: int, sample_rate: int = 8_000, pitch: float = 1.0
):
    """Synthesize variable-length words without pauses; return the samples and word offsets."""
    lengths = np.random.default_rng(seed).integers(
        0.03 * sample_rate, 0.09 * sample_rate, len(text.split())
    )
    waveforms = [
        sum(
            np.sin(2 * np.pi * pitch * freq * np.arange(length) / sample_rate)
            for freq in WORD_FREQUENCIES[word]
        )
        for word, length in zip(text.split(), lengths)
    ]
    return np.concatenate(waveforms) / 5, np.cumsum(lengths) - lengths


def random_spectra(seed: int, *shape: int) -> np.ndarray:
    values = np.random.default_rng(seed).random((*shape, N_BANDS))
    return values / np.linalg.norm(values, axis=-1, keepdims=True)


def alignment_cost(spectra: np.ndarray, states: np.ndarray, start_frames) -> float:
    frame_states = np.repeat(states, np.diff([*start_frames, len(spectra)]), axis=0)
    return len(spectra) - (spectra * frame_states).sum()


def brute_force_min_cost(spectra: np.ndarray, states: np.ndarray) -> float:
    segmentations = itertools.combinations(range(1, len(spectra)), len(states) - 1)
    return min(
        (
            alignment_cost(spectra, states, (0, *boundaries))
            for boundaries in segmentations
        ),
        default=np.inf,
    )


@given(st.integers(0, 999), st.integers(1, 4), st.integers(0, 6))
def test_forced_alignment_minimizes_cost(seed, n_states, n_extra_frames):
    spectra = random_spectra(seed, n_states + n_extra_frames)
    states = random_spectra(seed + 1, n_states)
    start_frames = warping.forced_alignment(spectra, states)
    assert start_frames[0] == 0 and (np.diff(start_frames) > 0).all()
    assert alignment_cost(spectra, states, start_frames) == pytest.approx(
        brute_force_min_cost(spectra, states)
    )


@pytest.mark.parametrize("seed", range(5))
def test_decoder_finds_min_cost_words_with_full_or_batched_vocabulary(seed):
    templates = dict(zip("abc", random_spectra(seed, 3, N_STATES)))
    spectra = random_spectra(seed + 9, 13)
    spectra[[0, 1, 2, 3, 4, 5]] += 0.5 * templates["c"]
    spectra[[6, 7, 9, 10, 11, 12]] += seed / 5 * templates["a"]
    spectra /= np.linalg.norm(spectra, axis=1, keepdims=True)
    best_paths = [(0.0, [])]
    for end in range(1, len(spectra) + 1):
        candidates = [
            (best_paths[-1][0] + warping._UNMATCHED_FRAME_COST, best_paths[-1][1])
        ]
        for (start, (cost, prefix)), word in itertools.product(
            enumerate(best_paths), templates
        ):
            cost += warping._WORD_INSERTION_PENALTY + brute_force_min_cost(
                spectra[start:end], templates[word]
            )
            candidates.append((cost, [*prefix, (word, 10 * start)]))
        best_paths.append(min(candidates))
    full_decoder, batched_decoder = (
        WordDecoder(SpectralFrames(10 * np.arange(13), spectra)) for _ in range(2)
    )
    full_decoder.consider(list(templates), np.array(list(templates.values())))
    while sum(
        batched_decoder.consider([word], template[None])
        for word, template in templates.items()
    ):
        pass
    assert full_decoder.words() == batched_decoder.words() == best_paths[-1][1]


@pytest.fixture(scope="module")
def model_dir(spark, tmp_path_factory) -> str:
    """Train a four-word recogniser. Clips after the training cutoff are deliberately mislabelled."""
    tables = InputTables(tmp_path_factory.mktemp("lessons"))
    model_path = tmp_path_factory.mktemp("models")
    transcripts = enumerate(TRAINING_TRANSCRIPTS * 4)
    clips = [
        (
            wav(synthesize_connected_speech(text, n)[0]),
            f"{text.title()}.",
            utc_datetime(),
        )
        for n, text in transcripts
    ]
    clips += [
        (wav(synthesize_connected_speech("on", 0)[0]), "off", utc_datetime(3))
    ] * 40
    clips += [
        (b"RIFF", "on", utc_datetime()),
        (wav([0.1, -0.1] * 20), "on", utc_datetime()),
        (clips[0][0], "?", utc_datetime()),
    ]
    rows = [(n, str(n), *clip) for n, clip in enumerate(clips)]
    tables.add("audio_clips", "clip_id path content transcript modified_at", *rows)
    spoken_commands.train_connected_recogniser(spark, tables.dir, str(model_path))
    return str(model_path)


def test_training_rejects_only_unalignable_clips(spark, model_dir):
    rejected_df = stored.read_published(spark, f"{model_dir}/rejected_framed_lessons")
    assert sorted_rows(rejected_df, "clip_id", "status") == [
        (64, "invalid_input"),
        (65, "unrecognized"),
        (66, "unrecognized"),
    ]


def test_transcribes_unseen_sentences_with_word_offsets(
    spark, tables, model_dir, output_dir
):
    cases = [
        ("off on fan", 8_000, 1.0),
        ("lamp off fan on", 16_000, 1.02),
        ("fan", 11_025, 0.98),
    ]
    utterances = [
        synthesize_connected_speech(text, 99, *voice_params)
        for text, *voice_params in cases
    ]
    contents = [
        wav(utterances[0][0], width=1),
        wav(np.column_stack([utterances[1][0], -utterances[1][0]]) / 9, 16_000),
        wav(utterances[2][0], 11_025),
        wav(synthesize_speech("on lamp off")),
        wav(np.random.default_rng(0).normal(0, 0.1, 4_000)),
        wav([0.25] * 900),
        wav([]),
        wav(utterances[0][0])[:-2],
    ]
    tables.add("audio_clips", "clip_id content", *enumerate(contents))
    transcripts_df = spoken_commands.transcribe_connected_speech(
        spark, tables.dir, output_dir, model_dir=model_dir
    )
    rows = sorted_rows(transcripts_df)
    for row, (text, sample_rate, _), (samples, word_offsets) in zip(
        rows, cases, utterances
    ):
        assert row[1:5] == (True, len(samples), "ok", text)
        assert np.abs(row[5] - word_offsets).max() <= 0.005 * sample_rate
    assert rows[3][4] == "on lamp off"
    assert rows[4:] == [
        (4, True, 4_000, "unrecognized", None, None),
        (5, True, 900, "unrecognized", None, None),
        (6, True, 0, "unrecognized", None, None),
        (7, False, None, "invalid_input", None, None),
    ]
    assert (
        stored.read_published(spark, f"{output_dir}/rejected_timed_transcripts").count()
        == 4
    )

    clips_df = read_table(spark, tables.dir, "audio_clips").select("clip_id", "content")
    recogniser = stored.require_latest_version(spark, f"{model_dir}/word_templates")
    assert (
        sorted_rows(connected_speech.transcribe(clips_df, recogniser, words_at_once=1))
        == rows
    )


def test_alignment_returns_word_timings_and_scores_wrong_word_low(
    spark, tables, model_dir
):
    # Each word is 480 samples long, followed by a 160-sample pause.
    audio = wav(synthesize_speech("fan on lamp"))
    clips = [(audio, "Fan, on; lamp"), (audio, "fan off lamp"), (audio, "fan on radio")]
    clips += [(audio, ""), (b"", "on"), (audio, None)]
    tables.add(
        "audio_clips",
        "clip_id content transcript",
        *((n, *clip) for n, clip in enumerate(clips)),
    )
    rows = sorted_rows(
        spoken_commands.align_transcripts(spark, tables.dir, model_dir=model_dir)
    )
    for pos, (row, word) in enumerate(zip(rows, ["fan", "on", "lamp"])):
        assert row[:4] == (0, "ok", pos, word) and row[6] > 0.9
        assert row[4:6] == pytest.approx((640 * pos, 640 * pos + 480), abs=40)
    assert rows[4][3] == "off" and rows[4][6] < 0.7
    assert [row[:3] for row in rows[6:]] == [
        (2, "unrecognized", None),
        (3, "unrecognized", None),
        (4, "invalid_input", None),
    ]


def test_predicts_intent_from_connected_speech(spark, tables):
    clips = [
        (str(n), wav(synthesize_connected_speech(text, n)[0]), text)
        for n, text in enumerate(TRAINING_TRANSCRIPTS * 2)
    ]
    clips.append(("new", wav(synthesize_connected_speech("lamp off", 50)[0]), None))
    rows = ((n, *clip) for n, clip in enumerate(clips))
    tables.add("audio_clips", "clip_id path content transcript", *rows)
    tables.add(
        "utterances", "utterance_id text intent", (1, "on", "On"), (2, "off", "Off")
    )
    intents_df = spoken_commands.speech_to_intent(spark, tables.dir, connected=True)
    assert sorted_rows(intents_df.filter("clip_id = 12"), "text", "top_intent") == [
        ("lamp off", "Off")
    ]


def test_transcribes_directory_of_wav_files(spark, model_dir, tmp_path):
    (tmp_path / "clips").mkdir()
    (tmp_path / "clips" / "a.wav").write_bytes(
        wav(synthesize_connected_speech("on off", 7)[0])
    )
    options = {"clip_dir": f"{tmp_path}/clips", "model_dir": model_dir}
    transcripts_df = spoken_commands.transcribe_connected_speech(
        spark, str(tmp_path), **options
    )
    assert sorted_rows(transcripts_df, "path", "text") == [("a.wav", "on off")]
