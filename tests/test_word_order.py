"""Tests for the bigram language model, using synthetic sentences and clips generated from tones."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from tagloom.functions import warping
from tagloom.operators import connected_speech, word_order
from tagloom.plans import spoken_commands, spoken_commands_sql
from tagloom.sources import stored
from tagloom.sources.tables import read_table
from tests.media import wav
from tests.support import (
    InputTables,
    assert_matches_sql,
    utc_datetime,
    load,
    sorted_rows,
    session_settings,
)
from tests.test_connected_speech import (
    brute_force_min_cost,
    random_spectra,
    synthesize_connected_speech,
)

SENTENCES = ["a b c", "a b", "b c c", "d a b", "c"]
CHOICES_SCHEMA = "id int, choices array<array<struct<word string, cost double>>>"
# Maps each word to the word whose tones it uses. "two" and "to" are homophones.
WORD_TO_SOUND = {"lamp": "lamp", "go": "fan", "bed": "off", "two": "on", "to": "on"}


def plain_probability(previous: str, word: str) -> float:
    bigram_counts = Counter(
        p
        for sentence in SENTENCES
        for p in itertools.pairwise(["", *sentence.split(), ""])
    )
    continuation_counts = Counter(second for _, second in bigram_counts)
    continuation_prob = (continuation_counts[word] + 1) / (
        len(bigram_counts) + len(continuation_counts) + 1
    )
    successor_counts = [
        n for (first, _), n in bigram_counts.items() if first == previous
    ]
    if not successor_counts:
        return continuation_prob
    return (
        max(bigram_counts[previous, word] - 0.75, 0)
        + 0.75 * len(successor_counts) * continuation_prob
    ) / sum(successor_counts)


def plain_best(slots: list[list[tuple[str, float]]]) -> tuple[str, float]:
    weights = {}
    for path in itertools.product(*slots):
        words, costs = zip(*path)
        bigram_probs = itertools.starmap(
            plain_probability, itertools.pairwise(["", *words, ""])
        )
        weights[" ".join(words)] = math.exp(-sum(costs)) * math.prod(bigram_probs)
    return max(weights, key=weights.get), max(weights.values()) / sum(weights.values())


def synthesize_wav_clip(text: str, seed: int) -> bytes:
    return wav(
        synthesize_connected_speech(
            " ".join(WORD_TO_SOUND[word] for word in text.split()), seed
        )[0]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(sentence.split(),) for sentence in SENTENCES] + [([],), (None,)]
    return word_order.fit(spark.createDataFrame(rows, "tokens array<string>"))


@pytest.fixture(scope="module")
def model_dir(spark, tmp_path_factory) -> str:
    """Train acoustic and language models. Leaking post-cutoff commands would swap "to" and "two"."""
    tables = InputTables(tmp_path_factory.mktemp("lessons"))
    folder = tmp_path_factory.mktemp("models")
    transcripts = enumerate(
        ["lamp two", "go to bed", "bed lamp go", "go to lamp two"] * 6
    )
    clips = [(n, synthesize_wav_clip(text, n), text) for n, text in transcripts]
    tables.add("audio_clips", "clip_id content transcript", *clips)
    utterances = [("Go to bed!", utc_datetime()), ("lamp two", utc_datetime())] * 50
    utterances += [("go two bed", utc_datetime(3)), ("lamp to", utc_datetime(3))] * 500
    tables.add(
        "utterances",
        "utterance_id text said_at",
        *((n, *row) for n, row in enumerate(utterances)),
    )
    spoken_commands.train_connected_recogniser(spark, tables.dir, str(folder))
    spoken_commands.train_word_order(spark, tables.dir, str(folder))
    return str(folder)


def test_bigram_probabilities_match_reference_and_sum_to_one(spark, model):
    bigrams = list(itertools.product(["", "a", "b", "c", "d", "unknown"], repeat=2))
    result_df = word_order.with_bigram_probability(
        spark.createDataFrame(bigrams, ["previous", "word"]), model
    )
    probabilities = [row[2] for row in sorted_rows(result_df)]
    assert probabilities == pytest.approx(
        [plain_probability(*pair) for pair in bigrams]
    )
    assert np.reshape(probabilities, (6, 6)).sum(axis=1) == pytest.approx(1)


def test_best_sentence_matches_brute_force_search(spark, model):
    def make_random_slot() -> list[tuple[str, float]]:
        return [
            (word, 2 * rng.random()) for word in rng.sample("abcde", rng.randint(1, 4))
        ]

    rng = random.Random(0)
    lattices = [[make_random_slot() for _ in range(1 + n % 5)] for n in range(40)]
    lattices_df = spark.createDataFrame(list(enumerate(lattices)), CHOICES_SCHEMA)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        _, sentences, confidences = zip(
            *sorted_rows(word_order.with_best_sentence(lattices_df, model))
        )
    expected_sentences, expected_confidences = zip(*map(plain_best, lattices))
    assert sentences == expected_sentences
    assert confidences == pytest.approx(expected_confidences)


def test_best_sentence_handles_ties_duplicates_and_empty_or_long_lattices(spark, model):
    tied_lattice = [[("y", 1.0), ("x", 1.0)]] * 2
    rows = [
        (0, None),
        (1, []),
        (2, tied_lattice),
        (2, tied_lattice),
        (3, [[("c", 0.0), ("d", 50.0)]] * 3_000),
    ]
    results = sorted_rows(
        word_order.with_best_sentence(
            spark.createDataFrame(rows, CHOICES_SCHEMA), model
        )
    )
    assert results == [
        (0, None, None),
        (1, None, None),
        *[(2, "x x", pytest.approx(0.25))] * 2,
        (3, " ".join("c" * 3_000), pytest.approx(1)),
    ]


def test_training_counts_each_edge_case_utterance_once(spark, tables):
    utterances = [
        (1, "On, on!"),
        (1, "On, on!"),
        (2, "on\tÉ"),
        (3, None),
        (4, " ?"),
        (5, "a " * 5_000),
    ]
    tables.add("utterances", "utterance_id text", *utterances)
    tables.add("audio_clips", "clip_id transcript", (1, "On."), (2, None), (3, ""))
    bigrams_df = spoken_commands.train_word_order(spark, tables.dir)
    assert_matches_sql(bigrams_df, tables.dir, spoken_commands_sql.TRAIN_WORD_ORDER)
    assert sorted_rows(bigrams_df.filter("word = 'on'"), "previous", "n") == [
        ("", 3),
        ("on", 1),
    ]


@pytest.mark.parametrize("n_frames", [5, 6, 10])
def test_word_cost_equals_minimum_alignment_cost(n_frames):
    spectra = random_spectra(0, n_frames)
    templates = random_spectra(1, 4, warping.N_STATES)
    expected = [brute_force_min_cost(spectra, states) for states in templates]
    assert warping.word_costs(spectra, templates) == pytest.approx(expected)


def test_context_disambiguates_homophones(spark, tables, model_dir):
    transcripts = ["go to bed", "lamp two", "go to lamp two", "lamp two go to bed"] * 3
    contents = [
        synthesize_wav_clip(text, 100 + n) for n, text in enumerate(transcripts)
    ] + [wav([]), b"RIFF"]
    tables.add("audio_clips", "clip_id content", *enumerate(contents))
    rows = sorted_rows(
        spoken_commands.transcribe_in_context(spark, tables.dir, model_dir=model_dir)
    )
    _, _, texts, confidences, acoustic_texts, _ = zip(*rows[:-2])
    assert list(texts) == transcripts != list(acoustic_texts)
    assert 0.5 < min(confidences) <= max(confidences) < 1
    assert rows[-2:] == [
        (12, "unrecognized", *[None] * 4),
        (13, "invalid_input", *[None] * 4),
    ]


def test_chunking_vocabulary_does_not_change_choices(spark, tables, model_dir):
    def get_choices(**options) -> list[list[str]]:
        transcription = connected_speech.transcribe(
            clips_df, recogniser, n_choices=2, **options
        ).first()
        return [[choice.word for choice in slot] for slot in transcription.choices]

    tables.add(
        "audio_clips", "clip_id content", (1, synthesize_wav_clip("go to bed", 7))
    )
    clips_df = read_table(spark, tables.dir, "audio_clips").select("content")
    recogniser = stored.require_latest_version(spark, f"{model_dir}/word_templates")
    unchunked_choices = get_choices()
    assert unchunked_choices == get_choices(words_at_once=1)
    assert (
        unchunked_choices[0][0],
        sorted(unchunked_choices[1]),
        unchunked_choices[2][0],
    ) == ("go", ["to", "two"], "bed")


def test_transcribes_clip_directory_with_saved_models(spark, model_dir, tmp_path):
    (tmp_path / "clips").mkdir()
    for name, text in ("a.wav", "lamp two"), ("b.wav", "go to bed"):
        (tmp_path / "clips" / name).write_bytes(synthesize_wav_clip(text, 7))
    options = {"clip_dir": f"{tmp_path}/clips", "model_dir": model_dir}
    transcriptions_df = spoken_commands.transcribe_in_context(
        spark, str(tmp_path), **options
    )
    assert sorted_rows(transcriptions_df, "path", "text") == [
        ("a.wav", "lamp two"),
        ("b.wav", "go to bed"),
    ]


def test_held_out_sample_clips_match_reference_transcripts(spark, large_dir):
    transcriptions_df = spoken_commands.transcribe_in_context(spark, large_dir)
    texts = dict(sorted_rows(transcriptions_df, "clip_id", "text"))
    clips = sorted_rows(
        load(large_dir, "audio_clips"), "clip_id", "transcript", "modified_at"
    )
    held_out = [
        (n, transcript.lower().rstrip("."))
        for n, transcript, modified_at in clips
        if transcript and modified_at >= utc_datetime(3)
    ]
    assert len(texts) == len(clips) and len(held_out) > 100
    assert np.mean([texts[n] == transcript for n, transcript in held_out]) >= 0.95
