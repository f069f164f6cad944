"""Decode and transcribe WAV files stored in a ``content`` column.

The built-in recogniser handles isolated words separated by pauses. It learns a mean spectrum per
word from transcribed clips and assigns the nearest word to each audio segment, so it recognises
unseen sentences but not out-of-vocabulary words. Continuous speech requires a custom recogniser.
"""

import hashlib
import math
from collections.abc import Callable
from contextlib import contextmanager

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions import status
from tagloom.functions.sound import (
    MIN_SIMILARITY,
    AudioClip,
    Segmenter,
    WordMatcher,
    read_clip,
)
from tagloom.functions.text import words
from tagloom.functions.vectors import l2_normalise
from tagloom.operators.clustering import mean_vectors
from tagloom.sources.storage import materialize
from tagloom.tasks import collect_at_most, map_rows, map_rows_with_resource

# Returns a clip's transcript, or None if no speech is detected. May raise on failure.
Recogniser = Callable[[AudioClip], str | None]

# About 10 MB of spectra.
WORDS_PER_PASS = 20_000

_GUESSES = "array<struct<misfit double, word string>>"


def describe_clips(clips: DataFrame) -> DataFrame:
    """Replace ``content`` with ``status`` and the format, duration, checksum and peak amplitude."""

    def describe_clip(content: bytes | None) -> tuple | None:
        clip = read_clip(content)
        if clip is None:
            return None
        peak = np.abs(clip.samples()).max(initial=0.0)
        checksum = hashlib.sha256(clip.pcm).hexdigest()
        return status.OK, *clip[:4], clip.n_frames / clip.sample_rate, checksum, peak

    output_schema = """status string, sample_rate int, channels int, sample_width int, n_frames bigint,
        seconds double, pcm_sha256 string, peak double"""
    return map_rows(clips, ["content"], describe_clip, output_schema).fillna(
        {"status": status.INVALID_INPUT}
    )


def segment_training_clips(
    clips: DataFrame, segmenter: Segmenter = Segmenter()
) -> DataFrame:
    """Replace ``content`` and ``transcript`` with ``spectra``, ``said`` (the words) and ``status``.

    A clip is usable for training only if it has exactly one segment per transcript word. Other
    readable clips are marked ``unrecognized``.
    """

    def extract_spectra(content: bytes | None) -> tuple | None:
        clip = read_clip(content)
        return None if clip is None else (segmenter.word_spectra(clip),)

    status_col = (
        F.when(F.isnull("spectra"), status.INVALID_INPUT)
        .when(F.array_size("said") == F.array_size("spectra"), status.OK)
        .otherwise(status.UNRECOGNIZED)
    )
    tokenised = clips.withColumn("said", words("transcript")).drop("transcript")
    segmented_clips = map_rows(
        tokenised, ["content"], extract_spectra, "spectra array<array<double>>"
    )
    return segmented_clips.withColumn("status", status_col)


def fit_word_vectors(segmented_clips: DataFrame) -> DataFrame:
    """Compute each ``word``'s L2-normalised mean spectrum as ``vector``.

    Takes the output of `segment_training_clips` and uses only the clips whose status is OK.
    """
    aligned = segmented_clips.filter(F.col("status") == status.OK).select(
        F.inline(F.arrays_zip("said", "spectra")).alias("word", "vector")
    )
    return mean_vectors(aligned, ["word"]).withColumn(
        "vector", l2_normalise(F.col("vector"))
    )


def _update_word_candidates(
    df: DataFrame, input_col: str, matcher: Broadcast, keep_spectra: bool
) -> DataFrame:
    """Update each segment's best match in ``guesses`` against one vocabulary shard.

    ``input_col`` holds either WAV bytes or previously extracted spectra.
    """

    def update_candidates(
        audio: bytes | list | None, previous_matches: list[dict] | None
    ) -> tuple | None:
        if isinstance(audio, bytes):
            clip = read_clip(audio)
            audio = clip and matcher.value.segmenter.word_spectra(clip)
        if audio is None:
            return None
        matches = matcher.value.closest(audio)
        if previous_matches:
            matches = list(
                map(
                    min,
                    matches,
                    ((prev["misfit"], prev["word"]) for prev in previous_matches),
                )
            )
        return audio if keep_spectra else None, matches

    output_schema = f"spectra array<array<double>>, guesses {_GUESSES}"
    return map_rows(df, [input_col, "guesses"], update_candidates, output_schema)


def transcribe(
    clips: DataFrame,
    vocabulary: DataFrame,
    input_col: str = "content",
    segmenter: Segmenter = Segmenter(),
) -> DataFrame:
    """Replace a column of WAV files with ``is_readable``, ``status`` and the transcribed ``text``.

    The vocabulary is broadcast in shards of about `WORDS_PER_PASS` words, and each segment keeps
    its nearest match across passes.
    """
    vocabulary = vocabulary.select("word", "vector")
    vocabulary_rows = collect_at_most(vocabulary, WORDS_PER_PASS)
    n_passes = (
        math.ceil(vocabulary.count() / WORDS_PER_PASS) if vocabulary_rows is None else 1
    )
    df = clips.withColumn("guesses", F.lit(None).cast(_GUESSES))
    for passes_left in reversed(range(n_passes)):
        shard = vocabulary.filter(F.pmod(F.xxhash64("word"), n_passes) == passes_left)
        matcher = WordMatcher(
            dict(shard.collect() if vocabulary_rows is None else vocabulary_rows),
            segmenter,
        )
        broadcast_matcher = clips.sparkSession.sparkContext.broadcast(matcher)
        df = _update_word_candidates(df, input_col, broadcast_matcher, passes_left > 0)
        input_col = "spectra"
        df = materialize(df, "sounds") if passes_left else df
    recognised_words = F.filter(
        "guesses", lambda candidate: candidate.misfit <= 1 - MIN_SIMILARITY
    ).word
    text = F.nullif(F.array_join(recognised_words, " "), F.lit(""))
    is_readable = F.isnotnull("guesses")
    status_col = F.when(text.isNotNull(), status.OK).when(
        is_readable, status.UNRECOGNIZED
    )
    columns = {
        "is_readable": is_readable,
        "status": status_col.otherwise(status.INVALID_INPUT),
    }
    return df.withColumns(columns | {"text": text}).drop("spectra", "guesses")


def transcribe_with(
    clips: DataFrame, load_recogniser: Callable[[], Recogniser]
) -> DataFrame:
    """Replace ``content`` with the ``status``, ``text`` and ``error`` from a custom recogniser.

    The recogniser is loaded once per task, and a load failure fails the job. An exception on a
    single clip only sets that clip's status to ``backend_error``.
    """

    @contextmanager
    def open_recogniser():
        recognise = load_recogniser()

        def transcribe_clip(content: bytes | None) -> tuple:
            clip = read_clip(content)
            if clip is None:
                return status.INVALID_INPUT, None, None
            try:
                text = (recognise(clip) or "").strip()
            except Exception as exc:
                return status.BACKEND_ERROR, None, f"{type(exc).__name__}: {exc}"
            return (
                (status.OK, text, None) if text else (status.UNRECOGNIZED, None, None)
            )

        yield transcribe_clip

    output_schema = "status string, text string, error string"
    return map_rows_with_resource(clips, ["content"], open_recogniser, output_schema)
