"""Jobs that read, transcribe and classify spoken commands.

Given a ``clip_dir``, jobs read every file in it, whether or not ``audio_clips`` lists the file.
Given a ``model_dir``, they load their models from it and skip training. With ``connected``, they
use the slower connected-speech recogniser, which does not require pauses between words.
"""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagloom.functions import status
from tagloom.functions.text import word_edit_distance, words
from tagloom.functions.times import HOLDOUT_START
from tagloom.functions.warping import FrameExtractor
from tagloom.operators import connected_speech, intents, speech, word_order
from tagloom.plans.commands import INTENT_MODEL, train_intents
from tagloom.plans.inputs import get_file_id_columns, locate_table_files
from tagloom.sources import files, stored
from tagloom.sources.storage import resolve_output_dir
from tagloom.sources.tables import read_table
from tagloom.tasks import deduplicate_by_key, run_concurrently, repartition_small_input

WORD_MODEL = "word_spectra"
TEMPLATE_MODEL = "word_templates"
ORDER_MODEL = "word_order"

_log = logging.getLogger(__name__)


class SavedRecogniser:
    """The published isolated-word recogniser, or the connected-speech one if ``connected``."""

    def __init__(self, spark: SparkSession, model_dir: str, connected: bool = False):
        self._is_connected = connected
        model_name = TEMPLATE_MODEL if connected else WORD_MODEL
        self._folder = stored.require_latest_version(spark, f"{model_dir}/{model_name}")

    def transcribe(self, clips: DataFrame, column: str = "content") -> DataFrame:
        """Transcribe an audio column, replacing it with ``is_readable``, ``status``, ``text``."""
        if self._is_connected:
            transcripts = connected_speech.transcribe(clips, self._folder, column)
            return transcripts.drop("n_frames", "word_starts")
        reader = clips.sparkSession.read.schema("word string, vector array<double>")
        return speech.transcribe(clips, reader.parquet(self._folder), column)


def _is_training_clip(before: datetime) -> Column:
    return F.isnotnull("transcript") & (F.col("modified_at") < before)


def _learn(clips: DataFrame, output_dir: str) -> DataFrame:
    rejected_metric = Observation()
    examples = speech.segment_training_clips(clips).observe(
        rejected_metric, F.count_if(F.col("status") != status.OK)
    )
    examples = stored.publish_by_status(examples, output_dir, "speech_lessons")
    _log.info(
        "%d clips taught nothing; see rejected_speech_lessons",
        *rejected_metric.get.values(),
    )
    return stored.publish(
        speech.fit_word_vectors(examples), f"{output_dir}/{WORD_MODEL}"
    )


def _train_connected_recogniser(
    clips: DataFrame, output_dir: str, framing: FrameExtractor = FrameExtractor()
) -> DataFrame:
    examples = connected_speech.prepare_training_clips(clips, framing)
    examples = stored.publish_by_status(examples, output_dir, "framed_lessons")
    templates = connected_speech.fit_templates(examples, framing)
    return stored.publish(templates, f"{output_dir}/{TEMPLATE_MODEL}")


def _transcribe_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    clip_dir: str | None,
    model_dir: str | None,
    before: datetime,
    connected: bool,
) -> DataFrame:
    catalog, audio_dir = locate_table_files(spark, input_dir, "audio_clips", clip_dir)
    if model_dir is None:
        training_clips = catalog.filter(_is_training_clip(before)).select(
            "clip_id", "transcript", "location"
        )
        train_fn = _train_connected_recogniser if connected else _learn
        train_fn(files.read_files(training_clips, audio_dir), output_dir)
    recogniser = SavedRecogniser(spark, model_dir or output_dir, connected)
    clip_locations = catalog.select(
        *get_file_id_columns("clip_id", clip_dir), "location"
    )
    return recogniser.transcribe(files.read_files(clip_locations, audio_dir))


def scan_audio(
    spark: SparkSession, input_dir: str, *, clip_dir: str | None = None
) -> DataFrame:
    """Read a directory of WAV files as whole clips with their format and duration."""
    catalog, audio_dir = locate_table_files(spark, input_dir, "audio_clips", clip_dir)
    clip_locations = catalog.select(
        *get_file_id_columns("clip_id", clip_dir), "location"
    )
    return speech.describe_clips(files.read_files(clip_locations, audio_dir))


def train_recogniser(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    before: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train the ``word_spectra`` acoustic model on transcribed clips older than ``before``.

    Clips that are corrupt, or whose segment count differs from their word count, are counted in
    the log and listed in ``rejected_speech_lessons``.
    """
    clips = read_table(spark, input_dir, "audio_clips").filter(
        _is_training_clip(before)
    )
    training_clips = repartition_small_input(
        clips.select("clip_id", "transcript", "content")
    )
    return _learn(training_clips, resolve_output_dir(spark, output_dir))


def transcribe_audio(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    clip_dir: str | None = None,
    model_dir: str | None = None,
    before: datetime = HOLDOUT_START,
    connected: bool = False,
) -> DataFrame:
    """Train on a directory's transcribed clips older than ``before``, then transcribe all clips.

    Results go to ``transcripts``, and unrecognised or corrupt clips to ``rejected_transcripts``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    transcripts = _transcribe_files(
        spark, input_dir, output_dir, clip_dir, model_dir, before, connected
    )
    return stored.publish_by_status(transcripts, output_dir, "transcripts")


def speech_to_intent(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    clip_dir: str | None = None,
    model_dir: str | None = None,
    before: datetime = HOLDOUT_START,
    connected: bool = False,
) -> DataFrame:
    """Transcribe a directory of spoken commands and predict the top intent of recognised ones.

    Results go to ``spoken_intents``, and unrecognised or corrupt clips to its ``rejected_`` table.
    """
    output_dir = resolve_output_dir(spark, output_dir)

    def transcribe_clips() -> DataFrame:
        options = clip_dir, model_dir, before, connected
        return _transcribe_files(spark, input_dir, output_dir, *options)

    def load_or_train() -> DataFrame:
        if model_dir is None:
            return train_intents(spark, input_dir, output_dir)
        return stored.require_published(spark, f"{model_dir}/{INTENT_MODEL}")

    transcripts, model = run_concurrently(spark, transcribe_clips, load_or_train)
    predictions = intents.classify_transcripts(transcripts, model)
    return stored.publish_by_status(predictions, output_dir, "spoken_intents")


def _read_clips(
    spark: SparkSession,
    input_dir: str,
    clip_dir: str | None,
    is_wanted: Column,
    *columns: str,
) -> DataFrame:
    """Read matching clips with their ``content``, from ``clip_dir`` if given or else the table."""
    columns = *get_file_id_columns("clip_id", clip_dir), *columns
    if clip_dir is None:
        clips = read_table(spark, input_dir, "audio_clips").filter(is_wanted)
        return repartition_small_input(clips.select(*columns, "content"))
    catalog, audio_dir = locate_table_files(spark, input_dir, "audio_clips", clip_dir)
    return files.read_files(
        catalog.filter(is_wanted).select(*columns, "location"), audio_dir
    )


def train_connected_recogniser(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    clip_dir: str | None = None,
    before: datetime = HOLDOUT_START,
    framing: FrameExtractor = FrameExtractor(),
) -> DataFrame:
    """Train ``word_templates`` on transcribed clips older than ``before``; pauses are optional.

    Clips that are corrupt, or too short for their transcript, go to ``rejected_framed_lessons``.
    """
    clips = _read_clips(
        spark, input_dir, clip_dir, _is_training_clip(before), "transcript"
    )
    return _train_connected_recogniser(
        clips, resolve_output_dir(spark, output_dir), framing
    )


def _get_or_train_template_dir(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str | None,
    clip_dir: str | None,
    before: datetime,
) -> str:
    """Return the connected-speech model's directory, training it first if no model is given."""
    if model_dir is None:
        train_connected_recogniser(
            spark, input_dir, output_dir, clip_dir=clip_dir, before=before
        )
    return stored.require_latest_version(
        spark, f"{model_dir or output_dir}/{TEMPLATE_MODEL}"
    )


def transcribe_connected_speech(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    clip_dir: str | None = None,
    model_dir: str | None = None,
    before: datetime = HOLDOUT_START,
) -> DataFrame:
    """Transcribe connected speech (no pauses between words) and find where each word starts.

    Results go to ``timed_transcripts``, and unrecognised or corrupt clips to its ``rejected_``
    table.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    template_dir = _get_or_train_template_dir(
        spark, input_dir, output_dir, model_dir, clip_dir, before
    )
    transcripts = connected_speech.transcribe(
        _read_clips(spark, input_dir, clip_dir, F.lit(True)), template_dir
    )
    return stored.publish_by_status(transcripts, output_dir, "timed_transcripts")


def train_word_order(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    before: datetime = HOLDOUT_START,
    discount: float = word_order.DISCOUNT,
) -> DataFrame:
    """Train the ``word_order`` bigram language model on commands older than ``before``.

    No audio is needed, so it trains on the many typed commands as well as human transcripts.
    """
    typed = read_table(spark, input_dir, "utterances").filter(F.col("said_at") < before)
    typed = deduplicate_by_key(
        typed.select("utterance_id", "text"), "utterance_id"
    ).select("text")
    spoken = read_table(spark, input_dir, "audio_clips").filter(
        _is_training_clip(before)
    )
    sentences = typed.union(spoken.select("transcript")).select(
        words("text").alias("tokens")
    )
    location = f"{resolve_output_dir(spark, output_dir)}/{ORDER_MODEL}"
    return stored.publish(word_order.fit(sentences, discount), location)


def transcribe_in_context(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    clip_dir: str | None = None,
    model_dir: str | None = None,
    before: datetime = HOLDOUT_START,
    n_choices: int = 3,
) -> DataFrame:
    """Transcribe connected speech, rescoring similar-sounding words with a language model.

    Each segment keeps its top ``n_choices`` candidate words. ``text`` is the most likely sentence
    over those candidates, ``confidence`` is its probability normalised over all such sentences,
    and ``text_by_sound`` is the acoustic-only transcript. A ``model_dir`` must contain
    ``word_templates`` and ``word_order``. Results go to ``context_transcripts``, and unrecognised
    or corrupt clips to its ``rejected_`` table.
    """
    if n_choices < 1:
        raise ValueError("n_choices must be at least 1")
    output_dir = resolve_output_dir(spark, output_dir)

    def load_or_train_templates() -> str:
        return _get_or_train_template_dir(
            spark, input_dir, output_dir, model_dir, clip_dir, before
        )

    def load_or_train_language_model() -> DataFrame:
        if model_dir is None:
            return train_word_order(spark, input_dir, output_dir, before=before)
        return stored.require_published(spark, f"{model_dir}/{ORDER_MODEL}")

    template_dir, language_model = run_concurrently(
        spark, load_or_train_templates, load_or_train_language_model
    )
    clips = _read_clips(spark, input_dir, clip_dir, F.lit(True))
    transcripts = connected_speech.transcribe(clips, template_dir, n_choices=n_choices)
    results = word_order.with_best_sentence(transcripts, language_model).select(
        *get_file_id_columns("clip_id", clip_dir),
        "status",
        F.col("sentence").alias("text"),
        "confidence",
        F.col("text").alias("text_by_sound"),
        "word_starts",
    )
    return stored.publish_by_status(results, output_dir, "context_transcripts")


def align_transcripts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    clip_dir: str | None = None,
    model_dir: str | None = None,
    before: datetime = HOLDOUT_START,
) -> DataFrame:
    """Force-align human transcripts to their clips, returning each word's timing and fit score.

    A low ``fit`` suggests an incorrect transcript. Results go to ``aligned_words``, and clips that
    cannot be aligned to its ``rejected_`` table, with one row each.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    template_dir = _get_or_train_template_dir(
        spark, input_dir, output_dir, model_dir, clip_dir, before
    )
    clips = _read_clips(
        spark, input_dir, clip_dir, F.isnotnull("transcript"), "transcript"
    )
    aligned = connected_speech.align(clips, template_dir)
    aligned = aligned.select("*", F.posexplode_outer("words").alias("pos", "timed"))
    results = aligned.select(
        *get_file_id_columns("clip_id", clip_dir), "status", "pos", "timed.*"
    )
    return stored.publish_by_status(results, output_dir, "aligned_words")


def transcription_error_rate(
    spark: SparkSession, input_dir: str, *, before: datetime = HOLDOUT_START
) -> DataFrame:
    """Compute the word error rate (WER) of each holdout clip against its human transcript."""
    clips = read_table(spark, input_dir, "audio_clips").filter(
        F.isnotnull("transcript")
    )
    holdout = clips.filter(~_is_training_clip(before))
    vocabulary = train_recogniser(spark, input_dir, before=before)
    reference = F.col("said")
    hypothesis = F.col("heard")
    return (
        speech.transcribe(
            repartition_small_input(holdout.select("clip_id", "content")), vocabulary
        )
        .filter("is_readable")
        .fillna({"text": ""})
        .join(holdout.select("clip_id", words("transcript").alias("said")), "clip_id")
        .withColumn("heard", words("text"))
        .select(
            "clip_id",
            F.size(reference).alias("n_words"),
            "text",
            word_edit_distance(reference, hypothesis).alias("n_edits"),
        )
        .withColumn("error_rate", F.try_divide("n_edits", "n_words"))
    )


def transcribe_open_vocabulary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    load_recogniser: Callable[[], speech.Recogniser],
) -> DataFrame:
    """Transcribe all clips with the given recogniser.

    Unrecognised audio is reported separately from recogniser failures. Results go to
    ``free_transcripts``, and all other clips to ``rejected_free_transcripts``.
    """
    clips = repartition_small_input(
        read_table(spark, input_dir, "audio_clips").select("clip_id", "content")
    )
    transcripts = speech.transcribe_with(clips, load_recogniser)
    return stored.publish_by_status(
        transcripts, resolve_output_dir(spark, output_dir), "free_transcripts"
    )
