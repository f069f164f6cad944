"""Save models to a ``model_dir`` once, then run inference jobs that load them without retraining.

``connected`` selects the connected-speech recogniser, which needs no pauses between words.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions import status
from tagloom.functions.times import HOLDOUT_START
from tagloom.operators import crawl, inference, intents, iterations
from tagloom.operators.curation import union_labelled
from tagloom.plans.commands import INTENT_MODEL, train_intents
from tagloom.plans.inputs import read_model_versions, publish_model_versions
from tagloom.plans.spoken_commands import (
    SavedRecogniser,
    train_connected_recogniser,
    train_recogniser,
)
from tagloom.sources import files, storage, stored
from tagloom.sources.storage import resolve_output_dir
from tagloom.sources.tables import read_table
from tagloom.tasks import run_concurrently, repartition_small_input

_EXPORTS = "exported_models"


class MediaModels:
    """The saved speech recogniser and one project's default image model with its label file."""

    def __init__(
        self, spark: SparkSession, model_dir: str, project: str, connected: bool
    ):
        self._project = project
        self._recogniser = SavedRecogniser(spark, model_dir, connected)
        self._versions = iterations.with_label_files(
            stored.require_published(spark, f"{model_dir}/model_iterations"),
            stored.find_latest_version(spark, f"{model_dir}/{_EXPORTS}"),
        )

    def describe(self, media_df: DataFrame) -> DataFrame:
        """Detect the media type of each ``path``'s ``content``, then classify or transcribe it."""
        media_df = media_df.withColumns(
            {
                "n_bytes": F.octet_length("content").cast("bigint"),
                "sound": F.col("content"),
                "project": F.lit(self._project),
            }
        )
        transcribed = self._recogniser.transcribe(media_df, "sound")
        is_audio = F.col("is_readable")
        is_image = F.col("status") != status.INVALID_INPUT
        transcribed = transcribed.withColumnRenamed("status", "heard")
        return inference.classify(transcribed, self._versions).select(
            "path",
            "n_bytes",
            F.when(is_audio, "audio")
            .when(is_image, "image")
            .otherwise("other")
            .alias("kind"),
            F.when(is_audio, F.col("heard")).otherwise(F.col("status")).alias("status"),
            "label",
            "probability",
            "text",
        )


def save_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    before: datetime = HOLDOUT_START,
    connected: bool = False,
) -> DataFrame:
    """Train and publish the speech and intent models, and export the image models.

    Training uses the rows from before ``before``. Returns the image model versions.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    train_speech_model = train_connected_recogniser if connected else train_recogniser
    run_concurrently(
        spark,
        lambda: train_speech_model(spark, input_dir, output_dir, before=before),
        lambda: train_intents(spark, input_dir, output_dir, before=before),
    )
    versions = read_model_versions(spark, input_dir, output_dir)
    export_dir = f"{output_dir}/{_EXPORTS}"
    with storage.temporary_folder(spark, "_pending", export_dir) as staging_dir:
        iterations.export_versions(versions, staging_dir)
        storage.rename_folder(
            spark,
            staging_dir,
            f"{export_dir}/{stored.get_next_version(spark, export_dir)}",
        )
    return publish_model_versions(versions, output_dir)


def interpret_with_saved_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    since: datetime = HOLDOUT_START,
    connected: bool = False,
) -> DataFrame:
    """Classify the intents of typed commands and clips from ``since`` on, and of downloaded audio.

    If ``model_dir`` is omitted, `save_models` first trains models on the rows before ``since``.
    Results are written to ``interpretations``, and failed, invalid or unrecognised items to the
    corresponding ``rejected_`` table.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    if model_dir is None:
        save_models(
            spark, input_dir, model_dir := output_dir, before=since, connected=connected
        )
    recogniser = SavedRecogniser(spark, model_dir, connected)
    intent_model = stored.require_published(spark, f"{model_dir}/{INTENT_MODEL}")

    def read_recent(
        table: str, key_col: str, time_col: str, value_col: str
    ) -> DataFrame:
        df = read_table(spark, input_dir, table).filter(F.col(time_col) >= since)
        return df.select(F.col(key_col).cast("string").alias("item"), value_col)

    has_text = F.isnotnull("text")
    utterances = read_recent("utterances", "utterance_id", "said_at", "text").distinct()
    utterances = utterances.withColumns(
        {
            "is_readable": has_text,
            "status": F.when(has_text, status.OK).otherwise(status.INVALID_INPUT),
        }
    )
    clips = repartition_small_input(
        read_recent("audio_clips", "clip_id", "modified_at", "content")
    )
    responses = read_table(spark, input_dir, "http_responses")
    latest_downloads, media = crawl.ingest_downloads(responses, f"{output_dir}/media")
    downloads = (
        latest_downloads.join(
            recogniser.transcribe(media.drop("name")), crawl.DOWNLOAD, "left"
        )
        .fillna({"is_readable": False, "status": status.BACKEND_ERROR})
        .select(F.col("url").alias("item"), "is_readable", "status", "text")
    )
    sources = {
        "typed": utterances,
        "clip": recogniser.transcribe(clips),
        "url": downloads,
    }
    transcripts = union_labelled(sources, "source").select("source", *downloads.columns)
    predictions = intents.classify_transcripts(transcripts, intent_model)
    return stored.publish_by_status(predictions, output_dir, "interpretations")


def process_media_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str,
    project: str,
    connected: bool = False,
) -> DataFrame:
    """Classify each image and transcribe each clip under a directory, regardless of file name.

    Images are scored with the default model of ``project``. Results are written to
    ``media_files``, and unreadable, unrecognised or unsupported files to ``rejected_media_files``.
    """
    models = MediaModels(spark, model_dir, project, connected)
    listing = files.list_files(spark, input_dir).select("path", "location")
    results = models.describe(
        files.read_files(storage.materialize(listing, "listing"), input_dir)
    )
    return stored.publish_by_status(
        results, resolve_output_dir(spark, output_dir), "media_files"
    )
