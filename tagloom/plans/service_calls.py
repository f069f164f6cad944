"""Jobs that build requests for external services and parse their responses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions import scores, status
from tagloom.functions.text import split_stripped_lines
from tagloom.functions.times import utc_week
from tagloom.functions.urls import build_query_url
from tagloom.operators import replies
from tagloom.sources import stored, web
from tagloom.sources.storage import materialize, resolve_output_dir
from tagloom.sources.tables import read_table
from tagloom.tasks import deduplicate_by_key

INTENT_ENDPOINT = "https://api.hubvoice.example/intent?q="

_log = logging.getLogger(__name__)


def _read_parsed_responses(
    spark: SparkSession, input_dir: str, service: str
) -> DataFrame:
    return replies.parse_responses(
        read_table(spark, input_dir, "http_responses"), service
    )


def _read_response_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None, service: str
) -> DataFrame:
    """Return one row per document in a text service's responses, quarantining malformed ones."""
    responses = read_table(spark, input_dir, "http_responses")
    parsed = materialize(
        replies.validate_and_parse_responses(responses, service).select(
            "response_id",
            "is_readable",
            "reply",
            F.when(~F.col("is_readable"), F.col("content")).alias("content"),
        ),
        "replies",
    )
    location = f"{resolve_output_dir(spark, output_dir)}/unreadable_{service}_replies"
    malformed = parsed.filter(~F.col("is_readable")).select("response_id", "content")
    _log.info(
        "%d unreadable replies in %s",
        stored.publish(malformed, location).count(),
        location,
    )
    return parsed.select(
        "response_id", F.posexplode("reply.documents").alias("doc_pos", "doc")
    )


def build_request_urls(
    spark: SparkSession, input_dir: str, *, base: str = INTENT_ENDPOINT
) -> DataFrame:
    """Build the plain and form-encoded intent service request URLs for each typed command."""
    commands = (
        read_table(spark, input_dir, "utterances")
        .select("utterance_id", "text")
        .distinct()
    )
    return commands.select(
        "utterance_id",
        build_query_url(base, "text").alias("request_url"),
        build_query_url(base, "text", encode=True).alias("encoded_url"),
    )


def batch_documents(
    spark: SparkSession, input_dir: str, *, batch_size: int = 100
) -> DataFrame:
    """Batch documents into size-limited JSON request bodies for a text service."""
    docs = read_table(spark, input_dir, "text_docs")
    return replies.build_request_bodies(docs, batch_size).drop("doc_ids")


def call_text_service(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    service: web.Service,
    batch_size: int = 100,
    policy: web.FetchPolicy = web.FetchPolicy(),
) -> DataFrame:
    """Enrich each document with key phrases and sentiment from the given service.

    Raw responses are published as ``service_replies``. Documents with both results go to
    ``analysed_documents``; those without text or with an ``error`` go to its ``rejected_`` table.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, input_dir, "text_docs")
    operations = F.explode(F.lit(["keyPhrases", "sentiment"])).alias("operation")
    requests = replies.build_request_bodies(docs, batch_size).select("*", operations)
    responses = stored.publish(
        web.call_service(requests, service, policy), f"{output_dir}/service_replies"
    )
    phrases = replies.get_results_by_document(responses, "keyPhrases").toDF(
        "doc_id", "phrases", "error"
    )
    sentiments = replies.get_results_by_document(responses, "sentiment").toDF(
        "doc_id", "mood", "mood_error"
    )
    error = F.coalesce("error", "mood_error")
    status_col = (
        F.when(error.isNotNull(), status.BACKEND_ERROR)
        .when(F.isnull("phrases"), status.INVALID_INPUT)
        .otherwise(status.OK)
    )
    doc_ids = docs.select("doc_id").distinct()
    analysed = doc_ids.join(
        phrases.join(sentiments, "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        status_col.alias("status"),
        F.col("phrases.keyPhrases").alias("key_phrases"),
        "mood.score",
        scores.sentiment_of(F.col("mood.score")).alias("sentiment"),
        error.alias("error"),
    )
    return stored.publish_by_status(analysed, output_dir, "analysed_documents")


def route_errors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route service responses to ``replies`` or ``rejected_replies`` by status."""
    responses = replies.filter_service_responses(
        read_table(spark, input_dir, "http_responses")
    )
    with_status = deduplicate_by_key(responses, "response_id").select(
        "response_id",
        "service",
        replies.response_status().alias("status"),
        "status_code",
        "content",
    )
    routed = stored.publish_by_status(
        with_status, resolve_output_dir(spark, output_dir), "replies"
    )
    return routed.select("response_id", "service", "status")


def explode_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten image search responses to one row per search result."""
    return _read_parsed_responses(spark, input_dir, "search").select(
        "response_id", F.posexplode("reply.value.contentUrl").alias("pos", "url")
    )


def parse_key_phrase_replies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten key phrase responses to one row per document and phrase."""
    return (
        _read_response_documents(spark, input_dir, output_dir, "keyPhrases")
        .select("*", F.posexplode("doc.keyPhrases").alias("phrase_pos", "phrase"))
        .select(
            "response_id",
            "doc_pos",
            "phrase_pos",
            F.col("doc.id").alias("doc_id"),
            "phrase",
        )
    )


def sentiment_label(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each document in the sentiment responses and format its report line."""
    sentiment = scores.sentiment_of(F.col("doc.score"))
    return _read_response_documents(spark, input_dir, output_dir, "sentiment").select(
        "response_id",
        "doc_pos",
        F.col("doc.id").alias("doc_id"),
        "doc.score",
        sentiment.alias("sentiment"),
        scores.format_sentiment_line(F.col("doc.id"), sentiment).alias("line"),
    )


def parse_intent_replies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the top-scoring intent from each intent response."""
    return _read_parsed_responses(spark, input_dir, "intent").select(
        "response_id",
        F.col("reply.query").alias("command"),
        F.col("reply.topScoringIntent.intent").alias("top_intent"),
        "reply.topScoringIntent.score",
    )


def parse_speech_replies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the transcript from each speech response, flagging unrecognised audio."""
    is_recognised = F.col("reply.RecognitionStatus").eqNullSafe(replies.SPEECH_SUCCESS)
    return _read_parsed_responses(spark, input_dir, "speech").select(
        "response_id",
        F.when(is_recognised, status.OK).otherwise(status.UNRECOGNIZED).alias("status"),
        F.when(is_recognised, F.col("reply.DisplayText")).alias("transcript"),
    )


def format_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each tag prediction in the responses as a report line with a percentage."""
    tag_name = F.col("prediction.tagName")
    probability = F.col("prediction.probability")
    return (
        _read_parsed_responses(spark, input_dir, "prediction")
        .select(
            "response_id", F.posexplode("reply.predictions").alias("pos", "prediction")
        )
        .select(
            "response_id",
            "pos",
            tag_name.alias("tag_name"),
            probability,
            scores.format_percent_line(tag_name, probability).alias("line"),
        )
    )


def _read_model_outputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the output vectors of exported models, joined to their iteration's ``labels``."""
    labels = read_table(spark, input_dir, "model_iterations").select(
        "iteration_id", split_stripped_lines(F.col("labels_txt")).alias("labels")
    )
    return (
        _read_parsed_responses(spark, input_dir, "edge")
        .select("response_id", "iteration_id", F.col("reply.loss").alias("output"))
        .join(labels, "iteration_id", "left")
    )


def label_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pair each probability in an exported model's output vector with its label."""
    return (
        _read_model_outputs(spark, input_dir)
        .select(
            "response_id",
            "labels",
            F.posexplode_outer("output").alias("label_idx", "value"),
        )
        .filter(F.isnotnull("label_idx"))
        .select(
            "response_id",
            "label_idx",
            F.get("labels", "label_idx").alias("label"),
            scores.round_score(F.col("value")).alias("probability"),
        )
    )


def top_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the most probable label from each output vector of an exported model."""
    return (
        _read_model_outputs(spark, input_dir)
        .withColumn("label_idx", scores.argmax(F.col("output")))
        .select(
            "response_id",
            "label_idx",
            F.get("labels", "label_idx").alias("label"),
            F.get("output", "label_idx").alias("probability"),
        )
    )


def approx_score_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate weekly quantiles of sentiment scores using mergeable sketches."""
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx("score", [pct / 100 for pct in percentiles], 1000)
    return (
        _read_parsed_responses(spark, input_dir, "sentiment")
        .select(
            utc_week("fetched_at").alias("week_start"),
            F.explode_outer("reply.documents.score").alias("score"),
        )
        .filter(F.isnotnull("score"))
        .groupBy("week_start")
        .agg(
            F.count("*").alias("n_scores"),
            F.count_if(F.col("score") >= scores.POSITIVE_THRESHOLD).alias("n_positive"),
            *(quantiles[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)),
        )
    )
