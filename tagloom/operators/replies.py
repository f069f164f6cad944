"""Parsing logged JSON responses from the search, text, speech, intent and prediction services."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions import status
from tagloom.functions.json_text import is_json_object, parse_fields, parse_array_field
from tagloom.functions.text import language_or_default
from tagloom.operators.crawl import MEDIA_SERVICE, PAGE_SERVICE
from tagloom.tasks import deduplicate_by_key

# What to parse for each service: either a schema of fields, or an array field and its element type.
RESPONSE_SCHEMAS = {
    "intent": "query string, topScoringIntent struct<intent string, score double>",
    "speech": "RecognitionStatus string, DisplayText string",
}
RESPONSE_LIST_FIELDS = {
    "search": ("value", "struct<contentUrl string>"),
    "keyPhrases": ("documents", "struct<id string, keyPhrases array<string>>"),
    "sentiment": ("documents", "struct<id string, score double>"),
    "prediction": ("predictions", "struct<tagName string, probability double>"),
    "edge": ("loss", "double"),
}
SPEECH_SUCCESS = "Success"


def filter_service_responses(responses: DataFrame) -> DataFrame:
    """Keep the responses to service calls, excluding page and media downloads."""
    return responses.filter(~F.col("service").isin(PAGE_SERVICE, MEDIA_SERVICE))


def _parse_response_body(service: str) -> Column:
    if service in RESPONSE_SCHEMAS:
        return parse_fields(F.col("content"), RESPONSE_SCHEMAS[service])
    field_name, element_type = RESPONSE_LIST_FIELDS[service]
    return F.struct(
        parse_array_field(F.col("content"), field_name, element_type).alias(field_name)
    )


def response_status() -> Column:
    """Classify a response as a backend error, malformed, unrecognized speech or intent, or OK."""
    service = F.col("service")
    is_speech_unrecognized = (service == "speech") & ~_parse_response_body(
        "speech"
    ).RecognitionStatus.eqNullSafe(SPEECH_SUCCESS)
    is_intent_missing = (service == "intent") & _parse_response_body(
        "intent"
    ).topScoringIntent.intent.isNull()
    return (
        F.when(~F.col("status_code").eqNullSafe(status.HTTP_OK), status.BACKEND_ERROR)
        .when(~is_json_object(F.col("content")), status.INVALID_INPUT)
        .when(is_speech_unrecognized | is_intent_missing, status.UNRECOGNIZED)
        .otherwise(status.OK)
    )


def _distinct_successful_responses(responses: DataFrame, service: str) -> DataFrame:
    is_successful = (F.col("service") == service) & (
        F.col("status_code") == status.HTTP_OK
    )
    return deduplicate_by_key(responses.filter(is_successful), "response_id")


def parse_responses(responses: DataFrame, service: str) -> DataFrame:
    """Deduplicate a service's successful responses and parse the well-formed ones into ``reply``.

    Malformed responses are dropped.
    """
    valid_responses = _distinct_successful_responses(responses, service).filter(
        is_json_object(F.col("content"))
    )
    return valid_responses.withColumn("reply", _parse_response_body(service))


def validate_and_parse_responses(responses: DataFrame, service: str) -> DataFrame:
    """Like `parse_responses`, but keep malformed rows: ``is_readable`` false, ``reply`` null."""
    return (
        _distinct_successful_responses(responses, service)
        .withColumn("is_readable", is_json_object(F.col("content")))
        .withColumn(
            "reply", F.when(F.col("is_readable"), _parse_response_body(service))
        )
    )


def build_request_bodies(
    docs: DataFrame, batch_size: int, batches_per_bucket: int = 16
) -> DataFrame:
    """Batch documents into JSON request bodies of at most ``batch_size`` documents each.

    Documents are hashed into buckets of a few batches each and numbered within their bucket. This
    avoids a global sort, and only the last batch of each bucket can be partial.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    docs_with_text = docs.filter(F.isnotnull("text"))
    n_docs = docs_with_text.agg(F.approx_count_distinct("doc_id")).first()[0]
    n_buckets = max(1, math.ceil(n_docs / (batch_size * batches_per_bucket)))
    row_index = F.row_number().over(Window.partitionBy("bucket").orderBy("doc_id")) - 1
    document = F.struct(
        language_or_default("language").alias("language"),
        F.col("doc_id").alias("id"),
        "text",
    )
    return (
        docs_with_text.dropDuplicates(["doc_id"])
        .withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets)))
        .withColumn("batch", F.floor(row_index / batch_size))
        .groupBy("bucket", "batch")
        .agg(F.sort_array(F.collect_list(document)).alias("documents"))
        .select(
            F.concat_ws("-", "bucket", "batch").alias("batch_id"),
            F.size("documents").alias("n_docs"),
            F.to_json(F.struct("documents")).alias("body"),
            F.col("documents.id").alias("doc_ids"),
        )
    )


def get_results_by_document(calls: DataFrame, operation: str) -> DataFrame:
    """Return one row per submitted id in ``doc_ids``, with the service's ``answer`` or an ``error``."""
    is_readable = (F.col("status_code") == status.HTTP_OK) & is_json_object(
        F.col("content")
    )
    fallback_error = F.coalesce(
        "error",
        F.when(
            F.col("status_code") != status.HTTP_OK,
            F.format_string("HTTP %s", "status_code"),
        ),
        F.when(is_readable, "missing from the reply").otherwise("unreadable reply"),
    )
    doc_errors = parse_array_field(
        F.col("content"), "errors", "struct<id string, message string>"
    )
    responses = calls.filter(F.col("operation") == operation).select(
        "doc_ids",
        fallback_error.alias("failure"),
        F.when(is_readable, _parse_response_body(operation).documents).alias(
            "documents"
        ),
        F.when(is_readable, doc_errors).alias("errors"),
    )

    def find_doc_entry(array_col: str) -> Column:
        return F.get(
            array_col,
            (F.array_position(F.col(array_col).id, F.col("doc_id")) - 1).cast("int"),
        )

    error = F.when(
        find_doc_entry("documents").isNull(),
        F.coalesce(find_doc_entry("errors").message, "failure"),
    )
    return responses.withColumn("doc_id", F.explode("doc_ids")).select(
        "doc_id", find_doc_entry("documents").alias("answer"), error.alias("error")
    )
