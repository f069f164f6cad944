"""Read input tables from ``<input_dir>/<name>.parquet`` with explicit schemas."""

import re

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "image_index": """
        image_id bigint, host string, url string, title string, image_type string,
        popularity int, width int, height int, orientation int, indexed_at timestamp""",
    "search_queries": """
        query_id bigint, project string, tag_name string, query string, pages int,
        shop_domain string, asset_domain string""",
    "listing_paths": """
        listing_id bigint, project string, base_url string, path string,
        tag_names array<string>""",
    "project_tags": "tag_id string, project string, tag_name string",
    "training_images": """
        upload_id bigint, project string, url string, tag_ids array<string>,
        added_at timestamp""",
    "http_responses": """
        response_id bigint, service string, url string, iteration_id bigint, status_code int,
        content_type string, content binary, fetched_at timestamp""",
    "image_files": """
        file_id bigint, path string, project string, site string, url string, content binary,
        features array<float>, modified_at timestamp""",
    # The last three columns exist only in copies written by the jobs; otherwise they read as null.
    "model_iterations": """
        iteration_id bigint, project string, status string, is_default boolean,
        labels_txt string, weights array<array<float>>, graph binary, started_at timestamp,
        tag_names array<string>, activation string, is_chosen_here boolean""",
    "text_docs": """
        doc_id string, language string, text string, brand string, rating string,
        posted_at timestamp, received_at timestamp""",
    "utterances": """
        utterance_id bigint, home_id bigint, text string, intent string,
        entities array<struct<type string, token_start int, token_end int>>,
        said_at timestamp, received_at timestamp""",
    "audio_clips": """
        clip_id bigint, home_id bigint, path string, content binary, transcript string,
        modified_at timestamp""",
    "lexicon": "term string, language string, kind string",
    "documents": "doc_id bigint, text string, lang string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table in batch mode from a single Parquet file or a directory of them."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def read_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, including files that arrive later."""
    # A streaming path must be a directory or a glob; using a glob also supports a single file.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", input_dir)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{escaped_dir}/{{{name}.parquet}}")
    )
