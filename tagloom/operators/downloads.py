"""Incrementally download images into an append-only table, once per URL."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions import status
from tagloom.functions.picture_headers import read_header
from tagloom.functions.urls import split_url
from tagloom.sources import stored, web
from tagloom.sources.pictures import decode


def image_request_headers() -> Column:
    """Build the HTTP request headers for each ``url``. Shops often block image hotlinking."""
    url_parts = split_url("url")
    return web.build_header_map(
        {
            "accept": "image/jpeg, image/png, image/bmp",
            "authority": url_parts.host,
            "path": url_parts.path,
            "referer": F.concat(
                url_parts.scheme, F.lit("://"), url_parts.host, F.lit("/")
            ),
        }
    )


def _is_valid_image_response(status_code: int | None, content: bytes | None) -> bool:
    return status_code == status.HTTP_OK and read_header(content) is not None


def download_images(
    urls: DataFrame, location: str, policy: web.FetchPolicy, transport: web.Transport
) -> DataFrame:
    """Download images and return the stored ``url``, ``status``, ``headers`` and ``content``.

    The result covers at least the given URLs. The table is partitioned by status, so training reads
    only ``status=ok``. URLs already in that partition are skipped; the rest are fetched, and each
    attempt appends a row with its ``status_code`` or ``error``.
    """
    run_id = uuid.uuid4().hex
    pending_urls = stored.filter_new_rows(
        urls, f"{location}/status={status.OK}", ["url"]
    )
    responses = web.fetch(
        pending_urls,
        image_request_headers(),
        policy,
        transport,
        _is_valid_image_response,
    )
    # Decoding only validates the file, so the pixels never leave the JVM.
    pixels = F.when(F.col("is_accepted"), decode(urls.sparkSession, F.col("content")))
    download_status = (
        F.when(~F.col("status_code").eqNullSafe(status.HTTP_OK), status.BACKEND_ERROR)
        .when(F.isnull(pixels), status.INVALID_INPUT)
        .otherwise(status.OK)
    )
    attempts = responses.withColumn("status", download_status).withColumn(
        "content", F.when(F.col("status") == status.OK, F.col("content"))
    )
    attempts = attempts.withColumn("run_id", F.lit(run_id)).drop("is_accepted")
    table = stored.append(attempts, location, ["status"])
    return table.filter((F.col("status") == status.OK) | (F.col("run_id") == run_id))
