"""Jobs that fetch listing pages and media and extract links from pages."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.status import HTTP_OK
from tagloom.functions.urls import file_name
from tagloom.operators import crawl
from tagloom.sources import pacing, storage, stored, web
from tagloom.sources.bucketed import MAX_BUCKETS, N_BUCKETS, BucketedTable
from tagloom.sources.storage import materialize, resolve_output_dir
from tagloom.sources.tables import read_table
from tagloom.tasks import prepare_lookup_table, repartition_small_input

PAGE_HEADERS = {"Accept": "text/html", "Accept-Language": "en", "User-Agent": "tagloom"}
CRAWL_HEADERS = PAGE_HEADERS | {"Accept": "*/*"}

_CRAWLED = """url string, status_code int, error string, content binary, crawl_id string,
    etag string, digest string"""
_URLS_PER_BUCKET = 10_000


def _n_bytes() -> Column:
    return F.octet_length("content").cast("bigint").alias("n_bytes")


def _sha256() -> Column:
    return F.sha2("content", 256).alias("sha256")


def _read_listing_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    listings = read_table(spark, input_dir, "listing_paths")
    return listings.select("listing_id", crawl.listing_url().alias("url"))


def _join_request_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    return requests.join(prepare_lookup_table(responses), "url", "left").select(
        "listing_id",
        F.col("url").alias("request_url"),
        "status_code",
        "n_bytes",
        "sha256",
        F.coalesce("n_attempts", F.lit(0)).cast("bigint").alias("n_attempts"),
        F.col("status_code").eqNullSafe(HTTP_OK).alias("is_ok"),
    )


def fetch_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up each listing's latest response in the crawl log and flag the successful ones."""
    requests = _read_listing_requests(spark, input_dir)
    responses = crawl.with_delivery_id(read_table(spark, input_dir, "http_responses"))
    latest = crawl.get_latest_deliveries(responses, requests)
    body_metadata = crawl.read_bodies(
        responses,
        latest,
        lambda bodies: bodies.select("delivery", _n_bytes(), _sha256()),
    )
    attempt_counts = (
        responses.join(latest, "url", "left_semi")
        .groupBy("url")
        .agg(F.count_distinct("response_id").alias("n_attempts"))
    )
    return _join_request_outcomes(
        requests, latest.join(body_metadata, "delivery").join(attempt_counts, "url")
    )


def fetch_live_urls(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    headers: Mapping[str, str] = PAGE_HEADERS,
    policy: web.FetchPolicy = web.FetchPolicy(),
    transport: web.Transport = web.http_transport,
) -> DataFrame:
    """Fetch the listing pages over HTTP and append each status and body to the crawl log.

    The log is ``http_responses.parquet`` in the output directory and can be used as input to the
    scraping jobs. The result covers only this run's requests.
    """
    requests = _read_listing_requests(spark, input_dir)
    crawl_id = uuid.uuid4().hex
    responses = web.fetch(
        requests, web.build_header_map(headers), policy, transport
    ).withColumns(
        {
            "crawl_id": F.lit(crawl_id),
            "response_id": F.xxhash64("url", F.lit(crawl_id)),
            "service": F.lit(crawl.PAGE_SERVICE),
        }
    )
    crawl_log = stored.append(
        responses, f"{resolve_output_dir(spark, output_dir)}/http_responses.parquet"
    )
    run_responses = crawl_log.filter(F.col("crawl_id") == crawl_id).select(
        "url", "status_code", _n_bytes(), _sha256(), "n_attempts"
    )
    return _join_request_outcomes(requests, run_responses)


def _collect_crawl_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    responses = read_table(spark, input_dir, "http_responses")
    media_urls = responses.filter(F.col("service") == crawl.MEDIA_SERVICE).select("url")
    page_urls = _read_listing_requests(spark, input_dir).select("url")
    return materialize(page_urls.union(media_urls).dropna().distinct(), "urls")


def _crawl_table(
    spark: SparkSession, crawl_dir: str, n_buckets: int = N_BUCKETS
) -> BucketedTable:
    return BucketedTable(spark, f"{crawl_dir}/crawl_table", _CRAWLED, "url", n_buckets)


def _choose_bucket_count(urls: DataFrame) -> int:
    return min(N_BUCKETS + urls.count() // _URLS_PER_BUCKET, MAX_BUCKETS)


@contextmanager
def _execute_requests(
    attempts: DataFrame, output_dir: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Execute the requests once; yield each URL's final response and the attempt log of all runs."""
    spark = attempts.sparkSession
    digest = F.when(F.col("status_code") == HTTP_OK, F.sha2("content", 256))
    attempts = attempts.withColumns(
        {"crawl_id": F.lit(uuid.uuid4().hex), "digest": digest}
    )
    with storage.temporary_folder(spark, "answers") as staging_dir:
        attempts.write.parquet(staging_dir)
        attempts = spark.read.schema(attempts.schema).parquet(staging_dir)
        # Write the log first so an interrupted run never stores a URL without its attempts.
        attempt_log = stored.append(
            attempts.drop("content"), f"{output_dir}/crawl_attempts"
        )
        yield attempts.filter("is_final"), attempt_log


def _look_up(urls: DataFrame, table: BucketedTable) -> DataFrame:
    content = F.when(F.col("status_code") == HTTP_OK, F.col("content"))
    matched = table.look_up(urls).withColumn("content", content)
    matched = matched.select(
        "url", "status_code", "error", _n_bytes(), _sha256(), "crawl_id"
    )
    return urls.join(matched, "url", "left")


def look_up_crawl(spark: SparkSession, input_dir: str, *, crawl_dir: str) -> DataFrame:
    """Look up each listing page and media URL in the table written by `crawl_with_pacing`."""
    if not storage.exists(spark, f"{crawl_dir}/crawl_table"):
        raise FileNotFoundError(f"nothing has been crawled into {crawl_dir}")
    return _look_up(
        _collect_crawl_urls(spark, input_dir), _crawl_table(spark, crawl_dir)
    )


def crawl_with_pacing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    headers: Mapping[str, str] = CRAWL_HEADERS,
    pace: pacing.RateLimit = pacing.RateLimit(),
    policy: web.FetchPolicy = web.FetchPolicy(),
    transport: web.Transport = web.http_transport,
    clock: Callable[[], pacing.Clock] = pacing.SystemClock,
    n_buckets: int | None = None,
) -> DataFrame:
    """Crawl all listing pages and media with a per-host rate limit and return the attempts.

    Each URL's final response is written to ``crawl_table``; URLs already in it are skipped.
    ``crawl_attempts`` logs all requests, and ``failed_urls`` lists the URLs without content,
    including those deferred to a later run because crawling of their host was halted. Checksums
    are computed from the stored content. ``n_buckets`` is fixed on the first run and defaults to
    a value based on that run's URL count.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    urls = _collect_crawl_urls(spark, input_dir)
    table = _crawl_table(spark, output_dir, n_buckets or _choose_bucket_count(urls))
    attempts = pacing.fetch_rate_limited(
        table.lacking(urls), headers, pace, policy, transport, clock
    )
    with _execute_requests(attempts, output_dir) as (responses, attempt_log):
        table.append(responses)
    crawled = materialize(_look_up(urls, table), "crawled")
    failed = crawled.filter(F.isnull("sha256")).select("url", "status_code", "error")
    stored.publish(failed, f"{output_dir}/failed_urls")
    return attempt_log.join(
        crawled.select("url", "crawl_id", "sha256"), ["url", "crawl_id"]
    ).select(
        "url",
        "attempt",
        "host",
        "seq",
        F.floor("sent_at").alias("sent_second"),
        "status_code",
        "is_final",
        F.when(F.col("is_final"), F.col("sha256")).alias("sha256"),
    )


def _change_type() -> Column:
    status_code = F.col("status_code")
    digest = F.col("digest")
    known_digest = F.col("known_digest")
    return (
        F.when(
            known_digest.isNull(), F.when(digest.isNull(), "failed").otherwise("new")
        )
        .when(
            (status_code == HTTPStatus.NOT_MODIFIED.value) | (digest == known_digest),
            "unchanged",
        )
        .when(digest.isNotNull(), "changed")
        .when(
            status_code.isin(HTTPStatus.NOT_FOUND.value, HTTPStatus.GONE.value), "gone"
        )
        .otherwise("stale")
    )


def refresh_crawl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    only_failed: bool = False,
    headers: Mapping[str, str] = CRAWL_HEADERS,
    pace: pacing.RateLimit = pacing.RateLimit(),
    policy: web.FetchPolicy = web.FetchPolicy(),
    transport: web.Transport = web.http_transport,
    clock: Callable[[], pacing.Clock] = pacing.SystemClock,
) -> DataFrame:
    """Refresh the table written by `crawl_with_pacing` and return each URL's ``outcome``.

    Refetches all URLs, or only those without content if ``only_failed`` is set. Requests are
    conditional on the stored ETag, and no stored body is read. The result is published as
    ``crawl_changes``.

    A URL without stored content is ``new`` or ``failed``. A URL with stored content is
    ``changed``, ``gone`` (404 or 410), ``unchanged``, or ``stale`` after any other failure; the
    last two keep the stored copy. ``sha256`` is the checksum of the content after the refresh.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    urls = _collect_crawl_urls(spark, input_dir)
    table = _crawl_table(spark, output_dir, _choose_bucket_count(urls))
    stored_metadata = table.current("etag", "digest").filter(F.isnotnull("digest"))
    requests = urls.join(
        stored_metadata.toDF("url", "known_etag", "known_digest"), "url", "left"
    )
    if only_failed:
        requests = requests.filter(F.isnull("known_digest"))
    requests = materialize(requests, "requests")
    keep_existing = _change_type().isin("unchanged", "stale")
    attempts = pacing.fetch_rate_limited(
        requests, headers, pace, policy, transport, clock
    )
    with _execute_requests(attempts, output_dir) as (responses, _):
        table.replace(responses.filter(~keep_existing))
        results = requests.join(
            responses.select("url", "status_code", "digest"), "url", "left"
        )
        digest = F.when(keep_existing, F.col("known_digest")).otherwise(F.col("digest"))
        columns = (
            "url",
            _change_type().alias("outcome"),
            "status_code",
            digest.alias("sha256"),
        )
        return stored.publish(results.select(*columns), f"{output_dir}/crawl_changes")


def keep_ok_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct logged responses with status 200 and non-null content."""
    successful = crawl.filter_successful_responses(
        read_table(spark, input_dir, "http_responses")
    )
    return successful.select(
        "response_id", "service", "url", "content_type", _n_bytes()
    ).distinct()


def land_media(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the latest download of each image and audio URL and return a status report.

    Content is appended to the ``media`` table once per download. ``failed_media`` lists the
    URLs whose latest download failed. Sizes and checksums are computed from the stored content.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    responses = read_table(spark, input_dir, "http_responses")
    latest, media = crawl.ingest_downloads(responses, f"{output_dir}/media")
    stored_metadata = media.select(*crawl.DOWNLOAD, _n_bytes(), _sha256())
    report = latest.join(stored_metadata, crawl.DOWNLOAD, "left").withColumn(
        "name", file_name("url")
    )
    report = materialize(report, "landed")
    failed = report.filter(F.isnull("sha256")).select("url", "name", "status_code")
    stored.publish(failed, f"{output_dir}/failed_media")
    status = F.when(F.isnull("sha256"), "failed").otherwise("landed")
    return report.select("url", "name", status.alias("status"), "n_bytes", "sha256")


def extract_cards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the image link of every product card on every fetched listing page."""
    responses = read_table(spark, input_dir, "http_responses")
    pages = crawl.filter_successful_responses(responses).filter(
        F.col("service") == crawl.PAGE_SERVICE
    )
    # Deduplicate after extraction to shuffle links rather than page bodies.
    return (
        crawl.extract_values(
            repartition_small_input(pages.select("response_id", "content"))
        )
        .distinct()
        .select("response_id", F.posexplode("values").alias("pos", "src"))
    )


def inherit_page_tags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the image URLs on each listing's latest page, each with all of the listing's tags."""
    links = crawl.extract_tagged_links(
        read_table(spark, input_dir, "listing_paths"),
        read_table(spark, input_dir, "http_responses"),
    )
    tag_names = F.coalesce(F.array_distinct(F.array_compact("tag_names")), F.array())
    return links.select("listing_id", "project", "url", tag_names.alias("tag_names"))


def extract_page_links(
    spark: SparkSession,
    input_dir: str,
    *,
    steps: Sequence[tuple[str, str | None]] = (("li", None), ("a", None)),
    attribute: str = "href",
) -> DataFrame:
    """Extract attribute values from web pages, by default the first link of every list item.

    ``steps`` is a sequence of (tag, class) selectors, where a class of None matches any class.
    """
    pages = repartition_small_input(
        read_table(spark, input_dir, "pages").select("page_id", "html")
    )
    return crawl.extract_values(pages, "html", steps, attribute).select(
        "page_id", F.posexplode("values").alias("pos", attribute)
    )
