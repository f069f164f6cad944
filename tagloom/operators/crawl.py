"""Crawl log operators: select the latest response per URL and extract links from pages."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.markup import SelectorStep, select_values
from tagloom.functions.status import HTTP_OK
from tagloom.functions.urls import file_name, join_url
from tagloom.operators.curation import EXAMPLE_KEY
from tagloom.sources import addresses, stored
from tagloom.sources.storage import materialize
from tagloom.tasks import prepare_lookup_table, map_rows, repartition_small_input

PAGE_SERVICE = "page"
MEDIA_SERVICE = "media"
DOWNLOAD = ["url", "response_id"]
# About 150 MB of keys.
MAX_BROADCAST_DELIVERIES = 2_000_000

# Selector path (HTML tag, CSS class) from a product card on a listing page to its image.
PRODUCT_CARD = (
    SelectorStep("li", "productThumbnailItem"),
    SelectorStep("div", "productThumbnailImage"),
    SelectorStep("img", "thumbnailImage"),
)


def listing_url() -> Column:
    return join_url("base_url", "path")


def newest(*columns: Column | str) -> Column:
    """Aggregate a group to a struct of the given columns from its latest response."""
    return F.max_by(F.struct(*columns), F.struct("fetched_at", "response_id"))


def with_delivery_id(responses: DataFrame) -> DataFrame:
    """Add ``delivery`` to a file-backed log: a row address that is unique even for duplicates."""
    file_hash = F.xxhash64("_metadata.file_path").alias("file")
    return responses.withColumn(
        "delivery", F.struct("response_id", file_hash, "_metadata.row_index")
    )


def get_latest_deliveries(
    responses: DataFrame, urls: DataFrame | None = None
) -> DataFrame:
    """Return the ``delivery`` and ``status_code`` of the latest response for each URL.

    Restricted to ``urls`` if given. Response bodies are not read.
    """
    latest = responses.groupBy("url").agg(
        newest("delivery", "status_code").alias("newest")
    )
    if urls is not None:
        # An inner join is not pushed below the aggregation, which has already reduced the hot URLs.
        latest = latest.join(urls.select("url").distinct(), "url")
    return materialize(latest.select("url", "newest.*"), "deliveries")


def read_bodies(
    responses: DataFrame,
    deliveries: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    shared: Sequence[str] = (),
) -> DataFrame:
    """Read the ``content`` of each requested ``delivery`` and apply ``transform`` during the scan.

    If there are too many deliveries to broadcast, tasks read them by row address. In both cases
    only the requested bodies reach ``transform``, and none are shuffled. The ``shared`` columns
    must exist in both tables and are passed through.
    """
    if deliveries.count() <= MAX_BROADCAST_DELIVERIES:
        bodies = responses.select("delivery", *shared, "content")
        return transform(
            bodies.join(
                F.broadcast(deliveries.select("delivery")), "delivery", "left_semi"
            )
        )
    paths = prepare_lookup_table(
        responses.select("delivery.file", "_metadata.file_path").distinct()
    )
    row_addresses = deliveries.select(
        "delivery", *shared, "delivery.file", "delivery.row_index"
    )
    return transform(
        addresses.read_by_row_address(
            row_addresses.join(paths, "file").drop("file"), "content"
        )
    )


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Keep the responses with HTTP status 200 and non-null content."""
    return responses.filter((F.col("status_code") == HTTP_OK) & F.isnotnull("content"))


def ingest_downloads(
    responses: DataFrame, location: str
) -> tuple[DataFrame, DataFrame]:
    """Append each media URL's latest download to a table, unless it failed or is already stored.

    Returns the `DOWNLOAD` keys with their ``status_code``, and the updated table. Each body is
    written by the task that reads it.
    """

    def to_file_rows(bodies: DataFrame) -> DataFrame:
        columns = (
            "url",
            "delivery.response_id",
            file_name("url").alias("name"),
            "content",
        )
        return bodies.filter(F.isnotnull("content")).select(*columns)

    media = with_delivery_id(responses).filter(F.col("service") == MEDIA_SERVICE)
    latest = get_latest_deliveries(media).select("*", "delivery.response_id")
    succeeded = latest.filter(F.col("status_code") == HTTP_OK)
    new_downloads = stored.filter_new_rows(succeeded, location, DOWNLOAD)
    files = read_bodies(media, new_downloads, to_file_rows, shared=["url"])
    return latest.drop("delivery"), stored.append(files, location)


def extract_values(
    pages: DataFrame,
    column: str = "content",
    steps: Sequence[tuple[str, str | None]] = PRODUCT_CARD,
    attribute: str = "src",
) -> DataFrame:
    """Replace an HTML column (text or UTF-8 bytes) with the ``values`` from `select_values`."""
    if not steps:
        raise ValueError("give at least one step")
    selector = [SelectorStep(tag.lower(), css_class) for tag, css_class in steps]

    def extract(page: bytes | str | None) -> tuple:
        text = page.decode("utf-8", "replace") if isinstance(page, bytes) else page
        return (select_values(text or "", selector, attribute.lower()),)

    return map_rows(pages, [column], extract, "values array<string>")


def extract_card_links(pages: DataFrame) -> DataFrame:
    """Replace the ``content`` of listing pages with ``links``, their distinct image URLs."""
    links = F.array_distinct(F.filter("values", lambda link: link != ""))
    return extract_values(pages).withColumn("links", links).drop("values")


def extract_tagged_links(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Explode each listing into one row per image ``url`` on the latest version of its page."""
    seeds = listings.withColumn("page_url", listing_url())
    responses = with_delivery_id(responses)
    latest = get_latest_deliveries(
        responses, listings.select(listing_url().alias("url"))
    )
    latest = latest.filter(F.col("status_code") == HTTP_OK).withColumnRenamed(
        "url", "page_url"
    )
    links = read_bodies(
        responses,
        latest,
        lambda bodies: extract_card_links(repartition_small_input(bodies)),
    )
    pages = latest.join(links, "delivery")
    return seeds.join(pages, "page_url").select(
        *listings.columns, F.explode("links").alias("url")
    )


def listing_examples(
    listings: DataFrame, responses: DataFrame, *, distinct: bool = True
) -> DataFrame:
    """Label each image with all tags of its pages, returning distinct examples with ``n_hits``.

    Callers that aggregate the examples anyway can pass ``distinct=False`` to avoid a shuffle.
    """
    seeds = listings.select("project", "base_url", "path", "tag_names").distinct()
    examples = (
        extract_tagged_links(seeds, responses)
        .withColumn("tag_name", F.explode("tag_names"))
        .filter(F.isnotnull("tag_name"))
    )
    if not distinct:
        return examples.select(*EXAMPLE_KEY, F.lit(1).cast("long").alias("n_hits"))
    return examples.groupBy(*EXAMPLE_KEY).agg(F.count("*").alias("n_hits"))
