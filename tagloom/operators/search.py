"""Paginated image search over a catalog table.

A query is an optional ``site:DOMAIN`` prefix followed by search terms. It matches images from that
site whose title contains every term, ordered by descending popularity. Equivalent queries are
deduplicated and evaluated once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.text import words
from tagloom.functions.urls import domain_suffixes
from tagloom.operators.ranking import MAX_RANK, get_window_group_limit, top_n
from tagloom.sources.storage import materialize
from tagloom.tasks import (
    prepare_lookup_table,
    estimate_num_tasks,
    repartition_small_input,
)

PAGE_SIZE = 10
DEFAULT_PAGES = 100
PHOTO = "photo"

_SITE_PREFIX = r"(?U)^\s*[Ss][Ii][Tt][Ee]:(\S+)"
_ANY_SITE = ""
_WORD_SAMPLE_FRACTION = 0.02
_REQUESTS_PER_TASK = 200_000


def query_site(query: Column | str) -> Column:
    """Return the lowercase domain of a query's ``site:`` filter, or an empty string if absent."""
    return F.lower(F.regexp_extract(query, _SITE_PREFIX, 1))


def search_key(query: Column | str) -> Column:
    """Normalise a query to its site and sorted distinct terms, separated by spaces.

    Equivalent queries produce the same key.
    """
    terms = F.sort_array(
        F.array_distinct(words(F.regexp_replace(query, _SITE_PREFIX, "")))
    )
    return F.concat_ws(" ", query_site(query), terms)


def search_words() -> Column:
    """Extract the terms from the `search_key` stored in the ``search`` column."""
    return F.regexp_extract_all("search", F.lit(" ([^ ]+)"), 1)


def hit_order() -> list[Column]:
    return [F.desc_nulls_last("popularity"), F.asc("image_id")]


def page_count(max_pages: int | None = None) -> Column:
    pages = F.coalesce("pages", F.lit(DEFAULT_PAGES)).cast("bigint")
    return pages if max_pages is None else F.least(pages, F.lit(max_pages))


def build_page_requests(queries: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Explode each query into one row for each of its ``pages``, at ``page_offset`` 0, 10, ..."""
    pages = page_count(max_pages)
    offsets = F.when(
        pages > 0, F.sequence(F.lit(0), (pages - 1) * PAGE_SIZE, F.lit(PAGE_SIZE))
    )
    return queries.withColumn("page_offset", F.explode(offsets))


def match_images_to_sites(
    catalog: DataFrame, sites: DataFrame, image_type: str = PHOTO
) -> DataFrame:
    """Return one row per image of the given type and listed ``site`` that its host matches.

    A host matches its own name and every parent domain. The empty site matches all hosts.
    """
    candidate_sites = F.array_append(
        F.coalesce(domain_suffixes("host"), F.array()), _ANY_SITE
    )
    return (
        catalog.filter(F.col("image_type") == image_type)
        .withColumn("site", F.explode(candidate_sites))
        .join(
            prepare_lookup_table(sites.select("site").distinct()), "site", "left_semi"
        )
    )


def _select_anchor_words(
    queries: DataFrame, images: DataFrame, max_pages: int | None
) -> DataFrame:
    """Return the distinct searches that have terms, each with its rarest term as ``anchor``.

    The anchor affects only performance, not results, so term frequencies are estimated from a
    sample.
    """
    frequencies = (
        images.sample(_WORD_SAMPLE_FRACTION, seed=0)
        .select(F.explode(words("title")).alias("word"))
        .groupBy("word")
        .count()
    )
    terms = search_words()
    return (
        queries.groupBy("search")
        .agg((F.max(page_count(max_pages)) * PAGE_SIZE).alias("depth"))
        .filter(F.col("depth") > 0)
        .withColumn("word", F.explode(terms))
        .join(prepare_lookup_table(frequencies), "word", "left")
        .groupBy("search", "depth")
        .agg(F.min(F.struct("count", "word")).word.alias("anchor"))
        .withColumns({"site": F.substring_index("search", " ", 1), "terms": terms})
    )


def _match_images(searches: DataFrame, images: DataFrame, image_type: str) -> DataFrame:
    """Return the matching images for each search.

    Site and anchor term form the join key, so the cost scales with the number of candidate
    matches rather than the cross product of queries and images.
    """
    tokenised = repartition_small_input(images).withColumn(
        "title_words", F.array_distinct(words("title"))
    )
    return (
        match_images_to_sites(tokenised, searches, image_type)
        # With a plain explode, Spark would infer a filter that tokenises each title a second time.
        .withColumn("anchor", F.explode_outer("title_words"))
        # Keeps most words out of the shuffle when the searches are too large to broadcast.
        .join(
            prepare_lookup_table(searches.select("anchor").distinct()),
            "anchor",
            "left_semi",
        )
        .join(searches, ["site", "anchor"])
        .filter(F.size(F.array_except("terms", "title_words")) == 0)
        .select("search", "depth", "popularity", "image_id", "url")
    )


def _build_result_pages(
    queries: DataFrame, catalog: DataFrame, image_type: str, max_pages: int | None
) -> DataFrame:
    """Build the non-empty result pages for each distinct search."""

    def rank_matches(search_subset: DataFrame, depth: int) -> DataFrame:
        matches = _match_images(search_subset, images, image_type)
        return top_n(matches, ["search"], hit_order(), min(depth, MAX_RANK))

    images = catalog.filter(F.col("image_type") == image_type)
    searches = materialize(_select_anchor_words(queries, images, max_pages), "searches")
    if max_pages is None:
        max_depth = searches.agg(F.max("depth")).first()[0] or 0
    else:
        max_depth = max_pages * PAGE_SIZE
    # Window group limit pushdown only applies up to this depth, so rank deeper searches separately.
    pushdown_depth = min(max_depth, get_window_group_limit(queries.sparkSession))
    hits = rank_matches(
        searches.filter(F.col("depth") <= pushdown_depth), pushdown_depth
    )
    if max_depth > pushdown_depth:
        hits = hits.union(
            rank_matches(searches.filter(F.col("depth") > pushdown_depth), max_depth)
        )
    return (
        hits.filter(F.col("rank") <= F.col("depth"))
        .withColumn("page_offset", F.floor((F.col("rank") - 1) / PAGE_SIZE) * PAGE_SIZE)
        .groupBy("search", "page_offset")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "image_id", "url"))).alias(
                "hits"
            )
        )
    )


def _requests_with_hits(
    queries: DataFrame, pages: DataFrame, max_pages: int | None
) -> DataFrame:
    """Return the page requests that have hits in ``pages``, with the hit count as ``page_size``."""
    hit_counts = pages.groupBy("search").agg(
        F.sum(F.size("hits.rank")).alias("n_found")
    )
    n_tasks = estimate_num_tasks(
        queries, F.greatest(page_count(max_pages), F.lit(0)), _REQUESTS_PER_TASK
    )
    matched_queries = queries.join(
        prepare_lookup_table(hit_counts), "search"
    ).repartition(n_tasks)
    page_size = F.least(F.col("n_found") - F.col("page_offset"), F.lit(PAGE_SIZE))
    requests = build_page_requests(matched_queries, max_pages).withColumn(
        "page_size", page_size
    )
    return requests.filter(F.col("page_size") > 0).drop("n_found")


def count_hits(
    queries: DataFrame, catalog: DataFrame, image_type: str = PHOTO
) -> DataFrame:
    """Add ``n_hits``, each query's hit count across all its pages, without ranking the hits."""
    keyed_queries = queries.withColumn("search", search_key("query"))
    images = catalog.filter(F.col("image_type") == image_type)
    searches = materialize(
        _select_anchor_words(keyed_queries, images, None), "searches"
    )
    match_counts = _match_images(searches, images, image_type).groupBy("search").count()
    n_hits = F.least(F.coalesce("count", F.lit(0)), page_count() * PAGE_SIZE)
    with_counts = keyed_queries.join(
        prepare_lookup_table(match_counts), "search", "left"
    )
    return with_counts.select(
        *queries.columns, F.greatest(n_hits, F.lit(0)).alias("n_hits")
    )


def search_pages(
    queries: DataFrame,
    catalog: DataFrame,
    *,
    image_type: str = PHOTO,
    max_pages: int | None = None,
    keep_empty: bool = False,
    choose: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run the queries and return one row per result page.

    Each row has the query columns, ``page_offset`` and ``hits``, an array of rank, image ID and URL.

    ``max_pages`` limits the pages per query, for callers that need only the top hits. Empty pages
    after the last hit are included only if ``keep_empty`` is set.

    ``choose`` filters the page requests before their hits are joined. It receives the non-empty
    requests, each with its ``page_size``, and returns those to keep. Any columns it adds are
    preserved.
    """
    keyed_queries = queries.withColumn("search", search_key("query"))
    pages = _build_result_pages(keyed_queries, catalog, image_type, max_pages)
    if choose is None:
        requests = build_page_requests(keyed_queries, max_pages)
    else:
        pages = materialize(pages, "pages")
        requests = choose(_requests_with_hits(keyed_queries, pages, max_pages))
    extra_columns = requests.drop(*keyed_queries.columns, "page_offset").columns
    hits = F.coalesce("hits", F.array()).alias("hits")
    return (
        # Spark's size estimate ignores the explode into pages, so it would broadcast the requests.
        requests.hint("merge")
        .join(pages, ["search", "page_offset"], "left" if keep_empty else "inner")
        .select(*queries.columns, "page_offset", *extra_columns, hits)
    )


def flatten_hits(pages: DataFrame) -> DataFrame:
    """Explode result pages into one row per hit, keeping the query columns."""
    return pages.select("*", F.inline("hits")).drop("hits")
