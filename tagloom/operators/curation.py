"""Build labelled examples from search hits: cap, drop incomplete rows, deduplicate, rewrite URLs."""

import functools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.urls import replace_domain
from tagloom.operators.ranking import top_n
from tagloom.operators.search import PAGE_SIZE, flatten_hits, search_pages

TAG_KEY = ["project", "tag_name"]
EXAMPLE_KEY = ["project", "url", "tag_name"]
HITS_PER_TAG = 200


def max_pages_for_cap(cap: int) -> int:
    """Return the maximum number of pages needed per query when a tag is capped at ``cap`` hits."""
    return math.ceil(cap / PAGE_SIZE)


def attach_label(df: DataFrame, label: str, column: str = "tag_name") -> DataFrame:
    """Add a constant label column."""
    return df.withColumn(column, F.lit(label))


def union_labelled(
    dfs_by_label: Mapping[str, DataFrame], column: str = "tag_name"
) -> DataFrame:
    """Union the DataFrames, labelling each with its key. Duplicate rows are kept."""
    labelled = (attach_label(df, label, column) for label, df in dfs_by_label.items())
    return functools.reduce(DataFrame.unionByName, labelled)


def cap_per_tag(hits: DataFrame, cap: int = HITS_PER_TAG) -> DataFrame:
    """Keep each tag's first ``cap`` hits, numbered as ``pos``, interleaving its queries by page."""
    return top_n(hits, TAG_KEY, ["page_offset", "query_id", "rank"], cap, "pos")


def drop_incomplete(df: DataFrame, columns: Sequence[str] = ("url",)) -> DataFrame:
    """Drop rows with a null in any of the columns. Empty strings are kept."""
    return df.dropna(subset=list(columns))


def _pages_within_cap(pages: DataFrame, cap: int) -> DataFrame:
    """Keep the pages that contain each tag's first ``cap`` hits.

    A tag's pages are grouped by page offset and query ID, so a group is a single page unless a
    query ID is duplicated. ``n_before`` counts the hits in earlier groups, ``turn_sizes`` lists the
    page sizes in the group, and ``place`` ranks its pages by descending size.
    """
    # Pages are never empty, so a tag needs at most ``cap`` pages. This keeps the windows small.
    last_hits = pages.withColumn("rank", F.col("page_offset") + F.col("page_size"))
    running_window = Window.partitionBy(*TAG_KEY).orderBy("page_offset", "query_id")
    peer_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    ranked_pages = cap_per_tag(last_hits, cap).withColumns(
        {
            "n_before": F.sum("page_size").over(running_window)
            - F.sum("page_size").over(peer_window),
            "turn_sizes": F.collect_list("page_size").over(peer_window),
            "place": F.max("pos").over(peer_window) - F.col("pos") + 1,
        }
    )
    return ranked_pages.filter(F.col("n_before") < cap).drop("page_size", "rank", "pos")


def search_and_label_hits(
    queries: DataFrame, catalog: DataFrame, cap: int = HITS_PER_TAG
) -> DataFrame:
    """Search, label and cap the hits. Hits with a null URL count towards the cap, then are dropped.

    The cap is computed from the page sizes, which avoids shuffling the hits.
    """
    page_filter = functools.partial(_pages_within_cap, cap=cap)
    hits = flatten_hits(
        search_pages(
            queries, catalog, max_pages=max_pages_for_cap(cap), choose=page_filter
        )
    )
    index_in_page = F.col("rank") - F.col("page_offset") - 1
    n_preceding = F.aggregate(
        "turn_sizes", "n_before", lambda acc, size: acc + F.least(size, index_in_page)
    )
    hits = hits.withColumn("pos", (n_preceding + F.col("place")).cast("int"))
    return drop_incomplete(
        hits.filter(F.col("pos") <= cap).drop("n_before", "turn_sizes", "place")
    )


def keep_last_label(hits: DataFrame) -> DataFrame:
    """Deduplicate by project and URL, keeping the last query's hit and counting ``n_hits``."""
    other_columns = hits.drop("project", "url", "query_id").columns
    last_hit = F.max(F.struct("query_id", *other_columns))
    deduplicated = hits.groupBy("project", "url").agg(
        last_hit.alias("last"), F.count("*").alias("n_hits")
    )
    return deduplicated.select("project", "url", "last.*", "n_hits")


def collect_labels_per_url(hits: DataFrame) -> DataFrame:
    """Return one row per project and URL, with the sorted distinct ``tag_names`` of its hits."""
    tag_names = F.sort_array(F.collect_set("tag_name"))
    return hits.groupBy("project", "url").agg(tag_names.alias("tag_names"))


def rewrite_urls(
    hits: DataFrame,
    old_domain_col: str = "shop_domain",
    new_domain_col: str = "asset_domain",
) -> DataFrame:
    """Rewrite each URL to the host that serves the file, using the domains in the given columns."""
    return hits.withColumn(
        "url",
        replace_domain(F.col("url"), F.col(old_domain_col), F.col(new_domain_col)),
    )


def hits_to_examples(hits: DataFrame) -> DataFrame:
    """Aggregate labelled hits into distinct examples, each with its hit count ``n_hits``.

    URLs are rewritten after deduplication, so two URLs can merge into one that keeps both tags.
    """
    labels = hits.select(*EXAMPLE_KEY, "query_id", "shop_domain", "asset_domain")
    rewritten = rewrite_urls(keep_last_label(labels))
    return rewritten.groupBy(*EXAMPLE_KEY).agg(F.sum("n_hits").alias("n_hits"))
