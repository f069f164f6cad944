"""Jobs that build training sets from labelled images and report on them.

The ingestion jobs append to two tables in their output directory: ``project_tags``, the tag
registry, and ``training_set``, the distinct examples by tag id. Jobs that use the same output
directory share both tables.
"""

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.functions.times import utc_month
from tagloom.operators import crawl, curation, tags, training_set
from tagloom.operators.curation import EXAMPLE_KEY, HITS_PER_TAG, TAG_KEY
from tagloom.operators.ranking import top_n
from tagloom.operators.training_set import STORED_EXAMPLE
from tagloom.sources import stored
from tagloom.sources.storage import (
    materialize,
    materialize_with_metrics,
    resolve_output_dir,
)
from tagloom.sources.tables import read_table
from tagloom.tasks import prepare_lookup_table, run_concurrently

_log = logging.getLogger(__name__)


def _register_project_tags(
    wanted: DataFrame, input_dir: str, output_dir: str
) -> DataFrame:
    registry = read_table(wanted.sparkSession, input_dir, "project_tags")
    return tags.register_tags(wanted, registry, f"{output_dir}/project_tags")


def _add_examples(
    build_examples: Callable[[], DataFrame],
    required_tags: DataFrame,
    input_dir: str,
    output_dir: str | None,
) -> DataFrame:
    """Store examples missing from the upload log, and log the total ``n_hits`` of all examples."""
    spark = required_tags.sparkSession
    output_dir = resolve_output_dir(spark, output_dir)
    register_tags = functools.partial(
        _register_project_tags, required_tags, input_dir, output_dir
    )
    examples, registry = run_concurrently(spark, build_examples, register_tags)
    uploads = read_table(spark, input_dir, "training_images")
    flagged = training_set.flag_new_examples(examples, uploads, registry)
    flagged, n_hits = materialize_with_metrics(flagged, "examples", F.sum("n_hits"))
    _log.info("%d labelled rows before deduplication", n_hits or 0)
    new_examples = flagged.filter("is_new")
    training_set.store_named_examples(
        new_examples, registry, f"{output_dir}/training_set"
    )
    return flagged.drop("n_hits")


def _read_required_tags(spark: SparkSession, input_dir: str) -> DataFrame:
    search_tags = read_table(spark, input_dir, "search_queries").select(*TAG_KEY)
    return search_tags.unionByName(
        tags.extract_listing_tags(read_table(spark, input_dir, "listing_paths"))
    )


def search_to_training_set(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cap: int = HITS_PER_TAG,
) -> DataFrame:
    """Build labelled examples from each project's search queries and store the new ones.

    Returns every example found, with ``is_new`` false for those already in the upload log.
    """
    queries = read_table(spark, input_dir, "search_queries")
    catalog = read_table(spark, input_dir, "image_index")

    def build_search_examples() -> DataFrame:
        return curation.hits_to_examples(
            curation.search_and_label_hits(queries, catalog, cap)
        )

    return _add_examples(build_search_examples, queries, input_dir, output_dir)


def listing_to_training_set(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label product images with the tags of their listing page and store the new examples.

    Failed pages and product cards without an image are skipped. Returns every example found,
    with ``is_new`` false for those already in the upload log.
    """
    listings = read_table(spark, input_dir, "listing_paths")
    responses = read_table(spark, input_dir, "http_responses")
    scrape_examples = functools.partial(crawl.listing_examples, listings, responses)
    return _add_examples(
        scrape_examples, tags.extract_listing_tags(listings), input_dir, output_dir
    )


def union_labelled(
    spark: SparkSession, input_dir: str, *, distinct: bool = True
) -> DataFrame:
    """Union the stored, search and scraped examples, adding a ``source`` column.

    Stored examples appear once per upload. If ``distinct`` is false, scraped examples may also
    contain duplicates.
    """

    def read_input(name: str) -> DataFrame:
        return read_table(spark, input_dir, name)

    hits = curation.search_and_label_hits(
        read_input("search_queries"), read_input("image_index")
    )
    listings = read_input("listing_paths")
    responses = read_input("http_responses")
    scraped = crawl.listing_examples(listings, responses, distinct=distinct)
    return curation.union_labelled(
        {
            "stored": training_set.resolve_upload_tags(
                read_input("training_images"), read_input("project_tags")
            ),
            "search": curation.hits_to_examples(hits).select(*EXAMPLE_KEY),
            "listing": scraped.select(*EXAMPLE_KEY),
        },
        "source",
    )


def merge_training_sources(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge and store uploaded, search and scraped examples; return per-tag counts by source."""
    output_dir = resolve_output_dir(spark, output_dir)
    sources = ("stored", "search", "listing")
    merged = materialize(
        union_labelled(spark, input_dir, distinct=False)
        .groupBy(*EXAMPLE_KEY)
        .agg(
            *(F.bool_or(F.col("source") == source).alias(source) for source in sources)
        ),
        "examples",
    )
    # An upload may reference another project's tag, so register that name in its own project too.
    required_tags = _read_required_tags(spark, input_dir).unionByName(
        merged.select(*TAG_KEY)
    )
    registry = _register_project_tags(required_tags, input_dir, output_dir)
    training_set.store_named_examples(merged, registry, f"{output_dir}/training_set")
    return merged.groupBy(*TAG_KEY).agg(
        *(F.count_if(source).alias(f"n_{source}") for source in sources),
        F.count_if(~F.col("stored")).alias("n_added"),
        F.count("*").alias("n_total"),
    )


def upsert_tags(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Get or create every project and tag referenced by the search queries and listings."""
    output_dir = resolve_output_dir(spark, output_dir)
    old_registry = read_table(spark, input_dir, "project_tags")
    new_registry = _register_project_tags(
        _read_required_tags(spark, input_dir), input_dir, output_dir
    )
    old_tags = tags.tag_ids(old_registry).withColumnRenamed("tag_id", "old_id")
    old_projects = old_registry.select(
        "project", F.lit(True).alias("is_old_project")
    ).distinct()
    return (
        tags.tag_ids(new_registry)
        .join(old_tags, TAG_KEY, "left")
        .join(prepare_lookup_table(old_projects), "project", "left")
        .select(
            *TAG_KEY,
            F.coalesce("old_id", "tag_id").alias("tag_id"),
            F.isnull("old_id").alias("is_new"),
            F.isnull("is_old_project").alias("is_new_project"),
        )
    )


def resolve_tags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each listing's tag names to registered ids and report the unknown names."""
    resolved = tags.resolve_tag_names(
        read_table(spark, input_dir, "listing_paths"),
        read_table(spark, input_dir, "project_tags"),
    )
    return resolved.withColumn("is_resolved", F.size("unknown_names") == 0)


def write_training_set(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploads into the training set in monthly batches and return counts for each load.

    Uploads without a URL or a tag are written to ``rejected_uploads``. Stored rows record their
    load month, so the job is idempotent: a rerun adds nothing and returns the same report.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    location = f"{output_dir}/training_set"
    load_key = ["project", "load_month"]
    uploads = read_table(spark, input_dir, "training_images").withColumn(
        "load_month", utc_month("added_at")
    )
    has_tag = F.coalesce(
        F.exists("tag_ids", lambda tag_id: tag_id.isNotNull()), F.lit(False)
    )
    rejected = stored.append_missing(
        uploads.filter(F.isnull("url") | ~has_tag).dropDuplicates(["upload_id"]),
        f"{output_dir}/rejected_uploads",
        ["upload_id"],
    )
    candidates = materialize(
        training_set.uploaded_examples(uploads)
        .select(*STORED_EXAMPLE, "load_month")
        .distinct(),
        "loads",
        partition_by=["load_month"],
    )
    for (month,) in sorted(candidates.select("load_month").distinct().collect()):
        training_set.store_examples(
            candidates.filter(F.col("load_month") == month), location
        )

    added = stored.read_or_empty(spark, location, candidates.schema)
    outcomes = {"offered": candidates, "added": added, "rejected": rejected}
    counts = (
        curation.union_labelled(
            {name: df.select(*load_key) for name, df in outcomes.items()}, "outcome"
        )
        .groupBy(*load_key)
        .agg(
            *(
                F.count_if(F.col("outcome") == name).alias(f"n_{name}")
                for name in outcomes
            )
        )
    )
    # Rows written by other jobs have a null load_month; they sort first and count toward n_stored.
    cumulative_window = Window.partitionBy("project").orderBy(
        F.asc_nulls_first("load_month")
    )
    return counts.select(
        *load_key,
        "n_added",
        (F.col("n_offered") - F.col("n_added")).alias("n_skipped"),
        "n_rejected",
        F.sum("n_added").over(cumulative_window).alias("n_stored"),
    ).filter(F.isnotnull("load_month"))


def head_per_label(spark: SparkSession, input_dir: str, *, n: int = 5) -> DataFrame:
    """Return the earliest ``n`` uploaded examples per project and tag, for manual review."""
    examples = (
        training_set.uploaded_examples(read_table(spark, input_dir, "training_images"))
        .groupBy(*STORED_EXAMPLE)
        .agg(F.min("added_at").alias("first_added_at"))
    )
    tag_names = read_table(spark, input_dir, "project_tags").select(
        "tag_id", "tag_name"
    )
    return (
        top_n(examples, ["project", "tag_id"], ["first_added_at", "url"], n, "pos")
        .join(tag_names, "tag_id")
        .select("project", "tag_id", "pos", "tag_name", "url", "first_added_at")
    )


def dedupe_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate uploads by project and URL, returning both the latest tags and all tags seen."""
    # Exploding yields one row per tag; use only the first so that each upload is counted once.
    is_first_row = F.coalesce("pos", F.lit(0)) == 0
    upload = F.when(is_first_row, F.struct("added_at", "upload_id", "tag_ids"))
    return (
        read_table(spark, input_dir, "training_images")
        .filter(F.isnotnull("url"))
        .dropDuplicates(["upload_id"])
        .select("*", F.posexplode_outer("tag_ids").alias("pos", "tag_id"))
        .select("project", "url", "tag_id", upload.alias("upload"))
        .groupBy("project", "url")
        .agg(
            F.max("upload").tag_ids.alias("last_tag_ids"),
            F.sort_array(F.collect_set("tag_id")).alias("all_tag_ids"),
            F.count("upload").alias("n_uploads"),
        )
    )


def tag_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count tag co-occurrences on each project's images, to help detect conflicting labels."""
    examples = training_set.resolve_upload_tags(
        read_table(spark, input_dir, "training_images"),
        read_table(spark, input_dir, "project_tags"),
    )
    return training_set.count_tag_cooccurrences(examples)
