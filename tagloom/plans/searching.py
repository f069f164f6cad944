"""Search the image catalog and build labelled URLs from the hits."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.text import words
from tagloom.operators import curation, search, stages
from tagloom.operators.curation import HITS_PER_TAG, TAG_KEY
from tagloom.sources.storage import materialize
from tagloom.sources.tables import read_table
from tagloom.tasks import repartition_small_input


def _read_queries_and_catalog(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    queries = read_table(spark, input_dir, "search_queries")
    return queries, read_table(spark, input_dir, "image_index")


def request_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expand each query into page requests that any search backend can serve."""
    queries = read_table(spark, input_dir, "search_queries")
    return search.build_page_requests(queries).select(
        "query_id", "query", "page_offset"
    )


def filter_site_and_type(
    spark: SparkSession, input_dir: str, *, image_type: str = search.PHOTO
) -> DataFrame:
    """Return the images of ``image_type`` for every site named in a query's ``site:`` filter."""
    queries, catalog = _read_queries_and_catalog(spark, input_dir)
    sites = queries.select(search.query_site("query").alias("site")).filter(
        F.col("site") != ""
    )
    images = search.match_images_to_sites(catalog, sites, image_type)
    return images.select("site", "image_id", "host", "url")


def paged_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return up to ten catalog photos for each page request of each query."""
    pages = search.search_pages(
        *_read_queries_and_catalog(spark, input_dir), keep_empty=True
    )
    return pages.select(
        "query_id",
        "page_offset",
        F.col("hits.image_id").alias("image_ids"),
        F.col("hits.url").alias("urls"),
    )


def labelled_search_urls(
    spark: SparkSession, input_dir: str, *, cap: int = HITS_PER_TAG
) -> DataFrame:
    """Label hits with their query's tag, cap the hits per tag, and drop those with a null URL."""
    hits = curation.search_and_label_hits(
        *_read_queries_and_catalog(spark, input_dir), cap
    )
    return hits.select(*TAG_KEY, "pos", "query_id", "image_id", "url")


def rewrite_urls(
    spark: SparkSession, input_dir: str, *, cap: int = HITS_PER_TAG
) -> DataFrame:
    """Return each labelled hit's original URL and its rewritten download URL."""
    hits = curation.search_and_label_hits(
        *_read_queries_and_catalog(spark, input_dir), cap
    )
    rewritten = curation.rewrite_urls(hits.withColumn("found_url", F.col("url")))
    return rewritten.select(*TAG_KEY, "pos", "found_url", "url")


def count_examples(
    spark: SparkSession, input_dir: str, *, cap: int = HITS_PER_TAG
) -> DataFrame:
    """Count each tag's hits after searching, capping, dropping null URLs and deduplicating."""
    queries, catalog = _read_queries_and_catalog(spark, input_dir)
    labelled = materialize(
        curation.search_and_label_hits(queries, catalog, cap).select(
            *TAG_KEY, "url", "query_id"
        ),
        "hits",
    )
    step_counts = curation.union_labelled(
        {
            "found": search.count_hits(queries, catalog).select(
                *TAG_KEY, F.col("n_hits").alias("n")
            ),
            "labelled": labelled.select(*TAG_KEY, F.lit(1).alias("n")),
            "kept": curation.keep_last_label(labelled).select(
                *TAG_KEY, F.lit(1).alias("n")
            ),
        },
        "step",
    )
    n_hits, n_labelled, n_examples = (
        F.sum(F.when(F.col("step") == step, F.col("n")).otherwise(0))
        for step in ("found", "labelled", "kept")
    )
    return step_counts.groupBy(*TAG_KEY).agg(
        n_hits.alias("n_hits"),
        F.least(n_hits, F.lit(cap)).alias("n_capped"),
        n_labelled.alias("n_labelled"),
        n_examples.alias("n_examples"),
    )


def approx_photos_per_word(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct photo URLs and hosts per title word, to within about 1%."""

    def approx_distinct_count(column: Column) -> Column:
        # Hash the values first because HLL sketches ignore empty strings.
        hashed = F.when(column.isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, 14))

    photos = read_table(spark, input_dir, "image_index").filter(
        (F.col("image_type") == search.PHOTO) & F.isnotnull("url")
    )
    return (
        repartition_small_input(photos)
        .select("url", F.lower("host").alias("host"), "title")
        .withColumn("word", F.explode(F.array_distinct(words("title"))))
        .groupBy("word")
        .agg(
            F.count("*").alias("n_rows"),
            approx_distinct_count(F.col("url")).alias("n_urls"),
            approx_distinct_count(F.col("host")).alias("n_hosts"),
        )
    )


class CountTags(Transformer):
    """Example custom stage that adds ``n_tags``. Any ``Transformer`` can be a pipeline stage."""

    def _transform(self, examples: DataFrame) -> DataFrame:
        return examples.withColumn("n_tags", F.size("tag_names"))


def curation_stage_chain(
    spark: SparkSession, input_dir: str, *, cap: int = HITS_PER_TAG, keep: str = "all"
) -> DataFrame:
    """Run the search job as a pipeline of configurable stages, ending with a custom stage."""
    pipeline = PipelineModel(
        [
            stages.SearchCatalog(
                inputDir=input_dir, maxPages=curation.max_pages_for_cap(cap)
            ),
            stages.LabelHits(),
            stages.CapPerTag(cap=cap),
            stages.DropIncomplete(columns=["url"]),
            stages.RewriteUrls(oldCol="shop_domain", newCol="asset_domain"),
            stages.DedupeUrls(keep=keep),
            CountTags(),
        ]
    )
    return pipeline.transform(read_table(spark, input_dir, "search_queries"))
