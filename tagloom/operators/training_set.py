"""Extract training examples from the upload log and persist them in a training set table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.curation import EXAMPLE_KEY, TAG_KEY
from tagloom.operators.tags import tag_ids
from tagloom.sources import stored
from tagloom.sources.storage import materialize
from tagloom.tasks import prepare_lookup_table, get_parallelism

STORED_EXAMPLE = ["project", "url", "tag_id"]

# Hash projects into a fixed number of buckets: one partition each would create many small files.
_PROJECT_BUCKETS = 8
_TAGS_PER_TASK = 128


def uploaded_examples(uploads: DataFrame) -> DataFrame:
    """Explode uploads into one row per distinct non-null ``tag_id``, dropping null URLs."""
    return (
        uploads.withColumn("tag_id", F.explode(F.array_distinct("tag_ids")))
        .drop("tag_ids")
        .filter(F.isnotnull("url") & F.isnotnull("tag_id"))
    )


def resolve_upload_tags(uploads: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the project, URL and tag name of each uploaded example.

    Rows are not deduplicated. Tag ids missing from the registry are dropped.
    """
    tag_names = registry.select("tag_id", "tag_name")
    return uploaded_examples(uploads).join(tag_names, "tag_id").select(*EXAMPLE_KEY)


def _project_bucket(project: Column) -> Column:
    return F.pmod(F.xxhash64(project), F.lit(_PROJECT_BUCKETS)).cast("int")


def store_examples(examples: DataFrame, location: str) -> DataFrame:
    """Append new, deduplicated examples to the training set and return the full set.

    Rows are partitioned by project bucket and sorted by project, so `read_project` can skip most
    of the table.
    """
    new_examples = (
        stored.filter_new_rows(examples, location, STORED_EXAMPLE)
        .withColumn("project_bucket", _project_bucket(F.col("project")))
        .hint("rebalance", "project_bucket")
        .sortWithinPartitions("project_bucket", "project")
    )
    return stored.append(new_examples, location, ["project_bucket"]).drop(
        "project_bucket"
    )


def read_project(spark: SparkSession, location: str, project: str) -> DataFrame:
    """Read one project's rows from a stored training set."""
    schema = "project string, url string, tag_id string, project_bucket int"
    return (
        stored.read_or_empty(spark, location, schema)
        .filter(F.col("project_bucket") == _project_bucket(F.lit(project)))
        .filter(F.col("project") == project)
        .drop("project_bucket")
    )


def store_named_examples(
    examples: DataFrame, registry: DataFrame, location: str
) -> None:
    """Resolve tag names to ids and call `store_examples`. All tags must already be registered."""
    store_examples(
        examples.join(tag_ids(registry), TAG_KEY).select(*STORED_EXAMPLE), location
    )


def flag_new_examples(
    examples: DataFrame, uploads: DataFrame, registry: DataFrame
) -> DataFrame:
    """Add an ``is_new`` column that is true for examples that have never been uploaded."""
    uploaded = (
        resolve_upload_tags(uploads, registry)
        .distinct()
        .withColumn("is_new", F.lit(False))
    )
    return examples.join(uploaded, EXAMPLE_KEY, "left").fillna({"is_new": True})


def count_tag_cooccurrences(examples: DataFrame) -> DataFrame:
    """Return per-tag and shared URL counts for each pair of tags that co-occur in a project.

    URLs are first aggregated by tag set, so each set is expanded into pairs once regardless of how
    many URLs have it. Only pairs that appear in the result are generated.
    """
    tag_sets = materialize(
        examples.groupBy("project", "url")
        .agg(F.sort_array(F.collect_set("tag_name")).alias("tags"))
        .groupBy("project", "tags")
        .agg(F.count("*").alias("n_urls")),
        "tag-sets",
    )
    exploded_tags = tag_sets.select("*", F.posexplode("tags").alias("pos", "tag_a"))
    tag_counts = prepare_lookup_table(
        exploded_tags.groupBy("project", "tag_a").agg(F.sum("n_urls").alias("n_a"))
    )
    # A placeholder image may have every tag, so split large tag sets across tasks to avoid skew.
    chunk_starts = F.explode(
        F.sequence(F.lit(0), F.size("tags") - 1, F.lit(_TAGS_PER_TASK))
    )
    later_tags = F.slice("tags", F.col("first") + F.col("pos") + 2, F.size("tags"))
    return (
        tag_sets.withColumn("first", chunk_starts)
        .repartition(get_parallelism(examples.sparkSession), "project", "tags", "first")
        .select("*", F.posexplode(F.slice("tags", F.col("first") + 1, _TAGS_PER_TASK)))
        .withColumns({"tag_a": F.col("col"), "tag_b": F.explode(later_tags)})
        .groupBy("project", "tag_a", "tag_b")
        .agg(F.sum("n_urls").alias("n_shared"))
        .join(tag_counts, ["project", "tag_a"])
        .join(tag_counts.toDF("project", "tag_b", "n_b"), ["project", "tag_b"])
        .select("project", "tag_a", "tag_b", "n_a", "n_b", "n_shared")
    )
