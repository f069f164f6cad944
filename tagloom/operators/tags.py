"""The tag registry, which maps each project and tag name to a tag ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.operators.curation import TAG_KEY
from tagloom.sources import stored
from tagloom.tasks import prepare_lookup_table


def _deterministic_tag_id() -> Column:
    """Hash the tag key into a UUID-formatted ID, so retries generate the same ID."""
    digest = F.sha2(F.to_json(F.struct(*TAG_KEY)), 256)
    return F.regexp_replace(
        digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )


def tag_ids(registry: DataFrame) -> DataFrame:
    """Return one ``tag_id`` per project and tag name, keeping the smallest among duplicates."""
    return prepare_lookup_table(
        registry.groupBy(*TAG_KEY).agg(F.min("tag_id").alias("tag_id"))
    )


def extract_listing_tags(listings: DataFrame) -> DataFrame:
    """Explode the listings' tag names into rows of ``project`` and ``tag_name``, dropping nulls."""
    return listings.select("project", F.explode("tag_names").alias("tag_name")).dropna()


def register_tags(
    requested_tags: DataFrame, registry: DataFrame, path: str
) -> DataFrame:
    """Append missing ``registry`` rows and requested tags to the stored registry, and return it.

    Tags already in either registry keep their IDs, so the operation is idempotent.
    """
    missing_tags = (
        requested_tags.select(*TAG_KEY).distinct().join(registry, TAG_KEY, "left_anti")
    )
    new_tags = stored.filter_new_rows(missing_tags, path, TAG_KEY).withColumn(
        "tag_id", _deterministic_tag_id()
    )
    return stored.append_missing(registry.unionByName(new_tags), path, ["tag_id"])


def resolve_tag_names(listings: DataFrame, registry: DataFrame) -> DataFrame:
    """Resolve each listing's tag names into ``tag_ids`` and ``unknown_names``, preserving order."""
    tag_names = F.array_distinct(F.array_compact("tag_names"))
    joined = listings.select(
        "listing_id", "project", F.posexplode_outer(tag_names).alias("pos", "tag_name")
    ).join(tag_ids(registry), TAG_KEY, "left")

    def collect_ordered(value: Column) -> Column:
        entry = F.when(value.isNotNull(), F.struct("pos", value.alias("value")))
        return F.sort_array(F.collect_list(entry)).value

    return joined.groupBy("listing_id", "project").agg(
        collect_ordered(F.col("tag_id")).alias("tag_ids"),
        collect_ordered(F.when(F.isnull("tag_id"), F.col("tag_name"))).alias(
            "unknown_names"
        ),
    )
