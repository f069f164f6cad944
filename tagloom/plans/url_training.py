"""Jobs that download example images, train models on them and predict tags for new URLs.

Jobs with the same output directory share its ``downloads`` table, so each image is fetched once.
"""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions import status
from tagloom.functions.logistic import SIGMOID
from tagloom.functions.times import HOLDOUT_START
from tagloom.operators import (
    curation,
    inference,
    iterations,
    stages,
    taggers,
    training_set,
)
from tagloom.operators.downloads import download_images
from tagloom.operators.pictures import with_cell_means
from tagloom.plans.inputs import read_model_versions, publish_default_models
from tagloom.sources import stored, web
from tagloom.sources.storage import materialize, resolve_output_dir
from tagloom.sources.tables import read_table

_PICTURE = ["project", "url"]


def _download_pixel_features(
    urls: DataFrame, output_dir: str, policy: web.FetchPolicy, transport: web.Transport
) -> DataFrame:
    """Download each URL, adding its ``status`` and, on success, its ``cell_means`` features."""
    urls = materialize(urls, "urls")
    downloads = download_images(urls, f"{output_dir}/downloads", policy, transport)
    is_ok = F.col("status") == status.OK
    # The table also holds images from earlier runs; filter to the requested URLs before decoding.
    succeeded = downloads.filter(is_ok).join(urls, "url", "left_semi")
    features = with_cell_means(succeeded.select("url", "status", "content"))
    failed = downloads.filter(~is_ok).select("url", "status")
    features = features.unionByName(failed, allowMissingColumns=True)
    return materialize(urls.join(features, "url"), "pictures")


def download_training_images(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: web.FetchPolicy = web.FetchPolicy(),
    transport: web.Transport = web.http_transport,
) -> DataFrame:
    """Download every uploaded example's image into ``downloads`` and report the result of each.

    Writes the report to ``example_pictures`` and unusable URLs to ``rejected_example_pictures``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    examples = (
        read_table(spark, input_dir, "training_images")
        .select(*_PICTURE)
        .dropna()
        .distinct()
    )
    downloads = download_images(examples, f"{output_dir}/downloads", policy, transport)
    metadata = downloads.select(
        "url",
        "status",
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
        *(
            F.col("headers")[name].alias(f"{name}_header")
            for name in ("authority", "path", "referer")
        ),
    )
    report = examples.join(metadata, "url").select("project", *metadata.columns)
    return stored.publish_by_status(report, output_dir, "example_pictures")


def learn_from_urls(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    before: datetime = HOLDOUT_START,
    policy: web.FetchPolicy = web.FetchPolicy(),
    transport: web.Transport = web.http_transport,
) -> DataFrame:
    """Train new default taggers on search results and on uploads added prior to ``before``.

    Stores the examples and downloads their images first. Returns the example URLs, as published
    in ``example_urls``; URLs without a usable image are written to ``rejected_example_urls``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    started_at = datetime.now(UTC)

    def read_input(name: str) -> DataFrame:
        return read_table(spark, input_dir, name)

    hits = curation.search_and_label_hits(
        read_input("search_queries"), read_input("image_index")
    )
    uploads = read_input("training_images").filter(F.col("added_at") < before)
    examples = curation.hits_to_examples(hits).select(*curation.EXAMPLE_KEY)
    examples = examples.union(
        training_set.resolve_upload_tags(uploads, read_input("project_tags"))
    )
    pipeline = PipelineModel(
        [
            stages.StoreExamples(inputDir=input_dir, outputDir=output_dir),
            stages.DedupeUrls(keep="all"),
        ]
    )
    images = _download_pixel_features(
        pipeline.transform(examples), output_dir, policy, transport
    )
    valid_images = images.filter(F.col("status") == status.OK).withColumns(
        {"file_id": F.xxhash64("url"), "tags": F.col("tag_names")}
    )
    report = stored.publish_by_status(
        images.drop("cell_means"), output_dir, "example_urls"
    )
    models = taggers.fit_pixel_taggers(valid_images, SIGMOID)
    publish_default_models(models, started_at, input_dir, output_dir)
    return report


def tag_later_uploads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    since: datetime = HOLDOUT_START,
    policy: web.FetchPolicy = web.FetchPolicy(),
    transport: web.Transport = web.http_transport,
) -> DataFrame:
    """Download the uploads added at or after ``since`` and predict their tags.

    Uses the default models trained in the output directory. Results are written to ``url_tags``,
    and URLs without an image or a model to ``rejected_url_tags``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    uploads = read_table(spark, input_dir, "training_images").filter(
        F.col("added_at") >= since
    )
    urls = uploads.select(*_PICTURE).dropna().distinct()
    images = _download_pixel_features(urls, output_dir, policy, transport)
    versions = read_model_versions(spark, input_dir, output_dir).filter(
        iterations.is_locally_trained()
    )
    scored = inference.predict_pooled(
        images.withColumnRenamed("status", "download"), versions
    )
    final_status = F.when(F.col("download") == status.OK, F.col("status")).otherwise(
        F.col("download")
    )
    tagged = scored.select(
        *_PICTURE,
        final_status.alias("status"),
        F.col("labels").alias("tag_names"),
        "probabilities",
    )
    return stored.publish_by_status(tagged, output_dir, "url_tags")


def train_from_urls(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    before: datetime = HOLDOUT_START,
    policy: web.FetchPolicy = web.FetchPolicy(),
    transport: web.Transport = web.http_transport,
) -> DataFrame:
    """Run `learn_from_urls`, then `tag_later_uploads`, and flag the URLs used in training."""
    job_args = spark, input_dir, resolve_output_dir(spark, output_dir)
    examples = learn_from_urls(
        *job_args, before=before, policy=policy, transport=transport
    )
    tagged = tag_later_uploads(
        *job_args, since=before, policy=policy, transport=transport
    )
    example_flags = examples.select(*_PICTURE, F.lit(True).alias("is_example"))
    flagged = tagged.join(example_flags, _PICTURE, "left").fillna({"is_example": False})
    return flagged.select(
        *_PICTURE, "status", "is_example", "tag_names", "probabilities"
    )
