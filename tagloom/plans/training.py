"""Jobs that train an image tagger per project and predict tags for the project's images."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.logistic import SIGMOID, SOFTMAX
from tagloom.functions.times import HOLDOUT_START
from tagloom.operators import iterations, taggers
from tagloom.plans.inputs import (
    read_image_catalog,
    read_image_contents,
    publish_default_models,
    decode_valid_images,
    read_images_with_valid_features,
    with_uploaded_tags,
)
from tagloom.plans.training_sets import listing_to_training_set, search_to_training_set
from tagloom.sources import stored
from tagloom.sources.storage import materialize, resolve_output_dir
from tagloom.tasks import prepare_lookup_table

FEATURE_PENALTY = 0.005


def _with_pixel_features(
    catalog: DataFrame, is_example: str, input_dir: str
) -> DataFrame:
    """Decode images only for projects with training examples, since the others get no model."""
    catalog = materialize(catalog, "catalog")
    projects = prepare_lookup_table(
        catalog.filter(is_example).select("project").distinct()
    )
    contents = read_image_contents(catalog.sparkSession, input_dir, "project")
    return decode_valid_images(catalog, contents.join(projects, "project", "left_semi"))


def _train_and_predict(
    examples: DataFrame, activation: str, input_dir: str, output_dir: str
) -> DataFrame:
    """Train on pixel features, publish the new default models and score with the saved copies."""
    spark = examples.sparkSession
    started_at = datetime.now(UTC)
    catalog = taggers.with_tags(read_image_catalog(spark, input_dir), examples)
    catalog = catalog.withColumn("is_example", F.size("tags") > 0)
    images = _with_pixel_features(catalog, "is_example", input_dir)
    trained_models = taggers.fit_pixel_taggers(images.filter("is_example"), activation)
    saved_models = publish_default_models(
        trained_models, started_at, input_dir, output_dir
    )
    models = iterations.get_ready_models(saved_models, key="project")
    return taggers.predict_tag_probabilities(images, models, "cell_means").select(
        "file_id", "tag_name", "project", "is_example", "probability"
    )


def search_train_predict(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train each project's default multiclass model on search results and tag its images."""
    output_dir = resolve_output_dir(spark, output_dir)
    examples = search_to_training_set(spark, input_dir, output_dir)
    return _train_and_predict(examples, SOFTMAX, input_dir, output_dir)


def listing_train_predict(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train each project's default multilabel model on scraped listings and tag its images."""
    output_dir = resolve_output_dir(spark, output_dir)
    examples = listing_to_training_set(spark, input_dir, output_dir)
    return _train_and_predict(examples, SIGMOID, input_dir, output_dir)


def train_tagger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    before: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train multiclass taggers on the pixels of images older than ``before``, and tag all images.

    The models are published as ``pixel_taggers``, and the predictions use that copy.
    """
    is_training = (F.size("tags") == 1) & (F.col("modified_at") < before)
    catalog = with_uploaded_tags(read_image_catalog(spark, input_dir), input_dir)
    images = _with_pixel_features(
        catalog.withColumn("is_training", is_training), "is_training", input_dir
    )
    models = stored.publish(
        taggers.fit_pixel_taggers(images.filter("is_training"), SOFTMAX),
        f"{resolve_output_dir(spark, output_dir)}/pixel_taggers",
    )
    scored = images.join(models, "project").withColumn(
        "probabilities", taggers.probabilities("cell_means")
    )
    return taggers.with_best_label(scored).select(
        "file_id",
        "project",
        "is_training",
        F.col("label").alias("tag_name"),
        "probability",
    )


def train_multi_tagger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    before: datetime = HOLDOUT_START,
    penalty: float = FEATURE_PENALTY,
) -> DataFrame:
    """Train multilabel taggers on features of images older than ``before``, and tag all images.

    The models are published as ``multi_taggers``, and the predictions use that copy.
    """
    is_training = (F.size("tags") > 0) & (F.col("modified_at") < before)
    images = with_uploaded_tags(
        read_images_with_valid_features(spark, input_dir), input_dir
    )
    images = materialize(images.withColumn("is_training", is_training), "pictures")
    models = stored.publish(
        taggers.fit_taggers(
            images.filter("is_training"), SIGMOID, penalty, tolerance=1e-4
        ),
        f"{resolve_output_dir(spark, output_dir)}/multi_taggers",
    )
    return taggers.predict_tag_probabilities(images, models, "features").select(
        "file_id", "tag_name", "project", "is_training", "probability"
    )


def fit_softmax_tagger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = FEATURE_PENALTY,
) -> DataFrame:
    """Fit a multinomial tagger on the features of all single-tag images, and score all images.

    The models are published as ``softmax_taggers``.
    """
    images = read_images_with_valid_features(spark, input_dir)
    examples = materialize(
        with_uploaded_tags(images, input_dir).filter("size(tags) = 1"), "examples"
    )
    models = stored.publish(
        taggers.fit_taggers(examples, SOFTMAX, penalty),
        f"{resolve_output_dir(spark, output_dir)}/softmax_taggers",
    )
    return taggers.predict_tag_probabilities(images, models, "features").select(
        "file_id", "tag_name", "project", "probability"
    )


def centroid_tagger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each image the tag with the nearest feature centroid within its project."""
    images = read_images_with_valid_features(spark, input_dir)
    return taggers.nearest_centroids(images, with_uploaded_tags(images, input_dir))
