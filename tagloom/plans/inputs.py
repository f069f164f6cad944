"""Input table readers and helpers shared by multiple jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.vectors import is_valid_vector
from tagloom.operators import iterations
from tagloom.operators.pictures import is_readable, with_cell_means
from tagloom.operators.taggers import with_tags
from tagloom.operators.training_set import resolve_upload_tags
from tagloom.sources import files, stored
from tagloom.sources.storage import materialize
from tagloom.sources.tables import SCHEMAS, read_table
from tagloom.tasks import repartition_small_input

N_FEATURES = 32

_FILE_METADATA_COLUMNS = ("file_id", "project", "url", "modified_at")


def read_image_contents(
    spark: SparkSession, input_dir: str, *columns: str
) -> DataFrame:
    """Read ``file_id``, ``content`` and the given columns of the stored images."""
    images = read_table(spark, input_dir, "image_files")
    return repartition_small_input(images.select("file_id", *columns, "content"))


def read_image_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the metadata of the stored images without loading their content."""
    return read_table(spark, input_dir, "image_files").select(*_FILE_METADATA_COLUMNS)


def decode_valid_images(catalog: DataFrame, contents: DataFrame) -> DataFrame:
    """Return the catalog rows whose content decodes to a complete image, with ``cell_means``.

    The result is materialized so that each image is decoded only once.
    """
    pooled = with_cell_means(contents.select("file_id", "content"))
    return materialize(
        catalog.join(pooled.filter(is_readable()), "file_id"), "pictures"
    )


def read_images_with_valid_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the images whose pretrained ``features`` are complete, finite and not all zero."""
    images = read_table(spark, input_dir, "image_files").select(
        *_FILE_METADATA_COLUMNS, "features"
    )
    return images.filter(is_valid_vector(F.col("features"), N_FEATURES))


def with_uploaded_tags(images: DataFrame, input_dir: str) -> DataFrame:
    """Add ``tags`` from the upload log, joining on project and URL."""
    uploads = read_table(images.sparkSession, input_dir, "training_images")
    tag_registry = read_table(images.sparkSession, input_dir, "project_tags")
    return with_tags(images, resolve_upload_tags(uploads, tag_registry))


def publish_model_versions(versions: DataFrame, output_dir: str) -> DataFrame:
    """Atomically replace the model versions table in the output directory."""
    return stored.publish(versions, f"{output_dir}/model_iterations")


def read_model_versions(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Read the input model versions, merged with trained versions and defaults from the output."""
    input_versions = read_table(spark, input_dir, "model_iterations")
    published = stored.read_published(
        spark, f"{output_dir}/model_iterations", input_versions.schema
    )
    return (
        input_versions
        if published is None
        else materialize(
            iterations.merge_versions(input_versions, published), "versions"
        )
    )


def publish_default_models(
    taggers: DataFrame, started_at: datetime, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish trained taggers as their projects' new default versions and return the saved rows.

    The versions and their default flags are committed atomically. A run interrupted before the
    commit leaves the previous defaults in place.
    """
    existing_versions = read_model_versions(taggers.sparkSession, input_dir, output_dir)
    new_versions = iterations.build_version_rows(taggers, existing_versions, started_at)
    published = publish_model_versions(
        iterations.with_defaults(
            existing_versions.unionByName(new_versions), new_versions
        ),
        output_dir,
    )
    return published.filter(
        iterations.is_locally_trained() & (F.col("started_at") == started_at)
    )


def locate_table_files(
    spark: SparkSession, input_dir: str, table: str, folder: str | None
) -> tuple[DataFrame, str]:
    """Call `files.locate_files` on an input catalog table, which is optional if ``folder`` is set."""
    if folder is None:
        catalog = read_table(spark, input_dir, table)
    else:
        catalog = stored.read_or_empty(
            spark, f"{input_dir}/{table}.parquet", SCHEMAS[table]
        )
    return files.locate_files(catalog, catalog.columns[0], folder)


def get_file_id_columns(key: str, folder: str | None) -> list[str]:
    """Return the columns that identify a file.

    Includes ``path`` for a caller-supplied folder, where some files may have no catalog key.
    """
    return [key] if folder is None else [key, "path"]
