"""Jobs that list media files and decode and preprocess images of any size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions import geometry, pixels, status
from tagloom.functions.geometry import INPUT_SIDE, MAX_SIDE, SQUARE_SIDE
from tagloom.functions.urls import parent_dir
from tagloom.operators import strips
from tagloom.operators.curation import union_labelled
from tagloom.operators.pictures import (
    ImageTransform,
    describe_images,
    transform_images,
    is_readable,
    with_cell_means,
)
from tagloom.operators.ranking import number_rows
from tagloom.plans.inputs import (
    get_file_id_columns,
    read_image_contents,
    locate_table_files,
)
from tagloom.sources import files, stored
from tagloom.sources.pictures import STRIP_PIXELS, DecodeOptions
from tagloom.sources.storage import materialize, resolve_output_dir
from tagloom.sources.tables import read_table

_RESULT = ("width", "height", "pixel_sha256", "corner_mean")


def _transform_input_images(
    spark: SparkSession, input_dir: str, edit: ImageTransform, decoding: DecodeOptions
) -> DataFrame:
    return transform_images(
        read_image_contents(spark, input_dir), edit, decoding=decoding
    )


def media_manifest(
    spark: SparkSession,
    input_dir: str,
    *,
    picture_dir: str | None = None,
    clip_dir: str | None = None,
) -> DataFrame:
    """List image and audio files with size and modification time, ranked newest first per folder."""

    def list_media_files(folder: str | None, table: str, key: str) -> DataFrame:
        if folder is None:
            catalog = files.assign_locations(read_table(spark, input_dir, table), key)
            folder = files.unpack(catalog.withColumn("path", F.col("location")), table)
            paths = catalog.select("path", F.col(key).alias("key"), "location")
        else:
            paths = files.list_files(spark, folder).withColumn("key", F.lit(0))
        return files.with_file_metadata(paths, folder)

    files_by_store = {
        "image": list_media_files(picture_dir, "image_files", "file_id"),
        "audio": list_media_files(clip_dir, "audio_clips", "clip_id"),
    }
    manifest = materialize(
        union_labelled(files_by_store, "store"), "listing"
    ).withColumns(
        {
            "folder": parent_dir("path"),
            "modified_at": F.date_trunc("second", "modified_at"),
        }
    )
    order_by = [F.desc("modified_at"), "path", "key"]
    ranked = number_rows(manifest, ["store", "folder"], order_by, "pos")
    return ranked.select("store", "path", "folder", "pos", "n_bytes", "modified_at")


def scan_images(
    spark: SparkSession, input_dir: str, *, picture_dir: str | None = None
) -> DataFrame:
    """Decode a folder of image files as stored and report their format and EXIF orientation."""
    catalog, folder = locate_table_files(spark, input_dir, "image_files", picture_dir)
    id_columns = get_file_id_columns("file_id", picture_dir)
    contents = files.read_files(catalog.select(*id_columns, "location"), folder)
    scanned = describe_images(contents)
    return scanned.select(*id_columns, "status", "file_format", "orientation", *_RESULT)


def orient_images(
    spark: SparkSession, input_dir: str, *, strip_pixels: int = STRIP_PIXELS
) -> DataFrame:
    """Apply each image's EXIF orientation so that it is upright."""
    contents = read_image_contents(spark, input_dir)
    is_ok = F.col("status") == status.OK
    applied_orientation = F.when(
        is_ok, geometry.effective_orientation(F.col("orientation"))
    )
    return strips.describe_view(contents, strips.upright(), strip_pixels).select(
        "file_id", "status", applied_orientation.alias("orientation"), *_RESULT
    )


def convert_channels(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strip_pixels: int = STRIP_PIXELS,
) -> DataFrame:
    """Convert each image for models that expect RGB channel order and publish as ``rgb_pixels``.

    An image larger than ``strip_pixels`` is stored as multiple rows, ordered by ``strip_no``.
    """
    contents = read_image_contents(spark, input_dir, "project")
    rgb_strips = strips.split_into_strips(
        contents, strips.identity_view(), to_rgb=True, strip_pixels=strip_pixels
    )
    published = stored.publish(
        rgb_strips, f"{resolve_output_dir(spark, output_dir)}/rgb_pixels"
    )
    return published.filter("is_last").select("file_id", "status", *_RESULT)


def tile_images(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    side: int = strips.TILE_SIDE,
    strip_pixels: int = STRIP_PIXELS,
) -> DataFrame:
    """Split each upright image into square tiles, preserving detail that downscaling would lose.

    Tile pixels are published as ``image_tiles``, and decode failures are listed in
    ``rejected_image_tiles``. Solid-colour tiles are flagged so downstream steps can skip them.
    """
    # Each task sorts all of its tiles by status before writing.
    contents = strips.repartition_for_decoding(
        read_image_contents(spark, input_dir, "project"), "file_id"
    )
    tiles = strips.split_into_tiles(contents, strips.upright(), side, strip_pixels)
    tiles = stored.publish_by_status(
        tiles, resolve_output_dir(spark, output_dir), "image_tiles"
    )
    return tiles.select(
        "file_id", "tile_row", "tile_column", "status", *_RESULT, "is_blank"
    )


def cap_image_size(
    spark: SparkSession, input_dir: str, *, max_side: int = MAX_SIDE
) -> DataFrame:
    """Downscale images so the longer side is at most ``max_side``, preserving aspect ratio."""

    def downscale(image: pixels.DecodedImage):
        return pixels.cap(image.pixels, max_side)

    return _transform_input_images(
        spark, input_dir, downscale, DecodeOptions(max_side)
    ).select("file_id", "status", *_RESULT)


def center_crop(
    spark: SparkSession, input_dir: str, *, strip_pixels: int = STRIP_PIXELS
) -> DataFrame:
    """Crop each image to its largest centred square."""
    contents = read_image_contents(spark, input_dir)
    return strips.describe_view(contents, strips.largest_square(), strip_pixels).select(
        "file_id",
        "status",
        geometry.crop_origin(F.col("source_width"), F.col("width")).alias("crop_x"),
        geometry.crop_origin(F.col("source_height"), F.col("height")).alias("crop_y"),
        *_RESULT,
    )


def resize_images(
    spark: SparkSession, input_dir: str, *, side: int = SQUARE_SIDE
) -> DataFrame:
    """Resize each image to a square using bilinear interpolation."""

    def resize(image: pixels.DecodedImage):
        return pixels.resize(image.pixels, side, side)

    resized = _transform_input_images(
        spark, input_dir, resize, DecodeOptions(side, keep_shape=False)
    )
    return resized.select("file_id", "status", *_RESULT)


def preprocess_images(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_side: int = MAX_SIDE,
    square_side: int = SQUARE_SIDE,
    input_side: int = INPUT_SIDE,
) -> DataFrame:
    """Preprocess images into model inputs: orient, downscale, crop to square, resize and crop.

    The pixels are published as ``model_inputs`` for downstream steps.
    """
    preprocessor = pixels.ModelPreprocessor(max_side, square_side, input_side)
    contents = read_image_contents(spark, input_dir, "project")
    preprocessed = transform_images(
        contents, preprocessor, keep_pixels=True, decoding=DecodeOptions(max_side)
    )
    output_path = f"{resolve_output_dir(spark, output_dir)}/model_inputs"
    return stored.publish(preprocessed, output_path).select(
        "file_id", "status", *_RESULT
    )


def preprocess_geometry(
    spark: SparkSession, input_dir: str, *, max_side: int = MAX_SIDE
) -> DataFrame:
    """Compute each catalog image's capped size and crop origin from its metadata alone."""
    width = F.col("width")
    height = F.col("height")
    orientation = F.col("orientation")
    has_valid_size = (width > 0) & (height > 0)
    oriented_width = geometry.oriented_side(width, height, orientation)
    oriented_height = geometry.oriented_side(height, width, orientation)
    side = F.least("capped_width", "capped_height")
    return (
        read_table(spark, input_dir, "image_index")
        .select(
            "image_id",
            F.when(has_valid_size, status.OK)
            .otherwise(status.INVALID_INPUT)
            .alias("status"),
            F.when(
                has_valid_size,
                geometry.capped_side(oriented_width, oriented_height, max_side),
            ).alias("capped_width"),
            F.when(
                has_valid_size,
                geometry.capped_side(oriented_height, oriented_width, max_side),
            ).alias("capped_height"),
        )
        .withColumns(
            {
                "side": side,
                "crop_x": geometry.crop_origin(F.col("capped_width"), side),
                "crop_y": geometry.crop_origin(F.col("capped_height"), side),
            }
        )
    )


def pooled_pixel_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average-pool each image into a feature vector of 147 per-cell channel means."""
    pooled = with_cell_means(read_image_contents(spark, input_dir))
    return pooled.select("file_id", is_readable().alias("is_readable"), "cell_means")
