"""Transforms, metadata and feature extraction for a column of image files."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions import pixels, status
from tagloom.functions.geometry import INPUT_SIDE
from tagloom.functions.pixels import DecodedImage
from tagloom.sources.pictures import DecodeOptions, map_images
from tagloom.tasks import map_rows

# Returns the transformed pixels, or None if the transform does not apply to the image.
ImageTransform = Callable[[DecodedImage], np.ndarray | None]

_TRANSFORMED_SCHEMA = """
    file_format string, orientation int, source_width int, source_height int,
    width int, height int, pixel_sha256 string, corner_mean double, pixels binary"""


def _with_status(df: DataFrame) -> DataFrame:
    status_col = F.when(F.isnull("width"), status.INVALID_INPUT).otherwise(status.OK)
    return df.withColumn("status", status_col)


def describe_images(
    files: DataFrame, strip_pixels: int = DecodeOptions.strip_pixels
) -> DataFrame:
    """Extract metadata like `transform_images`, but with no transform and for images of any size."""

    def extract_metadata(image: DecodedImage) -> tuple:
        pixel_array = image.pixels
        width, height, checksum, corner_mean = image.original or pixels.PixelSummary(
            pixel_array.shape[1],
            pixel_array.shape[0],
            pixels.checksum(pixel_array),
            pixels.corner_mean(pixel_array),
        )
        checksum = None if image.file_format == "jpeg" else checksum
        return (
            image.file_format,
            image.orientation,
            width,
            height,
            checksum,
            corner_mean,
        )

    schema = """file_format string, orientation int, width int, height int, pixel_sha256 string,
        corner_mean double"""
    decoding = DecodeOptions(side=1, strip_pixels=strip_pixels)
    return _with_status(map_images(files, extract_metadata, schema, decoding))


def transform_images(
    files: DataFrame,
    transform: ImageTransform,
    keep_pixels: bool = False,
    decoding: DecodeOptions = DecodeOptions(side=0),
) -> DataFrame:
    """Replace ``content`` with a ``status`` and the size and checksums of the transformed image.

    With ``keep_pixels``, the result also includes ``pixels``: BGR bytes, top row first.
    ``pixel_sha256`` is null for JPEG files because their pixels differ between decoders.
    """

    def apply_transform(image: DecodedImage) -> tuple | None:
        transformed = transform(image)
        if transformed is None:
            return None
        return (
            image.file_format,
            image.orientation,
            *(image.original or image.pixels.shape[1::-1])[:2],
            transformed.shape[1],
            transformed.shape[0],
            None if image.file_format == "jpeg" else pixels.checksum(transformed),
            pixels.corner_mean(transformed),
            transformed.tobytes() if keep_pixels else None,
        )

    result = _with_status(
        map_images(files, apply_transform, _TRANSFORMED_SCHEMA, decoding)
    )
    return result if keep_pixels else result.drop("pixels")


def with_cell_means(files: DataFrame) -> DataFrame:
    """Replace ``content`` with the ``cell_means`` of the preprocessed image; null if unreadable."""
    preprocess = pixels.ModelPreprocessor()

    def compute_cell_means(image: DecodedImage) -> tuple:
        return (pixels.cell_means(preprocess(image)),)

    return map_images(files, compute_cell_means, "cell_means array<double>")


def pool_model_inputs(model_inputs: DataFrame) -> DataFrame:
    """Compute ``cell_means`` from already preprocessed ``pixels``, without decoding again."""

    def compute_cell_means(pixel_bytes: bytes | None) -> tuple | None:
        if pixel_bytes is None:
            return None
        shape = INPUT_SIDE, INPUT_SIDE, 3
        return (pixels.cell_means(np.frombuffer(pixel_bytes, np.uint8).reshape(shape)),)

    return map_rows(
        model_inputs, ["pixels"], compute_cell_means, "cell_means array<double>"
    )


def is_readable() -> Column:
    return F.isnotnull("cell_means")
