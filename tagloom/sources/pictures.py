"""Decode a column of image files and process each image in the same task.

The JVM's image readers decode the bytes and pass the pixels directly to Python. This is a lazy
map over the rows: pixels, which are many times larger than the files, are not stored or shuffled.
"""

import dataclasses
import struct
from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from tagloom.functions.geometry import MAX_SIDE
from tagloom.functions.picture_headers import read_header
from tagloom.functions.pixels import DecodedImage, PixelSummary
from tagloom.sources.jvm import call_java
from tagloom.tasks import (
    RowFunction,
    BatchFunction,
    to_batch_function,
    map_rows,
    map_batches_with_resource,
)

STRIP_PIXELS = 32_000_000
MAX_PIXELS = 180_000_000

_HEADER = struct.Struct(">iii32sq")


@dataclasses.dataclass(frozen=True)
class DecodeOptions:
    """Options for images larger than ``strip_pixels``, which are decoded strip by strip.

    If ``side`` is nonzero, the image is resized during decoding, so its original size does not
    matter. The result exactly matches `pixels.cap`, or a square `pixels.resize` if ``keep_shape``
    is false, so this suits pipelines that start with that step. If ``side`` is 0, all pixels are
    kept and images larger than ``max_pixels`` are treated as unreadable.
    """

    side: int = MAX_SIDE
    keep_shape: bool = True
    strip_pixels: int = STRIP_PIXELS
    max_pixels: int = MAX_PIXELS

    def __post_init__(self):
        if (
            self.side < 0
            or self.strip_pixels < 1
            or not 0 < self.max_pixels <= 700_000_000
        ):
            raise ValueError(
                "sizes must be positive, and a row holds 700 million pixels at most"
            )


def _parse_decoded_image(
    content: bytes | None, decoded: bytes | None
) -> DecodedImage | None:
    header = read_header(content) if decoded else None
    if header is None:
        return None
    row_width, width, height, digest, corner_sum = _HEADER.unpack_from(decoded)
    pixels = np.frombuffer(decoded, np.uint8, offset=_HEADER.size).reshape(
        -1, row_width, 3
    )
    if pixels.shape[:2] == (height, width):
        return DecodedImage(pixels, *header)
    corner_mean = corner_sum / (3 * ((width + 1) // 2) * ((height + 1) // 2))
    return DecodedImage(
        pixels, *header, PixelSummary(width, height, digest.hex(), corner_mean)
    )


def decode(
    spark: SparkSession, content: Column, decoding: DecodeOptions = DecodeOptions()
) -> Column:
    option_cols = map(F.lit, dataclasses.astuple(decoding))
    return call_java(spark, "DecodePicture", BinaryType(), content, *option_cols)


def decode_window(
    spark: SparkSession, content: Column, window: Sequence[Column]
) -> Column:
    """Decode a (left, top, width, height) region to BGR bytes; null if it is unreadable."""
    bounds = F.struct(*(bound.cast("int") for bound in window))
    return call_java(spark, "DecodePicture", BinaryType(), content, bounds)


def read_header_dimensions(spark: SparkSession, content: Column) -> Column:
    """Read ``width`` and ``height`` from the image header; null if it is missing or unreadable."""
    return call_java(
        spark, "DecodePicture", StructType.fromDDL("width int, height int"), content
    )


def with_image_metadata(files_df: DataFrame) -> DataFrame:
    """Add ``file_format``, ``orientation``, ``source_width`` and ``source_height`` from the header.

    Pixels are not decoded. These columns and ``content`` are set to null unless the content is a
    complete JPEG, PNG or BMP.
    """

    def extract_metadata(content: bytes | None, size: dict | None) -> tuple | None:
        header = read_header(content) if size else None
        return header and (content, *header, size["width"], size["height"])

    size = read_header_dimensions(files_df.sparkSession, F.col("content"))
    output_schema = """content binary, file_format string, orientation int, source_width int,
        source_height int"""
    return map_rows(
        files_df.withColumn("_size", size),
        ["content", "_size"],
        extract_metadata,
        output_schema,
    )


def map_image_batches(
    files_df: DataFrame,
    batch_fn_factory: Callable[[], BatchFunction],
    output_schema: str,
    input_cols: Sequence[str] = (),
    decoding: DecodeOptions = DecodeOptions(),
) -> DataFrame:
    """Like `map_images`, but apply a function to batches of ``(image, *input_cols)`` rows.

    Each task creates its own function with ``batch_fn_factory``, so the function can hold a model.
    """

    def open_batch_fn():
        batch_fn = batch_fn_factory()

        def process_batch(rows: list[tuple]) -> Iterable[tuple | None]:
            image_rows = [(_parse_decoded_image(*row[:2]), *row[2:]) for row in rows]
            results = iter(batch_fn([row for row in image_rows if row[0]]))
            return [row[0] and next(results) for row in image_rows]

        return nullcontext(process_batch)

    decoded = decode(files_df.sparkSession, F.col("content"), decoding)
    decoded_df = files_df.withColumn("_decoded", decoded)
    columns = ["content", "_decoded", *input_cols]
    return map_batches_with_resource(
        decoded_df, columns, open_batch_fn, output_schema, rows_at_once=32
    )


def map_images(
    files_df: DataFrame,
    image_fn: RowFunction,
    output_schema: str,
    decoding: DecodeOptions = DecodeOptions(),
) -> DataFrame:
    """Replace ``content`` with the output columns of ``image_fn(image)``, keeping other columns.

    The output columns are null unless the content is a complete JPEG, PNG or BMP.
    """
    return map_image_batches(
        files_df, lambda: to_batch_function(image_fn), output_schema, decoding=decoding
    )
