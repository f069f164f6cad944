"""Process arbitrarily large images at full resolution, one pixel window at a time.

Each image row is exploded into windows with a bounded pixel count, which are decoded, oriented and
reduced one by one. There is no shuffle, so an image's windows are processed consecutively by one
task, in row-major order. Most images fit in a single window.

A *view* selects the pixels to process: an orientation to apply, followed by a crop rectangle.
"""

import hashlib
import itertools
from contextlib import nullcontext

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions import geometry, pixels, status
from tagloom.sources.pictures import (
    STRIP_PIXELS,
    decode_window,
    with_image_metadata,
    read_header_dimensions,
)
from tagloom.tasks import estimate_num_tasks, map_rows, map_rows_with_resource

TILE_SIDE = 256
PIXELS_PER_TASK = 32_000_000

# A decoded window is a single binary value, which Spark limits to 2 GB.
_MAX_WINDOW_PIXELS = 500_000_000
_TILES_PER_WINDOW = 4_096
_WINDOW = ["_view", "_window", "_decoded"]
_STRIP = """strip_no int, width int, height int, pixel_sha256 string, corner_mean double,
    pixels binary"""
_TILE = """tile_row int, tile_column int, width int, height int, pixel_sha256 string,
    corner_mean double, is_blank boolean, pixels binary"""


def _numbers(**fields: Column | int) -> Column:
    return F.struct(
        *(F.lit(value).cast("int").alias(name) for name, value in fields.items())
    )


def identity_view() -> Column:
    """Return a view of the full image in its stored orientation."""
    return _numbers(
        turn=1, x=0, y=0, width=F.col("source_width"), height=F.col("source_height")
    )


def upright() -> Column:
    """Return a view of the full image with its EXIF orientation applied."""
    orientation = geometry.effective_orientation(F.col("orientation"))
    source_size = F.col("source_width"), F.col("source_height")
    width, height = (
        geometry.oriented_side(*dims, orientation)
        for dims in (source_size, source_size[::-1])
    )
    return _numbers(turn=orientation, x=0, y=0, width=width, height=height)


def largest_square() -> Column:
    """Return a view of the largest square centre crop, in the stored orientation."""
    source_size = F.col("source_width"), F.col("source_height")
    side = F.least(*source_size)
    x, y = (geometry.crop_origin(length, side) for length in source_size)
    return _numbers(turn=1, x=x, y=y, width=side, height=side)


def repartition_for_decoding(files: DataFrame, key: str) -> DataFrame:
    """Repartition files by a unique key, for work that holds all of a task's pixels in memory."""
    dimensions = read_header_dimensions(files.sparkSession, F.col("content"))
    image_sizes = files.select(F.inline(F.array(dimensions)))
    # An image is never split across tasks, so cap the pixel count that its header declares.
    n_pixels = F.least(
        F.expr("coalesce(bigint(width) * height, 0)"), F.lit(PIXELS_PER_TASK)
    )
    return files.repartition(
        estimate_num_tasks(image_sizes, n_pixels, PIXELS_PER_TASK), key
    )


def _decode_windows(
    files: DataFrame, view: Column, alignment: int, max_pixels: int
) -> DataFrame:
    """Return one row per decoded window of each view, or a single row for an invalid image.

    Windows start at multiples of ``alignment`` and are as wide as ``max_pixels`` allows.
    """
    if (
        min(alignment, max_pixels) < 1
        or max(alignment**2, max_pixels) > _MAX_WINDOW_PIXELS
    ):
        raise ValueError(
            f"a strip or tile must have from 1 to {_MAX_WINDOW_PIXELS:,} pixels"
        )

    def explode_offsets(length: Column, step: Column) -> Column:
        return F.explode_outer(F.sequence(F.lit(0), length - 1, step.cast("int")))

    view_col = F.col("_view")
    x = F.col("_x")
    y = F.col("_y")
    x_stride = F.least(
        view_col.width, F.lit(max(1, max_pixels // alignment**2) * alignment)
    )
    y_stride = (
        F.greatest(F.floor(max_pixels / x_stride / alignment), F.lit(1)) * alignment
    )
    width = F.least(x_stride, view_col.width - x)
    height = F.least(y_stride, view_col.height - y)
    source_size = F.col("source_width"), F.col("source_height")
    source_window = geometry.to_source_window(
        (view_col.x + x, view_col.y + y), (width, height), source_size, view_col.turn
    )
    is_last = (x + width == view_col.width) & (y + height == view_col.height)
    columns = {
        "is_last": F.coalesce(is_last, F.lit(True)),
        "_window": _numbers(x=x, y=y, width=width, height=height),
        "_decoded": decode_window(files.sparkSession, F.col("content"), source_window),
    }
    return (
        with_image_metadata(files)
        .withColumn("_view", view)
        .withColumn("_y", explode_offsets(view_col.height, y_stride))
        .withColumn("_x", explode_offsets(view_col.width, x_stride))
        .withColumns(columns)
        .drop("content", "_x", "_y")
    )


def _orient_window(view: dict, window: dict, decoded: bytes) -> np.ndarray:
    stored_width = window["height" if view["turn"] >= 5 else "width"]
    return pixels.turn(
        np.frombuffer(decoded, np.uint8).reshape(-1, stored_width, 3), view["turn"]
    )


def _with_status(df: DataFrame) -> DataFrame:
    """Add ``status``, and null the checksum of JPEG files because their pixels vary by decoder."""
    status_col = F.when(F.isnull("width"), status.INVALID_INPUT).otherwise(status.OK)
    checksum = F.when(F.col("file_format") != "jpeg", F.col("pixel_sha256"))
    return df.withColumns({"status": status_col, "pixel_sha256": checksum})


class _StripAccumulator:
    """Consumes strips in order and emits each image's checksum and corner mean on its last strip."""

    def __init__(self, to_rgb: bool, keep_pixels: bool):
        self._to_rgb = to_rgb
        self._keep_pixels = keep_pixels
        self._begin()

    def _begin(self) -> None:
        self._numbers, self._digest = itertools.count(), hashlib.sha256()
        self._corner_sum, self._is_whole = 0, True

    def __call__(self, view: dict, window: dict, decoded: bytes | None) -> tuple:
        x, y = window["x"], window["y"]
        if not x and not y:
            self._begin()
        strip_no = next(self._numbers)
        self._is_whole &= decoded is not None
        if not self._is_whole:
            return strip_no, None, None, None, None, None
        strip = _orient_window(view, window, decoded)
        strip = np.ascontiguousarray(
            pixels.swap_channels(strip) if self._to_rgb else strip
        )
        self._digest.update(strip)
        view_size = view["width"], view["height"]
        corner_width, corner_height = ((side + 1) // 2 for side in view_size)
        corner_pixels = strip[: max(corner_height - y, 0), : max(corner_width - x, 0)]
        self._corner_sum += int(corner_pixels.sum(dtype=np.uint64))
        summary = None, None
        if (x + window["width"], y + window["height"]) == view_size:
            corner_mean = self._corner_sum / (3 * corner_width * corner_height)
            summary = self._digest.hexdigest(), corner_mean
        return (
            strip_no,
            *view_size,
            *summary,
            strip.tobytes() if self._keep_pixels else None,
        )


def split_into_strips(
    files: DataFrame,
    view: Column,
    *,
    to_rgb: bool = False,
    keep_pixels: bool = True,
    strip_pixels: int = STRIP_PIXELS,
) -> DataFrame:
    """Replace ``content`` with the ``pixels`` of a view, one row per strip.

    Concatenating the strips in ``strip_no`` order gives the view's BGR or RGB bytes in row-major
    order. Each row has the view's ``width`` and ``height``. Every file has a row flagged
    ``is_last``, which holds the ``status``, ``pixel_sha256`` and ``corner_mean`` of the whole view.
    """

    def open_accumulator():
        return nullcontext(_StripAccumulator(to_rgb, keep_pixels))

    windows = _decode_windows(files, view, 1, strip_pixels)
    return _with_status(
        map_rows_with_resource(windows, _WINDOW, open_accumulator, _STRIP)
    )


def describe_view(
    files: DataFrame, view: Column, strip_pixels: int = STRIP_PIXELS
) -> DataFrame:
    """Replace ``content`` with ``status`` and the dimensions and checksums of a view."""
    strips = split_into_strips(
        files, view, keep_pixels=False, strip_pixels=strip_pixels
    )
    return strips.filter("is_last").drop("strip_no", "is_last", "pixels")


def _describe_tile(tile: np.ndarray) -> dict:
    tile = np.ascontiguousarray(tile)
    return {
        "width": tile.shape[1],
        "height": tile.shape[0],
        "pixel_sha256": pixels.checksum(tile),
        "corner_mean": pixels.corner_mean(tile),
        "is_blank": bool((tile == tile[0, 0]).all()),
        "pixels": tile.tobytes(),
    }


def split_into_tiles(
    files: DataFrame,
    view: Column,
    side: int = TILE_SIDE,
    strip_pixels: int = STRIP_PIXELS,
) -> DataFrame:
    """Replace ``content`` with a view's square tiles, indexed by ``tile_row`` and ``tile_column``.

    Each tile has its BGR ``pixels``, dimensions and checksums, and ``is_blank`` is true if it is a
    single colour. Tiles on the right and bottom edges may be smaller. ``status`` flags tiles that
    cannot be decoded. An invalid or truncated image yields one such row, with null tile indices.
    """

    def split_window(
        image_view: dict, window: dict, decoded: bytes | None
    ) -> tuple | None:
        if window["x"] is None:
            return None
        oriented = _orient_window(image_view, window, decoded) if decoded else None
        tiles = []
        for y in range(0, window["height"], side):
            for x in range(0, window["width"], side):
                tile = (
                    _describe_tile(oriented[y : y + side, x : x + side])
                    if decoded
                    else {}
                )
                row = (window["y"] + y) // side
                column = (window["x"] + x) // side
                tiles.append(tile | {"tile_row": row, "tile_column": column})
        return (tiles,)

    windows = _decode_windows(
        files, view, side, min(strip_pixels, _TILES_PER_WINDOW * side**2)
    )
    tiled = map_rows(
        windows.drop("is_last"), _WINDOW, split_window, f"_tiles array<struct<{_TILE}>>"
    )
    return _with_status(tiled.select("*", F.inline_outer("_tiles")).drop("_tiles"))
