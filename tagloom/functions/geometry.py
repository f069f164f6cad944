"""Column expressions for image dimensions and crop origins, for metadata-only tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model inputs are capped at MAX_SIDE, resized to a SQUARE_SIDE square and cropped to INPUT_SIDE.
MAX_SIDE = 1600
SQUARE_SIDE = 256
INPUT_SIDE = 227

# An (x, y) position or a (width, height) size.
Pair = tuple[Column, Column]


def effective_orientation(orientation: Column) -> Column:
    """Return the EXIF orientation, defaulting to 1 (upright) if it is null or outside 1 to 8."""
    return F.when(orientation.between(1, 8), orientation).otherwise(1)


def oriented_side(side: Column, other_side: Column, orientation: Column) -> Column:
    """Return a side's length after EXIF orientation. Orientations 5 to 8 swap width and height."""
    return F.when(orientation.between(5, 8), other_side).otherwise(side)


def to_source_window(
    origin: Pair, size: Pair, source_size: Pair, orientation: Column
) -> list[Column]:
    """Map a window of the upright image to its left, top, width and height in the stored image.

    ``source_size`` is the size of the image before the orientation is applied.
    """
    x, y = (oriented_side(*pair, orientation) for pair in (origin, origin[::-1]))
    width, height = (oriented_side(*pair, orientation) for pair in (size, size[::-1]))
    left = F.when(orientation.isin(2, 3, 7, 8), source_size[0] - x - width).otherwise(x)
    top = F.when(orientation.isin(3, 4, 6, 7), source_size[1] - y - height).otherwise(y)
    return [left, top, width, height]


def capped_side(side: Column, other_side: Column, max_side: int = MAX_SIDE) -> Column:
    """Return a side's length (at least 1) after downscaling the image to fit ``max_side``."""
    longer_side = F.greatest(side, other_side)
    scaled = F.call_function("div", side.cast("bigint") * max_side, longer_side)
    return (
        F.when(longer_side <= max_side, side)
        .otherwise(F.greatest(scaled, F.lit(1)))
        .cast("int")
    )


def crop_origin(side: Column, crop_size: Column) -> Column:
    """Return a centre crop's offset. Lengths are halved separately, so 227 of 256 starts at 15."""
    return F.shiftright(side, 1) - F.shiftright(crop_size, 1)
