"""Transforms and statistics for one image, held as a height x width x 3 uint8 BGR array."""

import functools
import hashlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tagloom.functions.geometry import INPUT_SIDE, MAX_SIDE, SQUARE_SIDE

# Tagger features are the means of a 7 x 7 grid of 32 x 32 pixel cells, anchored at the top left.
_GRID_SIZE = 7
_CELL_SIDE = 32
N_CELL_MEANS = 3 * _GRID_SIZE**2

# Maps each EXIF orientation to (mirror first, number of 90-degree anticlockwise rotations).
_ORIENTATION_TRANSFORMS = {
    1: (False, 0),
    2: (True, 0),
    3: (False, 2),
    4: (True, 2),
    5: (True, 1),
    6: (False, 3),
    7: (True, 3),
    8: (False, 1),
}


class PixelSummary(NamedTuple):
    """The dimensions, `checksum` and `corner_mean` of a pixel array."""

    width: int
    height: int
    checksum: str
    corner_mean: float


class DecodedImage(NamedTuple):
    """A decoded image whose EXIF orientation has not yet been applied to the pixels.

    If the image was resized during decoding, ``original`` summarizes the pixels before resizing.
    """

    pixels: np.ndarray
    file_format: str
    orientation: int | None
    original: PixelSummary | None = None


def swap_channels(pixels: np.ndarray) -> np.ndarray:
    """Convert between RGB and BGR channel order."""
    return pixels[:, :, ::-1]


def turn(pixels: np.ndarray, orientation: int | None) -> np.ndarray:
    """Flip and rotate pixels upright according to their EXIF orientation."""
    mirror, n_rotations = _ORIENTATION_TRANSFORMS.get(
        orientation, _ORIENTATION_TRANSFORMS[1]
    )
    return np.rot90(np.fliplr(pixels) if mirror else pixels, n_rotations)


def upright(picture: DecodedImage) -> np.ndarray:
    return turn(picture.pixels, picture.orientation)


def crop(pixels: np.ndarray, width: int, height: int) -> np.ndarray | None:
    """Return the centre crop defined by `geometry.crop_origin`, or None if it does not fit."""
    if height > pixels.shape[0] or width > pixels.shape[1]:
        return None
    top, left = np.array(pixels.shape[:2]) // 2 - np.array([height, width]) // 2
    return pixels[top:, left:][:height, :width]


def crop_to_square(pixels: np.ndarray) -> np.ndarray:
    side = min(pixels.shape[:2])
    return crop(pixels, side, side)


@functools.lru_cache(maxsize=1024)
def _bilinear_taps(old: int, new: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each output position's two source indexes and the upper one's weight out of 2 x new."""
    centres = np.clip((2 * np.arange(new) + 1) * old - new, 0, 2 * new * (old - 1))
    lower_idx, weight = np.divmod(centres, 2 * new)
    return lower_idx, np.minimum(lower_idx + 1, old - 1), weight


def _interpolate_axis(
    values: np.ndarray, axis: int, size: int, dtype: type
) -> np.ndarray:
    """Interpolate linearly along one axis. The result is scaled by 2 x size."""
    lower_idx, upper_idx, weight = _bilinear_taps(values.shape[axis], size)
    # Expanding the weights to whole rows and updating in place gives a 3x speedup.
    weight = (
        weight[:, None, None] if axis == 0 else weight[:, None].repeat(3, 1)
    ).astype(dtype)
    lower, upper = (
        values.take(taps, axis).astype(dtype, copy=False)
        for taps in (lower_idx, upper_idx)
    )
    lower *= 2 * size - weight
    upper *= weight
    lower += upper
    return lower


def resize(pixels: np.ndarray, width: int, height: int) -> np.ndarray:
    """Resize bilinearly at pixel centres, using exact integer maths and rounding once, half up."""
    if pixels.shape[:2] == (height, width):
        return pixels
    scale = 4 * width * height
    dtype = np.uint32 if scale < 2**24 else np.uint64
    sums = _interpolate_axis(
        _interpolate_axis(pixels, 1, width, dtype), 0, height, dtype
    )
    sums += scale // 2
    sums //= scale
    return sums.astype(np.uint8)


def cap(pixels: np.ndarray, max_side: int = MAX_SIDE) -> np.ndarray:
    """Downscale so that the longer side is at most ``max_side``, preserving the aspect ratio."""
    longer_side = max(*pixels.shape[:2], max_side)
    height, width = (
        max(1, side * max_side // longer_side) for side in pixels.shape[:2]
    )
    return resize(pixels, width, height)


@dataclass(frozen=True)
class ModelPreprocessor:
    """Prepares a model input: orient, downscale, crop to a square, resize and centre-crop."""

    max_side: int = MAX_SIDE
    square_side: int = SQUARE_SIDE
    input_side: int = INPUT_SIDE

    def __post_init__(self):
        if self.max_side < 1 or not 1 <= self.input_side <= self.square_side:
            raise ValueError(
                "sizes must be positive, and input_side at most square_side"
            )

    def __call__(self, picture: DecodedImage) -> np.ndarray:
        square = crop_to_square(cap(upright(picture), self.max_side))
        resized = resize(square, self.square_side, self.square_side)
        return crop(resized, self.input_side, self.input_side)


def cell_means(model_input: np.ndarray) -> np.ndarray:
    """Average-pool a model input over the grid, ordered by channel, cell row and cell column."""
    grid_pixels = model_input[: _GRID_SIZE * _CELL_SIDE, : _GRID_SIZE * _CELL_SIDE]
    band_sums = grid_pixels.reshape(_GRID_SIZE, _CELL_SIDE, -1).sum(
        axis=1, dtype=np.uint32
    )
    cell_sums = band_sums.reshape(_GRID_SIZE, _GRID_SIZE, _CELL_SIDE, 3).sum(axis=2)
    return cell_sums.transpose(2, 0, 1).ravel() / _CELL_SIDE**2


def checksum(pixels: np.ndarray) -> str:
    """Return the SHA-256 hex digest of the pixel bytes in row-major order."""
    return hashlib.sha256(np.ascontiguousarray(pixels)).hexdigest()


def corner_mean(pixels: np.ndarray) -> float:
    """Return the top-left quadrant's mean: sensitive to orientation but stable across decoders."""
    height, width, _ = pixels.shape
    return float(pixels[: (height + 1) // 2, : (width + 1) // 2].mean())
