"""Tests for decoding large images in strips."""

import hashlib

import numpy as np
import pytest

from tagloom.functions import pixels
from tagloom.operators import strips
from tagloom.operators.pictures import describe_images, transform_images
from tagloom.plans import media_files
from tagloom.sources import stored
from tagloom.sources.pictures import DecodeOptions
from tests import media
from tests.support import (
    assert_same_rows,
    load,
    plan_of,
    recorded_task_counts,
    sorted_rows,
)

TRANSFORMS = {
    "all pixels": (pixels.upright, {"side": 0}),
    "capped": (lambda image: pixels.cap(image.pixels, 23), {"side": 23}),
    "turned and prepared": (pixels.ModelPreprocessor(40, 32, 27), {"side": 40}),
    "resized": (
        lambda image: pixels.resize(image.pixels, 64, 64),
        {"side": 64, "keep_shape": False},
    ),
}


@pytest.fixture(scope="module")
def files(spark, small_dir):
    """Return the smaller sample images in every format and orientation, plus corrupt files."""
    rows = sorted_rows(load(small_dir, "image_files"), "file_id", "content")
    files_df = spark.createDataFrame(rows, "file_id long, content binary")
    heights = sorted_rows(describe_images(files_df), "file_id", "height")
    return files_df.filter(
        files_df.file_id.isin([n for n, height in heights if (height or 0) < 200])
    )


@pytest.mark.parametrize("name", TRANSFORMS)
def test_strip_decode_pixels_match_full_decode(files, name):
    transform, downscale_options = TRANSFORMS[name]
    strip_decoded_df = transform_images(
        files, transform, True, DecodeOptions(strip_pixels=1_500, **downscale_options)
    )
    assert sorted_rows(strip_decoded_df) == sorted_rows(
        transform_images(files, transform, keep_pixels=True)
    )


def test_strip_decode_checksums_match_full_decode(files):
    expected = describe_images(files).toArrow()
    assert set(expected["file_format"].to_pylist()) >= {"jpeg", "png", "bmp"}
    assert_same_rows(
        sorted_rows(describe_images(files, strip_pixels=1_500)), sorted_rows(expected)
    )


@pytest.mark.parametrize(
    ("view", "edit"),
    [
        (strips.upright, pixels.upright),
        (strips.largest_square, lambda image: pixels.crop_to_square(image.pixels)),
    ],
)
def test_strip_views_match_full_decode_transforms(files, view, edit):
    columns = "file_id", "status", "width", "height", "pixel_sha256", "corner_mean"
    metadata_df = strips.describe_view(files, view(), strip_pixels=1_500)
    assert "Exchange" not in plan_of(metadata_df)
    assert sorted_rows(metadata_df, *columns) == sorted_rows(
        transform_images(files, edit), *columns
    )


def test_partial_row_strips_reassemble_into_original_image(spark, tables, output_dir):
    rgb = np.random.default_rng(0).integers(0, 256, (5, 11, 3), np.uint8)
    rows = (1, "a", media.png(rgb)), (2, "b", media.bmp(rgb)), (3, "c", None)
    tables.add("image_files", "file_id path content", *rows)
    converted_df = media_files.convert_channels(
        spark, tables.dir, output_dir, strip_pixels=4
    )
    expected = "ok", 11, 5, hashlib.sha256(rgb).hexdigest(), rgb[:3, :6].mean()
    assert sorted_rows(converted_df) == [
        (1, *expected),
        (2, *expected),
        (3, "invalid_input", *[None] * 4),
    ]
    published_df = stored.read_published(spark, f"{output_dir}/rgb_pixels").filter(
        "status = 'ok'"
    )
    chunks = [
        chunk
        for *_, chunk in sorted_rows(published_df, "file_id", "strip_no", "pixels")
    ]
    assert b"".join(chunks) == rgb.tobytes() * 2 and max(map(len, chunks)) == 3 * 4


def test_strip_decode_marks_truncated_images_invalid(spark):
    bmp, png = (
        encode(np.zeros((8, 3, 3), np.uint8)) for encode in (media.bmp, media.png)
    )
    # Synthetic files: a truncated BMP with its header size patched to match, and a PNG with data
    # for only half its rows.
    truncated_bmp = bmp[:2] + (len(bmp) - 20).to_bytes(4, "little") + bmp[6:-20]
    truncated_png = png[:33] + media.png(np.zeros((4, 3, 3), np.uint8))[33:]
    rows = [(1, truncated_bmp), (2, truncated_png), (3, bmp)]
    files_df = spark.createDataFrame(rows, "id int, content binary").coalesce(1)
    metadata_df = strips.describe_view(
        files_df, strips.identity_view(), strip_pixels=16
    )
    invalid = "invalid_input"
    assert sorted_rows(metadata_df, "id", "status") == [
        (1, invalid),
        (2, invalid),
        (3, "ok"),
    ]
    tiles_df = strips.split_into_tiles(
        files_df, strips.identity_view(), 4, strip_pixels=16
    )
    expected = [
        (1, None, invalid),
        (2, 0, invalid),
        (2, 1, invalid),
        (3, 0, "ok"),
        (3, 1, "ok"),
    ]
    assert sorted_rows(tiles_df, "id", "tile_row", "status") == expected


@pytest.mark.parametrize("strip_pixels", [40, 10_000])
def test_all_exif_orientations_produce_same_tiles(
    spark, tables, output_dir, strip_pixels
):
    rgb = np.random.default_rng(1).integers(0, 256, (10, 13, 3), np.uint8)
    rgb[4:8, 8:12] = 1, 2, 3
    transposed = rgb.transpose(1, 0, 2)
    raw_images = [rgb, rgb[:, ::-1], rgb[::-1, ::-1], rgb[::-1]]
    raw_images += [
        transposed,
        transposed[::-1],
        transposed[::-1, ::-1],
        transposed[:, ::-1],
    ]
    files = [
        (n, media.png(image, media.exif(n))) for n, image in enumerate(raw_images, 1)
    ]
    tables.add(
        "image_files", "file_id content", *files, (9, b""), (10, files[0][1][:-20])
    )
    options = {"side": 4, "strip_pixels": strip_pixels}
    tiles_df = media_files.tile_images(spark, tables.dir, output_dir, **options)
    expected = [
        (
            file_id,
            y // 4,
            x // 4,
            rgb[y : y + 4, x : x + 4, ::-1].tobytes(),
            (y, x) == (4, 8),
        )
        for file_id, _ in files
        for y in range(0, 10, 4)
        for x in range(0, 13, 4)
    ]
    published_df = stored.read_published(spark, f"{output_dir}/image_tiles")
    key_columns = "file_id", "tile_row", "tile_column"
    assert sorted_rows(published_df, *key_columns, "pixels", "is_blank") == expected
    assert sorted_rows(tiles_df.filter("status != 'ok'"), *key_columns) == [
        (9, None, None),
        (10, None, None),
    ]


def test_tiling_task_count_scales_with_pixel_count(spark, tables, monkeypatch):
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    ids = range(2 * n_tasks)
    content = media.png(np.zeros((20, 30, 3), np.uint8))
    tables.add("image_files", "file_id", *zip(ids), content=content)
    monkeypatch.setattr(strips, "PIXELS_PER_TASK", 2 * 20 * 30)
    with recorded_task_counts(spark) as task_counts:
        tiles_df = media_files.tile_images(spark, tables.dir)
    assert max(task_counts) == n_tasks
    assert sorted_rows(tiles_df, "file_id", "width", "height") == [
        (n, 30, 20) for n in ids
    ]


def test_orients_and_downscales_image_too_large_for_full_decode(spark, tables):
    grey = np.broadcast_to(np.uint8(77), (9_100, 20_000))
    tables.add(
        "image_files", "file_id path content", (1, "a", media.png(grey, media.exif(6)))
    )
    digest = hashlib.sha256()
    for _ in range(20_000):
        digest.update(bytes([77]) * 9_100 * 3)
    oriented_df = media_files.orient_images(spark, tables.dir)
    assert sorted_rows(oriented_df) == [
        (1, "ok", 6, 9_100, 20_000, digest.hexdigest(), 77.0)
    ]
    checksum = hashlib.sha256(bytes([77]) * 1_600 * 728 * 3).hexdigest()
    downscaled_df = media_files.cap_image_size(spark, tables.dir)
    assert sorted_rows(downscaled_df) == [(1, "ok", 1_600, 728, checksum, 77.0)]
