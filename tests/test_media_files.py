import hashlib
import os
import time
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tagloom.functions import pixels
from tagloom.functions.picture_headers import read_header
from tagloom.operators.pictures import transform_images
from tagloom.plans import media_files, pictures_sql
from tagloom.sources import files, stored
from tests import media
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    utc_datetime,
    plan_of,
    sorted_rows,
    session_settings,
)

RGB = media.random_rgb(7, 4)
GREY = RGB[:, :, :1].repeat(3, axis=2)
RGB_16_BIT = (RGB.astype(int) * 256 + 5).astype(">u2")
PALETTE = media.random_rgb(256, 1)[0]
BLOCKS = [[10, 250, 90], [128, 30, 200]]
JPEG_RGB = (
    np.kron(BLOCKS, np.ones((8, 8))).astype(np.uint8)[:, :, None].repeat(3, axis=2)
)
WIDE = media.random_rgb(3200, 1)
TALL = media.random_rgb(11, 1601)

# (file content, format, EXIF orientation, expected RGB values)
READABLE_IMAGES = [
    *((media.png(RGB, media.exif(n, "<>"[n % 2])), "png", n, RGB) for n in range(10)),
    (media.png(RGB, b"II*\0damaged"), "png", None, RGB),
    (media.png(np.dstack([RGB, RGB[:, :, 0]])), "png", None, RGB),
    (media.png(RGB[:, :, 0]), "png", None, GREY),
    (media.png(RGB[:, :, :2]), "png", None, GREY),
    (media.png(RGB_16_BIT), "png", None, RGB),
    (media.png(RGB_16_BIT[:, :, 0]), "png", None, GREY),
    (media.png(RGB_16_BIT[:, :, :2]), "png", None, GREY),
    (media.png(RGB[:, :, 0], palette=PALETTE), "png", None, PALETTE[RGB[:, :, 0]]),
    (media.png(RGB[:1, :1]), "png", None, RGB[:1, :1]),
    (media.png(WIDE), "png", None, WIDE),
    (media.png(TALL, media.exif(6)), "png", 6, TALL),
    (media.bmp(RGB), "bmp", None, RGB),
    (media.grey_jpeg(BLOCKS), "jpeg", None, JPEG_RGB),
    (media.grey_jpeg(BLOCKS, media.exif(8, ">")), "jpeg", 8, JPEG_RGB),
]
# Intentionally malformed files.
UNREADABLE_IMAGES = [
    b"",
    b"<html>not found</html>",
    b"BM",
    media.png(RGB)[:-12],
    media.png(RGB).replace(b"IDATx", b"IDAT?"),
    media.bmp(RGB)[:-1],
    media.grey_jpeg(BLOCKS)[:-3],
]


@pytest.fixture
def gallery(tables):
    contents = [file[0] for file in READABLE_IMAGES] + UNREADABLE_IMAGES
    rows = [
        (file_id, f"_a b/.{file_id} [x]%20:.JPG", c)
        for file_id, c in enumerate(contents)
    ]
    tables.add("image_files", "file_id path content", *rows, project="p")
    return tables


def expected_rows(transform):
    rows = []
    for file_id, (_, file_format, orientation, rgb) in enumerate(READABLE_IMAGES):
        result = transform(rgb[:, :, ::-1], orientation)
        height, width, _ = result.shape
        digest = (
            None
            if file_format == "jpeg"
            else hashlib.sha256(result.tobytes()).hexdigest()
        )
        corner_mean = float(result[: -(-height // 2), : -(-width // 2)].mean())
        rows.append((file_id, "ok", width, height, digest, corner_mean))
    invalid_ids = range(
        len(READABLE_IMAGES), len(READABLE_IMAGES) + len(UNREADABLE_IMAGES)
    )
    return rows + [
        (file_id, "invalid_input", None, None, None, None) for file_id in invalid_ids
    ]


def assert_transformed(result_df, transform):
    columns = "file_id status width height pixel_sha256 corner_mean".split()
    assert_same_rows(sorted_rows(result_df, *columns), expected_rows(transform))


TRANSFORMS = {
    "convert_channels": lambda bgr, _: bgr[:, :, ::-1],
    "cap_image_size": lambda bgr, _: media.reference_cap_size(bgr),
    "resize_images": lambda bgr, _: media.reference_resize(bgr, 256, 256),
    "preprocess_images": media.plain_model_input,
}


@pytest.mark.parametrize("name", TRANSFORMS)
def test_transforms_match_reference_implementations(spark, gallery, name):
    assert_transformed(getattr(media_files, name)(spark, gallery.dir), TRANSFORMS[name])


def test_scan_reads_formats_and_raw_orientations(spark, gallery):
    scanned_df = media_files.scan_images(spark, gallery.dir)
    assert_transformed(scanned_df, lambda bgr, _: bgr)
    headers = [
        row[1:]
        for row in sorted_rows(scanned_df, "file_id", "file_format", "orientation")
    ]
    assert headers == [file[1:3] for file in READABLE_IMAGES] + [(None, None)] * len(
        UNREADABLE_IMAGES
    )


def test_invalid_exif_orientations_default_to_upright(spark, gallery):
    oriented_df = media_files.orient_images(spark, gallery.dir)
    assert_transformed(oriented_df, media.plain_upright)
    orientations = [
        row[1] for row in sorted_rows(oriented_df, "file_id", "orientation")
    ]
    assert orientations[:11] + orientations[-1:] == [
        1,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        1,
        1,
        None,
    ]


def test_center_crop_reports_crop_origin(spark, gallery):
    cropped_df = media_files.center_crop(spark, gallery.dir)
    assert_transformed(cropped_df, lambda bgr, _: media.reference_center_crop(bgr))
    assert {(1, 0), (1600, 0), (0, 795), (None, None)} < set(
        sorted_rows(cropped_df, "crop_x", "crop_y")
    )


def test_preprocessing_stores_pixels_at_configured_sizes(spark, gallery, output_dir):
    media_files.preprocess_images(
        spark, gallery.dir, output_dir, max_side=5, square_side=8, input_side=3
    )
    row = (
        stored.read_published(spark, f"{output_dir}/model_inputs")
        .filter("file_id = 0")
        .first()
    )
    square = media.reference_center_crop(media.reference_cap_size(RGB[:, :, ::-1], 5))
    assert row.pixels == media.reference_resize(square, 8, 8)[3:6, 3:6].tobytes()
    with pytest.raises(ValueError, match="input_side"):
        media_files.preprocess_images(spark, gallery.dir, input_side=300)


def test_decoding_needs_no_intermediate_files_or_shuffle(spark):
    contents = [media.bmp(RGB), media.bmp(RGB[:1]), UNREADABLE_IMAGES[3], None]
    df = spark.createDataFrame(
        list(enumerate(contents)), "file_id bigint, content binary"
    )
    cropped_df = transform_images(
        df, lambda img: pixels.crop(img.pixels, 2, 2), keep_pixels=True
    )
    assert "Exchange" not in plan_of(cropped_df)
    assert not cropped_df.inputFiles()
    assert sorted_rows(cropped_df, "file_id", "status", "pixels") == [
        (0, "ok", RGB[1:3, 2:4, ::-1].tobytes()),
        *((file_id, "invalid_input", None) for file_id in (1, 2, 3)),
    ]


def test_task_retries_do_not_duplicate_or_drop_files(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            time.sleep(1)
            raise ConnectionError("made-up loss of an executor")

    df = spark.range(0, 300, 1, 2).select(
        F.col("id").cast("string").alias("path"), F.lit(media.png(RGB)).alias("content")
    )
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        files.write_files(flaky_df, str(tmp_path / "files"))
        decoded = transform_images(flaky_df, pixels.upright).toArrow()
    names = sorted(map(str, range(300)))
    assert os.listdir(tmp_path) == ["files"]
    assert sorted(os.listdir(tmp_path / "files")) == names
    assert sorted_rows(decoded, "path", "status") == [(name, "ok") for name in names]


def test_convert_channels_stores_rgb_pixels(spark, gallery, output_dir):
    media_files.convert_channels(spark, gallery.dir, output_dir)
    row = (
        stored.read_published(spark, f"{output_dir}/rgb_pixels")
        .filter("file_id = 0")
        .first()
    )
    assert row.pixels == RGB.tobytes()


@settings(deadline=None)
@given(*[st.integers(1, 40)] * 4)
def test_resize_matches_reference_at_any_size(old_width, old_height, width, height):
    image = media.random_rgb(old_width, old_height)
    expected = media.reference_resize(image, width, height)
    assert np.array_equal(pixels.resize(image, width, height), expected)


def test_large_resize_does_not_overflow():
    assert (pixels.resize(np.full((2, 3, 3), 255, np.uint8), 2100, 2100) == 255).all()


def test_read_header_returns_none_for_truncated_files():
    for content in (
        media.png(RGB, media.exif(3)),
        media.grey_jpeg(BLOCKS, media.exif(3)),
    ):
        assert [read_header(content[:end]) for end in range(len(content))] == [
            None
        ] * len(content)


def test_geometry_from_metadata(spark, tables):
    sizes = {
        (4, 3, None): (4, 3, 3, 1, 0),
        (1599, 1599, 9): (1599, 1599, 1599, 0, 0),
        (1601, 1000, 0): (1600, 999, 999, 301, 0),
        (4032, 3024, 6): (1200, 1600, 1200, 0, 200),
        (2**31 - 1, 1, 1): (1600, 1, 1, 800, 0),
        (0, 0, 1): (None,) * 5,
        (5, None, 1): (None,) * 5,
    }
    rows = [(image_id, *size) for image_id, size in enumerate(sizes)]
    tables.add("image_index", "image_id width height orientation", *rows)
    actual = sorted_rows(media_files.preprocess_geometry(spark, tables.dir))
    assert [row[2:] for row in actual] == list(sizes.values())


def test_manifest_lists_empty_hidden_and_nested_files(spark, tables):
    tables.add(
        "image_files",
        "path content modified_at",
        ("top.gz", b"plain", utc_datetime()),
        ("a/_empty", b"", utc_datetime(2) + timedelta(microseconds=999_999)),
        ("a/.é %41?#*", b"x", utc_datetime(2)),
        ("a/new", b"xy", utc_datetime(3)),
        ("a/b/c/d/e", b"x", utc_datetime()),
        ("_temporary/kept", b"x", utc_datetime()),
    )
    manifest_df = media_files.media_manifest(spark, tables.dir)
    assert_matches_sql(manifest_df, tables.dir, pictures_sql.MEDIA_MANIFEST)


def test_manifest_preserves_invalid_and_conflicting_paths(spark, tables):
    paths = [
        "a//b",
        "./c",
        "a",
        "a/b",
        "/d",
        "../e",
        "a/b",
        "_by_key/0",
        "é" * 200,
        "f\0",
        "",
    ]
    rows = [(-i, path, bytes(i)) for i, path in enumerate(paths)]
    tables.add("audio_clips", "clip_id path content", *rows)
    manifest_df = media_files.media_manifest(spark, tables.dir)
    assert sorted_rows(manifest_df, "n_bytes", "path") == list(enumerate(paths))
    assert sorted_rows(manifest_df.filter("folder = 'a'"), "pos", "n_bytes") == [
        (1, 6),
        (2, 3),
    ]
    assert_matches_sql(manifest_df, tables.dir, pictures_sql.MEDIA_MANIFEST)


def test_modification_times_are_set_via_hadoop_and_verified(spark, tmp_path):
    def set_mtime(millis: int):
        df = spark.createDataFrame(
            [(f"file:{tmp_path}/a b", millis)], "uri string, millis long"
        )
        files.set_modification_times(df).collect()

    (tmp_path / "a b").touch()
    set_mtime(1_700_000_000_000)
    assert (tmp_path / "a b").stat().st_mtime == 1_700_000_000
    with pytest.raises(Exception, match="cannot keep the time"):
        set_mtime(-5_000)


def test_directory_can_be_scanned_without_catalog(spark, tmp_path):
    image_dir = tmp_path / "pictures"
    (image_dir / "a/b/c").mkdir(parents=True)
    (image_dir / "a/b/c/_x.bmp").write_bytes(media.bmp(RGB))
    (image_dir / "empty").touch()
    os.utime(image_dir / "empty", (0, utc_datetime(2).timestamp()))
    scanned_df = media_files.scan_images(
        spark, str(tmp_path), picture_dir=str(image_dir)
    )
    assert sorted_rows(scanned_df, "path", "width") == [
        ("a/b/c/_x.bmp", 7),
        ("empty", None),
    ]
    options = {"picture_dir": str(image_dir), "clip_dir": str(image_dir / "a")}
    manifest_df = media_files.media_manifest(spark, str(tmp_path), **options)
    assert sorted_rows(manifest_df)[2:] == [
        ("image", "empty", "", 1, 0, utc_datetime(2))
    ]


def test_files_are_read_from_configured_directory(spark, tables, tmp_path):
    tables.add(
        "image_files", "file_id path", (1, "here.bmp"), (2, "missing.bmp"), content=b""
    )
    (tmp_path / "pictures").mkdir()
    (tmp_path / "pictures/here.bmp").write_bytes(media.bmp(RGB))
    scanned_df = media_files.scan_images(
        spark, tables.dir, picture_dir=str(tmp_path / "pictures")
    )
    assert sorted_rows(scanned_df, "file_id", "status") == [
        (1, "ok"),
        (2, "invalid_input"),
    ]


def test_write_files_rejects_path_traversal_and_existing_directory(spark, tmp_path):
    df = spark.createDataFrame([("../escaped", b"x")], "path string, content binary")
    with pytest.raises(PythonException, match="inside the folder"):
        files.write_files(df, str(tmp_path / "new"))
    assert "escaped" not in os.listdir(tmp_path)
    with pytest.raises(FileExistsError):
        files.write_files(df, str(tmp_path))
