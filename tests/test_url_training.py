from contextlib import nullcontext
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tagloom import tasks
from tagloom.operators import downloads, pictures, stages
from tagloom.plans import url_training
from tagloom.sources import stored, web
from tests import media
from tests.support import utc_datetime, plan_of, recorded_writes, sorted_rows

SHOP = "https://shop.example"
UPLOAD_SCHEMA = "upload_id project url tag_ids added_at"


@pytest.fixture
def shop(tmp_path) -> dict:
    """Return fetch options for a fake shop that serves a local directory and logs each request."""
    site_dir = tmp_path / "site"
    site_dir.mkdir()
    colours = {
        "red": (250, 0, 0),
        "blue": (0, 0, 250),
        "pink": (220, 40, 40),
        "navy": (0, 0, 180),
    }
    for name, rgb in colours.items():
        (site_dir / name).write_bytes(media.png(np.full((2, 2, 3), rgb, np.uint8)))
    (site_dir / "page").write_text("<html>")

    def fake_get(url, headers, timeout):
        with open(tmp_path / "requests", "a") as log:
            print(url, file=log)
        if not url.startswith(SHOP):
            raise ConnectionError(url)
        assert headers["referer"] == f"{SHOP}/"
        file = Path(f"{site_dir}{headers['path']}")
        return (200, file.read_bytes()) if file.exists() else (404, b"")

    return {
        "transport": lambda: nullcontext(fake_get),
        "policy": web.FetchPolicy(max_attempts=1),
    }


def test_downloads_each_image_once_with_per_url_headers(
    spark, tables, shop, output_dir, tmp_path
):
    urls = [f"{SHOP}/red", f"{SHOP}/page", f"{SHOP}/x?y=/z", "no url", None]
    uploads = [(n, "p", url, None, utc_datetime()) for n, url in enumerate(urls)]
    tables.add(
        "training_images",
        UPLOAD_SCHEMA,
        *uploads,
        (9, "q", urls[0], None, utc_datetime()),
    )
    size = (tmp_path / "site/red").stat().st_size
    for _ in range(2):
        report_df = url_training.download_training_images(
            spark, tables.dir, output_dir, **shop
        )
        assert sorted_rows(report_df.drop("url", "sha256", "referer_header")) == [
            ("p", "backend_error", None, None, None),
            ("p", "backend_error", None, "shop.example", "/x?y=/z"),
            ("p", "invalid_input", None, "shop.example", "/page"),
            ("p", "ok", size, "shop.example", "/red"),
            ("q", "ok", size, "shop.example", "/red"),
        ]
    requests = (tmp_path / "requests").read_text().splitlines()
    assert [requests.count(url) for url in urls] == [1, 2, 2, 2, 0]
    assert (
        stored.read_published(spark, f"{output_dir}/rejected_example_pictures").count()
        == 3
    )


def test_downloads_and_validates_in_one_python_pass(spark, shop, output_dir, tmp_path):
    # Create two corrupt files: one truncated, and one full-length but undecodable.
    valid_png = (tmp_path / "site/red").read_bytes()
    (tmp_path / "site/cut").write_bytes(valid_png[:-12])
    (tmp_path / "site/garbled").write_bytes(valid_png.replace(b"IDATx", b"IDAT\xff"))
    names = "cut", "garbled", "red"
    urls_df = spark.createDataFrame(
        [(f"{SHOP}/{name}",) for name in names], "url string"
    )
    with recorded_writes() as written_dfs:
        downloads_df = downloads.download_images(urls_df, output_dir, **shop)
    assert [plan_of(df).count("MapInArrow") for df in written_dfs] == [1]
    assert sorted_rows(downloads_df, "url", "status", "content") == [
        (f"{SHOP}/cut", "invalid_input", None),
        (f"{SHOP}/garbled", "invalid_input", None),
        (f"{SHOP}/red", "ok", valid_png),
    ]


def test_trains_from_search_results_and_tags_new_urls(spark, tables, shop, output_dir):
    indexed_images = (1, "red", f"{SHOP}/red"), (2, "red", f"{SHOP}/gone")
    tables.add("image_index", "image_id title url", *indexed_images, image_type="photo")
    tables.add(
        "search_queries", "query_id project tag_name query", (1, "p", "warm", "red")
    )
    tables.add(
        "project_tags", "tag_id tag_name", ("c", "cold"), ("l", "late"), project="p"
    )
    tables.add("model_iterations", "iteration_id project is_default", (7, "p", True))
    later_uploads = [
        ("p", "pink"),
        ("p", "navy"),
        ("p", "gone"),
        ("p", "page"),
        ("q", "red"),
    ]
    tables.add(
        "training_images",
        UPLOAD_SCHEMA,
        (9, "p", f"{SHOP}/blue", ["c", "unknown"], utc_datetime(2)),
        *(
            (n, project, f"{SHOP}/{name}", ["l"], utc_datetime(3))
            for n, (project, name) in enumerate(later_uploads)
        ),
    )
    predictions = sorted_rows(
        url_training.train_from_urls(spark, tables.dir, output_dir, **shop)
    )
    assert [
        (*row[2:5], row[5] and list(map(round, row[5]))) for row in predictions
    ] == [
        ("backend_error", True, None, None),
        ("ok", False, ["cold", "warm"], [1, 0]),
        ("invalid_input", False, None, None),
        ("ok", False, ["cold", "warm"], [0, 1]),
        ("no_model", False, None, None),
    ]
    assert spark.read.parquet(f"{output_dir}/training_set").count() == 3
    rejected_df = stored.read_published(spark, f"{output_dir}/rejected_example_urls")
    assert sorted_rows(rejected_df, "url") == [(f"{SHOP}/gone",)]
    iterations_df = stored.read_published(spark, f"{output_dir}/model_iterations")
    assert sorted_rows(iterations_df, "iteration_id", "is_default") == [
        (7, False),
        (8, True),
    ]


def test_pools_only_downloaded_images_that_need_tagging(
    spark, tables, shop, output_dir, monkeypatch
):
    def record_and_pool(files_df):
        pooled_urls.extend(sorted_rows(files_df, "url"))
        return pictures.with_cell_means(files_df)

    uploads = (
        (1, f"{SHOP}/red", utc_datetime(1)),
        (2, f"{SHOP}/blue", utc_datetime(3)),
        (3, f"{SHOP}/gone", utc_datetime(3)),
    )
    tables.add("training_images", "upload_id url added_at", *uploads, project="p")
    url_training.download_training_images(spark, tables.dir, output_dir, **shop)
    pooled_urls = []
    monkeypatch.setattr(url_training, "with_cell_means", record_and_pool)
    tagged_df = url_training.tag_later_uploads(spark, tables.dir, output_dir, **shop)
    assert pooled_urls == [(f"{SHOP}/blue",)]
    assert sorted_rows(tagged_df, "status") == [("backend_error",), ("no_model",)]


@pytest.mark.parametrize(("n_bytes", "lengths"), [(10, [20]), (2**20, [4] * 5)])
def test_responses_are_batched_by_size(spark, monkeypatch, n_bytes, lengths):
    def map_batches_on_driver(df, function, schema):
        batches.extend(function(df.toArrow().combine_chunks().to_batches()))
        return spark.createDataFrame([], schema)

    def fake_get(url, headers, timeout):
        return 200, url.encode().ljust(n_bytes)

    batches = []
    monkeypatch.setattr(tasks, "map_batches", map_batches_on_driver)
    urls_df = spark.range(20).selectExpr("string(id) AS url")
    web.fetch(
        urls_df, web.build_header_map({}), transport=lambda: nullcontext(fake_get)
    )
    assert list(map(len, batches)) == lengths
    responses = sorted_rows(pa.Table.from_batches(batches), "url", "content")
    assert all(content.strip() == url.encode() for url, content in responses)


def test_store_examples_passes_rows_through_unchanged(spark, tables, output_dir):
    rows = [("p", None, "a", 1), ("p", "u", "a", 2), ("p", "u", "a", 2)]
    hits_df = spark.createDataFrame(
        rows, "project string, url string, tag_name string, pos int"
    )
    stage = stages.StoreExamples(inputDir=tables.dir, outputDir=output_dir)
    assert sorted_rows(stage.transform(stage.transform(hits_df))) == rows
    assert sorted_rows(spark.read.parquet(f"{output_dir}/training_set"), "url") == [
        ("u",)
    ]
