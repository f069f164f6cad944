"""Tests for reports on a small upload log, with hand-computed expected rows."""

import math

import pytest

from tagloom.plans import training, training_sets
from tests.pages import card_html, page_html
from tests.support import assert_same_rows, utc_datetime, sorted_rows


@pytest.fixture
def uploads(tables):
    project_tags = ("1", "p", "boots"), ("2", "p", "Red"), ("3", "q", "tall")
    tables.add("project_tags", "tag_id project tag_name", *project_tags)
    rows = [
        (1, "u", ["1", "1", None], utc_datetime(2)),
        (2, "u", ["2", "gone"], utc_datetime(3)),
        (3, "u", ["1"], utc_datetime(1)),
        (4, "U", ["1"], utc_datetime(1)),
        (5, "U", None, utc_datetime(1)),
        (6, "v", ["1"], utc_datetime(2)),
        (7, None, ["2"], utc_datetime(1)),
        (8, "w", [], utc_datetime(1)),
    ]
    tables.add(
        "training_images", "upload_id url tag_ids added_at", *rows, rows[0], project="p"
    )
    return tables


def test_dedupe_urls_picks_latest_upload_by_time_then_id(spark, uploads):
    assert sorted_rows(training_sets.dedupe_urls(spark, uploads.dir)) == [
        ("p", "U", None, ["1"], 2),
        ("p", "u", ["2", "gone"], ["1", "2", "gone"], 3),
        ("p", "v", ["1"], ["1"], 1),
        ("p", "w", [], [], 1),
    ]


def test_head_per_label_orders_by_time_then_url(spark, uploads):
    assert sorted_rows(training_sets.head_per_label(spark, uploads.dir, n=2)) == [
        ("p", "1", 1, "boots", "U", utc_datetime(1)),
        ("p", "1", 2, "boots", "u", utc_datetime(1)),
        ("p", "2", 1, "Red", "u", utc_datetime(3)),
    ]


def test_tags_overlap_across_uploads(spark, uploads):
    assert sorted_rows(training_sets.tag_overlap(spark, uploads.dir)) == [
        ("p", "Red", "boots", 1, 3, 1)
    ]


def test_image_with_all_tags_yields_each_pair_once(spark, tables):
    names = [f"{n:03}" for n in range(300)]
    tables.add("project_tags", "tag_id tag_name", *zip(names, names), project="p")
    tables.add("training_images", "upload_id project url tag_ids", (1, "p", "u", names))
    pairs = sorted_rows(training_sets.tag_overlap(spark, tables.dir))
    assert pairs == [("p", a, b, 1, 1, 1) for a in names for b in names if a < b]


def test_resolve_tags_matches_exactly_and_preserves_order(spark, uploads):
    listings = (1, ["Red", "tall", None, "boots", "red", "Red"]), (2, None)
    uploads.add("listing_paths", "listing_id tag_names", *listings, project="p")
    assert sorted_rows(training_sets.resolve_tags(spark, uploads.dir)) == [
        (1, "p", ["2", "1"], ["tall", "red"], False),
        (2, "p", [], [], True),
    ]


def test_union_keeps_duplicates_and_records_source(spark, uploads):
    uploads.add("image_index", "image_id title url image_type", (1, "x", "v", "photo"))
    uploads.add(
        "search_queries", "query_id project tag_name query", (1, "p", "boots", "x")
    )
    listing = 1, "p", "s", "x", ["boots"]
    uploads.add("listing_paths", "listing_id project base_url path tag_names", listing)
    response = 1, "s/x", 200, page_html(card_html("v"))
    uploads.add("http_responses", "response_id url status_code content", response)
    union_df = training_sets.union_labelled(spark, uploads.dir)
    assert sorted_rows(union_df, "source", "url", "tag_name") == [
        ("listing", "v", "boots"),
        ("search", "v", "boots"),
        ("stored", "U", "boots"),
        ("stored", "u", "Red"),
        *[("stored", "u", "boots")] * 3,
        ("stored", "v", "boots"),
    ]


def test_file_contributes_to_centroid_of_each_of_its_tags(spark, uploads):
    files = zip(range(1, 6), "ppppq", ["u", "v", None, "U", "u"], [1, 5, 2, 0, 1])
    rows = [(*file[:3], [file[3]] * 32) for file in files]
    uploads.add("image_files", "file_id project url features", *rows)
    assert_same_rows(
        sorted_rows(training.centroid_tagger(spark, uploads.dir)),
        [
            (1, "p", "Red", 0.0),
            (2, "p", "boots", math.sqrt(128)),
            (3, "p", "Red", math.sqrt(32)),
        ],
    )
