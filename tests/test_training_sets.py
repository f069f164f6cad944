import logging
import re

import pytest

from tagloom.operators import training_set
from tagloom.plans import training_sets, training_sets_sql
from tests.pages import card_html, page_html
from tests.support import (
    assert_matches_sql,
    utc_datetime,
    plan_of,
    recorded_writes,
    sorted_rows,
)

UPLOAD_COLUMNS = "upload_id url tag_ids added_at"


@pytest.fixture
def shop(tables):
    tables.add(
        "project_tags",
        "tag_id tag_name",
        ("t1", "boots"),
        ("t2", "unused"),
        project="p",
    )
    tables.add(
        "training_images",
        UPLOAD_COLUMNS,
        (1, "cdn.example/1", ["t1", "gone"], utc_datetime()),
        project="p",
    )
    tables.add(
        "image_index",
        "image_id title url",
        (1, "boots", "shop.example/1"),
        (2, "red boots", "shop.example/2?from=shop.example"),
        (3, "boots", None),
        image_type="photo",
    )
    tables.add(
        "search_queries",
        "query_id tag_name query",
        (1, "boots", "boots"),
        (2, "red", "red"),
        project="p",
        shop_domain="shop.example",
        asset_domain="cdn.example",
    )
    tables.add(
        "listing_paths",
        "listing_id project base_url path tag_names",
        (1, "p", "s//", "/fine", ["boots", None, "Boots ", "boots"]),
        (2, "q", "s", "fine", ["boots"]),
        (3, "p", "s", "/broken", ["stale"]),
        (4, "p", "s", "/never", None),
    )
    tables.add(
        "http_responses",
        "response_id url status_code content fetched_at",
        (9, "s/fine", 200, page_html(card_html("old")), utc_datetime(1)),
        (
            2,
            "s/fine",
            200,
            page_html(card_html("cdn.example/1"), card_html(""), card_html(None)),
            utc_datetime(2),
        ),
        (3, "s/broken", 200, page_html(card_html("x")), utc_datetime(2)),
        (4, "s/broken", 503, page_html(card_html("y")), utc_datetime(2)),
        service="page",
    )
    return tables


def read_stored_examples(spark, output_dir):
    tags_df = spark.read.parquet(f"{output_dir}/project_tags").drop("project")
    examples_df = spark.read.parquet(f"{output_dir}/training_set").join(
        tags_df, "tag_id"
    )
    return sorted_rows(examples_df, "project", "url", "tag_name")


def test_search_stores_new_examples_once(spark, shop, output_dir, caplog):
    caplog.set_level(logging.INFO, "tagloom")
    for _ in range(2):
        assert sorted_rows(
            training_sets.search_to_training_set(spark, shop.dir, output_dir)
        ) == [
            ("p", "cdn.example/1", "boots", False),
            ("p", "cdn.example/2?from=cdn.example", "red", True),
        ]
    assert read_stored_examples(spark, output_dir) == [
        ("p", "cdn.example/2?from=cdn.example", "red")
    ]
    assert "3 labelled rows" in caplog.text


def test_listings_use_latest_page_and_share_tag_registry(spark, shop, output_dir):
    assert sorted_rows(
        training_sets.listing_to_training_set(spark, shop.dir, output_dir)
    ) == [
        ("p", "cdn.example/1", "Boots ", True),
        ("p", "cdn.example/1", "boots", False),
        ("q", "cdn.example/1", "boots", True),
    ]
    assert sorted_rows(
        training_sets.merge_training_sources(spark, shop.dir, output_dir)
    ) == [
        ("p", "Boots ", 0, 0, 1, 1, 1),
        ("p", "boots", 1, 1, 1, 0, 1),
        ("p", "red", 0, 1, 0, 1, 1),
        ("q", "boots", 0, 0, 1, 1, 1),
    ]
    assert read_stored_examples(spark, output_dir) == [
        ("p", "cdn.example/1", "Boots "),
        ("p", "cdn.example/1", "boots"),
        ("p", "cdn.example/2?from=cdn.example", "red"),
        ("q", "cdn.example/1", "boots"),
    ]


def test_merge_deduplicates_scraped_examples_without_extra_shuffle(
    spark, shop, output_dir
):
    shop.add(
        "image_index",
        "image_id title url",
        (4, "boots", "cdn.example/1"),
        image_type="photo",
    )
    extra_rows = [(5, "/fine", ["boots", None])] * 2
    shop.add(
        "listing_paths",
        "listing_id path tag_names",
        *extra_rows,
        project="p",
        base_url="s",
    )
    extra_rows = [
        (1, "cdn.example/1", ["t1", "gone"], utc_datetime()),
        (2, None, ["t1"], utc_datetime()),
    ]
    shop.add("training_images", UPLOAD_COLUMNS, *extra_rows, project="p")
    with recorded_writes() as writes:
        report_df = training_sets.merge_training_sources(spark, shop.dir, output_dir)
    assert sorted_rows(report_df) == [
        ("p", "Boots ", 0, 0, 1, 1, 1),
        ("p", "boots", 1, 1, 1, 0, 1),
        ("p", "red", 0, 1, 0, 1, 1),
        ("q", "boots", 0, 0, 1, 1, 1),
    ]
    assert len(read_stored_examples(spark, output_dir)) == 4
    shuffle_pattern = r"Exchange hashpartitioning\(project#\d+, url#\d+, tag_name#"
    # Expect one shuffle for the search examples and one for all sources combined.
    assert len(re.findall(shuffle_pattern, "".join(map(plan_of, writes)))) == 2


def test_upsert_tags_is_idempotent(spark, shop, output_dir):
    first_run = training_sets.upsert_tags(spark, shop.dir, output_dir).toArrow()
    assert sorted_rows(
        first_run, "project", "tag_name", "is_new", "is_new_project"
    ) == [
        ("p", "Boots ", True, False),
        ("p", "boots", False, False),
        ("p", "red", True, False),
        ("p", "stale", True, False),
        ("p", "unused", False, False),
        ("q", "boots", True, True),
    ]
    assert {"t1", "t2"} < set(first_run["tag_id"].to_pylist())
    assert len(set(first_run["tag_id"].to_pylist())) == 6
    assert sorted_rows(
        training_sets.upsert_tags(spark, shop.dir, output_dir)
    ) == sorted_rows(first_run)
    assert spark.read.parquet(f"{output_dir}/project_tags").count() == 6


@pytest.fixture
def uploads(tables):
    tables.add("project_tags", "tag_id tag_name", *zip("abcd", "ABBé"), project="p")
    tables.add(
        "training_images",
        UPLOAD_COLUMNS,
        (1, "u", ["a", "a", None, "b"], utc_datetime(1, 31, 23)),
        (1, "u", ["a", "a", None, "b"], utc_datetime(1, 31, 23)),
        (2, "u", ["a", "c", "d", "gone"], utc_datetime(2)),
        (3, "u", None, utc_datetime(2)),
        (4, "U", [], utc_datetime(3)),
        (5, None, ["a"], utc_datetime(3)),
        (5, None, ["a"], utc_datetime(3)),
        (6, "", [None], utc_datetime(3)),
        project="p",
    )
    tables.add(
        "training_images",
        UPLOAD_COLUMNS,
        (7, "u", ["a"], utc_datetime(2)),
        project="a/b=c %",
    )
    tables.add(
        "listing_paths",
        "listing_id project tag_names",
        (1, "p", ["x", "B", None, "A", "B", "a"]),
        (2, "q", ["A"]),
        (3, "p", None),
    )
    return tables


@pytest.mark.parametrize(
    "name", ["dedupe_urls", "head_per_label", "resolve_tags", "tag_overlap"]
)
def test_reports_match_sql_on_edge_case_uploads(spark, uploads, name):
    result_df = getattr(training_sets, name)(spark, uploads.dir)
    assert_matches_sql(result_df, uploads.dir, getattr(training_sets_sql, name.upper()))


def test_rerun_completes_interrupted_write(spark, uploads, output_dir, monkeypatch):
    original_store = training_set.store_examples

    def store_subset_then_fail(examples, location):
        original_store(examples.filter("tag_id = 'a'"), location)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(training_set, "store_examples", store_subset_then_fail)
        training_sets.write_training_set(spark, uploads.dir, output_dir)
    for _ in range(2):
        report_df = training_sets.write_training_set(spark, uploads.dir, output_dir)
        assert_matches_sql(report_df, uploads.dir, training_sets_sql.WRITE_TRAINING_SET)

    project_df = training_set.read_project(
        spark, f"{output_dir}/training_set", "a/b=c %"
    )
    assert sorted_rows(project_df) == [("a/b=c %", "u", "a")]
    rejected_df = spark.read.parquet(f"{output_dir}/rejected_uploads")
    assert sorted_rows(rejected_df, "upload_id") == [(3,), (4,), (5,), (6,)]
