import pytest
from pyspark.ml import PipelineModel

from tagloom.operators import curation, search, stages
from tagloom.plans import searching, searching_sql
from tagloom.plans.shared_sql import words
from tagloom.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    plan_of,
    sorted_rows,
    run_sql,
    plan_nodes_with_column,
)

QUERY_COLUMNS = "query_id tag_name query pages"
IMAGE_COLUMNS = "image_id host title popularity url"


def test_queries_match_whole_words_and_whole_domains(spark, tables):
    tables.add(
        "image_index",
        IMAGE_COLUMNS,
        (1, "Shop.Example", "Red BOOTS", 5, "u1"),
        (2, "www.shop.example", "boots, red", None, None),
        (3, "myshop.example", "red boots", 9, "u3"),
        (4, None, "red boots café", 5, "u1"),
        (5, "shop.example", "red bootstrap", 99, "u5"),
        (6, "shop.example", None, 99, "u6"),
        image_type="photo",
    )
    tables.add(
        "image_index",
        IMAGE_COLUMNS,
        (7, "shop.example", "red boots", 99, "u7"),
        image_type="line",
    )
    tables.add(
        "search_queries",
        QUERY_COLUMNS,
        (1, "a", "  SITE:shop.EXAMPLE  boots red boots ", 2),
        (2, "a", "red boots", 1),
        (3, "a", "site:shop.example", 1),
        (4, "a", "CAFÉ", 1),
        (5, "a", "red unheard", 1),
        (6, "a", "red", 0),
        (7, "a", "red", -3),
        project="p",
    )
    assert sorted_rows(searching.paged_search(spark, tables.dir)) == [
        (1, 0, [1, 2], ["u1", None]),
        (1, 10, [], []),
        (2, 0, [3, 1, 4, 2], ["u3", "u1", "u1", None]),
        (3, 0, [], []),
        (4, 0, [4], ["u1"]),
        (5, 0, [], []),
    ]


@pytest.fixture
def crowded(tables):
    """Create queries that each match the entire catalog but request different page counts."""
    images = [
        (
            i,
            "shop.example",
            "boots",
            i % 7,
            None if i % 50 == 0 else f"shop.example/{i % 900}",
        )
        for i in range(1500)
    ]
    tables.add("image_index", IMAGE_COLUMNS, *images, image_type="photo")
    tables.add(
        "search_queries",
        f"{QUERY_COLUMNS} asset_domain",
        (1, "deep", "boots", 140, "assets.example"),
        (2, "shared", "Boots", None, ""),
        (3, "shared", "site:shop.example boots", 3, None),
        project="p",
        shop_domain="shop.example",
    )
    return tables


@pytest.mark.parametrize(
    "name", ["paged_search", "count_examples", "curation_stage_chain"]
)
def test_deep_pagination_and_repeated_queries_match_sql(spark, crowded, name):
    result_df = getattr(searching, name)(spark, crowded.dir)
    assert_matches_sql(result_df, crowded.dir, getattr(searching_sql, name.upper()))


def test_deep_pagination_preserves_partial_window_limit_for_other_queries(
    spark, crowded
):
    assert "1000, Partial" in plan_of(searching.paged_search(spark, crowded.dir))


@pytest.fixture
def shop(tables):
    images = [
        (1, "shop.example", "red boots", 9, "shop.example/shop.example/1"),
        (2, "WWW.Shop.example", "boots", 8, None),
        (3, "myshop.example", "red boots", 7, ""),
        (4, None, "red", 6, "u4"),
    ]
    tables.add("image_index", IMAGE_COLUMNS, *images, image_type="photo")
    tables.add(
        "image_index",
        IMAGE_COLUMNS,
        (5, "shop.example", "boots", 99, "u5"),
        image_type="line",
    )
    tables.add(
        "search_queries",
        f"{QUERY_COLUMNS} asset_domain",
        (1, "a", "boots", 2, "cdn"),
        (2, "a", "red", 1, ""),
        (3, "b", "site:shop.example red", 1, None),
        (4, "c", "boots", 0, None),
        project="p",
        shop_domain="shop.example",
    )
    return tables


def test_request_grid_has_one_row_per_page(spark, shop):
    shop.add(
        "search_queries",
        QUERY_COLUMNS,
        (5, "d", "x", None),
        (6, "d", "x", -1),
        project="p",
    )
    grid = sorted_rows(
        searching.request_grid(spark, shop.dir), "query_id", "page_offset"
    )
    assert grid == [
        (1, 0),
        (1, 10),
        (2, 0),
        (3, 0),
        *((5, 10 * page) for page in range(100)),
    ]


def test_site_filter_includes_subdomains_and_keeps_only_photos(spark, shop):
    photos_df = searching.filter_site_and_type(spark, shop.dir)
    assert sorted_rows(photos_df, "site", "image_id") == [
        ("shop.example", 1),
        ("shop.example", 2),
    ]


def test_hits_are_capped_before_dropping_null_urls(spark, shop):
    hits_df = searching.labelled_search_urls(spark, shop.dir, cap=4)
    assert sorted_rows(hits_df, "tag_name", "pos", "query_id", "image_id") == [
        ("a", 1, 1, 1),
        ("a", 3, 1, 3),
        ("a", 4, 2, 1),
        ("b", 1, 3, 1),
    ]


@pytest.mark.parametrize("cap", [0, 3, 47, 200])
def test_capping_avoids_shuffling_hits_and_matches_row_level_cap(spark, crowded, cap):
    hat_images = [(2000 + i, None, "hats", None, f"hat/{i}") for i in range(13)]
    crowded.add("image_index", IMAGE_COLUMNS, *hat_images, image_type="photo")
    crowded.add(
        "search_queries",
        QUERY_COLUMNS,
        *[(0, "shared", "hats", 5)] * 3,
        (4, "shared", None, 1),
        (5, "shared", "unheard", 1),
        (6, "shared", "hats", -1),
        (None, None, "hats", None),
        (7, None, "boots", 4),
    )
    queries_df = read_table(spark, crowded.dir, "search_queries")
    catalog_df = read_table(spark, crowded.dir, "image_index")
    all_hits_df = search.flatten_hits(
        search.search_pages(queries_df, catalog_df, max_pages=20)
    )
    expected_df = curation.drop_incomplete(curation.cap_per_tag(all_hits_df, cap))
    hits_df = curation.search_and_label_hits(queries_df, catalog_df, cap)
    assert "Exchange" not in plan_nodes_with_column("url", hits_df)
    assert hits_df.dtypes == expected_df.dtypes and sorted_rows(hits_df) == sorted_rows(
        expected_df
    )


def test_hits_are_interleaved_for_queries_sharing_an_id(spark, shop):
    shop.add(
        "search_queries",
        QUERY_COLUMNS,
        (9, "d", "site:shop.example red", 1),
        (9, "d", "red", 1),
    )
    hits_df = searching.labelled_search_urls(spark, shop.dir).filter("tag_name = 'd'")
    assert sorted_rows(hits_df, "pos", "image_id") == [(1, 1), (2, 1), (3, 3), (4, 4)]


def test_rewrite_urls_replaces_all_occurrences_unless_domain_is_missing(spark, shop):
    urls = [
        row[-1] for row in sorted_rows(searching.rewrite_urls(spark, shop.dir, cap=4))
    ]
    assert urls == ["cdn/cdn/1", "", *["shop.example/shop.example/1"] * 2]


def test_counts_examples_after_each_curation_step(spark, shop):
    assert sorted_rows(searching.count_examples(spark, shop.dir, cap=4)) == [
        ("p", "a", 6, 4, 3, 1),
        ("p", "b", 1, 1, 1, 1),
        ("p", "c", 0, 0, 0, 0),
    ]


def test_stage_params_are_preserved_on_save_and_load(spark, crowded, output_dir):
    stages.CapPerTag(cap=2).save(output_dir)
    pipeline = PipelineModel(
        [
            stages.SearchCatalog(inputDir=crowded.dir, maxPages=1),
            stages.LabelHits(label="all"),
            stages.CapPerTag.load(output_dir),
            stages.DedupeUrls(),
        ]
    )
    assert sorted_rows(
        pipeline.transform(read_table(spark, crowded.dir, "search_queries"))
    ) == [
        ("p", "shop.example/13", ["all"]),
        ("p", "shop.example/6", ["all"]),
    ]


def test_rejects_unknown_deduplication_strategy(spark):
    with pytest.raises(ValueError, match="keep"):
        stages.DedupeUrls(keep="first").transform(spark.range(1))


def test_approx_photos_per_word_is_close_to_exact_counts(spark, large_dir):
    exact_counts = run_sql(
        large_dir,
        f"""SELECT word, count(*), count(DISTINCT url), count(DISTINCT lower(host))
        FROM (SELECT *, unnest(list_distinct({words("title")})) AS word FROM image_index)
        WHERE image_type = 'photo' AND url IS NOT NULL GROUP BY word""",
    )
    approx_counts = sorted_rows(searching.approx_photos_per_word(spark, large_dir))
    for approx_row, exact_row in zip(
        approx_counts, sorted_rows(exact_counts), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.04, abs=1)
