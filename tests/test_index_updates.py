"""Tests for incremental word index updates as photos are inserted, updated and deleted."""

import random

import pytest

from tagloom.operators import word_index
from tagloom.plans import saved_indexes, saved_indexes_sql
from tagloom.sources import storage
from tests.support import (
    assert_matches_sql,
    utc_datetime,
    recorded_writes,
    sorted_rows,
    session_settings,
    shuffle_record_counts,
)
from tests.test_word_index import (
    add_dense_searches,
    get_parquet_mtimes,
    recorded_scratch_sizes,
)

CATALOG_SCHEMA = (
    "image_id bigint, host string, url string, title string, popularity int"
)
QUERIES = ["red", "boots red", "clogs", "site:a.example boots"]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def reference_search_results(catalog: dict[int, tuple]) -> list[tuple]:
    results = []
    for query in sorted(QUERIES):
        hits = sorted(
            (popularity is None, -(popularity or 0), image_id, url)
            for image_id, (host, url, title, popularity) in catalog.items()
            if set(query.split()) <= {f"site:{host}", *(title or "").split()}
        )
        results.append(
            (query, len(hits), *([hit[n] for hit in hits[:10]] for n in (2, 3)))
        )
    return results


@pytest.fixture
def update(spark, output_dir):
    def update_index(catalog: dict[int, tuple]) -> int:
        rows = [(image_id, *photo) for image_id, photo in catalog.items()]
        return word_index.update(
            spark.createDataFrame(rows, CATALOG_SCHEMA), output_dir
        )

    return update_index


@pytest.fixture
def answers(spark, output_dir):
    def search_as_of(load_no: int | None = None) -> list[tuple]:
        results_df = word_index.answer(queries_df, output_dir, load_no)
        return sorted_rows(
            results_df.select("query", "n_hits", "hits.image_id", "hits.url")
        )

    queries_df = spark.createDataFrame(
        [(query, 1) for query in QUERIES], "query string, pages int"
    )
    return search_as_of


def test_search_results_match_catalog_before_and_after_compaction(
    spark, output_dir, update, answers
):
    def make_random_photo() -> tuple:
        return (
            rng.choice(["a.example", "b.example", None]),
            rng.choice(["u", "v", None]),
            rng.choice(["red boots", "red", "boots clogs", None]),
            rng.choice([None, 1, 2, 3]),
        )

    def randomize_one_field(photo: tuple) -> tuple:
        field_idx = rng.randrange(len(photo))
        return (
            *photo[:field_idx],
            make_random_photo()[field_idx],
            *photo[field_idx + 1 :],
        )

    rng, catalog, expected_by_load = random.Random(0), {}, []
    for load_no in (1, 2, 3, 4):
        retained_photos = {
            n: randomize_one_field(photo)
            for n, photo in catalog.items()
            if rng.random() < 0.7
        }
        catalog = {
            n: make_random_photo() for n in rng.sample(range(400), 150)
        } | retained_photos
        expected_by_load.append(reference_search_results(catalog))
        assert update(catalog) == load_no
        if load_no == 3:
            word_index.merge_loads(spark, output_dir)
            assert spark.read.parquet(f"{output_dir}/merged=3/images").count() == len(
                catalog
            )
    assert [answers(max_load_no) for max_load_no in (1, 2, 3, None)] == expected_by_load
    indexed_df = word_index.indexed_images(spark, output_dir)
    assert sorted_rows(indexed_df, "image_id", "url") == [
        (n, catalog[n][1]) for n in sorted(catalog)
    ]


def test_update_is_incremental_and_atomic(
    spark, output_dir, update, answers, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    old_catalog = {n: ("a.example", "u", "red boots", n) for n in range(30)}
    new_catalog = {n: old_catalog[n] for n in range(28)} | {
        28: ("a.example", "u", "clogs", 28)
    }
    update(old_catalog)
    initial_mtimes = get_parquet_mtimes(output_dir)
    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr(storage, "rename_folder", raise_interrupt)
        update(new_catalog)
    assert get_parquet_mtimes(output_dir) == initial_mtimes
    assert update(new_catalog) == 2
    assert get_parquet_mtimes(output_dir).items() > initial_mtimes.items()
    for table, ids in ("images", [(28,)]), ("removed", [(28,), (29,)]):
        assert (
            sorted_rows(spark.read.parquet(f"{output_dir}/load=2/{table}"), "image_id")
            == ids
        )
    update({})
    assert answers() == reference_search_results({})


def test_expired_photo_can_be_reindexed(spark, tables, output_dir):
    photos = (1, "a", utc_datetime(1)), (2, "a", utc_datetime(2))
    tables.add("image_index", "image_id title indexed_at", *photos, image_type="photo")
    saved_indexes.index_photos(spark, tables.dir, index_dir=output_dir)
    load_sizes_df = saved_indexes.update_photo_index(
        spark, tables.dir, index_dir=output_dir, since=utc_datetime(2)
    )
    assert sorted_rows(load_sizes_df) == [(1, 1)]
    load_sizes_df = saved_indexes.index_photos(spark, tables.dir, index_dir=output_dir)
    assert sorted_rows(load_sizes_df) == [(1, 1), (3, 1)]


def test_search_rolling_index_is_idempotent(spark, tables, output_dir):
    photos = [
        (n, "red boots" if n % 2 else "red", n % 7, utc_datetime(1 + n % 3))
        for n in range(300)
    ]
    tables.add(
        "image_index",
        "image_id title popularity indexed_at",
        *photos,
        image_type="photo",
    )
    tables.add(
        "search_queries", "query_id query pages", (1, "red", 2), (2, "Boots", None)
    )
    for _ in range(2):
        results_df = saved_indexes.search_rolling_index(spark, tables.dir, output_dir)
        assert_matches_sql(
            results_df, tables.dir, saved_indexes_sql.SEARCH_ROLLING_INDEX
        )
    assert sorted_rows(results_df, "n_hits") == [(100,), (200,)]


def test_deleted_photos_are_masked_once_for_all_queries(spark, tables):
    n_photos = add_dense_searches(tables)
    with recorded_scratch_sizes() as scratch_sizes:
        results_df = saved_indexes.search_rolling_index(spark, tables.dir)
    assert max(scratch_sizes) <= n_photos
    assert_matches_sql(results_df, tables.dir, saved_indexes_sql.SEARCH_ROLLING_INDEX)


def test_numbered_photos_are_shuffled_only_once_and_as_bitmaps(spark, update, answers):
    catalog = {n: ("a.example", f"u{n}", "red boots red", n % 7) for n in range(2_000)}
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    with session_settings(spark, NO_BROADCAST_CONF | small_batch_conf):
        with recorded_writes() as written_dfs:
            update(catalog)
        postings_df, images_df = (
            df for df in written_dfs if {"shard", "part"} & set(df.columns)
        )
        shuffle_counts = shuffle_record_counts(postings_df) + shuffle_record_counts(
            images_df
        )
    n_bitmaps = postings_df.count()
    assert n_bitmaps == 4 * 32
    assert n_bitmaps <= sum(shuffle_counts) < 2 * n_bitmaps
    assert answers() == reference_search_results(catalog)


def test_compaction_does_not_shuffle_exploded_postings(
    spark, output_dir, update, answers
):
    common_words = " ".join(f"w{n}" for n in range(10))
    titles = [f"{common_words} red boots", f"{common_words} clogs", None]
    photos = {n: ("a.example", f"u{n}", titles[n % 3], n % 101) for n in range(3_000)}
    retained_photos = {n: photo for n, photo in photos.items() if n % 10}
    update({n: photo for n, photo in photos.items() if n % 2 == 0})
    update(retained_photos)
    with session_settings(spark, NO_BROADCAST_CONF):
        with recorded_writes() as written_dfs:
            word_index.merge_loads(spark, output_dir)
        assert max(
            count for df in written_dfs for count in shuffle_record_counts(df)
        ) <= len(photos)
    assert answers() == reference_search_results(retained_photos)
