import itertools
import random
import re
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tagloom.operators import word_index
from tagloom.plans import saved_indexes, saved_indexes_sql
from tagloom.sources import storage
from tests.support import (
    InputTables,
    assert_matches_sql,
    utc_datetime,
    recorded_writes,
    sorted_rows,
    session_settings,
)

PHOTO_SCHEMA = "image_id host url title popularity indexed_at"


def get_parquet_mtimes(folder: str) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in Path(folder).rglob("*.parquet")}


@contextmanager
def recorded_scratch_sizes():
    """Record the row count of each scratch table a search materializes within this context."""
    row_counts = []

    def materialize_and_count(df, purpose):
        materialized_df = storage.materialize(df, purpose)
        row_counts.append(
            sum(
                pq.read_metadata(file).num_rows for file in materialized_df.inputFiles()
            )
        )
        return materialized_df

    with mock.patch.object(word_index, "materialize", materialize_and_count):
        yield row_counts


@pytest.fixture
def small_files(monkeypatch):
    monkeypatch.setattr(word_index, "IMAGES_PER_SHARD", 64)
    monkeypatch.setattr(word_index, "IMAGES_PER_PART", 100)


def test_sharded_search_matches_sql_on_edge_cases(
    spark, tables, small_files, monkeypatch
):
    rng = random.Random(0)
    hosts = ["Shop.example", "www.shop.example", "myshop.example", "", None]
    titles = [
        "red",
        "RED Boots",
        "boots, red boots",
        "Ärmel's\xa0clogs",
        "shop example",
        "",
        None,
    ]
    photos = [
        (
            rng.getrandbits(60) - 2**59,
            rng.choice(hosts),
            rng.choice([None, "same", str(n)]),
            rng.choice(titles),
            rng.choice([None, -1, 5, n]),
            rng.choice([utc_datetime(2, 29, 23), utc_datetime(3)]),
        )
        for n in range(600)
    ]
    tables.add("image_index", PHOTO_SCHEMA, *photos, image_type="photo")
    tables.add(
        "image_index", "image_id title image_type", (1, "red", "line"), (2, "red", None)
    )
    texts = [
        "red",
        " boots RED red",
        "site:SHOP.example red boots",
        "site:example ärmel s",
    ]
    texts += [
        "site:shop.example",
        "",
        "red unseen",
        "site:red boots",
        "shop.example",
        "clogs red",
    ]
    queries = [(text, pages) for text in texts for pages in (None, -1, 0, 1, 3)]
    queries += [("boots", 1), ("clogs", 0), ("s", 2**31 - 1)]
    tables.add(
        "search_queries",
        "query_id query pages",
        *((n, *q) for n, q in enumerate(queries)),
    )
    monkeypatch.setattr(word_index, "_MAX_NAMED_TERMS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = saved_indexes.search_saved_index(spark, tables.dir)
    assert_matches_sql(result_df, tables.dir, saved_indexes_sql.SEARCH_SAVED_INDEX)


def test_incremental_load_is_applied_once_after_interruption(
    spark, tables, output_dir, monkeypatch
):
    def run_load(**options) -> list[tuple]:
        load_sizes_df = saved_indexes.index_photos(
            spark, tables.dir, index_dir=output_dir, **options
        )
        return sorted_rows(load_sizes_df)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    photos = (
        (1, "a", utc_datetime(1)),
        (2, "b", utc_datetime(2)),
        (3, "c", utc_datetime(3)),
    )
    tables.add("image_index", "image_id title indexed_at", *photos, image_type="photo")
    assert run_load(before=utc_datetime(2)) == run_load(load_no=1) == [(1, 1)]
    initial_mtimes = get_parquet_mtimes(output_dir)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(storage, "rename_folder", raise_interrupt)
        run_load()
    assert get_parquet_mtimes(output_dir) == initial_mtimes
    assert run_load() == [(1, 1), (2, 2)]
    assert get_parquet_mtimes(output_dir).items() > initial_mtimes.items()
    with pytest.raises(ValueError, match="would change"):
        run_load(load_no=0)


def test_merged_loads_return_same_results_from_fewer_files(spark, tables, output_dir):
    def run_search(max_load_no: int | None) -> tuple:
        with recorded_writes() as written_dfs:
            result = word_index.answer(queries_df, output_dir, max_load_no).first()
        input_paths = " ".join(file for df in written_dfs for file in df.inputFiles())
        segments = set(re.findall(r"(?:load|merged)=\d", input_paths))
        return result.n_hits, [hit.image_id for hit in result.hits], segments

    photos = [
        (n, "red boots" if n % 2 else "red", n, utc_datetime(1 + n % 3))
        for n in range(300)
    ]
    tables.add(
        "image_index",
        "image_id title popularity indexed_at",
        *photos,
        image_type="photo",
    )
    queries_df = spark.createDataFrame([("boots red", 1)], "query string, pages int")
    for month in (2, 3):
        saved_indexes.index_photos(
            spark, tables.dir, index_dir=output_dir, before=utc_datetime(month)
        )
    assert sorted_rows(saved_indexes.merge_photo_index(spark, output_dir)) == [
        (1, 100),
        (2, 100),
    ]
    saved_indexes.index_photos(spark, tables.dir, index_dir=output_dir)
    assert run_search(None) == (150, list(range(299, 279, -2)), {"merged=2", "load=3"})
    assert run_search(1) == (50, list(range(297, 237, -6)), {"load=1"})


def test_search_reads_only_required_partitions(
    spark, tables, tmp_path, output_dir, small_files
):
    photos = [(n, f"u{n}", f"boots w{n}", n) for n in range(400)]
    tables.add(
        "image_index", "image_id url title popularity", *photos, image_type="photo"
    )
    saved_indexes.index_photos(spark, tables.dir, index_dir=output_dir)
    query_only_tables = InputTables(tmp_path / "later")
    query_only_tables.add("search_queries", "query_id query pages", (1, "Boots", 1))
    with recorded_writes() as written_dfs:
        result_df = saved_indexes.search_photo_index(
            spark, query_only_tables.dir, index_dir=output_dir
        )
    top_ids = list(range(399, 389, -1))
    assert sorted_rows(result_df) == [(1, 400, top_ids, [f"u{n}" for n in top_ids])]
    scanned_partitions = {
        Path(file).parent.name for df in written_dfs for file in df.inputFiles()
    }
    partition_keys = [name.partition("=")[0] for name in scanned_partitions]
    assert partition_keys.count("shard") == partition_keys.count("part") == 1
    assert len({file.parent for file in get_parquet_mtimes(output_dir)}) == 8 + 5


def add_dense_searches(tables: InputTables) -> int:
    """Add photos and many queries that match in every block, and return the photo count."""
    common_terms = [f"w{n}" for n in range(9)]
    titles = [" ".join(common_terms), *[None] * 30]
    photos = [(n, titles[n % 31], utc_datetime(1 + n % 3)) for n in range(12_000)]
    tables.add("image_index", "image_id title indexed_at", *photos, image_type="photo")
    texts = [
        " ".join(terms)
        for n in range(1, 10)
        for terms in itertools.combinations(common_terms, n)
    ]
    tables.add("search_queries", "query_id query", *enumerate(texts[:-3]), pages=0)
    tables.add("search_queries", "query_id query", *enumerate(texts[-3:], -3), pages=2)
    return len(photos)


def test_search_does_not_materialize_a_row_per_query_and_block(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(word_index, "_BLOCKS_PER_SHARE", 50)
    n_photos = add_dense_searches(tables)
    with recorded_scratch_sizes() as row_counts:
        result_df = saved_indexes.search_saved_index(spark, tables.dir)
    assert max(row_counts) <= n_photos
    assert_matches_sql(result_df, tables.dir, saved_indexes_sql.SEARCH_SAVED_INDEX)


def test_search_raises_when_index_is_missing(spark, tables, output_dir):
    with pytest.raises(FileNotFoundError):
        saved_indexes.search_photo_index(spark, tables.dir, index_dir=output_dir)
