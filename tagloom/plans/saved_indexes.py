"""Jobs that incrementally load, compact and search indexes persisted in an ``index_dir``."""

import functools
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.times import HOLDOUT_START
from tagloom.functions.vectors import l2_normalise
from tagloom.operators import search, vector_index, word_index
from tagloom.plans.inputs import N_FEATURES, read_images_with_valid_features
from tagloom.sources import storage, stored
from tagloom.sources.storage import resolve_output_dir
from tagloom.sources.tables import read_table

_FEBRUARY = datetime(2024, 2, 1, tzinfo=UTC)


def _in_time_range(
    time_col: str, since: datetime | None, before: datetime | None
) -> Column:
    meets_lower_bound = F.lit(True) if since is None else F.col(time_col) >= since
    return (
        meets_lower_bound
        if before is None
        else meets_lower_bound & (F.col(time_col) < before)
    )


def _count_rows_per_load(indexed_df: DataFrame) -> DataFrame:
    return indexed_df.groupBy("load_no").agg(F.count("*").alias("n_indexed"))


def _read_photos(
    spark: SparkSession, input_dir: str, since: datetime | None, before: datetime | None
) -> DataFrame:
    photos = read_table(spark, input_dir, "image_index").filter(
        F.col("image_type") == search.PHOTO
    )
    return photos.filter(_in_time_range("indexed_at", since, before))


def index_photos(
    spark: SparkSession,
    input_dir: str,
    *,
    index_dir: str,
    since: datetime | None = None,
    before: datetime | None = None,
    load_no: int | None = None,
) -> DataFrame:
    """Append the catalog photos in a time range to an inverted index and return counts per load.

    Photos that are already indexed are skipped, as is a ``load_no`` that already exists.
    """
    word_index.add_load(
        _read_photos(spark, input_dir, since, before), index_dir, load_no
    )
    return _count_rows_per_load(word_index.indexed_images(spark, index_dir))


def update_photo_index(
    spark: SparkSession,
    input_dir: str,
    *,
    index_dir: str,
    since: datetime | None = None,
    before: datetime | None = None,
    load_no: int | None = None,
) -> DataFrame:
    """Sync an inverted index with the current catalog photos in a time range.

    A single load tombstones deleted and expired photos and upserts new and changed ones.
    Returns the number of photos that are still searchable in each load.
    """
    word_index.update(_read_photos(spark, input_dir, since, before), index_dir, load_no)
    return _count_rows_per_load(word_index.indexed_images(spark, index_dir))


def merge_photo_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compact the inverted index in ``input_dir`` so that searches open fewer files."""
    word_index.merge_loads(spark, input_dir)
    return _count_rows_per_load(word_index.indexed_images(spark, input_dir))


def search_photo_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    index_dir: str,
    up_to: int | None = None,
) -> DataFrame:
    """Count and list each query's hits using an inverted index, without reading the catalog.

    Results are written to ``search_results``. Loads numbered above ``up_to`` are excluded.
    """
    if not storage.exists(spark, index_dir):
        raise FileNotFoundError(index_dir)
    query_hits = word_index.answer(
        read_table(spark, input_dir, "search_queries"), index_dir, up_to
    )
    results = query_hits.selectExpr(
        "query_id", "n_hits", "hits.image_id AS image_ids", "hits.url AS urls"
    )
    output_path = f"{resolve_output_dir(spark, output_dir)}/search_results"
    # Snappy's window is too small to compress the URL lists repeated by identical queries.
    return stored.publish(results, output_path, compression="zstd")


def search_saved_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    second_load: datetime = HOLDOUT_START,
) -> DataFrame:
    """Build ``word_index`` from the catalog in two loads, running all queries after each one."""
    output_dir = resolve_output_dir(spark, output_dir)
    index_dir = f"{output_dir}/word_index"
    results = []
    for load_no, (since, before) in enumerate(pairwise([None, second_load, None]), 1):
        load_kwargs = {"since": since, "before": before, "load_no": load_no}
        index_photos(spark, input_dir, index_dir=index_dir, **load_kwargs)
        hits = search_photo_index(
            spark, input_dir, output_dir, index_dir=index_dir, up_to=load_no
        )
        results.append(hits.withColumn("load_no", F.lit(load_no)))
    columns = "query_id", "load_no", "n_hits", "image_ids", "urls"
    return functools.reduce(DataFrame.union, results).select(*columns)


def search_rolling_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    second_load: datetime = _FEBRUARY,
    third_load: datetime = HOLDOUT_START,
) -> DataFrame:
    """Retain the last two of three periods in ``rolling_index`` and run all queries against it.

    The first two periods are loaded and compacted. The third load tombstones the first period's
    photos, which excludes them from hit counts and results without rebuilding the index.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    index_dir = f"{output_dir}/rolling_index"
    for load_no, period in enumerate(pairwise([None, second_load, third_load]), 1):
        word_index.add_load(_read_photos(spark, input_dir, *period), index_dir, load_no)
    word_index.merge_loads(spark, index_dir)
    word_index.update(
        _read_photos(spark, input_dir, second_load, None), index_dir, load_no=3
    )
    return search_photo_index(spark, input_dir, output_dir, index_dir=index_dir)


def _read_image_unit_vectors(
    spark: SparkSession, input_dir: str, since: datetime | None, before: datetime | None
) -> DataFrame:
    images = read_images_with_valid_features(spark, input_dir).filter(
        _in_time_range("modified_at", since, before)
    )
    return images.select(
        F.col("file_id").alias("id"), l2_normalise(F.col("features")).alias("vector")
    )


def index_pictures(
    spark: SparkSession,
    input_dir: str,
    *,
    index_dir: str,
    since: datetime | None = None,
    before: datetime | None = None,
    load_no: int | None = None,
) -> DataFrame:
    """Append the images in a time range to a vector index and return counts per load.

    Images that are already indexed are skipped, as is a ``load_no`` that already exists.
    """
    vector_index.create(spark, index_dir, N_FEATURES)
    vector_index.add_load(
        _read_image_unit_vectors(spark, input_dir, since, before), index_dir, load_no
    )
    return _count_rows_per_load(vector_index.indexed_ids(spark, index_dir))


def update_picture_index(
    spark: SparkSession,
    input_dir: str,
    *,
    index_dir: str,
    since: datetime | None = None,
    before: datetime | None = None,
    load_no: int | None = None,
) -> DataFrame:
    """Sync a vector index with the images in a time range and their current features.

    A single load tombstones deleted and expired images and upserts new and changed ones.
    Returns the number of images that are still searchable in each load.
    """
    vector_index.create(spark, index_dir, N_FEATURES)
    vector_index.update(
        _read_image_unit_vectors(spark, input_dir, since, before), index_dir, load_no
    )
    return _count_rows_per_load(vector_index.indexed_ids(spark, index_dir))


def merge_picture_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compact the vector index in ``input_dir``, dropping tombstoned entries."""
    vector_index.compact_index(spark, input_dir)
    return _count_rows_per_load(vector_index.indexed_ids(spark, input_dir))


def search_picture_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    index_dir: str,
    since: datetime | None = None,
    before: datetime | None = None,
    up_to: int | None = None,
    k: int = 10,
    recall: float = 0.97,
) -> DataFrame:
    """Find approximate nearest neighbours in a vector index for each image in a time range.

    Results are written to ``picture_matches``. Loads numbered above ``up_to`` are excluded.
    """
    query_vectors = _read_image_unit_vectors(spark, input_dir, since, before)
    matches = vector_index.nearest(
        query_vectors, index_dir, k, recall=recall, up_to=up_to
    )
    output_path = f"{resolve_output_dir(spark, output_dir)}/picture_matches"
    return stored.publish(matches.withColumnRenamed("id", "file_id"), output_path)


def match_saved_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    second_load: datetime = _FEBRUARY,
    third_load: datetime = HOLDOUT_START,
    k: int = 10,
) -> DataFrame:
    """Build ``picture_index`` in three loads, first matching each load against the earlier ones."""
    output_dir = resolve_output_dir(spark, output_dir)
    results = []
    for load_no, (since, before) in enumerate(
        pairwise([None, second_load, third_load, None]), 1
    ):
        load_kwargs = {
            "index_dir": f"{output_dir}/picture_index",
            "since": since,
            "before": before,
        }
        if load_no > 1:
            options = {"up_to": load_no - 1, "k": k}
            matches = search_picture_index(
                spark, input_dir, output_dir, **load_kwargs, **options
            )
            results.append(matches.withColumn("load_no", F.lit(load_no)))
        index_pictures(spark, input_dir, load_no=load_no, **load_kwargs)
    columns = "file_id", "rank", "load_no", "match_id", "cosine"
    return functools.reduce(DataFrame.union, results).select(*columns)


def match_expired_pictures(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keep_since: datetime = _FEBRUARY,
    second_load: datetime = HOLDOUT_START,
    k: int = 10,
) -> DataFrame:
    """Expire old images from the ``current_pictures`` vector index and find similar replacements.

    The second load adds the newer images and tombstones those from before ``keep_since``. Each
    expired image is then matched to its ``k`` approximate nearest neighbours among the rest.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    kwargs = {"index_dir": f"{output_dir}/current_pictures"}
    index_pictures(spark, input_dir, before=second_load, load_no=1, **kwargs)
    update_picture_index(spark, input_dir, since=keep_since, load_no=2, **kwargs)
    return search_picture_index(
        spark, input_dir, output_dir, before=keep_since, k=k, **kwargs
    )
