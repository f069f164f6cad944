"""Persistent, incrementally loaded inverted index of image titles that serves searches on its own.

Each load numbers its images in ranking order. The postings of a term (a title word or a domain
suffix of the host) are stored as bitmaps: one 64-bit word per block of image numbers in which the
term occurs. The hits of a search are the AND of its terms' bitmaps, the hit count is a popcount,
and the top hits are the lowest set bits. Ids and URLs are looked up only for the top hits.

    load=N/postings/shards=S/shard=K   terms whose hash is K modulo S, sorted by term
    load=N/images/part=P               images in the P-th range of numbers
    load=N/removed                     tombstones for image numbers deleted from earlier loads

Loads are committed atomically and are immutable. A search reads only the shards for its terms and
the partitions for its top hits, but does so for every load, so `merge_loads` should be run
periodically. It writes a ``merged=N`` segment with the same layout that supersedes all loads up
to N. Deleted images are masked out at query time until a merge drops them permanently.
"""

import functools
import itertools
from collections.abc import Collection, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.text import words
from tagloom.functions.urls import domain_suffixes
from tagloom.operators import search
from tagloom.operators.ranking import MAX_RANK, first_n, number_rows, top_n_variable
from tagloom.session import ship_package
from tagloom.sources import storage, stored
from tagloom.sources.storage import materialize, materialize_with_metrics
from tagloom.tasks import (
    Batches,
    prepare_lookup_table,
    collect_at_most,
    estimate_num_tasks,
    map_batches,
)

IMAGES_PER_SHARD = 16_384
IMAGES_PER_PART = 1_048_576
# Shard counts are powers of two up to this limit, so one hash gives a term's shard in every load.
MAX_SHARDS = 4_096

# Maximum number of terms pushed down as a filter, which lets the scan skip non-matching pages.
_MAX_NAMED_TERMS = 200
# Terms with more blocks than this are split across tasks.
_BLOCKS_PER_SHARE = 65_536
# Number of term bitmaps that a task caches for its share of the blocks.
_CACHED_BITMAPS = 64
# Number of Arrow batches whose bit masks a task combines at a time.
_BATCHES_AT_ONCE = 32
# Approximate number of images per postings write task, and its maximum number of blocks per term.
_IMAGES_PER_TASK = 131_072
_BLOCKS_PER_STRETCH = 1_048_576
# Approximate number of set bits that each task renumbers during a merge.
_BITS_PER_TASK = 2_000_000
# Words never contain a colon, so site terms cannot collide with them.
_SITE_MARK = "site:"
_POSTINGS = "term string, load_no int, block bigint, bits bigint"
_IMAGES = "load_no int, number bigint, popularity int, image_id bigint, url string, digest bigint"
_REMOVED = "load_no int, number bigint, image_id bigint, removed_in int"
_FOUND = """search string, depth bigint, n_shares bigint, load_no int, n_hits bigint,
    numbers array<bigint>"""
_BLOCK = ["load_no", "block"]


def _shard(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("term"), n_shards).alias("shard")


def _part() -> Column:
    return F.expr(f"number div {IMAGES_PER_PART}").alias("part")


def _site_term(domain: Column) -> Column:
    return F.concat(F.lit(_SITE_MARK), domain)


def _digest() -> Column:
    """Hash the image attributes that affect search results, for change detection."""
    return F.xxhash64(F.to_json(F.struct("popularity", "url", "host", "title")))


def _to_bit_masks(numbered: DataFrame, *keys: str) -> DataFrame:
    """Convert each ``number`` to a ``block`` index and a single-bit mask in ``bits``."""
    block = "shiftright(number, 6) AS block"
    bits = "shiftleft(1L, int(number & 63)) AS bits"
    return numbered.selectExpr(*keys, "load_no", block, bits)


def _merge_bitmaps(pieces: DataFrame, *keys: str) -> DataFrame:
    """Combine ``bits`` with bitwise OR into one row per key, load and ``block``."""
    return pieces.groupBy(*keys, *_BLOCK).agg(F.bit_or("bits").alias("bits"))


def _combine_bit_masks(batches: Batches) -> Batches:
    """Pre-aggregate single-bit masks by term and block across consecutive batches of a task."""
    keys = ["term", *_BLOCK]
    for batch_group in itertools.batched(batches, _BATCHES_AT_ONCE):
        grouped = pa.Table.from_batches(batch_group).group_by(keys, use_threads=False)
        # Each bit occurs at most once, so a sum is equivalent to bitwise OR.
        combined = grouped.aggregate([("bits", "sum")]).rename_columns(
            {"bits_sum": "bits"}
        )
        # Sorting by term improves shuffle compression.
        yield from combined.sort_by("term").to_batches()


def _numbered(images: DataFrame, load_no: int) -> DataFrame:
    """Assign each image in a segment a sequential ``number`` in ranking order."""
    images = images.withColumn("load_no", F.lit(load_no))
    return number_rows(
        images, ["load_no"], search.hit_order(), "number", few_groups=True
    )


def _read_segment_tables(
    spark: SparkSession, folders: Iterable[str], table: str, schema: str
) -> DataFrame:
    paths = (f"{folder}/{table}" for folder in folders)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _read_tombstones(spark: SparkSession, folders: Iterable[str]) -> DataFrame | None:
    """Read the tombstones of the given loads, or return None if the loads are append-only."""
    tombstone_folders = [
        folder for folder in folders if storage.exists(spark, f"{folder}/removed")
    ]
    return (
        _read_segment_tables(spark, tombstone_folders, "removed", _REMOVED)
        if tombstone_folders
        else None
    )


def _read_live_images(spark: SparkSession, segments: Collection[str]) -> DataFrame:
    """Read the images that have not been deleted, with the ``load_no`` of their segment."""
    images = _read_segment_tables(spark, segments, "images", _IMAGES)
    tombstones = _read_tombstones(spark, segments)
    return (
        images
        if tombstones is None
        else images.join(tombstones, ["load_no", "number"], "left_anti")
    )


def indexed_images(spark: SparkSession, index_dir: str) -> DataFrame:
    """Return the ``image_id``, ``url``, ``popularity`` and ``load_no`` of every indexed image."""
    load_dirs = stored.list_load_dirs(spark, index_dir).values()
    images = _read_segment_tables(spark, load_dirs, "images", _IMAGES).drop(
        "number", "digest"
    )
    if (tombstones := _read_tombstones(spark, load_dirs)) is None:
        return images
    tombstones = tombstones.selectExpr("image_id AS removed_id", "removed_in")
    return images.join(
        tombstones, F.expr("image_id = removed_id AND load_no < removed_in"), "anti"
    )


def _write_segment(numbered: DataFrame, occurrences: DataFrame, folder: str) -> None:
    """Write a segment's numbered images and postings.

    ``occurrences`` must be unique on ``term``, ``load_no`` and ``number``.
    """

    def write_table(df: DataFrame, partition_col: str, table: str) -> None:
        df.write.option("compression", "zstd").partitionBy(partition_col).parquet(
            f"{folder}/{table}"
        )

    n_images = numbered.count()
    parallelism = numbered.sparkSession.sparkContext.defaultParallelism
    n_shards = min(MAX_SHARDS, 1 << (n_images // IMAGES_PER_SHARD).bit_length())
    n_tasks = max(parallelism, n_images // _IMAGES_PER_TASK)
    partial_bitmaps = (
        # Combine map-side: a groupBy would add a shuffle before the repartition by shard.
        map_batches(_to_bit_masks(occurrences, "term"), _combine_bit_masks, _POSTINGS)
        .select(
            "*", _shard(n_shards), F.expr(f"block div {_BLOCKS_PER_STRETCH} AS stretch")
        )
        .repartition(n_tasks, "shard", "stretch")
    )
    postings = _merge_bitmaps(partial_bitmaps, "shard", "stretch", "term").drop(
        "stretch"
    )
    postings = postings.sortWithinPartitions("shard", "term", "block")
    image_metadata = numbered.select(
        "load_no", "number", "popularity", "image_id", "url", "digest"
    )
    write_table(postings, "shard", f"postings/shards={n_shards}")
    write_table(image_metadata.select("*", _part()), "part", "images")


def _write_load(images: DataFrame, load_no: int, folder: str) -> None:
    new_images = images.select("popularity", "image_id", "url", "host", "title")
    numbered = _numbered(new_images, load_no).withColumn("digest", _digest())
    site_terms = F.transform(domain_suffixes("host"), _site_term)
    terms = F.concat(
        *(
            F.coalesce(term_array, F.array())
            for term_array in (words("title"), site_terms)
        )
    )
    occurrences = numbered.withColumn("term", F.explode(F.array_distinct(terms)))
    _write_segment(numbered, occurrences, folder)


def add_load(images: DataFrame, index_dir: str, load_no: int | None = None) -> int:
    """Index the catalog rows whose ``image_id`` is not yet indexed and return the load number.

    ``load_no`` defaults to the next load number. If that load already exists, this is a no-op.
    Only ids are read from earlier loads.
    """
    spark = images.sparkSession
    load_no, is_new = stored.resolve_load_number(spark, index_dir, load_no)
    if is_new:
        new_images = images.join(
            indexed_images(spark, index_dir), "image_id", "left_anti"
        )
        with stored.committing(spark, index_dir, f"load={load_no}") as staging_dir:
            _write_load(new_images, load_no, staging_dir)
    return load_no


def update(images: DataFrame, index_dir: str, load_no: int | None = None) -> int:
    """Sync the index to a full catalog snapshot in one load and return the load number.

    Missing images are deleted, new images are inserted, and images whose title, host, URL or
    popularity changed are reindexed. Unchanged images are not tokenised or written again. The
    update is atomic for searches. Loads are numbered as in `add_load`.
    """
    spark = images.sparkSession
    load_no, is_new = stored.resolve_load_number(spark, index_dir, load_no)
    if is_new:
        version_key = ["image_id", "digest"]
        incoming = images.withColumn("digest", _digest())
        existing = _read_live_images(
            spark, stored.list_segments(spark, index_dir).values()
        )
        stale = existing.join(incoming, version_key, "left_anti").select(
            "load_no", "number", "image_id"
        )
        with stored.committing(spark, index_dir, f"load={load_no}") as staging_dir:
            stale.withColumn("removed_in", F.lit(load_no)).write.parquet(
                f"{staging_dir}/removed"
            )
            _write_load(
                incoming.join(existing, version_key, "left_anti"), load_no, staging_dir
            )
    return load_no


def _renumber_postings(postings: DataFrame, numbered: DataFrame) -> DataFrame:
    """Return the ``term`` and new ``number`` of each set bit whose image is in ``numbered``.

    Each bitmap is joined to the old-to-new number mapping for its whole block and exploded only
    after that shuffle. Images close in rank stay close, so most of their bits are recombined
    within the same task.
    """
    n_tasks = estimate_num_tasks(postings, F.bit_count("bits"), _BITS_PER_TASK)
    number_mapping = (
        numbered.selectExpr(
            "former_load AS load_no",
            "shiftright(former_number, 6) AS block",
            "struct(int(former_number & 63) AS place, number) AS move",
        )
        .repartition(n_tasks, *_BLOCK)
        .groupBy(*_BLOCK)
        .agg(F.collect_list("move").alias("moves"))
    )
    return (
        postings.repartition(n_tasks, *_BLOCK)
        # Avoid a broadcast join: both sides are far larger in memory than Spark's size estimates.
        .join(number_mapping.hint("merge"), _BLOCK)
        .select("term", "bits", F.inline("moves"))
        .filter(F.getbit("bits", "place") == 1)
        .select("term", "number")
    )


def merge_loads(spark: SparkSession, index_dir: str) -> None:
    """Compact all loads into one segment from their existing postings. Results are unchanged."""
    segments = stored.list_segments(spark, index_dir)
    if len(segments) < 2:
        return
    column_renames = {"load_no": "former_load", "number": "former_number"}
    images = _read_live_images(spark, segments.values()).withColumnsRenamed(
        column_renames
    )
    numbered = _numbered(images, max(segments))
    postings = _read_segment_tables(spark, segments.values(), "postings", _POSTINGS)
    occurrences = _renumber_postings(postings, numbered).withColumn(
        "load_no", F.lit(max(segments))
    )
    with stored.committing(spark, index_dir, f"merged={max(segments)}") as staging_dir:
        _write_segment(numbered, occurrences, staging_dir)


def _read_postings(terms: DataFrame, segments: dict[int, str]) -> DataFrame:
    """Read the postings of each ``term``, pruning shards that cannot contain any of them."""
    spark, terms = terms.sparkSession, materialize(
        terms.select("term").distinct(), "terms"
    )
    term_hashes = [
        row.shard for row in terms.select(_shard(MAX_SHARDS)).distinct().collect()
    ]
    shard_paths = []
    for segment_dir in segments.values():
        (n_shards,) = stored.list_partition_numbers(
            spark, f"{segment_dir}/postings", "shards"
        )
        folder = f"{segment_dir}/postings/shards={n_shards}"
        existing_shards = set(stored.list_partition_numbers(spark, folder, "shard"))
        shard_paths += [
            f"{folder}/shard={n}"
            for n in existing_shards & {h % n_shards for h in term_hashes}
        ]
    postings = spark.read.schema(_POSTINGS).parquet(*shard_paths)
    if (term_rows := collect_at_most(terms, _MAX_NAMED_TERMS)) is None:
        return postings.join(terms, "term", "left_semi")
    return postings.filter(F.col("term").isin([row.term for row in term_rows]))


def _distinct_searches(keyed_queries: DataFrame) -> DataFrame:
    """Return each distinct ``search`` that has words, with its ``terms`` and maximum ``depth``."""
    site = F.nullif(F.substring_index("search", " ", 1), F.lit(""))
    terms = F.array_compact(F.array_append(search.search_words(), _site_term(site)))
    return (
        keyed_queries.filter(F.col("search").contains(" "))
        .groupBy("search")
        .agg((F.max(search.page_count()) * search.PAGE_SIZE).alias("depth"))
        .withColumn("terms", terms)
    )


def _select_anchor_terms(searches: DataFrame, postings: DataFrame) -> DataFrame:
    """Select each search's rarest term as its ``anchor``, dropping searches with unindexed terms.

    ``n_shares`` is the number of groups that the anchor's blocks are split into.
    """
    n_shares = F.ceil(F.col("rarest.count") / _BLOCKS_PER_SHARE)
    return (
        searches.withColumn("term", F.explode("terms"))
        .join(materialize(postings.groupBy("term").count(), "lengths"), "term", "left")
        .groupBy(*searches.columns)
        .agg(F.min(F.struct("count", "term")).alias("rarest"))
        .filter(F.isnotnull("rarest.count"))
        .select(
            *searches.columns,
            F.col("rarest.term").alias("anchor"),
            n_shares.alias("n_shares"),
        )
    )


def _build_anchor_blocks(searches: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one row per ``anchor`` and block, with the ``bitmaps`` of co-occurring terms.

    Each row serves all searches with that anchor for its block. Their terms are hashed into
    ``asked``, a 64-bit Bloom filter that keeps most other terms out of the row.
    """

    def build_anchor_row(anchor: Column) -> Column:
        def is_candidate(posting: Column) -> Column:
            is_requested = posting.mark.bitwiseAND(anchor.asked) != 0
            return is_requested & (posting.bits.bitwiseAND(anchor.bits) != 0)

        def intersect_with_anchor(posting: Column) -> Column:
            return F.struct(
                posting.term.alias("term"),
                posting.bits.bitwiseAND(anchor.bits).alias("bits"),
            )

        return F.struct(
            anchor.term.alias("anchor"),
            (F.col("block") % anchor.n_shares).alias("share"),
            F.transform(
                F.filter("postings", is_candidate), intersect_with_anchor
            ).alias("bitmaps"),
        )

    term_bit = F.expr("shiftleft(1L, int(xxhash64(term) & 63))")
    anchors = (
        searches.withColumn("term", F.explode("terms"))
        .groupBy("anchor", "n_shares")
        .agg(F.bit_or(term_bit).alias("asked"))
        .withColumnRenamed("anchor", "term")
    )
    anchor_or_null = F.when(
        F.isnotnull("asked"), F.struct("term", "bits", "n_shares", "asked")
    )
    return (
        postings.join(prepare_lookup_table(anchors), "term", "left")
        .repartition(*_BLOCK)
        .groupBy(*_BLOCK)
        .agg(
            F.collect_list(F.struct("term", "bits", term_bit.alias("mark"))).alias(
                "postings"
            ),
            F.collect_list(anchor_or_null).alias("anchors"),
        )
        .select(*_BLOCK, F.inline(F.transform("anchors", build_anchor_row)))
    )


def _first_set_bits(blocks: np.ndarray, bits: np.ndarray, n: int) -> np.ndarray:
    """Return the image numbers of the first ``n`` set bits. Blocks must be in ascending order."""
    nonzero_indices = np.flatnonzero(bits)[:n]
    positions = np.flatnonzero(
        np.unpackbits(bits[nonzero_indices].view(np.uint8), bitorder="little")
    )[:n]
    return 64 * blocks[nonzero_indices[positions // 64]] + positions % 64


def _intersect_bitmaps(searches: pa.Table, share: pa.Table) -> pa.Table:
    """Intersect each search's term bitmaps over one share of its anchor's blocks."""
    if not len(searches) or not len(share):
        return pa.table({})
    share = share.sort_by([(name, "ascending") for name in _BLOCK])
    blocks = np.asarray(share["block"])
    bitmaps = share["bitmaps"].combine_chunks()
    loads, starts = np.unique(share["load_no"], return_index=True)
    load_slices = list(map(slice, starts, [*starts[1:], None]))
    terms, all_bits = bitmaps.flatten().flatten()
    terms, all_bits = terms.dictionary_encode(), np.asarray(all_bits)
    row_indices = np.asarray(bitmaps.value_parent_indices())
    term_codes = np.asarray(terms.indices)
    index_groups = np.split(term_codes.argsort(), np.bincount(term_codes).cumsum())
    indices_by_term = dict(zip(terms.dictionary.to_pylist(), index_groups))

    @functools.lru_cache(_CACHED_BITMAPS)
    def get_bitmap(term: str) -> np.ndarray:
        bits = np.zeros(len(blocks), "<u8")
        indices = indices_by_term.get(term, [])
        bits[row_indices[indices]] = all_bits[indices]
        return bits

    counts, numbers = [], []
    for search_terms, depth in zip(
        searches["terms"].to_pylist(), searches["depth"].to_pylist()
    ):
        intersection = functools.reduce(np.bitwise_and, map(get_bitmap, search_terms))
        counts += [
            int(np.bitwise_count(intersection[span]).sum()) for span in load_slices
        ]
        numbers += [
            _first_set_bits(blocks[span], intersection[span], max(depth, 0))
            for span in load_slices
        ]
    repeated = searches.take(np.arange(len(searches)).repeat(len(loads)))
    hit_columns = {
        "load_no": np.tile(loads, len(searches)),
        "n_hits": counts,
        "numbers": numbers,
    }
    return pa.table(
        {name: repeated[name] for name in ("search", "depth", "n_shares")} | hit_columns
    )


def _intersect_postings(searches: DataFrame, postings: DataFrame) -> DataFrame:
    """Return ``n_hits`` and the top image ``numbers`` per search, load and anchor share.

    Searches and blocks are cogrouped, so their cross product is never materialized as rows.
    """
    ship_package(searches.sparkSession)
    searches = materialize(_select_anchor_terms(searches, postings), "searches")
    search_shares = searches.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1))
    )
    grouped_blocks = _build_anchor_blocks(searches, postings).groupBy("anchor", "share")
    return (
        search_shares.groupBy("anchor", "share")
        .cogroup(grouped_blocks)
        .applyInArrow(_intersect_bitmaps, _FOUND)
    )


def _apply_tombstones(postings: DataFrame, segments: dict[int, str]) -> DataFrame:
    """Clear the bits of deleted images so that they are neither counted nor ranked as hits."""
    if (
        tombstones := _read_tombstones(postings.sparkSession, segments.values())
    ) is None:
        return postings
    masks = materialize(
        _merge_bitmaps(_to_bit_masks(tombstones)).withColumnRenamed("bits", "mask"),
        "masks",
    )
    return (
        postings.join(masks, _BLOCK, "left")
        .withColumn("bits", F.expr("bits & ~coalesce(mask, 0)"))
        .filter("bits != 0")
        .drop("mask")
    )


def _top_numbers_per_load(found: DataFrame, max_depth: int) -> DataFrame:
    """Return the image ``number`` of each top hit per search and load."""
    group_keys = ["search", "load_no"]
    single_share, multi_share = (
        found.filter(condition).select(
            *group_keys, "depth", F.explode("numbers").alias("number")
        )
        for condition in ("n_shares = 1", "n_shares > 1")
    )
    return single_share.union(
        top_n_variable(multi_share, group_keys, ["number"], max_depth).drop("rank")
    )


def _collect_top_hits(
    numbers: DataFrame, segments: dict[int, str], max_depth: int
) -> DataFrame:
    numbers = materialize(numbers, "hits")
    partitions = numbers.select("load_no", _part()).distinct().collect()
    folders = [
        f"{segments[load_no]}/images/part={part}" for load_no, part in partitions
    ]
    images = numbers.sparkSession.read.schema(_IMAGES).parquet(*folders)
    hits = numbers.join(images, ["load_no", "number"])
    sorted_hits = F.sort_array(
        F.collect_list(F.struct("rank", "image_id", "url"))
    ).alias("hits")
    ranked = first_n(hits, ["search"], search.hit_order(), min(max_depth, MAX_RANK))
    return ranked.filter("rank <= depth").groupBy("search").agg(sorted_hits)


def answer(queries: DataFrame, index_dir: str, up_to: int | None = None) -> DataFrame:
    """Add each query's total hit count (``n_hits``) and the ``hits`` on its requested ``pages``.

    Queries and hits are defined as in `search.search_pages`. With ``up_to``, the index is queried
    as of that load.
    """
    keyed_queries = queries.withColumn("search", search.search_key("query"))
    searches, max_depth = materialize_with_metrics(
        _distinct_searches(keyed_queries), "terms", F.max("depth")
    )
    max_depth = max(max_depth or 0, 0)
    segments = stored.list_segments(queries.sparkSession, index_dir, up_to)
    postings = _read_postings(
        searches.select(F.explode("terms").alias("term")), segments
    )
    postings = materialize(_apply_tombstones(postings, segments), "postings")
    matches = materialize(_intersect_postings(searches, postings), "found")
    hit_counts = matches.groupBy("search").agg(F.sum("n_hits").alias("n_hits"))
    top_hits = _collect_top_hits(
        _top_numbers_per_load(matches, max_depth), segments, max_depth
    )
    results = materialize(hit_counts.join(top_hits, "search", "left"), "answers")
    requested_hits = F.filter(
        "hits", lambda hit: hit.rank <= search.page_count() * search.PAGE_SIZE
    )
    # A sort-merge join keeps identical searches adjacent, so their long hit lists compress well.
    return keyed_queries.join(results.hint("merge"), "search", "left").select(
        *queries.columns,
        F.coalesce("n_hits", F.lit(0)).alias("n_hits"),
        F.coalesce(requested_hits, F.array()).alias("hits"),
    )
