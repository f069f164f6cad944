"""Near-duplicate detection using SimHash fingerprints and a Gray-order hierarchical index.

Distinct fingerprints are globally sorted by Gray rank and split into pages. The bits common to each
page form a leaf of a page index, which identifies the page pairs that may contain nearby codes.
Only those pairs are compared, by probing the `GrayIndex` of one page with the codes of the other.

With a single sort order, differences in the leading bits would pair every page with hundreds of
others. The index therefore covers ``max_distance + 1`` bit rotations of each fingerprint. Nearby
fingerprints share a prefix in at least one rotation, so each rotation can prune prefix mismatches.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagloom.llm.batches import (
    make_batch_builder,
    map_slices,
    concat_ranges,
    concat_utf8,
    split_words,
)
from tagloom.llm.components import connected_components
from tagloom.llm.gray_index import GrayIndex
from tagloom.sources.storage import materialize
from tagloom.tasks import Batches, map_batches, get_parallelism

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
PAGE_SIZE = 65_536

_SEED = 42
# The page size grows to stay within this page count, which caps the page index at about 50 MB.
_MAX_PAGES = 1_000_000


def simhashes(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words = split_words(texts)
    data, offsets = concat_utf8(words.values)
    non_empty = np.flatnonzero(words.counts)
    n_shingles = np.maximum(words.counts[non_empty] - shingle_words + 1, 1)
    shingle_starts = concat_ranges(words.bounds[non_empty], n_shingles)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words,
        np.repeat(words.bounds[non_empty + 1], n_shingles),
    )
    byte_slices = map(
        slice, offsets[shingle_starts].data, (offsets[shingle_ends] - 1).data
    )
    digests = map(
        xxhash.xxh64_intdigest, map(data.__getitem__, byte_slices), repeat(_SEED)
    )
    hashes = np.fromiter(digests, np.uint64, len(shingle_starts)).view(np.int64)
    fingerprints = np.zeros(len(texts), np.int64)
    text_starts = np.cumsum(n_shingles) - n_shingles
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, text_starts)
        fingerprints[non_empty] |= (2 * votes > n_shingles).astype(np.int64) << bit
    return fingerprints


def gray_rank(code: Column) -> Column:
    """Return a 64-bit code's rank in the reflected Gray sequence, starting at the minimum long."""
    rank = F.aggregate(
        F.lit([1, 2, 4, 8, 16, 32]),
        code,
        lambda acc, shift: acc.bitwiseXOR(
            F.call_function("shiftrightunsigned", acc, shift)
        ),
    )
    return rank.bitwiseXOR(F.lit(-(2**63)))


def _prefix_length(max_distance: int) -> int:
    return 64 // (max_distance + 1)


def _prefix_mask(max_distance: int) -> int:
    return 2**64 - 2 ** (64 - _prefix_length(max_distance))


def _as_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)


def _paginate_rotations(
    fingerprints: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Expand each fingerprint into its rotations and assign page numbers in Gray order."""
    rotations = [i * _prefix_length(max_distance) for i in range(max_distance + 1)]
    n_entries = fingerprints.count() * len(rotations)
    page_size = max(page_size, math.ceil(n_entries / _MAX_PAGES))
    n_partitions = max(
        get_parallelism(fingerprints.sparkSession), n_entries // (32 * page_size)
    )
    rotated = F.expr(
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)"
    )
    entries = (
        fingerprints.select("fingerprint", F.explode(F.lit(rotations)).alias("turn"))
        .withColumns({"code": rotated, "rank": gray_rank(rotated)})
        .repartitionByRange(n_partitions, "turn", "rank")
        .sortWithinPartitions("turn", "rank")
        .withColumn(
            "page", F.expr(f"monotonically_increasing_id() div {page_size} + turn")
        )
    )
    return materialize(entries, "pages")


def _build_page_index(entries: DataFrame) -> dict[str, np.ndarray]:
    """Collect each page's common bits and its first and last code, sorted by page number."""
    page_stats = entries.groupBy("page", "turn").agg(
        F.bit_and("code").alias("pattern"),
        F.expr("bit_and(code) | ~bit_or(code)").alias("mask"),
        F.min_by("code", "rank").alias("first"),
        F.max_by("code", "rank").alias("last"),
    )
    table = page_stats.toArrow().sort_by("page")
    key_columns = {name: table[name].to_numpy() for name in ("page", "turn")}
    return key_columns | {
        name: _as_uint64(table[name]) for name in ("pattern", "mask", "first", "last")
    }


def _probe_page_index(
    batch: pa.RecordBatch,
    page_stats: dict[str, np.ndarray],
    page_index: GrayIndex,
    max_distance: int,
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each page in the batch with a candidate page and the rows that may match it."""
    prefix_mask = _prefix_mask(max_distance)
    codes = _as_uint64(batch["code"])
    row_pages = np.searchsorted(page_stats["page"], batch["page"].to_numpy())
    batch_pages = np.unique(row_pages)
    matches = page_index.search(
        page_stats["pattern"][batch_pages],
        max_distance,
        prefix_mask,
        page_stats["mask"][batch_pages],
    )
    for probes, candidates in matches:
        for page, candidate in zip(batch_pages[probes], candidates):
            rows = np.flatnonzero(row_pages == page)
            if candidate != page:
                nearest_code = page_stats["first" if candidate > page else "last"][
                    candidate
                ]
                rows = rows[(codes[rows] ^ nearest_code) & np.uint64(prefix_mask) == 0]
            if len(rows) and page_stats["turn"][page] == page_stats["turn"][candidate]:
                yield page, candidate, rows


def _candidate_page_pairs(
    entries: DataFrame, page_stats: Broadcast, max_distance: int
) -> DataFrame:
    """Return page fragments keyed by each page pair that the page index cannot prune."""
    schema = StructType.fromDDL(
        "low long, high long, is_low boolean, "
        "ranks array<long>, codes array<long>, fingerprints array<long>"
    )
    build_batch = make_batch_builder(schema)

    def route_fragments(batches: Batches) -> Batches:
        page_index = GrayIndex(page_stats.value["pattern"], page_stats.value["mask"])
        for batch in batches:
            columns = [
                batch[name].to_numpy() for name in ("rank", "code", "fingerprint")
            ]
            for page, candidate, rows in _probe_page_index(
                batch, page_stats.value, page_index, max_distance
            ):
                row = (
                    *sorted((page, candidate)),
                    page <= candidate,
                    *(values[rows] for values in columns),
                )
                yield build_batch([[value] for value in row])

    return map_batches(entries, route_fragments, schema)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply edges to a union-find array that maps each element to its set's smallest member."""
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _build_spanning_forest(fragments: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest of the near-duplicate edges within one page or between two."""
    ranks, codes, fingerprints = (
        fragments[name].combine_chunks().flatten().to_numpy()
        for name in ("ranks", "codes", "fingerprints")
    )
    order = np.argsort(ranks, kind="stable")
    codes = codes[order].view(np.uint64)
    fingerprints = fingerprints[order]
    n_low = len(
        fragments.filter(fragments["is_low"])["codes"].combine_chunks().flatten()
    )
    first_probe = n_low % len(codes)
    roots = np.arange(len(codes))
    for probes, matches in GrayIndex(codes[:n_low]).search(
        codes[first_probe:], max_distance, _prefix_mask(max_distance)
    ):
        roots = _union_components(roots, probes + first_probe, matches)
    non_roots = np.flatnonzero(roots != np.arange(len(codes)))
    return pa.table(
        {"left": fingerprints[roots[non_roots]], "right": fingerprints[non_roots]}
    )


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return ``fingerprint`` and ``component`` for each fingerprint that has a near duplicate.

    Input fingerprints must be distinct. Regardless of their density, a task holds at most two pages
    and emits fewer edges than codes.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    entries = _paginate_rotations(fingerprints, max_distance, page_size)
    page_stats = fingerprints.sparkSession.sparkContext.broadcast(
        _build_page_index(entries)
    )
    edges = (
        _candidate_page_pairs(entries, page_stats, max_distance)
        .groupBy("low", "high")
        .applyInArrow(
            lambda fragments: _build_spanning_forest(fragments, max_distance),
            "left long, right long",
        )
    )
    return connected_components(edges).toDF("fingerprint", "component")


def _fingerprint_batch(
    ids: pa.Array, hashes: pa.Array, texts: pa.Array, shingle_words: int
):
    return ids, hashes, simhashes(texts, shingle_words)


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's component and ``first`` row."""
    doc_fingerprints = map_slices(
        docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text"),
        partial(_fingerprint_batch, shingle_words=shingle_words),
        "doc_id long, text_hash long, fingerprint long",
    )
    doc_fingerprints = materialize(doc_fingerprints, "fingerprints")
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    distinct = doc_fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )
    distinct = materialize(distinct, "distinct-fingerprints")
    members = distinct.join(
        fingerprint_components(distinct, max_distance), "fingerprint", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    return doc_fingerprints, materialize(members, "members")


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and near-duplicate group ``component_id``.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``. Each group
    is a connected component, identified by its smallest doc_id.

    A text shorter than a shingle counts as one shingle, and long texts are not truncated. Null and
    blank texts have fingerprint zero and are matched like any other. Duplicate rows are preserved,
    a group with only null IDs has a null ``component_id``, and empty input returns no rows. Only
    ``doc_id`` and ``text`` are read.
    """
    doc_fingerprints, members = _group_by_fingerprint(docs, shingle_words, max_distance)
    component_ids = members.groupBy("component").agg(
        F.min("first.doc_id").alias("component_id")
    )
    component_ids = members.drop("first").join(
        materialize(component_ids, "group-names"), "component"
    )
    return doc_fingerprints.join(component_ids, "fingerprint").select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def _row_key(doc_id: Column, text_hash: Column) -> list[Column]:
    return [
        F.coalesce(doc_id.cast("string"), F.lit("")).alias("id"),
        text_hash.alias("text_hash"),
    ]


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the `near_duplicate_groups`.

    The row with the smallest doc_id is kept; null IDs sort last, and ties are broken by text hash.
    Among rows with the same ID and text, an arbitrary one is kept.
    """
    _, members = _group_by_fingerprint(docs, shingle_words, max_distance)
    canonical_rows = members.groupBy("component").agg(F.min("first").alias("first"))
    canonical_keys = canonical_rows.select(
        *_row_key(F.col("first.doc_id"), F.col("first.text_hash"))
    )
    keyed_docs = docs.select(
        *_row_key(F.col("doc_id"), F.xxhash64("text")), F.struct("*").alias("row")
    )
    # Unlike a semi join, an inner join leaves the rows partitioned for dropDuplicates.
    matched_docs = keyed_docs.join(
        materialize(canonical_keys, "keepers"), canonical_keys.columns
    )
    return matched_docs.dropDuplicates(canonical_keys.columns).select("row.*")
