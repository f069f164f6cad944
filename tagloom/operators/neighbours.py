"""Nearest neighbour search by Euclidean distance, without materializing a cross join.

Probes (query vectors) are hashed into blocks of bounded size, and each task emits only the top
matches per probe. Exact search streams the candidates from storage for each block, so the number
of times a vector is shuffled does not grow with the tables. Approximate search uses an inverted
file (IVF) index: both sides are assigned to cells around k-means centroids, each probe searches
only its nearest cells, and the probe and candidate blocks of each cell are cogrouped.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tagloom.functions.distances import (
    find_nearest_neighbours,
    top_n_per_group,
    pairwise_squared_distances,
)
from tagloom.operators.clustering import fit_centroids
from tagloom.operators.ranking import sample_at_most, top_n
from tagloom.session import ship_package
from tagloom.sources import storage
from tagloom.sources.storage import materialize
from tagloom.tasks import (
    Batches,
    prepare_lookup_table,
    map_batches,
    get_parallelism,
    split_for_distance_matrix,
    to_matrix,
)

# Maximum number of vector elements that a task holds in memory per side (probes or candidates).
BLOCK_CAPACITY = 2_000_000

# Number of vector elements decoded per Parquet read batch.
_READ_AT_ONCE = 65_536
# Maximum number of elements in the broadcast centroid matrix.
_CENTRE_CAPACITY = 8_000_000
_TRAINING_ROWS_PER_CELL = 100
_TRIAL_PROBES = 1_000
_PAIRS = (
    "probe_id bigint, rank int, match_id bigint, half_square double, tie_group double"
)


def _block_counts(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the number of probe blocks (``probes``) and candidate blocks (``matches``) per cell."""
    element_counts = probes.select(
        "cell", F.size("vector").alias("probes"), F.lit(0).alias("matches")
    )
    element_counts = element_counts.union(
        candidates.select("cell", F.lit(0), F.size("vector"))
    )
    n_blocks = (
        F.ceil(F.sum(side) / BLOCK_CAPACITY).alias(side)
        for side in ("probes", "matches")
    )
    return prepare_lookup_table(
        element_counts.groupBy("cell")
        .agg(*n_blocks)
        .filter("probes > 0 AND matches > 0")
    )


def top_k_per_block(
    probes: DataFrame, candidates: DataFrame, k: int, skip_self: bool
) -> DataFrame:
    """Return each probe's top ``k`` matches from every candidate block in its assigned cells."""

    def group_into_blocks(df: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            df.join(block_counts, "cell")
            .withColumn(side, F.pmod(F.xxhash64("id"), side))
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
            )
            # Both sides derive from ``block_counts``; re-alias to avoid ambiguous column references.
            .select(
                *(
                    F.col(name).alias(name)
                    for name in (*block_counts.columns, "id", "vector")
                )
            )
            # Blocks are small but compute-heavy, so Spark would otherwise put too many in one task.
            .repartition(get_parallelism(df.sparkSession), *block_counts.columns)
            .groupBy(*block_counts.columns)
        )

    def search_block_pair(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return pa.table({})
        probe_arrays, candidate_arrays = (
            (np.asarray(table["id"]), to_matrix(table["vector"]))
            for table in (left, right)
        )
        return pa.concat_tables(
            map(
                pa.table,
                find_nearest_neighbours(*probe_arrays, *candidate_arrays, k, skip_self),
            )
        )

    ship_package(probes.sparkSession)
    block_counts = _block_counts(probes, candidates)
    cogrouped = group_into_blocks(probes, "probes", "matches").cogroup(
        group_into_blocks(candidates, "matches", "probes")
    )
    return cogrouped.applyInArrow(search_block_pair, _PAIRS)


def _top_k_across_cells(
    probes: DataFrame, candidates: DataFrame, k: int, skip_self: bool
) -> DataFrame:
    """Return each probe's top ``k`` matches across all of its assigned cells."""
    return _rank_matches(top_k_per_block(probes, candidates, k, skip_self), k)


def _rank_matches(pairs: DataFrame, k: int) -> DataFrame:
    top_matches = top_n(pairs, ["probe_id"], ["tie_group", "match_id"], k)
    return top_matches.select("probe_id", "rank", "match_id", "half_square")


def _prepare_points(df: DataFrame) -> DataFrame:
    return df.select(
        "id", F.col("vector").cast("array<double>"), F.size("vector").alias("cell")
    )


def _prune_duplicate_candidates(
    candidates: DataFrame, k: int, skip_self: bool
) -> DataFrame:
    """Keep only the lowest ids among duplicate vectors, as the rest can never reach the top ``k``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return top_n(_prepare_points(candidates), ["vector"], ["id"], k + skip_self).drop(
        "rank"
    )


def _iter_vector_batches(
    folder: str, shard: slice, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of vectors of the given length from one shard of a table's Parquet files."""
    filesystem, path = storage.resolve_filesystem(folder)
    for file in sorted(ds.dataset(path, filesystem=filesystem).files)[shard]:
        # By default, Arrow reads a whole row group or file before returning the first rows.
        with pq.ParquetFile(
            file, filesystem=filesystem, buffer_size=2**20, pre_buffer=False
        ) as reader:
            for batch in reader.iter_batches(
                _READ_AT_ONCE // length + 1, use_threads=False
            ):
                yield batch.filter(pc.equal(batch["cell"], length))


def _iter_vector_blocks(
    folder: str, shard: slice, length: int, capacity: int
) -> Iterator[tuple]:
    """Yield a shard's vectors as ``(ids, matrix)`` blocks of about ``capacity`` elements.

    The buffers are reused, so each block overwrites the previous one.
    """
    n_rows, offset = capacity // length + 1, 0
    ids = np.empty(n_rows, np.int64)
    matrix = np.empty((n_rows, length))
    for remaining in _iter_vector_batches(folder, shard, length):
        while len(remaining):
            chunk = remaining[: n_rows - offset]
            remaining = remaining[n_rows - offset :]
            row_slice = slice(offset, offset + len(chunk))
            ids[row_slice], matrix[row_slice] = np.asarray(chunk["id"]), to_matrix(
                chunk["vector"]
            )
            offset = row_slice.stop % n_rows
            if not offset:
                yield ids, matrix
    if offset:
        yield ids[:offset], matrix[:offset]


def _streaming_top_k(
    probes: pa.Table, blocks: Iterator[tuple], k: int, skip_self: bool
):
    probe_arrays = (np.asarray(probes["id"]), to_matrix(probes["vector"]))
    top_matches = []
    for candidate_arrays in blocks:
        block_matches = map(
            pa.table,
            find_nearest_neighbours(*probe_arrays, *candidate_arrays, k, skip_self),
        )
        pairs = pa.concat_tables([*top_matches, *block_matches]).sort_by("probe_id")
        probe_ids, *sort_keys = (
            np.asarray(pairs[name]) for name in ("probe_id", "tie_group", "match_id")
        )
        top_matches = [pairs.take(top_n_per_group(probe_ids, k, *sort_keys)[0])]
    return top_matches[0] if top_matches else pa.table({})


def nearest(
    probes: DataFrame, candidates: DataFrame, k: int, *, skip_self: bool = False
) -> DataFrame:
    """Find each probe's exact ``k`` nearest neighbours among candidates of the same vector length.

    Both inputs need an ``id`` and a finite ``vector``. Returns ``probe_id``, ``rank``, ``match_id``
    and ``half_square``: half the squared distance, which equals cosine distance for unit vectors.
    Values equal to nine decimal places are ordered by id. ``skip_self`` excludes candidates with
    the same id as the probe.
    """
    spark = probes.sparkSession
    capacity = BLOCK_CAPACITY
    folder = storage.new_scratch_dir(spark, "candidates")
    n_tasks = get_parallelism(spark)
    _prune_duplicate_candidates(candidates, k, skip_self).write.parquet(folder)

    def search_block(block: pa.Table) -> pa.Table:
        length, shard, n_shards = (
            block[name][0].as_py() for name in ("cell", "share", "n_shares")
        )
        candidate_blocks = _iter_vector_blocks(
            folder, slice(shard, None, n_shards), length, capacity
        )
        return _streaming_top_k(block, candidate_blocks, k, skip_self)

    # To keep all cores busy with few probes, first use smaller blocks, then shard the candidates.
    n_elements = F.sum("cell")
    n_blocks = F.ceil(
        F.greatest(n_elements / capacity, F.least(n_elements / 10_000, F.lit(n_tasks)))
    )
    n_shards = F.ceil(n_tasks / n_blocks).alias("n_shares")
    block_counts = (
        _prepare_points(probes)
        .groupBy("cell")
        .agg(n_blocks.alias("n_blocks"), n_shards)
    )
    blocks = (
        _prepare_points(probes)
        .join(prepare_lookup_table(block_counts), "cell")
        .withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks"))
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1)))
        .repartition(n_tasks, "cell", "block", "share")
    )
    ship_package(spark)
    return _rank_matches(
        blocks.groupBy("cell", "block", "share").applyInArrow(search_block, _PAIRS), k
    )


def _assign_nearest_cells(
    df: DataFrame,
    centroids: np.ndarray,
    cell_sizes: np.ndarray,
    min_cells: int = 1,
    min_rows: int = 0,
) -> DataFrame:
    """Assign each row to its ``min_cells`` nearest cells, adding more until they hold ``min_rows``."""
    broadcast_cells = df.sparkSession.sparkContext.broadcast((centroids, cell_sizes))

    def assign_cells(batches: Batches) -> Batches:
        centroids, cell_sizes = broadcast_cells.value
        max_cells = min(max(min_cells, min_rows), len(centroids))
        for batch in batches:
            for chunk in split_for_distance_matrix(batch, len(centroids)):
                distances = pairwise_squared_distances(
                    to_matrix(chunk["vector"]), centroids
                )
                distances[:, cell_sizes == 0] = np.inf
                nearest_cells = np.argpartition(distances, max_cells - 1)[:, :max_cells]
                nearest_cells = np.take_along_axis(
                    nearest_cells,
                    np.take_along_axis(distances, nearest_cells, 1).argsort(),
                    1,
                )
                preceding_rows = (
                    cell_sizes[nearest_cells].cumsum(axis=1) - cell_sizes[nearest_cells]
                )
                is_assigned = (np.arange(max_cells) < min_cells) | (
                    preceding_rows < min_rows
                )
                offsets = np.append(0, is_assigned.sum(axis=1).cumsum()).astype(
                    np.int32
                )
                cells = pa.ListArray.from_arrays(offsets, nearest_cells[is_assigned])
                yield chunk.append_column("cells", cells)

    schema = "id bigint, vector array<double>, cells array<bigint>"
    assignments = materialize(
        map_batches(df.drop("cell"), assign_cells, schema), "routes"
    )
    return assignments.select("id", "vector", F.explode("cells").alias("cell"))


def _estimate_cells_to_probe(
    points: DataFrame, indexed: DataFrame, centroids: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many cells to search to reach ``recall``, using a sample's exact neighbours."""
    sample = materialize(sample_at_most(points, "id", _TRIAL_PROBES), "trial")
    match_cells = indexed.select(F.col("id").alias("match_id"), "cell")
    exact_matches = (
        _top_k_across_cells(sample, _prepare_points(indexed), k, True)
        .join(match_cells, "match_id")
        .toArrow()
    )
    probes = sample.toArrow()
    cell_ranks = (
        pairwise_squared_distances(to_matrix(probes["vector"]), centroids)
        .argsort()
        .argsort()
    )
    match_cell_ranks = cell_ranks[
        np.asarray(pc.index_in(exact_matches["probe_id"], probes["id"])),
        exact_matches["cell"],
    ]
    return (
        1 + int(np.quantile(match_cell_ranks, recall, method="higher"))
        if len(match_cell_ranks)
        else 1
    )


def nearest_approx(points: DataFrame, k: int, recall: float) -> DataFrame:
    """Approximate `nearest` between each point and the other points, with a target ``recall``.

    All vectors must have the same length. Samples are used to fit the centroids and to estimate
    how many cells to search. They only guide the search: every point is indexed and gets ``k``
    matches with exact distances.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    candidates = materialize(_prune_duplicate_candidates(points, k, True), "candidates")
    points = _prepare_points(points)
    n_candidates, n_dims = candidates.agg(F.count("*"), F.max("cell")).first()
    if n_candidates == 0:
        return _top_k_across_cells(points, candidates, k, True)
    n_cells = max(
        2, min(math.isqrt(n_candidates), _CENTRE_CAPACITY // max(n_dims, 256))
    )
    sample = candidates.sample(
        min(1.0, _TRAINING_ROWS_PER_CELL * n_cells / n_candidates), seed=0
    )
    centroids = fit_centroids(sample, n_cells, quick=True)
    indexed = _assign_nearest_cells(candidates, centroids, np.ones(len(centroids)))
    cell_ids, counts = zip(*indexed.groupBy("cell").count().collect())
    cell_sizes = np.bincount(cell_ids, counts, len(centroids))
    n_cells_to_probe = _estimate_cells_to_probe(points, indexed, centroids, k, recall)
    probes = _assign_nearest_cells(
        points, centroids, cell_sizes, n_cells_to_probe, k + 1
    )
    return _top_k_across_cells(probes, indexed, k, True)
