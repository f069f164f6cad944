"""Persistent similarity index for unit vectors using random-hyperplane LSH (Charikar, 2002).

    planes    the hyperplanes, sampled once; they are data-independent and never need refitting
    load=N    one entry per vector and hash table, sorted by table and hash code, plus a tombstone
              for each id that the load deletes from earlier loads
    merged=N  all loads up to N compacted into one segment, without the deleted entries

A bucket is a hash code prefix whose length depends on the current index size. Queries use
multi-probe LSH (Lv et al., 2007): each probe vector searches its own bucket in every table, then as
many neighbouring buckets as `hyperplanes` computes are needed for the target recall. The guarantee
holds for any data distribution: a probe with no close neighbour ends up scanning a whole table.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions import hyperplanes
from tagloom.functions.distances import TIE_TOLERANCE
from tagloom.functions.hyperplanes import CODE_BITS
from tagloom.operators.neighbours import top_k_per_block
from tagloom.operators.ranking import number_rows, top_n
from tagloom.sources import storage, stored
from tagloom.sources.storage import materialize, materialize_with_metrics
from tagloom.tasks import (
    Batches,
    map_batches,
    repartition_small_input,
    split_for_distance_matrix,
    to_matrix,
)

N_TABLES = 8
BUCKET_ROWS = 256

# Widen the search gradually: a probe's current k-th match may be far worse than its final one.
_BITS_PER_ROUND = 3
_VISIT_BATCH_SIZE = 8_192
# Sentinel value of the ``table`` column for tombstone rows.
_TOMBSTONE = -1
_ENTRY_SCHEMA = "table int, code bigint, id bigint, vector array<double>, copy_no bigint, load_no int"
_MATCHES_TYPE = "array<struct<rank int, match_id bigint, cosine double>>"
_PROBE_SCHEMA = f"id bigint, vector array<double>, matches {_MATCHES_TYPE}, n_freed bigint, is_open boolean"


def _read_live_entries(
    spark: SparkSession, index_dir: str, up_to: int | None = None
) -> DataFrame:
    """Read the index entries that have not been deleted by a later load."""
    entries = spark.read.schema(_ENTRY_SCHEMA).parquet(
        *stored.list_segments(spark, index_dir, up_to).values()
    )
    is_tombstone = F.col("table") == _TOMBSTONE
    tombstones = entries.filter(is_tombstone).selectExpr(
        "id AS marked_id", "load_no AS marked_in"
    )
    if tombstones.isEmpty():
        return entries
    is_deleted = (F.col("id") == F.col("marked_id")) & (
        F.col("load_no") < F.col("marked_in")
    )
    return entries.filter(~is_tombstone).join(
        materialize(tombstones, "marks"), is_deleted, "left_anti"
    )


def indexed_ids(spark: SparkSession, index_dir: str) -> DataFrame:
    """Return the ``id`` and ``load_no`` of every live vector in the index."""
    return (
        _read_live_entries(spark, index_dir)
        .filter(F.col("table") == 0)
        .select("id", "load_no")
    )


def _read_hyperplanes(spark: SparkSession, index_dir: str) -> np.ndarray:
    tables = spark.read.parquet(f"{index_dir}/planes").collect()
    return np.array([normals for _, normals in sorted(tables)])


def create(
    spark: SparkSession, index_dir: str, dimension: int, n_tables: int = N_TABLES
) -> None:
    """Create an index for vectors of the given dimension if one does not already exist."""
    if not storage.exists(spark, f"{index_dir}/planes"):
        planes = np.random.default_rng(0).standard_normal(
            (n_tables, CODE_BITS, dimension)
        )
        tables = pa.table({"table": range(n_tables), "normals": planes.tolist()})
        stored.commit_folder(
            spark.createDataFrame(tables).coalesce(1), index_dir, "planes"
        )


def _hash_vectors(vectors: DataFrame, index_dir: str) -> DataFrame:
    planes = _read_hyperplanes(vectors.sparkSession, index_dir)

    def hash_batches(batches: Batches) -> Batches:
        for chunk in (
            chunk
            for batch in batches
            for chunk in split_for_distance_matrix(batch, planes[..., 0].size)
        ):
            codes = hyperplanes.to_hash_codes(
                hyperplanes.project_onto_planes(to_matrix(chunk["vector"]), planes)
            )
            yield chunk.append_column("codes", pa.array(list(codes)))

    # Number duplicate vectors so searches can skip most: only the lowest ids can reach the top k.
    numbered = number_rows(
        vectors.select("id", "vector"), ["vector"], ["id"], "copy_no"
    )
    schema = "id bigint, vector array<double>, copy_no bigint, codes array<bigint>"
    hashed = map_batches(numbered, hash_batches, schema)
    return hashed.select(
        F.posexplode("codes").alias("table", "code"), *numbered.columns
    )


def _commit_entries(entries: DataFrame, index_dir: str, folder: str) -> None:
    stored.commit_folder(entries.sort("table", "code", "id"), index_dir, folder)


def add_load(vectors: DataFrame, index_dir: str, load_no: int | None = None) -> int:
    """Index each unit ``vector`` whose ``id`` is not yet indexed and return the load number.

    ``load_no`` defaults to the next load number. If that load already exists, this is a no-op.
    Only ids are read from earlier loads.
    """
    spark = vectors.sparkSession
    load_no, is_new = stored.resolve_load_number(spark, index_dir, load_no)
    if is_new:
        entries = _hash_vectors(
            vectors.join(indexed_ids(spark, index_dir), "id", "left_anti"), index_dir
        )
        _commit_entries(
            entries.withColumn("load_no", F.lit(load_no)), index_dir, f"load={load_no}"
        )
    return load_no


def update(vectors: DataFrame, index_dir: str, load_no: int | None = None) -> int:
    """Like `add_load`, but also delete ids missing from the input and reindex changed vectors.

    Vectors are compared by 64-bit digest. Remaining duplicates of a deleted vector are moved to the
    new load, because copies that searches previously skipped may now reach the top k.
    """
    spark = vectors.sparkSession
    digest = F.xxhash64("vector").alias("digest")
    load_no, is_new = stored.resolve_load_number(spark, index_dir, load_no)
    if not is_new:
        return load_no
    existing = _read_live_entries(spark, index_dir).filter(F.col("table") == 0)
    existing = materialize(existing.select("id", digest), "held")
    stale = existing.join(vectors.select("id", digest), ["id", "digest"], "left_anti")
    stale = materialize(stale.select("digest").distinct(), "outdated")
    retained, deleted = (
        existing.join(stale, "digest", how) for how in ("left_anti", "left_semi")
    )
    entries = _hash_vectors(
        vectors.join(retained, "id", "left_anti"), index_dir
    ).unionByName(
        deleted.select("id", F.lit(_TOMBSTONE).alias("table")), allowMissingColumns=True
    )
    _commit_entries(
        entries.withColumn("load_no", F.lit(load_no)), index_dir, f"load={load_no}"
    )
    return load_no


def compact_index(spark: SparkSession, index_dir: str) -> None:
    """Compact all loads into one segment so that searches avoid the tombstone anti-join.

    Vectors are not rehashed, and search results are unchanged.
    """
    segments = stored.list_segments(spark, index_dir)
    if len(segments) > 1:
        _commit_entries(
            _read_live_entries(spark, index_dir), index_dir, f"merged={max(segments)}"
        )


def _plan_probe_round(
    probes: DataFrame, planes: np.ndarray, k: int, recall: float
) -> DataFrame:
    """Flag probes that need a wider search (``is_open``) and set how many bits to vary (``n_freed``)."""
    n_tables, n_bits, _ = planes.shape

    def plan_batches(batches: Batches) -> Batches:
        for chunk in (
            chunk
            for batch in batches
            for chunk in split_for_distance_matrix(batch, n_tables * CODE_BITS)
        ):
            projections = hyperplanes.project_onto_planes(
                to_matrix(chunk["vector"]), planes
            )
            previous_bits = chunk["n_freed"].to_numpy()
            required_bits = hyperplanes.min_probe_bits(
                projections, chunk["worst"].to_numpy(), recall
            )
            n_freed = np.minimum(
                required_bits,
                np.where(previous_bits < 0, 0, previous_bits + _BITS_PER_ROUND),
            )
            n_freed[n_tables << n_freed >= 1 << n_bits] = n_bits
            planned = chunk.select(["id", "vector", "matches"])
            yield planned.append_column("n_freed", n_freed).append_column(
                "is_open", required_bits > previous_bits
            )

    kth_cosine = F.coalesce(F.get("matches", k - 1)["cosine"], F.lit(0.0))
    return map_batches(
        probes.withColumn("worst", kth_cosine), plan_batches, _PROBE_SCHEMA
    )


def _explode_probe_cells(probes: DataFrame, planes: np.ndarray) -> DataFrame:
    """Return one row per probe and ``cell`` to search. A cell packs a table and a bucket number."""
    n_bits = planes.shape[1]

    def explode_group(group: pa.RecordBatch, n_freed: int) -> Iterator[pa.RecordBatch]:
        # When all bits vary, the first table alone covers every vector.
        tables = planes[:1] if n_freed == n_bits else planes
        n_buckets = min(1 << n_freed, _VISIT_BATCH_SIZE)
        n_probes = max(1, _VISIT_BATCH_SIZE // (len(tables) * n_buckets))
        for chunk in (
            group.slice(start, n_probes) for start in range(0, len(group), n_probes)
        ):
            projections = hyperplanes.project_onto_planes(
                to_matrix(chunk["vector"]), tables
            )
            repeated = chunk.take(np.arange(len(chunk)).repeat(len(tables) * n_buckets))
            for offset in range(0, 1 << n_freed, n_buckets):
                buckets = hyperplanes.multiprobe_buckets(
                    projections, n_freed, offset, n_buckets
                )
                cells = np.arange(len(tables))[:, None] << n_bits | buckets
                yield repeated.append_column("cell", cells.ravel())

    def explode_batches(batches: Batches) -> Batches:
        for batch in batches:
            probe_bits = batch["n_freed"].to_numpy()
            for n_freed in np.unique(probe_bits).tolist():
                yield from explode_group(
                    batch.filter(probe_bits == n_freed).select([0, 1]), n_freed
                )

    probes = repartition_small_input(probes.select("id", "vector", "n_freed"))
    return map_batches(
        probes, explode_batches, "id bigint, vector array<double>, cell bigint"
    )


def _top_k_matches(probe_cells: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    pairs = top_k_per_block(probe_cells, candidates, k, skip_self=False)
    # Deduplicate pairs, which may collide in several hash tables.
    unique_pairs = pairs.groupBy("probe_id", "match_id").agg(
        F.min("tie_group").alias("tie_group")
    )
    cosine = F.round(1 - F.col("tie_group") * TIE_TOLERANCE, 9).alias("cosine")
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("rank", "match_id", cosine))
    ).cast(_MATCHES_TYPE)
    top_pairs = top_n(unique_pairs, ["probe_id"], ["tie_group", "match_id"], k)
    return top_pairs.groupBy(F.col("probe_id").alias("id")).agg(
        sorted_matches.alias("matches")
    )


def nearest(
    probes: DataFrame,
    index_dir: str,
    k: int,
    *,
    recall: float = 0.95,
    up_to: int | None = None,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Find the approximate k nearest neighbours of each probe (an ``id`` and a unit ``vector``).

    Returns ``id``, ``rank``, ``match_id`` and ``cosine``. Each true neighbour is returned with
    probability at least ``recall``. Cosines are exact to nine decimal places, and ties are broken
    by id. An index with fewer than k vectors returns all of them. With ``up_to``, the index is
    queried as of that load.
    """
    if k < 1 or not 0 < recall < 1:
        raise ValueError("k must be at least 1, and recall between 0 and 1")
    spark = probes.sparkSession
    entries = _read_live_entries(spark, index_dir, up_to).filter(F.col("copy_no") <= k)
    n_vectors = entries.filter(F.col("table") == 0).count()
    n_bits = min(CODE_BITS, (n_vectors // bucket_rows).bit_length())
    planes = _read_hyperplanes(spark, index_dir)[:, :n_bits]
    cell = F.col("table").cast("long") * 2**n_bits + F.shiftright(
        "code", CODE_BITS - n_bits
    )
    candidates = entries.select("id", "vector", cell.alias("cell"))
    initial_state = {
        "matches": F.lit(None).cast(_MATCHES_TYPE),
        "n_freed": F.lit(-1).cast("long"),
    }
    probes = probes.select("id", "vector").withColumns(initial_state)
    results = []
    while True:
        planned = _plan_probe_round(probes, planes, k, recall)
        planned, n_open = materialize_with_metrics(
            planned, "probes", F.count_if("is_open")
        )
        results.append(planned.filter("NOT is_open").select("id", F.inline("matches")))
        if not n_open:
            return functools.reduce(DataFrame.union, results)
        probes = planned.filter("is_open").select("id", "vector", "n_freed")
        probes = probes.join(
            _top_k_matches(_explode_probe_cells(probes, planes), candidates, k),
            "id",
            "left",
        )
