"""Pack tokenised documents into training sequences with a fixed maximum length.

Pieces shorter than a full sequence are hash-partitioned into pools of bounded size, so each pool
has the length distribution of the whole corpus. Each pool is packed by an island-model genetic
algorithm: after every epoch, each island's best packing migrates to the next island. Each epoch
runs as one Spark stage.
"""

import math
import zlib
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagloom.llm import batches
from tagloom.llm.genetic import Island, Packing, cost
from tagloom.llm.tokens import encoder_for
from tagloom.session import ship_package
from tagloom.sources.storage import materialize
from tagloom.tasks import get_parallelism

MAX_TOKENS = 1_024
END_ID = 2

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_INDIVIDUALS_SCHEMA = (
    "pool long, island int, sizes array<int>, bins array<int>, cost array<long>"
)


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search parameters, applied to each pool of about ``pool_size`` pieces."""

    pool_size: int = 16_384
    islands: int = 3
    epochs: int = 2
    generations: int = 10
    population: int = 3


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    max_tokens: int = MAX_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``max_tokens`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if ``with_ids`` is set,
    ``ids``. Each text is encoded in full with a Hugging Face tokenizer file and ``end_id`` is
    appended. Only documents longer than ``max_tokens`` are split, and every piece but the first has
    exactly that length. The checksum covers the ids as unsigned little-endian 32-bit integers.

    A null or empty text yields only the end id. Every row gets its own pieces, including duplicates
    and rows with a null id. Only ``doc_id`` and ``text`` are read.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def split_batch(doc_ids: pa.Array, texts: pa.Array):
        ids, offsets = encoder_for(tokenizer_json.value).encode(texts, end_id)
        n_ids = np.diff(offsets)
        n_pieces = -(-n_ids // max_tokens)
        doc_indices = np.repeat(np.arange(len(texts)), n_pieces)
        piece_indices = batches.concat_ranges(np.zeros_like(n_pieces), n_pieces)
        ends = (
            n_ids[doc_indices]
            - (n_pieces[doc_indices] - 1 - piece_indices) * max_tokens
        )
        starts = np.maximum(ends - max_tokens, 0)
        piece_offsets = np.append(0, offsets[doc_indices] + ends).astype(np.int32)
        checksums = [
            zlib.crc32(piece)
            for piece in np.split(ids.astype("<u4"), piece_offsets[1:-1])
        ]
        columns = [
            doc_ids.take(doc_indices),
            piece_indices,
            starts,
            ends - starts,
            checksums,
        ]
        return (
            [*columns, pa.ListArray.from_arrays(piece_offsets, ids)]
            if with_ids
            else columns
        )

    schema = f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return batches.map_slices(texts, split_batch, schema)


def _encode_packing(packing: Packing, n_items: int) -> list[int]:
    bin_ids = [0] * n_items
    for bin_id, (_, items) in enumerate(packing):
        for item in items:
            bin_ids[item] = bin_id
    return bin_ids


def _decode_bins(bin_ids: list[int]) -> list[list[int]]:
    bins = [[] for _ in range(max(bin_ids) + 1)]
    for item, bin_id in enumerate(bin_ids):
        bins[bin_id].append(item)
    return bins


def _evolve_island(
    settlers: pa.Table, epoch: int, max_tokens: int, search: SearchConfig
) -> list[tuple]:
    """Run one epoch on one island, starting from the individuals in ``settlers``.

    Returns a copy of the best packing for the next island and, except in the last epoch, this
    island's survivors.
    """
    pool = settlers["pool"][0].as_py()
    island_id = settlers["island"][0].as_py()
    sizes = settlers["sizes"][0].values.to_numpy()
    island = Island(sizes.tolist(), max_tokens, f"{pool}/{island_id}/{epoch}")
    if epoch:
        encoded_packings = sorted(
            bin_ids.values.to_numpy().tolist() for bin_ids in settlers["bins"]
        )
        population = [
            island.packing_of(_decode_bins(bin_ids)) for bin_ids in encoded_packings
        ]
    else:
        population = island.founders(search.population)
    survivors = island.evolve(population, search.generations, search.population)
    assignments = [((island_id + 1) % search.islands, survivors[0])]
    if epoch + 1 < search.epochs:
        assignments += [(island_id, packing) for packing in survivors]
    return [
        (pool, target, sizes, _encode_packing(packing, len(sizes)), cost(packing))
        for target, packing in assignments
    ]


def _find_best_packings(
    pools: DataFrame, max_tokens: int, search: SearchConfig
) -> DataFrame:
    ship_package(pools.sparkSession)
    schema = StructType.fromDDL(_INDIVIDUALS_SCHEMA)
    build_batch = batches.make_batch_builder(schema)

    def run_epoch(individuals: DataFrame, epoch: int) -> DataFrame:
        evolve = partial(
            _evolve_island, epoch=epoch, max_tokens=max_tokens, search=search
        )
        # Repartition explicitly: islands are small but CPU-heavy, so Spark would put too many in
        # one task.
        partitioned = individuals.repartition(
            get_parallelism(pools.sparkSession), "pool", "island"
        )
        return partitioned.groupBy("pool", "island").applyInArrow(
            lambda settlers: pa.table(build_batch(list(zip(*evolve(settlers))))), schema
        )

    islands = F.explode(F.lit(list(range(search.islands)))).alias("island")
    individuals = pools.select("pool", islands, F.col("members.length").alias("sizes"))
    for epoch in range(search.epochs):
        individuals = run_epoch(individuals, epoch)
    return individuals.groupBy("pool").agg(
        F.min(F.struct("cost", "bins"))["bins"].alias("bins")
    )


def pack_pieces(
    pieces: DataFrame,
    *,
    max_tokens: int = MAX_TOKENS,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Bin-pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset``.

    Offsets within a sequence are contiguous from 0. No pool uses more sequences than best-fit
    decreasing would. Duplicate rows are packed independently, an empty table returns no rows, and
    existing columns with either name are replaced. Raises ``ValueError`` if a length is null or
    outside the range 1 to ``max_tokens``.
    """
    # Materialize so that the generated row ids are stable and can distinguish duplicate rows.
    numbered = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("piece")
    )
    numbered = materialize(numbered, "pieces")
    lengths = numbered.select("row", F.col("piece.length").cast("int").alias("length"))
    n_short, n_valid, n_pieces = lengths.agg(
        F.count_if(F.col("length") < max_tokens),
        F.count_if(F.col("length").between(1, max_tokens)),
        F.count("*"),
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {max_tokens}"
        )
    pool = F.pmod(
        F.xxhash64("row"), math.ceil((n_short or 1) / search.pool_size)
    ).alias("pool")
    members = F.sort_array(F.collect_list(F.struct("row", "length"))).alias("members")
    pools = lengths.filter(F.col("length") < max_tokens).groupBy(pool).agg(members)
    pools = materialize(pools, "pools")
    binned = pools.join(_find_best_packings(pools, max_tokens, search), "pool").select(
        "pool", F.inline(F.arrays_zip("members.row", "members.length", "bins"))
    )
    sequence_window = Window.partitionBy("pool", "bins").orderBy("row")
    placements = binned.select(
        "row",
        F.first("row").over(sequence_window).alias("sequence_id"),
        (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
    )
    is_full = F.col("piece.length") == max_tokens
    full_pieces = numbered.filter(is_full).select("piece.*", "row", F.lit(0))
    short_pieces = (
        numbered.filter(~is_full)
        .join(placements, "row")
        .select("piece.*", "sequence_id", "offset")
    )
    return short_pieces.union(full_pieces)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated token ``ids`` and the piece ``offsets`` for each ``sequence_id``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.flatten(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
