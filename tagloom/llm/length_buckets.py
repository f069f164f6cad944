"""Training sequences that need no padding and never cross document boundaries.

Each document is split by the binary decomposition of its length, longest chunk first. Each chunk
is a separate sequence, and sequences of the same length form a bucket from which batches with a
fixed token count are drawn (Pouransari et al., "Dataset Decomposition", 2024).

Bucketing never shuffles token ids. Each bucket is a partition directory that all tasks write to,
and its sequences are numbered from per-task counts, so one bucket can safely hold most of the corpus.
"""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagloom.llm import batches
from tagloom.llm.tokens import encoder_for
from tagloom.sources.storage import materialize
from tagloom.tasks import Batches, map_batches, repartition_small_input

MAX_TOKENS = 1_024
END_ID = 0

_PIECES_SCHEMA = """doc_id long, start long, length long, ids_crc32 long, doc_tokens long,
    task int, place long"""


def _check_power_of_two(name: str, value: int) -> None:
    if value < 1 or value & value - 1:
        raise ValueError(f"{name} must be a power of two")


def split_power_of_two(
    n_tokens: np.ndarray, max_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each chunk, in token order."""
    lengths = max_tokens >> np.arange(max_tokens.bit_length())
    counts = n_tokens[:, None] // lengths
    counts[:, 1:] &= 1
    flat_indices = np.repeat(np.arange(counts.size), counts.ravel())
    return flat_indices // len(lengths), lengths[flat_indices % len(lengths)]


def _split_documents(
    docs: DataFrame, tokenizer_json: str, max_tokens: int, end_id: int, with_ids: bool
):
    """Split documents into chunks, each with its ``task`` and index (``place``) per task and length."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = StructType.fromDDL(
        f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA
    )
    build_batch = batches.make_batch_builder(schema)

    def split_partition(input_batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        counts_by_length = {}
        for batch in batches.slice_batches(input_batches, "text"):
            ids, offsets = encoder_for(tokenizer_bc.value).encode(batch["text"], end_id)
            n_tokens = np.diff(offsets)
            doc_indices, lengths = split_power_of_two(n_tokens, max_tokens)
            chunk_offsets = np.append(0, lengths.cumsum()).astype(np.int32)
            positions = np.empty(len(lengths), np.int64)
            for length, count in zip(*np.unique(lengths, return_counts=True)):
                positions[lengths == length] = counts_by_length.get(
                    length, 0
                ) + np.arange(count)
                counts_by_length[length] = counts_by_length.get(length, 0) + count
            columns = [
                batch["doc_id"].take(doc_indices),
                chunk_offsets[:-1] - offsets[doc_indices],
                lengths,
                [
                    zlib.crc32(chunk)
                    for chunk in np.split(ids.astype("<u4"), chunk_offsets[1:-1])
                ],
                n_tokens[doc_indices],
                np.full(len(lengths), partition_id),
                positions,
            ]
            yield build_batch(
                [*columns, pa.ListArray.from_arrays(chunk_offsets, ids)]
                if with_ids
                else columns
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )
    return map_batches(repartition_small_input(texts), split_partition, schema)


def decompose(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    max_tokens: int = MAX_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Split each document into sequences whose ``length`` is a power of two up to ``max_tokens``.

    Each text is encoded with a Hugging Face tokenizer file and ``end_id`` is appended, giving
    ``doc_tokens`` tokens in total. A sequence has its ``doc_id``, its ``start`` offset in the
    document, its ``ids``, and ``ids_crc32``, the checksum of those ids as little-endian 32-bit
    integers. ``place`` is a contiguous zero-based index within each length, and ``sequence_id`` is
    unique. Filtering by length reads only that bucket's partition.

    A null or empty text yields one sequence containing only the end id. Texts are not truncated.
    Every row yields its own sequences, including duplicates and rows with a null id, and identical
    sequences are numbered in read order. Empty input gives empty output. Other columns are ignored.
    """
    _check_power_of_two("max_tokens", max_tokens)
    chunks = _split_documents(
        docs, Path(tokenizer_file).read_text("utf-8"), max_tokens, end_id, with_ids
    )
    # Materialize the chunks so their positions stay stable even if tasks are rerun later.
    chunks = materialize(chunks, "buckets", partition_by=["length"])
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    task_offsets = chunks.groupBy("length", "task").count()
    task_offsets = task_offsets.select(
        "length", "task", (running_total - F.col("count")).alias("before")
    )
    position = F.col("place") + F.col("before")
    bucket = F.bit_count(F.col("length") - 1)
    return chunks.join(materialize(task_offsets, "shares"), ["length", "task"]).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (position * max_tokens.bit_length() + bucket).alias("sequence_id"),
        position.alias("place"),
        *(["ids"] if with_ids else []),
    )


def assemble_batches(sequences: DataFrame, batch_tokens: int) -> DataFrame:
    """Group sequences into one ``ids`` matrix of ``batch_tokens`` tokens per ``length`` and ``batch``.

    Only the last batch of each length can be incomplete. A sequence longer than ``batch_tokens``
    forms its own batch.
    """
    _check_power_of_two("batch_tokens", batch_tokens)
    batch = F.expr(f"place div greatest({batch_tokens} div length, 1)").alias("batch")
    sorted_sequences = F.sort_array(F.collect_list(F.struct("place", "ids")))
    return sequences.groupBy("length", batch).agg(sorted_sequences["ids"].alias("ids"))
