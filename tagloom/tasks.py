"""Helpers for partitioning inputs, preparing joins and mapping Python over Arrow batches."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tagloom.functions.distances import DISTANCE_BATCH_SIZE
from tagloom.session import ship_package
from tagloom.sources import storage

_MIN_TASK_BYTES = 32 * 1024
_TINY_BYTES = 4 * 1024 * 1024
_FULL_TASK_BYTES = 128 * 1024 * 1024
_RESULT_BYTES_AT_ONCE = 4 * 1024 * 1024

Batches = Iterator[pa.RecordBatch]
RowFunction = Callable[..., tuple | None]
BatchFunction = Callable[[list[tuple]], Iterable[tuple | None]]


def get_parallelism(spark: SparkSession) -> int:
    """Return how many tasks may run concurrently.

    An autoscaling cluster may not have all its cores yet, so this is at least the number of
    shuffle partitions.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


def _get_small_input_bytes(df: DataFrame) -> float:
    """Return the total input file size, or infinity if there are no files or more than cores."""
    spark = df.sparkSession
    # Keep the potentially long file list in the JVM; the public API would copy it name by name.
    files = [] if df.isStreaming else df._jdf.inputFiles()
    if not 0 < len(files) <= spark.sparkContext.defaultParallelism:
        return math.inf
    return sum(storage.size_in_bytes(spark, unquote(file)) for file in files)


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a DataFrame read from a few small files across the cores before expensive work.

    Such files have too few row groups to keep the cores busy. Larger inputs are returned
    unchanged. With keys, the size limit is what a single task can handle, since a skewed key may
    hold most of the rows.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = _get_small_input_bytes(df)
    if not _MIN_TASK_BYTES < input_bytes <= _FULL_TASK_BYTES * (1 if keys else n_cores):
        return df
    return df.repartition(min(n_cores, math.ceil(input_bytes / _MIN_TASK_BYTES)), *keys)


def estimate_num_tasks(df: DataFrame, row_cost: Column, cost_per_task: int) -> int:
    """Return a task count that uses all cores and caps each task at about ``cost_per_task``.

    Use this for rows with a high fan-out, since Spark sizes tasks by their input bytes.
    """
    (total_cost,) = df.agg(F.sum(row_cost)).first()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return n_cores * max(1, math.ceil((total_cost or 0) / (cost_per_task * n_cores)))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key from a log with at-least-once delivery.

    Large inputs are deduplicated map-side before the shuffle. The result is partitioned by the
    key, so downstream per-key operations need no further shuffle.
    """
    return repartition_small_input(df, key).dropDuplicates([key])


def prepare_lookup_table(table: DataFrame) -> DataFrame:
    """Prepare an aggregated table for a join with a large, possibly skewed DataFrame.

    Spark broadcasts a side only if it knows it is small, and splits a skewed key only if there
    is no aggregation between the shuffle and the join. Materializing the table enables both. A
    table read from a few tiny files needs neither and is returned unchanged.
    """
    return (
        table
        if _get_small_input_bytes(table) <= _TINY_BYTES
        else storage.materialize(table, "lookup")
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in threads and return their results. Their jobs share the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def collect_at_most(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``limit``."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_rows(
    df: DataFrame, input_columns: Sequence[str], func: RowFunction, output_schema: str
) -> DataFrame:
    """Apply ``func`` to each row, replacing ``input_columns`` with the ``output_schema`` columns.

    The function returns a tuple, or None for all nulls. Other columns pass through unchanged.
    """
    return map_rows_with_resource(
        df, input_columns, lambda: nullcontext(func), output_schema
    )


def to_batch_function(func: RowFunction) -> BatchFunction:
    return lambda rows: (func(*values) for values in rows)


def map_rows_with_resource(
    df: DataFrame,
    input_columns: Sequence[str],
    open_func: Callable[[], AbstractContextManager[RowFunction]],
    output_schema: str,
    rows_at_once: int = 64,
) -> DataFrame:
    """Like `map_rows`, for a function that holds a client or model opened once per task."""

    @contextmanager
    def open_batch_func() -> Iterator[BatchFunction]:
        with open_func() as func:
            yield to_batch_function(func)

    return map_batches_with_resource(
        df, input_columns, open_batch_func, output_schema, rows_at_once
    )


def _chunk_by_bytes(results: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group consecutive results into chunks, flushing when their binary values reach the limit."""
    chunk, n_bytes = [], 0
    for result in results:
        chunk.append(result)
        n_bytes += sum(
            len(value) for value in result if isinstance(value, (bytes, bytearray))
        )
        if n_bytes >= _RESULT_BYTES_AT_ONCE:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def map_batches_with_resource(
    df: DataFrame,
    input_columns: Sequence[str],
    open_func: Callable[[], AbstractContextManager[BatchFunction]],
    output_schema: str,
    rows_at_once: int,
) -> DataFrame:
    """Like `map_rows_with_resource`, for a function that maps a list of rows to one result each.

    A result can be far larger than its input, so output batches hold at most ``rows_at_once``
    rows, and fewer when they contain large binary values.
    """
    passthrough_fields = [
        field for field in df.schema if field.name not in input_columns
    ]
    output_fields = StructType.fromDDL(output_schema).fields
    column_names = [field.name for field in passthrough_fields + output_fields]
    output_types = [to_arrow_type(field.dataType) for field in output_fields]
    null_row = (None,) * len(output_fields)

    def process_batches(batches: Batches) -> Batches:
        with open_func() as func:
            for batch in batches:
                for start in range(0, batch.num_rows, rows_at_once):
                    pending = batch.slice(start, rows_at_once)
                    input_rows = list(
                        zip(*(pending[name].to_pylist() for name in input_columns))
                    )
                    for results in _chunk_by_bytes(
                        result or null_row for result in func(input_rows)
                    ):
                        processed, pending = (
                            pending[: len(results)],
                            pending[len(results) :],
                        )
                        columns = [
                            processed[field.name] for field in passthrough_fields
                        ]
                        columns += map(pa.array, zip(*results), output_types)
                        yield pa.record_batch(columns, names=column_names)

    return map_batches(
        df, process_batches, StructType(passthrough_fields + output_fields)
    )


def split_for_distance_matrix(
    batch: pa.RecordBatch, n_points: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each slice's distance matrix to ``n_points`` points fits in memory."""
    slice_size = max(8, DISTANCE_BATCH_SIZE // n_points)
    return (
        batch.slice(start, slice_size) for start in range(0, batch.num_rows, slice_size)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
