"""Process a task's text in Arrow batches of a few megabytes, avoiding per-word Python objects."""

import threading
import uuid
import weakref
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from tagloom.sources.storage import new_scratch_dir, temporary_folder
from tagloom.tasks import Batches, map_batches, repartition_small_input

SLICE_BYTES = 2 * 1024 * 1024
# Counting steps use larger slices so that they emit fewer partial counts.
COUNT_SLICE_BYTES = 4 * SLICE_BYTES

# Lookup tables that map a UTF-8 byte to 1 if it is part of a word. The first excludes ASCII
# whitespace; the second also excludes ASCII punctuation and control characters.
NON_SPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
NON_PUNCTUATION_MASK = bytes(
    byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)
)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_saved_cleanup_settings = weakref.WeakKeyDictionary()
_cleanup_lock = threading.Lock()

Columns = Sequence[Sequence | np.ndarray | pa.Array]


def slice_batches(
    batches: Batches, column: str | int, slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches by row into even slices of up to roughly ``slice_bytes`` of ``column``."""
    for batch in batches:
        if batch.num_rows:
            row_ends = np.cumsum(
                pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
            )
            n_slices = -(-row_ends[-1] // slice_bytes)
            split_points = (
                np.flatnonzero(np.diff((row_ends - 1) * n_slices // row_ends[-1])) + 1
            )
            for start, end in pairwise([0, *split_points, batch.num_rows]):
                yield batch.slice(start, end - start)


def make_batch_builder(schema: StructType) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that builds a batch with this schema from one list or array per column."""
    names = schema.fieldNames()
    arrow_types = [to_arrow_type(field.dataType) for field in schema]

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            values if isinstance(values, pa.Array) else pa.array(values, arrow_type)
            for values, arrow_type in zip(columns, arrow_types, strict=True)
        ]
        return pa.record_batch(arrays, names=names)

    return build_batch


def map_slices(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: StructType | str,
    size_col: str | int = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice. It takes and returns columns, with any number of rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    build_batch = make_batch_builder(schema)

    def process_batches(batches: Batches) -> Batches:
        for batch_slice in slice_batches(batches, size_col, slice_bytes):
            yield build_batch(func(*batch_slice.columns))

    return map_batches(repartition_small_input(df), process_batches, schema)


def add_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Columns],
    output_schema: str,
) -> DataFrame:
    """Append the columns that ``func`` computes from ``input_cols``, the first of which is text.

    Existing columns pass through, unless an output column of the same name replaces them.
    """
    new_fields = StructType.fromDDL(output_schema).fields
    names = [name.lower() for name in df.columns]
    input_idx = [names.index(name) for name in input_cols]
    keep_idx = [
        i
        for i, name in enumerate(names)
        if name not in {field.name for field in new_fields}
    ]
    fields = [df.schema[i] for i in keep_idx] + new_fields

    def append(*columns: pa.Array) -> Columns:
        return [
            *(columns[i] for i in keep_idx),
            *func(*(columns[i] for i in input_idx)),
        ]

    # Rename columns by position so that the caller's column names need no quoting.
    schema = StructType(
        [StructField(f"_{i}", f.dataType) for i, f in enumerate(fields)]
    )
    input_df = df.toDF(*(f"_{i}" for i in range(len(names))))
    return map_slices(input_df, append, schema, input_idx[0]).toDF(
        *(field.name for field in fields)
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    The setting is shared across threads, so the last thread to exit restores the original value.
    """
    with _cleanup_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _saved_cleanup_settings[spark].pop())


def write_scratch_table(
    df: DataFrame, purpose: str, stack: ExitStack | None = None
) -> DataFrame:
    """Materialize a DataFrame as a new scratch table and free its shuffle files immediately.

    If ``stack`` is given, the table is deleted when the stack closes.
    """
    spark = df.sparkSession
    if stack is None:
        location = new_scratch_dir(spark, purpose)
    else:
        location = stack.enter_context(temporary_folder(spark, purpose))
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def write_bucketed_table(
    df: DataFrame, purpose: str, bucket_col: str, n_buckets: int, stack: ExitStack
) -> DataFrame:
    """Like `write_scratch_table`, but bucketed so that grouping by ``bucket_col`` needs no shuffle.

    The input is not repartitioned, so it should already have one bucket per partition.
    """
    spark = df.sparkSession
    table_name = f"tagloom_{uuid.uuid4().hex}"
    location = stack.enter_context(temporary_folder(spark, purpose))
    with _shuffle_cleanup_enabled(spark), ExitStack() as cleanup:
        # Bucketing requires a catalog table. It is external, so dropping it keeps the files.
        spark.sql(
            f"""CREATE TABLE {table_name} ({df.schema.toDDL()}) USING parquet
            CLUSTERED BY ({bucket_col}) INTO {n_buckets} BUCKETS LOCATION {{location}}""",
            location=location,
        )
        cleanup.callback(spark.sql, f"DROP TABLE {table_name}")
        if spark.conf.get(_MAX_FILE_WRITERS_KEY) == "0":
            # Without concurrent writers, a task sorts its rows even if they are all in one bucket.
            spark.conf.set(_MAX_FILE_WRITERS_KEY, "2")
            cleanup.callback(spark.conf.set, _MAX_FILE_WRITERS_KEY, "0")
        df.write.insertInto(table_name)
        return spark.table(table_name)


def nest_other_columns(docs: DataFrame) -> DataFrame:
    """Keep ``text`` and nest all other columns in an ``others`` struct to avoid name collisions."""
    others = F.struct("*").withField("text", F.lit(""))
    return docs.select(F.col("text").alias("text"), others.alias("others"))


def unnest_other_columns(df: DataFrame) -> DataFrame:
    """Restore the columns passed to `nest_other_columns`, using the current ``text``."""
    restored = F.col("others").withField("text", F.col("text"))
    return df.select(restored.alias("whole")).select("whole.*")


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as UTF-8, each followed by a space. Return the bytes and text offsets."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    if not len(padded):
        return b"", np.zeros(1, np.int32)
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(padded) + 1)
    return data.slice(0, offsets[-1]).to_pybytes(), offsets


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Split UTF-8 bytes into the strings between consecutive offsets."""
    if not len(offsets):
        return pa.array([], pa.string())
    offset_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def find_word_boundaries(data: bytes, word_mask: bytes) -> np.ndarray:
    """Return the byte offsets of all words as a flat array of alternating starts and ends."""
    in_word = np.frombuffer(b"\0" + data.translate(word_mask) + b"\0", bool)
    return np.flatnonzero(in_word[1:] != in_word[:-1])


class WordBatch(NamedTuple):
    """The flattened words of several texts. Text i has ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def split_words(texts: pa.Array, word_mask: bytes = NON_SPACE_MASK) -> WordBatch:
    """Tokenize texts, lowercasing only ASCII letters. A null text yields no words."""
    data, offsets = concat_utf8(texts)
    boundaries = find_word_boundaries(data, word_mask)
    values = split_at_offsets(data.lower(), boundaries).take(
        np.arange(0, len(boundaries), 2)
    )
    return WordBatch(values, np.searchsorted(boundaries[::2], offsets))


def lookup_indices(
    values: pa.Array | np.ndarray, value_set: pa.Array | np.ndarray
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    indices = pc.index_in(pa.array(values), value_set=pa.array(value_set))
    return indices.fill_null(-1).to_numpy().astype(np.int64)


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return an integer code per value, and the distinct values in order of first appearance."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
