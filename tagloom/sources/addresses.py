"""Point lookups in a large binary Parquet column by file path and row index."""

import itertools
from bisect import bisect_right
from contextlib import nullcontext
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.sources import storage
from tagloom.tasks import map_rows_with_resource, get_parallelism

# Partition lookups by ranges of 2^14 consecutive rows, so few tasks read the same row group.
_ROW_RANGE_BITS = 14
_ROWS_PER_BATCH = 16


class _RowGroupCursor:
    """Forward-only reader that takes ascending row addresses and skips unneeded row groups."""

    def __init__(self, column: str):
        self._column = column
        self._uri = None
        self._group = None

    def __call__(self, uri: str, row_index: int) -> tuple:
        if uri != self._uri:
            fs, path = storage.resolve_filesystem(unquote(uri))
            self._file = pq.ParquetFile(path, filesystem=fs, buffer_size=2**20)
            row_groups = map(
                self._file.metadata.row_group, range(self._file.num_row_groups)
            )
            self._starts = [
                0,
                *itertools.accumulate(group.num_rows for group in row_groups),
            ]
            self._uri, self._group = uri, None
        if (group_index := bisect_right(self._starts, row_index) - 1) != self._group:
            self._batches = self._file.iter_batches(
                _ROWS_PER_BATCH, [group_index], [self._column], False
            )
            self._group, self._first, self._values = (
                group_index,
                self._starts[group_index],
                [],
            )
        while row_index >= self._first + len(self._values):
            self._first += len(self._values)
            self._values = next(self._batches)[self._column]
        return (self._values[row_index - self._first].as_py(),)


def read_by_row_address(addresses: DataFrame, column: str) -> DataFrame:
    """Replace ``file_path`` and ``row_index`` (from Spark's ``_metadata``) with ``column``."""
    partition_cols = "file_path", F.shiftright("row_index", _ROW_RANGE_BITS)
    partitioned = addresses.repartition(
        get_parallelism(addresses.sparkSession), *partition_cols
    )
    input_cols = ["file_path", "row_index"]
    sorted_df = partitioned.sortWithinPartitions(*input_cols)
    return map_rows_with_resource(
        sorted_df,
        input_cols,
        lambda: nullcontext(_RowGroupCursor(column)),
        f"{column} binary",
        _ROWS_PER_BATCH,
    )
