"""Distributed writing, listing and reading of media files.

Spark's ``binaryFile`` source is not used here because it silently skips empty files and names
that start with a dot or an underscore, and holds the whole listing in one process.
"""

import functools
import itertools
import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tagloom.sources import storage
from tagloom.sources.jvm import call_java
from tagloom.tasks import (
    Batches,
    RowFunction,
    map_batches,
    map_rows_with_resource,
    get_parallelism,
    repartition_small_input,
)

_FILES_PER_TASK = 2_000
_ENTRIES_PER_BATCH = 10_000
_MAX_NAME_BYTES = 255
_BY_KEY_DIR = "_by_key"
# Matches paths with an empty, "." or ".." segment, a NUL, or the reserved _BY_KEY_DIR as root.
_INVALID_PATH_PATTERN = rf"(^|/)\.{{0,2}}(/|\z)|\x00|^{_BY_KEY_DIR}(/|\z)"
_ENTRY_SCHEMA = "path string, is_folder boolean, n_bytes bigint, modified_micros bigint"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": "string",
        "is_folder": "bool",
        "n_bytes": "int64",
        "modified_micros": "int64",
    }
)


def _join_path(root: str, path: str) -> str:
    if path.startswith("/") or ".." in path.split("/"):
        raise ValueError(f"{path!r} is not a relative path inside the folder")
    return f"{root}/{path}"


@contextmanager
def _open_writer(folder_uri: str, drafts_uri: str) -> Iterator[RowFunction]:
    fs, root = storage.resolve_filesystem(folder_uri)
    temp_path = f"{storage.resolve_filesystem(drafts_uri)[1]}/{uuid.uuid4().hex}"
    ensure_dir = functools.lru_cache(fs.create_dir)
    is_local = fs.type_name == "local"

    def write_file(path: str, content: bytes, mtime_micros: int | None) -> tuple | None:
        """Write a file. Return ``(uri, millis)`` if its mtime is pending, as Arrow can't set it."""
        target = _join_path(root, path)
        with fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        if mtime_micros is not None and is_local:
            os.utime(temp_path, ns=(mtime_micros * 1000, mtime_micros * 1000))
        ensure_dir(posixpath.dirname(target))
        fs.move(temp_path, target)
        return (
            None
            if mtime_micros is None or is_local
            else (f"{folder_uri}/{path}", mtime_micros // 1000)
        )

    yield write_file


def write_files(files: DataFrame, directory: str, exist_ok: bool = False) -> None:
    """Write each row's ``content`` to its relative ``path`` under ``directory``.

    The directory must not exist unless ``exist_ok`` is set. Files are moved into place only once
    complete, so task retries are safe. If present, ``modified_at`` sets each file's modification
    time; this raises on file systems that do not support it.
    """
    spark = files.sparkSession
    if not exist_ok and storage.exists(spark, directory):
        raise FileExistsError(directory)
    uri = storage.qualify_uri(spark, directory)
    has_mtime = "modified_at" in files.columns
    mtime_micros = (
        F.unix_micros("modified_at") if has_mtime else F.lit(None).cast("bigint")
    )
    df = repartition_small_input(
        files.select("path", "content", mtime_micros.alias("micros"))
    )
    with storage.temporary_folder(
        spark, "_drafts", posixpath.dirname(uri)
    ) as staging_dir:
        storage.make_folder(spark, staging_dir)
        storage.make_folder(spark, uri)
        open_writer = functools.partial(_open_writer, uri, staging_dir)
        pending_mtimes = map_rows_with_resource(
            df, df.columns, open_writer, "uri string, millis bigint"
        )
        written = (
            set_modification_times(pending_mtimes.dropna())
            if has_mtime
            else pending_mtimes
        )
        written.write.format("noop").mode("append").save()


def set_modification_times(files: DataFrame) -> DataFrame:
    """Lazily set the modification time of each ``uri`` to ``millis``, using the Hadoop API."""
    args = F.col("uri"), F.col("millis")
    return files.select(
        call_java(files.sparkSession, "SetFileTime", BooleanType(), *args)
    )


def unpack(files: DataFrame, purpose: str) -> str:
    """Write a DataFrame of paths and contents to a new scratch directory and return its path."""
    directory = storage.new_scratch_dir(files.sparkSession, purpose)
    write_files(files, directory)
    return directory


def read_files(paths: DataFrame, directory: str) -> DataFrame:
    """Replace each row's relative ``location`` with the file's ``content``, or null if missing."""
    uri = storage.qualify_uri(paths.sparkSession, directory)

    @contextmanager
    def open_reader():
        fs, root = storage.resolve_filesystem(uri)

        def read_file(path: str) -> tuple | None:
            try:
                with fs.open_input_file(_join_path(root, path)) as stream:
                    return (stream.read(),)
            except FileNotFoundError:
                return None

        yield read_file

    # Row size does not reflect file size, so size the partitions by file count.
    n_cores = paths.sparkSession.sparkContext.defaultParallelism
    partitioned = paths.repartition(max(n_cores, paths.count() // _FILES_PER_TASK))
    return map_rows_with_resource(
        partitioned, ["location"], open_reader, "content binary", rows_at_once=16
    )


def _merge_catalog_with_listing(
    catalog: DataFrame, key_col: str, directory: str
) -> DataFrame:
    listing = list_files(catalog.sparkSession, directory).select("path")
    files = catalog.drop("content").join(listing, "path", "full")
    columns = {
        key_col: F.coalesce(key_col, F.xxhash64("path")),
        "location": F.col("path"),
    }
    return storage.materialize(files.withColumns(columns), "catalog")


def assign_locations(catalog: DataFrame, key_col: str) -> DataFrame:
    """Assign each row a unique relative file path in a ``location`` column.

    Uses the row's ``path`` unless it is invalid, duplicated or a parent directory of another
    path. In those cases the location is derived from the row's key.
    """
    segments = F.split("path", "/")
    prefixes = F.transform(
        segments, lambda _, i: F.array_join(F.slice(segments, 1, i + 1), "/")
    )
    is_valid_length = F.forall(
        segments, lambda segment: F.octet_length(segment) <= _MAX_NAME_BYTES
    )
    is_valid_length &= F.octet_length("path") <= 3 * _MAX_NAME_BYTES
    is_valid_path = is_valid_length & ~F.col("path").rlike(_INVALID_PATH_PATTERN)
    conflicts = (
        catalog.filter(is_valid_path)
        .select(F.col("path").alias("file"), F.explode(prefixes).alias("path"))
        .groupBy("path")
        .agg(
            (F.bool_or(F.col("file") == F.col("path")) & (F.count("*") > 1)).alias(
                "is_contested"
            )
        )
        .filter("is_contested")
    )
    fallback_path = F.concat_ws("/", F.lit(_BY_KEY_DIR), key_col)
    location = F.when(
        is_valid_path & F.isnull("is_contested"), F.col("path")
    ).otherwise(fallback_path)
    conflicts, n_conflicts = storage.materialize_with_metrics(
        conflicts, "paths", F.count("*")
    )
    if n_conflicts:
        flagged = catalog.join(conflicts, "path", "left")
    else:
        flagged = catalog.withColumn("is_contested", F.lit(None))
    return flagged.select(*catalog.columns, location.alias("location"))


def locate_files(
    catalog: DataFrame, key_col: str, directory: str | None
) -> tuple[DataFrame, str]:
    """Return the catalog with a ``location`` column, and the directory it is relative to.

    If ``directory`` is given, its files missing from the catalog are added, keyed by path hash.
    Otherwise, the catalog's ``content`` column is unpacked into a scratch directory.
    """
    if directory is not None:
        return _merge_catalog_with_listing(catalog, key_col, directory), directory
    located = assign_locations(catalog, key_col)
    return located, unpack(
        located.select(F.col("location").alias("path"), "content"), "files"
    )


def _list_children(
    uri: str, directory: str
) -> Iterator[tuple[str, bool, int | None, int | None]]:
    """Yield a directory's entries. Local file systems are streamed and omit size and mtime."""
    fs, root = storage.resolve_filesystem(uri)
    location = posixpath.join(root, directory).rstrip("/")
    if fs.type_name == "local":
        for entry in os.scandir(location):
            yield entry.name, entry.is_dir(), None, None
    else:
        for info in fs.get_file_info(pyarrow.fs.FileSelector(location)):
            yield info.base_name, not info.is_file, info.size, (
                info.mtime_ns or 0
            ) // 1000


def _walk(uri: str, directory: str, recursive: bool) -> Iterator[tuple]:
    for name, is_dir, *metadata in _list_children(uri, directory):
        path = posixpath.join(directory, name)
        if is_dir and recursive:
            yield from _walk(uri, path, recursive)
        else:
            yield path, is_dir, *metadata


def _expand_folders(entries: DataFrame, uri: str, recursive: bool) -> DataFrame:
    """Replace each directory entry with its contents, passing file entries through."""

    def expand_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.filter(pc.invert(batch["is_folder"])).cast(_ENTRY_ARROW_SCHEMA)
            for directory in batch["path"].filter(batch["is_folder"]).to_pylist():
                child_entries = _walk(uri, directory, recursive)
                while chunk := list(
                    itertools.islice(child_entries, _ENTRIES_PER_BATCH)
                ):
                    yield pa.record_batch(list(zip(*chunk)), schema=_ENTRY_ARROW_SCHEMA)

    return map_batches(entries, expand_batches, _ENTRY_SCHEMA)


def with_file_metadata(files: DataFrame, directory: str) -> DataFrame:
    """Replace ``location`` with the file's ``n_bytes`` and ``modified_at``, fetched in parallel.

    Rows that already have ``n_bytes`` and ``modified_micros`` from a listing skip the stat call.
    """
    uri = storage.qualify_uri(files.sparkSession, directory)

    @contextmanager
    def open_metadata_reader():
        fs, root = storage.resolve_filesystem(uri)

        def stat_file(
            location: str, n_bytes: int | None = None, mtime_micros: int | None = None
        ) -> tuple:
            if n_bytes is not None:
                return n_bytes, mtime_micros
            info = fs.get_file_info(_join_path(root, location))
            return info.size, info.mtime_ns and info.mtime_ns // 1000

        yield stat_file

    input_cols = [
        name
        for name in ("location", "n_bytes", "modified_micros")
        if name in files.columns
    ]
    partitioned = files.repartition(get_parallelism(files.sparkSession), "location")
    metadata = map_rows_with_resource(
        partitioned,
        input_cols,
        open_metadata_reader,
        "n_bytes long, modified_at long",
        1_024,
    )
    return metadata.withColumn("modified_at", F.timestamp_micros("modified_at"))


def list_files(spark: SparkSession, directory: str, split_depth: int = 2) -> DataFrame:
    """List the relative ``path`` of every file under a directory, for `with_file_metadata`.

    Subdirectories in each of the first ``split_depth`` levels are distributed across tasks.
    """
    if not storage.exists(spark, directory):
        raise FileNotFoundError(directory)
    uri = storage.qualify_uri(spark, directory)
    n_cores = spark.sparkContext.defaultParallelism
    entries = spark.sql(
        "SELECT '' path, true is_folder, 0L n_bytes, 0L modified_micros"
    )
    for _ in range(split_depth):
        entries = _expand_folders(entries, uri, recursive=False).repartition(
            n_cores, "path"
        )
    files = _expand_folders(entries, uri, recursive=True).drop("is_folder")
    return files.withColumn("location", F.col("path"))
