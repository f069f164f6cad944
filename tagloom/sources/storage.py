"""Shared storage utilities: filesystem operations and scratch space for intermediate tables."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_verified_shared_dirs: set[str] = set()


def _locate(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location, using the cluster's configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, which resolves identically on every node."""
    fs, path = _locate(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _locate(spark, location)
    return fs.exists(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    fs, path = _locate(spark, location)
    return fs.getContentSummary(path).getLength()


def list_child_names(spark: SparkSession, location: str) -> list[str]:
    """List the names of a directory's direct children; empty if the directory does not exist."""
    fs, path = _locate(spark, location)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = _locate(spark, location)
    fs.mkdirs(path)


def rename_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written directory to its final path, which must not already exist."""
    fs, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(
            f"cannot move {source} to {target}; is another writer running?"
        )


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to ``target``, which must not already exist."""
    (source_fs, source_path), (target_fs, target_path) = (
        _locate(spark, location) for location in (source, target)
    )
    streams = source_fs.open(source_path), target_fs.create(target_path, False)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(*streams, 2**20, True)


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a URI from `qualify_uri`, for use inside tasks."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def check_shared_storage(spark: SparkSession, folder: str) -> None:
    """Raise if task output in ``folder`` cannot be read back, as Spark would silently lose it."""
    n_tasks = spark.sparkContext.defaultParallelism
    with temporary_folder(spark, "probe", folder) as probe_dir:
        spark.range(0, n_tasks, 1, n_tasks).write.parquet(probe_dir)
        if spark.read.schema("id bigint").parquet(probe_dir).count() != n_tasks:
            raise RuntimeError(f"the executors do not share {folder}")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    is_local_mode = sc.master.partition("[")[0] == "local"
    if not checkpoint_dir:
        if not is_local_mode:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    root = qualify_uri(
        spark, f"{checkpoint_dir}/tagloom-{sc.applicationId}-{sc.startTime}"
    )
    if (
        root.startswith("file:")
        and not is_local_mode
        and root not in _verified_shared_dirs
    ):
        check_shared_storage(spark, root)
        _verified_shared_dirs.add(root)
    return root


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """An unused location under ``spark.checkpoint.dir``, private to this application."""
    return f"{_get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def write_scratch_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a small file to a new scratch directory and return its URI."""
    uri = f"{new_scratch_dir(spark, 'code')}/{name}"
    fs, path = _locate(spark, uri)
    with closing(fs.create(path)) as stream:
        stream.write(content)
    return uri


@contextmanager
def temporary_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a temporary directory path, in the scratch space by default, and delete it on exit."""
    folder = f"{parent or _get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        fs, path = _locate(spark, folder)
        fs.delete(path, True)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch directory."""
    return output_dir or new_scratch_dir(spark, "output")


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch directories. Call it last, before stopping Spark."""
    fs, path = _locate(spark, _get_scratch_root(spark))
    fs.delete(path, True)


def materialize(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    The table survives executor loss. It also gives Spark accurate size statistics, so a later
    join broadcasts the data if it is small and shuffles it otherwise.
    """
    spark = df.sparkSession
    location = new_scratch_dir(spark, purpose)
    df.write.partitionBy(*partition_by).parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def materialize_with_metrics(df: DataFrame, purpose: str, *metrics: Column) -> tuple:
    """Like `materialize`, but also return aggregate ``metrics`` computed in the same pass."""
    return write_with_metrics(df, new_scratch_dir(df.sparkSession, purpose), *metrics)


def write_with_metrics(df: DataFrame, location: str, *metrics: Column) -> tuple:
    """Like `materialize_with_metrics`, but write to the given location."""
    observation = Observation()
    aliased_metrics = (metric.alias(str(i)) for i, metric in enumerate(metrics))
    df.observe(observation, *aliased_metrics).write.parquet(location)
    return (
        df.sparkSession.read.schema(df.schema).parquet(location),
        *observation.get.values(),
    )
