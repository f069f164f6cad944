"""Write results so that jobs can be safely stopped and rerun. Stored data is never deleted.

There are two kinds of table. Both are plain Parquet and assume a single writer at a time:

* an append-only table receives only rows with new keys (`append_missing`);
* a published table is replaced in full by adding a ``version=N`` directory (`publish`).
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagloom.functions import status
from tagloom.sources import storage


def read_or_empty(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read an append-only table, or return an empty DataFrame if it does not exist yet."""
    paths = [location] if storage.exists(spark, location) else []
    return spark.read.schema(schema).parquet(*paths)


def filter_new_rows(rows: DataFrame, location: str, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not yet in the append-only table. Keys must be non-null."""
    spark = rows.sparkSession
    if not storage.exists(spark, location):
        return rows
    existing_keys_df = spark.read.schema(rows.select(*keys).schema).parquet(location)
    return rows.join(existing_keys_df, list(keys), "left_anti").select(*rows.columns)


def append(
    rows: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append rows to an append-only table and return the full table."""
    rows.write.mode("append").partitionBy(*partition_by).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def append_missing(rows: DataFrame, location: str, keys: Sequence[str]) -> DataFrame:
    """Append the rows with new keys and return the full table. Rows must be unique by key.

    This is idempotent: a rerun adds nothing, and a run after an interrupted write adds only the
    remaining rows.
    """
    return append(filter_new_rows(rows, location, keys), location)


def list_partition_numbers(spark: SparkSession, location: str, name: str) -> list[int]:
    """List the numbers of the ``<name>=N`` directories at a location, in ascending order."""
    prefix = f"{name}="
    children = storage.list_child_names(spark, location)
    return sorted(
        int(child.removeprefix(prefix))
        for child in children
        if child.startswith(prefix)
    )


def get_next_version(spark: SparkSession, location: str) -> str:
    return f"version={max(list_partition_numbers(spark, location, 'version'), default=0) + 1}"


def list_load_dirs(
    spark: SparkSession, location: str, up_to: int | None = None
) -> dict[int, str]:
    """Return an index's ``load=N`` directories keyed by N, optionally only through ``up_to``."""
    load_numbers = list_partition_numbers(spark, location, "load")
    return {
        n: f"{location}/load={n}" for n in load_numbers if up_to is None or n <= up_to
    }


def list_segments(
    spark: SparkSession, location: str, up_to: int | None = None
) -> dict[int, str]:
    """Like `list_load_dirs`, but a compacted ``merged=N`` directory replaces all loads up to N."""
    segments = list_load_dirs(spark, location, up_to)
    for n in sorted(
        segments.keys() & list_partition_numbers(spark, location, "merged")
    )[-1:]:
        segments = {n: f"{location}/merged={n}"} | {
            k: path for k, path in segments.items() if k > n
        }
    return segments


def resolve_load_number(
    spark: SparkSession, location: str, load_no: int | None
) -> tuple[int, bool]:
    """Return the load number (by default the next one) and whether it is new to the index."""
    load_numbers = list_partition_numbers(spark, location, "load")
    if load_no is None:
        return max(load_numbers, default=0) + 1, True
    if load_no not in load_numbers and load_no < max(load_numbers, default=load_no):
        raise ValueError(
            f"load {load_no} would change what was stored up to load {load_numbers[-1]}"
        )
    return load_no, load_no not in load_numbers


@contextmanager
def committing(spark: SparkSession, location: str, folder: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``folder`` if the block succeeds."""
    with storage.temporary_folder(spark, "_pending", location) as staging_dir:
        yield staging_dir
        storage.rename_folder(spark, staging_dir, f"{location}/{folder}")


def commit_folder(
    rows: DataFrame, location: str, folder: str, **options: str
) -> DataFrame:
    """Write rows to a hidden staging directory, then rename it so ``folder`` appears atomically."""
    spark = rows.sparkSession
    staging_dir = f"{location}/_pending-{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(staging_dir)
    storage.rename_folder(spark, staging_dir, f"{location}/{folder}")
    return spark.read.schema(rows.schema).parquet(f"{location}/{folder}")


def publish(rows: DataFrame, location: str, **options: str) -> DataFrame:
    """Write rows as the table's next version, with any writer options, and read them back."""
    return commit_folder(
        rows, location, get_next_version(rows.sparkSession, location), **options
    )


def publish_by_status(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Publish the rows with ``status`` ok as ``name`` and the rest as ``rejected_<name>``.

    Both tables are written in a single pass. Returns all rows, read back from storage.
    """
    spark = rows.sparkSession
    is_ok = F.col("status").eqNullSafe(status.OK)
    version_dirs = []
    with storage.temporary_folder(spark, "_pending", output_dir) as staging_dir:
        rows.withColumn("is_ok", is_ok).write.partitionBy("is_ok").parquet(staging_dir)
        for partition, table in (
            ("is_ok=false", f"rejected_{name}"),
            ("is_ok=true", name),
        ):
            location = f"{output_dir}/{table}"
            version_dirs.append(f"{location}/{get_next_version(spark, location)}")
            if not storage.exists(spark, f"{staging_dir}/{partition}"):
                rows.limit(0).write.parquet(f"{staging_dir}/{partition}")
            storage.make_folder(spark, location)
            storage.rename_folder(spark, f"{staging_dir}/{partition}", version_dirs[-1])
    return spark.read.schema(rows.schema).parquet(*version_dirs)


def find_latest_version(spark: SparkSession, location: str) -> str | None:
    """Return the directory of the latest version published at a location, or None."""
    versions = list_partition_numbers(spark, location, "version")
    return f"{location}/version={versions[-1]}" if versions else None


def read_published(
    spark: SparkSession, location: str, schema: StructType | str | None = None
) -> DataFrame | None:
    """Read the latest version of a published table, or return None if there is none."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    version_dir = find_latest_version(spark, location)
    return reader.parquet(version_dir) if version_dir else None


def require_latest_version(spark: SparkSession, location: str) -> str:
    """Like `find_latest_version`, but raise if no upstream job has published a version."""
    version_dir = find_latest_version(spark, location)
    if version_dir is None:
        raise FileNotFoundError(f"nothing has been published at {location}")
    return version_dir


def require_published(spark: SparkSession, location: str) -> DataFrame:
    """Like `read_published`, but raise if no upstream job has published the table."""
    return spark.read.parquet(require_latest_version(spark, location))
