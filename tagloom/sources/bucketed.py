"""An append-only table that supports key lookups without shuffling its large rows.

The Parquet files use Spark's native bucketing and are bucketed and sorted by the key. A lookup
shuffles only the requested keys to the buckets, and each task emits just the matching rows.
A row is updated by appending one with a higher ``revision``, which hashes to the same bucket, so
each task can determine the latest revisions locally.

The directory name ``buckets=N`` records the layout, so no metastore is needed. Spark only reads
bucketing metadata from its catalog, so the table is registered there temporarily while a read is
planned or rows are written.
"""

import functools
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.sources import storage, stored
from tagloom.tasks import collect_at_most

N_BUCKETS = 32
# Spark's limit on the number of buckets.
MAX_BUCKETS = 100_000

# Lookups of up to this many keys are pushed down as an IN filter, which enables bucket pruning.
MAX_NAMED_KEYS = 200
# Limits a task to about 200 MB of lookup keys. Larger lookups scan each bucket several times.
KEYS_PER_TASK = 1_000_000


class BucketedTable:
    """A table with one current row per ``key``. ``n_buckets`` only applies on table creation."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: str,
        n_buckets: int = N_BUCKETS,
    ):
        self._spark = spark
        self._schema = schema
        self._key = key
        (self._n_buckets,) = stored.list_partition_numbers(
            spark, location, "buckets"
        ) or [n_buckets]
        self._folder = storage.qualify_uri(
            spark, f"{location}/buckets={self._n_buckets}"
        )
        storage.make_folder(spark, self._folder)

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        table_name = f"tagloom_{uuid.uuid4().hex}"
        escaped_location = self._folder.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"""CREATE TABLE {table_name} ({self._schema}, revision int) USING parquet
            CLUSTERED BY ({self._key}) SORTED BY ({self._key}) INTO {self._n_buckets} BUCKETS
            LOCATION '{escaped_location}'"""
        )
        try:
            yield table_name
        finally:
            # The table is external, so dropping it keeps the data files.
            self._spark.sql(f"DROP TABLE {table_name}")

    def read(self) -> DataFrame:
        """Return all rows with their ``revision``, including superseded rows."""
        with self._in_catalog() as table_name:
            # Files written before revisions were introduced lack the column.
            return self._spark.table(table_name).fillna({"revision": 0})

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are not in the table. Only the key column is scanned."""
        return df.join(self.read().select(self._key), self._key, "left_anti")

    def append(self, df: DataFrame, revision: int = 0) -> None:
        """Append rows with new keys (see `lacking`), writing one new file per bucket."""
        with self._in_catalog() as table_name:
            df = df.withColumn("revision", F.lit(revision))
            df = df.select(*self._spark.table(table_name).columns)
            df.repartition(self._n_buckets, self._key).write.insertInto(table_name)

    def replace(self, df: DataFrame) -> None:
        """Upsert rows as a new revision, leaving existing files unchanged. Keys must be unique."""
        (max_revision,) = self.read().agg(F.max("revision")).first()
        self.append(df, (max_revision or 0) + 1)

    def current(self, *columns: str) -> DataFrame:
        """Return each key's latest values of the given small columns, scanning no other data."""
        latest = F.max_by(F.struct(*columns), "revision").alias("newest")
        return self.read().groupBy(self._key).agg(latest).select(self._key, "newest.*")

    def _newest_of(
        self, df: DataFrame, matched_rows: DataFrame, join_hint: str
    ) -> DataFrame:
        key = F.col(self._key)
        max_revisions = matched_rows.groupBy(key.alias("_key")).agg(
            F.max("revision").alias("_newest")
        )
        # Use >= because == would make revision a join key, and the table is not bucketed by it.
        is_latest = (key == F.col("_key")) & (F.col("revision") >= F.col("_newest"))
        return df.join(max_revisions.hint(join_hint), is_latest, "left_semi").drop(
            "revision"
        )

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current row for each distinct key in ``lookup_df``, for any number of keys."""
        keys = lookup_df.select(self._key).dropna().distinct()
        table_df = self.read()
        if (collected_keys := collect_at_most(keys, MAX_NAMED_KEYS)) is not None:
            filtered = table_df.filter(
                F.col(self._key).isin([key for (key,) in collected_keys])
            )
            return self._newest_of(filtered, filtered, "broadcast")
        n_batches = math.ceil(keys.count() / self._n_buckets / KEYS_PER_TASK)
        batches = (
            keys.filter(F.pmod(F.xxhash64(self._key), n_batches) == i)
            for i in range(n_batches)
        )
        partitioned = (
            batch.repartition(self._n_buckets, self._key).hint("shuffle_hash")
            for batch in batches
        )
        matches = (
            table_df.join(batch, self._key, "left_semi") for batch in partitioned
        )
        results = (
            self._newest_of(table_df, batch, "shuffle_hash") for batch in matches
        )
        return functools.reduce(DataFrame.union, results)
