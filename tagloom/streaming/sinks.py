"""Exactly-once sinks for writing streams to tables.

Each micro-batch commits one directory named after its batch id. On restart Spark replays the
unfinished batch with the same id, and existing directories are skipped, so writes are idempotent.
"""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagloom.sources import storage, stored

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_MAX_UNMERGED_BATCHES = 200

_query_start_lock = threading.Lock()


def start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query, applying state store defaults for any config the session has not set."""
    defaults = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB}
    if spark.sparkContext.master.startswith("local"):
        # Each partition has a state store, and Spark's default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _query_start_lock:
        unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
        try:
            for name in unset_keys:
                spark.conf.set(name, defaults[name])
            # The query copies the session config on start, so the defaults can be unset afterwards.
            return writer.start()
        finally:
            for name in unset_keys:
                spark.conf.unset(name)


def drain(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> None:
    """Run ``process_batch`` on every micro-batch available since the checkpoint, then stop."""
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    query = start_query(stream.sparkSession, writer.trigger(availableNow=True))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def drain_deduplicated(
    stream: DataFrame,
    key: str,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> None:
    """Like `drain`, but keep only the first row per key, however late its duplicates arrive.

    Unbounded lateness rules out a watermark, so every key stays in the state store, which RocksDB
    keeps on disk. Deduplication shuffles the rows, so first reduce them to what ``process_batch``
    needs.
    """
    spark = stream.sparkSession

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only if the batch is fully consumed, and should be committed once.
        # Reading the staged rows back also enables AQE, which Spark disables for stateful streams.
        with storage.temporary_folder(spark, "batch") as staging_dir:
            batch_df.write.parquet(staging_dir)
            process_batch(
                spark.read.schema(batch_df.schema).parquet(staging_dir), batch_id
            )

    drain(stream.dropDuplicates([key]), stage_and_process, checkpoint_dir)


@dataclass(frozen=True)
class AppendedTable:
    """An append-only table with one partition per micro-batch."""

    location: str
    schema: str

    def add(self, df: DataFrame, batch_id: int) -> None:
        if not storage.exists(df.sparkSession, f"{self.location}/batch={batch_id}"):
            stored.commit_folder(df, self.location, f"batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return stored.read_or_empty(spark, self.location, self.schema).drop("batch")


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table of per-key aggregates, updated incrementally by each micro-batch.

    ``merge`` reduces rows to one per key and must be commutative and associative. Each batch is
    written as a delta and merged when the table is read. Once the deltas reach half the size of
    the latest ``merged=N`` snapshot, they are compacted into a new snapshot. The amortized cost
    of a batch therefore scales with its own size rather than the table's.
    """

    location: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def _after(self, snapshot_id: int) -> str:
        """Return a snapshot's delta directory, kept separate so older deltas are never listed."""
        return f"{self.location}/after={snapshot_id}"

    def _current_folders(self, spark: SparkSession) -> dict[int, str]:
        """Return the paths of the latest snapshot followed by its deltas, keyed by batch id."""
        snapshot_ids = stored.list_partition_numbers(spark, self.location, "merged")[
            -1:
        ]
        if not snapshot_ids:
            return {}
        delta_dir = self._after(snapshot_ids[0])
        delta_paths = {
            n: f"{delta_dir}/batch={n}"
            for n in stored.list_partition_numbers(spark, delta_dir, "batch")
        }
        return {
            snapshot_ids[0]: f"{self.location}/merged={snapshot_ids[0]}"
        } | delta_paths

    def add(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        paths = self._current_folders(spark)
        if batch_id <= max(paths, default=-1):
            return
        sizes = [storage.size_in_bytes(spark, path) for path in paths.values()]
        snapshot_size, *delta_sizes = sizes or [0]
        if (
            sum(delta_sizes) < snapshot_size / 2
            and len(delta_sizes) < _MAX_UNMERGED_BATCHES
        ):
            stored.commit_folder(
                self.merge(df), self._after(min(paths)), f"batch={batch_id}"
            )
        else:
            combined_df = (
                spark.read.schema(self.schema).parquet(*paths.values()).unionByName(df)
            )
            stored.commit_folder(
                self.merge(combined_df), self.location, f"merged={batch_id}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        paths = self._current_folders(spark)
        df = spark.read.schema(self.schema).parquet(*paths.values())
        return self.merge(df) if len(paths) > 1 else df
