"""Watch a directory and stream each new file under it once.

Spark's built-in file source skips empty files, hidden files and files that arrive with an old
modification time, and it lists and tracks all paths in one process. Here, tasks list the directory
and an anti-join against a journal of known paths finds new files, regardless of name, size or time.

Each path is ingested only once, so an overwritten file is not streamed again. Files must therefore
appear atomically, for example by being moved into the directory, or be given time to settle.
"""

import functools
import math
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagloom.sources import files, raw_files, storage, stored
from tagloom.streaming.sinks import start_query

FILES_PER_BATCH = 1_000_000

_FILES_PER_PAGE = 2_000
_POLL_SECONDS = 5.0

_registration_lock = threading.Lock()


def _register_source(spark: SparkSession) -> None:
    # Pickle by value: the micro-batch planner process does not get the modules sent to executors.
    for module in (raw_files, storage):
        cloudpickle.register_pickle_by_value(module)
    try:
        spark.dataSource.register(raw_files.RawFiles)
    finally:
        for module in (raw_files, storage):
            cloudpickle.unregister_pickle_by_value(module)
    # Spark resolves data sources through the active session, which is unset in a new thread.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)


class WatchedFolder:
    """A watched directory whose file journal and streaming checkpoint are stored in ``state_dir``.

    With ``settle_seconds``, a new file is ingested only after its size and modification time have
    been unchanged for that long. Files still being written are deferred to a later poll.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        state_dir: str,
        settle_seconds: float = 0,
    ):
        if not storage.exists(spark, folder):
            raise FileNotFoundError(folder)
        self._spark = spark
        self._folder = storage.qualify_uri(spark, folder)
        self._state = self.outside(state_dir)
        self._settle_seconds = settle_seconds
        self._journal = f"{self._state}/journal"
        storage.make_folder(spark, self._journal)

    def outside(self, location: str) -> str:
        """The full URI of a place to write to. What is written inside the folder would arrive."""
        uri = storage.qualify_uri(self._spark, location)
        if f"{uri}/".startswith(f"{self._folder}/"):
            raise ValueError(f"{location} lies inside the watched folder")
        return uri

    def stream(self) -> DataFrame:
        """Stream the relative ``path`` and ``content`` of every file recorded by `admit`."""
        with _registration_lock:
            _register_source(self._spark)
        reader = self._spark.readStream.format(raw_files.RawFiles.name())
        return reader.options(folder=self._folder, journal=self._journal).load()

    def _n_entries(self) -> int:
        return len(stored.list_partition_numbers(self._spark, self._journal, "entry"))

    def _settled(self, paths_df: DataFrame, staging_dir: str) -> DataFrame:
        """Return the files whose metadata is unchanged between two snapshots.

        Comparing snapshots makes this independent of clock skew with the storage system.
        """

        def read_metadata(df: DataFrame) -> DataFrame:
            return files.with_file_metadata(
                df.selectExpr("path", "path AS location"), self._folder
            )

        snapshot_df, n_files = storage.write_with_metrics(
            read_metadata(paths_df), f"{staging_dir}/seen", F.count("*")
        )
        if n_files:
            time.sleep(self._settle_seconds)
        return (
            read_metadata(snapshot_df)
            .join(snapshot_df, snapshot_df.columns, "left_semi")
            .select("path")
        )

    def admit(self, files_per_batch: int = FILES_PER_BATCH) -> Iterator[int]:
        """Record new files in journal entries of about ``files_per_batch``; yield entry numbers."""
        spark = self._spark
        listed_df = files.list_files(spark, self._folder).select("path")
        with storage.temporary_folder(spark, "_pending", self._state) as staging_dir:
            new_df = stored.filter_new_rows(listed_df, self._journal, ["path"])
            if self._settle_seconds:
                new_df = self._settled(new_df, staging_dir)
            new_df, n_new = storage.write_with_metrics(
                new_df, f"{staging_dir}/new", F.count("*")
            )
            if not n_new:
                return
            n_entries = math.ceil(n_new / files_per_batch)
            n_partitions = (
                n_new // n_entries // _FILES_PER_PAGE
                + spark.sparkContext.defaultParallelism
            )
            entry_bucket = F.pmod(F.xxhash64("path"), n_entries)
            partitioned_df = new_df.repartition(n_partitions, "path").withColumn(
                "entry", entry_bucket
            )
            partitioned_df.write.partitionBy("entry").parquet(f"{staging_dir}/dealt")
            staged_entries = stored.list_partition_numbers(
                spark, f"{staging_dir}/dealt", "entry"
            )
            for entry_no, staged_entry in enumerate(
                staged_entries, self._n_entries() + 1
            ):
                target = f"{self._journal}/entry={entry_no}"
                storage.rename_folder(
                    spark, f"{staging_dir}/dealt/entry={staged_entry}", target
                )
                yield entry_no

    def drain(
        self,
        process_batch: Callable[[DataFrame, int], None],
        files_per_batch: int = FILES_PER_BATCH,
        watch_seconds: float = 0.0,
    ) -> None:
        """Run ``process_batch`` on any backlog from an interrupted run, then on all new files.

        Afterwards, keep polling the directory until ``watch_seconds`` have elapsed.
        """

        @functools.cache
        def get_or_start_query() -> StreamingQuery:
            writer = self.stream().writeStream.foreachBatch(process_batch)
            writer = writer.option("checkpointLocation", f"{self._state}/checkpoint")
            query = start_query(
                self._spark, writer.trigger(processingTime="200 milliseconds")
            )
            cleanup.callback(query.stop)
            return query

        deadline = time.monotonic() + watch_seconds
        with ExitStack() as cleanup:
            if self._n_entries():
                get_or_start_query().processAllAvailable()
            while True:
                with closing(self.admit(files_per_batch)) as entries:
                    for _ in entries:
                        get_or_start_query().processAllAvailable()
                if (remaining_seconds := deadline - time.monotonic()) <= 0:
                    break
                time.sleep(min(remaining_seconds, _POLL_SECONDS))
