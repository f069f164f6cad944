"""Streaming source for the ``path`` and ``content`` of raw files, including empty and hidden ones.

Offsets are entry numbers in a journal maintained by `streaming.folders`. Each entry is an
``entry=N`` directory of Parquet manifests. Each manifest lists some of the new files and is read by
one task. Batches can therefore be replayed exactly, and no single process holds every file name.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tagloom.sources.storage import resolve_filesystem

_BYTES_AT_ONCE = 8 * 1024 * 1024


def _to_record_batch(paths: list[str], contents: list[bytes | None]) -> pa.RecordBatch:
    return pa.record_batch({"path": paths, "content": pa.array(contents, pa.binary())})


class _JournalReader(DataSourceStreamReader):
    def __init__(self, folder_uri: str, journal_uri: str):
        self._folder = folder_uri
        self._journal = journal_uri
        self._newest = None

    def _names_in(self, uri: str) -> list[str]:
        fs, path = resolve_filesystem(uri)
        return sorted(
            info.base_name for info in fs.get_file_info(pyarrow.fs.FileSelector(path))
        )

    def initialOffset(self) -> dict:
        return {"entry": 0}

    def latestOffset(self) -> dict:
        if self._newest is None:
            self._newest = sum(
                name.startswith("entry=") for name in self._names_in(self._journal)
            )
        fs, journal_path = resolve_filesystem(self._journal)
        while (
            fs.get_file_info(f"{journal_path}/entry={self._newest + 1}").type.name
            == "Directory"
        ):
            self._newest += 1
        return {"entry": self._newest}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        entry_dirs = (
            f"{self._journal}/entry={n + 1}"
            for n in range(start["entry"], end["entry"])
        )
        uris = (
            f"{entry_dir}/{name}"
            for entry_dir in entry_dirs
            for name in self._names_in(entry_dir)
        )
        return [InputPartition(uri) for uri in uris if uri.endswith(".parquet")]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Read the files in one manifest. Files deleted since the listing have null content."""
        fs, manifest_path = resolve_filesystem(partition.value)
        listed_paths = (
            pq.ParquetFile(manifest_path, filesystem=fs).read()["path"].to_pylist()
        )
        fs, root = resolve_filesystem(self._folder)
        paths, contents, n_bytes = [], [], 0
        for path in listed_paths:
            paths.append(path)
            try:
                with fs.open_input_file(f"{root}/{path}") as stream:
                    contents.append(stream.read())
                n_bytes += len(contents[-1])
            except FileNotFoundError:
                contents.append(None)
            if n_bytes >= _BYTES_AT_ONCE or path == listed_paths[-1]:
                yield _to_record_batch(paths, contents)
                paths, contents, n_bytes = [], [], 0


class RawFiles(DataSource):
    """Raw file data source. The ``folder`` and ``journal`` options must be fully qualified URIs."""

    @classmethod
    def name(cls) -> str:
        return "tagloom_raw_files"

    def schema(self) -> str:
        return "path string, content binary"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _JournalReader(self.options["folder"], self.options["journal"])
