import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tagloom.streaming import folders
from tagloom.streaming.folders import WatchedFolder
from tests.support import sorted_rows


def write_files_with_epoch_mtime(folder: Path, contents: dict[str, bytes]) -> None:
    """Write files and set their modification times to one second after the Unix epoch."""
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
        os.utime(folder / path, (1, 1))


def test_each_file_is_streamed_once_across_a_failure(spark, tmp_path):
    batches = {}

    def process_batch(batch_df, batch_id: int) -> None:
        rows = sorted_rows(batch_df)
        if batch_id in batches:
            assert batch_id == 1 and rows == batches[1]
        else:
            batches[batch_id] = rows
            assert batch_id != 1, "stopped"

    def run_stream() -> None:
        WatchedFolder(spark, str(folder), f"{tmp_path}/state").drain(
            process_batch, files_per_batch=3
        )

    folder = tmp_path / "in [box]"
    initial_files = {
        "empty": b"",
        ".hidden": b"1",
        "_more/_SUCCESS": b"1",
        "a/b/c/d=1/%20 é*": b"2",
    }
    initial_files |= {str(n): bytes(n) for n in range(5)}
    write_files_with_epoch_mtime(folder, initial_files)
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_stream()
    assert len(batches) == 2
    late_files = {"_more/.late": b"3"}
    write_files_with_epoch_mtime(folder, late_files)
    run_stream()
    streamed_rows = [row for rows in batches.values() for row in rows]
    assert sorted(streamed_rows) == sorted((initial_files | late_files).items())


def test_detects_file_added_while_watching(spark, tmp_path):
    seen_paths = []

    def process_batch(batch_df, _) -> None:
        seen_paths.extend(sorted_rows(batch_df, "path"))
        assert len(seen_paths) == 1, "enough"
        write_files_with_epoch_mtime(tmp_path / "inbox", {"second": b""})

    write_files_with_epoch_mtime(tmp_path / "inbox", {"first": b""})
    folder = WatchedFolder(spark, f"{tmp_path}/inbox", f"{tmp_path}/state")
    with pytest.raises(StreamingQueryException, match="enough"):
        folder.drain(process_batch, watch_seconds=600)
    assert seen_paths == [("first",), ("second",)]


def test_defers_partially_written_files_to_later_scan(spark, tmp_path, monkeypatch):
    def finish_uploads(seconds: float) -> None:
        assert seconds == 30
        write_files_with_epoch_mtime(inbox, {"growing": b"first and second half"})
        (inbox / "reserved").write_bytes(b"1234")
        (inbox / "draft").rename(inbox / "final")

    def scan_and_read_journal(fake_sleep) -> set[str]:
        monkeypatch.setattr(folders, "time", SimpleNamespace(sleep=fake_sleep))
        list(
            WatchedFolder(
                spark, str(inbox), f"{tmp_path}/state", settle_seconds=30
            ).admit()
        )
        return {
            row.path
            for row in spark.read.parquet(f"{tmp_path}/state/journal").collect()
        }

    inbox = tmp_path / "inbox"
    write_files_with_epoch_mtime(
        inbox, {"empty": b"", "growing": b"first", "reserved": bytes(4), "draft": b"1"}
    )
    assert scan_and_read_journal(finish_uploads) == {"empty"}
    assert scan_and_read_journal(lambda seconds: None) == {
        "empty",
        "growing",
        "reserved",
        "final",
    }


def test_folder_must_exist_and_not_contain_state_dir(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        WatchedFolder(spark, f"{tmp_path}/inbox", f"{tmp_path}/state")
    with pytest.raises(ValueError, match="inside the watched folder"):
        WatchedFolder(spark, str(tmp_path), f"{tmp_path}/state")
