"""Helpers for creating a SparkSession and shipping this package to the executors."""

import io
import threading
import weakref
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from tagloom.sources import storage

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs, which also run on any existing session."""
    builder = (
        SparkSession.builder.appName("tagloom")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Split skewed join partitions even if that introduces an extra shuffle downstream.
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Text and link rows are expensive per byte, so spread even small shuffles over all cores.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        # Recording the call site of every column expression makes planning several times slower.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application.

    Does nothing when running from an archive, since ``--py-files`` has already distributed it.
    """
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        uri = storage.write_scratch_file(
            spark, f"{_PACKAGE_DIR.name}-modules.zip", buffer.getvalue()
        )
        spark.sparkContext.addPyFile(uri)
        _shipped_contexts.add(spark.sparkContext)
