"""Distribute this package to executors that do not have it installed."""

import threading
import uuid
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to all current and future executors, once per application."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc not in _shipped_contexts:
            _add_package_archive(sc)
            _shipped_contexts.add(sc)


def _add_package_archive(sc: SparkContext) -> None:
    # Stage under the SparkFiles root, which Spark serves to executors and deletes on shutdown.
    staging_dir = Path(SparkFiles.getRootDirectory(), "outgoing")
    staging_dir.mkdir(exist_ok=True)
    archive_path = staging_dir / f"{__package__}-{uuid.uuid4().hex}.zip"
    with zipfile.ZipFile(archive_path, "x", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source)
    sc.addPyFile(archive_path.as_uri())


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
