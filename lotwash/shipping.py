"""Distribute this package to the executors so that tasks can call its functions."""

import io
import posixpath
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from lotwash.sources.files import Folder
from lotwash.workspace import new_scratch_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on all current and future executors without installing it."""
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_modules_to_archive(archive, files(__package__), __package__)
        zip_path = new_scratch_path(spark, "package") + ".zip"
        parent_dir, file_name = posixpath.split(zip_path)
        Folder(spark, parent_dir).write_bytes(file_name, buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_contexts.add(sc)


def _add_modules_to_archive(
    archive: zipfile.ZipFile, folder: Traversable, prefix: str
) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules_to_archive(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
