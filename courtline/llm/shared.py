"""Tables and files that the operators keep in the cluster's shared folder."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from courtline.session import shared_dir

#: Words are runs of anything but these characters (space, tab, line and page breaks).
WORD = r"[^\x20\x09-\x0D]+"


_KEPT: dict = {}


def release() -> None:
    """Drop what this Python process keeps, and give memory that Arrow no longer uses back to the system."""
    _KEPT.clear()
    pa.default_memory_pool().release_unused()


def kept(key, make):
    """What ``make`` returns, kept for ``key`` in this Python process until another key takes its place.

    Spark's workers outlive their tasks.  So tasks of one operator share its tables, and the
    next operator has the memory to itself.
    """
    if key not in _KEPT:
        release()
        _KEPT[key] = make()
    return _KEPT[key]


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def settle(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    Later steps then start from files that outlive any executor, and the
    planner knows their true size.
    """
    path = new_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder`` (a path or URI) and the path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def publish(store: fs.FileSystem, folder: str, name: str, write) -> str:
    """Let ``write`` fill a file, which gets its ``name`` only when it is whole.

    A task that runs again replaces the file by the same contents, and no reader
    sees a part of one.
    """
    store.create_dir(folder, recursive=True)
    unfinished, path = f"{folder}/.{name}.{uuid.uuid4().hex}", f"{folder}/{name}"
    with store.open_output_stream(unfinished) as out:
        write(out)
    store.move(unfinished, path)
    return path
