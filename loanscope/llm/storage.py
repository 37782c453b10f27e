"""Intermediate tables and plain files below the shared checkpoint folder."""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.session import scratch_folder

BROADCAST_IDS = 1_000_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to the shared folder and return a scan of what was written.

    Later steps read the table instead of recomputing it, and losing an
    executor costs one more read.
    """
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in `removed`; those without an id stay.

    A counted list of ids that is short enough goes to every executor, so the
    texts stay where they are; a longer one is joined by a shuffle.
    """
    removed = stored(removed.select("doc_id"), "removed-ids")
    few = removed.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(removed) if few else removed, "doc_id", "left_anti")


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for plain files, as a URI that every executor can open."""
    folder = scratch_folder(spark, purpose)
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    fs, path = open_folder(folder)
    fs.create_dir(path, recursive=True)
    return folder


def open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder URI or path, and the path on it."""
    if folder.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(folder)


class CommittedFile:
    """A file that appears under its name only once it is complete.

    Bytes go to a name of this attempt's own; `commit` renames it.  A task
    that runs twice writes equal bytes, so either copy may win.
    """

    def __init__(self, folder: str, name: str):
        self._fs, root = open_folder(folder)
        self._final = f"{root}/{name}"
        self._temporary = f"{root}/.{name}.{uuid.uuid4().hex}"
        self._stream = self._fs.open_output_stream(self._temporary, compression=None)
        self.size = 0

    def write(self, data) -> None:
        self._stream.write(data)
        self.size += len(data)

    def commit(self) -> None:
        self._stream.close()
        self._fs.move(self._temporary, self._final)
