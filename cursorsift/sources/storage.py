"""Shared scratch space and small-file utilities for any file system that Spark supports."""

import json
import posixpath
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which all executors share and which survives executor loss.

    Falls back to a temporary folder only in local mode, and only if none is configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="cursorsift-")
    # SparkContext reads the setting only at startup, but it may be set on the session later.
    if posixpath.normpath(urlparse(folder).path) not in (checkpoint_dir or ""):
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def move_aside_existing(spark: SparkSession, path: str) -> str:
    """Archive any existing data at ``path`` and return the path. Nothing is deleted."""
    parent, name = posixpath.split(path.rstrip("/"))
    Folder(spark, parent or ".").set_aside(name)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lost blocks are recomputed; no files are left behind."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class Folder:
    """Hadoop file system operations on names relative to a base folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(path).getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def names(self, name: str = "") -> list[str]:
        """Return the names of a folder's direct children, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        ]

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file, archiving any existing file with the same name."""
        self.set_aside(name)
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file, failing if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_json(temp_name, content)
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.has(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def set_aside(self, name: str) -> None:
        """Archive a file or folder, if present, under ``_replaced``, which Spark's readers skip."""
        if self.has(name):
            archive_dir = (
                f"_replaced/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
            )
            self._files.mkdirs(self._at(archive_dir))
            self.rename(name, f"{archive_dir}/{posixpath.basename(name)}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or folder. Use only on paths the caller created in this run."""
        self._files.delete(self._at(name), True)
