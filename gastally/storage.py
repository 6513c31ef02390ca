"""Folders on the cluster's shared file system, and scratch space for intermediate tables."""

from __future__ import annotations

import logging
import re
import time
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI. A path without a scheme resolves to the cluster's default file system."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    @property
    def arrow_uri(self) -> str:
        """The fully qualified URI, with ``s3a`` and ``s3n`` replaced by the ``s3`` scheme that Arrow expects."""
        return re.sub(r"\As3[an]:", "s3:", self.uri)

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def glob(self, pattern: str) -> list[str]:
        """Return the names of the entries whose paths, relative to the folder, match ``pattern``."""
        matches = self._file_system.globStatus(
            self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        )
        return [entry.getPath().getName() for entry in matches or ()]

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def mark(self, marker: str) -> None:
        """Create an empty marker file to record that a step is complete."""
        self._file_system.create(self._location.suffix(f"/{marker}")).close()

    def is_marked(self, marker: str) -> bool:
        return self._file_system.exists(self._location.suffix(f"/{marker}"))

    def set_flag(self, name: str, enabled: bool) -> None:
        """Persist a boolean flag as a file that contains one byte if enabled and is empty otherwise."""
        with closing(
            self._file_system.create(self._location.suffix(f"/{name}"))
        ) as file:
            file.write(bytearray(enabled))

    def has_flag(self, name: str) -> bool:
        return (
            self.is_marked(name)
            and self._file_system.getFileStatus(
                self._location.suffix(f"/{name}")
            ).getLen()
            > 0
        )


class TempFolder(Folder):
    """A uniquely named folder that is created by the current run and is therefore safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._location)

    def unmark(self, marker: str) -> None:
        self._file_system.delete(self._location.suffix(f"/{marker}"), False)

    def discard(self) -> None:
        self._file_system.delete(self._location, True)


class ScratchSpace(TempFolder):
    """Space for intermediate tables, inside ``spark.checkpoint.dir`` or, without it, the warehouse.

    A staged table is computed once however many branches read it, outlives the executors that
    wrote it, and has a known size, from which Spark decides whether it is safe to broadcast.
    The space is released at the end of a ``with`` block, or else when the application ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, get_shared_root(spark), "gastally")
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self.discard()

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Eagerly materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = f"{self.path}/{name}-{uuid.uuid4().hex[:8]}"
        start_time = time.monotonic()
        df.write.parquet(path)
        _log.info("Computed %s in %.1f s", name, time.monotonic() - start_time)
        return self.spark.read.schema(df.schema).parquet(path)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory or a warehouse subfolder. Raise if that fallback is node-local on a cluster."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"{warehouse_dir}/scratch"
