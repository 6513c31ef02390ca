"""Outputs of a corpus job: resumable stage checkpoints and the final shards."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gastally.llm.frames import unique_column_name
from gastally.storage import Folder, TempFolder

_log = logging.getLogger(__name__)


class StageCheckpoints:
    """Checkpoints for a sequence of stages under one folder, so that a rerun skips completed stages.

    Each stage attempt writes to a new subfolder and, on success, adds a marker identifying its upstream attempt.
    Partial output is therefore never read, and a new input ``version`` or a recomputed stage invalidates all
    downstream stages. Nothing is overwritten or deleted. Only one job may use a folder at a time.
    """

    def __init__(self, spark: SparkSession, path: str, version: str) -> None:
        self.paths: dict[str, str] = {}
        self._folder = Folder(spark, path)
        self._origin = version

    def save(self, name: str, write: Callable[[str], None]) -> str:
        """Return the next stage's output path, calling ``write`` to create it unless a valid checkpoint exists."""
        stage_folder = self._folder.child(name)
        marker = f"_MADE_FROM_{hashlib.sha256(self._origin.encode()).hexdigest()}"
        attempt = next(
            (
                candidate
                for candidate in map(stage_folder.child, stage_folder.names())
                if candidate.is_marked(marker)
            ),
            None,
        )
        if attempt:
            _log.info("Resuming after %s", attempt.path)
        else:
            attempt = TempFolder(stage_folder.spark, stage_folder.path, "attempt")
            write(f"{attempt.path}/data")
            attempt.mark(marker)
        self._origin = attempt.path.rpartition("/")[2]
        self.paths[name] = f"{attempt.path}/data"
        return self.paths[name]

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Checkpoint the DataFrame from ``build`` as Parquet using ``save``, and read it back."""
        return self._folder.spark.read.parquet(
            self.save(name, lambda path: build().write.parquet(path))
        )


def fingerprint_input_files(*tables: DataFrame) -> str:
    """Return a fingerprint that changes whenever a non-empty file of these tables is added, removed or rewritten."""
    file_hash = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return repr(
        [
            df.select(file_hash.alias("file"))
            .distinct()
            .agg(F.bit_xor("file"))
            .first()[0]
            for df in tables
        ]
    )


def write_shards(placed: DataFrame, folder: str, file_rows: int = 100_000) -> None:
    """Write a materialised table with ``shard`` and ``slot`` columns to a new ``folder``, partitioned for data loaders.

    Each ``shard=S/first_slot=N`` partition holds one Parquet file with the next ``file_rows`` slots in order, so a slot
    can be located without a scan and multiple tasks can write one shard. All columns are kept; if one is already named
    first_slot, the partition column gets an underscore suffix. Empty input produces a folder with no shards.
    """
    if file_rows < 1:
        raise ValueError("A file must hold at least one row.")
    partition_cols = "shard", unique_column_name(placed, "first_slot")
    output_df = placed.withColumn(
        partition_cols[1], F.col("slot") - F.col("slot") % file_rows
    )
    output_df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    ).write.parquet(folder, partitionBy=partition_cols)
