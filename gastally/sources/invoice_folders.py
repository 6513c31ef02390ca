"""Read invoices directly from folders laid out as ``<root>/<account_id>/<bill|selfbill>/<file>``.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, and keep the full file listing
on the driver. An audit must not miss an invoice because of either limitation, so tasks list and read the
folders through Arrow file systems instead: local or mounted storage, HDFS, S3, Google Cloud and Azure.

A file's *version* is a hash of its path, size and modification time. A file that is listed mid-copy or corrected
later gets a new version in the next listing and is read again. Unchanged files are never reopened.
A read is valid for a version only if the size and modification time still match afterwards. A file that is
overwritten during a read is therefore read again, even if the copy tool then restores its original size and time.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Collection, Iterable, Iterator
from functools import cache
from itertools import batched
from math import ceil

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.streaming import StreamingQuery

from gastally.errors import AuditInputError
from gastally.storage import Folder, ScratchSpace

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILE_BATCH_SIZE = 32
# Coarsest modification time resolution among file systems.
_MTIME_RESOLUTION_SECONDS = 2
_READ_RESULT_TYPE = pa.struct([("content", pa.binary()), ("as_listed", pa.bool_())])
_LISTING_SCHEMA = "path string, size bigint, modified timestamp"
# Revisions start at 0 for each path. A revision with null size and mtime is a tombstone for a deleted file.
_MANIFEST_SCHEMA = f"{_LISTING_SCHEMA}, revision bigint"
_PATH_PATTERN = r"(?s)\A(-?[0-9]+)/([^/]+)/[^/]+\z"

# These patterns match raw file bytes. Decoding malformed UTF-16 would fail the task, so it is validated first:
# a byte order mark followed only by complete code units, with all surrogates paired.
_LATIN1_PROLOG_PATTERN = r"""\A<\?xml[^>]*encoding\s*=\s*["'](?i:ISO-8859-1)["']"""
_VALID_UTF16_PATTERN = (
    r"(?s)\A(?:\xFF\xFE(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+"
    r"|\xFE\xFF(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+)\z"
)


def read_invoice_folders(
    spark: SparkSession, root: str, accounts: Collection[int] | None = None
) -> DataFrame:
    """Return one row per file currently under ``root``, using the ``invoice_files`` schema.

    ``invoice_id`` is a hash of the path relative to the root, so it is stable across runs and when the root
    moves. ``received_at`` is the file's modification time. A file outside the expected layout has a null
    account, and its folder is its relative directory prefixed with ``./``; jobs quarantine such files.

    Two extra columns are included: the file's ``version`` and its listing metadata, ``listed``. Jobs use these to
    select the files they need and then call ``read_file_contents`` on only those.

    If ``accounts`` is given, only those accounts' folders are listed, so other accounts' archives add no cost.
    """
    uri = _resolve_existing_uri(spark, root)
    listing_df = ScratchSpace(spark).stage(_list_files(spark, uri, accounts), "listing")
    return _to_invoice_files(listing_df, uri)


def start_folder_listing(
    spark: SparkSession,
    root: str,
    manifest: str,
    files_per_batch: int,
    every: str | None = None,
    retries: str | None = None,
) -> StreamingQuery | None:
    """Append new and changed files under ``root`` to the ``manifest`` table now, then at interval ``every`` if set.

    Files that the consuming stream has recorded in ``retries`` are appended again, even if unchanged.
    """
    uri = _resolve_existing_uri(spark, root)

    def update_manifest(*_batch_args: object) -> None:
        files = _list_files(spark, uri).withColumn("revision", F.lit(0).cast("bigint"))
        if Folder(spark, manifest).exists():
            files = _detect_changed_files(
                files, spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest), retries
            )
        with ScratchSpace(spark) as scratch:
            changes_df = scratch.stage(files, "listing")
            # Each manifest file becomes one micro-batch, so write no more files than necessary.
            num_batches = ceil(changes_df.count() / files_per_batch)
            if num_batches or not Folder(spark, manifest).exists():
                writer = changes_df.repartition(
                    min(num_batches or 1, _get_shuffle_partitions(spark))
                ).write
                writer.save(
                    manifest, "parquet", "append", maxRecordsPerFile=files_per_batch
                )

    update_manifest()
    if every is None:
        return None
    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = trigger_stream.writeStream.foreachBatch(update_manifest).trigger(
        processingTime=every
    )
    return writer.option("checkpointLocation", ScratchSpace(spark).path).start()


def watch_invoice_folders(spark: SparkSession, root: str, manifest: str) -> DataFrame:
    """Stream the files that ``start_folder_listing`` adds to ``manifest``, like ``read_invoice_folders`` in batch."""
    listing_df = (
        spark.readStream.schema(_MANIFEST_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(manifest)
    )
    return _to_invoice_files(
        listing_df.where(F.isnotnull("modified")), _resolve_existing_uri(spark, root)
    )


def is_from_folder_listing(files: DataFrame) -> bool:
    """Return whether ``files`` comes from a folder listing, where each ID determines the path and thus the account."""
    return "listed" in files.columns


def record_retries(batch_df: DataFrame, ingest_log_df: DataFrame, retries: str) -> None:
    """Append to the ``retries`` table the files in a micro-batch whose listed version is not in the ingest log.

    A retry record applies to a single revision, so replaying a batch is safe and old records need no cleanup.
    """
    ingested_df = ingest_log_df.selectExpr("invoice_id", "fingerprint AS version")
    retry_df = batch_df.join(ingested_df, ingested_df.columns, "left_anti").select(
        "listed.path", "listed.revision"
    )
    if not retry_df.isEmpty():
        retry_df.write.parquet(retries, "append")


def read_file_contents(files: DataFrame, *cluster_by: Column) -> DataFrame:
    """Read each ``listed`` file into ``xml_text``. ``as_listed`` is false if it has since changed or been deleted.

    Files are distributed evenly across tasks. Subject to that, files with equal ``cluster_by`` values are co-located.
    """

    @F.arrow_udf(from_arrow_type(_READ_RESULT_TYPE))
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_file_system = cache(FileSystem.from_uri)
        for batch in batches:
            # Read in chunks: the contents of a full batch of paths are too large to hold in task memory.
            for chunk in batched(batch.to_pylist(), _FILE_BATCH_SIZE):
                yield pa.array(
                    [
                        _read_file(*get_file_system(file["root"]), file)
                        for file in chunk
                    ],
                    _READ_RESULT_TYPE,
                )

    contents_df = _repartition_paths(files, "listed.path", *cluster_by).withColumn(
        "opened", read_files("listed")
    )
    output_columns = {
        "xml_text": _decode_text(F.col("opened.content")),
        "as_listed": F.col("opened.as_listed"),
    }
    return contents_df.withColumns(output_columns).drop("opened")


def _resolve_existing_uri(spark: SparkSession, root: str) -> str:
    folder = Folder(spark, root)
    if not folder.exists():
        raise AuditInputError(f"The invoice folder {root} does not exist")
    return folder.arrow_uri


def _detect_changed_files(
    files: DataFrame, manifest: DataFrame, retries: str | None
) -> DataFrame:
    """Return paths whose size or mtime differs from their latest manifest entry, or that are due for a retry.

    Any mtime difference counts as a change, since copy tools can set it to an earlier time.
    """
    stat_columns = ("size", "modified")
    spark = files.sparkSession
    latest_df = manifest.groupBy("path").agg(
        F.max(F.struct("revision", *stat_columns)).alias("last")
    )
    conditions = [f"NOT {name} <=> last.{name}" for name in stat_columns]
    if retries and Folder(spark, retries).exists():
        retries_df = spark.read.schema("path string, revision bigint").parquet(retries)
        latest_df = latest_df.join(
            retries_df.groupBy("path").agg(F.max("revision").alias("missed")),
            "path",
            "left",
        )
        conditions.append("missed = last.revision")
    changed_df = files.join(latest_df, "path", "full").where(" OR ".join(conditions))
    return changed_df.selectExpr(
        "path", *stat_columns, "coalesce(last.revision + 1, 0) AS revision"
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _repartition_paths(
    paths_df: DataFrame, path_column: str = "path", *cluster_by: Column
) -> DataFrame:
    """Repartition with an explicit count to prevent AQE coalescing, as paths are small but expensive to process."""
    if cluster_by:
        return paths_df.repartitionByRange(
            _get_shuffle_partitions(paths_df.sparkSession),
            *cluster_by,
            F.xxhash64(path_column),
        )
    return paths_df.repartition(
        _get_shuffle_partitions(paths_df.sparkSession), path_column
    )


def _list_files(
    spark: SparkSession, uri: str, accounts: Collection[int] | None = None
) -> DataFrame:
    """List the root, then the account folders in parallel, then their subfolders recursively."""

    def expand_folders(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, base = FileSystem.from_uri(uri)
            for batch in batches:
                yield batch.filter(batch["modified"].is_valid())
                for folder in (
                    batch["path"].filter(batch["modified"].is_null()).to_pylist()
                ):
                    infos = file_system.get_file_info(
                        FileSelector(
                            f"{base}/{folder}".rstrip("/"), recursive=recursive
                        )
                    )
                    # A null modification time marks a directory.
                    mtimes = [
                        (
                            None
                            if info.type == FileType.Directory
                            else (info.mtime_ns or 0) // 1000
                        )
                        for info in infos
                    ]
                    paths = [info.path[len(base) + 1 :] for info in infos]
                    sizes = [info.size for info in infos]
                    yield pa.record_batch([paths, sizes, mtimes], schema=batch.schema)

        return entries_df.mapInArrow(list_folders, _LISTING_SCHEMA)

    root = spark.range(1, numPartitions=1).selectExpr(
        "'' path", "bigint(NULL) size", "timestamp(NULL) modified"
    )
    account_folders_df = _repartition_paths(expand_folders(root, recursive=False))
    if accounts is not None:
        account_folders_df = account_folders_df.where(
            F.col("path").try_cast("long").isin(list(accounts))
        )
    subfolders_df = _repartition_paths(
        expand_folders(account_folders_df, recursive=False)
    )
    return expand_folders(subfolders_df, recursive=True).where(F.isnotnull("modified"))


def _to_invoice_files(listing_df: DataFrame, uri: str) -> DataFrame:
    account_id = F.regexp_extract("path", _PATH_PATTERN, 1).try_cast("long")
    folder = F.regexp_extract("path", _PATH_PATTERN, 2)
    fallback_folder = F.concat(F.lit("./"), F.regexp_extract("path", r"(?s)\A(.*)/", 1))
    mtime_seconds = F.unix_seconds("modified").alias("second")
    metadata_df = listing_df.select(
        F.xxhash64("path").alias("invoice_id"),
        account_id.alias("account_id"),
        F.when(account_id.isNotNull(), folder)
        .otherwise(fallback_folder)
        .alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modified").cast("timestamp_ntz").alias("received_at"),
        F.xxhash64("path", "size", "modified").alias("version"),
        F.struct(
            F.lit(uri).alias("root"),
            mtime_seconds,
            *listing_df.drop("modified").columns,
        ).alias("listed"),
    )
    return read_file_contents(metadata_df).drop("as_listed")


def _read_file(
    file_system: FileSystem, base: str, listing_entry: dict
) -> tuple[bytes | None, bool]:
    """Return a file's content and whether it matches the listed version.

    A write within the mtime resolution window would not change the mtime, so wait for that window to pass first.
    Times are compared in whole seconds, since object stores may not report finer precision for a single file.
    """
    if abs(age := time.time() - listing_entry["second"]) < _MTIME_RESOLUTION_SECONDS:
        time.sleep(_MTIME_RESOLUTION_SECONDS - age)
    content = _content(file_system, base, listing_entry["path"])
    post_read_info = file_system.get_file_info(f"{base}/{listing_entry['path']}")
    is_complete = (
        content is not None
        and len(content) == listing_entry["size"] == post_read_info.size
    )
    return (
        content,
        is_complete
        and (post_read_info.mtime_ns or 0) // 10**9 == listing_entry["second"],
    )


def _content(file_system: FileSystem, base: str, path: str) -> bytes | None:
    """Read a file's bytes, or return ``None`` if it was deleted after listing; raising would block a stream forever."""
    try:
        with file_system.open_input_file(f"{base}/{path}") as file:
            return file.read()
    except FileNotFoundError:
        return None


def _decode_text(content: Column) -> Column:
    """Decode using the byte order mark or XML prolog, defaulting to UTF-8. Return null if decoding fails."""
    latin1_text = F.decode(content, "ISO-8859-1")
    # Most files are UTF-8, which can be determined from the leading bytes without decoding the rest.
    first_tag = F.decode(
        F.substring_index(content.cast("string"), ">", 1).cast("binary"), "ISO-8859-1"
    )
    has_utf16_bom = F.substring(content, 1, 2).isin(b"\xff\xfe", b"\xfe\xff")
    return (
        F.when(first_tag.rlike(_LATIN1_PROLOG_PATTERN), latin1_text)
        .when(
            has_utf16_bom & latin1_text.rlike(_VALID_UTF16_PATTERN),
            F.decode(content, "UTF-16"),
        )
        .otherwise(F.try_validate_utf8(content.cast("string")))
    )
