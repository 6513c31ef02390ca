"""Read and write pages as Zstandard-compressed WARC archives with a shared dictionary.

The layout follows the IIPC's "Zstandard Compression for WARC Files": an archive starts with a skippable
frame that holds the dictionary, and each record is a separate frame, which allows random access by offset.
Tasks write archives to their final paths through Arrow's file systems. Writes are atomic and each archive is
named after its first page, so failed or retried tasks leave no partial or duplicate archives.
"""

from __future__ import annotations

import hashlib
import string
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gastally.functions.joins import join_skewed
from gastally.llm.frames import deduplicate_by_key, num_partitions_for
from gastally.llm.text import slice_by_bytes
from gastally.storage import Folder, ScratchSpace

# A Zstandard skippable frame consists of a magic number from this range, a length, and that many bytes.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_ARCHIVE_SUFFIX = ".warc.zst"
_STARTED, _FINISHED = "_STARTED", "_SUCCESS"
# On object stores, uploads are atomic and a rename would require a copy.
_OBJECT_STORES = ("s3", "gcs")
_SAMPLE_BYTES = 16 << 10
_MIN_TRAINING_RECORDS = 10
_READ_BYTES = 16 << 10
_BATCH_BYTES = 8 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    dictionary_bytes: int = 110 << 10,
    dictionary_samples: int = 2_000,
    archive_bytes: int = 64 << 20,
    level: int = 3,
) -> None:
    """Write one record per page of ``pages`` (page_id, url, html) to ``*.warc.zst`` files in a new ``folder``.

    The payload is the UTF-8 encoded html. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the smallest page_id gets a response record and the others get revisit records. The dictionary is trained on
    the first 16 KB of at most ``dictionary_samples`` records; if there are too few to train on, their raw content
    is used as the dictionary. An archive is closed once it exceeds ``archive_bytes``, so records are never split.

    Null html becomes an empty payload and a null url becomes ``about:blank``; characters not allowed in URLs are
    percent-encoded. Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    An empty input produces a folder with no records.
    """
    spark = pages.sparkSession
    target = Folder(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists already.")
    target.mark(_STARTED)
    uri = target.arrow_uri
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = F.coalesce("url", F.lit(_PLACEHOLDER_URL))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("bigint"), url.alias("url"), payload.alias("payload")
    )

    def deduplicate_pages(*columns: Column | str) -> DataFrame:
        return deduplicate_by_key(
            pages, "page_id", F.xxhash64("url", "payload"), *columns
        )

    with ScratchSpace(spark) as scratch:
        metadata_columns = F.sha2("payload", 256).alias("digest"), F.length(
            "payload"
        ).alias("bytes")
        digest_index = scratch.stage(
            deduplicate_pages("page_id", "url", *metadata_columns), "digests"
        )
        dictionary = _train_dictionary(
            deduplicate_pages(),
            digest_index.count(),
            dictionary_samples,
            dictionary_bytes,
            date,
        )
        records = deduplicate_pages().join(
            _find_revisits(digest_index, min_revisit_bytes), "page_id", "left"
        )

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            page_chunks = (
                batch[chunk].to_pylist()
                for batch in batches
                for chunk in slice_by_bytes(batch["payload"], _BATCH_BYTES)
            )
            file_system, base_path = FileSystem.from_uri(uri)
            for first_page_id, archive in _archives(
                chain.from_iterable(page_chunks), dictionary, date, archive_bytes, level
            ):
                _save(
                    file_system,
                    base_path,
                    f"pages-{first_page_id}{_ARCHIVE_SUFFIX}",
                    archive,
                )
            yield from ()

        # Sort so that a retried task produces the same archive boundaries.
        records.sortWithinPartitions("page_id").mapInArrow(
            write_partition, "page_id bigint"
        ).collect()
    target.mark(_FINISHED)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives that ``write_warc`` wrote to ``folder``, returning one row per page.

    The columns are page_id, url, record_type, refers_to (the original page of a revisit), payload_bytes and
    payload_digest (SHA-256; both describe the full payload), payload (null for a revisit), archive and offset.
    The job fails on a truncated archive, a checksum or digest mismatch, or a folder whose write
    did not complete.
    """
    source = Folder(spark, folder)
    if source.is_marked(_STARTED) and not source.is_marked(_FINISHED):
        raise ValueError(f"The archives in {folder} are incomplete.")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path, content in chain.from_iterable(
            zip(batch["path"].to_pylist(), batch["content"]) for batch in batches
        ):
            for offset, record in _iter_frames(memoryview(content.as_buffer())):
                if page := _parse_page(record):
                    rows.append(page | {"archive": path, "offset": offset})
                    buffered_bytes += len(record)
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_ARCHIVE_SUFFIX}")
        .load(folder)
    )
    return files.select("path", "content").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _save(file_system: FileSystem, folder: str, name: str, content: bytes) -> None:
    final_path = f"{folder}/{name}"
    if file_system.get_file_info(final_path).type == FileType.NotFound:
        write_path = (
            final_path
            if file_system.type_name in _OBJECT_STORES
            else f"{folder}/_draft-{uuid.uuid4().hex}"
        )
        with file_system.open_output_stream(write_path, compression=None) as stream:
            stream.write(content)
        if write_path != final_path:
            file_system.move(write_path, final_path)


def _find_revisits(digest_index: DataFrame, min_bytes: int) -> DataFrame:
    """Return page_id and ``original`` for each page whose payload duplicates that of a page with a smaller id."""
    eligible = digest_index.where(F.col("bytes") >= min_bytes)
    originals = eligible.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original"), F.count("*").alias("pages")
    )
    duplicates = join_skewed(
        eligible.select("page_id", "digest"), originals.where("pages > 1"), ["digest"]
    )
    return duplicates.where("page_id <> original.page_id").select("page_id", "original")


def _train_dictionary(
    pages: DataFrame, count: int, max_samples: int, size: int, date: str
) -> bytes:
    id_hash = F.xxhash64("page_id")
    sampled = pages.where(
        F.pmod(id_hash, F.lit(num_partitions_for(count, max_samples))) == 0
    )
    sampled = (
        sampled.withColumn("payload", F.substring("payload", 1, _SAMPLE_BYTES))
        .orderBy(id_hash)
        .limit(max_samples)
    )
    records = [
        _build_page_record(date, **page) for page in sampled.toArrow().to_pylist()
    ]
    content = b"".join(records)
    if len(records) < _MIN_TRAINING_RECORDS:
        return content[-size:]
    size = min(size, len(content) // 10)
    return zstandard.train_dictionary(size, records, k=min(size, 500), d=8).as_bytes()


def _serialize_record(headers: dict[str, str], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def _format_record_id(page_id: int, digest: str) -> str:
    return f"<urn:page:{page_id}:{digest}>"


def _parse_page_id(record_id: str) -> int:
    return int(record_id.split(":")[2])


def _build_page_record(
    date: str, page_id: int, url: str, payload: bytes, original: dict | None = None
) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not original:
        return _serialize_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _format_record_id(original["page_id"], digest),
        "WARC-Refers-To-Target-URI": quote(original["url"], string.punctuation),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return _serialize_record(headers | revisit_headers, http_headers)


def _build_warcinfo_record(date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: gastally\r\nformat: WARC File Format 1.1\r\n"
    )


def _archives(
    pages: Iterator[dict], dictionary: bytes, date: str, size: int, level: int
) -> Iterator[tuple[int, bytes]]:
    """Pack the pages into archives and yield the first page_id and content of each."""
    compressed_dictionary = zstandard.ZstdCompressor(
        level, write_checksum=True
    ).compress(dictionary)
    dictionary_frame = (
        struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_MAGIC, len(compressed_dictionary))
        + compressed_dictionary
    )
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    for first_page in pages:
        frames = bytearray(compressor.compress(_build_page_record(date, **first_page)))
        while len(dictionary_frame) + len(frames) <= size and (
            page := next(pages, None)
        ):
            frames += compressor.compress(_build_page_record(date, **page))
        yield first_page["page_id"], dictionary_frame + compressor.compress(
            _build_warcinfo_record(date)
        ) + frames


def _iter_frames(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each non-skippable frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        start = offset
        magic, length = struct.unpack_from(_FRAME_HEADER_FORMAT, archive, offset)
        if magic in _SKIPPABLE_MAGIC_RANGE:
            offset += struct.calcsize(_FRAME_HEADER_FORMAT) + length
            if magic == _DICTIONARY_MAGIC:
                dictionary = zstandard.decompress(archive[offset - length : offset])
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            chunk = archive[offset : offset + _READ_BYTES]
            if not chunk:
                raise ValueError(f"The archive ends inside the record at byte {start}.")
            parts.append(frame_decoder.decompress(chunk))
            offset += len(chunk)
        offset -= len(frame_decoder.unused_data)
        yield start, b"".join(parts)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )


def _parse_page(record: bytes) -> dict | None:
    headers, body = _split_headers(record)
    if headers["WARC-Type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    page = {
        "page_id": _parse_page_id(headers["WARC-Record-ID"]),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
    }
    if page["record_type"] == "revisit":
        return page | {
            "refers_to": _parse_page_id(headers["WARC-Refers-To"]),
            "payload_bytes": int(http_headers["Content-Length"]),
        }
    if hashlib.sha256(payload).hexdigest() != page["payload_digest"]:
        raise ValueError(
            f"The payload of page {page['page_id']} does not have its recorded digest."
        )
    return page | {"payload": payload, "payload_bytes": len(payload)}
