import hashlib
import io
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from gastally.llm import queries, warc
from gastally.llm.warc import read_warc, write_warc
from gastally.storage import Folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    add_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, including one payload that mimics a WARC record header.
HTML_SAMPLES = [
    *(
        f"<html><nav>{generate_text(0, 150)}</nav><p>{generate_text(seed, 40)}</p></html>"
        for seed in range(1, 300)
    ),
    *EDGE_CASE_TEXTS * 2,
    *["x" * 99, "é" * 50] * 2,
    *[generate_text(0, 100)] * 150,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    generate_text(0, 200_000),
]
PAGE_ROWS = [
    (400 - i, f"https://example.org/{i}", html) for i, html in enumerate(HTML_SAMPLES)
]


def build_expected_records(pages):
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(pages):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    return expected


def open_archive(path):
    data = Path(path.removeprefix("file:")).read_bytes()
    magic, length = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(data[8 : 8 + length])
    )
    return data, dictionary, zstandard.ZstdDecompressor(dictionary)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("crawl") / "archives"
    pages_df = add_conflicting_columns(
        create_df(
            spark, [*PAGE_ROWS, *PAGE_ROWS[:3], (None, "lost", "lost")], PAGES_SCHEMA
        )
    )
    write_warc(
        pages_df, str(path), datetime(2024, 5, 1, tzinfo=UTC), archive_bytes=50_000
    )
    return path


@pytest.fixture(scope="module")
def records(spark, folder):
    return read_warc(spark, str(folder)).orderBy("page_id").collect()


def test_sample_pages_round_trip(spark, corpus_dir, table):
    assert sorted(
        map(tuple, queries.archived_pages(spark, corpus_dir).collect())
    ) == build_expected_records(table("pages", "page_id", "html"))


def test_edge_case_pages_round_trip_exactly(records):
    summaries = [
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    ]
    assert summaries == build_expected_records(
        [(page_id, html) for page_id, _, html in PAGE_ROWS]
    )
    payloads = {row.page_id: row.payload for row in records}
    restored = [
        (
            r.page_id,
            r.url,
            payloads[r.page_id if r.refers_to is None else r.refers_to].decode(),
        )
        for r in records
    ]
    assert restored == sorted(
        (page_id, url, html or "") for page_id, url, html in PAGE_ROWS
    )


def test_each_record_is_a_separate_dictionary_compressed_frame(records):
    record = records[-1]
    data, dictionary, decompressor = open_archive(record.archive)
    assert (
        zstandard.get_frame_parameters(data[record.offset :]).dict_id
        == dictionary.dict_id()
    )
    frame_reader = decompressor.decompressobj()
    content = frame_reader.decompress(data[record.offset :])
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert content.endswith(record.payload + b"\r\n\r\n")
    assert b"WARC-Date: 2024-05-01T00:00:00Z" in content
    assert (
        len(data) - record.offset - len(frame_reader.unused_data)
        < len(zstandard.compress(content)) / 2
    )


def test_standard_zstd_decoder_reads_full_archives(records, folder):
    archives = {row.archive for row in records}
    assert len(archives) == len(list(folder.glob("*.warc.zst"))) > 1
    record_count = 0
    for data, _, decompressor in map(open_archive, archives):
        content = decompressor.stream_reader(
            io.BytesIO(data), read_across_frames=True
        ).read()
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        record_count += content.count(b"\r\nWARC-Record-ID: <urn:page:")
    assert record_count == len(PAGE_ROWS)


def test_read_fails_on_truncated_archive(spark, folder, tmp_path):
    # Simulate corruption by truncating a valid archive.
    (tmp_path / "cut.warc.zst").write_bytes(
        next(folder.glob("*.warc.zst")).read_bytes()[:-30]
    )
    with pytest.raises(PythonException, match="ends inside the record"):
        read_warc(spark, str(tmp_path)).collect()


def test_task_retry_does_not_duplicate_records(spark, tmp_path, monkeypatch):
    build_archives = warc._archives

    def build_archives_twice(pages, *args):
        pages = list(pages)
        return [
            *build_archives(iter(pages), *args),
            *build_archives(iter(pages), *args),
        ]

    monkeypatch.setattr(warc, "_archives", build_archives_twice)
    monkeypatch.delattr(Folder, "names")
    path = str(tmp_path / "repeated")
    write_warc(
        create_df(spark, PAGE_ROWS[:20], PAGES_SCHEMA), path, archive_bytes=2_000
    )
    assert sorted(row.page_id for row in read_warc(spark, path).collect()) == sorted(
        row[0] for row in PAGE_ROWS[:20]
    )


def test_read_rejects_incomplete_output_of_failed_write(spark, tmp_path, monkeypatch):
    original_save = warc._save

    def save_then_fail(*args):
        original_save(*args)
        raise OSError("This outage is made up for the test.")

    monkeypatch.setattr(warc, "_save", save_then_fail)
    with pytest.raises(PythonException, match="outage"):
        write_warc(
            create_df(spark, PAGE_ROWS[:20], PAGES_SCHEMA),
            str(tmp_path / "stopped"),
            archive_bytes=1,
        )
    with pytest.raises(ValueError, match="incomplete"):
        read_warc(spark, str(tmp_path / "stopped"))


def test_duplicate_rows_do_not_change_dictionary(spark, tmp_path):
    def write_and_get_dictionary(name, rows):
        write_warc(
            create_df(spark, rows, PAGES_SCHEMA),
            str(tmp_path / name),
            datetime(2024, 5, 1, tzinfo=UTC),
        )
        return open_archive(str(next((tmp_path / name).glob("*.warc.zst"))))[
            1
        ].as_bytes()

    assert write_and_get_dictionary(
        "once", PAGE_ROWS[:100]
    ) == write_and_get_dictionary("repeated", PAGE_ROWS[:100] + PAGE_ROWS[:1] * 2_500)


def test_existing_archives_are_not_overwritten(spark, folder):
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, PAGE_ROWS[:1], PAGES_SCHEMA), str(folder))


@pytest.mark.parametrize(
    ("rows", "urls"),
    [
        ([], []),
        (
            [(1, None, "a"), (2, "http://x/ é\r\nWARC-Type: a", "b"), (3, "", None)],
            ["about:blank", "http://x/%20%C3%A9%0D%0AWARC-Type:%20a", ""],
        ),
    ],
)
def test_small_and_empty_inputs_round_trip(spark, tmp_path, rows, urls):
    write_warc(create_df(spark, rows, PAGES_SCHEMA), str(tmp_path / "few"))
    assert [
        row.url
        for row in read_warc(spark, str(tmp_path / "few")).orderBy("page_id").collect()
    ] == urls


@pytest.mark.parametrize("count", [1, 9, 10])
def test_minimal_archive_has_dictionary(spark, tmp_path, count):
    write_warc(
        create_df(
            spark, [(page_id, None, None) for page_id in range(count)], PAGES_SCHEMA
        ),
        str(tmp_path / "few"),
    )
    record = read_warc(spark, str(tmp_path / "few")).first()
    data, dictionary, decompressor = open_archive(record.archive)
    assert b"WARC-" in dictionary.as_bytes()
    assert (
        decompressor.decompressobj()
        .decompress(data[record.offset :])
        .startswith(b"WARC/1.1")
    )
