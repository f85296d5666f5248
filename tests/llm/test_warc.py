"""Tests for reading and writing WARC archives. All pages and corrupt records are synthetic."""

from __future__ import annotations

import hashlib
import io
import random
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from clicktide.llm.warc import list_archives, extract_page_id, read_warc, write_warc
from clicktide.llm.warc_format import (
    Record,
    WarcError,
    parse_record,
    read_archive,
    write_archive,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
WARC_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\n"
    b"WARC-Date:\r\n 2024-05-28T10:00:00Z\r\nContent-Length: 9\r\n\r\nhi\r\n\r\nyou\r\n\r\n"
)


def outcomes(content, max_bytes=1 << 20):
    return [type(result) for _, result in read_archive(io.BytesIO(content), max_bytes)]


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, output):
    rng = random.Random(1)
    htmls = (
        ["é" * 500] * 150 + ["y" * 999] * 2 + [WARC_RECORD.decode(), *EDGE_CASE_TEXTS]
    )
    htmls += [random_text(rng, 300) for _ in range(200)]
    rows = [(n - 5, f"http://a.example/{n}", html) for n, html in enumerate(htmls)]
    rows += [rows[0], (None, None, htmls[0]), (900, "/é\r\nWARC-Type: x", "z")]

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        metadata = page_id, len(payload), hashlib.sha1(payload).hexdigest()
        if html == htmls[0] and page_id not in (None, 144):
            return *metadata, "revisit", 144, None
        return *metadata, "response", None, payload

    archive_dir = output / "with space+%20"
    archives = write_warc(
        documents(spark, rows, PAGES_SCHEMA), archive_dir, archive_bytes=40_000
    )
    assert archives.count() > 3
    for listing_df in (archives, list_archives(archive_dir)):
        records = read_warc(listing_df, strict=True)
        metadata_columns = (
            "payload_bytes",
            "payload_digest",
            "record_type",
            extract_page_id("refers_to"),
        )
        result = records.select(
            extract_page_id("record_id"), *metadata_columns, "payload"
        )
        assert_same_rows(result, [build_expected_row(*row) for row in rows])
    magic_numbers = {
        file.read_bytes()[:4] for file in Path(archive_dir.path).glob("*.warc.zst")
    }
    assert struct.pack("<I", 0x184D2A5D) in magic_numbers


def test_write_ignores_files_from_failed_attempts_and_rejects_overwrite(spark, output):
    Path(output.create().path, "pages-lost.warc.zst").write_bytes(
        zstandard.compress(WARC_RECORD)[:-3]
    )
    assert read_warc(write_warc(documents(spark, [], PAGES_SCHEMA), output)).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(documents(spark, [], PAGES_SCHEMA), output)
    assert "cut off" in read_warc(list_archives(output)).first()["error"]
    with pytest.raises(PythonException, match="cut off"):
        read_warc(list_archives(output), strict=True).collect()


@pytest.mark.parametrize("store", [bytes, zstandard.compress])
def test_loads_zstd_dictionary_from_external_writer(store):
    samples = [
        WARC_RECORD + random_text(random.Random(n), 50).encode() for n in range(100)
    ]
    dictionary = zstandard.train_dictionary(2_000, samples)
    dictionary_bytes = store(dictionary.as_bytes())
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary_bytes)) + dictionary_bytes
    )
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frame = compressor.compress(WARC_RECORD)
    records_by_offset = dict(
        read_archive(
            io.BytesIO(dictionary_frame + frame + extension_frame + frame), 1 << 20
        )
    )
    assert list(records_by_offset) == [
        len(dictionary_frame),
        len(dictionary_frame + frame + extension_frame),
    ]
    assert {record.block for record in records_by_offset.values()} == {b"hi\r\n\r\nyou"}
    assert outcomes(frame) == [WarcError]


@pytest.mark.parametrize(
    "damaged",
    [
        WARC_RECORD.replace(b"WARC/1.0", b"WARC/9"),
        WARC_RECORD.replace(b"Length: 9", b"Length: 8"),
        WARC_RECORD.replace(b"Length: 9", b"Length: -9"),
        WARC_RECORD.replace(b"WARC-Record-ID:", b"Other:"),
        WARC_RECORD.replace(b"warc-type:", b"no colon\r\nwarc-type:"),
        WARC_RECORD.replace(
            b"warc-type:", b"WARC-Block-Digest: sha1:" + b"A" * 32 + b"\r\nwarc-type:"
        ),
        WARC_RECORD[:-2],
        WARC_RECORD * 2,
    ],
)
def test_invalid_record_does_not_affect_next_record(damaged):
    with pytest.raises(WarcError):
        parse_record(damaged)
    assert outcomes(zstandard.compress(damaged) + zstandard.compress(WARC_RECORD)) == [
        WarcError,
        Record,
    ]


def test_corruption_and_truncation_are_reported_without_raising():
    stream = io.BytesIO()
    write_archive(stream, [WARC_RECORD], 1 << 20)
    content = stream.getvalue()
    for offset in range(1, len(content)):
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :]
        )
        assert WarcError in outcomes(corrupted) and outcomes(content[:offset]) == [
            WarcError
        ]
    assert outcomes(content, max_bytes=100) == [WarcError]
    assert outcomes(b"") == []
