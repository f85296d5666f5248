"""Read Zstandard-compressed WARC archives into DataFrames and write pages to WARC archives."""

from __future__ import annotations

import hashlib
import itertools
import string
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm import warc_format
from clicktide.llm.support import files
from clicktide.llm.support.scratch import scratch_tables
from clicktide.llm.support.tasks import Batches, batch_rows, map_batches, text_bytes
from clicktide.llm.warc_format import Record, WarcError
from clicktide.operators.skew import salted_join
from clicktide.sources.filesystem import Folder

WARC_SUFFIX = ".warc.zst"

_PAGE_URN_PREFIX = "urn:clicktide:page:"
# Standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_SCHEMA = (
    "path string, offset long, error string, record_type string, record_id string, date string,"
    " url string, refers_to string, payload_bytes long, payload_digest string, payload binary"
)
_NAMED_FIELDS = (
    "warc-type",
    "warc-record-id",
    "warc-date",
    "warc-target-uri",
    "warc-refers-to",
)


def list_archives(folder: Folder) -> DataFrame:
    """Recursively list the ``path`` of each archive in an externally written folder."""
    reader = folder.spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"*{WARC_SUFFIX}"
    )
    return reader.load(folder.path, format="binaryFile").select("path")


def read_warc(
    archives: DataFrame, strict: bool = False, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Stream each archive listed in the ``path`` column and return one row per record.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload. Revisit records
    have a null ``payload`` and take both values from their headers. Invalid records populate only
    ``path``, ``offset`` and ``error``, or fail the job if ``strict``. Empty files produce no rows.
    """
    read_fn = partial(_read_archives, strict, max_record_bytes)
    return map_batches(
        files.repartition_files(archives.select("path").dropna()),
        read_fn,
        _RECORD_SCHEMA,
    )


def write_warc(
    pages: DataFrame,
    folder: Folder,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 1_000,
    archive_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one record per (page_id, url, html) row and return a manifest for :func:`read_warc`.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is
    written as a response and the rest as revisits. Null HTML becomes an empty payload and a null
    URL becomes ``about:blank``. Duplicate rows produce identical records. A row with a null ID is
    always written as a response and is never the target of a revisit.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), text_bytes("url"), text_bytes("html")
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(
        _write_archives, files.prepare_output_folder(folder), date, archive_bytes
    )
    rows = rows.withColumn("checksum", F.xxhash64("html"))
    dedup_candidates = rows.filter(
        F.col("page_id").isNotNull() & (F.length("html") >= min_revisit_bytes)
    )
    with scratch_tables(pages.sparkSession) as materialize:
        digests = materialize(
            dedup_candidates.select(
                "page_id", "checksum", F.unhex(F.sha1("html")).alias("sha1")
            )
        )
        responses = digests.groupBy("checksum", "sha1").agg(
            F.max("page_id").alias("refers_to")
        )
        references = salted_join(
            digests, responses, ["checksum", "sha1"], spread_by="page_id"
        )
        revisits = materialize(
            references.filter("page_id != refers_to").drop("sha1").distinct()
        )
        output_rows = rows.join(revisits, ["page_id", "checksum"], "left").drop(
            "checksum"
        )
        files.commit_files(
            map_batches(output_rows, write_fn, "name string, n_records long"), folder
        )
    return files.read_manifest(folder)


def extract_page_id(record_id: str) -> Column:
    """Extract the page ID from a column of record IDs generated by :func:`write_warc`."""
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN_PREFIX}(-?\d+)>$", 1).try_cast(
        "long"
    )


def _write_archives(folder_uri: str, date: str, archive_bytes: int, batches: Batches):
    chunks = (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    records = (
        _build_record(date, **page) for chunk in chunks for page in chunk.to_pylist()
    )
    for first_record in records:
        name, stream = files.create_file(folder_uri, "pages", WARC_SUFFIX)
        with stream:
            count = warc_format.write_archive(
                stream, itertools.chain([first_record], records), archive_bytes
            )
        yield [name], [count]


def _build_record(
    date: str, page_id: int | None, url: bytes, html: bytes, refers_to: int | None
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{_PAGE_URN_PREFIX}{'unnumbered' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": warc_format.format_digest(html),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    ) % len(html)
    if refers_to is None:
        return warc_format.format_record(fields, http_header + html)
    fields["WARC-Type"] = "revisit"
    fields["WARC-Profile"] = _REVISIT_PROFILE_URI
    fields["WARC-Refers-To"] = f"<{_PAGE_URN_PREFIX}{refers_to}>"
    return warc_format.format_record(fields, http_header)


def _read_archives(strict: bool, max_record_bytes: int, batches: Batches):
    def iter_rows():
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with files.open_file(path) as stream:
                for offset, record_or_error in warc_format.read_archive(
                    stream, max_record_bytes
                ):
                    try:
                        yield path, offset, None, *_record_to_row(record_or_error)
                    except WarcError as error:
                        if strict:
                            raise WarcError(
                                f"{path} at byte {offset}: {error}"
                            ) from error
                        yield path, offset, str(error), *[None] * (
                            len(_NAMED_FIELDS) + 3
                        )

    return batch_rows(iter_rows(), lambda row: len(row[-1] or b""))


def _record_to_row(record: Record | WarcError) -> tuple:
    if isinstance(record, WarcError):
        raise record
    field_values = [record.fields.get(name) for name in _NAMED_FIELDS]
    http_headers, payload = record.http_parts()
    declared_digest = warc_format.parse_digest(
        record.fields.get("warc-payload-digest", "")
    )
    algorithm, expected_hex = declared_digest or ("sha1", None)
    if record.fields["warc-type"] == "revisit":
        length = http_headers.get("content-length", "")
        size = int(length) if length.isdecimal() and len(length) < 19 else None
        return *field_values, size, expected_hex if algorithm == "sha1" else None, None
    digests = {
        name: hashlib.new(name, payload).hexdigest() for name in {"sha1", algorithm}
    }
    if expected_hex not in (None, digests[algorithm]):
        raise WarcError("wrong payload digest")
    return *field_values, len(payload), digests["sha1"], payload
