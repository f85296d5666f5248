"""Read and write WARC 1.1 records in Zstandard archives, following the IIPC specification.

An archive may start with a skippable frame containing its dictionary, optionally compressed.
Each record is stored in its own frame, so a corrupt record does not affect the others.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import struct
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

# Magic numbers for data frames, the dictionary frame and skippable frames.
_DATA_MAGIC = 0xFD2FB528
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_HEADER_TERMINATOR = b"\r\n\r\n"

_DICTIONARY_BYTES = 16 << 10
_SAMPLE_BYTES = 512 << 10
_MIN_SAMPLES = 16


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: Mapping[str, str]
    block: bytes

    def http_parts(self) -> tuple[Mapping[str, str], bytes]:
        """Return the HTTP headers and payload. A non-HTTP block is returned whole as payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, payload = self.block.partition(_HEADER_TERMINATOR)
        lines = (
            line.partition(":") for line in header.decode("latin-1").split("\r\n")[1:]
        )
        return {name.lower(): value.strip() for name, _, value in lines}, payload


def format_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format (``sha1:<base32>``)."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def parse_digest(digest: str) -> tuple[str, str] | None:
    """Parse a digest field into (algorithm, hex value), or None if the algorithm is unsupported."""
    algorithm, _, value = digest.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
        return algorithm, value
    try:
        return (
            algorithm,
            base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex(),
        )
    except ValueError as error:
        raise WarcError(f"unreadable digest {digest!r}") from error


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the Content-Length header."""
    lines = [f"{name}: {value}" for name, value in fields.items()]
    header = "\r\n".join([_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR])


def parse_record(content: bytes) -> Record:
    """Parse a record and validate its version, mandatory fields, length and block digest."""
    header, separator, body = content.partition(_HEADER_TERMINATOR)
    unfolded = header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    version, *lines = unfolded.decode(errors="replace").split("\r\n")
    if version not in _VERSIONS or not separator:
        raise WarcError("no WARC header")
    fields = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if not (name and colon):
            raise WarcError(f"malformed header line {name!r}")
        fields[name.lower()] = value.strip()
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise WarcError(f"missing {', '.join(missing)}")
    block = body.removesuffix(_HEADER_TERMINATOR)
    length = fields["content-length"]
    if len(block) == len(body) or length.lstrip("0") != str(len(block)).lstrip("0"):
        raise WarcError(f"the record does not end after its stated {length} bytes")
    declared_digest = parse_digest(fields.get("warc-block-digest", ""))
    if (
        declared_digest
        and hashlib.new(declared_digest[0], block).hexdigest() != declared_digest[1]
    ):
        raise WarcError("wrong block digest")
    return Record(fields, block)


def write_archive(stream: BinaryIO, records: Iterable[bytes], max_bytes: int) -> int:
    """Write records until the input is exhausted or ``max_bytes`` is reached; return the count.

    A compression dictionary is trained on the first records, unless there are too few samples.
    """
    records = iter(records)
    samples, sampled_bytes = [], 0
    while sampled_bytes < min(_SAMPLE_BYTES, max_bytes) and (
        record := next(records, None)
    ):
        samples.append(record)
        sampled_bytes += len(record)
    dictionary, bytes_written = None, 0
    if len(samples) >= _MIN_SAMPLES:
        truncated_samples = [sample[:_SAMPLE_BYTES] for sample in samples]
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, truncated_samples, k=256, d=8, f=16
        )
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        bytes_written += stream.write(
            struct.pack("<II", _DICTIONARY_MAGIC, len(compressed_dict))
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    count = 0
    for count, record in enumerate(itertools.chain(samples, records), 1):
        bytes_written += stream.write(compressor.compress(record))
        if bytes_written >= max_bytes and count >= len(samples):
            break
    return count


def read_archive(
    stream: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield (offset, record or error) for each data frame, buffering one frame at a time.

    A record larger than ``max_bytes`` yields an error. Corrupt framing yields an error and skips
    the rest of the file.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        for magic, frame in _iter_frames(stream, max_bytes):
            if magic == _DATA_MAGIC:
                yield offset, _try_parse_frame(decompressor, frame, max_bytes)
            elif magic == _DICTIONARY_MAGIC and offset == 0:
                content = frame[8:]
                if int.from_bytes(content[:4], "little") == _DATA_MAGIC:
                    content = _decompress_frame(decompressor, content, max_bytes)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
            offset += len(frame)
    except (WarcError, zstandard.ZstdError) as error:
        yield offset, WarcError(f"unreadable from here on: {error}")


def _try_parse_frame(decompressor, frame: bytes, max_bytes: int) -> Record | WarcError:
    try:
        return parse_record(_decompress_frame(decompressor, frame, max_bytes))
    except (WarcError, zstandard.ZstdError) as error:
        return WarcError(str(error))


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise WarcError(f"a frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _iter_frames(stream: BinaryIO, max_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Yield (magic, frame) pairs, using block headers to find boundaries without decompressing."""

    def read(num_bytes: int) -> int:
        if len(frame) + num_bytes > 2 * max_bytes:
            raise WarcError(f"a frame holds more than {max_bytes} bytes")
        frame.extend(chunk := stream.read(num_bytes))
        if len(chunk) < num_bytes:
            raise WarcError("the archive is cut off")
        return int.from_bytes(chunk[:4], "little")

    while frame := bytearray(stream.read(1)):
        magic = frame[0] | read(3) << 8
        if magic in _SKIPPABLE_MAGICS:
            read(read(4))
        elif magic == _DATA_MAGIC:
            has_checksum = read(1) >> 2 & 1
            read(zstandard.frame_header_size(bytes(frame)) - len(frame))
            is_last_block = False
            while not is_last_block:
                header = read(3)
                is_last_block = header & 1
                is_rle_block = header >> 1 & 3 == 1
                read(1 if is_rle_block else header >> 3)
            read(4 * has_checksum)
        else:
            raise WarcError("no Zstandard frame")
        yield magic, bytes(frame)
