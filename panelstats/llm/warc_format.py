"""Streaming reader and writer for WARC 1.1 records (ISO 28500), using bounded-size chunks."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import count, takewhile
from typing import BinaryIO, NamedTuple

CRLF = b"\r\n"
IO_BUFFER_SIZE = 2**20
GZIP_WBITS = 16 + zlib.MAX_WBITS


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the cumulative size and SHA-256 including this chunk."""

    record_id: str | None
    chunk_no: int
    is_last: bool
    headers: dict[str, str]
    data: bytes
    bytes_so_far: int
    digest_so_far: str


def write_record(
    file: BinaryIO, headers: Mapping[str, str], *block: bytes | memoryview
) -> None:
    """Append a record as a separate gzip member, so that readers can seek directly to it."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {sum(map(len, block))}", "", ""]
    )
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=GZIP_WBITS)
    for part in (header_text.encode(), *block, CRLF * 2):
        for start in range(0, len(part), IO_BUFFER_SIZE):
            if compressed := compressor.compress(part[start : start + IO_BUFFER_SIZE]):
                file.write(compressed)
    file.write(compressor.flush())


def read_chunks(stream: BinaryIO, chunk_size: int) -> Iterator[Chunk]:
    """Yield the payload of every record in chunks of at most ``chunk_size`` bytes.

    The payload of an HTTP record is its raw body. Headers are read in full regardless of length,
    and their names are lowercased. Raises ``ValueError`` if a record is malformed, is truncated or
    does not match its declared digest.
    """
    while line := stream.readline(IO_BUFFER_SIZE):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A record starts with {line[:40]!r}")
        headers = _parse_headers(takewhile(bytes.strip, iter(stream.readline, b"")))
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("A record does not state its length")
        size = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            size -= _skip_http_headers(stream, size)
        yield from _read_payload_chunks(stream, headers, size, chunk_size)


def _read_payload_chunks(
    stream: BinaryIO, headers: dict, size: int, chunk_size: int
) -> Iterator[Chunk]:
    record_id = headers.get("warc-record-id")
    algorithm, _, expected_digest = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    has_full_payload = (
        headers.get("warc-type") in ("response", "resource")
        and "warc-truncated" not in headers
    )
    should_verify = has_full_payload and algorithm in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    )
    hashers = {
        name: hashlib.new(name)
        for name in {"sha256", algorithm if should_verify else "sha256"}
    }
    for chunk_no, start in zip(count(), range(0, max(size, 1), chunk_size)):
        end = min(start + chunk_size, size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError(f"Record {record_id} is cut short")
        for hasher in hashers.values():
            hasher.update(data)
        if (
            end == size
            and should_verify
            and expected_digest.rstrip("=") not in _digest_encodings(hashers[algorithm])
        ):
            raise ValueError(f"Record {record_id} does not match its payload digest")
        running_digest = hashers["sha256"].hexdigest()
        yield Chunk(
            record_id, chunk_no, end == size, headers, data, end, running_digest
        )


def _digest_encodings(hasher) -> Iterator[str]:
    yield hasher.hexdigest()
    yield base64.b32encode(hasher.digest()).decode().lower().rstrip("=")


def _skip_http_headers(stream: BinaryIO, block_size: int) -> int:
    """Skip past the block's first blank line using bounded reads, and return the bytes consumed."""
    bytes_read, at_line_start = 0, True
    while data := stream.readline(min(block_size - bytes_read, IO_BUFFER_SIZE)):
        bytes_read += len(data)
        if at_line_start and data in (CRLF, b"\n"):
            break
        at_line_start = data.endswith(b"\n")
    return bytes_read


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    unfolded = b"".join(lines).replace(CRLF + b" ", b" ").replace(CRLF + b"\t", b" ")
    parts = (
        line.partition(":") for line in unfolded.decode(errors="replace").split("\n")
    )
    return {
        name.strip().lower(): value.strip() for name, colon, value in parts if colon
    }
