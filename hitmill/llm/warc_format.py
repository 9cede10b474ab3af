"""Encode and stream WARC records (ISO 28500), with one gzip member per record.

A record's header is parsed first. Its block is then framed, counted and hashed chunk by chunk during
decompression, so records of any size can be read.
"""

import base64
import hashlib
import itertools
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"

_READ_BYTES = 1 << 15
_INFLATE_BYTES = 1 << 20

_LINE_FOLD = re.compile(r"\r\n[ \t]+")
_URI_UNSAFE_CHARS = re.compile(r"[\x00-\x20\x7f]")


@dataclass
class Record:
    """A WARC record occupying `length` compressed bytes at `offset` in its file. Header names are lowercased.

    The payload is the HTTP body as stored, or the whole block if it is not an HTTP message. Large payloads are
    split into parts: `payload` holds the bytes starting at `payload_start`, and only the `is_last` part has the
    record's `length`, `payload_bytes`, `payload_sha256` and `problem`. `problem` is None for a valid record,
    otherwise `truncated`, `corrupt_member`, `bad_header`, `bad_length`, `block_digest` or `payload_digest`.
    """

    offset: int | None = None
    length: int | None = None
    headers: dict[str, str] | None = None
    http_headers: dict[str, str] | None = None
    payload: bytearray = field(default_factory=bytearray)
    payload_start: int = 0
    is_last: bool = True
    payload_bytes: int | None = None
    payload_sha256: str | None = None
    problem: str | None = None


class _CorruptRecordError(Exception):
    """Raised for an invalid record. The message is the record's `problem` code."""


def compute_digest(content: bytes) -> str:
    """Return the SHA-256 digest in the `algorithm:value` format used by WARC headers."""
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def escape_uri(uri: str) -> str:
    """Percent-encode spaces and control characters to prevent header injection."""
    return _URI_UNSAFE_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", uri)


def encode_record(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as one gzip member, adding the block's length and digest to the headers."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in all_headers.items())]
    )
    return zlib.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE,
        compression_level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO, part_bytes: int) -> Iterator[Record]:
    """Yield every record in a compressed file, splitting payloads into parts of about `part_bytes`.

    After corrupt data, reading resumes at the next gzip member found.
    """
    reader = _GzipMemberReader(stream)
    while reader.remain():
        record = Record(reader.offset)
        content = reader.inflate_next()
        try:
            for chunk in _iter_payload(record, content):
                if len(record.payload) >= part_bytes:
                    yield replace(record, is_last=False)
                    record.payload_start, record.payload = (
                        record.payload_start + len(record.payload),
                        bytearray(),
                    )
                record.payload += chunk
        except _CorruptRecordError as error:
            record.problem = _drain_and_check_member(content) or str(error)
        record.length = reader.offset - record.offset
        yield record


class _GzipMemberReader:
    """Reads the gzip members of a stream sequentially. `offset` is the position of the first unconsumed byte."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self.offset = 0

    def remain(self) -> bool:
        self._pending = self._pending or self._stream.read(_READ_BYTES)
        return bool(self._pending)

    def inflate_next(self) -> Iterator[bytes]:
        """Decompress the next member and yield its content in chunks."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        start = self.offset
        problem = "truncated"
        try:
            while not decompressor.eof and self.remain():
                chunk = decompressor.decompress(self._pending, _INFLATE_BYTES)
                self._keep(
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                )
                yield chunk
        except zlib.error:
            problem = "corrupt_member"
        if not decompressor.eof:
            self._seek_member(start + 1)
            raise _CorruptRecordError(problem)

    def _keep(self, unconsumed: bytes) -> None:
        self.offset += len(self._pending) - len(unconsumed)
        self._pending = unconsumed

    def _seek_member(self, offset: int) -> None:
        """Rewind to `offset` and scan for a gzip header, since corruption may be detected well past its member."""
        self._stream.seek(offset)
        self._pending, self.offset = b"", offset
        while chunk := self._stream.read(_READ_BYTES):
            self._pending += chunk
            if (magic_index := self._pending.find(_GZIP_MAGIC)) >= 0:
                self._keep(self._pending[magic_index:])
                return
            self._keep(self._pending[1 - len(_GZIP_MAGIC) :])
        self._keep(b"")


class _DigestTracker:
    """Tracks the size and hashes of streamed chunks, using the `declared` digest's algorithm plus any `algorithms`."""

    def __init__(self, declared: str | None, *algorithms: str):
        label, _, self._declared = (declared or "").partition(":")
        self._algorithm = None if declared is None else label.lower().replace("-", "")
        supported = {self._algorithm, *algorithms} & hashlib.algorithms_available
        self.hashes = {name: hashlib.new(name) for name in supported}
        self.size = 0

    def passing(self, chunks: Iterable[bytes]) -> Iterator[bytes]:
        for chunk in chunks:
            self.size += len(chunk)
            for hasher in self.hashes.values():
                hasher.update(chunk)
            yield chunk

    def agrees(self) -> bool:
        """Verify the declared hex or base32 digest. A missing digest passes; an unsupported algorithm fails."""
        hasher = self.hashes.get(self._algorithm)
        if hasher is None or not hasher.digest_size:
            return self._algorithm is None
        base32_digest = base64.b32encode(hasher.digest()).decode().rstrip("=")
        return (
            self._declared.lower() == hasher.hexdigest()
            or self._declared.upper().rstrip("=") == base32_digest
        )


def _iter_payload(record: Record, content: Iterator[bytes]) -> Iterator[bytes]:
    """Yield a member's payload in chunks, populating the other fields of `record` as they become known."""
    raw_header, remaining = _split_header(content, b"WARC/")
    headers = _fields(raw_header)
    if not raw_header.startswith(b"WARC/") or not re.fullmatch(
        "[0-9]{1,18}", headers.get("content-length", "")
    ):
        raise _CorruptRecordError("bad_header")
    record.headers = headers
    # Skip payload verification for revisits, whose digest refers to a payload stored in another record.
    payload_digest = (
        None
        if headers.get("warc-type") == "revisit"
        else headers.get("warc-payload-digest")
    )
    block_tracker = _DigestTracker(headers.get("warc-block-digest"))
    payload_tracker = _DigestTracker(payload_digest, "sha256")
    chunks = block_tracker.passing(
        _iter_block(remaining, int(headers["content-length"]))
    )
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_header, chunks = _split_header(chunks)
        record.http_headers = _fields(raw_http_header)
    yield from filter(None, payload_tracker.passing(chunks))
    record.payload_bytes, record.payload_sha256 = (
        payload_tracker.size,
        payload_tracker.hashes["sha256"].hexdigest(),
    )
    for tracker, problem in (
        (block_tracker, "block_digest"),
        (payload_tracker, "payload_digest"),
    ):
        if not tracker.agrees():
            raise _CorruptRecordError(problem)


def _split_header(
    chunks: Iterator[bytes], prefix: bytes = b""
) -> tuple[bytes, Iterator[bytes]]:
    """Split at the first blank line into the header and remaining chunks. Stop buffering if `prefix` does not match."""
    header = bytearray()
    for chunk in chunks:
        search_start = max(len(header) - len(_BLANK_LINE), 0)
        header += chunk
        if (end := header.find(_BLANK_LINE, search_start)) >= 0:
            return header[:end], itertools.chain(
                [header[end + len(_BLANK_LINE) :]], chunks
            )
        if not header.startswith(prefix[: len(header)]):
            break
    return header, chunks


def _iter_block(chunks: Iterator[bytes], length: int) -> Iterator[bytes]:
    """Yield the first `length` bytes, and validate that a blank line and nothing else follows."""
    trailer = b""
    for chunk in chunks:
        yield chunk[:length]
        trailer = (trailer + chunk[length:])[: len(_BLANK_LINE) + 1]
        length = max(length - len(chunk), 0)
    if trailer != _BLANK_LINE:
        raise _CorruptRecordError("bad_length")


def _drain_and_check_member(content: Iterator[bytes]) -> str | None:
    """Consume the rest of a member and return any gzip-level problem, which is the root cause of any record error."""
    try:
        for _ in content:
            pass
    except _CorruptRecordError as error:
        return str(error)
    return None


def _fields(raw_header: bytes) -> dict[str, str]:
    """Parse the header fields that follow the first line."""
    lines = _LINE_FOLD.sub(" ", raw_header.decode(errors="replace")).split("\r\n")[1:]
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
